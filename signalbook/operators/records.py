"""Decoded messages: request/response correlation, multi-hop traces, sequence gaps and filters.

Inputs are cleaned messages (once per (packet_id, message_index), see
:func:`signalbook.sources.tables.clean_messages`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbook.functions.time import NS_PER_S, idiv
from signalbook.operators.percentiles import distribution, percent_name
from signalbook.sources.sinks import reuse

NS_PER_DAY = 86_400 * NS_PER_S

POINT = ["device", "mp"]
MSG_KEY = ["packet_id", "message_index"]
# Sequence numbers per chunk when pairing gap edges (see message_gaps).
SEQ_CHUNK = 1 << 16


def correlate(messages: DataFrame, tolerance_ns: int = NS_PER_S) -> DataFrame:
    """Every request with the first response at or after it with the same device, mp and correlation id.

    A forward as-of match: per (device, mp, correlation_id) the rows are walked newest first with
    responses before requests at equal times, and each request takes the last response seen.
    Ties between responses go to the smaller (packet_id, message_index). Matches further than
    ``tolerance_ns`` count as unmatched; requests without a correlation id never match.
    Returns all request columns plus ``resp_packet_id``, ``resp_message_index`` and ``latency_ns``.
    """
    is_resp = F.col("direction") == "response"
    keyed = messages.where(F.col("correlation_id").isNotNull() & F.col("direction").isin("request", "response"))
    resp = F.when(is_resp, F.struct(
        F.col("ts_ns").alias("ts_ns"), F.col("packet_id").alias("packet_id"), F.col("message_index").alias("message_index")
    ))
    walk = (
        Window.partitionBy("device", "mp", "correlation_id")
        .orderBy(F.desc("ts_ns"), F.when(is_resp, 0).otherwise(1), F.desc("packet_id"), F.desc("message_index"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = keyed.withColumn("_resp", F.last(resp, ignorenulls=True).over(walk)).where(~is_resp)
    lat = F.col("_resp.ts_ns") - F.col("ts_ns")
    ok = F.col("_resp").isNotNull() & (lat <= F.lit(tolerance_ns))
    matched = matched.select(
        *[c for c in messages.columns],
        F.when(ok, F.col("_resp.packet_id")).alias("resp_packet_id"),
        F.when(ok, F.col("_resp.message_index")).alias("resp_message_index"),
        F.when(ok, lat).alias("latency_ns"),
    )
    unkeyed = messages.where(F.col("correlation_id").isNull() & (F.col("direction") == "request")).select(
        *messages.columns,
        F.lit(None).cast("long").alias("resp_packet_id"),
        F.lit(None).cast("int").alias("resp_message_index"),
        F.lit(None).cast("long").alias("latency_ns"),
    )
    return matched.unionByName(unkeyed)


def correlate_messages(messages: DataFrame, tolerance_ns: int = NS_PER_S) -> DataFrame:
    """One row per request: its matched response key and latency, null when unmatched."""
    return correlate(messages, tolerance_ns).select(
        "packet_id", "message_index", "device", "mp", "correlation_id",
        "resp_packet_id", "resp_message_index", "latency_ns",
    )


def unanswered_requests(correlated: DataFrame) -> DataFrame:
    """Requests with a correlation id and no response in tolerance, per point and session."""
    miss = correlated.where(F.col("correlation_id").isNotNull() & F.col("latency_ns").isNull())
    return miss.groupBy("device", "mp", "session").agg(
        F.count(F.lit(1)).alias("unanswered"), F.min("ts_ns").alias("first_ts_ns")
    )


def _sequence_gaps(messages: DataFrame, directions: tuple[str, ...], chunk: int) -> DataFrame:
    """Each jump above 1 between consecutive distinct sequence numbers of a (device, mp, session, direction).

    ``seq`` is the number after the gap, ``prev`` the one before it and ``after_ns`` the earliest time of ``seq``.

    One shuffle clusters the sequence numbers of each group in chunks of ``chunk`` values; the
    distinct values, their order (``lag``) and each chunk's highest value are then computed where
    the rows lie. The first value of a chunk takes its predecessor from a per-chunk table (the
    highest value of the nearest earlier chunk). So no task orders all values of one session,
    however many messages that session holds.
    """
    keys = ["device", "mp", "session", "direction"]
    seqs = (
        messages.where(F.col("seq").isNotNull() & F.col("direction").isin(list(directions)))
        .select(*keys, "seq", "ts_ns", F.floor(F.col("seq") / F.lit(chunk)).cast("long").alias("_c"))
    )
    clustered = seqs.repartition(*[F.col(k) for k in keys], F.col("_c")).groupBy(*keys, "_c", "seq").agg(F.min("ts_ns").alias("after_ns"))
    in_chunk = Window.partitionBy(*keys, "_c").orderBy("seq")
    with_prev = clustered.withColumn("_prev_in_chunk", F.lag("seq").over(in_chunk))
    earlier = Window.partitionBy(*keys).orderBy("_c")
    # Chunk maxima need no distinct values, so they are combined map-side from the unclustered rows
    # and only one row per chunk and task crosses the network.
    carry = seqs.groupBy(*keys, "_c").agg(F.max("seq").alias("_last")).select(
        *keys, "_c", F.lag("_last").over(earlier).alias("_carry")
    )
    gaps = with_prev.join(carry, [*keys, "_c"], "left").withColumn("prev", F.coalesce("_prev_in_chunk", "_carry"))
    return gaps.where(F.col("seq") - F.col("prev") > 1).select(*keys, "prev", "seq", "after_ns")


def message_gaps(messages: DataFrame, directions: tuple[str, ...] = ("request", "response"),
                 chunk: int = SEQ_CHUNK) -> DataFrame:
    """Sequence gaps per (device, mp, session, direction) with the missing range."""
    return _sequence_gaps(messages, directions, chunk).select(
        "device", "mp", "session", "direction",
        (F.col("prev") + 1).alias("first_missing"),
        (F.col("seq") - 1).alias("last_missing"),
        (F.col("seq") - F.col("prev") - 1).alias("missing"),
    )


def _utc_day(ns: Column | str) -> Column:
    return F.date_from_unix_date(idiv(F.col(ns) if isinstance(ns, str) else ns, NS_PER_DAY).cast("int")).alias("day")


def session_service(messages: DataFrame, sessions: DataFrame, tolerance_ns: int = NS_PER_S,
                    percents: Sequence[float] = (50, 99.9), chunk: int = SEQ_CHUNK) -> DataFrame:
    """What each client session got on each UTC day: traffic, losses, unanswered requests and latency.

    A request and its latency count on the request's day, lost messages on the day on which the
    message after them first arrived. ``firm`` is the session's tag, null where it is unknown.
    ``messages`` is read by several aggregations, so it should be a stored table.
    """
    key = ["session", "day"]
    traffic = messages.groupBy("session", _utc_day("ts_ns")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("direction") == "request").alias("requests"))
    answers = reuse(correlate(messages, tolerance_ns).where(F.col("correlation_id").isNotNull()).select(
        "session", _utc_day("ts_ns"), "latency_ns"))
    unanswered = answers.where(F.col("latency_ns").isNull()).groupBy(*key).agg(F.count(F.lit(1)).alias("unanswered"))
    names = {percent_name(p): f"latency_{percent_name(p)}" for p in percents}
    latency = distribution(answers, key, "latency_ns", percents).select(*key, *[F.col(p).alias(name) for p, name in names.items()])
    missing = _sequence_gaps(messages, ("request", "response"), chunk).groupBy("session", _utc_day("after_ns")).agg(
        F.sum(F.col("seq") - F.col("prev") - 1).alias("missing"))
    parts = traffic
    for part in (unanswered, missing, latency):
        parts = parts.unionByName(part, allowMissingColumns=True)
    counts = ["messages", "requests", "unanswered", "missing"]
    days = parts.groupBy(*key).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], *[F.max(name).alias(name) for name in names.values()])
    firms = sessions.select("session", F.try_element_at("tags", F.lit("firm")).alias("firm"))
    return days.join(firms, "session", "left").select(*key, "firm", *counts, *names.values())


def multipoint_ids(messages: DataFrame) -> DataFrame:
    """Correlation ids seen at more than one (device, mp)."""
    return (
        messages.where(F.col("correlation_id").isNotNull())
        .groupBy("correlation_id")
        .agg(F.count_distinct("device", "mp").alias("_n"))
        .where(F.col("_n") > 1)
        .select("correlation_id")
    )


def trace_multihop(messages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Every sighting of the seeds' correlation ids in time order, with per-hop and cumulative latency."""
    ids = seeds.select("correlation_id").where(F.col("correlation_id").isNotNull()).distinct()
    hits = messages.join(ids, "correlation_id", "left_semi")
    order = Window.partitionBy("correlation_id").orderBy("ts_ns", "packet_id", "message_index")
    return hits.select(
        "correlation_id",
        F.row_number().over(order).cast("int").alias("hop"),
        "packet_id", "message_index", "device", "mp", "direction", "ts_ns",
        (F.col("ts_ns") - F.lag("ts_ns").over(order)).alias("hop_ns"),
        (F.col("ts_ns") - F.first("ts_ns").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("total_ns"),
    )


@dataclass(frozen=True)
class MessageFilter:
    """Protocol, optional message type, optional field and optional value pattern (a regex search).

    A field without a value tests presence. A null field map never passes a field test.
    """

    protocol: str
    msg_type: str | None = None
    field: str | None = None
    value: str | None = None
    regex: bool = True

    def predicate(self) -> Column:
        cond = F.col("protocol") == F.lit(self.protocol)
        if self.msg_type:
            cond = cond & (F.col("msg_type") == F.lit(self.msg_type))
        if self.field:
            present = F.coalesce(F.map_contains_key(F.col("fields"), F.lit(self.field)), F.lit(False))
            cond = cond & present
            if self.value is not None and self.value != "":
                v = F.try_element_at(F.col("fields"), F.lit(self.field))
                test = v.rlike(self.value) if self.regex else (v == F.lit(self.value))
                cond = cond & F.coalesce(test, F.lit(False))
        return cond

    def value_column(self) -> Column:
        if not self.field:
            return F.lit(None).cast("string")
        return F.try_element_at(F.col("fields"), F.lit(self.field))


def filter_messages(messages: DataFrame, flt: MessageFilter) -> DataFrame:
    return messages.where(flt.predicate()).select(
        "packet_id", "message_index", "ts_ns", "device", "mp", "msg_type", flt.value_column().alias("field_value")
    )


def protocol_details(messages: DataFrame) -> DataFrame:
    """Message types and field names of each protocol (sorted by code point)."""
    keys = messages.select("protocol", F.explode(F.map_keys("fields")).alias("_f"))
    fields = keys.groupBy("protocol").agg(F.array_sort(F.collect_set("_f")).alias("fields"))
    types = messages.groupBy("protocol").agg(F.array_sort(F.collect_set("msg_type")).alias("message_types"))
    out = types.join(fields, "protocol", "left")
    return out.select("protocol", "message_types", F.coalesce("fields", F.array().cast("array<string>")).alias("fields"))
