"""Packet and message jobs: flows, talkers, rates, exports, correlation and catalogues.

Each job takes (spark, data_dir) plus parameters; the default range is the four weeks from
2025-02-03 UTC. Range filters sit on the stored ``ts_ns`` column so Parquet pushes them down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbook.functions.points import point_filter
from signalbook.functions.time import NS_PER_S, TimeRange
from signalbook.operators import catalog as C
from signalbook.operators import records as R
from signalbook.operators import traffic as X
from signalbook.operators.flow_matrix import flow_matrix, require_totals
from signalbook.operators.percentiles import distribution, percent_name
from signalbook.sources import sinks
from signalbook.sources.tables import clean_messages, clean_packets, clean_samples, read_table

DEFAULT_START = "2025-02-03"
DEFAULT_END = "2025-03-03"
EXPORT_DAY = ("2025-02-10", "2025-02-11")

PACKET_COLUMNS = [
    "packet_id", "ts", "ts_ns", "device", "mp", "traffic_class", "direction", "src_ip", "dst_ip", "src_port",
    "dst_port", "ip_proto", "src_mac", "dst_mac", "vlan", "vport", "application", "bytes",
]


def _packets(spark, data_dir, rng: TimeRange | None = None, columns: Sequence[str] | None = None,
             predicate: str | None = None) -> DataFrame:
    """Packets of a range, once each. Copies are equal rows, so a predicate applies before they are removed."""
    raw = read_table(spark, data_dir, "packets")
    if predicate:
        raw = raw.where(F.expr(predicate))
    if columns is not None:
        raw = raw.select(*columns)
    return clean_packets(raw, rng)


# Message columns for correlation: everything but the (possibly large) decoded field map.
MESSAGE_KEYS = [
    "packet_id", "message_index", "ts_ns", "device", "mp", "session", "direction", "protocol", "msg_type",
    "seq", "correlation_id",
]


def _messages(spark, data_dir, rng: TimeRange | None = None, columns: Sequence[str] | None = MESSAGE_KEYS) -> DataFrame:
    raw = read_table(spark, data_dir, "messages")
    if columns is not None:
        raw = raw.select(*columns)
    return clean_messages(raw, rng)


# ---- flows -------------------------------------------------------------------------------------

def flow_aggregate(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                   dimensions: Sequence[str] = ("applications", "time-hours"), predicate: str | None = None) -> DataFrame:
    """Flow table grouped by any list of the sixteen flow dimensions (the five-tuple when empty)."""
    rng = TimeRange.of(start, end)
    return X.flow_aggregate(_packets(spark, data_dir, rng, PACKET_COLUMNS, predicate), dimensions)


def flow_summary(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row of byte, packet and flow totals for the range."""
    rng = TimeRange.of(start, end)
    cols = ["packet_id", "ts_ns", "bytes", "src_ip", "dst_ip", "src_port", "dst_port", "ip_proto"]
    return X.flow_summary(_packets(spark, data_dir, rng, cols))


def flow_dimension_matrix(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Traffic grouped by each flow dimension and each pair, to see which of them split it and how evenly.

    Fails if the totals of any grouping differ from the ungrouped summary.
    """
    cols = ["packet_id", "ts", "ts_ns", "direction", "src_ip", "dst_ip", "src_port", "dst_port", "ip_proto", "src_mac",
            "dst_mac", "vlan", "vport", "application", "bytes"]
    packets = sinks.reuse(_packets(spark, data_dir, TimeRange.of(start, end), cols).drop("packet_id", "ts_ns"))
    matrix = sinks.reuse(flow_matrix(packets))
    require_totals(matrix, X.flow_summary(packets))
    return matrix


def enrich_watchlist(spark: SparkSession, data_dir: str, only_listed: bool = True) -> DataFrame:
    """Five-tuple flows with the watch lists of either address attached."""
    cols = ["packet_id", "bytes", "src_ip", "dst_ip", "src_port", "dst_port", "ip_proto"]
    return X.enrich_watchlist(_packets(spark, data_dir, None, cols), read_table(spark, data_dir, "watchlist"), only_listed)


def flow_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement points that saw each five-tuple flow."""
    return X.flow_points(read_table(spark, data_dir, "packets"))  # a set of points: copies add nothing


def flow_table_export(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                      dimensions: Sequence[str] = ("conversations-bidirectional",), predicate: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Flow table with watch lists and points, exported as CSV with a header; returns the rows written."""
    rng = TimeRange.of(start, end)
    table = X.flow_table(_packets(spark, data_dir, rng, PACKET_COLUMNS, predicate), read_table(spark, data_dir, "watchlist"),
                         dimensions)
    return sinks.export_csv(spark, table, sinks.new_run_dir(spark, "flow_table_export", out_dir))


def approx_flow_count(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Estimated distinct five-tuple flows per point and hour."""
    rng = TimeRange.of(start, end)
    return X.approx_flow_count(read_table(spark, data_dir, "packets").where(rng.contains_ns()), rng)  # distinct: copies add nothing


# ---- talkers and rates -------------------------------------------------------------------------

_TALKER_COLS = ["packet_id", "ts_ns", "device", "mp", "bytes", "src_ip", "dst_ip", "src_port", "dst_port", "ip_proto"]


def top_n(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END, n: int = 10) -> DataFrame:
    """Leading source addresses per point by bytes, with shares and period totals."""
    rng = TimeRange.of(start, end)
    return X.top_n(_packets(spark, data_dir, rng, _TALKER_COLS), rng, n)


def top_n_series(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END, n: int = 10) -> DataFrame:
    """Hourly bit and packet rates of each point's leading source addresses."""
    rng = TimeRange.of(start, end)
    packets = _packets(spark, data_dir, rng, _TALKER_COLS)
    return X.top_n_series(packets, X.top_n(packets, rng, n), rng)


def approx_top_talkers(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                       n: int = 10, capacity: int = 1000) -> DataFrame:
    """Heavy-hitter source addresses per point from bounded per-partition summaries, with an error bound."""
    rng = TimeRange.of(start, end)
    return X.approx_top_talkers(_packets(spark, data_dir, rng, ["packet_id", "ts_ns", "device", "mp", "src_ip", "bytes"]),
                                n, capacity)


def peak_rates(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Highest one-second bit rate and largest one-millisecond burst per point."""
    rng = TimeRange.of(start, end)
    return X.peak_rates(_packets(spark, data_dir, rng, ["packet_id", "ts_ns", "device", "mp", "bytes"]))


def channel_summary(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                    channels: Sequence[str] | None = None) -> DataFrame:
    """Capacities, bytes, utilisation and monitoring attributes per channel and class."""
    rng = TimeRange.of(start, end)
    packets = _packets(spark, data_dir, rng, ["packet_id", "ts_ns", "device", "mp", "traffic_class", "bytes"])
    return X.channel_summary(read_table(spark, data_dir, "points"), packets, rng, channels)


# ---- packet exports ----------------------------------------------------------------------------

def filter_expression(spark: SparkSession, data_dir: str, predicate: str = "dst_port = 9001 AND bytes > 200") -> DataFrame:
    """Packets kept by a free-form SQL predicate (null counts as false)."""
    cols = ["packet_id", "ts_ns", "device", "mp", "src_ip", "dst_ip", "src_port", "dst_port", "bytes"]
    kept = read_table(spark, data_dir, "packets").where(F.expr(predicate))  # before copies go: copies are equal rows
    return clean_packets(kept.select(*cols))


def packet_export(spark: SparkSession, data_dir: str, mp: str = "quote-feed-x", start=EXPORT_DAY[0], end=EXPORT_DAY[1],
                  directions: Sequence[str] = ("request", "response"),
                  columns: Sequence[str] = ("packet_id", "ts_ns", "device", "direction", "src_ip", "dst_ip",
                                            "src_port", "dst_port", "bytes", "application"),
                  out_dir: str | None = None, compression: str | None = None) -> DataFrame:
    """Packets of one point and range, both or one direction, chosen columns, as CSV. ``mp`` is a
    point name (on any device) or ``device:name``."""
    rng = TimeRange.of(start, end)
    raw = read_table(spark, data_dir, "packets").where(point_filter([mp]) & F.col("direction").isin(list(directions)))
    rows = clean_packets(raw, rng).select(*columns)
    return sinks.export_csv(spark, rows, sinks.new_run_dir(spark, "packet_export", out_dir), compression)


def extract_capture(spark: SparkSession, data_dir: str, mps: Sequence[str] = ("ord-gw-a", "drop-copy"),
                    start=EXPORT_DAY[0], end=EXPORT_DAY[1], snap_length: int = 64, out_dir: str | None = None) -> DataFrame:
    """Packet bytes of some points (names, or ``device:name``) over a range, cut to a snap length
    (0 = uncut), in time order.

    Rows are range-partitioned on (ts_ns, packet_id) and written sorted, so every file holds one
    time slice in order and the files follow each other in time.
    """
    if not 0 <= snap_length <= 65535:
        raise ValueError("snap length must be between 0 and 65535")
    rng = TimeRange.of(start, end)
    raw = read_table(spark, data_dir, "packets").where(point_filter(list(mps)))
    captured = F.col("payload") if snap_length == 0 else F.substring(F.col("payload"), 1, snap_length)
    # Cut first, so that only the bytes kept are shuffled.
    rows = clean_packets(
        raw.select("packet_id", "ts_ns", "device", "mp", F.col("bytes").alias("orig_len"), captured.alias("captured")), rng)
    path = sinks.new_run_dir(spark, "extract_capture", out_dir)
    rows.orderBy("ts_ns", "packet_id").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---- messages ----------------------------------------------------------------------------------

def correlate_messages(spark: SparkSession, data_dir: str, tolerance_ns: int = NS_PER_S) -> DataFrame:
    """Each request with its first response (same point and correlation id) and the latency."""
    return R.correlate_messages(_messages(spark, data_dir), tolerance_ns)


def unanswered_requests(spark: SparkSession, data_dir: str, tolerance_ns: int = NS_PER_S) -> DataFrame:
    """Requests with a correlation id and no response within the tolerance, per point and session."""
    return R.unanswered_requests(R.correlate(_messages(spark, data_dir), tolerance_ns))


def message_latency_distribution(spark: SparkSession, data_dir: str, tolerance_ns: int = NS_PER_S,
                                 percents: Sequence[float] = (50, 99)) -> DataFrame:
    """Request-to-response latency distribution per point, protocol and request message type."""
    matched = R.correlate(_messages(spark, data_dir), tolerance_ns).where(F.col("latency_ns").isNotNull())
    out = distribution(matched, ["device", "mp", "protocol", "msg_type"], "latency_ns", percents)
    return out.select("device", "mp", "protocol", "msg_type", "n", "min", "mean", "max", *[percent_name(p) for p in percents])


def message_gaps(spark: SparkSession, data_dir: str, directions: Sequence[str] = ("request", "response")) -> DataFrame:
    """Sequence gaps per point, session and direction with the missing range."""
    return R.message_gaps(_messages(spark, data_dir), tuple(directions))


def session_service_report(spark: SparkSession, data_dir: str, tolerance_ns: int = NS_PER_S) -> DataFrame:
    """Daily service of each client session: messages, losses, unanswered requests, latency and its firm."""
    columns = [c for c in MESSAGE_KEYS if c not in ("protocol", "msg_type")]
    messages = sinks.reuse(_messages(spark, data_dir, columns=columns))
    return R.session_service(messages, read_table(spark, data_dir, "sessions"), tolerance_ns)


def trace_multihop(spark: SparkSession, data_dir: str, protocol: str = "ordx") -> DataFrame:
    """Every sighting of multi-point request correlation ids of a protocol, hop by hop."""
    messages = _messages(spark, data_dir)
    seeds = messages.where((F.col("protocol") == protocol) & (F.col("direction") == "request")).join(
        R.multipoint_ids(messages), "correlation_id", "left_semi"
    )
    return R.trace_multihop(messages, seeds)


def filter_messages(spark: SparkSession, data_dir: str,
                    flt: R.MessageFilter = R.MessageFilter("ordx", None, "sym", "^[A-D]")) -> DataFrame:
    """Messages matching protocol, optional type, field and value pattern."""
    return R.filter_messages(clean_messages(read_table(spark, data_dir, "messages").where(flt.predicate())), flt)


def message_export(spark: SparkSession, data_dir: str, mp: str = "ord-gw-a", start=DEFAULT_START, end=DEFAULT_END,
                   directions: Sequence[str] = ("request", "response"),
                   flt: R.MessageFilter | None = R.MessageFilter("ordx"), tolerance_ns: int = NS_PER_S,
                   out_dir: str | None = None, compression: str | None = "gzip") -> DataFrame:
    """Messages of one point (a name on every device, or ``device:name``) and range with direction and
    message filters, correlated, chosen columns, written as CSV (gzip by default); returns the rows
    read back."""
    rng = TimeRange.of(start, end)
    # Responses to requests near the end may arrive up to the tolerance later.
    window = TimeRange(rng.start_s, rng.end_s + -(-tolerance_ns // NS_PER_S))
    raw = read_table(spark, data_dir, "messages").where(point_filter([mp]))
    messages = clean_messages(raw, window)
    corr = R.correlate(messages.select(*MESSAGE_KEYS), tolerance_ns).select("packet_id", "message_index", "latency_ns")
    rows = messages.where(rng.contains_ns() & F.col("direction").isin(list(directions)))
    if flt is not None:
        rows = rows.where(flt.predicate())
    out = rows.join(corr, ["packet_id", "message_index"], "left").select(
        "packet_id", "message_index", "ts_ns", "device", "session", "direction", "msg_type", "seq", "correlation_id",
        F.try_element_at("fields", F.lit("sym")).alias("sym"), "latency_ns",
    )
    return sinks.export_csv(spark, out, sinks.new_run_dir(spark, "message_export", out_dir), compression)


def protocol_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message types and field names of each protocol seen in decoded messages."""
    return R.protocol_details(read_table(spark, data_dir, "messages"))  # sets of names: copies add nothing


# ---- catalogues --------------------------------------------------------------------------------

def list_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels and interfaces of each device with their classes."""
    return C.list_points(read_table(spark, data_dir, "points"))


def list_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each managed device with its point, sample and packet counts."""
    samples = clean_samples(read_table(spark, data_dir, "samples").select("id", "device"), None, keep_missing=True)
    packets = _packets(spark, data_dir, None, ["packet_id", "device"])
    return C.list_devices(read_table(spark, data_dir, "points"), samples, packets)


def list_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each application seen in traffic with packet and byte counts."""
    return C.list_applications(_packets(spark, data_dir, None, ["packet_id", "application", "bytes"]))


def list_protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message protocol with its message count and the points carrying it."""
    raw = read_table(spark, data_dir, "messages").select("packet_id", "message_index", "protocol", "mp")
    return C.list_protocols(clean_messages(raw))
