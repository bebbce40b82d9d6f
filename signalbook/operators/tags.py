"""Session tags: predicates, roll-ups along an ordered tag list, and sibling ordering.

Samples are aggregated to one row per session before tags are attached, so the join and the
roll-up work on per-session partial sums rather than on raw samples.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbook.operators.percentiles import distribution_of_counts, percent_name
from signalbook.sources.sinks import reuse
from signalbook.sources.tables import scaled

NEGATIVE_OPS = {"isNot", "isNotOneOf", "isNotPresent", "doesNotContain"}


@dataclass(frozen=True)
class TagPredicate:
    """A predicate on one tag: is, isNot, isOneOf, isNotOneOf, isPresent, isNotPresent, contains,
    doesNotContain. Comparison is exact; negative predicates keep rows lacking the tag."""

    tag: str
    op: str
    value: str | Sequence[str] | None = None

    def column(self, tags: Column) -> Column:
        present = F.coalesce(F.map_contains_key(tags, F.lit(self.tag)), F.lit(False))
        v = F.try_element_at(tags, F.lit(self.tag))
        op = self.op
        if op == "isPresent":
            return present
        if op == "isNotPresent":
            return ~present
        if op in ("is", "isNot"):
            test = v == F.lit(self.value)
        elif op in ("isOneOf", "isNotOneOf"):
            test = v.isin(list(self.value or []))
        elif op in ("contains", "doesNotContain"):
            test = v.contains(F.lit(self.value))
        else:
            raise ValueError(f"unknown tag predicate {op!r}")
        test = present & F.coalesce(test, F.lit(False))
        return ~test if op in NEGATIVE_OPS else test

    def on_value(self, value: Column) -> Column:
        """The same predicate on a plain text column (a session name); null means absent."""
        return self.column(F.when(value.isNotNull(), F.create_map(F.lit(self.tag), value)))


def all_of(predicates: Sequence[TagPredicate], tags: Column) -> Column:
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p.column(tags)
    return cond


def filter_tags(sessions: DataFrame, predicates: Sequence[TagPredicate]) -> DataFrame:
    return sessions.where(all_of(predicates, F.col("tags"))).select("session", "device", "tags")


@dataclass(frozen=True)
class Measure:
    """A roll-up measure: the ``sum``, ``mean``, ``min``, ``max`` or a ``percentile`` of one statistic's
    present values, in both directions or in one. ``percent`` is the nearest-rank percentile wanted, such
    as 99.9. With a ``factor`` the result is divided by it (0 leaves it unscaled)."""

    name: str
    stat: str
    kind: str
    direction: str | None = None  # request or response
    percent: float | None = None
    factor: int | None = None

    def __post_init__(self):
        if self.kind not in (*ADDITIVE, "percentile") or (self.kind == "percentile") != (self.percent is not None):
            raise ValueError(f"measure {self.name!r}: percentile needs a percent, {', '.join(ADDITIVE)} take none")

    def matches(self) -> Column:
        """Whether a sample counts towards this measure."""
        chosen = (F.col("stat") == self.stat) & F.col("value").isNotNull() & (F.col("value") != -1)
        return chosen if self.direction is None else chosen & (F.col("direction") == self.direction)


#: Measures whose partial results add up, with the aggregates that they keep of each session.
ADDITIVE = {"sum": {"s": F.sum}, "mean": {"s": F.sum, "n": F.count}, "min": {"s": F.min}, "max": {"s": F.max}}

DEFAULT_MEASURES = (Measure("msg_total", "msg_count", "sum"), Measure("latency_mean", "latency_ns", "mean"))


def session_partials(samples: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Per session: the mergeable partial aggregates of each measure."""
    aggs = [f(F.when(m.matches(), F.col("value"))).alias(f"_{m.name}_{part}") for m in measures for part, f in ADDITIVE[m.kind].items()]
    return samples.groupBy("session").agg(*aggs)


def _merged(measure: Measure) -> Column:
    """The measure of a group from its sessions' partial aggregates."""
    if measure.kind == "mean":
        n = F.sum(f"_{measure.name}_n")
        return F.when(n > 0, F.sum(f"_{measure.name}_s") / n)
    return ADDITIVE[measure.kind]["s"](f"_{measure.name}_s")


def tag_rollup(samples: DataFrame, sessions: DataFrame, tags: Sequence[str],
               measures: Sequence[Measure] = DEFAULT_MEASURES,
               predicates: Sequence[TagPredicate] = ()) -> DataFrame:
    """Measures at every level of the ordered tag list, sessions last, without a grand total.

    Level i groups by the first i tags (the session is the last level); deeper columns are null.
    A missing tag or unknown session is its own null group, told apart from a subtotal by the level.
    Percentiles are exact at every level: they come from the values themselves, not from the sessions'.
    """
    samples = samples.where(F.col("session").isNotNull())
    additive = [m for m in measures if m.kind in ADDITIVE]
    keyed = _tagged(session_partials(samples, additive) if additive else samples.select("session").distinct(),
                    sessions, tags, predicates)
    keys = list(tags) + ["session"]
    rolled = keyed.rollup(*keys).agg(*[_merged(m).alias(m.name) for m in additive], F.grouping_id().alias("_gid"))
    depth = len(keys)
    level = F.lit(depth) - sum((F.col("_gid").bitwiseAND(1 << i) > 0).cast("int") for i in range(depth))
    out = rolled.withColumn("level", level.cast("int")).where(F.col("level") > 0)
    ranked = [m for m in measures if m.kind == "percentile"]
    if ranked:
        counts = _tagged(_counts_by_stream(samples, ranked), sessions, tags, predicates)
        out = _join_null_safe(out, _level_percentiles(counts, keys, ranked), ["level", *keys], "left")
    shown = [F.col(m.name) if m.factor is None else scaled(F.col(m.name), F.lit(m.factor)).alias(m.name) for m in measures]
    return out.select("level", *keys, *shown)


def _tagged(rows: DataFrame, sessions: DataFrame, tags: Sequence[str], predicates: Sequence[TagPredicate]) -> DataFrame:
    """Rows that have a session, with its tags as columns, if the tags meet every predicate."""
    tagged = rows.join(sessions.select("session", "tags"), "session", "left")
    if predicates:
        tagged = tagged.where(all_of(predicates, F.coalesce(F.col("tags"), F.create_map().cast("map<string,string>"))))
    cols = [F.try_element_at(F.col("tags"), F.lit(t)).alias(t) for t in tags]
    return tagged.select(*cols, "session", *[c for c in rows.columns if c != "session"])


def _streams(measures: Sequence[Measure]) -> list[tuple[str, str | None]]:
    return list(dict.fromkeys((m.stat, m.direction) for m in measures))


def _counts_by_stream(samples: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """How often each session saw each value of the (statistic, direction) pairs that the measures rank."""
    first = {stream: next(m for m in measures if (m.stat, m.direction) == stream) for stream in _streams(measures)}
    hit = F.array_compact(F.array(*[F.when(m.matches(), F.lit(i)) for i, m in enumerate(first.values())]))
    return samples.select("session", "value", F.explode(hit).alias("stream")).groupBy("session", "stream", "value").agg(
        F.count(F.lit(1)).alias("_c"))


def _level_percentiles(counts: DataFrame, keys: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """All percentile measures for each group of every level, from one set of value counts."""
    levels = [
        F.struct(F.lit(n).alias("level"), *[(F.col(k) if i < n else F.lit(None).cast("string")).alias(k)
                                            for i, k in enumerate(keys)])
        for n in range(1, len(keys) + 1)
    ]
    per_level = counts.select("stream", "value", "_c", F.explode(F.array(*levels)).alias("_group")).select(
        "stream", "value", "_c", "_group.*")
    found = distribution_of_counts(per_level, ["level", *keys, "stream"], "value", sorted({m.percent for m in measures}))
    streams = _streams(measures)
    return found.groupBy("level", *keys).agg(*[
        F.max(F.when(F.col("stream") == streams.index((m.stat, m.direction)), F.col(percent_name(m.percent)))).alias(m.name)
        for m in measures])


def sort_rollup(rollup: DataFrame, keys: Sequence[str], measure: str, descending: bool = True) -> DataFrame:
    """Sibling rank by one measure (nulls last, ties by group value ascending, null last) and the
    depth-first position of every row: a parent, then its children in sibling order.

    Positions come from subtree sizes: a node's position is its parent's plus one plus the sizes
    of its earlier siblings, computed level by level with windows over sibling sets only.
    """
    keys = list(keys)
    depth = len(keys)
    rollup = reuse(rollup)
    by_level = []
    for lvl in range(1, depth + 1):
        parent = keys[: lvl - 1]
        me = keys[lvl - 1]
        rows = rollup.where(F.col("level") == lvl)
        order = F.desc_nulls_last(measure) if descending else F.asc_nulls_last(measure)
        w = Window.partitionBy(*parent) if parent else Window.partitionBy()
        rows = rows.withColumn("sibling_rank", F.row_number().over(w.orderBy(order, F.asc_nulls_last(me))).cast("int"))
        by_level.append(rows)
    # Subtree sizes, deepest level first: size = 1 + sum of children's sizes.
    sizes = [None] * (depth + 1)
    sizes[depth] = by_level[depth - 1].withColumn("_size", F.lit(1).cast("long"))
    for lvl in range(depth - 1, 0, -1):
        child = sizes[lvl + 1]
        parent_keys = keys[:lvl]
        child_sum = child.groupBy(*parent_keys).agg(F.sum("_size").alias("_cs"))
        rows = _join_null_safe(by_level[lvl - 1], child_sum, parent_keys, "left")
        sizes[lvl] = rows.withColumn("_size", F.lit(1) + F.coalesce(F.col("_cs"), F.lit(0))).drop("_cs")
    # Positions, top level first.
    positioned = None
    prev = None
    for lvl in range(1, depth + 1):
        parent = keys[: lvl - 1]
        rows = sizes[lvl]
        w = (Window.partitionBy(*parent) if parent else Window.partitionBy()).orderBy("sibling_rank")
        before = F.coalesce(F.sum("_size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        rows = rows.withColumn("_offset", before)
        if prev is None:
            rows = rows.withColumn("position", F.col("_offset") + F.lit(1))
        else:
            parent_pos = prev.select(*parent, F.col("position").alias("_ppos"))
            rows = _join_null_safe(rows, parent_pos, parent, "inner").withColumn(
                "position", F.col("_ppos") + F.lit(1) + F.col("_offset")
            ).drop("_ppos")
        rows = rows.drop("_offset")
        prev = rows.select(*keys[:lvl], "position")
        part = rows.select("position", "sibling_rank", "level", *keys, *[c for c in rollup.columns if c not in keys and c != "level"])
        positioned = part if positioned is None else positioned.unionByName(part)
    return positioned.withColumn("position", F.col("position").cast("long"))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    if not keys:
        raise ValueError("a null-safe join needs at least one key")
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
