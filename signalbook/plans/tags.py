"""Tag roll-up jobs over ``samples`` and ``sessions``: each takes (spark, data_dir) plus parameters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbook.functions.labels import measure_label
from signalbook.functions.time import TimeRange
from signalbook.operators import tags as T
from signalbook.sources import sinks
from signalbook.sources.tables import clean_samples, read_table

DEFAULT_START = "2025-02-03"
DEFAULT_END = "2025-03-03"
ROLLUP_TAGS = ("region", "desk")


def _samples(spark, data_dir, rng) -> DataFrame:
    rng.check_five_minute()
    cols = ["id", "ts_ns", "session", "direction", "stat", "value"]
    return clean_samples(read_table(spark, data_dir, "samples").select(*cols), rng, keep_missing=True)


def tag_rollup(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
               tags: Sequence[str] = ROLLUP_TAGS) -> DataFrame:
    """Message totals and mean latency at every level of region, desk, session."""
    rng = TimeRange.of(start, end)
    out = T.tag_rollup(_samples(spark, data_dir, rng), read_table(spark, data_dir, "sessions"), tags)
    return out.select("level", *tags, "session", "msg_total", "latency_mean")


def sort_rollup(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                tags: Sequence[str] = ROLLUP_TAGS, measure: str = "msg_total") -> DataFrame:
    """The roll-up ordered among siblings by one measure, parents first."""
    rng = TimeRange.of(start, end)
    rolled = T.tag_rollup(_samples(spark, data_dir, rng), read_table(spark, data_dir, "sessions"), tags)
    keys = list(tags) + ["session"]
    return T.sort_rollup(rolled, keys, measure).select("position", "sibling_rank", "level", *keys, measure)


def filter_tags(spark: SparkSession, data_dir: str, predicates: Sequence[T.TagPredicate] = (
        T.TagPredicate("region", "isOneOf", ("EMEA", "AMER")),
        T.TagPredicate("desk", "isPresent"),
        T.TagPredicate("city", "doesNotContain", "York"))) -> DataFrame:
    """Sessions whose tags meet every predicate."""
    return T.filter_tags(read_table(spark, data_dir, "sessions"), predicates)


def filter_sessions(spark: SparkSession, data_dir: str,
                    predicate: T.TagPredicate = T.TagPredicate("session", "contains", "-OE-"),
                    device: str | None = "probe-n01") -> DataFrame:
    """Samples (once per id) whose session name meets a tag-style predicate, optionally on one device."""
    samples = read_table(spark, data_dir, "samples")
    if device is not None:
        samples = samples.where(F.col("device") == device)
    named = samples.where(F.col("session").isNotNull() & predicate.on_value(F.col("session")))
    return clean_samples(named, None, keep_missing=True).select(
        "id", "ts", "ts_ns", "device", "mp", "session", "direction", "stat", "value"
    )


@dataclass(frozen=True)
class TagView:
    """A saved tag view: ordered tags (sessions last), filters, the sort measure and the named period
    that it covers unless a start is given."""

    name: str
    tags: tuple[str, ...]
    filters: tuple[T.TagPredicate, ...] = ()
    sort_by: str = "msg_total"
    descending: bool = True
    measures: tuple[T.Measure, ...] = field(default=T.DEFAULT_MEASURES)
    period: str = "30d"


# Views known by name.
SAVED_VIEWS = {
    "desk-activity": TagView("desk-activity", ("region", "desk"), (T.TagPredicate("region", "isNot", "APAC"),)),
    "firm-latency": TagView("firm-latency", ("firm",), period="7d", sort_by="slow_requests", measures=(
        T.Measure("slow_requests", "latency_ns", "percentile", "request", 99.9),
        T.Measure("slow_responses", "latency_ns", "percentile", "response", 99.9),
        T.Measure("jitter", "jitter_ns", "max", "response"),
        T.Measure("requests", "msg_count", "sum", "request"))),
}


def _view(view: str | TagView, start, end) -> tuple[TagView, TimeRange]:
    """A saved or given view, and the range it covers: its own period up to ``end`` without a ``start``."""
    spec = view if isinstance(view, TagView) else SAVED_VIEWS[view]
    return spec, TimeRange.trailing(spec.period, end) if start is None else TimeRange.of(start, end)


def tag_view_report(spark: SparkSession, data_dir: str, view: str | TagView = "desk-activity",
                    start=DEFAULT_START, end=DEFAULT_END, out_dir: str | None = None) -> DataFrame:
    """Run a view, saved or given, and write the ordered roll-up as CSV with a header. Without a
    ``start`` it covers the view's own period up to ``end``."""
    spec, rng = _view(view, start, end)
    rolled = T.tag_rollup(_samples(spark, data_dir, rng), read_table(spark, data_dir, "sessions"), spec.tags,
                          spec.measures, spec.filters)
    keys = list(spec.tags) + ["session"]
    ordered = T.sort_rollup(rolled, keys, spec.sort_by, spec.descending).select(
        "position", "level", *keys, *[m.name for m in spec.measures]
    )
    return sinks.export_csv(spark, ordered.orderBy("position"), sinks.new_run_dir(spark, "tag_view_report", out_dir))


def tag_measure_report(spark: SparkSession, data_dir: str, view: str | TagView = "firm-latency",
                       start=None, end=DEFAULT_END, out_dir: str | None = None) -> DataFrame:
    """A view's measures for every group, scaled and under readable labels.

    Written as CSV with one labelled column per measure; returned as one row per group and measure.
    Values are divided by their statistic's factor. The range must fall on 5-minute boundaries.
    """
    spec, rng = _view(view, start, end)
    catalogue = read_table(spark, data_dir, "stat_defs").where(F.col("stat").isin([m.stat for m in spec.measures]))
    known = {r["stat"]: r for r in catalogue.select("stat", "factor", F.coalesce("custom_unit", "unit").alias("unit")).collect()}
    labels = {m.name: measure_label(m.stat, m.kind, m.direction, m.percent, known[m.stat]["unit"] if m.stat in known else None)
              for m in spec.measures}
    if len(set(labels.values())) < len(spec.measures):
        raise ValueError(f"view {spec.name!r} holds one measure twice")
    measures = [replace(m, factor=known[m.stat]["factor"] or 0 if m.stat in known else 0) for m in spec.measures]
    keys = [*spec.tags, "session"]
    rolled = T.tag_rollup(_samples(spark, data_dir, rng), read_table(spark, data_dir, "sessions"), spec.tags, measures, spec.filters)
    report = rolled.orderBy(*keys, "level").select("level", *keys, *[F.col(name).alias(label) for name, label in labels.items()])
    written = sinks.export_csv(spark, report, sinks.new_run_dir(spark, "tag_measure_report", out_dir))
    cells = [F.struct(F.lit(label).alias("measure"), F.col(f"`{label}`").alias("value")) for label in labels.values()]
    return written.select("level", *keys, F.explode(F.array(*cells)).alias("cell")).select("level", *keys, "cell.measure", "cell.value")
