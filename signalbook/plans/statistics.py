"""Statistics jobs over ``samples`` and ``stat_defs``: each takes (spark, data_dir) plus parameters.

The default range is the four weeks from 2025-02-03 UTC; every job accepts ``start`` and ``end``
(ISO dates or datetimes, UTC) and reads only that range from Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbook.functions.time import TimeRange, auto_width, check_width
from signalbook.operators import requests as Q
from signalbook.operators import series as S
from signalbook.sources import sinks
from signalbook.sources.tables import clean_samples, read_table, value_present

DEFAULT_START = "2025-02-03"
DEFAULT_END = "2025-03-03"

# Standard statistics in the order reports list them.
STANDARD_STATS = (
    "latency_ns", "jitter_ns", "bytes", "packets", "msg_count", "queue_depth", "cpu_pct",
    "fill_ratio", "reject_count", "gap_events", "book_delay_us",
)


def _samples(spark, data_dir, rng, keep_missing=False) -> DataFrame:
    return clean_samples(read_table(spark, data_dir, "samples"), rng, keep_missing=keep_missing)


def _present_samples(spark, data_dir, rng) -> DataFrame:
    """Samples in range with a present value, copies not yet removed: exact distributions count
    each id once inside their own aggregation, and copies change no distinct count, minimum or
    maximum. That saves a shuffle on the id."""
    return read_table(spark, data_dir, "samples").where(rng.contains_ns() & value_present())


def _stat_defs(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "stat_defs")


def bucket_series(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                  width_s: int | None = None) -> DataFrame:
    """Sum of each statistic per point and bucket; the width defaults to the smallest multiple of
    5 minutes giving at most 300 buckets."""
    rng = TimeRange.of(start, end)
    width = check_width(width_s) if width_s else auto_width(rng)
    return S.bucket_series(_samples(spark, data_dir, rng, keep_missing=True), rng, width)


def fill_time_grid(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                   width_s: int = 3600) -> DataFrame:
    """Every statistic series on the full hourly grid from the range start."""
    rng = TimeRange.of(start, end)
    return S.fill_time_grid(_samples(spark, data_dir, rng), rng, width_s)


def align_statistics(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Latency and jitter means, byte and packet totals side by side per point and hour."""
    rng = TimeRange.of(start, end)
    means, totals = ("latency_ns", "jitter_ns"), ("bytes", "packets")
    # Copies are equal rows, so only the statistics shown need to be freed of them.
    shown = read_table(spark, data_dir, "samples").where(F.col("stat").isin(*means, *totals) & value_present())
    return S.align_statistics(clean_samples(shown, rng), rng, means=means, totals=totals)


def series_summary(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Min, mean, max and total of hourly series over their non-empty buckets."""
    rng = TimeRange.of(start, end)
    return S.series_summary(_samples(spark, data_dir, rng), rng)


def series_availability(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Share of hourly grid buckets with data, per series."""
    rng = TimeRange.of(start, end)
    return S.series_availability(_present_samples(spark, data_dir, rng), rng)


def coarse_series(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Daily series rebuilt from hourly counts and means, with the error bound."""
    rng = TimeRange.of(start, end)
    return S.coarse_series(_samples(spark, data_dir, rng, keep_missing=True), _stat_defs(spark, data_dir), rng)


def scalar_statistic(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One scaled value per point and statistic over the range."""
    rng = TimeRange.of(start, end)
    return S.scalar_statistic(_samples(spark, data_dir, rng, keep_missing=True), _stat_defs(spark, data_dir), rng)


def named_period_statistics(spark: SparkSession, data_dir: str, period: str | None = "24h",
                            as_of="2025-03-03T00:00:00") -> DataFrame:
    """Scalar statistics for a trailing named period (1h, 12h, 24h, 48h, 7d, 30d, 60d) ending at ``as_of``."""
    rng = TimeRange.trailing(period, as_of)
    return S.scalar_statistic(_samples(spark, data_dir, rng, keep_missing=True), _stat_defs(spark, data_dir), rng)


def answer_requests(spark: SparkSession, data_dir: str, requests: Sequence[tuple[int, str, str, str]] = Q.EXAMPLES) -> DataFrame:
    """Scalar statistics for a list of (number, points, start, end) as users type them, in one run; requests
    that cannot be used are reported with their error."""
    parsed = Q.parse_requests(spark.createDataFrame(list(requests), "request int, points string, start string, end string"))
    return Q.answer_requests(parsed, read_table(spark, data_dir, "samples"), _stat_defs(spark, data_dir))


def business_hours_statistics(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                              hours: S.BusinessHours = S.BusinessHours()) -> DataFrame:
    """Scalar statistics over samples falling in local business hours on chosen weekdays."""
    rng = TimeRange.of(start, end)
    samples = _samples(spark, data_dir, rng, keep_missing=True).where(hours.predicate("ts"))
    return S.scalar_statistic(samples, _stat_defs(spark, data_dir), rng)


def union_statistics(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Scalar statistics of every point in one row, one column per catalogued statistic."""
    rng = TimeRange.of(start, end)
    defs = _stat_defs(spark, data_dir)
    # The statistic catalogue is a small fixed dimension: its names become the column list, the
    # standard statistics first in their usual order, then any others as the catalogue lists them.
    listed = [r["stat"] for r in defs.select("stat").collect()]
    names = [s for s in STANDARD_STATS if s in listed] + [s for s in listed if s not in STANDARD_STATS]
    scalars = S.scalar_statistic(_samples(spark, data_dir, rng, keep_missing=True), defs, rng)
    return S.union_statistics(scalars, names)


def custom_statistics(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                      specs: Sequence[S.CustomStatistic] = S.DEFAULT_CUSTOM_STATISTICS) -> DataFrame:
    """User-defined count, total, min/mean/max and ratio statistics per point and hour."""
    rng = TimeRange.of(start, end)
    return S.custom_statistics(_samples(spark, data_dir, rng, keep_missing=True), rng, specs)


def distribution_series(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                        percents: Sequence[float] = (50, 90, 99)) -> DataFrame:
    """Exact hourly distributions (count, min, mean, max, percentiles) of distribution statistics."""
    rng = TimeRange.of(start, end)
    return S.distribution_series(_present_samples(spark, data_dir, rng), _stat_defs(spark, data_dir), rng, percents,
                                 id_col="id")


def approx_distribution_series(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                               percents: Sequence[float] = (50, 90, 99)) -> DataFrame:
    """Hourly distributions with sketch-based percentiles for very large inputs."""
    rng = TimeRange.of(start, end)
    return S.distribution_series(_samples(spark, data_dir, rng), _stat_defs(spark, data_dir), rng, percents,
                                 exact=False)


def distribution_summary(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                         percents: Sequence[float] = (50, 90, 99),
                         label: str = "session", predicate: str = "session IS NOT NULL") -> DataFrame:
    """Whole-range distributions per series, for all values and for those meeting a predicate."""
    rng = TimeRange.of(start, end)
    return S.distribution_summary(_present_samples(spark, data_dir, rng), _stat_defs(spark, data_dir), percents,
                                  labels=(("all", None), (label, predicate)), id_col="id")


def point_series(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                 n_points: int = 100, stat: str = "latency_ns") -> DataFrame:
    """A nanosecond range split into N equal points with statistics and percentiles per point."""
    rng = TimeRange.of(start, end)
    return S.point_series(_present_samples(spark, data_dir, rng), rng.start_ns, rng.end_ns, n_points, stat,
                          id_col="id")


def point_summary(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                  n_points: int = 100, stat: str = "latency_ns") -> DataFrame:
    """Least and greatest value of each N-point statistic."""
    return S.point_summary(point_series(spark, data_dir, start, end, n_points, stat))


def violation_series(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Milliseconds in violation per series and hour."""
    rng = TimeRange.of(start, end)
    return S.violation_series(_present_samples(spark, data_dir, rng), _stat_defs(spark, data_dir), rng)


def violation_summary(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Total violation time, share of the range and last violation per series."""
    rng = TimeRange.of(start, end)
    return S.violation_summary(_present_samples(spark, data_dir, rng), _stat_defs(spark, data_dir), rng)


def statistics_report(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                      width_s: int = 3600, out_dir: str | None = None, compression: str | None = "gzip") -> DataFrame:
    """Gap-filled series of every statistic at every point plus per-series summaries, written as a
    report set (gzip CSV with header, empty sections skipped, manifest with command, time, range and
    width). Returns the series table as written."""
    rng = TimeRange.of(start, end)
    samples = _samples(spark, data_dir, rng, keep_missing=True)
    # One aggregation of the samples, kept for both sections (a bounded table: series x buckets).
    buckets = sinks.reuse(S.report_buckets(samples, _stat_defs(spark, data_dir), rng, width_s))
    grid = S.grid_from_buckets(buckets, rng, width_s)
    summary = S.summary_from_buckets(buckets)
    path = sinks.new_run_dir(spark, "statistics_report", out_dir)
    written = sinks.write_report_set(
        spark, path, {"series": grid, "series_summary": summary}, command="statistics_report",
        compression=compression, empty_with={"series": buckets}, device="all", range_start=rng.start_s, range_end=rng.end_s, width_s=width_s,
    )
    if "series" not in written:
        return grid.limit(0)
    return sinks.read_rendered_csv(spark, written["series"], grid.schema)
