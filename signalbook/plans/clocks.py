"""Clock quality jobs over ``clock_samples``: each takes (spark, data_dir) plus a range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbook.functions.time import TimeRange
from signalbook.operators import clocks as K
from signalbook.sources import sinks
from signalbook.sources.tables import clean_clock_samples, read_table

DEFAULT_START = "2025-02-03"
DEFAULT_END = "2025-03-03"


def _samples(spark, data_dir, rng) -> DataFrame:
    return clean_clock_samples(read_table(spark, data_dir, "clock_samples"), rng)


def clock_availability(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                       n_points: int = 20) -> DataFrame:
    """Availability averaged over 20 equal points of the range, per clock."""
    rng = TimeRange.of(start, end)
    return K.clock_availability(_samples(spark, data_dir, rng), rng, n_points)


def clock_max_deviation(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Largest absolute offset or adjustment per clock."""
    return K.clock_max_deviation(_samples(spark, data_dir, TimeRange.of(start, end)))


def clock_threshold_counts(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                           thresholds: Sequence[int] = K.DEFAULT_THRESHOLDS_NS) -> DataFrame:
    """Total and amount beyond each offset threshold per clock."""
    return K.clock_threshold_counts(_samples(spark, data_dir, TimeRange.of(start, end)), thresholds)


def clock_report(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                 thresholds: Sequence[int] = K.DEFAULT_THRESHOLDS_NS, out_dir: str | None = None) -> DataFrame:
    """Per clock: availability, maximum deviation and threshold amounts, written as CSV with a header
    plus a preamble (command, time, device, period). Returns the rows written."""
    rng = TimeRange.of(start, end)
    report = K.clock_report(_samples(spark, data_dir, rng), rng, thresholds)
    path = sinks.new_run_dir(spark, "clock_report", out_dir)
    sinks.write_report_set(spark, path, {"clocks": report}, command="clock_report", skip_empty=False,
                           device="all", period_start=rng.start_s, period_end=rng.end_s)
    return sinks.read_rendered_csv(spark, f"{path}/clocks", report.schema)


def clock_log(spark: SparkSession, data_dir: str, device: str = "probe-n01", start="2025-02-10",
              end="2025-02-12") -> DataFrame:
    """Every sample of one device's clocks over a range, duplicates kept, in time order."""
    rng = TimeRange.of(start, end)
    rows = read_table(spark, data_dir, "clock_samples").where((F.col("device") == device) & rng.contains_ns())
    return K.clock_log(rows)
