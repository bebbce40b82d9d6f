"""Clock quality: availability over equal points, maximum deviation and time beyond thresholds.

Inputs are clock samples in range with identical rows counted once
(:func:`signalbook.sources.tables.clean_clock_samples`). A clock is (device, clock).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbook.functions.time import TimeRange, point_index

CLOCK = ["device", "clock"]
DEFAULT_THRESHOLDS_NS = (1000, 5000, 25000)


def _deviation(hi: Column, lo: Column) -> Column:
    return F.greatest(F.abs(hi), F.abs(lo)).alias("max_deviation_ns")


def _beyond(thresholds: Sequence[int]) -> dict[str, Column]:
    """What a sample adds to the total and to each threshold: 1 on adjustment clocks, its covered time otherwise."""
    weight = F.when(F.col("clock_type") == "adjustment", F.lit(1)).otherwise(F.col("duration_ns")).cast("long")
    seen = F.col("offset_ns").isNotNull()
    return {"total": F.when(seen, weight), **{f"over_{t}": F.when(seen & (F.abs("offset_ns") > t), weight) for t in thresholds}}


def _sum_or_zero(value: Column | str, name: str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name)


def _available_share() -> Column:
    return F.lit(100.0) * F.count(F.when(F.col("available") == F.lit(True), F.lit(1))) / F.count(F.lit(1))


def clock_availability(samples: DataFrame, rng: TimeRange, n_points: int = 20) -> DataFrame:
    """Sum over N equal points of 100 * available / all samples, divided by N; empty points count 0."""
    k = point_index(rng.start_ns, rng.end_ns, n_points)
    per_point = samples.groupBy(*CLOCK, k.alias("_k")).agg(_available_share().alias("_a"))
    return per_point.groupBy(*CLOCK).agg((F.sum("_a") / F.lit(float(n_points))).alias("availability_pct"))


def clock_max_deviation(samples: DataFrame) -> DataFrame:
    """Larger of |max offset| and |min offset|, skipping null offsets."""
    out = samples.groupBy(*CLOCK).agg(F.max("offset_ns").alias("_hi"), F.min("offset_ns").alias("_lo"))
    return out.select(*CLOCK, _deviation(F.col("_hi"), F.col("_lo")))


def clock_threshold_counts(samples: DataFrame, thresholds: Sequence[int] = DEFAULT_THRESHOLDS_NS) -> DataFrame:
    """Total and amount beyond each threshold: counts for adjustment clocks, covered time otherwise."""
    return samples.groupBy(*CLOCK).agg(*[_sum_or_zero(value, name) for name, value in _beyond(thresholds).items()])


def clock_report(samples: DataFrame, rng: TimeRange, thresholds: Sequence[int] = DEFAULT_THRESHOLDS_NS,
                 n_points: int = 20) -> DataFrame:
    """Availability, maximum deviation and threshold amounts per clock in one table.

    The samples are aggregated once per clock and point of the range, these rows once per clock.
    """
    k = point_index(rng.start_ns, rng.end_ns, n_points)
    beyond = _beyond(thresholds)
    per_point = samples.groupBy(*CLOCK, k.alias("_k")).agg(
        _available_share().alias("_a"), F.min("clock_type").alias("clock_type"), F.max("offset_ns").alias("_hi"), F.min("offset_ns").alias("_lo"),
        *[F.sum(value).alias(name) for name, value in beyond.items()])
    return per_point.groupBy(*CLOCK).agg(
        F.min("clock_type").alias("clock_type"), (F.sum("_a") / F.lit(float(n_points))).alias("availability_pct"),
        _deviation(F.max("_hi"), F.min("_lo")), *[_sum_or_zero(name, name) for name in beyond])


def clock_log(samples: DataFrame) -> DataFrame:
    """Samples in ts_ns order, then clock."""
    return samples.select(
        "device", "clock", "clock_type", "sample_type", "ts_ns", "offset_ns", "duration_ns", "available"
    ).orderBy("ts_ns", "clock")
