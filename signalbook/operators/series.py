"""Statistic time series: buckets, grids, distributions, scalars and violations.

Inputs are cleaned samples (see :func:`signalbook.sources.tables.clean_samples`): one row per
id, ``value`` raw and unscaled. A series is (device, mp, stat). Bucket ``i`` of width ``w`` holds
``start + i*w <= ts < start + (i+1)*w`` on ``ts_ns``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbook.functions.time import (
    NS_PER_S,
    TimeRange,
    bucket_index,
    bucket_start,
    idiv,
    point_index,
    point_start_ns,
)
from signalbook.operators.percentiles import approx_distribution, distribution, percent_name
from signalbook.sources.tables import scaled, value_present

SERIES = ["device", "mp", "stat"]
HOUR = 3600


def _present_value() -> Column:
    return F.when(value_present(), F.col("value"))


def bucket_series(samples: DataFrame, rng: TimeRange, width_s: int) -> DataFrame:
    """Sum and count of present values per series and bucket; buckets with only missing values keep n = 0.

    ``samples`` keeps missing values here so that such buckets still appear.
    """
    idx = bucket_index(rng, width_s)
    agg = samples.groupBy(*SERIES, idx.alias("_i")).agg(
        F.sum(_present_value()).alias("total"), F.count(_present_value()).alias("n")
    )
    return agg.select(*SERIES, bucket_start(rng, width_s, F.col("_i")).alias("bucket_start"), "total", "n")


def bucket_totals(samples: DataFrame, rng: TimeRange, width_s: int) -> DataFrame:
    """Per series and bucket index: sum, count, min, max of present values (present values only)."""
    return samples.groupBy(*SERIES, bucket_index(rng, width_s).alias("bucket_index")).agg(
        F.sum("value").alias("total"),
        F.count("value").alias("n"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def _spread_series(per_series: DataFrame) -> DataFrame:
    """Series spread over the session's shuffle partition count before their grids are generated.

    A per-series table is small, so adaptive execution would pack it into very few partitions; the
    grid then multiplies each row by the number of buckets inside those few tasks. A round-robin
    shuffle of the small table to a fixed count (neither merged with the aggregation's shuffle on
    the series keys nor coalesced) keeps the generated rows and their writing spread out.
    """
    n = int(per_series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return per_series.repartition(n)


def _bucket_map(n: int, value: Column) -> Column:
    """Values by bucket index for the grid's ``n`` whole buckets. A series that has values only in a
    partial last bucket keeps an empty map, and so its place in the grid."""
    entry = F.when(F.col("bucket_index") < F.lit(n), F.struct("bucket_index", value.alias("value")))
    return F.map_from_entries(F.collect_list(entry))


def fill_time_grid(samples: DataFrame, rng: TimeRange, width_s: int = HOUR) -> DataFrame:
    """Every series on the full grid of floor(range / width) buckets; empty buckets have a null total.

    The grid is generated per series from a bounded map of its bucket totals (at most one entry per
    grid bucket), so no join and no cross product is needed.
    """
    n = rng.grid_size(width_s)
    per_series = _spread_series(bucket_totals(samples, rng, width_s).groupBy(*SERIES).agg(
        _bucket_map(n, F.col("total")).alias("_m")
    ))
    grid = per_series.select(
        *SERIES, "_m", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("bucket_index")
    )
    return grid.select(
        *SERIES,
        F.col("bucket_index").cast("int").alias("bucket_index"),
        bucket_start(rng, width_s, F.col("bucket_index")).alias("bucket_start"),
        F.try_element_at(F.col("_m"), F.col("bucket_index")).alias("total"),
    )


def report_buckets(samples: DataFrame, stat_defs: DataFrame, rng: TimeRange, width_s: int = HOUR) -> DataFrame:
    """Per series and bucket index: the stat's reducer over present values (``_raw``), its factor
    (``_f``) and the present-value total. One pass over the samples feeds both the value grid and
    the series summary; the result has one row per series and bucket, whatever the sample count."""
    with_def = samples.join(stat_defs.select("stat", "reducer", "factor"), "stat", "left").withColumn(
        "_pv", _present_value()
    )
    return with_def.groupBy(*SERIES, bucket_index(rng, width_s).alias("bucket_index")).agg(
        _reduce(F.first("reducer"), "_pv").alias("_raw"), F.first("factor").alias("_f"),
        F.sum("_pv").alias("total"),
    )


def grid_from_buckets(buckets: DataFrame, rng: TimeRange, width_s: int = HOUR) -> DataFrame:
    """Full grid of reduced, scaled values from :func:`report_buckets`; empty buckets are null."""
    n = rng.grid_size(width_s)
    per_series = _spread_series(buckets.groupBy(*SERIES).agg(
        _bucket_map(n, scaled(F.col("_raw"), F.col("_f"))).alias("_m")
    ))
    grid = per_series.select(*SERIES, "_m", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_i"))
    return grid.select(
        *SERIES,
        bucket_start(rng, width_s, F.col("_i")).alias("bucket_start"),
        F.try_element_at(F.col("_m"), F.col("_i")).alias("value"),
    )


def grid_values(samples: DataFrame, stat_defs: DataFrame, rng: TimeRange, width_s: int = HOUR) -> DataFrame:
    """Grid of reduced, scaled values: the stat's reducer over the bucket's present values, divided by
    its factor. ``samples`` may keep missing values; every series with a sample gets a full grid."""
    return grid_from_buckets(report_buckets(samples, stat_defs, rng, width_s), rng, width_s)


def summary_from_buckets(buckets: DataFrame) -> DataFrame:
    """:func:`series_summary` from :func:`report_buckets` (buckets without a present value skipped)."""
    totals = buckets.where(F.col("total").isNotNull())
    return totals.groupBy(*SERIES).agg(
        F.count("total").alias("n_buckets"),
        F.min("total").alias("min_total"),
        F.avg("total").alias("mean_total"),
        F.max("total").alias("max_total"),
        F.sum("total").alias("total"),
    )


def _reduce(reducer: Column, value: str) -> Column:
    """Reducer named in stat_defs: sum, max, or mean for mean, ratio and distribution."""
    v = F.col(value)
    return (
        F.when(reducer == "sum", F.sum(v).cast("double"))
        .when(reducer == "max", F.max(v).cast("double"))
        .when(reducer.isin("mean", "ratio", "distribution"), F.avg(v))
    )


def align_statistics(
    samples: DataFrame, rng: TimeRange, width_s: int = HOUR,
    means: Sequence[str] = ("latency_ns", "jitter_ns"), totals: Sequence[str] = ("bytes", "packets"),
) -> DataFrame:
    """Several statistics side by side per point and bucket: ``<stat>_mean`` and ``<stat>_total`` columns."""
    stats = list(means) + list(totals)
    df = samples.where(F.col("stat").isin(stats))
    idx = bucket_index(rng, width_s)
    aggs = [F.avg(F.when(F.col("stat") == s, F.col("value"))).alias(f"{s}_mean") for s in means]
    aggs += [F.sum(F.when(F.col("stat") == s, F.col("value"))).alias(f"{s}_total") for s in totals]
    out = df.groupBy("device", "mp", idx.alias("_i")).agg(*aggs)
    return out.select(
        "device", "mp", bucket_start(rng, width_s, F.col("_i")).alias("bucket_start"),
        *[f"{s}_mean" for s in means], *[f"{s}_total" for s in totals],
    )


def series_summary(samples: DataFrame, rng: TimeRange, width_s: int = HOUR) -> DataFrame:
    """Min, mean, max and total of each series' bucket totals over its non-empty buckets."""
    totals = bucket_totals(samples, rng, width_s)
    return totals.groupBy(*SERIES).agg(
        F.count("total").alias("n_buckets"),
        F.min("total").alias("min_total"),
        F.avg("total").alias("mean_total"),
        F.max("total").alias("max_total"),
        F.sum("total").alias("total"),
    )


def series_availability(samples: DataFrame, rng: TimeRange, width_s: int = HOUR) -> DataFrame:
    """Share of the grid's buckets holding a present value, per series."""
    n = rng.grid_size(width_s)
    idx = bucket_index(rng, width_s)
    whole = F.when(idx < F.lit(n), idx)
    out = samples.groupBy(*SERIES).agg(F.countDistinct(whole).alias("buckets_with_data"))
    return out.select(
        *SERIES, "buckets_with_data",
        (F.lit(100.0) * F.col("buckets_with_data") / F.lit(float(n))).alias("availability_pct"),
    )


def coarse_series(samples_all: DataFrame, stat_defs: DataFrame, rng: TimeRange, width_s: int = HOUR) -> DataFrame:
    """Daily series rebuilt from hourly count and mean, with error ceil(max hourly count / 2) / factor.

    ``samples_all`` keeps missing values: a day whose samples are all missing has count 0 and a
    null value. Series are those with at least one present value.
    """
    hourly = samples_all.groupBy(*SERIES, bucket_index(rng, width_s).alias("_i")).agg(
        F.count(_present_value()).alias("_n"),
        F.avg(_present_value()).alias("_mean"),
        F.min(_present_value()).alias("_min"),
        F.max(_present_value()).alias("_max"),
    )
    hourly = hourly.withColumn("day", F.to_date(bucket_start(rng, width_s, F.col("_i"))))
    daily = hourly.groupBy(*SERIES, "day").agg(
        F.sum("_n").alias("count"),
        F.try_divide(F.sum(F.col("_n") * F.col("_mean")), F.sum("_n")).alias("mean"),
        F.min("_min").alias("min"),
        F.max("_max").alias("max"),
        F.max("_n").alias("_peak"),
    )
    bound = daily.groupBy(*SERIES).agg(F.max("_peak").alias("_peak_all"))
    out = daily.join(bound.where(F.col("_peak_all") > 0), SERIES).join(
        stat_defs.select("stat", "factor"), "stat", "left"
    )
    factor = F.when(F.col("factor").isNull() | (F.col("factor") == 0), F.lit(1)).otherwise(F.col("factor"))
    return out.select(
        *SERIES, "day", "count", "min", "mean", "max",
        F.when(F.col("count") > 0, F.col("count") * F.col("mean") / factor).alias("value"),
        (F.ceil(F.col("_peak_all") / F.lit(2.0)) / factor).alias("error"),
    )


def scalar_values(samples_all: DataFrame, stat_defs: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """One scaled value per group of ``keys`` (among them stat), reduced as stat_defs says, with its unit.

    ``samples_all`` keeps missing values so that a group with samples but no value shows null.
    """
    defs = stat_defs.select("stat", "reducer", "factor", F.coalesce("custom_unit", "unit").alias("unit"))
    per = samples_all.groupBy(*keys).agg(
        F.sum(_present_value()).alias("_sum"),
        F.max(_present_value()).alias("_max"),
        F.avg(_present_value()).alias("_mean"),
    )
    out = per.join(defs, "stat", "left")
    raw = (
        F.when(F.col("reducer") == "sum", F.col("_sum").cast("double"))
        .when(F.col("reducer") == "max", F.col("_max").cast("double"))
        .when(F.col("reducer").isin("mean", "ratio", "distribution"), F.col("_mean"))
    )
    return out.select(*keys, scaled(raw, F.col("factor")).alias("value"), "unit")


def scalar_statistic(samples_all: DataFrame, stat_defs: DataFrame, rng: TimeRange) -> DataFrame:
    """:func:`scalar_values` of every series over the range."""
    return scalar_values(samples_all, stat_defs).select(
        "*",
        F.timestamp_seconds(F.lit(rng.start_s)).alias("period_start"),
        F.timestamp_seconds(F.lit(rng.end_s)).alias("period_end"),
    )


def union_statistics(scalars: DataFrame, stat_names: Sequence[str]) -> DataFrame:
    """Scalar values of all points in one row each, one column per statistic, absent ones null."""
    wide = scalars.groupBy("device", "mp").pivot("stat", list(stat_names)).agg(F.first("value"))
    return wide.select("device", "mp", *[F.col(f"`{s}`").cast("double").alias(s) for s in stat_names])


@dataclass(frozen=True)
class CustomStatistic:
    """A user-defined statistic evaluated per point and bucket.

    kind ``count``: number of ``stat`` values meeting ``predicate``; ``total``: their sum;
    ``minmeanmax``: three columns ``<name>_min``, ``_mean``, ``_max``; ``ratio``: sum of ``stat``
    divided by the sum of ``denominator`` (null when that is 0 or null).
    """

    name: str
    kind: str
    stat: str
    predicate: str | None = None
    denominator: str | None = None


DEFAULT_CUSTOM_STATISTICS = (
    CustomStatistic("slow_orders", "count", "latency_ns", predicate="value > 1000000"),
    CustomStatistic("reject_total", "total", "reject_count"),
    CustomStatistic("book_delay", "minmeanmax", "book_delay_us"),
    CustomStatistic("fill_per_msg", "ratio", "fill_ratio", denominator="msg_count"),
)


def _custom_columns(spec: CustomStatistic) -> list[Column]:
    cond = F.col("stat") == spec.stat
    if spec.predicate:
        cond = cond & F.expr(spec.predicate)
    vals = F.when(cond & value_present(), F.col("value"))
    if spec.kind == "count":
        return [F.count(vals).alias(spec.name)]
    if spec.kind == "total":
        return [F.sum(vals).alias(spec.name)]
    if spec.kind == "minmeanmax":
        return [F.min(vals).alias(f"{spec.name}_min"), F.avg(vals).alias(f"{spec.name}_mean"),
                F.max(vals).alias(f"{spec.name}_max")]
    if spec.kind == "ratio":
        den = F.sum(F.when((F.col("stat") == spec.denominator) & value_present(), F.col("value")))
        return [F.try_divide(F.sum(vals).cast("double"), F.when(den != 0, den).cast("double")).alias(spec.name)]
    raise ValueError(f"unknown custom statistic kind {spec.kind!r}")


def custom_statistics(
    samples_all: DataFrame, rng: TimeRange, specs: Sequence[CustomStatistic] = DEFAULT_CUSTOM_STATISTICS,
    width_s: int = HOUR,
) -> DataFrame:
    """User-defined statistics per point and bucket, for every bucket with any sample."""
    aggs = [c for spec in specs for c in _custom_columns(spec)]
    out = samples_all.groupBy("device", "mp", bucket_index(rng, width_s).alias("_i")).agg(*aggs)
    names = [c for c in out.columns if c not in ("device", "mp", "_i")]
    return out.select("device", "mp", bucket_start(rng, width_s, F.col("_i")).alias("bucket_start"), *names)


def distribution_stats(stat_defs: DataFrame) -> DataFrame:
    return stat_defs.where(F.col("reducer") == "distribution").select("stat")


def distribution_series(
    samples: DataFrame, stat_defs: DataFrame, rng: TimeRange, percents: Sequence[float] = (50, 90, 99),
    width_s: int = HOUR, exact: bool = True, id_col: str | None = None,
) -> DataFrame:
    """Count, min, mean, max and nearest-rank percentiles per series and bucket for distribution stats.

    With ``id_col`` the samples may still hold copies (rows repeating an id); each id counts once.
    The approximate form needs samples without copies."""
    df = samples.join(distribution_stats(stat_defs), "stat", "left_semi").withColumn(
        "_i", bucket_index(rng, width_s)
    )
    keys = SERIES + ["_i"]
    if exact:
        out = distribution(df, keys, "value", percents, id_col=id_col)
    else:
        out = approx_distribution(df, keys, "value", percents)
    return out.select(
        *SERIES, bucket_start(rng, width_s, F.col("_i")).alias("bucket_start"),
        "n", "min", "mean", "max", *[percent_name(p) for p in percents],
    )


def distribution_summary(
    samples: DataFrame, stat_defs: DataFrame, percents: Sequence[float] = (50, 90, 99),
    labels: Sequence[tuple[str, str | None]] = (("all", None), ("session", "session IS NOT NULL")),
    id_col: str | None = None,
) -> DataFrame:
    """Whole-range distribution per series, once per label; a label's predicate restricts its rows."""
    df = samples.join(distribution_stats(stat_defs), "stat", "left_semi")
    met = F.array_compact(F.array(*[F.when(F.lit(True) if p is None else F.expr(p), F.lit(label)) for label, p in labels]))
    labelled = df.withColumn("label", F.explode(met))
    out = distribution(labelled, SERIES + ["label"], "value", percents, id_col=id_col)
    return out.select(*SERIES, "label", "n", "min", "mean", "max", *[percent_name(p) for p in percents])


def point_series(
    samples: DataFrame, start_ns: int, end_ns: int, n_points: int = 100, stat: str = "latency_ns",
    percents: Sequence[float] = (50, 99), id_col: str | None = None,
) -> DataFrame:
    """N equal points over [a, b) in ns, with n, min, mean, max and percentiles per point."""
    df = samples.where((F.col("stat") == stat) & (F.col("ts_ns") >= start_ns) & (F.col("ts_ns") < end_ns))
    df = df.withColumn("k", point_index(start_ns, end_ns, n_points))
    out = distribution(df, ["device", "mp", "k"], "value", percents, id_col=id_col)
    return out.select(
        "device", "mp", F.col("k").cast("int").alias("k"),
        point_start_ns(start_ns, end_ns, n_points, F.col("k")).alias("point_start_ns"),
        "n", "min", "mean", "max", *[percent_name(p) for p in percents],
    )


def point_summary(points: DataFrame, measures: Sequence[str] = ("n", "min", "mean", "max", "p50", "p99")) -> DataFrame:
    """Least and greatest value of each point-series column across the points of a (device, mp)."""
    long = points.select(
        "device", "mp",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])).alias("_m"),
    ).select("device", "mp", "_m.measure", "_m.v")
    return long.groupBy("device", "mp", "measure").agg(F.min("v").alias("low"), F.max("v").alias("high"))


def _violations(samples: DataFrame, stat_defs: DataFrame) -> DataFrame:
    th = stat_defs.where(F.col("threshold").isNotNull()).select("stat", "threshold")
    return samples.join(th, "stat").where(F.col("value") > F.col("threshold")).withColumn(
        "_slot", idiv(F.col("ts_ns"), NS_PER_S)
    )


def violation_series(samples: DataFrame, stat_defs: DataFrame, rng: TimeRange, width_s: int = HOUR) -> DataFrame:
    """Milliseconds in violation per series and bucket: 1000 x distinct one-second slots above threshold."""
    v = _violations(samples, stat_defs)
    out = v.groupBy(*SERIES, bucket_index(rng, width_s).alias("_i")).agg(F.countDistinct("_slot").alias("_s"))
    return out.select(
        *SERIES, bucket_start(rng, width_s, F.col("_i")).alias("bucket_start"),
        (F.col("_s") * F.lit(1000)).cast("long").alias("violation_ms"),
    )


def violation_summary(samples: DataFrame, stat_defs: DataFrame, rng: TimeRange) -> DataFrame:
    """Total violation time, its share of the range, and the last violating sample per series."""
    v = _violations(samples, stat_defs)
    out = v.groupBy(*SERIES).agg(
        F.countDistinct("_slot").alias("_s"),
        F.max_by(F.struct("ts_ns", "value"), F.struct("ts_ns", "id")).alias("_last"),
    )
    return out.select(
        *SERIES,
        (F.col("_s") * F.lit(1000)).cast("long").alias("total_ms"),
        (F.lit(100.0) * F.col("_s") * F.lit(1000) / F.lit(float(rng.seconds * 1000))).alias("share_pct"),
        F.col("_last.ts_ns").alias("last_ts_ns"),
        F.col("_last.value").alias("last_value"),
    )


@dataclass(frozen=True)
class BusinessHours:
    """Weekdays (1 = Monday .. 7 = Sunday) between local start and end times of day in a zone."""

    zone: str = "Europe/London"
    weekdays: tuple[int, ...] = (1, 2, 3, 4, 5)
    start: str = "08:00"
    end: str = "18:00"

    @staticmethod
    def _seconds(hhmm: str) -> int:
        h, m = hhmm.split(":")[:2]
        return int(h) * 3600 + int(m) * 60

    def predicate(self, ts: str = "ts") -> Column:
        local = F.from_utc_timestamp(F.col(ts), self.zone)
        iso_day = (F.dayofweek(local) + F.lit(5)) % F.lit(7) + F.lit(1)
        tod = F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local)
        return iso_day.isin(list(self.weekdays)) & (tod >= self._seconds(self.start)) & (tod < self._seconds(self.end))
