"""Exact nearest-rank percentiles that never hold a whole group in one task.

The nearest-rank p-th percentile of n values is the smallest v with at least ceil(p * n / 100)
values <= v. ``percentile_disc`` gives the same answer but keeps every distinct value of a group
in one aggregation buffer, which fails when one point holds a third of the rows. Here instead:

1. count each distinct (group, value): partial aggregation, shuffled on the value too, so a hot
   group spreads over all tasks;
2. histogram those counts over an order-preserving log bucket of the value (at most ~8k buckets
   per group, whatever its size) and locate the bucket holding each target rank with a running
   sum over that small histogram;
3. rank only the distinct values inside the chosen buckets.

Ranks use integer arithmetic, so ``ceil`` is exact. Summary statistics (n, min, mean, max) come
from the histogram, so raw rows are aggregated only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbook.functions.time import idiv

# Sub-buckets per power of two: each log bucket spans about 1.1% of its values' magnitude.
LOG_STEPS = 64
# Tasks over which the rows of one value of one group spread while their ids are told apart.
VALUE_PARTS = 32


def log_bucket(value: Column) -> Column:
    """Monotone non-decreasing bucket of a signed integer value."""
    pos = F.floor(F.log2(value.cast("double") + F.lit(1.0)) * F.lit(LOG_STEPS))
    neg = -F.floor(F.log2(-value.cast("double")) * F.lit(LOG_STEPS)) - F.lit(1)
    return F.when(value >= 0, pos).otherwise(neg).cast("long")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys where a null key matches a null key (grouping treats null as its own group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = part if cond is None else cond & part
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def percent_name(percent: float) -> str:
    """Column of a percentile: p99, or p99_9 for 99.9."""
    return f"p{percent:g}".replace(".", "_")


def nearest_rank(percent: float, n: Column) -> Column:
    """Smallest rank that covers ``percent`` of ``n`` values, in whole numbers (99.9 is 999/1000)."""
    share = Fraction(str(percent)) / 100
    return idiv(n * F.lit(share.numerator) + F.lit(share.denominator - 1), share.denominator)


def value_counts(df: DataFrame, keys: Sequence[str], value: str, id_col: str | None = None) -> DataFrame:
    """(group, value) with its multiplicity ``_c``; the counts of one value may lie in several rows.

    With ``id_col``, rows repeating an id are copies of one record and count once. The rows are
    clustered on (group, value) and a share of the ids first, so the distinct count runs within that
    single shuffle (no separate shuffle on the id) and neither a hot group nor one value that fills
    most of it ends up in one task.
    """
    present = df.where(F.col(value).isNotNull())
    if id_col is None:
        return present.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    part = F.pmod(F.xxhash64(id_col), F.lit(VALUE_PARTS)).alias("_part")
    clustered = present.select(*keys, value, id_col, part).repartition(*[F.col(k) for k in keys], F.col(value), F.col("_part"))
    return clustered.groupBy(*keys, value, "_part").agg(F.count_distinct(id_col).alias("_c")).drop("_part")


def _histogram(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group and log bucket: count, least and greatest value and value total."""
    return counts.withColumn("_b", log_bucket(F.col(value))).groupBy(*keys, "_b").agg(
        F.sum("_c").alias("_cb"),
        F.min(value).alias("_bmin"),
        F.max(value).alias("_bmax"),
        F.sum(F.col(value).cast("double") * F.col("_c")).alias("_bsum"),
    )


def summarize_counts(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """n, min, mean, max per group from distinct-value counts."""
    return counts.groupBy(*keys).agg(
        F.sum("_c").alias("n"),
        F.min(value).alias("min"),
        (F.sum(F.col(value).cast("double") * F.col("_c")) / F.sum("_c")).alias("mean"),
        F.max(value).alias("max"),
    )


def distribution(
    df: DataFrame, keys: Sequence[str], value: str, percents: Sequence[float], id_col: str | None = None
) -> DataFrame:
    """n, min, mean, max and nearest-rank percentiles of ``value`` per group of ``keys``.

    The group summary comes from the same small per-group histogram that locates each target
    rank, so the raw rows are aggregated once; only the distinct values inside the chosen log
    buckets are ranked, and the result is assembled in one final aggregation.
    """
    return distribution_of_counts(value_counts(df, keys, value, id_col), keys, value, percents)


def distribution_of_counts(counts: DataFrame, keys: Sequence[str], value: str, percents: Sequence[float]) -> DataFrame:
    """:func:`distribution` of values that have been counted: each row stands for ``_c`` equal values."""
    keys = list(keys)
    if not percents:
        return summarize_counts(counts, keys, value)
    hist = _histogram(counts, keys, value)
    group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    running = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.select(
        *keys, "_b", "_cb",
        F.sum("_cb").over(running).alias("_cum"),
        F.sum("_cb").over(group).alias("n"),
        F.min("_bmin").over(group).alias("min"),
        (F.sum("_bsum").over(group) / F.sum("_cb").over(group)).alias("mean"),
        F.max("_bmax").over(group).alias("max"),
    )
    ranks = [F.struct(F.lit(i).alias("_p"), nearest_rank(p, F.col("n")).alias("_rank")) for i, p in enumerate(percents)]
    targets = (
        hist.withColumn("_t", F.explode(F.array(*ranks))).withColumn("_p", F.col("_t._p")).withColumn("_rank", F.col("_t._rank"))
        .where((F.col("_cum") - F.col("_cb") < F.col("_rank")) & (F.col("_rank") <= F.col("_cum")))
        .select(*keys, "_b", "_p", (F.col("_rank") - (F.col("_cum") - F.col("_cb"))).alias("_r"),
                "n", "min", "mean", "max")
    )
    cand = _null_safe_join(counts.withColumn("_b", log_bucket(F.col(value))), targets, keys + ["_b"])
    inner = Window.partitionBy(*keys, "_p").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = (
        cand.withColumn("_run", F.sum("_c").over(inner))
        .where((F.col("_run") >= F.col("_r")) & (F.col("_run") - F.col("_c") < F.col("_r")))
    )
    return picked.groupBy(*keys).agg(
        F.max("n").alias("n"), F.max("min").alias("min"), F.max("mean").alias("mean"), F.max("max").alias("max"),
        *[F.max(F.when(F.col("_p") == i, F.col(value))).alias(percent_name(p)) for i, p in enumerate(percents)],
    )


def approx_distribution(
    df: DataFrame, keys: Sequence[str], value: str, percents: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """As :func:`distribution` but percentiles from mergeable quantile sketches (rank error 1/accuracy)."""
    fractions = [p / 100.0 for p in percents]
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.min(value).alias("min"),
        F.avg(value).alias("mean"),
        F.max(value).alias("max"),
        F.percentile_approx(value, fractions, accuracy).alias("_q"),
    )
    return agg.select(
        *keys, "n", "min", "mean", "max",
        *[F.col("_q")[i].cast("long").alias(percent_name(p)) for i, p in enumerate(percents)],
    )
