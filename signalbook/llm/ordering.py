"""Places of rows within ordered groups, however large one group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbook.sources.sinks import reuse


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``pos``, the place of each row in its group counted from 0, ``n``, the group's size,
    and ``part``, a slice of the order that one task can hold.

    Rows are dealt by range of (group, order), so a large group spreads over many tasks; a small table
    with one row for each group and slice carries the counts from slice to slice. ``group`` holds no null.
    """
    spread = reuse(rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()))
    every = Window.partitionBy(group)
    sizes = spread.groupBy(group, "part").agg(F.count("*").alias("here")).select(
        group, "part", (F.sum("here").over(every.orderBy("part")) - F.col("here")).alias("before"), F.sum("here").over(every).alias("n"))
    place = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order))
    return spread.withColumn("place", place).join(sizes, [group, "part"]).select(
        *rows.columns, "part", "n", (F.col("before") + F.col("place") - 1).alias("pos"))


def running_xor(rows: DataFrame, group: str, columns: dict[str, Column]) -> DataFrame:
    """``rows`` of :func:`numbered` with the exclusive or of each column over the row and those before it."""
    rows = rows.select("*", *[column.alias(name) for name, column in columns.items()])
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(group, "part").agg(*[F.bit_xor(name).alias(name) for name in columns]).select(
        group, "part", *[F.bit_xor(name).over(earlier).alias(f"{name}_before") for name in columns])
    carried = carried.where(F.col(f"{next(iter(columns))}_before").isNotNull())  # groups that go on from an earlier slice
    so_far = Window.partitionBy(group, "part").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.join(carried, [group, "part"], "left").select(
        *[c for c in rows.columns if c not in columns],
        *[F.bit_xor(name).over(so_far).bitwiseXOR(F.coalesce(f"{name}_before", F.lit(0))).alias(name) for name in columns])
