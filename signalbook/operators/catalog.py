"""Catalogues derived from the dimensions and facts: points, devices, applications, protocols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def list_points(points: DataFrame) -> DataFrame:
    """Channels and interfaces of each device, each with its sorted classes (empty when none)."""
    pts = points.dropDuplicates(["device", "mp"])
    classes = pts.where(F.col("parent").isNotNull()).groupBy("device", F.col("parent").alias("mp")).agg(
        F.array_sort(F.collect_list("mp")).alias("classes")
    )
    tops = pts.where(F.col("kind").isin("channel", "interface"))
    out = tops.join(classes, ["device", "mp"], "left")
    return out.select(
        "device", "mp", "kind", "display_name", F.coalesce("classes", F.array().cast("array<string>")).alias("classes")
    )


def list_devices(points: DataFrame, samples: DataFrame, packets: DataFrame) -> DataFrame:
    """Each device of the points catalogue with its point, sample and packet counts (0 when none).

    Facts are counted per device before the join, so only one row per device meets the catalogue.
    """
    n_points = points.groupBy("device").agg(F.count(F.lit(1)).alias("n_points"))
    n_samples = samples.groupBy("device").agg(F.count(F.lit(1)).alias("n_samples"))
    n_packets = packets.groupBy("device").agg(F.count(F.lit(1)).alias("n_packets"))
    out = n_points.join(n_samples, "device", "left").join(n_packets, "device", "left")
    return out.select(
        "device", "n_points",
        F.coalesce("n_samples", F.lit(0)).cast("long").alias("n_samples"),
        F.coalesce("n_packets", F.lit(0)).cast("long").alias("n_packets"),
    )


def list_applications(packets: DataFrame) -> DataFrame:
    """Each application seen in traffic with packet and byte counts."""
    return packets.where(F.col("application").isNotNull()).groupBy("application").agg(
        F.count(F.lit(1)).alias("packets"), F.sum("bytes").alias("bytes")
    )


def list_protocols(messages: DataFrame) -> DataFrame:
    """Each message protocol with its message count and the sorted points carrying it."""
    return messages.groupBy("protocol").agg(
        F.count(F.lit(1)).alias("n_messages"), F.array_sort(F.collect_set("mp")).alias("mps")
    )
