"""Reading the raw tables and the cleaning every job shares.

Tables are Parquet datasets named ``<root>/<name>.parquet``. Raw rows arrive with exact copies
(the same id written twice), so each fact has a dedupe step on its identity. Range filters go on
the stored ``ts_ns`` column before the dedupe so that Parquet pushes them down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbook.functions.time import TimeRange


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_with_file_order(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table plus ``file_path`` and ``row_index``: the arrival order, kept without a shuffle."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.row_index").alias("row_index"),
    )


def value_present(col: str = "value") -> Column:
    """Raw statistic values: -1 means "not available" and null is missing."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(-1))


def drop_copies(df: DataFrame, identity: list[str] | None = None) -> DataFrame:
    """One row per identity (all columns when ``identity`` is None).

    Copies are rare, so combining on the map side would remove almost nothing while sorting every
    input split in its scan task; clustering on the identity first moves that work after the
    shuffle, spread over all reduce tasks. The shuffle carries the same rows either way.
    """
    cols = identity or df.columns
    clustered = df.repartition(*[F.col(c) for c in cols])
    return clustered.dropDuplicates(identity) if identity else clustered.dropDuplicates()


def clean_samples(samples: DataFrame, rng: TimeRange | None = None, keep_missing: bool = False) -> DataFrame:
    """Samples in range, once per id; missing values dropped unless ``keep_missing``."""
    df = samples if rng is None else samples.where(rng.contains_ns())
    df = drop_copies(df, ["id"])
    return df if keep_missing else df.where(value_present())


def clean_packets(packets: DataFrame, rng: TimeRange | None = None) -> DataFrame:
    """Packets in range, once per packet_id."""
    df = packets if rng is None else packets.where(rng.contains_ns())
    return drop_copies(df, ["packet_id"])


def clean_messages(messages: DataFrame, rng: TimeRange | None = None) -> DataFrame:
    """Messages in range, once per (packet_id, message_index)."""
    df = messages if rng is None else messages.where(rng.contains_ns())
    return drop_copies(df, ["packet_id", "message_index"])


def clean_clock_samples(clock_samples: DataFrame, rng: TimeRange | None = None) -> DataFrame:
    """Clock samples in range; identical rows count once."""
    df = clock_samples if rng is None else clock_samples.where(rng.contains_ns())
    return drop_copies(df)


def clean_command_output(command_output: DataFrame) -> DataFrame:
    """One row per (run_id, label)."""
    return drop_copies(command_output, ["run_id", "label"])


def scaled(value: Column, factor: Column) -> Column:
    """Value divided by its factor; a factor of 0 or null leaves the value unscaled."""
    f = F.when(factor.isNull() | (factor == 0), F.lit(1)).otherwise(factor)
    return value.cast("double") / f.cast("double")
