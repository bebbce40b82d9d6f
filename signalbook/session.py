"""Session settings the library relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session time and adaptive execution with skew-join splitting.
RECOMMENDED_CONF = {
    # No web UI server: stage and task times come from explain() or the event log.
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


MIB = 1 << 20


def scale_settings(input_bytes: int, total_cores: int, split_bytes: int = 256 * MIB,
                   shuffle_fraction: float = 0.5, max_shuffle_partitions: int = 100_000) -> dict[str, str]:
    """Partition sizes for a job over ``input_bytes`` of Parquet on ``total_cores`` executor cores.

    Scans split files into ``split_bytes`` pieces. Shuffles start with enough partitions for the
    expected shuffle volume (``shuffle_fraction`` of the input, after pruning and map-side
    combining) to land at about ``split_bytes`` per partition, and at least two waves of tasks;
    adaptive execution then merges small partitions toward half that size and splits skewed ones.
    At 100 TB on 8,000 cores this gives 256 MiB scan splits and 100,000 initial shuffle partitions.
    """
    wanted = int(input_bytes * shuffle_fraction) // split_bytes + 1
    partitions = min(max(wanted, 2 * total_cores), max_shuffle_partitions)
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(split_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * split_bytes),
    }


def build_session(master: str | None = None, app_name: str = "signalbook", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Bucket starts and calendar functions are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def ship_with_tasks(module) -> None:
    """Send a module's Python task code to executors by value.

    Functions that run inside Spark tasks (pandas state and partition functions) are pickled by
    reference by default, which needs the package installed on every executor. Pickling their
    module by value lets a job run where only the driver has the package on its path.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
