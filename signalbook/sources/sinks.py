"""Sinks: CSV (plain or gzip), report sets, JSON reports, and where jobs write.

Jobs write under one shared output folder: the session setting ``signalbook.output.dir`` if set,
else ``<spark.checkpoint.dir>/signalbook-output``. Each run writes into a fresh sub-folder, so a
retried or repeated run never removes earlier output.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OUTPUT_CONF = "signalbook.output.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Text timestamps keep microseconds, so written tables read back exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, from the session."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder. On a cluster it must be configured; a local-mode session
    without one gets a fresh folder on this machine (which is then the whole cluster)."""
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    import tempfile

    ckpt = tempfile.mkdtemp(prefix="signalbook-")
    spark.sparkContext.setCheckpointDir(ckpt)
    return spark.sparkContext.getCheckpointDir() or ckpt


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{shared_dir(spark).rstrip('/')}/signalbook-output"


def new_run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``."""
    base = out_dir.rstrip("/") if out_dir else f"{output_root(spark)}/{job}"
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_csv(df: DataFrame, path: str, compression: str | None = None, header: bool = True) -> str:
    """CSV with a header line, optionally gzip-compressed. Binary and nested columns must be rendered first."""
    writer = (
        df.write.mode("errorifexists").option("header", header)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT).option("escape", '"')
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    """Read back a CSV written by :func:`write_csv` (compression is detected from the file names)."""
    return (
        spark.read.schema(schema).option("header", header).option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT).option("escape", '"').csv(path)
    )


def write_parquet(df: DataFrame, path: str, sort_within: list[str] | None = None) -> str:
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("errorifexists").parquet(path)
    return path


def write_json(df: DataFrame, path: str) -> str:
    """One JSON object per row with null fields kept."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").option("timestampFormat", TIMESTAMP_FORMAT).json(path)
    return path


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """For writing tables that later steps read: nothing reads the shuffle files behind such a table again,
    so they go once it is written, not whenever the driver next collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def reuse(df: DataFrame) -> DataFrame:
    """Materialise a result several later steps read, cutting its lineage.

    The rows are written once as a Parquet table in a fresh folder under the cluster's shared
    checkpoint folder and read back, so later steps neither recompute the plan nor depend on an
    executor's memory or local disk: a lost executor only re-reads files. (A reliable
    ``checkpoint()`` of an unpersisted plan would compute it twice: once to count, once to write.)
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/signalbook-reuse/{uuid.uuid4().hex}"
    with shuffles_removed(spark):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def preamble_fields(command: str, **fields) -> dict[str, str | None]:
    """What a report says about itself: the command, the time it ran and its parameters as text."""
    row = {"command": command, "generated_at": _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")}
    row.update({k: None if v is None else str(v) for k, v in fields.items()})
    return row


def small_text_frame(spark: SparkSession, rows: list[dict[str, str | None]]) -> DataFrame:
    """A bounded table of text columns built on the driver (manifests and preambles only)."""
    names = list(rows[0])
    schema = "struct<" + ",".join(f"`{n}`:string" for n in names) + ">"
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def write_report_set(
    spark: SparkSession,
    path: str,
    sections: Mapping[str, DataFrame],
    command: str,
    fmt: str = "csv",
    compression: str | None = None,
    skip_empty: bool = True,
    empty_with: Mapping[str, DataFrame] | None = None,
    **preamble,
) -> dict[str, str]:
    """Several tables as one report: a folder per non-empty section plus a manifest.

    CSV sections are read back with :func:`read_rendered_csv`. To tell whether a section is empty, the
    table that ``empty_with`` names for it is asked instead, if it is cheaper and empty in the same cases.
    The manifest (``_manifest``, CSV with header) repeats the preamble fields on one row per written
    section. Returns the path of each written section.
    """
    written: dict[str, str] = {}
    for name, df in sections.items():
        if skip_empty and (empty_with or {}).get(name, df).isEmpty():
            continue
        target = f"{path}/{name}"
        if fmt == "csv":
            write_csv(render_for_csv(df), target, compression=compression)
        else:
            df.write.mode("errorifexists").format(fmt).save(target)
        written[name] = target
    head = preamble_fields(command, **preamble)
    rows = [{**head, "section": n, "path": p} for n, p in written.items()] or [{**head, "section": None, "path": None}]
    write_csv(render_for_csv(small_text_frame(spark, rows)).coalesce(1), f"{path}/_manifest")
    return written


#: How line breaks are written, so that every row is one line and files can be split. The backslash
#: comes first when writing and last when reading.
ESCAPES = {"\\": "\\s", "\n": "\\n", "\r": "\\r"}

#: Stands for an empty text; an empty cell is null.
EMPTY = "\\e"


def escaped(text: Column) -> Column:
    """Text without line breaks from which :func:`unescaped` restores the original."""
    for char, code in ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(code))
    return F.when(text == "", EMPTY).otherwise(text)


def unescaped(text: Column) -> Column:
    text = F.when(text == EMPTY, "").otherwise(text)
    for char, code in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


def render_for_csv(df: DataFrame) -> DataFrame:
    """Arrays become JSON, binary becomes hex and line breaks in text are escaped, so any flat table fits a CSV."""
    from pyspark.sql import types as T

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(escaped(F.to_json(F.col(f"`{f.name}`"), {"ignoreNullFields": "false"})).alias(f.name))
        elif isinstance(f.dataType, T.BinaryType):
            cols.append(F.hex(F.col(f"`{f.name}`")).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(escaped(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def read_rendered_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV written from :func:`render_for_csv` back into ``schema``."""
    from pyspark.sql import types as T

    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.ArrayType, T.BinaryType)) else f.dataType)
        for f in schema.fields
    ])
    raw = read_csv(spark, path, text_schema)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.ArrayType):
            cols.append(F.from_json(unescaped(c), f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.BinaryType):
            cols.append(F.unhex(c).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(unescaped(c).alias(f.name))
        else:
            cols.append(c)
    return raw.select(*cols)


def export_csv(spark: SparkSession, df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as CSV with a header and return the table read back from the files written."""
    write_csv(render_for_csv(df), path, compression=compression)
    return read_rendered_csv(spark, path, df.schema)
