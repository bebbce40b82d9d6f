"""Statistic replies turned into flat rows: buckets of XML replies, packed series vectors, fault
entries and nested tag trees.

Every function here is a row-local reshaping (``explode``, ``transform``, ``get``) of reply rows:
no shuffle, so the work spreads over however many reply files or rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbook.functions.vectors import decode_vector, scale_value, vector_value

def reply_stats(replies: DataFrame) -> DataFrame:
    """One row per (reply, statistic) of typed XML replies, with the statistic's error (null if none)."""
    base = replies.where(F.col("_corrupt_record").isNull()) if "_corrupt_record" in replies.columns else replies
    st = base.select(
        F.col("_device").alias("device"), F.col("_mp").alias("mp"),
        F.col("_from_ns").alias("from_ns"), F.col("_to_ns").alias("to_ns"), F.col("_width_s").alias("width_s"),
        F.explode_outer("stat").alias("s"), F.col("fault"),
    )
    return st.select(
        "device", "mp", "from_ns", "to_ns", "width_s",
        F.col("s._name").alias("stat"), F.col("s._unit").alias("unit"), F.col("s._factor").alias("factor"),
        F.col("s.bucket").alias("buckets"), F.col("s.error").alias("error"), "fault",
    )


def reply_buckets(stats: DataFrame) -> DataFrame:
    """Bucket rows of reply statistics: count, sum and max as sent, and the scaled sum and max."""
    b = stats.select("device", "mp", "stat", "unit", "factor", "width_s", F.explode("buckets").alias("b"))
    return b.select(
        "device", "mp", "stat", "unit",
        F.col("b._start_ns").alias("start_ns"),
        (F.col("b._start_ns") + F.col("width_s") * F.lit(1_000_000_000)).alias("end_ns"),
        F.col("b.count").alias("count"),
        F.col("b.sum").alias("sum"),
        F.col("b.max").alias("max"),
        scale_value(F.col("b.sum"), F.col("factor")).alias("sum_scaled"),
        scale_value(F.col("b.max"), F.col("factor")).alias("max_scaled"),
    )


def split_faults(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Separate typed replies into (data, faults).

    Data rows are the buckets of statistics without an error. Fault rows keep each failed
    statistic's error beside its point and statistic; a reply that failed as a whole gives one
    fault row with a null statistic and ``code: reason`` as its error; a reply that could not be
    parsed gives one fault row carrying its whole text.
    """
    stats = reply_stats(replies)
    data = reply_buckets(stats.where(F.col("error").isNull() & F.col("stat").isNotNull()))
    stat_faults = stats.where(F.col("error").isNotNull()).select("device", "mp", "stat", "error")
    reply_faults = (
        stats.where(F.col("stat").isNull() & F.col("fault").isNotNull())
        .select("device", "mp", F.lit(None).cast("string").alias("stat"),
                F.concat_ws(": ", F.col("fault.code"), F.col("fault.reason")).alias("error"))
    )
    faults = stat_faults.unionByName(reply_faults)
    if "_corrupt_record" in replies.columns:
        # The point columns are null on an unparsable reply; selecting them beside the raw text
        # also keeps the query from reading only the corrupt-record column, which Spark rejects.
        broken = replies.where(F.col("_corrupt_record").isNotNull()).select(
            F.col("_device").alias("device"), F.col("_mp").alias("mp"),
            F.lit(None).cast("string").alias("stat"),
            F.concat(F.lit("unparsable reply: "), F.col("_corrupt_record")).alias("error"),
        )
        faults = faults.unionByName(broken)
    return data, faults


def data_and_faults(replies: DataFrame) -> DataFrame:
    """Both halves of :func:`split_faults` in one table, told apart by ``kind`` (data or fault)."""
    data, faults = split_faults(replies)
    return (
        data.withColumn("kind", F.lit("data")).withColumn("error", F.lit(None).cast("string"))
        .unionByName(faults.withColumn("kind", F.lit("fault")), allowMissingColumns=True)
    )


def unpack_series(packed: DataFrame, keys: Sequence[str] = ("device", "mp", "stat")) -> DataFrame:
    """One row per point, statistic and bucket from packed series rows.

    Input columns: ``keys``, ``start_ns`` (first bucket), ``width_s``, ``factor``, ``values``
    (space-separated integers, ``-`` for a gap) and optionally ``n_buckets``: buckets past the
    end of the text up to ``n_buckets`` are gaps too. Output: the keys, ``bucket`` (0-based),
    ``start_ns``, ``end_ns``, the raw integer (null for a gap) and the value scaled by the factor.
    """
    vec = decode_vector(F.col("values"))
    n = F.greatest(F.size(vec), F.coalesce(F.col("n_buckets"), F.lit(0))) if "n_buckets" in packed.columns else F.size(vec)
    idx = F.when(n > 0, F.sequence(F.lit(0), n - F.lit(1))).otherwise(F.array().cast("array<int>"))
    ex = packed.select(*keys, "start_ns", "width_s", "factor", vec.alias("_v"), F.explode(idx).alias("bucket"))
    width_ns = F.col("width_s").cast("long") * F.lit(1_000_000_000)
    start = F.col("start_ns") + F.col("bucket").cast("long") * width_ns
    raw = vector_value(F.col("_v"), F.col("bucket"))
    return ex.select(
        *keys, "bucket", start.alias("start_ns"), (start + width_ns).alias("end_ns"),
        raw.alias("raw"), scale_value(raw, F.col("factor")).alias("value"),
    )


def flatten_vectors(packed: DataFrame, keys: Sequence[str], vectors: Sequence[str]) -> DataFrame:
    """One row per position of several parallel packed vectors (such as bucket starts, ends and
    values, or min, mean, max and count), with ``position`` from 0. Vectors of unequal length are
    padded with nulls to the longest, so no value is dropped."""
    decoded = packed.select(*[F.col(f"`{k}`") for k in keys], *[decode_vector(F.col(f"`{v}`")).alias(v) for v in vectors])
    zipped = decoded.select(*[F.col(f"`{k}`") for k in keys],
                            F.posexplode(F.arrays_zip(*[F.col(f"`{v}`") for v in vectors])).alias("position", "_z"))
    return zipped.select(*[F.col(f"`{k}`") for k in keys], "position", *[F.col("_z").getField(v).alias(v) for v in vectors])


def flatten_tag_tree(
    tree: DataFrame,
    keys: Sequence[str],
    child_fields: Sequence[str],
    measures: Sequence[str],
    name_field: str = "name",
    values_field: str = "values",
    device_field: str = "device",
) -> DataFrame:
    """Rows of a nested tag tree, every node once, parents before their children.

    ``tree`` has one row per top-level node: ``keys`` identify the reply, and the node's own
    ``name_field`` and ``values_field`` (a value vector) sit beside an array of child nodes named
    ``child_fields[0]``; each child holds the next level in ``child_fields[1]``, and so on. Output:
    the keys, ``level`` (1 = top), ``name_1`` .. ``name_L`` with names below the node's level null,
    ``device`` when any level's nodes carry one, one column per measure from the value vector (an
    index past its end is null), and ``node_path``, the child positions below the top node.
    Ordering by (keys, ``name_1``, ``node_path``) lists every parent right before its children.
    """
    depth = len(child_fields) + 1
    names = [f"name_{i + 1}" for i in range(depth)]
    node_types = [tree.schema]
    for f in child_fields:
        node_types.append(node_types[-1][f].dataType.elementType)
    has_device = any(device_field in t.names for t in node_types)

    def node_row(level: int, node: list[Column], path: list[Column]) -> DataFrame:
        cols = [F.col(f"`{k}`") for k in keys]
        cols.append(F.lit(level).alias("level"))
        for i in range(depth):
            cols.append((node[i].getField(name_field) if i < level else F.lit(None).cast("string")).alias(names[i]))
        if has_device:
            dev = node[level - 1].getField(device_field) if device_field in node_types[level - 1].names else F.lit(None)
            cols.append(dev.cast("string").alias("device"))
        vals = node[level - 1].getField(values_field)
        cols.extend(vector_value(vals, j).alias(m) for j, m in enumerate(measures))
        cols.append(F.array(*path).alias("node_path"))
        return cols

    top = F.struct(*[F.col(f"`{c}`") for c in tree.columns])
    frames = [tree.select(*node_row(1, [top], [F.lit(0)]))]
    current = tree.select(*[F.col(f"`{k}`") for k in keys], top.alias("_n1"), F.lit(0).alias("_p1"))
    for lvl in range(2, depth + 1):
        parent = f"_n{lvl - 1}"
        current = current.select(
            "*", F.posexplode(F.col(parent).getField(child_fields[lvl - 2])).alias(f"_p{lvl}", f"_n{lvl}")
        )
        node = [F.col(f"_n{i}") for i in range(1, lvl + 1)]
        path = [F.col(f"_p{i}") for i in range(1, lvl + 1)]
        frames.append(current.select(*node_row(lvl, node, path)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

