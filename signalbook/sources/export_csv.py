"""Exported CSV delivered as blocks of text, reassembled into whole lines and typed rows.

An export arrives as numbered blocks cut at a fixed size, not at line ends, so a line may start in
one block and end in a later one, and the export's last line may have no newline. Reassembly keeps
that last line.

How it scales: a line that starts and ends inside one block is complete where it lies and never
moves. Only each block's first and last piece are shuffled, once, to meet those of the other blocks in
their group of ``group_blocks`` blocks. There each piece finds the line it continues, which the nearest
earlier block with a newline starts, and lines are joined. Only a group's first and last line are then
joined across groups, so no task ever walks all blocks of one export.

A line is identified by where it starts: ``line_block`` and ``line_piece`` (the block and the
newline-separated piece its first character lies in). Ordering by them gives the export's order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalbook.functions.time import idiv


def reassemble_lines(
    blocks: DataFrame,
    keys: Sequence[str] = ("export_id",),
    block_col: str = "block_no",
    text_col: str = "text",
    group_blocks: int = 1024,
) -> DataFrame:
    """Whole lines of each export: ``keys``, ``line_block``, ``line_piece``, ``line``.

    Empty lines (such as the empty piece after a final newline) are dropped.
    """
    keys = list(keys)
    cut = blocks.select(*keys, F.col(block_col).alias("_b"), F.split(F.col(text_col), "\n", -1).alias("_parts"))
    newlines = F.size("_parts") - 1

    # Lines strictly inside one block: complete already.
    inner = cut.select(*keys, F.col("_b").alias("line_block"),
                       F.posexplode(F.slice("_parts", F.lit(2), F.greatest(newlines - 1, F.lit(0)))).alias("_i", "line"))
    inner = inner.select(*keys, "line_block", (F.col("_i") + 1).alias("line_piece"), "line")

    # A block's last piece starts a line; its first piece (or its only piece) continues the line started by the
    # nearest earlier newline. ``_line`` is null where the group has none: the line comes from an earlier group.
    edges = cut.select(*keys, "_b", idiv(F.col("_b"), group_blocks).alias("_g"), F.get("_parts", F.lit(0)).alias("_first"),
                       F.when(newlines > 0, F.struct(F.col("_b").alias("b"), newlines.alias("i"))).alias("_start"),
                       F.element_at("_parts", -1).alias("_last"))
    in_group = Window.partitionBy(*keys, "_g").orderBy("_b")
    edges = edges.select(
        "*", F.max("_start").over(in_group.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.max("_start").over(in_group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_end"),
    )
    first = F.struct(F.col("_before").alias("line"), F.lit(0).alias("i"), F.col("_first").alias("piece"))
    last = F.struct(F.col("_start").alias("line"), F.col("_start.i").alias("i"), F.col("_last").alias("piece"))
    pieces = edges.select(*keys, "_g", "_b", "_end", F.explode(
        F.when(F.col("_start").isNull(), F.array(first)).otherwise(F.array(first, last))).alias("_p"))
    pieces = pieces.select(*keys, "_g", "_b", F.col("_p.i").alias("_i"), F.col("_p.piece").alias("_piece"), F.col("_p.line").alias("_line"),
                           (F.col("_p.line").isNull() | (F.col("_p.line") == F.col("_end"))).alias("_open"))
    lines = pieces.groupBy(*keys, "_g", "_line", "_open").agg(
        F.min("_b").alias("_b"), _in_order(F.struct("_b", "_i", "_piece")).alias("line"))

    # Only a group's first and last line can go on in another group.
    so_far = Window.partitionBy(*keys).orderBy("_g", F.col("_line").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    across = lines.where("_open").select(
        *keys, "_g", F.col("line").alias("_piece"),
        F.coalesce(F.max("_line").over(so_far), F.struct(F.min("_b").over(so_far).alias("b"), F.lit(0).alias("i"))).alias("_line"),
    ).groupBy(*keys, "_line").agg(_in_order(F.struct("_g", "_piece")).alias("line"))

    out = inner
    for whole in (lines.where(~F.col("_open")), across):
        out = out.unionByName(whole.select(*keys, F.col("_line.b").alias("line_block"), F.col("_line.i").alias("line_piece"), "line"))
    return out.where(F.col("line") != "")


def _in_order(piece: Column) -> Column:
    """The collected ``_piece`` texts joined in the order of the fields before them."""
    return F.array_join(F.transform(F.sort_array(F.collect_list(piece)), lambda p: p["_piece"]), "")


def ddl(schema: T.StructType) -> str:
    """DDL text of a flat schema, as ``from_csv`` takes it."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def parse_lines(
    lines: DataFrame,
    schema: T.StructType,
    keys: Sequence[str] = ("export_id",),
    header: str | None = None,
    comment: str = "#",
) -> DataFrame:
    """Typed rows from reassembled CSV lines: comment lines and lines equal to ``header`` are
    skipped; each other line is parsed by ``schema`` (a field that does not parse is null and the
    line is kept in ``line``)."""
    rows = lines.where(~F.col("line").startswith(comment))
    if header is not None:
        rows = rows.where(F.col("line") != header)
    parsed = rows.select(*keys, "line_block", "line_piece", "line",
                         F.from_csv(F.col("line"), ddl(schema),
                                    {"mode": "PERMISSIVE", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("_r"))
    return parsed.select(*keys, "line_block", "line_piece", "line", *[F.col(f"_r.`{f.name}`").alias(f.name) for f in schema.fields])
