"""Prefix trie of conversations: what many of them begin with, and what it saves to process it once.

1. Every turn gets two hashes of its content and place; their running exclusive or names the prefix that
   ends there, so texts never leave the task that reads them.
2. A count-min sketch of all prefixes, saturated at two, goes to every task. An estimate of one proves that
   a prefix belongs to one conversation only: it is emitted where it lies. Other prefixes are shuffled and
   grouped exactly, so that a poor estimate costs time but changes nothing.
3. A node is named by its depth and the smallest conversation through it. The nodes of one name form a path
   that hangs from another path. Sums over subtrees add up over paths by doubling, in as many rounds as the
   logarithm of their nesting, and then run up each path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbook.llm.ordering import numbered, running_xor
from signalbook.sources.sinks import reuse

#: Rows of the sketch, and cells for each prefix before the sketch reaches its bound.
DEPTH = 2
CELLS_EACH = 8
#: Characters of a text by which turns of equal place are ordered.
BEGINNING = 32
#: Values in one bitmap of ``bitmap_construct_agg``.
BITMAP = 32_768

NOBODY = hashlib.sha256(b"").hexdigest()


def _cell(row: int, cells: int, a: str, b: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(row), a, b), F.lit(cells)) + row * cells


def repeated_cells(prefixes: DataFrame, cells: int) -> np.ndarray:
    """One bit for each cell of the sketch: whether at least two prefixes met there."""
    hit = prefixes.select(F.explode(F.array(*[_cell(r, cells, "a", "b") for r in range(DEPTH)])).alias("cell"))
    often = hit.groupBy("cell").count().where("count > 1").select((F.col("cell") + 1).alias("cell"))
    maps = often.groupBy(F.call_function("bitmap_bucket_number", "cell").alias("bucket")).agg(
        F.call_function("bitmap_construct_agg", F.call_function("bitmap_bit_position", "cell")).alias("bits")).toArrow()
    bits = np.zeros(DEPTH * cells // 8, np.uint8)
    for bucket, found in zip(maps.column("bucket").to_pylist(), maps.column("bits").to_pylist()):
        start = (bucket - 1) * BITMAP // 8
        bits[start : start + BITMAP // 8] = np.frombuffer(found, np.uint8)
    return bits


def _screen(repeated: np.ndarray):
    """Replace the cells of a prefix and of its parent by whether each belongs to one conversation only."""

    def single(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
        cells = [batch.column(name).to_numpy() for name in names]
        return ~np.logical_and.reduce([(repeated[c >> 3] >> (c & 7).astype(np.uint8)) & 1 == 1 for c in cells])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [c for c in batch.schema.names if not c.startswith("cell")]
            alone = single(batch, [f"cell{r}" for r in range(DEPTH)])
            under = single(batch, [f"cell_up{r}" for r in range(DEPTH)]) & (batch.column("depth").to_numpy() > 1)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(alone), pa.array(under)], names=[*kept, "alone", "under_alone"])

    return run


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the comma-joined ids of each prefix; rows come ordered by prefix, then id."""
    node, state = None, None
    for batch in batches:
        a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "seq"))
        if not len(a):
            continue
        cuts = np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1
        done = []
        for start, stop in zip([0, *cuts], [*cuts, len(a)]):
            text = ",".join(map(str, ids[start:stop].tolist())).encode()
            if node == (a[start], b[start]):
                state.update(b"," + text)
                continue
            if node:
                done.append((*node, state.hexdigest()))
            node, state = (a[start], b[start]), hashlib.sha256(text)
        yield _ends(done)
    if node:
        yield _ends([(*node, state.hexdigest())])


def _ends(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, ends = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(ends, pa.string())], names=["a", "b", "ends_sha256"])


def subtree_sums(paths: DataFrame, values: Sequence[str]) -> DataFrame:
    """``values`` of each path added up over itself and all paths below it; ``up`` is the path it hangs from.

    After round k a path holds the sum over the paths less than 2**k below it and knows the one 2**k above.
    """
    while not paths.where("up is not null").isEmpty():
        hanging = paths.where("up is not null")
        received = hanging.groupBy(F.col("up").alias("conv")).agg(*[F.sum(v).alias(f"more_{v}") for v in values])
        further = hanging.select(F.col("conv").alias("up"), F.col("up").alias("next"))
        paths = reuse(paths.join(received, "conv", "left").join(further, "up", "left").select(
            "conv", F.col("next").alias("up"), *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values]))
    return paths


def prefix_trie(turns: DataFrame, id_col: str, order_cols: Sequence[str], item_cols: Sequence[str], size: Column,
                sequences: DataFrame | None = None, most_cells: int = 2**26) -> DataFrame:
    """One row for each distinct beginning of the sequences in ``turns``, the empty one included.

    A sequence is the rows of one ``id_col`` by ``order_cols`` (null first); its items are equal where all
    ``item_cols`` are (null counts as empty). Rows of equal place are ordered by the beginning of their items,
    then by a hash of them; repeated rows are items of their own. ``sequences`` lists the ids, also those
    without rows; by default those in ``turns``. Rows without an id belong to no sequence. Very long items
    only cost hashing. Without sequences the result is empty.

    ``conv_id`` is the smallest id that begins so, ``parent_conv_id`` that of the beginning one item shorter,
    ``n_convs`` the number of sequences, ``n_children`` the number of next items. ``n_leaves`` counts the
    beginnings below that nothing follows. ``saved_tokens`` adds up ``size`` of every item from here on that
    need not be processed again. ``ends_sha256`` is the digest of the sorted ids of the sequences that end here.
    ``most_cells`` bounds each of the sketch's two rows: 16 MB in all at the default.
    """
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in item_cols]
    items = reuse(turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("seq"), *[F.col(c).alias(f"by{i}") for i, c in enumerate(order_cols)],
        *[F.substring(t, 1, BEGINNING).alias(f"by{i}") for i, t in enumerate(texts, len(order_cols))],
        F.xxhash64(*texts).alias("one"), F.xxhash64(F.lit(1), *texts).alias("two"), size.cast("long").alias("size")))
    ids = (sequences if sequences is not None else turns).select(F.col(id_col).cast("long").alias("seq")).where("seq is not null").distinct()
    ids = reuse(ids)
    first = ids.agg(F.min("seq").alias("conv"), F.count("*").alias("n")).first()

    order = [c for c in items.columns if c.startswith("by")]
    placed = numbered(items, "seq", [*order, "one", "two"]).select("seq", "part", "pos", "n", "size", "one", "two")
    salted = {"a": F.xxhash64("one", "two", "pos"), "b": F.xxhash64("pos", "two", "one")}
    named = running_xor(placed, "seq", salted)
    prefixes = reuse(named.select("seq", (F.col("pos") + 1).alias("depth"), (F.col("pos") + 1 == F.col("n")).alias("last"), "size", "a", "b",
                                  *[F.col(c).bitwiseXOR(own).alias(f"up_{c}") for c, own in salted.items()]))

    wanted = CELLS_EACH * prefixes.count()
    cells = max(BITMAP, min(most_cells, 1 << wanted.bit_length()))
    lookups = [_cell(r, cells, a, b).alias(f"{name}{r}") for name, a, b in (("cell", "a", "b"), ("cell_up", "up_a", "up_b")) for r in range(DEPTH)]
    ddl = "seq long, depth long, last boolean, size long, a long, b long, up_a long, up_b long, alone boolean, under_alone boolean"
    screened = reuse(prefixes.select("*", *lookups).mapInArrow(_screen(repeated_cells(prefixes, cells)), ddl))

    maybe = screened.where("not alone")
    grouped = reuse(maybe.groupBy("a", "b").agg(
        F.min("seq").alias("conv"), F.count("*").alias("n"), F.first("depth").alias("depth"), F.first("size").alias("size"), F.first("last").alias("last"),
        F.first("up_a").alias("up_a"), F.first("up_b").alias("up_b"), F.first("under_alone").alias("under_alone")))

    # Parents of all nodes but those below a conversation's own prefix.
    own = screened.where("alone").select(F.col("seq").alias("conv"), F.lit(1).cast("long").alias("n"), "depth", "size", "last", "a", "b", "up_a", "up_b", "under_alone")
    nodes = own.unionByName(grouped)
    placed_nodes = nodes.where("not under_alone")
    top = placed_nodes.where("depth = 1").select("*", F.lit(first["conv"]).cast("long").alias("up"), F.lit(first["n"]).alias("up_n"))
    parents = grouped.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv").alias("up"), F.col("n").alias("up_n"))
    linked = reuse(top.unionByName(placed_nodes.where("depth > 1").join(parents, ["up_a", "up_b"])))
    below = nodes.where("under_alone").select("*", F.col("conv").alias("up"))
    single = linked.where("n = 1").drop("up_n").unionByName(below)

    def row(children: Column | str, leaves: Column | str, saved: Column | str, ends: Column | str) -> list[Column]:
        found = {"conv_id": "conv", "depth": "depth", "parent_conv_id": "up", "n_convs": "n", "n_children": children, "n_leaves": leaves, "saved_tokens": saved}
        return [*[(F.col(c) if isinstance(c, str) else c).cast("long").alias(name) for name, c in found.items()], (F.col(ends) if isinstance(ends, str) else ends).alias("ends_sha256")]

    own_end = F.when(F.col("last"), F.sha2(F.col("conv").cast("string").cast("binary"), 256)).otherwise(NOBODY)
    lonely = row(F.when(F.col("last"), 0).otherwise(1), F.lit(1), F.lit(0), own_end)
    if first["n"] < 2:
        root = ids.join(items.select("seq").distinct().withColumn("has", F.lit(True)), "seq", "left").select(
            F.col("seq").alias("conv"), F.lit(0).alias("depth"), F.lit(None).alias("up"), F.lit(1).alias("n"), F.col("has").isNull().alias("last"))
        return root.select(*lonely).unionByName(single.select(*lonely))

    # Nodes of several conversations, the empty prefix among them: all their parents are of this kind too.
    spark = turns.sparkSession
    root = spark.range(1).select(F.lit(first["conv"]).alias("conv"), F.lit(first["n"]).alias("n"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"),
                                 F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(None).cast("long").alias("up"))
    several = linked.where("n > 1").select(*root.columns).unionByName(root)
    children = linked.where("up_n > 1").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count("*").alias("children"), F.count_if(F.col("n") == 1).alias("tails"))
    ending = maybe.where("last").select("a", "b", "seq").unionByName(
        ids.join(items.select("seq").distinct(), "seq", "left_anti").select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "seq"))
    ends = ending.repartition("a", "b").sortWithinPartitions("a", "b", "seq").mapInArrow(_hash_ends, "a long, b long, ends_sha256 string")
    several = reuse(several.join(children, ["a", "b"], "left").join(ends, ["a", "b"], "left").select(
        "conv", "depth", "up", "n", F.coalesce("children", F.lit(0)).alias("children"), F.coalesce("ends_sha256", F.lit(NOBODY)).alias("ends_sha256"),
        F.when(F.col("children").isNull(), 1).otherwise(F.col("tails")).cast("long").alias("leaves"), ((F.col("n") - 1) * F.col("size")).alias("saved")))

    sums = ["leaves", "saved"]
    paths = several.groupBy("conv").agg(F.min(F.struct("depth", "up")).alias("top"), *[F.sum(v).alias(v) for v in sums])
    paths = reuse(paths.select("conv", "top.up", (F.col("top.depth") - 1).alias("depth"), *sums))
    totals = subtree_sums(paths.select("conv", "up", *sums), sums).drop("up")
    hung = paths.where("up is not null").select("conv", "up", "depth").join(totals, "conv").groupBy(F.col("up").alias("conv"), "depth").agg(
        *[F.sum(v).alias(f"hung_{v}") for v in sums])
    upward = Window.partitionBy("conv").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shared = several.join(hung, ["conv", "depth"], "left")
    leaves, saved = (F.sum(F.col(v) + F.coalesce(f"hung_{v}", F.lit(0))).over(upward) for v in sums)
    return shared.select(*row("children", leaves, saved, "ends_sha256")).unionByName(single.select(*lonely))
