"""Groups of embeddings that nearly coincide, found with a pivot-permutation index.

1. Equal vectors form one class, compared once for all of them.
2. A hashed sample of the classes serves as reference points (pivots). A class is described by its nearest
   pivots in order and posted in the inverted lists of these pivots.
3. In a pivot's list, pairs that have enough pivots in common are candidates, and candidates are verified by
   their cosine. A pair is judged only in the list of the first pivot that both have, so it counts once.

A list longer than one task's block is cut into blocks, and every two blocks meet. A list returns the
number of links of each vector and a spanning forest of them, never the links themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbook.llm.components import connected_components
from signalbook.llm.languages import bounded_share
from signalbook.llm.vector_search import pivot_orders, usable
from signalbook.sources.sinks import reuse
from signalbook.sources.tables import read_table

#: Postings of one list that a task compares at a time with each other or with another block.
BLOCK = 4096
#: Rows of a block that are compared at once.
TILE = 512
#: Similarities to pivots that a task holds at a time.
HELD = 8_000_000
#: Marks a pivot shared before the list's own; more than the pivots that two vectors can share.
EARLIER = 16


def unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors scaled to length one, in double precision."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spread_out(pivots: np.ndarray, nearest: float) -> np.ndarray:
    """``pivots`` without those closer than ``nearest`` to an earlier one.

    A large family of near copies fills much of the sample. Its members would see these many pivots in an
    order that means nothing, and miss each other.
    """
    kept = np.ones(len(pivots), bool)
    for k in range(len(pivots)):
        if kept[k]:
            kept[k + 1 :] &= pivots[k + 1 :] @ pivots[k] < nearest
    return pivots[kept]


def _describe(pivots: np.ndarray, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, HELD // len(pivots))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                orders = pivot_orders(unit_rows(part.column("vector")), pivots, length)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(orders.astype(np.int32)), pa.list_(pa.int32()))],
                                                 names=[*part.schema.names, "pivots"])

    return run


def candidates(one: np.ndarray, two: np.ndarray, pivot: int, least_shared: int) -> np.ndarray:
    """Which rows of ``one`` and ``two`` (pivots of each vector) share enough pivots, ``pivot`` being the first."""
    shared = np.zeros((len(one), len(two)), np.uint8)
    for mine in one.T:
        weight = np.where(mine < pivot, EARLIER, 1).astype(np.uint8)[:, None]
        for other in two.T:
            shared += (mine[:, None] == other) * weight
    return (shared >= least_shared) & (shared < EARLIER)


def spanning_forest(links: np.ndarray) -> list[tuple[int, int]]:
    """(row, column) pairs that connect whatever the matrix ``links`` connects."""
    rows, columns, forest = links.any(1), links.any(0), []
    for start in np.flatnonzero(rows):
        waiting = [start] if rows[start] else []
        rows[start] = False
        while waiting:
            row = waiting.pop()
            reached = np.flatnonzero(links[row] & columns)
            columns[reached] = False
            forest.extend((row, c) for c in reached)
            for column in reached:
                if not rows.any():
                    break
                further = np.flatnonzero(links[:, column] & rows)
                rows[further] = False
                forest.extend((r, column) for r in further)
                waiting.extend(further)
    return forest


def _compare(least_cosine: float, least_shared: int):
    def run(group: pa.Table) -> pa.Table:
        pivot, i, j = (group.column(c)[0].as_py() for c in ("pivot", "i", "j"))
        own = group.column("block").to_numpy()
        sides = []
        for block in (i, j):
            part = group.filter(pa.array(own == block))
            order = np.array(part.column("pivots").to_pylist(), np.int32)
            sides.append((part.column("vec_id").to_numpy(), part.column("copies").to_numpy(), order, unit_rows(part.column("vector"))) if part.num_rows else None)
        if None in sides:
            return pa.table({"u": pa.array([], pa.int64()), "v": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        (ids, copies, order, vectors), (ids2, copies2, order2, vectors2) = sides
        links = np.zeros((len(ids), len(ids2)), bool)
        for start in range(0, len(ids), TILE):
            tile = slice(start, start + TILE)
            near = candidates(order[tile], order2, pivot, least_shared)
            if i == j:  # each pair once
                near &= np.arange(len(ids))[tile, None] < np.arange(len(ids2))
            if near.any():
                links[tile] = near & (vectors[tile] @ vectors2.T >= least_cosine)
        forest = np.array(spanning_forest(links), np.int64).reshape(-1, 2)
        counts, counts2 = links @ copies2, copies @ links
        some, some2 = np.flatnonzero(counts), np.flatnonzero(counts2)
        return pa.table({"u": np.concatenate([ids[forest[:, 0]], ids[some], ids2[some2]]),
                         "v": np.concatenate([ids2[forest[:, 1]], ids[some], ids2[some2]]),
                         "links": np.concatenate([np.zeros(len(forest), np.int64), counts[some], counts2[some2]])})

    return run


def vector_copies(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least_cosine: float = 0.9,
                  length: int = 8, least_shared: int = 2, most_pivots: int = 16_384) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector.

    ``n_links`` counts the other vectors of cosine ``least_cosine`` or more that were found, ``component_id``
    is the smallest id reachable over such links and ``kept`` marks the vector of that id. A link needs
    ``least_shared`` of the two vectors' ``length`` nearest pivots in common; at the defaults that holds for
    more than 97 in 100 pairs of cosine 0.9 and nearly all closer ones. The number of pivots grows with the
    square root of the table, up to ``most_pivots``, which bounds what is sent to every task.

    Vectors that are null, zero, of another length than most, or hold a null or non-finite component link
    with nothing. A repeated row counts once; rows that share an id but not a vector stay apart. A row
    without an id links with nothing. An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    fit = F.col("vec_id").isNotNull() & usable(F.col("vector"))
    width = rows.where(fit).groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    fit = fit & (F.size("vector") == (width["width"] if width else 0))
    keyed = rows.select("vec_id", "vector", fit.alias("fit"), F.when(fit, F.xxhash64("vector")).alias("a"), F.when(fit, F.xxhash64(F.lit(1), "vector")).alias("b"))
    members = reuse(keyed.select("vec_id", "a", "b").distinct())
    # Copies combine before the shuffle, so a vector that fills a third of the table is one row for each task.
    copies = members.where("a is not null").groupBy("a", "b").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    examples = keyed.where("fit").groupBy("a", "b").agg(F.first("vector").alias("vector"))
    classes = reuse(copies.join(examples, ["a", "b"]))

    sample = bounded_share(classes.select("vec_id", "vector"), F.col("vec_id"), min(most_pivots, 32 + 2 * int(classes.count() ** 0.5))).toArrow()
    alone = members.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not sample.num_rows:
        return alone
    pivots = spread_out(unit_rows(sample.column("vector")), least_cosine - 0.1)
    length = min(length, len(pivots))
    kind = rows.schema["vector"].dataType.simpleString()
    described = reuse(classes.select("vec_id", "copies", "vector").mapInArrow(_describe(pivots, length), f"vec_id long, copies long, vector {kind}, pivots array<int>"))

    # Two vectors with k pivots in common have the first of them among all but the last k - 1 of either.
    least_shared = min(least_shared, length)
    listed = F.explode(F.slice(F.array_sort("pivots"), 1, length - least_shared + 1)).alias("pivot")
    sizes = described.select(listed).groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    postings = described.select("*", listed).join(F.broadcast(sizes), "pivot").withColumn("block", block)  # one row for each pivot
    meets = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = postings.select("pivot", "vec_id", "copies", "vector", "pivots", "block", meets).select(
        "*", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).drop("other")
    found = reuse(dealt.groupBy("pivot", "i", "j").applyInArrow(_compare(least_cosine, least_shared), "u long, v long, links long"))

    links = found.where("u = v").groupBy(F.col("u").alias("vec_id")).agg(F.sum("links").alias("links"))
    reached = connected_components(found.where("u <> v").select("u", "v")).select(F.col("node").alias("vec_id"), "component")
    verdicts = copies.join(links, "vec_id", "left").join(reached, "vec_id", "left").select(
        "a", "b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "vec_id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return members.join(verdicts, ["a", "b"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all embeddings."""
    return vector_copies(read_table(spark, data_dir, "embeddings"))
