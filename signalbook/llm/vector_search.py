"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which it sees its nearest pivots. It is posted in the inverted
file of each of these pivots; a query reads the files of its own nearest pivots, ranks what it finds
by the footrule distance between the two orders, and computes true inner products for the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalbook.llm.languages import bounded_share
from signalbook.sources.tables import read_table

#: Postings, and queries, that one task compares at a time.
BLOCK = 20_000
#: An inverted file of no more vectors than this is compared whole.
LEAST_RERANKED = 500


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """For each vector its ``length`` nearest pivots, nearest first."""
    near = vectors @ pivots.T
    best = np.argpartition(-near, length - 1, axis=1)[:, :length] if length < len(pivots) else np.tile(np.arange(len(pivots)), (len(vectors), 1))
    return np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, 1), axis=1, kind="stable"), 1)


def _matrix(column: pa.ChunkedArray | pa.Array, kind) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _post(pivots: np.ndarray, length: int, files: int):
    """One row for each of a vector's ``files`` nearest pivots."""
    unit = pivots / np.linalg.norm(pivots, axis=1, keepdims=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                orders = pivot_orders(_matrix(part.column("vector"), np.float64), unit, length)
                rows = np.repeat(np.arange(part.num_rows), files)
                taken = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(orders[:, :files].ravel(), pa.int32()), taken.column("vec_id"), taken.column("vector"), pa.array(list(orders[rows].astype(np.int16)), pa.list_(pa.int16()))],
                    names=["pivot", "vec_id", "vector", "order"])

    return run


def footrule(query: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Footrule distance of one order to each column of ``places`` (pivot by vector, ``length`` where absent),
    less a constant."""
    # |here - there| + there is twice the larger of both places less the place here, and places fit into a byte.
    larger = np.maximum(places[query], np.arange(length, dtype=np.uint8)[:, None])
    return 2 * larger.sum(0, dtype=np.uint16).astype(np.int64) - length * (length - 1) // 2


def _search(n_pivots: int, length: int, top: int, rerank: float):
    def run(group: pa.Table) -> pa.Table:
        asking = group.column("asks").to_numpy(zero_copy_only=False).astype(bool)
        posted, queries = group.filter(pa.array(~asking)), group.filter(pa.array(asking))
        out = {"query_id": [], "vec_id": [], "score": []}
        if posted.num_rows and queries.num_rows:
            ids, vectors, orders = posted.column("vec_id").to_numpy(), _matrix(posted.column("vector"), np.float64), _matrix(posted.column("order"), np.int32)
            least = max(LEAST_RERANKED, int(rerank * len(ids)))
            places = np.full((n_pivots, len(ids)), length, np.uint8)
            places[orders.T, np.arange(len(ids))] = np.arange(length, dtype=np.uint8)[:, None]
            taken = np.empty((min(least, len(ids)), vectors.shape[1]))  # for all queries: a new array for each costs more than the products
            for query, vector, order in zip(queries.column("vec_id").to_numpy(), _matrix(queries.column("vector"), np.float64), _matrix(queries.column("order"), np.int32)):
                near = np.arange(len(ids))
                if len(ids) > least:
                    near = np.argpartition(footrule(order, places, length), least)[:least]
                near = near[ids[near] != query]
                # Without "clip", numpy would fill a new array first.
                scores = np.einsum("ij,j->i", np.take(vectors, near, axis=0, out=taken[: len(near)], mode="clip"), vector)
                best = np.lexsort((ids[near], -scores))[:top]
                out["query_id"].append(np.full(len(best), query))
                out["vec_id"].append(ids[near][best])
                out["score"].append(scores[best])
        return pa.table({k: np.concatenate([np.zeros(0, np.float64 if k == "score" else np.int64), *v]) for k, v in out.items()})

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", top: int = 20,
                    most_pivots: int = 128, order_length: int = 48, files: int = 6, files_read: int = 24, rerank: float = 0.3) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``top`` rows found of largest inner product for each query row.

    Every other row is a candidate. Ties go to the smaller id. Vectors that are null, zero, of another
    length than most, or hold a null or non-finite component take no part. A repeated row counts once.
    Pivots are a hashed sample of at most about ``most_pivots`` vectors; all vectors are indexed, each in
    ``files`` inverted files. A query reads ``files_read`` files and takes the share ``rerank`` of each that
    is nearest by footrule distance. Of
    equal vectors only the ``top + 1`` smallest ids can be among the nearest, so only these are posted.
    An inverted file longer than one task's block is read in blocks by all queries that ask for it.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.where(F.size("vector") == (width["width"] if width else 0))
    equal = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    posted = rows.withColumn("n", F.dense_rank().over(equal)).where(F.col("n") <= top + 1)
    pivots = bounded_share(posted.where("n = 1").select("vec_id", "vector"), F.col("vec_id"), most_pivots).toArrow()
    if not pivots.num_rows:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    points = _matrix(pivots.column("vector"), np.float64)
    length = min(order_length, len(points))
    schema = f"pivot int, vec_id long, vector {rows.schema['vector'].dataType.simpleString()}, order array<smallint>"
    index = posted.select("vec_id", "vector").distinct().mapInArrow(_post(points, length, min(files, length)), schema)
    asked = rows.where("asks").select("vec_id", "vector").distinct().mapInArrow(_post(points, length, min(files_read, length)), schema)

    def blocks(name: str, table: DataFrame) -> DataFrame:
        return table.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    size = F.broadcast(blocks("i", index).join(blocks("j", asked), "pivot"))  # a row for each pivot at most

    def dealt(table: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        spread = table.join(size, "pivot").select("pivot", "vec_id", "vector", "order", F.lit(asks).alias("asks"),
                                                  F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))
        return spread.select("pivot", "i", "j", "asks", "vec_id", "vector", "order")

    found = dealt(index, "i", "j", False).unionAll(dealt(asked, "j", "i", True)).groupBy("pivot", "i", "j").applyInArrow(
        _search(len(points), length, top, rerank), "query_id long, vec_id long, score double").distinct()
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
