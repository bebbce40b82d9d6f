"""Groups of documents whose word shingles largely agree.

1. Each text becomes the set of its hashed word shingles. Equal sets form one class, represented by
   its smallest id, so thousands of exact copies cost one row from here on.
2. ``bands * rows`` universal hash minima are taken over each set. Representatives that agree on all
   minima of a band share a bucket; two sets of similarity s share none with a chance of
   ``(1 - s**rows) ** bands`` (3e-6 at 0.8 with the defaults). Each bucket member is paired with the
   bucket's smallest id, and a pair stays if its signatures agree well enough. A bucket in which some
   member does not agree with the smallest id is walked whole, from each member to those not reached yet.
3. Connected pairs form families: small sets of documents outside which no member can have a link.
   Inside a family every link is decided on full sets, walking from each member to those not reached
   yet. Families are dealt over tasks by volume; one larger than a task's share is cut into blocks,
   and every pair of blocks is walked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbook.llm.components import connected_components
from signalbook.llm.words import hashed_words, mix, text_slices
from signalbook.sources.sinks import reuse
from signalbook.sources.tables import read_table

#: Share of equal signature bytes below which a pair of bucket members is dropped: five standard
#: deviations under a similarity of 0.8 with 96 minima.
SIGNATURE_MARGIN = 0.2
#: Shingles that one task compares at a time (8 bytes each).
BLOCK_SHINGLES = 1_000_000
#: Members of buckets that one task walks at a time; a larger bucket stands alone.
WALKED_MEMBERS = 200_000
#: Bits that mark the documents of all families (2 MB), however many there are.
MARKS = 2**24


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; one shingle if it has fewer words than ``width``."""
    words, begins = hashed_words(texts)
    n = len(words)
    spread = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(width):
            spread[: n - k] = mix(spread[: n - k] + words[k:] + np.uint64(k + 1)) if k < n else 0
        out = []
        for a, b in zip(begins[:-1], begins[1:]):
            if b - a >= width:
                out.append(np.unique(spread[a : b - width + 1]))
            elif b > a:
                h = np.zeros(1, np.uint64)
                for w in words[a:b]:
                    h = mix(h * np.uint64(3) + w)
                out.append(h)
            else:
                out.append(np.zeros(0, np.uint64))
    return out


def minima(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Smallest value of each universal hash over the set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(x), 256):  # blocks that stay in the processor's cache
        np.minimum(least, (x[i : i + 256, None] * factors + shifts).min(0), out=least)
    return least


def _fingerprint(width: int, bands: int, rows: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                        ("bands", pa.list_(pa.int64())), ("signature", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.Generator(np.random.PCG64(1618))
        factors = rng.integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        shifts = rng.integers(0, 2**32, bands * rows, dtype=np.uint32)
        salts = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            ids = batch.column(0)
            for part, texts in text_slices(batch.column(1)):
                sizes, a, b, keys, signatures = [], [], [], [], []
                for s in shingle_sets(texts, width):
                    sizes.append(len(s))
                    a.append(int(s.sum(dtype=np.uint64).view(np.int64)))
                    b.append(int(mix(s).sum(dtype=np.uint64).view(np.int64)))
                    if not len(s):
                        keys.append([])
                        signatures.append(b"")
                        continue
                    least = minima(s, factors, shifts)
                    key = salts.copy()
                    for column in least.reshape(bands, rows).T:
                        key = mix(key + column)
                    keys.append(key.view(np.int64))
                    signatures.append(least.astype(np.uint8).tobytes())
                yield pa.RecordBatch.from_arrays([ids[part.start : part.stop], pa.array(sizes, pa.int64()), pa.array(a, pa.int64()),
                                                  pa.array(b, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(signatures, pa.binary())], schema=schema)

    return run


def _agreeing(least_share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("su", "sv"))
            yield batch.select(["u", "v"]).filter(pa.array((one == two).mean(1) >= least_share))

    return run


def _walk_buckets(least_share: float):
    """Links that join all members of a bucket which agree, directly or over others."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("key")
        keys, ids = group.column("key").to_numpy(), group.column("doc_id").to_numpy()
        signatures = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
        first = np.arange(len(ids))
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            rest = np.arange(a, b)
            while len(rest):
                start, rest = rest[0], rest[1:]
                waiting = [start]
                while waiting and len(rest):
                    near = (signatures[rest] == signatures[waiting.pop()]).mean(1) >= least_share
                    first[rest[near]] = start
                    waiting.extend(rest[near])
                    rest = rest[~near]
        linked = first != np.arange(len(ids))
        return pa.table({"u": ids[first[linked]], "v": ids[linked]})

    return run


def linked_sets(ids: np.ndarray, sets: list[np.ndarray], similarity_pct: int) -> np.ndarray:
    """For each set the smallest id it reaches over links of at least ``similarity_pct`` percent."""
    sizes = np.array([len(s) for s in sets], np.int64)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(int(codes.max()) + 1, bool)
    order = np.argsort(ids, kind="stable")
    root = np.full(len(ids), -1, np.int64)
    rest = order  # not reached yet, smallest id first
    while len(rest):
        waiting, root[rest[0]], top = [rest[0]], ids[rest[0]], ids[rest[0]]
        rest = rest[1:]
        stale = True
        while waiting and len(rest):
            at = waiting.pop()
            if stale:
                flat = np.concatenate([held[i] for i in rest])
                starts = np.concatenate([[0], np.cumsum(sizes[rest])[:-1]])
            marked[held[at]] = True
            shared = np.add.reduceat(marked[flat], starts, dtype=np.int64)
            marked[held[at]] = False
            near = 100 * shared >= similarity_pct * (sizes[at] + sizes[rest] - shared)
            stale = bool(near.any())
            if stale:
                root[rest[near]] = top
                waiting.extend(rest[near])
                rest = rest[~near]
    return root


def _link_families(width: int, similarity_pct: int):
    def run(group: pa.Table) -> pa.Table:
        u, v = [], []
        group = group.sort_by("family")
        families = group.column("family").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(families)) + 1), len(families)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            part = group.slice(a, b - a)
            sets = [s for _, texts in text_slices(part.column("text").combine_chunks()) for s in shingle_sets(texts, width)]
            ids = part.column("doc_id").to_numpy()
            u.append(ids)
            v.append(linked_sets(ids, sets, similarity_pct))
        return pa.table({"u": np.concatenate(u), "v": np.concatenate(v)})

    return run


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``ids``, and a few others whose hash meets the same bit."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    marks = ids.groupBy(word.alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("marks"))
    found = docs.withColumn("word", word).join(F.broadcast(marks), "word")  # MARKS / 64 rows at most
    return found.where(F.getbit("marks", bit) == 1).drop("word", "marks")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    similarity_pct: int = 80, bands: int = 24, rows: int = 4) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked when they share at least ``similarity_pct`` percent of the union of their
    ``width``-word shingles (A-Z lower-cased); ``component_id`` is the smallest id reachable over
    links and ``kept`` marks the document of that id. Null, empty and wordless texts have no shingle
    and stay alone. Repeated rows are returned as often as they occur. A row without an id belongs to
    no group and is kept.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    prints = reuse(docs.mapInArrow(_fingerprint(width, bands, rows),
                                   "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"))
    named = prints.where("doc_id is not null and n_shingles > 0")
    classes = named.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    first = named.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    keys = first.select("doc_id", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.count("*").alias("members")).where("members > 1")
    held = keys.join(buckets, "key")
    pairs = held.select(F.col("low").alias("u"), F.col("doc_id").alias("v")).where("u < v").distinct()
    signatures = first.select("doc_id", "signature")
    signed = pairs.join(signatures.toDF("u", "su"), "u").join(signatures.toDF("v", "sv"), "v")
    least_share = similarity_pct / 100 - SIGNATURE_MARGIN
    agreeing = reuse(signed.mapInArrow(_agreeing(least_share), "u long, v long"))
    apart = held.where("members > 2 and low < doc_id").join(agreeing.toDF("low", "doc_id"), ["low", "doc_id"], "left_anti")
    mixed = reuse(keys.join(apart.select("key").distinct(), "key", "left_semi"))
    place = F.pmod(F.xxhash64("key"), F.lit(mixed.count() // WALKED_MEMBERS * 8 + 8))
    walked = mixed.join(signatures, "doc_id").groupBy(place.alias("place")).applyInArrow(_walk_buckets(least_share), "u long, v long")
    candidates = agreeing.unionAll(walked)

    families = reuse(connected_components(candidates).join(
        first.select(F.col("doc_id").alias("node"), "n_shingles"), "node").select(
        F.col("node").alias("doc_id"), F.col("component").alias("family"), "n_shingles"))
    volume = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    bins = int((families.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK_SHINGLES) + 1
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = families.join(volume, "family").select("doc_id", "family", "blocks", block.alias("block"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = dealt.select("doc_id", "family", "blocks", "block", others.alias("other")).select(
        "doc_id", "family",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(bins))).otherwise(F.col("family")).alias("place"),
        F.when(F.col("blocks") == 1, -1).otherwise(F.least("block", "other")).alias("i"),
        F.greatest("block", "other").alias("j"))
    dealt = reuse(dealt)
    # Most texts belong to no family; the marks keep them out of the shuffle.
    links = _marked(docs, dealt).join(dealt, "doc_id").groupBy("place", "i", "j").applyInArrow(_link_families(width, similarity_pct), "u long, v long")
    reached = connected_components(links)

    named_classes = classes.join(reached, classes.first_id == reached.node, "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "first_id").alias("class_component"))
    out = prints.select("doc_id", "n_shingles", "set_a", "set_b").join(named_classes, ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=2)
