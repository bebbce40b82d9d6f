"""Scores of texts under an n-gram model learned from the corpus itself.

The texts are read once and kept as blocks of word numbers, in a table bucketed by block, so that no later
step moves them; what a block was told lies beside it in the same way. Step by step the blocks ask how often their n-grams occur in all training texts. A question
is a sorted run of n-gram hashes, which packs well; runs of one hash range meet in one task, which answers
every block. A block then builds an Elias-Fano trie of its own n-grams, with the counts of the whole corpus,
and scores its texts through it. So no task ever holds the model of the whole corpus, a frequent word costs no
task more than a rare one, and every n-gram that occurs twice counts, however large the corpus. An n-gram is
only asked for if both shorter ones in it occur twice, since it cannot otherwise.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbook.llm.languages import held_out
from signalbook.llm.ngram_trie import NgramTrie, build, mapped
from signalbook.llm.words import hashed_words, mix, release_memory, text_slices
from signalbook.sources.sinks import shared_dir, shuffles_removed
from signalbook.sources.tables import read_table

END = np.uint64(1)  # closes every text; word hashes meet it with a chance of 2**-64
CONTEXT = np.uint64(99)  # tells questions about what follows an n-gram from those about the n-gram
BLOCK_CHARS = 4_000_000  # texts that a task holds at a time; bounds its memory
PART_CHARS = 6_000_000  # characters of the corpus for each hash range
KEY_BITS = 56  # of a hash that questions hold; among 10**10 n-grams one meets another with a chance of 10**-7
SLICE_TOKENS = 100_000
LEAST = 2  # occurrences from which an n-gram counts
DISCOUNT = 0.75

BLOCKS = "block long, doc_ids binary, trains binary, sizes binary, vocabulary binary, numbers binary"
QUESTIONS = "part long, block long, keys binary, first binary, second binary"
ANSWERS = "block long, part long, first binary, second binary, owned binary, tokens long, words long"


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by ``END``, and where each text begins."""
    words, begins = hashed_words(texts)
    return np.insert(words, begins[1:], END), begins + np.arange(len(begins))


def packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: equal bytes side by side compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def packed_small(values: np.ndarray) -> bytes:
    """Like :func:`packed` for 64-bit values of 0 or more, without the upper bytes that are zero in all of them.

    The first byte tells how many bytes of each value are left.
    """
    left = max(-(-int(values.max(initial=0)).bit_length() // 8), 1)
    return bytes([left]) + np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :left].T).tobytes()


def unpacked_small(data: bytes, kind: type = np.int64) -> np.ndarray:
    values = np.zeros(((len(data) - 1) // data[0], 8), np.uint8)
    values[:, : data[0]] = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1).T
    return values.view(kind).ravel()


def packed_rising(keys: np.ndarray) -> bytes:
    return packed_small(np.diff(keys, prepend=np.uint64(0)))


def unpacked_rising(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked_small(data, np.uint64), dtype=np.uint64)


def order_of(keys: np.ndarray) -> np.ndarray:
    """A stable ``np.argsort`` for hashes, in half its time.

    Sorts the upper bits with the places in the lower ones, then puts right what only the lower bits tell apart.
    """
    bits = len(keys).bit_length()
    places = np.arange(len(keys), dtype=np.uint64)
    order = (np.sort(keys >> np.uint64(bits) << np.uint64(bits) | places) & np.uint64((1 << bits) - 1)).astype(np.int64)
    ordered = keys[order]
    return order[np.argsort(ordered, kind="stable")] if (ordered[1:] < ordered[:-1]).any() else order


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, where each first stands, and for every hash its number among them."""
    order = order_of(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return ordered[new], order[new], which


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of whole texts as sorted vocabularies and word numbers."""
    number, held, chars = TaskContext.get().partitionId() << 32, [], 0

    def block() -> pa.RecordBatch:
        ids, trains, words, sizes = (np.concatenate(c) for c in zip(*held))
        vocabulary, numbers = np.unique(words, return_inverse=True)
        row = [number, packed(ids), packed(trains), packed(sizes), packed_rising(vocabulary), packed(numbers.astype(np.int32))]
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in row], names=["block", "doc_ids", "trains", "sizes", "vocabulary", "numbers"])

    for batch in batches:
        ids, trains = batch.column(0).to_pylist(), batch.column(1).to_numpy(zero_copy_only=False).astype(np.uint8)
        for part, texts in text_slices(batch.column(2)):
            words, begins = tokens(texts)
            # an id may be null: the second half of each pair says so
            pairs = np.array([(i or 0, i is None) for i in ids[part]], np.int64).ravel()
            held.append((pairs, trains[part], words, np.diff(begins)))
            chars += sum(len(t or "") for t in texts)
            if chars >= BLOCK_CHARS:
                yield block()
                number, held, chars = number + 1, [], 0
    if held:
        yield block()
    held = []
    release_memory()


@dataclass
class Level:
    """Distinct n-grams of one length in a block, sorted by hash."""

    keys: np.ndarray
    rows: np.ndarray  # for each token the n-gram that ends there, or -1
    context: np.ndarray  # row of the n-gram without its last word, one level below
    word: np.ndarray  # number of the last word
    here: np.ndarray  # occurrences in this block's training texts
    count: np.ndarray | None = None  # occurrences in all training texts; 0 if fewer than LEAST, but for words
    owned: np.ndarray | None = None  # each n-gram is owned by one of the blocks that hold it
    followed: np.ndarray | None = None  # counts and number of the longer n-grams that begin with this one
    followers: np.ndarray | None = None


class Block:
    def __init__(self, row: dict[str, bytes]):
        self.vocabulary, self.numbers = unpacked_rising(row["vocabulary"]), unpacked(row["numbers"], np.int32)
        self.doc_ids, self.trains = unpacked(row["doc_ids"], np.int64).reshape(-1, 2), unpacked(row["trains"], np.uint8)
        sizes = unpacked(row["sizes"], np.int64)
        self.begins = np.append(0, np.cumsum(sizes))
        self.fresh = np.zeros(len(self.numbers), bool)
        self.fresh[self.begins[:-1]] = True
        self.training = np.repeat(self.trains, sizes)
        here = np.bincount(self.numbers, self.training, len(self.vocabulary)).astype(np.int64)
        every = np.arange(len(self.vocabulary))
        self.levels = [Level(self.vocabulary, self.numbers, every, every, here)]

    def _longer(self) -> Level:
        """N-grams one word longer whose two shorter ones both occur often enough."""
        last = self.levels[-1]
        known = (last.rows >= 0) & (last.count[last.rows] >= LEAST)
        at = np.flatnonzero(known[1:] & known[:-1] & ~self.fresh[1:]) + 1
        contexts = last.rows[at - 1]
        size = np.uint64(len(self.levels) + 1)
        keys, first, which = distinct(mix(mix(last.keys + size)[contexts] + self.vocabulary[self.numbers[at]]))
        rows = np.full(len(self.numbers), -1, np.int32)
        rows[at] = which
        here = np.bincount(which, self.training[at], len(keys)).astype(np.int64)
        return Level(keys, rows, contexts[first], self.numbers[at][first], here)

    def learn(self, answers: dict[int, list[dict]], step: int, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """Take in the answers to all earlier steps; return this step's keys, in order, with their two values.

        Step k asks for n-grams of k words and, once those of k - 1 words are counted, for what follows those of k - 2.
        Step ``order + 1`` is the last; after it nothing is left to ask.
        """
        for k in range(1, min(step, order + 1) + 1):
            if 1 < k <= order:
                self.levels.append(self._longer())
            asked = self.levels[k - 1] if k <= order else None
            keys, first = (asked.keys, asked.here) if asked else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            second, n = np.zeros(len(keys), np.int64), len(keys)
            if k > 2:
                context, after = self.levels[k - 3], self.levels[k - 2]
                often = np.flatnonzero(context.count >= LEAST)
                own = after.owned & (after.count >= LEAST)
                sums = [np.bincount(after.context, v, len(context.keys)).astype(np.int64)[often] for v in (after.count * own, own)]
                keys = np.concatenate([keys, mix(context.keys[often] + CONTEXT)])
                first, second = np.concatenate([first, sums[0]]), np.concatenate([second, sums[1]])
            by_key = order_of(keys)
            if k == step:
                return keys[by_key], first[by_key], second[by_key]
            told = [np.empty(len(keys), kind) for kind in (np.int64, np.int64, bool)]
            parts = sorted(answers.get(k, []), key=lambda r: r["part"])
            firsts = [unpacked_small(r["first"]) for r in parts]
            for values, found in zip(told, (firsts, [unpacked_small(r["second"]) for r in parts],
                                            [np.unpackbits(np.frombuffer(r["owned"], np.uint8), count=len(f)).astype(bool) for r, f in zip(parts, firsts)])):
                values[by_key] = np.concatenate([*found, np.zeros(0, values.dtype)])
            if asked:
                asked.count, asked.owned = told[0][:n], told[2][:n]
            if k > 2:
                context.followed, context.followers = np.zeros((2, len(context.keys)), np.int64)
                context.followed[often], context.followers[often] = told[0][n:], told[1][n:]
        return None

    def trie(self, total: float) -> NgramTrie:
        """The trie of this block's n-grams that occur often enough in the corpus."""
        words = self.levels[0]
        place, levels, backs = np.arange(len(words.keys)), [], []
        for above, level in zip(self.levels[:-1], self.levels[1:]):
            back = np.ones(len(above.keys))
            often = above.count >= LEAST
            back[often] = np.clip(1 - (above.followed[often] - DISCOUNT * above.followers[often]) / above.count[often], 1e-6, 1)
            backs.append(back if above is words else back[used])
            used = np.flatnonzero(level.count >= LEAST)
            node, word = place[level.context[used]], level.word[used]
            by_node = np.argsort(node << 32 | word)
            used = used[by_node]
            levels.append((node[by_node], word[by_node].astype(np.int64), level.count[used]))
            place = np.full(len(level.keys), -1)
            place[used] = np.arange(len(used))
        return NgramTrie(mapped(build(words.keys, words.count, (words.count + 1) / total, levels, backs, DISCOUNT)))


def _by_step(answers: pa.Table) -> dict[int, list[dict]]:
    out: dict[int, list[dict]] = {}
    for row in answers.select(["step", "part", "first", "second", "owned"]).to_pylist():
        out.setdefault(row["step"], []).append(row)
    return out


def _ask(step: int, order: int, part_bits: int):
    """One row for each hash range in which a block has questions."""

    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        keys, first, second = Block(blocks.to_pylist()[0]).learn(_by_step(answers), step, order)
        parts = (keys >> np.uint64(64 - part_bits)).astype(np.int64)
        edges = np.flatnonzero(np.diff(parts, prepend=-1, append=-1)) if len(parts) else np.zeros(1, np.int64)
        spans = list(zip(edges[:-1], edges[1:]))
        block = blocks.column("block")[0].as_py()
        keys = keys << np.uint64(part_bits) >> np.uint64(part_bits + 64 - KEY_BITS)  # the range tells the upper bits
        out = pa.table({"part": pa.array([int(parts[a]) for a, _ in spans], pa.int64()), "block": pa.array([block] * len(spans), pa.int64()),
                        "keys": pa.array([packed_rising(keys[a:b]) for a, b in spans], pa.binary())}
                       | {name: pa.array([packed_small(v[a:b]) for a, b in spans], pa.binary()) for name, v in (("first", first), ("second", second))})
        release_memory()
        return out

    return run


def _answer(least: int, part_bits: int):
    """Sums over all blocks for every key of one hash range, in the order in which each block asked."""

    def run(key: tuple, questions: pa.Table) -> pa.Table:
        questions = questions.sort_by("block")
        runs = [unpacked_rising(k) for k in questions.column("keys").to_pylist()]
        edges = np.append(0, np.cumsum([len(r) for r in runs]))
        _, at, which = distinct(np.concatenate(runs) << np.uint64(part_bits + 64 - KEY_BITS))
        first, second = (np.bincount(which, np.concatenate([unpacked_small(v) for v in questions.column(c).to_pylist()])).astype(np.int64) for c in ("first", "second"))
        first[first < least] = 0
        owned = np.zeros(len(which), bool)
        owned[at] = first >= least
        spans, n = list(zip(edges[:-1], edges[1:])), len(runs)
        once = np.arange(n) == 0  # the range's own sums stand in one row
        return pa.table({"block": questions.column("block"), "part": pa.array([key[0].as_py()] * n, pa.int64()),
                         "first": pa.array([packed_small(first[which[a:b]]) for a, b in spans], pa.binary()), "second": pa.array([packed_small(second[which[a:b]]) for a, b in spans], pa.binary()),
                         "owned": pa.array([np.packbits(owned[a:b]).tobytes() for a, b in spans], pa.binary()),
                         "tokens": once * first.sum(), "words": once * np.count_nonzero(first)})

    return run


def _score(order: int, total: float):
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(blocks.to_pylist()[0])
        block.learn(_by_step(answers), order + 2, order)
        trie, counts = block.trie(total), block.levels[0].count
        base, ids = np.log10((counts + 1) / total), trie.word_ids(block.vocabulary)
        chances = np.empty(len(block.numbers))
        for start in range(0, len(chances), SLICE_TOKENS):
            before = max(start - order + 1, 0)  # words that the slice's first ones follow
            part = slice(before, start + SLICE_TOKENS)
            fresh = block.fresh[part].copy()
            fresh[0] = True
            numbers = block.numbers[part]
            chances[start : start + SLICE_TOKENS] = trie.score(ids[numbers], fresh, base[numbers])[start - before :]
        begins = block.begins[:-1]
        out = pa.table({"doc_id": pa.array(block.doc_ids[:, 0], mask=block.doc_ids[:, 1] == 1), "trains": block.trains.astype(bool), "n_tokens": np.diff(block.begins),
                        "n_known": np.add.reduceat((counts > 0)[block.numbers], begins, dtype=np.int64),
                        "base_score": np.add.reduceat(base[block.numbers], begins), "score": np.add.reduceat(chances, begins)})
        release_memory()
        return out

    return run


class BucketedTable:
    """Rows dealt by block where all executors can read them, so that grouping them by block needs no shuffle."""

    def __init__(self, spark: SparkSession, kind: str, schema: str, buckets: int):
        self.spark, self.buckets, self.name = spark, buckets, f"{kind}_{uuid.uuid4().hex}"
        path = f"{shared_dir(spark).rstrip('/')}/signalbook-reuse/{self.name}"
        empty = spark.createDataFrame([], schema)
        empty.write.bucketBy(buckets, "block").option("path", path).option("compression", "zstd").saveAsTable(self.name, format="parquet")

    def add(self, rows: DataFrame) -> None:
        with shuffles_removed(self.spark):
            rows.write.insertInto(self.name)

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)


def text_scores(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text", order: int = 3) -> DataFrame:
    """(doc_id, trains, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Rows where ``trains`` holds teach the model; all rows are scored. Tokens are the words (A-Z
    lower-cased) and one end of text, so null and empty texts have one token. ``base_score`` is the log10
    probability under add-one word frequencies, ``score`` the one under n-grams of up to ``order`` words (3 at most)
    with absolute discounting, which falls back on word frequencies. N-grams must occur twice. The trie's
    probabilities are quantised to 256 values a level. A very long text is a block of its own and must fit
    into a task's memory, at about 100 bytes a word.
    """
    if order not in (1, 2, 3):
        raise ValueError("order must be 1, 2 or 3")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(trains, F.lit(False)).alias("trains"), F.col(text_col).alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    part_bits = max(int(chars // PART_CHARS).bit_length(), 1)
    buckets = min(chars // BLOCK_CHARS + 1, 100_000)
    blocks, answers = (BucketedTable(docs.sparkSession, *kind, buckets) for kind in (("text_blocks", BLOCKS), ("text_answers", f"step int, {ANSWERS}")))
    blocks.add(rows.mapInArrow(_blocks, BLOCKS))

    for step in range(1, order + 2):
        asked = blocks.rows().groupBy("block").cogroup(answers.rows().groupBy("block")).applyInArrow(_ask(step, order, part_bits), QUESTIONS)
        told = asked.groupBy("part").applyInArrow(_answer(1 if step == 1 else LEAST, part_bits), ANSWERS)
        answers.add(told.select(F.lit(step).alias("step"), "*").repartition(buckets, "block"))
        if step == 1:
            n, distinct = (int(v or 0) for v in answers.rows().agg(F.sum("tokens"), F.sum("words")).first())
    scored = blocks.rows().groupBy("block").cogroup(answers.rows().groupBy("block")).applyInArrow(
        _score(order, float(n + distinct + 1)), "doc_id long, trains boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "trains", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document under a model that has not seen one fold in seven."""
    scored = text_scores(read_table(spark, data_dir, "documents"), ~held_out(folds=7, fold=2))
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
