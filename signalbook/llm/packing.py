"""Packing documents into training sequences beside their lexical neighbours.

The corpus is counted first: how many documents hold each word. Then documents are dealt into shards by
content, wherever in the input they lie. A document goes by the most widespread of its words that few
enough documents hold, so two documents meet with a chance that grows with the words they share. A shard
gets a BM25 inverted index, weighted by the counts of the whole corpus; the open window's seed document
asks it for the best-matching documents not used yet, which follow it until the window is full. The
document that crosses the window's end is cut there, and its rest seeds the next window. What a shard has
left at the end is cut into sequences whose lengths are powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from signalbook.llm.pretokens import unit_edges
from signalbook.llm.token_counts import byte_letters
from signalbook.llm.words import byte_hashes, hashed_words, joined, mix, release_memory, text_slices
from signalbook.sources.tables import read_table

#: Characters of text that make up one shard, and units a task remembers. Both bound memory.
SHARD_CHARS, KEPT_UNITS = 4_000_000, 1_000_000
#: Bits of a unit's hash that lead to its slot. A later unit takes the place of an earlier one.
SLOT_BITS = 21
#: Characters for each partition of shards, as long as that makes no more than so many partitions.
PARTITION_CHARS, MOST_PARTITIONS = 16_000_000, 100_000
#: Documents that may hold the word by which they are dealt.
GROUP_DOCUMENTS = 300
K1, B = 1.2, 0.75
#: Words are told apart by 44 bits of their hashes and counted by 20, in a table of fixed size.
DOC_BITS, BIN_BITS = 20, 20


def unit_tokens(spec: dict, vocabulary: str) -> Callable[[str], list[int]]:
    """Token ids of a single unit under a ``tokenizers`` JSON file, given parsed and as text.

    Where the merges stand in the order of the ids they make, as is usual, an id is also its merge's rank.
    ``tiktoken`` then gives the same ids several times faster.
    """
    ids, specials = spec["model"]["vocab"], {t["content"] for t in spec["added_tokens"]}
    made = [ids["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in spec["model"]["merges"]]
    if all(a < b for a, b in zip(made, made[1:])):
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): k for token, k in ids.items() if token not in specials}
        return tiktoken.Encoding("units", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    library = Tokenizer.from_str(vocabulary)
    return lambda unit: library.encode(unit, add_special_tokens=False).ids


class UnitEncoder:
    """Token ids of whole texts from a ``tokenizers`` JSON file. Units are remembered by their hashes."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = re.compile(b"|".join(re.escape(s.encode()) for s in sorted(self.specials, key=len, reverse=True)) or b"(?!)")
        self.tokens_of = unit_tokens(spec, vocabulary)
        self._restart()

    def _restart(self) -> None:
        """A unit's hash leads to a slot. If the slot holds that hash, the unit's ids are ``pool[start : start + size]``."""
        self.hashes = np.zeros(1 << SLOT_BITS, np.uint64)
        self.hashes[0] = ~self.hashes[0]  # no hash that leads to a slot equals what the empty slot holds
        self.spans = np.zeros(1 << SLOT_BITS, np.int64)  # start << 32 | size
        self.pool, self.kept = array("i"), 0

    def _learn(self, units: list[str]) -> np.ndarray:
        """Put the ids of new units into the pool; their spans there."""
        found = [[self.specials[u]] if u in self.specials else self.tokens_of(u) for u in units]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self.pool) + np.cumsum(sizes) - sizes
        self.pool.extend(chain.from_iterable(found))
        self.kept += len(units)
        return starts << 32 | sizes

    def encode(self, texts: list[str | None], end_id: int) -> list[np.ndarray]:
        """Ids of each text, closed by ``end_id``."""
        if not texts:
            return []
        if self.kept > KEPT_UNITS:
            self._restart()
        data, begins, text = joined(texts)
        closing = begins[1:] - 1
        special = [m.span() for a, b in zip(begins.tolist(), closing.tolist()) for m in self.special.finditer(text, a, b)] if self.special.search(text) else []
        edges = unit_edges(text, closing, special)
        ends = np.append(edges[1:], len(data))
        hashes = byte_hashes(data, edges, ends)
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        spans = self.spans[slots]
        new = np.flatnonzero(self.hashes[slots] != hashes)
        if len(new):
            distinct, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            at = new[first]
            learnt = self._learn([text[a:b].decode("utf-8", "surrogatepass") for a, b in zip(edges[at].tolist(), ends[at].tolist())])
            spans[new] = learnt[which]
            self.hashes[slots[at]], self.spans[slots[at]] = distinct, learnt
        pool = np.append(np.array(self.pool, np.int32), np.int32(end_id))
        last = np.searchsorted(edges, closing)
        spans[last] = len(pool) - 1 << 32 | 1
        first, taken = spans >> 32, spans & 0xFFFFFFFF
        stops = np.cumsum(taken)
        places = np.repeat(first - stops + taken, taken)
        places += np.arange(len(places))
        return np.split(pool[places], stops[last][:-1])


@lru_cache(2)
def encoder(vocabulary: str) -> UnitEncoder:
    """One encoder per worker process and vocabulary."""
    return UnitEncoder(vocabulary)


def term_documents(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of term and document in order, and how often each occurs, from the words of all documents."""
    low = np.uint64((1 << DOC_BITS) - 1)
    pairs = np.sort((words & ~low) | np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes))
    starts = np.flatnonzero(np.diff(pairs, prepend=~pairs[:1]))
    return pairs[starts] & ~low, (pairs[starts] & low).astype(np.int64), np.diff(starts, append=len(pairs))


def bins(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - BIN_BITS)).astype(np.int64)


@dataclass(frozen=True)
class CorpusCounts:
    """Sizes of the whole corpus, and for each bin of words how many documents hold them."""

    documents: int
    words: int
    chars: int
    holders: np.ndarray

    def weights(self) -> np.ndarray:
        """BM25's weight of the words of each bin. Words that share a bin count as one."""
        held = np.minimum(self.holders, self.documents)
        return np.log1p((self.documents - held + 0.5) / (held + 0.5)).astype(np.float32)

    def group_limit(self) -> int:
        """Documents that may hold the word by which they are dealt; more where most bins are fuller than that."""
        used = self.holders[self.holders > 0]
        return max(GROUP_DOCUMENTS, 2 * int(np.median(used))) if len(used) else GROUP_DOCUMENTS


def corpus_counts(texts: DataFrame) -> CorpusCounts:
    """Count every text of the only column. The result has a fixed size, however large the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, totals = np.zeros(1 << BIN_BITS, np.int64), np.zeros(3, np.int64)
        for batch in batches:
            for _, part in text_slices(batch.column(0), 2_000_000):
                words, begins = hashed_words(part)
                holders += np.bincount(bins(term_documents(words, np.diff(begins))[0]), minlength=len(holders))
                totals += len(part), len(words), sum(len(t or "") for t in part)
        used = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, [-1, -2, -3])), pa.array(np.append(holders[used], totals))], names=["bin", "n"])

    found = texts.mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    at, n = (found.column(c).to_numpy() for c in ("bin", "n"))
    table = np.zeros((1 << BIN_BITS) + 3, np.int64)
    table[at] = n  # the three sums stand at the end
    return CorpusCounts(int(table[-1]), int(table[-2]), int(table[-3]), table[:-3])


def content_keys(words: np.ndarray, begins: np.ndarray, ids: np.ndarray, holders: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """For each document the group it belongs to and its place there, from its words.

    The group is the most widespread word that at most ``limit`` documents hold, the place the rarest word.
    Where all words are more common, as in a large family of copies, the documents that share the rarest
    one are split by id into groups of about ``limit``. Documents without words are spread by id.
    """
    group, place = mix(ids.astype(np.uint64)), np.zeros(len(ids), np.int64)
    full = np.flatnonzero(np.diff(begins))
    if len(full):
        at = bins(words)
        held = holders[at]
        ranked = held << BIN_BITS | at
        rarest = np.minimum.reduceat(ranked, begins[full])
        widest = np.maximum.reduceat(np.where(held <= limit, ranked, -1), begins[full])
        salt = group[full] % (1 + (rarest >> BIN_BITS) // limit).astype(np.uint64)
        group[full] = mix(np.where(widest >= 0, widest.astype(np.uint64), mix(rarest.astype(np.uint64)) + salt))
        place[full] = rarest
    return group.view(np.int64), place


class NeighbourIndex:
    """BM25 scores of one shard's documents against each other."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, weights: np.ndarray, mean_words: float):
        """``words``: hashes of all words in document order; ``counts``: words of each document.

        ``weights`` and ``mean_words`` describe the whole corpus.
        """
        self.n = len(counts)
        terms, doc, often = term_documents(words, counts)
        term = np.cumsum(np.diff(terms, prepend=terms[:1]) != 0)
        shared = np.bincount(term)[term] > 1 if len(term) else np.zeros(0, bool)
        terms, doc, often, term = terms[shared], doc[shared], often[shared], term[shared]
        norm = K1 * (1 - B + B * counts / max(mean_words, 1e-9))
        self.posted = doc
        self.scores = weights[bins(terms)] * often * (K1 + 1) / (often + norm[doc])
        self.begins = np.searchsorted(term, np.arange(term[-1] + 2 if len(term) else 1))
        self.terms = term[np.argsort(doc, kind="stable")]
        self.term_begins = np.append(0, np.cumsum(np.bincount(doc, minlength=self.n)))

    def rate(self, seed: int) -> np.ndarray:
        """BM25 score of every document for the words of ``seed``."""
        terms = self.terms[self.term_begins[seed] : self.term_begins[seed + 1]]
        starts, sizes = self.begins[terms], self.begins[terms + 1] - self.begins[terms]
        stops = np.cumsum(sizes)
        at = np.repeat(starts - (stops - sizes), sizes) + np.arange(stops[-1] if len(stops) else 0)
        return np.bincount(self.posted[at], self.scores[at], self.n)


def fill_windows(lengths: np.ndarray, rate, window: int) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece; ``rate(seed)`` scores neighbours."""
    pieces, sequence, used, free = [], 0, 0, np.ones(len(lengths), bool)
    left = int(lengths.sum())
    room = window if left >= window else 1 << max(left.bit_length() - 1, 0)
    seed, scores, upcoming = -1, None, 0
    while left:
        if seed < 0:
            while not free[upcoming]:
                upcoming += 1
            doc = seed = upcoming
        else:
            if scores is None:
                scores = np.where(free, rate(seed), 0)
            doc = int(scores.argmax())
            if scores[doc] > 0:
                scores[doc] = 0
            else:  # no neighbour is left: the next document in order becomes the seed
                while not free[upcoming]:
                    upcoming += 1
                doc = seed = upcoming
                scores = None
        free[doc] = False
        start, size = 0, int(lengths[doc])
        while start < size:
            n = min(size - start, room - used)
            pieces.append((doc, start, n, sequence, used))
            start, used, left = start + n, used + n, left - n
            if used == room:
                sequence, used = sequence + 1, 0
                room = window if left >= window else 1 << max(left.bit_length() - 1, 0)
                seed, scores = (doc, None) if start < size else (-1, None)
    return pieces


def packed(docs: DataFrame, vocabulary_path: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id",
           text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset[, ids].

    Every document becomes its token ids and ``end_id``; a null or empty text is ``end_id`` alone.
    Each id lies in exactly one piece; pieces of a ``sequence_id`` follow each other without gaps, in
    sequences of ``window`` ids or of a smaller power of two. ``ids_crc32`` is taken over the piece's
    ids as little-endian 32-bit numbers; ``with_ids`` adds the ids. Repeated rows are packed as often
    as they occur. Documents of like content are brought together from the whole table; this moves each text
    once. A text longer than a shard is a shard of its own and must fit into a task's memory.
    """
    if window < 1 or window & (window - 1):
        raise ValueError("window must be a power of two")
    vocabulary = Path(vocabulary_path).read_text("utf-8")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    corpus = corpus_counts(rows.select("text"))
    holders, limit, weights, mean_words = corpus.holders, corpus.group_limit(), corpus.weights(), corpus.words / max(corpus.documents, 1)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.fill_null(batch.column(0), -1).to_numpy(zero_copy_only=False)
            for part, texts in text_slices(batch.column(1), 2_000_000):
                keys = content_keys(*hashed_words(texts), ids[part], holders, limit)
                own = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([*map(pa.array, keys), *own.columns], names=["content", "place", "doc_id", "text"])

    def pack(doc_ids: list, tokens: list, words: list, counts: list, first: int) -> tuple[pa.RecordBatch, int]:
        lengths = np.array([len(t) for t in tokens], np.int64)
        index = NeighbourIndex(np.concatenate(words), np.concatenate(counts), weights, mean_words)
        pieces = fill_windows(lengths, index.rate, window)
        ids = [np.ascontiguousarray(tokens[d][s : s + n], "<u4") for d, s, n, _, _ in pieces]
        doc, start, length, sequence, offset = np.array(pieces, np.int64).T
        columns = [pa.array([doc_ids[d] for d in doc], pa.int64()), start, length, [zlib.crc32(i) for i in ids], lengths[doc], sequence + first, offset]
        arrays = [c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns]
        arrays += [pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32()))] if with_ids else []
        return pa.RecordBatch.from_arrays(arrays, names=names + ["ids"] * with_ids), first + int(sequence[-1]) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, following = encoder(vocabulary), TaskContext.get().partitionId() << 40
        shard: tuple[list, list, list, list] = [], [], [], []
        chars = 0
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for part, texts in text_slices(batch.column(1), 2_000_000):
                hashes, begins = hashed_words(texts)
                for held, new in zip(shard, (doc_ids[part], tool.encode(texts, end_id), [hashes], [np.diff(begins)])):
                    held.extend(new)
                chars += sum(len(t or "") + 8 for t in texts)  # empty texts fill a shard too
                if chars >= SHARD_CHARS:
                    out, following = pack(*shard, following)
                    yield out
                    shard, chars = ([], [], [], []), 0
        if shard[0]:
            yield pack(*shard, following)[0]
        del shard
        release_memory()

    schema = ", ".join(f"`{n}` long" for n in names) + ", ids array<int>" * with_ids
    partitions = min(corpus.chars // PARTITION_CHARS + 1, MOST_PARTITIONS)
    dealt = rows.mapInArrow(deal, "content long, place long, doc_id long, text string").repartition(partitions, "content")
    return dealt.sortWithinPartitions("content", "place", "doc_id").select("doc_id", "text").mapInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens of the vocabulary in ``TOKENIZER_DIR``."""
    return packed(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
