"""Token counts from a byte-level BPE vocabulary compiled into a deterministic transducer.

A state holds all that later bytes can depend on: every start from which a token may still be
growing, the token in front of that start, and how many tokens fewer stand there than here. Reading
a byte finds the one token that now ends the unit; the transition carries the net number of tokens
emitted, which is negative when a longer token takes the place of several. The count of a unit is
the sum over its transitions. States are built when first reached and then kept, so known paths cost
one lookup a byte.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbook.llm.pretokens import distinct_units
from signalbook.llm.words import text_slices
from signalbook.sources.tables import read_table

#: Transducer states and units a task keeps; beyond that it starts afresh. Bounds memory only.
KEPT_STATES, KEPT_UNITS = 150_000, 200_000


def byte_letters() -> dict[str, int]:
    """The printable character by which the vocabulary file writes each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenCounter:
    """Transducer over the bytes of one unit, compiled from a ``tokenizers`` JSON file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        split = spec["pre_tokenizer"]
        if spec["model"]["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"] or spec["normalizer"]:
            raise ValueError("not a plain byte-level BPE vocabulary")
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self.rank: dict[tuple[bytes, bytes], int] = {}
        for k, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[as_bytes(a), as_bytes(b)] = k
        self.tokens = [bytes([b]) for b in range(256)] + [a + b for a, b in self.rank]
        self.trie: list[dict[int, int]] = [{}]
        self.token_at: list[int] = [-1]
        for k, token in enumerate(self.tokens):
            node = 0
            for b in token:
                if b not in self.trie[node]:
                    self.trie[node][b] = len(self.trie)
                    self.trie.append({})
                    self.token_at.append(-1)
                node = self.trie[node][b]
            self.token_at[node] = k
        ids = {token: k for k, token in enumerate(self.tokens)}
        self.halves = [(k, k) for k in range(256)] + [(ids.get(a, len(ids)), ids.get(b, len(ids))) for a, b in self.rank]
        self.merged = {halves: k for k, halves in enumerate(self.halves) if k >= 256}
        made_once = len(ids) == len(self.tokens) == 256 + len(spec["model"]["merges"])
        in_order = made_once and all(max(halves) < k and self._unmerge(*halves, k) for halves, k in self.merged.items())
        self.fits = lru_cache(1 << 17)(self._unmerge if in_order else self._merge)
        self.units: dict[str, int] = {}
        self._restart()

    def _restart(self) -> None:
        self.state_of: dict[tuple, int] = {((0, -1, 0),): 0}
        self.starts: list[tuple] = [((0, -1, 0),)]
        self.moves: list[dict[int, tuple[int, int]]] = [{}]

    def _merge(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives back just these two."""
        parts = [bytes([b]) for b in self.tokens[left] + self.tokens[right]]
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda k: self.rank.get((parts[k], parts[k + 1]), 1 << 30))
            if (parts[best], parts[best + 1]) not in self.rank:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts == [self.tokens[left], self.tokens[right]]

    def _unmerge(self, left: int, right: int, before: int = 1 << 30) -> bool:
        """The same as :meth:`_merge`, where tokens are numbered in the order of their merges.

        Takes the merges next to the seam back, last first. The tokens fit unless the two parts that met at the
        seam at some time would have merged sooner than either of them did with its other neighbour.
        """
        while self.merged.get((left, right), before) >= before:
            if left < 256 and right < 256:
                return True
            if left > right:
                before, left = left, self.halves[left][1]
            else:  # of equal pairs the left one merges first
                before, right = right + 1, self.halves[right][0]
        return False

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """Build the transition: the next state and the net number of tokens emitted."""
        grown = [(self.trie[node][byte], left, fewer) for node, left, fewer in self.starts[state] if byte in self.trie[node]]
        for node, left, fewer in grown:
            token = self.token_at[node]
            if token >= 0 and (left < 0 or self.fits(left, token)):
                break
        emitted = fewer + 1
        key = (*((n, l, f - emitted) for n, l, f in grown if self.trie[n]), (0, token, 0))
        target = self.state_of.setdefault(key, len(self.starts))
        if target == len(self.starts):
            self.starts.append(key)
            self.moves.append({})
        self.moves[state][byte] = found = target, emitted
        return found

    def count_unit(self, unit: str) -> int:
        if unit in self.specials:
            return 1
        state = total = 0
        for byte in unit.encode("utf-8", "replace"):
            state, emitted = self.moves[state].get(byte) or self._move(state, byte)
            total += emitted
        if len(self.starts) > KEPT_STATES:
            self._restart()
        return total

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Number of tokens of each whole text."""
        units, which, begins = distinct_units(texts, self.specials)
        if len(self.units) > KEPT_UNITS:
            self.units.clear()
        known = self.units
        counts = np.empty(len(units) + 1, np.int64)
        for k, unit in enumerate(units):
            n = known.get(unit)
            if n is None:
                n = self.count_unit(unit)
                if len(unit) < 100:
                    known[unit] = n
            counts[k] = n
        sums = np.concatenate([[0], np.cumsum(counts[which])])
        return sums[begins[1:]] - sums[begins[:-1]]


@lru_cache(2)
def counter(vocabulary: str) -> TokenCounter:
    """One transducer per worker process and vocabulary."""
    return TokenCounter(vocabulary)


def token_counts(docs: DataFrame, vocabulary_path: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    ``n_tokens`` equals what the vocabulary's own library gives for the whole text without added
    begin or end tokens; special strings inside a text count as one token. Null and empty texts have
    none. ``over_limit`` marks more than ``limit`` tokens. Rows stay where they are.
    """
    vocabulary = Path(vocabulary_path).read_text("utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = counter(vocabulary)
        for batch in batches:
            counts = np.concatenate([np.zeros(0, np.int64), *(tool.count(texts) for _, texts in text_slices(batch.column(1)))])
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(counts), pa.array(counts > limit)],
                                             names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary of ``TOKENIZER_DIR``."""
    return token_counts(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
