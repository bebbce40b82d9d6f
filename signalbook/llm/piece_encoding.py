"""Encoding and decoding with a SentencePiece BPE model, without its merge loop.

For every prefix of a word there is exactly one token that ends the prefix's encoding. A matching
automaton lists the pieces that end at each character; the right one is the piece whose start has a
last token that it may follow. Two tokens may stand side by side if plain merging of their joined
text gives back just these two. The table of last tokens is filled in one pass, so a word of any
length costs time in proportion to it, and the ids are read off backwards.

No piece holds a space mark behind another character, so no merge crosses the start of a word, and
words can be encoded one by one; each task keeps the words it has met.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbook.sources.tables import read_table

MARK = "▁"  # stands for a space inside pieces
WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
#: Words and pairs of tokens a task remembers, and the longest word it remembers; they bound memory only.
REMEMBERED_WORDS, REMEMBERED_PAIRS, REMEMBERED_CHARS = 250_000, 500_000, 100


class PieceCodec:
    """Encoder and decoder for one BPE model with an identity normaliser and byte fallback."""

    def __init__(self, model: bytes):
        import sentencepiece

        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [lib.id_to_piece(i) for i in range(lib.get_piece_size())]
        plain = [i for i, p in enumerate(self.pieces) if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        self.bytes = {i: int(self.pieces[i][1:-1], 16) for i in range(len(self.pieces)) if lib.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        self.score = {self.pieces[i]: lib.get_score(i) for i in plain}
        if any(MARK in p.lstrip(MARK) for p in self.score):
            raise ValueError("a piece spans two words; this model needs whole-text encoding")
        self.chars = {c for p in self.score for c in p}
        if not self.chars <= self.score.keys():
            raise ValueError("a piece holds a character that is no piece itself")
        self.automaton = ahocorasick.Automaton()
        for i in plain:
            self.automaton.add_word(self.pieces[i], (len(self.pieces[i]), i))
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}
        # Words met since the memory was last full, and those of the time before; used ones move up.
        self.words: dict[str, tuple[int, str, str]] = {}
        self.older: dict[str, tuple[int, str, str]] = {}

    def merged(self, text: str) -> list[str]:
        """Plain byte-pair merging: join the best-scored neighbours, leftmost first, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda k: self.score.get(parts[k] + parts[k + 1], -1e30))
            if parts[best] + parts[best + 1] not in self.score:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging leaves the two tokens side by side."""
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.pairs.clear()
        fits = self.merged(self.pieces[left] + self.pieces[right]) == [self.pieces[left], self.pieces[right]]
        self.pairs[left * len(self.pieces) + right] = fits
        return fits

    def _encode_known(self, word: str) -> list[int]:
        last: list[int | None] = [None] * (len(word) + 1)
        known, size = self.pairs.get, len(self.pieces)
        for end, (length, piece) in self.automaton.iter(word):
            end += 1
            if last[end] is None:
                if length == end:
                    last[end] = piece
                    continue
                before = last[end - length]
                if before is not None:
                    fits = known(before * size + piece)
                    if fits or (fits is None and self._fits(before, piece)):
                        last[end] = piece
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at -= len(self.pieces[last[at]])
        return ids[::-1]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word; characters without a piece become their UTF-8 bytes."""
        if self.chars.issuperset(word):
            return self._encode_known(word)
        ids, known = [], ""
        for c in word:
            if c in self.chars:
                known += c
                continue
            ids += self._encode_known(known) if known else []
            ids += [self.byte_ids[b] for b in c.encode("utf-8", "replace")]
            known = ""
        return ids + (self._encode_known(known) if known else [])

    def decode_ids(self, ids: list[int]) -> str:
        """Text of the ids, with the space that encoding puts before the first word still there."""
        out, raw = [], bytearray()
        for i in ids:
            if i in self.bytes:
                raw.append(self.bytes[i])
                continue
            if raw:
                out.append(raw.decode("utf-8", "replace"))
                raw.clear()
            out.append(self.pieces[i])
        return "".join(out).replace(MARK, " ") + raw.decode("utf-8", "replace")

    def _word(self, word: str) -> tuple[int, str, str]:
        """Number of ids, the ids as text and what they decode to, with marks for spaces."""
        found = self.older.get(word)
        if found is None:
            ids = self.encode_word(word)
            decoded = self.decode_ids(ids).replace(" ", MARK)
            found = len(ids), ",".join(map(str, ids)), word if decoded == word else decoded
        if len(word) <= REMEMBERED_CHARS:
            if len(self.words) >= REMEMBERED_WORDS:
                self.words, self.older = {}, self.words
            self.words[word] = found
        return found

    def encode(self, text: str) -> list[int]:
        return [i for word in WORD.findall(MARK + text.replace(" ", MARK)) for i in self.encode_word(word)] if text else []

    def decode(self, ids: list[int]) -> str:
        return self.decode_ids(ids).removeprefix(" ")

    def round_trip(self, text: str | None) -> tuple[int, str, str]:
        """Number of ids, the ids as decimal text joined by commas, and the text they decode to."""
        if not text:
            return 0, "", ""
        words = [self.words.get(w) or self._word(w) for w in WORD.findall(MARK + text.replace(" ", MARK))]
        counts, ids, decoded = zip(*words)
        return sum(counts), ",".join(ids), "".join(decoded).replace(MARK, " ").removeprefix(" ")


@lru_cache(2)
def codec(model: bytes) -> PieceCodec:
    """One codec per worker process and model."""
    return PieceCodec(model)


def encoded(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256[, ids]) for every row of ``docs``.

    Whole texts are encoded as the model's own library does, without begin and end ids, and decoded
    again. ``ids_sha256`` digests the decimal ids joined by commas and ``decoded_sha256`` the decoded
    text in UTF-8; ``with_ids`` adds the ids themselves. Null and empty texts have no ids. Rows stay
    where they are: there is no shuffle. The model file is read once by the calling process.
    """
    model = Path(model_path).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(model)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                n, ids, decoded = tool.round_trip(text.as_py())
                rows.append((n, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode("utf-8", "replace")).hexdigest(),
                             [int(i) for i in ids.split(",")] if with_ids and ids else []))
            counts, one, two, ids = zip(*rows) if rows else ((), (), (), ())
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(one, pa.string()), pa.array(two, pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns, names = [*columns, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the 32k piece vocabulary of ``TOKENIZER_DIR`` and decoded again."""
    return encoded(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
