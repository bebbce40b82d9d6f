"""Quality rules from the text itself and from lines that many documents of a host share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbook.llm.near_duplicates import near_duplicates
from signalbook.llm.words import _BYTE_VALUES, SPACE, joined, mix, span_hashes, text_slices, word_spans
from signalbook.sources.sinks import reuse
from signalbook.sources.tables import read_table

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content"]


def _per_text(flags: np.ndarray, begins: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[begins[1:]] - sums[begins[:-1]]


def _repeated(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """0 for a key met once in its text, else 1 for the first occurrence and 2 for later ones."""
    if not len(keys):
        return np.zeros(0, np.int8)
    tagged = mix(keys + mix(owner.astype(np.uint64)))
    _, first, which, times = np.unique(tagged, return_index=True, return_inverse=True, return_counts=True)
    return np.where(times[which] == 1, 0, np.where(first[which] == np.arange(len(keys)), 1, 2)).astype(np.int8)


def measure(texts: list[str | None]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Figures of each text; then hash and word count of each distinct normalised line, and the line offsets.

    A line is normalised to its words in lower case (A-Z), so spacing does not matter. Lines without a
    word are left out.
    """
    data, begins, raw = joined(texts)
    starts, ends = word_spans(data)
    first_word = np.searchsorted(starts, begins)
    out = {"n_words": np.diff(first_word),
           "word_chars": _per_text(~SPACE[data] & ((data & 0xC0) != 0x80), begins),
           "n_symbols": _per_text(SYMBOLS[data], begins)}
    values = _BYTE_VALUES[data]
    words = span_hashes(values, starts, ends)
    owner = np.repeat(np.arange(len(texts)), out["n_words"])
    covered = np.zeros(len(words), bool)
    if len(words) > 2:
        windows = mix(mix(mix(words[:-2]) + words[1:-1]) + words[2:])
        whole = np.flatnonzero(owner[:-2] == owner[2:])
        again = whole[_repeated(windows[whole], owner[whole]) > 0]
        for k in range(3):
            covered[again + k] = True
    out["n_repeat_words"] = _per_text(covered, first_word)

    line_ends = np.flatnonzero(data == 0x0A)
    line_begins = np.concatenate([[0], line_ends[:-1] + 1]) if len(line_ends) else line_ends
    words_before = np.searchsorted(starts, np.append(line_begins, len(data)))
    n_words = np.diff(words_before)
    real = np.flatnonzero(n_words)
    line_owner = np.searchsorted(begins, line_begins[real], side="right") - 1
    exact = span_hashes(values, line_begins[real], line_ends[real])
    out["n_dup_lines"] = np.bincount(line_owner[_repeated(exact, line_owner) == 2], minlength=len(texts))
    out["content"] = span_hashes(values, begins[:-1], begins[1:]).view(np.int64) if len(texts) else np.zeros(0, np.int64)

    lower = np.frombuffer(raw.lower(), np.uint8)
    plain = span_hashes(_BYTE_VALUES[lower], starts, ends)
    lines = span_hashes(plain, words_before[real], words_before[real + 1]) if len(real) else np.zeros(0, np.uint64)
    tagged = mix(lines + mix(line_owner.astype(np.uint64)))
    _, first, which = np.unique(tagged, return_index=True, return_inverse=True)
    held = np.bincount(which, n_words[real], len(first)).astype(np.int64)  # all words of a line that a text repeats
    order = np.argsort(first)
    first, held = first[order], held[order]
    return out, lines[first].view(np.int64), held, np.searchsorted(line_owner[first], np.arange(len(texts) + 1))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    line = pa.struct([("line", pa.int64()), ("words", pa.int64())])
    for batch in batches:
        for part, texts in text_slices(batch.column(2)):
            figures, lines, words, offsets = measure(texts)
            pairs = pa.StructArray.from_arrays([pa.array(lines), pa.array(words)], fields=list(line))
            held = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)
            rows = slice(part.start, part.stop)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[rows], batch.column(1)[rows], *(pa.array(figures[f], pa.int64()) for f in FIELDS), held],
                names=["doc_id", "host", *FIELDS, "lines"])


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                     max_documents: int = 20, min_own_share: float = 0.4) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, common_words).

    ``base_failed``: fewer than 50 words, or more than half of the words lie in three-word windows that
    the text repeats. Beyond that, a normalised line found in more than ``max_documents`` different
    texts of one host is page furniture; ``common_words`` counts the words of such lines, and a document
    is depleted, hence not kept, if less than ``min_own_share`` of its words would remain without them.
    A group of near copies counts as one text, so copying a good document, altered or not, does not
    condemn it.
    Null and empty texts have no words and fail; rows without a host share one. Repeated rows are
    returned as often as they occur.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(host_col).cast("string").alias("host"), F.col(text_col).alias("text"))
    measured = reuse(rows.mapInArrow(_measured, "doc_id long, host string, " + ", ".join(f"{f} long" for f in FIELDS) + ", lines array<struct<line:long,words:long>>"))
    long_enough = measured.where("n_words >= 50 and 100 * n_repeat_words <= 50 * n_words")
    host = F.coalesce("host", F.lit("")).alias("host")
    common = reuse(measured.select(host, "content", F.explode("lines.line").alias("line")).distinct()
                   .groupBy("host", "line").count().where(F.col("count") > max_documents).drop("count"))
    if not common.isEmpty():  # near copies can only lower these counts
        copies = near_duplicates(rows).groupBy("doc_id").agg(F.min("component_id").alias("family"))
        held = measured.select(host, "doc_id", "content", F.explode("lines.line").alias("line")).join(common, ["host", "line"])
        text = F.struct("family", F.when(F.col("family").isNull(), F.col("content")))
        common = (held.join(copies, "doc_id", "left").select("host", "line", text.alias("text")).distinct()
                  .groupBy("host", "line").count().where(F.col("count") > max_documents).drop("count"))
    removed = (long_enough.select(host, "content", F.inline("lines")).distinct().join(common, ["host", "line"])
               .groupBy("host", "content").agg(F.sum("words").alias("common_words")))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = measured.withColumn("host", host).join(removed, ["host", "content"], "left")
    common_words = F.coalesce("common_words", F.lit(0).cast("long"))
    own = F.col("n_words") - common_words >= min_own_share * F.col("n_words")
    return found.select("doc_id", *FIELDS[:-1], base_failed.alias("base_failed"), (~base_failed & own).alias("kept"), common_words.alias("common_words"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict of every document, with its source as host."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))
