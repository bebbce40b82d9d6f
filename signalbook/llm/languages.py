"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbook.llm.pretokens import LETTER, char_kinds
from signalbook.llm.words import mix, text_slices
from signalbook.sources.tables import read_table

BITS = 16
UNKNOWN = "und"


def grams(texts: list[str | None], sizes: tuple[int, ...] = (1, 2, 3)) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashed n-grams that begin at each character of all texts, one array per size; where each text
    begins; letters per text. Runs of anything but letters count as one space; case is ignored."""
    parts = [(t or "").lower() for t in texts]
    chars = np.frombuffer(" ".join([*parts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    begins = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])
    letter = char_kinds()[chars] == LETTER
    counts = np.concatenate([[0], np.cumsum(letter)])
    keep = letter | np.append(letter[1:], False)  # of other characters only the one before a letter
    position = np.concatenate([[0], np.cumsum(keep)])
    chars = np.where(letter, chars, 0x20)[keep].astype(np.uint64)
    out, value = [], np.zeros(len(chars), np.uint64)
    for n in range(max(sizes)):
        value[: len(chars) - n] = mix(value[: len(chars) - n] * np.uint64(31) + chars[n:] + np.uint64(1))
        if n + 1 in sizes:
            out.append((value >> np.uint64(64 - BITS)).astype(np.int32))
    return out, position[begins], counts[begins[1:]] - counts[begins[:-1]]


class LanguageModel:
    """Log-probabilities of every n-gram bucket (rows) in every language (columns)."""

    def __init__(self, languages: list[str], table: np.ndarray, prior: np.ndarray):
        self.languages, self.table, self.prior = languages, table, prior

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Likeliest language of each whole text and its posterior; ``und`` and 0 without a letter."""
        found, begins, letters = grams(texts)
        scores = np.tile(self.prior, (len(texts), 1))
        full = np.flatnonzero(np.diff(begins) > 0)
        if len(full) and self.languages:
            for buckets in found:
                for k in range(len(self.languages)):
                    scores[full, k] += np.add.reduceat(self.table[k][buckets], begins[full], dtype=np.float64)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = scores.argmax(1)
        sure = 1 / np.exp(scores - scores.max(1, keepdims=True)).sum(1)
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, letters)], np.where(letters > 0, sure, 0.0)


def bounded_share(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """About ``most`` rows chosen by a hash of ``key``, the same ones on every run; all if fewer."""
    total = rows.count()
    if total <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1_000_000)) < int(1_000_000 * most / total))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    rows: dict[str, int] = {}
    for batch in batches:
        languages = batch.column(1).to_pylist()
        for part, texts in text_slices(batch.column(0)):
            found, begins, _ = grams(texts)
            owner = np.repeat(np.arange(part.stop - part.start), np.diff(begins))
            names = np.array(languages[part], dtype=object)
            for name in set(languages[part]):
                mine = (names == name)[owner]
                total = sums.setdefault(name, np.zeros(1 << BITS, np.int64))
                for buckets in found:
                    total += np.bincount(buckets[mine], minlength=1 << BITS)
                rows[name] = rows.get(name, 0) + int((names == name).sum())
    for name, total in sums.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([name] * (len(used) + 1)), pa.array(np.append(used, -1), pa.int32()),
                                          pa.array(np.append(total[used], rows[name]), pa.int64())], names=["lang", "bucket", "n"])


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", most_rows: int = 20_000) -> LanguageModel:
    """Learn from whole texts with a language; of more than ``most_rows`` in one language a hashed share is used.

    Tasks count n-grams, Spark adds the counts up, and only the sums per language and bucket (65,536
    at most) reach the caller.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"), F.col(id_col).alias("key")).where("text is not null and lang is not null")
    totals = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    share = F.lit(1_000_000)
    for name, n in totals.items():
        if n > most_rows:
            share = F.when(F.col("lang") == name, int(1_000_000 * most_rows / n)).otherwise(share)
    sample = rows.where(F.pmod(F.xxhash64("key", F.lit(17)), F.lit(1_000_000)) < share)
    counted = sample.select("text", "lang").mapInArrow(_count_grams, "lang string, bucket int, n long")
    sums = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    table, prior = np.full((len(languages), 1 << BITS), 0.5), np.zeros(len(languages))
    for k, name in enumerate(languages):
        own = sums[sums["lang"] == name]
        buckets, n = own["bucket"].to_numpy(), own["n"].to_numpy()
        prior[k] = totals[name]
        table[k][buckets[buckets >= 0]] += n[buckets >= 0]
    table = np.log(table / table.sum(1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, table, np.log(prior / prior.sum()))


def predicted_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every row. Texts that are null or hold no letter get ``und`` and 0.

    The model (256 KiB per language) is broadcast; rows stay where they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for _, texts in text_slices(batch.column(1)):
                found, sure = shared.value.predict(texts)
                names += found
                scores.append(sure)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(id_col: str = "doc_id", folds: int = 5, fold: int = 0) -> Column:
    """Whether a row lies in the fold that training must not see."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the four fifths of them outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    return predicted_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
