"""Toxicity by multiple-instance learning: document labels teach a scorer of sentences.

A sentence is toxic with probability ``sigmoid(bias + sum of its features' weights)``; a document is
toxic unless none of its sentences is (noisy-or). The likelihood of the document labels under that
rule trains the weights, so the blame settles on the sentences that explain the labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbook.llm.languages import bounded_share, held_out
from signalbook.llm.words import _BYTE_VALUES, joined, span_hashes, text_slices
from signalbook.sources.tables import read_table

#: Bytes that end a sentence, and ASCII bytes that separate words: all but letters and digits.
STOPS = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Bytes of a word's beginning that are features too, so inflected and compound forms share a weight.
STEMS = (3, 5)


def sentences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of the words of a batch (one row each: the word and its beginnings); where each
    sentence's words begin; where each text's sentences begin; the character span (two columns) of each
    sentence in its text. Every sentence holds a word."""
    data, begins, _ = joined([t.lower() if t else t for t in texts])
    edge = np.diff(BREAKS[data].view(np.int8), prepend=np.int8(1))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge[1:] == 1) + 1
    features = np.zeros((len(starts), 1 + len(STEMS)), np.uint64)
    if len(starts):
        values = _BYTE_VALUES[data]
        features[:, 0] = span_hashes(values, starts, ends)
        for k, size in enumerate(STEMS, 1):
            features[:, k] = span_hashes(values, starts, np.minimum(ends, starts + size)) + np.uint64(size)
    section = np.cumsum(STOPS[data])[starts]
    first = np.flatnonzero(np.diff(section, prepend=-1)) if len(starts) else np.zeros(0, np.int64)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    owner = np.searchsorted(begins, starts[first], side="right") - 1
    last = np.append(first[1:], len(starts)) - 1
    spans = np.stack([chars[starts[first]], chars[ends[last]]], 1) - chars[begins[owner]][:, None] if len(first) else np.zeros((0, 2), np.int64)
    return features, np.append(first, len(starts)), np.searchsorted(owner, np.arange(len(texts) + 1)), spans


def _known(features: np.ndarray, word_begins: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each known feature of each sentence once: its place in the sorted ``vocabulary``, and the sentence."""
    if not len(vocabulary) or not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(vocabulary, features), len(vocabulary) - 1)
    word, column = np.nonzero(vocabulary[at] == features)
    sentence = np.searchsorted(word_begins, word, side="right") - 1
    pairs = np.unique(sentence * len(vocabulary) + at[word, column])
    return pairs % len(vocabulary), pairs // len(vocabulary)


class ToxicityModel:
    """Weights of features (sorted by hash) and the bias of a sentence."""

    def __init__(self, vocabulary: np.ndarray, weights: np.ndarray, bias: float):
        used = weights != 0
        self.vocabulary, self.weights, self.bias = vocabulary[used], weights[used], bias

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Score of each text; score and character span of each sentence; where each text's sentences begin."""
        features, word_begins, begins, spans = sentences(texts)
        at, sentence = _known(features, word_begins, self.vocabulary)
        clean = np.logaddexp(0, self.bias + np.bincount(sentence, self.weights[at], len(spans)))
        owner = np.repeat(np.arange(len(texts)), np.diff(begins))
        return -np.expm1(-np.bincount(owner, clean, len(texts))), -np.expm1(-clean), spans, begins


def train(features: list[np.ndarray], sentence_sizes: list[np.ndarray], toxic: np.ndarray, importance: np.ndarray,
          min_documents: int = 5, steps: int = 100, rate: float = 0.15, sparsity: float = 1e-4) -> ToxicityModel:
    """Maximise the likelihood of the labels by gradient steps with adaptive rates over all given documents.

    ``features`` and ``sentence_sizes`` give each document's word features and words per sentence. Only
    features of at least ``min_documents`` documents can get a weight, and ``sparsity`` pulls weights to
    zero, so that rare words of a few toxic documents are not blamed.
    """
    if not len(toxic) or toxic.min() == toxic.max():  # one class only: its share is all there is to know
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 10.0 if len(toxic) and toxic[0] else -10.0)
    vocabulary, spread = np.unique(np.concatenate([np.unique(f) for f in features]), return_counts=True)
    vocabulary = vocabulary[spread >= min_documents]
    sizes = np.concatenate(sentence_sizes)
    owner = np.repeat(np.arange(len(toxic)), [len(s) for s in sentence_sizes])
    found, before = [], 0
    for own, own_sizes in zip(features, sentence_sizes):  # one document at a time keeps the working arrays small
        at, sentence = _known(own, np.concatenate([[0], np.cumsum(own_sizes)]), vocabulary)
        found.append((at.astype(np.int32), (sentence + before).astype(np.int32)))
        before += len(own_sizes)
    at, sentence = (np.concatenate(column) for column in zip(*found))
    del found
    weights = np.zeros(len(vocabulary) + 1)
    weights[-1] = -5.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        z = weights[-1] + np.bincount(sentence, weights[at], len(sizes))
        share = np.maximum(-np.expm1(-np.bincount(owner, np.logaddexp(0, z), len(toxic))), 1e-9)
        slope = (importance * (1 - toxic / share))[owner] * np.exp(-np.logaddexp(0, -z))
        gradient = np.append(np.bincount(at, slope[sentence], len(vocabulary)), slope.sum()) / importance.sum()
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        pace = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        weights -= pace * mean / (1 - 0.9**step)
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - sparsity * pace[:-1], 0)
    return ToxicityModel(vocabulary, weights[:-1], float(weights[-1]))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in text_slices(batch.column(0)):
            features, word_begins, begins, _ = sentences(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1)[part.start : part.stop],
                 pa.ListArray.from_arrays(pa.array(word_begins[begins] * features.shape[1], pa.int32()), pa.array(features.ravel().view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(np.diff(word_begins), pa.int32()))], names=["toxic", "features", "sizes"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 most_rows: int = 4_000, most_chars: int = 20_000) -> ToxicityModel:
    """Learn from documents that ``labels`` marks 0 or 1, at most about ``most_rows`` of each label.

    The rows are chosen from the labels alone, so that only the chosen ids meet the documents and no text
    is shuffled. Of a larger class a hashed share is used and weighted up, so scores keep the true
    proportions. Texts longer than ``most_chars`` teach nothing: their labels say little about single
    sentences, and the working arrays of the calling process stay bounded. Rows without text or label are
    left out.
    """
    marks = labels.select(F.col(id_col).alias("key"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    sizes_of = {label: marks.where(F.col("toxic") == label) for label in (0, 1)}
    chosen = [bounded_share(own, F.col("key"), most_rows) for own in sizes_of.values()]
    texts = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("key")).where(F.length("text") <= most_chars)
    found = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "key").select("text", "toxic").mapInArrow(  # at most about 2 * most_rows ids
        _features, "toxic int, features array<long>, sizes array<int>").toArrow()
    toxic = found.column("toxic").to_numpy()
    features = [f.values.to_numpy().view(np.uint64).reshape(-1, 1 + len(STEMS)) for f in found.column("features")]
    sizes = [s.values.to_numpy() for s in found.column("sizes")]
    weight = np.array([own.count() / max((toxic == label).sum(), 1) for label, own in sizes_of.items()])
    return train(features, sizes, toxic, weight[toxic] if len(toxic) else np.zeros(0))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", offending: float = 0.5) -> DataFrame:
    """(doc_id, score, predicted, sentences) for every row of ``docs``.

    ``score`` is the probability that the whole text is toxic, ``predicted`` is 1 from 0.5 on, and
    ``sentences`` lists start, length (in characters) and score of each sentence of at least
    ``offending``. Null, empty and wordless texts score 0. The model is broadcast: its size is bounded
    by the training sample. Rows stay where they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch.column(1)):
                scores, each, spans, begins = shared.value.score(texts)
                bad = each >= offending
                kept = np.concatenate([[0], np.cumsum(bad)])[begins]
                located = pa.StructArray.from_arrays([pa.array(spans[bad, 0], pa.int32()), pa.array(spans[bad, 1] - spans[bad, 0], pa.int32()), pa.array(each[bad])],
                                                     names=["start", "length", "score"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.start : part.stop], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(kept, pa.int32()), located)], names=["doc_id", "score", "predicted", "sentences"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, score double, predicted int, sentences array<struct<start:int,length:int,score:double>>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out())
    model = fit_toxicity(docs, labels)
    return toxicity_scores(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "sentences")
