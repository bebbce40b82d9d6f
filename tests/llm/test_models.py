"""The n-gram model, the vector index and the pipeline against plain computations."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from signalbook.llm import ngram_trie
from signalbook.llm.language_model import text_scores
from signalbook.llm.vector_search import footrule, nearest_vectors


def test_elias_fano_finds_and_returns_values():
    rng = np.random.default_rng(4)
    for top, n in ((10, 11), (1000, 40), (1 << 40, 5000), (300, 1)):
        values = np.unique(np.append(rng.integers(0, top, n), [0, top]))
        coded = ngram_trie.EliasFano(ngram_trie.elias_fano(values, "v"), "v")
        assert np.array_equal(coded[np.arange(len(values))], values)
        asked = np.concatenate([values, values + 1, rng.integers(0, top + 9, 500)])
        place = {int(v): k for k, v in enumerate(values)}
        assert coded.find(asked).tolist() == [place.get(int(v), -1) for v in asked]
    repeated = np.array([0, 0, 3, 3, 3, 9])  # pointers may stand still
    assert np.array_equal(ngram_trie.EliasFano(ngram_trie.elias_fano(repeated, "v"), "v")[np.arange(6)], repeated)


def chance(counts, context, word, total, discount=0.75):
    """Interpolated absolute discounting over the n-grams that occur twice."""
    if not context:
        return (counts[(word,)] + 1) / total
    lower = chance(counts, context[1:], word, total)
    n = counts[context]
    followers = [c for g, c in counts.items() if len(g) == len(context) + 1 and g[:-1] == context and c >= 2] if n >= 2 else []
    if n < 2:
        return lower
    seen = counts[(*context, word)]
    return max(seen - discount, 0) * (seen >= 2) / n + max(1 - sum(c - discount for c in followers) / n, 1e-6) * lower


def test_scores_equal_a_plain_model(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["a", "B", "c", "dé", "e", f"rare{k}"], k=rng.randrange(12))) for k in range(60)] + [None, "", "  ", "new words only"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in text_scores(docs, F.col("doc_id") % 5 != 0).collect()}
    tokens = {k: re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split() + ["</s>"] for k, t in enumerate(texts)}
    counts = Counter(tuple(w[i : i + n]) for k, w in tokens.items() if k % 5 for n in (1, 2, 3) for i in range(len(w) - n + 1))
    n, total = sum(c for g, c in counts.items() if len(g) == 1), 0
    total = n + sum(len(g) == 1 for g in counts) + 1
    for k, w in tokens.items():
        r = rows[k]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(counts[(x,)] > 0 for x in w), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[(x,)] + 1) / total) for x in w), rel_tol=1e-9)
        wanted = sum(math.log10(chance(counts, tuple(w[max(i - 2, 0) : i]), x, total)) for i, x in enumerate(w))
        assert math.isclose(r.score, wanted, rel_tol=0.02, abs_tol=0.05)  # probabilities are quantised
    assert text_scores(docs.limit(0), F.lit(True)).count() == 0


def test_a_pair_seen_twice_counts_in_a_large_corpus(spark):
    texts = ["x " * 1_100_000] * 3 + ["left right"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    row = text_scores(docs, F.lit(True)).where("doc_id = 4").first()
    assert row.train_tokens > 3_000_000 and row.score > row.base_score + 5


def test_neighbours_of_few_and_odd_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = {k: v.tolist() for k, v in enumerate(rng.normal(size=(300, 8)))}
    vectors |= {k: vectors[7] for k in range(300, 380)}  # equal vectors: ties go to small ids
    odd = {400: None, 401: [0.0] * 8, 402: [float("nan")] + [1.0] * 7, 403: [None] + [1.0] * 7, 404: [float("inf")] * 8, 420: [1.0, 2.0]}
    table = spark.createDataFrame([(k, v, 0) for k, v in (vectors | odd).items()], "vec_id long, embedding array<double>, rank int")
    rows = nearest_vectors(table.unionAll(table.limit(5)), F.col("vec_id") % 20 == 0, top=20).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found.keys() == {k for k in vectors if k % 20 == 0}
    hits = 0
    for query, got in found.items():
        score = {k: float(np.dot(vectors[query], v)) for k, v in vectors.items() if k != query}
        wanted = sorted(score, key=lambda k: (-round(score[k], 12), k))[:20]
        hits += len({k for k, _ in got} & set(wanted))
        assert len(got) == 20 and all(math.isclose(s, score[k], abs_tol=1e-12) for k, s in got)
    assert hits >= 0.9 * 20 * len(found)
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_pipeline_keeps_columns_and_one_copy(spark, data_root):
    import corpus_pipeline

    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and kept.exceptAll(docs).isEmpty()
    rows = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    assert 0 < rows.select("doc_id").distinct().count() < docs.count()


def test_counts_are_packed_without_zero_bytes():
    from signalbook.llm.language_model import packed_small, unpacked_small

    for values in ([], [0, 0, 0], [1, 255, 0], [7, 2**40, 3], [2**62]):
        data = packed_small(np.array(values, np.int64))
        assert unpacked_small(data).tolist() == values
        assert len(data) == 1 + len(values) * max(-(-max(values, default=0).bit_length() // 8), 1)


def test_texts_and_answers_are_scored_where_they_lie(spark):
    docs = spark.createDataFrame([(i, f"a b c {i % 3}") for i in range(20)], "doc_id long, text string")
    scored = text_scores(docs, F.col("doc_id") > 4)
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
    assert scored.count() == 20


def test_footrule_needs_few_bytes_for_each_place():
    rng, n, pivots, length = np.random.default_rng(5), 20_000, 60, 48
    orders = np.argsort(rng.random((n + 1, pivots)), 1)[:, :length]
    places = np.full((pivots, n), length, np.uint8)
    places[orders[1:].T, np.arange(n)] = np.arange(length, dtype=np.uint8)[:, None]
    there = places[orders[0]].astype(int)
    tracemalloc.start()
    found = footrule(orders[0], places, length)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found == (np.abs(np.arange(length)[:, None] - there) + there).sum(0)).all()
    assert peak < 4 * length * n
