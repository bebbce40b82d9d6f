"""Duplicates, quality, language, toxicity and url verdicts on small made-up texts."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import apply_quality_rules, drop_near_duplicates
from signalbook.llm.components import connected_components
from signalbook.llm.languages import UNKNOWN, fit_languages, predicted_languages
from signalbook.llm.near_duplicates import near_duplicates
from signalbook.llm.quality import quality_verdicts
from signalbook.llm.toxicity import ToxicityModel, fit_toxicity, sentences, toxicity_scores
from signalbook.llm.url_filter import spread_mass, url_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def groups(texts, width, pct):
    sets, root = {i: shingles(t, width) for i, t in texts}, {i: i for i, _ in texts}
    find = lambda x: x if root[x] == x else find(root[x])
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= pct * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.fixture(scope="module")
def copies():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = []
    for size in (1, 1, 2, 5, 60):  # families of altered copies, the last one large
        base = rng.choices(vocabulary, k=60)
        for _ in range(size):
            texts.append(" ".join(w if rng.random() > 0.05 else rng.choice(vocabulary) for w in base))
    texts += [None, "", " \t", "one", "ONE", "one two", "same text here"] + ["same text here"] * 30 + ["x " * 5000]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [1_000_000, 700])
def test_near_duplicates_match_all_pairs(spark, copies, monkeypatch, block):
    monkeypatch.setattr("signalbook.llm.near_duplicates.BLOCK_SHINGLES", block)  # the small one cuts the large family
    docs = spark.createDataFrame([(i, t, 0) for i, t in copies], "doc_id long, text string, family int")
    rows = near_duplicates(docs, width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == groups(copies, 2, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows) and len(rows) == len(copies)


def test_copies_meet_in_buckets_full_of_other_texts(spark):
    shared = [f"w{i}" for i in range(120)]
    parts = [shared[k::3] for k in range(3)]  # each other text holds a third of what the two copies share
    texts = list(enumerate(" ".join(p) for p in parts))
    texts += [(10 + k, " ".join(shared + [f"own{k}x{i}" for i in range(12)])) for k in range(2)]
    texts += [(20 + k, " ".join(parts[k % 3] + [f"end{k}x{i}" for i in range(2)])) for k in range(12)]
    rows = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), width=1, bands=96, rows=1).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == groups(texts, 1, 80)


def test_rows_without_id_are_kept_and_empty_tables_stay_empty(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (7, "a b c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.kept) for r in near_duplicates(docs).collect()) == [(0, True), (4, True), (7, False)]
    assert near_duplicates(docs.limit(0)).count() == quality_verdicts(docs.limit(0).selectExpr("*", "'' source")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (60, 50), (50, 60)], "u long, v long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {50: 50, 60: 50}


def figures(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_quality_figures_and_common_lines(spark):
    own = lambda k, n: " ".join(f"own{k}x{i}é" for i in range(n))
    furniture = " ".join(f"menu{i}" for i in range(60))
    texts = [f"{furniture}\n{own(k, 20)}" for k in range(25)]  # mostly a line that 25 texts of the host share
    texts += [f"{own(100 + k, 200)}\n  {furniture.upper()} " for k in range(3)]  # the same line in long texts
    texts += [own(200, 60)] * 30 + [None, "", "a b a b a b " * 20, "#1 |x|\n#1 |x|\n\n<b>", own(300, 50)]
    docs = spark.createDataFrame([(k, t, None if k % 2 else "h", 1) for k, t in enumerate(texts)], "doc_id long, text string, source string, lines int")
    rows = {r.doc_id: r for r in quality_verdicts(docs.withColumn("source", docs.source.substr(9, 1))).collect()}
    assert {k: tuple(r)[1:6] for k, r in rows.items()} == {k: figures(t) for k, t in enumerate(texts)}
    assert not any(rows[k].kept for k in range(25)) and not any(rows[k].base_failed for k in range(25))
    assert all(rows[k].kept for k in range(25, 58))  # long texts, and 30 copies of one good text
    assert [rows[k].base_failed for k in range(58, 63)] == [True, True, True, True, False]


def test_one_of_many_near_copies_survives(spark):
    lines = [" ".join(f"w{i}x{j}" for j in range(12)) for i in range(10)]
    texts = ["\n".join(line.replace("x5", f"x5copy{k}") if i == k % 10 else line for i, line in enumerate(lines)) for k in range(30)]
    docs = spark.createDataFrame([(k, t, "h") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    kept = apply_quality_rules(spark, docs, "")
    assert kept.count() == 30
    assert [r.doc_id for r in drop_near_duplicates(spark, kept, "").collect()] == [0]


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"aa": ["sto", "ra", "mi"], "bb": ["zug", "ber", "heit"], "cc": ["óna", "que", "lla"]}
    text = lambda name, n: " ".join("".join(rng.choices(parts[name], k=3)) for _ in range(n))
    rows = [(k, text(name, 30), name) for k, name in enumerate(["aa", "bb", "cc"] * 30)]
    model = fit_languages(spark.createDataFrame(rows + [(900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string"))
    tests = [(k, text(name, 6), name) for k, name in enumerate(["aa", "bb", "cc"] * 20)] + [(100, None, UNKNOWN), (101, "", UNKNOWN), (102, "12 !?", UNKNOWN)]
    found = predicted_languages(spark.createDataFrame(tests, "doc_id long, text string, score string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {k: name for k, _, name in tests}
    assert all(0 <= r.score <= 1 for r in found)


def test_a_rare_language_is_learned_beside_a_large_one(spark):
    rows = [(k, "sto ra mi", "aa") for k in range(2000)] + [(5000 + k, "zug ber heit", "bb") for k in range(3)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most_rows=20)
    assert model.languages == ["aa", "bb"] and np.allclose(np.exp(model.prior), [2000 / 2003, 3 / 2003])
    assert model.predict(["zug heit ber zug"])[0] == ["bb"]


def test_toxic_sentences_are_learned_from_document_labels(spark):
    rng = random.Random(2)
    plain = lambda n: " ".join("w" + "".join(rng.choices("abcdefg", k=4)) for _ in range(n))
    def doc(k):  # "grolk" stands for an insult, made up for the test
        lines = [plain(8) + "." for _ in range(5)]
        if k % 4 == 0:
            lines[k % 5] = f"{plain(3)} Grolk{'en' * (k % 3)} {plain(3)}!"
        return k, " ".join(lines), int(k % 4 == 0)
    labelled = spark.createDataFrame([doc(k) for k in range(400)], "doc_id long, text string, toxic int")
    model = fit_toxicity(labelled.drop("toxic"), labelled.drop("text"))
    tests = [doc(k) for k in range(1000, 1200)] + [(1, None, 0), (2, "", 0), (3, "?!", 0)]
    text = {k: t for k, t, _ in tests}
    rows = toxicity_scores(spark.createDataFrame(tests, "doc_id long, text string, toxic int"), model).collect()
    assert np.mean([r.predicted == dict((k, y) for k, _, y in tests)[r.doc_id] for r in rows]) > 0.97
    located = [text[r.doc_id][s.start : s.start + s.length] for r in rows for s in r.sentences]
    assert np.mean(["Grolk" in s for s in located]) > 0.95
    one_class = fit_toxicity(labelled.drop("toxic"), labelled.where("toxic = 0").drop("text"))
    assert toxicity_scores(labelled, one_class).where("predicted = 1").isEmpty()
    none = fit_toxicity(labelled.drop("toxic"), labelled.drop("text").limit(0))
    assert toxicity_scores(labelled.limit(3), none).where("predicted = 0").count() == 3 and toxicity_scores(labelled.limit(0), model).isEmpty()
    long = labelled.withColumn("text", F.when(F.col("doc_id") == 1, F.repeat("text", 2000)).otherwise(F.col("text")))
    again = fit_toxicity(long.drop("toxic"), labelled.drop("text"))  # the long text teaches nothing, the others as before
    assert np.allclose(again.score(["w Grolk w!"])[0], model.score(["w Grolk w!"])[0], atol=0.05)


def test_scores_combine_sentences_by_noisy_or():
    words = ["bad", "worse", "fine"]
    hashes = sentences([" ".join(words)])[0][:, 0]
    order = np.argsort(hashes)
    weight = dict(zip(words, (2.0, 3.0, -1.0)))
    model = ToxicityModel(hashes[order], np.array([weight[words[k]] for k in order]), -4.0)
    texts = ["Bad bad fine. Worse! fine", "fine", "", "unknown words.\nbad worse"]
    chance = lambda *used: 1 / (1 + np.exp(4.0 - sum(weight[w] for w in used)))
    wanted = [1 - (1 - chance("bad", "fine")) * (1 - chance("worse")) * (1 - chance("fine")), chance("fine"), 0,
              1 - (1 - chance()) * (1 - chance("bad", "worse"))]
    assert np.allclose(model.score(texts)[0], wanted)


def test_url_rules_and_links(spark):
    link = lambda *hosts: "".join(f'<a class=x href="https://{h}/p">t</a>' for h in hosts) + '<a href="/own">o</a>'
    pages = [(1, "http://A.good.org/x?q#f", link("friend.net")), (2, "https://bad.com/de/1", ""), (3, "http://farm.net/1", link("bad.com", "bad.com")),
             (4, "http://friend.net", None), (5, None, link("bad.com")), (6, "no scheme", ""), (7, "http://x.example.org/es/9", ""), (8, "http://other.net?x=/", ""),
             (9, "http://good.org", ""), (10, "http://notorg/x", "")]
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    rows = {r.page_id: r for r in url_verdicts(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert [(rows[k].host, rows[k].path) for k in (1, 4, 5, 6, 8)] == [("a.good.org", "/x"), ("friend.net", ""), ("", ""), ("", ""), ("other.net", "")]
    assert {k: r.rule for k, r in rows.items() if r.rule} == {1: "org/", 2: "com/de/", 7: "example.org/es/"}
    assert {k for k, r in rows.items() if r.verdict == "block"} == {2, 3, 7}  # 3 links to a blocked host
    assert rows[4].trust > 0 and rows[8].trust == rows[8].distrust == 0


def test_one_bad_link_among_many_good_ones_does_no_harm(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/">t</a>' for h in hosts)
    pages = [(1, "http://clean.net/", link("bad.com", *(f"good{k}.org" for k in range(30)))), (2, "http://bad.com/de/1", ""),
             (3, "http://farm.net/", link("bad.com")), (4, "http://farm2.net/", link("bad.com"))]
    pages += [(10 + k, f"http://good{k}.org/", "") for k in range(30)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = url_verdicts(docs, {"org/": "allow", "com/de/": "block"}).collect()
    assert {r.page_id for r in rows if r.verdict == "block"} == {2, 3, 4}


def test_mass_is_conserved_and_equals_the_linear_solution(spark):
    links = [("a", "b", 1), ("a", "c", 3), ("b", "c", 1), ("c", "a", 1)]
    found = {r.host: r.mass for r in spread_mass(spark.createDataFrame(links, "src string, dst string, n long"), spark.createDataFrame([("a", 5)], "host string, mass long"), rounds=80, settled=1e-9).collect()}
    walk = np.array([[0, 0, 1], [0.25, 0, 0], [0.75, 1, 0]])
    wanted = np.linalg.solve(np.eye(3) - 0.85 * walk, [0.15, 0, 0])
    assert np.allclose([found[h] for h in "abc"], wanted, atol=1e-6)
