"""The manifest proves every row, in groups of any size, and names the rows that have changed."""

import hashlib

from pyspark.sql import functions as F

from signalbook.llm.manifest import dataset_manifest, folded, handed_down, height, row_digest, sweep, without


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [sha(*nodes[at : at + 16]) for at in range(0, len(nodes), 16)]
    return nodes[0]


def test_sweeps_reach_the_root_and_every_leaf():
    for size in (1, 2, 16, 17, 257, 4096):
        leaves = [sha(str(i)) for i in range(size)]
        top, done = sweep(leaves, height(size))
        assert top == plain_root(leaves)
        seen = 0
        for start, children, path in handed_down(done, []):
            for place, leaf in enumerate(children):
                assert leaf == leaves[start + place] and folded(leaf, [(place, without(children, place)), *path]) == top
                seen += 1
        assert seen == (size if size > 1 else 0)


def test_large_and_small_groups(spark):
    rows = spark.range(5200).select(
        "id", F.when(F.col("id") < 5000, "big").when(F.col("id") < 5100, F.concat(F.lit("s"), F.col("id"))).alias("team"),
        F.concat(F.lit("made up "), "id").alias("text"), F.lit(0).alias("pos"), F.lit("x").alias("node"))
    now = F.when(F.col("id").isin(7, 5050), "changed").otherwise(F.col("text"))
    got = {r.id: r for r in dataset_manifest(rows, "id", "team", [F.col("id"), F.col("text")], [F.col("id"), now]).collect()}
    leaf = [sha(f"{len(str(i))}:{i}{len(f'made up {i}')}:made up {i}") for i in range(5200)]
    groups = [leaf[5100:], leaf[:5000], *[[leaf[i]] for i in range(5000, 5100)]]
    assert len(got) == 5200 and all(got[i].leaf == leaf[i] for i in got)
    assert {r.root for r in got.values()} == {plain_root([plain_root(g) for g in groups])}
    assert got[3].subroot == plain_root(leaf[:5000]) and got[5050].subroot == leaf[5050]
    assert sorted(i for i, r in got.items() if not r.verified) == [7, 5050]


def test_odd_rows(spark):
    schema = "doc_id long, source string, text string"
    made_up = [(1, None, None), (2, None, ""), (2, None, ""), (None, "a", "x"), (3, "", "é" * 100_000)]
    rows = dataset_manifest(spark.createDataFrame(made_up, schema), "doc_id", "source", [F.col("text")]).collect()
    assert len(rows) == 5 and all(r.verified for r in rows)
    assert {r.leaf for r in rows if r.id == 1} == {sha("-")} and {r.leaf for r in rows if r.id == 2} == {sha("0:")}
    assert {r.leaf for r in rows if r.id == 3} == {sha("200000:" + "é" * 100_000)}
    assert dataset_manifest(spark.createDataFrame([], schema), "doc_id", "source", [F.col("text")]).collect() == []
    assert spark.range(1).select(row_digest([F.lit(None), F.lit(12)])).first()[0] == sha("-2:12")
