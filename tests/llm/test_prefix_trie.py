"""The prefix trie against one built in plain Python, on made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from signalbook.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, n int"


def sha(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def plain_trie(sequences):
    """{(conv_id, depth): rest of the row} for {id: [(role, text), ...]}."""
    members, ends, kids = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, items in sequences.items():
        for d in range(len(items) + 1):
            members[tuple(items[:d])].append(c)
            if d:
                kids[tuple(items[: d - 1])].add(tuple(items[:d]))
        ends[tuple(items)].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in kids[node]) or 1
        saved[node] = sum(saved[k] for k in kids[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return {(min(m), len(node)): (min(members[node[:-1]]) if node else None, len(m), len(kids[node]), leaves[node], saved[node], sha(ends[node]))
            for node, m in members.items()}


def rows_of(sequences):
    return [(c, i, *item, 0, 0) for c, items in sequences.items() for i, item in enumerate(items)]


def trie_of(frame, **options):
    rows = prefix_trie(frame, "conv_id", ["turn"], ["role", "text"], F.length(F.coalesce("text", F.lit(""))), **options).collect()
    assert len({r[:2] for r in rows}) == len(rows)
    return {tuple(r[:2]): tuple(r[2:]) for r in rows}


@pytest.fixture(scope="module")
def sequences():
    rng = random.Random(8)
    found = {c: [(rng.choice("ua"), rng.choice(["", "é", "hello", "made up"])) for _ in range(rng.randrange(1, 9))] for c in range(5, 900, 3)}
    found |= {c: [("u", "same"), ("a", "for all")] for c in range(1000, 1200)}
    found |= {2000: [("u", str(i)) for i in range(3000)], 2001: [("u", str(i)) for i in range(2500)] + [("a", "x")]}
    return found


@pytest.mark.parametrize("cells", [2**26, 2**10])
def test_equals_plain_trie(spark, sequences, monkeypatch, cells):
    monkeypatch.setattr("signalbook.llm.prefix_trie.CELLS_EACH", 8 if cells > 2**20 else 0)  # else nearly every estimate is too high
    assert trie_of(spark.createDataFrame(rows_of(sequences), SCHEMA), most_cells=cells) == plain_trie(sequences)


def test_odd_rows(spark):
    rows = [(1, None, None, "b"), (1, 0, "u", None), (1, 0, "u", None), (2, 5, "", "b"), (2, 9, "u", ""), (None, 0, "u", "lost"), (3, 0, "u", "x" * 100_000)]
    frame = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA)
    built = {1: [("", "b"), ("u", ""), ("u", "")], 2: [("", "b"), ("u", "")], 3: [("u", "x" * 100_000)]}
    assert trie_of(frame) == plain_trie(built)
    assert trie_of(frame, sequences=spark.createDataFrame([(i,) for i in (0, 1, 2, 3, 7)], "conv_id long")) == plain_trie({0: [], 7: [], **built})
    assert trie_of(frame.where("conv_id = 2")) == plain_trie({2: built[2]})
    assert trie_of(frame.limit(0)) == {}
    assert trie_of(frame.limit(0), sequences=frame.where("conv_id = 2").select("conv_id")) == plain_trie({2: []})
