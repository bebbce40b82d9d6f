"""Near copies among vectors, against a comparison of all pairs."""

import numpy as np
import pytest

from signalbook.llm.vector_copies import candidates, spanning_forest, vector_copies


def all_pairs(rows, least=0.9):
    ids = [i for i, _ in rows]
    unit = np.array([v for _, v in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= least
    np.fill_diagonal(near, False)
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in zip(*np.nonzero(near)):
        x, y = sorted((find(ids[a]), find(ids[b])))
        root[y] = x
    return {i: (int(near[k].sum()), find(i)) for k, i in enumerate(ids)}


def families(rng, sizes, width=64, spread=0.25):
    rows = []
    for size in sizes:
        centre = rng.normal(size=width)
        for _ in range(size):
            other = rng.normal(size=width) * spread * rng.random()
            rows.append((centre + other).astype(np.float32).tolist())
    return rows


@pytest.mark.parametrize("block", [4096, 50])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("signalbook.llm.vector_copies.BLOCK", block)  # the small one cuts the large family
    rng = np.random.default_rng(5)
    vectors = families(rng, [1] * 1500 + [2] * 40 + [7] * 10 + [300])
    vectors += [vectors[3]] * 200 + [(np.array(vectors[5]) * 3).tolist()]
    rows = list(enumerate(vectors))
    expected = all_pairs(rows)
    got = {r.vec_id: r for r in vector_copies(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert len(got) == len(rows)
    linked = sum(n for n, _ in expected.values())
    assert 0.97 * linked <= sum(r.n_links for r in got.values()) <= linked
    assert all(got[i].n_links <= n for i, (n, _) in expected.items())
    assert np.mean([got[i].component_id == c for i, (_, c) in expected.items()]) > 0.99
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert got[3].n_links == 200 and got[len(rows) - 2].component_id == 3


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], "a"), (2, [2.0, 0.1], "b"), (2, [2.0, 0.1], "b"), (3, None, None), (4, [0.0, 0.0], ""), (5, [1.0, None], ""),
            (6, [nan, 1.0], ""), (7, [inf, 1.0], ""), (8, [1.0, 0.0, 0.0], ""), (9, [0.0, 1.0], ""), (None, [1.0, 0.0], ""), (10, [], "")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_copies(frame).collect()}
    assert got == {1: (1, 1, True), 2: (1, 1, False), None: (0, None, True), **{i: (0, i, True) for i in range(3, 11)}}
    assert vector_copies(frame.limit(0)).collect() == []
    assert len(vector_copies(frame.where("vec_id = 3")).collect()) == 1


def test_a_family_that_fills_the_table(spark):
    rows = list(enumerate(families(np.random.default_rng(9), [1500] + [1] * 1500)))
    expected = all_pairs(rows)
    got = {r.vec_id: r for r in vector_copies(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert sum(r.n_links for r in got.values()) >= 0.97 * sum(n for n, _ in expected.values())
    assert [got[i].component_id for i, _ in rows] == [expected[i][1] for i, _ in rows]


def test_a_pair_is_judged_in_one_list():
    one, two = np.array([[1, 4, 6], [2, 3, 9]]), np.array([[1, 4, 8], [4, 6, 1], [3, 7, 8]])
    assert candidates(one, two, 1, 2).tolist() == [[True, True, False], [False] * 3]
    assert not candidates(one, two, 4, 2).any()
    assert candidates(one, two, 3, 1).tolist() == [[False] * 3, [False, False, True]]


def test_forest_connects_what_links_connect():
    rng = np.random.default_rng(2)
    for share in (0.0, 0.02, 0.05, 1.0):
        links = rng.random((40, 30)) < share
        forest = np.zeros_like(links)
        for row, column in spanning_forest(links):
            forest[row, column] = True
        assert not (forest & ~links).any()
        step = lambda m: np.linalg.matrix_power(np.eye(70, dtype=bool) | np.block([[np.zeros((40, 40), bool), m], [m.T, np.zeros((30, 30), bool)]]), 70) > 0
        assert (step(links) == step(forest)).all()
