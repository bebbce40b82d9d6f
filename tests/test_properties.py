"""Properties of the distributed operators against brute force on small tables built here."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from signalbook.functions.time import TimeRange
from signalbook.operators import percentiles as P
from signalbook.operators import series as S
from signalbook.operators import tags as T


def nearest_rank(values, p):
    v = sorted(values)
    return v[math.ceil(p * len(v) / 100) - 1]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-10**12, 10**12)), min_size=1, max_size=80))
def test_exact_percentiles_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: (r.n, r.min, r.max, r.p50, r.p90, r.p99) for r in P.distribution(df, ["g"], "v", [50, 90, 99]).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    want = {g: (len(vs), min(vs), max(vs), nearest_rank(vs, 50), nearest_rank(vs, 90), nearest_rank(vs, 99))
            for g, vs in groups.items()}
    assert got == want


def test_hot_group_percentiles_and_repartition(spark):
    rng = random.Random(7)
    rows = [("hot", rng.randint(0, 5000)) for _ in range(20000)] + [("cold", rng.randint(-50, 50)) for _ in range(37)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(13)
    got = {r.g: (r.p50, r.p99) for r in P.distribution(df, ["g"], "v", [50, 99]).collect()}
    for g in ("hot", "cold"):
        vs = [v for k, v in rows if k == g]
        assert got[g] == (nearest_rank(vs, 50), nearest_rank(vs, 99))


def test_approx_percentiles_within_one_percent_of_rank(spark):
    rng = random.Random(3)
    vals = [rng.randint(0, 10**6) for _ in range(5000)]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v long")
    r = P.approx_distribution(df, ["g"], "v", [50, 90, 99]).first()
    s = sorted(vals)
    for p, got in [(50, r.p50), (90, r.p90), (99, r.p99)]:
        assert got in set(vals)
        exact = math.ceil(p * len(s) / 100)
        ranks = [i + 1 for i, v in enumerate(s) if v == got]
        assert min(abs(k - exact) for k in ranks) <= max(1, len(s) // 100)


def _packets(spark, rows):
    return spark.createDataFrame(rows, "device string, mp string, src_ip string, dst_ip string, src_port int, "
                                       "dst_port int, ip_proto string, bytes long, ts_ns long")


def test_grid_has_series_times_buckets_rows(spark):
    rng = TimeRange.of("2025-02-03", "2025-02-04")
    rows = [(k, rng.start_ns + k * 1_700_000_000_000, "d", f"m{k % 3}", "s", k) for k in range(40)]
    df = spark.createDataFrame(rows, "id long, ts_ns long, device string, mp string, stat string, value long")
    grid = S.fill_time_grid(df, rng, 3600)
    assert grid.count() == 3 * 24
    assert grid.agg(F.sum("total")).first()[0] == sum(r[5] for r in rows)


@pytest.mark.parametrize("op,value", [("is", "EMEA"), ("isOneOf", ["EMEA", "APAC"]), ("isPresent", None),
                                      ("contains", "ME")])
def test_tag_predicate_and_negation_partition(spark, op, value):
    rows = [("s1", "d", {"region": "EMEA"}), ("s2", "d", {"region": "APAC"}), ("s3", "d", {}),
            ("s4", "d", {"region": ""}), ("s5", "d", {"desk": "x"})]
    df = spark.createDataFrame(rows, "session string, device string, tags map<string,string>")
    neg = {"is": "isNot", "isOneOf": "isNotOneOf", "isPresent": "isNotPresent", "contains": "doesNotContain"}[op]
    yes = {r.session for r in T.filter_tags(df, [T.TagPredicate("region", op, value)]).collect()}
    no = {r.session for r in T.filter_tags(df, [T.TagPredicate("region", neg, value)]).collect()}
    assert yes | no == {"s1", "s2", "s3", "s4", "s5"} and not (yes & no)


def test_rollup_children_sum_to_parent(spark, data_root):
    from signalbook.plans import tags as plans

    rows = plans.tag_rollup(spark, str(data_root / "sf0.01")).collect()
    level1 = {r.region: r.msg_total or 0 for r in rows if r.level == 1}
    level2 = {}
    for r in rows:
        if r.level == 2:
            level2[r.region] = level2.get(r.region, 0) + (r.msg_total or 0)
    assert level1 == level2


def test_sort_rollup_is_depth_first(spark, data_root):
    from signalbook.plans import tags as plans

    rows = sorted(plans.sort_rollup(spark, str(data_root / "sf0.01")).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    stack = []
    for r in rows:
        path = (r.region, r.desk, r.session)[: r.level]
        while stack and len(stack[-1]) >= r.level:
            stack.pop()
        assert all(a == b for a, b in zip(stack[-1] if stack else (), path)) and len(stack) == r.level - 1
        stack.append(path)
    assert np.all(np.array([r.sibling_rank for r in rows]) >= 1)


def test_gap_pairing_does_not_depend_on_chunk_size(spark, data_root):
    from signalbook.operators import records as R
    from signalbook.sources.tables import clean_messages, read_table

    messages = clean_messages(read_table(spark, str(data_root / "odd"), "messages"))
    want = sorted(tuple(r) for r in R.message_gaps(messages).collect())
    assert want
    for chunk in (1, 2, 5, 64):
        assert sorted(tuple(r) for r in R.message_gaps(messages, chunk=chunk).collect()) == want, chunk
