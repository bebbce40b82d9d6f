"""Requests typed by users, on made-up samples."""

import pytest
from signalbook.operators.requests import answer_requests, parse_requests

S = 10**9
REQUESTS = "request int, points string, start string, end string"


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(1, 100 * S, "d", "a", "hits", 5), (1, 100 * S, "d", "a", "hits", 5), (2, 150 * S, "d", "a", "hits", 7), (3, 150 * S, "e", "a", "hits", 1),
            (4, 150 * S, "e", "b:c", "hits", -1), (5, 199 * S, "e", "b:c", "delay", 30), (6, 200 * S, "e", "b:c", "delay", 90), (7, 150 * S, "e", "z", "hits", 3)]
    return (spark.createDataFrame(rows, "id long, ts_ns long, device string, mp string, stat string, value long"),
            spark.createDataFrame([("hits", "sum", 0, "n", None), ("delay", "mean", 10, "us", "ticks")], "stat string, reducer string, factor long, unit string, custom_unit string"))


def test_answers_and_errors(spark, tables):
    requests = spark.createDataFrame([
        (1, "a", "1970-01-01 00:01:40", "150"), (2, "d:a, a", "100", "200000000000"), (3, "e:b:c", "0", "200"), (4, "nowhere", "0", "200"),
        (5, "a", "soon", "200"), (6, "a", "200", "1970-01-01 00:03:20"), (7, "a", "-9000000000000000000", "5"), (8, "a", None, "1970-02-30 00:00:00")], REQUESTS)
    got = sorted(tuple(r) for r in answer_requests(parse_requests(requests), *tables).collect() if r.error is None)
    assert got == [
        (1, "d", "a", "hits", 100 * S, 150 * S, 5.0, "n", None),
        (2, "d", "a", "hits", 100 * S, 200 * S, 12.0, "n", None), (2, "e", "a", "hits", 100 * S, 200 * S, 1.0, "n", None),
        (3, "e", "b:c", "delay", 0, 200 * S, 3.0, "ticks", None), (3, "e", "b:c", "hits", 0, 200 * S, None, "n", None)]
    errors = {r.request: r.error for r in answer_requests(parse_requests(requests), *tables).where("error is not null").collect()}
    assert errors == {5: "invalid time", 6: "invalid range", 7: "invalid time", 8: "invalid time"}


def test_only_unusable_requests(spark, tables):
    requests = spark.createDataFrame([(1, "a", "x", "y")], REQUESTS)
    assert [tuple(r) for r in answer_requests(parse_requests(requests), *tables).collect()] == [(1, *[None] * 7, "invalid time")]
