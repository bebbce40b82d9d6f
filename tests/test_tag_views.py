"""Tag views with measures by direction and percentile, over a named period."""

import datetime
import tempfile

import pytest
from signalbook.operators.tags import Measure
from signalbook.plans import tags

END = "2025-02-10T00:00:00"


@pytest.fixture(scope="module")
def tables(spark):
    """Made up: 1,000 request latencies on session a, one on b, a response and an older request."""
    root = tempfile.mkdtemp(prefix="run-tags-")
    noon = int(datetime.datetime(2025, 2, 9, 12, tzinfo=datetime.timezone.utc).timestamp()) * 10**9
    rows = [(i, noon, "a", "request", "latency", i) for i in range(1, 1001)]
    rows += [(1000, noon, "a", "request", "latency", 1000), (2000, noon, "b", "request", "latency", 5000)]
    rows += [(2001, noon, "a", "response", "latency", 9999), (2002, noon - 2 * 86400 * 10**9, "a", "request", "latency", 8888)]
    rows += [(2003, noon, "b", "request", "latency", -1), (2004, noon, "c", None, "latency", 7)]
    spark.createDataFrame(rows, "id long, ts_ns long, session string, direction string, stat string, value long").write.parquet(
        f"{root}/samples.parquet")
    spark.createDataFrame([("a", "d", {"region": "EMEA"}), ("b", "d", {"region": "EMEA"})],
                          "session string, device string, tags map<string,string>").write.parquet(f"{root}/sessions.parquet")
    return root


def test_request_percentile_over_a_day(spark, tables):
    view = tags.TagView("slow requests", ("region",), sort_by="p", period="24h", measures=(
        Measure("p", "latency", "percentile", "request", 99.9), Measure("total", "latency", "sum", "response")))
    got = tags.tag_view_report(spark, tables, view, start=None, end=END).orderBy("position").collect()
    # 99.9 % of 1,000 values is the 999th; of the 1,001 values of both sessions, the 1,000th.
    assert [tuple(r) for r in got] == [
        (1, 1, "EMEA", None, 1000, 9999), (2, 2, "EMEA", "b", 5000, None), (3, 2, "EMEA", "a", 999, 9999),
        (4, 1, None, None, None, None), (5, 2, None, "c", None, None),
    ]


def test_bounds_must_fall_on_five_minutes(spark, tables):
    with pytest.raises(ValueError, match="5-minute"):
        tags.tag_view_report(spark, tables, start="2025-02-09T00:01:00", end=END)


def test_percentile_measures_need_a_percent():
    with pytest.raises(ValueError, match="percent"):
        Measure("p", "latency", "percentile")


def test_extremes_and_factors(spark, tables):
    view = tags.TagView("extremes", ("region",), sort_by="low", period="24h", measures=(
        Measure("low", "latency", "min", "request", factor=1000), Measure("high", "latency", "max", factor=0),
        Measure("p1", "latency", "percentile", None, 0.1), Measure("p2", "latency", "percentile", "request", 50)))
    got = {tuple(r)[2:4]: tuple(r)[4:] for r in tags.tag_view_report(spark, tables, view, start=None, end=END).collect()}
    assert got == {("EMEA", None): (0.001, 9999.0, 2, 501), ("EMEA", "a"): (0.001, 9999.0, 2, 500), ("EMEA", "b"): (5.0, 5000.0, 5000, 5000),
                   (None, None): (None, 7.0, 7, None), (None, "c"): (None, 7.0, 7, None)}


def test_measures_under_their_labels(spark, tables):
    spark.createDataFrame([("latency", 100, "ns", "ticks")], "stat string, factor long, unit string, custom_unit string").write.mode("overwrite").parquet(
        f"{tables}/stat_defs.parquet")
    view = tags.TagView("labelled", ("region",), period="24h", measures=(
        Measure("a", "latency", "percentile", "request", 99.9), Measure("b", "latency", "max", "response"), Measure("c", "unknown", "sum")))
    out = tempfile.mkdtemp(prefix="run-labels-")
    got = {tuple(r)[1:4]: r.value for r in tags.tag_measure_report(spark, tables, view, end=END, out_dir=out).collect()}
    slow, high = "-> latency 99.9 pctl (ticks)", "<- latency max (ticks)"
    assert len(got) == 15 and got["EMEA", None, slow] == 10.0 and got["EMEA", "a", high] == 99.99 and got["EMEA", "b", high] is None
    assert {value for key, value in got.items() if key[2] == "unknown total"} == {None}
    assert spark.read.option("header", True).csv(f"{out}/*").columns == ["level", "region", "session", slow, high, "unknown total"]
    with pytest.raises(ValueError, match="5-minute"):
        tags.tag_measure_report(spark, tables, view, start="2025-02-09T00:01:00", end=END)
    with pytest.raises(ValueError, match="before it ends"):
        tags.tag_measure_report(spark, tables, view, start=END, end=END)
