"""Jobs that write reports give back what they wrote, and derived jobs agree with the jobs they
are built from."""

import os
import tempfile

import compare
from pyspark.sql import functions as F

from signalbook.functions.time import TimeRange
from signalbook.operators import ledger as L
from signalbook.operators import series as S
from signalbook.plans import budget, clocks, health, statistics, tags
from signalbook.sources import sinks
from signalbook.sources.tables import clean_samples, read_table


def _data(data_root):
    return str(data_root / "sf0.01")


def _same(a, b):
    return compare.diff(compare.rows_of_spark(a), compare.rows_of_spark(b)) == []


def test_statistics_report_writes_grid_summary_and_manifest(spark, data_root):
    data = _data(data_root)
    out = tempfile.mkdtemp(prefix="run-report-")
    written = statistics.statistics_report(spark, data, out_dir=out)
    rng = TimeRange.of(statistics.DEFAULT_START, statistics.DEFAULT_END)
    samples = clean_samples(read_table(spark, data, "samples"), rng, keep_missing=True)
    defs = read_table(spark, data, "stat_defs")
    assert _same(written, S.grid_values(samples, defs, rng))
    [run] = os.listdir(out)
    manifest = spark.read.option("header", True).csv(f"{out}/{run}/_manifest").collect()
    assert sorted(r["section"] for r in manifest) == ["series", "series_summary"]
    assert all(r["command"] == "statistics_report" and r["width_s"] == "3600" for r in manifest)
    summary = spark.read.option("header", True).schema(
        "device string, mp string, stat string, n_buckets long, min_total long, mean_total double, "
        "max_total long, total long").csv(f"{out}/{run}/series_summary")
    present = samples.where(F.col("value").isNotNull() & (F.col("value") != -1))
    assert _same(summary, S.series_summary(present, rng))


def test_budget_ledger_build_writes_sorted_ledger_and_audit(spark, data_root):
    data = _data(data_root)
    written = budget.budget_ledger_build(spark, data)
    assert _same(written, L.build_ledger(read_table(spark, data, "budget_pages")))
    keys = [(r["type"], r["category"], r["item"], r["year"]) for r in written.collect()]
    assert keys == sorted(keys)


def test_budget_workbook_pivot_cells_sum_to_ledger(spark, data_root):
    data = _data(data_root)
    out = tempfile.mkdtemp(prefix="run-book-")
    budget.budget_workbook(spark, data, out_dir=out)
    [run] = os.listdir(out)
    pivot = spark.read.parquet(f"{out}/{run}/pivot")
    years = [c for c in pivot.columns if c.isdigit()]
    assert years == sorted(years) and years
    total_pivot = pivot.select(sum(F.col(f"`{y}`") for y in years).alias("t")).agg(F.sum("t")).first()[0]
    ledger = L.build_ledger(read_table(spark, data, "budget_pages"))
    assert total_pivot == ledger.agg(F.sum("amount")).first()[0]
    changes = spark.read.parquet(f"{out}/{run}/change_log")
    assert changes.where(F.col("added_year").isNull() & F.col("removed_year").isNull()).count() == 0


def test_fleet_health_check_one_report_per_run(spark, data_root):
    data = _data(data_root)
    reports = health.fleet_health_check(spark, data)
    runs = read_table(spark, data, "health_runs")
    assert reports.count() == runs.count()
    overall = health.health_overall(spark, data)
    assert overall.count() == runs.count()


def test_clock_report_matches_its_parts(spark, data_root):
    data = _data(data_root)
    report = clocks.clock_report(spark, data)
    for part in (clocks.clock_availability(spark, data), clocks.clock_max_deviation(spark, data)):
        shared = [c for c in part.columns if c in report.columns]
        assert len(shared) > 2
        assert _same(report.select(*shared), part.select(*shared))


def test_tag_view_report_is_the_filtered_sorted_rollup(spark, data_root):
    data = _data(data_root)
    report = tags.tag_view_report(spark, data)
    assert report.where(F.col("region") == "APAC").count() == 0
    positions = [r["position"] for r in report.collect()]
    assert positions == list(range(1, len(positions) + 1))


def test_named_period_equals_explicit_range(spark, data_root):
    data = _data(data_root)
    got = statistics.named_period_statistics(spark, data, "7d", "2025-03-01T00:00:00")
    want = statistics.scalar_statistic(spark, data, "2025-02-22T00:00:00", "2025-03-01T00:00:00")
    assert _same(got, want)


def test_approx_distribution_close_to_exact(spark, data_root):
    data = _data(data_root)
    exact = statistics.distribution_series(spark, data)
    approx = statistics.approx_distribution_series(spark, data)
    keys = ["device", "mp", "stat", "bucket_start"]
    both = exact.alias("e").join(approx.alias("a"), keys)
    assert both.count() == exact.count() == approx.count()
    assert both.where((F.col("e.n") != F.col("a.n")) | (F.col("e.min") != F.col("a.min"))
                      | (F.col("e.max") != F.col("a.max"))).count() == 0
    # Sketch percentiles stay between the exact minimum and maximum of their bucket.
    assert both.where((F.col("a.p50") < F.col("e.min")) | (F.col("a.p99") > F.col("e.max"))).count() == 0


def test_point_summary_bounds_point_series(spark, data_root):
    data = _data(data_root)
    pts = statistics.point_series(spark, data)
    summary = {(r["device"], r["mp"], r["measure"]): (r["low"], r["high"])
               for r in statistics.point_summary(spark, data).collect()}
    for r in pts.collect():
        low, high = summary[(r["device"], r["mp"], "p99")]
        assert low <= r["p99"] <= high


def test_reuse_reads_back_the_same_rows(spark, data_root):
    df = read_table(spark, _data(data_root), "stat_defs")
    assert _same(sinks.reuse(df), df)


def test_category_totals_cover_every_category_and_stack(spark, data_root):
    data = _data(data_root)
    got = budget.category_totals(spark, data).collect()
    ledger = L.build_ledger(read_table(spark, data, "budget_pages")).where(F.col("type") == "Expense")
    want = {(r["year"], r["category"]): r["t"] for r in ledger.groupBy("year", "category").agg(F.sum("amount").alias("t")).collect()}
    by_year = {}
    for r in got:
        by_year.setdefault(r["year"], []).append(r)
        assert r["total"] == want.get((r["year"], r["category"]), 0)
    assert {(y, c) for y, c in want} <= {(r["year"], r["category"]) for r in got}
    for year, rows in by_year.items():
        rows.sort(key=lambda r: r["category"])
        running = 0
        for r in rows:
            assert r["offset"] == running
            running += r["total"]
        assert all(r["year_total"] == running for r in rows)


def test_line_breaks_survive_in_every_report(spark, data_root):
    """Names with a line break, a quote and a backslash, all made up, come back unchanged from written reports."""
    root, data = tempfile.mkdtemp(prefix="run-breaks-"), _data(data_root)
    odd = 'one\ntwo\r"three", \\n'

    def rename(table, column, old):
        read_table(spark, data, table).withColumn(column, F.when(F.col(column) == old, odd).otherwise(F.col(column))).write.parquet(f"{root}/{table}.parquet")

    rename("samples", "mp", "ord-gw-a")
    rename("clock_samples", "clock", "ptp0")
    read_table(spark, data, "stat_defs").write.parquet(f"{root}/stat_defs.parquet")
    sessions = read_table(spark, data, "sessions")
    sessions.withColumn("tags", F.map_concat(F.map_filter("tags", lambda k, v: k != "desk"), F.create_map(F.lit("desk"), F.lit(odd)))).write.parquet(f"{root}/sessions.parquet")

    series = statistics.statistics_report(spark, root)
    assert series.select("mp").distinct().where(F.col("mp") == odd).count() == 1
    assert series.count() == statistics.statistics_report(spark, data).count()
    assert clocks.clock_report(spark, root).where(F.col("clock") == odd).count() > 0
    assert tags.tag_view_report(spark, root).where(F.col("desk") == odd).count() > 0
    assert tags.tag_measure_report(spark, root).count() > 0
