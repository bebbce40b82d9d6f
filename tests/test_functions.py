"""Worked cases for the scalar parsers and cleaners."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from signalbook.functions import health as H
from signalbook.functions import text as X
from signalbook.functions.time import normalize_time
from signalbook.operators import health as HO


def _one(spark, col, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(col(F.col("x"))).collect()]


def test_money(spark):
    got = _one(spark, X.clean_money, ["$1,234.56", "(1,234.56)", "($5.00)", "(-5.00)", None, "-", "n/a", "$(5.00)"])
    assert got == [Decimal(x) for x in ["1234.56", "-1234.56", "-5.00", "5.00", "0", "0", "0", "0"]]


def test_year_from_path(spark):
    assert _one(spark, X.year_from_path, ["/x/2019/plan_2024_v2025.pdf", "plan_1999.pdf", None]) == [2024, None, None]


def test_labels(spark):
    got = _one(spark, X.normalize_label, ["printing  &  copying", "Snow & Ice", "nj  fees", "General Maint. & Major Repair"])
    assert got == ["Printing & Copying", "Snow and Ice", "NJ fees", "General Maint. & Repair"]


def test_normalize_time(spark):
    got = _one(spark, normalize_time, ["2147483646", "2147483647", "2025-02-03 00:00:00", "junk"])
    assert got == [2147483646000000000, 2147483647, 1738540800000000000, None]


def test_uptime(spark):
    got = _one(spark, H.uptime_seconds, ["2d 01h 00m 30s", "up 3 days, 02:10", "up 5 min", "Up 1 day, 1:00", "nothing"])
    assert got == [176430, 267000, 300, 90000, None]


def test_temperatures_fans_errors(spark):
    assert _one(spark, H.temperatures, ["cpu 61.5 C, inlet 30°C, Temp: 45", "board -5C"]) == [[61.5, 30.0], [-5.0]]
    assert _one(spark, H.fan_speeds, ["Fan0: 8170 rpm\nFan1: 900RPM", ""]) == [[8170, 900], []]
    assert _one(spark, H.port_errors, ["errors: 3, error=2, rx_errors 9", "none"]) == [5, 0]


@pytest.mark.parametrize("text,expected", [
    ("locked", True), ("unlocked", False), ("", None), ("not synchronized", False), ("In Sync", True),
    ("stratum 16, synchronized", False), ("state: unknown", None),
])
def test_time_sync(spark, text, expected):
    df = spark.createDataFrame([(text, "")], "a string, b string")
    assert df.select(H.time_sync_state(F.col("a"), F.col("b"))).first()[0] is expected


def test_grade_edges(spark):
    rows = [(1, "h", 80.0, 1500, 0, True), (2, "h", 79.9, 1499, 1, None), (3, "h", None, None, 0, False)]
    df = spark.createDataFrame(rows, "run_id long, host string, max_temp_c double, min_fan_rpm long, port_errors long, time_sync_ok boolean")
    graded = df.select("run_id", F.inline(HO.findings_column()))
    got = {(r.run_id, r.check): r.severity for r in graded.collect()}
    assert got == {
        (1, "temperature"): "CRIT", (1, "fans"): "OK", (1, "ports"): "OK", (1, "time_sync"): "OK",
        (2, "temperature"): "OK", (2, "fans"): "WARN", (2, "ports"): "WARN", (2, "time_sync"): "WARN",
        (3, "temperature"): "WARN", (3, "fans"): "WARN", (3, "ports"): "OK", (3, "time_sync"): "CRIT",
    }


def _polls(spark, rows):
    schema = ("feed string, mp string, stat string, aspect string, stamp_s long, period_s int, n_points int, "
              "factor long, vals string, file_path string, row_index long")
    return spark.createDataFrame(rows, schema)


def test_scale_settings_bounds():
    from signalbook.session import MIB, scale_settings

    big = scale_settings(100 * (1 << 40), 8000)
    assert big["spark.sql.shuffle.partitions"] == "100000"
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * MIB)
    small = scale_settings(10 * MIB, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    mid = scale_settings(1 << 40, 800)
    assert mid["spark.sql.shuffle.partitions"] == str((1 << 39) // (256 * MIB) + 1)
