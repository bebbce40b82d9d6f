"""Values that must survive: exported text, negative readings, odd counters, fractional percentiles."""

from pyspark.sql import functions as F

from signalbook.functions.health import fan_speeds, port_errors, temperatures
from signalbook.functions.vectors import scale_value
from signalbook.operators.percentiles import distribution
from signalbook.sources import sinks


def test_exported_text_comes_back(spark, tmp_path):
    texts = ["a\nb", "\r\n", 'say "x"', "back\\slash\\n", "\\", "a|b,c", "", " pad ", None, '\\"', "\\s"]
    rows = [(k, t, [t, "x|y"] if k % 3 else [], bytearray(b"\x00,")) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "k int, text string, many array<string>, raw binary")
    back = sinks.export_csv(spark, df, str(tmp_path / "out"), "gzip")
    assert sorted(map(tuple, back.collect())) == rows


def test_only_the_marker_is_missing(spark):
    df = spark.createDataFrame([(-7, 10), (-1, 10), (5, 0)], "v long, f long")
    assert [r[0] for r in df.select(scale_value(F.col("v"), F.col("f"))).collect()] == [-0.7, None, 5.0]


def test_unreadable_counters_do_not_stop_a_check(spark):
    df = spark.createDataFrame([("errors: 99999999999999999999 error 1 ٣ rpm 12 rpm 4.5C",)], "t string")
    t = F.col("t")
    assert tuple(df.select(port_errors(t), fan_speeds(t), temperatures(t)).first()) == ((1 << 63) - 1, [12], [4.5])


def test_fractional_percentiles(spark):
    df = spark.range(1, 10_001).withColumn("g", F.lit(1))
    row = distribution(df, ["g"], "id", [50, 99, 99.9, 0.01]).first()
    assert (row.p50, row.p99, row.p99_9, row.p0_01) == (5000, 9900, 9990, 1)
