"""Report headers and brief lines."""

from pyspark.sql import functions as F

from signalbook.functions.labels import measure_label, swing_line


def test_measure_labels():
    assert measure_label("latency_ns", "percentile", "request", 99.9, "ns") == "-> latency_ns 99.9 pctl (ns)"
    assert measure_label("jitter_ns", "max", "response", unit="ns") == "<- jitter_ns max (ns)"
    assert measure_label("msg_count", "sum", unit="") == "msg_count total"
    assert measure_label("fill_ratio") == "fill_ratio"


def test_swing_lines(spark):
    rows = spark.createDataFrame([(-1234.5,), (1234.4,), (0.0,)], "delta double").select(
        swing_line(F.lit("Utilities"), F.lit("Electric"), F.col("delta"))).collect()
    assert [r[0] for r in rows] == ["Utilities / Electric: $-1,234 (decrease)", "Utilities / Electric: $1,234 (increase)",
                                    "Utilities / Electric: $0 (decrease)"]
