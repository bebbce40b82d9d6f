"""Time range rules: half-open ranges, true 5-minute boundaries, bucket widths, named periods and
N-point splits of long nanosecond ranges."""

import pytest
from pyspark.sql import functions as F

from signalbook.functions.time import TimeRange, auto_width, check_width, point_index


def test_range_must_start_before_it_ends():
    with pytest.raises(ValueError):
        TimeRange.of("2025-02-04", "2025-02-03")
    with pytest.raises(ValueError):
        TimeRange.of("2025-02-03", "2025-02-03")
    assert TimeRange.of("2025-02-03", "2025-02-04").seconds == 86400


def test_five_minute_boundaries_are_true_boundaries():
    TimeRange.of("2025-02-03T00:05:00", "2025-02-03T01:00:00").check_five_minute()
    for start, end in (("2025-02-03T00:00:05", "2025-02-03T01:00:00"), ("2025-02-03T00:00:00", "2025-02-03T00:07:30")):
        with pytest.raises(ValueError):
            TimeRange.of(start, end).check_five_minute()


def test_bucket_widths():
    assert check_width(300) == 300 and check_width(3600) == 3600
    for bad in (0, -300, 60, 450):
        with pytest.raises(ValueError):
            check_width(bad)
    # Four weeks in at most 300 buckets: 2,419,200 s / 300 = 8,064 s, so 8,100 s (299 buckets).
    assert auto_width(TimeRange.of("2025-02-03", "2025-03-03")) == 8100
    assert auto_width(TimeRange.of("2025-02-03T00:00:00", "2025-02-03T01:00:00")) == 300


def test_named_periods():
    rng = TimeRange.trailing("7d", "2025-03-01T00:00:00")
    assert rng == TimeRange.of("2025-02-22T00:00:00", "2025-03-01T00:00:00")
    assert TimeRange.trailing(None, "2025-03-01T00:00:00").seconds == 3600
    assert TimeRange.trailing(" 24H ", "2025-03-01T00:00:00").seconds == 86400
    with pytest.raises(ValueError):
        TimeRange.trailing("90d", "2025-03-01T00:00:00")


def test_point_index_does_not_overflow_on_long_ranges(spark):
    # 60 days in nanoseconds times 2,000 points exceeds a 64-bit integer.
    start = 1_738_540_800 * 10**9
    end = start + 60 * 86400 * 10**9
    df = spark.createDataFrame([(start,), (end - 1,), (start + (end - start) // 2,)], "ts_ns long")
    got = [r[0] for r in df.select(point_index(start, end, 2000).cast("long")).collect()]
    assert got == [0, 1999, 1000]
    assert df.select(F.max(point_index(start, end, 2000))).first()[0] < 2000


def test_business_hours_predicate_matches_python_calendar(spark, data_root):
    import datetime as dt
    from zoneinfo import ZoneInfo

    from signalbook.operators.series import BusinessHours

    hours = BusinessHours(zone="America/New_York", weekdays=(1, 3, 5), start="09:30", end="16:00")
    samples = spark.read.parquet(str(data_root / "odd" / "samples.parquet")).select("id", "ts", "ts_ns")
    got = {r["id"] for r in samples.where(hours.predicate("ts")).collect()}
    zone = ZoneInfo("America/New_York")
    want = set()
    for r in samples.collect():
        local = dt.datetime.fromtimestamp(r["ts_ns"] // 10**9, tz=dt.timezone.utc).astimezone(zone)
        seconds = local.hour * 3600 + local.minute * 60 + local.second
        if local.isoweekday() in (1, 3, 5) and 9 * 3600 + 1800 <= seconds < 16 * 3600:
            want.add(r["id"])
    assert want and got == want
