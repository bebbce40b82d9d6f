"""Time helpers: epoch-nanosecond ranges, integer bucketing and time normalisation.

Spark timestamps hold microseconds, so nanosecond columns stay ``bigint`` and every division
on them is integral (``div``); ``/`` would go through a double and corrupt epoch nanoseconds.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

NS_PER_S = 1_000_000_000
NS_PER_MS = 1_000_000

# Trailing named periods and their length in seconds.
NAMED_PERIODS = {
    "1h": 3600,
    "12h": 12 * 3600,
    "24h": 24 * 3600,
    "48h": 48 * 3600,
    "7d": 7 * 86400,
    "30d": 30 * 86400,
    "60d": 60 * 86400,
}
DEFAULT_PERIOD = "1h"


def to_epoch_s(value) -> int:
    """Epoch seconds of a date, datetime (naive means UTC), ISO text or number of seconds."""
    if isinstance(value, (int, float)):
        return int(value)
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return int(value.timestamp())
    if isinstance(value, _dt.date):
        return int(_dt.datetime(value.year, value.month, value.day, tzinfo=_dt.timezone.utc).timestamp())
    raise TypeError(f"cannot read a time from {value!r}")


@dataclass(frozen=True)
class TimeRange:
    """Half-open range [start_s, end_s) in whole epoch seconds."""

    start_s: int
    end_s: int

    def __post_init__(self):
        if self.end_s <= self.start_s:
            raise ValueError("a range must start before it ends")

    @classmethod
    def of(cls, start, end) -> "TimeRange":
        return cls(to_epoch_s(start), to_epoch_s(end))

    @classmethod
    def trailing(cls, period: str | None, as_of) -> "TimeRange":
        """The named period ending at ``as_of``; the default period is one hour."""
        name = (period or DEFAULT_PERIOD).strip().lower()
        if name not in NAMED_PERIODS:
            raise ValueError(f"unknown period {period!r}; expected one of {sorted(NAMED_PERIODS)}")
        end = to_epoch_s(as_of)
        return cls(end - NAMED_PERIODS[name], end)

    @property
    def start_ns(self) -> int:
        return self.start_s * NS_PER_S

    @property
    def end_ns(self) -> int:
        return self.end_s * NS_PER_S

    @property
    def seconds(self) -> int:
        return self.end_s - self.start_s

    def contains_ns(self, col: Column | str = "ts_ns") -> Column:
        """Predicate on a stored nanosecond column, so Parquet can push it down."""
        c = F.col(col) if isinstance(col, str) else col
        return (c >= F.lit(self.start_ns)) & (c < F.lit(self.end_ns))

    def grid_size(self, width_s: int) -> int:
        """Number of whole buckets of ``width_s`` in the range."""
        return self.seconds // width_s

    def check_five_minute(self) -> None:
        """Tag statistics need both bounds on true 5-minute boundaries."""
        if self.start_s % 300 or self.end_s % 300:
            raise ValueError("range bounds must fall on 5-minute boundaries")


def idiv(a: Column, b) -> Column:
    """Integral division (SQL ``div``): exact for 64-bit and decimal operands."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def bucket_index(rng: TimeRange, width_s: int, col: str = "ts_ns") -> Column:
    """0-based index of the bucket of ``width_s`` seconds holding ``col``, counted from the range start."""
    return idiv(F.col(col) - F.lit(rng.start_ns), width_s * NS_PER_S).cast("int")


def bucket_start(rng: TimeRange, width_s: int, index: Column) -> Column:
    """Start timestamp of bucket ``index``."""
    return F.timestamp_seconds(F.lit(rng.start_s) + index.cast("long") * F.lit(width_s))


def auto_width(rng: TimeRange, max_buckets: int = 300, step_s: int = 300) -> int:
    """Smallest multiple of ``step_s`` seconds that splits the range into at most ``max_buckets``."""
    per_bucket = -(-rng.seconds // max_buckets)
    return -(-per_bucket // step_s) * step_s


def check_width(width_s: int, step_s: int = 300) -> int:
    if width_s <= 0 or width_s % step_s:
        raise ValueError(f"bucket width must be a positive multiple of {step_s} s")
    return width_s


def point_index(start_ns: int, end_ns: int, n: int, col: str = "ts_ns") -> Column:
    """Index k of N equal points: floor((ts - a) * N / (b - a)), in decimal(38,0) so it cannot overflow."""
    span = F.lit(end_ns - start_ns).cast("decimal(38,0)")
    offset = (F.col(col) - F.lit(start_ns)).cast("decimal(38,0)")
    return idiv(offset * F.lit(n).cast("decimal(38,0)"), span).cast("int")


def point_start_ns(start_ns: int, end_ns: int, n: int, k: Column) -> Column:
    """a + floor(k * (b - a) / N) in nanoseconds."""
    span = F.lit(end_ns - start_ns).cast("decimal(38,0)")
    return (F.lit(start_ns) + idiv(k.cast("decimal(38,0)") * span, F.lit(n).cast("decimal(38,0)"))).cast("long")


SECONDS_LIMIT = 2147483647


def normalize_time(col: Column, unit: str = "ns", zone: str = "UTC") -> Column:
    """Text time to an epoch integer in ``unit`` (ns or ms).

    ``YYYY-MM-DD HH:MM:SS`` is read in ``zone``. An integer below 2147483647 is taken as seconds and
    scaled; any other integer passes unchanged. Anything else is null.
    """
    scale = NS_PER_S if unit == "ns" else 1000
    text = F.trim(col)
    as_ts = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    in_zone = F.to_utc_timestamp(as_ts, zone)
    as_int = text.try_cast("long")
    return (
        F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), F.unix_seconds(in_zone) * F.lit(scale))
        .when(as_int.isNotNull() & (as_int < F.lit(SECONDS_LIMIT)), F.try_multiply(as_int, F.lit(scale)))
        .otherwise(as_int)
    )


def format_time_ms(col: Column) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` text in the session zone (UTC)."""
    return F.date_format(F.timestamp_millis(col), "yyyy-MM-dd HH:mm:ss")


def ns_to_ms(col: Column) -> Column:
    return idiv(col, NS_PER_MS)
