"""Parsers for device health command output (uptime, temperatures, fans, errors, time sync)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalbook.functions.text import strip_ws

_UP_DAYS = r"(?i)up\s+(\d+)\s+days?,\s+(\d{1,2}):(\d{2})"


def _int(text: Column, pattern: str, idx: int = 1) -> Column:
    return F.regexp_extract(text, pattern, idx).try_cast("long")


def uptime_seconds(text: Column) -> Column:
    """Seconds of uptime: ``up D days, HH:MM`` first, else the numbers before d, h, m and s.

    ``2d 01h 00m 30s`` gives 176430, ``up 3 days, 02:10`` gives 267000, ``up 5 min`` gives 300;
    text with none of these gives null.
    """
    t = F.coalesce(text, F.lit(""))
    long_form = _int(t, _UP_DAYS, 1) * 86400 + _int(t, _UP_DAYS, 2) * 3600 + _int(t, _UP_DAYS, 3) * 60
    parts = [(r"(\d+)\s*d", 86400), (r"(\d+)\s*h", 3600), (r"(\d+)\s*m", 60), (r"(\d+)\s*s", 1)]
    found = F.lit(False)
    total = F.lit(0).cast("long")
    for pattern, scale in parts:
        found = found | t.rlike(pattern)
        total = total + F.coalesce(_int(t, pattern), F.lit(0)) * scale
    return F.when(t.rlike(_UP_DAYS), long_form).when(found, total)


#: What a counter too large for 64 bits is read as, so that it still counts as very large.
LARGEST = (1 << 63) - 1


def temperatures(text: Column) -> Column:
    """Every signed number followed by an optional space, an optional degree sign and C at a word end."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(?iU)(-?[0-9]+(?:\.[0-9]+)?)\s*°?\s*C\b"), 1)
    return F.transform(found, lambda x: x.try_cast("double"))


def fan_speeds(text: Column) -> Column:
    """Every integer followed by rpm."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(?iU)([0-9]+)\s*rpm\b"), 1)
    return F.transform(found, lambda x: F.coalesce(x.try_cast("long"), F.lit(LARGEST)))


def port_errors(text: Column) -> Column:
    """Sum of the integers after the whole word error or errors (optional : or =); 0 when none."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(?iU)\berrors?\b\s*[:=]?\s*([0-9]+)"), 1)
    counted = F.transform(found, lambda x: F.coalesce(x.try_cast("long"), F.lit(LARGEST)))
    return F.aggregate(counted, F.lit(0).cast("long"), lambda acc, x: F.coalesce(F.try_add(acc, x), F.lit(LARGEST)))


SYNC_BAD = ("unsynchronized", "not synchronized", "not synced", "unlocked", "no sync", "stratum 16")
SYNC_GOOD = ("synchronized", "synced", "in sync", "locked")


def time_sync_state(*texts: Column) -> Column:
    """True, false or null from keywords in the joined, lower-cased texts; negative keywords win."""
    joined = F.lower(F.concat_ws("\n", *[F.coalesce(t, F.lit("")) for t in texts]))
    bad = F.lit(False)
    for k in SYNC_BAD:
        bad = bad | joined.contains(k)
    good = F.lit(False)
    for k in SYNC_GOOD:
        good = good | joined.contains(k)
    blank = strip_ws(joined) == ""
    return F.when(blank, F.lit(None).cast("boolean")).when(bad, F.lit(False)).when(good, F.lit(True))


def merged_output(stdout: Column, stderr: Column) -> Column:
    """Trimmed stdout, then a marked stderr block when stderr is not blank."""
    out = F.coalesce(strip_ws(stdout), F.lit(""))
    err = strip_ws(stderr)
    return F.when(err.isNotNull() & (err != ""), F.concat(out, F.lit("\n[stderr]\n"), err)).otherwise(out)
