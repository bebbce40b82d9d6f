"""Packed value vectors: space-separated integers with ``-`` for a gap.

Statistic replies carry a series as one text of integers, oldest first. These column functions turn
such text into arrays and scaled values without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_vector(text: Column) -> Column:
    """Array of longs from space-separated integers; ``-`` and junk tokens are null (gaps), empty or
    null text is an empty array."""
    toks = F.filter(F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s+"), lambda t: t != "")
    return F.transform(toks, lambda t: F.when(t == "-", F.lit(None).cast("long")).otherwise(t.try_cast("long")))


def vector_value(vec: Column, i: Column | int) -> Column:
    """Element ``i`` (0-based) of a decoded vector; an index past the end is a gap."""
    idx = F.lit(i) if isinstance(i, int) else i
    return F.try_element_at(vec, idx + F.lit(1))


def scale_value(raw: Column, factor: Column, counted: Column | None = None) -> Column:
    """Raw integer divided by its factor. -1 is the service's "not available" marker and
    becomes null, other negative values are readings; a factor of 0 or null leaves the value unscaled; rows where
    ``counted`` is true are counts and are never scaled."""
    f = F.when(factor.isNull() | (factor == 0), F.lit(1)).otherwise(factor).cast("double")
    if counted is not None:
        f = F.when(F.coalesce(counted, F.lit(False)), F.lit(1.0)).otherwise(f)
    return F.when(raw == -1, F.lit(None).cast("double")).otherwise(raw.cast("double") / f)
