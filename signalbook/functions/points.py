"""Choosing measurement points: ``name`` (that point on every device) or ``device:name``.

A point name may itself contain colons, so a qualified name splits at the first colon only. When
a request names one device for all its points, qualified names are refused: the two ways of naming
the device would conflict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_point(spec: str) -> tuple[str | None, str]:
    """(device or None, point name) of one point spec."""
    device, sep, name = spec.partition(":")
    return (device, name) if sep else (None, spec)


def point_filter(specs: Sequence[str], device: str | None = None,
                 device_col: str = "device", mp_col: str = "mp") -> Column:
    """Predicate keeping rows of the given points (any of them); with ``device``, only on it."""
    if not specs:
        raise ValueError("name at least one measurement point")
    parsed = [parse_point(s) for s in specs]
    if device is not None and any(d is not None for d, _ in parsed):
        raise ValueError("a request-wide device excludes device:name point specs")
    plain = sorted({name for d, name in parsed if d is None})
    qualified = sorted({(d, name) for d, name in parsed if d is not None})
    pred = F.col(mp_col).isin(plain) if plain else F.lit(False)
    for d, name in qualified:
        pred = pred | ((F.col(device_col) == d) & (F.col(mp_col) == name))
    if device is not None:
        pred = pred & (F.col(device_col) == device)
    return pred
