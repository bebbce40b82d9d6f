"""Wording of reports: headers of measures, and the amounts and changes that a brief prints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Requests travel right, responses left.
ARROWS = {"request": "->", "response": "<-"}
ASPECTS = {"sum": "total", "percentile": "pctl"}


def measure_label(stat: str, aspect: str | None = None, direction: str | None = None, percent: float | None = None,
                  unit: str | None = None) -> str:
    """Header of a measure, such as ``-> latency_ns 99.9 pctl (ns)``; parts that are not given are left out."""
    parts = [ARROWS.get(direction), stat, f"{percent:g}" if percent is not None else None, ASPECTS.get(aspect, aspect), f"({unit})" if unit else None]
    return " ".join(part for part in parts if part)


def whole_dollars(amount: Column) -> Column:
    """``$`` and the amount rounded to whole dollars with thousands separators, such as ``$-1,235``."""
    return F.concat(F.lit("$"), F.format_number(amount.cast("double"), 0))


def swing_line(category: Column, item: Column, delta: Column) -> Column:
    """One brief line: ``category / item: $amount (increase)`` or ``(decrease)``."""
    word = F.when(delta > 0, F.lit("increase")).otherwise(F.lit("decrease"))
    return F.concat(category, F.lit(" / "), item, F.lit(": "), whole_dollars(delta), F.lit(" ("), word, F.lit(")"))
