"""Text cleaners for budget documents: money, years in file names and item labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.strip() sees it (Unicode-aware), for trimming document text.
_WS = r"(?U)^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Trim leading and trailing whitespace, including CR, LF, tabs and no-break spaces."""
    return F.regexp_replace(col, _WS, "")


def clean_money(col: Column) -> Column:
    """Money text to decimal(18,2): outer parentheses negate, ``$`` and commas are dropped.

    Null, blank, a dash or anything unreadable gives 0.
    """
    s = strip_ws(col)
    neg = s.startswith("(") & s.endswith(")")
    inner = F.when(neg, s.substr(F.lit(2), F.length(s) - F.lit(2))).otherwise(s)
    digits = strip_ws(F.regexp_replace(inner, r"[$,]", ""))
    value = digits.try_cast("decimal(18,2)")
    signed = F.when(neg, -value).otherwise(value)
    blank = s.isNull() | s.isin("", "-", "—")
    return F.when(blank, F.lit(0).cast("decimal(18,2)")).otherwise(F.coalesce(signed, F.lit(0).cast("decimal(18,2)")))


def year_from_path(path: Column) -> Column:
    """First ``20dd`` in the base name (after the last ``/``), else null."""
    base = F.substring_index(path, "/", -1)
    return F.regexp_extract(base, r"(20\d{2})", 1).try_cast("int")


def normalize_label(col: Column) -> Column:
    """Trim, collapse whitespace, ``&`` to ``and``, then restore three canonical spellings.

    The spellings are the ones budget documents of this kind use: NJ, Printing & Copying and
    General Maint. & Repair.
    """
    s = F.regexp_replace(strip_ws(col), r"(?U)\s+", " ")
    s = F.regexp_replace(s, "&", "and")
    s = F.regexp_replace(s, r"(?iU)\bNJ\b", "NJ")
    s = F.regexp_replace(s, r"(?iU)Printing\s+and\s+Copying", "Printing & Copying")
    s = F.regexp_replace(s, r"(?iU)General\s+Maint\..*Repair", "General Maint. & Repair")
    return s


def first_number(text: Column) -> Column:
    """First signed decimal number in a text, else null."""
    return F.regexp_extract(text, r"(-?\d+(?:\.\d+)?)", 1).try_cast("double")
