"""Budget documents to a ledger, and the year comparisons built on it.

A document is one path of ``budget_pages``; its lines are numbered by (page_no, line position), so
no document text is ever concatenated. State carried down a document (current type and category)
is a running ``last(..., ignorenulls)`` over that order, one window per document.

Rules (all parameters of :class:`LedgerRules`):

* a data row is an optional 4-6 digit account code and dash, an item, then four amounts with two
  decimals (optional ``$``, minus, commas, parentheses); the last amount is kept;
* only non-data lines set state: the whole word income or expense(s) sets the type (expense wins);
  a line starting with a heading word, and not with Total, sets the category to the whole line;
* without a type, items naming fees, income, reimbursement or contribution are Income, others
  Expense; without a category, the first matching keyword rule, else Other;
* items starting with ``total`` and a space are dropped; item and category are normalised.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbook.functions.labels import swing_line
from signalbook.functions.text import clean_money, normalize_label, strip_ws, year_from_path

# Line breaks as Python's str.splitlines() knows them.
LINE_BREAK = r"\r\n|[\n\r\x0B\x0C\x1C\x1D\x1E\x{85}\x{2028}\x{2029}]"
_AMOUNT = r"\$?(\(?-?[\d,]+\.\d{2}\)?)"
DATA_ROW = r"(?U)^(?:\d{4,6}\s*-\s*)?(.+?)\s+" + r"\s+".join([_AMOUNT] * 4) + r"\s*$"
# Which of a row's four amounts a ledger keeps, by column: the last is the budget of the document's own year.
BUDGETED = {"amount": 4}


@dataclass(frozen=True)
class LedgerRules:
    # Words that open a category heading line.
    heading_words: tuple[str, ...] = (
        "General", "Transition", "Utilities", "Landscaping", "Contracts", "Fund Contributions", "Maintenance",
        "Insurance",
    )
    # Item words that make an untyped line income.
    income_words: tuple[str, ...] = ("Fees", "Income", "Reimbursement", "Contribution")
    # Keyword rules for items without a category heading, tried in order: (pattern, category).
    category_keywords: tuple[tuple[str, str], ...] = (
        ("Management|Audit|Legal|Postage|Office|Meeting|Annual", "General & Administrative"),
        ("Transition", "Transition"),
        ("Electric", "Utilities"),
        ("Landscape|Mulch|Irrigation", "Landscaping"),
        ("Trash|Snow", "Contracts"),
        ("Insurance", "Insurance"),
        ("Reserve", "Reserves"),
    )
    default_category: str = "Other"
    # Optional renames of category text before normalisation (none by default).
    category_aliases: Mapping[str, str] = field(default_factory=dict)


DEFAULT_RULES = LedgerRules()


def document_lines(pages: DataFrame) -> DataFrame:
    """Trimmed non-blank lines of each document with their order: (path, page_no, line_no, line)."""
    exploded = pages.select(
        "path", "page_no", F.posexplode(F.split(F.coalesce(F.col("text"), F.lit("")), LINE_BREAK)).alias("line_no", "raw")
    )
    return exploded.select("path", "page_no", "line_no", strip_ws(F.col("raw")).alias("line")).where(F.col("line") != "")


def _any_word(words: Sequence[str]) -> str:
    return "|".join(words)


def parse_lines(lines: DataFrame, rules: LedgerRules = DEFAULT_RULES, amounts: Mapping[str, int] = BUDGETED) -> DataFrame:
    """Ledger candidates from ordered lines: type, category, item and the chosen ``amounts`` per data row."""
    line = F.col("line")
    is_data = line.rlike(DATA_ROW)
    marker = (
        F.when(line.rlike(r"(?iU)\bexpenses?\b"), F.lit("Expense"))
        .when(line.rlike(r"(?iU)\bincome\b"), F.lit("Income"))
    )
    heading = line.rlike(r"(?iU)^(" + _any_word(rules.heading_words) + ")") & ~line.rlike(r"(?iU)^total")
    order = (
        Window.partitionBy("path").orderBy("page_no", "line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    state = lines.select(
        "path", "page_no", "line_no", "line", is_data.alias("_data"),
        F.last(F.when(~is_data, marker), ignorenulls=True).over(order).alias("_type"),
        F.last(F.when(~is_data & heading, line), ignorenulls=True).over(order).alias("_cat"),
    )
    rows = state.where(F.col("_data")).select(
        "path", "page_no", "line_no", "_type", "_cat",
        strip_ws(F.regexp_extract(line, DATA_ROW, 1)).alias("_item"),
        *[F.regexp_extract(line, DATA_ROW, 1 + place).alias(f"_{name}") for name, place in amounts.items()],
    )
    item = F.col("_item")
    guessed_type = F.when(item.rlike("(?iU)(" + _any_word(rules.income_words) + ")"), F.lit("Income")).otherwise(F.lit("Expense"))
    guessed_cat: Column = F.lit(rules.default_category)
    for pattern, cat in reversed(rules.category_keywords):
        guessed_cat = F.when(item.rlike("(?iU)(" + pattern + ")"), F.lit(cat)).otherwise(guessed_cat)
    category = F.coalesce(F.col("_cat"), guessed_cat)
    if rules.category_aliases:
        category = F.coalesce(
            F.create_map(*[F.lit(x) for kv in rules.category_aliases.items() for x in kv])[category], category
        )
    kept = rows.where(~F.lower(item).startswith("total "))
    return kept.select(
        "path", "page_no", "line_no",
        F.coalesce(F.col("_type"), guessed_type).alias("type"),
        normalize_label(category).alias("category"),
        normalize_label(item).alias("item"),
        *[clean_money(F.col(f"_{name}")).alias(name) for name in amounts],
    )


def documents(pages: DataFrame) -> DataFrame:
    """Per document: detected year and the length of its text (non-blank pages joined by newline)."""
    nonblank = F.coalesce(strip_ws(F.col("text")), F.lit("")) != ""
    per_doc = pages.groupBy("path").agg(
        F.sum(F.when(nonblank, F.length("text"))).alias("_chars"),
        F.count(F.when(nonblank, F.lit(1))).alias("_pages"),
    )
    return per_doc.select(
        "path", year_from_path(F.col("path")).alias("year"),
        F.when(F.col("_pages") > 0, F.col("_chars") + F.col("_pages") - F.lit(1)).otherwise(F.lit(0)).cast("long").alias("text_chars"),
    )


def build_ledger(pages: DataFrame, rules: LedgerRules = DEFAULT_RULES, amounts: Mapping[str, int] = BUDGETED) -> DataFrame:
    """Ledger rows of every document with a year in its file name (repeats kept).

    Pages are clustered by document once: dropping page copies and carrying type and category
    down each document's lines both need exactly that clustering, so they share one shuffle."""
    pages = pages.repartition("path").dropDuplicates(["path", "page_no"])
    dated = pages.where(year_from_path(F.col("path")).isNotNull())
    parsed = parse_lines(document_lines(dated), rules, amounts)
    return parsed.select(
        year_from_path(F.col("path")).alias("year"), "type", "category", "item", *amounts,
        F.col("path").alias("source"), F.lit(False).alias("used_ocr"),
    )


def audit_documents(pages: DataFrame, ledger: DataFrame, short_chars: int = 200) -> DataFrame:
    """Per document: text length, detected year, ledger row count and status (fail, warn, ok)."""
    docs = documents(pages.dropDuplicates(["path", "page_no"]))
    counts = ledger.groupBy(F.col("source").alias("path")).agg(F.count(F.lit(1)).alias("_n"))
    out = docs.join(counts, "path", "left")
    n_rows = F.when(F.col("year").isNull(), F.lit(0)).otherwise(F.coalesce(F.col("_n"), F.lit(0))).cast("long")
    status = (
        F.when(F.col("year").isNull(), F.lit("fail"))
        .when((F.col("text_chars") < short_chars) | (n_rows == 0), F.lit("warn"))
        .otherwise(F.lit("ok"))
    )
    return out.select(F.col("path").alias("source"), "year", "text_chars", n_rows.alias("n_rows"), status.alias("status"))


ITEM = ["type", "category", "item"]


def year_grid(ledger: DataFrame, years: Sequence[int], keys: Sequence[str] = ITEM) -> DataFrame:
    """Dense item-by-year grid of summed amounts, 0 where an item has no row in a year.

    ``years`` is the sorted list of distinct ledger years (a handful of values). Each item's sums
    are gathered into a map of at most len(years) entries and expanded over the years, so no join
    with a year table is needed.
    """
    keys = list(keys)
    sums = ledger.groupBy(*keys, "year").agg(F.sum("amount").alias("_amt"))
    per_item = sums.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("year", "_amt"))).alias("_m"))
    zero = F.lit(0).cast("decimal(28,2)")
    return per_item.select(
        *keys, F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year"), "_m"
    ).select(*keys, "year", F.coalesce(F.try_element_at("_m", F.col("year")), zero).cast("decimal(28,2)").alias("amount"))


def lifecycle(grid: DataFrame, keys: Sequence[str] = ITEM) -> DataFrame:
    """Per grid row: the item's added, removed, first and last nonzero years (value before the first year is 0)."""
    keys = list(keys)
    item = Window.partitionBy(*keys)
    prev = F.lag("amount", 1).over(item.orderBy("year"))
    prev0 = F.coalesce(prev, F.lit(0).cast("decimal(28,2)"))
    flagged = grid.select(
        "*",
        F.when((prev0 == 0) & (F.col("amount") != 0), F.col("year")).alias("_add"),
        F.when((prev0 != 0) & (F.col("amount") == 0), F.col("year")).alias("_rem"),
        F.when(F.col("amount") != 0, F.col("year")).alias("_nz"),
    )
    return flagged.select(
        *keys, "year", "amount",
        F.min("_add").over(item).alias("added_year"),
        F.min("_rem").over(item).alias("removed_year"),
        F.min("_nz").over(item).alias("first_year"),
        F.max("_nz").over(item).alias("last_year"),
    )


def item_lifecycle(grid: DataFrame) -> DataFrame:
    """One row per item with its lifecycle years."""
    return lifecycle(grid).groupBy(*ITEM).agg(
        F.first("added_year").alias("added_year"), F.first("removed_year").alias("removed_year"),
        F.first("first_year").alias("first_year"), F.first("last_year").alias("last_year"),
    )


def year_transitions(grid: DataFrame) -> DataFrame:
    """Every appearance and disappearance between adjacent observed years."""
    order = Window.partitionBy(*ITEM).orderBy("year")
    with_prev = grid.select(
        *ITEM, "year", "amount",
        F.lag("year").over(order).alias("previous_year"), F.lag("amount").over(order).alias("_prev"),
    ).where(F.col("previous_year").isNotNull())
    transition = (
        F.when((F.col("_prev") == 0) & (F.col("amount") != 0), F.lit("appeared"))
        .when((F.col("_prev") != 0) & (F.col("amount") == 0), F.lit("disappeared"))
    )
    return with_prev.select(*ITEM, "year", "previous_year", transition.alias("transition")).where(
        F.col("transition").isNotNull()
    )


def pivot_years(grid: DataFrame, years: Sequence[int]) -> DataFrame:
    """Cross-tab: one column per year (named by the year), missing cells 0."""
    wide = grid.groupBy(*ITEM).pivot("year", [int(y) for y in years]).agg(F.first("amount"))
    return wide.select(*ITEM, *[F.coalesce(F.col(f"`{y}`"), F.lit(0).cast("decimal(28,2)")).alias(str(y)) for y in years])


def year_over_year(ledger: DataFrame, prior_year: int, last_year: int) -> DataFrame:
    """Expense change per (category, item) between two years; absent sums are 0."""
    exp = ledger.where((F.col("type") == "Expense") & F.col("year").isin(prior_year, last_year))
    zero = F.lit(0).cast("decimal(28,2)")
    out = exp.groupBy("category", "item").agg(
        F.coalesce(F.sum(F.when(F.col("year") == prior_year, F.col("amount"))), zero).cast("decimal(28,2)").alias("prior_amount"),
        F.coalesce(F.sum(F.when(F.col("year") == last_year, F.col("amount"))), zero).cast("decimal(28,2)").alias("last_amount"),
    )
    return out.select(
        "category", "item", F.lit(prior_year).alias("prior_year"), F.lit(last_year).alias("last_year"),
        "prior_amount", "last_amount", (F.col("last_amount") - F.col("prior_amount")).cast("decimal(28,2)").alias("delta"),
    )


def top_swings(changes: DataFrame, n: int = 8, min_abs: float = 1.0) -> DataFrame:
    """The n largest signed changes (ties by category, item), then those under ``min_abs`` in size dropped."""
    top = changes.orderBy(F.desc("delta"), F.asc("category"), F.asc("item")).limit(n)
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.desc("delta"), F.asc("category"), F.asc("item"))).cast("int").alias("rank"),
        "category", "item", "delta",
        F.when(F.col("delta") > 0, F.lit("increase")).otherwise(F.lit("decrease")).alias("direction"),
    )
    return ranked.where(F.abs(F.col("delta")) >= F.lit(min_abs))


def brief_lines(swings: DataFrame, prior: int, last: int) -> DataFrame:
    """Text lines of the trustee brief: a title naming the two years, then one line per swing in
    rank order (``line_no`` 0 is the title). ``swings`` is the output of :func:`top_swings`."""
    title = swings.sparkSession.range(1).select(
        F.lit(0).alias("line_no"), F.lit(f"Big swings in the latest budget ({prior} \u2192 {last})").alias("text")
    )
    body = swings.select(F.col("rank").cast("int").alias("line_no"),
                         F.concat(F.lit("\u2022 "), swing_line(F.col("category"), F.col("item"), F.col("delta"))).alias("text"))
    return title.unionByName(body)


def category_totals(ledger: DataFrame, years: Sequence[int]) -> DataFrame:
    """Expense totals per year and category, zero-filled, with stack offsets and the yearly total."""
    exp = ledger.where(F.col("type") == "Expense")
    grid = year_grid(exp, years, keys=["category"]).withColumnRenamed("amount", "total")
    in_year = Window.partitionBy("year")
    stacked = in_year.orderBy("category").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(28,2)")
    return grid.select(
        "year", "category", "total",
        F.coalesce(F.sum("total").over(stacked), zero).cast("decimal(28,2)").alias("offset"),
        F.sum("total").over(in_year).cast("decimal(28,2)").alias("year_total"),
    )
