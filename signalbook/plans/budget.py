"""Budget jobs: ledger, document audit, year cross-tab and the comparisons built on it.

Each job takes (spark, data_dir) and reads ``budget_pages`` (one row per page of a yearly budget
document). The distinct ledger years are the only values brought to the driver: they define the
year grid and are a handful of numbers however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbook.operators import associations as A
from signalbook.operators import ledger as L
from signalbook.sources import sinks
from signalbook.sources.tables import read_table


def _pages(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "budget_pages")


def _ledger(spark, data_dir, rules: L.LedgerRules = L.DEFAULT_RULES) -> DataFrame:
    """The parsed ledger, materialised once: every budget job reads it more than once (its years
    first, then the tables built on them). Ledger rows are line items, far fewer than text lines."""
    return sinks.reuse(L.build_ledger(_pages(spark, data_dir), rules))


def ledger_years(ledger: DataFrame) -> list[int]:
    """Sorted distinct years of a ledger (bounded: one per budget year)."""
    return [r["year"] for r in ledger.select("year").distinct().orderBy("year").collect()]


class NoLedgerRows(RuntimeError):
    """No document yielded a ledger row."""


def budget_ledger_build(spark: SparkSession, data_dir: str, rules: L.LedgerRules = L.DEFAULT_RULES,
                        out_dir: str | None = None) -> DataFrame:
    """Parse every document into ledger rows, write the ledger (sorted by type, category, item and
    year) and the per-document audit as Parquet, and fail when no document yields rows. Returns the
    ledger as written."""
    pages = _pages(spark, data_dir)
    ledger = L.build_ledger(pages, rules)
    path = sinks.new_run_dir(spark, "budget_ledger_build", out_dir)
    # Written in report order (type, category, item, year), as readers of the ledger expect.
    ledger.orderBy("type", "category", "item", "year", "source").write.mode("errorifexists").parquet(f"{path}/ledger")
    written = spark.read.parquet(f"{path}/ledger")
    L.audit_documents(pages, written).write.mode("errorifexists").parquet(f"{path}/audit")
    if written.isEmpty():
        raise NoLedgerRows(f"no budget document yielded ledger rows (audit in {path}/audit)")
    return written


def budget_document_audit(spark: SparkSession, data_dir: str, rules: L.LedgerRules = L.DEFAULT_RULES) -> DataFrame:
    """Per document: text length, parsed rows, detected year and status."""
    pages = _pages(spark, data_dir)
    return L.audit_documents(pages, L.build_ledger(pages, rules))


def _grid(spark, data_dir):
    ledger = _ledger(spark, data_dir)
    years = ledger_years(ledger)
    return ledger, years, L.year_grid(ledger, years)


def budget_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum per type, category and item, one column per observed year, missing cells 0."""
    _, years, grid = _grid(spark, data_dir)
    return L.pivot_years(grid, years)


def item_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: added, removed, first and last nonzero years."""
    _, _, grid = _grid(spark, data_dir)
    return L.item_lifecycle(grid)


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with an added or removed year."""
    out = item_lifecycle(spark, data_dir)
    return out.where(F.col("added_year").isNotNull() | F.col("removed_year").isNotNull())


def year_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every appearance and disappearance between adjacent observed years."""
    _, _, grid = _grid(spark, data_dir)
    return L.year_transitions(grid)


def _last_two(ledger: DataFrame, years: list[int]):
    if len(years) < 2:
        return None
    prior, last = years[-2], years[-1]
    # Two counts, one per year: whether each of the two years has any expense row.
    present = {
        r["year"] for r in ledger.where((F.col("type") == "Expense") & F.col("year").isin(prior, last))
        .select("year").distinct().collect()
    }
    return (prior, last) if present == {prior, last} else None


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense change per category and item between the last two ledger years (empty if not possible)."""
    ledger = _ledger(spark, data_dir)
    years = ledger_years(ledger)
    pair = _last_two(ledger, years)
    if pair is None:
        return L.year_over_year(ledger, 0, 0).limit(0)
    return L.year_over_year(ledger, *pair)


def top_swings(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """The eight largest signed expense changes, labelled increase or decrease."""
    return L.top_swings(year_over_year(spark, data_dir), n)


def trustee_brief(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Lines of the trustee brief: its title with the two years compared, then each large swing as
    ``category / item: $amount (increase|decrease)``. Only the title when no two years compare."""
    ledger = _ledger(spark, data_dir)
    pair = _last_two(ledger, ledger_years(ledger))
    if pair is None:
        return spark.createDataFrame([(0, "No two budget years with expenses to compare")], "line_no int, text string")
    return L.brief_lines(L.top_swings(L.year_over_year(ledger, *pair), n), *pair)


def association_budget_report(spark: SparkSession, data_dir: str, root: str = A.BUDGETS, rules: L.LedgerRules = L.DEFAULT_RULES) -> DataFrame:
    """Each association's own last two budget years: income, expenses and the item that rose most."""
    pages = A.final_documents(_pages(spark, data_dir), root)
    return A.compare_last_years(A.by_association(sinks.reuse(L.build_ledger(pages, rules)), root))


def budget_accuracy_report(spark: SparkSession, data_dir: str, root: str = A.BUDGETS, rules: L.LedgerRules = L.DEFAULT_RULES) -> DataFrame:
    """What each association budgeted per item and year, against the actual amount its next budget reports."""
    pages = A.final_documents(_pages(spark, data_dir), root)
    return A.budget_accuracy(A.by_association(sinks.reuse(L.build_ledger(pages, rules, A.BUDGET_AND_ACTUAL)), root))


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense totals per year and category with stacking offsets and yearly totals."""
    ledger = _ledger(spark, data_dir)
    return L.category_totals(ledger, ledger_years(ledger))


def budget_workbook(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Year grid with lifecycle flags, written as a report set of data (sorted), pivot and change-log
    tables plus a manifest naming the tables and years. Returns the data table as written."""
    ledger = _ledger(spark, data_dir)
    years = ledger_years(ledger)
    grid = L.year_grid(ledger, years)
    flags = L.lifecycle(grid).withColumn(
        "in_change_log", F.col("added_year").isNotNull() | F.col("removed_year").isNotNull()
    )
    data = flags.select(*L.ITEM, "year", "amount", "added_year", "removed_year", "first_year", "last_year", "in_change_log")
    pivot = L.pivot_years(grid, years)
    changes = L.item_lifecycle(grid).where(F.col("added_year").isNotNull() | F.col("removed_year").isNotNull())
    path = sinks.new_run_dir(spark, "budget_workbook", out_dir)
    sinks.write_report_set(
        spark, path, {"data": data.orderBy(*L.ITEM, "year"), "pivot": pivot, "change_log": changes},
        command="budget_workbook", fmt="parquet", skip_empty=False, years=",".join(str(y) for y in years),
    )
    return spark.read.parquet(f"{path}/data")
