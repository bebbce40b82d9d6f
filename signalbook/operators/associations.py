"""Budgets of many associations side by side, each compared over its own years.

The association is the first folder below the budgets' root. Which years an association has is worked out
in Spark, for all of them at once; nothing about single associations reaches the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUDGETS = "/data/budgets/"
DRAFTS = "/drafts/"
MONEY = "decimal(28,2)"
# A budget row lists last year's budget, actual and forecast, then this year's budget.
BUDGET_AND_ACTUAL = {"actual": 2, "budgeted": 4}


def association(path: Column, root: str = BUDGETS) -> Column:
    """The first folder below ``root``; null for paths without one."""
    return F.nullif(F.regexp_extract(path, "^" + re.escape(root) + "([^/]+)/", 1), F.lit(""))


def final_documents(pages: DataFrame, root: str = BUDGETS) -> DataFrame:
    """Pages of documents that belong to an association and lie in no folder named 'drafts'."""
    return pages.where(association(F.col("path"), root).isNotNull() & ~F.col("path").contains(DRAFTS))


def by_association(ledger: DataFrame, root: str = BUDGETS) -> DataFrame:
    return ledger.withColumn("association", association(F.col("source"), root))


def _money(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def compare_last_years(ledger: DataFrame) -> DataFrame:
    """One row per association: its two latest ledger years and the expense that rose most between them.

    A year without rows of a type counts as 0, and so does an item missing from one of the years. Of items
    that rose equally, the smaller (category, item) is named. With one year only, there is nothing to
    compare and the prior columns are null.
    """
    # Years are four digits of a file name, so the set of one association stays small.
    latest = F.sort_array(F.collect_set("year"), asc=False)
    years = ledger.groupBy("association").agg(latest.alias("years")).select(
        "association", F.get("years", F.lit(0)).alias("last_year"), F.get("years", F.lit(1)).alias("prior_year"))
    # Line items are summed up before they meet the years, so a large association is combined in every task.
    sums = ledger.groupBy("association", "year", "type", "category", "item").agg(F.sum("amount").alias("amount"))
    last, prior, expense = F.col("year") == F.col("last_year"), F.col("year") == F.col("prior_year"), F.col("type") == "Expense"
    items = sums.join(years, "association").where(last | prior).groupBy("association", "last_year", "prior_year", "type", "category", "item").agg(
        _money(F.sum(F.when(last, F.col("amount")))).alias("now"), _money(F.sum(F.when(prior, F.col("amount")))).alias("before"))
    rise = (F.col("now") - F.col("before")).cast(MONEY)
    rose = F.when(expense & F.col("prior_year").isNotNull() & (rise > 0), F.struct((-rise).alias("fall"), "category", "item"))
    out = items.groupBy("association", "prior_year", "last_year").agg(
        _money(F.sum(F.when(F.col("type") == "Income", F.col("now")))).alias("last_income"),
        _money(F.sum(F.when(expense, F.col("before")))).alias("prior_expense"),
        _money(F.sum(F.when(expense, F.col("now")))).alias("last_expense"),
        F.min(rose).alias("top"))
    return out.select(
        "association", "prior_year", "last_year", "last_income", F.when(F.col("prior_year").isNotNull(), F.col("prior_expense")).alias("prior_expense"),
        "last_expense", F.col("top.category").alias("top_category"), F.col("top.item").alias("top_item"), (-F.col("top.fall")).cast(MONEY).alias("top_rise"))


def budget_accuracy(ledger: DataFrame) -> DataFrame:
    """Per association, year and (type, item): the amount budgeted and the actual amount reported a year later.

    ``ledger`` holds the amounts of :data:`BUDGET_AND_ACTUAL`. A year counts if the association has ledger
    rows in it and in the next one; an item absent from either is 0 there. Categories play no part.
    """
    keys = ["association", "year", "type", "item"]
    # Each row speaks of two years: it budgets its own and reports the actual amount of the one before.
    ahead = ledger.select(*keys, "budgeted", F.lit(0).alias("actual"), F.lit(True).alias("budget"))
    back = ledger.select("association", (F.col("year") - 1).alias("year"), "type", "item", F.lit(0).alias("budgeted"), "actual", F.lit(False).alias("budget"))
    both = ahead.unionByName(back)
    items = both.groupBy(*keys).agg(_money(F.sum("budgeted")).alias("budgeted"), _money(F.sum("actual")).alias("actual"))
    known = both.groupBy("association", "year").agg(F.count_distinct("budget").alias("sides")).where("sides = 2").drop("sides")
    return items.join(known, ["association", "year"]).select(*keys, "budgeted", "actual", (F.col("actual") - F.col("budgeted")).cast(MONEY).alias("variance"))
