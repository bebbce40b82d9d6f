"""Budgets compared within each association, on small made-up documents."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from signalbook.operators import associations as A
from signalbook.operators import ledger as L


def row(item, *amounts):
    return item + " " + " ".join(f"{a}.00" for a in amounts)


@pytest.fixture(scope="module")
def pages(spark):
    text = lambda income, expense: "\n".join(["Income", *income, "Expense", *expense])
    docs = {
        "/data/budgets/oak/2019/plan 2019.pdf": text([row("Dues", 0, 0, 0, 1)], [row("Water", 0, 0, 0, 900)]),
        "/data/budgets/oak/2022/plan 2022.pdf": text([row("Dues", 1, 7, 0, 50)], [row("Water", 90, 95, 0, 100), row("Gas", 0, 0, 0, 40), row("Gas", 0, 0, 0, 5)]),
        "/data/budgets/oak/2024/plan 2024.pdf": text([row("Dues", 1, 1, 1, 60)], [row("Water", 0, 0, 0, 130), row("Bins", 0, 0, 0, 30), row("Art", 0, 0, 0, 30)]),
        "/data/budgets/oak/2025/drafts/plan 2025.pdf": text([], [row("Water", 0, 0, 0, 9999)]),
        "/data/budgets/Oak/2023/plan 2023.pdf": text([], [row("Water", 0, 3, 0, 10)]),
        "/data/budgets/elm/my drafts/plan 2023.pdf": text([], [row("Water", 0, 0, 0, 10)]),
        "/data/budgets/elm/plan 2024.pdf": text([row("Dues", 0, 4, 0, 8)], [row("Water", 0, 12, 0, 10), row("Snow", 0, 2, 0, 0)]),
        "/data/budgets/plan 2024.pdf": text([], [row("Water", 0, 0, 0, 10)]),
        "/other/ash/plan 2024.pdf": text([], [row("Water", 0, 0, 0, 10)]),
    }
    return spark.createDataFrame([(path, 1, body) for path, body in docs.items()], "path string, page_no int, text string")


def test_last_two_years_of_each(pages):
    ledger = A.by_association(L.build_ledger(A.final_documents(pages)))
    got = {r.association: tuple(r)[1:] for r in A.compare_last_years(ledger).collect()}
    assert got == {
        # years need not be adjacent; Art and Bins rose as much as Water, and Art comes first
        "oak": (2022, 2024, D(60), D(145), D(190), "Other", "Art", D(30)),
        "Oak": (None, 2023, D(0), None, D(10), None, None, None),
        "elm": (2023, 2024, D(8), D(10), D(10), None, None, None),
    }


def test_budget_against_next_years_actual(pages):
    ledger = A.by_association(L.build_ledger(A.final_documents(pages), amounts=A.BUDGET_AND_ACTUAL))
    got = sorted(tuple(r) for r in A.budget_accuracy(ledger).collect())
    assert got == [
        ("elm", 2023, "Expense", "Snow", D(0), D(2), D(2)),
        ("elm", 2023, "Expense", "Water", D(10), D(12), D(2)),
        ("elm", 2023, "Income", "Dues", D(0), D(4), D(4)),
    ]
    assert A.budget_accuracy(ledger.limit(0)).collect() == A.compare_last_years(ledger.withColumn("amount", F.lit(0)).limit(0)).collect() == []


def test_whole_tables(spark, data_root):
    """Both reports agree with sums over the ledger rows in plain Python."""
    from signalbook.plans import budget

    data = str(data_root / "sf0.01")
    ledger = [r for r in budget.budget_ledger_build(spark, data).collect() if "/drafts/" not in r.source]
    groups = {}
    for r in ledger:
        groups.setdefault(r.source.split("/")[3], []).append(r)
    report = {r.association: r for r in budget.association_budget_report(spark, data).collect()}
    assert report.keys() == groups.keys()
    for name, rows in groups.items():
        last, *earlier = sorted({r.year for r in rows}, reverse=True)
        total = lambda kind, year: sum(r.amount for r in rows if r.type == kind and r.year == year)
        assert (report[name].last_year, report[name].prior_year) == (last, earlier[0] if earlier else None)
        assert (report[name].last_income, report[name].last_expense) == (total("Income", last), total("Expense", last))
        if earlier:
            rises = {}
            for r in rows:
                if r.type == "Expense" and r.year in (last, earlier[0]):
                    rises[r.category, r.item] = rises.get((r.category, r.item), 0) + (r.amount if r.year == last else -r.amount)
            best = min((-v, k) for k, v in rises.items())
            assert (report[name].top_rise, report[name].top_category, report[name].top_item) == ((-best[0], *best[1]) if best[0] < 0 else (None,) * 3)
    accuracy = budget.budget_accuracy_report(spark, data).collect()
    assert len({r[:4] for r in accuracy}) == len(accuracy) > 0
    for r in accuracy[:200]:
        assert r.budgeted == sum(x.amount for x in groups[r.association] if (x.year, x.type, x.item) == (r.year, r.type, r["item"]))
