"""Budget rules on small worked documents."""

from decimal import Decimal

from signalbook.operators import ledger as L


def _pages(spark, docs):
    rows = [(path, i + 1, text) for path, texts in docs.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "path string, page_no int, text string")


def test_worked_budget_text(spark):
    # A small made-up budget page: a typed income row, a heading, a total line, a short row and
    # an item that starts with a heading word.
    text = "\n".join([
        "Income",
        "4000 - Member Fees 1.00 2.00 3.00 $9,000.00",
        "Expense",
        "Utilities",
        "6100 - Water & Sewer 1.00 2.00 3.00 (40.00)",
        "Total Utilities 1.00 2.00 3.00 (40.00)",
        "Short Row 1.00 2.00",
        "Insurance Premium 1.00 2.00 3.00 700.00",
    ])
    ledger = L.build_ledger(_pages(spark, {"/x/plan_2024.pdf": [text]}))
    got = sorted((r.type, r.category, r.item, r.amount) for r in ledger.collect())
    assert got == sorted([
        ("Income", "Other", "Member Fees", Decimal("9000.00")),
        ("Expense", "Utilities", "Water and Sewer", Decimal("-40.00")),
        ("Expense", "Utilities", "Insurance Premium", Decimal("700.00")),
    ])


def test_plural_marker_and_data_rows_do_not_set_type(spark):
    text = "\n".join([
        "EXPENSES",
        "Income Tax 1.00 2.00 3.00 5.00",
        "Snow Removal 1.00 2.00 3.00 6.00",
    ])
    rows = {r.item: (r.type, r.category) for r in L.build_ledger(_pages(spark, {"b/2025 plan.pdf": [text]})).collect()}
    assert rows == {"Income Tax": ("Expense", "Other"), "Snow Removal": ("Expense", "Contracts")}


def test_documents_without_year_give_no_rows_and_fail_audit(spark):
    pages = _pages(spark, {"a/plan_1999.pdf": ["Dues 1.00 2.00 3.00 4.00"], "a/2026 plan.pdf": ["", "x"]})
    ledger = L.build_ledger(pages)
    assert ledger.count() == 0
    audit = {r.source: (r.year, r.text_chars, r.n_rows, r.status) for r in L.audit_documents(pages, ledger).collect()}
    assert audit == {"a/plan_1999.pdf": (None, 24, 0, "fail"), "a/2026 plan.pdf": (2026, 1, 0, "warn")}


def test_lifecycle_table(spark):
    rows = []
    for item, vals in {"steady": [5, 5, 5, 5], "back": [0, 5, 0, 5], "gone": [-5, 0, 0, 0], "never": [0, 0, 0, 0]}.items():
        for year, v in zip([2023, 2024, 2025, 2026], vals):
            rows.append(("Expense", "C", item, year, Decimal(v)))
    ledger = spark.createDataFrame(rows, "type string, category string, item string, year int, amount decimal(18,2)")
    grid = L.year_grid(ledger, [2023, 2024, 2025, 2026])
    got = {r.item: (r.added_year, r.removed_year, r.first_year, r.last_year) for r in L.item_lifecycle(grid).collect()}
    assert got == {
        "steady": (2023, None, 2023, 2026), "back": (2024, 2025, 2024, 2026),
        "gone": (2023, 2024, 2023, 2023), "never": (None, None, None, None),
    }
    moves = {(r.item, r.year): r.transition for r in L.year_transitions(grid).collect()}
    assert moves == {("back", 2024): "appeared", ("back", 2025): "disappeared", ("back", 2026): "appeared",
                     ("gone", 2024): "disappeared"}


def test_top_swings_rank_before_small_drop(spark):
    rows = [("C", f"i{k}", Decimal(d)) for k, d in enumerate([50, 40, 30, 20, 10, 5, 2, Decimal("0.5"), -100])]
    changes = spark.createDataFrame(rows, "category string, item string, delta decimal(28,2)")
    got = [(r.rank, r.item, r.direction) for r in L.top_swings(changes).orderBy("rank").collect()]
    assert got == [(1, "i0", "increase"), (2, "i1", "increase"), (3, "i2", "increase"), (4, "i3", "increase"),
                   (5, "i4", "increase"), (6, "i5", "increase"), (7, "i6", "increase")]


def test_trustee_brief_lines_follow_top_swings(spark, data_root):
    from signalbook.plans import budget as plans

    data = str(data_root / "sf0.01")
    swings = {r["rank"]: r for r in plans.top_swings(spark, data).collect()}
    lines = {r["line_no"]: r["text"] for r in plans.trustee_brief(spark, data).collect()}
    assert lines[0].startswith("Big swings in the latest budget (")
    assert sorted(k for k in lines if k) == sorted(swings)
    for rank, row in swings.items():
        word = "increase" if row["delta"] > 0 else "decrease"
        assert lines[rank].startswith(f"• {row['category']} / {row['item']}: $") and lines[rank].endswith(f"({word})")
