"""Test receivables, sales analyses and report components against hand-calculated results on small inputs."""

from datetime import date, datetime

from tests.shop import DAY, JANUARY, Shop, days_after, invoice_row, money


def on_account() -> Shop:
    """Build a shop where Noor owes 100 and 60. An advance and a later transfer pay 70; another 25 is unapplied."""
    shop = (
        Shop(["Saihat"])
        .order("SO", "Noor")
        .invoice("I1", 110, [("Cash", 15)], change=5, customer="Noor")
    )
    shop.invoice("I2", 60, customer="Noor", posting_date=date(2026, 6, 10))
    shop.entry("P1", "Cash", posting_date=days_after(-1)).pays(
        "I1", 30, citing="SO"
    ).prepays("SO", 25)
    return shop.entry("P2", "Wire", posting_date=days_after(10)).pays("I1", 40)


def test_reports_applied_advances_open_advances_and_order_balances(run):
    shop = (
        on_account()
        .order("SO2", "JAHEZ")
        .entry("P3", "Card")
        .prepays("SO2", 80)
        .pays("gone", 7, citing="SO2")
    )
    shop.entry("refund", "Card", payment_type="Pay").prepays("SO2", 50)
    assert run("applied_advances", shop) == [
        ("Saihat", "I1", "P1", "SO", "Home Sales - Sales Advance - Cash", 30)
    ]
    assert run("open_advances", shop) == [
        ("Saihat", "P3", "SO2", "Online Sales - Sales Advance - Card", 80)
    ]
    assert run("order_advance_balances", shop) == [
        ("SO", "Noor", "WH-Saihat", 1, days_after(-1), 30, 0, 25, 0, 25),
        ("SO2", "JAHEZ", "WH-Saihat", 2, DAY, 0, 7, 80, 50, 37),
    ]


def test_invoice_settlement_breakdown_and_status(run):
    assert run(
        "invoice_settlement", on_account().entry("P3", "Cash").pays("I2", 61)
    ) == [
        ("I1", "Saihat", 110, 30, 10, 40, 30, "open"),
        ("I2", "Saihat", 60, 0, 61, 0, -1, "overpaid"),
    ]


def test_credit_aging_matches_statement_balance(run):
    assert run("credit_aging", on_account()) == [("Noor", 2, DAY, 60, 0, 0, 30, 90)]
    assert run(
        "customer_statements", on_account(), "line_no", "document", "amount", "balance"
    ) == [
        (1, "P1", -30, -30),
        (2, "I1", 100, 70),
        (3, "P2", -40, 30),
        (4, "I2", 60, 90),
    ]


def test_receivables_roll_forward(run):
    amounts_by_day = {
        day: amounts
        for _, day, *amounts in run("daily_receivable_balance", on_account())
    }
    assert len(amounts_by_day) == 181
    assert [amounts_by_day[days_after(offset)] for offset in (-1, 0, 1, 10)] == [
        [0, 0, 30, -30],
        [-30, 100, 0, 70],
        [70, 0, 0, 70],
        [70, 0, 40, 30],
    ]


def test_collections_by_cohort_and_receipt_date(run):
    cohorts = run(
        "credit_collection_cohorts",
        on_account(),
        "month",
        "within_days",
        "collected_share",
    )
    assert [share for month, _, share in cohorts if month == JANUARY] == [
        0.3,
        0.3,
        0.7,
        0.7,
        0.7,
        0.7,
    ]
    assert run(
        "collections_by_receipt_date", on_account(), "receipt_date", "source", "amount"
    ) == [
        (days_after(-1), "prepaid", 30),
        (DAY, "till", 15),
        (days_after(10), "collected_later", 40),
    ]


def test_settlement_clusters_group_linked_documents(run):
    shop = (
        on_account()
        .entry("P3", "Cash")
        .pays("I2", 1)
        .entry("void", "Cash", docstatus=2)
        .pays("I1", 1)
        .pays("I2", 1)
    )
    assert run("settlement_clusters", shop, "cluster", "n_documents", "document") == [
        *[("P1", 4, document) for document in ("I1", "P1", "P2", "SO")],
        *[("P3", 2, document) for document in ("I2", "P3")],
    ]


def test_matches_advances_to_invoices_in_fifo_order(run):
    shop = (
        Shop()
        .order("SO", "Noor")
        .invoice("B", 30, customer="Noor")
        .invoice("other", 9, customer="noor")
    )
    shop.invoice("A", 50, customer="Noor", posting_date=days_after(1)).invoice(
        "C", 99, customer="Noor", posting_date=None
    )
    shop.entry("P2", "Cash").prepays("SO", 45).entry(
        "P1", "Cash", posting_date=days_after(5)
    ).prepays("SO", 40)
    matched = run("advance_fifo_matching", shop, "entry", "invoice", "amount")
    assert matched == [
        ("P1", "A", 35),
        ("P1", "C", 5),
        ("P2", "A", 15),
        ("P2", "B", 30),
    ]


def test_platform_settlement_aggregates_payouts(run):
    shop = (
        Shop()
        .invoice("A", 100, customer="KETA")
        .invoice("B", 50, [("Cash", 5)], customer="KETA")
    )
    shop.entry("P1", "Wire", posting_date=days_after(2)).pays("A", 60).pays("B", 30)
    shop.entry("P2", "Wire", posting_date=days_after(12)).pays("A", 10)
    assert run("platform_settlement", shop) == [
        ("KETA", "Saihat", JANUARY, 2, 150, 5, 100, 2, 45, 3.0)
    ]


def test_monthly_vat_compares_aggregate_and_per_invoice_rounding(run):
    shop = (
        Shop()
        .invoice("A", "0.10")
        .invoice("B", "0.10")
        .invoice("C", 230)
        .invoice("R", 115, is_return=1)
    )
    expected_amounts = map(
        money, ["230.20", 115, "115.20", "15.03", "100.17", "15.02", "0.01"]
    )
    assert run("monthly_vat", shop) == [("Saihat", JANUARY, 4, *expected_amounts)]


def test_sales_by_hour_and_by_day(run):
    """January 10 is a Saturday, so sales before the cutoff fall in Friday's business day."""
    shop = (
        Shop(["Saihat", "Doha"])
        .invoice("night", 1, posting_time="01:30:00")
        .invoice("A", 20)
        .invoice("B", 30)
    )
    shop.invoice("C", 400, posting_date=days_after(7)).invoice(
        "R", 5, is_return=1, posting_date=days_after(7)
    )
    assert run("hourly_sales_profile", shop) == [
        ("Saihat", 5, 1, 1, 1, 1, 0.25),
        ("Saihat", 6, 12, 3, 2, 450, 0.75),
    ]
    trend = [row for row in run("branch_daily_trend", shop) if row[1] == days_after(7)]
    assert trend == [
        ("Doha", days_after(7), 0, 0, 0, 0, 2),
        ("Saihat", days_after(7), 395, 50, 395, 446, 1),
    ]


def test_ranks_named_customers_by_net_sales(run):
    shop = (
        Shop()
        .invoice("walk-in", 999)
        .invoice("A", 40, customer="Noor")
        .invoice("B", 30, customer="Amal")
    )
    shop.invoice("R1", 10, customer="Noor", is_return=1).invoice(
        "R2", -5, customer="Zaid", is_return=1
    )
    assert run("top_home_customers", shop) == [
        ("Saihat", 1, "Amal", 1, 30, DAY, 0.5),
        ("Saihat", 2, "Noor", 2, 30, DAY, 0.5),
    ]


def test_aggregates_tenders_by_family_and_combination(run):
    shop = (
        Shop()
        .invoice("A", 7, [("Visa", 1), ("Mada", 2), ("Cash-FA", 4)])
        .invoice("B", 8, [("Cash", 0)])
    )
    cube = run(
        "tender_mix_cube", shop, "level", "family", "n_rows", "n_invoices", "amount"
    )
    assert len(cube) == 24 and cube[-3:] == [
        (14, "Card", 2, 1, 3),
        (14, "Cash", 2, 2, 4),
        (15, None, 4, 2, 7),
    ]
    assert run("split_tender_combinations", shop) == [
        ("Counter Sales", "Cash-FA + Mada + Visa", 1, 7, 0.5),
        ("Counter Sales", "Credit Sale", 1, 8, 0.5),
    ]


def test_cash_drawer_running_balance_over_business_day(run):
    shop = Shop().invoice(
        "refund", 10, [("Cash", 10)], is_return=1, posting_time="09:00:00"
    )
    shop.invoice("sale", 90, [("Cash", 50), ("Card", 45)], change=5).invoice(
        "card", 7, [("Card", 7)]
    )
    shop.invoice(
        "night",
        -4,
        [("Petty Cash", -4)],
        is_return=1,
        posting_date=days_after(1),
        posting_time="03:59:59",
    )
    assert run("cash_drawer_balance", shop) == [
        ("Saihat", DAY, 3, 31, 35, -10, datetime(2026, 1, 10, 12))
    ]


def test_flags_daily_cash_share_outliers(run):
    shop = Shop()
    for offset, cash in enumerate([49, 50, 51] * 5 + [56, 55]):
        shop.invoice(
            f"I{offset}",
            100,
            [("Cash", cash), ("Card", 100 - cash)],
            posting_date=days_after(offset),
        )
    outliers = [row for row in run("cash_share_outliers", shop) if row[-1]]
    assert outliers == [("Saihat", days_after(15), 100, 5600, 5000, 100, True)]


def test_register_footers_and_subtotals(run):
    shop = (
        Shop()
        .invoice("A", 30, [("Cash-Saihat", 10), ("Card", 20)])
        .invoice("B", 5, customer="KETA")
    )
    shop.invoice("C", 400, customer="Noor", pos_profile="Doha")
    assert run("invoice_register_footer", shop) == [(435, 10, 20, 0, 0, 0, 5, 0, 0)]
    assert run("branch_invoice_register_footer", shop) == [
        (435, 30, 0, 0, 0, 400, 0, 5, 0, 0)
    ]
    assert run("register_subtotals", shop, "level", "n_invoices", "grand_total") == [
        ("all", 3, 435),
        *[
            (level, *subtotals)
            for level in ("branch", "day")
            for subtotals in ((1, 400), (2, 35))
        ],
    ]


def test_precedence_receipt_layout(run):
    shop = (
        Shop(["Saihat"])
        .invoice("I1", 115, [("Cash", 120)], change=5)
        .invoice("I3", 23, customer="JAHEZ")
    )
    shop.invoice("I2", 46, [("Cash", 46)], customer="Noor").entry("P1", "Mada").pays(
        "I2", 46
    )
    assert run(
        "precedence_receipts", shop, "line_no", "section", "caption", "amount_text"
    ) == [
        (1, "header", "Total Sales (With VAT)", "184.00"),
        (2, "header", "Total Cash", "115.00"),
        (3, "header", "Total Card", "46.00"),
        (4, "group", "Counter Sales - Cash", "115.00"),
        (5, "line", "I1", "115.00"),
        (6, "group", "Home Sales - Mada", "46.00"),
        (7, "line", "I2", "46.00"),
        (8, "group", "Online Sales - Credit Sale", "23.00"),
        (9, "line", "I3", "23.00"),
        (10, "summary", "Total Cash (Counter + Home)", "115.00"),
        (11, "summary", "Total Card (Counter + Home)", "46.00"),
        (12, "summary", "Total W/O VAT", "160.00"),
        (13, "summary", "Total VAT (15%)", "24.00"),
        (14, "summary", "TOTAL", "184.00"),
    ]


def test_only_content_changes_create_versions(run):
    """Invoice A gets a no-op upsert and a duplicated update, then is deleted and reinserted."""

    def timestamp_at(hour: int) -> datetime:
        return datetime(2026, 7, 5, hour)

    def make_change(hour: int, name: str, total=None, op="upsert") -> dict:
        return invoice_row(
            name, total, change_id=hour, op=op, modified=timestamp_at(hour)
        )

    shop = (
        Shop()
        .invoice("A", 10, modified=timestamp_at(0))
        .invoice("B", 7, modified=timestamp_at(0))
    )
    shop.tables["invoice_changes"] = [
        make_change(4, "A", 20),
        make_change(1, "A", 10),
        make_change(2, "A", 20),
        make_change(2, "A", 20),
        make_change(3, "A", op="delete"),
        make_change(5, "unknown", op="delete"),
        make_change(6, "C", 5),
    ]
    columns = [
        "name",
        "version",
        "change_id",
        "deleted",
        "grand_total",
        "valid_from",
        "valid_to",
        "is_current",
    ]
    assert run("invoice_version_history", shop, *columns) == [
        ("A", 1, None, False, 10, timestamp_at(0), timestamp_at(2), False),
        ("A", 2, 2, False, 20, timestamp_at(2), timestamp_at(3), False),
        ("A", 3, 3, True, None, timestamp_at(3), timestamp_at(4), False),
        ("A", 4, 4, False, 20, timestamp_at(4), None, True),
        ("B", 1, None, False, 7, timestamp_at(0), None, True),
        ("C", 1, 6, False, 5, timestamp_at(6), None, True),
    ]
