"""Test each audit against hand-calculated results on small inputs."""

from datetime import date, datetime

from tests.shop import DAY, JANUARY, Shop, days_after


def test_ledger_and_unreported_receipts_sum_to_total_received(run):
    shop = Shop().order("SO1").order("SO2").order("SO3").order("far", branch="Nowhere")
    shop.invoice("I1", 20).invoice("walk-in", 33, pos_profile=None).invoice(
        "untimed", 25, posting_time=None
    )
    shop.invoice("void", 4, docstatus=2)
    shop.entry("two orders", "Cash").prepays("SO1", 70).prepays("SO2", 50)
    shop.entry("partly applied", "Cash").pays("I1", 20, citing="SO3").prepays("SO3", 40)
    shop.entry("stray", "Cash").pays("walk-in", 33).pays("untimed", 25).pays(
        "void", 4
    ).pays("gone", 2)
    shop.entry("undated", "Cash", posting_date=None).prepays("SO1", 9).prepays("far", 1)
    shop.entry("bare", "Cash")
    unreported = run("unreported_receipts", shop, "entry", "reason", "amount")
    assert unreported == [
        ("bare", "no_allocation", None),
        ("partly applied", "rest_of_applied_advance", 40),
        ("stray", "invoice_not_submitted", 4),
        ("stray", "invoice_of_no_branch", 33),
        ("stray", "unknown_document", 2),
        ("stray", "untimed_invoice", 25),
        ("two orders", "further_advance", 70),
        ("undated", "order_of_no_branch", 1),
        ("undated", "undated_advance", 9),
    ]
    ledger_total = sum(
        amount
        for name, amount in run("collection_ledger", shop, "name", "amount")
        if name == "TOTAL"
    )
    received_total = sum(row["allocated_amount"] for row in shop.tables["allocations"])
    assert ledger_total == 70 and received_total == ledger_total + sum(
        amount or 0 for _, _, amount in unreported
    )


def test_flags_duplicate_till_rows(run):
    shop = (
        Shop()
        .invoice("twice", 10, [("Cash", 10)] * 2, paid_amount=10)
        .invoice("halves", 20, [("Card", 10)] * 2)
    )
    shop.invoice("mixed", 20, [("Cash", 10), ("Card", 10)])
    assert run("duplicate_till_row_suspects", shop) == [
        ("halves", "Saihat", 1, 10, False),
        ("twice", "Saihat", 1, 10, True),
    ]


def test_reconciles_daily_closes_to_ledger(run):
    shop = Shop(["Saihat"]).order("SO").invoice("cutoff", 7, posting_time="04:00:00")
    shop.invoice("later", 30, posting_date=days_after(3)).entry("P", "Cash").prepays(
        "SO", 100
    ).pays("later", 30, "SO")
    assert run("daily_close_reconciliation", shop) == [("Saihat", 144, 7, 100, 37)]


def test_finds_invoice_number_gaps(run):
    shop = Shop().invoice("T-09", 1, docstatus=2)
    for name in ("T-1", "T-002", "T-2", "T-5", "T-10", "A-T-7", "T-x", "t-3"):
        shop.invoice(name, 1)
    assert run("invoice_number_gaps", shop) == [("T", 3, 4, 2), ("T", 6, 8, 3)]


def test_audit_sample_uses_monetary_unit_sampling(run):
    """The population is 12,000 cents, sampled at positions 100, 300, 500 and so on."""
    shop = (
        Shop()
        .invoice("A", 1)
        .invoice("B", -1, is_return=1)
        .invoice("C", 1)
        .invoice("D", 0)
        .invoice("E", 117)
    )
    assert run("audit_sample", shop) == [
        ("Saihat", "B", -1, 100, 1),
        ("Saihat", "E", 117, 300, 59),
    ]


def test_flags_invoice_amounts_that_differ_between_reports(run):
    shop = (
        Shop()
        .invoice("plain", 10, [("Cash", 15)], change=5)
        .invoice("both", 50, [("Cash", 10), ("Card", 10)])
    )
    shop.invoice("split", 90, [("Cash", 60), ("Card", 40)], change=10).entry(
        "P", "Wire"
    ).pays("both", 30)
    assert run("report_rule_differences", shop) == [
        ("both", "Saihat", 50, 60, 20, 20),
        ("split", "Saihat", 90, 90, 90, 80),
    ]


def test_compares_three_day_cutoff_rules(run):
    shop = (
        Shop()
        .invoice("A", 1, posting_time="03:00:00")
        .invoice("B", 20, posting_time="04:00:00")
    )
    assert run("cutoff_comparison", shop.invoice("C", 300, posting_time=None)) == [
        ("Saihat", days_after(-1), 0, 1, 21, 1, 20),
        ("Saihat", DAY, 321, 21, 20, 0, 0),
    ]


def test_compares_four_cash_definitions(run):
    shop = Shop().invoice("A", 6, [("Cash-Saihat", 1), ("Petty Cash", 2), ("Wire", 3)])
    assert run("cash_definition_comparison", shop) == [
        ("Saihat", "Cash-Saihat", 1, 1, True, True, True, True, False),
        ("Saihat", "Petty Cash", 1, 2, True, False, True, False, True),
        ("Saihat", "Wire", 1, 3, False, False, False, False, False),
    ]


def test_invoice_validation_reports_rule_violations(run):
    shop = (
        Shop()
        .invoice("fine", 5, [("Cash", 5)])
        .invoice("A", None, customer="", posting_time="24:00:00")
    )
    shop.invoice("B", -1, change=1, pos_profile="saihat").invoice(
        "C", 3, is_return=1, paid_amount=3
    )
    assert run("invoice_validation", shop, "invoice", "rule") == [
        *[("A", rule) for rule in ("no_customer", "no_total", "untimed")],
        *[
            ("B", rule)
            for rule in ("change_above_paid", "negative_sale", "unknown_branch")
        ],
        *[("C", rule) for rule in ("paid_differs", "positive_return")],
    ]


def test_finds_broken_references(run):
    shop = Shop().invoice("draft", 1, [("cash", 1)], docstatus=0)
    shop.entry("P", "Wire").pays("draft", 1, citing="SO").pays("gone", 1).pays(
        "gone", 1
    ).prepays("SO", 1)
    assert run("broken_reference_audit", shop) == [
        ("allocation_invoice", "gone", 2),
        ("allocation_order", "SO", 1),
        ("till_mode", "cash", 1),
        ("voucher_order", "SO", 1),
    ]


def test_maps_customer_name_variants_to_canonical_name(run):
    shop = Shop()
    for i, customer in enumerate(["jahez ", "Al  Noor", "al noor", "al noor", "Alone"]):
        shop.invoice(f"I{i}", 10, customer=customer)
    assert run("customer_name_variants", shop) == [
        ("Al  Noor", "al noor", 1, 10, "Home Sales", "Home Sales"),
        ("al noor", "al noor", 2, 20, "Home Sales", "Home Sales"),
        ("jahez ", "JAHEZ", 1, 10, "Home Sales", "Online Sales"),
    ]


def test_counts_invoices_modified_after_daily_close(run):
    shop = (
        Shop()
        .invoice("on time", 1, modified=datetime(2026, 1, 11, 4))
        .invoice("unknown", 2)
    )
    shop.invoice("late", 30, modified=datetime(2026, 1, 11, 4, 1, 30, 900_000))
    assert run("late_invoices", shop) == [("Saihat", DAY, 3, 1, 30, 90)]


def test_flags_duplicate_invoices(run):
    shop = (
        Shop()
        .invoice("A", 5)
        .invoice("B", 5, posting_time="12:01:00")
        .invoice("other", 6)
    )
    shop.invoice("C", 5, posting_time="12:02:00.000001")
    assert run("duplicate_invoice_suspects", shop) == [
        ("B", "A", "Saihat", "Walk-in Customer", 5, 60_000_000)
    ]


def test_flags_duplicate_payments(run):
    shop = (
        Shop()
        .invoice("I", 50)
        .entry("P1", "Wire")
        .pays("I", 50)
        .entry("card", "Card")
        .pays("I", 50)
    )
    shop.entry("P2", "Wire", posting_date=days_after(3)).pays("I", 20).pays("I", 30)
    shop.entry("P3", "Wire", posting_date=days_after(7)).pays("I", 50)
    assert run("duplicate_payment_suspects", shop) == [("I", "P1", "P2", 50, 3, True)]


def test_matches_returns_to_original_sales(run):
    shop = (
        Shop()
        .invoice("old", 5, posting_date=days_after(-2))
        .invoice("recent", 5, posting_time="11:00:00")
    )
    shop.invoice("later", 5, posting_time="13:00:00").invoice(
        "too old", 9, posting_date=days_after(-15)
    )
    shop.invoice("R1", -5, is_return=1).invoice("R2", 9, is_return=1)
    matched = run(
        "return_sale_matching", shop, "invoice", "refund", "sale", "gap_seconds"
    )
    assert matched == [("R1", 5, "recent", 3600), ("R2", 9, None, None)]


def test_reports_foreign_branch_tenders_and_unassigned_amounts(run):
    shop = Shop().invoice(
        "I", 60, [("Cash-Doha", 10), ("Cash-Doha", 20), ("Card-FA", 30)]
    )
    assert run("foreign_branch_tenders", shop) == [
        ("Saihat", "Cash-Doha", JANUARY, 2, 1, 30)
    ]
    assert run("register_unassigned_amounts", shop) == [
        ("I", "Saihat", DAY, 60, 30, 30, "Card-FA|Cash-Doha")
    ]


def test_finds_returns_omitted_from_ledger(run):
    shop = Shop().invoice("negative", -8, [("Cash", -8)], is_return=1)
    shop.invoice("positive", 5, [("Cash", 5)], is_return=1)
    assert run("ledger_omitted_returns", shop) == [("negative", "Saihat", 0, -8, 0, 8)]


def test_report_request_scopes_rejections_and_totals(run):
    shop = (
        Shop()
        .invoice("D", 5, pos_profile="Doha")
        .invoice("early", -20, posting_time="03:30:00", is_return=1)
    )
    shop.tables["branch_users"] = [
        {"user": "ann", "parent": branch} for branch in ("Saihat", "Doha", "Closed")
    ]
    requests = [
        {"report": "collection_ledger", "requested_by": "ann", "pos_profile": ""},
        {
            "report": "collection_all_branches",
            "pos_profile": " Saihat,,Doha , Saihat",
            "to_date": days_after(1),
        },
        {
            "report": "invoice_register",
            "pos_profile": " , ",
            "from_date": date(2026, 1, 12),
        },
        {"report": "pos_tender_tree", "requested_by": "bo"},
        {"report": "Collection_Ledger", "requested_by": "ann"},
    ]
    shop.tables["report_requests"] = [
        {"request_id": i, "requested_at": datetime(2026, 1, 10, 9), **row}
        for i, row in enumerate(requests)
    ]
    assert run("user_default_branch", shop) == [("ann", "Doha", "WH-Doha", 2)]
    assert run(
        "report_request_scopes",
        shop,
        "request_id",
        "branch",
        "window_start",
        "window_end",
    ) == [
        (0, "Doha", datetime(2026, 1, 10, 4), datetime(2026, 1, 11, 4)),
        (1, "Doha", datetime(2026, 1, 10, 3), datetime(2026, 1, 12, 3)),
        (1, "Saihat", datetime(2026, 1, 10, 3), datetime(2026, 1, 12, 3)),
        (2, None, datetime(2026, 1, 12), datetime(2026, 1, 10, 23, 59, 59, 999_999)),
    ]
    assert run("rejected_report_requests", shop, "request_id", "reason") == [
        (3, "no_branch"),
        (4, "unknown_report"),
    ]
    totals = run(
        "report_request_totals",
        shop,
        "request_id",
        "n_invoices",
        "n_returns",
        "grand_total",
    )
    assert totals == [(0, 1, 0, 5), (1, 2, 1, -15), (2, 0, 0, 0), (3, 0, 0, 0)]
