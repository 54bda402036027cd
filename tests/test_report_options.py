"""Tests for report filters, sort order, column labels and business rules."""

from datetime import date, time
from decimal import Decimal

import pytest

from tests.shop import DAY, Shop, format_tree, summary_lines
from tests.support import collect_dicts, run_sql_definition, collect_tuples
from tillbook import Books, BranchTenders, Folder, Platform, Rules, jobs
from tillbook.functions.text import parse_names

PER_BRANCH_REPORTS = [
    "collection_ledger",
    "collection_by_precedence",
    "pos_tender_tree",
]


def display_sort_key(row: dict) -> tuple:
    return (
        row["group_ord"],
        row["indent"],
        row["name"],
        row["amount"] is not None,
        row["amount"],
    )


@pytest.mark.parametrize("name", PER_BRANCH_REPORTS)
def test_branch_filter_returns_subset_of_full_report_in_display_order(
    spark, messy_source, name
):
    expected = [
        row
        for row in run_sql_definition(name, messy_source).to_pylist()
        if row["branch"] == "Doha"
    ]
    assert collect_dicts(
        getattr(jobs, name)(spark, messy_source, branch="Doha")
    ) == sorted(expected, key=display_sort_key)


@pytest.mark.parametrize("name", PER_BRANCH_REPORTS)
def test_null_branch_matches_no_invoices(spark, messy_source, name):
    expected = [] if name == "pos_tender_tree" else summary_lines(0, 0, 0, 0, 0)
    assert (
        format_tree(getattr(jobs, name)(spark, messy_source, branch=None)) == expected
    )


def test_unlisted_branch_has_invoices_but_no_advances(spark, tmp_path):
    shop = (
        Shop()
        .order("SO1")
        .invoice("I1", 23, pos_profile="Stall")
        .entry("P1", "Wire")
        .pays("I1", 23, citing="SO1")
    )
    ledger_df = jobs.collection_ledger(
        spark, shop.write(tmp_path), "2026-01-10", "2026-01-10", "Stall"
    )
    assert format_tree(ledger_df) == [
        "Counter Sales - Wire 23: I1 23",
        *summary_lines(0, 23, 20, 3, 23),
    ]


@pytest.mark.parametrize(
    ("given", "names"),
    [
        (" Saihat, ,Doha", ["Saihat", "Doha"]),
        ("\N{NO-BREAK SPACE}Van 1\t", ["Van 1"]),
        (["Doha "], ["Doha "]),
        (", ,", []),
        (None, []),
    ],
)
def test_parses_branch_lists(given, names):
    assert parse_names(given) == names


@pytest.mark.parametrize(
    "register", [jobs.invoice_register, jobs.branch_invoice_register]
)
def test_registers_filter_by_date_only_with_both_dates(
    spark, messy, messy_source, register
):
    register_df = register(
        spark, messy_source, from_date=date(2026, 7, 2), branches=" Saihat, ,Doha"
    )
    expected = [
        row["name"]
        for row in messy["invoices"]
        if row["docstatus"] == 1 and row["pos_profile"] in ("Saihat", "Doha")
    ]
    assert sorted(row["invoice"] for row in collect_dicts(register_df)) == sorted(
        expected
    )


def test_tree_reports_require_both_dates(spark, messy_source):
    with pytest.raises(ValueError, match="both from_date and to_date"):
        jobs.collection_ledger(spark, messy_source, to_date=None)


def test_column_metadata_includes_display_labels(spark, messy_source):
    def get_labels(df) -> dict[str, str]:
        return {field.name: field.metadata["label"] for field in df.schema}

    assert list(
        get_labels(jobs.branch_invoice_register(spark, messy_source)).values()
    ) == [
        *(
            "Date",
            "Branch",
            "Invoice",
            "Invoice Amount",
            "Walk-in Cash",
            "Walk-in Card",
        ),
        *(
            "Home Cash",
            "Home Card",
            "Home Credit",
            "HUNGER STATION",
            "KEETA",
            "JAHEZ",
            "TO YOU",
        ),
    ]
    tree_df = jobs.pos_tender_tree(spark, messy_source)
    assert get_labels(tree_df)["name"] == "Sales Type / Mode of Payment / Invoice"
    assert tree_df.schema["invoice"].metadata == {
        "label": "Invoice",
        "link": "invoices",
    }


def test_reports_apply_custom_rules(spark, tmp_path):
    rules = Rules(
        walk_in_customer="Guest's choice",
        platforms=(Platform("Bikes", "bikes", "By Bike"),),
        branch_tenders=(BranchTenders("Saihat", "Cash", ("Wire",)),),
        branch_cutoff=time(6, 30),
        chain_cutoff=time(6, 30),
        vat_percent=Decimal("7.5"),
    )
    shop = Shop().invoice(
        "I1", 100, [("Cash", 60), ("Wire", 40)], customer="Guest's choice"
    )
    shop.invoice("I2", 115, customer="Bikes").invoice(
        "I3", 999, posting_time="06:29:59"
    )
    books = Books(spark, Folder(shop.write(tmp_path)), rules)

    assert format_tree(jobs.collection_ledger(spark, books, DAY, DAY, "Saihat")) == [
        "Counter Sales - Cash 60: I1 60",
        "Counter Sales - Wire 40: I1 40",
        "Online Sales - Credit Sale 115: I2 115",
        "Total Cash (Counter + Home) 60",
        "Total Card (Counter + Home) 40",
        "Total W/O VAT 200",
        "Total VAT (7.5%) 15",
        "TOTAL 215",
    ]
    [footer] = collect_dicts(
        jobs.branch_invoice_register_footer(spark, books, DAY, DAY)
    )
    assert {name: amount for name, amount in footer.items() if amount} == {
        "grand_total": 215,
        "walkin_cash": 60,
        "walkin_card": 40,
        "bikes": 115,
    }


def test_platforms_and_branch_tenders_can_be_empty(spark, tmp_path):
    source = Folder(Shop().invoice("I1", 10, customer="JAHEZ").write(tmp_path))
    books = Books(spark, source, Rules(platforms=(), branch_tenders=()))
    [row] = collect_tuples(jobs.branch_invoice_register(spark, books))
    assert row == (DAY, "Saihat", "I1", 10, 0, 0, 0, 0, 10)
