"""Check all six reports against hand-calculated results for one branch on one day."""

from datetime import timedelta

import pytest

from tests.shop import DAY, Shop, format_tree, summary_lines
from tests.support import collect_dicts
from tillbook import StoredTable, jobs


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    shop = Shop().order("SO1").order("SO2")
    shop.invoice("I01", 115, [("Cash-Saihat", 120)], change=5)
    shop.invoice("I02", 200, [("Cash-Saihat", 60), ("Card-SA", 150)], change=10)
    shop.invoice("I03", 80, change=None, customer="JAHEZ")
    shop.invoice("I04", 300, customer="Customer-7", is_pos=0).entry("P1", "Mada").pays(
        "I04", 100
    )
    shop.invoice("I05", 500, [("Card-SA", 300)], customer="Customer-7")
    shop.entry("P2", "Mada").pays("I05", 200, citing="SO1")
    shop.invoice("I06", -50, [("Cash-Saihat", -50)], is_return=1)
    shop.invoice("I07", -30, [("Card-SA", -30)], is_return=1)
    shop.invoice(
        "I08",
        100,
        [("Cash-Saihat", 20), ("Card-SA", 40)],
        customer="Home Sales Customer",
    )
    shop.entry("P3", "Visa").pays("I08", 40)
    shop.invoice(
        "I09",
        23,
        [("Card", 23)],
        posting_date=DAY + timedelta(days=1),
        posting_time="04:00:00",
    )
    shop.invoice("I10", 46, [("Cash-Saihat", 46)], posting_time="03:30:00")
    shop.invoice("I11", 999, [("Cash-Saihat", 999)], docstatus=2)
    shop.entry("P4", "Cash-Saihat").prepays("SO2", 70)
    return shop.write(tmp_path_factory.mktemp("example"))


def test_ledger(spark, source):
    assert format_tree(jobs.collection_ledger(spark, source, DAY, DAY, "Saihat")) == [
        "Counter Sales - Card 23: I09 23",
        "Counter Sales - Card-SA 150: I02 150",
        "Counter Sales - Cash 165: I01 115, I02 50",
        "Home Sales - Card-SA 340: I05 300, I08 40",
        "Home Sales - Cash 20: I08 20",
        "Home Sales - Credit Sale 200: I04 200",
        "Home Sales - Mada 100: I04 100",
        "Home Sales - Sales Advance - Cash-Saihat 70: SO2 70",
        "Home Sales - Sales Advance - Mada 200: SO1 200",
        "Home Sales - Visa 40: I08 40",
        "Online Sales - Credit Sale 80: I03 80",
        *summary_lines(255, 653, 1206.96, 181.04, 1388),
    ]


def test_precedence_report(spark, source):
    assert format_tree(
        jobs.collection_by_precedence(spark, source, DAY, DAY, "Saihat")
    ) == [
        "Counter Sales - Card 23: I09 23",
        "Counter Sales - Card-SA 150: I02 150",
        "Counter Sales - Card-SA (Return) -30: I07 -30",
        "Counter Sales - Cash-Saihat 165: I01 115, I02 50",
        "Counter Sales - Cash-Saihat (Return) -50: I06 -50",
        "Home Sales - Mada 300: I04 100, I05 200",
        "Home Sales - Visa 80: I08 80",
        "Online Sales - Credit Sale 80: I03 80",
        *summary_lines(115, 523, 624.35, 93.65, 718),
    ]


def test_all_branches_report(spark, source):
    assert format_tree(
        jobs.collection_all_branches(spark, source, DAY, DAY, "Saihat")
    ) == [
        "Counter Sales - Card-SA 150: I02 150",
        "Counter Sales - Card-SA (Return) -30: I06 -50, I07 -30",
        "Counter Sales - Cash-Saihat 211: I01 115, I02 50, I10 46",
        "Counter Sales - Cash-Saihat (Return) -50: I06 -50, I07 -30",
        "Home Sales - Card-SA 340: I05 300, I08 40",
        "Home Sales - Cash-Saihat 20: I08 20",
        "Home Sales - Credit Sale 300: I04 300, I05 500, I08 100",
        "Online Sales - Credit Sale 80: I03 80",
        *summary_lines(181, 460, 887.83, 133.17, 1021),
    ]


def test_till_report(spark, source):
    assert format_tree(jobs.pos_tender_tree(spark, source, DAY, DAY, "Saihat")) == [
        "Counter Sales - Card-SA 140: I02 200, I05 500, I08 100",
        "Counter Sales - Cash-Saihat 211: I01 115, I02 200, I08 100, I10 46",
        "Home Sales - Card-SA 40: I02 200, I05 500, I08 100",
        "Home Sales - Cash-Saihat 20: I01 115, I02 200, I08 100, I10 46",
        "Online Sales - Card-SA 300: I02 200, I05 500, I08 100",
        "Online Sales - Credit Sale 80: I03 80",
        "Counter Sales - Card-SA (Return) -30: I07 -30",
        "Counter Sales - Cash-Saihat (Return) -50: I06 -50",
    ]


def get_non_empty_cells(register_df) -> list[tuple[str, dict]]:
    return [
        (row["invoice"], {name: row[name] for name in list(row)[4:] if row[name]})
        for row in collect_dicts(register_df)
    ]


def test_invoice_register(spark, source):
    assert get_non_empty_cells(
        jobs.invoice_register(spark, source, DAY, DAY, "Saihat")
    ) == [
        ("I10", {"walkin_cash": 46}),
        ("I08", {"home_cash": 60}),
        ("I07", {}),
        ("I06", {"walkin_cash": -50}),
        ("I05", {}),
        ("I04", {}),
        ("I03", {"jahez": 80}),
        ("I02", {"walkin_cash": 200}),
        ("I01", {"walkin_cash": 115}),
    ]


def test_branch_register(spark, source):
    assert get_non_empty_cells(
        jobs.branch_invoice_register(spark, source, DAY, DAY, "Saihat")
    ) == [
        ("I08", {"home_cash": 20, "home_card": 40}),
        ("I07", {"walkin_card": -30}),
        ("I06", {"walkin_cash": -50}),
        ("I05", {"home_card": 300}),
        ("I04", {"home_card": 100}),
        ("I03", {"jahez": 80}),
        ("I02", {"walkin_cash": 50, "walkin_card": 150}),
        ("I01", {"walkin_cash": 115}),
        ("I10", {"walkin_cash": 46}),
    ]


@pytest.mark.parametrize(
    "register", [jobs.invoice_register, jobs.branch_invoice_register]
)
def test_registers_store_rows_and_footer(spark, source, tmp_path, register):
    register_df = register(spark, source, DAY, DAY, output=str(tmp_path))
    [footer] = collect_dicts(StoredTable.open(spark, f"{tmp_path}/footer").read())
    assert (footer["grand_total"], footer["jahez"]) == (1261, 80)
    assert footer["grand_total"] == sum(
        row["grand_total"] for row in collect_dicts(register_df)
    )
