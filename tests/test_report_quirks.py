"""Report behaviors that look like bugs, but that the reported figures depend on.

Each case uses its own branch, so a single run of a report covers all of them.
"""

from collections import defaultdict
from datetime import timedelta

import pytest

from tests.shop import DAY, Shop, format_tree, summary_lines
from tests.support import collect_dicts
from tillbook import jobs

ZERO_SUMMARY = summary_lines(0, 0, 0, 0, 0)


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    shop = Shop(["idle", "two orders", "Saihat"])

    def add_case(name, total, till_payments=(), **columns):
        shop.tables["branches"].append({"name": name, "warehouse": f"WH-{name}"})
        return shop.invoice(name, total, till_payments, pos_profile=name, **columns)

    add_case(
        "late", 10, posting_date=DAY + timedelta(days=1), posting_time="04:00:00.000001"
    )
    add_case("petty", 40, [("Petty Cash", 40)])
    add_case("positive", 50, [("Cash", 50)], is_return=1)
    add_case("negative", -50, [("Cash", -50)], is_return=1)
    add_case("overrefund", -50, [("Cash", -60)], is_return=1)
    add_case("change", 100, [("Cash", 3), ("Card", 102)], change=5)
    add_case("twice", 100, [("Cash", 60), ("Cash", 40)])
    add_case("nobody", 10, customer=None)
    add_case("dashed", 10, [("Cash - Main", 10)])
    add_case("lower", 10, customer="jahez")
    add_case("cents", 0.8, [("Cash", 0.1), ("Card", 0.7)])
    add_case("modeless", 10).entry("P1", None).pays("modeless", 10)
    add_case("paid", 10).entry(
        "P2", "Wire", payment_type="Pay", posting_date=DAY + timedelta(days=30)
    ).pays("paid", 10)
    add_case("elsewhere", 10).order("SO0").entry("P3", "Mada").pays(
        "elsewhere", 10, citing="SO0"
    )
    add_case("partly", 60).order("SO3", branch="partly")
    shop.entry("P4", "Mada").pays("partly", 60, citing="SO3").prepays("SO3", 40)
    shop.order("SO1", branch="two orders").order("SO2", branch="two orders")
    shop.entry("P5", "Cash").prepays("SO1", 70).prepays("SO2", 10)
    shop.invoice("both", 100, [("Cash-Saihat", 30)], customer="Customer-7").entry(
        "P6", "Visa"
    ).pays("both", 70)
    shop.invoice("neither", 100, customer="Customer-7")
    shop.entry("P7", "Cash").pays("neither", 30).entry("P8", "Wire").pays("neither", 70)
    return shop.write(tmp_path_factory.mktemp("quirks"))


def format_trees_by_branch(tree_df) -> dict[str, list[str]]:
    rows_by_branch = defaultdict(list)
    for row in collect_dicts(tree_df):
        rows_by_branch[row["branch"]].append(row)
    return {branch: format_tree(rows) for branch, rows in rows_by_branch.items()}


@pytest.fixture(scope="module")
def ledgers(spark, source):
    return format_trees_by_branch(jobs.collection_ledger(spark, source, DAY, DAY))


@pytest.fixture(scope="module")
def precedence_reports(spark, source):
    return format_trees_by_branch(
        jobs.collection_by_precedence(spark, source, DAY, DAY)
    )


@pytest.mark.parametrize(
    ("case", "expected"),
    [
        ("idle", ZERO_SUMMARY),
        ("late", ZERO_SUMMARY),
        ("negative", ZERO_SUMMARY),
        (
            "petty",
            [
                "Counter Sales - Cash 40: petty 40",
                *summary_lines(40, 0, 34.78, 5.22, 40),
            ],
        ),
        (
            "positive",
            [
                "Counter Sales - Return - Cash -50: positive -50",
                *summary_lines(-50, 0, -43.48, -6.52, -50),
            ],
        ),
        (
            "overrefund",
            [
                "Counter Sales - Return - Credit Sale 10: overrefund 10",
                *summary_lines(0, 0, 8.7, 1.3, 10),
            ],
        ),
        (
            "change",
            [
                "Counter Sales - Card 102: change 102",
                *summary_lines(0, 102, 88.7, 13.3, 102),
            ],
        ),
        (
            "nobody",
            [
                "Home Sales - Credit Sale 10: nobody 10",
                *summary_lines(0, 0, 8.7, 1.3, 10),
            ],
        ),
        (
            "lower",
            [
                "Home Sales - Credit Sale 10: lower 10",
                *summary_lines(0, 0, 8.7, 1.3, 10),
            ],
        ),
        (
            "modeless",
            [
                "Counter Sales - None 10: modeless 10",
                *summary_lines(0, 10, 8.7, 1.3, 10),
            ],
        ),
        (
            "paid",
            ["Counter Sales - Wire 10: paid 10", *summary_lines(0, 10, 8.7, 1.3, 10)],
        ),
        (
            "elsewhere",
            [
                "Counter Sales - Mada 10: elsewhere 10",
                *summary_lines(0, 10, 8.7, 1.3, 10),
            ],
        ),
        (
            "partly",
            [
                "Counter Sales - Sales Advance - Mada 60: SO3 60",
                *summary_lines(0, 0, 52.17, 7.83, 60),
            ],
        ),
        (
            "two orders",
            [
                "Home Sales - Sales Advance - Cash 10: SO2 10",
                *summary_lines(10, 0, 8.7, 1.3, 10),
            ],
        ),
        (
            "cents",
            [
                "Counter Sales - Card 0.7: cents 0.7",
                "Counter Sales - Cash 0.1: cents 0.1",
                *summary_lines(0.1, 0.7, 0.7, 0.1, 0.8),
            ],
        ),
    ],
)
def test_ledger(ledgers, case, expected):
    assert ledgers[case] == expected


@pytest.mark.parametrize(
    ("case", "expected"),
    [
        ("idle", ZERO_SUMMARY),
        (
            "petty",
            [
                "Counter Sales - Petty Cash 40: petty 40",
                *summary_lines(40, 0, 34.78, 5.22, 40),
            ],
        ),
        ("nobody", ["Home Sales - Credit Sale 10", *summary_lines(0, 0, 8.7, 1.3, 10)]),
        (
            "dashed",
            ["Counter Sales - Cash - Main 10", *summary_lines(0, 10, 8.7, 1.3, 10)],
        ),
        (
            "modeless",
            [
                "Counter Sales - Credit Sale 10: modeless 10",
                *summary_lines(0, 0, 8.7, 1.3, 10),
            ],
        ),
    ],
)
def test_precedence_report(precedence_reports, case, expected):
    assert precedence_reports[case] == expected


@pytest.mark.parametrize(
    ("case", "expected"),
    [
        ("idle", ZERO_SUMMARY),
        (
            "petty",
            [
                "Counter Sales - Petty Cash 40: petty 40",
                *summary_lines(0, 40, 34.78, 5.22, 40),
            ],
        ),
        (
            "twice",
            [
                "Counter Sales - Cash 200: twice 100, twice 100",
                *summary_lines(200, 0, 173.91, 26.09, 200),
            ],
        ),
        ("nobody", ["Home Sales - Credit Sale 10", *summary_lines(0, 0, 8.7, 1.3, 10)]),
        (
            "dashed",
            ["Counter Sales - Cash - Main 10", *summary_lines(0, 10, 8.7, 1.3, 10)],
        ),
    ],
)
def test_all_branches_report(spark, source, case, expected):
    assert (
        format_tree(jobs.collection_all_branches(spark, source, DAY, DAY, [case]))
        == expected
    )


def test_branch_register_uses_max_payment_mode_for_all_entries(spark, source):
    rows = {
        row["invoice"]: row
        for row in collect_dicts(
            jobs.branch_invoice_register(spark, source, DAY, DAY, "Saihat")
        )
    }
    home_amounts = {
        name: (row["home_cash"], row["home_card"], row["home_credit"])
        for name, row in rows.items()
    }
    assert home_amounts == {"both": (70, 70, 0), "neither": (0, 0, 0)}


def test_precedence_groups_null_mode_with_credit_sale(run):
    shop = Shop().invoice("I1", 100, [(None, 30), ("Card", 45), ("Credit Sale", 25)])
    expected = [("Counter Sales - Card", 45), ("Counter Sales - Credit Sale", 55)]
    assert run("precedence_groups", shop, "label", "amount") == expected
    assert run("precedence_drilldown", shop, "label", "amount") == expected
