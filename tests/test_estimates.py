"""Test sketch-based estimates against exact results, on inputs that exceed the sketches' capacity."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest

from tests.shop import invoice_row
from tests.support import (
    append_parquet_file,
    collect_dicts,
    run_sql_definition,
    write_tables,
)
from tillbook import jobs


@pytest.fixture(scope="module")
def source(messy, tmp_path_factory) -> str:
    source_dir = write_tables(tmp_path_factory.mktemp("crowded"), messy)
    rng = random.Random(11)
    # These change amounts occur in 30%, 1.1%, 0.7% and 0.4% of sales; all others are rare.
    change_in_cents = [100] * 300 + [200] * 11 + [300] * 7 + [400] * 4 + [None] * 678
    for file_index in range(4):
        invoices = [
            invoice_row(
                f"X{file_index}-{i}",
                total=round(rng.lognormvariate(4, 1), 2),
                change=Decimal(
                    rng.choice(change_in_cents) or rng.randrange(500, 90_000)
                )
                / 100,
                customer=f"customer {rng.randrange(40_000)}",
                posting_date=date(2026, rng.randint(1, 3), 5),
            )
            for i in range(15_000)
        ]
        append_parquet_file(source_dir, "invoices", invoices)
    return source_dir


@pytest.fixture(scope="module")
def sales(source) -> list[dict]:
    return [
        row
        for row in run_sql_definition("submitted_invoices", source).to_pylist()
        if not row["returned"]
    ]


@pytest.fixture(scope="module")
def listed_sales(messy, sales) -> list[dict]:
    known_branches = {branch["name"] for branch in messy["branches"]}
    return [sale for sale in sales if sale["pos_profile"] in known_branches]


def test_distinct_customers(spark, source, listed_sales):
    customers_by_group = defaultdict(list)
    for sale in listed_sales:
        if sale["is_named"] and sale["month"]:
            for branch in (sale["pos_profile"], None):
                for month in (sale["month"], None):
                    customers_by_group[branch, month].append(sale["customer"])
    rows = collect_dicts(jobs.approx_distinct_customers(spark, source))
    assert Counter((row["branch"], row["month"]) for row in rows) == Counter(
        customers_by_group.keys()
    )
    for row in rows:
        customers = customers_by_group[row["branch"], row["month"]]
        assert row["n_invoices"] == len(customers)
        assert row["approx_customers"] == pytest.approx(len(set(customers)), rel=0.03)


def test_ticket_quantiles(spark, source, sales):
    totals_by_group = defaultdict(list)
    for sale in sorted(sales, key=lambda sale: sale["total"]):
        if sale["total"] > 0:
            totals_by_group[sale["pos_profile"], sale["channel"]].append(sale["total"])
    rows = collect_dicts(jobs.approx_ticket_quantiles(spark, source))
    assert Counter((row["pos_profile"], row["channel"]) for row in rows) == Counter(
        totals_by_group.keys()
    )
    for row in rows:
        totals = totals_by_group[row["pos_profile"], row["channel"]]
        assert (row["n_invoices"], row["largest"]) == (len(totals), totals[-1])
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = range(
                bisect_left(totals, row[column]) + 1,
                bisect_right(totals, row[column]) + 1,
            )
            assert any(
                abs(rank - quantile * len(totals)) <= 0.002 * len(totals) + 1
                for rank in ranks
            )


def test_common_change_amounts(spark, source, listed_sales):
    exact_counts = Counter(
        (sale["pos_profile"], sale["change"])
        for sale in listed_sales
        if sale["change"] > 0
    )
    branch_counts = Counter(branch for branch, _ in exact_counts.elements())
    rows = collect_dicts(jobs.approx_common_change_amounts(spark, source))
    frequent_items = {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * branch_counts[key[0]]
    }
    assert frequent_items <= {(row["branch"], row["change_amount"]) for row in rows}
    for row in rows:
        count, n_sales = (
            exact_counts[row["branch"], row["change_amount"]],
            branch_counts[row["branch"]],
        )
        assert row["n_with_change"] == n_sales
        assert count >= 0.005 * n_sales
        assert abs(row["approx_invoices"] - count) <= 0.001 * n_sales
