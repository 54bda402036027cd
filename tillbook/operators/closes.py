"""Compute daily closes: ledger totals for every branch and business date.

In addition to the `CLOSE_SCHEMA` columns, each close has `n_lines`, the number of ledger lines it aggregates.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tillbook.functions.business_time import (
    in_period,
    has_valid_timestamp,
    report_dates,
)
from tillbook.functions.labels import ledger_bucket
from tillbook.functions.money import sums_or_zero
from tillbook.operators.changes import apply_changes
from tillbook.operators.frames import union_all
from tillbook.operators.ledger import (
    build_ledger_scope,
    filter_open_advances,
    aggregate_ledger,
)
from tillbook.operators.materialize import Sized, materialize, build_key_set
from tillbook.operators.scope import EVERY_BRANCH, BranchScope
from tillbook.operators.tree import compute_collection_totals, with_vat
from tillbook.periods import Period
from tillbook.rules import Rules
from tillbook.session import run_concurrently
from tillbook.sources.books import Books
from tillbook.sources.schemas import SALES_INVOICE, SALES_ORDER

CLOSE_KEY = ["branch", "business_date"]
CLOSE_SCHEMA = (
    "branch string, business_date date, total_cash decimal(28,2), total_card decimal(28,2), "
    "total_without_vat decimal(28,2), vat decimal(28,2), total decimal(28,2)"
)

# Measures that are plain sums over ledger lines. VAT is rounded, so it is not additive.
_ADDITIVE_COLUMNS = ("n_lines", "total_cash", "total_card", "total")

# Takes (table, column, keys) and returns the rows whose column value is in the key set (see `build_key_set`).
FetchFn = Callable[[str, str, Sized], DataFrame]
# The (table, column) pairs that `compute_close_deltas` uses to look up rows.
LOOKUP_KEYS = (
    ("invoices", "name"),
    ("till_payments", "parent"),
    ("allocations", "reference_name"),
    ("allocations", "parent"),
    ("payment_entries", "name"),
    ("sales_orders", "name"),
)


def daily_scope(books: Books, period: Period | None = None) -> BranchScope:
    """Build the ledger scope, adding `days`: the one or two business dates on which each invoice is reported."""
    scope = build_ledger_scope(books, period, EVERY_BRANCH)
    invoices = scope.invoices.filter(has_valid_timestamp()).withColumn(
        "days", report_dates(books.rules.branch_cutoff)
    )
    return replace(scope, invoices=invoices)


def explode_business_dates(df: DataFrame) -> DataFrame:
    """Explode the `days` column from `daily_scope` into one row per `business_date`."""
    return df.selectExpr("*", "explode(days) AS business_date")


def compute_period_closes(books: Books, period: Period | None = None) -> DataFrame:
    """Compute the close for each listed branch and date with ledger lines, optionally limited to `period`."""
    tenders, applied, received = aggregate_ledger(
        books, daily_scope(books, period), period, "days"
    )
    applied = explode_business_dates(applied)
    received = received.withColumnRenamed("entry_date", "business_date").filter(
        "business_date IS NOT NULL"
    )
    advances = [applied, filter_open_advances(received, applied, CLOSE_KEY)]
    lines = union_all(
        explode_business_dates(tenders),
        *[
            df.selectExpr(*CLOSE_KEY, "label", "amount", "1 AS n_lines")
            for df in advances
        ],
    )
    closes = compute_collection_totals(
        lines, CLOSE_KEY, ledger_bucket("label"), books.rules, *sums_or_zero("n_lines")
    )
    return closes.filter(in_period("business_date", period)) if period else closes


def compute_close_deltas(books: Books, changes: Sized, fetch: FetchFn) -> DataFrame:
    """Compute signed deltas to each close from `changes` (one per invoice). `fetch` must return pre-change rows.

    Only the affected records are fetched and aggregated, once before and once after applying the changes,
    regardless of the total volume on their business dates.
    """
    affected = _fetch_affected_books(books, changes, fetch)
    updated = affected.replacing(
        invoices=apply_changes(affected.table("invoices"), changes)
    )
    before, after = run_concurrently(
        books.spark,
        [partial(compute_period_closes, state) for state in (affected, updated)],
    )
    return union_all(
        after,
        before.selectExpr(
            *CLOSE_KEY, *[f"-{name} AS {name}" for name in _ADDITIVE_COLUMNS]
        ),
    )


def apply_close_deltas(closes: DataFrame, deltas: DataFrame, rules: Rules) -> DataFrame:
    """Apply the output of `compute_close_deltas` to `closes`, dropping any close left with no ledger lines."""
    totals = (
        union_all(closes, deltas)
        .groupBy(CLOSE_KEY)
        .agg(*sums_or_zero(*_ADDITIVE_COLUMNS))
    )
    return with_vat(totals, rules).filter("n_lines > 0")


def _fetch_affected_books(books: Books, changes: Sized, fetch: FetchFn) -> Books:
    """Restrict `books` to the changed invoices, their payments and the advances allocated to them.

    Other invoices that use the same advances are also included, since they affect whether an advance is still open.
    """
    is_invoice, is_order = (
        f"reference_doctype = '{doctype}'" for doctype in (SALES_INVOICE, SALES_ORDER)
    )
    uses_advance = f"{is_invoice} AND advance_voucher_type = '{SALES_ORDER}'"
    advance_keys = build_key_set(
        fetch(
            "allocations", "reference_name", build_key_set(changes.rows, "name")
        ).filter(uses_advance),
        "parent",
    )
    advance_allocs = materialize(
        fetch("allocations", "parent", advance_keys).filter(
            f"{is_order} OR {uses_advance}"
        )
    )
    invoice_keys = build_key_set(
        changes.rows.select("name").union(
            advance_allocs.filter(uses_advance).select("reference_name")
        ),
        "name",
    )

    invoice_allocs = fetch("allocations", "reference_name", invoice_keys).filter(
        is_invoice
    )
    allocations = materialize(invoice_allocs.union(advance_allocs.filter(is_order)))
    document_keys = build_key_set(
        allocations, "parent", f"if({is_order}, reference_name, advance_voucher_no)"
    )
    lookups = {
        "invoices": ("name", invoice_keys),
        "till_payments": ("parent", invoice_keys),
        "payment_entries": ("name", document_keys),
        "sales_orders": ("name", document_keys),
    }

    def fetch_table(table: str) -> DataFrame:
        return materialize(fetch(table, *lookups[table]))

    tables = run_concurrently(
        books.spark, [partial(fetch_table, table) for table in lookups]
    )
    return books.replacing(allocations=allocations, **dict(zip(lookups, tables)))
