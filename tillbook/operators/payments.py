"""Read and aggregate the two sources of invoice payments: till payments and payment entry allocations.

Jobs sum payments per invoice before or during the join to invoices, so memory use does not grow with an invoice's
payment count. Allocations are joined to entries with a plain shuffle join of two scans, which lets adaptive query
execution (AQE) split skewed keys (one payout can cover a platform's whole month).
"""

from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import union_all
from tillbook.operators.materialize import (
    build_bloom_filter_with_count,
    hint_sort_merge_join,
    build_bloom_filter,
    filter_bloom_matches,
)
from tillbook.rules import CASH
from tillbook.sources.books import Books
from tillbook.sources.schemas import SALES_INVOICE, SALES_ORDER, SUBMITTED


def get_till_payments(books: Books) -> DataFrame:
    """Return all till payments as `invoice`, `mode`, `amount` and `is_own`.

    Rows from other document types and fields can share an invoice's name. Some reports include them, while
    others filter them out with `is_own`.
    """
    return books.table("till_payments").selectExpr(
        "parent AS invoice",
        "mode_of_payment AS mode",
        "amount",
        f"parenttype <=> '{SALES_INVOICE}' AND parentfield <=> 'payments' AS is_own",
    )


def get_invoice_till_payments(books: Books) -> DataFrame:
    """Return the till payments recorded in a sales invoice's `payments` field."""
    return get_till_payments(books).filter("is_own").drop("is_own")


def get_submitted_entries(books: Books) -> DataFrame:
    """Return submitted payment entries as `entry`, `payment_type`, `entry_date` and `mode`."""
    return (
        books.table("payment_entries")
        .filter(f"docstatus = {SUBMITTED}")
        .selectExpr(
            "name AS entry",
            "payment_type",
            "posting_date AS entry_date",
            "mode_of_payment AS mode",
        )
    )


def get_all_invoice_allocations(books: Books) -> DataFrame:
    """Return each `amount` allocated from an `entry` to an `invoice`, regardless of entry status.

    `sales_order` is the order on which the amount was originally paid as an advance, if any.
    """
    return (
        books.table("allocations")
        .filter(f"reference_doctype = '{SALES_INVOICE}'")
        .selectExpr(
            "parent AS entry",
            "reference_name AS invoice",
            "allocated_amount AS amount",
            f"if(advance_voucher_type = '{SALES_ORDER}', advance_voucher_no, NULL) AS sales_order",
        )
    )


def invoice_allocations(books: Books) -> DataFrame:
    """Return invoice allocations joined to their submitted entries, for all dates and payment types."""
    return get_all_invoice_allocations(books).join(
        hint_sort_merge_join(get_submitted_entries(books)), "entry"
    )


def get_all_order_allocations(books: Books) -> DataFrame:
    """Return each `amount` allocated from an `entry` to a `sales_order`, regardless of entry status."""
    return (
        books.table("allocations")
        .filter(f"reference_doctype = '{SALES_ORDER}'")
        .selectExpr(
            "parent AS entry",
            "reference_name AS sales_order",
            "allocated_amount AS amount",
        )
    )


def get_submitted_order_allocations(books: Books) -> DataFrame:
    """Return order allocations joined to their submitted entries."""
    return get_all_order_allocations(books).join(get_submitted_entries(books), "entry")


def sales_orders(books: Books) -> DataFrame:
    """Return every `sales_order` with its `customer` and `warehouse`. Orders have no status to filter on."""
    return books.table("sales_orders").selectExpr(
        "name AS sales_order", "customer", "set_warehouse AS warehouse"
    )


def with_cash_type(payments: DataFrame, books: Books) -> DataFrame:
    """Add `is_cash`, which is true if the payment mode has type Cash, regardless of its name."""
    cash_modes = (
        books.lookup("payment_modes")
        .filter(f"type = '{CASH}'")
        .selectExpr("name AS cash_mode")
    )
    return payments.join(cash_modes, F.expr("mode = cash_mode"), "left").selectExpr(
        "* EXCEPT (cash_mode)", "cash_mode IS NOT NULL AS is_cash"
    )


def partition_by_invoice(books: Books, *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and hash-partition them by `invoice` into `books.n_partitions` partitions.

    Per-invoice aggregations, joins and windows then need no further shuffle. By default, Spark sizes tasks by
    compressed bytes, which greatly underestimates memory use. Bucketed inputs keep their existing partitioning.
    """
    if books.n_buckets:
        return union_all(*[df.repartition(books.n_buckets, "invoice") for df in dfs])
    return union_all(*dfs).repartition(books.n_partitions, "invoice")


def left_join_payments(
    books: Books, invoices: DataFrame, payments: DataFrame
) -> DataFrame:
    """Left join invoices to `payments`, which should already be partitioned with `partition_by_invoice`.

    Invoices are the hash join's build side, bounded per task by `n_partitions`. Payments are streamed unsorted.
    """
    return (
        partition_by_invoice(books, invoices)
        .hint("shuffle_hash")
        .join(payments, "invoice", "left")
    )


def sum_by_mode(payments: DataFrame) -> DataFrame:
    """Return the payment count (`n_rows`) and total `amount` per invoice and mode."""
    return payments.groupBy("invoice", "mode").agg(
        F.expr("count(*) AS n_rows"), F.expr("sum(amount) AS amount")
    )


def sum_till_cash(books: Books) -> DataFrame:
    """Sum each invoice's own Cash-type till payments as `cash`, before change. Invoices with none are omitted."""
    cash_payments = with_cash_type(get_invoice_till_payments(books), books).filter(
        "is_cash"
    )
    return cash_payments.groupBy("invoice").agg(
        F.expr("coalesce(sum(amount), 0) AS cash")
    )


def sum_allocations_by_day(books: Books) -> DataFrame:
    """Sum the allocated `amount` per `invoice` and `entry_date`, excluding undated entries."""
    dated_allocations = invoice_allocations(books).filter("entry_date IS NOT NULL")
    return dated_allocations.groupBy("invoice", "entry_date").agg(
        F.expr("coalesce(sum(amount), 0) AS amount")
    )


def with_received(invoices: DataFrame, allocations: DataFrame) -> DataFrame:
    """Add `received`, the sum of each invoice's `allocations`, defaulting to 0."""
    totals = allocations.groupBy("invoice").agg(F.expr("sum(amount) AS received"))
    return invoices.join(totals, "invoice", "left").withColumn(
        "received", F.expr("coalesce(received, 0)")
    )


def prefilter_payments(books: Books, invoices: DataFrame) -> Books:
    """Return `books` with till payments, allocations and entries Bloom-filtered to those for `invoices`.

    Nearly all unrelated payments, and all non-invoice allocations, are dropped at scan time without a shuffle.
    `invoices` is read once, regardless of how many jobs read the payments. Bucketed books have already been
    shuffled and are returned unchanged.
    """
    if books.n_buckets:
        return books

    @cache
    def get_bloom_filter_and_count() -> tuple[DataFrame, int]:
        return build_bloom_filter_with_count(invoices.select("invoice"))

    def get_bloom_filter() -> DataFrame:
        return get_bloom_filter_and_count()[0]

    def filter_till_payments() -> DataFrame:
        return filter_bloom_matches(
            books.table("till_payments"), "parent", get_bloom_filter()
        )

    def filter_allocations() -> DataFrame:
        invoice_allocs = books.table("allocations").filter(
            f"reference_doctype = '{SALES_INVOICE}'"
        )
        return filter_bloom_matches(
            invoice_allocs, "reference_name", get_bloom_filter()
        )

    def filter_entries() -> DataFrame:
        return filter_bloom_matches(
            books.table("payment_entries"),
            "name",
            build_bloom_filter(filtered_books.table("allocations").select("parent")),
        )

    filtered_books = books.replacing(
        till_payments=filter_till_payments,
        allocations=filter_allocations,
        payment_entries=filter_entries,
    ).counting(lambda: get_bloom_filter_and_count()[1])
    return filtered_books
