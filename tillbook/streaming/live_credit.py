"""Outstanding credit per customer, updated incrementally from a stream of payment allocations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.frames import exprs
from tillbook.operators.invoices import get_submitted_sales
from tillbook.operators.materialize import materialize, materialize_with_size
from tillbook.operators.payments import (
    get_all_invoice_allocations,
    get_submitted_entries,
)
from tillbook.session import run_concurrently, resolve_output_folder
from tillbook.sources.books import Source, open_books
from tillbook.sources.store import StoredTable
from tillbook.streaming.runner import CATCH_UP, Pace, run_stream

BALANCE_SCHEMA = (
    "customer string, credit decimal(28,2), received decimal(28,2), n_open bigint, open_amount decimal(28,2), "
    "overpaid decimal(28,2)"
)

_SALE_SCHEMA = (
    "invoice string, customer string, credit decimal(28,2), received decimal(28,2)"
)


def stream_credit_balances(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Update each customer's credit, receipts, open amount and overpayments as allocations arrive.

    Open and overpaid amounts are computed per sale, so the first run snapshots credit sales keyed by invoice,
    along with the submitted payment entries. Each batch looks up only the sales it pays and applies the
    resulting deltas to the customer balances.
    """
    books = open_books(spark, source)
    folder = resolve_output_folder(spark, output, "stream_credit_balances")
    balances_table = StoredTable(
        spark, f"{folder}/balances", BALANCE_SCHEMA, key=["customer"]
    )
    sales_table = StoredTable(
        spark, f"{folder}/credit_sales", _SALE_SCHEMA, key=["invoice"]
    )
    entries_table = StoredTable(
        spark, f"{folder}/submitted_entries", "entry string", key=["entry"]
    )
    unpaid_sales = (
        get_submitted_sales(books)
        .filter("credit > 0")
        .selectExpr("*", "0 AS received", "1 AS sign")
    )
    initial_loads = [
        (balances_table, _sum_signed_balances(unpaid_sales)),
        (sales_table, unpaid_sales),
        (entries_table, get_submitted_entries(books)),
    ]
    run_concurrently(
        spark, [partial(table.start_from, rows) for table, rows in initial_loads]
    )

    def apply_allocations(batch: DataFrame, batch_id: int) -> None:
        batch_sales_table = sales_table.in_batch(batch_id)
        allocations = get_all_invoice_allocations(books.replacing(allocations=batch))
        allocation_totals = materialize_with_size(
            allocations.join(materialize(entries_table.rows_for(allocations)), "entry")
            .groupBy("invoice")
            .agg(F.expr("coalesce(sum(amount), 0) AS arrived"))
        )
        updated_sales = materialize(
            batch_sales_table.rows_for(allocation_totals)
            .join(allocation_totals.join_side, "invoice")
            .selectExpr(
                "invoice",
                "customer",
                "credit",
                "received AS before",
                "received + arrived AS received",
            )
        )
        signed_sales = updated_sales.selectExpr(
            "customer",
            "credit",
            "explode(map(-1, before, 1, received)) AS (sign, received)",
        )
        run_concurrently(
            spark,
            [
                lambda: batch_sales_table.merge(updated_sales),
                lambda: balances_table.in_batch(batch_id).add(
                    _sum_signed_balances(signed_sales)
                ),
            ],
        )

    run_stream(
        books.stream("allocations", pace.files_per_batch),
        folder,
        apply_allocations,
        pace,
    )
    return balances_table.read()


def _sum_signed_balances(sales: DataFrame) -> DataFrame:
    """Aggregate balances per customer, adding sales with `sign` 1 and subtracting those with `sign` -1."""
    return sales.groupBy("customer").agg(
        *exprs(
            "sum(sign * credit) AS credit",
            "sum(sign * received) AS received",
            "sum(if(credit > received, sign, 0)) AS n_open",
            "sum(sign * greatest(credit - received, 0)) AS open_amount",
            "sum(sign * greatest(received - credit, 0)) AS overpaid",
        )
    )
