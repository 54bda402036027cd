"""Streaming jobs over the invoice change feed, which contains duplicate and out-of-order records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import sums_or_zero
from tillbook.operators.changes import IS_DELETE
from tillbook.operators.closes import LOOKUP_KEYS
from tillbook.operators.frames import exprs, cast_to_schema
from tillbook.operators.invoices import get_submitted_sales
from tillbook.operators.materialize import Sized, materialize_with_size
from tillbook.operators.payments import sum_till_cash
from tillbook.plans.closing.daily_closes import DailyCloseStore
from tillbook.session import run_concurrently, resolve_output_folder
from tillbook.sources.books import Source, open_books
from tillbook.sources.invoice_store import InvoiceStore
from tillbook.sources.schemas import CANCELLED, table_ddl
from tillbook.sources.store import StoredTable
from tillbook.streaming.runner import CATCH_UP, Pace, run_stream

ALERT_SCHEMA = (
    "invoice string, pos_profile string, cash_amount decimal(28,2), change_id bigint, reason string, "
    "voided_at timestamp_ntz"
)

_WATCHED_SCHEMA = "invoice string, pos_profile string, cash_amount decimal(28,2)"


def stream_invoice_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Apply the change feed to the stored invoice table and return control totals per branch, date and status."""
    books = open_books(spark, source)
    folder = resolve_output_folder(spark, output, "stream_invoice_upsert")
    store = InvoiceStore(spark, f"{folder}/invoices")
    store.start_from(books.table("invoices"))

    def apply_changes(changes: DataFrame, batch_id: int) -> None:
        InvoiceStore(spark, f"{folder}/invoices", batch_id).apply(changes)

    run_stream(
        books.stream("invoice_changes", pace.files_per_batch),
        folder,
        apply_changes,
        pace,
    )
    totals = (
        store.read()
        .groupBy("pos_profile", "posting_date", "docstatus")
        .agg(
            *exprs("count(*) AS n_invoices", "count(last_change_id) AS n_changed"),
            *sums_or_zero("grand_total"),
        )
    )
    return cast_to_schema(
        totals,
        "pos_profile string, posting_date date, docstatus int, n_invoices bigint, n_changed bigint, "
        "grand_total decimal(28,2)",
    )


def stream_daily_close(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Incrementally restate the stored daily closes as invoices are added, moved and cancelled.

    Starts from the closes that `daily_close` or `daily_close_restatement` wrote to `output`, or initializes them.
    Each batch applies the deltas from its invoices and overwrites the affected date partitions.
    The other tables must be static: the first run snapshots them by key so each batch reads only the rows it needs.
    """
    books = open_books(spark, source)
    folder = resolve_output_folder(spark, output, "stream_daily_close")
    close_store = DailyCloseStore(books, folder)
    lookups = {
        (table, column): StoredTable(
            spark, f"{folder}/lookups/{table}_by_{column}", table_ddl(table), [column]
        )
        for table, column in LOOKUP_KEYS
    }
    init_tasks = [
        partial(lookup.start_from, books.table(table))
        for (table, _), lookup in lookups.items()
    ]
    run_concurrently(spark, [close_store.complete, *init_tasks])

    def lookup_rows(table: str, column: str, keys: Sized) -> DataFrame:
        return lookups[table, column].rows_for(keys.named(column))

    changes = books.stream("invoice_changes", pace.files_per_batch)
    run_stream(
        changes, folder, lambda batch, _: close_store.restate(batch, lookup_rows), pace
    )
    return close_store.read()


def stream_cancellation_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Raise one alert per sale that was paid in cash and then cancelled or deleted, even if later restored.

    The alert references the earliest such change by `change_id`, and is updated if an earlier one arrives late.
    The first run snapshots cash sales keyed by invoice, so each batch reads only the sales it voids.
    """
    books = open_books(spark, source)
    folder = resolve_output_folder(spark, output, "stream_cancellation_alerts")
    table = StoredTable(spark, f"{folder}/alerts", ALERT_SCHEMA, key=["invoice"])
    cash_sales_table = StoredTable(
        spark, f"{folder}/watched", _WATCHED_SCHEMA, key=["invoice"]
    )
    cash_payments = (
        sum_till_cash(books).filter("cash > 0").withColumnRenamed("cash", "cash_amount")
    )
    cash_sales_table.start_from(
        get_submitted_sales(books).join(cash_payments, "invoice")
    )
    void_events = (
        books.stream("invoice_changes", pace.files_per_batch)
        .filter(f"{IS_DELETE} OR docstatus = {CANCELLED}")
        .selectExpr(
            "name AS invoice",
            "change_id",
            f"if({IS_DELETE}, 'deleted', 'cancelled') AS reason",
            "modified AS voided_at",
        )
    )

    def upsert_alerts(batch: DataFrame, batch_id: int) -> None:
        alerts_table = table.in_batch(batch_id)
        earliest_voids = materialize_with_size(
            batch.groupBy("invoice")
            .agg(F.expr("min(struct(change_id, reason, voided_at)) AS first"))
            .selectExpr("invoice", "first.*")
        )
        existing_alerts = alerts_table.rows_for(earliest_voids).selectExpr(
            "invoice", "change_id AS raised_for"
        )
        alerts_table.merge(
            cash_sales_table.rows_for(earliest_voids)
            .join(earliest_voids.join_side, "invoice")
            .join(existing_alerts, "invoice", "left")
            .filter("raised_for IS NULL OR change_id < raised_for")
        )

    run_stream(void_events, folder, upsert_alerts, pace)
    return table.read()
