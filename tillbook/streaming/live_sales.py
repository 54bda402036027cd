"""Streaming sales aggregations over invoices and till payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import sum_or_zero, sums_or_zero
from tillbook.functions.text import invoice_series
from tillbook.operators.frames import exprs, union_all
from tillbook.operators.invoices import (
    submitted_invoices,
    with_posting_timestamp,
    with_channel,
)
from tillbook.operators.materialize import materialize
from tillbook.operators.payments import get_invoice_till_payments
from tillbook.session import run_concurrently, resolve_output_folder
from tillbook.sources.books import Source, open_books
from tillbook.sources.store import StoredTable
from tillbook.streaming.runner import CATCH_UP, Pace, run_aggregate, run_stream

DAY_SALES_SCHEMA = (
    "pos_profile string, business_date date, channel string, n_invoices bigint, sales_total decimal(28,2), "
    "returns_total decimal(28,2)"
)
TENDER_TOTALS_SCHEMA = "pos_profile string, hour_start timestamp_ntz, mode_of_payment string, n_rows bigint, amount decimal(28,2)"
SHIFT_SCHEMA = (
    "series string, started_at timestamp_ntz, ended_at timestamp_ntz, n_invoices bigint, "
    "grand_total decimal(28,2)"
)

_INVOICE_HOUR_SCHEMA = "invoice string, pos_profile string, hour_start timestamp_ntz"
_PENDING_PAYMENT_SCHEMA = (
    "invoice string, mode_of_payment string, n_rows bigint, amount decimal(28,2)"
)


def stream_business_day_sales(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Update sales and returns totals per branch, business day and channel as invoices arrive."""
    books = open_books(spark, source)
    folder = resolve_output_folder(spark, output, "stream_business_day_sales")
    table = StoredTable(
        spark,
        f"{folder}/totals",
        DAY_SALES_SCHEMA,
        key=["pos_profile", "business_date", "channel"],
    )
    streaming_books = books.streaming("invoices", files_per_batch=pace.files_per_batch)
    totals = (
        with_channel(
            with_posting_timestamp(submitted_invoices(streaming_books), books.rules),
            books.rules,
        )
        .groupBy(*table.key)
        .agg(
            F.expr("count(*) AS n_invoices"),
            sum_or_zero("total", where="NOT is_return").alias("sales_total"),
            sum_or_zero("abs(total)", where="is_return").alias("returns_total"),
        )
    )
    run_aggregate(totals, folder, table, pace)
    return table.read()


def stream_tender_totals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Update hourly payment totals per branch and payment mode from separate invoice and till payment streams.

    Either side can be arbitrarily late, so a stream-stream join would keep every row of both in state
    indefinitely. Instead, each invoice's branch and hour are stored in a narrow lookup table, and unmatched
    payments are aggregated per invoice and mode and buffered only until their invoice arrives.
    """
    books = open_books(spark, source)
    folder = resolve_output_folder(spark, output, "stream_tender_totals")
    tables = (
        StoredTable(
            spark,
            f"{folder}/totals",
            TENDER_TOTALS_SCHEMA,
            ["pos_profile", "hour_start", "mode_of_payment"],
        ),
        StoredTable(
            spark, f"{folder}/invoice_hours", _INVOICE_HOUR_SCHEMA, ["invoice"]
        ),
        StoredTable(spark, f"{folder}/waiting", _PENDING_PAYMENT_SCHEMA, ["invoice"]),
    )
    streaming_books = books.streaming(
        "invoices", "till_payments", files_per_batch=pace.files_per_batch
    )
    events = union_all(
        with_posting_timestamp(
            submitted_invoices(streaming_books), books.rules
        ).selectExpr(
            "invoice",
            "pos_profile",
            "CAST(posting_date AS timestamp_ntz) + make_dt_interval(0, hour(posted_at)) AS hour_start",
        ),
        get_invoice_till_payments(streaming_books)
        .filter("invoice IS NOT NULL")
        .withColumnRenamed("mode", "mode_of_payment"),
    )

    def match_payments(batch: DataFrame, batch_id: int) -> None:
        totals_table, invoice_hours_table, pending_table = (
            table.in_batch(batch_id) for table in tables
        )
        batch = materialize(
            batch.groupBy(
                "invoice", "pos_profile", "hour_start", "mode_of_payment"
            ).agg(F.expr("count(*) AS n_rows"), *sums_or_zero("amount"))
        )
        new_invoices = batch.filter("hour_start IS NOT NULL").select(
            "invoice", "pos_profile", "hour_start"
        )
        new_payments = batch.filter("hour_start IS NULL").drop(
            "pos_profile", "hour_start"
        )
        pending_payments = pending_table.rows_for(batch)
        known_invoices = union_all(
            new_invoices, invoice_hours_table.rows_for(new_payments)
        )
        payments = materialize(
            union_all(new_payments, pending_payments).join(
                known_invoices, "invoice", "left"
            )
        )
        sum_exprs = sums_or_zero("n_rows", "amount")
        matched_totals = (
            payments.filter("hour_start IS NOT NULL")
            .groupBy(*totals_table.key)
            .agg(*sum_exprs)
        )
        unmatched_totals = (
            payments.filter("hour_start IS NULL")
            .groupBy("invoice", "mode_of_payment")
            .agg(*sum_exprs)
        )
        run_concurrently(
            spark,
            [
                lambda: invoice_hours_table.merge(new_invoices),
                lambda: pending_table.merge(
                    unmatched_totals, clearing=pending_payments
                ),
                lambda: totals_table.add(matched_totals),
            ],
        )

    run_stream(events, folder, match_payments, pace)
    return tables[0].read()


def stream_till_shifts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
    pause_minutes: int = 90,
) -> DataFrame:
    """Sessionize each till's invoices into trading shifts, splitting on gaps longer than `pause_minutes`.

    A late invoice can extend a stored shift or merge two. Each batch is pre-aggregated into tumbling windows of
    `pause_minutes`, which cannot span two shifts, so even the busiest till produces only a few rows per day.
    """
    books = open_books(spark, source)
    folder = resolve_output_folder(spark, output, "stream_till_shifts")
    table = StoredTable(
        spark, f"{folder}/shifts", SHIFT_SCHEMA, key=["series", "started_at"]
    )
    max_gap = f"INTERVAL {pause_minutes:d} MINUTE"
    streaming_books = books.streaming("invoices", files_per_batch=pace.files_per_batch)
    invoices = with_posting_timestamp(
        submitted_invoices(streaming_books), books.rules
    ).select(invoice_series("invoice").alias("series"), "posted_at", "total")

    def update_shifts(batch: DataFrame, batch_id: int) -> None:
        shifts_table = table.in_batch(batch_id)
        window_totals = materialize(
            batch.groupBy(
                "series",
                F.expr(
                    f"(posted_at - TIMESTAMP_NTZ '0001-01-01') div {max_gap} AS slot"
                ),
            ).agg(
                *exprs(
                    "min(posted_at) AS started_at",
                    "max(posted_at) AS ended_at",
                    "count(*) AS n_invoices",
                    "sum(total) AS grand_total",
                )
            )
        )
        lookback_bounds = window_totals.groupBy("series").agg(
            F.expr(f"min(started_at) - {max_gap} AS reaches_back_to")
        )
        candidate_shifts = (
            shifts_table.read()
            .join(lookback_bounds, "series")
            .filter("ended_at >= reaches_back_to")
        )
        shifts_table.merge(
            _merge_intervals(union_all(window_totals, candidate_shifts), max_gap),
            clearing=candidate_shifts,
        )

    run_stream(invoices, folder, update_shifts, pace)
    return table.read()


def _merge_intervals(intervals: DataFrame, max_gap: str) -> DataFrame:
    """Merge time intervals within each series that overlap or are at most `max_gap` apart."""
    window_spec = "PARTITION BY series ORDER BY started_at, ended_at"
    return (
        intervals.selectExpr(
            "*",
            f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until",
        )
        .selectExpr(
            "*",
            f"count_if(started_at > busy_until + {max_gap}) OVER ({window_spec}) AS shift",
        )
        .groupBy("series", "shift")
        .agg(
            *exprs("min(started_at) AS started_at", "max(ended_at) AS ended_at"),
            *sums_or_zero("n_invoices", "grand_total"),
        )
    )
