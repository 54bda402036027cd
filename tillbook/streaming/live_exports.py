"""Streaming ingestion of invoice exports from offline tills."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import sums_or_zero
from tillbook.operators.changes import get_latest_per_name
from tillbook.operators.export_lines import (
    parse_lines,
    filter_rejected_lines,
    filter_valid_lines,
)
from tillbook.operators.frames import union_all
from tillbook.operators.materialize import materialize
from tillbook.plans.ingest.offline_exports import (
    open_loaded_table,
    open_quarantine_table,
)
from tillbook.session import run_concurrently, resolve_output_folder
from tillbook.sources.books import Source, open_books
from tillbook.sources.store import StoredTable
from tillbook.streaming.runner import CATCH_UP, Pace, run_stream

FILE_RECEIPT_SCHEMA = (
    "source_file string, n_lines bigint, n_loaded bigint, n_superseded bigint, n_rejected bigint, "
    "loaded_total decimal(28,2)"
)


def stream_export_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert incoming offline invoices by name, quarantine invalid lines, and maintain a load receipt per file.

    When a later line supersedes a loaded one, the receipt for the earlier line's file is updated.
    """
    books = open_books(spark, source)
    folder = resolve_output_folder(spark, output, "stream_export_ingest")
    file_receipts_table = StoredTable(
        spark, f"{folder}/receipts", FILE_RECEIPT_SCHEMA, key=["source_file"]
    )
    tables = (
        open_loaded_table(spark, folder),
        open_quarantine_table(spark, folder),
        file_receipts_table,
    )

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        invoices_table, quarantine_table, receipts_table = (
            table.in_batch(batch_id) for table in tables
        )
        parsed_lines = parse_lines(lines)
        valid_lines = filter_valid_lines(parsed_lines).drop("payments")
        existing_invoices = materialize(invoices_table.rows_for(valid_lines))
        latest_invoices = materialize(
            get_latest_per_name(union_all(valid_lines, existing_invoices), "line_id")
        )
        run_concurrently(
            spark,
            [
                lambda: invoices_table.merge(latest_invoices),
                lambda: quarantine_table.merge(filter_rejected_lines(parsed_lines)),
                lambda: receipts_table.add(
                    _compute_receipt_deltas(
                        parsed_lines, existing_invoices, latest_invoices
                    )
                ),
            ],
        )

    run_stream(
        books.stream("invoice_exports", pace.files_per_batch),
        folder,
        ingest_batch,
        pace,
    )
    return file_receipts_table.read()


def _compute_receipt_deltas(
    parsed_lines: DataFrame, existing_invoices: DataFrame, latest_invoices: DataFrame
) -> DataFrame:
    return (
        union_all(
            parsed_lines.selectExpr(
                "source_file", "1 AS n_lines", "int(reason IS NOT NULL) AS n_rejected"
            ),
            existing_invoices.selectExpr(
                "source_file", "-1 AS n_loaded", "-grand_total AS loaded_total"
            ),
            latest_invoices.selectExpr(
                "source_file", "1 AS n_loaded", "grand_total AS loaded_total"
            ),
        )
        .groupBy("source_file")
        .agg(*sums_or_zero("n_lines", "n_loaded", "n_rejected", "loaded_total"))
        .selectExpr("*", "n_lines - n_loaded - n_rejected AS n_superseded")
    )
