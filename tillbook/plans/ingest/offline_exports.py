"""Ingestion of invoice export lines from offline tills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.changes import get_latest_per_name
from tillbook.operators.export_lines import (
    EXPORTED_COLUMNS,
    LOADED_SCHEMA,
    QUARANTINE_SCHEMA,
    TILL_ROW_SCHEMA,
    explode_till_payments,
    parse_lines,
    filter_rejected_lines,
    filter_valid_lines,
)
from tillbook.operators.frames import cast_to_schema, union_all
from tillbook.session import resolve_output_folder
from tillbook.sources.books import Source, open_books
from tillbook.sources.schemas import to_ddl
from tillbook.sources.store import StoredTable


def invoice_export_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the latest valid line for each offline invoice and quarantine invalid lines.

    Overwrites the `offline_invoices` and `quarantine` tables. Returns every input line with its `status`:
    'loaded', 'superseded' or the rejection reason.
    """
    folder = resolve_output_folder(spark, output, "invoice_export_ingest")
    parsed_lines = parse_lines(open_books(spark, source).table("invoice_exports"))
    valid_lines = filter_valid_lines(parsed_lines).drop("payments")
    rejected_lines = filter_rejected_lines(parsed_lines)
    loaded_table = open_loaded_table(spark, folder)
    loaded_table.replace(get_latest_per_name(valid_lines, "line_id"))
    open_quarantine_table(spark, folder).replace(rejected_lines)

    line_statuses = union_all(
        valid_lines.join(
            loaded_table.read().selectExpr("line_id", "'loaded' AS status"),
            "line_id",
            "left",
        ),
        rejected_lines.selectExpr("line_id", "reason AS status"),
    ).withColumn("status", F.expr("coalesce(status, 'superseded')"))
    return cast_to_schema(
        line_statuses, f"line_id bigint, status string, {to_ddl(EXPORTED_COLUMNS)}"
    )


def export_till_rows(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Explode the payments nested in offline invoices and store them as till payment rows.

    Only the latest valid line per invoice is used, so resending an invoice replaces all its earlier payments.
    """
    parsed_lines = parse_lines(open_books(spark, source).table("invoice_exports"))
    latest_lines = get_latest_per_name(
        filter_valid_lines(parsed_lines).select("name", "line_id", "payments"),
        "line_id",
    )
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output, 'export_till_rows')}/till_rows",
        TILL_ROW_SCHEMA,
    )
    table.replace(explode_till_payments(latest_lines))
    return table.read()


def open_loaded_table(spark: SparkSession, folder: str) -> StoredTable:
    """Open the table of loaded invoices in `folder`. Each invoice records the ID of its source line."""
    return StoredTable(spark, f"{folder}/offline_invoices", LOADED_SCHEMA, key=["name"])


def open_quarantine_table(spark: SparkSession, folder: str) -> StoredTable:
    """Open the table of rejected lines in `folder`."""
    return StoredTable(
        spark, f"{folder}/quarantine", QUARANTINE_SCHEMA, key=["line_id"]
    )
