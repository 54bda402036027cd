"""Incremental refresh of the stored invoice register."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.changes import (
    diff_by_key,
    get_latest_changes,
    get_new_rows,
    get_upserted_invoices,
)
from tillbook.operators.materialize import materialize
from tillbook.operators.payments import prefilter_payments
from tillbook.operators.registers import RegisterLayout, build_register_rows
from tillbook.operators.scope import build_pooled_scope
from tillbook.periods import PERIOD_END, PERIOD_START, DateLike, Period
from tillbook.session import resolve_output_folder
from tillbook.sources.books import Books, Source, open_books
from tillbook.sources.store import StoredTable


def register_refresh(
    spark: SparkSession,
    source: Source,
    from_date: DateLike | None = PERIOD_START,
    to_date: DateLike | None = PERIOD_END,
    output: str | None = None,
) -> DataFrame:
    """Refresh the stored register from the change feed and return each insert, update and delete.

    Only changed invoices are computed and written. Each returned row holds the new values, or the old values for a
    delete. If no register is stored yet, it is first initialized from the pre-change invoices. Refreshing again
    with the same changes is a no-op. Every refresh of a given register must use the same date range.
    """
    books = open_books(spark, source)
    period = Period.if_given(from_date, to_date)
    folder = resolve_output_folder(spark, output, "register_refresh")
    table = StoredTable(
        spark, f"{folder}/register", RegisterLayout(books.rules).schema, key=["invoice"]
    )
    if not table.exists():
        table.replace(_build_register(books, period))

    latest_changes = materialize(get_latest_changes(books.table("invoice_changes")))
    changed_keys = latest_changes.selectExpr("name AS invoice")
    refreshed_df = _build_register(
        prefilter_payments(books, changed_keys).replacing(
            invoices=get_upserted_invoices(latest_changes)
        ),
        period,
    )
    diff_df = materialize(
        diff_by_key(table.rows_for(changed_keys), refreshed_df, ["invoice"])
    )
    table.merge(get_new_rows(diff_df), clearing=diff_df)
    return diff_df.selectExpr(
        "invoice",
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS action",
        "coalesce(new, old) AS shown",
    ).selectExpr("invoice", "action", "shown.*")


def _build_register(books: Books, period: Period | None) -> DataFrame:
    return RegisterLayout(books.rules).present(
        build_register_rows(build_pooled_scope(books, period, None, None))
    )
