"""Change feed processing for new, edited, cancelled and deleted invoices."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.changes import IS_DELETE
from tillbook.operators.frames import union_all
from tillbook.operators.materialize import broadcast_if_small, materialize
from tillbook.operators.ordered import with_previous_non_null, with_running_totals
from tillbook.session import resolve_output_folder
from tillbook.sources.books import Source, open_books
from tillbook.sources.invoice_store import InvoiceStore
from tillbook.sources.schemas import INVOICE_COLUMNS
from tillbook.sources.store import StoredTable

HISTORY_SCHEMA = (
    "name string, version int, change_id bigint, deleted boolean, customer string, pos_profile string, "
    "posting_date date, docstatus int, grand_total decimal(18,2), valid_from timestamp_ntz, "
    "valid_to timestamp_ntz, is_current boolean"
)

# Columns compared to detect a change between two versions of an invoice.
_CONTENT_STRUCT = f"struct({', '.join(name for name in INVOICE_COLUMNS if name not in ('name', 'modified'))})"


def invoice_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored invoice table and return that table.

    The first run initializes the table from the source invoices. After that, merges write only changed rows.
    Each merge is atomic and idempotent, so it is safe to rerun or to retry after a failure.
    """
    books = open_books(spark, source)
    store = InvoiceStore(
        spark, f"{resolve_output_folder(spark, output, 'invoice_upsert')}/invoices"
    )
    store.start_from(books.table("invoices"))
    store.apply(books.table("invoice_changes"))
    return store.read()


def invoice_version_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Store every invoice version with its validity period (SCD Type 2), so that past reports can be audited.

    Changes that only update `modified`, duplicate changes and deletes of unknown invoices do not create
    a version. A rerun overwrites the history.
    """
    books = open_books(spark, source)
    folder = resolve_output_folder(spark, output, "invoice_version_history")
    table = StoredTable(spark, f"{folder}/history", HISTORY_SCHEMA)
    table.replace(
        build_invoice_history(books.table("invoices"), books.table("invoice_changes"))
    )
    return table.read()


def build_invoice_history(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Build one row per invoice version. Only invoices with changes are sorted; the rest bypass the sort."""
    changed_names = broadcast_if_small(changes.select("name").distinct())
    initial_states = invoices.selectExpr(
        "name", "modified AS valid_from", f"{_CONTENT_STRUCT} AS content"
    )
    states = union_all(
        materialize(initial_states.join(changed_names, "name", "left_semi")),
        changes.selectExpr(
            "name",
            "change_id",
            "modified AS valid_from",
            f"if({IS_DELETE}, NULL, {_CONTENT_STRUCT}) AS content",
        ).distinct(),
    )
    # The previous content is null for an invoice's first state, so a leading delete is filtered out too.
    changed_states = (
        with_previous_non_null(
            states, ["name"], ["change_id"], previous="struct(content)"
        )
        .filter("NOT content <=> previous.content")
        .drop("previous")
    )
    versions = with_running_totals(changed_states, ["name"], ["change_id"], version="1")
    end_times = versions.selectExpr(
        "name",
        "version - 1 AS version",
        "valid_from AS valid_to",
        "true AS is_replaced",
    )
    return union_all(
        versions.join(end_times, ["name", "version"], "left"),
        initial_states.join(changed_names, "name", "left_anti").selectExpr(
            "*", "1 AS version"
        ),
    ).selectExpr(
        "*",
        "content.*",
        "content IS NULL AS deleted",
        "is_replaced IS NULL AS is_current",
    )
