"""A persisted invoice table kept up to date from the change feed."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.changes import (
    IS_DELETE,
    get_latest_changes,
    filter_newer_changes,
)
from tillbook.operators.materialize import materialize
from tillbook.sources.schemas import table_ddl
from tillbook.sources.store import StoredTable

_SCHEMA = f"{table_ddl('invoices')}, last_change_id bigint, deleted boolean"


class InvoiceStore:
    """Invoices keyed by name, with the last applied change tracked in `last_change_id`.

    Deleted invoices are kept as tombstones, so that an older, late-arriving change cannot
    restore them. See `StoredTable.in_batch` for the behavior when `batch_id` is set.
    """

    def __init__(self, spark: SparkSession, path: str, batch_id: int | None = None):
        self._table = StoredTable(spark, path, _SCHEMA, key=["name"], batch_id=batch_id)

    def start_from(self, invoices_df: DataFrame) -> None:
        """Load the initial invoice snapshot, unless the store already exists."""
        self._table.start_from(
            invoices_df.selectExpr("*", "NULL AS last_change_id", "false AS deleted")
        )

    def read(self) -> DataFrame:
        return self._table.read().filter("NOT deleted").drop("deleted")

    def apply(self, changes_df: DataFrame) -> None:
        """Upsert each invoice's latest change if it is newer than the stored row."""
        latest_df = materialize(get_latest_changes(changes_df))
        applied_df = self._table.rows_for(latest_df).selectExpr(
            "name", "last_change_id AS change_id"
        )
        newer_df = filter_newer_changes(
            latest_df, applied_df.filter("change_id IS NOT NULL")
        )
        self._table.merge(
            newer_df.selectExpr(
                "*", "change_id AS last_change_id", f"{IS_DELETE} AS deleted"
            )
        )
