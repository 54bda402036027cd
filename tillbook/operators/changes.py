"""Apply the change data capture (CDC) feed to invoices and diff results by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.materialize import Sized
from tillbook.sources.schemas import INVOICE_COLUMNS

IS_DELETE = "op = 'delete'"


def get_latest_per_name(df: DataFrame, sequence_col: str) -> DataFrame:
    """Return the row with the highest `sequence_col` per `name`, using partial aggregation before the shuffle."""
    value_cols = ", ".join(column for column in df.columns if column != "name")
    latest = F.expr(f"max_by(struct({value_cols}), {sequence_col}) AS latest")
    return df.groupBy("name").agg(latest).selectExpr("name", "latest.*")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each invoice, regardless of duplicate or out-of-order delivery."""
    return get_latest_per_name(changes, "change_id")


def filter_newer_changes(
    latest_changes: DataFrame, applied_changes: DataFrame
) -> DataFrame:
    """Keep changes whose `change_id` is greater than the one already applied to their `name`, if any."""
    return (
        latest_changes.join(
            applied_changes.selectExpr("name", "change_id AS applied_id"),
            "name",
            "left",
        )
        .filter("applied_id IS NULL OR change_id > applied_id")
        .drop("applied_id")
    )


def get_upserted_invoices(changes: DataFrame) -> DataFrame:
    """Return the invoice rows to upsert. Every operation other than a delete is a full-row upsert."""
    return changes.filter(f"NOT {IS_DELETE}").selectExpr(*INVOICE_COLUMNS)


def apply_changes(invoices: DataFrame, latest_changes: Sized) -> DataFrame:
    """Apply the upserts and deletes from `get_latest_changes` to `invoices`."""
    unchanged = invoices.selectExpr(*INVOICE_COLUMNS).join(
        latest_changes.join_side, "name", "left_anti"
    )
    return unchanged.unionByName(get_upserted_invoices(latest_changes.rows))


def diff_by_key(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """The keys whose rows differ, with their other columns as the structs `old` and `new`.

    A side that lacks the key is null. Nulls inside the rows are equal.
    """
    value_struct = f"struct({', '.join(column for column in old_df.columns if column not in key_cols)})"
    return (
        old_df.selectExpr(*key_cols, f"{value_struct} AS old")
        .join(
            new_df.selectExpr(*key_cols, f"{value_struct} AS new"),
            list(key_cols),
            "full",
        )
        .filter("NOT old <=> new")
    )


def get_new_rows(diff_df: DataFrame) -> DataFrame:
    """Return the inserted and updated rows from a `diff_by_key` result."""
    return diff_df.filter("new IS NOT NULL").selectExpr("* EXCEPT (old, new)", "new.*")
