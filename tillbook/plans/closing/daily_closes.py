"""Daily close storage, shared by the close, restatement and streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.changes import (
    apply_changes,
    diff_by_key,
    get_latest_changes,
    filter_newer_changes,
)
from tillbook.operators.closes import (
    CLOSE_KEY,
    CLOSE_SCHEMA,
    FetchFn,
    compute_close_deltas,
    compute_period_closes,
    apply_close_deltas,
)
from tillbook.operators.frames import cast_to_schema
from tillbook.operators.materialize import (
    Sized,
    filter_by_keys,
    materialize_with_metrics,
    materialize_with_size,
)
from tillbook.periods import DateLike, Period
from tillbook.session import resolve_output_folder
from tillbook.sources.books import Books, Source, open_books
from tillbook.sources.schemas import table_ddl
from tillbook.sources.store import StoredTable


def daily_close(
    spark: SparkSession,
    source: Source,
    from_date: DateLike | None = None,
    to_date: DateLike | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute and store the cash, card, VAT and grand totals for each branch and business day.

    A close summarizes a single day's ledger. Closes may not sum to the ledger for a longer period: an invoice
    posted exactly at the cutoff counts on two days, and an advance can be open on one day and applied on another.

    If dates are given, only those days are recomputed and only their partitions are overwritten. Changes from
    earlier restatements of the closes in `output` are preserved. Returns the full stored table.
    """
    store = DailyCloseStore(
        open_books(spark, source), resolve_output_folder(spark, output, "daily_close")
    )
    store.close(Period.of(from_date, to_date) if from_date or to_date else None)
    return store.read()


def daily_close_restatement(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the change feed to the stored closes and return each close that was added, removed or restated.

    Only changed invoices and those that share an advance with them are recomputed. If no closes are stored
    yet, the table is first initialized with the pre-change closes. A rerun has nothing left to restate.
    """
    books = open_books(spark, source)
    store = DailyCloseStore(
        books, resolve_output_folder(spark, output, "daily_close_restatement")
    )
    store.complete()
    diff_df = store.restate(
        books.table("invoice_changes"),
        lambda table, column, keys: filter_by_keys(books.table(table), column, keys),
    )
    metric_columns = {"cash": "total_cash", "card": "total_card", "total": "total"}
    metric_exprs = {
        f"{side}_{name}": f"{side}.{column}"
        for name, column in metric_columns.items()
        for side in ("old", "new")
    }
    return cast_to_schema(
        diff_df.selectExpr(
            *CLOSE_KEY,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'restated' END AS action",
            *[f"{expr} AS {name}" for name, expr in metric_exprs.items()],
        ),
        "branch string, business_date date, action string, "
        + ", ".join(f"{name} decimal(28,2)" for name in metric_exprs),
    )


class DailyCloseStore:
    """Manages the date-partitioned `closes` table and the `latest_changes` table of applied invoice changes.

    The closes always reflect the books with these changes applied. Each version of the closes records the matching
    version of the changes, so a failure between the two writes cannot lose or double-count a change.
    """

    def __init__(self, books: Books, folder: str):
        self._books = books
        schema = f"{CLOSE_SCHEMA}, n_lines bigint"
        self._closes = StoredTable(
            books.spark, f"{folder}/closes", schema, partition_by=["business_date"]
        )
        self._changes = StoredTable(
            books.spark,
            f"{folder}/latest_changes",
            table_ddl("invoice_changes"),
            ["name"],
        )

    def read(self) -> DataFrame:
        return cast_to_schema(self._closes.read(), CLOSE_SCHEMA)

    def close(self, period: Period | None) -> None:
        """Compute and store the closes for `period`, or for all days if it is None."""
        books, state = self._books, self._state()
        if state["changes_version"]:
            changes = materialize_with_size(
                self._changes.read(state["changes_version"])
            )
            books = books.replacing(
                invoices=apply_changes(books.table("invoices"), changes)
            )
        closes = self._one_file_per_day(compute_period_closes(books, period))
        if period:
            self._closes.replace_partitions(closes, period.dates, **state)
        else:
            self._closes.replace(closes, **state | {"has_all_days": True})

    def complete(self) -> None:
        """Backfill the closes for all days if needed. This is required before applying incremental updates."""
        if not self._state()["has_all_days"]:
            self.close(None)

    def restate(self, changes: DataFrame, fetch: FetchFn) -> DataFrame:
        """Update the closes with any `changes` not yet applied and return the diff (see `diff_by_key`)."""
        state = self._state()
        version = state["changes_version"]

        def fetch_current(table: str, column: str, keys: Sized) -> DataFrame:
            df = fetch(table, column, keys)
            if table == "invoices" and version:
                return apply_changes(
                    df,
                    materialize_with_size(
                        self._changes.rows_for(keys.named("name"), version)
                    ),
                )
            return df

        new_changes = materialize_with_size(
            filter_newer_changes(
                get_latest_changes(changes), self._changes.rows_for(changes, version)
            )
        )
        deltas = compute_close_deltas(self._books, new_changes, fetch_current)
        deltas, metrics = materialize_with_metrics(
            deltas, dates="concat_ws(' ', collect_set(string(business_date)))"
        )
        affected_dates = metrics["dates"].split()
        before_df = self._closes.read_partitions(affected_dates)
        self._changes.merge(new_changes.rows, onto=version)
        self._closes.replace_partitions(
            self._one_file_per_day(
                apply_close_deltas(before_df, deltas, self._books.rules)
            ),
            affected_dates,
            **state | {"changes_version": self._changes.versions.latest()},
        )
        after_df = self._closes.read_partitions(affected_dates)
        return diff_by_key(
            cast_to_schema(before_df, CLOSE_SCHEMA),
            cast_to_schema(after_df, CLOSE_SCHEMA),
            CLOSE_KEY,
        )

    def _state(self) -> dict:
        metadata = self._closes.versions.current()
        return {
            "changes_version": metadata.get("changes_version", 0),
            "has_all_days": metadata.get("has_all_days", False),
        }

    def _one_file_per_day(self, closes: DataFrame) -> DataFrame:
        return closes.repartition(
            self._books.spark.sparkContext.defaultParallelism, "business_date"
        )
