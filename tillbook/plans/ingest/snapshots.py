"""Snapshot jobs for the accounting tables. The resulting `Snapshot(output)` can be the source for any job."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.frames import cast_to_schema, union_all
from tillbook.session import Result, run_concurrently, resolve_output_folder
from tillbook.sources.books import Books, Source, open_books
from tillbook.sources.origins import Folder, Origin
from tillbook.sources.ranged_copy import RangedCopy
from tillbook.sources.schemas import ACCOUNTING_TABLES, SourceError
from tillbook.sources.snapshot import Snapshot

CONTROL_SCHEMA = (
    "table_name string, n_rows bigint, n_distinct_rows bigint, n_null_cells bigint, "
    "amount_total decimal(28,2), first_date date, last_date date"
)

_CONTROL_AMOUNT_COLUMNS = {
    "invoices": "grand_total",
    "till_payments": "amount",
    "allocations": "allocated_amount",
}


def source_snapshot(
    spark: SparkSession,
    source: Source,
    file_format: str = "parquet",
    output: str | None = None,
) -> DataFrame:
    """Copy the eight accounting tables unchanged into a snapshot and return its control totals.

    Every table's schema is validated before anything is written. Invoices and payment entries
    are partitioned by posting month. A rerun atomically overwrites all eight tables.
    """
    books = _open_validated_books(spark, source, file_format)
    snapshot = Snapshot(resolve_output_folder(spark, output, "source_snapshot"))
    source_dfs = run_concurrently(
        spark, [partial(books.table, table) for table in ACCOUNTING_TABLES]
    )
    run_concurrently(
        spark,
        [
            partial(snapshot.stage, table, df)
            for table, df in zip(ACCOUNTING_TABLES, source_dfs)
        ],
    )
    snapshot.publish(spark)
    return compute_control_totals(open_books(spark, snapshot))


def database_extract(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    n_ranges: int = 16,
    max_passes: int = 20,
) -> DataFrame:
    """Extract a consistent snapshot of the eight tables from a live source and return its control totals.

    Each table is copied in `n_ranges` key ranges. Parallel connections do not share a transaction, so consistency
    is verified afterwards: if every range still matches the source, the copies represent the source as of the time
    the last one was made. Otherwise, only the changed ranges are copied again.

    Hot ranges (those that changed in an earlier pass) are verified first, right after being copied. The few ranges
    with active writes therefore only need to be stable for that short window, and may change again while the rest
    are verified. Using more ranges shortens the window. An interrupted extract resumes with the missing ranges.
    `source` is normally a `Database`.
    """
    origin = _open_validated_books(spark, source, "parquet").origin
    snapshot = Snapshot(resolve_output_folder(spark, output, "database_extract"))

    def for_each_table(action: Callable[[str], Result]) -> dict[str, Result]:
        results = run_concurrently(
            spark, [partial(action, table) for table in ACCOUNTING_TABLES]
        )
        return dict(zip(ACCOUNTING_TABLES, results))

    copies = for_each_table(
        lambda table: RangedCopy(
            spark, origin, table, f"{snapshot.path}/ranges/{table}", n_ranges
        )
    )
    stale_ranges = {table: copy.missing for table, copy in copies.items()}
    hot_ranges = {table: set() for table in copies}
    for _ in range(max_passes):
        for_each_table(lambda table: copies[table].copy(stale_ranges[table]))
        stale_ranges = for_each_table(
            lambda table: copies[table].moved(hot_ranges[table])
        )
        if not any(stale_ranges.values()):
            stale_ranges = for_each_table(
                lambda table: copies[table].moved(
                    copies[table].ranges - hot_ranges[table]
                )
            )
        if not any(stale_ranges.values()):
            for_each_table(lambda table: snapshot.stage(table, copies[table].read()))
            snapshot.publish(spark)
            return compute_control_totals(open_books(spark, snapshot))
        hot_ranges = {
            table: hot_ranges[table] | stale_ranges[table] for table in copies
        }
    stale_tables = ", ".join(table for table in stale_ranges if stale_ranges[table])
    raise SourceError(
        f"no consistent extract after {max_passes} passes; still changing: {stale_tables}"
    )


def compute_control_totals(books: Books) -> DataFrame:
    """Compute the row count, distinct row count, null count, total amount and date range per accounting table."""
    return cast_to_schema(
        union_all(
            *[_compute_table_totals(books, table) for table in ACCOUNTING_TABLES]
        ),
        CONTROL_SCHEMA,
    )


def _open_validated_books(
    spark: SparkSession, source: Source, file_format: str
) -> Books:
    is_path = not isinstance(source, Books | Origin)
    return open_books(
        spark, Folder(str(source), file_format, checked=True) if is_path else source
    )


def _compute_table_totals(books: Books, table: str) -> DataFrame:
    df = books.table(table)
    null_count_expr = " + ".join(f"int(`{name}` IS NULL)" for name in df.columns)
    agg_exprs = [
        f"'{table}' AS table_name",
        "coalesce(sum(copies), 0) AS n_rows",
        "count(*) AS n_distinct_rows",
        f"coalesce(sum(copies * ({null_count_expr})), 0) AS n_null_cells",
    ]
    if table in _CONTROL_AMOUNT_COLUMNS:
        agg_exprs.append(
            f"coalesce(sum(copies * {_CONTROL_AMOUNT_COLUMNS[table]}), 0) AS amount_total"
        )
    if "posting_date" in df.columns:
        agg_exprs += [
            "min(posting_date) AS first_date",
            "max(posting_date) AS last_date",
        ]
    return (
        df.groupBy(df.columns).agg(F.expr("count(*) AS copies")).selectExpr(*agg_exprs)
    )
