"""Calendar-day and business-day invoice registers for accounting, with footer totals and CSV export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.business_time import has_valid_timestamp, posting_timestamp
from tillbook.functions.money import sums_or_zero
from tillbook.functions.text import safe_folder_name
from tillbook.operators.frames import exprs, single_row_df, cast_to_schema, union_all
from tillbook.operators.materialize import materialize_with_metrics
from tillbook.operators.presentation import with_labels_as_names
from tillbook.operators.registers import (
    RegisterLayout,
    build_branch_register_rows,
    build_register_rows,
)
from tillbook.operators.scope import BranchNames, build_pooled_scope
from tillbook.periods import PERIOD_END, PERIOD_START, DateLike, Period
from tillbook.session import resolve_output_folder
from tillbook.sources.books import Books, Source, open_books
from tillbook.sources.csv_folders import publish_csv, read_csv
from tillbook.sources.store import StoredTable


def invoice_register(
    spark: SparkSession,
    source: Source,
    from_date: DateLike | None = None,
    to_date: DateLike | None = None,
    branches: BranchNames = None,
    output: str | None = None,
) -> DataFrame:
    """Return invoices by calendar date, newest first, with amounts split into walk-in, home and platform columns.

    The date filter applies only if both dates are given. `branches` is a list or comma-separated string and
    defaults to all branches. The sum of each money column is written to the `footer` table under `output`.
    """
    books = open_books(spark, source)
    rows = _build_calendar_day_rows(books, from_date, to_date, branches)
    folder = resolve_output_folder(spark, output, "invoice_register")
    return _publish_register(
        rows, RegisterLayout(books.rules), ["posting_date", "invoice"], folder
    )


def branch_invoice_register(
    spark: SparkSession,
    source: Source,
    from_date: DateLike | None = None,
    to_date: DateLike | None = None,
    branches: BranchNames = None,
    output: str | None = None,
) -> DataFrame:
    """Return invoices by business day, newest first, using branch-specific modes, payment entries and home credit.

    Takes the same arguments as `invoice_register`.
    """
    books = open_books(spark, source)
    rows = build_business_day_rows(books, from_date, to_date, branches)
    rows = rows.withColumn(
        "posted_at", F.when(has_valid_timestamp(), posting_timestamp())
    )
    folder = resolve_output_folder(spark, output, "branch_invoice_register")
    return _publish_register(
        rows,
        RegisterLayout(books.rules, with_credit=True),
        ["posted_at", "invoice"],
        folder,
    )


def invoice_register_footer(
    spark: SparkSession,
    source: Source,
    from_date: DateLike | None = None,
    to_date: DateLike | None = None,
    branches: BranchNames = None,
) -> DataFrame:
    """Return the footer row of `invoice_register`, with the sum of each money column."""
    books = open_books(spark, source)
    return RegisterLayout(books.rules).footer(
        _build_calendar_day_rows(books, from_date, to_date, branches)
    )


def branch_invoice_register_footer(
    spark: SparkSession,
    source: Source,
    from_date: DateLike | None = None,
    to_date: DateLike | None = None,
    branches: BranchNames = None,
) -> DataFrame:
    """Return the footer row of `branch_invoice_register`, with the sum of each money column."""
    books = open_books(spark, source)
    layout = RegisterLayout(books.rules, with_credit=True)
    return layout.footer(build_business_day_rows(books, from_date, to_date, branches))


def half_year_register(spark: SparkSession, source: Source) -> DataFrame:
    """Run `invoice_register` for the default half-year reporting period."""
    return invoice_register(spark, source, PERIOD_START, PERIOD_END)


def half_year_branch_register(spark: SparkSession, source: Source) -> DataFrame:
    """Run `branch_invoice_register` for the default half-year reporting period."""
    return branch_invoice_register(spark, source, PERIOD_START, PERIOD_END)


def half_year_footer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the footer row of `half_year_register`."""
    return invoice_register_footer(spark, source, PERIOD_START, PERIOD_END)


def half_year_branch_footer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the footer row of `half_year_branch_register`."""
    return branch_invoice_register_footer(spark, source, PERIOD_START, PERIOD_END)


def register_subtotals(
    spark: SparkSession,
    source: Source,
    from_date: DateLike | None = PERIOD_START,
    to_date: DateLike | None = PERIOD_END,
    branches: BranchNames = None,
) -> DataFrame:
    """Roll up the branch register per branch and date ('day'), per branch ('branch') and overall ('all')."""
    books = open_books(spark, source)
    layout = RegisterLayout(books.rules, with_credit=True)
    daily_totals = (
        build_business_day_rows(books, from_date, to_date, branches)
        .groupBy("pos_profile", "posting_date")
        .agg(F.expr("count(*) AS n_invoices"), *sums_or_zero(*layout.money_columns))
    )
    # A rollup of empty input has no grand total row, so add a placeholder and keep it only at the 'all' level.
    placeholder_row = single_row_df(spark).selectExpr("0 AS n_invoices")
    subtotals = (
        union_all(daily_totals, placeholder_row)
        .rollup("pos_profile", "posting_date")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'day' WHEN 1 THEN 'branch' ELSE 'all' END AS level"
            ),
            *sums_or_zero("n_invoices", *layout.money_columns),
        )
        .filter("n_invoices > 0 OR level = 'all'")
    )
    return cast_to_schema(
        subtotals,
        f"level string, pos_profile string, posting_date date, n_invoices bigint, {layout.money_schema}",
    )


def register_csv_export(
    spark: SparkSession,
    source: Source,
    from_date: DateLike | None = PERIOD_START,
    to_date: DateLike | None = PERIOD_END,
    branches: BranchNames = None,
    output: str | None = None,
) -> DataFrame:
    """Export the invoice register as CSV partitioned by branch and month, then read it back and return its totals.

    Files use column labels as headers and are sorted newest first. A large month may span several files.
    CSV cannot distinguish an empty branch name from null, so both are treated as null. A rerun overwrites the export.
    """
    books = open_books(spark, source)
    layout = RegisterLayout(books.rules)
    path = resolve_output_folder(spark, output, "register_csv_export")
    rows = _build_calendar_day_rows(books, from_date, to_date, branches)
    register = layout.present(
        rows.withColumn("pos_profile", F.expr("nullif(pos_profile, '')"))
    )

    partition_cols = {
        "branch_folder": safe_folder_name("pos_profile"),
        "month": F.expr("trunc(posting_date, 'month')"),
    }
    sort_cols = [F.desc("posting_date"), F.desc("invoice")]
    sorted_register = (
        register.repartitionByRange("pos_profile", *sort_cols)
        .withColumns(partition_cols)
        .sortWithinPartitions(*partition_cols, *sort_cols)
    )
    publish_csv(with_labels_as_names(sorted_register), path, list(partition_cols))

    totals = (
        read_csv(spark, path, with_labels_as_names(register).schema)
        .toDF(*register.columns)
        .groupBy(*exprs("pos_profile", "trunc(posting_date, 'month') AS month"))
        .agg(F.expr("count(*) AS n_invoices"), *sums_or_zero(*layout.money_columns))
    )
    return cast_to_schema(
        totals,
        f"pos_profile string, month date, n_invoices bigint, {layout.money_schema}",
    )


def build_business_day_rows(
    books: Books,
    from_date: DateLike | None,
    to_date: DateLike | None,
    branches: BranchNames,
) -> DataFrame:
    """Build the unsorted rows of `branch_invoice_register` for downstream aggregations and joins."""
    period = Period.if_given(from_date, to_date)
    return build_branch_register_rows(
        build_pooled_scope(books, period, books.rules.chain_cutoff, branches)
    )


def _build_calendar_day_rows(
    books: Books,
    from_date: DateLike | None,
    to_date: DateLike | None,
    branches: BranchNames,
) -> DataFrame:
    return build_register_rows(
        build_pooled_scope(books, Period.if_given(from_date, to_date), None, branches)
    )


def _publish_register(
    rows: DataFrame, layout: RegisterLayout, sort_cols: Sequence[str], folder: str
) -> DataFrame:
    """Write the footer table and return the register sorted by `sort_cols` in descending order.

    A global sort scans its input twice, so the rows are materialized first. Footer totals are computed in that pass.
    """
    rows, totals = materialize_with_metrics(
        rows.select(*dict.fromkeys([*layout.present(rows).columns, *sort_cols])),
        **{name: f"string(coalesce(sum({name}), 0))" for name in layout.money_columns},
    )
    footer = single_row_df(rows.sparkSession).selectExpr(
        *[f"{amount}BD AS {name}" for name, amount in totals.items()]
    )
    StoredTable(rows.sparkSession, f"{folder}/footer", layout.money_schema).replace(
        footer
    )
    return layout.present(rows.orderBy(list(sort_cols), ascending=False))
