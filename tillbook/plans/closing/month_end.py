"""Month-end report pack: all six reports per month, including invoice changes and offline invoices."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.business_time import in_period, report_dates
from tillbook.functions.money import sums_or_zero
from tillbook.operators.buckets import bucket_books
from tillbook.operators.changes import (
    apply_changes,
    get_latest_changes,
    get_latest_per_name,
)
from tillbook.operators.export_lines import (
    explode_till_payments,
    parse_lines,
    filter_rejected_lines,
    filter_valid_lines,
)
from tillbook.operators.frames import single_row_df, cast_to_schema, union_all
from tillbook.operators.invoices import get_listed_branches
from tillbook.operators.ledger import (
    build_received_advance_lines,
    build_applied_advance_lines,
    filter_invoices_with_advances,
    get_ledger_allocations,
    build_ledger_scope,
    build_invoice_settlements,
    build_tender_lines,
)
from tillbook.operators.materialize import (
    filter_by_keys,
    materialize,
    build_key_set,
    build_bloom_filter,
    filter_bloom_matches,
    filter_bloom_misses,
    materialize_with_size,
)
from tillbook.operators.registers import (
    RegisterLayout,
    build_branch_register_rows,
    build_register_rows,
)
from tillbook.operators.scope import (
    EVERY_BRANCH,
    Scope,
    build_branch_scope,
    build_pooled_scope,
)
from tillbook.operators.tree import TREE_SCHEMA
from tillbook.periods import PERIOD_END, PERIOD_START, DateLike, Period
from tillbook.plans.ingest.offline_exports import open_quarantine_table
from tillbook.plans.reports.ledger import build_ledger_rows
from tillbook.plans.reports.pooled import build_pooled_items, build_pooled_rows
from tillbook.plans.reports.precedence import (
    build_precedence_items,
    build_precedence_rows,
)
from tillbook.plans.reports.requests import get_report_kinds
from tillbook.plans.reports.till_tree import build_till_items, build_till_tree_rows
from tillbook.session import (
    run_concurrently,
    resolve_output_folder,
    compute_num_partitions,
)
from tillbook.sources.books import Books, Source, open_books
from tillbook.sources.schemas import SUBMITTED, table_ddl
from tillbook.sources.store import StoredTable

PACK_TOTALS_SCHEMA = (
    "report string, month date, branch string, n_rows bigint, n_invoices bigint, total decimal(28,2), "
    "detail_total decimal(28,2)"
)

_RUN_KEYS = ["report", "month", "branch"]
# Target number of stored rows per task when counting distinct invoices.
_ROWS_PER_TASK = 750_000


def month_end_report_pack(
    spark: SparkSession,
    source: Source,
    from_date: DateLike = PERIOD_START,
    to_date: DateLike = PERIOD_END,
    output: str | None = None,
) -> DataFrame:
    """Write the six reports for each month overlapping the date range and return each run's control totals.

    The change feed and new offline invoices are merged into the books first. Offline lines that are invalid, or
    whose invoice name already exists in the books or the feed ('known_name'), go to the `quarantine` table.

    Single-branch reports run per listed branch, the others once with a null branch, and all runs are independent.
    Results go to the `pack` table, partitioned by month and report, with each file sorted by branch. A rerun
    atomically overwrites its months. Invoices and till payments are shuffled once for all reports and months.
    """
    period = Period.of(from_date, to_date).whole_months()
    if not period.days:
        raise ValueError("from_date must not lie in a later month than to_date")
    folder = resolve_output_folder(spark, output, "month_end_report_pack")
    books = _consolidate_books(open_books(spark, source), folder)
    layout = RegisterLayout(books.rules, with_credit=True)
    monthly_reports = _MonthlyReports(books, period)
    report_builders = {
        "collection_ledger": monthly_reports.ledgers,
        "collection_by_precedence": monthly_reports.precedence_trees,
        "pos_tender_tree": monthly_reports.till_trees,
        "collection_all_branches": monthly_reports.pooled_trees,
        "invoice_register": partial(
            monthly_reports.registers,
            build_register_rows,
            RegisterLayout(books.rules),
            None,
        ),
        "branch_invoice_register": partial(
            monthly_reports.registers,
            build_branch_register_rows,
            layout,
            books.rules.chain_cutoff,
        ),
    }
    report_dfs = run_concurrently(spark, report_builders.values())
    pack_df = union_all(
        *[
            df.withColumn("report", F.lit(report))
            for report, df in zip(report_builders, report_dfs)
        ]
    )
    sort_columns = [
        "month",
        "report",
        "branch",
        "group_ord",
        "indent",
        "name",
        "invoice",
    ]
    schema = f"report string, month date, {TREE_SCHEMA}, posting_date date, pos_profile string, {layout.money_schema}"
    pack_table = StoredTable(
        spark, f"{folder}/pack", schema, partition_by=["month", "report"]
    )
    pack_table.replace_partitions(
        cast_to_schema(pack_df, schema).sortWithinPartitions(sort_columns),
        monthly_reports.months,
    )

    tender_total_expr = " + ".join(
        f"coalesce({name}, 0)" for name in layout.tender_columns
    )
    stored_df = pack_table.read_partitions(monthly_reports.months).selectExpr(
        *_RUN_KEYS,
        "invoice",
        "1 AS n_rows",
        "if(row_kind = 'group', amount, grand_total) AS total",
        f"if(row_kind = 'line', amount, {tender_total_expr}) AS detail_total",
    )
    distinct_invoices = (
        stored_df.select(*_RUN_KEYS, "invoice")
        .filter("invoice IS NOT NULL")
        .repartition(
            compute_num_partitions(spark, stored_df.count(), _ROWS_PER_TASK), "invoice"
        )
        .distinct()
        .selectExpr(*_RUN_KEYS, "1 AS n_invoices")
    )
    totals = (
        union_all(
            stored_df,
            distinct_invoices,
            *[monthly_reports.of_report(report) for report in report_builders],
        )
        .groupBy(_RUN_KEYS)
        .agg(*sums_or_zero("n_rows", "n_invoices", "total", "detail_total"))
    )
    return cast_to_schema(totals, PACK_TOTALS_SCHEMA)


def _consolidate_books(books: Books, folder: str) -> Books:
    invoices, changes, lines = (
        books.table(name) for name in ("invoices", "invoice_changes", "invoice_exports")
    )
    parsed_lines = parse_lines(lines)
    valid_lines = filter_valid_lines(parsed_lines)
    existing_names = invoices.select("name").union(changes.select("name"))
    duplicate_names = materialize_with_size(
        filter_by_keys(
            existing_names, "name", build_key_set(valid_lines, "name")
        ).distinct()
    )
    duplicate_lines = lines.join(
        valid_lines.join(duplicate_names.join_side, "name", "left_semi"),
        "line_id",
        "left_semi",
    )
    quarantined_lines = union_all(
        filter_rejected_lines(parsed_lines),
        duplicate_lines.selectExpr("*", "'known_name' AS reason"),
    )
    open_quarantine_table(books.spark, folder).replace(quarantined_lines)

    new_invoices = materialize(
        get_latest_per_name(
            valid_lines.join(duplicate_names.join_side, "name", "left_anti"), "line_id"
        )
    )
    latest_changes = materialize_with_size(get_latest_changes(changes))
    # Most invoices are unchanged, so use a Bloom filter to avoid shuffling them.
    bloom_filter = materialize(build_bloom_filter(latest_changes.rows.select("name")))
    updated_invoices = apply_changes(
        filter_bloom_matches(invoices, "name", bloom_filter), latest_changes
    )
    tables = {
        "invoices": union_all(
            filter_bloom_misses(invoices, "name", bloom_filter),
            updated_invoices,
            new_invoices,
        ),
        "till_payments": union_all(
            books.table("till_payments"), explode_till_payments(new_invoices)
        ),
    }
    consolidated = books.replacing(
        **{name: cast_to_schema(df, table_ddl(name)) for name, df in tables.items()}
    )
    return consolidated.counting(
        union_all(existing_names, new_invoices.select("name")).count
    )


class _MonthlyReports:
    """Builds reports for all months at once. Each invoice is computed once, then assigned to its reporting months.

    Report trees are keyed only by `branch`, so that column is prefixed with the month while they are built.
    """

    def __init__(self, books: Books, period: Period):
        # The last business day extends into the next calendar day.
        invoice_filter = in_period("posting_date", period.widened(after=1)) & (
            F.col("docstatus") == SUBMITTED
        )
        filtered_books = books.replacing(
            invoices=books.table("invoices").filter(invoice_filter)
        )
        self._whole_books = books
        self._books = bucket_books(filtered_books, is_filtered=True)
        self._period, self._rules = period, books.rules
        self.months: list[date] = [day for day in period.dates if day.day == 1]

    def of_report(self, report: str) -> DataFrame:
        """Return one (report, month, branch) row for each run of `report`."""
        is_single_branch = get_report_kinds(self._rules)[report].single_branch
        branches = (
            get_listed_branches(self._books)
            if is_single_branch
            else single_row_df(self._books.spark).selectExpr("string(NULL)")
        )
        return branches.select(F.lit(report), F.explode(F.lit(self.months)), "*").toDF(
            *_RUN_KEYS
        )

    def ledgers(self) -> DataFrame:
        scope = self._with_months(
            build_ledger_scope(self._books, self._period, EVERY_BRANCH),
            self._rules.branch_cutoff,
        )
        allocations = get_ledger_allocations(self._whole_books, scope, self._period)
        settlements = self._in_each_run(
            materialize(build_invoice_settlements(scope, allocations, "months"))
        )
        received_advances = build_received_advance_lines(scope, allocations).withColumn(
            "month", F.trunc("entry_date", "month")
        )
        applied_advances = build_applied_advance_lines(
            filter_invoices_with_advances(settlements), allocations
        )
        runs = _encode_month_branch_key(self.of_report("collection_ledger"))
        return _decode_month_branch_key(
            build_ledger_rows(
                build_tender_lines(settlements),
                applied_advances,
                _encode_month_branch_key(received_advances),
                runs,
                self._rules,
            )
        )

    def precedence_trees(self) -> DataFrame:
        cutoff = self._rules.branch_cutoff
        scope = self._with_months(
            build_branch_scope(self._books, self._period, cutoff, EVERY_BRANCH), cutoff
        )
        items = self._in_each_run(build_precedence_items(scope, "months"))
        return _decode_month_branch_key(
            build_precedence_rows(
                items,
                _encode_month_branch_key(self.of_report("collection_by_precedence")),
                self._rules,
            )
        )

    def till_trees(self) -> DataFrame:
        scope = self._with_months(
            build_branch_scope(self._books, self._period, None, EVERY_BRANCH), None
        )
        return _decode_month_branch_key(
            build_till_tree_rows(self._in_each_run(build_till_items(scope, "months")))
        )

    def pooled_trees(self) -> DataFrame:
        cutoff = self._rules.chain_cutoff
        scope = self._with_months(
            build_pooled_scope(self._books, self._period, cutoff, None), cutoff
        )
        items = self._in_each_run(build_pooled_items(scope, "months"))
        trees = build_pooled_rows(
            items,
            _encode_month_branch_key(self.of_report("collection_all_branches")),
            self._rules,
        )
        return _decode_month_branch_key(trees).drop("branch")

    def registers(
        self,
        build_rows: Callable[[Scope], DataFrame],
        layout: RegisterLayout,
        cutoff: time | None,
    ) -> DataFrame:
        df = build_rows(
            self._with_months(
                build_pooled_scope(self._books, self._period, cutoff, None), cutoff
            )
        )
        return materialize(
            self._in_each_month(df).select("month", *layout.present(df).columns)
        )

    def _with_months(self, scope: Scope, cutoff: time | None) -> Scope:
        """Add a `months` array to each invoice. One posted exactly at a month-end cutoff belongs to both months."""
        dates = report_dates(cutoff) if cutoff else F.array("posting_date")
        months = F.array_distinct(
            F.array(
                *[F.trunc(F.element_at(dates, index), "month") for index in (1, -1)]
            )
        )
        return replace(scope, invoices=scope.invoices.withColumn("months", months))

    def _in_each_month(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("month", F.explode("months"))
            .drop("months")
            .filter(in_period("month", self._period))
        )

    def _in_each_run(self, df: DataFrame) -> DataFrame:
        return _encode_month_branch_key(self._in_each_month(df))


def _encode_month_branch_key(df: DataFrame) -> DataFrame:
    return df.withColumn("branch", F.concat_ws("", "month", "branch")).drop("month")


def _decode_month_branch_key(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "month": F.expr("date(left(branch, 10))"),
            "branch": F.expr("substr(branch, 11)"),
        }
    )
