"""Precedence report: book each invoice by its payment entries, falling back to till payments, then credit.

The rule is defined as a per-invoice cross join of till payment sums and payment entry sums, each grouped by
mode. A source with no payments contributes one row with a null mode and amount. Each pair takes its mode from
coalesce(entry mode, till mode, credit) and its amount from coalesce(entry sum, till sum, invoice total).
As a result, any payment entry overrides the till amounts and is counted once per till mode.

The cross join is never executed: its sums are derived from one row per invoice and mode plus invoice-level totals.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.functions.classify import contains_cash
from tillbook.functions.labels import mode_bucket, mode_or_credit
from tillbook.operators.frames import exprs, cast_to_schema
from tillbook.operators.invoices import with_channel
from tillbook.operators.materialize import Sized, materialize
from tillbook.operators.payments import (
    left_join_payments,
    partition_by_invoice,
    invoice_allocations,
    get_till_payments,
    with_cash_type,
)
from tillbook.operators.scope import (
    EVERY_BRANCH,
    BranchScope,
    BranchSelection,
    build_branch_scope,
)
from tillbook.operators.tree import (
    get_drilldown_keys,
    sort_for_display,
    aggregate_mode_groups,
    number_groups,
    build_summary_rows,
    build_tree_rows,
)
from tillbook.operators.users import resolve_branch
from tillbook.periods import PERIOD_END, PERIOD_START, DateLike, Period
from tillbook.rules import Rules
from tillbook.sources.books import Books, Source, open_books

_ITEM_KEY = ("invoice", "branch", "channel", "is_return", "has_customer", "shown_mode")


def collection_by_precedence(
    spark: SparkSession,
    source: Source,
    from_date: DateLike = PERIOD_START,
    to_date: DateLike = PERIOD_END,
    branch: BranchSelection = EVERY_BRANCH,
    user: str | None = None,
) -> DataFrame:
    """Return each branch's collections as a tree with totals, preferring entries, then till payments, then credit.

    Totals are computed from the groups, and drilldown lines may not sum to their group's amount. `branch`
    selects one branch instead of all listed branches, and None selects no invoices. If `user` is given without
    a branch, that user's default branch is used.
    """
    books = open_books(spark, source)
    return sort_for_display(
        build_precedence_tree(
            books, Period.of(from_date, to_date), resolve_branch(books, branch, user)
        )
    )


def build_precedence_tree(
    books: Books, period: Period, branch: BranchSelection
) -> DataFrame:
    """Build the unsorted rows of `collection_by_precedence`."""
    scope = _build_scope(books, period, branch)
    return build_precedence_rows(
        build_precedence_items(scope), scope.branches, books.rules
    )


def build_precedence_rows(
    items: DataFrame, branches: DataFrame, rules: Rules
) -> DataFrame:
    """Build one tree per branch in `branches` from the matching rows of `build_precedence_items`."""
    groups, lines = _build_groups_and_lines(items)
    return build_tree_rows(
        groups, lines, build_summary_rows(groups, branches, precedence_bucket(), rules)
    )


def precedence_bucket() -> Column:
    """Return a group's summary bucket. A group counts as cash if its short mode contains "cash"."""
    return mode_bucket("label", "short_mode", is_cash=contains_cash("short_mode"))


def precedence_groups(
    spark: SparkSession,
    source: Source,
    from_date: DateLike = PERIOD_START,
    to_date: DateLike = PERIOD_END,
    branch: BranchSelection = EVERY_BRANCH,
) -> DataFrame:
    """Return the precedence report's amount per branch, channel and tender."""
    items = build_precedence_items(
        _build_scope(open_books(spark, source), Period.of(from_date, to_date), branch)
    )
    return cast_to_schema(
        aggregate_precedence_groups(items),
        "branch string, label string, amount decimal(28,2)",
    )


def precedence_drilldown(
    spark: SparkSession,
    source: Source,
    from_date: DateLike = PERIOD_START,
    to_date: DateLike = PERIOD_END,
    branch: BranchSelection = EVERY_BRANCH,
) -> DataFrame:
    """Return the drilldown invoices for each group of the precedence report.

    An invoice appears under every existing group whose mode matches either side of its till/entry pairs.
    Invoices without a customer are excluded.
    """
    items = build_precedence_items(
        _build_scope(open_books(spark, source), Period.of(from_date, to_date), branch)
    )
    _, lines = _build_groups_and_lines(items)
    return cast_to_schema(
        lines, "branch string, label string, invoice string, amount decimal(28,2)"
    )


def _build_scope(books: Books, period: Period, branch: BranchSelection) -> BranchScope:
    return build_branch_scope(books, period, books.rules.branch_cutoff, branch)


def aggregate_precedence_groups(items: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate the booked rows of `build_precedence_items` into payment mode groups."""
    return aggregate_mode_groups(items.filter("is_booked"), *extra_group_cols)


def _build_groups_and_lines(items: DataFrame) -> tuple[Sized, DataFrame]:
    items = materialize(items)
    groups = number_groups(aggregate_precedence_groups(items))
    lines = (
        items.filter("has_customer AND listed != 0")
        .join(get_drilldown_keys(groups), ["branch", "channel", "is_return", "mode"])
        .selectExpr(
            "branch",
            "group_ord",
            "label",
            "invoice",
            "invoice AS name",
            "listed AS amount",
        )
    )
    return groups, lines


def _sum_payment_sources_by_mode(books: Books) -> DataFrame:
    """Sum till payments and payment entries per invoice and mode, and flag which sources are present."""
    payments = partition_by_invoice(
        books,
        get_till_payments(books).selectExpr(
            "invoice", "mode", "amount", "true AS at_till"
        ),
        invoice_allocations(books).selectExpr(
            "invoice", "mode", "amount", "false AS at_till"
        ),
    )
    mode_totals = payments.groupBy("invoice", "mode").agg(
        *exprs(
            "bool_or(at_till) AS has_till",
            "sum(if(at_till, amount, NULL)) AS till_sum",
            "bool_or(NOT at_till) AS has_entry",
            "sum(if(at_till, NULL, amount)) AS entry_sum",
        )
    )
    return with_cash_type(mode_totals, books)


def _get_payment_source_totals(scope: BranchScope, *passthrough_cols: str) -> DataFrame:
    """Join in-scope invoices to their per-mode payment sums and add invoice-level totals for both sources."""
    over_invoice = "OVER (PARTITION BY invoice)"
    invoice_cols = [
        "invoice",
        "branch",
        "channel",
        "is_return",
        "grand_total",
        "change",
        *passthrough_cols,
    ]
    has_customer = "customer IS NOT NULL AS has_customer"
    invoices = with_channel(scope.invoices, scope.books.rules).selectExpr(
        *invoice_cols, has_customer
    )
    return (
        left_join_payments(
            scope.books, invoices, _sum_payment_sources_by_mode(scope.books)
        )
        .withColumn("shown_mode", mode_or_credit("mode"))
        # Sort once so that the per-invoice and per-item windows can reuse the ordering.
        .sortWithinPartitions(*_ITEM_KEY, *passthrough_cols, "mode")
        .selectExpr(
            "*",
            "coalesce(till_sum - if(is_cash, change, 0), grand_total) AS till_value",
        )
        .selectExpr(
            "*",
            f"count_if(has_till) {over_invoice} AS n_tills",
            f"sum(if(has_till, till_value, NULL)) {over_invoice} AS all_till_values",
            f"count_if(has_entry) {over_invoice} AS n_entries",
            f"count(entry_sum) {over_invoice} AS n_entry_sums",
            f"coalesce(sum(entry_sum) {over_invoice}, 0) AS all_entry_sums",
            f"count_if(has_entry AND mode IS NULL) {over_invoice} > 0 AS has_modeless_entry",
            f"sum(if(mode IS NULL, entry_sum, NULL)) {over_invoice} AS modeless_entry_sum",
        )
    )


def build_precedence_items(scope: BranchScope, *passthrough_cols: str) -> DataFrame:
    """Build one row per invoice and mode, with `passthrough_cols` and two sums over the till/entry pairs.

    `value` sums the pairs booked to the mode, and `is_booked` flags whether there are any. `listed` sums the
    pairs that have the mode on either side.
    """
    pair_sums = _get_payment_source_totals(scope, *passthrough_cols).selectExpr(
        "*",
        # This mode's entry sum paired with every till sum.
        "has_entry AND mode IS NOT NULL AS entry_books",
        """CASE WHEN entry_books
                THEN coalesce(entry_sum * greatest(n_tills, 1), if(n_tills = 0, grand_total, all_till_values))
           END AS by_entry""",
        # This mode's till sum paired with the null-mode entry sum, or with the null row if there are no entries.
        "(has_till OR n_tills = 0 AND mode IS NULL) AND (n_entries = 0 OR has_modeless_entry) AS till_books",
        "CASE WHEN till_books THEN coalesce(modeless_entry_sum, till_value) END AS by_till",
        # This mode's till sum paired with the entry sums of all other modes.
        """CASE WHEN has_till
                THEN all_entry_sums + (greatest(n_entries, 1) - n_entry_sums) * coalesce(till_value, 0)
                     - if(has_entry, coalesce(entry_sum, till_value, 0), 0)
           END AS beside_till""",
    )
    # Several modes can map to credit. Sum them with a window, since a groupBy would hold every item in memory.
    item_window = (
        f"PARTITION BY {', '.join([*_ITEM_KEY, *passthrough_cols])} ORDER BY mode"
    )
    over_item = (
        f"OVER ({item_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    return (
        pair_sums.selectExpr(
            "*", "if(mode IS NULL, by_till, beside_till) AS listed_by_till"
        )
        .selectExpr(
            *_ITEM_KEY,
            *passthrough_cols,
            f"bool_or(entry_books OR till_books) {over_item} AS is_booked",
            f"sum(coalesce(by_entry + by_till, by_entry, by_till)) {over_item} AS value",
            f"sum(coalesce(by_entry + listed_by_till, by_entry, listed_by_till)) {over_item} AS listed",
            f"row_number() OVER ({item_window}) AS place",
        )
        .filter("place = 1")
        .drop("place")
        .withColumnRenamed("shown_mode", "mode")
    )
