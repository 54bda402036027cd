"""Till report: point-of-sale (POS) invoices by sales type and tender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.classify import till_sales_type
from tillbook.functions.money import sums_or_zero
from tillbook.operators.frames import repeat_rows
from tillbook.operators.materialize import materialize
from tillbook.operators.payments import get_invoice_till_payments
from tillbook.operators.scope import (
    EVERY_BRANCH,
    BranchSelection,
    Scope,
    build_branch_scope,
)
from tillbook.operators.tree import (
    get_drilldown_keys,
    sort_for_display,
    aggregate_mode_groups,
    number_groups,
    build_tree_rows,
)
from tillbook.operators.users import resolve_branch
from tillbook.periods import PERIOD_END, PERIOD_START, DateLike, Period
from tillbook.rules import CREDIT_SALE
from tillbook.sources.books import Books, Source, open_books


def pos_tender_tree(
    spark: SparkSession,
    source: Source,
    from_date: DateLike = PERIOD_START,
    to_date: DateLike = PERIOD_END,
    branch: BranchSelection = EVERY_BRANCH,
    user: str | None = None,
) -> DataFrame:
    """Return each branch's POS invoices in a calendar date range as a tree by sales type and tender, returns last.

    Group amounts subtract change from every till payment, including card payments. Drilldown lines show the
    invoice total once per till payment in the group's mode, regardless of sales type. `branch` selects one
    branch instead of all listed branches, and None selects no invoices. If `user` is given without a branch,
    that user's default branch is used.
    """
    books = open_books(spark, source)
    return sort_for_display(
        build_till_tree(
            books, Period.of(from_date, to_date), resolve_branch(books, branch, user)
        )
    )


def build_till_tree(books: Books, period: Period, branch: BranchSelection) -> DataFrame:
    """Build the unsorted rows of `pos_tender_tree`."""
    return build_till_tree_rows(
        build_till_items(build_branch_scope(books, period, None, branch))
    )


def build_till_tree_rows(items: DataFrame) -> DataFrame:
    """Build one tree per `branch` in the output of `build_till_items`."""
    items = materialize(items)
    groups = number_groups(
        aggregate_mode_groups(items, "is_return"), order=["is_return", "label"]
    )
    lines = (
        repeat_rows(items, "copies")
        .join(get_drilldown_keys(groups), ["branch", "is_return", "mode"])
        .selectExpr(
            "branch",
            "group_ord",
            "label",
            "invoice",
            "invoice AS name",
            "grand_total AS amount",
        )
    )
    return build_tree_rows(groups, lines)


def build_till_items(scope: Scope, *passthrough_cols: str) -> DataFrame:
    """Build one row per POS invoice and mode, including `passthrough_cols`.

    `value` is the net amount of the invoice's own till payments, and `copies` is their row count.
    """
    mode_totals = (
        get_invoice_till_payments(scope.books)
        .groupBy("invoice", "mode")
        .agg(F.expr("count(*) AS n_rows"), *sums_or_zero("amount"))
    )
    return (
        scope.invoices.filter("is_pos")
        .withColumn("channel", till_sales_type("customer", scope.books.rules))
        .join(mode_totals, "invoice", "left")
        .selectExpr(
            "invoice",
            "branch",
            "channel",
            "is_return",
            "grand_total",
            *passthrough_cols,
            f"coalesce(mode, '{CREDIT_SALE}') AS mode",
            "coalesce(n_rows, 1) AS copies",
            "if(mode IS NULL, total * coalesce(n_rows, 1), amount - change * n_rows) AS value",
        )
    )
