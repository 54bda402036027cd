"""The collection ledger: the main branch report, which splits each invoice across its payment sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.labels import ledger_bucket
from tillbook.operators.frames import cast_to_schema, union_all
from tillbook.operators.ledger import (
    build_received_advance_lines,
    build_applied_advance_lines,
    filter_invoices_with_advances,
    get_ledger_allocations,
    build_ledger_scope,
    filter_open_advances,
    build_invoice_settlements,
    build_tender_lines,
)
from tillbook.operators.materialize import materialize
from tillbook.operators.scope import EVERY_BRANCH, BranchScope, BranchSelection
from tillbook.operators.tree import (
    sort_for_display,
    number_groups,
    build_summary_rows,
    build_tree_rows,
)
from tillbook.operators.users import resolve_branch
from tillbook.periods import PERIOD_END, PERIOD_START, DateLike, Period
from tillbook.rules import Rules
from tillbook.sources.books import Books, Source, open_books


def collection_ledger(
    spark: SparkSession,
    source: Source,
    from_date: DateLike = PERIOD_START,
    to_date: DateLike = PERIOD_END,
    branch: BranchSelection = EVERY_BRANCH,
    user: str | None = None,
) -> DataFrame:
    """Return each branch's cash, other tenders, credit and advances by channel, as a tree with totals.

    Lines come from `ledger_tender_lines`, `applied_advances` and `open_advances`; each group is the sum of
    its lines. `branch` selects one branch instead of all listed branches, and None selects no invoices.
    If `user` is given without a branch, the report defaults to that user's branch.
    """
    books = open_books(spark, source)
    return sort_for_display(
        build_ledger_tree(
            books, Period.of(from_date, to_date), resolve_branch(books, branch, user)
        )
    )


def build_ledger_tree(
    books: Books, period: Period, branch: BranchSelection
) -> DataFrame:
    """Build the unsorted rows of `collection_ledger`."""
    scope, allocations = _get_scope_and_allocations(books, period, branch)
    settlements = materialize(build_invoice_settlements(scope, allocations))
    applied = build_applied_advance_lines(
        filter_invoices_with_advances(settlements), allocations
    )
    received = build_received_advance_lines(scope, allocations)
    return build_ledger_rows(
        build_tender_lines(settlements), applied, received, scope.branches, books.rules
    )


def build_ledger_rows(
    tenders: DataFrame,
    applied: DataFrame,
    received: DataFrame,
    branches: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Build a ledger for each of `branches` from its tender lines and its applied and received advances."""
    advances = [applied, filter_open_advances(received, applied, ["branch"])]
    advance_columns = ["branch", "label", "amount", "sales_order AS name"]
    lines = union_all(
        tenders.selectExpr("branch", "label", "amount", "invoice AS name", "invoice"),
        materialize(union_all(*[df.selectExpr(*advance_columns) for df in advances])),
    )
    groups = number_groups(
        lines.groupBy("branch", "label").agg(F.expr("sum(amount) AS amount"))
    )
    return build_tree_rows(
        groups,
        lines.join(groups.join_side.drop("amount"), ["branch", "label"]),
        build_summary_rows(groups, branches, ledger_bucket("label"), rules),
        name_label="Sales Type / Mode / Doc",
    )


def ledger_tender_lines(
    spark: SparkSession,
    source: Source,
    from_date: DateLike = PERIOD_START,
    to_date: DateLike = PERIOD_END,
    branch: BranchSelection = EVERY_BRANCH,
) -> DataFrame:
    """Return the ledger's cash, other-tender and credit lines for each invoice.

    Most returns stored with negative amounts produce no line; `ledger_omitted_returns` lists them.
    """
    scope, allocations = _get_scope_and_allocations(
        open_books(spark, source), Period.of(from_date, to_date), branch
    )
    lines = build_tender_lines(build_invoice_settlements(scope, allocations))
    return cast_to_schema(
        lines, "branch string, invoice string, label string, amount decimal(28,2)"
    )


def applied_advances(
    spark: SparkSession,
    source: Source,
    from_date: DateLike = PERIOD_START,
    to_date: DateLike = PERIOD_END,
    branch: BranchSelection = EVERY_BRANCH,
) -> DataFrame:
    """Return the order advances applied to each branch's invoices, one row per allocation."""
    scope, allocations = _get_scope_and_allocations(
        open_books(spark, source), Period.of(from_date, to_date), branch
    )
    return cast_to_schema(
        build_applied_advance_lines(scope.invoices, allocations),
        "branch string, invoice string, entry string, sales_order string, label string, amount decimal(28,2)",
    )


def open_advances(
    spark: SparkSession,
    source: Source,
    from_date: DateLike = PERIOD_START,
    to_date: DateLike = PERIOD_END,
    branch: BranchSelection = EVERY_BRANCH,
) -> DataFrame:
    """Return the advances received in the period and not applied to any invoice of the same branch and period."""
    scope, allocations = _get_scope_and_allocations(
        open_books(spark, source), Period.of(from_date, to_date), branch
    )
    return cast_to_schema(
        filter_open_advances(
            build_received_advance_lines(scope, allocations),
            build_applied_advance_lines(scope.invoices, allocations),
            ["branch"],
        ),
        "branch string, entry string, sales_order string, label string, amount decimal(28,2)",
    )


def _get_scope_and_allocations(
    books: Books, period: Period, branch: BranchSelection
) -> tuple[BranchScope, DataFrame]:
    scope = build_ledger_scope(books, period, branch)
    return scope, get_ledger_allocations(books, scope, period)
