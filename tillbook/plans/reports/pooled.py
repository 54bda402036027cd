"""All-branches report: till collections across branches in a single tree. Payment entries are excluded."""

from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.functions.classify import starts_with_cash
from tillbook.functions.labels import mode_bucket
from tillbook.operators.frames import (
    exprs,
    single_row_df,
    repeat_rows,
    cast_to_schema,
    union_all,
)
from tillbook.operators.invoices import with_channel
from tillbook.operators.materialize import Sized, materialize
from tillbook.operators.payments import get_till_payments
from tillbook.operators.scope import BranchNames, Scope, build_pooled_scope
from tillbook.operators.tree import (
    get_drilldown_keys,
    sort_for_display,
    aggregate_mode_groups,
    number_groups,
    build_summary_rows,
    build_tree_rows,
)
from tillbook.periods import PERIOD_END, PERIOD_START, DateLike, Period
from tillbook.rules import CREDIT_SALE, Rules
from tillbook.sources.books import Books, Source, open_books

# Assign every invoice the same empty branch name so that a single tree is built.
_POOLED_BRANCH_EXPR = "'' AS branch"


def collection_all_branches(
    spark: SparkSession,
    source: Source,
    from_date: DateLike = PERIOD_START,
    to_date: DateLike = PERIOD_END,
    branches: BranchNames = None,
) -> DataFrame:
    """Return chain-wide till collections by channel and tender as a single tree with totals.

    Totals are computed from the groups, and drilldown lines may not sum to their group's amount. `branches` is
    a list or comma-separated string and defaults to all branches.
    """
    books = open_books(spark, source)
    items = build_pooled_items(_build_scope(books, from_date, to_date, branches))
    return sort_for_display(
        build_pooled_rows(
            items, single_row_df(spark).selectExpr(_POOLED_BRANCH_EXPR), books.rules
        ).drop("branch")
    )


def build_pooled_rows(items: DataFrame, branches: DataFrame, rules: Rules) -> DataFrame:
    """Build one tree per branch in `branches` from the matching rows of `build_pooled_items`."""
    groups, lines = _build_groups_and_lines(items)
    return build_tree_rows(
        groups, lines, build_summary_rows(groups, branches, pooled_bucket(), rules)
    )


def pooled_bucket() -> Column:
    """Return a group's summary bucket. A group counts as cash if its short mode starts with "cash"."""
    return mode_bucket("label", "short_mode", is_cash=starts_with_cash("short_mode"))


def pooled_groups(
    spark: SparkSession,
    source: Source,
    from_date: DateLike = PERIOD_START,
    to_date: DateLike = PERIOD_END,
    branches: BranchNames = None,
) -> DataFrame:
    """Return the all-branches report's amount per channel and tender.

    Cash is the amount paid minus change and non-cash tenders, counted once per cash payment row.
    A return contributes its grand total once per till payment row.
    """
    items = build_pooled_items(
        _build_scope(open_books(spark, source), from_date, to_date, branches)
    )
    return cast_to_schema(
        aggregate_pooled_groups(items), "label string, amount decimal(28,2)"
    )


def pooled_drilldown(
    spark: SparkSession,
    source: Source,
    from_date: DateLike = PERIOD_START,
    to_date: DateLike = PERIOD_END,
    branches: BranchNames = None,
) -> DataFrame:
    """Return the drilldown lines for each group of the all-branches report.

    A regular group lists the till payments in its mode. A return or credit group lists all returns or all
    sales in its channel, regardless of payment mode. Invoices without a customer are excluded.
    """
    _, lines = _build_groups_and_lines(
        build_pooled_items(
            _build_scope(open_books(spark, source), from_date, to_date, branches)
        )
    )
    return cast_to_schema(lines, "label string, invoice string, amount decimal(28,2)")


def _build_scope(
    books: Books, from_date: DateLike, to_date: DateLike, branches: BranchNames
) -> Scope:
    return build_pooled_scope(
        books, Period.of(from_date, to_date), books.rules.chain_cutoff, branches
    )


def build_pooled_items(scope: Scope, *passthrough_cols: str) -> DataFrame:
    """Build items from each invoice's own till payments, or a single null-mode item if it has none.

    `worth` holds the reported amount. Equivalent payment rows are pre-aggregated before the shuffle into one
    item, with the row count in `copies`. `first_of_invoice` flags one item per invoice, and `first_of_mode`
    flags one per invoice and mode.
    """
    grouped_payments = (
        get_till_payments(scope.books)
        .withColumn("is_cash", starts_with_cash("mode"))
        .selectExpr("*", "if(NOT is_cash, amount, NULL) AS noncash")
        .groupBy(
            *exprs(
                "invoice",
                "is_own",
                "mode",
                "is_cash",
                "if(is_own, noncash, NULL) AS row_amount",
            )
        )
        .agg(*exprs("count(*) AS n_rows", "sum(noncash) AS noncash"))
    )
    invoice_window = "PARTITION BY invoice ORDER BY is_own DESC, mode, row_amount"
    return (
        with_channel(scope.invoices, scope.books.rules)
        .join(grouped_payments, "invoice", "left")
        .selectExpr(
            "*",
            f"row_number() OVER ({invoice_window}) = 1 AS first_of_invoice",
            f"NOT lag(mode) OVER ({invoice_window}) <=> mode AS first_of_mode",
            f"""paid - change - coalesce(sum(noncash) OVER (
                {invoice_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS residual_cash""",
        )
        .filter("is_own OR first_of_invoice")
        .selectExpr(
            _POOLED_BRANCH_EXPR,
            "invoice",
            "channel",
            "is_return",
            "grand_total",
            "first_of_invoice",
            "first_of_mode",
            *passthrough_cols,
            "customer IS NOT NULL AS has_customer",
            "if(is_own, mode, NULL) AS mode",
            "if(is_own, n_rows, 1) AS copies",
            """CASE WHEN is_return OR mode IS NULL OR NOT is_own THEN grand_total
                    WHEN is_cash THEN residual_cash
                    ELSE row_amount END AS worth""",
        )
    )


def aggregate_pooled_groups(items: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate the output of `build_pooled_items` into payment mode groups."""
    return aggregate_mode_groups(
        items.selectExpr("*", "worth * copies AS value"), *extra_group_cols
    )


def _build_groups_and_lines(items: DataFrame) -> tuple[Sized, DataFrame]:
    items = materialize(items)
    groups = number_groups(aggregate_pooled_groups(items))
    drilldown_keys = get_drilldown_keys(groups).selectExpr(
        "*", f"is_return OR mode = '{CREDIT_SALE}' AS lists_all"
    )
    items_with_customer = items.filter("has_customer")
    line_cols = ["branch", "group_ord", "label", "invoice", "invoice AS name"]
    # A `lists_all` group shows each invoice once, plus once per additional till payment in the group's mode.
    invoice_lines = (
        items_with_customer.filter("first_of_invoice")
        .join(drilldown_keys.filter("lists_all"), ["branch", "channel", "is_return"])
        .selectExpr(*line_cols, "grand_total AS amount")
    )
    mode_lines = items_with_customer.join(
        drilldown_keys, ["branch", "channel", "is_return", "mode"]
    ).selectExpr(
        *line_cols,
        "if(lists_all, grand_total, worth) AS amount",
        "copies - if(lists_all AND first_of_mode, 1, 0) AS copies",
    )
    return groups, union_all(invoice_lines, repeat_rows(mode_lines, "copies")).filter(
        "amount != 0"
    )
