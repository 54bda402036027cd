"""Audits for amounts that the reports misclassify or omit."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.classify import branch_accepts
from tillbook.functions.money import sums_or_zero
from tillbook.operators.frames import exprs, cast_to_schema, union_all
from tillbook.operators.invoices import submitted_invoices
from tillbook.operators.ledger import (
    LEDGER_INPUT_COLUMNS,
    build_applied_advance_lines,
    get_ledger_allocations,
    build_ledger_scope,
    build_invoice_settlements,
    build_tender_lines,
)
from tillbook.operators.materialize import materialize
from tillbook.operators.payments import (
    sum_by_mode,
    get_till_payments,
    prefilter_payments,
)
from tillbook.operators.registers import RegisterLayout
from tillbook.operators.scope import EVERY_BRANCH, BranchNames, BranchSelection
from tillbook.periods import PERIOD_END, PERIOD_START, DateLike, Period
from tillbook.plans.reports.registers import build_business_day_rows
from tillbook.sources.books import Source, open_books


def foreign_branch_tenders(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the payments each branch booked to another branch's cash drawer or card terminal, by mode and month."""
    books = open_books(spark, source)
    cross_branch_totals = (
        sum_by_mode(
            get_till_payments(books).filter(
                F.col("mode").isin(books.rules.branch_modes)
            )
        )
        .join(submitted_invoices(books), "invoice")
        .filter(~branch_accepts("pos_profile", "mode", books.rules))
        .groupBy(*exprs("pos_profile", "mode AS mode_of_payment", "month"))
        .agg(F.expr("count(*) AS n_invoices"), *sums_or_zero("n_rows", "amount"))
    )
    return cast_to_schema(
        cross_branch_totals,
        "pos_profile string, mode_of_payment string, month date, n_rows bigint, n_invoices bigint, "
        "amount decimal(28,2)",
    )


def register_unassigned_amounts(
    spark: SparkSession,
    source: Source,
    from_date: DateLike | None = PERIOD_START,
    to_date: DateLike | None = PERIOD_END,
    branches: BranchNames = None,
) -> DataFrame:
    """Return invoices whose tender columns in the branch register do not sum to their total, with their till modes.

    `unassigned` is negative when the register double-counts a sale.
    """
    books = open_books(spark, source)
    tender_columns = RegisterLayout(books.rules, with_credit=True).tender_columns
    till_modes = (
        get_till_payments(books)
        .groupBy("invoice")
        .agg(F.expr("sort_array(collect_set(mode)) AS modes"))
    )
    unassigned = (
        build_business_day_rows(books, from_date, to_date, branches)
        .withColumn(
            "assigned",
            F.expr(" + ".join(f"coalesce({name}, 0)" for name in tender_columns)),
        )
        .filter("assigned != total")
        .join(till_modes, "invoice", "left")
        .selectExpr(
            "invoice",
            "pos_profile",
            "posting_date",
            "total AS grand_total",
            "assigned",
            "total - assigned AS unassigned",
            "concat_ws('|', modes) AS till_modes",
        )
    )
    return cast_to_schema(
        unassigned,
        "invoice string, pos_profile string, posting_date date, grand_total decimal(28,2), "
        "assigned decimal(28,2), unassigned decimal(28,2), till_modes string",
    )


def ledger_omitted_returns(
    spark: SparkSession,
    source: Source,
    from_date: DateLike = PERIOD_START,
    to_date: DateLike = PERIOD_END,
    branch: BranchSelection = EVERY_BRANCH,
) -> DataFrame:
    """Find returns that the ledger omits or misstates, and the amount by which each overstates its branch's total."""
    books = open_books(spark, source)
    period = Period.of(from_date, to_date)
    scope = build_ledger_scope(books, period, branch)
    returns = materialize(
        scope.invoices.filter("is_return").selectExpr(*LEDGER_INPUT_COLUMNS)
    )
    scope = replace(scope, books=prefilter_payments(books, returns), invoices=returns)
    allocations = get_ledger_allocations(books, scope, period)
    group_keys = ["invoice", "branch"]
    misstated = (
        union_all(
            build_tender_lines(
                build_invoice_settlements(scope, allocations)
            ).selectExpr(*group_keys, "amount"),
            build_applied_advance_lines(returns, allocations).selectExpr(
                *group_keys, "amount"
            ),
            returns.selectExpr(*group_keys, "total"),
        )
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "count(amount) AS n_lines",
                "coalesce(sum(amount), 0) AS ledger_amount",
                "max(total) AS total",
            )
        )
        .selectExpr(
            "*", "-abs(total) AS expected", "ledger_amount - expected AS overstated"
        )
        .filter("overstated != 0")
    )
    return cast_to_schema(
        misstated,
        "invoice string, branch string, n_lines bigint, expected decimal(28,2), ledger_amount decimal(28,2), "
        "overstated decimal(28,2)",
    )
