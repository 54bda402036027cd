"""Explain and quantify discrepancies between reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.business_time import (
    business_date,
    is_on_cutoff,
    has_valid_timestamp,
)
from tillbook.functions.classify import is_branch_cash, contains_cash, starts_with_cash
from tillbook.functions.money import sums_or_zero
from tillbook.operators.frames import exprs, cast_to_schema, union_all
from tillbook.operators.invoices import submitted_invoices
from tillbook.operators.payments import (
    invoice_allocations,
    sum_by_mode,
    get_till_payments,
    with_cash_type,
)
from tillbook.sources.books import Source, open_books


def report_rule_differences(spark: SparkSession, source: Source) -> DataFrame:
    """Find invoices whose amount in the precedence, all-branches or till report differs from their total."""
    books = open_books(spark, source)
    till_payments = (
        get_till_payments(books)
        .groupBy("invoice", "mode")
        .agg(
            *exprs(
                "sum(amount) AS amount",
                "count_if(is_own) AS n_own",
                "sum(if(is_own, amount, 0)) AS own",
            )
        )
        .transform(with_cash_type, books)
        .withColumn("named_cash", starts_with_cash("mode"))
    )
    allocations = invoice_allocations(books).selectExpr(
        "invoice", "coalesce(amount, 0) AS allocated"
    )
    # `named_cash` is null when the mode is null, so those rows count as neither cash nor non-cash.
    aggregations = {
        "n_allocations": "count(allocated)",
        "allocated": "sum(allocated)",
        "n_modes": "count(n_own)",
        "n_cash_type_modes": "count_if(is_cash)",
        "till_sum": "sum(amount)",
        "noncash": "sum(if(NOT named_cash, amount, 0))",
        "n_own": "sum(n_own)",
        "n_own_modeless": "sum(if(mode IS NULL, n_own, 0))",
        "n_own_cash": "sum(if(named_cash, n_own, 0))",
        "own_noncash": "sum(if(NOT named_cash, own, 0))",
        "own_with_mode": "sum(if(mode IS NULL, 0, own))",
    }
    payments = (
        union_all(till_payments, allocations)
        .groupBy("invoice")
        .agg(*exprs(*[f"{sql} AS {name}" for name, sql in aggregations.items()]))
    )
    discrepancies = (
        submitted_invoices(books)
        .join(payments, "invoice", "left")
        .withColumns({name: F.expr(f"coalesce({name}, 0)") for name in aggregations})
        .selectExpr(
            "invoice",
            "pos_profile",
            "total AS grand_total",
            """CASE WHEN n_allocations > 0 THEN allocated * greatest(n_modes, 1)
                    WHEN n_modes > 0 THEN till_sum - change * n_cash_type_modes
                    ELSE total END AS precedence_amount""",
            """CASE WHEN is_return OR n_own = 0 THEN total * greatest(n_own, 1)
                    ELSE total * n_own_modeless + (paid - change - noncash) * n_own_cash + own_noncash
               END AS pooled_amount""",
            """CASE WHEN n_own = 0 THEN total
                    ELSE total * n_own_modeless + own_with_mode - change * (n_own - n_own_modeless)
               END AS pos_amount""",
        )
        .filter(
            "precedence_amount != grand_total OR pooled_amount != grand_total OR pos_amount != grand_total"
        )
    )
    return cast_to_schema(
        discrepancies,
        "invoice string, pos_profile string, grand_total decimal(28,2), precedence_amount decimal(28,2), "
        "pooled_amount decimal(28,2), pos_amount decimal(28,2)",
    )


def cutoff_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each branch's daily sales by calendar date and under both business-day cutoffs.

    A sale posted exactly at a cutoff counts toward both adjacent days. `shared_HHMM` is the part of
    `total_HHMM` that is also counted on the next day.
    """
    books = open_books(spark, source)
    cutoffs = {
        f"{cutoff:%H%M}": cutoff
        for cutoff in sorted({books.rules.chain_cutoff, books.rules.branch_cutoff})
    }
    cutoff_columns = {}
    stack_rows = ["'calendar_total', posting_date"]
    for name, cutoff in cutoffs.items():
        cutoff_columns[f"day_{name}"] = F.when(F.col("is_timed"), business_date(cutoff))
        cutoff_columns[f"on_{name}"] = is_on_cutoff(cutoff)
        day_before = f"if(on_{name}, day_{name} - 1, NULL)"
        stack_rows += [
            f"'total_{name}', day_{name}",
            f"'total_{name}', {day_before}",
            f"'shared_{name}', {day_before}",
        ]
    metrics = [
        "calendar_total",
        *[f"{prefix}_{name}" for prefix in ("total", "shared") for name in cutoffs],
    ]
    daily_totals = (
        submitted_invoices(books)
        .withColumn("is_timed", has_valid_timestamp())
        .withColumns(cutoff_columns)
        .groupBy("pos_profile", "posting_date", *cutoff_columns)
        .agg(*sums_or_zero("total"))
        .selectExpr(
            "pos_profile",
            "total",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (figure, day)",
        )
        .filter("day IS NOT NULL")
        .groupBy("pos_profile", "day")
        .agg(
            *exprs(
                *[
                    f"sum(if(figure = '{metric}', total, 0)) AS {metric}"
                    for metric in metrics
                ]
            )
        )
    )
    return cast_to_schema(
        daily_totals,
        "pos_profile string, day date, "
        + ", ".join(f"{name} decimal(28,2)" for name in metrics),
    )


def cash_definition_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Sum till payments by branch and mode, and flag which of the reports' four cash definitions match the mode.

    The definitions use the mode's configured type, a name prefix, a name substring, or the branch's own
    cash mode. A row is `disputed` if they do not all agree.
    """
    books = open_books(spark, source)
    cash_definitions = {
        "by_type": F.col("is_cash"),
        "by_prefix": starts_with_cash("mode").eqNullSafe(True),
        "by_substring": contains_cash("mode").eqNullSafe(True),
        "by_branch": is_branch_cash("pos_profile", "mode", books.rules),
    }
    comparison = (
        sum_by_mode(get_till_payments(books))
        .join(submitted_invoices(books), "invoice")
        .groupBy("pos_profile", "mode")
        .agg(*sums_or_zero("n_rows", "amount"))
        .transform(with_cash_type, books)
        .withColumns(cash_definitions)
        .selectExpr(
            "*",
            "mode AS mode_of_payment",
            f"least({', '.join(cash_definitions)}) != greatest({', '.join(cash_definitions)}) AS disputed",
        )
    )
    return cast_to_schema(
        comparison,
        "pos_profile string, mode_of_payment string, n_rows bigint, amount decimal(28,2), by_type boolean, "
        "by_prefix boolean, by_substring boolean, by_branch boolean, disputed boolean",
    )
