"""Approximate metrics from mergeable sketches. Each scans the invoices once and shuffles a few kilobytes per group."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.classify import is_named_customer
from tillbook.operators.frames import exprs, cast_to_schema
from tillbook.operators.invoices import (
    join_listed_branches,
    get_submitted_sales,
    with_channel,
)
from tillbook.sources.books import Source, open_books

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# With this many counters, the count error is below 0.1% of the branch's sales. A 0.75% threshold therefore
# keeps every amount with a frequency of at least 1%, and none below 0.5%. Fewer than 200 amounts can qualify.
CHANGE_COUNTERS = 4096
REPORTED_SHARE = 0.0075
MOST_FREQUENT = 200


def approx_distinct_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct count of named customers with a sale, over a cube of branch and month.

    A null branch or month means all branches or months. Subtotals merge the per-branch, per-month sketches.
    """
    books = open_books(spark, source)
    estimates = (
        join_listed_branches(get_submitted_sales(books), books)
        .filter("posting_date IS NOT NULL")
        .filter(is_named_customer("customer", books.rules))
        .groupBy("branch", "month")
        .agg(
            *exprs(
                "count(*) AS n_invoices",
                f"hll_sketch_agg(xxhash64(customer), {HLL_LOG_REGISTERS}) AS seen",
            )
        )
        .cube("branch", "month")
        .agg(
            *exprs(
                "sum(n_invoices) AS n_invoices",
                "hll_sketch_estimate(hll_union_agg(seen)) AS approx_customers",
            )
        )
    )
    return cast_to_schema(
        estimates,
        "branch string, month date, n_invoices bigint, approx_customers bigint",
    )


def approx_ticket_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the exact maximum sale amount per branch and channel."""
    books = open_books(spark, source)
    quantiles = {"p50": "0.5", "p90": "0.9", "p99": "0.99"}
    quantiles_expr = f"array({', '.join(quantiles.values())})"
    ticket_stats = (
        with_channel(get_submitted_sales(books), books.rules)
        .filter("grand_total > 0")
        .groupBy("pos_profile", "channel")
        .agg(
            *exprs(
                "count(*) AS n_invoices",
                "max(grand_total) AS largest",
                f"percentile_approx(bigint(grand_total * 100), {quantiles_expr}, {QUANTILE_ACCURACY}) AS cents",
            )
        )
        .selectExpr(
            "*",
            *[
                f"least(cents[{index}] * 0.01, largest) AS {name}"
                for index, name in enumerate(quantiles)
            ],
        )
    )
    return cast_to_schema(
        ticket_stats,
        "pos_profile string, channel string, n_invoices bigint, p50 decimal(18,2), p90 decimal(18,2), "
        "p99 decimal(18,2), largest decimal(18,2)",
    )


def approx_common_change_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the change amounts that occur in roughly 1% or more of each branch's sales that require change."""
    books = open_books(spark, source)
    frequent_amounts = (
        join_listed_branches(get_submitted_sales(books), books)
        .filter("change_amount > 0")
        .groupBy("branch")
        .agg(
            *exprs(
                "count(*) AS n_with_change",
                f"approx_top_k(bigint(change_amount * 100), {MOST_FREQUENT}, {CHANGE_COUNTERS}) AS frequent",
            )
        )
        .selectExpr(
            "branch", "n_with_change", "inline(frequent) AS (cents, approx_invoices)"
        )
        .filter(f"approx_invoices >= {REPORTED_SHARE} * n_with_change")
        .selectExpr("*", "cents * 0.01 AS change_amount")
    )
    return cast_to_schema(
        frequent_amounts,
        "branch string, change_amount decimal(18,2), n_with_change bigint, approx_invoices bigint",
    )
