"""Detect likely duplicate documents and returns with no matching sale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.business_time import (
    has_valid_timestamp,
    microseconds_between,
    posting_timestamp,
    seconds_between,
)
from tillbook.functions.money import sums_or_zero
from tillbook.operators.frames import exprs, join_null_safe, cast_to_schema, union_all
from tillbook.operators.invoices import (
    submitted_invoices,
    get_submitted_sales,
    with_posting_timestamp,
)
from tillbook.operators.materialize import broadcast_if_small, materialize
from tillbook.operators.ordered import with_previous_non_null
from tillbook.operators.payments import (
    get_all_invoice_allocations,
    get_invoice_till_payments,
    get_submitted_entries,
)
from tillbook.sources.books import Source, open_books


def duplicate_invoice_suspects(
    spark: SparkSession, source: Source, within_seconds: int = 60
) -> DataFrame:
    """Find sales posted at most `within_seconds` after another with the same branch, customer and total."""
    books = open_books(spark, source)
    match_keys = ["pos_profile", "customer", "grand_total"]
    sales = (
        with_posting_timestamp(get_submitted_sales(books), books.rules)
        .filter("pos_profile IS NOT NULL AND customer IS NOT NULL AND grand_total > 0")
        .selectExpr("invoice", "posted_at", *match_keys)
    )
    suspected_duplicates = (
        with_previous_non_null(
            sales,
            match_keys,
            ["posted_at", "invoice"],
            previous_invoice="invoice",
            previous_at="posted_at",
        )
        .withColumn("gap_micros", microseconds_between("previous_at", "posted_at"))
        .filter(F.col("gap_micros") <= within_seconds * 1_000_000)
    )
    return cast_to_schema(
        suspected_duplicates,
        "invoice string, previous_invoice string, pos_profile string, customer string, "
        "grand_total decimal(18,2), gap_micros bigint",
    )


def duplicate_payment_suspects(
    spark: SparkSession, source: Source, within_days: int = 3
) -> DataFrame:
    """Find pairs of payment entries with the same invoice, amount and mode, at most `within_days` apart.

    `overpaid` flags invoices whose payments exceed their total. The date is part of the join key, so the
    join never produces pairs outside the date window.
    """
    books = open_books(spark, source)
    # Aggregating after the join would depend on the join's partitioning and prevent splitting a skewed payout.
    entry_totals = materialize(
        get_all_invoice_allocations(books)
        .groupBy("invoice", "entry")
        .agg(*sums_or_zero("amount"))
    )
    allocations = materialize(entry_totals.join(get_submitted_entries(books), "entry"))
    multi_payment_invoices = broadcast_if_small(
        allocations.groupBy("invoice")
        .agg(*exprs("count(*) AS n_entries", "sum(amount) AS allocated"))
        .filter("n_entries > 1")
        .join(submitted_invoices(books), "invoice")
        .selectExpr(
            "invoice", "abs(paid - change + allocated) > abs(total) AS overpaid"
        )
    )
    candidates = allocations.filter("amount != 0 AND entry_date IS NOT NULL").join(
        multi_payment_invoices, "invoice"
    )
    match_keys = ["invoice", "amount", "mode"]
    earlier = candidates.withColumn(
        "days_apart", F.explode(F.lit(list(range(within_days + 1))))
    ).selectExpr(
        *match_keys,
        "entry_date + days_apart AS entry_date",
        "entry AS earlier",
        "days_apart",
        "overpaid",
    )
    suspected_duplicates = (
        join_null_safe(
            earlier,
            candidates.selectExpr(*match_keys, "entry_date", "entry"),
            [*match_keys, "entry_date"],
        )
        .filter("days_apart > 0 OR earlier < entry")
        .selectExpr(
            "*",
            "least(earlier, entry) AS entry_a",
            "greatest(earlier, entry) AS entry_b",
        )
    )
    return cast_to_schema(
        suspected_duplicates,
        "invoice string, entry_a string, entry_b string, amount decimal(28,2), days_apart int, overpaid boolean",
    )


def duplicate_till_row_suspects(spark: SparkSession, source: Source) -> DataFrame:
    """Find invoices with multiple till rows of the same mode and amount, which may be duplicates.

    `confirmed` is true when the till rows sum to the amount paid only after deduplication.
    """
    books = open_books(spark, source)
    suspected_duplicates = (
        get_invoice_till_payments(books)
        .filter("amount != 0")
        .groupBy("invoice", "mode", "amount")
        .agg(F.expr("count(*) - 1 AS repeats"))
        .groupBy("invoice")
        .agg(
            *exprs(
                "sum(repeats) AS n_repeats",
                "sum(amount * repeats) AS repeated_amount",
                "sum(amount) AS once",
            )
        )
        .filter("n_repeats > 0")
        .join(submitted_invoices(books), "invoice")
        .selectExpr("*", "paid = once AND repeated_amount != 0 AS confirmed")
    )
    return cast_to_schema(
        suspected_duplicates,
        "invoice string, pos_profile string, n_repeats bigint, repeated_amount decimal(28,2), confirmed boolean",
    )


def return_sale_matching(
    spark: SparkSession, source: Source, within_days: int = 14
) -> DataFrame:
    """Match each return to the latest preceding sale with the same branch, customer and amount, if any.

    This is an as-of join with a lookback of `within_days`: returns and candidate sales are unioned and
    ordered by time, and the last sale is forward-filled onto each return.
    """
    match_keys = ["pos_profile", "customer", "refund"]
    invoices = (
        submitted_invoices(open_books(spark, source))
        .filter("is_return OR grand_total >= 0")
        .withColumns(
            {
                "posted_at": F.when(has_valid_timestamp(), posting_timestamp()),
                "refund": F.abs("grand_total"),
            }
        )
        .selectExpr("invoice", "is_return", "posted_at", *match_keys)
    )
    returns = materialize(invoices.filter("is_return"))
    return_keys = broadcast_if_small(returns.select(match_keys).distinct())
    sales = invoices.filter("NOT is_return").join(return_keys, match_keys, "left_semi")
    is_recent = (
        microseconds_between("last_sale.posted_at", "posted_at")
        <= within_days * 86_400_000_000
    )
    matched = (
        with_previous_non_null(
            union_all(returns, sales),
            keys=match_keys,
            order=["posted_at", "is_return", "invoice"],
            last_sale="if(is_return, NULL, struct(invoice, posted_at))",
        )
        .filter("is_return")
        .withColumn("last_sale", F.when(is_recent, F.col("last_sale")))
        .withColumns(
            {
                "sale": F.col("last_sale.invoice"),
                "gap_seconds": seconds_between("last_sale.posted_at", "posted_at"),
            }
        )
    )
    return cast_to_schema(
        matched,
        "invoice string, pos_profile string, customer string, refund decimal(18,2), sale string, "
        "gap_seconds bigint",
    )
