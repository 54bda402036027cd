"""Credit sales: aging, customer statements, receivable balances and collection rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.business_time import explode_dates, in_period
from tillbook.functions.money import safe_divide, sum_or_zero, sums_or_zero
from tillbook.operators.frames import exprs, cast_to_schema, union_all
from tillbook.operators.invoices import (
    get_listed_branches,
    join_listed_branches,
    submitted_invoices,
    get_submitted_sales,
    with_channel,
)
from tillbook.operators.ordered import with_running_totals
from tillbook.operators.payments import (
    sum_allocations_by_day,
    invoice_allocations,
    with_received,
)
from tillbook.periods import PERIOD_END, PERIOD_START, DateLike, Period, as_date
from tillbook.sources.books import Source, open_books

AGING_BUCKETS = {
    "days_0_30": "age <= 30",
    "days_31_60": "age > 30 AND age <= 60",
    "days_61_90": "age > 60 AND age <= 90",
    "days_over_90": "age > 90",
}


def credit_aging(
    spark: SparkSession, source: Source, as_of: DateLike = PERIOD_END
) -> DataFrame:
    """Return each customer's outstanding balance on `as_of` by aging bucket. Overpayments do not offset other sales."""
    books = open_books(spark, source)
    as_of_date = F.lit(as_date(as_of))
    sales = get_submitted_sales(books).filter(F.col("posting_date") <= as_of_date)
    aged_balances = (
        with_received(
            sales, invoice_allocations(books).filter(F.col("entry_date") <= as_of_date)
        )
        .filter("credit > received")
        .withColumn("age", F.datediff(as_of_date, "posting_date"))
        .groupBy("customer")
        .agg(
            *exprs("count(*) AS n_invoices", "min(posting_date) AS oldest_date"),
            *[
                sum_or_zero("credit - received", where=condition).alias(name)
                for name, condition in AGING_BUCKETS.items()
            ],
            F.expr("sum(credit - received) AS open_total"),
        )
    )
    amount_fields = ", ".join(
        f"{name} decimal(28,2)" for name in [*AGING_BUCKETS, "open_total"]
    )
    return cast_to_schema(
        aged_balances,
        f"customer string, n_invoices bigint, oldest_date date, {amount_fields}",
    )


def customer_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Build a statement of account for each customer: credit charges and payments, with a running balance.

    A payment entry produces one line per customer, regardless of how many invoices it pays. A platform's
    statement grows with its sales, so line numbers and balances are computed in parallel slices to handle the skew.
    """
    books = open_books(spark, source)
    invoices = submitted_invoices(books).filter("customer IS NOT NULL")
    charges = invoices.selectExpr(
        "customer",
        "posting_date",
        "'invoice' AS kind",
        "invoice AS document",
        "credit AS amount",
    )
    payments = (
        invoice_allocations(books)
        .join(invoices, "invoice")
        .groupBy(*exprs("customer", "entry_date AS posting_date", "entry AS document"))
        .agg(*exprs("'payment' AS kind", "-sum(amount) AS amount"))
    )
    statements = with_running_totals(
        union_all(charges, payments).filter("amount != 0"),
        keys=["customer"],
        order=["posting_date", "kind", "document"],
        line_no="1",
        balance="amount",
    )
    return cast_to_schema(
        statements,
        "customer string, line_no bigint, posting_date date, kind string, document string, "
        "amount decimal(28,2), balance decimal(28,2)",
    )


def daily_receivable_balance(
    spark: SparkSession,
    source: Source,
    from_date: DateLike = PERIOD_START,
    to_date: DateLike = PERIOD_END,
) -> DataFrame:
    """Roll each branch's receivables forward by calendar day: opening, new credit, settled and closing.

    An allocation is settled on its payment entry's date, so an advance is settled before its invoice exists.
    """
    books = open_books(spark, source)
    period = Period.of(from_date, to_date)
    invoices = join_listed_branches(submitted_invoices(books), books).filter(
        "posting_date IS NOT NULL"
    )
    balances = (
        union_all(
            invoices.selectExpr(
                "branch", "posting_date AS day", "credit AS new_credit"
            ),
            invoice_allocations(books)
            .join(invoices, "invoice")
            .selectExpr("branch", "entry_date AS day", "amount AS settled"),
            get_listed_branches(books).withColumn("day", explode_dates(period)),
        )
        .filter(F.col("day") <= period.last)
        .groupBy("branch", "day")
        .agg(*sums_or_zero("new_credit", "settled"))
        .selectExpr(
            "*",
            "sum(new_credit - settled) OVER (PARTITION BY branch ORDER BY day) AS closing",
        )
        .filter(in_period("day", period))
        .selectExpr("*", "closing - new_credit + settled AS opening")
    )
    return cast_to_schema(
        balances,
        "branch string, day date, opening decimal(28,2), new_credit decimal(28,2), settled decimal(28,2), "
        "closing decimal(28,2)",
    )


def credit_collection_cohorts(
    spark: SparkSession,
    source: Source,
    horizons: Sequence[int] = (0, 7, 14, 30, 60, 90),
) -> DataFrame:
    """Return the credit collected within each of `horizons` (in days), by sale month and channel."""
    books = open_books(spark, source)
    sales = with_channel(get_submitted_sales(books), books.rules).filter(
        "posting_date IS NOT NULL AND credit > 0"
    )
    horizon_structs = ", ".join(
        f"struct({days:d} AS within_days, sum(if(entry_date <= posting_date + {days:d}, amount, 0)) AS received)"
        for days in horizons
    )
    cohorts = (
        sales.join(sum_allocations_by_day(books), "invoice", "left")
        .groupBy("invoice", "month", "channel", "credit")
        .agg(F.expr(f"array({horizon_structs}) AS by_horizon"))
        .selectExpr("month", "channel", "credit", "inline(by_horizon)")
        .groupBy("month", "channel", "within_days")
        .agg(
            *exprs(
                "count(*) AS n_invoices",
                "sum(credit) AS credit",
                "sum(least(greatest(received, 0), credit)) AS collected",
                "count_if(received >= credit) AS n_settled",
            )
        )
        .withColumn("collected_share", safe_divide("collected", "credit"))
    )
    return cast_to_schema(
        cohorts,
        "month date, channel string, within_days int, n_invoices bigint, credit decimal(28,2), "
        "collected decimal(28,2), n_settled bigint, collected_share double",
    )
