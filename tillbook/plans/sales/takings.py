"""Sales reports: monthly VAT, hourly and daily trends, and top customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.business_time import explode_dates, in_period
from tillbook.functions.classify import is_named_customer
from tillbook.functions.money import (
    included_vat,
    safe_divide,
    sum_or_zero,
    sums_or_zero,
)
from tillbook.operators.frames import exprs, cast_to_schema, union_all
from tillbook.operators.invoices import (
    get_listed_branches,
    join_listed_branches,
    submitted_invoices,
    get_submitted_sales,
    with_posting_timestamp,
)
from tillbook.operators.materialize import materialize
from tillbook.periods import PERIOD_END, PERIOD_START, DateLike, Period
from tillbook.sources.books import Source, open_books


def monthly_vat(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales, returns and included VAT by branch and month for the tax return.

    `vat` is rounded once per month and `vat_by_invoice` once per invoice; `rounding_gap` is their difference.
    """
    books = open_books(spark, source)
    monthly_df = (
        submitted_invoices(books)
        .filter("posting_date IS NOT NULL")
        .groupBy("pos_profile", "month")
        .agg(
            *exprs("count(*) AS n_invoices", "sum(net_total) AS gross"),
            sum_or_zero("total", where="NOT is_return").alias("sales_total"),
            F.sum(included_vat("net_total", books.rules)).alias("vat_by_invoice"),
        )
        .withColumn("vat", included_vat("gross", books.rules))
        .selectExpr(
            "*",
            "sales_total - gross AS returns_total",
            "gross - vat AS net",
            "vat - vat_by_invoice AS rounding_gap",
        )
    )
    amount_cols = [
        "sales_total",
        "returns_total",
        "gross",
        "vat",
        "net",
        "vat_by_invoice",
        "rounding_gap",
    ]
    return cast_to_schema(
        monthly_df,
        "pos_profile string, month date, n_invoices bigint, "
        + ", ".join(f"{name} decimal(28,2)" for name in amount_cols),
    )


def hourly_sales_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate branch sales by business weekday (1 is Monday) and clock hour, to plan staffing and the day cutoff."""
    books = open_books(spark, source)
    hourly_df = (
        with_posting_timestamp(get_submitted_sales(books), books.rules)
        .groupBy(
            *exprs(
                "pos_profile",
                "weekday(business_date) + 1 AS weekday",
                "hour(posted_at) AS hour",
            )
        )
        .agg(
            *exprs(
                "count(*) AS n_invoices",
                "count(DISTINCT business_date) AS n_days",
                "sum(total) AS sales_total",
            )
        )
        .withColumn(
            "invoice_share",
            safe_divide(
                "n_invoices", "sum(n_invoices) OVER (PARTITION BY pos_profile)"
            ),
        )
    )
    return cast_to_schema(
        hourly_df,
        "pos_profile string, weekday int, hour int, n_invoices bigint, n_days bigint, "
        "sales_total decimal(28,2), invoice_share double",
    )


def branch_daily_trend(
    spark: SparkSession,
    source: Source,
    from_date: DateLike = PERIOD_START,
    to_date: DateLike = PERIOD_END,
) -> DataFrame:
    """Compute net sales per branch and business day, including days with no sales.

    Adds the 7-day lag, rolling 7-day total, month-to-date total and daily rank across branches.
    The windows run over one row per branch and day, so their size is independent of sales volume.
    """
    books = open_books(spark, source)
    period = Period.of(from_date, to_date)
    extended_period = period.widened(before=max(7, period.first.day - 1))
    invoices_df = submitted_invoices(books).filter(
        in_period("posting_date", extended_period.widened(after=1))
    )
    branch_window = "PARTITION BY branch ORDER BY business_date"
    trend_df = (
        union_all(
            with_posting_timestamp(
                join_listed_branches(invoices_df, books), books.rules
            ).selectExpr("branch", "business_date", "net_total AS net_sales"),
            get_listed_branches(books).withColumn(
                "business_date", explode_dates(extended_period)
            ),
        )
        .groupBy("branch", "business_date")
        .agg(*sums_or_zero("net_sales"))
        .selectExpr(
            "*",
            f"lag(net_sales, 7) OVER ({branch_window}) AS week_before",
            f"sum(net_sales) OVER ({branch_window} ROWS 6 PRECEDING) AS last_7_days",
            """sum(net_sales) OVER (
                PARTITION BY branch, trunc(business_date, 'month') ORDER BY business_date) AS month_to_date""",
        )
        .filter(in_period("business_date", period))
        .selectExpr(
            "*",
            "rank() OVER (PARTITION BY business_date ORDER BY net_sales DESC) AS day_rank",
        )
    )
    return cast_to_schema(
        trend_df,
        "branch string, business_date date, net_sales decimal(28,2), week_before decimal(28,2), "
        "last_7_days decimal(28,2), month_to_date decimal(28,2), day_rank int",
    )


def top_home_customers(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """Return each branch's top named customers by net sales, with their share of its named-customer sales."""
    books = open_books(spark, source)
    customer_sales_df = materialize(
        join_listed_branches(submitted_invoices(books), books)
        .filter(is_named_customer("customer", books.rules))
        .groupBy("branch", "customer")
        .agg(
            *exprs(
                "count(*) AS n_invoices",
                "sum(net_total) AS net_sales",
                "max(posting_date) AS last_date",
            )
        )
        .filter("net_sales > 0")
    )
    # Filtering directly on the row number lets each task keep only its local top N before the shuffle.
    top_df = customer_sales_df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY branch ORDER BY net_sales DESC, customer) AS place",
    ).filter(F.col("place") <= top_n)
    branch_sales_df = customer_sales_df.groupBy("branch").agg(
        F.expr("sum(net_sales) AS branch_sales")
    )
    return cast_to_schema(
        top_df.join(branch_sales_df, "branch").withColumn(
            "share", safe_divide("net_sales", "branch_sales")
        ),
        "branch string, place int, customer string, n_invoices bigint, net_sales decimal(28,2), "
        "last_date date, share double",
    )
