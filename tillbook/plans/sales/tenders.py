"""Reports on payment modes and cash drawer balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.classify import mode_family
from tillbook.functions.money import safe_divide, sum_or_zero, sums_or_zero
from tillbook.operators.frames import exprs, cast_to_schema, union_all
from tillbook.operators.invoices import (
    submitted_invoices,
    get_submitted_sales,
    with_posting_timestamp,
    with_channel,
)
from tillbook.operators.materialize import materialize
from tillbook.operators.ordered import with_range_slice
from tillbook.operators.payments import (
    invoice_allocations,
    get_invoice_till_payments,
    sum_till_cash,
    with_cash_type,
)
from tillbook.rules import CREDIT_SALE, NO_MODE
from tillbook.sources.books import Source, open_books


def tender_mix_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate till payments by branch, month, channel and payment mode family, with all subtotals.

    `level` is the grouping ID: a bitmask with 8, 4, 2 and 1 set when the respective dimension is rolled up.

    An invoice has one branch, month and channel, so it can only be double-counted across families.
    Flagging one family per invoice turns the distinct count into a sum, so the cube runs over
    a few thousand pre-aggregated rows instead of all till payments.
    """
    books = open_books(spark, source)
    dimensions = ["pos_profile", "month", "channel", "family"]
    preaggregated_df = (
        get_invoice_till_payments(books)
        .groupBy("invoice", mode_family("mode", books.rules).alias("family"))
        .agg(*exprs("count(*) AS n_rows", "sum(amount) AS amount"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY invoice ORDER BY family) = 1 AS is_marked",
        )
        .join(with_channel(submitted_invoices(books), books.rules), "invoice")
        .groupBy(*dimensions)
        .agg(
            *exprs("count(*) AS n_using", "count_if(is_marked) AS n_marked"),
            *sums_or_zero("n_rows", "amount"),
        )
    )
    cube_df = preaggregated_df.cube(*dimensions).agg(
        *exprs(
            "grouping_id() AS level",
            "if(grouping(family) = 1, sum(n_marked), sum(n_using)) AS n_invoices",
        ),
        *sums_or_zero("n_rows", "amount"),
    )
    return cast_to_schema(
        cube_df,
        "level int, pos_profile string, month date, channel string, family string, n_rows bigint, "
        "n_invoices bigint, amount decimal(28,2)",
    )


def split_tender_combinations(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by channel and payment mode combination, with each one's share of the channel's invoices."""
    books = open_books(spark, source)
    invoice_modes_df = (
        union_all(
            get_invoice_till_payments(books),
            invoice_allocations(books).select("invoice", "mode", "amount"),
        )
        .groupBy("invoice", F.expr(f"coalesce(mode, '{NO_MODE}') AS tender"))
        .agg(*sums_or_zero("amount"))
        .filter("amount > 0")
        .groupBy("invoice")
        .agg(F.expr("array_join(sort_array(collect_list(tender)), ' + ') AS joined"))
    )
    combinations_df = materialize(
        with_channel(get_submitted_sales(books), books.rules)
        .join(invoice_modes_df, "invoice", "left")
        .groupBy("channel", F.expr(f"coalesce(joined, '{CREDIT_SALE}') AS combination"))
        .agg(*exprs("count(*) AS n_invoices", "sum(total) AS grand_total"))
    )
    channel_totals_df = combinations_df.groupBy("channel").agg(
        F.expr("sum(n_invoices) AS n_in_channel")
    )
    return cast_to_schema(
        combinations_df.join(F.broadcast(channel_totals_df), "channel").withColumn(
            "invoice_share", safe_divide("n_invoices", "n_in_channel")
        ),
        "channel string, combination string, n_invoices bigint, grand_total decimal(28,2), invoice_share double",
    )


def cash_drawer_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the closing, peak and lowest cash balance per branch and business day, starting each day at 0.

    Busy days are range-partitioned into slices whose running balances are computed in parallel from 0.
    Each slice's maximum and minimum are then offset by the cumulative total of the preceding slices.
    """
    books = open_books(spark, source)
    day_keys = ["pos_profile", "business_date"]
    movements_df = (
        with_posting_timestamp(submitted_invoices(books), books.rules)
        .join(sum_till_cash(books), "invoice")
        .selectExpr(
            *day_keys,
            "posted_at",
            "invoice",
            "if(is_return, -abs(cash), cash - change) AS movement",
        )
    )
    day_partition = f"PARTITION BY {', '.join(day_keys)}"
    slice_balances_df = (
        with_range_slice(movements_df, [*day_keys, "posted_at", "invoice"])
        .selectExpr(
            "*",
            f"sum(movement) OVER ({day_partition}, slice ORDER BY posted_at, invoice) AS balance",
        )
        .groupBy(*day_keys, "slice")
        .agg(
            *exprs(
                "count(*) AS n_invoices",
                "sum(movement) AS closing",
                "max(balance) AS peak",
                "min(balance) AS low",
                "min_by(posted_at, struct(-balance, posted_at)) AS peak_at",
            )
        )
    )
    daily_balances_df = (
        slice_balances_df.selectExpr(
            "*",
            f"sum(closing) OVER ({day_partition} ORDER BY slice) - closing AS opening",
        )
        .groupBy(*day_keys)
        .agg(
            *sums_or_zero("n_invoices", "closing"),
            *exprs(
                "max(opening + peak) AS peak",
                "min(opening + low) AS low",
                "min_by(peak_at, struct(-(opening + peak), slice)) AS peak_at",
            ),
        )
    )
    return cast_to_schema(
        daily_balances_df,
        "pos_profile string, business_date date, n_invoices bigint, closing decimal(28,2), peak decimal(28,2), "
        "low decimal(28,2), peak_at timestamp_ntz",
    )


def cash_share_outliers(
    spark: SparkSession, source: Source, min_days: int = 14, mad_threshold: int = 5
) -> DataFrame:
    """Flag outliers in each branch's daily cash share, to detect failed card terminals or missing cash.

    Shares are in basis points. A day is an outlier if it is more than `mad_threshold` median absolute
    deviations (MAD) from the branch median and the branch has at least `min_days` days of data.
    """
    books = open_books(spark, source)
    invoice_payments_df = (
        with_cash_type(get_invoice_till_payments(books).filter("amount > 0"), books)
        .groupBy("invoice")
        .agg(
            F.expr("sum(amount) AS takings"),
            sum_or_zero("amount", where="is_cash").alias("cash"),
        )
    )
    lower_median = "int(percentile_disc(0.5) WITHIN GROUP (ORDER BY {}) OVER (PARTITION BY pos_profile))"
    daily_shares_df = (
        with_posting_timestamp(get_submitted_sales(books), books.rules)
        .join(invoice_payments_df, "invoice")
        .groupBy("pos_profile", "business_date")
        .agg(*sums_or_zero("takings", "cash"))
        .selectExpr("*", "cash * 10000 div takings AS cash_bp")
        .selectExpr(
            "*",
            f"{lower_median.format('cash_bp')} AS median_bp",
            "count(*) OVER (PARTITION BY pos_profile) AS n_days",
        )
        .selectExpr(
            "*", f"{lower_median.format('abs(cash_bp - median_bp)')} AS spread_bp"
        )
        .selectExpr(
            "*",
            f"""n_days >= {min_days:d} AND spread_bp > 0
                AND abs(cash_bp - median_bp) > {mad_threshold:d} * spread_bp AS is_outlier""",
        )
    )
    return cast_to_schema(
        daily_shares_df,
        "pos_profile string, business_date date, takings decimal(28,2), cash_bp int, median_bp int, "
        "spread_bp int, is_outlier boolean",
    )
