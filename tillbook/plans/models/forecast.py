"""Daily sales forecast for each branch.

    forecast = branch weekday baseline * chain-wide trend * chain-wide day-of-month factor
               * recent branch level

Trend and day-of-month seasonality (the payday peak) are estimated across the whole chain, whose totals are far less
noisy than a single branch's. Invoices are aggregated once; the model is then fitted on one row per branch and day.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.business_time import explode_dates
from tillbook.operators.frames import exprs, cast_to_schema, union_all
from tillbook.operators.invoices import (
    get_listed_branches,
    join_listed_branches,
    get_submitted_sales,
    with_posting_timestamp,
)
from tillbook.operators.materialize import materialize
from tillbook.periods import PERIOD_END, DateLike, Period, as_date
from tillbook.sources.books import Books, Source, open_books

HORIZON_DAYS = 14
TRAINING_END_DATE = PERIOD_END - timedelta(days=HORIZON_DAYS)

# Trend and seasonality are fitted on all history; the level is exponentially weighted with a three-week half-life.
LEVEL_HALF_LIFE_DAYS = 21

# Longer gaps between sales are treated as a branch closure and are not filled with zero-sales days.
MAX_INACTIVE_DAYS = 120

# The slope is damped by half with this many days of history, and the trend factor is floored at MIN_TREND.
TREND_DAMPING_DAYS = 28
MIN_TREND = 0.1

# For training, outlier days (e.g. one huge order) are capped at this multiple of the branch's 90th percentile.
OUTLIER_DAY_FACTOR = 2

# A branch is considered closed once it has been inactive for this multiple of its average gap between trading days.
CLOSURE_GAP_MULTIPLIER = 7


def branch_sales_forecast(
    spark: SparkSession,
    source: Source,
    training_end_date: DateLike = TRAINING_END_DATE,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each branch's `forecast` and `actual` sales for the business days after `training_end_date`.

    Later invoices do not affect the forecast. Branches with no sales up to that date are omitted.
    """
    training_end = as_date(training_end_date)
    forecast = (
        _aggregate_daily_sales(open_books(spark, source), training_end, horizon_days)
        .withColumn("ahead", F.datediff("business_date", F.lit(training_end)))
        .transform(_with_training_sales)
        .transform(_with_weekday_baseline)
        .transform(_with_trend_and_seasonality)
        .transform(_with_recent_level)
        .filter("ahead > 0")
        .selectExpr(
            "*", "if(is_closed, 0, round(coalesce(expected * level, 0), 2)) AS forecast"
        )
    )
    return cast_to_schema(
        forecast,
        "branch string, business_date date, actual decimal(28,2), forecast double",
    )


def _ordered_group_window(*keys: str) -> str:
    """Build a window clause over the whole partition, ordered so that floating-point sums are deterministic."""
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY business_date, branch {unbounded_frame})"


def _aggregate_daily_sales(
    books: Books, training_end: date, horizon_days: int
) -> DataFrame:
    """Return daily `actual` sales and a `traded` flag for each listed branch, starting from its first sale."""
    horizon = Period(
        training_end + timedelta(days=1), training_end + timedelta(days=horizon_days)
    )
    sales = get_submitted_sales(books).filter(
        F.col("posting_date") <= horizon.widened(after=1).last
    )
    daily_totals = materialize(
        with_posting_timestamp(join_listed_branches(sales, books), books.rules)
        .filter(F.col("business_date") <= horizon.last)
        .groupBy("branch", "business_date")
        .agg(F.expr("sum(total) AS total"))
    )
    open_days = (
        daily_totals.filter(F.col("business_date") <= training_end)
        .selectExpr(
            "*",
            "lead(business_date) OVER (PARTITION BY branch ORDER BY business_date) AS next_sale",
        )
        .filter(
            f"next_sale IS NULL OR datediff(next_sale, business_date) <= {MAX_INACTIVE_DAYS}"
        )
        .selectExpr(
            "branch",
            f"explode(sequence(business_date, coalesce(next_sale, DATE '{training_end}'))) AS business_date",
        )
    )
    return (
        union_all(
            daily_totals,
            open_days,
            get_listed_branches(books).withColumn(
                "business_date", explode_dates(horizon)
            ),
        )
        .groupBy("branch", "business_date")
        .agg(*exprs("coalesce(sum(total), 0) AS actual", "count(total) > 0 AS traded"))
    )


def _with_training_sales(daily: DataFrame) -> DataFrame:
    """Drop branches with no sales history and add `known`: clipped sales on training days, otherwise null."""
    branch_window = _ordered_group_window("branch")
    return (
        daily.selectExpr("*", "if(traded AND ahead <= 0, ahead, NULL) AS trading_day")
        .selectExpr(
            "*",
            f"max(trading_day) {branch_window} AS last_traded",
            f"count(trading_day) {branch_window} AS n_traded",
            "row_number() OVER (PARTITION BY branch ORDER BY business_date, branch) AS day_number",
            f"percentile(nvl2(trading_day, actual, NULL), 0.9) {branch_window} AS good_day",
        )
        .selectExpr(
            "*",
            f"max(nvl2(trading_day, day_number, NULL)) {branch_window} AS n_open_days",
        )
        .filter("n_traded > 0")
        .selectExpr(
            "*",
            f"-last_traded >= {CLOSURE_GAP_MULTIPLIER} * n_open_days / n_traded AS is_closed",
            f"""CASE WHEN ahead <= if(is_closed, last_traded, 0)
                     THEN greatest(least(double(actual), {OUTLIER_DAY_FACTOR} * good_day), 0) END AS known""",
        )
    )


def _with_weekday_baseline(daily: DataFrame) -> DataFrame:
    """Add `usual` (the branch's weekday baseline) and `chain_index` (the ratio of chain-wide sales to baseline)."""
    branch_window = _ordered_group_window("branch")
    weekday_window = _ordered_group_window("branch", "weekday(business_date)")
    date_window = _ordered_group_window("business_date")
    baseline_expr = (
        f"coalesce(avg(known) {weekday_window}, avg(known) {branch_window}) AS usual"
    )
    chain_index_expr = f"try_divide(sum(known) {date_window}, sum(nvl2(known, usual, 0)) {date_window}) AS chain_index"
    return daily.selectExpr("*", baseline_expr).selectExpr("*", chain_index_expr)


def _with_trend_and_seasonality(daily: DataFrame) -> DataFrame:
    """Add `expected`: the weekday baseline scaled by the chain-wide trend and day-of-month factor.

    Both are damped towards no effect when there are few training days.
    """
    branch_window = _ordered_group_window("branch")
    day_of_month_window = _ordered_group_window("branch", "day(business_date)")
    return (
        daily.selectExpr(
            "*",
            f"avg(chain_index) {branch_window} AS middle",
            f"ahead - regr_avgx(chain_index, ahead) {branch_window} AS from_middle",
            f"coalesce(regr_slope(chain_index, ahead) {branch_window}, 0) AS slope",
            f"1 + pow({TREND_DAMPING_DAYS} / (count(chain_index) {branch_window} + 1), 2) AS damping",
        )
        .selectExpr(
            "*",
            f"greatest(middle + slope * from_middle / damping, {MIN_TREND}) AS trend",
        )
        .selectExpr(
            "*",
            f"""usual * trend * (coalesce(sum(chain_index / trend) {day_of_month_window}, 0) + 1)
                / (count(chain_index) {day_of_month_window} + 1) AS expected""",
        )
    )


def _with_recent_level(daily: DataFrame) -> DataFrame:
    """Add `level`: the branch's ratio of observed to expected sales, exponentially weighted towards recent days."""
    branch_window = _ordered_group_window("branch")
    weight_expr = f"nvl2(known, pow(2, ahead / {LEVEL_HALF_LIFE_DAYS}), 0) AS weight"
    level_expr = f"try_divide(sum(weight * known) {branch_window}, sum(weight * expected) {branch_window}) AS level"
    return daily.selectExpr("*", weight_expr).selectExpr("*", level_expr)
