"""Reconciliation of daily closes against the ledger for the full period."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import sum_or_zero, sums_or_zero
from tillbook.operators.closes import CLOSE_KEY, daily_scope, explode_business_dates
from tillbook.operators.frames import cast_to_schema, union_all
from tillbook.operators.ledger import filter_open_advances, aggregate_ledger
from tillbook.periods import PERIOD_END, PERIOD_START, DateLike, Period
from tillbook.sources.books import Source, open_books


def daily_close_reconciliation(
    spark: SparkSession,
    source: Source,
    from_date: DateLike = PERIOD_START,
    to_date: DateLike = PERIOD_END,
) -> DataFrame:
    """Reconcile each branch's daily closes against its ledger for the period, to the cent.

    `closes_total` exceeds `ledger_total` by two amounts. `counted_twice` covers invoices posted exactly at a
    cutoff between two days in the period. `applied_on_other_days` covers advances that were open at the close
    of the day they were received, but were applied to an invoice on another day in the period.
    """
    books = open_books(spark, source)
    period = Period.of(from_date, to_date)
    if not period.days:
        raise ValueError("from_date must not lie after to_date")
    scope = daily_scope(books, period)
    tenders, applied_advances, received_advances = aggregate_ledger(
        books, scope, period, "days"
    )
    received_advances = received_advances.withColumnRenamed(
        "entry_date", "business_date"
    )
    is_double_counted = (
        f"days[0] >= DATE '{period.first}' AND get(days, 1) <= DATE '{period.last}'"
    )
    reconciled_df = (
        union_all(
            tenders.selectExpr("branch", "days", "amount AS invoiced"),
            applied_advances.selectExpr("branch", "days", "amount AS invoiced"),
            filter_open_advances(
                received_advances, applied_advances, ["branch"]
            ).selectExpr("branch", "amount AS open_in_period"),
            filter_open_advances(
                received_advances, explode_business_dates(applied_advances), CLOSE_KEY
            ).selectExpr("branch", "amount AS open_on_own_day"),
            scope.branches,
        )
        .groupBy("branch")
        .agg(
            *sums_or_zero("invoiced", "open_in_period", "open_on_own_day"),
            sum_or_zero("invoiced", where=is_double_counted).alias("counted_twice"),
        )
        .selectExpr(
            "*",
            "invoiced + counted_twice + open_on_own_day AS closes_total",
            "open_on_own_day - open_in_period AS applied_on_other_days",
            "invoiced + open_in_period AS ledger_total",
        )
    )
    return cast_to_schema(
        reconciled_df,
        "branch string, closes_total decimal(28,2), counted_twice decimal(28,2), "
        "applied_on_other_days decimal(28,2), ledger_total decimal(28,2)",
    )
