"""Late-payment prediction for credit sales: a logistic regression on sale and customer history features."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.business_time import in_period
from tillbook.functions.classify import is_named_customer
from tillbook.operators.frames import exprs, cast_to_schema
from tillbook.operators.invoices import get_submitted_sales
from tillbook.operators.materialize import (
    materialize_with_metrics,
    materialize_with_size,
)
from tillbook.operators.payments import sum_allocations_by_day
from tillbook.periods import DateLike, Period, as_date
from tillbook.sources.books import Books, Source, open_books

# A sale is slow or late if it is still unpaid after this many days. Slow payment often predicts late payment.
OUTCOME_DAYS = {"slow": 14, "late": 30}

# Smoothing prior: each customer starts with this many sales at the chain-wide rate, so new customers get the average.
PRIOR_SALES = 2

# Cap on a customer's total sample weight. All of their training sales are still used.
MAX_CUSTOMER_WEIGHT = 20

# All features are known on the day of the sale.
FEATURES = (
    "ln(late_record / (1 - late_record))",
    "ln(slow_record / (1 - slow_record))",
    "log1p(double(debt))",
    "double(debt < total)",
    "double(paid_amount IS NULL)",
    "double(is_pos)",
)


def credit_repayment_model(
    spark: SparkSession,
    source: Source,
    learn_through: DateLike = date(2026, 3, 31),
    from_date: DateLike = date(2026, 5, 1),
    to_date: DateLike = date(2026, 5, 31),
) -> DataFrame:
    """Predict the probability that each named customer's credit sale in the period is unpaid after 30 days.

    The model is trained on credit sales up to `learn_through`, whose outcomes must be known by the start of
    the period. `is_late` is the actual outcome, included for model evaluation.
    """
    training_end = as_date(learn_through)
    scoring_period = Period.of(from_date, to_date)
    if (scoring_period.first - training_end).days < OUTCOME_DAYS["late"]:
        raise ValueError(
            f"learn_through must lie at least {OUTCOME_DAYS['late']} days before from_date"
        )
    is_training = F.col("posting_date") <= training_end
    credit_sales = _get_credit_sales(
        open_books(spark, source),
        is_training | in_period("posting_date", scoring_period),
    )
    sales, metrics = materialize_with_metrics(
        credit_sales.withColumn("is_example", is_training),
        has_both_outcomes="bool_or(is_example AND is_late) AND bool_or(is_example AND NOT is_late)",
    )
    sales = _with_customer_history_rates(sales)
    probability = (
        _fit_model(sales.filter("is_example"))
        if metrics["has_both_outcomes"]
        else F.col("late_record")
    )
    return cast_to_schema(
        sales.filter("NOT is_example").withColumn("late_probability", probability),
        "invoice string, debt decimal(28,2), is_late boolean, late_probability double",
    )


def _get_credit_sales(books: Books, condition: Column) -> DataFrame:
    """Return named customers' sales with `debt` outstanding at the end of the sale day, plus `is_slow` and `is_late`."""

    def debt_after(days: int) -> str:
        return f"credit - sum(if(entry_date <= posting_date + {days}, amount, 0))"

    outcomes = [
        f"{debt_after(days)} > 0 AS is_{outcome}"
        for outcome, days in OUTCOME_DAYS.items()
    ]
    return (
        get_submitted_sales(books)
        .filter(condition & is_named_customer("customer", books.rules))
        .join(sum_allocations_by_day(books), "invoice", "left")
        .groupBy(
            "invoice",
            "customer",
            "posting_date",
            "is_pos",
            "total",
            "paid_amount",
            "credit",
        )
        .agg(*exprs(f"{debt_after(0)} AS debt", *outcomes))
        .filter("debt > 0")
    )


def _with_customer_history_rates(sales: DataFrame) -> DataFrame:
    """Add each customer's smoothed leave-one-out slow and late rates over the training set, and a sample `weight`."""
    customer_stats = materialize_with_size(
        sales.filter("is_example")
        .groupBy("customer")
        .agg(
            *exprs(
                "count(*) AS n_sales",
                *[f"count_if(is_{outcome}) AS n_{outcome}" for outcome in OUTCOME_DAYS],
            )
        )
        .selectExpr("*", f"least(1, {MAX_CUSTOMER_WEIGHT}BD / n_sales) AS weight")
    )
    prior_rates = customer_stats.rows.selectExpr(
        *[
            f"coalesce((sum(weight * n_{name}) + 1) / (sum(weight * n_sales) + 2), 0.5)"
            for name in OUTCOME_DAYS
        ]
    ).first()
    rate_exprs = [
        f"""(coalesce(n_{outcome}, 0) - int(is_example AND is_{outcome}) + {PRIOR_SALES * _clip_probability(rate)}D)
            / (coalesce(n_sales, 0) - int(is_example) + {PRIOR_SALES}) AS {outcome}_record"""
        for outcome, rate in zip(OUTCOME_DAYS, prior_rates)
    ]
    return sales.join(customer_stats.join_side, "customer", "left").selectExpr(
        "*", *rate_exprs
    )


def _clip_probability(rate: float) -> float:
    """Clip a rate away from 0 and 1 so that its log-odds are finite."""
    return min(max(float(rate), 0.001), 0.999)


def _fit_model(training_sales: DataFrame) -> Column:
    """Fit the logistic regression and return its predicted probability as a column expression.

    Coefficients are rounded because their last digits depend on task completion order.
    """
    training_data = training_sales.select(
        array_to_vector(F.array(*exprs(*FEATURES))).alias("features"),
        *exprs("double(is_late) AS label", "double(weight) AS weight"),
    )
    model = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4).fit(
        training_data
    )
    terms = " + ".join(
        f"{coef:.5f}D * {feature}"
        for coef, feature in zip(model.coefficients, FEATURES)
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept:.5f}D + {terms})))")
