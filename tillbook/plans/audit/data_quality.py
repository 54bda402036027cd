"""Data quality checks for rows that the reports would drop, misstate or silently ignore."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.business_time import (
    timestamp_at,
    has_valid_timestamp,
    seconds_between,
)
from tillbook.functions.classify import sales_channel
from tillbook.functions.money import sum_or_zero
from tillbook.functions.text import normalize_name
from tillbook.operators.frames import exprs, single_row_df, cast_to_schema, union_all
from tillbook.operators.invoices import (
    get_branch_warehouses,
    submitted_invoices,
    with_posting_timestamp,
)
from tillbook.operators.materialize import broadcast_if_small, materialize
from tillbook.operators.payments import get_invoice_till_payments
from tillbook.sources.books import Source, open_books
from tillbook.sources.schemas import SALES_INVOICE, SALES_ORDER

# Maps each invoice validation rule to the SQL condition that indicates a violation.
VALIDATION_RULES = {
    "untimed": "NOT is_timed",
    "unknown_branch": "branch IS NULL",
    "no_customer": "customer IS NULL OR customer = ''",
    "no_total": "grand_total IS NULL",
    "negative_sale": "NOT is_return AND total < 0",
    "positive_return": "is_return AND total > 0",
    "paid_differs": "paid != coalesce(till_sum, 0)",
    "change_above_paid": "NOT is_return AND change > paid",
}


@dataclass(frozen=True)
class ForeignKey:
    """A column that should reference `name` in the target table, for rows matching `condition`."""

    table: str
    column: str
    target: str
    condition: str = "true"


FOREIGN_KEYS = {
    "till_invoice": ForeignKey(
        "till_payments", "parent", "invoices", f"parenttype = '{SALES_INVOICE}'"
    ),
    "till_mode": ForeignKey("till_payments", "mode_of_payment", "payment_modes"),
    "entry_mode": ForeignKey("payment_entries", "mode_of_payment", "payment_modes"),
    "allocation_entry": ForeignKey("allocations", "parent", "payment_entries"),
    "allocation_invoice": ForeignKey(
        "allocations",
        "reference_name",
        "invoices",
        f"reference_doctype = '{SALES_INVOICE}'",
    ),
    "allocation_order": ForeignKey(
        "allocations",
        "reference_name",
        "sales_orders",
        f"reference_doctype = '{SALES_ORDER}'",
    ),
    "voucher_order": ForeignKey(
        "allocations",
        "advance_voucher_no",
        "sales_orders",
        f"advance_voucher_type = '{SALES_ORDER}'",
    ),
    "invoice_branch": ForeignKey("invoices", "pos_profile", "branches"),
}


def invoice_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Check submitted invoices against `VALIDATION_RULES` and return one row per violation."""
    books = open_books(spark, source)
    till_sums = (
        get_invoice_till_payments(books)
        .groupBy("invoice")
        .agg(F.expr("sum(amount) AS till_sum"))
    )
    violations_sql = ", ".join(
        f"if({condition}, '{rule}', NULL)"
        for rule, condition in VALIDATION_RULES.items()
    )
    return (
        submitted_invoices(books)
        .withColumn("is_timed", has_valid_timestamp())
        .join(get_branch_warehouses(books), F.expr("pos_profile = branch"), "left")
        .join(till_sums, "invoice", "left")
        .selectExpr(
            "invoice", f"explode(array({violations_sql})) AS rule", "pos_profile"
        )
        .filter("rule IS NOT NULL")
    )


def broken_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the orphaned values for each of `FOREIGN_KEYS`, including nulls, with their row counts.

    Foreign and target keys are unioned and aggregated once, so all eight checks share a single shuffle, and
    frequent values are partially aggregated before it.
    """
    books = open_books(spark, source)
    reference_dfs = [
        books.table(fk.table)
        .filter(fk.condition)
        .selectExpr(
            f"'{fk.target}' AS target", f"{fk.column} AS name", f"'{name}' AS link"
        )
        for name, fk in FOREIGN_KEYS.items()
    ]
    target_dfs = [
        books.table(target).selectExpr(f"'{target}' AS target", "name")
        for target in sorted({fk.target for fk in FOREIGN_KEYS.values()})
    ]
    orphaned_keys = (
        union_all(*reference_dfs, *target_dfs)
        .groupBy("target", "name")
        .agg(
            *exprs(
                "bool_or(link IS NULL) AS found",
                *[f"count_if(link = '{name}') AS {name}" for name in FOREIGN_KEYS],
            )
        )
        .filter("NOT found")
        .unpivot(F.expr("name AS missing_name"), list(FOREIGN_KEYS), "link", "n_rows")
        .filter("n_rows > 0")
    )
    return cast_to_schema(
        orphaned_keys, "link string, missing_name string, n_rows bigint"
    )


def customer_name_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find customer names that differ only in case or whitespace, and the sales channel each maps to.

    `main_spelling` is the standing customer with the same normalized name, or else the most frequent spelling.
    """
    books = open_books(spark, source)
    spellings = materialize(
        submitted_invoices(books)
        .filter("customer IS NOT NULL")
        .groupBy("customer")
        .agg(*exprs("count(*) AS n_invoices", "sum(total) AS grand_total"))
        .withColumn("form", normalize_name("customer"))
    )
    standing_customers = (
        single_row_df(spark)
        .select(F.explode(F.lit(books.rules.standing_customers)).alias("customer"))
        .withColumn("form", normalize_name("customer"))
    )
    # Standing customers have a null count and nulls sort first, so they take precedence over observed spellings.
    canonical_names = (
        union_all(spellings, standing_customers)
        .groupBy("form")
        .agg(
            *exprs(
                "min(struct(-n_invoices AS rank, customer)).customer AS main_spelling",
                "min(customer) != max(customer) AS is_shared",
            )
        )
        .filter("is_shared")
    )
    variants = spellings.join(broadcast_if_small(canonical_names), "form").withColumns(
        {
            "channel": sales_channel("customer", books.rules),
            "main_channel": sales_channel("main_spelling", books.rules),
        }
    )
    return cast_to_schema(
        variants,
        "customer string, main_spelling string, n_invoices bigint, grand_total decimal(28,2), "
        "channel string, main_channel string",
    )


def late_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize invoices saved after their business day closed, for each affected branch and business day."""
    books = open_books(spark, source)
    daily_stats = (
        with_posting_timestamp(submitted_invoices(books), books.rules)
        .withColumn(
            "closed_at",
            timestamp_at("business_date", books.rules.branch_cutoff, days_later=1),
        )
        .groupBy("pos_profile", "business_date", "closed_at")
        .agg(
            *exprs(
                "count(*) AS n_invoices",
                "count_if(modified > closed_at) AS n_late",
                "max(modified) AS stored_at",
            ),
            sum_or_zero("total", where="modified > closed_at").alias("late_total"),
        )
        .filter("n_late > 0")
        .withColumn("max_delay_seconds", seconds_between("closed_at", "stored_at"))
    )
    return cast_to_schema(
        daily_stats,
        "pos_profile string, business_date date, n_invoices bigint, n_late bigint, late_total decimal(28,2), "
        "max_delay_seconds bigint",
    )
