"""Collections by receipt date and delivery platform settlements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import safe_divide, sums_or_zero
from tillbook.operators.frames import exprs, cast_to_schema, union_all
from tillbook.operators.invoices import submitted_invoices
from tillbook.operators.payments import invoice_allocations, get_invoice_till_payments
from tillbook.sources.books import Source, open_books


def collections_by_receipt_date(spark: SparkSession, source: Source) -> DataFrame:
    """Sum collections by branch, payment mode and receipt date, for bank and cash drawer reconciliation.

    The `source` column is 'till' for till payments. Otherwise it compares the entry date with the invoice
    date: 'prepaid', 'same_day', 'collected_later' or 'undated'.
    """
    books = open_books(spark, source)
    invoice_receipts = (
        union_all(
            get_invoice_till_payments(books).selectExpr("*", "true AS at_till"),
            invoice_allocations(books).selectExpr(
                "invoice", "mode", "amount", "entry_date", "false AS at_till"
            ),
        )
        .groupBy("invoice", "mode", "at_till", "entry_date")
        .agg(*exprs("count(*) AS n_receipts", "sum(amount) AS amount"))
    )
    receipts = (
        invoice_receipts.join(submitted_invoices(books), "invoice")
        .groupBy(
            *exprs(
                "pos_profile",
                "if(at_till, posting_date, entry_date) AS receipt_date",
                "mode AS mode_of_payment",
                """CASE WHEN at_till THEN 'till'
                        WHEN entry_date < posting_date THEN 'prepaid'
                        WHEN entry_date = posting_date THEN 'same_day'
                        WHEN entry_date > posting_date THEN 'collected_later'
                        ELSE 'undated' END AS source""",
            )
        )
        .agg(F.expr("count(*) AS n_invoices"), *sums_or_zero("n_receipts", "amount"))
    )
    return cast_to_schema(
        receipts,
        "pos_profile string, receipt_date date, mode_of_payment string, source string, n_receipts bigint, "
        "n_invoices bigint, amount decimal(28,2)",
    )


def platform_settlement(spark: SparkSession, source: Source) -> DataFrame:
    """Return billed, paid-out and outstanding amounts and mean days to pay per delivery platform, branch and month.

    The mean is weighted by amount, over the positive allocations whose entry and invoice both have a date.
    """
    books = open_books(spark, source)
    group_keys = ["platform", "pos_profile", "month"]
    invoices = (
        submitted_invoices(books)
        .filter(F.col("customer").isin(books.rules.platform_customers))
        .withColumnRenamed("customer", "platform")
    )
    payouts = (
        invoice_allocations(books)
        .join(invoices, "invoice")
        .selectExpr(
            "*", "if(amount > 0, datediff(entry_date, posting_date), NULL) AS days"
        )
        .groupBy(*group_keys, "entry")
        .agg(
            *exprs(
                "sum(amount) AS paid_out",
                "sum(amount * days) AS amount_days",
                "sum(if(days IS NULL, 0, amount)) AS dated_amount",
            )
        )
    )
    billing = invoices.selectExpr(
        *group_keys, "total AS billed", "paid - change AS paid_at_till"
    )
    settlements = (
        union_all(billing, payouts)
        .groupBy(*group_keys)
        .agg(
            *exprs("count(billed) AS n_invoices", "count(entry) AS n_payouts"),
            *sums_or_zero(
                "billed", "paid_at_till", "paid_out", "amount_days", "dated_amount"
            ),
        )
        .withColumn("mean_days_to_pay", safe_divide("amount_days", "dated_amount"))
        .selectExpr("*", "billed - paid_at_till - paid_out AS outstanding")
    )
    return cast_to_schema(
        settlements,
        "platform string, pos_profile string, month date, n_invoices bigint, billed decimal(28,2), "
        "paid_at_till decimal(28,2), paid_out decimal(28,2), n_payouts bigint, outstanding decimal(28,2), "
        "mean_days_to_pay double",
    )
