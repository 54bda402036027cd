"""Payment entry receipts that do not appear in any branch ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.business_time import has_valid_timestamp
from tillbook.operators.frames import exprs, cast_to_schema, union_all
from tillbook.operators.invoices import get_branch_warehouses
from tillbook.operators.materialize import materialize
from tillbook.operators.payments import sales_orders, get_submitted_entries
from tillbook.sources.books import Books, Source, open_books
from tillbook.sources.schemas import SALES_INVOICE, SALES_ORDER, SUBMITTED


def unreported_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Return received amounts missing from every listed branch's ledger across all dates, by entry and reason.

    - The referenced document is not reportable: 'unknown_document', 'invoice_not_submitted', 'invoice_of_no_branch',
      'untimed_invoice' or 'order_of_no_branch'.
    - An order advance has no date ('undated_advance'), remains after the entry has paid an invoice
      ('rest_of_applied_advance'), or is in addition to the one allocation a ledger shows per entry ('further_advance').
    - The entry has no allocations ('no_allocation'), so its amount is unknown.

    All other amounts are included in a ledger line or their invoice's tenders; for omissions from those, see
    `ledger_omitted_returns`.
    """
    books = open_books(spark, source)
    receipts = get_submitted_entries(books).filter("payment_type = 'Receive'")
    allocations = materialize(
        books.table("allocations")
        .selectExpr(
            "parent AS entry",
            "reference_doctype AS kind",
            "reference_name AS document",
            "coalesce(allocated_amount, 0) AS amount",
            f"if(advance_voucher_type = '{SALES_ORDER}', advance_voucher_no, NULL) AS sales_order",
        )
        .join(_classify_documents(books), ["kind", "document"], "left")
        .withColumn("reason", F.expr("coalesce(reason, 'unknown_document')"))
    )
    non_advances = allocations.filter("reason != 'advance'").selectExpr(
        "entry", "reason", "1 AS n_rows", "amount"
    )
    totals_by_reason = (
        union_all(non_advances, _get_unreported_advances(books, receipts, allocations))
        .groupBy("entry", "reason")
        .agg(*exprs("sum(n_rows) AS n_rows", "sum(amount) AS amount"))
    )
    unreported = (
        receipts.join(totals_by_reason, "entry", "left")
        .selectExpr(
            "entry",
            "coalesce(reason, 'no_allocation') AS reason",
            "entry_date AS posting_date",
            "mode AS mode_of_payment",
            "coalesce(n_rows, 0) AS n_allocations",
            "amount",
        )
        .filter("reason != 'reported'")
    )
    return cast_to_schema(
        unreported,
        "entry string, reason string, posting_date date, mode_of_payment string, n_allocations bigint, "
        "amount decimal(28,2)",
    )


def _classify_documents(books: Books) -> DataFrame:
    """Label each invoice and order with the `reason` its payments are unreported, or else 'reported' or 'advance'."""
    invoices = (
        books.table("invoices")
        .withColumn("is_timed", has_valid_timestamp())
        .join(get_branch_warehouses(books), F.expr("pos_profile = branch"), "left")
        .selectExpr(
            f"'{SALES_INVOICE}' AS kind",
            "name AS document",
            "branch",
            "warehouse",
            f"""CASE WHEN NOT docstatus <=> {SUBMITTED} THEN 'invoice_not_submitted'
                     WHEN branch IS NULL THEN 'invoice_of_no_branch'
                     WHEN NOT is_timed THEN 'untimed_invoice'
                     ELSE 'reported' END AS reason""",
        )
    )
    branch_counts = (
        get_branch_warehouses(books)
        .groupBy("warehouse")
        .agg(F.expr("count(*) AS n_branches"))
    )
    orders = (
        sales_orders(books)
        .join(branch_counts, "warehouse", "left")
        .selectExpr(
            f"'{SALES_ORDER}' AS kind",
            "sales_order AS document",
            "warehouse",
            "n_branches",
            "if(n_branches > 0, 'advance', 'order_of_no_branch') AS reason",
        )
    )
    return union_all(invoices, orders)


def _get_unreported_advances(
    books: Books, receipts: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Compute, per entry and warehouse, the order advance amount that none of the warehouse's branches report."""
    applied_branch_counts = (
        allocations.filter("reason = 'reported'")
        .join(sales_orders(books), ["sales_order", "warehouse"])
        .groupBy("entry", "warehouse")
        .agg(F.expr("count(DISTINCT branch) AS n_applying"))
    )
    return (
        allocations.filter("reason = 'advance'")
        .groupBy("entry", "warehouse", "n_branches")
        .agg(
            *exprs(
                "count(*) AS n_held",
                "sum(amount) AS held",
                "max(struct(document, amount)).amount AS shown",
            )
        )
        .join(applied_branch_counts, ["entry", "warehouse"], "left")
        .join(receipts, "entry")
        .selectExpr(
            "entry",
            """CASE WHEN entry_date IS NULL THEN 'undated_advance'
                    WHEN n_applying = n_branches THEN 'rest_of_applied_advance'
                    WHEN n_held > 1 THEN 'further_advance'
                    ELSE 'reported' END AS reason""",
            "n_held - if(reason = 'further_advance', 1, 0) AS n_rows",
            "held - if(reason = 'further_advance', shown, 0) AS amount",
        )
    )
