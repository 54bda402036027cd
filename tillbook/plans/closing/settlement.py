"""Per-invoice settlement table."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import sum_or_zero, sums_or_zero
from tillbook.operators.invoices import (
    get_branch_warehouses,
    submitted_invoices,
    with_channel,
)
from tillbook.operators.ledger import get_ledger_allocations, sum_by_tender
from tillbook.operators.scope import Scope
from tillbook.session import resolve_output_folder
from tillbook.sources.books import Source, open_books
from tillbook.sources.store import StoredTable

SETTLEMENT_SCHEMA = (
    "invoice string, branch string, grand_total decimal(28,2), advance decimal(28,2), cash decimal(28,2), "
    "other decimal(28,2), balance decimal(28,2), status string"
)


def invoice_settlement(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Store the amount of each invoice settled by advance, cash and other tenders, and its remaining balance.

    Amounts match the ledger across all dates and branches, and keep their stored signs. `status` is 'settled',
    'open' or 'overpaid'. A rerun overwrites the table.
    """
    books = open_books(spark, source)
    invoices = (
        with_channel(submitted_invoices(books), books.rules)
        .withColumnRenamed("pos_profile", "branch")
        .join(get_branch_warehouses(books), "branch", "left")
    )
    scope = Scope(books, invoices)
    settlements = (
        sum_by_tender(scope, get_ledger_allocations(books, scope, None))
        .groupBy("invoice", "branch", "total")
        .agg(
            *sums_or_zero("advance"),
            sum_or_zero("amount", where="is_cash").alias("cash"),
            sum_or_zero("amount", where="NOT is_cash").alias("other"),
        )
        .selectExpr(
            "*",
            "total AS grand_total",
            "total - advance - cash - other AS balance",
            """CASE WHEN balance = 0 THEN 'settled'
                    WHEN sign(balance) = sign(total) THEN 'open'
                    ELSE 'overpaid' END AS status""",
        )
    )
    folder = resolve_output_folder(spark, output, "invoice_settlement")
    table = StoredTable(spark, f"{folder}/settlements", SETTLEMENT_SCHEMA)
    table.replace(settlements)
    return table.read()
