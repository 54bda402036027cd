"""Advances on orders, without the ledger's limits of period and branch."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.classify import is_named_customer
from tillbook.functions.money import sum_or_zero, sums_or_zero
from tillbook.operators.frames import exprs, cast_to_schema, union_all
from tillbook.operators.invoices import submitted_invoices, get_submitted_sales
from tillbook.operators.ordered import with_previous_non_null, with_running_totals
from tillbook.operators.payments import (
    invoice_allocations,
    get_submitted_order_allocations,
    sales_orders,
    with_received,
)
from tillbook.sources.books import Books, Source, open_books


def order_advance_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Per order: the advances used on invoices, refunded and still held.

    An advance is `stranded` if it went to an invoice that is missing or not submitted; it is still held.
    """
    books = open_books(spark, source)
    cited = (
        invoice_allocations(books)
        .filter("sales_order IS NOT NULL")
        .join(
            submitted_invoices(books).selectExpr("invoice", "true AS stands"),
            "invoice",
            "left",
        )
        .selectExpr("*", "if(stands, 'applied', 'stranded') AS kind")
    )
    on_order = (
        get_submitted_order_allocations(books)
        .filter("payment_type IN ('Receive', 'Pay')")
        .selectExpr("*", "if(payment_type = 'Pay', 'refunded', 'unapplied') AS kind")
    )
    kinds = ["applied", "stranded", "unapplied", "refunded"]
    balances = (
        union_all(cited, on_order)
        .groupBy("sales_order")
        .agg(
            *exprs(
                "count(DISTINCT entry) AS n_entries", "min(entry_date) AS first_date"
            ),
            *[
                sum_or_zero("amount", where=f"kind = '{kind}'").alias(kind)
                for kind in kinds
            ],
        )
        .join(sales_orders(books), "sales_order")
        .selectExpr(
            "*", "warehouse AS set_warehouse", "unapplied + stranded - refunded AS held"
        )
    )
    amounts = ", ".join(f"{name} decimal(28,2)" for name in [*kinds, "held"])
    return cast_to_schema(
        balances,
        f"sales_order string, customer string, set_warehouse string, n_entries bigint, first_date date, {amounts}",
    )


def advance_fifo_matching(spark: SparkSession, source: Source) -> DataFrame:
    """A proposal of how each named customer's unused advances would pay their open invoices, oldest first.

    A customer's funds are laid end to end on a line of money, and so are their debts. A fund pays a debt as
    much as the two overlap. Each overlap begins where one of the two does, so in order of start every
    stretch needs to look only at the last one of the other kind.
    """
    stretches = with_running_totals(
        _get_funds_and_debts(open_books(spark, source)),
        keys=["customer", "is_fund"],
        order=["is_undated", "day", "document"],
        ends_at="amount",
    ).selectExpr(
        "customer", "is_fund", "document", "ends_at - amount AS starts_at", "ends_at"
    )
    matches = (
        with_previous_non_null(
            stretches,
            keys=["customer"],
            order=["starts_at", "is_fund"],
            fund="if(is_fund, struct(document, ends_at), NULL)",
            debt="if(is_fund, NULL, struct(document, ends_at))",
        )
        .selectExpr("*", "if(is_fund, debt, fund) AS other")
        .filter("other.ends_at > starts_at")
        .selectExpr(
            "customer",
            "if(is_fund, document, other.document) AS entry",
            "if(is_fund, other.document, document) AS invoice",
            "least(ends_at, other.ends_at) - starts_at AS amount",
        )
    )
    return cast_to_schema(
        matches, "customer string, entry string, invoice string, amount decimal(28,2)"
    )


def _get_funds_and_debts(books: Books) -> DataFrame:
    funds = (
        get_submitted_order_allocations(books)
        .filter("payment_type = 'Receive'")
        .join(sales_orders(books), "sales_order")
        .groupBy("customer", "entry", "entry_date")
        .agg(*sums_or_zero("amount"))
        .selectExpr(
            "customer",
            "true AS is_fund",
            "entry_date AS day",
            "entry AS document",
            "amount",
        )
    )
    debts = with_received(
        get_submitted_sales(books), invoice_allocations(books)
    ).selectExpr(
        "customer",
        "false AS is_fund",
        "posting_date AS day",
        "invoice AS document",
        "credit - received AS amount",
    )
    return (
        union_all(funds, debts)
        .filter(is_named_customer("customer", books.rules))
        .filter("amount > 0")
        .selectExpr("*", "day IS NULL AS is_undated")
    )
