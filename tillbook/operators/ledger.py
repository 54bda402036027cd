"""Build collection ledger lines for invoice settlements and open advances.

Allocations are joined to entries and orders once, and invoices are shuffled once for the payments join. The payment
totals identify the few invoices that apply an advance, and only those are joined to individual allocations.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.business_time import in_period
from tillbook.functions.labels import advance_label, tender_label
from tillbook.functions.money import (
    ledger_signed_amount,
    net_of_change,
    sum_or_zero,
    sums_or_zero,
)
from tillbook.operators.frames import union_all
from tillbook.operators.invoices import with_channel
from tillbook.operators.materialize import (
    materialize,
    hint_sort_merge_join,
    build_bloom_filter,
    filter_bloom_matches,
)
from tillbook.operators.payments import (
    left_join_payments,
    partition_by_invoice,
    get_all_invoice_allocations,
    get_all_order_allocations,
    sales_orders,
    get_submitted_entries,
    get_till_payments,
    with_cash_type,
)
from tillbook.operators.scope import (
    BranchScope,
    BranchSelection,
    Scope,
    build_branch_scope,
)
from tillbook.periods import Period
from tillbook.rules import CASH, CREDIT_SALE, NO_MODE
from tillbook.sources.books import Books

# Invoice columns required to build ledger lines.
LEDGER_INPUT_COLUMNS = (
    "invoice",
    "branch",
    "warehouse",
    "channel",
    "is_return",
    "total",
    "change",
)

# Most allocations have no order. Salt their null join keys with a hash to avoid skew.
_ORDER_JOIN_CONDITION = """sales_order IS NOT NULL
    AND coalesce(sales_order, string(xxhash64(entry, invoice, amount))) = order_name"""


def build_ledger_scope(
    books: Books, period: Period | None, branch: BranchSelection
) -> BranchScope:
    """Build a ledger scope over the branch's business days, adding `channel` to its invoices."""
    scope = build_branch_scope(books, period, books.rules.branch_cutoff, branch)
    return replace(scope, invoices=with_channel(scope.invoices, books.rules))


def get_ledger_allocations(
    books: Books, scope: Scope, period: Period | None
) -> DataFrame:
    """Materialize submitted allocations to the scope's invoices, and those received on orders in the period.

    Each row includes its entry's columns, plus the `order_warehouse` and `customer` of the `sales_order` it
    references (or pays, if `is_on_order`). Entries have no time of day, so they are filtered by calendar date.
    """
    invoice_allocs = get_all_invoice_allocations(scope.books)
    order_allocs = get_all_order_allocations(books)
    entries = get_submitted_entries(books)
    is_received = F.col("payment_type") == "Receive"
    if period:
        is_received &= in_period("entry_date", period)
        receipt_keys = entries.filter(is_received).select("entry")
        order_allocs = filter_bloom_matches(
            order_allocs, "entry", build_bloom_filter(receipt_keys)
        )
        entries = filter_bloom_matches(
            entries,
            "entry",
            build_bloom_filter(receipt_keys.union(invoice_allocs.select("entry"))),
        )
    orders = sales_orders(books).selectExpr(
        "sales_order AS order_name", "warehouse AS order_warehouse", "customer"
    )
    return materialize(
        union_all(
            invoice_allocs.selectExpr("*", "false AS is_on_order"),
            order_allocs.selectExpr("*", "true AS is_on_order"),
        )
        .join(hint_sort_merge_join(entries), "entry")
        .filter(is_received | ~F.col("is_on_order"))
        .join(hint_sort_merge_join(orders), F.expr(_ORDER_JOIN_CONDITION), "left")
        .selectExpr(
            "* EXCEPT (order_name, payment_type, amount)",
            "coalesce(amount, 0) AS amount",
        )
    )


def sum_by_tender(
    scope: Scope, allocations: DataFrame, *extra_columns: str
) -> DataFrame:
    """Sum payments per invoice and `tender`. Invoices with no payments get one row with a null tender.

    Till payments and ledger allocations are summed together, with all Cash-type modes as one tender. `advance` sums
    the allocations that reference an order from the invoice's warehouse, and is null if there are none. `amount`
    sums the rest, net of change for cash. The result includes `LEDGER_INPUT_COLUMNS` and `extra_columns`.
    """
    payments = partition_by_invoice(
        scope.books,
        get_till_payments(scope.books).drop("is_own"),
        allocations.filter("NOT is_on_order").select(
            "invoice", "mode", "amount", "order_warehouse"
        ),
    )
    tender = F.expr(f"if(is_cash, '{CASH}', coalesce(mode, '{NO_MODE}')) AS tender")
    tenders = with_cash_type(payments, scope.books).select(
        "invoice", "is_cash", tender, "order_warehouse", "amount"
    )
    net_amount = F.when(
        F.col("is_cash"), net_of_change("amount", "change", "is_return")
    ).otherwise(F.col("amount"))
    return (
        left_join_payments(
            scope.books,
            scope.invoices.select(*LEDGER_INPUT_COLUMNS, *extra_columns),
            tenders,
        )
        .groupBy(*LEDGER_INPUT_COLUMNS, *extra_columns, "is_cash", "tender")
        .agg(
            sum_or_zero(
                "amount", where="(order_warehouse = warehouse) IS NOT TRUE"
            ).alias("amount"),
            F.expr("sum(if(order_warehouse = warehouse, amount, NULL)) AS advance"),
        )
        .withColumn("amount", net_amount)
    )


def build_invoice_settlements(
    scope: Scope, allocations: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build tender lines for the scope's invoices, plus a marker row for each invoice that applies an advance."""
    invoice_window = "OVER (PARTITION BY invoice)"
    return (
        sum_by_tender(scope, allocations, *extra_columns)
        .selectExpr("*", "if(is_cash, NULL, tender) AS other_tender")
        .selectExpr(
            "*",
            f"total - sum(amount + coalesce(advance, 0)) {invoice_window} AS unpaid",
            f"count(advance) {invoice_window} AS n_advances",
            # Any single row can emit the invoice-level values; choosing it with max() avoids a sort.
            f"other_tender <=> max(other_tender) {invoice_window} AS speaks",
        )
        .selectExpr(
            *LEDGER_INPUT_COLUMNS,
            *extra_columns,
            f"""inline(array(
                struct(tender, amount),
                struct('{CREDIT_SALE}' AS tender, if(speaks, unpaid, 0) AS amount),
                struct(NULL AS tender, if(speaks, n_advances, 0) AS amount)))""",
        )
        .filter("amount > 0")
        .select(
            "invoice",
            "branch",
            *extra_columns,
            tender_label("channel", "is_return", "tender").alias("label"),
            ledger_signed_amount("amount", "total", "is_return").alias("amount"),
            F.expr(
                "if(tender IS NULL, struct(invoice, warehouse, channel, is_return, total), NULL) AS applier"
            ),
        )
    )


def build_tender_lines(settlements: DataFrame) -> DataFrame:
    """Return a `label` and `amount` for each tender of an invoice, and for any remaining credit.

    Only positive amounts produce a line, and this filter runs before the sign is applied to returns. Returns
    stored as negative therefore usually have no lines, and the ledger overstates the day by the refund amount.
    """
    return settlements.filter("applier IS NULL").drop("applier")


def filter_invoices_with_advances(
    settlements: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the invoices that apply an advance, the only ones that `build_applied_advance_lines` needs."""
    return settlements.filter("applier IS NOT NULL").select(
        "branch", *extra_columns, "applier.*"
    )


def build_applied_advance_lines(
    invoices: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Return a `label` and `amount` for each allocation that references an order from its invoice's warehouse.

    Zero and negative amounts are included. Allocations that reference a missing order, or another warehouse's
    order, are treated as ordinary payments.
    """
    return (
        allocations.selectExpr(
            "invoice",
            "order_warehouse AS warehouse",
            "entry",
            "sales_order",
            "mode",
            "amount",
        )
        .join(invoices, ["invoice", "warehouse"])
        .withColumns(
            {
                "label": advance_label("channel", "is_return", "mode"),
                "amount": ledger_signed_amount("amount", "total", "is_return"),
            }
        )
    )


def build_received_advance_lines(
    scope: BranchScope, allocations: DataFrame
) -> DataFrame:
    """Return a `label` and `amount` per branch and entry for advances on orders from the branch's warehouse.

    The ledger shows one order per entry: the one whose name sorts last, with its largest allocation.
    The row is repeated for each branch that shares the warehouse.
    """
    return (
        allocations.filter("is_on_order")
        .groupBy("entry", "entry_date", "mode", F.expr("order_warehouse AS warehouse"))
        .agg(F.expr("max(struct(sales_order, amount, customer)) AS shown"))
        .selectExpr("* EXCEPT (shown)", "shown.*", "false AS is_return")
        .join(scope.warehouses, "warehouse")
        .transform(with_channel, scope.books.rules)
        .withColumn("label", advance_label("channel", "is_return", "mode"))
    )


def filter_open_advances(
    received_advances: DataFrame,
    applied_advances: DataFrame,
    report_keys: Sequence[str],
) -> DataFrame:
    """Return received advances whose entry is not applied to any invoice in the same report.

    `report_keys` are the columns that identify a report. Partially applied entries are not considered open.
    """
    join_keys = [*report_keys, "entry"]
    return received_advances.join(
        applied_advances.select(join_keys).distinct(), join_keys, "left_anti"
    )


def aggregate_ledger(
    books: Books, scope: BranchScope, period: Period | None, *extra_columns: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return a scope's tender totals, applied advance lines and received advance lines, for summary jobs.

    Tender lines are summed by branch, label and the invoices' `extra_columns`, with their count in `n_lines`.
    """
    allocations = get_ledger_allocations(books, scope, period)
    settlements = materialize(
        build_invoice_settlements(scope, allocations, *extra_columns)
        .groupBy("branch", *extra_columns, "label", "applier")
        .agg(F.expr("count(*) AS n_lines"), *sums_or_zero("amount"))
    )
    applied_advances = build_applied_advance_lines(
        filter_invoices_with_advances(settlements, *extra_columns), allocations
    )
    return (
        build_tender_lines(settlements),
        applied_advances,
        build_received_advance_lines(scope, allocations),
    )
