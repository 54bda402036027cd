"""Build one register row per invoice, splitting its amount across walk-in, home and platform columns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.classify import is_home_customer, mode_family, starts_with_cash
from tillbook.functions.money import sums_or_zero
from tillbook.operators.frames import exprs
from tillbook.operators.payments import (
    partition_by_invoice,
    invoice_allocations,
    get_till_payments,
)
from tillbook.operators.presentation import apply_column_labels
from tillbook.operators.scope import Scope
from tillbook.rules import CARD, CASH, Rules

# Display labels for the fixed register columns; each platform adds its own.
_LABELS = {
    "posting_date": "Date",
    "pos_profile": "Branch",
    "invoice": "Invoice",
    "grand_total": "Invoice Amount",
    "walkin_cash": "Walk-in Cash",
    "walkin_card": "Walk-in Card",
    "home_cash": "Home Cash",
    "home_card": "Home Card",
    "home_credit": "Home Credit",
}


@dataclass(frozen=True)
class RegisterLayout:
    """The column layout of a register. Only the branch register includes home credit."""

    rules: Rules
    with_credit: bool = False

    @property
    def tender_columns(self) -> list[str]:
        credit_columns = ["home_credit"] if self.with_credit else []
        platform_columns = [platform.column for platform in self.rules.platforms]
        return [
            "walkin_cash",
            "walkin_card",
            "home_cash",
            "home_card",
            *credit_columns,
            *platform_columns,
        ]

    @property
    def money_columns(self) -> list[str]:
        return ["grand_total", *self.tender_columns]

    @property
    def money_schema(self) -> str:
        return ", ".join(f"{name} decimal(28,2)" for name in self.money_columns)

    @property
    def schema(self) -> str:
        return f"posting_date date, pos_profile string, invoice string, {self.money_schema}"

    @property
    def labels(self) -> dict[str, str]:
        return _LABELS | {
            platform.column: platform.label for platform in self.rules.platforms
        }

    def present(self, df: DataFrame) -> DataFrame:
        """Select the register's columns and attach their display labels."""
        return apply_column_labels(df, self.schema, self.labels)

    def footer(self, df: DataFrame) -> DataFrame:
        """Return a single row with the sum of each money column."""
        return apply_column_labels(
            df.agg(*sums_or_zero(*self.money_columns)), self.money_schema, self.labels
        )


def build_register_rows(scope: Scope) -> DataFrame:
    """Add tender columns to the scope's invoices using the chain-wide rule, where only mode 'Card' counts as card.

    If an invoice has a cash payment, everything not paid by card counts as cash. Otherwise, that amount appears
    in no tender column.
    """
    till_totals = (
        get_till_payments(scope.books)
        .withColumn("is_cash", starts_with_cash("mode"))
        .filter(f"is_cash OR mode = '{CARD}'")
        .groupBy("invoice")
        .agg(
            *exprs(
                "bool_or(is_cash) AS has_cash",
                "sum(if(is_cash, NULL, amount)) AS card_sum",
            )
        )
    )
    tenders = scope.invoices.join(till_totals, "invoice", "left").selectExpr(
        "*",
        "coalesce(card_sum, 0) AS card",
        "if(has_cash, paid - change - coalesce(card_sum, 0), 0) AS cash",
    )
    return _with_customer_columns(tenders, scope.books.rules).selectExpr(
        "*",
        "if(is_walk_in, cash, 0) AS walkin_cash",
        "if(is_walk_in, card, 0) AS walkin_card",
        "if(is_home, cash, 0) AS home_cash",
        "if(is_home, card, 0) AS home_card",
    )


def build_branch_register_rows(scope: Scope) -> DataFrame:
    """Add tender columns to the scope's invoices using their branch's payment modes and their payment entries.

    The columns may not sum to the invoice total. For example, till cash combined with a card entry puts the
    entry's amount in both `home_cash` and `home_card`.
    """
    return _with_customer_columns(
        _aggregate_branch_tenders(scope), scope.books.rules
    ).selectExpr(
        "*",
        "if(is_walk_in AND has_cash, paid - change - card, 0) AS walkin_cash",
        "if(is_walk_in, card, 0) AS walkin_card",
        f"""if(is_home AND (has_cash OR entry_family = '{CASH}'),
               if(card > 0, paid - change - card, entry_amount), 0) AS home_cash""",
        f"""CASE WHEN is_home AND card > 0 THEN card
                 WHEN is_home AND entry_family = '{CARD}' THEN entry_amount
                 ELSE 0 END AS home_card""",
        "if(is_home AND is_unsettled, grand_total, 0) AS home_credit",
    )


def _aggregate_branch_tenders(scope: Scope) -> DataFrame:
    """Add the per-invoice payment aggregates used by the branch register.

    - `card`: the sum of till payments in the card modes of the invoice's branch;
    - `has_cash`: whether any till payment uses that branch's cash mode;
    - `entry_amount`: the sum of allocations, or the invoice total if that sum is null;
    - `entry_family`: the family of the allocation mode that sorts last, used for all allocations;
    - `is_unsettled`: true if there are no allocations and no till payments in any branch's modes.
    """
    rules = scope.books.rules
    branch_aggs, branch_columns = _build_till_aggregates(rules)
    till_totals = (
        partition_by_invoice(scope.books, get_till_payments(scope.books))
        .filter(F.col("mode").isin(rules.branch_modes))
        .groupBy("invoice")
        .agg(F.expr("count(*) AS n_branch_rows"), *branch_aggs)
    )
    allocation_totals = (
        partition_by_invoice(scope.books, invoice_allocations(scope.books))
        .groupBy("invoice")
        .agg(
            *exprs(
                "count(*) AS n_allocations",
                "sum(amount) AS allocated",
                "max(mode) AS entry_mode",
            )
        )
        .withColumn("entry_family", mode_family("entry_mode", rules))
    )
    return (
        partition_by_invoice(scope.books, scope.invoices)
        .join(till_totals, "invoice", "left")
        .join(allocation_totals, "invoice", "left")
        .withColumns(branch_columns)
        .selectExpr(
            "*",
            "coalesce(allocated, grand_total) AS entry_amount",
            "n_branch_rows IS NULL AND n_allocations IS NULL AS is_unsettled",
        )
    )


def _build_till_aggregates(rules: Rules) -> tuple[list[Column], dict[str, Column]]:
    """Build till payment aggregates for every branch, since an invoice's branch is unknown before the join.

    Also return `card` and `has_cash` expressions that select the matching branch's aggregates after the join.
    """
    mode = F.col("mode")
    amount = F.col("amount")
    branch = F.col("pos_profile")
    branch_aggs, card_amounts, cash_flags = [], [], []
    for index, tenders in enumerate(rules.branch_tenders):
        branch_aggs += [
            F.sum(F.when(mode.isin(*tenders.card_modes), amount)).alias(
                f"card_{index}"
            ),
            F.bool_or(mode == tenders.cash_mode).alias(f"has_cash_{index}"),
        ]
        matches_branch = branch == tenders.branch
        card_amounts.append(F.when(matches_branch, F.col(f"card_{index}")))
        cash_flags.append(F.when(matches_branch, F.col(f"has_cash_{index}")))
    return branch_aggs, {
        "card": F.coalesce(*card_amounts, F.lit(0)),
        "has_cash": F.coalesce(*cash_flags, F.lit(False)),
    }


def _with_customer_columns(invoices: DataFrame, rules: Rules) -> DataFrame:
    """Add `is_walk_in`, `is_home` and the platform columns, which hold the invoice total whether paid or not."""
    customer = F.col("customer")
    total = F.col("grand_total")
    platform_columns = {
        platform.column: F.when(customer == platform.customer, total).otherwise(0)
        for platform in rules.platforms
    }
    customer_flags = {
        "is_walk_in": customer == rules.walk_in_customer,
        "is_home": is_home_customer("customer", rules),
    }
    return invoices.withColumns(platform_columns | customer_flags)
