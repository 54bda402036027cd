"""Monetary calculations. Amounts remain exact decimals throughout."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.rules import Rules


def included_vat(gross: str, rules: Rules) -> Column:
    """Compute the VAT included in a gross amount, rounded half away from zero to cents."""
    return F.expr(
        f"round({gross} * {rules.vat_percent:f} / {100 + rules.vat_percent:f}, 2)"
    )


def sum_or_zero(amount: str, where: str = "true") -> Column:
    """Sum `amount` over the rows matching `where`. Nulls count as 0, and the result is 0 if no rows match."""
    return F.expr(f"coalesce(sum(if({where}, {amount}, NULL)), 0)")


def sums_or_zero(*amounts: str) -> list[Column]:
    """Sum each column as in `sum_or_zero`, keeping the original column names."""
    return [F.expr(f"coalesce(sum({amount}), 0) AS {amount}") for amount in amounts]


def net_of_change(cash: str, change: str, is_return: str) -> Column:
    """Subtract change from a positive cash amount, with a floor of 0. Return invoices are left unchanged."""
    return F.expr(
        f"if({cash} > 0 AND NOT {is_return}, greatest({cash} - {change}, 0), {cash})"
    )


def ledger_signed_amount(amount: str, total: str, is_return: str) -> Column:
    """Apply the ledger's sign convention: negate the amount for returns stored with a positive total."""
    return F.expr(f"if({is_return} AND {total} > 0, -{amount}, {amount})")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two exact values in full double precision. Null if `denominator` is 0."""
    return F.expr(
        f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"
    )
