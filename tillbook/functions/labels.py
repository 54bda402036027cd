"""Build group labels for the report trees and parse them for the summary rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.classify import contains_cash
from tillbook.rules import (
    CARD,
    CASH,
    COUNTER_SALES,
    CREDIT_SALE,
    HOME_SALES,
    NO_MODE,
    ONLINE_SALES,
    RETURN,
    SALES_ADVANCE,
)


def tender_label(channel: str, is_return: str, tender: str) -> Column:
    """Build the ledger label '<channel> - <tender>', or '<channel> - Return - <tender>' for returns."""
    return F.expr(
        f"concat({channel}, if({is_return}, ' - {RETURN} - ', ' - '), {tender})"
    )


def advance_label(channel: str, is_return: str, mode: str) -> Column:
    """Build the ledger label for an advance, using 'Sales Advance - <mode>' as the tender."""
    return tender_label(
        channel,
        is_return,
        f"concat('{SALES_ADVANCE} - ', coalesce({mode}, '{NO_MODE}'))",
    )


def mode_or_credit(mode: str) -> Column:
    """Default a null payment mode to 'Credit Sale', for reports other than the ledger."""
    return F.expr(f"coalesce({mode}, '{CREDIT_SALE}')")


def mode_label(channel: str, is_return: str, mode: str) -> Column:
    """Build the label '<channel> - <mode>' for non-ledger report trees, appending ' (Return)' for returns."""
    return F.concat(
        channel,
        F.lit(" - "),
        mode_or_credit(mode),
        F.expr(f"if({is_return}, ' ({RETURN})', '')"),
    )


def short_mode(label: str) -> Column:
    """Extract the payment mode from the last segment of a `mode_label`, for drill-downs and totals.

    Mode names containing ' - ' are truncated, so 'Cash - Main' becomes 'Main'.
    """
    return F.expr(f"replace(substring_index({label}, ' - ', -1), ' ({RETURN})', '')")


def ledger_bucket(label: str) -> Column:
    """Return the summary bucket for a ledger label: 'Cash', 'Card' or null.

    Cash advances count as cash. Other advances are excluded from both totals.
    """
    credit_labels = [
        f"{channel}{return_suffix} - {CREDIT_SALE}"
        for channel in (COUNTER_SALES, HOME_SALES)
        for return_suffix in ("", f" - {RETURN}")
    ]
    text = F.col(label)
    return _bucket(
        label,
        contains_cash(label),
        ~(text.contains(SALES_ADVANCE) | text.isin(credit_labels)),
    )


def mode_bucket(label: str, mode: str, is_cash: Column) -> Column:
    """Return the summary bucket for a `mode_label`, if any. Modes other than cash and credit count as card."""
    return _bucket(label, is_cash, F.expr(f"{mode} != '{CREDIT_SALE}'"))


def _bucket(label: str, is_cash: Column, is_card: Column) -> Column:
    is_online = F.expr(f"startswith({label}, '{ONLINE_SALES}')")
    return F.when(is_online, None).when(is_cash, CASH).when(is_card, CARD)
