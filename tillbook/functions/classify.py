"""Classify customers into sales channels and payment modes into families.

The reports use different classification rules and their figures depend on those differences, so each
variant has its own function.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.rules import (
    CARD,
    CASH,
    COUNTER_SALES,
    HOME_SALES,
    ONLINE_SALES,
    BranchTenders,
    Rules,
)


def sales_channel(customer: str, rules: Rules) -> Column:
    """Online for a delivery platform, Counter for the walk-in customer, and Home for all others or none."""
    customer_name = F.col(customer)
    return (
        F.when(customer_name.isin(rules.platform_customers), ONLINE_SALES)
        .when(customer_name == rules.walk_in_customer, COUNTER_SALES)
        .otherwise(HOME_SALES)
    )


def till_sales_type(customer: str, rules: Rules) -> Column:
    """Return the channel under till rules: only the generic home customer is Home, and named customers are Online."""
    customer_name = F.col(customer)
    return (
        F.when(customer_name == rules.home_customer, HOME_SALES)
        .when(customer_name == rules.walk_in_customer, COUNTER_SALES)
        .otherwise(ONLINE_SALES)
    )


def is_named_customer(customer: str, rules: Rules) -> Column:
    """Check whether the customer is a person or company rather than a generic account. Null for a null customer."""
    return ~F.col(customer).isin(rules.standing_customers)


def is_home_customer(customer: str, rules: Rules) -> Column:
    """Check whether the registers report the customer in their home columns. Null for a null customer."""
    return ~F.col(customer).isin(rules.walk_in_customer, *rules.platform_customers)


def starts_with_cash(mode: str) -> Column:
    """Match cash modes by prefix, the rule used by the registers and the all-branches report."""
    return F.expr(f"startswith({mode}, '{CASH}')")


def contains_cash(mode: str) -> Column:
    """Match cash modes by substring, the rule used for the ledger and precedence report totals."""
    return F.expr(f"contains({mode}, '{CASH}')")


def mode_family(mode: str, rules: Rules) -> Column:
    """Map a payment mode to 'Cash' or 'Card' by prefix, leaving other modes unchanged."""
    mode_name = F.col(mode)
    is_card = _any_of([mode_name.startswith(prefix) for prefix in rules.card_prefixes])
    return F.when(starts_with_cash(mode), CASH).when(is_card, CARD).otherwise(mode_name)


def is_branch_cash(branch: str, mode: str, rules: Rules) -> Column:
    """Check whether the payment mode is the branch's own cash drawer. Never null."""
    return _is_mode_of_branch(branch, mode, rules, lambda tenders: [tenders.cash_mode])


def branch_accepts(branch: str, mode: str, rules: Rules) -> Column:
    """Check whether the payment mode is the branch's own cash drawer or one of its card terminals. Never null."""
    return _is_mode_of_branch(branch, mode, rules, lambda tenders: tenders.modes)


def _is_mode_of_branch(
    branch: str,
    mode: str,
    rules: Rules,
    get_modes: Callable[[BranchTenders], Sequence[str]],
) -> Column:
    branch_name = F.col(branch)
    mode_name = F.col(mode)
    matches = [
        (branch_name == tenders.branch) & mode_name.isin(*get_modes(tenders))
        for tenders in rules.branch_tenders
    ]
    return _any_of(matches).eqNullSafe(True)


def _any_of(conditions: Sequence[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
