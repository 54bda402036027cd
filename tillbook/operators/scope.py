"""Select a report's invoices using its period and branch filters."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import time
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.business_time import in_business_window, in_period
from tillbook.functions.text import parse_names
from tillbook.operators.frames import single_row_df
from tillbook.operators.invoices import (
    get_branch_warehouses,
    get_listed_branches,
    join_listed_branches,
    submitted_invoices,
)
from tillbook.operators.payments import prefilter_payments
from tillbook.periods import Period
from tillbook.sources.books import Books


class BranchSelector(Enum):
    BRANCH = "every listed branch"


EVERY_BRANCH = BranchSelector.BRANCH

BranchSelection = str | BranchSelector | None
BranchNames = str | Sequence[str] | None


@dataclass(frozen=True)
class Scope:
    """The invoices selected for a report run, and books containing a superset of their payments."""

    books: Books
    invoices: DataFrame


@dataclass(frozen=True)
class BranchScope(Scope):
    """The scope of a per-branch report. Its invoices include `branch` and `warehouse` columns."""

    branches: DataFrame
    warehouses: DataFrame


def build_branch_scope(
    books: Books, period: Period | None, cutoff: time | None, branch: BranchSelection
) -> BranchScope:
    """Build the scope for one branch (listed or not) or all listed branches. An empty `branch` selects no invoices.

    The period filters on business days if `cutoff` is set, and on posting dates otherwise.
    """
    invoices = _get_invoices_in_period(books, period, cutoff)
    warehouses = get_branch_warehouses(books)
    if branch is EVERY_BRANCH:
        branches = get_listed_branches(books)
        invoices = join_listed_branches(invoices, books)
    else:
        branch_name = F.lit(branch or None).cast("string")
        branches = single_row_df(books.spark).select(branch_name.alias("branch"))
        warehouses = warehouses.filter(F.col("branch") == branch_name)
        invoices = invoices.filter(F.col("pos_profile") == branch_name).selectExpr(
            "*", "pos_profile AS branch"
        )
        invoices = invoices.join(warehouses, "branch", "left")
    is_filtered = period is not None or branch is not EVERY_BRANCH
    return BranchScope(
        prefilter_payments(books, invoices) if is_filtered else books,
        invoices,
        branches,
        warehouses,
    )


def build_pooled_scope(
    books: Books, period: Period | None, cutoff: time | None, branches: BranchNames
) -> Scope:
    """Build a combined scope for `branches`. If none are given, include all invoices, even those without a branch."""
    invoices = _get_invoices_in_period(books, period, cutoff)
    branch_names = parse_names(branches)
    if branch_names:
        invoices = invoices.filter(F.col("pos_profile").isin(branch_names))
    return Scope(
        prefilter_payments(books, invoices) if branch_names or period else books,
        invoices,
    )


def _get_invoices_in_period(
    books: Books, period: Period | None, cutoff: time | None
) -> DataFrame:
    invoices = submitted_invoices(books)
    if period is None:
        return invoices
    if cutoff is None:
        return invoices.filter(in_period("posting_date", period))
    return invoices.filter(in_business_window(period, cutoff))
