"""Default branch lookup for a user's reports."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import exprs
from tillbook.operators.invoices import get_branch_warehouses
from tillbook.operators.scope import EVERY_BRANCH, BranchSelection
from tillbook.sources.books import Books

_log = logging.getLogger(__name__)


def get_default_branches(books: Books) -> DataFrame:
    """Return the first listed `branch` by name for each `login`, with its `warehouse` and the user's `n_branches`."""
    return (
        books.table("branch_users")
        .selectExpr("`user` AS login", "parent AS branch")
        .join(get_branch_warehouses(books), "branch")
        .groupBy("login")
        .agg(
            *exprs(
                "min(struct(branch, warehouse)) AS opening",
                "count(DISTINCT branch) AS n_branches",
            )
        )
        .selectExpr("login", "opening.*", "n_branches")
    )


def resolve_branch(
    books: Books, branch: BranchSelection, user: str | None
) -> BranchSelection:
    """Return the requested branch, falling back to the user's default. If the user has none, nothing is selected."""
    if user is None or branch not in (EVERY_BRANCH, None, ""):
        return branch
    default_row = get_default_branches(books).filter(F.col("login") == user).first()
    if default_row is None:
        warn_of_no_branch(repr(user))
    return default_row and default_row.branch


def warn_of_no_branch(user_description: str) -> None:
    _log.warning(
        "no listed branch is linked to %s, so the reports select nothing",
        user_description,
    )
