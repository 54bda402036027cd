"""Default report views for each user: the current day's reports for the user's own branch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.frames import (
    join_null_safe,
    single_row_df,
    sort_skew_safe,
    union_all,
)
from tillbook.operators.materialize import materialize_with_size
from tillbook.operators.presentation import apply_column_labels
from tillbook.operators.scope import EVERY_BRANCH
from tillbook.operators.tree import DISPLAY_ORDER, TREE_LABELS, TREE_SCHEMA
from tillbook.operators.users import get_default_branches, warn_of_no_branch
from tillbook.periods import PERIOD_END, DateLike, Period
from tillbook.plans.reports.ledger import build_ledger_tree
from tillbook.plans.reports.precedence import build_precedence_tree
from tillbook.plans.reports.till_tree import build_till_tree
from tillbook.session import run_concurrently
from tillbook.sources.books import Source, open_books

_TREE_BUILDERS = {
    "collection_ledger": build_ledger_tree,
    "collection_by_precedence": build_precedence_tree,
    "pos_tender_tree": build_till_tree,
}
_MAX_LOGINS_PER_WARNING = 20


def user_opening_reports(
    spark: SparkSession,
    source: Source,
    day: DateLike = PERIOD_END,
    user: str | None = None,
    report: str | None = None,
) -> DataFrame:
    """Build the three single-branch reports for `day` for each user's default branch.

    Each branch's reports are computed once, regardless of how many users share it. Unknown users and users
    without a listed branch get a null branch and empty reports, with a warning. `user` and `report` restrict
    the output to one user or report.
    """
    if report is not None and report not in _TREE_BUILDERS:
        raise ValueError(f"unknown report {report!r}; use {', '.join(_TREE_BUILDERS)}")
    books = open_books(spark, source)
    period = Period.of(day, day)
    logins = (
        books.table("branch_users").select("user")
        if user is None
        else single_row_df(spark).select(F.lit(user))
    )
    users = materialize_with_size(
        logins.toDF("login")
        .distinct()
        .join(get_default_branches(books), "login", "left")
    )
    unmatched_users = (
        users.rows.filter("branch IS NULL")
        .orderBy("login")
        .take(_MAX_LOGINS_PER_WARNING + 1)
    )
    if unmatched_users:
        login_names = ", ".join(
            repr(row.login) for row in unmatched_users[:_MAX_LOGINS_PER_WARNING]
        )
        warn_of_no_branch(
            f"{login_names} and others"
            if unmatched_users[_MAX_LOGINS_PER_WARNING:]
            else login_names
        )

    # Keep the null branch in the branch list. It matches no invoices, so it produces the empty reports.
    scoped_books = books.replacing(
        branches=users.join_side.selectExpr("branch AS name", "warehouse").distinct()
    )
    report_names = [report] if report else list(_TREE_BUILDERS)
    trees = run_concurrently(
        spark,
        [
            partial(_TREE_BUILDERS[name], scoped_books, period, EVERY_BRANCH)
            for name in report_names
        ],
    )
    reports = union_all(
        *[
            tree.withColumn("report", F.lit(name))
            for name, tree in zip(report_names, trees)
        ]
    )
    rows = apply_column_labels(
        join_null_safe(reports, users.join_side, ["branch"]),
        f"login string, report string, {TREE_SCHEMA}",
        {"login": "User", "report": "Report", **TREE_LABELS},
    )
    return sort_skew_safe(rows, ["login", "report", *DISPLAY_ORDER])
