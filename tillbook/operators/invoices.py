"""Read invoices and derive the columns shared across jobs."""

from pyspark.sql import DataFrame

from tillbook.functions.business_time import (
    business_date,
    has_valid_timestamp,
    posting_timestamp,
)
from tillbook.functions.classify import sales_channel
from tillbook.rules import Rules
from tillbook.sources.books import Books
from tillbook.sources.schemas import SUBMITTED


def submitted_invoices(books: Books) -> DataFrame:
    """Return submitted invoices (not draft or cancelled), with `name` renamed to `invoice`.

    `is_pos` and `is_return` become non-null booleans. The following columns are added:

    - `total`, `paid` and `change`: the stored amounts, with nulls replaced by 0;
    - `credit`: the amount not collected at the till;
    - `net_total`: the total, negative for returns regardless of their stored sign;
    - `month`: the first day of the posting month.
    """
    return (
        books.table("invoices")
        .filter(f"docstatus = {SUBMITTED}")
        .selectExpr(
            "name AS invoice",
            "* EXCEPT (name, docstatus, is_pos, is_return)",
            "is_pos <=> 1 AS is_pos",
            "is_return <=> 1 AS is_return",
            "coalesce(grand_total, 0) AS total",
            "coalesce(paid_amount, 0) AS paid",
            "coalesce(change_amount, 0) AS change",
            "trunc(posting_date, 'month') AS month",
        )
        .selectExpr(
            "*",
            "total - paid + change AS credit",
            "if(is_return, -abs(total), total) AS net_total",
        )
    )


def get_submitted_sales(books: Books) -> DataFrame:
    """Return submitted invoices, excluding returns."""
    return submitted_invoices(books).filter("NOT is_return")


def with_posting_timestamp(invoices: DataFrame, rules: Rules) -> DataFrame:
    """Filter to invoices with a valid posting timestamp, and add `posted_at` and the branch's `business_date`."""
    return invoices.filter(has_valid_timestamp()).withColumns(
        {
            "posted_at": posting_timestamp(),
            "business_date": business_date(rules.branch_cutoff),
        }
    )


def with_channel(rows: DataFrame, rules: Rules) -> DataFrame:
    """Add the sales `channel` of each row's customer."""
    return rows.withColumn("channel", sales_channel("customer", rules))


def get_listed_branches(books: Books) -> DataFrame:
    """Return one row per `branch` in the branches table, for reports that include branches with no activity."""
    return books.table("branches").selectExpr("name AS branch")


def get_branch_warehouses(books: Books) -> DataFrame:
    """Return a lookup from `branch` to `warehouse` for joining to a large table."""
    return books.lookup("branches").selectExpr("name AS branch", "warehouse")


def join_listed_branches(invoices: DataFrame, books: Books) -> DataFrame:
    """Inner join invoices to the branches table, adding `branch` and `warehouse`."""
    return invoices.selectExpr("*", "pos_profile AS branch").join(
        get_branch_warehouses(books), "branch"
    )
