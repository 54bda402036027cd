"""Drill-down trees flattened into rows: each group is followed by its detail lines, with the summary last.

There is one tree per `branch`, which can be any string that identifies a report.
A tree has few groups (channels times modes), but each can be very large, so only groups are numbered with a window.
Detail lines get their group number through a join, and a range-partitioned sort orders all rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.labels import mode_label, short_mode
from tillbook.functions.money import included_vat, sum_or_zero
from tillbook.operators.frames import exprs, sort_skew_safe, union_all
from tillbook.operators.materialize import Sized, materialize_with_size
from tillbook.operators.presentation import apply_column_labels
from tillbook.rules import CARD, CASH, Rules

TREE_SCHEMA = (
    "branch string, row_kind string, group_ord int, indent int, name string, parent string, invoice string, "
    "amount decimal(28,2)"
)
DISPLAY_ORDER = ("branch", "group_ord", "indent", "name", "amount")

# Display labels for the tree columns.
TREE_LABELS = {
    "branch": "Branch",
    "row_kind": "Row Kind",
    "group_ord": "Group",
    "indent": "Indent",
    "name": "Sales Type / Mode of Payment / Invoice",
    "parent": "Parent",
    "invoice": "Invoice",
    "amount": "Amount",
}

# Summary row labels, in display order.
TOTAL_CASH = "Total Cash (Counter + Home)"
TOTAL_CARD = "Total Card (Counter + Home)"
TOTAL_WITHOUT_VAT = "Total W/O VAT"
TOTAL_VAT = "Total VAT ({percent}%)"
TOTAL = "TOTAL"


def aggregate_mode_groups(items: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum `value` into one `amount` per branch and `label`, which is derived from `channel`, `is_return` and `mode`.

    Each group includes `channel` and `short_mode` as join keys to its detail lines, plus `has_sales` and `has_returns`
    flags. Both can be true, because a sale in mode 'X (Return)' has the same label as a return in mode 'X'.
    """
    return (
        items.groupBy(
            "branch",
            "channel",
            *extra_keys,
            mode_label("channel", "is_return", "mode").alias("label"),
        )
        .agg(
            *exprs(
                "sum(value) AS amount",
                "bool_or(NOT is_return) AS has_sales",
                "bool_or(is_return) AS has_returns",
            )
        )
        .withColumn("short_mode", short_mode("label"))
    )


def number_groups(groups: DataFrame, order: Sequence[str] = ("label",)) -> Sized:
    """Add a 1-based `group_ord` within each tree and materialize the groups for the join to their detail lines."""
    group_ord = F.row_number().over(Window.partitionBy("branch").orderBy(*order))
    return materialize_with_size(groups.withColumn("group_ord", group_ord))


def get_drilldown_keys(groups: Sized) -> DataFrame:
    """Return the keys (`channel`, `is_return`, `mode`) that join `aggregate_mode_groups` output back to its items."""
    is_return_expr = (
        "explode(array_distinct(array(NOT has_sales, has_returns))) AS is_return"
    )
    return groups.join_side.selectExpr(
        "branch", "group_ord", "label", "channel", "short_mode AS mode", is_return_expr
    )


def compute_collection_totals(
    amounts: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    rules: Rules,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the five summary totals for each report. VAT is calculated once, from the grand total."""
    return (
        amounts.withColumn("bucket", bucket)
        .groupBy(*keys)
        .agg(
            sum_or_zero("amount", where=f"bucket = '{CASH}'").alias("total_cash"),
            sum_or_zero("amount", where=f"bucket = '{CARD}'").alias("total_card"),
            sum_or_zero("amount").alias("total"),
            *extra_aggs,
        )
        .transform(with_vat, rules)
    )


def with_vat(totals: DataFrame, rules: Rules) -> DataFrame:
    """Split each `total` into `vat` and `total_without_vat`."""
    return totals.withColumn("vat", included_vat("total", rules)).selectExpr(
        "*", "total - vat AS total_without_vat"
    )


def build_summary_rows(
    groups: Sized, branches: DataFrame, bucket: Column, rules: Rules
) -> DataFrame:
    """Build five summary rows per branch, numbered after its groups. A branch with no groups gets zero totals."""
    columns_by_label = {
        TOTAL_CASH: "total_cash",
        TOTAL_CARD: "total_card",
        TOTAL_WITHOUT_VAT: "total_without_vat",
        TOTAL_VAT.format(percent=rules.vat_percent): "vat",
        TOTAL: "total",
    }
    structs = ", ".join(
        f"struct('{label}' AS name, {column} AS amount)"
        for label, column in columns_by_label.items()
    )
    amounts = union_all(groups.rows, branches)
    return (
        compute_collection_totals(
            amounts, ["branch"], bucket, rules, F.expr("count(label) AS n_groups")
        )
        .selectExpr(
            "branch", "n_groups", f"posexplode(array({structs})) AS (place, figure)"
        )
        .selectExpr("branch", "int(n_groups + place + 1) AS group_ord", "figure.*")
    )


def build_tree_rows(
    groups: Sized,
    lines: DataFrame,
    summary: DataFrame | None = None,
    name_label: str = TREE_LABELS["name"],
) -> DataFrame:
    """Union the group, detail and summary rows and apply column labels. The result is unsorted.

    `groups` is the output of `number_groups`. `lines` must have `name`, `invoice` and `amount`, plus the
    parent group's `branch`, `label` and `group_ord`.
    """
    common_cols = ["branch", "group_ord", "CAST(amount AS decimal(28,2)) AS amount"]
    dfs = [
        groups.rows.selectExpr(
            *common_cols, "'group' AS row_kind", "0 AS indent", "label AS name"
        ),
        lines.selectExpr(
            *common_cols,
            "'line' AS row_kind",
            "1 AS indent",
            "name",
            "label AS parent",
            "invoice",
        ),
    ]
    if summary is not None:
        dfs.append(
            summary.selectExpr(
                *common_cols, "'summary' AS row_kind", "0 AS indent", "name"
            )
        )
    return apply_column_labels(
        union_all(*dfs), TREE_SCHEMA, TREE_LABELS | {"name": name_label}
    )


def sort_for_display(tree: DataFrame) -> DataFrame:
    """Sort `build_tree_rows` output by report, with each group before its detail lines and the summary last."""
    return sort_skew_safe(
        tree, [name for name in DISPLAY_ORDER if name in tree.columns]
    )
