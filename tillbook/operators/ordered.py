"""Skew-safe running totals, previous values and row numbers over ordered groups.

A standard window processes each group in one task, and one customer or branch can hold a third of all rows. Here,
rows are range-partitioned by (keys, order) into evenly sized slices, so a large group spans many slices even if
its rows share a timestamp. The window runs within each slice. Only the first group in a slice can have started
in an earlier one, so the state carried between slices is one row per slice, regardless of data size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import exprs, join_null_safe, sort_skew_safe
from tillbook.operators.materialize import broadcast_if_small, materialize
from tillbook.session import compute_num_partitions

# Sorting this many narrow rows takes about 100 MB of memory per task.
ROWS_PER_SORT = 500_000


@dataclass(frozen=True)
class _MergeableAggregate:
    """SQL builders for an aggregate (`over`) and for merging two consecutive partial results (`join`)."""

    over: Callable[[str], str]
    join: Callable[[str, str], str]


_SUM = _MergeableAggregate(
    lambda expr: f"sum({expr})",
    lambda prev, curr: f"coalesce({prev}, 0) + coalesce({curr}, 0)",
)
_LAST = _MergeableAggregate(
    lambda expr: f"last({expr}, true)", lambda prev, curr: f"coalesce({curr}, {prev})"
)


def with_range_slice(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows by `order` and add the partition ID as `slice`.

    Partition boundaries are sampled, so the result must be materialized if it is read more than once.
    """
    return rows.repartitionByRange(*order).selectExpr(
        "*", "spark_partition_id() AS slice"
    )


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **value_exprs: str
) -> DataFrame:
    """Add a running total within each group for each named SQL expression, including the current row.

    `order` is ascending with nulls first, and null is a valid grouping key. Use the expression "1" to get
    row numbers.
    """
    totals = {
        name: F.expr(f"{name} + coalesce({expr}, 0)")
        for name, expr in value_exprs.items()
    }
    return _aggregate_preceding_rows(rows, keys, order, value_exprs, _SUM).withColumns(
        totals
    )


def with_previous_non_null(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **value_exprs: str
) -> DataFrame:
    """Add the last non-null value of each named SQL expression among the group's preceding rows.

    This acts as `lag` for values that are never null, and as an as-of join for sparse values.
    """
    return _aggregate_preceding_rows(rows, keys, order, value_exprs, _LAST)


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Sort the rows and number them from 1 within each group. With few groups, only the sort shuffles the rows."""
    sorted_df = materialize(
        _sort_in_bounded_partitions(rows, [*keys, *order]).selectExpr(
            "*", "spark_partition_id() AS slice", "monotonically_increasing_id() AS _id"
        )
    )
    running_count = (
        f"sum(count(*)) OVER (PARTITION BY {', '.join(keys)} ORDER BY slice)"
    )
    offsets = sorted_df.groupBy("slice", *keys).agg(
        F.expr(f"{running_count} - max(_id) AS _offset")
    )
    return join_null_safe(
        sorted_df, broadcast_if_small(offsets), ["slice", *keys]
    ).selectExpr(*rows.columns, f"_id + _offset AS {name}")


def _sort_in_bounded_partitions(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort like `sort_skew_safe`, with at most about `ROWS_PER_SORT` rows per task. Counting takes an extra pass."""
    n_rows = rows.count()
    if n_rows <= ROWS_PER_SORT:
        return sort_skew_safe(rows, order)
    n_partitions = compute_num_partitions(rows.sparkSession, n_rows, ROWS_PER_SORT)
    return rows.repartitionByRange(
        n_partitions, *order, F.spark_partition_id()
    ).sortWithinPartitions(*order)


def _aggregate_preceding_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_exprs: Mapping[str, str],
    agg: _MergeableAggregate,
) -> DataFrame:
    group = f"struct({', '.join(keys)})"
    slice_window = f"PARTITION BY slice, {', '.join(keys)} ORDER BY {', '.join(order)}"
    preceding_window = (
        f"{slice_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    sliced_df = materialize(
        with_range_slice(rows, [*keys, *order]).selectExpr(
            "*",
            f"row_number() OVER ({slice_window}) AS _place",
            *[
                f"{agg.over(expr)} OVER ({preceding_window}) AS {name}"
                for name, expr in value_exprs.items()
            ],
        )
    )
    # This has at most one row per shuffle partition, so it is always small enough to broadcast.
    prefixes = _compute_slice_prefixes(sliced_df, group, value_exprs, agg)
    return sliced_df.join(F.broadcast(prefixes), "slice").selectExpr(
        *rows.columns,
        *[
            f"{agg.join(f'if({group} = _group, _carried.{name}, NULL)', name)} AS {name}"
            for name in value_exprs
        ],
    )


def _compute_slice_prefixes(
    sliced_df: DataFrame,
    group: str,
    value_exprs: Mapping[str, str],
    agg: _MergeableAggregate,
) -> DataFrame:
    """Return one row per slice with its first group and that group's aggregate over all preceding slices."""
    inclusive_aggs = ", ".join(
        f"{agg.join(name, expr)} AS {name}" for name, expr in value_exprs.items()
    )
    boundaries = (
        sliced_df.groupBy("slice")
        .agg(
            *exprs(
                f"min({group}) AS opening",
                f"max(struct({group} AS _group, _place, struct({inclusive_aggs}) AS folded)) AS closing",
            )
        )
        .selectExpr(
            "slice",
            "stack(2, false, opening, NULL, true, closing._group, closing.folded) AS (closes, _group, folded)",
        )
    )
    prefix_window = "PARTITION BY _group ORDER BY slice, closes"
    prefix_aggs = ", ".join(
        f"{agg.over(f'folded.{name}')} OVER ({prefix_window}) AS {name}"
        for name in value_exprs
    )
    return (
        boundaries.selectExpr(
            "slice", "_group", "closes", f"struct({prefix_aggs}) AS _carried"
        )
        .filter("NOT closes")
        .drop("closes")
    )
