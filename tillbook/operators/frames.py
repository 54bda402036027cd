"""Utilities for creating, reshaping and combining DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COPIES_PER_CHUNK = 1 << 14


def exprs(*sql_exprs: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods that have no `selectExpr` equivalent."""
    return [F.expr(expr) for expr in sql_exprs]


def cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns by name to match a DDL schema exactly."""
    return df.to(StructType.fromDDL(schema))


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a single-row DataFrame for selecting literals."""
    return spark.range(1, numPartitions=1)


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = [f"NULL AS {name}" for name in StructType.fromDDL(schema).names]
    return cast_to_schema(
        single_row_df(spark).selectExpr(*null_columns).filter("false"), schema
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row `count_column` times, restoring duplicates that were aggregated before a shuffle.

    The rare rows with very high counts are first split into chunks and repartitioned to avoid skew. This
    reads `df` twice.
    """
    chunks = (
        df.filter(f"{count_column} > {_COPIES_PER_CHUNK}")
        .selectExpr(
            "*", f"explode(sequence({count_column}, 1, -{_COPIES_PER_CHUNK})) AS _to_go"
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "_to_go")
        .selectExpr(
            f"* EXCEPT ({count_column}, _to_go)",
            f"least(_to_go, {_COPIES_PER_CHUNK}) AS {count_column}",
        )
    )
    return (
        union_all(df.filter(f"{count_column} <= {_COPIES_PER_CHUNK}"), chunks)
        .selectExpr("*", f"explode(array_repeat(true, int({count_column}))) AS _copy")
        .drop(count_column, "_copy")
    )


def sort_skew_safe(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort by `order`, breaking ties by input partition ID so that skewed keys stay spread across tasks."""
    return df.orderBy(*order, F.spark_partition_id())
