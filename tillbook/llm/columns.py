"""Column helpers for operators that pass through the caller's input columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it per reference in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column, replacing existing columns of the same name."""
    temp_col = _unused_name(df.columns)
    return _flatten_struct(df.withColumn(temp_col, struct_col), temp_col)


def unpack_row(df: DataFrame, struct_col: str, *extra_cols: str) -> DataFrame:
    """Select the fields of `struct_col` plus `extra_cols`, which replace any fields of the same name."""
    temp_col = _unused_name(df.schema[struct_col].dataType.names)
    return _flatten_struct(
        df.select(f"{struct_col}.*", F.struct(*extra_cols).alias(temp_col)), temp_col
    )


def _flatten_struct(df: DataFrame, name: str) -> DataFrame:
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def _unused_name(names: list[str]) -> str:
    return "_" * (1 + max(map(len, names)))
