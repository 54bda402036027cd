"""Helpers for checkpointing reused DataFrames, size-aware broadcast joins and Bloom filtering."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.session import get_shared_folder

MAX_BROADCAST_BYTES = 32 << 20
# Maximum number of rows in a Bloom filter. Each row holds one 64-bit word.
BLOOM_FILTER_WORDS = 1 << 20


class Sized(NamedTuple):
    """A materialized DataFrame and whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small.

        Larger DataFrames use a shuffle join. Because they are materialized, the shuffle feeds the join
        directly, which is the only plan shape in which adaptive query execution (AQE) can split skewed keys.
        """
        return F.broadcast(self.rows) if self.is_small else self.rows

    def named(self, *columns: str) -> "Sized":
        return self._replace(rows=self.rows.toDF(*columns))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and collect SQL aggregate metrics in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation,
        *[F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()],
    )
    return materialize(observed), observation.get


def materialize_with_size(rows: DataFrame) -> Sized:
    """Materialize a DataFrame of primitive columns and estimate its size in bytes in the same pass."""
    string_sizes = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([str(16 * len(rows.columns)), *string_sizes])
    materialized, metrics = materialize_with_metrics(
        rows, size=f"coalesce(sum({row_bytes}), 0)"
    )
    return Sized(materialized, is_small=metrics["size"] <= MAX_BROADCAST_BYTES)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame used only in joins, and add a broadcast hint if it is small."""
    return materialize_with_size(rows).join_side


def hint_sort_merge_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk, for a table that grows with the dataset.

    Spark would choose by file size, but 10 MB of files can expand into a 400 MB hash table for every task.
    """
    return rows.hint("merge")


def build_key_set(rows: DataFrame, *columns: str) -> Sized:
    """Materialize the distinct values of the given string columns for use with `filter_by_keys`."""
    return materialize_with_size(
        rows.selectExpr(f"explode(array({', '.join(columns)})) AS _wanted").distinct()
    )


def filter_by_keys(rows: DataFrame, column: str, key_set: Sized) -> DataFrame:
    """Return rows whose `column` is in `key_set`. Small key sets are broadcast to avoid a shuffle.

    For larger key sets, a Bloom filter is applied first to avoid shuffling and sorting the rest of the table.
    """
    if not key_set.is_small:
        rows = filter_bloom_matches(rows, column, build_bloom_filter(key_set.rows))
    return rows.join(key_set.join_side, F.expr(f"{column} = _wanted"), "left_semi")


def build_bloom_filter(keys_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build a single-hash Bloom filter from a one-column DataFrame. Its size is bounded regardless of key count."""
    (column,) = keys_df.columns
    return keys_df.groupBy(F.expr(f"{_word(column)} AS _word")).agg(
        F.expr(f"bit_or({_bit_mask(column)}) AS _bits"), *extra_aggs
    )


def build_bloom_filter_with_count(keys_df: DataFrame) -> tuple[DataFrame, int]:
    """Return a materialized Bloom filter and its input row count."""
    bloom_filter, metrics = materialize_with_metrics(
        build_bloom_filter(keys_df, F.expr("count(*) AS _n")), n="coalesce(sum(_n), 0)"
    )
    return bloom_filter.drop("_n"), metrics["n"]


def filter_bloom_matches(
    rows: DataFrame, column: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return rows whose `column` might be in the Bloom filter, without a shuffle.

    False positives (about 1.5% for a million keys) must be removed by a downstream join.
    """
    return rows.join(F.broadcast(bloom_filter), _might_contain(column), "left_semi")


def filter_bloom_misses(
    rows: DataFrame, column: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return rows whose `column` is definitely not in the Bloom filter, the complement of `filter_bloom_matches`."""
    return rows.join(F.broadcast(bloom_filter), _might_contain(column), "left_anti")


def _might_contain(name: str) -> Column:
    return F.expr(f"_word = {_word(name)} AND _bits & {_bit_mask(name)} != 0")


def _word(name: str) -> str:
    return f"shiftright(xxhash64({name}), 6) & {BLOOM_FILTER_WORDS - 1}"


def _bit_mask(name: str) -> str:
    return f"shiftleft(1L, int(xxhash64({name}) & 63))"
