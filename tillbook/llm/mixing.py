"""Mix a corpus to target weights per source, where a document may belong to several sources.

Document sizes are aggregated by pattern (the set of sources a document belongs to), and a min-cost flow allocates
each pattern's words to its sources. Within a pattern, documents get cumulative offsets in a seeded random order,
and the sequence repeats once per allowed pass. The pattern's sources are assigned consecutive offset ranges
[`tape_start`, `tape_end`), and each source samples the document copies whose midpoint falls in its range.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tillbook.llm.columns import unpack_row
from tillbook.llm.token_flow import allocate_capped_targets, min_cost_max_flow
from tillbook.llm.words import WORD_PATTERN
from tillbook.operators.materialize import broadcast_if_small, materialize

# The flow is solved on the driver from one row per pattern, so the number of patterns is capped.
MAX_PATTERNS = 200_000

_PLAN_SCHEMA = """pattern array<string>, quotas array<struct<source: string, source_size: long, target: double,
    tape_start: long, tape_end: long>>, pattern_size long"""

# Either a mapping from source to weight (missing sources default to 0), or a function that returns the weights for
# a list of sources. The function receives the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Iterable[float]]


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_passes: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str | None = None,
) -> DataFrame:
    """Compute how many times each document is sampled, and for which of its sources.

    A total of `budget` times the corpus size is allocated to the sources by weight. Each target is capped at
    `max_passes` times the source size, and the excess is redistributed. A pattern's allocation to a source is
    accurate to half a document at each end of its offset range. Only overlapping sources can fall short of their
    targets. The result is deterministic for a given `seed`.

    `source_col` holds a source or an array of sources. A null source is treated as a regular source, while a
    document with a null or empty array is never sampled. Sizes come from `size_col` and default to the word count
    of `text`; a document with a null or zero size is never sampled. Each row is treated as a separate document,
    even if its id is null or duplicated.

    Returns `docs` with `size`, `quotas` (`source_size` and `target` for each of its sources), `taken_for` (one source
    per copy) and `taken` (words sampled, including repeats). Existing columns with those names are replaced.
    """
    if budget < 0 or max_passes < 1:
        raise ValueError(
            "budget must not be negative, and max_passes must be at least 1"
        )
    sources = F.col(source_col)
    sources = (
        sources
        if isinstance(docs.select(sources).schema[0].dataType, ArrayType)
        else F.array(sources)
    )
    size = F.col(size_col) if size_col else word_count("text")
    # Split each pattern into several buckets (`lot`) per task, so that no single task has to sort a large source.
    # The number of buckets does not affect the result.
    bucket_bits = (
        2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    rows = docs.select(
        F.struct("*").alias("row"),
        F.array_sort(
            F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
        ).alias("pattern"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), id_col).alias("draw"),
    ).withColumn("lot", F.shiftright("draw", 64 - bucket_bits))

    bucket_sizes = materialize(
        rows.groupBy("pattern", "lot").agg(F.sum("size").alias("size"))
    )
    bucket_offsets = bucket_sizes.select(
        "pattern", "lot", _preceding_size(["pattern"], ["lot"]).alias("lot_start")
    )
    midpoint = (
        F.col("lot_start")
        + _preceding_size(["pattern", "lot"], ["draw", "size"])
        + F.col("size") / 2
    )
    planned = (
        rows.join(bucket_offsets, ["pattern", "lot"])
        .withColumn("middle", midpoint)
        .join(
            broadcast_if_small(_plan_quotas(bucket_sizes, weights, budget, max_passes)),
            "pattern",
        )
        .selectExpr(
            "*",
            f"""flatten(transform(sequence(0, {max_passes - 1}), pass -> filter(quotas, quota -> size > 0
                AND middle + pass * pattern_size >= quota.tape_start
                AND middle + pass * pattern_size < quota.tape_end).source)) AS taken_for""",
        )
        .withColumn("taken", F.col("size") * F.size("taken_for"))
        .withColumn(
            "quotas",
            F.transform(
                "quotas", lambda quota: quota.dropFields("tape_start", "tape_end")
            ),
        )
    )
    return unpack_row(planned, "row", "size", "quotas", "taken_for", "taken")


def explode_mixture(plan: DataFrame) -> DataFrame:
    """Explode a `plan_mixture` result to one row per sampled copy, with that copy's source in `taken_for`."""
    return plan.withColumn("taken_for", F.explode("taken_for"))


def word_count(text_col: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def _preceding_size(partition_cols: list[str], order_cols: list[str]) -> Column:
    window = (
        Window.partitionBy(partition_cols)
        .orderBy(order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - F.col("size")


def _plan_quotas(
    bucket_sizes: DataFrame, weights: Weights, budget: float, max_passes: int
) -> DataFrame:
    """Return one row per pattern with its size and the target and offset range of each of its sources."""
    totals = (
        bucket_sizes.groupBy("pattern")
        .agg(F.sum("size"))
        .orderBy("pattern")
        .take(MAX_PATTERNS + 1)
    )
    if len(totals) > MAX_PATTERNS:
        raise ValueError(
            f"documents come in more than {MAX_PATTERNS} combinations of sources; merge some sources"
        )
    patterns = [pattern for pattern, _ in totals]
    sizes = [size for _, size in totals]
    source_sizes = Counter()
    for pattern, size in totals:
        source_sizes.update(dict.fromkeys(pattern, size))
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weight_values = (
        weights(sources)
        if callable(weights)
        else (weights.get(source, 0) for source in sources)
    )
    source_weights = dict(zip(sources, weight_values))
    if any(weight < 0 for weight in source_weights.values()):
        raise ValueError("weights must not be negative")

    limits = {source: max_passes * source_sizes[source] for source in sources}
    targets = allocate_capped_targets(limits, source_weights, budget * sum(sizes))
    flows = min_cost_max_flow(
        patterns,
        sizes,
        {source: round(target) for source, target in targets.items()},
        max_passes,
    )
    quotas = [
        [
            (source, source_sizes[source], targets[source], end - n_words, end)
            for (source, n_words), end in zip(flow.items(), accumulate(flow.values()))
        ]
        for flow in flows
    ]
    schema = to_arrow_schema(StructType.fromDDL(_PLAN_SCHEMA))
    return bucket_sizes.sparkSession.createDataFrame(
        pa.table([patterns, quotas, sizes], schema=schema)
    )
