"""Near-duplicate detection for embeddings, using cross-polytope LSH with cosine similarity verification.

The index follows Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and Optimal LSH for Angular
Distance" (2015). Each vector is rotated by three rounds of random sign flips and Hadamard transforms, then hashed
to its closest axis. A bucket key concatenates several such hashes. In each table, a vector is indexed in its
primary bucket and also probes the next closest buckets (multi-probe LSH).
"""

import hashlib
import math
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import factorize, slice_by_size
from tillbook.llm.links import deduplicate_by_digest, with_components
from tillbook.operators.frames import exprs
from tillbook.operators.materialize import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

# Rotated coordinates per hash. Fixed so that the collision probability does not depend on the vector dimension.
_N_AXES = 64
_N_CLOSEST_AXES = 3
_FLOATS_PER_BATCH = 1 << 17
_TRIAL_PAIRS = 2000


class CrossPolytopeIndex(NamedTuple):
    """LSH index with `n_tables` tables, `n_hashes` hashes per bucket key and `n_probes` probes per table."""

    n_tables: int
    n_hashes: int
    n_probes: int = 4
    seed: int = 0

    @classmethod
    def tuned(
        cls, n_vectors: int, threshold: float, recall: float
    ) -> "CrossPolytopeIndex":
        """Build an index with far more buckets than vectors that achieves `recall` for pairs exactly at `threshold`.

        The per-table collision probability is estimated from synthetic pairs at that similarity. The estimate
        holds for any data because vectors are randomly rotated.
        """
        base_index = cls(
            1, max(math.ceil(math.log(32 * max(n_vectors, 1), 2 * _N_AXES)), 2)
        )
        queries, orthogonal = np.random.default_rng(0).normal(
            size=(2, _TRIAL_PAIRS, 4 * _N_AXES)
        )
        queries = _l2_normalize(queries)
        orthogonal = _l2_normalize(
            orthogonal - queries * (queries * orthogonal).sum(axis=1, keepdims=True)
        )
        neighbours = threshold * queries + math.sqrt(1 - threshold**2) * orthogonal
        n_collisions = (
            (base_index.buckets(queries) == base_index.buckets(neighbours)[:, :1])
            .any(axis=1)
            .sum()
        )
        collision_prob = (n_collisions + 1) / (_TRIAL_PAIRS + 2)
        return base_index._replace(
            n_tables=math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's `n_probes` buckets per table, ordered by table with the primary bucket first."""
        padded_dim = max(1 << (vectors.shape[1] - 1).bit_length(), _N_AXES)
        padded = np.zeros((padded_dim, 1, len(vectors)), np.float32)
        padded[: vectors.shape[1], 0] = vectors.T
        axis_ranks = np.array(
            list(product(range(_N_CLOSEST_AXES), repeat=self.n_hashes))
        )
        axis_ranks = axis_ranks[(axis_ranks + 1).prod(axis=1) <= self.n_probes]
        hash_indices = np.arange(self.n_hashes)
        table_buckets = []
        for table in range(self.n_tables):
            rotated = padded
            for signs in np.random.default_rng([self.seed, table]).choice(
                [-1, 1], (3, padded_dim, self.n_hashes, 1)
            ):
                rotated = _hadamard_transform(rotated * signs.astype(np.float32))
            axes = np.argsort(-np.abs(rotated[:_N_AXES]), axis=0, kind="stable")[
                :_N_CLOSEST_AXES
            ]
            projections = np.take_along_axis(rotated, axes, axis=0)
            vertices = 2 * axes + (projections < 0)
            probe_costs = ((np.abs(projections[0]) - np.abs(projections)) ** 2)[
                axis_ranks, hash_indices
            ].sum(axis=1)
            bucket_ids = (vertices * (2 * _N_AXES) ** hash_indices[:, None])[
                axis_ranks, hash_indices
            ].sum(axis=1)
            best_probes = np.argsort(probe_costs, axis=0, kind="stable")[
                : self.n_probes
            ]
            table_buckets.append(
                np.take_along_axis(bucket_ids, best_probes, axis=0) * self.n_tables
                + table
            )
        return np.concatenate(table_buckets).T


def cosine_components(
    vectors: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.999,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
) -> DataFrame:
    """Find connected components of vectors linked by a double-precision cosine similarity of at least `threshold`.

    Pairs below the threshold are never linked. Pairs exactly at it are found with probability `recall`, closer
    pairs with higher probability, and identical vectors always. Results are deterministic. Vectors are compared
    only if they have the same dimension and, when `label_col` is set, the same label.

    Returns one row per input row, with its integer id, `n_links` (number of directly linked rows), `component_id`
    (smallest id in the component) and `kept` (whether its id equals `component_id`). Other columns are ignored.
    Vectors that are null, empty, all zero, or contain a null or non-finite value are never linked, nor are rows
    with a null label or id. Rows with a null id get a null component and are kept. Repeated rows count as exact
    duplicates.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    inputs = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        (F.col(label_col).cast("string") if label_col else F.lit("")).alias("label"),
        F.col(vector_col).alias("vector"),
    )
    digest = F.arrow_udf(_compute_digests, "binary")(
        F.expr("if(id IS NULL, NULL, label)"), "vector"
    )
    rows = materialize(
        inputs.select("*", digest.alias("digest"), F.size("vector").alias("size"))
    )
    items, metrics = materialize_with_metrics(
        deduplicate_by_digest(rows, "size", "label", "vector"), n="count(*)"
    )
    item_leaders = materialize(
        _find_bucket_leaders(
            items, CrossPolytopeIndex.tuned(metrics["n"], threshold, recall)
        )
    )

    def verify(tile, probe_rows, indexed_rows):
        labels = factorize(tile["label"].combine_chunks())
        links = np.zeros((len(probe_rows), len(indexed_rows)), bool)
        for row_indices, matrix in _group_by_dimension(tile["vector"].combine_chunks()):
            normed = _l2_normalize(matrix)
            left = np.isin(probe_rows, row_indices)
            right = np.isin(indexed_rows, row_indices)
            cosines = (
                normed[np.isin(row_indices, probe_rows)]
                @ normed[np.isin(row_indices, indexed_rows)].T
            )
            links[np.ix_(left, right)] = cosines >= threshold
        return links & (labels[probe_rows, None] == labels[indexed_rows])

    return with_components(
        rows.select("id", "digest"), items, item_leaders, verify
    ).select(
        F.col("id").alias(id_col),
        "n_links",
        "component_id",
        F.expr("id <=> component_id AS kept"),
    )


def _find_bucket_leaders(items: DataFrame, index: CrossPolytopeIndex) -> DataFrame:
    """Return the leaders of the buckets where each item collides with another, without shuffling the vectors."""

    @F.arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        buckets = np.empty((len(vectors), index.n_tables * index.n_probes), np.int64)
        for row_indices, matrix in _group_by_dimension(vectors):
            for batch in slice_by_size(
                np.full(len(row_indices), max(matrix.shape[1], _N_AXES)),
                _FLOATS_PER_BATCH,
            ):
                buckets[row_indices[batch]] = index.buckets(
                    _l2_normalize(matrix[batch])
                )
        return pa.FixedSizeListArray.from_arrays(
            buckets.ravel(), buckets.shape[1]
        ).cast(pa.list_(pa.int64()))

    hashed = materialize(
        items.select(
            "digest", "size", "label", compute_buckets("vector").alias("buckets")
        )
    )
    probes = hashed.selectExpr(
        "*", "posexplode(buckets) AS (place, number)"
    ).selectExpr(
        "digest",
        "size",
        "xxhash64(label, size, number) AS bucket",
        f"place % {index.n_probes} = 0 AS is_own",
    )
    shared_buckets = (
        probes.groupBy("bucket")
        .agg(
            *exprs(
                "min(xxhash64(digest)) AS leader",
                "count(*) > 1 AND bool_or(is_own) AS is_shared",
            )
        )
        .filter("is_shared")
    )
    return (
        probes.join(broadcast_if_small(shared_buckets), "bucket")
        .groupBy("digest", "size")
        .agg(
            *exprs(
                "collect_set(leader) AS probed",
                "collect_set(leader) FILTER (WHERE is_own) AS listed",
            )
        )
    )


def _compute_digests(labels: pa.Array, vectors: pa.Array) -> pa.Array:
    """Return a digest of each row's label and vector, or null if the row cannot be linked."""
    digests = [None] * len(vectors)
    labels = labels.to_pylist()
    for row_indices, matrix in _group_by_dimension(vectors):
        is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        for row, vector in zip(row_indices[is_valid], matrix[is_valid]):
            if labels[row] is not None:
                digests[row] = hashlib.blake2b(
                    repr(labels[row]).encode() + vector.tobytes(), digest_size=16
                ).digest()
    return pa.array(digests, pa.binary())


def _group_by_dimension(vectors: pa.Array):
    """Yield the row indices and vector matrix for each nonzero dimension. Null elements become NaN."""
    dims = vectors.value_lengths().fill_null(0).to_numpy()
    for dim in np.unique(dims[dims > 0]):
        row_indices = np.flatnonzero(dims == dim)
        values = (
            vectors.take(row_indices)
            .flatten()
            .cast(pa.float64())
            .to_numpy(zero_copy_only=False)
        )
        yield row_indices, values.reshape(-1, dim)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, first scaling by a power of two to avoid overflow or underflow when squaring."""
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized fast Walsh-Hadamard transform in place along the first axis."""
    stride = 1
    while stride < len(columns):
        halves = columns.reshape(len(columns) // (2 * stride), 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
        stride *= 2
    return columns
