import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import reference_components, create_df
from tests.support import collect_tuples
from tillbook.llm.embedding_dedup import CrossPolytopeIndex, cosine_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_components_match_brute_force(spark, as_if_huge):
    """Use clusters with cosine similarities on both sides of the threshold. One holds a third of the rows."""
    rng = np.random.default_rng(1)
    centroids = l2_normalize(rng.normal(size=(81, 50)))[
        np.maximum(rng.integers(-40, 81, 300), 0)
    ]
    vectors = (centroids + rng.normal(scale=0.019, size=centroids.shape)) * rng.uniform(
        0.1, 9, (300, 1)
    )
    vectors[-20:] = vectors[:20]
    labels = rng.integers(0, 2, 300)
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = reference_components(range(300), np.argwhere(adjacency).tolist())
    rows = list(zip(range(300), vectors.tolist(), labels.tolist()))
    result_df = cosine_components(
        create_df(spark, rows, SCHEMA), recall=0.99999, label_col="label"
    )
    expected = [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(300)
    ]
    assert sorted(collect_tuples(result_df)) == expected


@pytest.mark.parametrize(
    ("n_vectors", "length"), [(500, 64), (10**6, 20), (10**10, 300)]
)
def test_recall_at_threshold_holds_across_index_sizes(n_vectors, length):
    query_vectors, orthogonal = np.random.default_rng(2).normal(size=(2, 600, length))
    query_vectors = l2_normalize(query_vectors)
    orthogonal = l2_normalize(
        orthogonal
        - query_vectors * (query_vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    index = CrossPolytopeIndex.tuned(n_vectors, 0.98, recall=0.999)
    probed_buckets = index.buckets(query_vectors)

    def compute_collision_rate(candidates):
        primary_buckets = index.buckets(candidates)[:, :: index.n_probes]
        return (
            (probed_buckets[:, :, None] == primary_buckets[:, None])
            .any(axis=(1, 2))
            .mean()
        )

    assert (
        compute_collision_rate(
            0.98 * query_vectors + math.sqrt(1 - 0.98**2) * orthogonal
        )
        >= 0.99
    )
    assert compute_collision_rate(orthogonal) <= 0.01


def test_handles_edge_case_vectors_duplicate_rows_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0], 2),
        (33, [1.0, 2.0, 0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (None, [1.0, 2.0], 1),
        (1, [1e300, 2e300], 1),
        (2, [1e-300, 2e-300], 1),
        *[(3, [1.0, 2.0], 1)] * 2,
    ]
    expected += [
        (None, 0, None, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        *[(3, 3, 1, False)] * 2,
    ]
    vectors_df = create_df(spark, rows, SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS digest", "0 AS kept"
    )
    assert Counter(
        collect_tuples(cosine_components(vectors_df, label_col="label"))
    ) == Counter(expected)


def test_handles_empty_input(spark):
    assert collect_tuples(cosine_components(create_df(spark, [], SCHEMA))) == []
