from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpora import (
    ascii_lower,
    reference_components,
    create_df,
    make_near_duplicate_corpus,
    split_words,
)
from tests.support import collect_tuples
from tillbook.llm.jaccard_join import drop_near_duplicates, jaccard_components


def brute_force_components(rows, threshold_percent=80, shingle_words=5):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(ascii_lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, 1))
        } - {()}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    component_ids = reference_components(shingles, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], degrees[doc_id])
        for doc_id in shingles
    )


def test_components_match_brute_force(spark):
    rows = make_near_duplicate_corpus(seed=1, n_families=150)
    assert sorted(
        collect_tuples(jaccard_components(create_df(spark, rows)))
    ) == brute_force_components(rows)


@pytest.mark.parametrize(("percent", "n"), [(80, 5), (45, 2), (100, 1)])
def test_components_match_brute_force_across_shards_and_tiles(
    spark, as_if_huge, percent, n
):
    rows = make_near_duplicate_corpus(seed=percent)
    assert sorted(
        collect_tuples(jaccard_components(create_df(spark, rows), percent / 100, n))
    ) == brute_force_components(rows, percent, n)


def test_threshold_is_inclusive_across_size_bands(spark):
    size_pairs = [(4, 5), (28, 35), (63, 79), (27_000, 33_750), (27_000, 33_751)]
    texts = [
        " ".join(f"{pair_id}-{i}" for i in range(size + 4))
        for pair_id, sizes in enumerate(size_pairs)
        for size in sizes
    ]
    actual = sorted(
        collect_tuples(jaccard_components(create_df(spark, list(enumerate(texts)))))
    )
    assert [component for _, _, component, _ in actual] == [
        0,
        0,
        2,
        2,
        4,
        5,
        6,
        6,
        8,
        9,
    ]


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    rows = [
        (None, "a b", 1, 1),
        (2, "a b", 1, 1),
        (2, "a b", 1, 1),
        (3, "A b", 1, 1),
        (4, None, 1, 1),
        (5, "", 1, 1),
    ]
    docs = create_df(
        spark, rows, "doc_id long, text string, id long, component_id long"
    )
    assert Counter(collect_tuples(jaccard_components(docs))) == Counter(
        [
            (None, 1, None, 0),
            (2, 1, 2, 2),
            (2, 1, 2, 2),
            (3, 1, 2, 2),
            (4, 0, 4, 0),
            (5, 0, 5, 0),
        ]
    )
    assert Counter(collect_tuples(drop_near_duplicates(docs))) == Counter(
        [rows[0], rows[1], rows[4], rows[5]]
    )


def test_handles_empty_input(spark):
    assert collect_tuples(jaccard_components(create_df(spark, []))) == []
