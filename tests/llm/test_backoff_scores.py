import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from tests.llm.corpora import (
    ascii_lower,
    create_df,
    make_near_duplicate_corpus,
    split_words,
)
from tests.support import collect_dicts, collect_tuples
from tillbook.llm import arrays, backoff_scores, shards
from tillbook.llm.backoff_scores import stupid_backoff_scores


def brute_force_scores(rows, order, is_counted=lambda doc_id: True):
    words_by_id = {
        doc_id: tuple(split_words(ascii_lower(text))) for doc_id, text in rows
    }
    doc_counts = {doc_id: Counter() for doc_id in words_by_id}
    corpus_counts = Counter()
    for doc_id, words in filter(lambda item: is_counted(item[0]), words_by_id.items()):
        doc_counts[doc_id].update(
            words[end - n : end]
            for end in range(1, len(words) + 1)
            for n in range(min(order, end) + 1)
        )
        corpus_counts.update(doc_counts[doc_id])

    def score(doc_id, ngram):
        count, context_count = (
            corpus_counts[key] - doc_counts[doc_id][key] for key in (ngram, ngram[:-1])
        )
        if len(ngram) == 1:
            return (count + 1) / (context_count + 1)
        return count / context_count if count else 0.4 * score(doc_id, ngram[1:])

    return {
        doc_id: sum(
            math.log10(score(doc_id, words[max(end - order, 0) : end]))
            for end in range(1, len(words) + 1)
        )
        for doc_id, words in words_by_id.items()
    }


def scores_by_id(scores_df):
    return dict(collect_tuples(scores_df.select("doc_id", "log10_score")))


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_brute_force(spark, order):
    rows = make_near_duplicate_corpus(seed=order)
    assert scores_by_id(
        stupid_backoff_scores(create_df(spark, rows), order)
    ) == pytest.approx(brute_force_scores(rows, order))


def test_model_fit_on_subset_matches_brute_force_across_shards(spark, as_if_huge):
    rows = make_near_duplicate_corpus(seed=5)
    scores_df = stupid_backoff_scores(
        create_df(spark, rows), order=2, counted=F.col("doc_id") % 2 == 0
    )
    assert scores_by_id(scores_df) == pytest.approx(
        brute_force_scores(rows, 2, lambda doc_id: doc_id % 2 == 0)
    )


def test_hand_computed_scores_with_null_ids_duplicate_ids_and_column_collisions(spark):
    rows = [
        (1, "a b c", False),
        (1, "A b c", False),
        (None, "b a z", None),
        (4, None, True),
    ]
    actual = collect_dicts(
        stupid_backoff_scores(
            create_df(spark, rows, "doc_id long, text string, counted boolean")
        )
    )
    by_id = {row["doc_id"]: row for row in actual}
    assert len(actual) == 4
    assert 10 ** by_id[1]["log10_score"] == pytest.approx(3 / 7 * 1 / 2 * 1)
    assert by_id[None]["perplexity"] ** -3 == pytest.approx(
        3 / 7 * (0.4 * 3 / 7) * (0.16 * 1 / 7)
    )
    assert by_id[None]["n_unknown"] == 1
    assert by_id[4] == {
        "doc_id": 4,
        "n_words": 0,
        "n_unknown": 0,
        "log10_score": 0,
        "perplexity": None,
    }


def test_handles_empty_input_and_blank_text(spark):
    assert collect_tuples(stupid_backoff_scores(create_df(spark, []))) == []
    assert collect_tuples(stupid_backoff_scores(create_df(spark, [(1, " ")]))) == [
        (1, 0, 0, 0, None)
    ]


@pytest.mark.parametrize("n", [0, 1, 1024, 5000])
@pytest.mark.parametrize("below", [3, 1 << 14, 1 << 64])
def test_sort_hashes_is_stable_even_when_only_low_bits_differ(n, below):
    hashes = np.random.default_rng(n).integers(below, size=n, dtype=np.uint64)
    sorted_hashes, sort_indices = arrays.sort_hashes(hashes)
    assert sort_indices.tolist() == np.argsort(hashes, kind="stable").tolist()
    assert sorted_hashes.tolist() == sorted(hashes.tolist())


def test_shard_counting_and_scoring_avoid_slow_argsort(monkeypatch):
    rows = make_near_duplicate_corpus(seed=3)
    compressed_texts = [zstandard.compress((text or "").encode()) for _, text in rows]
    shard = pa.table(
        {
            "id": [doc_id for doc_id, _ in rows],
            "text": compressed_texts,
            "counted": [True] * len(rows),
        }
    )
    totals_by_order = []
    with monkeypatch.context() as patch:
        patch.setattr(np, "argsort", None)
        for _ in range(3):
            keys, measures = backoff_scores._ShardNgrams(
                shard, totals_by_order
            ).entries(1)
            _, totals = shards._reduce_by_key(
                keys, np.array(measures, np.int64), shards.combine_sum
            )
            totals_by_order.append(shards.ShardTotals(totals, ~np.uint64(0)))
        scores = backoff_scores._ShardNgrams(shard, totals_by_order).scores(0.4)
    assert dict(collect_tuples(scores.select(["id", "log10_score"]))) == pytest.approx(
        brute_force_scores(rows, 3)
    )
