import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, uses_python_udf
from tests.support import collect_dicts, collect_tuples
from tillbook.llm.fingerprints import (
    decode_fingerprint,
    jaccard_similarity,
    matching_positions,
    syncmer_anchors,
    with_fingerprints,
)


def random_words(seed, n_words, vocab_size=5000):
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocab_size), k=n_words)
    ]


def compare_text_pairs(spark, compare_fn, pairs):
    pairs_df = create_df(spark, pairs, "one string, other string")
    anchors_df = pairs_df.select(
        *[syncmer_anchors(F.col(name)).alias(name) for name in pairs_df.columns]
    )
    return [
        value
        for (value,) in collect_tuples(
            anchors_df.select(compare_fn(F.col("one"), F.col("other")))
        )
    ]


@pytest.mark.parametrize("vocabulary", [3, 5000])
def test_anchors_are_closed_syncmers(spark, vocabulary):
    words = random_words(1, 400, vocabulary)
    bigrams_df = create_df(
        spark, list(zip(words, words[1:])), "one string, other string"
    )
    smer_hashes = [
        value
        for (value,) in collect_tuples(bigrams_df.select(F.xxhash64("one", "other")))
    ]
    expected = [
        i
        for i in range(len(words) - 7)
        if min(smer_hashes[i : i + 7]) in (smer_hashes[i], smer_hashes[i + 6])
    ]
    (row,) = collect_dicts(with_fingerprints(create_df(spark, [(1, " ".join(words))])))
    assert [anchor >> 32 for anchor in row["anchors"]] == expected


def test_shared_passage_matches_at_correct_offset_regardless_of_context(spark):
    min_length_passages = [random_words(seed, 13) for seed in range(100, 140)]
    pairs = [
        (
            " ".join(random_words(2, 30) + passage),
            " ".join(random_words(3, 70) + passage + random_words(4, 9)),
        )
        for passage in min_length_passages
    ]
    for matches in compare_text_pairs(spark, matching_positions, pairs):
        assert {match["other_position"] - match["position"] for match in matches} == {
            40
        }


def test_jaccard_similarity_reflects_text_overlap(spark):
    words = random_words(5, 3000)
    other_words = random_words(6, 3000)
    chinese_text = "".join(
        random.Random(7).choices(
            [chr(0x4E00 + offset) for offset in range(900)], k=2000
        )
    )
    pairs = [
        (" ".join(words), "\n".join(words[:n_shared] + other_words[n_shared:]))
        for n_shared in (3000, 1500, 0)
    ]
    pairs += [
        (chinese_text, chinese_text[:1000]),
        (None, ""),
        ("short", "short"),
        ("short", "other"),
    ]
    assert compare_text_pairs(spark, jaccard_similarity, pairs) == pytest.approx(
        [1, 1 / 3, 0, 0.5, 1, 1, 0], abs=0.04
    )


def test_handles_edge_case_texts_duplicate_rows_and_column_collisions(spark):
    docs = create_df(
        spark,
        [(None, text, 0) for text in EDGE_CASE_TEXTS * 2],
        "doc_id long, text string, anchors long",
    )
    fingerprinted_df = with_fingerprints(docs).withColumn(
        "read_back", decode_fingerprint(F.col("fingerprint"))
    )
    actual = collect_dicts(fingerprinted_df)
    assert all(row["anchors"] and row["anchors"] == row["read_back"] for row in actual)
    assert len({(row["text"], row["fingerprint"]) for row in actual}) == len(
        EDGE_CASE_TEXTS
    )
    assert not uses_python_udf(fingerprinted_df)
    assert collect_tuples(with_fingerprints(create_df(spark, []))) == []
