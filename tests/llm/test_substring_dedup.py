import random
from collections import Counter

from tests.llm.corpora import create_df, make_near_duplicate_corpus, split_words
from tests.support import collect_dicts, collect_tuples
from tillbook.llm.substring_dedup import remove_repeated_passages


def brute_force_dedup(rows, min_words=13):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words = split_words(text)
        windows = [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]
        removed_positions = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(min_words)
        }
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), kept_text))
        seen.update(windows)
    return results


def test_dedup_matches_brute_force_and_factors_match_source_spans(spark):
    rows = make_near_duplicate_corpus(seed=2, n_families=80)
    results = collect_dicts(remove_repeated_passages(create_df(spark, rows)))
    assert sorted(
        tuple(result.values())[:4] for result in results
    ) == brute_force_dedup(rows)
    words_by_id = {doc_id: split_words(text) for doc_id, text in rows}
    for result in results:
        for start, length, source_id, source_start in map(
            dict.values, result["factors"]
        ):
            assert source_id < result["doc_id"] and length >= 13
            assert (
                words_by_id[result["doc_id"]][start:][:length]
                == words_by_id[source_id][source_start:][:length]
            )


def test_dedup_matches_brute_force_across_shards_and_small_blocks(spark, as_if_huge):
    rng = random.Random(3)
    low_entropy_rows = [
        (9000 + i, " ".join(rng.choices("ht", k=400))) for i in range(30)
    ]
    rows = make_near_duplicate_corpus(seed=3) + low_entropy_rows
    assert sorted(
        collect_tuples(remove_repeated_passages(create_df(spark, rows)).drop("factors"))
    ) == brute_force_dedup(rows)


def test_detects_window_spanning_factor_boundary(spark):
    rows = [(1, "a b c d"), (2, "c d e"), (3, "a b c d e f")]
    results = {
        row["doc_id"]: row
        for row in collect_dicts(
            remove_repeated_passages(create_df(spark, rows), min_words=3)
        )
    }
    assert results[3]["kept_text"] == "f"
    assert [tuple(factor.values()) for factor in results[3]["factors"]] == [
        (0, 4, 1, 0),
        (2, 3, 2, 0),
    ]


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    rows = [
        (None, "a b c", 0, 0),
        (1, "a b a b", 0, 0),
        (1, "a b a b", 0, 0),
        (2, "a b c", 0, 0),
        (2, "a b c", 0, 0),
    ]
    docs = create_df(spark, rows, "doc_id long, text string, node long, n_words long")
    assert Counter(
        collect_tuples(remove_repeated_passages(docs, min_words=2).drop("factors"))
    ) == {
        (None, 3, 0, "a b c"): 1,
        (1, 4, 0, "a b a b"): 2,
        (2, 3, 2, "c"): 2,
    }


def test_handles_empty_input_and_null_text(spark):
    assert collect_tuples(remove_repeated_passages(create_df(spark, []))) == []
    assert collect_tuples(remove_repeated_passages(create_df(spark, [(1, None)]))) == [
        (1, 0, 0, "", [])
    ]
