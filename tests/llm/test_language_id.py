import pyarrow.parquet as pq

from tests.llm.corpora import create_df
from tests.support import collect_dicts, collect_tuples
from tillbook.llm.language_id import fit_dictionaries, identify_languages
from tillbook.llm.queries import language_predictions

SAMPLES = {
    "de": "der schnelle braune fuchs springt über den faulen hund und läuft dann in den wald zurück",
    "en": "the quick brown fox jumps over the lazy dog and then runs back into the forest again",
}
DICTIONARIES = {lang: text.encode() for lang, text in SAMPLES.items()}


def test_held_out_documents_are_classified_accurately(spark, data_dir):
    ground_truth = {
        row["doc_id"]: row
        for row in pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pylist()
    }
    predictions = collect_dicts(language_predictions(spark, str(data_dir / "sf0.01")))
    held_out = [row for row in predictions if row["held_out"]]
    assert (
        len(predictions) == len(ground_truth)
        and 0.15 < len(held_out) / len(predictions) < 0.25
    )
    assert sum(
        row["lang_pred"] == ground_truth[row["doc_id"]]["lang"] for row in held_out
    ) >= 0.98 * len(held_out)
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert not any(
        row["rejected"] and ground_truth[row["doc_id"]]["n_chars"] > 300
        for row in predictions
    )


def test_handles_edge_case_texts_duplicate_rows_and_column_collisions(spark):
    texts = [
        None,
        "",
        "12 345 !?",
        "OVER THE LAZY DOG",
        "über den faulen hund",
        "über den faulen hund",
        "ж",
    ]
    texts.append("the lazy dog " * 200 + "springt über den faulen hund " * 20_000)
    docs = create_df(
        spark,
        [(None, text, "clash") for text in texts],
        "doc_id long, text string, score string",
    )
    predictions = collect_dicts(identify_languages(docs, DICTIONARIES))
    assert [row["lang_pred"] for row in predictions] == [
        "und",
        "und",
        "und",
        "en",
        "de",
        "de",
        "de",
        "de",
    ]
    assert [row["rejected"] for row in predictions] == [
        True,
        True,
        True,
        False,
        False,
        False,
        True,
        False,
    ]
    assert [row["score"] for row in predictions if row["rejected"]] == [0] * 4


def test_dictionaries_are_bounded_and_ignore_duplicates_row_order_and_invalid_rows(
    spark,
):
    rows = [("en", f"text number {i}") for i in range(50)]
    schema = "lang string, text string"
    dictionaries = fit_dictionaries(create_df(spark, rows, schema), sample_docs=5)
    noisy_rows = rows[::-1] * 3 + [(None, "no label"), ("xx", None), ("yy", "123")]
    assert (
        fit_dictionaries(
            create_df(spark, noisy_rows, schema).repartition(3), sample_docs=5
        )
        == dictionaries
    )
    assert len(set(dictionaries["en"].splitlines())) == 5


def test_handles_single_language_no_languages_and_empty_input(spark):
    docs = create_df(spark, [(1, "jumps over the lazy dog")])
    single_language_df = identify_languages(docs, {"en": DICTIONARIES["en"]})
    assert collect_tuples(single_language_df.select("lang_pred", "rejected")) == [
        ("en", False)
    ]
    empty_df = create_df(spark, [], "lang string, text string")
    assert fit_dictionaries(empty_df) == {}
    assert collect_tuples(identify_languages(empty_df, DICTIONARIES)) == []
    assert collect_tuples(identify_languages(docs, {}).drop("text")) == [
        (1, "und", 0, True)
    ]
