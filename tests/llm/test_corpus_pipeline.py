from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tillbook.llm.queries import load_production_ranks

# Fictitious address used only for testing.
EMAIL_ADDRESS = "jo.doe@mail.example.org"


def run_pipeline_stages(spark, documents: pa.Table, work_dir) -> dict[str, pa.Table]:
    pq.write_table(documents, work_dir / "documents.parquet")
    corpus_pipeline.run(spark, str(work_dir), output=str(work_dir / "out"))
    return {
        name: pq.read_table(work_dir / "out" / name)
        for name, _ in corpus_pipeline.STAGES
    }


@pytest.fixture(scope="module")
def sample(data_dir) -> pa.Table:
    return pq.read_table(data_dir / "sf0.001" / "documents.parquet")


def test_pipeline_applies_every_stage(spark, sample, tmp_path):
    rows = sample.to_pylist()
    original = max(
        (row for row in rows if row["lang"] == "en"),
        key=lambda row: len(set(row["text"].split())),
    )
    words = original["text"].split()
    injected_texts = {
        1000: None,
        1001: "12 345 !!",
        1002: original["text"],
        1003: " ".join(words[:-3]),
        1004: " ".join([*words[:200][::-1], EMAIL_ADDRESS]),
        None: " ".join(words[200:400][::-1] * 100),
    }
    rows += [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]
    documents = pa.Table.from_pylist([*rows, rows[-2]], sample.schema)
    for colliding_column in ("rejected", "id", "size", "row", "token_ids"):
        documents = documents.append_column(
            colliding_column, pa.array(["clash"] * len(documents))
        )

    tables = run_pipeline_stages(spark, documents, tmp_path)
    assert all(
        table.column_names == sample.column_names
        for table in list(tables.values())[:-1]
    )
    identified, deduplicated, pseudonymized, mixed, encoded = (
        table.to_pylist() for table in tables.values()
    )
    accepted = [row for row in identified if row["doc_id"] in injected_texts]
    assert Counter(row["doc_id"] for row in accepted) == {
        1002: 1,
        1003: 1,
        1004: 2,
        None: 1,
    }
    assert {row["lang"] for row in accepted} == {"en"}
    assert Counter(
        row["doc_id"] for row in deduplicated if row["doc_id"] in injected_texts
    ) == {1004: 1, None: 1}
    assert (
        len({row["text"] for row in deduplicated})
        == len(deduplicated)
        == len(pseudonymized)
        > 0.85 * len(sample)
    )

    texts = {row["doc_id"]: row["text"] for row in pseudonymized}
    assert (
        EMAIL_ADDRESS not in texts[1004]
        and texts[1004].split()[:-1] == words[:200][::-1]
    )
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert {copy_counts[doc_id] for doc_id in texts} == {0, 1, 2}
    n_sampled_words = sum(len(row["text"].split()) for row in mixed)
    assert n_sampled_words == pytest.approx(
        1.5 * sum(len(text.split()) for text in texts.values()), rel=0.05
    )

    tokens_by_id = {rank: token for token, rank in load_production_ranks().items()}
    assert Counter(row["doc_id"] for row in encoded) == copy_counts
    assert all(
        b"".join(map(tokens_by_id.get, row["token_ids"])).decode()
        == texts[row["doc_id"]]
        for row in encoded
    )


def test_every_stage_handles_empty_input(spark, sample, tmp_path):
    assert [
        len(table)
        for table in run_pipeline_stages(spark, sample.slice(0, 0), tmp_path).values()
    ] == [0] * 5
