"""Stored tables: merges, failed writes and replayed batches."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import track_task_metrics, collect_tuples
from tillbook import StoredTable
from tillbook.sources import store


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path), "name string, n bigint", key=["name"])


def rows(table: StoredTable, values: str):
    return table.spark.sql(
        f"SELECT string(name), n FROM VALUES {values} AS given(name, n)"
    )


def read_sorted_rows(table: StoredTable, version: int | None = None) -> list[tuple]:
    return sorted(collect_tuples(table.read(version)), key=repr)


def test_unwritten_table_is_empty(spark, table):
    assert not table.exists()
    assert read_sorted_rows(table) == []
    with pytest.raises(FileNotFoundError):
        StoredTable.open(spark, table.path)


def test_merge_upserts_deletes_and_reinserts_keys(spark, table):
    table.merge(rows(table, "('a', 1), ('b', 2), ('b', 3), ('c', 4), (NULL, 5)"))
    table.merge(
        rows(table, "('b', 20), (NULL, 50)"),
        clearing=rows(table, "('a', 0), ('b', 0), ('c', 0)"),
    )
    assert read_sorted_rows(table) == [("b", 20), (None, 50)]
    table.merge(rows(table, "('a', 100)"), clearing=rows(table, "(NULL, 0)"))
    assert read_sorted_rows(StoredTable.open(spark, table.path)) == [
        ("a", 100),
        ("b", 20),
    ]
    assert read_sorted_rows(table, version=1) == [
        ("a", 1),
        ("b", 2),
        ("b", 3),
        ("c", 4),
        (None, 5),
    ]


@pytest.mark.parametrize(
    ("rewrite_at_share", "n_parts"), [(0, 1), (100, 2)], ids=["rewritten", "one patch"]
)
def test_repeated_merges_trigger_compaction(
    table, monkeypatch, rewrite_at_share, n_parts
):
    monkeypatch.setattr(store, "MAX_PATCHES", 2)
    monkeypatch.setattr(store, "REWRITE_AT_SHARE", rewrite_at_share)
    table.replace(rows(table, "('gone', 7), ('kept', 8)"))
    table.merge(
        rows(table, "('a', 1), (NULL, 10)"), clearing=rows(table, "('gone', 0)")
    )
    for _ in range(2):
        table.add(rows(table, "('a', 1), (NULL, 10)"))
    assert read_sorted_rows(table) == [("a", 3), ("kept", 8), (None, 30)]

    current_parts = table.versions.current()["parts"]
    stale_parts = {
        str(folder)
        for folder in Path(table.path).glob("data-*")
        if folder.name not in current_parts
    }
    assert len(current_parts) == n_parts
    assert set(table.versions.superseded()) == stale_parts


def test_key_lookup_applies_all_patches_and_merge_can_use_older_base_version(table):
    table.replace(rows(table, "('a', 1), ('b', 2), ('long name', 3), (NULL, 4)"))
    table.merge(rows(table, "('a', 10)"), clearing=rows(table, "('b', 0)"))
    keys_df = rows(table, "('a', 0), ('b', 0), ('unknown', 0), (NULL, 0)")
    assert sorted(collect_tuples(table.rows_for(keys_df)), key=repr) == [
        ("a", 10),
        (None, 4),
    ]
    table.merge(rows(table, "(NULL, 40)"), onto=1)
    assert read_sorted_rows(table) == [("a", 1), ("b", 2), ("long name", 3), (None, 40)]


def test_partition_overwrite_is_atomic(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), "name string, n bigint", partition_by=["n"]
    )
    table.replace(rows(table, "('a', 1), ('b', 2), ('c', 3), ('d', NULL)"))
    table.replace_partitions(rows(table, "('B', 2), ('E', 5)"), [2, 3, 5])
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace_partitions(
            spark.range(1).selectExpr(
                "string(raise_error('stopped')) AS name", "1 AS n"
            ),
            [1],
        )
    assert read_sorted_rows(StoredTable.open(spark, table.path)) == [
        ("B", 2),
        ("E", 5),
        ("a", 1),
        ("d", None),
    ]
    assert [Path(folder).name for folder in table.versions.superseded()] == [
        "n=2",
        "n=3",
    ]


def test_finds_latest_version_after_each_publish(table):
    for version in range(1, 20):
        table.versions.publish(version, [])
        assert table.versions.latest() == version


def test_failed_write_leaves_table_unchanged(table):
    table.replace(rows(table, "('a', 1)"))
    failing_df = table.spark.range(4).selectExpr(
        "string(id) AS name", "if(id = 3, raise_error('stopped'), id) AS n"
    )
    for write in (table.replace, table.merge):
        with pytest.raises((PySparkException, Py4JJavaError)):
            write(failing_df)
        assert read_sorted_rows(table) == [("a", 1)]


def test_replayed_batch_reads_same_rows_and_is_idempotent(table):
    table.in_batch(0).add(rows(table, "('a', 1)"))
    for _ in range(2):
        assert read_sorted_rows(table.in_batch(1)) == [("a", 1)]
        table.in_batch(1).add(rows(table, "('a', 10)"))
    assert read_sorted_rows(table) == [("a", 11)]


def test_merge_rejects_schema_mismatch(spark, table):
    table.replace(rows(table, "('a', 1)"))
    with pytest.raises(ValueError, match="other columns"):
        StoredTable(spark, table.path, "name string", key=["name"]).merge(
            rows(table, "('b', 2)")
        )


def test_publish_rejects_existing_version(table):
    table.replace(rows(table, "('a', 1)"))
    with pytest.raises(FileExistsError):
        table.versions.publish(1, ["elsewhere"])


def test_replace_preserves_unrelated_files(table):
    unrelated_file = Path(table.path, "keep.txt")
    unrelated_file.write_text("mine")
    table.replace(rows(table, "('a', 1)"))
    table.replace(rows(table, "('b', 2)"))
    assert (read_sorted_rows(table), unrelated_file.read_text()) == ([("b", 2)], "mine")


@pytest.mark.usefixtures("as_on_a_cluster")
def test_lookup_above_broadcast_threshold_shuffles_few_unmatched_rows(
    spark, table, monkeypatch
):
    monkeypatch.setattr("tillbook.operators.materialize.MAX_BROADCAST_BYTES", 0)
    df = spark.range(3000).selectExpr(
        "if(id = 0, NULL, concat('I', id)) AS name", "id AS n"
    )
    table.replace(df)
    with track_task_metrics(spark) as metrics:
        matched_rows = collect_tuples(
            table.rows_for(df.filter("n % 100 = 0")).select("n")
        )
    assert sorted(matched_rows) == [(n,) for n in range(0, 3000, 100)]
    assert metrics["shuffled"] < 300
