"""Tests comparing running totals and lagged values with a Python loop, using a hot key that spans most partitions."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, collect_dicts
from tillbook.operators.frames import repeat_rows
from tillbook.operators.ordered import (
    with_previous_non_null,
    with_row_numbers,
    with_running_totals,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def events() -> list[dict]:
    rng = random.Random(7)
    return [
        {
            "account": rng.choice(
                ["hot"] * 6 + [None] * 3 + [f"cold{rng.randrange(40)}"]
            ),
            "place": position,
            "amount": rng.choice([None, -5, 0, 1, 30]),
            # Sparse enough that some partitions are all null and must carry forward an earlier partition's value.
            "rare": position if rng.random() < 0.003 else None,
        }
        for position in range(3000)
    ]


@pytest.fixture
def shuffled(spark, events):
    return spark.createDataFrame(
        pa.Table.from_pylist(random.Random(8).sample(events, len(events)))
    )


def test_running_totals(events, shuffled):
    counts = defaultdict(int)
    sums = defaultdict(int)
    expected = []
    for event in events:
        counts[event["account"]] += 1
        sums[event["account"]] += event["amount"] or 0
        expected.append(
            {
                **event,
                "number": counts[event["account"]],
                "balance": sums[event["account"]],
            }
        )
    actual_df = with_running_totals(
        shuffled, ["account"], ["place"], number="1", balance="amount"
    )
    assert collect_dicts(actual_df.orderBy("place")) == expected


def test_previous_non_null(events, shuffled):
    last_position = {}
    last_non_null = {}
    expected = []
    for event in events:
        account = event["account"]
        expected.append(
            {
                **event,
                "previous": last_position.get(account),
                "last_rare": last_non_null.get(account),
            }
        )
        last_position[account] = event["place"]
        if event["rare"] is not None:
            last_non_null[account] = event["rare"]
    actual_df = with_previous_non_null(
        shuffled, ["account"], ["place"], previous="place", last_rare="rare"
    )
    assert collect_dicts(actual_df.orderBy("place")) == expected


def test_row_numbers_match_window_function(shuffled):
    expected_df = shuffled.selectExpr(
        "*", "bigint(row_number() OVER (PARTITION BY account ORDER BY place)) AS number"
    )
    assert_same_rows(
        with_row_numbers(shuffled, ["account"], ["place"], "number"), expected_df
    )


def test_duplicate_rows_get_distinct_row_numbers(spark):
    df = spark.range(1000).selectExpr("'all' AS account", "id % 5 AS place")
    numbered_rows = collect_dicts(
        with_running_totals(df, ["account"], ["place"], number="1").orderBy("number")
    )
    assert [(row["place"], row["number"]) for row in numbered_rows] == [
        (n // 200, n + 1) for n in range(1000)
    ]


def test_hot_key_is_spread_across_partitions(spark):
    df = spark.range(20_000).selectExpr("'hot' AS account", "id AS place")
    partition_ids_df = with_running_totals(
        df, ["account"], ["place"], number="1"
    ).selectExpr("spark_partition_id() AS task")
    assert (
        max(
            row["count"]
            for row in collect_dicts(partition_ids_df.groupBy("task").count())
        )
        < 10_000
    )


def test_repeat_rows_is_exact_across_chunk_boundaries(spark):
    counts_df = spark.range(1).selectExpr(
        "explode(array(0L, 1L, 16384L, 16385L, 65536L, 65537L, 200000L)) AS copies"
    )
    actual_df = (
        repeat_rows(counts_df.selectExpr("copies", "copies AS wanted"), "copies")
        .groupBy("wanted")
        .count()
    )
    expected = {copies: copies for copies in (1, 16384, 16385, 65536, 65537, 200000)}
    assert {row["wanted"]: row["count"] for row in collect_dicts(actual_df)} == expected
