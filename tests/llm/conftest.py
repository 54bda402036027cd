import pytest

from tillbook.llm import links, shards, substring_dedup
from tillbook.session import override_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with override_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the size limits so small inputs exercise the large-corpus code paths: multiple levels, tiles and shuffles."""
    monkeypatch.setattr(shards, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(shards, "FAN_OUT", 3)
    monkeypatch.setattr(links, "TILE_ITEMS", 6)
    monkeypatch.setattr(substring_dedup, "BLOCK_WINDOWS", 7)
    monkeypatch.setattr("tillbook.operators.materialize.MAX_BROADCAST_BYTES", -1)
