"""Resumable copying and verification of a live table by key range."""

from collections.abc import Set

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.origins import Origin
from tillbook.sources.schemas import table_ddl
from tillbook.sources.store import StoredTable

# Number of ranges copied and committed per batch. An interruption loses at most one batch.
RANGES_AT_ONCE = 8


class RangedCopy:
    """A table copy partitioned by key range. Bounds are fixed when the copy starts and stored in its manifest."""

    def __init__(
        self, spark: SparkSession, origin: Origin, table: str, path: str, n_ranges: int
    ):
        self._spark = spark
        self._origin = origin
        self._name = table
        self._table = StoredTable(
            spark,
            path,
            f"{table_ddl(table)}, key_range int",
            partition_by=["key_range"],
        )
        manifest = self._table.versions.current()
        self._bounds = (
            manifest["bounds"]
            if "bounds" in manifest
            else origin.key_bounds(spark, table, n_ranges)
        )
        self._copied = set(manifest.get("copied", []))
        self.ranges = frozenset(range(len(self._bounds) + 1))

    @property
    def missing(self) -> Set[int]:
        return self.ranges - self._copied

    def read(self) -> DataFrame:
        return self._table.read().drop("key_range")

    def copy(self, range_ids: Set[int]) -> None:
        sorted_ids = sorted(range_ids)
        for start in range(0, len(sorted_ids), RANGES_AT_ONCE):
            batch = sorted_ids[start : start + RANGES_AT_ONCE]
            copied_ids = self._copied.union(batch)
            self._table.replace_partitions(
                self._live(batch), batch, bounds=self._bounds, copied=sorted(copied_ids)
            )
            self._copied = copied_ids

    def moved(self, range_ids: Set[int]) -> Set[int]:
        """Return the `range_ids` that differ from the source, comparing sums of row hashes to avoid shuffling rows."""
        if not range_ids:
            return range_ids
        source_df = self._live(sorted(range_ids))
        stored_df = self._table.read_partitions(range_ids)
        hash_args = ", ".join(
            f"`{name}`, `{name}` IS NULL" for name in stored_df.columns
        )
        checksum_diffs_df = (
            source_df.withColumn("sign", F.lit(1))
            .unionByName(stored_df.withColumn("sign", F.lit(-1)))
            .groupBy("key_range")
            .agg(
                F.expr(
                    f"sum(CAST(xxhash64({hash_args}) AS decimal(19,0)) * sign) AS balance"
                )
            )
        )
        return {
            row.key_range for row in checksum_diffs_df.filter("balance != 0").collect()
        }

    def _live(self, range_ids: list[int]) -> DataFrame:
        return self._origin.read_ranges(
            self._spark, self._name, self._bounds, range_ids
        )
