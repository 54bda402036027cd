"""Parquet output tables with atomic overwrites and upserts, so a job can be safely interrupted at any point."""

import dataclasses
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.money import sums_or_zero
from tillbook.operators.frames import (
    empty_df,
    join_null_safe,
    cast_to_schema,
    union_all,
)
from tillbook.operators.materialize import (
    Sized,
    materialize,
    build_bloom_filter,
    filter_bloom_matches,
    materialize_with_size,
)
from tillbook.sources.files import SharedPath
from tillbook.sources.versions import VersionedFolder

# Patches are compacted into one when their count exceeds MAX_PATCHES, which bounds read cost. Compaction
# rewrites the full table only once the patches reach REWRITE_AT_SHARE of the base snapshot's size.
MAX_PATCHES = 16
REWRITE_AT_SHARE = 0.2

# Keyed rows are sorted by hash bucket and written in small pages to enable Parquet page skipping.
_NUM_BUCKETS = 1 << 16
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "256"}

RowFilter = Callable[[DataFrame], DataFrame]


@dataclasses.dataclass(frozen=True)
class StoredTable:
    """A versioned table that supports atomic full and partial updates.

    A table with `partition_by` is updated by overwriting partitions. A table with a `key` uses merge-on-read:
    only changed rows are written, as a patch that readers apply on top of the base snapshot.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    batch_id: int | None = None

    def __post_init__(self) -> None:
        if self.key and self.partition_by:
            raise ValueError("a stored table has either a key or partitions")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open the existing table at `path`, using the schema and layout in its latest manifest."""
        manifest = VersionedFolder(spark, path).current()
        if "schema" not in manifest:
            raise FileNotFoundError(f"no table has been stored at {path}")
        return cls(
            spark, path, manifest["schema"], manifest["key"], manifest["partition_by"]
        )

    @property
    def versions(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path)

    def in_batch(self, batch_id: int) -> "StoredTable":
        """Return a view of the table scoped to one micro-batch, making replays idempotent.

        Reads return the state before the batch. The batch may write once; the write is skipped if already committed.
        """
        return dataclasses.replace(self, batch_id=batch_id)

    def exists(self) -> bool:
        return self.versions.latest() > 0

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current or given version. Return an empty DataFrame if the table was never written."""
        return self._rows(self._parts(version))

    def rows_for(
        self, keys: DataFrame | Sized, version: int | None = None
    ) -> DataFrame:
        """Look up the rows matching `keys`, reading only the Parquet pages that contain their buckets."""
        parts = self._parts(version)
        if not parts:
            return self._rows(parts)
        keys = (
            keys
            if isinstance(keys, Sized)
            else materialize_with_size(keys.select(*self.key).distinct())
        )
        (buckets,) = keys.rows.agg(F.collect_set(self._bucket())).first()
        bucket_predicate = f"_bucket IN ({', '.join(map(str, [-1, *buckets]))})"
        first_key_expr = f"string({self.key[0]})"

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            rows = rows.filter(bucket_predicate)
            if not keys.is_small:
                # A large key set hits most buckets, so prefilter to avoid shuffling and sorting unrelated rows.
                rows = filter_bloom_matches(
                    rows,
                    first_key_expr,
                    build_bloom_filter(
                        keys.rows.selectExpr(f"{first_key_expr} AS _first")
                    ),
                )
            return join_null_safe(rows, keys.join_side, self.key, "left_semi")

        return self._rows(parts, filter_by_keys)

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the current partitions whose first `partition_by` column is in `values` (dates or numbers)."""
        return self._rows(self._folders_of(values))

    def replace(self, rows: DataFrame, **metadata) -> None:
        """Overwrite the table with `rows`, recording any `metadata` in the same commit."""
        latest_version = self.versions.latest()
        if not self._is_from_this_batch(latest_version):
            self._publish(
                latest_version + 1,
                self._write(cast_to_schema(rows, self.schema)),
                **metadata,
            )

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table with `rows` if it does not exist."""
        if not self.exists():
            self.replace(rows)

    def replace_partitions(self, rows: DataFrame, values: Iterable, **metadata) -> None:
        """Overwrite the partitions that `read_partitions(values)` selects with `rows`, leaving others unchanged."""
        latest_version = self.versions.latest()
        if not self._is_from_this_batch(latest_version):
            stale_parts = set(self._folders_of(values))
            retained_parts = [part for part in self._parts() if part not in stale_parts]
            self._publish(
                latest_version + 1,
                retained_parts + self._write(cast_to_schema(rows, self.schema)),
                **metadata,
            )

    def merge(
        self,
        rows: DataFrame,
        clearing: DataFrame | None = None,
        onto: int | None = None,
    ) -> None:
        """Upsert `rows`, replacing all stored rows with the same keys, and delete any other keys in `clearing`.

        If `onto` is given, merge into that version and ignore any later ones.
        """
        latest_version = self.versions.latest()
        parts = self._parts(onto)
        if not parts:
            self.replace(rows)
        elif not self._is_from_this_batch(latest_version):
            patch = cast_to_schema(rows, self.schema).selectExpr(
                "*", "false AS _cleared"
            )
            if clearing is not None:
                patch = union_all(
                    patch, clearing.selectExpr(*self.key, "true AS _cleared")
                )
            parts = [
                *parts,
                *self._write(patch.withColumn("_version", F.lit(latest_version + 1))),
            ]
            if len(parts[1:]) > MAX_PATCHES:
                self._publish(latest_version + 1, self._folded(parts), folded=parts)
            else:
                self._publish(latest_version + 1, parts)

    def add(self, increments: DataFrame) -> None:
        """Add `increments` (one row per key) to the stored counts and sums."""
        if self.exists():
            increments = materialize(increments)
            sum_exprs = sums_or_zero(
                *[name for name in increments.columns if name not in self.key]
            )
            increments = (
                union_all(increments, self.rows_for(increments))
                .groupBy(*self.key)
                .agg(*sum_exprs)
            )
        self.merge(increments)

    def _parts(self, version: int | None = None) -> list[str]:
        """Return a version's data subfolders: the base snapshot followed by its patches."""
        if version is None:
            latest_version = self.versions.latest()
            version = (
                latest_version - 1
                if self._is_from_this_batch(latest_version)
                else latest_version
            )
        manifest = self.versions.note(version)
        if manifest.get("schema", self.schema) != self.schema:
            raise ValueError(
                f"the table at {self.path} has other columns than this job stores: {manifest['schema']}"
            )
        if manifest["parts"] and manifest.get("buckets") != _NUM_BUCKETS:
            raise ValueError(
                f"the table at {self.path} is stored in an earlier layout; run the job into a new folder"
            )
        return manifest["parts"]

    def _folders_of(self, values: Iterable) -> list[str]:
        partition_names = {f"{self.partition_by[0]}={value}" for value in values}
        return [
            part for part in self._parts() if part.partition("/")[2] in partition_names
        ]

    def _rows(
        self, parts: Sequence[str], row_filter: RowFilter = lambda rows: rows
    ) -> DataFrame:
        if not parts:
            return empty_df(self.spark, self.schema)
        base_parts, patch_parts = (
            (parts, []) if self.partition_by else (parts[:1], parts[1:])
        )
        rows = row_filter(self._scan(base_parts))
        if patch_parts:
            unchanged_rows = join_null_safe(
                rows, row_filter(self._scan(patch_parts)), self.key, "left_anti"
            )
            rows = union_all(
                unchanged_rows,
                self._patch(patch_parts, row_filter).filter("NOT _cleared"),
            )
        return cast_to_schema(rows, self.schema)

    def _patch(
        self, parts: Sequence[str], row_filter: RowFilter = lambda rows: rows
    ) -> DataFrame:
        """Combine patches, keeping each key's rows from the latest patch that contains it."""
        rows = row_filter(self._scan(parts))
        if len(parts) == 1:
            return rows
        latest_version = F.max("_version").over(Window.partitionBy(*self.key))
        return (
            rows.withColumn("_newest", latest_version)
            .filter("_version = _newest")
            .drop("_newest")
        )

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _bucket int, _cleared boolean, _version int"
        )
        if self.partition_by:
            # The current partitions are spread across subfolders from different writes.
            reader = reader.options(
                basePath=self.path, ignoreInvalidPartitionPaths=True
            )
        return reader.parquet(*[f"{self.path}/{part}" for part in parts])

    def _folded(self, parts: Sequence[str]) -> list[str]:
        base_size, *patch_sizes = [
            SharedPath(self.spark, f"{self.path}/{part}").size() for part in parts
        ]
        if sum(patch_sizes) < REWRITE_AT_SHARE * base_size:
            return [parts[0], *self._write(self._patch(parts[1:]))]
        return self._write(self._rows(parts))

    def _bucket(self) -> Column:
        """Hash the key to a bucket, ignoring its first column's last two characters to colocate a till's recent rows."""
        first_key, *other_keys = self.key
        prefix_expr = f"left(string({first_key}), length(string({first_key})) - 2)"
        return F.expr(
            f"pmod(hash({', '.join([prefix_expr, *other_keys])}), {_NUM_BUCKETS})"
        )

    def _write(self, rows: DataFrame) -> list[str]:
        """Write `rows` to a new subfolder and return its relative path, or its partition paths if partitioned."""
        part = self.versions.new_part()
        folder = f"{self.path}/{part}"
        if self.partition_by:
            rows.write.partitionBy(*self.partition_by).parquet(
                folder, compression="zstd"
            )
            return [
                f"{part}/{name}"
                for name in SharedPath(self.spark, folder).names()
                if "=" in name
            ]
        if self.key:
            rows = rows.withColumn("_bucket", self._bucket()).hint(
                "rebalance", "_bucket"
            )
            rows.sortWithinPartitions("_bucket").write.options(
                **_SMALL_PAGE_OPTIONS
            ).parquet(folder)
        else:
            rows.write.parquet(folder)
        return [part]

    def _is_from_this_batch(self, version: int) -> bool:
        return (
            self.batch_id is not None
            and self.versions.note(version).get("batch_id") == self.batch_id
        )

    def _publish(
        self, version: int, parts: Sequence[str], folded: Sequence[str] = (), **metadata
    ) -> None:
        layout = {
            "schema": self.schema,
            "key": list(self.key),
            "partition_by": list(self.partition_by),
        }
        self.versions.publish(
            version,
            parts,
            folded,
            batch_id=self.batch_id,
            buckets=_NUM_BUCKETS,
            **layout,
            **metadata,
        )
