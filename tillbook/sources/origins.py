"""Data sources for the input tables: a directory of files, a catalog or the accounting database."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.frames import union_all
from tillbook.sources.files import SharedPath
from tillbook.sources.schemas import SCHEMAS, SourceError, conform_to_schema

# Reader options per file format. CSV files have a header and encode null as \N to distinguish it from "".
FILE_FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {"primitivesAsString": "true", "mode": "FAILFAST"},
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "mode": "FAILFAST",
    },
}
TEXT_FORMATS = ("json", "csv")

# Maps logical table names to their names in the accounting database.
DATABASE_TABLES = {
    "invoices": "`tabSales Invoice`",
    "till_payments": "`tabSales Invoice Payment`",
    "payment_entries": "`tabPayment Entry`",
    "allocations": "`tabPayment Entry Reference`",
    "sales_orders": "`tabSales Order`",
    "payment_modes": "`tabMode of Payment`",
    "branches": "`tabPOS Profile`",
    "branch_users": "`tabPOS Profile User`",
}

_KEYS_PER_BOUND = 32


class Origin(ABC):
    """A data source that provides tables by name, each with its declared schema."""

    @abstractmethod
    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the full table."""

    def pinned(self, spark: SparkSession) -> "Origin":
        """Return this source pinned to its current version for one job. Unversioned sources are returned as is."""
        return self

    def size(self, spark: SparkSession, table: str) -> int | None:
        """Return the table's size in bytes, or None if it is unknown without a scan."""
        return None

    def key_bounds(self, spark: SparkSession, table: str, n_ranges: int) -> list[str]:
        """Return ascending bounds that split the table by its first column into up to `n_ranges` similar-sized ranges."""
        keys_df = (
            self.read(spark, table)
            .select(F.col(_get_key_column(table)).alias("key"))
            .dropna()
        )
        sample = sorted(
            row.key
            for row in keys_df.orderBy(F.xxhash64("key")).take(
                _KEYS_PER_BOUND * n_ranges
            )
        )
        return list(dict.fromkeys(sample[_KEYS_PER_BOUND::_KEYS_PER_BOUND]))

    def read_ranges(
        self,
        spark: SparkSession,
        table: str,
        bounds: Sequence[str],
        range_ids: Iterable[int],
    ) -> DataFrame:
        """Read the given key ranges, adding each row's range ID as `key_range`. Range 0 includes null keys."""
        range_id = F.size(
            F.filter(
                F.lit(list(bounds)),
                lambda bound: bound <= F.col(_get_key_column(table)),
            )
        )
        return (
            self.read(spark, table)
            .withColumn("key_range", range_id)
            .filter(F.col("key_range").isin(*range_ids))
        )

    def stream(
        self, spark: SparkSession, table: str, files_per_batch: int | None
    ) -> DataFrame:
        raise SourceError(
            f"table {table} can only be read as a stream from a folder of files"
        )


@dataclass(frozen=True)
class Folder(Origin):
    """A directory with one file or subdirectory `<table>.<file_format>` per table.

    Parquet and ORC are read directly with the declared schema; set `checked` to validate the
    stored schema against it first. JSON and CSV are always validated.
    """

    location: str
    file_format: str = "parquet"
    checked: bool = False

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise SourceError(
                f"unknown file format {self.file_format!r}; use {', '.join(FILE_FORMATS)}"
            )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if not SharedPath(spark, self._path(table)).exists():
            raise SourceError(
                f"table {table} is missing: there is no {self._path(table)}"
            )
        reader = spark.read.format(self.file_format).options(
            **FILE_FORMATS[self.file_format]
        )
        is_text = self.file_format in TEXT_FORMATS
        if self.checked or is_text:
            return conform_to_schema(
                reader.load(self._path(table)), table, from_text=is_text
            )
        return (
            reader.schema(SCHEMAS[table])
            .load(self._path(table))
            .selectExpr(*SCHEMAS[table].names)
        )

    def size(self, spark: SparkSession, table: str) -> int:
        return SharedPath(spark, self._path(table)).size()

    def stream(
        self, spark: SparkSession, table: str, files_per_batch: int | None
    ) -> DataFrame:
        reader = spark.readStream.format(self.file_format).options(
            **FILE_FORMATS[self.file_format]
        )
        # By default, a file stream ignores files more than a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self._path(table)
        if SharedPath(spark, path).is_file():
            # File streams require a directory or a glob, so convert a single file's path to a glob.
            path = re.sub(r"[^/]+$", r"{\g<0>}", path)
        return (
            reader.schema(SCHEMAS[table]).load(path).selectExpr(*SCHEMAS[table].names)
        )

    def _path(self, table: str) -> str:
        return f"{self.location.rstrip('/')}/{table}.{self.file_format}"


@dataclass(frozen=True)
class Catalog(Origin):
    """A database in the session catalog. Reads use the tables' partitioning and bucketing."""

    database: str

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return conform_to_schema(spark.table(f"{self.database}.{table}"), table)


@dataclass(frozen=True)
class Database(Origin):
    """The live accounting database, read over JDBC.

    Each table is read with `connections` parallel range queries on its indexed first column. The database both
    computes the bounds and evaluates the predicates, so any collation works. `options`, such as `user` and
    `password`, are passed to Spark's JDBC reader. As in MariaDB and MySQL, backslash is treated as
    an escape character in string literals, unless `backslash_escapes` is False.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    tables: Mapping[str, str] = field(default_factory=DATABASE_TABLES.copy)
    connections: int = 8
    backslash_escapes: bool = True

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        bounds = self.key_bounds(spark, table, self.connections)
        return self.read_ranges(spark, table, bounds, range(len(bounds) + 1)).drop(
            "key_range"
        )

    def key_bounds(self, spark: SparkSession, table: str, n_ranges: int) -> list[str]:
        if table not in self.tables:
            raise SourceError(f"the database has no table for {table}")
        key = _get_key_column(table)
        ntile_query = f"SELECT {key}, NTILE({n_ranges:d}) OVER (ORDER BY {key}) AS tile FROM {self.tables[table]}"
        bounds_query = f"(SELECT tile, MIN({key}) AS bound FROM ({ntile_query}) tiles WHERE tile > 1 GROUP BY tile) firsts"
        rows = (
            spark.read.jdbc(self.url, bounds_query, properties=dict(self.options))
            .dropna()
            .collect()
        )
        return list(dict.fromkeys(bound for _, bound in sorted(rows)))

    def read_ranges(
        self,
        spark: SparkSession,
        table: str,
        bounds: Sequence[str],
        range_ids: Iterable[int],
    ) -> DataFrame:
        key = _get_key_column(table)
        literals = [self._literal(bound) for bound in bounds]
        options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}
        if "posting_time" in SCHEMAS[table].names:
            options["customSchema"] = "posting_time string"

        def read_range(range_id: int) -> DataFrame:
            below_upper = (
                f"{key} < {literals[range_id]}" if range_id < len(bounds) else "1 = 1"
            )
            predicate = (
                f"{key} >= {literals[range_id - 1]} AND {below_upper}"
                if range_id
                else f"{key} IS NULL OR {below_upper}"
            )
            df = spark.read.jdbc(
                self.url, self.tables[table], predicates=[predicate], properties=options
            )
            return conform_to_schema(df, table).withColumn("key_range", F.lit(range_id))

        return union_all(*map(read_range, range_ids)).coalesce(self.connections)

    def _literal(self, text: str) -> str:
        escaped = (
            text.replace("\\", "\\\\").replace("'", "\\'")
            if self.backslash_escapes
            else text.replace("'", "''")
        )
        return f"'{escaped}'"


@dataclass(frozen=True)
class Frames(Origin):
    """A data source backed by caller-provided DataFrames."""

    tables: Mapping[str, DataFrame]

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if table not in self.tables:
            raise SourceError(f"no DataFrame was given for table {table}")
        return conform_to_schema(self.tables[table], table)


def _get_key_column(table: str) -> str:
    return SCHEMAS[table].names[0]
