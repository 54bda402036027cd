"""A consistent snapshot of the eight accounting tables, usable as the source for any job."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.origins import Origin
from tillbook.sources.schemas import ACCOUNTING_TABLES, SourceError, table_ddl
from tillbook.sources.store import StoredTable
from tillbook.sources.versions import VersionedFolder

MONTH_PARTITIONED_TABLES = ("invoices", "payment_entries")


@dataclass(frozen=True)
class Snapshot(Origin):
    """A versioned snapshot whose tables are staged individually, then published to readers atomically.

    Versions start at 1. If `version` is not set, a job reads the version that is current when it starts.
    Superseded table directories remain in use until the staged copies are published.
    """

    path: str
    version: int | None = None

    def pinned(self, spark: SparkSession) -> "Snapshot":
        return replace(
            self, version=self.version or VersionedFolder(spark, self.path).latest()
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        table_versions = (
            VersionedFolder(spark, self.path)
            .note(self.pinned(spark).version)
            .get("tables", {})
        )
        if table not in table_versions:
            raise SourceError(
                f"no snapshot with table {table} has been published at {self.path}"
            )
        return (
            self._copy(spark, table).read(table_versions[table]).drop("posting_month")
        )

    def stage(self, table: str, df: DataFrame) -> None:
        """Write a new version of one table without publishing it to the snapshot."""
        if table in MONTH_PARTITIONED_TABLES:
            df = df.selectExpr("*", "trunc(posting_date, 'month') AS posting_month")
            df = df.hint("rebalance", "posting_month")
        self._copy(df.sparkSession, table).replace(df)

    def publish(self, spark: SparkSession) -> None:
        """Atomically publish the latest version of every table as a new snapshot."""
        versions = VersionedFolder(spark, self.path)
        table_versions = {
            table: self._copy(spark, table).versions.latest()
            for table in ACCOUNTING_TABLES
        }
        versions.publish(versions.latest() + 1, parts=[], tables=table_versions)

    def _copy(self, spark: SparkSession, table: str) -> StoredTable:
        path = f"{self.path}/{table}"
        schema = table_ddl(table)
        if table in MONTH_PARTITIONED_TABLES:
            return StoredTable(
                spark,
                path,
                f"{schema}, posting_month date",
                partition_by=["posting_month"],
            )
        return StoredTable(spark, path, schema)
