"""Human-readable CSV exports, partitioned into directories and published atomically."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.sources.versions import VersionedFolder

# Standard UTF-8 CSV that preserves whitespace, quotes and line breaks in values.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def publish_csv(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write `df` as CSV partitioned by `partition_cols`, preserving row order.

    The new files replace the current version at `path` only after all of them are written.
    """
    versions = VersionedFolder(df.sparkSession, path)
    version = versions.latest() + 1
    part = versions.new_part()
    df.write.partitionBy(*partition_cols).options(**_CSV_OPTIONS).csv(f"{path}/{part}")
    versions.publish(version, [part])


def get_current_csv_folder(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest version published at `path`."""
    parts = VersionedFolder(spark, path).current()["parts"]
    if not parts:
        raise FileNotFoundError(f"no files have been published at {path}")
    return f"{path}/{parts[0]}"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the latest version published at `path`. A header or value that does not match `schema` fails the job."""
    options = {
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "recursiveFileLookup": "true",
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **options)
        .csv(get_current_csv_folder(spark, path))
    )
