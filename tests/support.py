"""Helpers for writing test tables and comparing job results with their SQL definitions."""

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook import jobs
from tillbook.plans.reports import registers
from tillbook.sources.schemas import SCHEMAS
from tillbook.sql_definitions import load_sql_definition

# Disable automatic broadcast joins and partition coalescing so that small tables are planned like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# The register jobs apply no date filter by default, whereas their SQL definitions cover only the half-year.
_HALF_YEAR_JOBS = {
    "invoice_register": registers.half_year_register,
    "branch_invoice_register": registers.half_year_branch_register,
    "invoice_register_footer": registers.half_year_footer,
    "branch_invoice_register_footer": registers.half_year_branch_footer,
}


def get_sql_equivalent_job(name: str):
    """Return the variant of the job that matches its SQL definition."""
    return _HALF_YEAR_JOBS.get(name) or getattr(jobs, name)


def append_parquet_file(source_dir: Path, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table. Columns missing from a row are written as null."""
    table_dir = Path(source_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])),
        table_dir / f"{file_index}.parquet",
    )


def write_tables(source_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all source tables to a directory and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        append_parquet_file(source_dir, table, tables.get(table, []))
    return str(source_dir)


def connect_duckdb(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the source directory."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(source_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def run_sql_definition(name: str, source_dir: str | Path) -> pa.Table:
    with connect_duckdb(source_dir) as connection:
        return connection.sql(load_sql_definition(name)).to_arrow_table()


@contextmanager
def track_task_metrics(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter that is populated on exit with the metrics of the tasks run in the block.

    `read` counts input rows from files and checkpoints, and `shuffled` counts shuffle write rows. `most_tasks` is
    the maximum task count of any stage, and `task_pages` the highest per-stage average of peak execution memory
    per task, in pages.
    """
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = sc.dagScheduler().numTotalJobs()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    new_jobs = map(
        tracker.getJobInfo, range(first_job_id, sc.dagScheduler().numTotalJobs())
    )
    # Skipped stages read nothing and may already have been evicted from the status store.
    for stage_id in filter(
        tracker.getStageInfo,
        {stage_id for job in new_jobs if job for stage_id in job.stageIds},
    ):
        stage = sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
        metrics["most_tasks"] = max(metrics["most_tasks"], stage.numCompleteTasks())
        peak_pages = (
            stage.peakExecutionMemory() / sc.env().memoryManager().pageSizeBytes()
        )
        metrics["task_pages"] = max(
            metrics["task_pages"], peak_pages / max(stage.numCompleteTasks(), 1)
        )


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order. Arrow avoids applying the local time zone to naive timestamps."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order. Only floating-point values are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_rows, expected_rows = (
        collect_tuples(table.drop_columns(float_columns))
        for table in (actual, expected)
    )
    extra = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    if extra or missing:
        raise AssertionError(
            f"{extra.total()} unexpected rows, such as {sorted(extra, key=repr)[:3]}\n"
            f"{missing.total()} missing rows, such as {sorted(missing, key=repr)[:3]}"
        )
    for column in float_columns:
        expected_by_row = dict(zip(expected_rows, expected[column].to_pylist()))
        for row, value in zip(actual_rows, actual[column].to_pylist()):
            target = expected_by_row[row]
            is_close = (
                value == target
                or None not in (value, target)
                and math.isclose(value, target, rel_tol=1e-12)
            )
            assert is_close, f"{column} is {value}, not {target}, in {row}"


def assert_matches_sql(actual: DataFrame, name: str, source_dir: str | Path) -> None:
    assert_same_rows(actual, run_sql_definition(name, source_dir))
