"""Reading and snapshotting source tables from files, a catalog and a database."""

from collections.abc import Container
from dataclasses import dataclass, field
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader

from tests.support import assert_matches_sql, assert_same_rows, collect_dicts
from tillbook import Catalog, Database, Folder, Frames, Snapshot, SourceError, jobs
from tillbook.operators.frames import union_all
from tillbook.plans.reports.registers import half_year_register
from tillbook.sources import ranged_copy
from tillbook.sources.origins import FILE_FORMATS, Origin
from tillbook.sources.schemas import ACCOUNTING_TABLES, conform_to_schema

KEEP_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@pytest.fixture(scope="module")
def tables(spark, messy_source):
    return {name: Folder(messy_source).read(spark, name) for name in ACCOUNTING_TABLES}


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_snapshot_preserves_values_for_each_file_format(
    spark, tables, tmp_path, file_format
):
    for name, df in tables.items():
        writer = df.select(sorted(df.columns)).write.format(file_format)
        writer.options(
            **FILE_FORMATS[file_format],
            **KEEP_WHITESPACE_OPTIONS,
            **MICROSECOND_TIMESTAMP_OPTIONS,
        )
        writer.save(f"{tmp_path}/source/{name}.{file_format}")
    jobs.source_snapshot(spark, f"{tmp_path}/source", file_format, f"{tmp_path}/out")
    for name, df in tables.items():
        assert_same_rows(Snapshot(f"{tmp_path}/out").read(spark, name), df)


def test_second_snapshot_replaces_first_and_works_as_report_source(
    spark, tables, messy_source, tmp_path
):
    jobs.source_snapshot(
        spark,
        Frames({name: df.limit(3) for name, df in tables.items()}),
        output=str(tmp_path),
    )
    assert_matches_sql(
        jobs.source_snapshot(spark, messy_source, output=str(tmp_path)),
        "source_snapshot",
        messy_source,
    )
    assert_matches_sql(
        half_year_register(spark, Snapshot(str(tmp_path))),
        "invoice_register",
        messy_source,
    )
    for name in ("invoices", "payment_entries"):
        assert list(tmp_path.glob(f"{name}/*/posting_month=2026-01-01"))


def test_schema_mismatches_are_reported_before_any_write(spark, tables, tmp_path):
    invalid_df = tables["allocations"].selectExpr(
        "* EXCEPT (parent, allocated_amount)",
        "double(allocated_amount) AS allocated_amount",
    )
    for name, df in {**tables, "allocations": invalid_df}.items():
        df.write.parquet(f"{tmp_path}/source/{name}.parquet")
    with pytest.raises(
        SourceError,
        match="allocations .* parent is missing; column allocated_amount is double",
    ):
        jobs.source_snapshot(spark, f"{tmp_path}/source", output=f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_wider_types_are_accepted_only_if_cast_is_lossless(tables):
    def conform_amounts(amount_expr: str) -> list:
        df = (
            tables["till_payments"]
            .limit(1)
            .selectExpr("* EXCEPT (amount)", f"{amount_expr} AS amount")
        )
        return [
            row["amount"]
            for row in collect_dicts(conform_to_schema(df, "till_payments"))
        ]

    assert conform_amounts("CAST(1.25 AS decimal(21,9))") == [Decimal("1.25")]
    with pytest.raises(
        PySparkException,
        match=r"till_payments.amount holds a value that is no decimal\(18,2\)",
    ):
        conform_amounts("CAST(1.255 AS decimal(21,9))")


def test_rejects_unknown_file_format():
    with pytest.raises(SourceError, match="unknown file format"):
        Folder("anywhere", "xlsx")


def test_catalog_works_as_report_source(spark, tables, messy_source):
    spark.sql("CREATE DATABASE shop")
    for name, bucket_key in (("invoices", "name"), ("till_payments", "parent")):
        tables[name].write.bucketBy(4, bucket_key).saveAsTable(f"shop.{name}")
    assert_matches_sql(
        half_year_register(spark, Catalog("shop")), "invoice_register", messy_source
    )


@pytest.mark.parametrize("table", ["allocations", "branches"])
def test_partitioned_jdbc_read_returns_each_row_once(spark, tables, monkeypatch, table):
    """The JDBC reader is mocked: Spark runs the SQL that would be sent to the database."""
    special_chars_df = spark.createDataFrame(
        [(f"{prefix}'s \\", None) for prefix in "abcdef"], tables["branches"].schema
    )
    df = special_chars_df if table == "branches" else tables[table]
    seen_predicates = []
    df.createOrReplaceTempView("live_table")

    def fake_jdbc(reader, url, table, properties, predicates=("true",)):
        assert properties["user"] == "reader"
        seen_predicates.extend(predicates)
        return spark.sql(f"SELECT * FROM {table} WHERE {predicates[0]}")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    # The URL and username are dummy values.
    database = Database(
        "jdbc:mariadb://books.example/shop",
        {"user": "reader"},
        {table: "live_table"},
        connections=3,
    )
    assert_same_rows(database.read(spark, table), df)
    row_fractions = [
        df.filter(predicate).count() / df.count() for predicate in seen_predicates[1:]
    ]
    assert row_fractions == pytest.approx([1 / 3] * 3, abs=0.1)
    assert all(predicate.startswith(df.columns[0]) for predicate in seen_predicates[1:])
    assert "reader" not in repr(database)


@dataclass
class LiveSource(Origin):
    """Fake source that records invoice range reads and adds an invoice before each read whose index is in `sales_at`."""

    tables: dict
    sales_at: Container[int] = ()
    fails_at: int | None = None
    readings: list = field(default_factory=list)

    def read(self, spark, table):
        if table != "invoices":
            return self.tables[table]
        n_sales = sum(
            read_index in self.sales_at for read_index in range(len(self.readings))
        )
        return union_all(
            self.tables[table],
            spark.range(n_sales).selectExpr("concat('~new-', id) AS name"),
        )

    def read_ranges(self, spark, table, bounds, range_ids):
        if table == "invoices":
            if len(self.readings) == self.fails_at:
                raise ConnectionError("stopped by the test")
            self.readings.append(list(range_ids))
        return super().read_ranges(spark, table, bounds, range_ids)


def test_extract_recopies_only_changed_range_and_tolerates_concurrent_inserts(
    spark, tables, tmp_path
):
    source = LiveSource(tables, sales_at={1, 2, 4})
    jobs.database_extract(spark, source, str(tmp_path), n_ranges=3)
    copy, comparison, second_copy, *later_comparisons = source.readings
    assert (copy, comparison, second_copy, later_comparisons) == (
        [0, 1, 2],
        [0, 1, 2],
        [2],
        [[2], [0, 1]],
    )
    assert (
        Snapshot(str(tmp_path)).read(spark, "invoices").count()
        == tables["invoices"].count() + 2
    )


def test_incomplete_extract_is_not_published_and_resumes_mid_table(
    spark, tables, messy_source, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranged_copy, "RANGES_AT_ONCE", 2)
    with pytest.raises(ConnectionError):
        jobs.database_extract(
            spark, LiveSource(tables, fails_at=1), str(tmp_path), n_ranges=3
        )
    changing_source = LiveSource(tables, sales_at=range(99))
    with pytest.raises(SourceError, match="still changing: invoices"):
        jobs.database_extract(spark, changing_source, str(tmp_path), max_passes=1)
    assert changing_source.readings == [[2], [0, 1, 2]]
    with pytest.raises(SourceError, match="no snapshot"):
        Snapshot(str(tmp_path)).read(spark, "invoices")
    assert_matches_sql(
        jobs.database_extract(spark, messy_source, str(tmp_path)),
        "database_extract",
        messy_source,
    )
