"""Streaming jobs with out-of-order input, restarts between micro-batches and mid-batch failures."""

import os
import random
from datetime import datetime
from threading import Lock

import pytest
from pyspark.errors import StreamingQueryException

from tests.shop import Shop, invoice_row
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    track_task_metrics,
    collect_dicts,
    collect_tuples,
)
from tillbook import Pace, StoredTable, jobs
from tillbook.sources.versions import VersionedFolder

STREAMED_TABLES = {
    "stream_business_day_sales": ["invoices"],
    "stream_tender_totals": ["invoices", "till_payments"],
    "stream_till_shifts": ["invoices"],
    "stream_export_ingest": ["invoice_exports"],
    "stream_credit_balances": ["allocations"],
    "stream_invoice_upsert": ["invoice_changes"],
    "stream_daily_close": ["invoice_changes"],
    "stream_cancellation_alerts": ["invoice_changes"],
}


def fail_after_first_write(patch: pytest.MonkeyPatch) -> None:
    """Fail the micro-batch after its first table is published, leaving the others unpublished."""
    original_publish = VersionedFolder.publish
    first_write_lock = Lock()

    def publish_and_fail(*args, **kwargs):
        if first_write_lock.acquire(blocking=False):
            original_publish(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    patch.setattr(VersionedFolder, "publish", publish_and_fail)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_independent_of_batching_order_and_restarts(
    spark, messy, tmp_path, monkeypatch, name
):
    source = tmp_path / "source"
    streamed_tables = STREAMED_TABLES[name]
    for table in messy.keys() - streamed_tables:
        append_parquet_file(source, table, messy[table])
    shuffled_tables = {
        table: random.Random(5).sample(messy[table], len(messy[table]))
        for table in streamed_tables
    }

    def append_batch(batch_index: int) -> None:
        for table, rows in shuffled_tables.items():
            append_parquet_file(source, table, rows[batch_index::3])

    def run_stream():
        return getattr(jobs, name)(
            spark, source, str(tmp_path / "out"), Pace(files_per_batch=1)
        )

    append_batch(0)
    run_stream()
    append_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        fail_after_first_write(patch)
        run_stream()
    append_batch(2)
    assert_matches_sql(run_stream(), name, source)
    assert_matches_sql(run_stream(), name, source)


@pytest.mark.parametrize(
    "name",
    sorted(
        STREAMED_TABLES.keys() - {"stream_business_day_sales", "stream_till_shifts"}
    ),
)
def test_single_row_batch_avoids_full_table_scan(spark, tmp_path, name):
    n_invoices, shop = 30_000, Shop()

    def make_export_line(line_id: int, invoice: str) -> dict:
        body = (
            f'{{"name": "{invoice}", "posting_date": "2026-01-10", "grand_total": 1}}'
        )
        return {"line_id": line_id, "source_file": "till", "body": body}

    for i in range(n_invoices):
        shop.invoice(f"T-{i:05}", 10, [("Cash", 4)]).entry(f"P-{i:05}", "Wire").pays(
            f"T-{i:05}", 1
        )
        shop.tables["invoice_exports"].append(make_export_line(i, f"T-{i:05}"))
    source = shop.write(tmp_path / "source")
    output = str(tmp_path / "out")
    initial_rows = collect_tuples(getattr(jobs, name)(spark, source, output))

    table = STREAMED_TABLES[name][-1]
    new_row_by_table = {
        "invoice_changes": {"change_id": 1, "op": "delete", "name": "T-12345"},
        "invoice_exports": make_export_line(n_invoices, "T-12345"),
    }
    append_parquet_file(
        source, table, [new_row_by_table.get(table) or shop.tables[table][12345]]
    )
    with track_task_metrics(spark) as metrics:
        updated_df = getattr(jobs, name)(spark, source, output)
    assert set(collect_tuples(updated_df)) != set(initial_rows)
    assert 0 < metrics["read"] < n_invoices / 5 and metrics["shuffled"] < 500


def test_late_arriving_invoice_merges_two_shifts(spark, tmp_path):
    shop = (
        Shop()
        .invoice("T-1", 1, posting_time="10:00:00")
        .invoice("T-3", 2, posting_time="13:00:00")
    )
    source = shop.invoice("T-4", 4, posting_time="14:30:00.000001").write(
        tmp_path / "source"
    )
    assert jobs.stream_till_shifts(spark, source, str(tmp_path / "out")).count() == 3

    append_parquet_file(
        source, "invoices", [invoice_row("T-2", 8, posting_time="11:30:00")]
    )
    last_event_time = datetime(2026, 1, 10, 14, 30, 0, 1)
    assert sorted(
        collect_tuples(jobs.stream_till_shifts(spark, source, str(tmp_path / "out")))
    ) == [
        ("T", datetime(2026, 1, 10, 10), datetime(2026, 1, 10, 13), 3, 11),
        ("T", last_event_time, last_event_time, 1, 4),
    ]


def test_advance_reopens_when_last_invoice_is_cancelled(spark, tmp_path):
    shop = (
        Shop()
        .order("SO1")
        .invoice("I1", 30)
        .invoice("I2", 20)
        .invoice("alone", 7, pos_profile="Doha")
    )
    shop.entry("P1", "Cash").pays("I1", 30, citing="SO1").pays(
        "I2", 20, citing="SO1"
    ).prepays("SO1", 400)
    source = shop.write(tmp_path / "source")
    output = str(tmp_path / "out")

    def apply_changes_and_get_totals(*changes: dict) -> dict:
        append_parquet_file(source, "invoice_changes", list(changes))
        return {
            row["branch"]: row["total"]
            for row in collect_dicts(jobs.stream_daily_close(spark, source, output))
        }

    assert apply_changes_and_get_totals(
        invoice_row("I1", 30, docstatus=2, change_id=1, op="upsert")
    ) == {"Saihat": 20, "Doha": 7}
    deletes = [
        {"change_id": 2, "op": "delete", "name": "I2"},
        {"change_id": 3, "op": "delete", "name": "alone"},
    ]
    assert apply_changes_and_get_totals(*deletes) == {"Saihat": 400}


def test_reads_file_with_old_modification_time(spark, tmp_path):
    source = Shop().invoice("I1", 1).write(tmp_path / "source")
    output = str(tmp_path / "out")
    jobs.stream_business_day_sales(spark, source, output)
    append_parquet_file(source, "invoices", [invoice_row("I2", 2)])
    os.utime(f"{source}/invoices.parquet/1.parquet", (1_000_000, 1_000_000))
    assert [
        row["sales_total"]
        for row in collect_dicts(jobs.stream_business_day_sales(spark, source, output))
    ] == [3]


def test_till_payments_are_buffered_until_invoice_arrives(spark, tmp_path):
    shop = Shop().invoice("I1", 30, [("Cash", 10), ("Cash", 20)])
    invoices = shop.tables.pop("invoices")
    source = shop.write(tmp_path / "source")
    output = str(tmp_path / "out")
    assert jobs.stream_tender_totals(spark, source, output).isEmpty()
    assert collect_tuples(StoredTable.open(spark, f"{output}/waiting").read()) == [
        ("I1", "Cash", 2, 30)
    ]

    append_parquet_file(source, "invoices", invoices)
    assert [
        row["amount"]
        for row in collect_dicts(jobs.stream_tender_totals(spark, source, output))
    ] == [30]
    assert StoredTable.open(spark, f"{output}/waiting").read().isEmpty()
