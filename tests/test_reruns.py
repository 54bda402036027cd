"""Rerun behavior of jobs that write tables to the same output directory."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.shop import DAY, Shop, invoice_row
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    run_sql_definition,
    write_tables,
)
from tillbook import StoredTable, jobs

NEXT_DAY = DAY + timedelta(days=1)
THIRD_DAY = DAY + timedelta(days=2)


def totals_by_date(closes_df) -> dict[date, int]:
    rows = collect_dicts(closes_df)
    assert len({row["business_date"] for row in rows}) == len(rows)
    return {row["business_date"]: row["total"] for row in rows}


def test_daily_close_matches_ledger_summary(spark, messy_source):
    day = date(2026, 1, 1)
    ledger = collect_dicts(jobs.collection_ledger(spark, messy_source, day, day))
    summaries = {row["branch"]: [] for row in ledger if row["row_kind"] == "line"}
    for row in ledger:
        if row["row_kind"] == "summary" and row["branch"] in summaries:
            summaries[row["branch"]].append(row["amount"])
    closes = collect_dicts(jobs.daily_close(spark, messy_source, day, day))
    assert len(closes) > 3
    assert {row["branch"]: list(row.values())[2:] for row in closes} == summaries


def test_daily_close_rerun_overwrites_only_requested_dates(spark, tmp_path):
    output = str(tmp_path / "out")
    shop = (
        Shop()
        .invoice("A", 1)
        .invoice("B", 2, posting_date=NEXT_DAY)
        .invoice("C", 3, posting_date=THIRD_DAY)
    )
    jobs.daily_close(spark, shop.write(tmp_path / "before"), output=output)
    assert len(list(tmp_path.glob("out/closes/*/business_date=*"))) == 3

    new_source = (
        Shop()
        .invoice("A", 10)
        .invoice("B", 20, posting_date=NEXT_DAY)
        .write(tmp_path / "after")
    )
    assert totals_by_date(
        jobs.daily_close(spark, new_source, NEXT_DAY, THIRD_DAY, output)
    ) == {DAY: 1, NEXT_DAY: 20}
    assert totals_by_date(jobs.daily_close(spark, new_source, output=output)) == {
        DAY: 10,
        NEXT_DAY: 20,
    }


def test_restatement_writes_new_closes_and_is_idempotent(spark, messy_source, tmp_path):
    assert not jobs.daily_close_restatement(
        spark, messy_source, str(tmp_path)
    ).isEmpty()
    assert jobs.daily_close_restatement(spark, messy_source, str(tmp_path)).isEmpty()
    stored_df = StoredTable.open(spark, f"{tmp_path}/closes").read().drop("n_lines")
    assert_matches_sql(stored_df, "restated_closes", messy_source)


def test_restatement_handles_repeated_posting_date_changes(spark, tmp_path):
    source = Shop().invoice("A", 5).write(tmp_path / "source")
    output = str(tmp_path / "out")
    for change_id, day in enumerate([NEXT_DAY, THIRD_DAY]):
        change = invoice_row("A", 5, posting_date=day, change_id=change_id, op="upsert")
        append_parquet_file(source, "invoice_changes", [change])
        actions = collect_dicts(
            jobs.daily_close_restatement(spark, source, output).orderBy("business_date")
        )
        assert [row["action"] for row in actions] == ["removed", "added"]
        assert totals_by_date(StoredTable.open(spark, f"{output}/closes").read()) == {
            day: 5
        }


def test_daily_close_restatement_and_stream_share_one_table(spark, tmp_path):
    shop = (
        Shop()
        .invoice("A", 1)
        .invoice("B", 2, posting_date=NEXT_DAY)
        .invoice("C", 3, posting_date=THIRD_DAY)
    )
    source = shop.write(tmp_path / "source")
    output = str(tmp_path / "out")
    seen_parts = set()

    def read_partitions() -> tuple[list, list[str]]:
        """Return the totals in each date partition and the dates rewritten since the last call."""
        parts = StoredTable.open(spark, f"{output}/closes").versions.current()["parts"]
        by_date = dict(
            sorted((part.split("/business_date=")[1], part) for part in parts)
        )
        assert len(by_date) == len(parts)
        rewritten = [day for day, part in by_date.items() if part not in seen_parts]
        seen_parts.update(parts)
        return [
            pq.read_table(f"{output}/closes/{part}")["total"].to_pylist()
            for part in by_date.values()
        ], rewritten

    jobs.daily_close(spark, source, output=output)
    assert read_partitions()[0] == [[1], [2], [3]]
    append_parquet_file(
        source, "invoice_changes", [invoice_row("A", 10, change_id=1, op="upsert")]
    )
    jobs.daily_close_restatement(spark, source, output)
    assert read_partitions() == ([[10], [2], [3]], [str(DAY)])
    append_parquet_file(
        source,
        "invoice_changes",
        [invoice_row("B", 500, posting_date=NEXT_DAY, change_id=2, op="upsert")],
    )
    assert totals_by_date(jobs.stream_daily_close(spark, source, output)) == {
        DAY: 10,
        NEXT_DAY: 500,
        THIRD_DAY: 3,
    }
    assert read_partitions() == ([[10], [500], [3]], [str(NEXT_DAY)])
    jobs.daily_close(spark, source, DAY, DAY, output)
    assert read_partitions() == ([[10], [500], [3]], [str(DAY)])


def test_refresh_writes_new_register_and_is_idempotent(
    spark, messy, messy_source, tmp_path
):
    output = str(tmp_path / "out")
    assert not jobs.register_refresh(spark, messy_source, output=output).isEmpty()
    assert jobs.register_refresh(spark, messy_source, output=output).isEmpty()
    updated_invoices = run_sql_definition("changed_invoices", messy_source).to_pylist()
    updated_source = write_tables(
        tmp_path / "changed", {**messy, "invoices": updated_invoices}
    )
    assert_matches_sql(
        StoredTable.open(spark, f"{output}/register").read(),
        "invoice_register",
        updated_source,
    )


def test_older_change_feed_does_not_overwrite_newer_changes(
    spark, messy, messy_source, tmp_path
):
    changes = sorted(messy["invoice_changes"], key=lambda change: -change["change_id"])
    for index, feed in enumerate([changes[:200], changes[150:]]):
        source = write_tables(
            tmp_path / f"feed{index}",
            {"invoices": messy["invoices"], "invoice_changes": feed},
        )
        merged_df = jobs.invoice_upsert(spark, source, str(tmp_path / "out"))
    assert_matches_sql(merged_df, "invoice_upsert", messy_source)


@pytest.mark.parametrize(
    "name",
    [
        "invoice_settlement",
        "invoice_upsert",
        "invoice_version_history",
        "export_till_rows",
    ],
)
def test_rerun_is_idempotent(spark, messy_source, tmp_path, name):
    getattr(jobs, name)(spark, messy_source, output=str(tmp_path))
    assert_matches_sql(
        getattr(jobs, name)(spark, messy_source, output=str(tmp_path)),
        name,
        messy_source,
    )


def test_ingest_stores_loaded_and_quarantined_lines_once(
    spark, messy, messy_source, tmp_path
):
    jobs.invoice_export_ingest(spark, messy_source, str(tmp_path))
    lines_df = jobs.invoice_export_ingest(spark, messy_source, str(tmp_path))
    loaded_df = lines_df.filter("status = 'loaded'").drop("status")
    assert_same_rows(
        StoredTable.open(spark, f"{tmp_path}/offline_invoices")
        .read()
        .select(loaded_df.columns),
        loaded_df,
    )

    reasons = {
        row["line_id"]: row["status"]
        for row in collect_dicts(lines_df)
        if row["name"] is None
    }
    expected = [
        {**line, "reason": reasons[line["line_id"]]}
        for line in messy["invoice_exports"]
        if line["line_id"] in reasons
    ]
    assert (
        collect_dicts(
            StoredTable.open(spark, f"{tmp_path}/quarantine").read().orderBy("line_id")
        )
        == expected
    )
    assert set(reasons.values()) == {"unreadable", "no_name", "bad_date", "bad_total"}
