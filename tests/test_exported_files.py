"""Tests for user-facing output files: register exports and printed receipts."""

import csv
from pathlib import Path

import pytest

from tests.shop import DAY, Shop
from tests.support import assert_matches_sql, collect_dicts, run_sql_definition
from tillbook import jobs
from tillbook.operators import ordered
from tillbook.sources.csv_folders import get_current_csv_folder


def read_files_by_folder(spark, output: Path) -> dict[Path, list[list[dict]]]:
    folders = {}
    for path in sorted(Path(get_current_csv_folder(spark, str(output))).rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            folders.setdefault(path.parent, []).append(list(csv.DictReader(file)))
    return folders


@pytest.mark.usefixtures("as_on_a_cluster")
def test_register_export_is_partitioned_by_branch_and_month_and_sorted_newest_first(
    spark, messy_source, tmp_path
):
    totals = collect_dicts(
        jobs.register_csv_export(spark, messy_source, output=str(tmp_path))
    )
    folders = read_files_by_folder(spark, tmp_path)
    assert len(folders) == len(totals)

    exported = {}
    for files in folders.values():
        assert (
            len({(row["Branch"], row["Date"][:7]) for rows in files for row in rows})
            == 1
        )
        for rows in files:
            sort_keys = [(row["Date"], row["Invoice"]) for row in rows]
            assert sort_keys == sorted(sort_keys, reverse=True)
            exported |= {row["Invoice"]: row for row in rows}

    register = run_sql_definition("invoice_register", messy_source).to_pylist()
    expected = {
        row["invoice"]: ["" if cell is None else str(cell) for cell in row.values()]
        for row in register
    }
    assert {name: list(row.values()) for name, row in exported.items()} == expected
    assert list(exported[register[0]["invoice"]]) == [
        *(
            "Date",
            "Branch",
            "Invoice",
            "Invoice Amount",
            "Walk-in Cash",
            "Walk-in Card",
        ),
        *("Home Cash", "Home Card", "HUNGER STATION", "KEETA", "JAHEZ", "TO YOU"),
    ]


def test_export_preserves_arbitrary_branch_names(spark, tmp_path):
    names = [
        "x" * 5000,
        " ",
        "a\r\nb",
        "a\rb",
        '"',
        '""',
        '"a',
        "\\",
        'a\\",',
        "#1",
        "null",
        "..",
        "a=b%2F",
        "\tx",
    ]
    shop = Shop()
    for i, name in enumerate(names):
        shop.invoice(f"I{i}", 1, pos_profile=name)
    totals = collect_dicts(jobs.register_csv_export(spark, shop.write(tmp_path)))
    assert sorted(row["pos_profile"] for row in totals) == sorted(names)


def test_export_overwrites_previous_output(spark, tmp_path):
    source = (
        Shop()
        .invoice("I1", 1)
        .invoice("I2", 2, pos_profile="Doha")
        .write(tmp_path / "source")
    )
    jobs.register_csv_export(spark, source, output=str(tmp_path / "out"))
    totals = collect_dicts(
        jobs.register_csv_export(
            spark, source, DAY, DAY, "Doha", output=str(tmp_path / "out")
        )
    )
    assert [(row["pos_profile"], row["n_invoices"]) for row in totals] == [("Doha", 1)]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_each_receipt_is_written_to_its_own_folder_in_line_order(
    spark, messy, messy_source, tmp_path
):
    lines = collect_dicts(
        jobs.ledger_receipts(spark, messy_source, output=str(tmp_path))
    )
    folders = read_files_by_folder(spark, tmp_path)
    assert len(folders) == len(messy["branches"])
    for files in folders.values():
        actual = [row for rows in files for row in rows]
        expected = sorted(
            (row for row in lines if row["branch"] == actual[0]["branch"]),
            key=lambda r: r["line_no"],
        )
        period = {"from_date": "2026-01-01", "to_date": "2026-06-30"}
        assert actual == [
            {**row, "line_no": str(row["line_no"]), **period} for row in expected
        ]


def test_long_receipt_is_sorted_and_split_into_bounded_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ordered, "ROWS_PER_SORT", 20)
    shop = Shop()
    for i in range(480):
        shop.invoice(f"I{i}", 10, [("Cash", 10)])
    source = shop.write(tmp_path / "books")
    output = tmp_path / "receipts"
    assert_matches_sql(
        jobs.precedence_receipts(spark, source, output=str(output)),
        "precedence_receipts",
        source,
    )
    folders = read_files_by_folder(spark, output)
    assert max(len(rows) for files in folders.values() for rows in files) <= 40
    for files in folders.values():
        line_numbers = [int(row["line_no"]) for rows in files for row in rows]
        assert line_numbers == list(range(1, len(line_numbers) + 1))
