"""Test the command-line interface."""

import pytest

from tests.shop import Shop
from tests.support import collect_dicts
from tillbook import cli, jobs


@pytest.fixture
def source(spark, tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return (
        Shop()
        .invoice("I1", 10, [("Cash", 10)])
        .invoice("I2", 5, pos_profile="Doha")
        .write(tmp_path / "source")
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(jobs.__all__) <= set(capsys.readouterr().out.split())


def test_prints_filtered_report_with_column_labels(source, capsys):
    cli.main(
        [
            "invoice_register",
            source,
            "--from-date",
            "2026-01-10",
            "--to-date",
            "2026-01-10",
            "--branches",
            "Doha",
        ]
    )
    stdout = capsys.readouterr().out
    assert "Walk-in Cash" in stdout
    assert ("I1" in stdout, "I2" in stdout) == (False, True)


def test_register_ignores_incomplete_date_range(source, capsys):
    cli.main(["invoice_register", source, "--from-date", "2026-07-02"])
    assert "I1" in capsys.readouterr().out


def test_passes_numeric_arguments_and_saves_result(spark, source, tmp_path):
    cli.main(
        [
            "credit_collection_cohorts",
            source,
            "--horizons",
            "1",
            "45",
            "--save",
            f"{tmp_path}/saved",
        ]
    )
    assert sorted(
        row["within_days"]
        for row in collect_dicts(spark.read.parquet(f"{tmp_path}/saved"))
    ) == [1, 45]


def test_streaming_job_accepts_batch_size_and_output_dir(source, tmp_path):
    cli.main(
        [
            "stream_business_day_sales",
            source,
            "--files-per-batch",
            "1",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "checkpoint",
        "totals",
    }


@pytest.mark.parametrize(
    ("folder", "day", "message"),
    [("/gone", "2026-01-31", "table invoices is missing"), ("", "31.1.", "31.1.")],
)
def test_invalid_input_exits_with_error_message(source, capsys, folder, day, message):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["credit_aging", source + folder, "--as-of", day])
    assert message in capsys.readouterr().err
