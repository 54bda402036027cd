"""Compare jobs that batch many report runs against running each report's SQL individually."""

import json
import re
from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest

from tests.shop import DAY, Shop, days_after, invoice_row, format_tree, summary_lines
from tests.support import (
    connect_duckdb,
    collect_dicts,
    run_sql_definition,
    collect_tuples,
    write_tables,
)
from tillbook import StoredTable, jobs
from tillbook.sql_definitions import load_sql_definition

SINGLE_BRANCH_REPORTS = [
    "collection_ledger",
    "collection_by_precedence",
    "pos_tender_tree",
]
REPORTS = [
    *SINGLE_BRANCH_REPORTS,
    "collection_all_branches",
    "invoice_register",
    "branch_invoice_register",
]


def run_report_sql(
    source: str, report: str, start: date, end: date, branches: list[str] | None = None
) -> list[dict]:
    """Run a report's SQL for a date range and optional branches, which need not exist in the branches table."""
    dates = {
        "2026-01-01": start,
        "2026-06-30": end,
        "2026-07-01": end + timedelta(days=1),
    }
    sql = re.sub(
        "|".join(dates), lambda match: str(dates[match[0]]), load_sql_definition(report)
    )
    with connect_duckdb(source) as connection:
        if branches:
            connection.register("asked", pa.table({"name": branches}))
            filter_queries = {
                "invoices": "FROM invoices WHERE pos_profile IN (FROM asked)",
                "branches": "FROM asked LEFT JOIN branches USING (name)",
            }
            for table, query in filter_queries.items():
                connection.register(table, connection.sql(query).to_arrow_table())
        return connection.sql(sql).to_arrow_table().to_pylist()


def test_advance_is_consumed_only_by_invoices_in_request_range(spark, tmp_path):
    shop = (
        Shop()
        .order("SO")
        .invoice("early", 1, posting_date=days_after(0))
        .invoice("late", 20, posting_date=days_after(4))
    )
    shop.entry("P", "Cash", posting_date=days_after(2)).prepays("SO", 300).pays(
        "early", 1, "SO"
    ).pays("late", 20, "SO")
    totals = {
        (0, 1): 1,
        (0, 2): 1,
        (1, 3): 300,
        (2, 2): 300,
        (2, 4): 20,
        (3, 3): 0,
        (0, 4): 21,
        (3, 2): 0,
    }
    common_fields = {
        "report": "collection_ledger",
        "pos_profile": "Saihat",
        "requested_at": datetime(2026, 2, 1),
    }
    shop.tables["report_requests"] = [
        {
            "request_id": request_id,
            "from_date": days_after(start),
            "to_date": days_after(end),
            **common_fields,
        }
        for request_id, (start, end) in enumerate(totals)
    ]
    result_df = jobs.report_request_answers(spark, shop.write(tmp_path)).filter(
        "name = 'TOTAL'"
    )
    assert [
        row["amount"] for row in collect_dicts(result_df.orderBy("request_id"))
    ] == list(totals.values())


def test_report_pack_matches_monthly_runs_on_consolidated_tables(
    spark, messy, messy_source, tmp_path
):
    def get_sql_rows(name: str) -> list[dict]:
        return run_sql_definition(name, messy_source).to_pylist()

    existing_names = {
        row["name"] for table in ("invoices", "invoice_changes") for row in messy[table]
    }
    new_invoices = {
        row["name"]: row
        for row in get_sql_rows("invoice_export_ingest")
        if row["status"] == "loaded"
    }
    new_invoices = {
        name: row for name, row in new_invoices.items() if name not in existing_names
    }
    till_payments = messy["till_payments"] + [
        {**row, "name": f"{row['parent']}/{row['position']}"}
        for row in get_sql_rows("export_till_rows")
        if row["parent"] in new_invoices
    ]
    invoices = [*get_sql_rows("changed_invoices"), *new_invoices.values()]
    consolidated_source = write_tables(
        tmp_path, {**messy, "invoices": invoices, "till_payments": till_payments}
    )

    expected = []
    for start, end in [
        (date(2025, 12, 1), date(2025, 12, 31)),
        (date(2026, 1, 1), date(2026, 1, 31)),
    ]:
        for report in REPORTS:
            all_rows = run_report_sql(consolidated_source, report, start, end)
            for branch in (
                [row["name"] for row in messy["branches"]]
                if report in SINGLE_BRANCH_REPORTS
                else [None]
            ):
                rows, sums = [
                    row for row in all_rows if row.get("branch") == branch
                ], Counter()
                for row in rows:
                    if "register" in report:
                        sums.update(
                            group=row["grand_total"] or 0,
                            line=sum(filter(None, list(row.values())[4:])),
                        )
                    else:
                        sums[row["row_kind"]] += row["amount"] or 0
                n_invoices = len({row["invoice"] for row in rows} - {None})
                expected.append(
                    (
                        report,
                        start,
                        branch,
                        len(rows),
                        n_invoices,
                        sums["group"],
                        sums["line"],
                    )
                )
    pack_df = jobs.month_end_report_pack(
        spark, messy_source, "2025-12-15", "2026-01-02"
    )
    assert new_invoices and Counter(collect_tuples(pack_df)) == Counter(expected)


def test_report_pack_quarantines_existing_invoices_and_rerun_overwrites_only_requested_months(
    spark, tmp_path
):
    shop = (
        Shop()
        .invoice("A", 1)
        .invoice("B", 20, posting_date=date(2026, 2, 1), posting_time="04:00:00")
    )
    output = str(tmp_path / "out")
    bodies = [json.dumps(invoice_row(name, 300), default=str) for name in ("A", "new")]
    shop.tables["invoice_exports"] = [
        {"line_id": line_id, "source_file": "till", "body": body}
        for line_id, body in enumerate([*bodies, "{"])
    ]
    jobs.month_end_report_pack(
        spark, shop.write(tmp_path / "first"), "2026-01-01", "2026-02-01", output
    )
    quarantine_df = StoredTable.open(spark, f"{output}/quarantine").read()
    assert sorted(collect_tuples(quarantine_df)) == [
        (0, "till", bodies[0], "known_name"),
        (2, "till", "{", "unreadable"),
    ]

    shop.tables["invoice_changes"] = [
        invoice_row("A", 4000, posting_date=date(2026, 2, 9), change_id=1, op="upsert")
    ]
    jobs.month_end_report_pack(
        spark, shop.write(tmp_path / "second"), "2026-02-01", "2026-02-01", output
    )
    ledgers_df = (
        StoredTable.open(spark, f"{output}/pack")
        .read()
        .filter("report = 'collection_ledger'")
    )
    totals_df = ledgers_df.filter("branch = 'Saihat' AND name = 'TOTAL'").select(
        "month", "amount"
    )
    assert sorted(collect_tuples(totals_df)) == [
        (date(2026, 1, 1), 321),
        (date(2026, 2, 1), 4020),
    ]


@pytest.fixture
def staffed(tmp_path) -> str:
    shop = (
        Shop()
        .invoice("S", 115, [("Cash", 115)])
        .invoice("D", 23, [("Card", 23)], pos_profile="Doha")
    )
    assignments = [
        ("ann", "Saihat"),
        ("ann", "Saihat"),
        ("bo", "Saihat"),
        ("bo", "Doha"),
        ("cy", "Doha"),
        ("dee", "Gone"),
    ]
    shop.tables["branch_users"] = [
        {"user": user, "parent": branch} for user, branch in assignments
    ]
    return shop.write(tmp_path)


def test_opening_reports_use_each_users_assigned_branch(spark, staffed, caplog):
    rows = collect_dicts(jobs.user_opening_reports(spark, staffed, DAY))
    assert "'dee'" in caplog.text and "'ann'" not in caplog.text
    for report in SINGLE_BRANCH_REPORTS:
        sql_rows = sorted(
            run_report_sql(staffed, report, DAY, DAY),
            key=lambda row: (row["group_ord"], row["indent"]),
        )
        for login, branch in {
            "ann": "Saihat",
            "bo": "Doha",
            "cy": "Doha",
            "dee": None,
        }.items():
            user_fields = {"login": login, "report": report, "branch": branch}
            expected = [
                row | user_fields
                for row in sql_rows
                if row["branch"] == (branch or "Faisaliya")
            ]
            assert [
                row for row in rows if (row["login"], row["report"]) == (login, report)
            ] == expected


def test_unknown_user_gets_empty_report(spark, staffed):
    report_df = jobs.user_opening_reports(
        spark, staffed, DAY, user="nobody", report="collection_by_precedence"
    )
    assert format_tree(report_df) == summary_lines(0, 0, 0, 0, 0)


@pytest.mark.parametrize("report", SINGLE_BRANCH_REPORTS)
def test_single_branch_report_resolves_branch_from_user(spark, staffed, caplog, report):
    def get_invoice_names(user: str) -> set[str]:
        return {
            row["invoice"]
            for row in collect_dicts(
                getattr(jobs, report)(spark, staffed, DAY, DAY, user=user)
            )
        } - {None}

    assert get_invoice_names("bo") == {"D"}
    assert get_invoice_names("dee") == set() and "'dee'" in caplog.text


def test_distinguishes_sale_from_return_with_same_label(spark, tmp_path):
    shop = (
        Shop()
        .invoice("odd", 1, [("Card (Return)", 1)])
        .invoice("sale", 20, [("Card", 20)])
    )
    source = shop.invoice("refund", -300, [("Card", -300)], is_return=1).write(tmp_path)
    assert format_tree(jobs.pos_tender_tree(spark, source)) == [
        "Counter Sales - Card 20: sale 20",
        "Counter Sales - Card (Return) 1: sale 20",
        "Counter Sales - Card (Return) -300: refund -300",
    ]
    for drilldown in (jobs.precedence_drilldown, jobs.pooled_drilldown):
        same_label_df = drilldown(spark, source).filter(
            "label = 'Counter Sales - Card (Return)'"
        )
        assert sorted(collect_tuples(same_label_df.select("invoice", "amount"))) == [
            ("refund", -300),
            ("sale", 20),
        ]
