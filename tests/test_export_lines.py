"""Tests for parsing and validating offline till export lines. All data is synthetic, and much is deliberately malformed."""

from decimal import Decimal

import pytest

from tests.support import collect_dicts, collect_tuples, write_tables
from tillbook import jobs


def make_json_line(name='"A"', day='"2026-01-10"', total="1", more="") -> str:
    return f'{{"name": {name}, "posting_date": {day}, "grand_total": {total}{more}}}'


REJECTED_LINES = {
    "unreadable": [
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "upload timed out",
            make_json_line()[:-1],
            f"[{make_json_line()}]",
        ),
        *(
            make_json_line() + " x",
            make_json_line() * 2,
            f"{make_json_line()},{make_json_line()}",
            make_json_line() + "]}",
            make_json_line() + ',{"_seal": 0}]}',
        ),
        *(
            make_json_line().replace('"', "'"),
            make_json_line(more=","),
            make_json_line(total="NaN"),
            make_json_line(total="01"),
            make_json_line(total="tru"),
        ),
        *(
            make_json_line(more=r', "remarks": "\q"'),
            make_json_line(more=', "remarks": "a\nb"'),
            "/* note */" + make_json_line(),
        ),
    ],
    "no_name": [
        "{}",
        make_json_line(name='""'),
        make_json_line(name="null"),
        make_json_line(name="7"),
        make_json_line(name='["A"]'),
    ],
    "bad_date": [
        make_json_line(day=day)
        for day in (
            '"2026-02-30"',
            '"2026-1-10"',
            '"10/01/2026"',
            '"2026-01-10 "',
            "20260110",
            "null",
        )
    ],
    "bad_total": [
        make_json_line(total=total)
        for total in (
            "null",
            "true",
            '""',
            '"12 net"',
            '"1,5"',
            '"NaN"',
            "1e16",
            "9999999999999999.995",
            "[1]",
        )
    ],
}

PARSING_CASES = [
    (make_json_line(total="2.675"), "grand_total", Decimal("2.68")),
    (make_json_line(total='"-0.005"'), "grand_total", Decimal("-0.01")),
    (make_json_line(total="1.5e2"), "grand_total", Decimal(150)),
    (
        make_json_line(total="9999999999999999.99"),
        "grand_total",
        Decimal("9999999999999999.99"),
    ),
    (
        make_json_line(total="1234567890123456.78e0"),
        "grand_total",
        Decimal("1234567890123456.78"),
    ),
    (make_json_line(total="1.004" + "9" * 41), "grand_total", Decimal(1)),
    (
        make_json_line(total="7", more=', "payments": [{"amount": 1, "amount": 2}]'),
        "grand_total",
        Decimal(7),
    ),
    (make_json_line(more=', "customer": {"a": 1, "a": 2}'), "customer", None),
    (make_json_line(more=', "customer": 12'), "customer", None),
    (make_json_line(more=r', "customer": "12 \\", "x": -1'), "customer", "12 \\"),
    (make_json_line(more=', "paid_amount": "much"'), "paid_amount", None),
    (make_json_line(more=', "docstatus": "2"'), "docstatus", 2),
    (make_json_line(more=', "docstatus": 1.5'), "docstatus", None),
    (make_json_line(more=r', "customer": " a\t\"b\" "'), "customer", ' a\t"b" '),
    (
        make_json_line(more=', "customer": "first", "customer": "last"'),
        "customer",
        "last",
    ),
    (make_json_line(more=', "Customer": "other case"'), "customer", None),
    (" \r\n" + make_json_line(name='"padded"') + "\t", "name", "padded"),
    (make_json_line(more=f', "remarks": "{"x" * 300_000}", "is_pos": 1'), "is_pos", 1),
]


@pytest.fixture(scope="module")
def parsed(spark, tmp_path_factory) -> dict[str | None, dict]:
    bodies = [
        *(body for group in REJECTED_LINES.values() for body in group),
        *(body for body, _, _ in PARSING_CASES),
    ]
    lines = [
        {"line_id": line_id, "source_file": "till", "body": body}
        for line_id, body in enumerate(bodies)
    ]
    source = write_tables(tmp_path_factory.mktemp("lines"), {"invoice_exports": lines})
    return {
        bodies[row["line_id"]]: row
        for row in collect_dicts(jobs.invoice_export_ingest(spark, source))
    }


@pytest.mark.parametrize("reason", REJECTED_LINES)
def test_malformed_lines_are_rejected_with_expected_reason(parsed, reason):
    assert {
        body: parsed[body]["status"] for body in REJECTED_LINES[reason]
    } == dict.fromkeys(REJECTED_LINES[reason], reason)


def test_fields_parse_to_exact_value_or_null(parsed):
    assert {parsed[body]["status"] for body, _, _ in PARSING_CASES} == {
        "loaded",
        "superseded",
    }
    assert [parsed[body][column] for body, column, _ in PARSING_CASES] == [
        value for _, _, value in PARSING_CASES
    ]


def test_payments_are_parsed_independently(spark, tmp_path):
    payments = [
        '{"amount": 1, "mode_of_payment": "Cash", "amount": 2}',
        '{"mode_of_payment": 5, "amount": 1234567890123456.78e0}',
        '{"mode_of_payment": "Card", "amount": [1]}',
        *("null", "7", '[{"amount": 1}]', r'"{\"amount\": 1}"'),
    ]
    bodies = [
        make_json_line(more=f', "payments": [{", ".join(payments)}]'),
        make_json_line('"B"', more=', "payments": {"amount": 1}'),
    ]
    lines = [
        {"line_id": line_id, "source_file": "till", "body": body}
        for line_id, body in enumerate(bodies)
    ]
    payments_df = jobs.export_till_rows(
        spark, write_tables(tmp_path, {"invoice_exports": lines})
    )
    assert collect_tuples(
        payments_df.orderBy("position").select("mode_of_payment", "amount")
    ) == [
        ("Cash", 2),
        (None, Decimal("1234567890123456.78")),
        ("Card", None),
        *[(None, None)] * 4,
    ]
