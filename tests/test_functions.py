"""Tests comparing column functions with plain Python reference implementations."""

import random
from datetime import date, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest

from tests.support import collect_tuples
from tillbook import Rules
from tillbook.functions.business_time import (
    in_business_window,
    has_valid_timestamp,
    posting_timestamp,
    report_dates,
)
from tillbook.functions.money import included_vat
from tillbook.functions.text import (
    safe_folder_name,
    invoice_number,
    invoice_series,
    parse_names,
    split_names,
)
from tillbook.periods import Period

CUTOFF = time(4)


def create_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def values(df, column) -> list:
    return [value for (value,) in collect_tuples(df.select(column))]


@pytest.fixture(scope="module")
def instants() -> list[datetime]:
    """Return timestamps at and around midnight and the cutoff, spanning the session time zone's DST transitions."""
    offsets = [
        timedelta(microseconds=n) for n in (-1_000_000, -1, 0, 1, 100_000, 1_000_000)
    ]
    days = [date(2026, 3, 7), date(2026, 3, 8), date(2026, 3, 9), date(2026, 11, 1)]
    times = [time(0), time(1, 30), time(2, 30), CUTOFF, time(15)]
    return [
        datetime.combine(day, time_of_day) + offset
        for day in days
        for time_of_day in times
        for offset in offsets
    ]


@pytest.fixture(scope="module", params=["six decimals", "fewest decimals"])
def posted(spark, instants, request):
    times = [timestamp.time().isoformat("microseconds") for timestamp in instants]
    if request.param == "fewest decimals":
        times = [text.rstrip("0").rstrip(".") for text in times]
    return create_df(
        spark,
        posting_date=[timestamp.date() for timestamp in instants],
        posting_time=times,
    )


def test_posting_timestamp_combines_date_and_time(posted, instants):
    assert values(posted, posting_timestamp()) == instants


@pytest.mark.parametrize(("first", "last"), [(8, 8), (7, 8), (9, 8), (9, 7)])
def test_business_window_includes_both_cutoffs(posted, instants, first, last):
    start, end = (
        datetime.combine(date(2026, 3, day), CUTOFF) for day in (first, last + 1)
    )
    in_window = in_business_window(
        Period(date(2026, 3, first), date(2026, 3, last)), CUTOFF
    )
    assert values(posted, in_window) == [
        start <= timestamp <= end for timestamp in instants
    ]


def test_only_exact_cutoff_maps_to_two_report_dates(posted, instants):
    def get_expected_dates(timestamp: datetime) -> list[date]:
        shifted = timestamp - timedelta(hours=CUTOFF.hour)
        return sorted({shifted.date(), (shifted - timedelta(microseconds=1)).date()})

    assert values(posted, report_dates(CUTOFF)) == [
        get_expected_dates(timestamp) for timestamp in instants
    ]


def test_malformed_posting_times_are_invalid(spark):
    malformed = [
        None,
        "",
        "24:00:00",
        "12:60:00",
        "12:00:60",
        "1:00:00",
        "12:00",
        "12:00:00.",
        "12:00:00Z",
    ]
    malformed += [
        " 12:00:00",
        "12:00:00\n",
        "12:00:00.1234567",
        "12:00:0\N{ARABIC-INDIC DIGIT ZERO}",
    ]
    df = create_df(
        spark, posting_date=[date(2026, 1, 1)] * len(malformed), posting_time=malformed
    )
    assert values(df, has_valid_timestamp()) == [False] * len(malformed)


@pytest.mark.parametrize("percent", ["15", "20", "7.5", "0"])
def test_vat_is_rounded_half_away_from_zero(spark, percent):
    rate, cent = Decimal(percent), Decimal("0.01")
    amounts = [cents * cent for cents in [*range(-600, 600), 10**18 - 1, 10**24 + 7]]
    df = create_df(spark, gross=pa.array(amounts, pa.decimal128(28, 2)))
    expected = [
        (gross * rate / (100 + rate)).quantize(cent, ROUND_HALF_UP) for gross in amounts
    ]
    assert values(df, included_vat("gross", Rules(vat_percent=rate))) == expected


def test_request_and_argument_branch_lists_are_split_consistently(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("ab,, \t\n\N{NO-BREAK SPACE}\N{EM SPACE}", k=9))
        for _ in range(500)
    ]
    expected = [
        [item.strip() for item in text.split(",") if item.strip()] for text in texts
    ]
    assert [parse_names(text) for text in texts] == expected
    assert values(create_df(spark, text=texts), split_names("text")) == [
        list(dict.fromkeys(names)) for names in expected
    ]


def test_invoice_names_parse_into_series_and_number(spark):
    expected = {
        "INV-A-007": ("INV-A", 7),
        "plain": ("plain", None),
        "-5": ("", 5),
        "A-": ("A", None),
        "A-1\n": ("A", None),
        "A-" + "9" * 19: ("A", None),
    }
    df = create_df(spark, name=list(expected)).select(
        invoice_series("name"), invoice_number("name")
    )
    assert collect_tuples(df) == list(expected.values())


def test_folder_names_are_unique_ignoring_case(spark):
    names = ["Doha", "doha", "Doha ", "Doha/", "none", None]
    folders = values(create_df(spark, name=names), safe_folder_name("name"))
    assert len({folder.lower() for folder in folders}) == len(names)


@pytest.mark.parametrize(
    "wrong", [{"vat_percent": 0.15}, {"branch_cutoff": time(4, 0, 0, 1)}]
)
def test_rules_reject_values_that_cannot_be_applied_exactly(wrong):
    with pytest.raises(ValueError):
        Rules(**wrong)
