"""Posting timestamps and business dates derived from the `posting_date` and `posting_time` columns.

All timestamps are local and timezone-naive, so results do not depend on the session time zone. Valid time
strings sort chronologically, so cutoffs are checked without parsing, using string comparisons that can be
pushed down to the file scan.
"""

from datetime import time

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.periods import Period

_TIME_OF_DAY_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"


def has_valid_timestamp() -> Column:
    """Check that the invoice has the date and valid time needed to assign it to a time window. Never null."""
    return F.expr(
        f"posting_date IS NOT NULL AND posting_time IS NOT NULL AND posting_time RLIKE r'{_TIME_OF_DAY_PATTERN}'"
    )


def posting_timestamp() -> Column:
    """Return the posting timestamp with microsecond precision. Assumes a valid posting date and time."""
    return F.expr("""CAST(posting_date AS timestamp_ntz) + make_dt_interval(
            0,
            try_cast(substr(posting_time, 1, 2) AS int),
            try_cast(substr(posting_time, 4, 2) AS int),
            try_cast(substr(posting_time, 7) AS decimal(8, 6)))""")


def business_date(cutoff: time) -> Column:
    """Return the business date of an invoice with a valid timestamp. The new day starts exactly at the cutoff."""
    return F.expr(
        f"if(posting_time < '{cutoff}', date_sub(posting_date, 1), posting_date)"
    )


def is_on_cutoff(cutoff: time) -> Column:
    """Check whether an invoice with a valid timestamp was posted exactly at the cutoff."""
    return F.expr(f"posting_time >= '{cutoff}' AND posting_time <= '{cutoff}.000000'")


def report_dates(cutoff: time) -> Column:
    """Return the report dates of an invoice with a valid timestamp.

    These are its business date and, if it was posted exactly at the cutoff, the previous date as well.
    """
    business_day = business_date(cutoff)
    return F.when(
        is_on_cutoff(cutoff), F.array(F.date_sub(business_day, 1), business_day)
    ).otherwise(F.array(business_day))


def timestamp_at(date_col: str, time_of_day: time, days_later: int = 0) -> Column:
    """Return the timestamp at `time_of_day`, `days_later` days after `date_col`."""
    return F.expr(
        f"CAST({date_col} AS timestamp_ntz) + INTERVAL '{days_later} {time_of_day}' DAY TO SECOND"
    )


def in_period(date_col: str, period: Period) -> Column:
    """Check whether `date_col` falls within the period, inclusive."""
    return F.expr(
        f"{date_col} >= DATE '{period.first}' AND {date_col} <= DATE '{period.last}'"
    )


def in_business_window(period: Period, cutoff: time) -> Column:
    """Check whether the invoice was posted between the period's opening and closing cutoffs, inclusive."""
    within_bounds = F.expr(
        f"""(posting_date > DATE '{period.first}' OR posting_time >= '{cutoff}')
        AND (posting_date <= DATE '{period.last}' OR posting_time <= '{cutoff}.000000')"""
    )
    return (
        in_period("posting_date", period.widened(after=1))
        & within_bounds
        & has_valid_timestamp()
    )


def explode_dates(period: Period) -> Column:
    """Generate one row per date in the period."""
    if not period.days:
        return F.expr("explode(CAST(array() AS array<date>))")
    return F.expr(f"explode(sequence(DATE '{period.first}', DATE '{period.last}'))")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds elapsed from `start` to a later timestamp `end`, rounded down."""
    return F.expr(f"({end} - {start}) div INTERVAL 1 SECOND")


def microseconds_between(start: str, end: str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return F.expr(f"({end} - {start}) div INTERVAL 1 MICROSECOND")
