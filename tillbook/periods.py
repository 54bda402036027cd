"""Reporting periods."""

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

DateLike = date | str

# Default six-month reporting period for jobs.
PERIOD_START = date(2026, 1, 1)
PERIOD_END = date(2026, 6, 30)


def as_date(value: DateLike) -> date:
    """Convert a date, datetime or ISO string to a plain date."""
    if isinstance(value, str):
        return date.fromisoformat(value)
    return date(value.year, value.month, value.day)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`. Reversed bounds are not swapped."""

    first: date
    last: date

    @classmethod
    def of(cls, from_date: DateLike | None, to_date: DateLike | None) -> "Period":
        if not (from_date and to_date):
            raise ValueError("this job needs both from_date and to_date")
        return cls(as_date(from_date), as_date(to_date))

    @classmethod
    def if_given(
        cls, from_date: DateLike | None, to_date: DateLike | None
    ) -> "Period | None":
        """Return the period, or None (no date filter) if either bound is missing."""
        return cls.of(from_date, to_date) if from_date and to_date else None

    @property
    def days(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    @property
    def dates(self) -> list[date]:
        return [self.first + timedelta(days=offset) for offset in range(self.days)]

    def whole_months(self) -> "Period":
        """Return the period expanded to full calendar months."""
        _, n_days = calendar.monthrange(self.last.year, self.last.month)
        return Period(self.first.replace(day=1), self.last.replace(day=n_days))

    def widened(self, before: int = 0, after: int = 0) -> "Period":
        return Period(
            self.first - timedelta(days=before), self.last + timedelta(days=after)
        )
