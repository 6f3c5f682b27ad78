"""Fiscal calendar and reporting periods."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta

# Caps the calendar at 200 quarters so it is small enough to embed in a query as a literal.
MAX_YEARS = 50


def _first_of_month(year: int, month: int) -> date:
    """Return the first day of a month. Months outside 1 to 12 roll over into other years."""
    year_offset, month_index = divmod(month - 1, 12)
    return date(year + year_offset, month_index + 1, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range covering whole months."""

    start: date
    end: date

    @property
    def months(self) -> list[Period]:
        """The months of the period in chronological order."""
        count = (
            (self.end.year - self.start.year) * 12
            + self.end.month
            - self.start.month
            + 1
        )
        starts = [
            _first_of_month(self.start.year, self.start.month + n)
            for n in range(count + 1)
        ]
        return [
            Period(start, next_start - timedelta(1))
            for start, next_start in zip(starts, starts[1:])
        ]


@dataclass(frozen=True)
class Quarter(Period):
    """A three-month fiscal quarter."""

    fiscal_year: int
    number: int

    @property
    def label(self) -> str:
        """The display label used in reports, such as ``FY27-Q2``."""
        return f"FY{self.fiscal_year % 100:02d}-Q{self.number}"

    @property
    def identifier(self) -> str:
        """The identifier used in column and table names, such as ``fy27_q2``."""
        return self.label.lower().replace("-", "_")


@dataclass(frozen=True)
class FiscalCalendar:
    """Consecutive fiscal years, each named for the calendar year in which it ends."""

    first_year: int
    years: int = 2
    start_month: int = 2

    def __post_init__(self) -> None:
        if not isinstance(self.first_year, int):
            raise ValueError(
                f"first_year must be a whole number, not {self.first_year!r}"
            )
        if not 1 <= self.start_month <= 12:
            raise ValueError(
                f"start_month must be from 1 to 12, not {self.start_month}"
            )
        if not 1 <= self.years <= MAX_YEARS:
            raise ValueError(f"years must be from 1 to {MAX_YEARS}, not {self.years}")

    @classmethod
    def around(cls, today: date, start_month: int = 2) -> FiscalCalendar:
        """Build a calendar covering the fiscal year containing ``today`` and the prior year."""
        current_year = cls(today.year, start_month=start_month).year_of(today)
        return cls(current_year - 1, start_month=start_month)

    @property
    def month_shift(self) -> int:
        """The month offset that aligns a date's calendar year and quarter with its fiscal ones."""
        return (13 - self.start_month) % 12

    @property
    def start(self) -> date:
        """The calendar's first day."""
        return self.year(self.first_year).start

    @property
    def end(self) -> date:
        """The calendar's last day."""
        return self.year(self.first_year + self.years - 1).end

    @property
    def quarters(self) -> list[Quarter]:
        """The calendar's quarters in chronological order."""
        years = range(self.first_year, self.first_year + self.years)
        return [self.quarter(year, number) for year in years for number in (1, 2, 3, 4)]

    def year_of(self, day: date) -> int:
        """Return the fiscal year containing ``day``."""
        return self.quarter_of(day).fiscal_year

    def year(self, fiscal_year: int) -> Period:
        """Return the period of a fiscal year, which may be outside the calendar's range."""
        return Period(
            self.quarter(fiscal_year, 1).start, self.quarter(fiscal_year, 4).end
        )

    def quarter(self, fiscal_year: int, number: int) -> Quarter:
        """Return a fiscal quarter, which may be outside the calendar's range."""
        if not 1 <= number <= 4:
            raise ValueError(f"a quarter's number must be from 1 to 4, not {number}")
        first_month = 3 * number - 2 - self.month_shift
        start = _first_of_month(fiscal_year, first_month)
        end = _first_of_month(fiscal_year, first_month + 3) - timedelta(1)
        return Quarter(start, end, fiscal_year, number)

    def quarter_labelled(self, label: str) -> Quarter:
        """Parse a label such as ``FY27-Q2`` into a quarter, assuming a year from 2000 to 2099."""
        if not (match := re.fullmatch(r"FY(\d\d)-Q(\d)", label)):
            raise ValueError(f"a quarter is written like FY27-Q2, not {label!r}")
        return self.quarter(2000 + int(match[1]), int(match[2]))

    def quarter_before(self, quarter: Quarter) -> Quarter:
        """Return the quarter immediately before ``quarter``."""
        return self.quarter_of(quarter.start - timedelta(1))

    def quarter_of(self, day: date) -> Quarter:
        """Return the fiscal quarter containing ``day``."""
        shifted = _first_of_month(day.year, day.month + self.month_shift)
        return self.quarter(shifted.year, (shifted.month + 2) // 3)
