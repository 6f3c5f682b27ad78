"""Column expressions for fiscal years, quarters and quarter labels."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartercast.fiscal_calendar import FiscalCalendar
from quartercast.functions.literals import struct_array_literal

# Quarter label formats as (year prefix, number of year digits, year suffix).
QUARTER_FORMATS = {
    "fq": ("FY", 2, "-Q"),
    "source_form": ("FY'", 2, " Q"),
    "plain_form": ("FY", 2, " Q"),
    "year_form": ("", 4, " Q"),
}
_QUARTER_LABEL_PATTERN = r"\A(?:FY\d\d-|FY'?\d\d |20\d\d )Q[1-4]\z"


def fiscal_year(date_col: Column | str, calendar: FiscalCalendar) -> Column:
    """Return the fiscal year of a date, which may be outside the calendar's range."""
    return F.year(F.add_months(date_col, calendar.month_shift))


def fiscal_quarter(date_col: Column | str, calendar: FiscalCalendar) -> Column:
    """Return the fiscal quarter number (1 to 4) of a date."""
    return F.quarter(F.add_months(date_col, calendar.month_shift))


def fiscal_year_start(date_col: Column | str, calendar: FiscalCalendar) -> Column:
    """Return the first day of the fiscal year containing a date."""
    shifted = F.add_months(date_col, calendar.month_shift)
    return F.add_months(F.trunc(shifted, "year"), -calendar.month_shift)


def fiscal_quarter_start(date_col: Column | str, calendar: FiscalCalendar) -> Column:
    """Return the first day of the fiscal quarter containing a date."""
    shifted = F.add_months(date_col, calendar.month_shift)
    return F.add_months(F.trunc(shifted, "quarter"), -calendar.month_shift)


def format_quarter(year: Column, quarter: Column, fmt: str = "fq") -> Column:
    """Format a year and quarter using one of :data:`QUARTER_FORMATS`; null if either is null."""
    prefix, year_digits, suffix = QUARTER_FORMATS[fmt]
    year_text = F.lpad(
        F.pmod(year, F.lit(10**year_digits)).cast("string"), year_digits, "0"
    )
    return F.concat(F.lit(prefix), year_text, F.lit(suffix), quarter.cast("string"))


def quarter_label(
    date_col: Column | str, calendar: FiscalCalendar, fmt: str = "fq"
) -> Column:
    """Return the label of the fiscal quarter containing a date, such as ``FY27-Q2``."""
    return format_quarter(
        fiscal_year(date_col, calendar), fiscal_quarter(date_col, calendar), fmt
    )


def parse_quarter(label_col: str) -> tuple[Column, Column]:
    """Parse a label into year (2000 to 2099) and quarter; both are null if no format matches."""
    valid_label = F.when(
        F.col(label_col).rlike(_QUARTER_LABEL_PATTERN), F.col(label_col)
    )
    return F.substring(valid_label, -5, 2).cast("int") + 2000, F.substring(
        valid_label, -1, 1
    ).cast("int")


def normalize_quarter_label(label_col: str) -> Column:
    """Normalize ``FY'27 Q2`` to ``FY27-Q2``.

    Unrecognized labels are not set to null, so every row keeps a grouping key.
    """
    return F.translate(label_col, " '", "-")


def calendar_months(calendar: FiscalCalendar) -> Column:
    """Return the calendar's months as a chronological array literal; ``month_index`` is 0-based."""
    months = [
        (quarter, month) for quarter in calendar.quarters for month in quarter.months
    ]
    return struct_array_literal(
        (
            {
                "month_index": index,
                "month_start": month.start,
                "month_end": month.end,
                "fiscal_year": quarter.fiscal_year,
                "fiscal_quarter": quarter.number,
                "fq": quarter.label,
                "quarter_end": quarter.end,
            }
            for index, (quarter, month) in enumerate(months)
        ),
        "month_index int, month_start date, month_end date, "
        "fiscal_year int, fiscal_quarter int, fq string, quarter_end date",
    )


def quarter_records(calendar: FiscalCalendar) -> list[dict[str, Any]]:
    """Return one record per quarter, oldest first; ``first_month`` is a ``month_index``."""
    return [
        {
            "first_month": 3 * index,
            "fq": quarter.label,
            "fiscal_year": quarter.fiscal_year,
            "fiscal_quarter": quarter.number,
            "quarter_start": quarter.start,
            "quarter_end": quarter.end,
        }
        for index, quarter in enumerate(calendar.quarters)
    ]


def calendar_quarters(calendar: FiscalCalendar) -> Column:
    """Return :func:`quarter_records` as an array literal."""
    return struct_array_literal(
        quarter_records(calendar),
        "first_month int, fq string, fiscal_year int, fiscal_quarter int, "
        "quarter_start date, quarter_end date",
    )
