"""Fiscal calendar tables, and mappings from source dates and labels to fiscal periods."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.fiscal_calendar import FiscalCalendar
from quartercast.functions import fiscal
from quartercast.functions.literals import struct_array_literal
from quartercast.functions.money import or_zero
from quartercast.operators.relational import union_by_name

FISCAL_QUARTER = ("fiscal_year", "fiscal_quarter")
QUARTER_COLUMNS = ("fq", *FISCAL_QUARTER, "quarter_start", "quarter_end")


def _create_literal_df(spark: SparkSession, struct_array: Column) -> DataFrame:
    return spark.range(1, numPartitions=1).select(F.inline(struct_array))


def fiscal_months(spark: SparkSession, calendar: FiscalCalendar) -> DataFrame:
    """Return one row per calendar month, with its start date, end date and fiscal period."""
    return _create_literal_df(spark, fiscal.calendar_months(calendar)).select(
        "month_start",
        "month_end",
        F.year("month_start").alias("calendar_year"),
        F.month("month_start").alias("calendar_month"),
        "fiscal_year",
        "fiscal_quarter",
        "fq",
    )


def quarter_list(
    spark: SparkSession, calendar: FiscalCalendar, years_ahead: int = 1
) -> DataFrame:
    """Return quarter labels for filters, extending past the calendar to cover go-live dates."""
    years = range(
        calendar.first_year, calendar.first_year + calendar.years + years_ahead
    )
    quarters = (
        calendar.quarter(year, number) for year in years for number in (1, 2, 3, 4)
    )
    labels = struct_array_literal(
        ({"name": quarter.label} for quarter in quarters), "name string"
    )
    return _create_literal_df(spark, labels)


@dataclass(frozen=True)
class Quarters:
    """The calendar's quarters and their status as of a given date.

    A quarter is current up to and including its last day, and closed only after it.
    """

    calendar: FiscalCalendar
    today: date

    def attach(self, df: DataFrame, *on: str) -> DataFrame:
        """Add quarter and status columns, and drop rows outside the calendar.

        ``on`` names the lookup key: ``fq``, ``quarter_start``, ``quarter_end``, or ``fiscal_year``
        with ``fiscal_quarter``. The calendar is a literal, so no join is needed and the filter is
        pushed down to the scan.
        """
        records = fiscal.quarter_records(self.calendar)
        lookup = fiscal.calendar_quarters(self.calendar)
        predicates = (
            F.col(name).isin(sorted({row[name] for row in records})) for name in on
        )
        # For a composite key, the first indices of the year and quarter number sum to the index.
        index = sum(F.array_position(lookup[name], F.col(name)) - 1 for name in on)
        quarter = F.get(lookup, index.cast("int"))
        current_start = self.calendar.quarter_of(self.today).start
        return df.filter(reduce(operator.and_, predicates)).withColumns(
            {
                **{name: quarter[name] for name in QUARTER_COLUMNS if name not in on},
                "is_closed": quarter["quarter_start"] < current_start,
                "is_current": quarter["quarter_start"] == current_start,
            }
        )


def _days_in_quarter() -> Column:
    return F.datediff("quarter_end", "quarter_start") + 1


def days_left(cutoff: Column) -> Column:
    """Return the number of days in a row's quarter after ``cutoff``.

    Days are counted from ``cutoff``, the latest usage date, rather than today. Usage arrives a few
    days late, and those days would otherwise be missing from both actuals and the projection.
    """
    return F.greatest(
        F.least(F.datediff("quarter_end", cutoff), _days_in_quarter()), F.lit(0)
    )


def quarter_status(cutoff_df: DataFrame, quarters: Quarters) -> DataFrame:
    """Return each quarter's status and remaining days, given a single row with the ``cutoff``."""
    quarter_starts = F.explode(
        fiscal.calendar_quarters(quarters.calendar)["quarter_start"]
    )
    current_year = quarters.calendar.year_of(quarters.today)
    return quarters.attach(
        cutoff_df.withColumn("quarter_start", quarter_starts), "quarter_start"
    ).select(
        *QUARTER_COLUMNS,
        _days_in_quarter().alias("days_in_quarter"),
        "is_closed",
        "is_current",
        (F.col("fiscal_year") == current_year).alias("in_current_year"),
        "cutoff",
        days_left(F.col("cutoff")).alias("days_left"),
    )


def build_usage_calendar(
    months: DataFrame, usage_daily: DataFrame, quarters: Quarters
) -> DataFrame:
    """Extend :func:`fiscal_months` with each month's count of usage days and its quarter's status.

    ``closed_quarter`` is the quarter's number if it is closed, and ``current_quarter`` its number
    if it is current or else 0. Dashboards use their maximum values to show fiscal year progress.
    """
    usage_dates = usage_daily.select("usage_date").distinct()
    day_counts = usage_dates.groupBy(
        F.trunc("usage_date", "month").alias("month_start")
    ).count()
    quarter_number = F.col("fiscal_quarter")
    return quarters.attach(months.join(day_counts, "month_start", "left"), "fq").select(
        *months.columns,
        F.when(F.col("is_closed"), quarter_number).alias("closed_quarter"),
        F.when(F.col("is_current"), quarter_number)
        .otherwise(0)
        .alias("current_quarter"),
        F.dayofmonth("month_end").alias("days_in_month"),
        or_zero("count").alias("days_with_usage"),
    )


def map_milestones_to_fiscal_periods(
    df: DataFrame,
    keys: Sequence[str],
    milestones: Sequence[str],
    calendar: FiscalCalendar,
) -> DataFrame:
    """Unpivot ``milestones`` to one row per key and non-null date, and add its fiscal period."""
    date_col = "milestone_date"
    return (
        df.unpivot(list(keys), list(milestones), "milestone", date_col)
        .filter(F.col(date_col).isNotNull())
        .withColumns(
            {
                "fiscal_year": fiscal.fiscal_year(date_col, calendar),
                "fiscal_quarter": fiscal.fiscal_quarter(date_col, calendar),
                "fq": fiscal.quarter_label(date_col, calendar),
                "year_start": fiscal.fiscal_year_start(date_col, calendar),
            }
        )
    )


def normalize_quarters(sources: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Count each source's quarter labels and convert them to every supported format.

    ``sources`` maps a source name to its DataFrame and label column. Labels are aggregated before
    parsing, so each is parsed once. An unparseable label gets null period and format columns.
    """
    label_counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.lit(source).alias("source"), F.col(column).alias("label"))
        .agg(F.count("*").alias("row_count"))
        for source, (df, column) in sources.items()
    )
    year, quarter = fiscal.parse_quarter("label")
    formatted_labels = {
        name: fiscal.format_quarter(year, quarter, name)
        for name in fiscal.QUARTER_FORMATS
    }
    return union_by_name(label_counts).withColumns(
        {"fiscal_year": year, "fiscal_quarter": quarter, **formatted_labels}
    )
