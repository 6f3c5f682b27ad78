"""Project how much usage each open deal will add, and when.

A deal ramps linearly from zero, in the middle of its onboarding month, to its full monthly amount
in the middle of its go-live month. :func:`with_levels` computes the ramp once per deal, as an
array with one usage level per calendar month. The other functions index into that array, so even
previous-quarter lookups need no join, window or shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from quartercast.fiscal_calendar import FiscalCalendar
from quartercast.functions.fiscal import calendar_months, calendar_quarters
from quartercast.functions.money import row_sum, or_zero
from quartercast.operators.attribution import attribute_to_chain, sum_by_member
from quartercast.operators.deals import (
    DISPLAY_DEFAULTS,
    coalesce_display_default,
    stage_age,
    with_schedule,
)
from quartercast.operators.periods import Quarters, days_left
from quartercast.sources.schemas import MONEY

# Maps each incremental usage column to its health status. Other statuses have no column.
HEALTH_COLUMNS = {
    "ramp_green": "Green",
    "ramp_yellow": "Yellow",
    "ramp_red": "Red",
    "ramp_unknown": DISPLAY_DEFAULTS["health"],
}
MONTH_MEASURES = (
    "ramp",
    "previous_peak",
    "quarter_baseline",
    "incremental",
    *HEALTH_COLUMNS,
)
QUARTER_MEASURES = ("incremental", *HEALTH_COLUMNS, "previous_peak_3m")

# The with_levels columns needed to compute monthly and per-member quarterly increments.
LEVEL_COLUMNS = ("deal_id", "account_id", "chain", "health", "levels", "baseline")


def level_on(day: Column, clamp: bool = False, kind: DataType | str = MONEY) -> Column:
    """Compute a deal's monthly usage level on ``day``. Requires the deal's schedule columns.

    The slope uses the exact dates while the endpoints are mid-month, so a short ramp across a
    month boundary overshoots the full amount. ``clamp`` bounds the level between zero and the full
    amount. Returns null if a missing date leaves the level undefined.
    """
    amount = or_zero("monthly_amount")
    numerator = amount * F.datediff(day, "onboarding_mid")
    level = F.round(F.try_divide(numerator, "ramp_days"))
    if clamp:
        low = F.least(amount, F.lit(0))
        high = F.greatest(amount, F.lit(0))
        level = F.when(level < low, low).when(level > high, high).otherwise(level)
    return (
        F.when(day < F.col("onboarding_mid"), 0)
        .when(day > F.col("live_mid"), amount)
        .otherwise(level.cast(kind))
    )


def with_levels(
    deals: DataFrame, calendar: FiscalCalendar, cutoff: Column, clamp: bool = False
) -> DataFrame:
    """Add ``levels`` (:func:`level_on` at each month end) and ``baseline`` (at the cutoff).

    The baseline is the portion of the deal already included in current usage.
    """
    levels = F.transform(
        calendar_months(calendar)["month_end"], lambda day: level_on(day, clamp)
    )
    scheduled_df = with_schedule(deals).withColumn("cutoff", cutoff)
    return scheduled_df.withColumns(
        {"levels": levels, "baseline": level_on(F.col("cutoff"), clamp)}
    )


def _quarter_levels(first_month: Column | int) -> list[Column]:
    """Return a quarter's three levels from its first month index; null before the calendar."""
    return [F.get("levels", first_month + offset) for offset in range(3)]


def _previous_peak(first_month: Column | int) -> Column:
    return F.greatest(*_quarter_levels(first_month - 3))


def _increment_over_baseline(level: Column, quarter_baseline: Column) -> Column:
    """Return the increase over the baseline, or 0 if there is none or either value is null."""
    return F.when(
        level > quarter_baseline, (level - quarter_baseline).cast(MONEY)
    ).otherwise(0)


def _quarter_increment(first_month: Column | int, quarter_baseline: Column) -> Column:
    increments = (
        _increment_over_baseline(level, quarter_baseline)
        for level in _quarter_levels(first_month)
    )
    return reduce(operator.add, increments).cast(MONEY)


def _remaining_usage(level: Column, month_end: Column) -> Column:
    is_excluded = (month_end < F.col("cutoff")) | (month_end < F.col("onboarding_mid"))
    return F.when(is_excluded, 0).otherwise(level - F.col("baseline"))


def _realised_usage(level: Column, month_start: Column, month_end: Column) -> Column:
    return F.when(
        month_start < F.col("cutoff"), level - _remaining_usage(level, month_end)
    ).otherwise(0)


def _with_quarter_baseline(df: DataFrame, first_month: Column) -> DataFrame:
    """Add ``previous_peak`` and ``quarter_baseline``, the greater of that peak and ``baseline``."""
    peak_df = df.withColumn("previous_peak", _previous_peak(first_month))
    return peak_df.withColumn(
        "quarter_baseline", F.greatest("previous_peak", "baseline")
    )


def _with_health_split(df: DataFrame, today: date) -> DataFrame:
    """Copy ``incremental`` into the column for the deal's health status, in open quarters only."""
    health = F.when(
        F.col("quarter_end") >= F.lit(today), coalesce_display_default("health")
    )
    return df.withColumns(
        {
            column: F.when(health == status, F.col("incremental")).otherwise(0)
            for column, status in HEALTH_COLUMNS.items()
        }
    )


def _expand_by_month(ramps: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    monthly_df = ramps.select("*", F.inline(calendar_months(calendar)))
    return monthly_df.withColumn("ramp", F.get("levels", "month_index"))


def _expand_by_quarter(ramps: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    quarterly_df = ramps.select("*", F.inline(calendar_quarters(calendar)))
    return _with_quarter_baseline(quarterly_df, F.col("first_month"))


def _is_onboarding() -> Column:
    return F.col("month_start").between(F.col("onboarding_date"), F.col("live_date"))


def ramp_schedule(ramps: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Compute realised and remaining usage per deal and month from :func:`with_levels` output."""
    level = F.col("ramp")
    month_start = F.col("month_start")
    month_end = F.col("month_end")
    return _expand_by_month(ramps, calendar).select(
        "deal_id",
        "month_start",
        "fq",
        "ramp",
        "baseline",
        _remaining_usage(level, month_end).alias("remaining"),
        _realised_usage(level, month_start, month_end).alias("realised"),
        F.datediff("cutoff", "onboarding_mid").alias("days_ramped"),
        F.coalesce(_is_onboarding(), F.lit(False)).alias("is_onboarding"),
    )


def _sum_ignoring_nulls(values: Sequence[Column]) -> Column:
    """Sum columns with SQL ``SUM`` semantics: skip nulls, and return null if all are null."""
    return F.when(F.coalesce(*values).isNotNull(), row_sum(values))


def _compute_quarterly_totals(ramps: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    levels = _quarter_levels(F.col("first_month"))
    month_starts = [F.add_months("quarter_start", offset) for offset in range(3)]
    realised = [
        _realised_usage(level, start, F.last_day(start))
        for level, start in zip(levels, month_starts)
    ]
    totals = {
        "ramp": _sum_ignoring_nulls(levels),
        "realised": _sum_ignoring_nulls(realised),
    }
    return _expand_by_quarter(ramps, calendar).withColumns(totals)


def ramp_by_quarter(ramps: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Compute the ramp, realised usage and previous quarter's peak per deal and quarter."""
    totals = _compute_quarterly_totals(ramps, calendar)
    return totals.select("deal_id", "fq", "ramp", "realised", "previous_peak")


def sum_realised_by_member(
    ramps: DataFrame, members: DataFrame, calendar: FiscalCalendar
) -> DataFrame:
    """Sum the usage realised to date by open deals, per member and quarter."""
    totals = sum_by_member(
        _compute_quarterly_totals(ramps, calendar), members, ["fq"], ["realised"]
    )
    return totals.select("user_id", "fq", "realised")


def compute_monthly_increments(
    ramps: DataFrame, calendar: FiscalCalendar, today: date
) -> DataFrame:
    """Compute the :data:`MONTH_MEASURES` for each deal and month.

    ``incremental`` is the usage above the quarter's baseline. A future quarter's forecast is based
    on the previous quarter, so only this portion of a deal adds to the forecast.
    """
    index = F.col("month_index")
    monthly_df = _with_quarter_baseline(
        _expand_by_month(ramps, calendar), index - index % 3
    )
    increment = _increment_over_baseline(F.col("ramp"), F.col("quarter_baseline"))
    return _with_health_split(monthly_df.withColumn("incremental", increment), today)


def quarterly_increments(
    ramps: DataFrame, calendar: FiscalCalendar, today: date
) -> DataFrame:
    """Compute the :data:`QUARTER_MEASURES` for each deal and quarter.

    The measures equal :func:`compute_monthly_increments` summed over three months, so
    ``previous_peak_3m`` is three times the previous quarter's peak.
    """
    totals = {
        "incremental": _quarter_increment(
            F.col("first_month"), F.col("quarter_baseline")
        ),
        "previous_peak_3m": (or_zero("previous_peak") * 3).cast(MONEY),
    }
    return _with_health_split(
        _expand_by_quarter(ramps, calendar).withColumns(totals), today
    )


def sum_ramp_by_member(
    increments: DataFrame, members: DataFrame, *keys: str
) -> DataFrame:
    """Sum :func:`quarterly_increments` per member, ``keys`` and quarter."""
    return sum_by_member(increments, members, [*keys, "fq"], QUARTER_MEASURES)


def filter_open_quarter_increments(increments: DataFrame, today: date) -> DataFrame:
    """Keep the positive :func:`quarterly_increments` in open quarters (about one row per deal)."""
    return increments.filter(
        (F.col("quarter_end") >= F.lit(today)) & (F.col("incremental") > 0)
    )


def compute_member_monthly_ramp(
    ramps: DataFrame, members: DataFrame, quarters: Quarters
) -> DataFrame:
    """Apply :func:`compute_monthly_increments` for every member responsible for a deal.

    Deals are joined to members before being exploded by month, so the join processes one row for
    every 24 output rows.
    """
    attributed_df = attribute_to_chain(ramps, members, "deal_id")
    monthly_df = compute_monthly_increments(
        attributed_df, quarters.calendar, quarters.today
    )
    return quarters.attach(monthly_df, "quarter_end").select(
        "user_id",
        "deal_id",
        "month_start",
        "fq",
        *MONTH_MEASURES,
        "account_id",
        "is_closed",
        "is_current",
        days_left(F.col("cutoff")).alias("days_left"),
    )


def build_month_pivot_columns(calendar: FiscalCalendar) -> list[Column]:
    """Build one usage level column per month (``m_2026_05``) for :func:`with_levels` output."""
    months = [month for quarter in calendar.quarters for month in quarter.months]
    return [
        or_zero(F.get("levels", index)).alias(f"m_{month.start:%Y_%m}")
        for index, month in enumerate(months)
    ]


def build_quarter_pivot_columns(calendar: FiscalCalendar) -> list[Column]:
    """Build one increment column per quarter (``fy27_q2``) for :func:`with_levels` output."""
    first_months = {
        quarter.identifier: 3 * n for n, quarter in enumerate(calendar.quarters)
    }
    return [
        _quarter_increment(
            first_month, F.greatest(_previous_peak(first_month), "baseline")
        ).alias(name)
        for name, first_month in first_months.items()
    ]


def onboarding_timeline(deals: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Return one row per deal for each month starting between its onboarding and go-live dates."""
    monthly_df = deals.select("*", F.inline(calendar_months(calendar))).filter(
        _is_onboarding()
    )
    return monthly_df.select(
        "deal_id",
        "month_start",
        "fq",
        "deal_name",
        "account_name",
        "owner_name",
        "architect",
        "stage_name",
        "onboarding_date",
        "live_date",
        "monthly_amount",
        coalesce_display_default("health"),
        coalesce_display_default("blocker_count"),
        stage_age().alias("stage_age"),
    )
