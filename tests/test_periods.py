"""Tests for fiscal periods, quarter labels and snapshots."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

import pytest

from quartercast import DEFAULT_SETTINGS, FiscalCalendar
from quartercast.operators import periods
from quartercast.operators.snapshots import get_latest_snapshot
from quartercast.plans import reference_data
from tests.support import TODAY, column, with_sequential_ids


def test_days_left_counts_from_last_usage_date_not_today(spark, sources):
    df = reference_data.quarter_status(spark, sources())
    status = column(df, ("is_closed", "is_current", "days_left"), by="fq")
    assert status["FY27-Q1"] == (True, False, 0)
    assert status["FY27-Q2"] == (False, True, 39)
    assert status["FY27-Q3"] == (False, False, 92)


@pytest.mark.parametrize(
    ("today", "state"),
    [(date(2026, 7, 31), (False, True)), (date(2026, 8, 1), (True, False))],
)
def test_quarter_closes_only_after_its_last_day(spark, sources, today, state):
    df = reference_data.quarter_status(
        spark, sources(), replace(DEFAULT_SETTINGS, today=today)
    )
    assert column(df, ("is_closed", "is_current"), by="fq")["FY27-Q2"] == state


@pytest.mark.parametrize("start_month", [1, 2, 7, 12])
def test_fiscal_periods_match_calendar(spark, start_month):
    calendar = FiscalCalendar(2000, start_month=start_month)
    days = [date(1999, 1, 1) + timedelta(offset) for offset in range(800)]
    df = spark.createDataFrame(list(enumerate(days)), "id long, day date")
    periods_df = periods.map_milestones_to_fiscal_periods(df, ["id"], ["day"], calendar)
    assert column(periods_df, ("fq", "year_start"), by="milestone_date") == {
        day: (
            calendar.quarter_of(day).label,
            calendar.year(calendar.year_of(day)).start,
        )
        for day in days
    }


def test_attach_by_year_and_quarter_drops_rows_outside_calendar(spark):
    year_quarters = [
        (2026, 1),
        (2026, 4),
        (2027, 3),
        (2026, 5),
        (2027, 0),
        (2028, 1),
        (None, 1),
    ]
    df = spark.createDataFrame(year_quarters, "fiscal_year int, fiscal_quarter int")
    result_df = periods.Quarters(FiscalCalendar(2026), TODAY).attach(
        df, *periods.FISCAL_QUARTER
    )
    assert column(result_df, "quarter_end", by=periods.FISCAL_QUARTER) == {
        (2026, 1): date(2025, 4, 30),
        (2026, 4): date(2026, 1, 31),
        (2027, 3): date(2026, 10, 31),
    }


def test_fiscal_months(spark):
    df = periods.fiscal_months(spark, FiscalCalendar(2025))
    months = column(df, ("month_end", "calendar_month", "fq"), by="month_start")
    assert len(months) == 24
    assert months[date(2024, 2, 1)] == (date(2024, 2, 29), 2, "FY25-Q1")
    assert months[date(2026, 1, 1)] == (date(2026, 1, 31), 1, "FY26-Q4")


def test_valid_quarter_labels_round_trip_and_invalid_labels_parse_to_null(
    spark, sources
):
    valid_labels = ("FY07-Q2", "FY'07 Q2", "FY07 Q2", "2007 Q2")
    invalid_labels = (
        "fy07-q2",
        "FY07-Q5",
        "FY07-Q2 ",
        "FY07-Q2\n",
        "FY'07-Q2",
        "1999 Q1",
        "FY٠٧-Q2",
        "",
    )
    quotas = [
        {"quarter_label": label} for label in (*valid_labels, *invalid_labels, None)
    ]
    df = reference_data.normalize_quarters(spark, sources(quotas=quotas))
    assert column(df, ("fq", "source_form", "plain_form", "year_form"), by="label") == {
        **dict.fromkeys(valid_labels, valid_labels),
        **dict.fromkeys(invalid_labels, (None,) * 4),
    }


def test_latest_snapshot_is_relative_to_input_rows(spark):
    old, new = date(2026, 1, 1), date(2026, 2, 1)
    snapshots = [
        {"region": "W", "snapshot_date": old},
        {"region": "E", "snapshot_date": new},
    ]
    df = spark.createDataFrame(with_sequential_ids("id", *snapshots))
    assert get_latest_snapshot(df).filter("region = 'W'").isEmpty()
    assert column(
        get_latest_snapshot(df.filter("region = 'W'")), "snapshot_date", by="id"
    ) == {1: old}
