"""Tests for settings and the fiscal calendar."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quartercast import (
    DEFAULT_SETTINGS,
    FiscalCalendar,
    Links,
    Scenario,
    Scope,
    Settings,
    Thresholds,
)
from quartercast.cli import load_settings

SCOPE = {"business_unit": "BU1", "region_1": "WEST"}


def test_fiscal_year_is_labeled_by_end_year():
    calendar = FiscalCalendar(2026)
    assert (calendar.start, calendar.end) == (date(2025, 2, 1), date(2027, 1, 31))
    assert calendar.quarter_of(date(2026, 1, 31)).label == "FY26-Q4"
    assert calendar.quarter_of(date(2026, 2, 1)).label == "FY27-Q1"
    assert calendar.quarter_before(calendar.quarter(2027, 1)).label == "FY26-Q4"


@given(st.dates(date(1950, 1, 1), date(2150, 1, 1)), st.integers(1, 12))
def test_calendar_around_date_contains_date_and_has_no_gaps(day, start_month):
    calendar = FiscalCalendar.around(day, start_month)
    months = [month for quarter in calendar.quarters for month in quarter.months]
    assert len(months) == 24 and months[0].start.month == start_month
    assert all(
        prev.end + timedelta(1) == curr.start for prev, curr in zip(months, months[1:])
    )
    quarter = calendar.quarter_of(day)
    assert quarter in calendar.quarters[4:] and quarter.start <= day <= quarter.end
    assert quarter.fiscal_year == calendar.end.year


def test_scenario_values_are_converted_to_exact_decimals():
    assert Scenario(green=0.1, best_adjustment="2500000").green == Decimal("0.1")


@pytest.mark.parametrize(
    "build",
    [
        lambda: Scope("BU1", ""),
        lambda: Scenario(red=1.5),
        lambda: Scenario(best_growth=-1),
        lambda: Scenario(green="high"),
        lambda: Scenario(best_adjustment=float("nan")),
        lambda: Thresholds(stale_after_days="30"),
        lambda: Links(deal="https://crm.example.com/deals"),
        lambda: FiscalCalendar(2026, start_month=13),
        lambda: FiscalCalendar(2026, years=0),
        lambda: FiscalCalendar("2026"),
        lambda: replace(DEFAULT_SETTINGS, today=datetime(2026, 6, 24)),
        lambda: replace(DEFAULT_SETTINGS, period=""),
        lambda: replace(DEFAULT_SETTINGS, cap_ramps="false"),
        lambda: Settings.from_mapping({"scope": SCOPE}),
        lambda: Settings.from_mapping({"today": date(2026, 6, 24)}),
        lambda: Settings.from_mapping(
            {"today": date(2026, 6, 24), "scope": SCOPE, "typo": 1}
        ),
    ],
)
def test_rejects_invalid_parameters(build):
    with pytest.raises(ValueError):
        build()


def test_default_calendar_is_derived_from_today():
    settings = Settings.from_mapping({"today": date(2030, 2, 1), "scope": SCOPE})
    assert settings.calendar == FiscalCalendar(2030)


def test_example_file_matches_default_settings():
    example_path = Path(__file__).parent.parent / "examples" / "settings.toml"
    assert load_settings(example_path) == DEFAULT_SETTINGS
    assert load_settings(example_path, date(2026, 7, 1)).today == date(2026, 7, 1)
