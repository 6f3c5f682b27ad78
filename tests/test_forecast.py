"""Tests for a small team's forecast against hand-calculated values, and for caption formatting."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from quartercast import DEFAULT_SETTINGS, Scenario
from quartercast.functions.captions import attainment_caption, growth_caption
from quartercast.plans import forecast_reports, refresh
from tests.support import ANN, BOB, LEAD, TEAM, column, write_sources

CLOSED = date(2026, 2, 1)
CURRENT = date(2026, 5, 1)
NEXT = date(2026, 8, 1)
CURRENT_END = date(2026, 7, 31)


@pytest.fixture(scope="module")
def team(tmp_path_factory):
    """Write the source tables for a small sales team.

    Ann has quotas, forecast calls and two deals that go live in July.
    Bob has usage, but none in the current quarter.
    """
    ann_account = {
        "chain": f"{ANN},{LEAD}",
        "owner_id": 1,
        "account_id": 1,
        "parent_account": "P",
    }
    bob_account = {
        "chain": f"{BOB},{LEAD}",
        "owner_id": 2,
        "account_id": 2,
        "parent_account": "All",
    }
    july_dates = {"onboarding_date": date(2026, 7, 1), "live_date": date(2026, 7, 2)}
    quota = {
        "grain": "seller",
        "user_id": 1,
        "email": ANN,
        "fiscal_year": 2027,
        "fiscal_quarter": 2,
    }
    seller_call = {"grain": "seller", "email": ANN, "quarter_end": CURRENT_END}
    monthly_call = {
        "grain": "account",
        "user_id": 1,
        "quarter_end": CURRENT_END,
        "own_call": 10,
    }
    return write_sources(
        tmp_path_factory.mktemp("team"),
        sellers=TEAM,
        accounts=[ann_account, bob_account],
        usage_daily=[{"usage_date": date(2026, 6, 19)}],
        usage_quarterly=[
            {**ann_account, "quarter_start": CLOSED, "actuals": 80_000, "t7d": 800},
            {
                **ann_account,
                "quarter_start": CURRENT,
                "actuals": 50_000,
                "t7d": 1_000,
                "t28d": 900,
            },
            {**ann_account, "quarter_start": NEXT, "t7d": 0},
            {
                **bob_account,
                "quarter_start": date(2025, 11, 1),
                "actuals": 400,
                "t7d": 4,
            },
            {**bob_account, "quarter_start": CLOSED, "actuals": 500, "t7d": 5},
            {**bob_account, "quarter_start": NEXT},
        ],
        deals=[
            {
                **ann_account,
                **july_dates,
                "deal_id": 1,
                "monthly_amount": 2_000,
                "health": "Green",
            },
            {**ann_account, **july_dates, "deal_id": 2, "monthly_amount": 1_000},
        ],
        quotas=[
            {**quota, "target": 100_000},
            {**quota, "target": 90_000},
            {**quota, "target": 70, "fiscal_year": 2026, "fiscal_quarter": 4},
        ],
        submissions=[
            {**seller_call, "own_call": 95_000},
            {**seller_call, "own_call": 76_000, "snapshot_date": date(2026, 6, 17)},
            {**seller_call, "own_call": 1, "snapshot_date": date(2026, 6, 10)},
            {**seller_call, "own_call": 400, "quarter_end": date(2026, 1, 31)},
            *[monthly_call] * 3,
        ],
        model_forecasts=[
            {"chain": ann_account["chain"], "quarter_end": CURRENT_END, "forecast": 50}
        ],
    )


@pytest.fixture(scope="module")
def summary(spark, team):
    rows = forecast_reports.forecast_summary(spark, team).collect()
    return {(row.user_id, row.account_id, row.fq): row for row in rows}


def test_current_quarter_forecast(summary):
    row = summary[1, None, "FY27-Q2"]
    assert (row.days_left, row.baseline, row.previous) == (42, 42_000, 80_000)
    assert (row.flat_t7d, row.flat_t28d) == (92_000, 87_800)
    assert row.best == 50_000 + 44_100 + 1_800 + 100
    assert row.worst == 50_000 + 39_900 + 1_800
    assert row.required_rate == 45_000 / 42
    assert row.label_own_call == "95% | 18.8% | -$5,000"
    assert row.label_best == "96% | 20% | -$4,000"


def test_future_quarter_baseline_uses_previous_quarter_call(summary):
    row = summary[1, None, "FY27-Q3"]
    assert (row.t7d, row.baseline, row.ramp_green) == (1_000, 95_000, 0)
    assert (row.target, row.gap_best, row.label_best) == (None, None, None)
    assert row.own_call_attainment == 0


def test_closed_quarter_without_deals_uses_actuals(summary):
    row = summary[2, None, "FY27-Q1"]
    assert (row.own_call, row.baseline, row.best, row.flat_t7d) == (500, 0, 500, 0)


def test_run_rate_falls_back_to_latest_closed_quarter_when_current_is_missing(summary):
    row = summary[2, None, "FY27-Q3"]
    assert (row.t7d, row.previous) == (5, 500)


def test_manager_has_org_total_and_no_account_rows(summary):
    assert summary[3, None, "FY27-Q1"].actuals == 80_500
    assert {account_id for user_id, account_id, _ in summary if user_id == 3} == {None}


def test_monthly_calls_are_summed_and_quarterly_model_is_counted_once(summary):
    row = summary[1, 1, "FY27-Q2"]
    assert (row.own_call, row.directs, row.model, row.target) == (30, 30, 50, 0)


def test_scenario_is_configurable(spark, team):
    scenario = Scenario(
        green=1, unknown=0, best_growth=1.0001, best_adjustment=2_500_000
    )
    result_df = refresh.refresh_org_forecast(
        spark, team, replace(DEFAULT_SETTINGS, scenario=scenario)
    )
    best_case = column(result_df, "best", by=("user_id", "fq"))
    assert best_case[1, "FY27-Q2"] == 2_594_004.2
    assert best_case[2, "FY27-Q1"] == 2_500_500


def test_total_row_uses_seller_level_values(spark, team):
    result_df = forecast_reports.parent_forecast_totals(spark, team)
    actual = column(
        result_df,
        ("target", "own_call"),
        by=("user_id", "fq", "is_total", "parent_account"),
    )
    assert actual[1, "FY27-Q2", False, "P"] == (None, 30)
    assert actual[1, "FY27-Q2", True, "All"] == (100_000, 95_000)
    assert actual[3, "FY27-Q2", True, "All"] == (None, 30)
    assert {(2, "FY27-Q1", True, "All"), (2, "FY27-Q1", False, "All")} <= actual.keys()


def test_organic_growth_compounds_across_fiscal_years(spark, team):
    result_df = forecast_reports.organic_outlook(spark, team)
    assert column(
        result_df,
        ("quarters_since_closed", "organic_value", "open_projection"),
        by="fq",
    ) == {
        "FY26-Q4": (None, 0, 0),
        "FY27-Q2": (2, pytest.approx(441), 94_100),
    }


def test_call_changes_compares_with_previous_snapshot(spark, team):
    result_df = forecast_reports.call_changes(spark, team)
    assert column(
        result_df, ("previous_call", "call_change", "call_growth"), by="quarter_end"
    ) == {
        CURRENT_END: (76_000, 19_000, 0.25),
        date(2026, 1, 31): (None, None, 0),
    }


def format_half_even(value: Fraction, decimals: int, template: str) -> str:
    """Format a value using Python's half-to-even rounding, which is exact for fractions."""
    rounded = Decimal(round(abs(value) * 10**decimals)).scaleb(-decimals).normalize()
    return ("-" if value < 0 else "") + template.format(rounded)


def test_captions_round_exact_values_half_to_even(spark):
    rng = random.Random(7)
    bases = [
        Decimal(text) for text in ("100", "2000", "-400", "0.03", "7", "98765432109.87")
    ]
    steps = [Decimal(text) for text in ("0.0001", "0.005", "0.05", "1", "12345.65")]
    cases = [(Decimal("49382716.0549"), bases[-1], bases[0])]
    for _ in range(3000):
        target, previous = rng.choices(bases, k=2)
        center = rng.choice([0, target, previous])
        cases.append(
            (center + rng.randint(-30, 30) * rng.choice(steps), target, previous)
        )
    columns = F.col("forecast"), F.col("target"), F.col("previous")
    result_df = spark.createDataFrame(
        cases, "forecast decimal(26,4), target decimal(18,2), previous decimal(18,2)"
    ).select(*columns, attainment_caption(*columns), growth_caption(*columns))
    for *amounts, attainment_text, growth_text in result_df.collect():
        forecast, target, previous = map(Fraction, amounts)
        attainment = format_half_even(100 * forecast / target, 1, "{:f}%")
        growth = 100 * (forecast - previous) / previous
        gap = format_half_even(forecast - target, 1, "${:,f}")
        assert (
            attainment_text
            == f"{attainment} | {format_half_even(growth, 1, '{:f}%')} | {gap}"
        )
        assert growth_text == f"QoQ: {format_half_even(growth, 2, '{:f}%')}, gap: {gap}"
