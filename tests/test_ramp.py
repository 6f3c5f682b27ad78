"""Tests for ramp projections of open deals."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from quartercast import DEFAULT_SETTINGS
from quartercast.operators import ramp
from quartercast.plans import ramp_reports
from tests.support import assert_matches_statement, column, with_sequential_ids


def deal(amount, onboarding_date, live_date, **overrides):
    dates = {"onboarding_date": onboarding_date, "live_date": live_date}
    return {"deal_id": 1, "monthly_amount": amount, **dates, **overrides}


def get_monthly_values_2026(df, columns, months):
    values_by_month = column(df, columns, by="month_start")
    return [values_by_month[date(2026, month, 1)] for month in months]


def test_ramp_matches_hand_calculated_values(spark, sources):
    source = sources(
        deals=[deal(9000, date(2026, 3, 10), date(2026, 9, 6), health="Green")],
        usage_daily=[{"usage_date": date(2026, 6, 19)}],
    )
    schedule_df = ramp_reports.ramp_schedule(spark, source)
    assert get_monthly_values_2026(
        schedule_df, ("ramp", "remaining", "realised"), range(2, 11)
    ) == [
        (0, 0, 0),
        (800, 0, 800),
        (2300, 0, 2300),
        (3850, 0, 3850),
        (5350, 550, 4800),
        (6900, 2100, 0),
        (8450, 3650, 0),
        (9000, 4200, 0),
        (9000, 4200, 0),
    ]
    incremental_df = ramp_reports.incremental_ramp(spark, source)
    assert get_monthly_values_2026(
        incremental_df, ("quarter_baseline", "ramp_green"), range(5, 12)
    ) == [
        (4800, 0),
        (4800, 550),
        (4800, 2100),
        (6900, 1550),
        (6900, 2100),
        (6900, 2100),
        (9000, 0),
    ]


@pytest.mark.parametrize(
    ("amount", "onboarding", "live", "levels", "capped"),
    [
        (100, date(2026, 1, 31), date(2026, 2, 1), [1600, 100, 100], [100, 100, 100]),
        (
            -100,
            date(2026, 1, 31),
            date(2026, 2, 1),
            [-1600, -100, -100],
            [-100, -100, -100],
        ),
        (100, date(2026, 2, 3), date(2026, 2, 3), [0, 100, 100], [0, 100, 100]),
        (100, date(2026, 3, 3), date(2026, 1, 3), [0, 0, 100], [0, 0, 100]),
        (100, None, date(2026, 3, 3), [None, None, 100], [None, None, 100]),
        (100, date(2026, 2, 3), None, [0, None, None], [0, None, None]),
        (-5, date(2026, 1, 1), date(2026, 2, 2), [-3, -5, -5], [-3, -5, -5]),
    ],
    ids=[
        "overshoot",
        "credit",
        "same day",
        "reversed",
        "no start",
        "no end",
        "exact half",
    ],
)
def test_ramp_date_edge_cases(spark, sources, amount, onboarding, live, levels, capped):
    source = sources(deals=[deal(amount, onboarding, live)])
    for cap_ramps, expected in ((False, levels), (True, capped)):
        settings = replace(DEFAULT_SETTINGS, cap_ramps=cap_ramps)
        schedule_df = ramp_reports.ramp_schedule(spark, source, settings)
        assert get_monthly_values_2026(schedule_df, "ramp", (1, 2, 3)) == expected


def test_ramp_invariants_hold_for_random_deals(spark, sources):
    rng = random.Random(5)

    def make_random_deal():
        start = date(2024, 10, 1) + timedelta(rng.randrange(1000))
        return {
            "monthly_amount": rng.randrange(-(10**4), 10**6) / 100,
            "onboarding_date": rng.choice([start] * 9 + [None]),
            "live_date": start + timedelta(rng.randrange(-20, 300)),
            "health": rng.choice(["Green", "Yellow", "Red", "Unknown", None]),
        }

    source = sources(
        deals=with_sequential_ids("deal_id", *(make_random_deal() for _ in range(500)))
    )
    monthly_df = ramp_reports.incremental_ramp(spark, source)
    assert_matches_statement(monthly_df, "incremental_ramp", source)

    health_total = sum(F.col(name) for name in ramp.HEALTH_COLUMNS)
    expected = F.when(F.col("fq") >= "FY27-Q2", F.col("incremental")).otherwise(0)
    assert monthly_df.filter(
        (health_total != expected) | (F.col("incremental") < 0)
    ).isEmpty()

    matrix_reports = {
        "ramp": ramp_reports.ramp_month_matrix,
        "incremental": ramp_reports.ramp_quarter_matrix,
    }
    for measure, report in matrix_reports.items():
        matrix_total = sum(sum(row[1:]) for row in report(spark, source).collect())
        assert matrix_total == pytest.approx(
            monthly_df.select(F.sum(measure)).first()[0], abs=1e-3
        )
