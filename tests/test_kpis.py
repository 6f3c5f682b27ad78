"""Tests for adoption, growth and velocity KPIs, and the accuracy of approximate aggregates."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from dataclasses import replace
from datetime import date, timedelta

from quartercast import DEFAULT_SETTINGS, Viewer
from quartercast.plans import kpi_reports
from tests.support import ANN, BOB, CUTOFF, LEAD, TEAM, column, with_sequential_ids

FRIDAY = date(2026, 6, 19)


def test_activation_requires_two_windows_above_threshold(spark, sources):
    window_sums = {
        "both": (5000.01, 6000),
        "one": (5000, 6000),
        "unknown": (None, 6000),
        "no": (None, 1),
    }
    base_row = {
        "fiscal_year": 2027,
        "t7d": 800,
        "usage_date": FRIDAY,
        "warehouse_t7d": 1,
    }
    usage = [
        {
            **base_row,
            "parent_account": name,
            "gateway_t28d_sum": current,
            "gateway_t28d_sum_prev": prior,
        }
        for name, (current, prior) in window_sums.items()
    ]
    unsampled_row = {**base_row, "usage_date": FRIDAY + timedelta(1)}
    source = sources(
        usage_daily=with_sequential_ids(
            "account_id", *usage, unsampled_row, {"region_1": "EAST"}
        )
    )
    result_df = kpi_reports.product_adoption(spark, source)
    assert column(
        result_df, ("gateway_activated", "warehouse_t7d_pct"), by="parent_account"
    ) == {
        "both": (True, 0.13),
        "one": (False, 0.13),
        "unknown": (None, 0.13),
        "no": (False, 0.13),
    }


def test_quarter_end_run_rate_averages_last_day_values(spark, sources):
    base_row = {"fiscal_year": 2027, "quarter_label": "FY'27 Q2"}
    usage = with_sequential_ids(
        "account_id",
        {**base_row, "t28d": 1.00},
        {**base_row, "t28d": 1.01, "quarter_label": "FY27-Q2"},
        {**base_row, "t28d": None},
        {**base_row, "t28d": 50, "chain": ANN},
        {**base_row, "t28d": 70, "usage_date": FRIDAY, "quarter_label": "FY27 Q2"},
    )
    result_df = kpi_reports.quarter_end_run_rate(spark, sources(usage_daily=usage))
    assert column(result_df, ("usage_date", "chain", "t28d"), by="fq") == {
        "FY27-Q2": (CUTOFF, None, 1.01)
    }


def test_viewer_sees_spend_only_for_parent_accounts_in_their_region(spark, sources):
    days = [date(2026, 2, 2) + timedelta(offset) for offset in range(13) if offset != 6]
    features = [
        {"account_name": "N", "usage_date": day}
        | {"dashboard_users_t28d": day.day, "dashboard_spend_t7d": day.day}
        for day in days
    ]
    source = sources(
        feature_daily=features,
        accounts=with_sequential_ids(
            "account_id", *({"account_name": "N", "parent_account": p} for p in "ABC")
        ),
        usage_daily=with_sequential_ids(
            "account_id",
            {"parent_account": "B", "chain": ANN, "region_2": "home"},
            {"parent_account": "A", "chain": ANN, "region_2": "away"},
            {"parent_account": "C", "chain": BOB, "region_2": "home"},
        ),
    )
    settings = replace(DEFAULT_SETTINGS, viewer=Viewer(ANN, "home"))
    result_df = kpi_reports.viewer_feature_adoption(
        spark, source, settings, feature="dashboard"
    )
    actual = [
        (r.usage_date.day, r.parent_account, r.users_gain, r.spend_t7d_prev)
        for r in result_df.collect()
    ]
    assert actual == [
        (6, "A", 4, None),
        (6, "B", 4, None),
        (13, "A", 11, None),
        (13, "B", 11, 5),
        (14, "A", 12, None),
        (14, "B", 12, 6),
    ]


def test_growth_compares_selected_quarter_with_previous_quarter(spark, sources):
    prior = {"quarter_start": date(2025, 11, 1), "actuals": 80, "planned_usage": 1}
    current = {"quarter_start": date(2026, 2, 1), "actuals": 100, "planned_usage": 2}
    usage = [prior, {**current, "catalog_amount": 40}]
    result_df = kpi_reports.growth_quarter_over_quarter(
        spark, sources(usage_quarterly=usage), fiscal_year=2027, fiscal_quarter=1
    )
    actual = column(result_df, ("increment", "growth", "share", "target"), by="measure")
    assert actual["total"] == (20, 0.25, 1, 2)
    assert actual["catalog"] == (None, None, 0.5, 2)


def test_velocity_is_null_when_no_deal_qualifies(spark, sources):
    confirmed = {"stage": 7, "confirming_date": date(2026, 1, 9)}
    deals = with_sequential_ids(
        "deal_id",
        {**confirmed, "architect": "A", "days_evaluating": 60},
        {**confirmed, "architect": "A", "days_evaluating": 61},
        {
            **confirmed,
            "architect": "B",
            "days_evaluating": 0,
            "days_evaluating_all_time": 0,
        },
    )
    result_df = kpi_reports.evaluation_velocity(spark, sources(deals=deals))
    measures = ("fq", "skipped_count", "fast_count", "timed_count", "days_sum")
    assert column(result_df, measures, by="architect") == {
        "A": ("FY26-Q4", None, 1, 2, 121),
        "B": ("FY26-Q4", 1, None, None, None),
    }


def test_account_estimates_are_close_to_exact_counts(spark, sources):
    def make_usage_row(account_id, owner, usage_date, **rates):
        return {
            "account_id": account_id,
            "chain": f"{owner},{LEAD}",
            "usage_date": usage_date,
            **rates,
        }

    usage = [
        make_usage_row(account_id, ANN, FRIDAY, t7d=1, gateway_t7d=0)
        for account_id in range(40_000)
    ]
    usage += [
        make_usage_row(account_id, BOB, CUTOFF, t7d=1)
        for account_id in range(39_000, 42_000)
    ] * 2
    usage += [make_usage_row(-1, BOB, CUTOFF, t7d=0, database_t7d=1)]
    result_df = kpi_reports.approx_consuming_accounts(
        spark, sources(sellers=TEAM, usage_daily=usage)
    )
    estimates = column(result_df, "account_estimate", by=("user_id", "product"))
    exact_counts = {(1, "any"): 40_000, (2, "any"): 3_000, (3, "any"): 42_000}
    exact_counts |= {(2, "database"): 1, (3, "database"): 1}
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= 0.05 * count
        for key, count in exact_counts.items()
    )


def test_duration_quantiles_are_within_rank_tolerance(spark, sources):
    rng = random.Random(11)
    durations = {
        size: sorted(rng.randint(1, 10**6) for _ in range(size))
        for size in (1, 7, 30_000)
    }
    deals = [
        {"product": str(size), "days_scoping": days, "days_validating": 0}
        for size, values in durations.items()
        for days in values
    ]
    rng.shuffle(deals)
    result_df = kpi_reports.approx_stage_durations(
        spark, sources(deals=with_sequential_ids("deal_id", *deals))
    )
    estimates = column(result_df, ("p50", "p90"), by="deal_count")
    assert estimates.keys() == durations.keys()
    for size, values in durations.items():
        for quantile, estimate in zip((0.5, 0.9), estimates[size]):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.01 * size + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )
