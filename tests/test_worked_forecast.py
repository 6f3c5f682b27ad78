"""Test ramp, deal warning and forecast reports against hand-calculated values for a small team.

Ann's green deal of 300 a month ramps over 60 days from 15 August: 80 in August and then 300, so it
adds 680 to Q3. Bob's red deal of 100 goes live in July with no ramp period and adds 100 to Q2.
Ann's account has usage of 500 in Q2, which has 39 days left.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from quartercast import DEFAULT_SETTINGS, Viewer
from quartercast.plans import deal_reports, forecast_reports, ramp_reports, refresh
from tests.support import (
    ANN,
    BOB,
    LEAD,
    TEAM,
    column,
    with_sequential_ids,
    write_sources,
)

Q1, Q2, Q3, Q4 = (f"FY27-Q{quarter}" for quarter in (1, 2, 3, 4))
ANNS = {"chain": f"{ANN},{LEAD}"}
BOBS = {"chain": f"{BOB},{LEAD}"}
ANN_VIEWER_SETTINGS = replace(DEFAULT_SETTINGS, viewer=Viewer(ANN))


@pytest.fixture(scope="module")
def team(tmp_path_factory):
    green_deal = {
        "monthly_amount": 300,
        "health": "Green",
        "notes": "2026-06-20 call",
        **ANNS,
    }
    green_deal |= {"onboarding_date": date(2026, 8, 1), "live_date": date(2026, 9, 30)}
    red_deal = {"monthly_amount": 100, "health": "Red", "account_id": 2, **BOBS}
    red_deal |= dict.fromkeys(["onboarding_date", "live_date"], date(2026, 7, 20))
    q1_end = {"quarter_end": date(2026, 4, 30)}
    q2_end = {"quarter_end": date(2026, 7, 31)}
    seller = {"grain": "seller", "user_id": 1, "email": ANN}
    owner = {"owner_id": 1, **ANNS}
    return write_sources(
        tmp_path_factory.mktemp("team"),
        sellers=TEAM,
        accounts=[{"is_interim": True, **owner}],
        deals=with_sequential_ids("deal_id", green_deal, red_deal),
        blockers=[{"deal_id": 1}],
        quotas=[{"fiscal_year": 2027, "fiscal_quarter": 2, "target": 1000, **seller}],
        submissions=[
            {"own_call": 900, "directs": 880, "weighted": 850, **q2_end, **seller},
            {"own_call": 500, "snapshot_date": date(2026, 3, 1), **q1_end, **seller},
            {"own_call": 1100, "snapshot_date": date(2026, 4, 20), **q1_end, **seller},
            {"own_call": 1000, "snapshot_date": date(2026, 5, 2), **q1_end, **seller},
        ],
        model_forecasts=[
            *({"forecast": amount, **q2_end, **ANNS} for amount in (700, 100)),
            {"forecast": 50, "account_id": 2, **q2_end, **BOBS},
            {"forecast": 9999, "date_grain": "Month", **q2_end, **ANNS},
            *[{"forecast": 400, "snapshot_date": date(2026, 4, 10), **q1_end, **ANNS}]
            * 2,
        ],
        usage_quarterly=[
            {"quarter_start": date(2026, 2, 1), "actuals": 1000, **owner},
            {
                "quarter_start": date(2026, 5, 1),
                "actuals": 500,
                "t7d": 10,
                "t28d": 8,
                **owner,
            },
            {"quarter_start": date(2026, 8, 1), **owner},
        ],
    )


def test_ramp_by_quarter(spark, team):
    df = ramp_reports.ramp_by_quarter(spark, team)
    actual = column(df, ("ramp", "realised", "previous_peak"), by=("deal_id", "fq"))
    assert len(actual) == 16 and actual[1, "FY26-Q1"] == (0, 0, None)
    assert [actual[1, fq] for fq in (Q2, Q3, Q4)] == [
        (0, 0, 0),
        (680, 0, 0),
        (900, 0, 300),
    ]


def test_monthly_ramp_is_attributed_to_each_seller_in_chain(spark, team):
    df = ramp_reports.seller_monthly_ramp(spark, team)
    actual = column(
        df, ("ramp_green", "days_left"), by=("user_id", "deal_id", "month_start")
    )
    assert len(actual) == 4 * 24
    assert actual[1, 1, date(2026, 8, 1)] == actual[3, 1, date(2026, 8, 1)] == (80, 92)


def test_ramp_aggregates_by_account_and_seller(spark, team):
    measures = "incremental", "ramp_green", "ramp_red", "previous_peak_3m"
    df = ramp_reports.account_ramp(spark, team)
    by_account = column(df, measures, ("user_id", "account_id", "fq"))
    assert (by_account[3, 1, Q3], by_account[3, 2, Q3]) == (
        (680, 680, 0, 0),
        (0, 0, 0, 300),
    )
    by_seller = column(
        refresh.refresh_ramp_projections(spark, team), measures, ("user_id", "fq")
    )
    expected = [(100, 0, 100, 0), (680, 680, 0, 300), (0, 0, 0, 1200)]
    assert [by_seller[3, fq] for fq in (Q2, Q3, Q4)] == expected


def test_timeline_includes_months_starting_during_onboarding(spark, team):
    months = column(
        ramp_reports.onboarding_timeline(spark, team), "deal_id", by="month_start"
    )
    assert months == {date(2026, 8, 1): 1, date(2026, 9, 1): 1}


def test_fixed_window_risk_returns_first_match_and_warnings_return_all(spark, sources):
    june, july = date(2026, 6, 1), date(2026, 7, 1)
    deals = with_sequential_ids(
        "deal_id",
        {"live_date": june, "onboarding_date": june, "health": "Red"},
        {"live_date": june, "onboarding_date": june, "health": "Yellow", "stage": 5},
        {"live_date": july, "onboarding_date": june, "stage": 4},
    )
    source_dir = sources(deals=deals)
    risks_df = deal_reports.slippage_risk_fixed_window(spark, source_dir)
    assert column(risks_df, ("live_message", "onboarding_message"), by="deal_id") == {
        1: ("Go live < 30 / Not U5", "Onboarding < 30 / Red"),
        2: ("Go live < 30 days / Yellow", "Ok"),
        3: ("Ok", "Ok"),
    }
    warnings = sorted(
        row[:2] for row in deal_reports.deal_warnings(spark, source_dir).collect()
    )
    assert warnings == [(1, 1), (1, 2), (1, 4), (1, 5), (1, 7), (2, 3), (2, 4), (3, 8)]


def test_risk_scorecard_counts_flagged_deal_amount_once(spark, team):
    measures = (
        "deal_count",
        "total_amount",
        "stale_deals",
        "blocked_deals",
        "flagged_amount",
    )
    actual = column(
        deal_reports.seller_risk_scorecard(spark, team), measures, by="user_id"
    )
    assert actual == {
        1: (1, 300, 0, 1, 300),
        2: (1, 100, 1, 0, 100),
        3: (2, 400, 1, 1, 400),
    }


def test_model_forecast_rolls_up_latest_quarterly_rows_by_chain(spark, team):
    df = forecast_reports.seller_model_forecast(spark, team)
    assert column(df, "model", by="user_id") == {1: 800, 2: 50, 3: 850}


def test_call_gaps(spark, team):
    gaps = {
        row[:2]: row[2:] for row in forecast_reports.call_gaps(spark, team).collect()
    }
    assert gaps[1, Q2] == (900, -100, -9.5, 29.5, 10, 88, 50, 100, 20)
    assert set(gaps[3, Q2]) == {None}


def test_forecast_variance_computes_quarterly_deltas_and_run_rate_trends(
    spark, sources
):
    # With 39 days left, the flat forecasts are 500 + 390 and 500 + 312.
    owner = {"owner_id": 1, **ANNS}
    run_rates = {"t7d": 10, "t7d_prev": 8, "t28d": 8, "t28d_prev": 10}
    calls = {"own_call": 900, "directs": 880, "weighted": 850}
    q2_end = {"quarter_end": date(2026, 7, 31)}
    source_dir = sources(
        sellers=TEAM,
        submissions=[
            {"grain": "seller", "user_id": 1, "email": ANN, **calls, **q2_end}
        ],
        model_forecasts=[{"forecast": 800, **q2_end, **ANNS}],
        usage_quarterly=[
            {"quarter_start": date(2026, 2, 1), "actuals": 1000, **owner},
            {"quarter_start": date(2026, 5, 1), "actuals": 500, **run_rates, **owner},
        ],
    )
    rows = forecast_reports.forecast_variance(spark, source_dir).collect()
    by_seller = {
        row.user_id: row for row in rows if row.fq == Q2 and row.account_id is None
    }
    ann, lead = by_seller[1], by_seller[3]
    assert {
        name[6:]: ann[name] for name in ann.asDict() if name.startswith("delta_")
    } == {
        "own_call": -100,
        "best": -90.5,
        "worst": -129.5,
        "flat_t7d": -110,
        "flat_t28d": -188,
        "weighted": -150,
        "model": -200,
        "directs": -120,
    }
    assert (ann.call_minus_directs, ann.own_call_growth, ann.directs_growth) == (
        20,
        -0.1,
        -0.12,
    )
    assert (ann.t7d_change, ann.t28d_change, ann.t7d_growth, ann.t28d_growth) == (
        2,
        -2,
        0.25,
        -0.2,
    )
    assert (lead.delta_own_call, lead.call_minus_directs, lead.own_call_growth) == (
        None,
        None,
        0,
    )


def test_parent_account_bottom_up_forecast_sums_four_components(spark, sources):
    components = {
        "organic_baseline": 1000,
        "model_out_of_plan": 200,
        "plan_adjustment": -30,
    }
    submission = {"grain": "account", "quarter_end": date(2026, 7, 31), "directs": 9999}
    source_dir = sources(
        sellers=TEAM,
        accounts=with_sequential_ids(
            "account_id", *({"parent_account": "P", **chain} for chain in (ANNS, BOBS))
        ),
        quotas=[
            {"grain": "account", "fiscal_year": 2027, "quarter_label": Q3, "target": 5}
        ],
        submissions=[
            *[{"open_in_plan": 4, **components, **submission}] * 2,
            {"account_id": 2, "open_in_plan": 50, **submission},
            {"snapshot_date": date(2026, 6, 1), **components, **submission},
        ],
    )
    df = forecast_reports.parent_account_plans(spark, source_dir)
    expected = {(1, Q2): 2348, (2, Q2): 50, (3, Q2): 2398, (1, Q3): None, (3, Q3): None}
    assert column(df, "directs", by=("user_id", "fq")) == expected


def test_scenario_sweep_scales_baseline_and_deals(spark, team):
    key_columns = "user_id", "fq", "growth_pct", "confidence_pct", "adjustment"
    df = forecast_reports.scenario_sweep(spark, team)
    actual = column(df, ("projection", "gap", "meets_target"), key_columns)
    assert len(actual) == 4 * 30 and actual[1, Q3, 90, 50, 0] == (810 + 306, None, None)
    assert actual[1, Q2, 110, 100, 25000] == (25929, 24929, True)
    assert actual[1, Q2, 105, 100, 0] == (909.5, -90.5, False)


def test_coverage_split_treats_unmatched_account_as_non_interim(spark, team):
    df = forecast_reports.coverage_split(spark, team).filter("user_id = 3")
    actual = column(
        df, ("actuals", "best_deals", "worst_deals"), by=("fq", "is_interim")
    )
    assert len(actual) == 16 and actual[Q3, True] == (0, 612, 612)
    assert (actual[Q2, True], actual[Q2, False]) == ((500, 0, 0), (0, 20, 0))


def test_forecast_accuracy_uses_latest_snapshot_within_quarter(spark, team):
    assert sorted(forecast_reports.forecast_accuracy(spark, team).collect()) == [
        (1, Q1, 1000, 1100, 800, 0.1, -0.2),
        (3, Q1, 1000, None, 800, None, -0.2),
    ]


def test_viewer_reports_read_refreshed_output_without_sources(spark, team, tmp_path):
    output_dir = str(tmp_path)
    refresh.refresh_forecast_summary(spark, team, output_dir=output_dir)
    refresh.refresh_deal_board(spark, team, output_dir=output_dir)

    def run_report(report):
        return report(
            spark, str(tmp_path / "no sources"), ANN_VIEWER_SETTINGS, output_dir
        )

    assert column(
        run_report(forecast_reports.viewer_forecast), ("view_name", "best"), by="fq"
    ) == {
        Q1: ("Individual Forecast", 1000),
        Q2: ("Individual Forecast", 909.5),
        Q3: ("Individual Forecast", 945 + 612),
    }
    waterfall_df = run_report(forecast_reports.gap_waterfall).filter(f"fq = '{Q2}'")
    assert column(waterfall_df, "gap", by="gap_name") == {
        "Gap to Target": -100,
        "Gap to DS": 100,
        "Gap to Worst Case": 29.5,
        "Gap to Best Case": -9.5,
        "Gap to T7D Proj": 10,
        "Gap to WP": 50,
    }
    accounts_df = run_report(forecast_reports.viewer_account_forecast)
    assert column(accounts_df, "worst", by="fq") == {Q1: 1000, Q2: 870.5, Q3: 612}
    parents_df = run_report(forecast_reports.viewer_parent_forecast).filter(
        f"fq = '{Q2}'"
    )
    assert column(parents_df, ("gap_to_flat_t7d", "label_flat_t7d"), by="is_total") == {
        True: (10, "89% | -11% | -$110"),
        False: (None, None),
    }
    assert column(
        run_report(deal_reports.viewer_deal_board), "email", by="deal_id"
    ) == {1: ANN}


@pytest.fixture(scope="module")
def accounts(tmp_path_factory):
    """Write accounts 1-12 for Ann and 13 for Bob. All have usage of 50; most targets are 100."""
    targets = {12: 300, 13: 200, 1: 50}
    owners = {n: {"account_id": n, "owner_id": 1 + n // 13} for n in range(1, 14)}
    territory = {
        "business_unit": "BU1",
        "region_1": "WEST",
        "region_2": "A",
        "region_3": "A1",
    }
    quota = {"grain": "account", "fiscal_year": 2027, "quarter_label": "FY27-Q2"}
    quotas = [{"account_id": n, "target": targets.get(n, 100), **quota} for n in owners]
    quotas += [
        {**quota, "target": 20},
        {**quota, "quarter_label": "FY27-Q2 ", "target": 999},
    ]
    usage = {"quarter_start": date(2026, 5, 1), "actuals": 50}
    return write_sources(
        tmp_path_factory.mktemp("accounts"),
        sellers=TEAM,
        accounts=[
            {"territory": territory if n <= 2 else None, **row}
            for n, row in owners.items()
        ],
        quotas=[*quotas, {**quota, "account_id": 99, "target": 1}],
        usage_quarterly=[usage | row for row in owners.values()],
    )


def test_account_targets_use_max_valid_target_for_direct_owner_only(spark, accounts):
    df = forecast_reports.account_targets(spark, accounts)
    actual = column(df, ("user_id", "fiscal_quarter", "target"), by="account_id")
    assert len(actual) == 13 and (actual[1], actual[13]) == ((1, 2, 50), (2, 2, 200))


def test_top_ten_shortfalls_break_ties_by_lowest_account_id(spark, accounts):
    rows = sorted(forecast_reports.top_shortfall_accounts(spark, accounts).collect())
    top_ids = [
        [row.account_id for row in rows if row.viewer_id == viewer]
        for viewer in (1, 2, 3)
    ]
    assert top_ids == [[12, *range(2, 11)], [13], [12, 13, *range(2, 10)]]
    assert (rows[0].place, rows[0].shortfall) == (1, 250)


def test_rollup_distinguishes_null_region_from_subtotal(spark, accounts):
    df = forecast_reports.territory_forecast_rollup(spark, accounts)
    assert column(
        df, ("account_count", "actuals", "target"), ("rollup_level", "region_2")
    ) == {
        ("region_3", "A"): (2, 100, 150),
        ("region_2", "A"): (2, 100, 150),
        ("region_3", None): (11, 550, 1400),
        ("region_2", None): (11, 550, 1400),
        ("total", None): (13, 650, 1550),
    }


def test_total_can_exceed_input_precision(spark, sources):
    usage = [
        {"quarter_start": date(2026, 5, 1), "actuals": 6 * 10**15, "chain": ANN}
    ] * 20
    df = forecast_reports.seller_actuals(
        spark, sources(sellers=TEAM, usage_quarterly=usage)
    )
    assert df.first().actuals == 1.2e17
