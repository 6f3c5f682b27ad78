"""Test KPI, growth and load history reports against hand-calculated values."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from quartercast.plans import history_reports, kpi_reports, refresh
from tests.support import (
    ANN,
    BOB,
    CUTOFF,
    TEAM,
    column,
    with_sequential_ids,
    write_sources,
)

FRIDAY = date(2026, 6, 19)


@pytest.fixture(scope="module")
def adoption(tmp_path_factory):
    row = {"parent_account": "P", "fiscal_year": 2027, "quarter_label": "FY'27 Q2"}
    row |= {"t7d": 5, "t28d": 4, "region_2": "A"}
    product_deals = [{"product": "warehouse", "weighted": 30, "deal_count": 2}] * 2
    product_deals += [{"product": "Warehouse", "weighted": 99, "deal_count": 9}]
    live_deal = {"stage": 6, "architect": "Kim", "actual_live_date": date(2026, 5, 1)}
    live_deal |= {"live_fiscal_year": 2027, "live_quarter": "FY'27 Q2"}
    account = {"account_name": "Acme"}
    spend = {
        "assistant_spend_t7d": 70,
        "dashboard_spend_t7d": 7,
        "assistant_spend_t28d": 0.14,
    }
    return write_sources(
        tmp_path_factory.mktemp("adoption"),
        accounts=[{"parent_account": "P", **account}] * 2,
        usage_daily=[
            row,
            row,
            row | {"account_id": 2, "region_2": ""},
            row | {"region_1": "EAST"},
        ],
        usage_quarterly=[
            {"quarter_start": date(2026, 5, 1), "product_deals": product_deals}
        ],
        deals=with_sequential_ids(
            "deal_id",
            {
                "quarterly_amount": 100,
                "is_migration": True,
                "days_live": 60,
                **live_deal,
            },
            {"quarterly_amount": 40, "days_live": 61, **live_deal},
            {"quarterly_amount": 7, "is_migration": True, **live_deal, "stage": 7},
        ),
        feature_daily=[
            {"usage_date": date(2026, 2, 2), "assistant_users_t28d": 3, **account},
            {"usage_date": FRIDAY, "assistant_users_t28d": 6, **spend, **account},
            {"usage_date": FRIDAY, "dashboard_users_t28d": 4, **account},
            {"usage_date": date(2026, 6, 20), "assistant_users_t28d": 99, **account},
            {"usage_date": CUTOFF, "dashboard_users_t28d": 2, **account},
        ],
    )


def test_scoped_usage_preserves_duplicates_and_empty_region(spark, adoption):
    df = kpi_reports.scoped_usage(spark, adoption).select(
        "account_id", "region_2", "t7d"
    )
    assert sorted(df.collect()) == [(1, "A", 5), (1, "A", 5), (2, "", 5)]


def test_product_deal_outlook_returns_nulls_for_account_without_deals(spark, adoption):
    measures = "quarter_name", "warehouse_weighted", "warehouse_deals", "models_deals"
    actual = column(
        kpi_reports.product_deal_outlook(spark, adoption), measures, by="account_id"
    )
    assert actual == {1: ("2027 Q2", 60, 4, 0), 2: (None, None, None, None)}


def test_feature_adoption_aggregates_on_fridays_and_latest_date(spark, adoption):
    measures = "is_latest", "users_t28d", "users_gain", "spend_t7d", "spend_t28d"
    df = kpi_reports.feature_adoption(spark, adoption)
    by_date = {FRIDAY: (False, 10, 7, 11, 0.01), CUTOFF: (True, 2, -1, 0, 0)}
    expected = {
        (region, day): values for region in ("A", "") for day, values in by_date.items()
    }
    assert column(df, measures, by=("region_2", "usage_date")) == expected


def test_live_deals_count_towards_migration_value_and_go_live_velocity(spark, adoption):
    (migration_row,) = kpi_reports.migration_deal_value(spark, adoption).collect()
    assert migration_row[4:] == ("FY27-Q2", 140, 100, None, 0)
    (velocity_row,) = kpi_reports.go_live_velocity(spark, adoption).collect()
    assert velocity_row[2:] == ("Kim", 2027, "FY27-Q2", None, 1, 2, 121)


def test_kpi_refresh_returns_row_counts_and_control_totals(spark, adoption):
    df = refresh.refresh_kpi_reports(spark, adoption)
    assert column(df, ("row_count", "control_total"), by="report") == {
        "scoped_usage": (3, 15),
        "product_adoption": (2, 12),
        "product_deal_outlook": (2, 60),
        "quarter_end_run_rate": (1, 4),
        "feature_adoption": (4, 12),
        "migration_deal_value": (1, 100),
        "evaluation_velocity": (0, 0),
        "go_live_velocity": (1, 121),
        "blocker_register": (0, 0),
    }


@pytest.fixture(scope="module")
def quarters(tmp_path_factory):
    """Write one account's usage: 50, 100, 150 and 300 in FY25-Q2, FY25-Q4, FY26-Q1 and FY26-Q2."""
    starts = date(2024, 5, 1), date(2024, 11, 1), date(2025, 2, 1), date(2025, 5, 1)
    usage = [
        {"quarter_start": day, "actuals": n}
        for day, n in zip(starts, (50, 100, 150, 300))
    ]
    usage[-1] |= {"catalog_amount": 90, "planned_usage": 330}
    accounts = [{"owner_name": "Ann", "size_band": "L"}] * 2
    source_dir = tmp_path_factory.mktemp("growth")
    return write_sources(source_dir, usage_quarterly=usage, accounts=accounts)


def test_year_over_year_and_half_year_growth(spark, quarters):
    rows = kpi_reports.growth_year_over_year(spark, quarters).collect()
    yearly = {row.measure: row[3:] for row in rows}
    assert yearly["total"] == (450, 150, 300, 2, 1, 330)
    assert yearly["catalog"] == (90, None, None, None, 0.25, 330) and len(yearly) == 5
    half_year = {
        row[1]: row[2:]
        for row in kpi_reports.growth_half_year(spark, quarters).collect()
    }
    assert (
        half_year["total"] == (100, 150, 300, 200, 0.5, 1, 1)
        and half_year["catalog"][-1] == 0.375
    )


def test_growth_explorer_compares_selected_measures_and_rejects_unknown_ones(
    spark, quarters
):
    options = {
        "group_by": ["owner_name"],
        "measures": ["total", "plan"],
        "quarters": ["FY26-Q2"],
    }
    df = kpi_reports.growth_explorer(spark, quarters, **options)
    actual = column(
        df, ("current_value", "prior_value", "share"), by=("measure", "comparison")
    )
    assert len(actual) == 6 and actual["plan", "quarter"] == (330, None, 1.1)
    totals = [
        actual["total", comparison]
        for comparison in ("quarter", "year", "year_to_date")
    ]
    assert totals == [(300, 150, 1), (300, 50, 1), (450, 50, 1)]
    with pytest.raises(ValueError, match="measures"):
        kpi_reports.growth_explorer(spark, quarters, measures=["profit"])


def load(usage_date: date, load_date: date, **fields) -> dict:
    return {
        "usage_date": usage_date,
        "loaded_at": datetime.combine(load_date, datetime.max.time()),
        **fields,
    }


def test_backfill_uses_only_each_weeks_loads_and_rerun_keeps_other_weeks(
    spark, sources, tmp_path
):
    week_1 = date(2026, 4, 17)
    week_2 = date(2026, 4, 24)
    week_3 = date(2026, 5, 1)
    usage = [
        load(date(2026, 4, 16), week_1, amount=10, t7d=2, chain=ANN),
        load(date(2026, 4, 16), date(2026, 4, 18), amount=30, t7d=9, chain=BOB),
        load(date(2026, 4, 20), week_2, amount=5, t7d=1, chain=BOB),
        load(date(2026, 4, 20), date(2026, 6, 1), amount=20, chain=BOB),
    ]
    source_dir = sources(sellers=TEAM, usage_daily=usage * 2)
    output_dir = str(tmp_path)
    for first_week, last_week in (week_1, week_2), (week_2, week_3):
        df = history_reports.backfill_run_rate_history(
            spark, source_dir, output_dir=output_dir, first=first_week, last=last_week
        )
    assert sorted(df.collect()) == [
        (1, week_1, "FY27-Q1", date(2026, 4, 16), 14, 10, 2, 38, 0, None),
        (2, week_2, "FY27-Q1", date(2026, 4, 20), 10, 35, 1, 45, 50, -0.1),
    ]


def test_reconciliation_trailing_windows_extend_into_previous_quarter(spark, sources):
    daily = [{"amount": 14}, load(CUTOFF, CUTOFF, amount=99)]
    daily += [{"usage_date": date(2026, 4, day), "amount": 28} for day in (27, 28)]
    daily += [{"account_id": 2, "usage_date": date(2026, 4, 30)}]
    booked = [
        {"quarter_start": date(2026, month, 1), "actuals": 10} for month in (5, 5, 8)
    ]
    booked += [{"account_id": 3, "quarter_start": date(2026, 5, 1)}]
    df = history_reports.reconcile_usage(
        spark, sources(usage_daily=daily, usage_quarterly=booked)
    )
    measures = "found_in", "actuals", "t7d", "t28d_prev", "gap_actuals"
    assert column(df, measures, by=("account_id", "fq")) == {
        (1, "FY27-Q1"): ("daily", 56, 8, 0, None),
        (1, "FY27-Q2"): ("both", 14, 2, 1, 6),
        (2, "FY27-Q1"): ("daily", 0, 0, 0, None),
        (3, "FY27-Q2"): ("booked", 0, 0, 0, None),
    }


def test_fiscal_year_outlook_uses_monthly_call_with_fallback_to_usage(spark, sources):
    usage = {date(2025, 3, 1): 100, date(2026, 3, 1): 30, CUTOFF: 20}
    calls = {date(2026, 3, 1): None, date(2026, 6, 1): 50, date(2027, 1, 1): 70}
    call_rows = [
        {"grain": "account", "month_start": day, "own_call": n}
        for day, n in calls.items()
    ]
    plan = {"quarter_start": date(2026, 2, 1), "planned_usage": 200, "region_3": "A1"}
    source_dir = sources(
        usage_daily=[
            {"usage_date": day, "amount": amount} for day, amount in usage.items()
        ]
        * 2,
        submissions=call_rows,
        usage_quarterly=[plan],
    )
    outlook = history_reports.fiscal_year_outlook(spark, source_dir).collect()
    assert outlook == [("A1", None, 200, 150, 50, 100, 0.75, 0.5)]
