"""Compare each report with its reference SQL statement and check that its query plan scales."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date

import pytest

from quartercast import DEFAULT_SETTINGS, statements
from quartercast.cli import discover_jobs
from tests.rough_data import write_dirty_sources
from tests.support import assert_scalable_plan, assert_matches_statement

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in statements.names()]


@pytest.fixture(scope="module")
def rough_dir(data_dir, tmp_path_factory):
    return write_dirty_sources(
        data_dir / "sf0.01", tmp_path_factory.mktemp("rough"), seed=1
    )


def test_only_approximate_model_and_file_stats_jobs_lack_reference_sql():
    assert JOBS.keys() - set(JOBS_WITH_SQL) == {
        "approx_consuming_accounts",
        "approx_stage_durations",
        "deal_win_model",
        "recluster_usage",
        "usage_forecast_model",
        "usage_outlook",
        "win_weighted_ramp",
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, rough_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(name):
        df = JOBS[name](spark, rough_dir)
        assert_matches_statement(df, name, rough_dir)
        assert_scalable_plan(df)

    items = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    selected_jobs = [item.callspec.params["name"] for item in items]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_report_matches_reference_sql(comparisons, name):
    comparisons[name].result()


# From these dates, month ends are exactly 0 and 31, -1 and 30, and 29 and 60 days ahead.
@pytest.mark.parametrize(
    "today", [date(2026, 6, 30), date(2026, 7, 1), date(2026, 7, 2)], ids=str
)
@pytest.mark.parametrize(
    "name",
    [
        "deal_countdown",
        "deal_triage",
        "deal_warnings",
        "hygiene_checks",
        "slippage_risk",
        "slippage_risk_fixed_window",
    ],
)
def test_rules_match_reference_sql_on_boundary_dates(spark, rough_dir, name, today):
    df = JOBS[name](spark, rough_dir, replace(DEFAULT_SETTINGS, today=today))
    assert_matches_statement(df, name, rough_dir, today)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "name",
    [
        "account_families",
        "deal_attribution_by_substring",
        "feature_adoption",
        "forecast_summary",
        "quarter_end_run_rate",
        "reporting_lines",
        "validate_inputs",
        "viewer_deal_board",
        "viewer_feature_adoption",
    ],
)
def test_salted_joins_match_reference_sql(spark, data_dir, name):
    source = str(data_dir / "sf0.001")
    assert_matches_statement(JOBS[name](spark, source), name, source)


@pytest.mark.parametrize(
    "name",
    [
        "account_families",
        "chain_audit",
        "data_cutoffs",
        "merge_usage_loads",
        "ramp_backtest",
        "refresh_all_reports",
        "refresh_snapshot_history",
        "stream_deal_movement",
        "stream_live_run_rate",
        "stream_product_activation",
        "stream_seller_weekly_usage",
        "stream_usage_drop_alerts",
        "usage_retention_cohorts",
        "validate_inputs",
    ],
)
def test_empty_sources(spark, sources, name):
    source = sources(usage_daily=[])
    assert_matches_statement(JOBS[name](spark, source), name, source)
