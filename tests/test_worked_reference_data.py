"""Test reference data tables against hand-calculated values."""

from __future__ import annotations

from datetime import date

from quartercast import FiscalCalendar
from quartercast.operators.periods import quarter_list
from quartercast.plans import reference_data
from tests.support import ANN, BOB, CUTOFF, LEAD, TEAM, TODAY, column

EARLIER = date(2026, 5, 1)
WEST = {
    "name": "T1",
    "business_unit": "BU1",
    "region_1": "WEST",
    "region_2": "A",
    "region_3": "A1",
}


def test_cutoffs_are_computed_per_source_and_grain(spark, sources):
    old_snapshot = {"snapshot_date": EARLIER}
    source_dir = sources(
        sellers=[old_snapshot, {"region_1": "EAST"}],
        accounts=[old_snapshot],
        quotas=[{"grain": "seller", **old_snapshot}, {"grain": "account"}],
        submissions=[{"grain": "seller"}, {"grain": "account", **old_snapshot}],
    )
    expected = TODAY, EARLIER, EARLIER, TODAY, EARLIER, None, CUTOFF, None
    assert reference_data.data_cutoffs(spark, source_dir).collect() == [expected]


def test_fiscal_calendar_counts_distinct_in_scope_usage_dates(spark, sources):
    usage = [
        {},
        {},
        {"account_id": 2},
        {"usage_date": date(2026, 6, 1), "region_1": "EAST"},
    ]
    usage += [
        {"usage_date": day}
        for day in (date(2026, 6, 2), date(2026, 2, 28), date(2024, 6, 1))
    ]
    df = reference_data.fiscal_calendar(spark, sources(usage_daily=usage))
    months = column(df, ("days_with_usage", "days_in_month"), by="month_start")
    usage_months = {month: counts for month, counts in months.items() if counts[0]}
    assert len(months) == 24 and usage_months == {
        date(2026, 6, 1): (2, 30),
        date(2026, 2, 1): (1, 28),
    }


def test_reporting_lines_require_exact_email_match_in_chain(spark, sources):
    others = [
        {"user_id": 4, "chain": f"jo{ANN}, {BOB} ,{BOB}"},
        {"user_id": 5, "email": BOB},
    ]
    rows = reference_data.reporting_lines(
        spark, sources(sellers=TEAM + others)
    ).collect()
    expected_pairs = [(1, 1), (2, 2), (2, 4), (3, 1), (3, 2), (3, 3), (5, 2), (5, 4)]
    assert sorted(row[:2] for row in rows) == expected_pairs


def test_directories_list_deduplicated_current_staff_by_kind(spark, sources):
    flags = {"is_valid_sales_user": True, "is_active": False}
    staff = [TEAM[0] | flags] * 2 + [TEAM[1], TEAM[2] | flags | {"staff_kind": "field"}]
    source_dir = sources(
        sellers=[*staff, {"user_id": 9, "snapshot_date": EARLIER, **flags}]
    )
    sales_rows = reference_data.sales_directory(spark, source_dir).collect()
    assert sales_rows == [(ANN, None, f"{ANN},{LEAD}", "BU1", "WEST", None)]
    assert reference_data.field_directory(spark, source_dir).collect() == [(LEAD, LEAD)]


def test_territory_filters_by_original_region_and_directory_by_current(spark, sources):
    moved_out = {"account_id": 1, "territory": WEST, "region_1": "EAST"}
    moved_in = {
        "account_id": 2,
        "territory": WEST | {"region_1": "EAST"},
        "account_name": "Two",
    }
    stale_account = {"account_id": 3, "territory": WEST, "snapshot_date": EARLIER}
    source_dir = sources(accounts=[moved_out, moved_out, moved_in, stale_account])
    assert reference_data.account_territory(spark, source_dir).collect() == [
        (1, *WEST.values())
    ]
    directory_df = reference_data.account_directory(spark, source_dir)
    assert column(directory_df, "account_name", by="account_id") == {2: "Two"}


def test_architects_map_to_account_owners_with_quotas_across_all_snapshots(
    spark, sources
):
    accounts = [{"owner_id": 1, "architect_chain": "x,y"}] * 2 + [{"owner_id": 1}]
    accounts += [{"owner_id": 1, "architect_chain": "z", "snapshot_date": EARLIER}]
    accounts += [{"owner_id": 2, "architect_chain": "w"}]
    quotas = [{"grain": "seller", "user_id": 1, "email": ANN}] * 2
    quotas += [{"grain": "seller", "user_id": 2, "email": BOB, "region_1": "EAST"}]
    df = reference_data.architect_seller_map(
        spark, sources(accounts=accounts, quotas=quotas)
    )
    assert column(df, "email", by="architect_chain") == {"x,y": ANN, "z": ANN}


def test_quarter_list_includes_extra_year_at_max_calendar_length(spark):
    assert quarter_list(spark, FiscalCalendar(2001, years=50)).collect()[-1] == (
        "FY51-Q4",
    )
