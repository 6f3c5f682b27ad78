"""Tests for open deal reports, blockers, movement flags and deal rules."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date

from pyspark.sql import functions as F

from quartercast import DEFAULT_SETTINGS, Links, Thresholds, Viewer
from quartercast.operators import deals, rules
from quartercast.plans import deal_reports, kpi_reports, refresh
from quartercast.sources.reader import open_sources
from tests.support import ANN, LEAD, TEAM, TODAY, add_rows, column, with_sequential_ids

# These months end -24, 6, 37 and 68 days from TODAY, respectively.
MAY, JUNE, JULY, AUGUST = (date(2026, month, 10) for month in (5, 6, 7, 8))


def run(spark, sources, report, value_cols, *rows, settings=DEFAULT_SETTINGS):
    """Run a report on the given deals and return the selected column values in input order."""
    source = sources(deals=with_sequential_ids("deal_id", *rows))
    values_by_deal = column(report(spark, source, settings), value_cols, by="deal_id")
    return [values_by_deal[deal_id] for deal_id in sorted(values_by_deal)]


def test_open_deals_excludes_ineligible_deals(spark, sources):
    rows = [
        {"stage": 0, "monthly_amount": -5},
        {"stage": 5, "monthly_amount": 5},
        {"stage": 6},
    ]
    rows += [{"stage": None}, {"is_incremental": False}, {"region_1": "EAST"}]
    report = deal_reports.open_deals
    positive_only = replace(DEFAULT_SETTINGS, positive_deals_only=True)
    assert run(spark, sources, report, "stage", *rows) == [0, 5]
    assert run(spark, sources, report, "stage", *rows, settings=positive_only) == [5]


def test_links_use_url_template_and_escape_html(spark, sources):
    settings = replace(
        DEFAULT_SETTINGS, links=Links(deal="https://example.com/{}/view")
    )
    rows = {"deal_name": "R&D <new>"}, {}
    assert run(
        spark, sources, deal_reports.open_deals, "deal_link", *rows, settings=settings
    ) == [
        '<a href="https://example.com/1/view" target="_blank">R&amp;D &lt;new&gt;</a>',
        None,
    ]


def test_stage_age_bucket_boundaries(spark, sources):
    rows = ({"days_in_stage": days} for days in (None, 30, 31, 60, 61, 120, 121))
    buckets = run(spark, sources, deal_reports.deal_countdown, "stage_age", *rows)
    assert buckets == ["0-30 days"] * 2 + ["31-60 days"] * 2 + ["61-120 days"] * 2 + [
        "120+ days"
    ]


def test_compliance_uses_only_first_document_of_each_type(spark, sources):
    linked = {"type": "Eval Doc", "link": "a?b&c"}
    unlinked = {"type": "Eval Doc", "link": None}
    large_deal = {"monthly_amount": 10_000, "eval_path": "Workshop;Guided POC"}
    rows = [
        {"documents": [None, linked]},
        {"documents": [unlinked, linked]},
        large_deal,
    ]
    rows += [{**large_deal, "stage": 5}, {**large_deal, "monthly_amount": 9_999.99}]
    assert run(spark, sources, deal_reports.document_compliance, "eval_doc", *rows) == [
        '<a href="a?b&c" target="_blank">Eval Doc</a>',
        "Unknown",
        "Required",
        "Not Required",
        "Not Required",
    ]


def test_slippage_allows_thirty_days_per_stage(spark, sources):
    rows = [
        {"stage": 3, "live_date": JULY, "stage_name": "U3"},
        {"stage": 4, "live_date": JULY},
        {"stage": 5, "live_date": JUNE, "stage_name": "U5", "health": "green"},
        {"stage": 5, "live_date": JUNE},
        {"stage": 1, "live_date": MAY},
        {"stage": 1, "live_date": AUGUST},
    ]
    assert run(
        spark,
        sources,
        deal_reports.slippage_risk,
        ("live_at_risk", "live_message"),
        *rows,
    ) == [
        (True, "Go live in 37 days from stage U3"),
        (False, "Ok"),
        (True, "Go live in 6 days from stage U5 (green)"),
        (False, "Ok"),
        (False, "Ok"),
        (True, None),
    ]


def test_hygiene_reports_all_violations_and_triage_reports_first(spark, sources):
    overdue = {"live_date": MAY, "onboarding_date": MAY}
    valid = {"health": "Green"}
    assert run(
        spark, sources, deal_reports.hygiene_checks, "hygiene_rules", overdue, valid
    ) == [
        "Health status not defined; Go live date in the past; Past Onboarding date / not U5",
        "",
    ]
    assert run(
        spark,
        sources,
        deal_reports.deal_triage,
        ("category", "message"),
        overdue,
        valid,
    ) == [
        ("Hygiene", "Go live date in the past"),
        (None, None),
    ]


def test_triage_horizon_is_configurable(spark, sources):
    deal = {"stage": 5, "health": "Green", "live_date": AUGUST}
    settings = replace(DEFAULT_SETTINGS, thresholds=Thresholds(triage_horizon_days=90))
    assert run(spark, sources, deal_reports.deal_triage, "message", deal) == [None]
    actual = run(
        spark, sources, deal_reports.deal_triage, "message", deal, settings=settings
    )
    assert actual == ["Go live < 90 / U5"]


def test_match_rules_supports_custom_rules(spark, sources):
    source = sources(
        deals=with_sequential_ids("deal_id", {"live_date": AUGUST}, {"partner": "P"})
    )
    countdown_df = deals.with_countdown(open_sources(spark, source)["deals"], TODAY)
    custom_rules = [
        rules.Rule("No partner", "partner IS NULL"),
        rules.Rule("Far off", "days_to_live > 60"),
    ]
    actual = column(
        rules.match_rules(countdown_df, custom_rules),
        "message",
        by=("deal_id", "rule_number"),
    )
    assert actual == {(1, 1): "No partner", (1, 2): "Far off"}


def test_any_regression_is_labeled_negative_change(spark, sources):
    latest = {
        "stage_latest": 3,
        "amount_latest": 100,
        "live_quarter": "Q",
        "live_date_latest": JULY,
    }
    mixed = {**latest, "stage_prior": 2, "live_date_prior": JUNE, "amount_prior": 97.01}
    undated = {**mixed, "live_date_latest": None}
    changes = with_sequential_ids(
        "deal_id", mixed, latest, undated, {**mixed, "stage_latest": 2}
    )
    current_deals = with_sequential_ids(
        "deal_id", *[{"quarterly_amount": 100, "live_quarter": "Q"}] * 4
    )
    result_df = deal_reports.movement_flags(
        spark, sources(deals=current_deals, deal_changes=changes * 2)
    )
    increase_text = "Increased by $2 per quarter"
    assert column(
        result_df, ("change_label", "date_text", "amount_text"), by="deal_id"
    ) == {
        1: ("Negative change", "Pushed back by 30 days from 2026-06-10", increase_text),
        2: ("Positive change", "New in pipeline", "New in pipeline"),
        3: ("Negative change", "No target date change", increase_text),
        4: ("No change", "No target date change", "No amount change"),
    }


def test_blocker_is_counted_once_per_idea(spark, sources):
    untyped = {"deal_id": 1, "comment": "a<b", "ideas": [{"name": "z"}, {"name": "Y"}]}
    empty_friction = {
        "deal_id": 1,
        "blocker_type": "Friction",
        "comment": "",
        "ideas": [],
    }
    source = sources(
        blockers=with_sequential_ids("blocker_id", untyped, empty_friction, untyped),
        deals=[{"deal_id": 1, "monthly_amount": 7}],
    )
    summary = deal_reports.blocker_summary(spark, source)
    assert [tuple(row) for row in summary.collect()] == [
        (1, 4, 1, "Y - a&lt;b. z - a&lt;b")
    ]
    register = kpi_reports.blocker_register(spark, source)
    amounts = sorted(
        (row.blocked_amount, row.friction_amount) for row in register.collect()
    )
    assert amounts == [(0, 0)] * 4 + [(0, 7)]


def test_sort_spreads_duplicate_blockers_across_partitions(spark, sources, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates = [
        {"blocker_id": 1, "deal_id": 1, "chain": DEFAULT_SETTINGS.viewer.email}
    ] * 50
    source = sources(blockers=duplicates, deals=[{"deal_id": 1}])
    for _ in range(3):
        add_rows(source, "blockers", duplicates)
    blockers_df = deal_reports.viewer_blocker_list(spark, source)
    partition_sizes = Counter(blockers_df.select(F.spark_partition_id()).collect())
    assert partition_sizes.total() == 200 and max(partition_sizes.values()) <= 100


def test_blocker_list_is_sorted_and_empty_viewer_disables_filter(spark, sources):
    rows = [("b", ANN), (None, ANN), ("B", f" {ANN} ,"), ("a", f"jo{ANN}"), ("c", None)]
    blockers = [
        {"deal_id": 1, "account_name": name, "chain": chain} for name, chain in rows
    ]
    source = sources(
        blockers=with_sequential_ids("blocker_id", *blockers), deals=[{"deal_id": 1}]
    )

    def get_visible_accounts(viewer_email):
        settings = replace(DEFAULT_SETTINGS, viewer=Viewer(viewer_email))
        blockers_df = deal_reports.viewer_blocker_list(spark, source, settings)
        return [row.account_name for row in blockers_df.collect()]

    assert get_visible_accounts(ANN) == [None, "B", "b"]
    assert get_visible_accounts("") == [None, "B", "a", "b", "c"]


def test_approval_digest_keeps_duplicates_and_drops_incomplete_entries(spark, sources):
    request = {
        "request_id": 9,
        "request_name": "N",
        "request_type": "T",
        "owner_name": "",
    }
    approvals = [{**request, "deal_id": 1, "status": "S"}] * 2 + [
        {**request, "deal_id": 2}
    ]
    source = sources(
        approvals=approvals, deals=with_sequential_ids("deal_id", {}, {}, {})
    )
    entry = '<a href="https://crm.example.com/requests/9">N</a>: T -  (S)'
    digests = column(
        deal_reports.approval_summary(spark, source), "approval_digest", by="deal_id"
    )
    assert digests == {1: f"{entry}. {entry}", 2: ""}


def test_deal_board_deduplicates_by_email_and_applies_rules_to_raw_health(
    spark, sources
):
    source = sources(
        sellers=[*TEAM, {"user_id": 0, "email": LEAD}],
        deals=[{"deal_id": 1, "chain": f"{ANN},{LEAD}", "migration_source": " "}],
    )
    columns = (
        "user_id",
        "health",
        "hygiene_rules",
        "migration_source",
        "approval_digest",
    )
    deal_values = ("Unknown", "Health status not defined", "N/A", "N/A")
    board = refresh.refresh_deal_board(spark, source)
    assert column(board, columns, by="email") == {
        ANN: (1, *deal_values),
        LEAD: (0, *deal_values),
    }
    unfiltered_board = deal_reports.viewer_deal_board(
        spark, source, replace(DEFAULT_SETTINGS, viewer=Viewer())
    )
    assert column(unfiltered_board, "user_id", by="deal_id") == {1: 0}
