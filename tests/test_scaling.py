"""Tests for the query plan properties that let the reports scale to large tables."""

from __future__ import annotations

import contextlib
import io
import re
from functools import cached_property

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast import DEFAULT_SETTINGS
from quartercast.cli import discover_jobs
from quartercast.operators import features
from quartercast.operators.attribution import attribute_to_chain
from quartercast.operators.snapshots import latest_loads
from quartercast.plans.tables import Tables
from quartercast.sources.store import StoredTable
from tests.support import assert_scalable_plan


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture
def plan(spark, data_dir):
    return lambda name: get_query_plan(
        discover_jobs()[name](spark, str(data_dir / "sf0.001"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "deal_triage",
        "hygiene_checks",
        "incremental_ramp",
        "note_freshness",
        "onboarding_timeline",
        "ramp_by_quarter",
        "ramp_month_matrix",
        "ramp_quarter_matrix",
        "ramp_schedule",
    ],
)
def test_per_deal_reports_avoid_joins_and_shuffles(plan, name):
    assert not re.search("Join|Window|hashpartitioning", plan(name))


def test_shared_and_stored_tables_have_scalable_plans(spark, data_dir):
    tables = Tables(spark, str(data_dir / "sf0.001"), DEFAULT_SETTINGS)
    assert_scalable_plan(tables.seller_roster)
    tables.pin_roster()
    for name, attribute in vars(Tables).items():
        if isinstance(attribute, cached_property) and isinstance(
            getattr(tables, name), DataFrame
        ):
            assert_scalable_plan(getattr(tables, name))


@pytest.mark.parametrize("window", ["max(id) OVER ()", "lag(id) OVER (ORDER BY id)"])
def test_plan_check_rejects_unpartitioned_window(spark, window):
    with pytest.raises(AssertionError):
        assert_scalable_plan(spark.range(9).selectExpr(f"{window} AS value"))


def test_forecast_prunes_columns_and_pushes_down_filters(plan):
    plan_text = plan("call_gaps")
    assert "ReadSchema: struct<usage_date:date>" in plan_text
    assert not re.search("notes|description|documents|product_deals|lead_1", plan_text)
    assert re.search(
        r"PushedFilters: .*EqualTo\(region_1,WEST\).*In\(quarter_start", plan_text
    )


def test_older_snapshots_are_pruned_from_a_partitioned_source(
    spark, data_dir, tmp_path
):
    sample_dir = data_dir / "sf0.001"
    roster_job = discover_jobs()["seller_roster"]
    sellers_df = spark.read.parquet(str(sample_dir / "sellers.parquet"))
    sellers_df.write.partitionBy("snapshot_date").parquet(
        str(tmp_path / "sellers.parquet")
    )
    df = roster_job(spark, str(tmp_path))
    assert re.search(
        r"PartitionFilters: .*snapshot_date#\d+ = Subquery", get_query_plan(df)
    )
    assert set(df.collect()) == set(roster_job(spark, str(sample_dir)).collect())


def test_viewer_filter_is_pushed_down(plan):
    assert f"StringContains(chain,{DEFAULT_SETTINGS.viewer.email})" in plan(
        "viewer_blocker_list"
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "name", ["forecast_summary", "parent_account_forecast", "viewer_deal_board"]
)
def test_unbounded_tables_are_not_forced_to_broadcast(plan, name):
    assert "Broadcast" not in plan(name)


def test_usage_is_partially_deduplicated_before_shuffle(spark, data_dir):
    usage_df = Tables(spark, str(data_dir / "sf0.001"), DEFAULT_SETTINGS).sources[
        "usage_daily"
    ]
    assert "row_number(), 1, Partial" in get_query_plan(latest_loads(usage_df))


@pytest.mark.usefixtures("no_broadcast")
def test_skewed_manager_key_is_spread_across_partitions(spark, configure):
    deals_df = spark.range(20_000).withColumn("chain", F.lit("0@example.com"))
    members_df = spark.range(10).selectExpr("id || '@example.com' AS email").distinct()
    configure("spark.sql.adaptive.enabled", "false")
    counts_df = (
        attribute_to_chain(deals_df, members_df, "id")
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 10_000


@pytest.mark.usefixtures("no_broadcast")
def test_aqe_splits_partitions_still_skewed_after_salting(spark, configure):
    configure("spark.sql.shuffle.partitions", "64")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    deals_df = spark.range(50_000, numPartitions=8).withColumn(
        "chain", F.lit("0@example.com")
    )
    members_df = spark.range(10).selectExpr("id || '@example.com' AS email").distinct()
    attributed_df = attribute_to_chain(deals_df, members_df, "id")
    assert len(attributed_df.collect()) == 50_000
    assert "skew=true" in get_query_plan(attributed_df)


def get_operators_from_scan(df) -> list[str]:
    """Return the plan's operator names in data flow order, starting with its first branch."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.mark.usefixtures("no_broadcast")
def test_only_the_last_days_of_a_quarter_are_shuffled(spark, data_dir):
    tables = Tables(spark, str(data_dir / "sf0.001"), DEFAULT_SETTINGS)
    nodes = get_operators_from_scan(tables.quarter_end_run_rate)
    assert nodes.count("Scan") == 1 and nodes.index("WindowGroupLimit") < nodes.index(
        "Exchange"
    )


def test_features_are_filtered_to_viewer_accounts_before_aggregation(spark, data_dir):
    df = discover_jobs()["viewer_feature_adoption"](spark, str(data_dir / "sf0.001"))
    nodes = get_operators_from_scan(df)
    assert nodes.index("BroadcastHashJoin") < nodes.index("HashAggregate")


def test_approvals_are_filtered_to_open_deals_before_aggregation(plan):
    plan_text = plan("approval_summary")
    assert plan_text.index("LeftSemi") < plan_text.index("collect_list")


def test_ramp_refresh_scans_deals_once(spark, data_dir, monkeypatch):
    def spy_replace(table, df, original_replace=StoredTable.replace, **options):
        plans.append(get_query_plan(df))
        original_replace(table, df, **options)

    plans = []
    monkeypatch.setattr(StoredTable, "replace", spy_replace)
    discover_jobs()["refresh_ramp_projections"](spark, str(data_dir / "sf0.001"))
    assert len(plans) == 3 and "deals.parquet" not in "".join(plans)


def test_stacked_forecast_does_not_rescan_sellers(plan):
    assert "sellers.parquet" not in plan("forecast_labels")


@pytest.mark.usefixtures("no_broadcast")
def test_account_name_with_many_parents_is_spread_across_partitions(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.enabled", "false")
    daily_df = spark.range(200).selectExpr("'Acme' AS account_name", "id AS usage_date")
    parents_df = spark.range(100).selectExpr(
        "if(id < 99, 'Acme', '') AS account_name", "id AS parent"
    )
    # Stub out the aggregation so the join output can be counted per partition.
    monkeypatch.setattr(features, "sum_by", lambda df, *_: df)
    counts_df = (
        features._sum_by_parent(daily_df, parents_df, [])
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 200 * 99 and max(partition_sizes) < 100 * 99


def test_reconciliation_shuffles_by_account_without_sorting(plan):
    plan_text = plan("reconcile_usage")
    assert "Sort" not in plan_text and re.search(
        r"hashpartitioning\(account_id#\d+L, \d+\)", plan_text
    )
    assert not re.search(r"hashpartitioning\([^)]*usage_date", plan_text)
