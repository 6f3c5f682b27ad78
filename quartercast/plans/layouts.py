"""Jobs that cluster and bucket large tables to speed up downstream queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.functions.money import or_zero, zero_fill_exprs
from quartercast.operators import clustering
from quartercast.operators.relational import estimate_uncompressed_bytes
from quartercast.operators.snapshots import (
    latest_loads,
    get_latest_snapshot,
    deduplicate_skewed_accounts,
)
from quartercast.plans.refresh import FORECAST_SOURCES
from quartercast.plans.tables import Tables, cast_decimals_to_double
from quartercast.settings import DEFAULT_SETTINGS, Settings
from quartercast.sources import catalog
from quartercast.sources.scratch import removing_steps
from quartercast.sources.store import TableStore


def recluster_usage(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    cluster_by: Sequence[str] = ("account_id", "usage_date"),
    files: int | None = None,
) -> DataFrame:
    """Z-order daily usage so that a filter on any single clustering column skips most files.

    Overwrites ``clustered_usage`` with all source rows, including duplicates and restatements.
    Returns a data-skipping report for each value of each clustering column, measured on the
    written files.
    """
    usage = Tables(spark, source_dir, settings).sources["usage_daily"]
    table = TableStore(spark, output_dir).table("clustered_usage")
    table.replace(clustering.repartition_by_z_order(usage, cluster_by, files))
    total = or_zero(F.sum("amount")).alias("total")
    report = clustering.build_data_skipping_report(table.read(), cluster_by, total)
    return cast_decimals_to_double(report.withColumnRenamed("total", "amount"))


def publish_catalog_tables(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    namespace: str = "quartercast",
    buckets: int | None = None,
) -> DataFrame:
    """Publish current usage, accounts and forecasts as catalog tables that join without a shuffle.

    Overwrites ``current_usage``, ``current_accounts`` and ``account_forecast`` in ``namespace``,
    with data files under ``output_dir``. All are bucketed identically by account. The default
    bucket count depends on the uncompressed size of daily usage, since one task sorts each bucket.

    Returns each current account's usage and this quarter's best and worst case, joining the
    published tables as a SQL user would.
    """
    tables = Tables(spark, source_dir, settings)
    tables.sources.check([*FORECAST_SOURCES, "accounts"])
    usage = deduplicate_skewed_accounts(tables.sources["usage_daily"])
    buckets = buckets or catalog.compute_bucket_count(
        estimate_uncompressed_bytes(usage)
    )
    with removing_steps():
        tables.pin_cutoff()
        tables.pin_roster()
        catalog_tables = {
            # Repartition by the bucket key first so the daily rows are shuffled only once.
            "current_usage": latest_loads(usage.repartition(buckets, "account_id")),
            "current_accounts": get_latest_snapshot(
                tables.sources["accounts"]
            ).distinct(),
            "account_forecast": tables.account_forecast,
        }
        catalog.publish_bucketed(
            catalog_tables,
            namespace,
            TableStore(spark, output_dir).folder / "_catalog",
            "account_id",
            buckets,
            then_by={"current_usage": ["usage_date"], "account_forecast": ["fq"]},
        )

    daily_usage, accounts, forecast = (
        spark.table(f"`{namespace}`.{name}") for name in catalog_tables
    )
    usage_totals = daily_usage.groupBy("account_id").agg(
        F.count("*").alias("usage_days"),
        F.max("usage_date").alias("last_date"),
        F.sum("amount").alias("amount"),
    )
    is_current_quarter = (
        F.col("fq") == settings.calendar.quarter_of(settings.today).label
    )
    scenario_aggs = (
        F.sum(F.when(is_current_quarter, F.col(name))).alias(name)
        for name in ("best", "worst")
    )
    forecast_totals = forecast.groupBy("account_id").agg(
        F.count("*").alias("forecast_rows"), *scenario_aggs
    )
    return cast_decimals_to_double(
        accounts.select("account_id", "account_name", "owner_id")
        .join(usage_totals, "account_id", "left")
        .join(forecast_totals, "account_id", "left")
        .withColumns(zero_fill_exprs(["usage_days", "forecast_rows"]))
    )
