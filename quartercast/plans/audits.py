"""Data quality checks for source issues that would silently distort the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quartercast.operators import graphs, quality
from quartercast.plans.tables import Tables
from quartercast.session import run_concurrently
from quartercast.settings import DEFAULT_SETTINGS, Settings
from quartercast.sources.scratch import removing_steps, materialize_with_cleanup
from quartercast.sources.store import TableStore


def validate_inputs(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the source rows that violate each data quality rule and quarantine them for correction.

    Invalid rows are copied to a ``quarantine_<source>`` table per source. Sources are not modified.
    """
    tables = Tables(spark, source_dir, settings)
    sources = tables.sources
    sources.check(["sellers", "accounts", *quality.RULES])
    store = TableStore(spark, output_dir)
    accounts_df = sources["accounts"]
    members_df = tables.members
    checks = {
        "deals": lambda df: quality.find_invalid_deals(
            df, accounts_df, members_df, settings.scope
        ),
        "blockers": lambda df: quality.find_orphaned_blockers(df, sources["deals"]),
        "usage_daily": lambda df: quality.find_duplicate_key_rows(
            df, "account_id", "usage_date"
        ),
        "usage_quarterly": lambda df: quality.find_duplicate_key_rows(
            df, "account_id", "quarter_start"
        ),
        "feature_daily": lambda df: quality.find_unmapped_features(df, accounts_df),
    }

    def quarantine_invalid_rows(source: str) -> DataFrame:
        quarantine_table = store.table(f"quarantine_{source}")
        quarantine_table.replace(checks[source](sources[source]))
        return quality.count_rule_violations(
            source, sources[source], quarantine_table.read()
        )

    with removing_steps():
        return reduce(
            DataFrame.union,
            run_concurrently(spark, quarantine_invalid_rows, list(checks)),
        )


def chain_audit(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find stored management chains, used by every roll-up, that conflict with the manager links."""
    sellers_df = Tables(spark, source_dir, settings).sources["sellers"]
    return materialize_with_cleanup(lambda: graphs.chain_audit(sellers_df))


def account_families(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find groups of parent accounts in which usage keyed by account name is double-counted."""
    name_parents_df = Tables(spark, source_dir, settings).name_parents
    return materialize_with_cleanup(lambda: graphs.account_families(name_parents_df))
