"""Reports on daily usage trends per account. Only the latest load for each day is used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.operators import onboarding, usage_trends
from quartercast.operators.snapshots import get_latest_amounts
from quartercast.plans.tables import Tables, cast_decimals_to_double
from quartercast.settings import DEFAULT_SETTINGS, Settings
from quartercast.sources.scratch import materialize

# Number of consecutive inactive days that ends a usage session.
SESSION_GAP_DAYS = 7


def daily_trailing_rates(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare trailing rates computed from daily amounts with supplied rates, per account-day."""
    usage = Tables(spark, source_dir, settings).sources["usage_daily"]
    return cast_decimals_to_double(
        usage_trends.compute_trailing_rates(
            get_latest_amounts(usage, *usage_trends.SUPPLIED_RATES)
        )
    )


def usage_spells(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    max_gap_days: int = SESSION_GAP_DAYS,
) -> DataFrame:
    """Sessionize each account's usage to identify pauses, reactivations and churn."""
    tables = Tables(spark, source_dir, settings)
    return cast_decimals_to_double(
        usage_trends.sessionize_usage(tables.usage_days, tables.cutoff, max_gap_days)
    )


def usage_retention_cohorts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute net usage retention by start-month cohort, excluding the incomplete current month.

    Retention is split into expansion, contraction, churn and reactivation. Use it to validate a
    scenario's manually configured growth.
    """
    tables = Tables(spark, source_dir, settings)
    return cast_decimals_to_double(
        usage_trends.build_retention_cohorts(tables.usage_days, tables.cutoff)
    )


def usage_by_owner_as_of(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute monthly usage to point-in-time account owners and compare with current owners."""
    tables = Tables(spark, source_dir, settings)
    return cast_decimals_to_double(
        usage_trends.attribute_usage_to_owners(
            tables.usage_days, tables.sources["accounts"]
        )
    )


def ramp_backtest(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each deal's projected onboarding ramp with its account's actual usage increase."""
    tables = Tables(spark, source_dir, settings)
    date_range = (
        tables.sources["usage_daily"]
        .select(F.min("usage_date"), F.max("usage_date"))
        .first()
    )
    first_day, cutoff = (F.lit(day).cast("date") for day in date_range)
    deals = tables.sources["deals"]
    return cast_decimals_to_double(
        onboarding.ramp_backtest(deals, tables.usage_days, first_day, cutoff)
    )


def find_onboarding_usage_gaps(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    max_gap_days: int = SESSION_GAP_DAYS,
) -> DataFrame:
    """Return open deals whose account had a usage gap between onboarding and go-live."""
    tables = Tables(spark, source_dir, settings)
    tables.pin_cutoff()
    sessions = usage_trends.sessionize_usage(
        tables.usage_days, tables.cutoff, max_gap_days
    )
    pauses = materialize(usage_trends.find_usage_pauses(sessions, tables.cutoff))
    return onboarding.find_onboarding_pauses(tables.open_deals, pauses)
