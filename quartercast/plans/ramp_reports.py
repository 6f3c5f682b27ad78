"""Reports on the projected usage ramp of open deals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartercast.operators import ramp
from quartercast.plans.runs import store_tables
from quartercast.plans.tables import Tables, cast_decimals_to_double
from quartercast.settings import DEFAULT_SETTINGS, Settings


def ramp_schedule(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each open deal's monthly usage, ramping linearly from onboarding to go-live."""
    tables = Tables(spark, source_dir, settings)
    return cast_decimals_to_double(ramp.ramp_schedule(tables.ramps, settings.calendar))


def ramp_by_quarter(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each open deal's quarterly ramp and realised usage, with the prior quarter's peak."""
    tables = Tables(spark, source_dir, settings)
    return cast_decimals_to_double(
        ramp.ramp_by_quarter(tables.ramps, settings.calendar)
    )


def incremental_ramp(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each open deal's monthly usage above its quarterly baseline, split by deal health."""
    return cast_decimals_to_double(Tables(spark, source_dir, settings).incremental_ramp)


def seller_monthly_ramp(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write monthly incremental usage per open deal and responsible member."""
    tables = Tables(spark, source_dir, settings)
    store_tables(
        tables, output_dir, ["sellers", "deals", "usage_daily"], ["seller_monthly_ramp"]
    )
    return cast_decimals_to_double(tables.seller_monthly_ramp)


def account_ramp(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return incremental usage from open deals per member, account and quarter, by deal health."""
    return cast_decimals_to_double(Tables(spark, source_dir, settings).account_ramp)


def ramp_month_matrix(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each open deal's ramp level, pivoted to one column per month."""
    tables = Tables(spark, source_dir, settings)
    return cast_decimals_to_double(
        tables.ramps.select(
            "deal_id", *ramp.build_month_pivot_columns(settings.calendar)
        )
    )


def ramp_quarter_matrix(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each open deal's incremental usage, pivoted to one column per quarter."""
    tables = Tables(spark, source_dir, settings)
    return cast_decimals_to_double(
        tables.ramps.select(
            "deal_id", *ramp.build_quarter_pivot_columns(settings.calendar)
        )
    )


def onboarding_timeline(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each open deal's onboarding months as rows for a timeline chart."""
    tables = Tables(spark, source_dir, settings)
    return cast_decimals_to_double(
        ramp.onboarding_timeline(tables.open_deals, settings.calendar)
    )
