"""Reports on product adoption, growth and deal velocity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quartercast.operators import deal_kpis, features, growth, products
from quartercast.plans.runs import store_tables
from quartercast.plans.tables import Tables, cast_decimals_to_double
from quartercast.settings import DEFAULT_SETTINGS, Settings
from quartercast.sources.scratch import materialize


def _stored(
    tables: Tables, output_dir: str | None, name: str, *sources: str
) -> DataFrame:
    store_tables(tables, output_dir, sources, [name])
    return cast_decimals_to_double(getattr(tables, name))


def scoped_usage(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write in-scope daily usage, pruned and clustered, as the base table for adoption reports."""
    tables = Tables(spark, source_dir, settings)
    return _stored(tables, output_dir, "scoped_usage", "usage_daily")


def product_adoption(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each product's weekly usage share and activation per parent account."""
    tables = Tables(spark, source_dir, settings)
    return _stored(tables, output_dir, "product_adoption", "usage_daily")


def product_deal_outlook(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each product's weighted projection and deal count per consuming account and quarter."""
    tables = Tables(spark, source_dir, settings)
    return _stored(
        tables, output_dir, "product_deal_outlook", "usage_daily", "usage_quarterly"
    )


def quarter_end_run_rate(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each parent account's 28-day run rate as of its last day in each quarter."""
    tables = Tables(spark, source_dir, settings)
    return _stored(tables, output_dir, "quarter_end_run_rate", "usage_daily")


def feature_adoption(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write weekly users and spend per parent account, aggregated across all features."""
    tables = Tables(spark, source_dir, settings)
    sources = ("accounts", "usage_daily", "feature_daily")
    return _stored(tables, output_dir, "feature_adoption", *sources)


def migration_deal_value(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the portion of deal value that comes from migrations per parent account and quarter."""
    tables = Tables(spark, source_dir, settings)
    return _stored(tables, output_dir, "migration_deal_value", "deals")


def blocker_register(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the current blockers on unfinished deals, with the monthly usage they block."""
    tables = Tables(spark, source_dir, settings)
    return _stored(tables, output_dir, "blocker_register", "deals", "blockers")


def evaluation_velocity(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return deal evaluation velocity per architect and confirmation month."""
    return cast_decimals_to_double(
        Tables(spark, source_dir, settings).evaluation_velocity
    )


def go_live_velocity(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the time since go-live for live deals, per architect and go-live quarter."""
    return cast_decimals_to_double(Tables(spark, source_dir, settings).go_live_velocity)


def viewer_feature_adoption(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    feature: str = "assistant",
) -> DataFrame:
    """Return a feature's weekly users and spend for each parent account of the viewer, sorted."""
    tables = Tables(spark, source_dir, settings)
    usage = tables.sources["usage_daily"]
    viewer = settings.viewer
    scope = settings.viewer_scope
    # Materialize the parent accounts: they are used twice and require a scan of daily usage.
    parent_accounts = materialize(
        features.get_viewer_parents(
            tables.name_parents, usage, viewer.email, scope, tables.calendar
        )
    )
    feature_usage = tables.sources["feature_daily"]
    return cast_decimals_to_double(
        features.viewer_feature_adoption(
            feature_usage, parent_accounts, tables.calendar, feature
        )
    )


def approx_consuming_accounts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return approximate monthly consuming-account counts per member, overall and per product."""
    tables = Tables(spark, source_dir, settings)
    return products.approx_count_consuming_accounts(tables.scoped_usage, tables.members)


def approx_stage_durations(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return approximate deal stage durations in days, per region and product."""
    return deal_kpis.compute_stage_durations(
        Tables(spark, source_dir, settings).scoped("deals")
    )


def growth_year_over_year(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    fiscal_year: int | None = None,
) -> DataFrame:
    """Return annual growth and product mix per district and owner (default: last full year)."""
    tables = Tables(spark, source_dir, settings)
    year = fiscal_year or settings.current_year - 1
    current = settings.calendar.year(year)
    prior = settings.calendar.year(year - 1)
    usage = tables.scoped("usage_quarterly")
    accounts = tables.sources["accounts"]
    return cast_decimals_to_double(
        growth.compute_owner_growth(usage, accounts, current, prior)
    )


def growth_quarter_over_quarter(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    fiscal_year: int | None = None,
    fiscal_quarter: int = 3,
) -> DataFrame:
    """Return a quarter's growth and product mix per account (default: Q3 of the last full year)."""
    tables = Tables(spark, source_dir, settings)
    current = settings.calendar.quarter(
        fiscal_year or settings.current_year - 1, fiscal_quarter
    )
    prior = settings.calendar.quarter_before(current)
    usage = tables.scoped("usage_quarterly")
    accounts = tables.sources["accounts"]
    return cast_decimals_to_double(
        growth.compute_account_growth(usage, accounts, current, prior)
    )


def growth_half_year(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    fiscal_year: int | None = None,
) -> DataFrame:
    """Return first-half growth and product mix per account (default: last full year)."""
    usage = Tables(spark, source_dir, settings).scoped("usage_quarterly")
    year = fiscal_year or settings.current_year - 1
    return cast_decimals_to_double(
        growth.compute_half_year_growth(usage, settings.calendar, year)
    )


def growth_explorer(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    group_by: Sequence[str] = ("region_3", "size_band"),
    measures: Sequence[str] = tuple(growth.MEASURES),
    quarters: Sequence[str] | None = None,
    comparisons: Sequence[str] = growth.COMPARISONS,
) -> DataFrame:
    """Return growth and product mix for any grouping, measures, quarters and comparisons.

    ``quarters`` takes labels such as ``FY27-Q1`` and defaults to the calendar's closed quarters.
    """
    tables = Tables(spark, source_dir, settings)
    calendar = settings.calendar
    closed_quarters = [
        quarter for quarter in calendar.quarters if quarter.end < settings.today
    ]
    selected_quarters = (
        closed_quarters
        if quarters is None
        else list(map(calendar.quarter_labelled, quarters))
    )
    if not selected_quarters:
        raise ValueError("there is no quarter to compare")
    usage = tables.scoped("usage_quarterly")
    accounts = tables.sources["accounts"]
    report = growth.explore_growth(
        usage, accounts, calendar, group_by, measures, selected_quarters, comparisons
    )
    return cast_decimals_to_double(report)
