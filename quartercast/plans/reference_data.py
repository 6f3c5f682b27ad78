"""Reports on the fiscal calendar, the sales organisation and deal attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartercast.operators import attribution, organisation, periods, snapshots
from quartercast.operators.deals import coalesce_display_default
from quartercast.operators.forecast_inputs import filter_by_grain
from quartercast.plans.tables import Tables, cast_decimals_to_double
from quartercast.settings import DEFAULT_SETTINGS, Settings


def quarter_status(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each fiscal quarter's closed or current status and remaining days of usage."""
    return cast_decimals_to_double(Tables(spark, source_dir, settings).quarter_status)


def fiscal_calendar(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each calendar month with its fiscal periods and count of days with usage."""
    tables = Tables(spark, source_dir, settings)
    usage = tables.scoped("usage_daily")
    return periods.build_usage_calendar(tables.fiscal_months, usage, tables.quarters)


def fiscal_periods(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Derive the fiscal period for each deal milestone that has only a date in the source."""
    tables = Tables(spark, source_dir, settings)
    milestones = ["onboarding_date", "confirming_date", "actual_live_date"]
    deals = tables.sources["deals"]
    return periods.map_milestones_to_fiscal_periods(
        deals, ["deal_id"], milestones, settings.calendar
    )


def normalize_quarters(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the sources' quarter labels in every format, including unparseable labels."""
    sources = Tables(spark, source_dir, settings).sources
    label_cols = {
        "deals": "live_quarter",
        "quotas": "quarter_label",
        "usage_daily": "quarter_label",
    }
    return periods.normalize_quarters(
        {name: (sources[name], label_cols[name]) for name in label_cols}
    )


def data_cutoffs(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report data freshness as a single row with the latest date in each source."""
    sources = Tables(spark, source_dir, settings).sources
    snapshot_sources = {
        "sellers_date": sources["sellers"],
        "accounts_date": sources["accounts"],
        "seller_quotas_date": filter_by_grain(sources["quotas"], "seller"),
        "seller_submissions_date": filter_by_grain(sources["submissions"], "seller"),
        "account_submissions_date": filter_by_grain(sources["submissions"], "account"),
        "model_date": sources["model_forecasts"],
    }
    date_sources = {
        name: (df, "snapshot_date") for name, df in snapshot_sources.items()
    }
    date_sources["usage_date"] = (sources["usage_daily"], "usage_date")
    date_sources["feature_date"] = (sources["feature_daily"], "usage_date")
    return snapshots.data_cutoffs(date_sources)


def seller_roster(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return active in-scope sellers and managers, with their level and leads."""
    return cast_decimals_to_double(Tables(spark, source_dir, settings).seller_roster)


def reporting_lines(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map each member to the people whose metrics they are allowed to view."""
    return cast_decimals_to_double(Tables(spark, source_dir, settings).reporting_lines)


def business_units(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the business units that have in-scope sales staff."""
    return cast_decimals_to_double(Tables(spark, source_dir, settings).business_units)


def region_tree(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the branches of the territory hierarchy that have in-scope sales staff."""
    return cast_decimals_to_double(Tables(spark, source_dir, settings).region_tree)


def sales_directory(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return valid in-scope sales users for a dashboard's people filter."""
    return cast_decimals_to_double(Tables(spark, source_dir, settings).sales_directory)


def field_directory(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return in-scope technical staff for a dashboard's people filter."""
    return cast_decimals_to_double(Tables(spark, source_dir, settings).field_directory)


def account_directory(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return in-scope accounts from the latest snapshot for a dashboard's account filter."""
    accounts = Tables(spark, source_dir, settings).sources["accounts"]
    return cast_decimals_to_double(
        organisation.build_account_directory(accounts, settings.scope)
    )


def account_territory(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each current account's original territory; an interim owner's may differ."""
    return cast_decimals_to_double(
        Tables(spark, source_dir, settings).account_territory
    )


def architect_seller_map(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map technical reporting lines to the quota-carrying sellers they support."""
    return cast_decimals_to_double(
        Tables(spark, source_dir, settings).architect_seller_map
    )


def deal_attribution(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute each open deal to its owner and every manager above them."""
    tables = Tables(spark, source_dir, settings)
    attributed_deals = attribution.attribute_to_chain(
        tables.open_deals, tables.members, "deal_id"
    )
    amount = coalesce_display_default("monthly_amount")
    return cast_decimals_to_double(
        attributed_deals.select("user_id", "deal_id", "email", "account_id", amount)
    )


def deal_attribution_by_substring(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute open deals to every member whose email is a substring of the management chain.

    Rows where ``is_exact`` is false explain why totals differ from exact-match attribution.
    """
    tables = Tables(spark, source_dir, settings)
    attributed_deals = attribution.attribute_by_substring(
        tables.open_deals, tables.members
    )
    amount = coalesce_display_default("monthly_amount")
    return cast_decimals_to_double(
        attributed_deals.select("user_id", "deal_id", "email", amount, "is_exact")
    )
