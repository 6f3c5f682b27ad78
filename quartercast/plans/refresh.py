"""Jobs that refresh the stored reports for one scope.

Each job validates its sources first, fully overwrites its tables, and resumes an interrupted run
when it is restarted with the same inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartercast.operators.ramp import LEVEL_COLUMNS
from quartercast.plans.runs import compute_control_totals, store_tables
from quartercast.plans.tables import Tables, cast_decimals_to_double
from quartercast.settings import DEFAULT_SETTINGS, Settings
from quartercast.sources.schemas import SCHEMAS

_DEAL_SOURCES = ("sellers", "deals", "deal_changes", "blockers", "approvals")
FORECAST_SOURCES = (
    "sellers",
    "deals",
    "quotas",
    "submissions",
    "model_forecasts",
    "usage_daily",
    "usage_quarterly",
)

_DIMENSIONS = (
    "quarter_status",
    "seller_roster",
    "account_territory",
    "architect_seller_map",
)
_PICK_LISTS = (
    "business_units",
    "region_tree",
    "sales_directory",
    "field_directory",
    "quarter_list",
)
_DEAL_SUMMARIES = ("blocker_summary", "deal_movement", "approval_summary")
_MEMBER_RAMPS = ("account_ramp", "seller_ramp")
_RUN_RATES = ("account_run_rate", "seller_run_rate")
_SCENARIOS = ("account_scenarios", "seller_scenarios")
_FORECASTS = ("account_forecast", "org_forecast")
_DEAL_KPIS = (
    "migration_deal_value",
    "evaluation_velocity",
    "go_live_velocity",
    "blocker_register",
)
_USAGE_KPIS = (
    "product_adoption",
    "product_deal_outlook",
    "quarter_end_run_rate",
    "feature_adoption",
)

# The column summed as each KPI table's control total, for a quick sanity check.
CONTROL_COLUMNS = {
    "scoped_usage": "t7d",
    "product_adoption": "t28d",
    "product_deal_outlook": "warehouse_weighted",
    "quarter_end_run_rate": "t28d",
    "feature_adoption": "users_gain",
    "migration_deal_value": "migration_amount",
    "evaluation_velocity": "days_sum",
    "go_live_velocity": "days_sum",
    "blocker_register": "blocked_amount",
}

# The entry point that returns each table, where its name differs from the table name.
ENTRY_POINT_BY_TABLE = {
    "pick_lists": "refresh_reference_data",
    "enriched_deals": "refresh_enriched_deals",
    "deal_board": "refresh_deal_board",
    "seller_ramp": "refresh_ramp_projections",
    "org_forecast": "refresh_org_forecast",
    "account_forecast": "refresh_account_forecast",
}


def refresh_all_reports(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh all stored reports and return the row count of each.

    This is the job to schedule; the others each refresh one subject area. Tables within a stage are
    written concurrently and read the output of earlier stages.
    """
    tables = Tables(spark, source_dir, settings)
    tables.pin_cutoff()
    stages = (
        (
            "scoped_usage",
            "incremental_ramp",
            *_DEAL_SUMMARIES,
            *_DIMENSIONS,
            "pick_lists",
        ),
        ("deal_findings", *_RUN_RATES, *_MEMBER_RAMPS, *_USAGE_KPIS),
        ("deal_board", "enriched_deals", *_SCENARIOS, *_DEAL_KPIS),
        ("forecast_variance", "forecast_labels", *_FORECASTS),
    )
    intermediates = ("deal_findings", *_SCENARIOS)
    store_tables(tables, output_dir, list(SCHEMAS), *stages, steps=intermediates)
    names = [name for stage in stages for name in stage if name not in intermediates]
    reports = {
        ENTRY_POINT_BY_TABLE.get(name, name): (getattr(tables, name), None)
        for name in names
    }
    return compute_control_totals(reports).drop("control_total")


def refresh_reference_data(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the calendar, roster and filter pick lists, and return the union of the pick lists.

    Writes each pick list as a separate table, along with the fiscal months, quarter status, seller
    roster, account territories and architect-to-seller mapping.
    """
    tables = Tables(spark, source_dir, settings)
    store_tables(
        tables,
        output_dir,
        ["sellers", "accounts", "quotas", "usage_daily"],
        ["fiscal_months", *_DIMENSIONS, *_PICK_LISTS],
    )
    return tables.pick_lists


def refresh_enriched_deals(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the open deals per responsible member, enriched with each deal's findings.

    Writes the blocker, movement and approval summaries, then ``enriched_deals``.
    """
    tables = Tables(spark, source_dir, settings)
    store_tables(tables, output_dir, _DEAL_SOURCES, _DEAL_SUMMARIES, ["enriched_deals"])
    return cast_decimals_to_double(tables.enriched_deals)


def refresh_deal_board(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the deal board: the enriched deals with their attributes, ramp and approvals.

    Writes the blocker, movement and approval summaries, then ``deal_board``.
    """
    tables = Tables(spark, source_dir, settings)
    sources = [*_DEAL_SOURCES, "usage_daily"]
    store_tables(tables, output_dir, sources, _DEAL_SUMMARIES, ["deal_board"])
    return cast_decimals_to_double(tables.deal_board)


def refresh_ramp_projections(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh incremental usage from open deals; return it by member, quarter and deal health.

    Writes the projected usage by deal and month (``incremental_ramp``), by member, account and
    quarter (``account_ramp``), and by member and quarter (``seller_ramp``).
    """
    tables = Tables(spark, source_dir, settings)
    tables.pin_cutoff()
    sources = ["sellers", "deals", "usage_daily"]
    tables.ramps = tables.ramps.select(*LEVEL_COLUMNS)
    intermediates = ("members", "ramps")
    outputs = ("incremental_ramp", *_MEMBER_RAMPS)
    store_tables(
        tables, output_dir, sources, intermediates, outputs, steps=intermediates
    )
    return cast_decimals_to_double(tables.seller_ramp)


def refresh_org_forecast(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the best- and worst-case quarterly forecast for each seller and manager.

    Writes ``seller_run_rate``, then ``org_forecast``, which adds open deals to the run rate.
    """
    tables = Tables(spark, source_dir, settings)
    tables.pin_cutoff()
    stages = (
        ("members",),
        ("seller_run_rate", "upcoming_seller_ramp"),
        ("org_forecast",),
    )
    intermediates = "members", "upcoming_seller_ramp"
    store_tables(tables, output_dir, FORECAST_SOURCES, *stages, steps=intermediates)
    return cast_decimals_to_double(tables.org_forecast)


def refresh_account_forecast(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the quarterly forecast for each account, attributed to its direct owner.

    Writes ``account_run_rate``, then ``account_forecast``, which adds open deals to the run rate.
    """
    tables = Tables(spark, source_dir, settings)
    tables.pin_cutoff()
    stages = (
        ("seller_roster",),
        ("account_run_rate", "upcoming_owner_ramp"),
        ("account_forecast",),
    )
    intermediates = "seller_roster", "upcoming_owner_ramp"
    store_tables(
        tables,
        output_dir,
        [*FORECAST_SOURCES, "accounts"],
        *stages,
        steps=intermediates,
    )
    return cast_decimals_to_double(tables.account_forecast)


def refresh_forecast_summary(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the dashboard's wide forecast tables, which serve the per-viewer reports.

    Writes the roster, ``org_forecast``, ``account_forecast``, ``parent_forecast_summary`` and
    ``forecast_summary``. Returns ``forecast_summary``.
    """
    tables = Tables(spark, source_dir, settings)
    tables.pin_cutoff()
    stages = (
        ("seller_roster",),
        ("parent_forecast_summary", *_SCENARIOS),
        ("forecast_summary", *_FORECASTS),
    )
    store_tables(
        tables, output_dir, [*FORECAST_SOURCES, "accounts"], *stages, steps=_SCENARIOS
    )
    return cast_decimals_to_double(tables.forecast_summary)


def refresh_kpi_reports(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the KPI tables and return the row count and control total of each.

    Writes ``scoped_usage`` first so that the four usage reports share one filtered copy.
    """
    tables = Tables(spark, source_dir, settings)
    store_tables(
        tables,
        output_dir,
        [
            "accounts",
            "deals",
            "blockers",
            "usage_daily",
            "usage_quarterly",
            "feature_daily",
        ],
        ["scoped_usage", *_DEAL_KPIS],
        _USAGE_KPIS,
    )
    reports = {
        name: (getattr(tables, name), column)
        for name, column in CONTROL_COLUMNS.items()
    }
    return cast_decimals_to_double(compute_control_totals(reports))
