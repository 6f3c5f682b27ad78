"""Quarterly forecast reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartercast.functions.captions import growth_caption
from quartercast.operators import call_history, organisation, outlook, ramp, variance
from quartercast.operators.relational import salted_join
from quartercast.plans.tables import Tables, cast_decimals_to_double
from quartercast.settings import DEFAULT_SETTINGS, Settings


def _load_tables_with_pinned_inputs(
    spark: SparkSession, source_dir: str, settings: Settings
) -> Tables:
    """Return ``Tables`` with the roster and cutoff pinned, for reports that reuse them heavily."""
    tables = Tables(spark, source_dir, settings)
    tables.pin_roster()
    tables.pin_cutoff()
    return tables


def seller_targets(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each member's current usage target per quarter."""
    return cast_decimals_to_double(Tables(spark, source_dir, settings).seller_targets)


def account_targets(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each account's quarterly target, attributed to its direct owner."""
    return cast_decimals_to_double(Tables(spark, source_dir, settings).account_targets)


def account_model_forecast(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest quarterly model forecast per account, for its owner and their managers."""
    return cast_decimals_to_double(
        Tables(spark, source_dir, settings).account_model_forecast
    )


def seller_model_forecast(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest quarterly model forecast for each member's whole organisation."""
    return cast_decimals_to_double(
        Tables(spark, source_dir, settings).seller_model_forecast
    )


def seller_calls(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each member's latest quarterly calls (submitted forecasts) and the model forecast."""
    return cast_decimals_to_double(Tables(spark, source_dir, settings).seller_calls)


def account_calls(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return owners' latest monthly account calls summed by quarter, with the model forecast."""
    return cast_decimals_to_double(Tables(spark, source_dir, settings).account_calls)


def parent_account_plans(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return targets and submitted forecasts per parent account, for each owner and manager."""
    return cast_decimals_to_double(
        Tables(spark, source_dir, settings).parent_account_plans
    )


def seller_actuals(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return quarter-to-date usage and trailing daily rates for each member's organisation."""
    return cast_decimals_to_double(
        Tables(spark, source_dir, settings).seller_actuals.drop("email")
    )


def account_actuals(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return quarter-to-date usage and trailing daily rates per account and direct owner."""
    return cast_decimals_to_double(Tables(spark, source_dir, settings).account_actuals)


def seller_run_rate(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return actuals, calls, target and projected remaining usage per member and quarter."""
    return cast_decimals_to_double(Tables(spark, source_dir, settings).seller_run_rate)


def account_run_rate(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return actuals, calls, target and projected remaining usage per account and quarter."""
    return cast_decimals_to_double(Tables(spark, source_dir, settings).account_run_rate)


def forecast_variance(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each seller and account forecast's gap to target and quarter-over-quarter change."""
    return cast_decimals_to_double(
        _load_tables_with_pinned_inputs(spark, source_dir, settings).forecast_variance
    )


def forecast_labels(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return captions showing each seller and account forecast's attainment, growth and gap."""
    return cast_decimals_to_double(
        _load_tables_with_pinned_inputs(spark, source_dir, settings).forecast_labels
    )


def forecast_growth_labels(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return short captions that omit attainment, so they also work when the target is 0."""
    tables = _load_tables_with_pinned_inputs(spark, source_dir, settings)
    return variance.forecast_labels(tables.forecast_views, growth_caption)


def forecast_summary(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the wide dashboard table of all metrics and captions, with each seller's leads."""
    return cast_decimals_to_double(
        _load_tables_with_pinned_inputs(spark, source_dir, settings).forecast_summary
    )


def _load_or_compute_viewer_tables(
    spark: SparkSession,
    source_dir: str,
    settings: Settings,
    output_dir: str | None,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the named table and the viewer's reporting line.

    Uses the refresh output in ``output_dir`` if given; otherwise computes both from the sources.
    """
    if output_dir:
        tables = Tables(spark, source_dir, settings)
        tables.read_stored(output_dir, "seller_roster", name)
    else:
        tables = _load_tables_with_pinned_inputs(spark, source_dir, settings)
    roster = tables.roster("name", "sales_level", "chain")
    reporting_line = organisation.get_reporting_line(
        roster, settings.viewer.email
    ).drop("chain")
    return getattr(tables, name), reporting_line


def _load_viewer_forecast(
    spark: SparkSession, source_dir: str, settings: Settings, output_dir: str | None
) -> DataFrame:
    org_forecast, reporting_line = _load_or_compute_viewer_tables(
        spark, source_dir, settings, output_dir, "org_forecast"
    )
    return variance.get_viewer_forecast(
        org_forecast, reporting_line, settings.viewer.email
    )


def viewer_forecast(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the quarterly forecast for the viewer and everyone who reports to them.

    If ``output_dir`` is given, this and the other viewer forecasts read only that refresh output.
    """
    return cast_decimals_to_double(
        _load_viewer_forecast(spark, source_dir, settings, output_dir)
    )


def gap_waterfall(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return waterfall rows comparing each call in the viewer's reporting line to six metrics."""
    forecast = _load_viewer_forecast(spark, source_dir, settings, output_dir)
    return cast_decimals_to_double(variance.build_gap_waterfall(forecast))


def viewer_account_forecast(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the forecast for every account owned by the viewer or anyone who reports to them."""
    forecast, reporting_line = _load_or_compute_viewer_tables(
        spark, source_dir, settings, output_dir, "account_forecast"
    )
    return cast_decimals_to_double(
        salted_join(forecast, reporting_line, "user_id", ["account_id"])
    )


def viewer_parent_forecast(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return parent-account and total rows for the viewer and everyone who reports to them."""
    forecast, reporting_line = _load_or_compute_viewer_tables(
        spark, source_dir, settings, output_dir, "parent_forecast_summary"
    )
    return cast_decimals_to_double(
        salted_join(forecast, reporting_line, "user_id", ["parent_account"])
    )


def call_gaps(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the gaps from each member's own call to their target and every other forecast."""
    return cast_decimals_to_double(
        variance.call_gaps(Tables(spark, source_dir, settings).org_forecast)
    )


def call_changes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the change in each member's quarterly call since the previous submission."""
    tables = Tables(spark, source_dir, settings)
    submissions = tables.sources["submissions"]
    return cast_decimals_to_double(
        call_history.compute_call_changes(submissions, tables.members, settings.scope)
    )


def forecast_accuracy(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest each member's call and the model forecast against closed-quarter actuals."""
    tables = Tables(spark, source_dir, settings)
    forecast_errors = call_history.compute_forecast_accuracy(
        tables.seller_actuals,
        tables.sources["submissions"],
        tables.sources["model_forecasts"],
        tables.members,
        tables.quarters,
        settings.scope,
    )
    return cast_decimals_to_double(forecast_errors)


def parent_account_forecast(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the quarterly forecast and call gaps per member and parent account."""
    return cast_decimals_to_double(
        Tables(spark, source_dir, settings).parent_account_forecast
    )


def parent_forecast_totals(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the parent-account forecast and a total row with the seller's own target and calls."""
    return cast_decimals_to_double(
        _load_tables_with_pinned_inputs(
            spark, source_dir, settings
        ).parent_forecast_totals
    )


def parent_forecast_summary(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return parent-account forecasts and totals with all eight gaps, variances and captions."""
    return cast_decimals_to_double(
        _load_tables_with_pinned_inputs(
            spark, source_dir, settings
        ).parent_forecast_summary
    )


def scenario_sweep(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project each member's open quarters over a grid of growth, deal confidence and adjustment."""
    tables = Tables(spark, source_dir, settings)
    scenarios = outlook.sweep_scenarios(
        tables.org_forecast, tables.quarters, settings.scenario
    )
    return cast_decimals_to_double(scenarios)


def territory_forecast_rollup(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up account forecasts through the territory hierarchy, with subtotals."""
    return cast_decimals_to_double(
        outlook.roll_up_by_territory(
            _load_tables_with_pinned_inputs(
                spark, source_dir, settings
            ).account_forecast
        )
    )


def top_shortfall_accounts(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    limit: int = 10,
) -> DataFrame:
    """Return each member's top accounts by run-rate shortfall against the current target."""
    tables = _load_tables_with_pinned_inputs(spark, source_dir, settings)
    forecast = tables.account_forecast
    hierarchy = tables.reporting_lines
    return cast_decimals_to_double(
        outlook.get_top_shortfalls(forecast, hierarchy, tables.quarters, limit)
    )


def coverage_split(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split each member's usage and open deals between interim accounts and their own."""
    tables = Tables(spark, source_dir, settings)
    coverage = outlook.split_by_coverage(
        tables.scoped("usage_quarterly"),
        tables.quarterly_increments,
        tables.sources["accounts"],
        tables.members,
        tables.quarters,
        settings.scenario,
    )
    return cast_decimals_to_double(coverage)


def organic_outlook(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project each member's quarterly usage using only best-case organic growth."""
    tables = Tables(spark, source_dir, settings)
    projections = outlook.compute_organic_outlook(
        ramp.sum_realised_by_member(tables.ramps, tables.members, settings.calendar),
        tables.seller_targets,
        tables.submitted_calls,
        tables.seller_actuals,
        tables.quarters,
        tables.cutoff,
        settings.scenario.best_growth,
    )
    return cast_decimals_to_double(projections)
