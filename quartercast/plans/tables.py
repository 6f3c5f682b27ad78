"""Definitions and dependencies of the intermediate and stored tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StructField, StructType

from quartercast.functions.filters import in_scope
from quartercast.operators import (
    blockers,
    board,
    deal_kpis,
    deals,
    features,
    forecast,
    forecast_inputs,
    movement,
    organisation,
    parent_forecast,
    periods,
    products,
    ramp,
    snapshots,
    variance,
)
from quartercast.settings import Settings
from quartercast.sources.reader import open_sources
from quartercast.sources.scratch import materialize
from quartercast.sources.store import TableStore


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, the type that charts and notebooks expect."""
    fields = [
        (
            StructField(field.name, DoubleType())
            if isinstance(field.dataType, DecimalType)
            else field
        )
        for field in df.schema
    ]
    return df.to(StructType(fields))


class Tables:
    """Tables shared across reports, for one set of sources and settings.

    Each table is a DataFrame attribute whose plan is built lazily on first access. Assigning to one
    overrides it for any downstream tables built afterwards.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, settings: Settings
    ) -> None:
        self.spark = spark
        self.sources = open_sources(spark, source_dir)
        self.settings = settings
        self.scope = settings.scope
        self.calendar = settings.calendar
        self.quarters = periods.Quarters(settings.calendar, settings.today)
        self._stored: dict[str, DataFrame] = {}

    def use_stored(self, name: str, df: DataFrame) -> None:
        """Register a stored copy of a table so that later plans avoid recomputing it."""
        self._stored[name] = df
        setattr(self, name, df)

    def read_stored(self, output_dir: str, *names: str) -> None:
        """Read refreshed tables from ``output_dir`` and register them with :meth:`use_stored`."""
        for name in names:
            self.use_stored(name, TableStore(self.spark, output_dir).read(name))

    def pin_roster(self) -> None:
        """Materialize the roster so that a plan that joins it repeatedly scans sellers once."""
        self.use_stored("seller_roster", materialize(self.seller_roster))

    def pin_cutoff(self) -> None:
        """Resolve the cutoff to a literal to avoid rescanning daily usage for each table."""
        (cutoff_date,) = self.last_usage.first()
        self.cutoff = F.lit(cutoff_date).cast("date")
        self.last_usage = self.spark.range(1, numPartitions=1).select(
            self.cutoff.alias("cutoff")
        )

    def scoped(self, source: str) -> DataFrame:
        """Return a source table filtered to the scope."""
        return self.sources[source].filter(in_scope(self.scope))

    def roster(self, *columns: str) -> DataFrame:
        """Return ``user_id`` and the given roster columns for the members in scope."""
        if "seller_roster" in self._stored:
            return self.seller_roster.select("user_id", *columns)
        return organisation.seller_roster(self.sources["sellers"], self.scope, columns)

    # Calendar

    @cached_property
    def last_usage(self) -> DataFrame:
        """A single row with the ``cutoff``: the latest usage date across all scopes."""
        return self.sources["usage_daily"].select(F.max("usage_date").alias("cutoff"))

    @cached_property
    def cutoff(self) -> Column:
        return self.last_usage.scalar()

    @cached_property
    def fiscal_months(self) -> DataFrame:
        return periods.fiscal_months(self.spark, self.calendar)

    @cached_property
    def quarter_status(self) -> DataFrame:
        return periods.quarter_status(self.last_usage, self.quarters)

    @cached_property
    def usage_days(self) -> DataFrame:
        """The latest ``amount`` per account and day, across all scopes."""
        return snapshots.get_latest_amounts(self.sources["usage_daily"])

    # Organisation

    @cached_property
    def members(self) -> DataFrame:
        return self.roster("email")

    @cached_property
    def seller_roster(self) -> DataFrame:
        return self.roster(*organisation.ROSTER_COLUMNS)

    @cached_property
    def reporting_lines(self) -> DataFrame:
        return organisation.reporting_lines(
            self.roster("email", "name", "sales_level", "chain")
        )

    @cached_property
    def account_territory(self) -> DataFrame:
        return organisation.account_territory(self.sources["accounts"], self.scope)

    @cached_property
    def architect_seller_map(self) -> DataFrame:
        accounts = self.sources["accounts"]
        quotas = self.sources["quotas"]
        return organisation.architect_seller_map(accounts, quotas, self.scope)

    @cached_property
    def name_parents(self) -> DataFrame:
        return features.name_parents(self.sources["accounts"])

    # Pick lists

    @cached_property
    def business_units(self) -> DataFrame:
        return organisation.business_units(self.sources["sellers"], self.scope)

    @cached_property
    def region_tree(self) -> DataFrame:
        return organisation.region_tree(self.sources["sellers"], self.scope)

    @cached_property
    def sales_directory(self) -> DataFrame:
        return organisation.sales_directory(self.sources["sellers"], self.scope)

    @cached_property
    def field_directory(self) -> DataFrame:
        return organisation.field_directory(self.sources["sellers"], self.scope)

    @cached_property
    def quarter_list(self) -> DataFrame:
        return periods.quarter_list(self.spark, self.calendar)

    @cached_property
    def pick_lists(self) -> DataFrame:
        return organisation.stack_pick_lists(
            {
                "business_units": self.business_units,
                "region_tree": self.region_tree,
                "sales_directory": self.sales_directory,
                "field_directory": self.field_directory,
                "quarters": self.quarter_list,
            }
        )

    # Open deals

    @cached_property
    def open_deals(self) -> DataFrame:
        positive_only = self.settings.positive_deals_only
        return deals.open_deals(self.sources["deals"], self.scope, positive_only)

    @cached_property
    def blocker_summary(self) -> DataFrame:
        return blockers.blocker_summary(
            self.sources["blockers"], self.scope, self.settings.links
        )

    @cached_property
    def blocker_register(self) -> DataFrame:
        snapshot = self.scoped("blockers").filter(
            F.col("snapshot_date") == self.settings.today
        )
        return blockers.blocker_register(
            snapshot, self.sources["deals"], self.settings.links
        )

    @cached_property
    def deal_movement(self) -> DataFrame:
        changes = self.sources["deal_changes"]
        all_deals = self.sources["deals"]
        return movement.deal_movement(
            changes, all_deals, self.scope, self.settings.period
        )

    @cached_property
    def approval_summary(self) -> DataFrame:
        return blockers.approval_summary(
            self.sources["approvals"], self.open_deals, self.scope, self.settings.links
        )

    @cached_property
    def deal_findings(self) -> DataFrame:
        summaries = self.blocker_summary, self.deal_movement
        return board.deal_findings(self.open_deals, *summaries, self.settings)

    @cached_property
    def enriched_deals(self) -> DataFrame:
        return board.enriched_deals(self.deal_findings, self.members)

    @cached_property
    def deal_board(self) -> DataFrame:
        findings = self._with_levels(self.deal_findings)
        return board.deal_board(
            findings, self.approval_summary, self.members, self.calendar
        )

    # Ramp

    def _with_levels(self, df: DataFrame) -> DataFrame:
        return ramp.with_levels(df, self.calendar, self.cutoff, self.settings.cap_ramps)

    @cached_property
    def ramps(self) -> DataFrame:
        return self._with_levels(self.open_deals)

    @cached_property
    def incremental_ramp(self) -> DataFrame:
        increments = ramp.compute_monthly_increments(
            self.ramps, self.calendar, self.settings.today
        )
        return increments.select("deal_id", "month_start", "fq", *ramp.MONTH_MEASURES)

    @cached_property
    def seller_monthly_ramp(self) -> DataFrame:
        return ramp.compute_member_monthly_ramp(self.ramps, self.members, self.quarters)

    @cached_property
    def quarterly_increments(self) -> DataFrame:
        return ramp.quarterly_increments(self.ramps, self.calendar, self.settings.today)

    @cached_property
    def account_ramp(self) -> DataFrame:
        totals = ramp.sum_ramp_by_member(
            self.quarterly_increments, self.members, "account_id"
        )
        return totals.select("user_id", "account_id", "fq", *ramp.QUARTER_MEASURES)

    @cached_property
    def seller_ramp(self) -> DataFrame:
        totals = ramp.sum_ramp_by_member(self.quarterly_increments, self.members)
        status_cols = (
            "is_closed",
            "is_current",
            periods.days_left(self.cutoff).alias("days_left"),
        )
        with_quarters = self.quarters.attach(totals, "fq")
        return with_quarters.select(
            "user_id", "email", "fq", *status_cols, *ramp.QUARTER_MEASURES
        )

    def upcoming_ramp(self, *keys: str) -> DataFrame:
        """Sum incremental usage from open deals in open quarters, by member and ``keys``."""
        increments = ramp.filter_open_quarter_increments(
            self.quarterly_increments, self.settings.today
        )
        return ramp.sum_ramp_by_member(increments, self.members, *keys)

    @cached_property
    def upcoming_seller_ramp(self) -> DataFrame:
        if "seller_ramp" in self._stored:
            return self.seller_ramp.filter(F.col("incremental") > 0)
        return self.upcoming_ramp()

    @cached_property
    def upcoming_owner_ramp(self) -> DataFrame:
        """Open-deal ramp per account and open quarter, for at least the account's direct owner."""
        if "account_ramp" in self._stored:
            return self.account_ramp.filter(F.col("incremental") > 0)
        increments = ramp.filter_open_quarter_increments(
            self.quarterly_increments, self.settings.today
        )
        return forecast_inputs.compute_owner_ramp(
            increments, self.scoped("usage_quarterly"), self.members
        )

    # Forecast per seller

    @cached_property
    def seller_targets(self) -> DataFrame:
        return forecast_inputs.seller_targets(
            self.sources["quotas"], self.members, self.scope
        )

    @cached_property
    def latest_model(self) -> DataFrame:
        return forecast_inputs.latest_model(self.sources["model_forecasts"], self.scope)

    @cached_property
    def seller_model_forecast(self) -> DataFrame:
        return forecast_inputs.seller_model_forecast(self.latest_model, self.members)

    @cached_property
    def submitted_calls(self) -> DataFrame:
        submissions = self.sources["submissions"]
        return forecast_inputs.submitted_calls(submissions, self.members, self.scope)

    @cached_property
    def seller_calls(self) -> DataFrame:
        return forecast_inputs.seller_calls(
            self.submitted_calls, self.seller_model_forecast
        )

    @cached_property
    def seller_actuals(self) -> DataFrame:
        usage = self.sources["usage_quarterly"]
        return forecast_inputs.aggregate_member_actuals(usage, self.members, self.scope)

    @cached_property
    def seller_run_rate(self) -> DataFrame:
        return forecast.seller_run_rate(
            self.seller_actuals,
            self.seller_calls,
            self.seller_targets,
            self.quarters,
            self.cutoff,
        )

    @cached_property
    def seller_scenarios(self) -> DataFrame:
        return self._scenarios(self.seller_run_rate, self.upcoming_seller_ramp)

    @cached_property
    def org_forecast(self) -> DataFrame:
        return self.seller_scenarios.drop(*forecast.RATE_COLUMNS)

    # Forecast per account

    @cached_property
    def account_targets(self) -> DataFrame:
        return forecast_inputs.account_targets(
            self.sources["quotas"],
            self.sources["accounts"],
            self.roster("region_2", "region_3"),
        )

    @cached_property
    def account_model_forecast(self) -> DataFrame:
        return forecast_inputs.account_model_forecast(self.latest_model, self.members)

    @cached_property
    def account_calls(self) -> DataFrame:
        submissions = self.sources["submissions"]
        return forecast_inputs.account_calls(
            submissions, self.members, self.latest_model
        )

    @cached_property
    def account_actuals(self) -> DataFrame:
        return forecast_inputs.account_actuals(
            self.sources["usage_quarterly"],
            self.members,
            self.account_territory,
            self.scope,
        )

    @cached_property
    def account_run_rate(self) -> DataFrame:
        actuals = self.account_actuals
        calls = self.account_calls
        targets = self.account_targets
        return forecast.account_run_rate(
            actuals, calls, targets, self.quarters, self.cutoff
        )

    @cached_property
    def account_scenarios(self) -> DataFrame:
        return self._scenarios(
            self.account_run_rate, self.upcoming_owner_ramp, "account_id"
        )

    @cached_property
    def account_forecast(self) -> DataFrame:
        return self.account_scenarios.drop(*forecast.RATE_COLUMNS)

    def _scenarios(
        self, run_rate: DataFrame, increments: DataFrame, *keys: str
    ) -> DataFrame:
        """Compute scenarios per member and ``keys`` from the run rate and open-deal increments."""
        join_keys = ("user_id", *keys)
        scenario = self.settings.scenario
        return forecast.with_scenarios(
            run_rate, increments, self.quarters, join_keys, scenario
        )

    # Combined seller and account forecasts

    @cached_property
    def forecast_views(self) -> DataFrame:
        return variance.union_views(self.org_forecast, self.account_forecast)

    @cached_property
    def scenario_views(self) -> DataFrame:
        """:attr:`forecast_views` with the underlying daily rate columns."""
        return variance.union_views(self.seller_scenarios, self.account_scenarios)

    @cached_property
    def forecast_variance(self) -> DataFrame:
        return variance.forecast_variance(self.scenario_views)

    @cached_property
    def forecast_labels(self) -> DataFrame:
        return variance.forecast_labels(self.forecast_views)

    @cached_property
    def forecast_summary(self) -> DataFrame:
        views = self.scenario_views
        roster = self.seller_roster
        scenario = self.settings.scenario
        return variance.forecast_summary(
            views, roster, self.quarters, self.cutoff, scenario
        )

    # Forecast per parent account

    @cached_property
    def parent_account_plans(self) -> DataFrame:
        return forecast_inputs.parent_account_plans(
            self.sources["quotas"],
            self.sources["submissions"],
            self.sources["accounts"],
            self.members,
            self.quarters,
            self.scope,
        )

    @cached_property
    def parent_account_forecast(self) -> DataFrame:
        usage = self.sources["usage_quarterly"]
        return parent_forecast.parent_account_forecast(
            forecast_inputs.aggregate_member_actuals(
                usage, self.members, self.scope, "parent_account"
            ),
            self.parent_account_plans,
            self.upcoming_ramp("parent_account"),
            self.quarters,
            self.cutoff,
            self.settings.scenario,
        )

    @cached_property
    def parent_forecast_totals(self) -> DataFrame:
        return parent_forecast.with_totals(
            self.parent_account_forecast,
            self.seller_targets,
            self.submitted_calls,
            self.quarters,
        )

    @cached_property
    def parent_forecast_summary(self) -> DataFrame:
        return variance.build_parent_summary(self.parent_forecast_totals)

    # KPIs

    @cached_property
    def scoped_usage(self) -> DataFrame:
        return products.scoped_usage(self.sources["usage_daily"], self.scope)

    @cached_property
    def product_adoption(self) -> DataFrame:
        first_year = self.calendar.first_year
        threshold = self.settings.thresholds.activation_amount
        return products.product_adoption(
            self.scoped_usage, self.cutoff, first_year, threshold
        )

    @cached_property
    def product_deal_outlook(self) -> DataFrame:
        quarterly_usage = self.sources["usage_quarterly"]
        year = self.settings.current_year
        return products.product_deal_outlook(
            self.scoped_usage, quarterly_usage, self.calendar, year
        )

    @cached_property
    def quarter_end_run_rate(self) -> DataFrame:
        return products.quarter_end_run_rate(
            self.scoped_usage, self.calendar.first_year
        )

    @cached_property
    def feature_adoption(self) -> DataFrame:
        return features.feature_adoption(
            self.sources["feature_daily"],
            self.name_parents,
            self.scoped_usage,
            self.calendar,
        )

    @cached_property
    def migration_deal_value(self) -> DataFrame:
        return deal_kpis.migration_deal_value(
            self.scoped("deals"), self.calendar.first_year
        )

    @cached_property
    def evaluation_velocity(self) -> DataFrame:
        fast_days = self.settings.thresholds.fast_stage_days
        return deal_kpis.evaluation_velocity(
            self.scoped("deals"), self.calendar, fast_days
        )

    @cached_property
    def go_live_velocity(self) -> DataFrame:
        fast_days = self.settings.thresholds.fast_stage_days
        return deal_kpis.go_live_velocity(
            self.scoped("deals"), self.calendar, fast_days
        )
