"""KPIs for open and closed deals: migration value and stage durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.fiscal_calendar import FiscalCalendar
from quartercast.functions.fiscal import (
    fiscal_year,
    quarter_label,
    normalize_quarter_label,
)
from quartercast.operators.deals import EVALUATING, LIVE

PHASES = ("validating", "scoping", "evaluating", "confirming", "onboarding")

# An approximate quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1_000


def migration_deal_value(deals: DataFrame, first_year: int) -> DataFrame:
    """Sum total and migration deal value per parent account, chain and go-live quarter.

    Includes live deals; excludes lost deals and upgrades.
    """
    aggregates = []
    for name in ("amount", "weighted"):
        value = F.col(f"quarterly_{name}")
        migration_value = F.when(F.col("is_migration"), value).otherwise(0)
        aggregates += [
            F.sum(value).alias(f"total_{name}"),
            F.sum(migration_value).alias(f"migration_{name}"),
        ]
    is_eligible = F.col("is_incremental") & (F.col("stage") <= LIVE)
    quarter = normalize_quarter_label("live_quarter").alias("fq")
    return (
        deals.filter(is_eligible & (F.col("live_fiscal_year") >= first_year))
        .groupBy("chain", "region_2", "parent_account", "live_fiscal_year", quarter)
        .agg(*aggregates)
    )


def evaluation_velocity(
    deals: DataFrame, calendar: FiscalCalendar, fast_days: int
) -> DataFrame:
    """Aggregate the time deals spent in evaluation, by architect and confirmation month."""
    month = F.substring(F.col("confirming_date").cast("string"), 1, 7).alias(
        "confirming_month"
    )
    evaluated_deals = deals.filter(F.col("stage") > EVALUATING)
    return _compute_velocity(
        evaluated_deals, "evaluating", "confirming_date", calendar, fast_days, month
    )


def go_live_velocity(
    deals: DataFrame, calendar: FiscalCalendar, fast_days: int
) -> DataFrame:
    """Aggregate how long live deals have been live, by architect and go-live quarter."""
    live_deals = deals.filter(F.col("stage") == LIVE)
    return _compute_velocity(
        live_deals, "live", "actual_live_date", calendar, fast_days
    )


def _compute_velocity(
    deals: DataFrame,
    phase: str,
    date_column: str,
    calendar: FiscalCalendar,
    fast_days: int,
    *keys: Column,
) -> DataFrame:
    """Summarize phase durations as counts and a sum, which dashboards can safely re-aggregate.

    Each measure is null rather than 0 when no deal qualifies, so charts show a gap.
    """
    days = F.col(f"days_{phase}")
    period_columns = {
        "fiscal_year": fiscal_year(date_column, calendar),
        "fq": quarter_label(date_column, calendar),
    }
    return (
        deals.filter(
            F.col("architect").isNotNull() & (F.col(date_column) >= calendar.start)
        )
        .withColumns(period_columns)
        .groupBy("chain", "region_2", "architect", *keys, *period_columns)
        .agg(
            F.sum(F.when(F.col(f"days_{phase}_all_time") == 0, 1)).alias(
                "skipped_count"
            ),
            F.sum(F.when(days.between(1, fast_days), 1)).alias("fast_count"),
            F.sum(F.when(days > 0, 1)).alias("timed_count"),
            F.sum(F.when(days > 0, days)).alias("days_sum"),
        )
    )


def compute_stage_durations(deals: DataFrame) -> DataFrame:
    """Estimate the median and 90th percentile of days in each stage, per region and product.

    Each task shuffles one small quantile sketch per group, regardless of group size. Stages that a
    deal skipped or hasn't reached are excluded.
    """
    keys = ["region_2", "product"]
    phase_columns = [F.col(f"days_{phase}").alias(phase) for phase in PHASES]
    quantiles = F.percentile_approx("days", [0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        deals.unpivot(keys, phase_columns, "phase", "days")
        .filter(F.col("days") > 0)
        .groupBy(*keys, "phase")
        .agg(
            F.count("*").alias("deal_count"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p90"),
        )
    )
