"""Forecasts per parent account, for each owner and every manager in their reporting chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.functions.captions import attainment_caption
from quartercast.functions.money import growth_rate, or_zero
from quartercast.operators.forecast import PLAN_COLUMNS, with_run_rate, with_scenarios
from quartercast.operators.periods import FISCAL_QUARTER, Quarters
from quartercast.operators.ramp import HEALTH_COLUMNS
from quartercast.operators.relational import left_join_by_period, union_by_name, sum_by
from quartercast.operators.variance import ALL_ACCOUNTS, build_gap_columns
from quartercast.settings import Scenario
from quartercast.sources.scratch import materialize

_KEY = ("user_id", "parent_account")
_PROJECTIONS = ("previous", "baseline", "flat_t7d", "flat_t28d", "best", "worst")
_SELLER_LEVEL_COLUMNS = ("target", "own_call", "directs")
_CALL_COMPARISON_COLUMNS = ("target", "best", "worst")


def parent_account_forecast(
    actuals: DataFrame,
    plans: DataFrame,
    ramp: DataFrame,
    quarters: Quarters,
    cutoff: Column,
    scenario: Scenario,
) -> DataFrame:
    """Compute best, worst and flat forecasts per member, parent account and quarter with usage.

    Plans are reported as submitted: closed quarters keep their forecast call, a rate of 0 is not
    treated as missing, and undefined ratios stay null. A null parent account has usage but matches
    no plans or deals.
    """
    quarterly_plans = quarters.attach(plans, "fq").select(
        *_KEY, "quarter_start", *PLAN_COLUMNS
    )
    base_forecast = (
        left_join_by_period(actuals, [quarterly_plans], _KEY, "quarter_start")
        .withColumn("actuals", or_zero("actuals"))
        .transform(quarters.attach, "quarter_start")
        .transform(with_run_rate, _KEY, cutoff, zero_is_missing=False)
    )
    return with_scenarios(base_forecast, ramp, quarters, _KEY, scenario).select(
        *_KEY,
        "fq",
        *PLAN_COLUMNS,
        "actuals",
        "t7d",
        "t28d",
        *HEALTH_COLUMNS,
        *_PROJECTIONS,
        growth_rate("target", "previous").alias("target_growth"),
        "required_rate",
        *build_gap_columns(_CALL_COMPARISON_COLUMNS),
    )


def with_totals(
    forecast: DataFrame, targets: DataFrame, calls: DataFrame, quarters: Quarters
) -> DataFrame:
    """Add a total row per member and quarter to the output of :func:`parent_account_forecast`.

    Seller-level targets and calls may differ from the sum over a seller's accounts, and override it
    in the total row when present. Ratios, gaps and the caption are derived after the override.
    The forecast is used twice, so it is materialized to avoid recomputation.
    """
    keys = ["user_id", "fq"]
    measures = (*PLAN_COLUMNS, "actuals", *_PROJECTIONS)
    details = materialize(forecast.select(*_KEY, "fq", *measures))
    seller_targets = quarters.attach(targets, *FISCAL_QUARTER).select(
        *keys, F.col("target").alias("stated_target")
    )
    seller_calls = quarters.attach(calls, "quarter_end").select(
        *keys,
        F.col("own_call").alias("stated_own_call"),
        F.col("directs").alias("stated_directs"),
    )
    overrides = {
        name: F.coalesce(f"stated_{name}", name) for name in _SELLER_LEVEL_COLUMNS
    }
    totals = (
        sum_by(details, keys, measures)
        .join(seller_targets, keys, "left")
        .join(seller_calls, keys, "left")
        .withColumns(
            {
                **overrides,
                "is_total": F.lit(True),
                "parent_account": F.lit(ALL_ACCOUNTS),
            }
        )
    )
    caption = attainment_caption(F.col("own_call"), F.col("target"), F.col("previous"))
    return union_by_name([details.withColumn("is_total", F.lit(False)), totals]).select(
        "user_id",
        "is_total",
        "parent_account",
        "fq",
        *measures,
        growth_rate("target", "previous").alias("target_growth"),
        *build_gap_columns(_CALL_COMPARISON_COLUMNS),
        caption.alias("label_own_call"),
    )
