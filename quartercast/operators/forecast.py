"""Quarterly forecasts: actuals plus projected run rate plus confidence-weighted open deals.

Sellers, accounts and parent accounts share the same logic; only the key differs. Every window is
partitioned by that key, so a partition has at most one row per quarter in the calendar.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions.money import (
    growth_rate,
    or_zero,
    safe_divide,
    zero_fill_exprs,
)
from quartercast.operators.periods import FISCAL_QUARTER, Quarters, days_left
from quartercast.operators.ramp import HEALTH_COLUMNS
from quartercast.operators.relational import left_join_by_period
from quartercast.settings import Scenario
from quartercast.sources.schemas import RATES, MONEY_TOTAL

SELLER_KEY = ("user_id",)
ACCOUNT_KEY = ("user_id", "account_id")

SELLER_COLUMNS = ("user_id", "email", "fq")
ACCOUNT_COLUMNS = (*ACCOUNT_KEY, "fq", "account_name", "region_2", "region_3")
CALL_COLUMNS = ("own_call", "directs", "weighted", "model")
PLAN_COLUMNS = ("target", *CALL_COLUMNS)
RATE_COLUMNS = ("outcome", *RATES, "rest_t7d", "rest_t28d", "required_rate")
SCENARIO_COLUMNS = (
    *HEALTH_COLUMNS,
    "previous",
    "target_growth",
    "baseline",
    "baseline_label",
    "flat_t7d",
    "flat_t28d",
    "best",
    "worst",
)

# Dashboard labels for the baseline of closed, current and future quarters. OG stands
# for organic growth.
CLOSED_BASELINE = "Baseline"
CURRENT_BASELINE = "Baseline (T7D Projection + OG)"
FUTURE_BASELINE = "Baseline (previous quarter's forecast) + OG"


def _zero_if_closed(value: Column) -> Column:
    return F.when(F.col("is_closed"), 0).otherwise(value)


def _actuals_if_closed(call_column: str) -> Column:
    """Return actuals for closed quarters and the given forecast call otherwise."""
    return F.when(F.col("is_closed"), F.col("actuals")).otherwise(F.col(call_column))


def with_run_rate(
    rows: DataFrame, key: Sequence[str], cutoff: Column, zero_is_missing: bool
) -> DataFrame:
    """Fill missing daily rates and project them over the quarter's remaining days.

    Future quarters have no rate, so they fall back to the rate of the key's latest started quarter,
    or of its earliest quarter if none has started. ``required_rate`` is the daily usage needed to
    meet the forecast call, or null where undefined.
    """
    started_on = F.when(
        F.col("is_closed") | F.col("is_current"), F.col("quarter_start")
    )
    fallback_window = Window.partitionBy(*key).orderBy(
        started_on.desc_nulls_last(), "quarter_start"
    )

    def fill_missing_rate(rate: str) -> Column:
        observed_rate = (
            F.nullif(F.col(rate), F.lit(0)) if zero_is_missing else F.col(rate)
        )
        return F.coalesce(observed_rate, F.first(rate).over(fallback_window))

    remaining_days = F.col("days_left")
    filled_rates = {rate: fill_missing_rate(rate) for rate in RATES}
    return rows.withColumns(
        {**filled_rates, "days_left": days_left(cutoff)}
    ).withColumns(
        {
            "rest_t7d": _zero_if_closed(F.col("t7d") * remaining_days).cast(
                MONEY_TOTAL
            ),
            "rest_t28d": _zero_if_closed(F.col("t28d") * remaining_days).cast(
                MONEY_TOTAL
            ),
            "required_rate": safe_divide(
                F.col("own_call") - or_zero("actuals"), remaining_days
            ),
            "outcome": or_zero(_actuals_if_closed("own_call")),
        }
    )


def _compute_run_rate(
    actuals: DataFrame,
    calls: DataFrame,
    targets: DataFrame,
    quarters: Quarters,
    cutoff: Column,
    key: Sequence[str],
) -> DataFrame:
    plans = [
        quarters.attach(targets, *FISCAL_QUARTER).select(
            *key, "quarter_start", "target"
        ),
        quarters.attach(calls, "quarter_end").select(
            *key, "quarter_start", *CALL_COLUMNS
        ),
    ]
    joined = quarters.attach(
        left_join_by_period(actuals, plans, key, "quarter_start"), "quarter_start"
    )
    return with_run_rate(joined, key, cutoff, zero_is_missing=True).withColumns(
        {
            "own_call": _actuals_if_closed("own_call"),
            "directs": _actuals_if_closed("directs"),
            **zero_fill_exprs(["actuals", "required_rate"]),
        }
    )


def seller_run_rate(
    actuals: DataFrame,
    calls: DataFrame,
    targets: DataFrame,
    quarters: Quarters,
    cutoff: Column,
) -> DataFrame:
    """Return the target, calls and projected remaining usage per member and quarter with usage.

    Closed quarters report their actuals as the call. Missing targets and calls stay null.
    """
    run_rate = _compute_run_rate(actuals, calls, targets, quarters, cutoff, SELLER_KEY)
    return run_rate.select(*SELLER_COLUMNS, *PLAN_COLUMNS, "actuals", *RATE_COLUMNS)


def account_run_rate(
    actuals: DataFrame,
    calls: DataFrame,
    targets: DataFrame,
    quarters: Quarters,
    cutoff: Column,
) -> DataFrame:
    """Like :func:`seller_run_rate`, but per owner and account, with null targets and calls as 0."""
    run_rate = _compute_run_rate(actuals, calls, targets, quarters, cutoff, ACCOUNT_KEY)
    zero_filled = run_rate.withColumns(zero_fill_exprs(PLAN_COLUMNS))
    return zero_filled.select(*ACCOUNT_COLUMNS, *PLAN_COLUMNS, "actuals", *RATE_COLUMNS)


def _build_expected_ramp_columns(scenario: Scenario) -> dict[str, Column]:
    return {
        "expected_green": F.col("ramp_green") * scenario.green,
        "expected_yellow": F.col("ramp_yellow") * scenario.yellow,
        "expected_red": F.col("ramp_red") * scenario.red,
        "expected_unknown": F.col("ramp_unknown") * scenario.unknown,
    }


def best_case_ramp(scenario: Scenario) -> Column:
    """Return the best-case ramp: deals of every health status, weighted by confidence."""
    return reduce(operator.add, _build_expected_ramp_columns(scenario).values())


def worst_case_ramp(scenario: Scenario) -> Column:
    """Return the worst-case ramp: green deals only, weighted by confidence."""
    return _build_expected_ramp_columns(scenario)["expected_green"]


def build_scenario_components(scenario: Scenario) -> dict[str, Column]:
    """Build the best- and worst-case component columns for :func:`with_scenarios` output."""
    return {
        "open_actuals": _zero_if_closed(F.col("actuals")),
        "best_baseline": F.col("baseline") * scenario.best_growth,
        "worst_baseline": F.col("baseline") * scenario.worst_growth,
        **_build_expected_ramp_columns(scenario),
    }


def with_scenarios(
    run_rate: DataFrame,
    ramp: DataFrame,
    quarters: Quarters,
    key: Sequence[str],
    scenario: Scenario,
) -> DataFrame:
    """Add the :data:`SCENARIO_COLUMNS` to run-rate rows.

    The baseline is the expected remaining usage without new deals: 0 for a closed quarter, the
    7-day rate times the remaining days for the current quarter, and the previous quarter's outcome
    for a future quarter. "Previous" is the key's preceding row, so quarters without usage are
    skipped. A quarter's state comes from the calendar, whether or not the key has open deals.
    """
    is_closed = F.col("is_closed")
    is_current = F.col("is_current")
    actuals = F.col("actuals")
    baseline = F.col("baseline")
    quarter_window = Window.partitionBy(*key).orderBy("quarter_start")

    def select_by_quarter_state(
        closed: object, current: object, future: object
    ) -> Column:
        return F.when(is_closed, closed).when(is_current, current).otherwise(future)

    best_case = actuals + baseline * scenario.best_growth + best_case_ramp(scenario)
    worst_case = actuals + baseline * scenario.worst_growth + worst_case_ramp(scenario)
    return (
        quarters.attach(run_rate, "fq")
        .withColumn("previous", or_zero(F.lag("outcome").over(quarter_window)))
        .withColumn(
            "baseline", select_by_quarter_state(0, F.col("rest_t7d"), F.col("previous"))
        )
        .join(ramp.select(*key, "fq", *HEALTH_COLUMNS), [*key, "fq"], "left")
        .withColumns(zero_fill_exprs(HEALTH_COLUMNS))
        .withColumns(
            {
                "target_growth": or_zero(growth_rate("target", "previous")),
                "baseline_label": select_by_quarter_state(
                    CLOSED_BASELINE, CURRENT_BASELINE, FUTURE_BASELINE
                ),
                "flat_t7d": _zero_if_closed(actuals + F.col("rest_t7d")),
                "flat_t28d": _zero_if_closed(actuals + F.col("rest_t28d")),
                "best": best_case + scenario.best_adjustment,
                "worst": worst_case + scenario.worst_adjustment,
            }
        )
        .select(*run_rate.columns, *SCENARIO_COLUMNS)
    )
