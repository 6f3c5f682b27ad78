"""Forecast history: changes in calls between snapshots, and accuracy against actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.functions.filters import in_scope
from quartercast.functions.money import growth_rate, max_exprs, or_zero
from quartercast.operators.attribution import sum_by_member
from quartercast.operators.forecast_inputs import (
    filter_by_grain,
    filter_quarterly_forecasts,
)
from quartercast.operators.periods import Quarters
from quartercast.operators.snapshots import latest_date, get_latest_snapshot
from quartercast.settings import Scope


def compute_call_changes(
    submissions: DataFrame, members: DataFrame, scope: Scope
) -> DataFrame:
    """Compare each member's call per quarter between the scope's two latest snapshots.

    ``call_growth`` is the change as a fraction of the previous call, or 0 where that is undefined.
    """
    join_keys = ["email", "quarter_end"]
    history = filter_by_grain(submissions, "seller").filter(in_scope(scope))
    earlier_snapshots = history.filter(
        F.col("snapshot_date") < latest_date(history, "snapshot_date")
    )
    latest_calls = (
        get_latest_snapshot(history).groupBy(*join_keys).agg(*max_exprs(["own_call"]))
    )
    previous_calls = (
        get_latest_snapshot(earlier_snapshots)
        .groupBy(*join_keys)
        .agg(F.max("own_call").alias("previous_call"))
    )
    return (
        latest_calls.join(previous_calls, join_keys, "left")
        .join(members, "email")
        .select(
            "user_id",
            "quarter_end",
            "own_call",
            "previous_call",
            (F.col("own_call") - F.col("previous_call")).alias("call_change"),
            or_zero(growth_rate("own_call", "previous_call")).alias("call_growth"),
        )
    )


def compute_forecast_accuracy(
    actuals: DataFrame,
    submissions: DataFrame,
    model_forecasts: DataFrame,
    members: DataFrame,
    quarters: Quarters,
    scope: Scope,
) -> DataFrame:
    """Compute call and model errors per member and closed quarter, as fractions of actuals.

    Both forecasts use their last snapshot within the quarter, to avoid look-ahead bias.
    """
    calls = (
        _get_latest_in_quarter_forecasts(
            filter_by_grain(submissions, "seller").filter(in_scope(scope)), quarters
        )
        .groupBy("email", "fq")
        .agg(*max_exprs(["own_call"]))
    )
    latest_forecasts = _get_latest_in_quarter_forecasts(
        filter_quarterly_forecasts(model_forecasts).filter(in_scope(scope)), quarters
    )
    model_totals = sum_by_member(latest_forecasts, members, ["fq"], ["forecast"])
    return (
        quarters.attach(actuals, "quarter_start")
        .filter("is_closed")
        .join(calls, ["email", "fq"], "left")
        .join(
            model_totals.select("user_id", "fq", "forecast"), ["user_id", "fq"], "left"
        )
        .select(
            "user_id",
            "fq",
            "actuals",
            "own_call",
            F.col("forecast").alias("model"),
            growth_rate("own_call", "actuals").alias("call_error"),
            growth_rate("forecast", "actuals").alias("model_error"),
        )
    )


def _get_latest_in_quarter_forecasts(
    forecasts: DataFrame, quarters: Quarters
) -> DataFrame:
    """Return each quarter's forecasts from the last snapshot taken within that quarter."""
    in_quarter = quarters.attach(forecasts, "quarter_end").filter(
        F.col("snapshot_date").between(F.col("quarter_start"), F.col("quarter_end"))
    )
    # Safe to broadcast: one row per quarter, and a calendar has at most 200 quarters.
    last_snapshots = F.broadcast(
        in_quarter.groupBy("fq").agg(*max_exprs(["snapshot_date"]))
    )
    return in_quarter.join(last_snapshots, ["fq", "snapshot_date"])
