"""Forecast inputs: targets, submitted calls, model forecasts and actual usage.

Seller metrics roll up everyone under the seller. Account metrics are attributed only to the direct
owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.functions.filters import in_scope
from quartercast.functions.money import row_sum, max_exprs, or_zero, zero_fill_exprs
from quartercast.operators.attribution import sum_by_member, sum_by_account_member
from quartercast.operators.organisation import get_current_accounts
from quartercast.operators.periods import FISCAL_QUARTER, Quarters
from quartercast.operators.ramp import HEALTH_COLUMNS
from quartercast.operators.relational import salted_join, union_by_name, sum_by
from quartercast.operators.snapshots import get_latest_snapshot
from quartercast.settings import Scope
from quartercast.sources.schemas import RATES

USAGE_MEASURES = ("actuals", *RATES)
CALLS = ("own_call", "call_with_actuals", "directs", "weighted")

# Components of an account's bottom-up forecast.
_BOTTOM_UP_PARTS = (
    "organic_baseline",
    "model_out_of_plan",
    "plan_adjustment",
    "open_in_plan",
)


def filter_by_grain(rows: DataFrame, grain: str) -> DataFrame:
    """Filter a mixed-grain table to its ``seller`` or ``account`` rows."""
    return rows.filter(F.col("grain") == grain)


def filter_quarterly_forecasts(model_forecasts: DataFrame) -> DataFrame:
    """Keep only quarterly model forecasts; the monthly rows would double-count the same usage."""
    return model_forecasts.filter(F.col("date_grain") == "Fiscal Quarter")


def with_owner(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Join account rows to members on ``user_id``, salted as one member may own many accounts."""
    return salted_join(rows, members, "user_id", ["account_id"])


def seller_targets(
    quotas: DataFrame, members: DataFrame, scope: Scope, target_type: str = "usage"
) -> DataFrame:
    """Return the maximum target per member and quarter in the latest snapshot."""
    group_keys = ["user_id", *FISCAL_QUARTER]
    return (
        get_latest_snapshot(filter_by_grain(quotas, "seller"))
        .filter(in_scope(scope) & (F.col("target_type") == target_type))
        .dropna(subset=group_keys)
        .groupBy("email", *group_keys)
        .agg(*max_exprs(["target"]))
        .join(members, "email", "left_semi")
        .groupBy(*group_keys)
        .agg(*max_exprs(["target"]))
    )


def _get_account_quotas(quotas: DataFrame) -> DataFrame:
    """Return the maximum target per account and quarter.

    The quarter number is parsed from the last character of ``quarter_label``.
    """
    quarter_suffix = F.substring("quarter_label", -1, 1)
    return (
        filter_by_grain(quotas, "account")
        .filter(
            quarter_suffix.isin("1", "2", "3", "4") & F.col("fiscal_year").isNotNull()
        )
        .withColumn("fiscal_quarter", quarter_suffix.try_cast("int"))
        .groupBy("account_id", *FISCAL_QUARTER)
        .agg(*max_exprs(["target"]))
    )


def account_targets(
    quotas: DataFrame, accounts: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return each current account's quarterly target, with its owner and the owner's regions."""
    current_accounts = get_current_accounts(
        accounts, F.col("owner_id").alias("user_id")
    )
    account_owners = with_owner(
        current_accounts, roster.select("user_id", "region_2", "region_3")
    )
    targets = _get_account_quotas(quotas).join(account_owners, "account_id")
    return targets.select(
        "account_id", *FISCAL_QUARTER, "user_id", "region_2", "region_3", "target"
    )


def latest_model(model_forecasts: DataFrame, scope: Scope) -> DataFrame:
    """Return the quarterly forecasts from the latest model run within the scope.

    The scope filter is applied first because regions are run on different days.
    """
    latest_run = get_latest_snapshot(model_forecasts.filter(in_scope(scope)))
    return filter_quarterly_forecasts(latest_run).withColumnRenamed("forecast", "model")


def account_model_forecast(model_forecasts: DataFrame, members: DataFrame) -> DataFrame:
    """Roll up :func:`latest_model` by account and period to the owner and all their managers."""
    group_keys = ["account_id", "quarter_end", "month_end"]
    return sum_by_member(model_forecasts, members, group_keys, ["model"]).select(
        "user_id", *group_keys, "model"
    )


def seller_model_forecast(model_forecasts: DataFrame, members: DataFrame) -> DataFrame:
    """Sum :func:`latest_model` by quarter across each member's whole organisation."""
    totals = sum_by_member(model_forecasts, members, ["quarter_end"], ["model"])
    return totals.select("user_id", "quarter_end", "model")


def submitted_calls(
    submissions: DataFrame, members: DataFrame, scope: Scope
) -> DataFrame:
    """Return the maximum of each call per member and quarter in the scope's latest snapshot.

    Nulls are preserved.
    """
    latest_submissions = get_latest_snapshot(
        filter_by_grain(submissions, "seller").filter(in_scope(scope))
    )
    calls = latest_submissions.groupBy("email", "quarter_end").agg(*max_exprs(CALLS))
    return calls.join(members, "email").select("user_id", "quarter_end", *CALLS)


def seller_calls(calls: DataFrame, seller_forecasts: DataFrame) -> DataFrame:
    """Left-join :func:`submitted_calls` to the model forecast and fill nulls with 0.

    A member and quarter without a submission produces no row.
    """
    joined = calls.join(seller_forecasts, ["user_id", "quarter_end"], "left")
    return joined.withColumns(zero_fill_exprs([*CALLS, "model"]))


def account_calls(
    submissions: DataFrame, members: DataFrame, model_forecasts: DataFrame
) -> DataFrame:
    """Sum members' latest monthly account calls by quarter and join the model forecast.

    The model forecast is already quarterly, so it is joined after the aggregation. An account has
    no direct reports, so ``directs`` equals ``own_call``.
    """
    group_keys = ["user_id", "account_id", "quarter_end"]
    latest_submissions = get_latest_snapshot(filter_by_grain(submissions, "account"))
    submitters = with_owner(
        latest_submissions.select("user_id", "account_id").distinct(), members
    )
    account_forecasts = sum_by_account_member(
        model_forecasts, submitters, ["quarter_end", "month_end"], ["model"]
    )
    return (
        sum_by(
            latest_submissions,
            group_keys,
            ["own_call", "call_with_actuals", "weighted"],
        )
        .join(
            account_forecasts.groupBy(*group_keys).agg(*max_exprs(["model"])),
            group_keys,
            "left",
        )
        .transform(with_owner, members)
        .withColumn("directs", F.col("own_call"))
        .select(*group_keys, *(or_zero(name).alias(name) for name in (*CALLS, "model")))
    )


def compute_owner_ramp(
    increments: DataFrame, usage: DataFrame, members: DataFrame
) -> DataFrame:
    """Sum open-deal ramp by account and quarter for the members who own the account in ``usage``."""
    account_owners = usage.select(
        F.col("owner_id").alias("user_id"), "account_id"
    ).distinct()
    return sum_by_account_member(
        increments, with_owner(account_owners, members), ["fq"], HEALTH_COLUMNS
    )


def parent_account_plans(
    quotas: DataFrame,
    submissions: DataFrame,
    accounts: DataFrame,
    members: DataFrame,
    quarters: Quarters,
    scope: Scope,
) -> DataFrame:
    """Roll up account targets and calls to parent accounts, for the owner and all their managers.

    Targets are included only for in-scope accounts. ``directs`` is the bottom-up forecast: the sum
    of the organic baseline, out-of-plan model forecast, plan adjustment and in-plan open deals.
    """
    call_columns = ["own_call", "weighted", "model", "directs"]
    measures = ["target", *call_columns]
    targets = quarters.attach(_get_account_quotas(quotas), *FISCAL_QUARTER)
    monthly_calls = quarters.attach(
        get_latest_snapshot(filter_by_grain(submissions, "account")), "quarter_end"
    )
    bottom_up_forecast = row_sum(_BOTTOM_UP_PARTS)
    calls = sum_by(
        monthly_calls.withColumn("directs", bottom_up_forecast),
        ["account_id", "fq"],
        call_columns,
    )
    is_in_scope = in_scope(scope).alias("in_scope")
    account_parents = get_current_accounts(
        accounts, "parent_account", "chain", is_in_scope
    )
    plans = (
        union_by_name([targets, calls.withColumn("is_call", F.lit(True))])
        .join(account_parents.filter(F.col("parent_account").isNotNull()), "account_id")
        .filter(F.col("is_call") | F.col("in_scope"))
    )
    totals = sum_by_member(plans, members, ["parent_account", "fq"], measures)
    return totals.select("user_id", "parent_account", "fq", *measures)


def aggregate_member_actuals(
    usage: DataFrame, members: DataFrame, scope: Scope, *keys: str
) -> DataFrame:
    """Sum quarterly usage and rates by ``keys`` for each member's organisation, preserving nulls."""
    group_keys = [*keys, "quarter_start"]
    totals = sum_by_member(
        usage.filter(in_scope(scope)), members, group_keys, USAGE_MEASURES
    )
    return totals.select("user_id", "email", *group_keys, *USAGE_MEASURES)


def account_actuals(
    usage: DataFrame, members: DataFrame, territory: DataFrame, scope: Scope
) -> DataFrame:
    """Sum quarterly usage and rates by account and that quarter's owner, filling nulls with 0.

    Regions come from the account's original territory, not from its owner.
    """
    group_keys = ["user_id", "account_id", "quarter_start"]
    scoped_usage = usage.filter(in_scope(scope)).withColumnRenamed(
        "owner_id", "user_id"
    )
    return (
        sum_by(scoped_usage, group_keys, USAGE_MEASURES, *max_exprs(["account_name"]))
        .transform(with_owner, members)
        .join(territory, "account_id", "left")
        .select(*group_keys, "account_name", "region_2", "region_3", *USAGE_MEASURES)
        .withColumns(zero_fill_exprs(USAGE_MEASURES))
    )
