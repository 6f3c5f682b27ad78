"""Account usage trends: trailing rates, sessions, retention cohorts and owner attribution.

``daily_df`` has one row per account and day (``snapshots.get_latest_amounts``). Resent rows are
deduplicated before any shuffle, so an account's window partition is bounded by the number of dates
rather than the number of source rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quartercast.functions.money import or_zero, safe_divide, zero_fill_exprs
from quartercast.operators.organisation import get_current_accounts
from quartercast.operators.relational import sum_by
from quartercast.operators.temporal_joins import AsOfDirection, as_of_join
from quartercast.operators.windows import TrailingWindow, sessionize, with_trailing_sums

RATE_WINDOWS = {
    "t7d": TrailingWindow(7),
    "t28d": TrailingWindow(28),
    "t7d_prev": TrailingWindow(7, back=7),
    "t28d_prev": TrailingWindow(28, back=28),
}
SUPPLIED_RATES = ("t7d", "t28d")

# Supplied rates are rounded to cents, so they may differ from the exact rate by this much.
RATE_TOLERANCE = Decimal("0.01")


def compute_trailing_rates(daily_df: DataFrame) -> DataFrame:
    """Compute trailing rates from daily amounts and flag mismatches with the supplied rates."""
    has_amount = F.col("amount").isNotNull().cast("int")
    sum_specs = {name: ("amount", window) for name, window in RATE_WINDOWS.items()}
    sum_specs |= {
        f"{name}_days": (has_amount, RATE_WINDOWS[name]) for name in SUPPLIED_RATES
    }
    supplied_columns = {name: f"supplied_{name}" for name in SUPPLIED_RATES}

    def exceeds_tolerance(name: str) -> Column:
        window_days = RATE_WINDOWS[name].days
        return (
            F.abs(F.col(supplied_columns[name]) * window_days - F.col(name))
            > RATE_TOLERANCE * window_days
        )

    sums_df = with_trailing_sums(
        daily_df.withColumnsRenamed(supplied_columns),
        ["account_id"],
        "usage_date",
        sum_specs,
    )
    return sums_df.select(
        "account_id",
        "usage_date",
        *(
            safe_divide(name, F.lit(window.days)).alias(name)
            for name, window in RATE_WINDOWS.items()
        ),
        *(F.col(f"{name}_days").cast("int") for name in SUPPLIED_RATES),
        *supplied_columns.values(),
        *(exceeds_tolerance(name).alias(f"{name}_differs") for name in SUPPLIED_RATES),
    )


def sessionize_usage(
    daily_df: DataFrame, cutoff: Column, max_gap_days: int
) -> DataFrame:
    """Group each account's days with positive usage into sessions and assign each a status.

    An account's last session is ``churned`` once no day after ``cutoff`` could extend it.
    """
    aggregates = F.count("*").alias("active_days"), F.sum("amount").alias("amount")
    active_df = daily_df.filter(F.col("amount") > 0)
    sessions_df = sessionize(
        active_df, ["account_id"], "usage_date", max_gap_days, *aggregates
    )
    account_window = Window.partitionBy("account_id").orderBy("first_date")
    status = (
        F.when(F.lead("first_date").over(account_window).isNotNull(), "resumed")
        .when(F.datediff("cutoff", "last_date") >= max_gap_days, "churned")
        .otherwise("ongoing")
    )
    return sessions_df.withColumn("cutoff", cutoff).select(
        "account_id",
        F.row_number().over(account_window).alias("spell_number"),
        "first_date",
        "last_date",
        "active_days",
        "amount",
        (F.datediff("first_date", F.lag("last_date").over(account_window)) - 1).alias(
            "idle_days_before"
        ),
        status.alias("status"),
    )


def find_usage_pauses(sessions_df: DataFrame, cutoff: Column) -> DataFrame:
    """Return the idle period after each ended :func:`sessionize_usage` session, up to ``cutoff``."""
    next_start = F.lead("first_date").over(
        Window.partitionBy("account_id").orderBy("first_date")
    )
    ended_df = sessions_df.withColumn("following", next_start).filter(
        F.col("status") != "ongoing"
    )
    return ended_df.select(
        "account_id",
        F.date_add("last_date", 1).alias("pause_start"),
        F.coalesce(F.date_sub("following", 1), cutoff).alias("pause_end"),
        "status",
    )


def build_retention_cohorts(daily_df: DataFrame, cutoff: Column) -> DataFrame:
    """Compute usage, net retention and a breakdown of changes per cohort and complete month.

    Accounts only have rows for months with usage. If the next month has none, the row also carries
    that month's churn. Inactive months are gap-filled per cohort, after aggregation.
    """
    month = F.col("month_start")
    amount = F.col("amount")
    cohort = F.col("cohort_month")
    last_complete_month = F.add_months(F.trunc(F.date_add(cutoff, 1), "month"), -1)
    with_month_df = daily_df.withColumn("month_start", F.trunc("usage_date", "month"))
    monthly_df = sum_by(
        with_month_df, ["account_id", "month_start"], ["amount"]
    ).filter(amount > 0)
    account_window = Window.partitionBy("account_id").orderBy(month)

    def is_consecutive_month(window: WindowSpec) -> Column:
        return F.lag(month).over(window) == F.add_months(month, -1)

    account_columns = {
        "cohort_month": F.min(month).over(account_window),
        "change": F.when(
            is_consecutive_month(account_window),
            amount - F.lag(amount).over(account_window),
        ),
        "stops": ~F.lead(month).over(account_window).eqNullSafe(F.add_months(month, 1)),
    }
    change = F.col("change")
    measures = {
        "active_accounts": F.lit(1),
        "amount": amount,
        "new_amount": F.when(month == cohort, amount),
        "returned": F.when((month > cohort) & change.isNull(), amount),
        "expansion": F.when(change > 0, change),
        "contraction": F.when(change < 0, change),
        "churned": F.when(F.col("stops"), -amount),
    }
    classified_df = monthly_df.withColumns(account_columns).withColumns(measures)
    totals_df = sum_by(classified_df, ["cohort_month", "month_start"], [*measures])

    cohort_window = Window.partitionBy(cohort).orderBy(month)
    month_offset = F.col("since")
    fill_end_month = F.least(
        F.add_months(F.lead(month).over(cohort_window), -1), "last_month"
    )
    cohort_columns = {
        "cohort_size": F.first("active_accounts").over(cohort_window),
        "first_amount": F.first(amount).over(cohort_window),
        "idle_months": F.months_between(fill_end_month, month).cast("int"),
        "churned_now": F.when(
            is_consecutive_month(cohort_window), F.lag("churned").over(cohort_window)
        ),
    }
    monthly_measures = {
        name: F.when(month_offset == 0, F.col(name)) for name in measures
    }
    monthly_measures["churned"] = F.when(month_offset == 0, F.col("churned_now")).when(
        month_offset == 1, F.col("churned")
    )
    return (
        totals_df.withColumn("last_month", last_complete_month)
        .filter(month <= F.col("last_month"))
        .withColumns(cohort_columns)
        .withColumn("since", F.explode(F.sequence(F.lit(0), "idle_months")))
        .withColumns(
            {**monthly_measures, "month_start": F.add_months(month, month_offset)}
        )
        .withColumns(zero_fill_exprs(measures))
        .select(
            "cohort_month",
            "month_start",
            "cohort_size",
            "active_accounts",
            "amount",
            safe_divide(amount, "first_amount").alias("net_retention"),
            *list(measures)[2:],
        )
    )


def attribute_usage_to_owners(daily_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Sum each account's monthly usage by its owner as of the usage date, adding the current owner.

    Usage before an account's first snapshot is attributed to it and marked ``backdated``.
    """
    version_columns = ("snapshot_date", "owner_id", "owner_name")
    owners_df = accounts_df.select("account_id", *version_columns)
    joined_df = as_of_join(
        daily_df,
        owners_df,
        ["account_id"],
        "usage_date",
        "snapshot_date",
        AsOfDirection.EARLIER_OR_FIRST,
    )
    basis = (
        F.when(F.col("snapshot_date") <= F.col("usage_date"), "as_of")
        .when(F.col("snapshot_date").isNotNull(), "backdated")
        .otherwise("unknown")
    )
    group_keys = ("account_id", "month_start", "basis", *version_columns)
    is_reassigned = ~F.col("owner_id").eqNullSafe(F.col("current_owner_id"))
    current_owners_df = get_current_accounts(
        accounts_df, F.col("owner_id").alias("current_owner_id")
    )
    return (
        joined_df.withColumns(
            {"month_start": F.trunc("usage_date", "month"), "basis": basis}
        )
        .groupBy(*group_keys)
        .agg(F.count("*").alias("usage_days"), or_zero(F.sum("amount")).alias("amount"))
        .join(current_owners_df, "account_id", "left")
        .withColumn("is_reassigned", is_reassigned)
        .select(
            *group_keys, "current_owner_id", "is_reassigned", "usage_days", "amount"
        )
    )
