"""Metrics recomputed from daily loads: weekly history, reconciliation and fiscal year outlook."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.fiscal_calendar import FiscalCalendar
from quartercast.functions.filters import in_scope
from quartercast.functions.fiscal import fiscal_quarter_start
from quartercast.functions.literals import struct_array_literal
from quartercast.functions.money import (
    growth_rate,
    max_exprs,
    or_zero,
    safe_divide,
    zero_fill_exprs,
)
from quartercast.operators.attribution import sum_by_member
from quartercast.operators.daily_usage import week_end
from quartercast.operators.forecast_inputs import USAGE_MEASURES, filter_by_grain
from quartercast.operators.organisation import get_current_accounts
from quartercast.operators.periods import Quarters, days_left
from quartercast.operators.relational import union_by_name, sum_by
from quartercast.operators.snapshots import (
    get_latest_amounts,
    latest_loads,
    get_latest_snapshot,
    deduplicate_skewed_accounts,
)
from quartercast.settings import Scope

# Each trailing rate's window as (length, offset of its end before the last day), in days.
_RATE_WINDOWS = {
    "t7d": (7, 0),
    "t28d": (28, 0),
    "t7d_prev": (7, 7),
    "t28d_prev": (28, 28),
}

# Limits the daily rows per task, since a task holds one entry in memory per account and day.
_MAX_ROWS_PER_TASK = 2**19


def _get_cutoff_dates(loads: DataFrame, report_dates: Sequence[date]) -> list[date]:
    """Return the latest usage date loaded as of each report date, or the report date if none is."""
    max_dates = loads.groupBy("known_from").agg(F.max("usage_date")).collect()
    return [
        max((day for week, day in max_dates if week <= as_of), default=as_of)
        for as_of in report_dates
    ]


def compute_run_rate_history(
    usage: DataFrame,
    members: DataFrame,
    scope: Scope,
    quarters: Quarters,
    report_dates: Sequence[date],
) -> DataFrame:
    """Compute each member's point-in-time projection for ``report_dates`` (Fridays, ascending).

    A load is valid from the first report date that includes it until a later load of the same usage
    date supersedes it. Loads are aggregated by validity interval before being expanded to report
    dates, so daily rows are never duplicated per week.
    """
    calendar = quarters.calendar
    after_last_report = report_dates[-1] + timedelta(weeks=1)
    known_from = F.least(
        F.greatest(week_end("loaded_at"), F.lit(report_dates[0])),
        F.lit(after_last_report),
    )
    # An out-of-scope row still supersedes older loads of its date, but is not attributed to anyone.
    chain = F.when(in_scope(scope), F.col("chain"))
    loads = usage.withColumns({"known_from": known_from, "chain": chain})
    cutoffs = _get_cutoff_dates(loads, report_dates)
    version_window = Window.partitionBy("account_id", "usage_date").orderBy(
        "known_from"
    )
    grouping_exprs = {
        "known_until": F.lead("known_from").over(version_window),
        "own_quarter": fiscal_quarter_start("usage_date", calendar),
        "rate_day": F.when(F.col("usage_date").isin(cutoffs), F.col("usage_date")),
    }
    versions = (
        latest_loads(loads, "known_from")
        .withColumns(grouping_exprs)
        .dropna(subset="chain")
    )
    interval_totals = sum_by(
        versions, ["chain", "known_from", *grouping_exprs], ["amount", "t7d"]
    )

    reports = struct_array_literal(
        (
            {
                "report_date": day,
                "quarter_start": calendar.quarter_of(day).start,
                "cutoff": cutoff,
            }
            for day, cutoff in zip(report_dates, cutoffs)
        ),
        "report_date date, quarter_start date, cutoff date",
    )
    report_date = F.col("report_date")
    is_final = F.col("known_until").isNull()
    is_valid = (F.col("known_from") <= report_date) & (
        is_final | (report_date < F.col("known_until"))
    )
    in_quarter = F.col("own_quarter") == F.col("quarter_start")
    on_cutoff = F.col("rate_day") == F.col("cutoff")
    amounts = {
        "actuals": F.when(is_valid & in_quarter, F.col("amount")),
        "t7d": F.when(is_valid & on_cutoff, F.col("t7d")),
        "final_actuals": F.when(is_final & in_quarter, F.col("amount")),
    }
    measures = {**amounts, "spans": F.when(is_valid & in_quarter, 1)}
    report_rows = (
        interval_totals.select("*", F.inline(reports))
        .filter(in_quarter | on_cutoff)
        .withColumns(measures)
    )
    totals = sum_by_member(
        report_rows, members, ["report_date", "quarter_start", "cutoff"], [*measures]
    )
    remaining_days = days_left(F.col("cutoff"))
    projection = F.col("actuals") + F.col("t7d") * remaining_days
    final_actuals = F.when(F.col("is_closed"), F.col("final_actuals"))
    return (
        quarters.attach(totals.filter(F.col("spans") > 0), "quarter_start")
        .withColumns(zero_fill_exprs(amounts))
        .select(
            "user_id",
            "report_date",
            "fq",
            "cutoff",
            remaining_days.alias("days_left"),
            "actuals",
            "t7d",
            projection.alias("projection"),
            final_actuals.alias("final_actuals"),
            growth_rate(projection, final_actuals).alias("projection_error"),
        )
    )


def _repartition_by_account(usage: DataFrame) -> DataFrame:
    """Repartition loads by account, targeting at most :data:`_MAX_ROWS_PER_TASK` rows per task."""
    loads = deduplicate_skewed_accounts(
        usage.select("account_id", "usage_date", "loaded_at", "amount")
    )
    parallelism = usage.sparkSession.sparkContext.defaultParallelism
    return loads.repartition(
        max(parallelism, math.ceil(loads.count() / _MAX_ROWS_PER_TASK)), "account_id"
    )


def reconcile_usage(
    usage_daily: DataFrame,
    usage_quarterly: DataFrame,
    quarters: Quarters,
    cutoff: Column,
) -> DataFrame:
    """Reconcile daily usage against booked figures per account and quarter started by ``cutoff``.

    A daily row is duplicated only into the next quarter, and only if a trailing window can include
    it. Daily rows are shuffled by account once and aggregated to quarters within the same task.
    """
    lookback_days = max(map(sum, _RATE_WINDOWS.values()))
    date_bounds = F.col("usage_date"), F.date_add("usage_date", lookback_days - 1)
    quarter_starts = F.array_distinct(
        F.array(*(fiscal_quarter_start(d, quarters.calendar) for d in date_bounds))
    )
    age_days = F.datediff(F.least("quarter_end", cutoff), "usage_date")
    in_quarter = F.col("usage_date") >= F.col("quarter_start")
    daily_exprs = {"actuals": F.when(in_quarter, F.col("amount"))} | {
        name: F.when(age_days.between(offset, offset + length - 1), F.col("amount"))
        for name, (length, offset) in _RATE_WINDOWS.items()
    }
    booked_exprs = {f"booked_{name}": F.col(name) for name in USAGE_MEASURES}

    def prepare_source(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
        started = quarters.attach(df, "quarter_start").filter(
            F.col("quarter_start") <= cutoff
        )
        return started.withColumns(columns).select("account_id", "fq", *columns)

    daily = get_latest_amounts(_repartition_by_account(usage_daily)).withColumn(
        "quarter_start", F.explode(quarter_starts)
    )
    sources = [
        prepare_source(daily, {**daily_exprs, "is_daily": in_quarter}),
        prepare_source(usage_quarterly, {**booked_exprs, "is_booked": F.lit(True)}),
    ]
    # Use boolean flags, because Spark falls back to a sort-based aggregate for strings.
    in_daily = F.bool_or("is_daily")
    in_booked = F.bool_or("is_booked")
    found_in = (
        F.when(in_daily & in_booked, "both")
        .when(in_daily, "daily")
        .when(in_booked, "booked")
    )
    group_keys = ["account_id", "fq"]
    totals = sum_by(
        union_by_name(sources),
        group_keys,
        [*daily_exprs, *booked_exprs],
        found_in.alias("found_in"),
    )
    divisors = {"actuals": 1} | {
        name: length for name, (length, _) in _RATE_WINDOWS.items()
    }

    def compute_gap(name: str) -> Column:
        return safe_divide(
            F.col(f"booked_{name}") * divisors[name] - or_zero(name),
            F.lit(divisors[name]),
        )

    return totals.dropna(subset="found_in").select(
        *group_keys,
        "found_in",
        *(
            safe_divide(or_zero(name), F.lit(divisor)).alias(name)
            for name, divisor in divisors.items()
        ),
        *booked_exprs,
        *(compute_gap(name).alias(f"gap_{name}") for name in divisors),
    )


def compute_fiscal_year_outlook(
    usage_quarterly: DataFrame,
    usage_daily: DataFrame,
    submissions: DataFrame,
    accounts: DataFrame,
    calendar: FiscalCalendar,
    fiscal_year: int,
) -> DataFrame:
    """Compute a fiscal year's target and forecast per district and owner.

    Only accounts in ``usage_quarterly`` are included. An account's monthly forecast uses its latest
    forecast calls, falling back to its usage if it has none.
    """
    year = calendar.year(fiscal_year)
    prior_year = calendar.year(fiscal_year - 1)

    def select_with_month(
        df: DataFrame, date_col: str, start_date: date, measure: str
    ) -> DataFrame:
        in_range = df.filter(F.col(date_col).between(start_date, year.end))
        return in_range.select(
            "account_id", F.trunc(date_col, "month").alias("month"), measure
        )

    usage = select_with_month(
        get_latest_amounts(usage_daily), "usage_date", prior_year.start, "amount"
    )
    latest_submissions = get_latest_snapshot(filter_by_grain(submissions, "account"))
    calls = select_with_month(latest_submissions, "month_start", year.start, "own_call")
    monthly_totals = sum_by(
        union_by_name([usage, calls]), ["account_id", "month"], ["amount", "own_call"]
    )
    is_current = F.col("month") >= year.start
    measures = {
        "forecast": F.when(is_current, F.coalesce("own_call", "amount")),
        "current_value": F.when(is_current, F.col("amount")),
        "prior_value": F.when(~is_current, F.col("amount")),
    }
    quarter_start = F.col("quarter_start")
    targets = usage_quarterly.filter(
        quarter_start.between(prior_year.start, year.end)
    ).withColumn("target", F.when(quarter_start >= year.start, F.col("planned_usage")))
    per_account = (
        sum_by(targets, ["account_id"], ["target"], *max_exprs(["region_3"]))
        .join(
            sum_by(monthly_totals.withColumns(measures), ["account_id"], [*measures]),
            "account_id",
            "left",
        )
        .join(get_current_accounts(accounts, "owner_name"), "account_id", "left")
    )
    return sum_by(
        per_account, ["region_3", "owner_name"], ["target", *measures]
    ).withColumns(
        {
            "attainment": safe_divide("forecast", "target"),
            "forecast_growth": growth_rate("forecast", "prior_value"),
        }
    )
