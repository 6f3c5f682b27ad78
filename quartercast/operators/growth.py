"""Period-over-period usage growth and product mix.

Each report scans the compared periods once, aggregates them into one wide row per key, and only
then unpivots the measures.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping, Sequence
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.fiscal_calendar import FiscalCalendar, Period, Quarter
from quartercast.functions.literals import struct_array_literal
from quartercast.functions.money import growth_rate, safe_divide, sum_exprs
from quartercast.operators.organisation import get_current_accounts
from quartercast.operators.relational import sum_by


class Measure(NamedTuple):
    """A usage column and the fraction of total usage used as the denominator of its share."""

    column: str
    addressable: Decimal = Decimal(1)


TOTAL = "total"
MEASURES = {
    TOTAL: Measure("actuals"),
    "plan": Measure("planned_usage"),
    "catalog": Measure("catalog_amount", addressable=Decimal("0.8")),
    "database": Measure("database_amount"),
    "gateway": Measure("gateway_amount"),
    "warehouse": Measure("warehouse_amount"),
}

# Excludes the plan, which the predefined reports show as a separate target column.
_ACTUAL_MEASURES = tuple(name for name in MEASURES if name != "plan")

# Quarter over quarter, year over year for the same quarter, and year to date versus the same
# period of the prior year.
COMPARISONS = ("quarter", "year", "year_to_date")

_PERIOD_SCHEMA = (
    "fq string, comparison string, current_start date, current_end date, prior_start date,"
    " prior_end date"
)
_CHANGE_COLUMNS = ("current_value", "prior_value", "increment", "growth", "share")
_ACCOUNT_DETAIL_COLUMNS = (
    "account_name",
    "owner_name",
    "architect",
    "size_band",
    "annualized_usage",
)


def sum_by_period(
    usage: DataFrame, group_keys: Sequence[str], periods: Mapping[str, Period]
) -> DataFrame:
    """Sum usage into one row per key, with a ``<period>_<measure>`` column for each combination."""
    period_filters = {
        name: F.col("quarter_start").between(period.start, period.end)
        for name, period in periods.items()
    }
    agg_exprs = [
        F.sum(F.when(is_in_period, F.col(spec.column))).alias(f"{period}_{name}")
        for period, is_in_period in period_filters.items()
        for name, spec in MEASURES.items()
    ]
    return (
        usage.filter(reduce(operator.or_, period_filters.values()))
        .groupBy(*group_keys)
        .agg(*agg_exprs)
    )


def _unpivot_measures(
    totals: DataFrame,
    periods: Sequence[str],
    measures: Collection[str] = _ACTUAL_MEASURES,
) -> DataFrame:
    """Unpivot to one row per measure, with ``<period>_value`` and the last period's ``share``."""
    last_period = periods[-1]
    measure_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            *(F.col(f"{period}_{name}").alias(f"{period}_value") for period in periods),
            safe_divide(
                f"{last_period}_{name}",
                F.col(f"{last_period}_{TOTAL}") * spec.addressable,
            ).alias("share"),
        )
        for name, spec in MEASURES.items()
        if name in measures
    ]
    return totals.select("*", F.inline(F.array(*measure_structs)))


def _compare_periods(
    totals: DataFrame, measures: Collection[str] = _ACTUAL_MEASURES
) -> DataFrame:
    return _unpivot_measures(totals, ["prior", "current"], measures).withColumns(
        {
            "increment": F.col("current_value") - F.col("prior_value"),
            "growth": growth_rate("current_value", "prior_value"),
        }
    )


def _compare_periods_with_target(totals: DataFrame, *columns: str) -> DataFrame:
    return _compare_periods(totals).select(
        *columns, *_CHANGE_COLUMNS, F.col("current_plan").alias("target")
    )


def compute_owner_growth(
    usage: DataFrame, accounts: DataFrame, current: Period, prior: Period
) -> DataFrame:
    """Compute growth and product mix per district and current account owner."""
    owner_keys = ["region_3", "owner_name"]
    account_keys = ["account_id", "region_3"]
    account_totals = sum_by_period(
        usage, account_keys, {"current": current, "prior": prior}
    )
    owner_totals = (
        account_totals.join(
            get_current_accounts(accounts, "owner_name"), "account_id", "left"
        )
        .groupBy(*owner_keys)
        .agg(*sum_exprs(account_totals.drop(*account_keys).columns))
    )
    return _compare_periods_with_target(owner_totals, *owner_keys, "measure")


def compute_account_growth(
    usage: DataFrame, accounts: DataFrame, current: Period, prior: Period
) -> DataFrame:
    """Compute growth and product mix per account, enriched with current account details."""
    totals = sum_by_period(usage, ["account_id"], {"current": current, "prior": prior})
    enriched = totals.join(
        get_current_accounts(accounts, *_ACCOUNT_DETAIL_COLUMNS), "account_id", "left"
    )
    return _compare_periods_with_target(
        enriched, "account_id", "measure", *_ACCOUNT_DETAIL_COLUMNS
    )


def compute_half_year_growth(
    usage: DataFrame, calendar: FiscalCalendar, fiscal_year: int
) -> DataFrame:
    """Compute each account's growth over Q1 and Q2, starting from the prior fiscal year's Q4."""
    periods = {
        "q4": calendar.quarter(fiscal_year - 1, 4),
        "q1": calendar.quarter(fiscal_year, 1),
        "q2": calendar.quarter(fiscal_year, 2),
    }
    q4, q1, q2 = (F.col(f"{period}_value") for period in periods)
    return _unpivot_measures(
        sum_by_period(usage, ["account_id"], periods), list(periods)
    ).select(
        "account_id",
        "measure",
        q4,
        q1,
        q2,
        ((q2 - q1) + (q1 - q4)).alias("increment"),
        growth_rate(q1, q4).alias("q1_growth"),
        growth_rate(q2, q1).alias("q2_growth"),
        F.col("share").alias("q2_share"),
    )


def _get_comparison_periods(
    quarter: Quarter, calendar: FiscalCalendar
) -> dict[str, tuple[Period, Period]]:
    """Return the (current, prior) periods for each of the :data:`COMPARISONS`."""
    prior_year_quarter = calendar.quarter(quarter.fiscal_year - 1, quarter.number)
    ytd_periods = (
        Period(calendar.year(q.fiscal_year).start, q.end)
        for q in (quarter, prior_year_quarter)
    )
    period_pairs = (
        (quarter, calendar.quarter_before(quarter)),
        (quarter, prior_year_quarter),
        tuple(ytd_periods),
    )
    return dict(zip(COMPARISONS, period_pairs))


def _validate_choices(
    option_name: str, selected: Sequence[str], allowed: Collection[str]
) -> None:
    if (
        not selected
        or not set(selected) <= set(allowed)
        or len(set(selected)) < len(selected)
    ):
        raise ValueError(
            f"choose each of the {option_name} once, from {', '.join(allowed)}"
        )


def explore_growth(
    usage: DataFrame,
    accounts: DataFrame,
    calendar: FiscalCalendar,
    group_by: Sequence[str],
    measures: Sequence[str],
    quarters: Sequence[Quarter],
    comparisons: Sequence[str],
) -> DataFrame:
    """Compute growth and product mix, with one row per group, measure, quarter and comparison.

    Grouping columns come from ``usage`` if present, otherwise from the current account record. Rows
    are pre-aggregated by group and quarter, so only those totals are replicated per comparison.
    """
    _validate_choices(
        "groupings", group_by, dict.fromkeys([*usage.columns, *accounts.columns])
    )
    _validate_choices("measures", measures, MEASURES)
    _validate_choices("comparisons", comparisons, COMPARISONS)
    periods = [
        {"fq": quarter.label, "comparison": name}
        | {"current_start": current.start, "current_end": current.end}
        | {"prior_start": prior.start, "prior_end": prior.end}
        for quarter in dict.fromkeys(quarters)
        for name, (current, prior) in _get_comparison_periods(quarter, calendar).items()
        if name in comparisons
    ]
    quarter_start = F.col("quarter_start")
    min_date = min(row["prior_start"] for row in periods)
    max_date = max(q.end for q in quarters)
    measure_columns = [
        MEASURES[name].column for name in dict.fromkeys([TOTAL, *measures])
    ]
    period_usage = usage.filter(quarter_start.between(min_date, max_date))
    if lookup_columns := [name for name in group_by if name not in usage.columns]:
        usage_keys = [
            name for name in group_by if name not in ("account_id", *lookup_columns)
        ]
        period_usage = sum_by(
            period_usage, ["account_id", *usage_keys, quarter_start], measure_columns
        )
        period_usage = period_usage.join(
            get_current_accounts(accounts, *lookup_columns), "account_id", "left"
        )

    agg_exprs = [
        F.sum(
            F.when(
                quarter_start.between(F.col(f"{period}_start"), F.col(f"{period}_end")),
                F.col(spec.column),
            )
        ).alias(f"{period}_{name}")
        for period in ("current", "prior")
        for name, spec in MEASURES.items()
        if spec.column in measure_columns
    ]
    totals = (
        sum_by(period_usage, [*group_by, quarter_start], measure_columns)
        .select("*", F.inline(struct_array_literal(periods, _PERIOD_SCHEMA)))
        .groupBy(*group_by, "fq", "comparison")
        .agg(*agg_exprs)
    )
    return _compare_periods(totals, measures).select(
        *group_by, "measure", "fq", "comparison", *_CHANGE_COLUMNS
    )
