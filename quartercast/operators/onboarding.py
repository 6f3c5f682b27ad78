"""Actual account usage during deal onboarding."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.functions.money import or_zero, safe_divide, zero_fill_exprs
from quartercast.operators.deals import with_schedule
from quartercast.operators.ramp import level_on
from quartercast.operators.temporal_joins import (
    Span,
    interval_join,
    count_overlaps,
    point_in_interval_join,
)

# Number of days before onboarding that are averaged for an account's baseline rate.
BASE_DAYS = 28

# Gains are scaled by a common multiple of BASE_DAYS and every month length, so sums stay exact
# until a single final division.
_COMMON_DENOMINATOR = math.lcm(BASE_DAYS, 28, 29, 30, 31)
_DECIMAL_TYPE = "decimal(38,2)"

_ONBOARDING_SPAN = Span("onboarding_date", "span_end")


def _scaled_planned_usage() -> Column:
    """Sum each day's ramp level divided by its month's length over a deal's onboarding span.

    The result is scaled by :data:`_COMMON_DENOMINATOR`. Aggregating month by month avoids building
    an array of every day, even for very long spans.
    """
    start_date, end_date = map(F.col, _ONBOARDING_SPAN)
    zero = F.lit(0).cast(_DECIMAL_TYPE)
    first_month = F.trunc(start_date, "month")

    def add_day(acc: Column, epoch_day: Column) -> Column:
        return (
            acc
            + or_zero(level_on(F.date_from_unix_date(epoch_day), kind=_DECIMAL_TYPE))
        ).cast(_DECIMAL_TYPE)

    def add_month(acc: Column, month_offset: Column) -> Column:
        month_start = F.add_months(first_month, month_offset)
        date_bounds = F.greatest(month_start, start_date), F.least(
            F.last_day(month_start), end_date
        )
        level_sum = F.aggregate(
            F.sequence(*map(F.unix_date, date_bounds)), zero, add_day
        )
        weight = (_COMMON_DENOMINATOR / F.dayofmonth(F.last_day(month_start))).cast(
            "int"
        )
        return (acc + level_sum * weight).cast(_DECIMAL_TYPE)

    last_offset = F.months_between(F.trunc(end_date, "month"), first_month).cast("int")
    planned_usage = F.aggregate(F.sequence(F.lit(0), last_offset), zero, add_month)
    return F.when(start_date <= end_date, planned_usage).otherwise(zero)


def ramp_backtest(
    deals: DataFrame, usage_daily: DataFrame, first_day: Column, cutoff: Column
) -> DataFrame:
    """Compare each deal's planned ramp during onboarding with its account's actual usage increase.

    ``usage_daily`` has one row per account and day, from ``first_day`` to ``cutoff``. A deal is
    backtested if that range covers the :data:`BASE_DAYS` before its onboarding, and only up to
    ``cutoff``. An account's usage is attributed in full to each of its deals, so
    ``overlapping_deals`` counts the others that share it. Spans are deduplicated by account and
    dates before the join to daily usage, and deals are never self-joined.
    """
    start = F.col("onboarding_date")
    usage_date = F.col("usage_date")
    is_covered = start.between(F.date_add(first_day, BASE_DAYS), cutoff)
    # Reversed dates give an empty span that ends on the day before it starts.
    span_end = F.greatest(F.least("live_date", cutoff), F.date_sub(start, 1))
    valid_deals = deals.dropna(subset=["account_id", "live_date"])
    eligible_deals = valid_deals.filter(
        F.col("is_incremental") & is_covered
    ).withColumn("span_end", span_end)

    join_keys = ["account_id", *_ONBOARDING_SPAN]
    spans = (
        eligible_deals.select(*join_keys)
        .distinct()
        .withColumn("base_start", F.date_sub(start, BASE_DAYS))
    )
    usage = (
        point_in_interval_join(
            usage_daily,
            spans,
            ["account_id"],
            "usage_date",
            Span("base_start", "span_end"),
        )
        .groupBy(*join_keys)
        .agg(
            F.count_if(usage_date >= start).alias("usage_days"),
            F.sum(F.when(usage_date >= start, F.col("amount"))).alias("actual"),
            F.sum(F.when(usage_date < start, F.col("amount"))).alias("base"),
        )
    )
    span_days = F.datediff("span_end", start) + 1
    scaled_actual_gain = (F.col("actual") * BASE_DAYS - F.col("base") * span_days) * (
        _COMMON_DENOMINATOR // BASE_DAYS
    )
    scaled_gains = {
        "actual_gain": scaled_actual_gain,
        "planned_gain": F.col("planned_parts"),
        "gain_error": F.col("planned_parts") - scaled_actual_gain,
    }
    return (
        with_schedule(eligible_deals)
        .select(
            "deal_id",
            "stage",
            *join_keys,
            _scaled_planned_usage().alias("planned_parts"),
        )
        .join(usage, join_keys, "left")
        .join(
            count_overlaps(eligible_deals, ["account_id"], _ONBOARDING_SPAN),
            join_keys,
            "left",
        )
        .withColumns(zero_fill_exprs(["usage_days", "actual", "base", "overlaps"]))
        .select(
            "deal_id",
            "account_id",
            "stage",
            span_days.alias("span_days"),
            "usage_days",
            "actual",
            safe_divide("base", F.lit(BASE_DAYS)).alias("base_rate"),
            *(
                safe_divide(gain, F.lit(_COMMON_DENOMINATOR)).alias(name)
                for name, gain in scaled_gains.items()
            ),
            F.col("overlaps").alias("overlapping_deals"),
        )
    )


def find_onboarding_pauses(deals: DataFrame, pauses: DataFrame) -> DataFrame:
    """Return one row per deal and account usage pause that overlaps its onboarding span."""
    deal_span = Span("onboarding_date", "live_date")
    pause_span = Span("pause_start", "pause_end")
    deal_dates = deals.select("deal_id", "account_id", *deal_span)
    overlap_days = (
        F.datediff(
            F.least(deal_span.last, pause_span.last),
            F.greatest(deal_span.first, pause_span.first),
        )
        + 1
    )
    joined = interval_join(deal_dates, pauses, ["account_id"], deal_span, pause_span)
    return joined.select(
        *deal_dates.columns, *pause_span, "status", overlap_days.alias("idle_days")
    )
