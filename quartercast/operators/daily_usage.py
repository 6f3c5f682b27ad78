"""Aggregate daily usage that has one row per account and day (``snapshots.latest_loads``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.fiscal_calendar import Period
from quartercast.functions.money import or_zero
from quartercast.operators.attribution import sum_by_member
from quartercast.operators.relational import union_by_name
from quartercast.sources.schemas import MONEY_TOTAL


def week_end(date_column: str) -> Column:
    """Return the last day of the Saturday-to-Friday week containing the date."""
    return F.next_day(F.date_sub(date_column, 1), "Friday")


def aggregate_weekly_member_usage(
    daily_usage: DataFrame, members: DataFrame
) -> DataFrame:
    """Sum the account-days and usage attributed to each member, per ``week_end``."""
    measures = {"account_days": F.lit(1), "amount": or_zero("amount")}
    totals = sum_by_member(
        daily_usage.withColumns(measures), members, ["week_end"], list(measures)
    )
    return totals.select("user_id", "week_end", *measures)


def update_quarter_projection(
    new_usage: DataFrame,
    superseded_usage: Sequence[DataFrame],
    previous_projections: Sequence[DataFrame],
    quarter: Period,
) -> DataFrame:
    """Project each account's quarter-to-date usage to quarter end at its latest 7-day rate.

    Updates ``previous_projections`` incrementally by adding ``new_usage`` and subtracting
    ``superseded_usage``, so unchanged days aren't read again.
    """
    rename_map = {"last_date": "usage_date", "quarter_to_date": "amount"}
    inputs = [
        new_usage.withColumn("is_new", F.lit(True)),
        *(
            df.withColumnsRenamed(rename_map).withColumn("is_new", F.lit(False))
            for df in previous_projections
        ),
        *(
            df.select("account_id", (-F.col("amount")).alias("amount"))
            for df in superseded_usage
        ),
    ]
    by_account = union_by_name(inputs).groupBy("account_id")
    totals = by_account.agg(
        F.max("usage_date").alias("last_date"),
        or_zero(F.sum("amount")).cast(MONEY_TOTAL).alias("quarter_to_date"),
        or_zero(F.max_by("t7d", F.struct("usage_date", "is_new"))).alias("t7d"),
    )
    projection = F.col("quarter_to_date") + F.col("t7d") * F.col("days_left")
    with_days_left = totals.withColumn(
        "days_left", F.datediff(F.lit(quarter.end), "last_date")
    )
    return with_days_left.withColumn("projection", projection)
