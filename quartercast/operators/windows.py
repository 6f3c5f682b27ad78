"""Window aggregations: trailing sums, sessionization and distributed running totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions.money import or_zero
from quartercast.operators.relational import sum_by
from quartercast.sources.scratch import materialize


@dataclass(frozen=True)
class TrailingWindow:
    """A window of ``days`` calendar days that ends ``back`` days before the current row's date."""

    days: int
    back: int = 0

    def __post_init__(self) -> None:
        if self.days < 1 or self.back < 0:
            raise ValueError(
                "a trailing window needs at least one day, and can't lie ahead"
            )


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    sum_specs: Mapping[str, tuple[Column | str, TrailingWindow]],
) -> DataFrame:
    """Add a column per ``sum_specs`` entry, summing its value by key over a :class:`TrailingWindow`.

    Windows are measured in calendar days rather than rows, so missing days and nulls add nothing.
    Pass at most one row per key and day, so each window partition is bounded by the number of dates.

    Each sum is the difference of two running totals, so the cost per row is independent of window
    length and all windows share one shuffle and one sort. This is exact for decimals and integers.
    """
    key_window = Window.partitionBy(*keys).orderBy("day_number")

    def cumulative_sum(value: Column | str, offset_days: int) -> Column:
        return or_zero(
            F.sum(value).over(
                key_window.rangeBetween(Window.unboundedPreceding, -offset_days)
            )
        )

    columns = {
        name: cumulative_sum(value, window.back)
        - cumulative_sum(value, window.back + window.days)
        for name, (value, window) in sum_specs.items()
    }
    return (
        df.withColumn("day_number", F.unix_date(date_col))
        .withColumns(columns)
        .drop("day_number")
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    max_gap_days: int,
    *aggregates: Column,
) -> DataFrame:
    """Group each key's rows into sessions whose successive dates are at most ``max_gap_days`` apart.

    Returns one row per session with ``first_date``, ``last_date`` and the ``aggregates``. Rows with
    a null date are dropped. Spark merges each key's sorted rows incrementally, so it never buffers
    a whole session.
    """
    if max_gap_days < 0:
        raise ValueError("the gap within a session cannot be negative")
    # Add half a day so that the largest allowed gap does not fall on the window boundary.
    gap_duration = f"{24 * max_gap_days + 12} hours"
    window = F.session_window(F.col(date_col).cast("timestamp_ntz"), gap_duration)
    session_bounds = F.min(date_col).alias("first_date"), F.max(date_col).alias(
        "last_date"
    )
    return (
        df.groupBy(*keys, window)
        .agg(*session_bounds, *aggregates)
        .drop("session_window")
    )


def compute_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Replace each measure with its running total per key, sorted by ``order_by``, ties included.

    Unlike a plain window, this does not require all of a key's rows in one task. Each range
    partition sums its own rows and is offset by the subtotals of the preceding partitions.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    subtotal_keys = [*keys, "range"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in measures)
    ).alias("start")
    offsets_df = sum_by(partitioned_df, subtotal_keys, measures).select(
        F.struct(*subtotal_keys).alias("share"), offset
    )
    local_window = Window.partitionBy("share").orderBy(*order_by)
    running_totals = {
        name: or_zero(f"start.{name}") + or_zero(F.sum(name).over(local_window))
        for name in measures
    }
    joined_df = partitioned_df.withColumn("share", F.struct(*subtotal_keys)).join(
        offsets_df, "share"
    )
    return joined_df.withColumns(running_totals).select(*df.columns)
