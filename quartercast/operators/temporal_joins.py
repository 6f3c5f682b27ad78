"""Temporal joins: as-of joins to versioned records, and range joins on date intervals.

By default, Spark evaluates a range condition on every pair of rows with the same key. Here dates
are binned and the bin is added to the join key, so only rows close in time are compared. All joins
are equi-joins, so Spark can broadcast them and adaptive query execution can split skewed keys.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from enum import Enum, auto
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bins are 2**5, 2**10, ... days wide. Each span uses the smallest width that needs at most 33 bins.
_BIN_BITS = range(5, 31, 5)


class AsOfDirection(Enum):
    """The direction in which :func:`as_of_join` searches. An exact date match takes precedence."""

    EARLIER = auto()
    LATER = auto()
    # Ties resolve to the earlier version.
    NEAREST = auto()
    # Dates before a key's first version fall back to that version.
    EARLIER_OR_FIRST = auto()


class Span(NamedTuple):
    """Column names for an inclusive date interval. A null or reversed span is empty."""

    first: str
    last: str


def _build_lookup_intervals(
    dates_df: DataFrame, versions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Split each key's timeline at every version date and the start of every lookup month.

    Each interval covers [``start``, ``until``) and carries the preceding and following versions.
    A key has at most one interval per date, which bounds the size of its window partition.
    """
    months_df = dates_df.select(
        *keys, F.trunc("start", "month").alias("start")
    ).distinct()
    boundaries_df = versions_df.unionByName(months_df, allowMissingColumns=True).dropna(
        subset=[*keys, "start"]
    )
    asc_window = Window.partitionBy(*keys).orderBy("start")
    desc_window = Window.partitionBy(*keys).orderBy(F.desc("start"))
    last_version = F.last("version", ignorenulls=True)
    interval_columns = {
        "until": F.lead("start").over(asc_window),
        "earlier": last_version.over(
            asc_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "later": last_version.over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    deduplicated_df = boundaries_df.groupBy(*keys, "start").agg(
        F.max("version").alias("version")
    )
    return deduplicated_df.withColumns(interval_columns).drop("version")


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    version_date_col: str,
    direction: AsOfDirection = AsOfDirection.EARLIER,
    tolerance_days: int | None = None,
) -> DataFrame:
    """Left join each row to at most one version, matching on ``keys`` as of ``date_col``.

    The two sides must share only the key columns. Version columns are null if no version matches
    within ``tolerance_days``, or if the row has a null key or date. Versions with the same key and
    ``version_date_col`` are deduplicated by keeping the greatest, compared column by column.
    """
    version_columns = [name for name in versions_df.columns if name not in keys]
    if shared_columns := sorted(set(version_columns) & set(df.columns)):
        raise ValueError(
            f"both sides of the as-of join have the columns {shared_columns}"
        )
    packed_df = versions_df.select(
        *keys,
        F.col(version_date_col).alias("start"),
        F.struct(*version_columns).alias("version"),
    )
    intervals_df = _build_lookup_intervals(
        df.select(*keys, F.col(date_col).alias("start")), packed_df, keys
    )

    row_date = F.col(f"row.{date_col}")
    start = F.col("stretch.start")
    end = F.col("stretch.until")
    conditions = [F.col(f"row.{key}") == F.col(f"stretch.{key}") for key in keys]
    conditions += [F.trunc(row_date, "month") == F.trunc(start, "month")]
    conditions += [start <= row_date, end.isNull() | (row_date < end)]
    joined_df = df.alias("row").join(
        intervals_df.alias("stretch"), reduce(operator.and_, conditions), "left"
    )

    def distance(version: Column) -> Column:
        return F.abs(F.datediff(row_date, version[version_date_col]))

    earlier, later = F.col("stretch.earlier"), F.col("stretch.later")
    if tolerance_days is not None:
        earlier, later = (
            F.when(distance(v) <= tolerance_days, v) for v in (earlier, later)
        )
    earlier_or_later = F.coalesce(earlier, later)
    matched_version = {
        AsOfDirection.EARLIER: earlier,
        AsOfDirection.LATER: F.when(distance(earlier) == 0, earlier).otherwise(later),
        AsOfDirection.NEAREST: F.when(
            distance(later) < distance(earlier), later
        ).otherwise(earlier_or_later),
        AsOfDirection.EARLIER_OR_FIRST: earlier_or_later,
    }[direction]
    return joined_df.select(
        "row.*", *(matched_version[name].alias(name) for name in version_columns)
    )


def _date_bin(date: Column) -> Column:
    return F.call_function("shiftright", F.unix_date(date), F.col("bin_bits"))


def _join_points_to_spans(
    points_df: DataFrame,
    date: Column,
    spans_df: DataFrame,
    start: Column,
    end: Column,
    keys: Sequence[str],
) -> DataFrame:
    length = F.unix_date(end).cast("long") - F.unix_date(start)
    min_bin_bits = F.coalesce(
        *(F.when(length <= 32 << bits, bits) for bits in _BIN_BITS)
    )
    valid_spans_df = spans_df.filter(start <= end).withColumn("bin_bits", min_bin_bits)
    binned_spans_df = valid_spans_df.withColumn(
        "bin", F.explode(F.sequence(_date_bin(start), _date_bin(end)))
    )
    # Each date is looked up once per bin width in use, which is nearly always just the smallest.
    point_widths_df = points_df.withColumn(
        "bin_bits", valid_spans_df.select(F.collect_set("bin_bits")).scalar()
    )
    binned_points_df = point_widths_df.withColumn(
        "bin_bits", F.explode("bin_bits")
    ).withColumn("bin", _date_bin(date))
    joined_df = binned_points_df.join(
        binned_spans_df, [*keys, "bin_bits", "bin"]
    ).filter(date.between(start, end))
    return joined_df.drop("bin_bits", "bin")


def point_in_interval_join(
    df: DataFrame, spans_df: DataFrame, keys: Sequence[str], date_col: str, span: Span
) -> DataFrame:
    """Inner join each row to the spans that have the same ``keys`` and contain its ``date_col``.

    The two sides must share only the key columns. Long spans use wider bins, so a span explodes
    into at most 33 rows, even if it ends in the year 9999.
    """
    return _join_points_to_spans(
        df, F.col(date_col), spans_df, F.col(span.first), F.col(span.last), keys
    )


def interval_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_span: Span,
    right_span: Span,
) -> DataFrame:
    """Inner join overlapping spans with the same ``keys``, returning each pair exactly once.

    Each pair is matched on the later of its two start dates, so no deduplication is needed.
    """
    left_start, left_end, right_start, right_end = map(F.col, (*left_span, *right_span))
    left_df = left_df.filter(left_start <= left_end)
    right_df = right_df.filter(right_start <= right_end)
    left_later_df = _join_points_to_spans(
        left_df, left_start, right_df, right_start, right_end, keys
    )
    day_after_left_start = F.date_add(left_start, 1)
    right_later_df = _join_points_to_spans(
        right_df, right_start, left_df, day_after_left_start, left_end, keys
    )
    return left_later_df.unionByName(right_later_df)


def count_overlaps(spans_df: DataFrame, keys: Sequence[str], span: Span) -> DataFrame:
    """For each distinct key and non-empty span, count the other rows whose spans overlap it.

    ``overlaps`` is the number of other spans that start on or before its end, minus those that end
    before its start. Both are running counts per key, which avoids comparing spans pairwise.
    """
    span_counts_df = (
        spans_df.filter(F.col(span.first) <= F.col(span.last))
        .groupBy(*keys, *span)
        .count()
    )
    running_window = Window.partitionBy(*keys).orderBy("day")
    is_last = F.col("is_last")
    start_count = F.col("count") * (1 - is_last)
    end_count = F.col("count") * is_last
    daily_counts_df = (
        span_counts_df.select(
            *keys, "count", F.posexplode(F.array(*span)).alias("is_last", "day")
        )
        .groupBy(*keys, "day")
        .agg(F.sum(start_count).alias("opened"), F.sum(end_count).alias("closed"))
        .withColumn("started", F.sum("opened").over(running_window))
        .withColumn("ended", F.sum("closed").over(running_window) - F.col("closed"))
    )
    for endpoint_col, count_col in (span.last, "started"), (span.first, "ended"):
        span_counts_df = span_counts_df.join(
            daily_counts_df.select(*keys, F.col("day").alias(endpoint_col), count_col),
            [*keys, endpoint_col],
        )
    return span_counts_df.select(
        *keys, *span, (F.col("started") - F.col("ended") - 1).alias("overlaps")
    )
