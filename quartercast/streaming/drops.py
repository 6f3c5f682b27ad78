"""Detect weekly drops in account usage from a stream of daily rows.

A restatement can overwrite a day of any age, so daily usage is kept in keyed state with no timeout.
The state key is an account and a 13-week period, and its state includes the preceding four weeks as
the baseline for the period's first weeks. Each key therefore holds at most 119 days, and a batch
reads and writes only the keys it has rows for, regardless of how long account histories grow.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quartercast.functions.money import or_zero, safe_divide
from quartercast.session import ship_package

PRIOR_WEEKS = 4
PERIOD_WEEKS = 13

# The epoch is a Saturday, so a day's week index is its day offset divided by seven.
_WEEK_ALIGNED_EPOCH = date(1970, 1, 3)

_DAY_DTYPE = np.dtype([("day", "<i4"), ("loaded_at", "<i8"), ("cents", "<i8")])
_ROW_DTYPE = np.dtype([("account_id", "<i8"), ("period", "<i8"), *_DAY_DTYPE.descr])

# Approximate number of rows a task buffers for each map-side combine before the shuffle.
_COMBINE_BUFFER_ROWS = 2**20

_PERIODS_SCHEMA = (
    "account_id long, period long, last_date date,"
    " drops array<struct<week_end: date, week_cents: decimal(22,0), prior_cents: decimal(22,0)>>"
)


def _find_group_ends(rows: np.ndarray, key: list[str]) -> np.ndarray:
    return np.flatnonzero(np.append(rows[key][1:] != rows[key][:-1], True))


def _keep_latest_loads(rows: np.ndarray) -> np.ndarray:
    """Return the latest load per key, sorted by key (all fields preceding ``loaded_at``)."""
    *key, loaded_at, _ = rows.dtype.names
    rows = rows[np.lexsort([rows[name] for name in (loaded_at, *reversed(key))])]
    return rows[_find_group_ends(rows, key)]


def _pack_by_key(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches)
    rows = np.empty(len(table), _ROW_DTYPE)
    for name in _ROW_DTYPE.names:
        rows[name] = table[name].cast(pa.int64())
    rows = _keep_latest_loads(rows)
    group_ends = _find_group_ends(rows, ["account_id", "period"])
    groups = np.split(
        rows[list(_DAY_DTYPE.names)].astype(_DAY_DTYPE), group_ends[:-1] + 1
    )
    keys = {name: rows[name][group_ends] for name in ("account_id", "period")}
    return pa.record_batch(
        {**keys, "days": pa.array([group.tobytes() for group in groups], pa.binary())}
    )


def _combine_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine buffered rows map-side into one per key, to avoid shuffling every resent duplicate."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _COMBINE_BUFFER_ROWS:
            yield _pack_by_key(buffer)
            buffer = []
    if buffer:
        yield _pack_by_key(buffer)


def _detect_drops(days: np.ndarray, period: int, below_percent: int) -> list[dict]:
    first_week = period * PERIOD_WEEKS - PRIOR_WEEKS
    weekly_totals = [0] * (PRIOR_WEEKS + PERIOD_WEEKS)
    for day, _, cents in days.tolist():
        weekly_totals[day // 7 - first_week] += cents
    drops = []
    for index in range(PRIOR_WEEKS, len(weekly_totals)):
        week_cents = weekly_totals[index]
        prior_cents = sum(weekly_totals[index - PRIOR_WEEKS : index])
        week_end_offset = 7 * (first_week + index) + 6
        is_drop = (
            prior_cents > 0
            and 100 * PRIOR_WEEKS * week_cents < below_percent * prior_cents
        )
        if is_drop and week_end_offset <= (date.max - _WEEK_ALIGNED_EPOCH).days:
            week_end = _WEEK_ALIGNED_EPOCH + timedelta(week_end_offset)
            drops.append(
                {
                    "week_end": week_end,
                    "week_cents": week_cents,
                    "prior_cents": prior_cents,
                }
            )
    return drops


def _update_period_state(
    below_percent: int, key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    old_state = bytes(state.get[0]) if state.exists else b""
    new_state = old_state
    for frame in frames:
        new_state = _keep_latest_loads(
            np.frombuffer(b"".join([new_state, *frame["days"]]), _DAY_DTYPE)
        ).tobytes()
    if new_state != old_state:
        state.update((new_state,))
        (account_id, period), days = map(int, key), np.frombuffer(new_state, _DAY_DTYPE)
        last_date = _WEEK_ALIGNED_EPOCH + timedelta(int(days["day"][-1]))
        summary = {
            "last_date": last_date,
            "drops": _detect_drops(days, period, below_percent),
        }
        yield pd.DataFrame([{"account_id": account_id, "period": period, **summary}])


def stream_changed_periods(usage_df: DataFrame, below_percent: int) -> DataFrame:
    """Transform a stream of daily usage into a stream of the periods whose state changed.

    Each row has ``last_date``, the period's latest usage date, and ``drops``, the weeks below
    ``below_percent`` of the average of the preceding :data:`PRIOR_WEEKS`, if that is positive.
    Incomplete weeks are included, because identifying them requires all of an account's periods.
    """
    ship_package(usage_df.sparkSession)
    day = F.datediff("usage_date", F.lit(_WEEK_ALIGNED_EPOCH))
    periods = (
        F.floor((day + 7 * week_offset) / (7 * PERIOD_WEEKS))
        for week_offset in (0, PRIOR_WEEKS)
    )
    keyed_df = usage_df.select(
        "account_id",
        F.explode(F.array_distinct(F.array(*periods))).alias("period"),
        day.alias("day"),
        "loaded_at",
        (or_zero("amount") * 100).cast("long").alias("cents"),
    )
    return (
        keyed_df.mapInArrow(
            _combine_partition, "account_id long, period long, days binary"
        )
        .groupBy("account_id", "period")
        .applyInPandasWithState(
            partial(_update_period_state, below_percent),
            _PERIODS_SCHEMA,
            "days binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def get_active_alerts(periods_df: DataFrame) -> DataFrame:
    """Return the drops in each account's completed weeks. Requires all of the account's periods."""
    latest_date = F.max("last_date").over(Window.partitionBy("account_id"))
    drops_df = periods_df.withColumn("last_date", latest_date).select(
        "*", F.inline("drops")
    )
    week_cents = F.col("week_cents")
    prior_cents = F.col("prior_cents")
    return drops_df.where(F.col("week_end") <= F.col("last_date")).select(
        "account_id",
        "week_end",
        safe_divide(week_cents, F.lit(700)).alias("week_rate"),
        safe_divide(prior_cents, F.lit(700 * PRIOR_WEEKS)).alias("prior_rate"),
        safe_divide(prior_cents - week_cents * PRIOR_WEEKS, prior_cents).alias(
            "drop_ratio"
        ),
    )
