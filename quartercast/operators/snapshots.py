"""Helpers for tables that store history as dated snapshots or repeated loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.operators.relational import SLICE_ROWS, union_by_name

_MAX_SKEWED_ACCOUNTS = 2**12


def latest_date(df: DataFrame, column: str) -> Column:
    """Return a column's maximum as a scalar subquery, usable in any DataFrame's expressions."""
    return df.select(F.max(column)).scalar()


def get_latest_snapshot(df: DataFrame, column: str = "snapshot_date") -> DataFrame:
    """Return the rows of the latest snapshot in ``df``.

    The latest date is global, not per key: a key missing from the latest snapshot is treated as
    deleted. Filter before this call to get a scope's own latest snapshot, or after it to get the
    scope's rows in the table's latest snapshot. The date filter is pushed down to the scan.
    """
    return df.filter(F.col(column) == latest_date(df, column))


def data_cutoffs(sources: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Return one row with each source's latest date.

    ``sources`` maps each name to a DataFrame and its date column.
    """
    date_dfs = (
        df.select(F.col(column).alias(name)) for name, (df, column) in sources.items()
    )
    return union_by_name(date_dfs).select(
        *(F.max(name).alias(name) for name in sources)
    )


def latest_loads(usage: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by account, date and any additional ``keys``, keeping the latest load.

    Spark applies a top-1 window within each task before the shuffle, so each task emits one row
    per key regardless of how often a date was reloaded.
    """
    window = Window.partitionBy("account_id", "usage_date", *keys).orderBy(
        F.desc("loaded_at")
    )
    ranked_df = usage.withColumn("load_rank", F.row_number().over(window))
    return ranked_df.filter(F.col("load_rank") == 1).drop("load_rank")


def deduplicate_skewed_accounts(usage: DataFrame) -> DataFrame:
    """Apply :func:`latest_loads` to accounts too large for one task, leaving the rest unchanged.

    Accounts only get this large when the same dates are reloaded many times. The result can be
    shuffled by account directly, without each task first sorting or hashing its entire input.
    """
    skewed_accounts = (
        usage.groupBy("account_id").count().filter(F.col("count") > SLICE_ROWS)
    )
    largest_accounts = skewed_accounts.orderBy(F.desc("count")).take(
        _MAX_SKEWED_ACCOUNTS
    )
    if not (skewed_ids := [row.account_id for row in largest_accounts]):
        return usage
    is_skewed = F.coalesce(
        F.col("account_id").isin(skewed_ids), F.lit(None in skewed_ids)
    )
    return usage.filter(~is_skewed).unionByName(latest_loads(usage.filter(is_skewed)))


def get_latest_amounts(usage: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the ``amount`` and any ``extra_columns`` of :func:`latest_loads` without sorting."""
    agg_exprs = (
        F.max_by(name, "loaded_at").alias(name) for name in ("amount", *extra_columns)
    )
    return usage.groupBy("account_id", "usage_date").agg(*agg_exprs)
