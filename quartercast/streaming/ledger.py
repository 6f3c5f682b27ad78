"""Upserts into a stored table that holds the latest row per account and day."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.operators.daily_usage import week_end
from quartercast.operators.relational import estimate_task_count
from quartercast.operators.snapshots import latest_loads, deduplicate_skewed_accounts
from quartercast.plans.tables import cast_decimals_to_double
from quartercast.settings import DEFAULT_SETTINGS, Settings
from quartercast.sources.reader import open_sources
from quartercast.sources.store import CommitLog, StoredTable, TableStore

TABLE = "current_usage"
LOAD_KEY = ("account_id", "usage_date", "loaded_at")

# Loads older than this many days are merged in a single batch.
RECENT_LOAD_DAYS = 2

_MOST_BROADCAST_KEYS = 2**18


def upsert(
    table: StoredTable,
    updates_df: DataFrame,
    part: Column,
    merge_fn: Callable[[DataFrame], DataFrame],
    key: Sequence[str] = (),
) -> list[str]:
    """Upsert ``updates_df`` into a table and return the names of the affected partitions.

    Only those partitions are read and rewritten, and they are committed atomically. ``merge_fn``
    reduces existing and new rows to one per key, with few table partitions per Spark partition. If
    it is order-independent and idempotent, so is the upsert. ``part`` must have bounded
    cardinality, such as days or hash buckets.

    A few late rows can affect many partitions. If ``key`` is given, those with the fewest updates
    pass only potentially matching rows to ``merge_fn`` and copy the rest without a shuffle.
    """
    if not table.exists:
        table.replace(merge_fn(updates_df), part=part)
        return table.parts
    update_counts = dict(updates_df.groupBy(part.cast("string")).count().collect())
    if not (affected_partitions := sorted(update_counts, key=update_counts.get)):
        return affected_partitions
    running_totals = zip(
        affected_partitions, accumulate(map(update_counts.get, affected_partitions))
    )
    sparse_partitions = [
        name for name, total in running_totals if key and total <= _MOST_BROADCAST_KEYS
    ]
    # Joining on the hash is null-safe, and collisions only send a few extra rows to the merge.
    key_hash = F.xxhash64(part, *key)
    keys_df = updates_df.filter(part.cast("string").isin(sparse_partitions)).select(
        key_hash.alias("arriving_key")
    )
    existing_df = table.read(sparse_partitions)
    join_condition = key_hash == F.col("arriving_key")
    matched_df, unmatched_df = (
        existing_df.join(F.broadcast(keys_df), join_condition, how)
        for how in ("semi", "anti")
    )
    merge_input_df = (
        table.read(set(affected_partitions) - set(sparse_partitions))
        .unionByName(matched_df)
        .unionByName(updates_df)
    )
    table.replace_parts(
        merge_fn(merge_input_df).unionByName(unmatched_df), part, affected_partitions
    )
    return affected_partitions


def _deduplicate_and_partition_by_week(loads: DataFrame) -> DataFrame:
    """Apply :func:`latest_loads` over balanced range partitions on week and account.

    A single shuffle both deduplicates the loads and keeps the number of files per day low.
    """
    with_week_df = loads.withColumn("usage_week", week_end("usage_date"))
    partitioned_df = with_week_df.repartitionByRange(
        estimate_task_count(loads), "usage_week", "account_id"
    )
    return latest_loads(partitioned_df, "usage_week").drop("usage_week")


def upsert_usage(
    ledger: StoredTable, load_df: DataFrame, part: str = "usage_date"
) -> list[str]:
    """Apply :func:`upsert` to daily usage, replacing a row only with one that was loaded later."""
    key = ("account_id", "usage_date")
    return upsert(
        ledger,
        deduplicate_skewed_accounts(load_df),
        F.col(part),
        _deduplicate_and_partition_by_week,
        key,
    )


def _build_load_date_filter(days: Sequence[date]) -> Column:
    if not days:
        return F.lit(False)
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    # The IN list implies the range, but only the range is pushed down to the Parquet scan.
    return F.expr(
        f"loaded_at >= TIMESTAMP_NTZ '{min(days)}' "
        f"AND loaded_at < TIMESTAMP_NTZ '{max(days) + timedelta(1)}' "
        f"AND to_date(loaded_at) IN ({date_literals})"
    )


def _compute_load_checksums(usage_df: DataFrame) -> dict[date, str]:
    """Return a checksum of the keys and load timestamps for each load date."""
    checksum = F.sum(F.xxhash64(*LOAD_KEY).cast("decimal(20,0)")).cast("string")
    return dict(usage_df.groupBy(F.to_date("loaded_at")).agg(checksum).collect())


def merge_usage_loads(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain ``current_usage`` with one row per account and day, and return its main columns.

    A load is all rows that arrived on one day, including late, restated and resent rows. Recent
    loads are merged individually and older ones in a single batch, and each merge rewrites only the
    affected days. A run reads only files added or modified since the last successful run. A load is
    skipped only if exactly the same keys and load timestamps were already merged.
    """
    sources = open_sources(spark, source_dir)
    store = TableStore(spark, output_dir)
    ledger = store.table(TABLE)
    load_log = CommitLog(store.folder / TABLE / "_loads")
    if not all(isinstance(checksum, str) for checksum in load_log.current.values()):
        raise ValueError(
            f"{TABLE} was stored by month and not by day; it needs a new folder"
        )
    processed_files = StoredTable(store.folder / TABLE / "_files")
    usage_df, files_df = sources.unread(
        "usage_daily", processed_files.read() if processed_files.exists else None
    )
    checksums = _compute_load_checksums(usage_df)
    pending_days = sorted(
        day
        for day, value in checksums.items()
        if load_log.current.get(str(day)) != value
    )
    recent_cutoff = settings.today - timedelta(RECENT_LOAD_DAYS)
    backfill_days = [day for day in pending_days if day < recent_cutoff]
    for days in [
        backfill_days,
        *([day] for day in pending_days if day >= recent_cutoff),
    ]:
        upsert_usage(ledger, usage_df.filter(_build_load_date_filter(days)))
        load_log.append(load_log.current | {str(day): checksums[day] for day in days})
    if files_df is not None:
        processed_files.replace(files_df)
    columns = (
        "account_id",
        "usage_date",
        "parent_account",
        "chain",
        "amount",
        "t7d",
        "t28d",
    )
    return cast_decimals_to_double(ledger.read().select(*columns, "loaded_at"))
