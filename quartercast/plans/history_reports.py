"""Historical reports reconstructed from daily loads and dated snapshots."""

from __future__ import annotations

from calendar import FRIDAY
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.operators import load_history, versions
from quartercast.operators.relational import union_by_name
from quartercast.operators.snapshots import latest_date, get_latest_snapshot
from quartercast.plans.tables import Tables, cast_decimals_to_double
from quartercast.session import run_concurrently
from quartercast.settings import DEFAULT_SETTINGS, Settings
from quartercast.sources.store import TableStore

# Entity key column for each snapshot table whose history is tracked.
ENTITY_KEYS = {"sellers": "user_id", "accounts": "account_id"}


def backfill_run_rate_history(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Backfill each member's run-rate projection as of every Friday, with its forecast error.

    Overwrites only the ``run_rate_history`` partitions for Fridays from ``first`` to ``last``
    (by default, from the calendar start to today). Returns the full history.
    """
    calendar = settings.calendar
    first, last = first or calendar.start, last or min(settings.today, calendar.end)
    days = (first + timedelta(offset) for offset in range((last - first).days + 1))
    fridays = [day for day in days if day.weekday() == FRIDAY]
    if not fridays or first < calendar.start or last > calendar.end:
        raise ValueError(
            f"{first} to {last} must hold a Friday and lie within the calendar"
        )
    tables = Tables(spark, source_dir, settings)
    projections = load_history.compute_run_rate_history(
        tables.sources["usage_daily"],
        tables.members,
        settings.scope,
        tables.quarters,
        fridays,
    )
    history_table = TableStore(spark, output_dir).table("run_rate_history")
    partitions = set(map(str, fridays))
    history_table.replace_parts(
        projections.hint("rebalance", "report_date"), F.col("report_date"), partitions
    )
    return cast_decimals_to_double(history_table.read())


def reconcile_usage(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile each account's quarterly actuals and rates from daily loads with booked values."""
    tables = Tables(spark, source_dir, settings)
    tables.pin_cutoff()
    daily_usage = tables.sources["usage_daily"]
    booked_usage = tables.sources["usage_quarterly"]
    return cast_decimals_to_double(
        load_history.reconcile_usage(
            daily_usage, booked_usage, tables.quarters, tables.cutoff
        )
    )


def fiscal_year_outlook(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    fiscal_year: int | None = None,
) -> DataFrame:
    """Return the full-year outlook per district and owner (default: current fiscal year)."""
    tables = Tables(spark, source_dir, settings)
    outlook = load_history.compute_fiscal_year_outlook(
        tables.scoped("usage_quarterly"),
        tables.sources["usage_daily"],
        tables.sources["submissions"],
        tables.sources["accounts"],
        settings.calendar,
        fiscal_year or settings.current_year,
    )
    return cast_decimals_to_double(outlook)


def refresh_snapshot_history(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the SCD Type 2 history tables for sellers and accounts, regardless of scope.

    ``sellers_history`` and ``accounts_history`` contain all columns for each version. Each table is
    published only if replaying its written rows reproduces every snapshot exactly. Returns each
    version's validity interval and the reasons it started and ended.
    """
    sources = Tables(spark, source_dir, settings).sources
    store = TableStore(spark, output_dir)
    sources.check(list(ENTITY_KEYS))

    def refresh_history(source: str) -> DataFrame:
        snapshots = sources[source]
        key = ENTITY_KEYS[source]

        def validate_replay(written: DataFrame) -> None:
            if mismatch := versions.find_replay_mismatches(
                written, snapshots, key
            ).first():
                location = f"{key} {mismatch[key]} on {mismatch.snapshot_date}"
                raise ValueError(
                    f"the history of {source} has a {mismatch.fault} row for {location}"
                )

        table = store.table(f"{source}_history")
        table.replace(
            versions.build_version_history(snapshots, key), check=validate_replay
        )
        entity_cols = F.lit(source).alias("source"), F.col(key).alias("entity_id")
        return table.read().select(*entity_cols, *versions.VERSION_COLUMNS, "chain")

    return union_by_name(run_concurrently(spark, refresh_history, list(ENTITY_KEYS)))


def snapshot_changes(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    since: date | None = None,
) -> DataFrame:
    """Return added, removed and changed sellers and accounts, with old and new column values.

    Compares each source's latest snapshot with the snapshot as of ``since``, or with the previous
    snapshot by default.
    """
    sources = Tables(spark, source_dir, settings).sources
    snapshot_date = F.col("snapshot_date")

    def diff_snapshots(source: str) -> DataFrame:
        snapshots = sources[source]
        key = ENTITY_KEYS[source]
        prior_snapshots = snapshots.filter(
            snapshot_date <= since
            if since
            else snapshot_date < latest_date(snapshots, "snapshot_date")
        )
        snapshot_pair = (
            get_latest_snapshot(df).drop("snapshot_date")
            for df in (prior_snapshots, snapshots)
        )
        changes = versions.diff_tables(*snapshot_pair, key)
        return changes.select(F.lit(source).alias("source"), "*").withColumnRenamed(
            key, "entity_id"
        )

    return union_by_name(map(diff_snapshots, ENTITY_KEYS))
