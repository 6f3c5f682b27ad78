"""Structured Streaming jobs.

Each job reads a source's unprocessed files, updates its table after every micro-batch, and returns
the table once it has caught up. Restarting with the same ``output_dir`` resumes from the
checkpoint, including after a failure. If its :class:`Pace` has an ``interval``, the job
keeps running and polls for new files.

The streams use no watermark, so late data is never dropped. Each batch writes only the rows or
weeks that it changes, and all writes are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.functions.filters import in_scope
from quartercast.operators import daily_usage, movement, products
from quartercast.operators.relational import union_by_name, sum_by
from quartercast.operators.snapshots import latest_loads
from quartercast.plans.tables import Tables, cast_decimals_to_double
from quartercast.settings import DEFAULT_SETTINGS, Settings
from quartercast.sources.reader import open_sources
from quartercast.sources.scratch import materialize
from quartercast.sources.store import TableStore
from quartercast.streaming import drops
from quartercast.streaming.changes import ChangeLog
from quartercast.streaming.ledger import LOAD_KEY, upsert_usage
from quartercast.streaming.runner import Pace, TableStream


def stream_seller_weekly_usage(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each member's weekly usage, with weeks running Saturday to Friday.

    A restatement can move a day to another chain or out of scope, which a running sum can't
    retract. A ledger therefore stores the latest row per account and day, and each batch recomputes
    the affected weeks. A table suits this history better than a state store.
    Usage is attributed using the members as of the start of the job that computed the week.
    """
    tables = Tables(spark, source_dir, settings)
    store = TableStore(spark, output_dir)
    members = tables.members
    job = TableStream(store, "seller_weekly_usage", pace, settings.scope)
    ledger = store.table("weekly_usage_days")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_weeks = upsert_usage(ledger, batch_df, "week_end")
        totals_df = daily_usage.aggregate_weekly_member_usage(
            ledger.read(affected_weeks), members
        )
        job.table.replace_parts(
            totals_df.hint("rebalance", "week_end"), F.col("week_end"), affected_weeks
        )

    usage_df = job.read(tables.sources, "usage_daily").select(
        *LOAD_KEY,
        "amount",
        daily_usage.week_end("usage_date").alias("week_end"),
        # An out-of-scope row still supersedes earlier loads of its day, but isn't attributed.
        F.when(in_scope(settings.scope), F.col("chain")).alias("chain"),
    )
    return cast_decimals_to_double(job.run(usage_df, process_batch))


def stream_live_run_rate(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each account's projected usage for the current quarter, regardless of scope.

    A ledger stores the quarter's latest row per account and day. Each batch appends the changed
    days and applies the delta to those accounts' projections. Each quarter has its own tables, such
    as ``live_run_rate_fy27_q2``, so the job starts from scratch when ``today`` enters a new quarter.
    """
    quarter = settings.calendar.quarter_of(settings.today)
    store = TableStore(spark, output_dir)
    job = TableStream(store, f"live_run_rate_{quarter.identifier}", pace, quarter)
    ledger = store.table(f"live_run_rate_days_{quarter.identifier}")
    key = LOAD_KEY[:2]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        usage_log = ChangeLog(ledger, key, batch_id)
        changed_df = usage_log.merge(materialize(latest_loads(batch_df)), latest_loads)
        projection_log = ChangeLog(job.table, ["account_id"], batch_id)
        replaced_dfs = usage_log.before(changed_df.select(*key))
        projection_dfs = projection_log.before(changed_df.select("account_id"))
        projection_log.append(
            daily_usage.update_quarter_projection(
                changed_df, replaced_dfs, projection_dfs, quarter
            )
        )

    usage_df = (
        job.read(open_sources(spark, source_dir), "usage_daily")
        .filter(F.col("usage_date").between(quarter.start, quarter.end))
        .select(*LOAD_KEY, "amount", "t7d")
    )
    return cast_decimals_to_double(job.run(usage_df, process_batch))


def stream_product_activation(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the first and last activation dates per account and product, regardless of scope.

    Restatements never retract an activation, so the output table is the only state. Each batch
    writes only the accounts and products whose date range it extends.
    """
    threshold = settings.thresholds.activation_amount
    job = TableStream(
        TableStore(spark, output_dir), "product_activation", pace, threshold
    )
    usage_df = job.read(open_sources(spark, source_dir), "usage_daily")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        activations_df = materialize(products.product_activation(batch_df))
        activation_log = ChangeLog(job.table, ["account_id", "product"], batch_id)
        activation_log.merge(activations_df, products.product_activation)

    return cast_decimals_to_double(
        job.run(products.get_activation_spans(usage_df, threshold), process_batch)
    )


def stream_deal_movement(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain per-district counts of the deals that moved forwards and backwards.

    Change records are classified against the deals as of job start. A ledger stores one outcome per
    deal to deduplicate redelivered records, and only deals not yet in the ledger are added to the
    counts.
    """
    sources = open_sources(spark, source_dir)
    store = TableStore(spark, output_dir)
    deals_df = sources["deals"]
    scope = settings.scope
    period = settings.period
    job = TableStream(store, "district_movement", pace, (scope, period))
    ledger = store.table("moved_deals")
    key = ["region_3", "change_label"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        movements_df = materialize(
            movement.deal_movement(
                batch_df, deals_df, scope, period, keep=("region_3",)
            )
        )
        outcome_log = ChangeLog(ledger, ["deal_id"], batch_id)
        for existing_df in outcome_log.before(movements_df.select("deal_id")):
            movements_df = movements_df.join(existing_df, "deal_id", "left_anti")
        counts_df = movement.count_deal_movements(
            outcome_log.append(movements_df), "region_3"
        )
        measures = counts_df.drop(*key).columns
        ChangeLog(job.table, key, batch_id).merge(
            counts_df, lambda df: sum_by(df, key, measures)
        )

    changes_df = job.read(sources, "deal_changes").filter(F.col("period") == period)
    return cast_decimals_to_double(job.run(changes_df, process_batch))


def stream_usage_drop_alerts(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    below_percent: int = 50,
) -> DataFrame:
    """Maintain alerts for weeks when an account's usage is under ``below_percent`` of its baseline.

    Weeks run Saturday to Friday, the baseline is the average of the previous four, and scope is
    ignored. A week is evaluated once its account has a row dated that Friday or later. Late and
    restated rows can create, update or retract alerts, and each batch writes only those changes.
    Daily usage is kept in Spark's state store, whose partition count is fixed on the first run by
    ``spark.sql.shuffle.partitions``.
    """
    if not 0 <= below_percent <= 100:
        raise ValueError("below_percent must be from 0 to 100")
    store = TableStore(spark, output_dir)
    job = TableStream(store, "usage_drop_alerts", pace, below_percent)
    ledger = store.table("usage_drop_periods")
    key = ["account_id", "period"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        period_log = ChangeLog(ledger, key, batch_id)
        changed_df = period_log.append(batch_df)
        accounts_df = changed_df.select("account_id")
        unchanged_dfs = (
            df.join(changed_df, key, "left_anti")
            for df in period_log.before(accounts_df)
        )
        alerts_df = drops.get_active_alerts(union_by_name([changed_df, *unchanged_dfs]))
        ChangeLog(job.table, ["account_id", "week_end"], batch_id).restate(
            alerts_df, accounts_df
        )

    usage_df = job.read(open_sources(spark, source_dir), "usage_daily")
    return job.run(drops.stream_changed_periods(usage_df, below_percent), process_batch)
