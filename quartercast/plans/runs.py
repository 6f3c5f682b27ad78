"""Write a set of tables as a single resumable run."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.functions.money import or_zero
from quartercast.operators.clustering import cluster_scan
from quartercast.plans.tables import Tables
from quartercast.session import run_concurrently
from quartercast.sources.scratch import CheckpointScope, materialize, removing_steps
from quartercast.sources.store import CommitLog, TableStore

log = logging.getLogger(__name__)

# Dashboard filter columns per table. Clustering enables file skipping on any one of them.
CLUSTER_COLUMNS = {
    "product_adoption": ("region_2", "fq"),
    "quarter_end_run_rate": ("region_2", "fq"),
    "product_deal_outlook": ("region_2",),
    "feature_adoption": ("region_2",),
    "migration_deal_value": ("region_2",),
    "blocker_register": ("region_3",),
    "forecast_summary": ("view_name", "region_2"),
}

# Tables too large to shuffle use directory partitioning instead of clustering.
PARTITION_COLUMNS = {
    "scoped_usage": ("business_unit", "region_1", "region_2"),
    "deal_board": ("region_2",),
}


def store_tables(
    tables: Tables,
    output_dir: str | None,
    sources: Sequence[str],
    *stages: Sequence[str],
    steps: Collection[str] = (),
) -> None:
    """Write the named tables stage by stage, and point ``tables`` at the stored copies.

    Tables within a stage are written concurrently and read the output of earlier stages. The
    schemas of ``sources`` are validated before anything is written. Tables in ``steps`` are
    intermediate results, materialized only to avoid recomputation in later stages. They are written
    to the checkpoint directory and deleted when the run ends.

    If the previous run in ``output_dir`` was interrupted and had the same tables, settings and
    source files, it is resumed and its completed tables are kept. Otherwise all are overwritten.
    """
    tables.sources.check(sources)
    store = TableStore(tables.spark, output_dir)
    run_log = CommitLog(store.folder / "_runs")
    inputs = repr(
        (stages, tables.settings, [tables.sources.stamp(name) for name in sources])
    )
    fingerprint = hashlib.sha256(inputs.encode()).hexdigest()
    if (
        run_log.current.get("finished")
        or run_log.current.get("fingerprint") != fingerprint
    ):
        run_log.append(
            {"run_id": uuid.uuid4().hex, "fingerprint": fingerprint, "finished": False}
        )
    run_id = run_log.current["run_id"]

    def store_table(name: str) -> DataFrame:
        if name in steps:
            return materialize(getattr(tables, name))
        table = store.table(name)
        if table.run_id == run_id:
            log.info("Keeping %s, which this run stored before it stopped", name)
            table.repoint_view()
            return table.read()
        df = getattr(tables, name)
        with CheckpointScope() as checkpoints:
            if name in CLUSTER_COLUMNS:
                df = cluster_scan(checkpoints.write(df), CLUSTER_COLUMNS[name])
            table.replace(
                df, partition_by=PARTITION_COLUMNS.get(name, ()), run_id=run_id
            )
        log.info("Stored %s in %s", name, store.folder.uri)
        return table.read()

    with removing_steps():
        for stage in stages:
            for name, stored_df in zip(
                stage, run_concurrently(tables.spark, store_table, stage)
            ):
                tables.use_stored(name, stored_df)
    run_log.append({**run_log.current, "finished": True})


def compute_control_totals(
    reports: Mapping[str, tuple[DataFrame, str | None]],
) -> DataFrame:
    """Return each report's row count and control column sum, with zeros for empty reports."""
    spark = next(iter(reports.values()))[0].sparkSession
    placeholder_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(reports))).alias("report"),
        F.lit(0).alias("rows"),
        F.lit(None).alias("value"),
    )
    value_dfs = (
        df.select(F.lit(name), F.lit(1), F.col(column) if column else F.lit(None))
        for name, (df, column) in reports.items()
    )
    return (
        reduce(DataFrame.union, value_dfs, placeholder_df)
        .groupBy("report")
        .agg(
            F.sum("rows").alias("row_count"),
            or_zero(F.sum("value")).alias("control_total"),
        )
    )
