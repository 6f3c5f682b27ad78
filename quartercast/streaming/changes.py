"""A change log table to which each micro-batch appends only its changed rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.operators.relational import semi_join_on_keys, union_by_name
from quartercast.sources.store import BATCH, IS_REMOVED, StoredTable, get_current_rows

# Compact the batch partitions into one once there are this many. Current rows are unaffected.
FOLD_AFTER_BATCHES = 32


class ChangeLog:
    """A micro-batch's view of a table with one current row per ``key``.

    The batch reads the state left by earlier batches and writes its own partition. A retry after a
    failure reads the same state and overwrites that partition, so updates are idempotent.
    """

    def __init__(self, table: StoredTable, key: Sequence[str], batch_id: int) -> None:
        self._table = table
        self._key = list(key)
        self._batch = batch_id

    @property
    def _earlier_parts(self) -> list[str]:
        return [
            partition for partition in self._table.parts if int(partition) < self._batch
        ]

    def before(self, keys_df: DataFrame) -> list[DataFrame]:
        """Return the rows matching ``keys_df`` that were current before this batch.

        The list holds one DataFrame, or is empty if there are no earlier partitions. ``keys_df``
        has some or all of the key columns, and filters the scan before any sorting.
        """
        if not self._earlier_parts:
            return []
        changes_df = self._table.written(self._earlier_parts)
        return [
            get_current_rows(
                semi_join_on_keys(changes_df, keys_df.distinct()), self._key
            )
        ]

    def append(self, df: DataFrame) -> DataFrame:
        """Upsert ``df`` by key, treating rows flagged ``is_removed`` as deletes.

        The input is evaluated once, and the result is read back from the written files.
        """
        if len(prior_partitions := self._earlier_parts) >= FOLD_AFTER_BATCHES:
            self._write(
                self._table.read(prior_partitions),
                max(map(int, prior_partitions)),
                prior_partitions,
            )
        self._write(df, self._batch, [str(self._batch)])
        return self._table.written([str(self._batch)]).select(*df.columns)

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge ``df`` with its keys' existing rows using ``merge_fn``, and append the changes."""
        existing_dfs = self.before(df.select(*self._key))
        merged_df = merge_fn(union_by_name([df, *existing_dfs]))
        return self.append(
            merged_df.subtract(existing_dfs[0].select(*merged_df.columns))
            if existing_dfs
            else merged_df
        )

    def restate(self, df: DataFrame, scope: DataFrame) -> DataFrame:
        """Replace all rows matching ``scope`` with ``df``, writing only the differences."""
        if not (existing_dfs := self.before(scope)):
            return self.append(df)
        value_columns = [name for name in df.columns if name not in self._key]
        old_df, new_df = (
            side_df.select(
                F.struct(*self._key).alias("key"), F.struct(*value_columns).alias(name)
            )
            for name, side_df in (("old", existing_dfs[0]), ("new", df))
        )
        changed_df = old_df.join(new_df, "key", "full").filter(
            ~F.col("old").eqNullSafe(F.col("new"))
        )
        return self.append(
            changed_df.select("key.*", "new.*", F.isnull("new").alias(IS_REMOVED))
        )

    def _write(
        self, df: DataFrame, batch_id: int, replaced_partitions: Sequence[str]
    ) -> None:
        flagged_df = (
            df if IS_REMOVED in df.columns else df.withColumn(IS_REMOVED, F.lit(False))
        )
        changes_df = flagged_df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        self._table.replace_parts(
            changes_df, F.col(BATCH), replaced_partitions, key=self._key
        )
