"""Run a streaming query that maintains a stored table."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quartercast.sources.reader import Sources
from quartercast.sources.scratch import removing_steps
from quartercast.sources.store import CommitLog, TableStore

# Increment when the tables' partition layout changes, as existing output becomes incompatible.
_LAYOUT_VERSION = 3

# Keep keyed state on executor disks instead of the heap, and checkpoint only each batch's changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = threading.Lock()


@contextmanager
def _temporary_config_defaults(
    spark: SparkSession, config: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set any unset session configs, so that a query copies them when it starts."""
    with _stream_start_lock:
        unset_keys = [key for key in config if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, config[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size options for a streaming query.

    ``interval``, such as ``"10 minutes"``, keeps the job running. ``max_files`` limits the files
    per micro-batch, so that a restart reprocesses only part of a backlog.
    """

    interval: str | None = None
    max_files: int = 10_000


class TableStream:
    """A streaming query and its output table, with the checkpoint stored alongside the table.

    ``table_settings`` holds the settings that affect the output. Each file is processed only once,
    so new settings can't be applied to existing rows. Changing them raises an error to avoid
    inconsistent results.
    """

    def __init__(
        self, store: TableStore, name: str, pace: Pace, table_settings: object
    ) -> None:
        self.table = store.table(name)
        self._checkpoint = store.folder / name / "_checkpoint"
        self._pace = pace
        self._inputs: list[tuple[Sources, str]] = []
        settings_log = CommitLog(store.folder / name / "_settings")
        settings = f"{table_settings!r} in layout {_LAYOUT_VERSION}"
        if not settings_log.current:
            settings_log.append({"settings": settings})
        if (saved_settings := settings_log.current["settings"]) != settings:
            raise ValueError(
                f"{name} was built for {saved_settings}; {settings} needs a new folder"
            )

    def read(self, sources: Sources, source_name: str) -> DataFrame:
        """Read a source table as a stream. Each file's schema is validated before it is used."""
        self._inputs.append((sources, source_name))
        return sources.stream(
            source_name, {"maxFilesPerTrigger": str(self._pace.max_files)}
        )

    def run(
        self, stream_df: DataFrame, batch_fn: Callable[[DataFrame, int], object]
    ) -> DataFrame:
        """Call ``batch_fn`` with each micro-batch and its ID, and return the table on completion."""
        interval = self._pace.interval
        inputs_to_validate = list(self._inputs)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            for sources, source_name in inputs_to_validate:
                sources.check_new_files(source_name)
            if not interval:
                # An availableNow run ignores files that arrive after its first batch.
                inputs_to_validate.clear()
            with removing_steps():
                batch_fn(batch_df, batch_id)

        writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self._checkpoint.uri)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with _temporary_config_defaults(stream_df.sparkSession, STATE_STORE_CONFIG):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.table.read()
