"""Store intermediate data in the shared checkpoint directory, where it survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from quartercast.sources.paths import FolderAllocator, HadoopPath

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SINGLE_PROCESS_MASTER = re.compile(r"local(\[.*\])?")


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is deleted when this process exits."""
    return tempfile.TemporaryDirectory(
        prefix="quartercast-", ignore_cleanup_errors=True
    )


def _root(spark: SparkSession) -> HadoopPath:
    """The folder that ``spark.checkpoint.dir`` names.

    A single-process session may leave it unset. A cluster must name one, because no executor could
    see a folder on the submitting machine.
    """
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root and not _SINGLE_PROCESS_MASTER.fullmatch(spark.sparkContext.master):
        raise ValueError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return HadoopPath(spark, root or _get_process_temp_dir().name)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``."""
    return (_root(spark) / f"quartercast-{prefix}-{uuid.uuid4().hex}").uri


class CheckpointScope:
    """Context manager that checkpoints intermediate results and deletes them on exit."""

    def __init__(self) -> None:
        self._folders = FolderAllocator()
        self._written: dict[DataFrame, str] = {}

    def __enter__(self) -> CheckpointScope:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for name in self._folders:
            self._folders.remove(name)

    def write(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``rows`` to Parquet and read them back, with any ``partition_by`` columns last.

        This truncates the lineage, avoids recomputation for multiple consumers, and gives the
        planner accurate size statistics for deciding whether to broadcast.
        """
        spark = rows.sparkSession
        root = _root(spark)
        name = self._folders.new(root, "quartercast-step")
        writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
        writer.parquet((root / name).uri)
        checkpointed_df = spark.read.schema(rows.schema).parquet((root / name).uri)
        self._written[checkpointed_df] = name
        return checkpointed_df

    def release(self, checkpointed_df: DataFrame) -> None:
        """Delete a checkpoint created by :meth:`write` early, once nothing will read it again."""
        self._folders.remove(self._written.pop(checkpointed_df))


_current_checkpoint_scope: ContextVar[CheckpointScope | None] = ContextVar(
    "job_steps", default=None
)


@contextmanager
def removing_steps() -> Iterator[None]:
    """Delete the block's :func:`materialize` checkpoints on exit, for jobs that store results."""
    with CheckpointScope() as scope:
        token = _current_checkpoint_scope.set(scope)
        try:
            yield
        finally:
            _current_checkpoint_scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint rows that a returned DataFrame depends on, using :meth:`CheckpointScope.write`.

    The files are kept until the enclosing :func:`removing_steps` block exits, or indefinitely if
    there is none.
    """
    return (_current_checkpoint_scope.get() or CheckpointScope()).write(rows)


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df``, then delete its intermediate checkpoints."""
    outer_scope = _current_checkpoint_scope.get() or CheckpointScope()
    with removing_steps():
        return outer_scope.write(build_df())
