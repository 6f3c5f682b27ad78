"""Spark session setup for the reports, and concurrent execution of independent jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# The JVM won't JIT-compile larger methods, so skip whole-stage codegen for the widest stages.
WIDE_STAGE_CONFIG = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Performance tuning only; these settings don't affect report results.
RECOMMENDED_CONFIG = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **WIDE_STAGE_CONFIG,
    # Recording the Python call site of every expression slows down building wide reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

_package_archive_dirs: WeakKeyDictionary[SparkContext, tempfile.TemporaryDirectory] = (
    WeakKeyDictionary()
)
_ship_package_lock = threading.Lock()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended config. On a cluster, let spark-submit set the master."""
    builder = SparkSession.builder.appName("quartercast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONFIG, **(config or {})}).getOrCreate()


def with_config(df: DataFrame, config: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to an isolated session with the caller's SQL settings plus ``config``.

    Modifying the caller's session instead would affect concurrent jobs.
    """
    spark = df.sparkSession
    view = f"quartercast_{uuid.uuid4().hex}"
    isolated_spark = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **config,
    }.items() - isolated_spark.conf.getAll.items():
        isolated_spark.conf.set(key, value)
    df.createGlobalTempView(view)
    try:
        return isolated_spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, even if it isn't installed there.

    Spark distributes the source files as a zip archive. If the package was itself loaded from an
    archive, it has already been distributed through ``--py-files``.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_package_lock:
        if sc in _package_archive_dirs or not package_dir.is_dir():
            return
        temp_dir = tempfile.TemporaryDirectory(prefix=f"{package_dir.name}-")
        archive_path = Path(temp_dir.name, f"{Path(temp_dir.name).name}.zip")
        with zipfile.ZipFile(archive_path, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        sc.addPyFile(str(archive_path))
        _package_archive_dirs[sc] = temp_dir


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``job`` for each item concurrently, so straggler tasks don't leave the cluster idle.

    The jobs inherit the caller's job group, tags and context variables. The first failure is raised
    after the jobs that are already running have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each job gets its own copy of the caller's local properties, because Spark mutates them.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
