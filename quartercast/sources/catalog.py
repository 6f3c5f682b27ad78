"""Publish bucketed tables to the session catalog for SQL users.

Each publish writes staging tables to new directories and then renames them to the target names.
The tables are external, so a replaced table's files remain available to active readers.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from quartercast.session import run_concurrently
from quartercast.sources.paths import FolderAllocator, HadoopPath

BUCKET_BYTES = 2**28

# The largest power of two within Spark's default bucket limit.
_MAX_BUCKETS = 2**16
_MIN_BUCKETS = 8


def compute_bucket_count(table_bytes: int) -> int:
    """Return a power-of-two bucket count targeting at most :data:`BUCKET_BYTES` per bucket."""
    target_buckets = max(_MIN_BUCKETS, table_bytes / BUCKET_BYTES)
    return min(2 ** math.ceil(math.log2(target_buckets)), _MAX_BUCKETS)


def publish_bucketed(
    tables: Mapping[str, DataFrame],
    namespace: str,
    location: HadoopPath,
    key: str,
    num_buckets: int,
    then_by: Mapping[str, Sequence[str]] | None = None,
) -> None:
    """Replace each ``<namespace>.<name>`` with a table bucketed on ``key`` for shuffle-free joins.

    Every table has ``num_buckets`` buckets, each a single file sorted by ``key`` and ``then_by``.
    Row counts, sizes and key column statistics are recorded in the catalog. No table is swapped in
    until all are written and analyzed, so an earlier failure leaves the existing tables intact. The
    swap is not atomic: it takes two catalog calls per table. A view or managed table with the same
    name raises ``ValueError``, because replacing it would delete an object created by someone else.
    """
    if not re.fullmatch(r"\w+", namespace, re.ASCII):
        raise ValueError(
            f"a namespace is letters, digits and underscores, not {namespace!r}"
        )
    spark, folders = location.spark, FolderAllocator()
    target_tables = {name: f"`{namespace}`.`{name}`" for name in tables}
    staging_tables = {
        name: f"`{namespace}`.`{name}_{uuid.uuid4().hex}`" for name in tables
    }
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    for table in filter(spark.catalog.tableExists, target_tables.values()):
        if (table_type := spark.catalog.getTable(table).tableType) != "EXTERNAL":
            raise ValueError(
                f"{table} exists with the type {table_type}; publish to another namespace"
            )

    def write_staging_table(name: str) -> None:
        folder = location / name / folders.new(location / name, "data")
        writer = tables[name].repartition(num_buckets, key).write.format("parquet")
        bucketed = writer.bucketBy(num_buckets, key).sortBy(
            key, *(then_by or {}).get(name, ())
        )
        bucketed.saveAsTable(staging_tables[name], path=folder.absolute_uri())
        spark.sql(
            f"ANALYZE TABLE {staging_tables[name]} COMPUTE STATISTICS FOR COLUMNS `{key}`"
        )

    try:
        run_concurrently(spark, write_staging_table, list(tables))
    except BaseException:
        for table in staging_tables.values():
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        for folder in folders:
            folders.remove(folder)
        raise
    for name in tables:
        spark.sql(f"DROP TABLE IF EXISTS {target_tables[name]}")
        spark.sql(f"ALTER TABLE {staging_tables[name]} RENAME TO {target_tables[name]}")
