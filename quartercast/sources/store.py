"""Storage for report tables with atomic commits, so readers never see a partial write.

Overwriting a directory in place leaves it empty or incomplete if the job fails. Instead, each write
goes to a new Parquet directory and is then committed by creating one small JSON file::

    <output>/<table>/data-<id>/...parquet
    <output>/<table>/_published/00000007.json     the latest version lists the current directories

Each table supports a single writer at a time. Directories from earlier runs are never deleted here;
:meth:`TableStore.unused_folders` lists them so a retention policy can be enforced externally.
"""

from __future__ import annotations

import json
import logging
import operator
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quartercast.sources.paths import FolderAllocator, HadoopPath
from quartercast.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"

# In a partition directory name, an empty string is read back as null, and SQL tools infer a value
# like 01 as a number. Rows whose partition values don't match this pattern go to a separate
# partition, with the values stored in the data files.
_SAFE_PARTITION_VALUE_PATTERN = r"(?i)\A(?!(nan|inf|infinity) *\z)[a-z][\w -]{0,99}\z"
_VERBATIM_COLUMN = "verbatim"

# A keyed table is stored as a change log with these two metadata columns.
BATCH, IS_REMOVED = "batch", "is_removed"


def _build_current_rows_query(
    relation: str, columns: Sequence[str], key: Sequence[str]
) -> str:
    select_list = ", ".join(
        f"`{name}`" for name in columns if name not in (BATCH, IS_REMOVED)
    )
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {BATCH} DESC)"
    )
    ranked_query = f"SELECT *, {row_number} AS age FROM {relation}"
    return (
        f"SELECT {select_list} FROM ({ranked_query}) WHERE age = 1 AND NOT {IS_REMOVED}"
    )


def get_current_rows(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, excluding keys whose latest change is a delete."""
    return changes.sparkSession.sql(
        _build_current_rows_query("{log}", changes.columns, key), log=changes
    )


class CommitLog:
    """A directory of versioned JSON records, where the highest version is current."""

    def __init__(self, folder: HadoopPath) -> None:
        self._folder = folder
        stems = [name.removesuffix(".json") for name in folder.names()]
        self._number = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        self.current: dict[str, Any] = (
            json.loads(self._file(0).read_text()) if self._number else {}
        )

    def _file(self, offset: int) -> HadoopPath:
        return self._folder / f"{self._number + offset:08d}.json"

    def append(self, record: dict[str, Any]) -> None:
        """Commit ``record`` as the next version. Fails if a concurrent writer committed first."""
        self._file(1).create_text(json.dumps(record))
        self._number += 1
        self.current = record


class StoredTable:
    """A snapshot of a stored table, as of this object's creation or its last write.

    A table may be split into named partitions, such as days, that can be overwritten independently.
    If ``get_view_name`` returns a name, that view is updated on every commit.
    """

    def __init__(
        self, folder: HadoopPath, get_view_name: Callable[[], str | None] = lambda: None
    ) -> None:
        self._folder = folder
        self._view = get_view_name
        self._journal = CommitLog(folder / "_published")
        self._own = FolderAllocator()

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return bool(self._journal.current)

    @property
    def run_id(self) -> str | None:
        """The ID of the run that committed the current snapshot, if one was provided."""
        return self._journal.current.get("run_id")

    @property
    def parts(self) -> list[str]:
        """The names of the current partitions."""
        return sorted(self._paths)

    @property
    def is_whole(self) -> bool:
        """Whether the table exists and is overwritten in full rather than by partition."""
        return _DEFAULT_PARTITION in self._paths

    @property
    def _paths(self) -> dict[str, str]:
        return self._journal.current.get("parts", {})

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._journal.current["schema"])

    @property
    def _partition_by(self) -> list[str]:
        return self._journal.current.get("partition_by", [])

    @property
    def _key(self) -> list[str]:
        return self._journal.current.get("key", [])

    @property
    def _in_use(self) -> set[str]:
        return {path.split("/")[0] for path in self._paths.values()}

    def locations(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current Parquet directories for the given partitions (default: all)."""
        paths = (
            path
            for part, path in self._paths.items()
            if partitions is None or part in partitions
        )
        return [(self._folder / path).uri for path in paths]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (default: all)."""
        df = self.written(partitions)
        return get_current_rows(df, self._key) if self._key else df

    def written(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but return the raw change log for a keyed table."""
        if not self.exists:
            raise FileNotFoundError(
                f"no table has been published in {self._folder.uri}"
            )
        schema, spark = self._schema, self._folder.spark
        if not self._partition_by:
            return spark.read.schema(schema).parquet(*self.locations(partitions))
        df = spark.read.schema(schema).parquet(*self.locations([_DEFAULT_PARTITION]))
        if _VERBATIM_COLUMN in self._paths:
            verbatim_df = spark.read.parquet(*self.locations([_VERBATIM_COLUMN])).drop(
                *self._partition_by
            )
            df = df.unionByName(
                verbatim_df.select("*", f"{_VERBATIM_COLUMN}.*").drop(_VERBATIM_COLUMN)
            )
        return df.select(*schema.names)

    def replace(
        self,
        df: DataFrame,
        *,
        cluster_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        part: Column | None = None,
        run_id: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the entire table.

        ``cluster_by`` co-locates equal values in the same files to enable data skipping; skewed
        values are split across tasks. ``partition_by`` partitions the output directories by string
        columns, without a shuffle. Alternatively, ``part`` is an expression for each row's
        partition name (letters, digits and hyphens). ``check`` validates the written data and can
        abort the commit by raising an exception.
        """
        schema = df.schema
        if cluster_by:
            df = df.hint("rebalance", *cluster_by).sortWithinPartitions(*cluster_by)
        if partition_by:
            df = _preserve_unsafe_partition_values(df, partition_by)
            part = F.when(
                F.col(_VERBATIM_COLUMN).isNull(), _DEFAULT_PARTITION
            ).otherwise(_VERBATIM_COLUMN)
        written_paths = self._write(df, part, partition_by)
        if check:
            folders = ((self._folder / path).uri for path in written_paths.values())
            check(self._folder.spark.read.schema(schema).parquet(*folders))
        self._publish(
            schema, written_paths, run_id=run_id, partition_by=list(partition_by)
        )

    def replace_parts(
        self,
        df: DataFrame,
        part: Column,
        partitions: Collection[str],
        key: Sequence[str] = (),
    ) -> None:
        """Atomically overwrite ``partitions`` with ``df``, leaving other partitions untouched."""
        retained_paths = {
            name: path for name, path in self._paths.items() if name not in partitions
        }
        written_paths = self._write(df, part)
        if conflicts := sorted(retained_paths.keys() & written_paths.keys()):
            raise ValueError(
                f"rows belong to parts that were not to be replaced: {conflicts}"
            )
        self._publish(df.schema, {**retained_paths, **written_paths}, key=list(key))

    def repoint_view(self) -> None:
        """Point the table's catalog view, if it has one, at the current snapshot."""
        if not (view := self._view()):
            return
        columns = ", ".join(map(self._view_column, self._schema))
        glob_paths = ",".join(
            path for part, path in self._paths.items() if part != _VERBATIM_COLUMN
        )
        scans = (
            [f"SELECT {columns} FROM {self._scan('{' + glob_paths + '}')}"]
            if glob_paths
            else []
        )
        if path := self._paths.get(_VERBATIM_COLUMN):
            prefixes = dict.fromkeys(self._partition_by, f"{_VERBATIM_COLUMN}.")
            select_list = ", ".join(
                f"{prefixes.get(name, '')}`{name}`" for name in self._schema.names
            )
            scans.append(f"SELECT {select_list} FROM {self._scan(path)}")
        null_columns = ", ".join(f"NULL AS `{name}`" for name in self._schema.names)
        query = (
            " UNION ALL ".join(scans)
            or f"SELECT {columns} FROM (SELECT {null_columns}) WHERE false"
        )
        if self._key:
            query = _build_current_rows_query(
                f"({query})", self._schema.names, self._key
            )
        self._folder.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")

    @staticmethod
    def _view_column(field: StructField) -> str:
        return (
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
        )

    def _scan(self, path: str) -> str:
        return f"parquet.`{(self._folder / path).uri.replace('`', '``')}`"

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories, which were either superseded or never committed."""
        names = [name for name in self._folder.names() if name.startswith("data-")]
        return [(self._folder / name).uri for name in names if name not in self._in_use]

    def _write(
        self, df: DataFrame, part: Column | None, partition_by: Sequence[str] = ()
    ) -> dict[str, str]:
        name = self._own.new(self._folder, "data")
        target = self._folder / name
        if part is None:
            df.write.parquet(target.uri)
            return {_DEFAULT_PARTITION: name}
        df.withColumn(_PARTITION_COLUMN, part).write.partitionBy(
            _PARTITION_COLUMN, *partition_by
        ).parquet(target.uri)
        folders = [
            folder
            for folder in target.names()
            if folder.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            folder.removeprefix(f"{_PARTITION_COLUMN}="): f"{name}/{folder}"
            for folder in folders
        }

    def _publish(
        self, schema: StructType, partition_paths: dict[str, str], **metadata: Any
    ) -> None:
        previous_folders = self._in_use
        self._journal.append(
            {"schema": schema.jsonValue(), "parts": partition_paths, **metadata}
        )
        self.repoint_view()
        # Streams commit often, so clean up, but retain the previous snapshot for active readers.
        for name in set(self._own) - self._in_use - previous_folders:
            self._own.remove(name)


def _preserve_unsafe_partition_values(
    df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Move a row's partition values into a struct if any is unsafe to use in a directory name."""
    conditions = (
        F.col(name).isNull() | F.col(name).rlike(_SAFE_PARTITION_VALUE_PATTERN)
        for name in columns
    )
    flagged_df = df.withColumn(
        _VERBATIM_COLUMN, F.when(~reduce(operator.and_, conditions), F.struct(*columns))
    )
    is_safe = F.col(_VERBATIM_COLUMN).isNull()
    return flagged_df.withColumns(
        {name: F.when(is_safe, F.col(name)) for name in columns}
    )


class TableStore:
    """The tables in an output directory, by default a new one under the checkpoint directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.folder = HadoopPath(spark, output_dir or new_scratch_path(spark, "output"))

    def table(self, name: str) -> StoredTable:
        """Return the latest snapshot of the named table, which need not exist yet."""
        return StoredTable(self.folder / name, lambda: self._view_of(name))

    def _view_of(self, name: str) -> str | None:
        namespace = CommitLog(self.folder / "_views").current.get("namespace")
        if namespace and not self.folder.spark.catalog.databaseExists(namespace):
            log.warning(
                "This session has no namespace %s, so %s has no view", namespace, name
            )
            return None
        return namespace and f"{namespace}.{name}"

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table."""
        return self.table(name).read()

    def names(self) -> list[str]:
        """List the tables that have a directory, including those with no commits."""
        return [name for name in self.folder.names() if not name.startswith(("_", "."))]

    def register_views(self, namespace: str) -> None:
        """Register a ``<namespace>.<table>`` view for each table, now and on every later commit."""
        views_log = CommitLog(self.folder / "_views")
        if views_log.current.get("namespace") != namespace:
            views_log.append({"namespace": namespace})
        for name in self.names():
            if (table := self.table(name)).exists:
                table.repoint_view()

    def unused_folders(self) -> list[str]:
        """List all unreferenced data directories. They are safe to delete while no job writes."""
        return [
            folder
            for name in self.names()
            for folder in self.table(name).unused_folders()
        ]
