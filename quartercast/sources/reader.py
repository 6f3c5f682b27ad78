"""Source table readers that validate each table against its declared schema on first access."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quartercast.session import run_concurrently
from quartercast.sources.footers import escape_glob_path, select_one_file_per_schema
from quartercast.sources.paths import HadoopPath
from quartercast.sources.schemas import SCHEMAS, SchemaError, check_schema
from quartercast.sources.store import TableStore

CATALOG_PREFIX = "catalog:"
STORED_PREFIX = "stored:"


class Sources(ABC):
    """Base class for accessing source tables by name."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._checked: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        """Return a DataFrame with the table's declared columns.

        With an explicit schema, Spark fills missing columns with nulls, which would become zeros
        in a forecast. Each file's schema is therefore validated against the declared one.
        """
        if table not in self._checked:
            df = self._load(table)
            check_schema(table, df.schema)
            columns = SCHEMAS[table].names
            self._checked[table] = df if df.columns == columns else df.select(*columns)
        return self._checked[table]

    def check(self, tables: Sequence[str]) -> None:
        """Validate tables up front, so that a job fails before writing any output."""
        run_concurrently(self.spark, self.__getitem__, tables)

    def stream(self, table: str, options: Mapping[str, str]) -> DataFrame:
        """Return a streaming DataFrame of rows appended to the table, with its declared columns."""
        columns = self[table].columns
        return self._load_stream(table, options).select(*columns)

    def check_new_files(self, table: str) -> None:
        """Validate files added since the last check. Catalogs enforce their own schemas."""

    def unread(
        self, table: str, processed_files_df: DataFrame | None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return rows from files not in ``processed_files_df``, and the file list for the next run.

        For a catalog table, return all rows and no file list.
        """
        return self[table], None

    @abstractmethod
    def stamp(self, table: str) -> object:
        """Return a fingerprint that changes when the table's files change."""

    @abstractmethod
    def _load(self, table: str) -> DataFrame: ...

    @abstractmethod
    def _load_stream(self, table: str, options: Mapping[str, str]) -> DataFrame: ...


class ParquetSources(Sources):
    """Sources in one directory, each a Parquet file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, source_dir: str) -> None:
        super().__init__(spark)
        self._folder = HadoopPath(spark, source_dir)
        self._sound_files: set[str] = set()

    def _path(self, table: str) -> HadoopPath:
        return self._folder / f"{table}.parquet"

    def stamp(self, table: str) -> object:
        return self._path(table).uri, self._path(table).stamp()

    def check_new_files(self, table: str) -> None:
        self._check_files(table, self._scan(table))

    def unread(
        self, table: str, processed_files_df: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        path = self._path(table)
        reader = self.spark.read.schema(SCHEMAS[table])
        metadata_fields = ("file_path", "file_size", "file_modification_time")
        listing_df = self.spark.read.format("binaryFile").load(path.uri)
        files_df = listing_df.select(*(f"_metadata.{name}" for name in metadata_fields))
        if processed_files_df is None:
            return self[table], files_df
        new_paths = [
            escape_glob_path(file.file_path)
            for file in files_df.subtract(processed_files_df).collect()
        ]
        df = (
            reader.option("basePath", path.uri) if path.is_folder() else reader
        ).parquet(*new_paths)
        self._check_files(table, df)
        return df.select(*SCHEMAS[table].names), files_df

    def _scan(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self._path(table).uri)

    def _check_files(self, table: str, df: DataFrame) -> None:
        """Validate the input files. Executors group them by schema, and one per group is opened."""
        unchecked_uris = sorted(set(df.inputFiles()) - self._sound_files)
        for uri in select_one_file_per_schema(self.spark, unchecked_uris):
            relative_path = uri.lower().partition(f"/{table}.parquet")[2]
            partition_fields = [
                field for field in SCHEMAS[table] if f"/{field.name}=" in relative_path
            ]
            file_schema = self.spark.read.parquet(escape_glob_path(uri)).schema
            check_schema(table, StructType([*file_schema, *partition_fields]), uri)
        self._sound_files.update(unchecked_uris)

    def _load(self, table: str) -> DataFrame:
        df = self._scan(table)
        if not df.inputFiles():
            raise SchemaError(f"source table {table} has no files")
        self._check_files(table, df)
        return df

    def _load_stream(self, table: str, options: Mapping[str, str]) -> DataFrame:
        path = self._path(table)
        if not path.is_folder():
            # The streaming file source needs a directory or glob, so wrap a single file in a glob.
            path = self._folder / f"{{{table}.parquet}}"
        return (
            self.spark.readStream.schema(SCHEMAS[table])
            .options(**options)
            .parquet(path.uri)
        )


class CatalogSources(Sources):
    """Sources backed by catalog tables or views named ``<namespace>.<table>``, in any format."""

    def __init__(self, spark: SparkSession, namespace: str) -> None:
        super().__init__(spark)
        self._namespace = namespace

    def stamp(self, table: str) -> object:
        return self._namespace, sorted(self[table].inputFiles())

    def _load(self, table: str) -> DataFrame:
        return self.spark.table(f"{self._namespace}.{table}")

    def _load_stream(self, table: str, options: Mapping[str, str]) -> DataFrame:
        return self.spark.readStream.options(**options).table(
            f"{self._namespace}.{table}"
        )


class StoredSources(Sources):
    """Sources ingested from text extracts into an output directory."""

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        super().__init__(spark)
        self._store = TableStore(spark, store_dir)

    def stamp(self, table: str) -> object:
        return self._store.table(table).locations()

    def _load(self, table: str) -> DataFrame:
        if not self._store.table(table).exists:
            raise SchemaError(
                f"source table {table} was not loaded into {self._store.folder.uri}"
            )
        return self._store.read(table)

    def _load_stream(self, table: str, options: Mapping[str, str]) -> DataFrame:
        raise ValueError(
            f"each load replaces {table} whole, so no stream can follow it"
        )


def open_sources(spark: SparkSession, source_dir: str) -> Sources:
    """Open the sources at a directory path, ``catalog:<namespace>`` or ``stored:<directory>``."""
    location = str(source_dir)
    if location.startswith(STORED_PREFIX):
        return StoredSources(spark, location.removeprefix(STORED_PREFIX))
    if location.startswith(CATALOG_PREFIX):
        return CatalogSources(spark, location.removeprefix(CATALOG_PREFIX))
    return ParquetSources(spark, location)
