"""Find the distinct schemas in a large set of Parquet files by reading footers on the executors."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JError
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quartercast.session import ship_package

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Up to this many files, reading footers on the driver is faster than launching tasks.
_FEW_FILES = 256
_FOOTER_THREADS = 32


def escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that Spark reads it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


@cache
def _store(root: str) -> tuple[FileSystem, str] | None:
    try:
        return FileSystem.from_uri(root)
    except (OSError, pa.ArrowException):
        return None


def _read_schema_signature(uri: str) -> str | None:
    """Return a string identifying the file's schema, or None if Arrow can't read the file."""
    parsed_uri = urlsplit(uri)
    scheme = _ARROW_SCHEMES.get(parsed_uri.scheme, parsed_uri.scheme)
    if not (store := _store(f"{scheme}://{parsed_uri.netloc}/")):
        return None
    fs, root = store
    try:
        schema = pq.read_metadata(
            root.rstrip("/") + unquote(parsed_uri.path), filesystem=fs
        ).schema
    except (OSError, pa.ArrowException):
        return None
    return repr(
        [(leaf.path, leaf.physical_type, str(leaf.logical_type)) for leaf in schema]
    )


def _add_schema_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signatures = pa.array(
            map(_read_schema_signature, batch["uri"].to_pylist()), batch["uri"].type
        )
        yield batch.append_column("layout", signatures)


def _read_schema_signatures_via_hadoop(
    spark: SparkSession, uris: Sequence[str]
) -> list[str]:
    """Read schema signatures concurrently via the session's file systems, without a Spark job.

    An unreadable file gets its URI as a unique signature, so Spark will report the error later.
    """
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path_class = getattr(jvm, "org.apache.hadoop.fs.Path")
    read_footer = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").readFooter
    converter = getattr(
        jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    )
    schema_only = converter.SKIP_ROW_GROUPS

    def read_signature(uri: str) -> str:
        try:
            footer = read_footer(hadoop_conf, path_class(unquote(uri)), schema_only)
        except (Py4JError, PySparkException):
            return uri
        return footer.getFileMetaData().getSchema().toString()

    with ThreadPoolExecutor(_FOOTER_THREADS) as pool:
        return list(pool.map(read_signature, uris))


def select_one_file_per_schema(spark: SparkSession, uris: Sequence[str]) -> list[str]:
    """Return a subset of the files that covers every distinct schema."""
    if len(uris) <= 1:
        return list(uris)
    selected_uris, unread_uris = [], uris
    if len(uris) > _FEW_FILES:
        ship_package(spark)
        files_df = spark.createDataFrame(pa.table({"uri": list(uris)}))
        signatures_df = files_df.mapInArrow(
            _add_schema_signatures, "uri string, layout string"
        )
        schema_groups = signatures_df.groupBy(
            F.isnull("layout"), F.coalesce("layout", "uri")
        )
        representatives = schema_groups.agg(F.min("uri")).collect()
        selected_uris = [uri for is_unread, _, uri in representatives if not is_unread]
        unread_uris = [uri for is_unread, _, uri in representatives if is_unread]
    return selected_uris + list(
        dict(
            zip(_read_schema_signatures_via_hadoop(spark, unread_uris), unread_uris)
        ).values()
    )
