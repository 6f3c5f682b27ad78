"""Shared Spark helpers for text operators: batch mapping, aggregation, sampling and filtering."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quartercast.llm.arrays import batch_by_size
from quartercast.llm.texts import TextBatch
from quartercast.operators.relational import fits_broadcast
from quartercast.session import ship_package
from quartercast.sources.scratch import CheckpointScope, materialize

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Any]

# Approximate bytes of text processed at a time, to bound task memory. Texts are never split.
SLICE_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 64

_SUM_BLOCK_CELLS = 2**16
# Approximate number of upstream tasks whose blocks are merged by one reducer.
_SUM_FAN_IN = 512

# Bloom filter sizing, in 64-bit words. The word limit keeps the broadcast table within 16 MB.
_FILTER_KEYS_PER_WORD = 4
_FILTER_BITS_PER_KEY = 4
_MAX_FILTER_WORDS = 2**20


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet`` under ``source_dir``."""
    return spark.read.parquet(f"{str(source_dir).rstrip('/')}/{table}.parquet")


def create_arrow_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it does not start a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def to_utf8(text: str | Column) -> Column:
    """Encode a text column as UTF-8 bytes, replacing invalid sequences with U+FFFD."""
    text = column(text) if isinstance(text, str) else text
    return F.make_valid_utf8(text.cast("string")).cast("binary")


def text_hash(text_col: str) -> Column:
    """Hash the text column to distinguish rows with duplicate or null IDs."""
    return F.xxhash64(column(text_col).cast("string")).alias("text_hash")


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the ``doc_id``, ``text_hash`` and ``text`` of each row."""
    doc_id = column(id_col).alias("doc_id")
    text = column(text_col).alias("text")
    return docs.select(doc_id, text_hash(text_col), text)


def _flag_candidate_matches(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``is_suspect`` using a Bloom filter built from the text hashes in ``keys``.

    The flag has a few false positives but no false negatives.
    """
    num_words = min(keys.count() // _FILTER_KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    key_hash = F.col("key.text_hash")
    one = F.lit(1).cast("long")
    word_index = F.pmod(key_hash, F.lit(num_words)).alias("word")
    offsets = (
        F.pmod(F.hash(key_hash, F.lit(i)), F.lit(64))
        for i in range(_FILTER_BITS_PER_KEY)
    )
    bits = (F.call_function("shiftleft", one, offset) for offset in offsets)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = materialize(
        keys.groupBy(word_index).agg(F.bit_or(mask).alias("bits"))
    )
    joined = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "word", "left"
    )
    return joined.withColumn(
        "is_suspect", F.col("bits").bitwiseAND(mask).eqNullSafe(mask)
    )


def anti_join_documents(
    docs: DataFrame, excluded: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return the ``docs`` that match no (``doc_id``, ``text_hash``) pair in ``excluded``.

    The join keys are materialized first so that Spark knows their size. A small key set is
    broadcast, which avoids shuffling any text. For larger sets, a Bloom filter selects candidate
    matches and only those are shuffled for the exact join. Tens of millions of keys saturate the
    filter; every row is then shuffled, but the result is the same.
    """
    distinct_keys = materialize(excluded.select("doc_id", "text_hash").distinct())
    keys = distinct_keys.select(F.struct("*").alias("key"))
    join_key = F.struct(column(id_col).alias("doc_id"), text_hash(text_col)).alias(
        "key"
    )
    keyed_docs = docs.select(join_key, F.struct("*").alias("row"))
    if fits_broadcast(keys):
        return keyed_docs.join(keys, "key", "left_anti").select("row.*")
    flagged = _flag_candidate_matches(keyed_docs, keys)
    unmatched = flagged.where("is_suspect").join(keys, "key", "left_anti")
    return (
        flagged.where(~F.col("is_suspect"))
        .select("row.*")
        .union(unmatched.select("row.*"))
    )


def map_batches(
    rows: DataFrame,
    work: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain columns: lists, numpy or Arrow arrays."""
    ship_package(rows.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    large_types = (
        rows.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
        == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=large_types)

    def process_partition(batches: Batches) -> Batches:
        for columns in work(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def slices(batches: Batches) -> Batches:
    """Split batches into slices of about :data:`SLICE_BYTES`, measured on the first column."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(0)).fill_null(0).to_numpy()
        for row_slice in batch_by_size(sizes + _ROW_OVERHEAD_BYTES, SLICE_BYTES):
            yield batch[row_slice]


def iter_text_slices(batches: Batches) -> Iterator[tuple[TextBatch, list[pa.Array]]]:
    """Yield the first column as a ``TextBatch``, plus the others, for each of :func:`slices`."""
    for batch in slices(batches):
        texts, *other_columns = batch.columns
        yield TextBatch(texts.to_pylist()), other_columns


def map_texts(
    docs: DataFrame,
    text: str | Column,
    work: Callable[[TextBatch], Columns],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply ``work`` to the texts and return each row's ``keep`` columns and result columns."""
    result_schema = StructType.fromDDL(schema)
    passthrough = docs.select(*passthrough_columns(keep, result_schema.names))
    inputs = docs.select(to_utf8(text), *map(column, passthrough.columns))

    def process_texts(batches: Batches) -> Iterator[Columns]:
        for texts, other_columns in iter_text_slices(batches):
            yield *other_columns, *work(texts)

    renamed = inputs.toDF(*(f"c{i}" for i in range(len(inputs.columns))))
    return map_batches(
        renamed, process_texts, StructType([*passthrough.schema, *result_schema])
    )


def passthrough_columns(
    keep: Sequence[str], result_cols: Sequence[str]
) -> list[Column]:
    """Return the ``keep`` columns whose names are not in ``result_cols``, ignoring case."""
    reserved_names = {name.lower() for name in result_cols}
    return [column(name) for name in keep if name.lower() not in reserved_names]


def sum_arrays(
    rows: DataFrame,
    accumulate: Callable[[np.ndarray, Batches], None],
    shape: tuple[int, ...],
    dtype: type = np.float64,
    merge_op: np.ufunc = np.add,
) -> np.ndarray:
    """Accumulate each partition into an array of the given ``shape`` and sum the partial results.

    Tasks emit only their non-zero blocks, which are merged by a streaming tree reduction. The work
    per reducer does not grow with the number of tasks, and the driver collects a single array.
    """
    num_cells = math.prod(shape)
    offsets = range(0, num_cells, _SUM_BLOCK_CELLS)

    def aggregate_partition(batches: Batches) -> Iterator[Columns]:
        partial = np.zeros(num_cells, dtype)
        accumulate(partial.reshape(shape), batches)
        for start in offsets:
            if (block := partial[start : start + _SUM_BLOCK_CELLS]).any():
                yield [start], [block.tobytes()]

    def merge_blocks(batches: Batches) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                block = np.frombuffer(content.as_py(), dtype)
                sums[start] = merge_op(sums[start], block) if start in sums else block
        yield list(sums), [block.tobytes() for block in sums.values()]

    schema = "start long, content binary"
    num_reducers = max(
        1, min(len(offsets), rows.sparkSession.sparkContext.defaultParallelism)
    )
    blocks = map_batches(rows, aggregate_partition, schema)
    num_tasks = rows.rdd.getNumPartitions()
    while num_tasks > _SUM_FAN_IN:
        num_tasks = math.ceil(num_tasks / _SUM_FAN_IN)
        keyed = blocks.withColumn("branch", F.spark_partition_id() % num_tasks)
        blocks = map_batches(
            keyed.repartitionById(num_tasks, "branch"), merge_blocks, schema
        )
    total = np.zeros(num_cells, dtype)
    merged = map_batches(
        blocks.repartition(num_reducers, "start"), merge_blocks, schema
    )
    for start, content in merged.collect():
        total[start : start + _SUM_BLOCK_CELLS] = np.frombuffer(content, dtype)
    return total.reshape(shape)


def binary_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``. Other values are ignored; conflicts resolve to 1."""
    label = column(label_col).try_cast("double")
    valid_labels = labels.where(label.isin(0, 1) & column(id_col).isNotNull())
    max_label = F.max(label).cast("int").alias("label")
    return valid_labels.groupBy(column(id_col).alias("doc_id")).agg(max_label)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: float = math.inf
) -> DataFrame:
    """Sample distinct, untruncated training texts, up to ``max_rows`` and ``max_bytes`` in total.

    ``docs`` comes from :func:`select_keyed_texts` and ``labels`` from :func:`binary_labels`. The
    sample is stratified: each label gets half of both limits. The result has the ``text_hash``,
    ``text`` and ``label`` of each text, and a ``weight`` that restores the original class balance.
    Texts are selected by hash, so the sample is independent of IDs, row order and partitioning.
    """
    size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).alias(
        "size"
    )
    labelled = (
        docs.select("doc_id", "text_hash", size).distinct().join(labels, "doc_id")
    )
    selected = []
    with CheckpointScope() as checkpoints:
        deduped = checkpoints.write(
            labelled.groupBy("text_hash", "size").agg(F.max("label").alias("label"))
        )
        for label, label_count in deduped.groupBy("label").count().collect():
            eligible = deduped.where(
                (F.col("label") == label) & (F.col("size") <= max_bytes / 2)
            )
            top_rows = eligible.orderBy("text_hash").limit(max_rows // 2).toArrow()
            hashes = top_rows["text_hash"].to_numpy()[
                np.cumsum(top_rows["size"]) <= max_bytes / 2
            ]
            selected += [
                (key, label, label_count / len(hashes)) for key in hashes.tolist()
            ]
    keys = create_arrow_dataframe(
        docs.sparkSession, selected, "text_hash long, label int, weight double"
    )
    sample = docs.join(F.broadcast(keys), "text_hash")
    return sample.select("text_hash", "text", "label", "weight").distinct()
