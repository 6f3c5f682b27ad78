"""Cluster a table by multiple columns and measure the resulting data skipping.

Sorting by two columns gives no data skipping for filters on the second. A Z-order curve interleaves
the bits of the columns' ranks, so a range of Z-values covers a narrow range of every column.
Parquet's per-file min/max statistics can then prune most files for a filter on any one of them.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType

from quartercast.operators.relational import (
    union_by_name,
    estimate_task_count,
    estimate_uncompressed_bytes,
)
from quartercast.operators.windows import compute_running_totals
from quartercast.sources.scratch import materialize

TARGET_FILE_BYTES = 2**27

# Data skipping works per file, so even a small table gets enough for an 8x8 grid on two columns.
_MIN_FILES = 64
_MAX_FILES = 2**20

# Ranks are estimated from a bounded sample. They affect only the layout, not the data.
_SAMPLE_ROWS = 2**16
_MAX_RANK_BITS = 12


def _cuts(df: DataFrame, columns: Sequence[str], num_buckets: int) -> list[Column]:
    """Return a constant array of bucket boundaries per column, evenly dividing its distinct values.

    Dividing by row count instead would let a heavily skewed value take every boundary, mixing the
    other values into its files.
    """
    fraction = min(1.0, _SAMPLE_ROWS / max(1, df.count()))
    sample = df.select(*columns).sample(fraction, seed=0).limit(2 * _SAMPLE_ROWS)
    distinct_values = sample.select(
        *(F.sort_array(F.collect_set(name)).alias(name) for name in columns)
    )

    def build_boundaries_json(name: str) -> Column:
        def get_boundary(index: Column) -> Column:
            return F.get(name, (index * F.size(name) / num_buckets).cast("int"))

        return F.to_json(
            F.transform(F.sequence(F.lit(1), F.lit(num_buckets - 1)), get_boundary)
        )

    json_arrays = distinct_values.select(*map(build_boundaries_json, columns)).first()
    array_types = (ArrayType(df.schema[name].dataType) for name in columns)
    return [
        F.from_json(F.lit(json_array), array_type)
        for json_array, array_type in zip(json_arrays, array_types)
    ]


def repartition_by_z_order(
    df: DataFrame, columns: Sequence[str], num_files: int | None = None
) -> DataFrame:
    """Repartition rows into ``num_files`` balanced partitions, Z-ordered by ``columns``.

    The columns may be of any atomic type, and nulls rank lowest. By default each file holds about
    :data:`TARGET_FILE_BYTES` of uncompressed data. The input is shuffled once but also evaluated
    for sizing and sampling, so pass a scan. Rows with identical keys can span multiple files.
    """
    atomic_columns = {
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    }
    if not 0 < len(columns) == len(atomic_columns.intersection(columns)) <= 8:
        raise ValueError(
            f"cluster by one to eight of the table's plain columns, not by {columns}"
        )
    if num_files is None:
        num_files = min(
            max(
                _MIN_FILES,
                math.ceil(estimate_uncompressed_bytes(df) / TARGET_FILE_BYTES),
            ),
            _MAX_FILES,
        )
    num_columns = len(columns)
    rank_bits = min(
        math.ceil(math.log2(num_files) / num_columns) + 3,
        _MAX_RANK_BITS,
        62 // num_columns,
    )
    rank_columns = [f"z_rank_{index}" for index in range(num_columns)]
    column_boundaries = _cuts(df, columns, 2**rank_bits)

    # Binary search over the boundaries, with one projection per step so that codegen compiles it.
    ranked = df.withColumns(dict.fromkeys(rank_columns, F.lit(0)))
    for step in (2**bit for bit in reversed(range(rank_bits))):
        updated_ranks = {}
        for rank, boundaries, name in zip(rank_columns, column_boundaries, columns):
            reaches_boundary = F.get(boundaries, F.col(rank) + step - 1) <= F.col(name)
            updated_ranks[rank] = F.col(rank) + F.when(
                reaches_boundary, step
            ).otherwise(0)
        ranked = ranked.withColumns(updated_ranks)
    interleaved_bits = (
        F.shiftleft(
            F.bit_get(rank, F.lit(bit)).cast("long"), bit * num_columns + offset
        )
        for bit in range(rank_bits)
        for offset, rank in enumerate(reversed(rank_columns))
    )
    z_columns = {
        "z_value": reduce(operator.add, interleaved_bits),
        "z_split": F.monotonically_increasing_id(),
    }
    sort_columns = "z_value", *columns, "z_split"
    partitioned = (
        ranked.withColumns(z_columns)
        .drop(*rank_columns)
        .repartitionByRange(num_files, *sort_columns)
    )
    return partitioned.sortWithinPartitions(*sort_columns).drop(*z_columns)


def cluster_scan(scan: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply :func:`repartition_by_z_order` to a file scan, sizing partitions to sort in memory.

    Each partition holds about ``spark.sql.files.maxPartitionBytes`` of uncompressed data, whatever
    the compression ratio. Data that fits in one partition has no files to skip and is only sorted.
    """
    num_files = min(estimate_task_count(scan), _MAX_FILES)
    if num_files <= 1:
        return scan.coalesce(1).sortWithinPartitions(*columns)
    return repartition_by_z_order(scan, columns, num_files)


def build_data_skipping_report(
    scan: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Report each column value's row count in a file scan, and how much a filter on it must read.

    A filter reads every file whose min/max range contains the value. Nulls are excluded. Files are
    counted with a sweep line over the sorted values, avoiding a range join of values and files.
    """
    min_max_exprs = [F.array(F.min(name), F.max(name)).alias(name) for name in columns]
    by_file = scan.select("_metadata.file_path", *columns).groupBy("file_path")
    file_stats = materialize(
        by_file.agg(F.count("*").alias("file_rows"), *min_max_exprs)
    )
    aggregate_columns = scan.agg(F.count("*").alias("row_count"), *aggregates).columns

    def build_sweep_events(name: str) -> DataFrame:
        """Build a column's sweep events. Ties sort as range start, value lookup, then range end."""
        value_stats = scan.groupBy(name).agg(
            F.count("*").alias("row_count"), *aggregates
        )
        range_events = (
            file_stats.select(
                F.get(name, bound_index).alias(name),
                F.lit(-sign).alias("turn"),
                F.lit(sign).alias("files_to_read"),
                (sign * F.col("file_rows")).alias("rows_to_read"),
            )
            for bound_index, sign in enumerate((1, -1))
        )
        labels = {
            "filter_column": F.lit(name),
            "filter_value": F.col(name).cast("string"),
        }
        events = union_by_name(
            [value_stats.withColumn("turn", F.lit(0)), *range_events]
        )
        return events.filter(F.col(name).isNotNull()).withColumns(labels)

    count_columns = ["files_to_read", "rows_to_read"]
    sort_columns = [*columns, "turn"]
    running_totals = compute_running_totals(
        union_by_name(map(build_sweep_events, columns)),
        ["filter_column"],
        sort_columns,
        count_columns,
    )
    return running_totals.filter(F.col("turn") == 0).select(
        "filter_column",
        "filter_value",
        *aggregate_columns,
        file_stats.select(F.sum("file_rows")).scalar().alias("table_rows"),
        file_stats.select(F.count("*")).scalar().alias("table_files"),
        *count_columns,
    )
