"""Aggregation and join helpers for large tables with skewed keys."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import partial, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, DecimalType, StringType

from quartercast.sources.schemas import MONEY_TOTAL
from quartercast.sources.scratch import materialize

# The number of salt buckets per key in a salted join, before Spark splits partitions further.
NUM_SALT_BUCKETS = 8

# Selective salting: target rows per salt bucket, and the maximum number of keys to broadcast.
SLICE_ROWS = 2**18
_MAX_SALTED_KEYS = 2**16


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def sum_by(
    df: DataFrame,
    keys: Sequence[Column | str],
    measures: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Group by ``keys``, sum ``measures`` and apply ``extra_aggs``. All-null groups sum to null.

    Decimal precision is capped based on :data:`MONEY_TOTAL` so repeated sums don't widen it. At
    Spark's maximum precision of 38, type coercion would round away the decimal places of any
    forecast in the same array or column.
    """
    schema = df.schema

    def build_sum_expr(name: str) -> Column:
        if not isinstance(data_type := schema[name].dataType, DecimalType):
            return F.sum(name).alias(name)
        precision = min(MONEY_TOTAL.precision - MONEY_TOTAL.scale + data_type.scale, 38)
        return F.expr(
            f"CAST(sum(`{name}`) AS DECIMAL({precision}, {data_type.scale})) AS `{name}`"
        )

    return df.groupBy(*keys).agg(*map(build_sum_expr, measures), *extra_aggs)


def estimate_plan_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes and triggers no Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_uncompressed_bytes(df: DataFrame) -> int:
    """Estimate the memory needed to sort ``df``. Runs one job to scan variable-length columns.

    File size is a poor proxy, since Parquet can compress repeated strings and nulls by 30x.
    """
    fixed_row_bytes, length_sums = 8, []
    for field in df.schema:
        data_type = field.dataType
        fixed_row_bytes += (
            24 if isinstance(data_type, DecimalType) and data_type.precision > 18 else 8
        )
        if isinstance(data_type, StringType | BinaryType) or not isinstance(
            data_type, AtomicType
        ):
            length_sums.append(
                F.sum(F.octet_length(F.col(f"`{field.name}`").cast("string")))
            )
    return sum(
        filter(None, df.agg(F.count("*") * fixed_row_bytes, *length_sums).first())
    )


def estimate_task_count(df: DataFrame) -> int:
    """The number of tasks that gives each ``spark.sql.files.maxPartitionBytes`` unpacked."""
    task_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return max(1, math.ceil(estimate_uncompressed_bytes(df) / task_bytes))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_plan_bytes(df) <= threshold


def _salt_join_inputs(
    left_df: DataFrame, right_df: DataFrame, number: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt ``left_df`` by ``number`` and replicate ``right_df`` across all salt buckets."""
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    row_salt = F.pmod(number, F.lit(NUM_SALT_BUCKETS)).cast("int")
    return left_df.withColumn("salt", row_salt), right_df.withColumn("salt", all_salts)


def salted_join(
    df: DataFrame, dimension_df: DataFrame, key: str, salt_columns: Sequence[str]
) -> DataFrame:
    """Inner-join ``df`` to a dimension table on a potentially skewed ``key``.

    A dimension that :func:`fits_broadcast` is left for Spark to broadcast. A larger one is
    replicated :data:`NUM_SALT_BUCKETS` times, and ``df`` is salted by hashing ``salt_columns``.
    Salting also forces a dedicated shuffle, which adaptive query execution needs to split any
    partitions that remain skewed. The salt is deterministic, so task retries use the same buckets.
    """
    if not salt_columns or fits_broadcast(dimension_df):
        return df.join(dimension_df, key)
    salted_df, replicated_df = _salt_join_inputs(
        df, dimension_df, F.xxhash64(*salt_columns)
    )
    return salted_df.join(replicated_df, [key, "salt"]).drop("salt")


def selective_salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join like :func:`salted_join` when ``right_df`` is too large to replicate in full.

    Rows per key are counted first, in ``left_df`` or in a cheaper table ``counted`` with the same
    keys. Each skewed key is split into salt buckets of about :data:`SLICE_ROWS` rows, and only the
    matching rows of ``right_df`` are replicated, once per bucket.
    """
    if fits_broadcast(right_df):
        return left_df.join(right_df, key, how)
    skewed_keys = F.broadcast(
        (left_df if counted is None else counted)
        .groupBy(key)
        .agg(F.ceil(F.count("*") / SLICE_ROWS).alias("slices"))
        .filter(F.col("slices") > 1)
        .orderBy(F.desc("slices"), key)
        .limit(_MAX_SALTED_KEYS)
    )
    num_buckets = F.coalesce("slices", F.lit(1))

    def with_salt(df: DataFrame, number: Column) -> DataFrame:
        return (
            df.join(skewed_keys, key, "left").withColumn("slice", number).drop("slices")
        )

    salted_df = with_salt(left_df, F.pmod(F.xxhash64(*salt_columns), num_buckets))
    replicated_df = with_salt(
        right_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [key, "slice"], how).drop("slice")


def left_join_by_period(
    left_df: DataFrame, right_dfs: Sequence[DataFrame], key: Sequence[str], period: str
) -> DataFrame:
    """Left-join ``right_dfs`` to ``left_df``. Each input must be unique on ``key`` and ``period``.

    Chained joins would shuffle by key and period, and a window over each key's periods would
    shuffle again. This shuffles once, by key alone, so such windows can reuse the partitioning.
    Null keys match each other, and the inputs must not share any other columns.
    """
    unioned_df = union_by_name(
        [left_df.withColumn("is_wanted", F.lit(True)), *right_dfs]
    )
    value_columns = [name for name in unioned_df.columns if name not in (*key, period)]
    return (
        unioned_df.repartition(*key)
        .groupBy(*key, period)
        .agg(
            *(
                F.expr(f"any_value(`{name}`, true) AS `{name}`")
                for name in value_columns
            )
        )
        .filter("is_wanted")
        .drop("is_wanted")
    )


def semi_join_on_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter the table scan ``df`` with a null-safe semi join on all columns of ``keys_df``.

    The keys are materialized first to get accurate size statistics. If they are small enough, Spark
    broadcasts them and ``df`` is not shuffled. Otherwise the join is salted by the scan's partition
    ID, because nothing else distinguishes exact duplicates.
    """
    keys_df = materialize(keys_df)
    if not fits_broadcast(keys_df):
        df, keys_df = _salt_join_inputs(df, keys_df, F.spark_partition_id())
    join_condition = reduce(
        operator.and_, (df[name].eqNullSafe(keys_df[name]) for name in keys_df.columns)
    )
    return df.join(keys_df, join_condition, "left_semi").drop("salt")
