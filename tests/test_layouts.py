"""Tests for clustered files and bucketed catalog tables, using Parquet footers and query plans."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quartercast import cli
from quartercast.operators.clustering import repartition_by_z_order
from quartercast.plans.layouts import publish_catalog_tables, recluster_usage
from quartercast.plans.runs import CLUSTER_COLUMNS, store_tables
from quartercast.plans.tables import Tables
from quartercast.settings import DEFAULT_SETTINGS
from quartercast.sources import catalog
from quartercast.sources.paths import HadoopPath
from quartercast.sources.schemas import SCHEMAS
from quartercast.sources.store import TableStore
from tests.support import TEAM


def read_footer_stats(table_dir, column_name):
    """Return the row count and the column's min and max from each Parquet file's footer."""
    file_stats = []
    for path in Path(table_dir).glob("*.parquet"):
        metadata = pq.read_metadata(path)
        stats = (
            metadata.row_group(0)
            .column(metadata.schema.names.index(column_name))
            .statistics
        )
        file_stats.append((metadata.num_rows, stats.min, stats.max))
    return file_stats


def get_matching_file_row_counts(file_stats, value):
    return [
        count
        for count, low, high in file_stats
        if low is not None and low <= value <= high
    ]


def test_reclustering_enables_data_skipping_and_report_matches_footer_stats(
    spark, data_dir, tmp_path
):
    source = data_dir / "sf0.01"
    report = recluster_usage(spark, str(source), output_dir=str(tmp_path)).collect()
    (table_dir,) = TableStore(spark, str(tmp_path)).table("clustered_usage").locations()
    original = pq.read_table(source / "usage_daily.parquet")
    stored = pq.read_table(table_dir)
    sort_keys = [
        (name, "ascending") for name in ("account_id", "usage_date", "loaded_at")
    ]
    assert stored.sort_by(sort_keys).equals(
        original.select(stored.column_names).sort_by(sort_keys)
    )
    for name in "account_id", "usage_date":
        stats, counts = read_footer_stats(table_dir, name), Counter(
            original[name].to_pylist()
        )
        expected = {
            str(value): (
                count,
                len(original),
                len(stats),
                len(scanned_counts),
                sum(scanned_counts),
            )
            for value, count in counts.items()
            for scanned_counts in [get_matching_file_row_counts(stats, value)]
        }
        column_report = [row for row in report if row.filter_column == name]
        assert {
            row.filter_value: (row.row_count, *row[4:]) for row in column_report
        } == expected
        assert mean(row.rows_to_read for row in column_report) < len(original) / 3
        total = float(sum(filter(None, original["amount"].to_pylist())))
        assert sum(row.amount for row in column_report) == pytest.approx(total)


def test_recluster_handles_strings_nulls_and_skewed_keys(spark, tmp_path):
    df = spark.range(0, 60_000, 1, 32).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'r50' WHEN id % 97 > 0 THEN 'r' || id % 101 END AS region",
        "CAST(if(id % 3 = 0, 5, id % 103) AS DECIMAL(9, 2)) AS price",
    )
    store = TableStore(spark, str(tmp_path))
    store.table("t").replace(df)
    cli.main(["recluster", "t", "--by", "region", "price", "--output", str(tmp_path)])
    (table_dir,) = store.table("t").locations()
    stored = pq.read_table(table_dir)
    assert len(stored) == 60_000
    for name in df.columns:
        stats, values = (
            read_footer_stats(table_dir, name),
            stored[name].unique().drop_null().to_pylist(),
        )
        assert (
            mean(sum(get_matching_file_row_counts(stats, value)) for value in values)
            < len(stored) / 3
        )
        assert max(count for count, _, _ in stats) < len(stored) / 10
    with pytest.raises(ValueError, match="plain columns"):
        repartition_by_z_order(df, ["region", "colour"])


def test_refresh_clusters_multi_file_table_by_each_filter_column(
    spark, sources, configure, checkpoint_folder, tmp_path
):
    def write_table():
        tables = Tables(spark, sources(), DEFAULT_SETTINGS)
        tables.product_adoption = spark.range(0, 60_000, 1, 4).selectExpr(
            "'r' || id % 41 AS region_2", "'q' || id % 37 AS fq", "xxhash64(id) AS t28d"
        )
        store_tables(tables, str(tmp_path), [], ["product_adoption"])
        (table_dir,) = (
            TableStore(spark, str(tmp_path)).table("product_adoption").locations()
        )
        return table_dir

    assert read_footer_stats(write_table(), "fq") == [(60_000, "q0", "q9")]
    configure("spark.sql.files.maxPartitionBytes", "8192")
    table_dir = write_table()
    stored = pq.read_table(table_dir)
    assert len(stored) == len(stored["t28d"].unique()) == 60_000
    for name in CLUSTER_COLUMNS["product_adoption"]:
        stats, values = (
            read_footer_stats(table_dir, name),
            stored[name].unique().to_pylist(),
        )
        assert (
            mean(sum(get_matching_file_row_counts(stats, value)) for value in values)
            < len(stored) / 3
        )
    assert not list(checkpoint_folder.iterdir())


def test_recluster_handles_empty_table(spark, sources):
    assert not recluster_usage(spark, sources(usage_daily=[])).collect()


@pytest.mark.usefixtures("no_broadcast")
def test_published_tables_have_statistics_and_join_without_a_shuffle(
    spark, sources, tmp_path
):
    usage = [{"account_id": n % 20, "amount": 1} for n in range(60)]
    source = sources(
        sellers=TEAM, accounts=[{}, {}, {"account_id": 99}], usage_daily=usage
    )
    result_df = publish_catalog_tables(
        spark, source, output_dir=str(tmp_path), namespace="bucketed"
    )
    assert sorted(
        (row[0], row.usage_days, row.amount) for row in result_df.collect()
    ) == [
        (1, 1, 1),
        (99, 0, None),
    ]
    joined_df = spark.sql(
        "SELECT * FROM bucketed.current_usage JOIN bucketed.current_accounts USING (account_id)"
    )
    for df in result_df, joined_df:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    details = dict(
        row[:2] for row in spark.sql("DESC EXTENDED bucketed.current_usage").collect()
    )
    assert (
        details["Statistics"].endswith("bytes, 20 rows")
        and str(tmp_path) in details["Location"]
    )
    stored_df = spark.table("bucketed.current_usage")
    assert stored_df.columns == SCHEMAS["usage_daily"].names
    assert len(stored_df.inputFiles()) <= int(details["Num Buckets"])


def test_publish_replaces_all_tables_or_none(spark, tmp_path):
    def publish(**tables):
        catalog.publish_bucketed(
            tables, "swapped", HadoopPath(spark, tmp_path), "id", 2
        )

    def get_row_counts():
        names = [
            table.name
            for table in spark.catalog.listTables("swapped")
            if table.namespace
        ]
        return {name: spark.table(f"swapped.{name}").count() for name in names}

    publish(a=spark.range(1))
    previous_version_df = spark.table("swapped.a")
    publish(a=spark.range(3))
    assert previous_version_df.count() == 1
    with pytest.raises(Exception, match="is not true"):
        publish(
            a=spark.range(5),
            b=spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()),
        )
    assert get_row_counts() == {"a": 3} and len(list(tmp_path.glob("*/data-*"))) == 2
    spark.sql("CREATE VIEW swapped.c AS SELECT 1 AS id")
    with pytest.raises(ValueError, match="VIEW"):
        publish(c=spark.range(1))


def test_bucket_count_scales_with_table_size():
    assert [catalog.compute_bucket_count(size) for size in (0, 2**40, 2**63)] == [
        8,
        4096,
        65536,
    ]


def get_stored_file_row_counts(spark, source, output_dir, table_name, df):
    """Write ``df`` as the named table through a refresh and return the row count of each file."""
    tables = Tables(spark, source, DEFAULT_SETTINGS)
    setattr(tables, table_name, df)
    store_tables(tables, str(output_dir), [], [table_name])
    (table_dir,) = TableStore(spark, str(output_dir)).table(table_name).locations()
    return [
        count
        for count, _, _ in read_footer_stats(table_dir, CLUSTER_COLUMNS[table_name][0])
    ]


def test_highly_compressible_rows_are_sorted_in_parallel(
    spark, sources, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "256k")
    df = spark.range(4000).selectExpr(
        "'r' || id % 41 AS region_2", "'q' || id % 7 AS fq", "repeat('x', 500) AS chain"
    )
    row_counts = get_stored_file_row_counts(
        spark, sources(), tmp_path, "product_adoption", df
    )
    assert sum(row_counts) == 4000 and max(row_counts) < 1000


def get_adoption_file_row_counts(spark, sources, output_dir, job):
    """Return per-file row counts of product adoption for 400 parent accounts with a long chain."""
    defaults = {
        "t7d": 1,
        "fiscal_year": 2027,
        "quarter_label": "FY'27 Q2",
        "chain": "x" * 2000,
    }
    usage = [
        {**defaults, "parent_account": f"p{n}", "region_2": f"r{n % 20}"}
        for n in range(400)
    ]
    cli.discover_jobs()[job](
        spark, sources(sellers=TEAM, usage_daily=usage), output_dir=str(output_dir)
    )
    (table_dir,) = (
        TableStore(spark, str(output_dir)).table("product_adoption").locations()
    )
    return [count for count, _, _ in read_footer_stats(table_dir, "region_2")]


def test_kpi_refresh_splits_widest_report_across_files(
    spark, sources, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "256k")
    row_counts = get_adoption_file_row_counts(
        spark, sources, tmp_path, "refresh_kpi_reports"
    )
    assert sum(row_counts) == 400 and max(row_counts) < 200


def test_full_refresh_splits_widest_report_across_files(
    spark, sources, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "256k")
    row_counts = get_adoption_file_row_counts(
        spark, sources, tmp_path, "refresh_all_reports"
    )
    assert sum(row_counts) == 400 and max(row_counts) < 200


def test_bucket_count_scales_with_uncompressed_usage_size(
    spark, sources, tmp_path, monkeypatch
):
    monkeypatch.setattr(catalog, "BUCKET_BYTES", 2**16)
    source = sources(
        usage_daily=[{"account_id": n, "chain": "x" * 2000} for n in range(400)]
    )
    publish_catalog_tables(
        spark, source, output_dir=str(tmp_path), namespace="unpacked"
    )
    details = dict(
        row[:2] for row in spark.sql("DESC EXTENDED unpacked.current_usage").collect()
    )
    assert details["Num Buckets"] == "16" and details["Statistics"].endswith("400 rows")


def test_single_region_in_one_partition_is_sorted_in_parallel(
    spark, sources, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "256k")
    df = spark.range(0, 4000, 1, 1).selectExpr(
        "'r' AS region_2", "repeat('x', 500) AS chain"
    )
    row_counts = get_stored_file_row_counts(
        spark, sources(), tmp_path, "feature_adoption", df
    )
    assert sum(row_counts) == 4000 and max(row_counts) < 1000
