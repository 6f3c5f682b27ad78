"""Tests for source reads, table storage and the checkpoint directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quartercast.plans import reference_data, refresh
from quartercast.sources import footers
from quartercast.sources.footers import select_one_file_per_schema
from quartercast.sources.reader import open_sources
from quartercast.sources.schemas import SCHEMAS, SchemaError
from quartercast.sources.scratch import new_scratch_path
from quartercast.sources.store import TableStore
from tests.support import TEAM, add_rows, column, add_file_missing_column


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "with space"))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"request_id": ["1"], "deal_id": [1]}), tmp_path / "approvals.parquet"
    )
    expected_error = "request_id is string, not bigint; request_name is missing"
    with pytest.raises(SchemaError, match=expected_error):
        open_sources(spark, str(tmp_path))["approvals"]


@pytest.mark.parametrize("file", ["! [first].parquet", "8.parquet", "z last.parquet"])
def test_refresh_fails_when_one_file_is_missing_a_column(
    spark, sources, tmp_path, file
):
    source = sources(sellers=TEAM)
    for _ in range(20):
        add_rows(source, "usage_quarterly", [{}])
    add_file_missing_column(source, "usage_quarterly", "actuals", file)
    with pytest.raises(SchemaError, match="usage_quarterly: actuals is missing"):
        refresh.refresh_org_forecast(spark, source, output_dir=str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("few_files", [1, 100])
def test_selects_one_file_per_schema(spark, sources, monkeypatch, few_files):
    monkeypatch.setattr(footers, "_FEW_FILES", few_files)
    source = sources()
    for _ in range(20):
        add_rows(source, "approvals", [{}])
    add_file_missing_column(source, "approvals", "status", "odd one.parquet")
    uris = [path.as_uri() for path in Path(source, "approvals.parquet").iterdir()]
    selected = select_one_file_per_schema(
        spark, [*uris, "unknown://store/a", "unknown://store/b"]
    )
    assert len(selected) == 4 and sum("odd%20one" in uri for uri in selected) == 1


def test_validates_many_files_on_hadoop_only_filesystem_in_few_jobs(spark, sources):
    source = sources()
    (file,) = Path(source, "approvals.parquet").iterdir()
    for i in range(1000):
        file.with_name(f"{i}.parquet").hardlink_to(file)
    sc = spark.sparkContext
    mount_key = "fs.viewfs.mounttable.extracts.link./sales"
    sc._jsc.hadoopConfiguration().set(mount_key, Path(source).as_uri())
    sc.setLocalProperty("spark.jobGroup.id", "footers")
    try:
        open_sources(spark, "viewfs://extracts/sales")["approvals"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("footers")) <= 4
    add_file_missing_column(source, "approvals", "status", "500 b.parquet")
    with pytest.raises(SchemaError, match="status is missing"):
        open_sources(spark, "viewfs://extracts/sales")["approvals"]


def test_sources_can_be_catalog_tables_with_extra_columns(spark, sources):
    sellers = open_sources(spark, sources(sellers=TEAM))["sellers"]
    spark.sql("CREATE DATABASE crm")
    sellers.withColumn("extra", F.lit(1)).write.format("orc").saveAsTable("crm.sellers")
    assert (
        open_sources(spark, "catalog:crm")["sellers"].columns
        == SCHEMAS["sellers"].names
    )
    assert reference_data.seller_roster(spark, "catalog:crm").count() == len(TEAM)


def test_failed_write_preserves_existing_rows(spark, store):
    store.table("t").replace(spark.range(3))
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(Exception, match="is not true"):
        store.table("t").replace(failing_df)
    assert ids(store.read("t")) == [0, 1, 2]
    assert len(store.unused_folders()) == 1


def test_replace_parts_overwrites_only_listed_parts(spark, store):
    table = store.table("t")
    part_expr = F.floor(F.col("id") / 10)
    table.replace(spark.range(0, 30, 5), part=part_expr)
    original_locations = table.locations(["0"])
    table.replace_parts(spark.range(11, 12), part_expr, ["1", "2"])
    assert ids(store.read("t")) == [0, 5, 11]
    assert table.locations(["0"]) == original_locations
    with pytest.raises(ValueError, match="not to be replaced"):
        table.replace_parts(spark.range(1), part_expr, ["1"])


def test_writer_removes_only_its_own_stale_folders(spark, store):
    previous_writer = store.table("t")
    previous_writer.replace(spark.range(1))
    table, locations = store.table("t"), []
    for row_count in (2, 3, 4):
        table.replace(spark.range(row_count))
        locations += table.locations()
    assert [Path(folder).exists() for folder in locations] == [False, True, True]
    assert sorted(store.unused_folders()) == sorted(
        [*previous_writer.locations(), locations[1]]
    )


def test_second_concurrent_writer_fails(spark, store):
    first_writer = store.table("t")
    second_writer = store.table("t")
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))
    assert ids(store.read("t")) == [0]


def test_clustering_sorts_and_colocates_equal_values(spark, store):
    table = store.table("t")
    table.replace(
        spark.range(4000).withColumn("region", F.col("id") % 4), cluster_by=["region"]
    )
    files = Path(table.locations()[0]).glob("*.parquet")
    regions_per_file = [pq.read_table(file)["region"].to_pylist() for file in files]
    assert all(values == sorted(values) for values in regions_per_file)
    assert sum(len(set(values)) for values in regions_per_file) == 4


def test_views_reflect_latest_write(spark, store):
    spark.sql("CREATE DATABASE reports")
    store.register_views("reports")
    for row_count in (5, 0, 2):
        table = TableStore(spark, store.folder.uri).table("t")
        table.replace(spark.range(row_count), part=F.col("id") % 2)
        assert column(spark.table("reports.t"), "id", by="id").keys() == set(
            range(row_count)
        )


def test_partition_values_round_trip_and_support_pruning(spark, store):
    regions = list(
        enumerate(["WEST-A", "West B", "", None, "01", "NaN", "a/b=ü", "x" * 300])
    )
    spark.sql("CREATE DATABASE regions")
    store.register_views("regions")
    df = spark.createDataFrame(
        [(region, n) for n, region in regions], "region string, id long"
    )
    store.table("t").replace(df, partition_by=["region"])
    for stored in store.read("t"), spark.table("regions.t"):
        assert stored.dtypes == df.dtypes and column(stored, "region", by="id") == dict(
            regions
        )
        plan = (
            stored.filter("region = 'WEST-A'")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert "PartitionFilters: [isnotnull(region" in plan


def make_stub_session(master, conf):
    """Return a stub SparkSession with only the given master and configuration."""
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_scratch_path_on_cluster_requires_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "step").startswith(
        "hdfs:///shared/quartercast-step-"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session("yarn", {}), "step")
