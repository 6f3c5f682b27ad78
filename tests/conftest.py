"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from quartercast.session import build_session
from quartercast.sources import scratch
from quartercast.sources.paths import HadoopPath
from tests.support import write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def sources(tmp_path_factory):
    """Return a factory that writes rows to a new source directory. Omitted tables are empty."""
    return lambda **tables: write_sources(tmp_path_factory.mktemp("sources"), **tables)


@pytest.fixture
def checkpoint_folder(monkeypatch, tmp_path_factory):
    """Replace the checkpoint directory with an empty one for the duration of the test."""
    folder = tmp_path_factory.mktemp("steps")
    monkeypatch.setattr(scratch, "_root", lambda spark: HadoopPath(spark, folder))
    return folder


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a session config for the duration of the test."""
    original_values = {}

    def set_config(key, value):
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_config
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def parquet_writes(monkeypatch):
    """Return a list that records every DataFrame written as Parquet during the test."""

    def record_write(writer, *args, original_write=DataFrameWriter.parquet, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    written_dfs = []
    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs
