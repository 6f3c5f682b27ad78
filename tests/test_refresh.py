"""Tests for refresh runs: upfront validation, full overwrites, resuming and the CLI."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from quartercast import DEFAULT_SETTINGS, Scope, cli
from quartercast.plans import refresh
from quartercast.plans.runs import store_tables
from quartercast.plans.tables import Tables
from quartercast.sources.schemas import SchemaError
from quartercast.sources.store import TableStore
from tests.support import ANN, TEAM, add_rows

EXAMPLE_SETTINGS = str(Path(__file__).parent.parent / "examples" / "settings.toml")
EAST = replace(DEFAULT_SETTINGS, scope=Scope("BU1", "EAST"))


class SimulatedJobFailure(Exception):
    """Raised to simulate a job failing mid-run."""


class FailingTables(Tables):
    @property
    def region_tree(self):
        raise SimulatedJobFailure


def run(spark, source, output_dir, settings=DEFAULT_SETTINGS, kind=Tables):
    """Write two tables sequentially and return the storage locations of the first."""
    tables = kind(spark, source, settings)
    store_tables(
        tables, str(output_dir), ["sellers"], ["seller_roster"], ["region_tree"]
    )
    return roster(spark, output_dir).locations()


def roster(spark, output_dir):
    return TableStore(spark, str(output_dir)).table("seller_roster")


@pytest.fixture
def stopped(spark, sources, tmp_path):
    """Fail a run after its first table; return the source directory and that table's locations."""
    source = sources(sellers=TEAM)
    with pytest.raises(SimulatedJobFailure):
        run(spark, source, tmp_path, kind=FailingTables)
    assert not TableStore(spark, str(tmp_path)).table("region_tree").exists
    return source, roster(spark, tmp_path).locations()


def test_failed_run_resumes_and_completed_run_is_recomputed(spark, stopped, tmp_path):
    source, initial_locations = stopped
    assert run(spark, source, tmp_path) == initial_locations
    assert TableStore(spark, str(tmp_path)).read("region_tree").count() == 1
    assert run(spark, source, tmp_path) != initial_locations
    assert roster(spark, tmp_path).read().count() == len(TEAM)


def test_changed_settings_force_full_rerun(spark, stopped, tmp_path):
    run(spark, stopped[0], tmp_path, EAST)
    assert roster(spark, tmp_path).read().isEmpty()


def test_changed_sources_force_full_rerun(spark, stopped, tmp_path):
    add_rows(stopped[0], "sellers", [{"user_id": 9}])
    run(spark, stopped[0], tmp_path)
    assert roster(spark, tmp_path).read().count() == len(TEAM) + 1


def test_nothing_is_written_when_any_source_is_malformed(spark, sources, tmp_path):
    source = sources(sellers=TEAM)
    (file,) = Path(source, "feature_daily.parquet").iterdir()
    pq.write_table(pa.table({"account_name": ["a"]}), file)
    with pytest.raises(SchemaError, match="feature_daily"):
        refresh.refresh_all_reports(spark, source, output_dir=str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_refresh_parses_notes_once_and_cleans_up_checkpoints(
    spark, sources, tmp_path, checkpoint_folder, monkeypatch
):
    deal_scan_flags = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        if "last_update" in writer._df.columns:
            deal_scan_flags.append(
                any("deals.parquet" in file for file in writer._df.inputFiles())
            )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    refresh.refresh_all_reports(spark, sources(sellers=TEAM), output_dir=str(tmp_path))
    assert deal_scan_flags == [True, False, False]
    assert not list(checkpoint_folder.iterdir())


@pytest.mark.parametrize(
    "job",
    ["refresh_ramp_projections", "refresh_org_forecast", "refresh_account_forecast"],
)
def test_forecast_refresh_scans_sellers_only_for_roster(
    spark, sources, tmp_path, checkpoint_folder, monkeypatch, job
):
    tables_read = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        tables_read.append({Path(file).parent.stem for file in writer._df.inputFiles()})
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    df = getattr(refresh, job)(spark, sources(sellers=TEAM), output_dir=str(tmp_path))
    assert [names for names in tables_read if "sellers" in names] == [{"sellers"}]
    assert not list(checkpoint_folder.iterdir()) and df.collect() == []


def command(job, source, *extra_args):
    cli.main(
        [
            "run",
            job,
            "--source",
            source,
            "--settings",
            EXAMPLE_SETTINGS,
            *map(str, extra_args),
        ]
    )


def test_cli_writes_all_reference_tables(spark, sources, tmp_path, capsys):
    command("refresh_reference_data", sources(sellers=TEAM), "--output", tmp_path)
    assert "FY28-Q4" in capsys.readouterr().out
    store = TableStore(spark, str(tmp_path))
    assert {name: store.read(name).count() for name in store.names()} == {
        "account_territory": 0,
        "architect_seller_map": 0,
        "business_units": 1,
        "field_directory": 0,
        "fiscal_months": 24,
        "quarter_list": 12,
        "quarter_status": 8,
        "region_tree": 1,
        "sales_directory": 0,
        "seller_roster": 3,
    }


def test_cli_exports_report(spark, sources, tmp_path):
    command(
        "seller_roster",
        sources(sellers=TEAM),
        "--export",
        tmp_path / "csv",
        "--format",
        "csv",
    )
    exported_df = spark.read.csv(str(tmp_path / "csv"), header=True)
    assert min(row.email for row in exported_df.collect()) == ANN


def test_cli_creates_views_and_lists_unused_locations(spark, sources, tmp_path, capsys):
    source = sources(sellers=TEAM)
    old_locations = run(spark, source, tmp_path, EAST)
    run(spark, source, tmp_path)
    spark.sql("CREATE DATABASE dashboards")
    cli.main(["views", "dashboards", "--output", str(tmp_path)])
    assert spark.table("dashboards.seller_roster").count() == len(TEAM)
    cli.main(["unused", "--output", str(tmp_path)])
    assert [
        line for line in capsys.readouterr().out.split() if "seller_roster" in line
    ] == old_locations


def test_view_reflects_latest_refresh(spark, sources, tmp_path):
    spark.sql("CREATE DATABASE kept")
    command("scoped_usage", sources(), "--output", tmp_path, "--views", "kept")
    command("scoped_usage", sources(usage_daily=[{}] * 3), "--output", tmp_path)
    assert len(spark.table("kept.scoped_usage").collect()) == 3


def test_cli_passes_job_specific_parameters(spark, sources, capsys):
    source = sources(
        usage_quarterly=[{"quarter_start": date(2026, 5, 1), "actuals": 4321}]
    )
    job_args = "--set=fiscal_year=2027", "--set=fiscal_quarter=2"
    command("growth_quarter_over_quarter", source, *job_args)
    assert "4321" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="only with: fiscal_quarter, fiscal_year"):
        command("growth_quarter_over_quarter", source, "--set", "colour=red")


def test_cli_requires_output_for_jobs_that_write_tables():
    with pytest.raises(SystemExit, match="needs --output"):
        command("refresh_all_reports", "anywhere")


def test_cli_lists_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.discover_jobs()) and all(
        line.endswith(".") for line in lines
    )
