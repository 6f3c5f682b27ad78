"""Command-line interface for listing jobs, running them and maintaining stored tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from quartercast.models import deal_win, usage_forecast
from quartercast.operators.clustering import repartition_by_z_order
from quartercast.plans import (
    audits,
    deal_reports,
    forecast_reports,
    history_reports,
    ingestion,
    kpi_reports,
    layouts,
    ramp_reports,
    reference_data,
    refresh,
    usage_reports,
)
from quartercast.session import build_session
from quartercast.settings import Settings
from quartercast.sources.schemas import SchemaError
from quartercast.sources.store import TableStore
from quartercast.streaming import jobs, ledger
from quartercast.streaming.runner import Pace

_JOB_MODULES = (
    refresh,
    reference_data,
    deal_reports,
    ramp_reports,
    forecast_reports,
    history_reports,
    usage_reports,
    kpi_reports,
    audits,
    layouts,
    ledger,
    jobs,
    deal_win,
    usage_forecast,
)

# Read-only reports that use the tables stored by a refresh when given its output directory.
_SERVING_JOBS = (
    deal_reports.viewer_deal_board,
    forecast_reports.gap_waterfall,
    forecast_reports.viewer_account_forecast,
    forecast_reports.viewer_forecast,
    forecast_reports.viewer_parent_forecast,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules that accept ``source_dir``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "source_dir" in inspect.signature(function).parameters
    }


def load_settings(path: Path, today: date | None = None) -> Settings:
    """Load settings from TOML. ``today`` falls back to the file's value, then the system date."""
    config = tomllib.loads(path.read_text(encoding="utf-8"))
    return Settings.from_mapping(
        {**config, "today": today or config.get("today") or date.today()}
    )


def _choice(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, reading the value as TOML (number, date, list) or else as a string."""
    name, _, value = text.partition("=")
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value


def _list(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    job_params = inspect.signature(job).parameters
    if "output_dir" in job_params and not options.output and job not in _SERVING_JOBS:
        raise SystemExit(f"{options.job} stores tables, so it needs --output")
    try:
        settings = load_settings(options.settings, options.today)
    except (OSError, ValueError) as error:
        raise SystemExit(f"{options.settings}: {error}") from error
    common_kwargs = {
        "settings": settings,
        "output_dir": options.output,
        "pace": Pace(options.every),
    }
    job_kwargs = {
        name: value for name, value in common_kwargs.items() if name in job_params
    }
    allowed_keys = job_params.keys() - {"spark", "source_dir", *common_kwargs}
    overrides = dict(options.set)
    if not overrides.keys() <= allowed_keys:
        raise SystemExit(
            f"{options.job} can be --set only with: {', '.join(sorted(allowed_keys))}"
        )
    spark = build_session(options.master)
    if options.views and options.output:
        TableStore(spark, options.output).register_views(options.views)
    try:
        result_df = job(spark, options.source, **job_kwargs, **overrides)
    except (SchemaError, ValueError) as error:
        raise SystemExit(str(error)) from error
    if options.export:
        result_df.write.format(options.format).option("header", True).save(
            options.export
        )
    else:
        result_df.show(options.show, truncate=40)


def _load(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    try:
        totals_df = ingestion.load_extracts(spark, options.extracts, options.output)
    except ValueError as error:
        raise SystemExit(str(error)) from error
    totals_df.groupBy("source", "status").sum("record_count").orderBy(
        "source", "status"
    ).show(100)


def _recluster(options: argparse.Namespace) -> None:
    table = TableStore(build_session(options.master), options.output).table(
        options.table
    )
    if not table.is_whole:
        raise SystemExit(
            f"{options.table} is not a stored table that its job replaces whole"
        )
    try:
        table.replace(
            repartition_by_z_order(table.read(), options.by, options.files),
            run_id=table.run_id,
        )
    except ValueError as error:
        raise SystemExit(str(error)) from error


def _views(options: argparse.Namespace) -> None:
    TableStore(build_session(options.master), options.output).register_views(
        options.namespace
    )


def _unused(options: argparse.Namespace) -> None:
    for folder in TableStore(
        build_session(options.master), options.output
    ).unused_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("quartercast", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the reports and jobs").set_defaults(
        command=_list
    )

    run = subparsers.add_parser("run", help="run a report or job")
    run.set_defaults(command=_run)
    run.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="a name that `list` shows"
    )
    run.add_argument(
        "--source", required=True, help="a folder, stored:<folder> or catalog:<name>"
    )
    run.add_argument(
        "--settings", required=True, type=Path, help="a TOML file of settings"
    )
    run.add_argument("--today", type=date.fromisoformat, help="run as of this date")
    run.add_argument("--output", help="the folder of the stored tables")
    run.add_argument(
        "--views", help="keep views of the stored tables in this namespace"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        type=_choice,
        metavar="NAME=VALUE",
        help="one of the job's own parameters, as in fiscal_quarter=2",
    )
    run.add_argument(
        "--every", help="keep a stream running at this interval, as in '10 minutes'"
    )
    run.add_argument(
        "--show", type=int, default=20, help="the number of result rows to print"
    )
    run.add_argument(
        "--export", help="write the result to this new folder rather than print it"
    )
    run.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "csv", "json"]
    )

    load = subparsers.add_parser(
        "load", help="load JSON and CSV extracts of the source tables"
    )
    load.set_defaults(command=_load)
    load.add_argument(
        "extracts", help="the folder with each <table>.json or <table>.csv"
    )
    load.add_argument("--output", required=True, help="the folder of the stored tables")

    recluster = subparsers.add_parser(
        "recluster", help="lay a stored table out by several columns"
    )
    recluster.set_defaults(command=_recluster)
    recluster.add_argument("table", help="the stored table")
    recluster.add_argument(
        "--by", required=True, nargs="+", help="the columns that filters use"
    )
    recluster.add_argument(
        "--files", type=int, help="the number of files, if not by their size"
    )
    recluster.add_argument(
        "--output", required=True, help="the folder of the stored tables"
    )

    views = subparsers.add_parser(
        "views", help="keep catalog views of the stored tables"
    )
    views.set_defaults(command=_views)
    views.add_argument("namespace", help="an existing namespace for the views")
    views.add_argument(
        "--output", required=True, help="the folder of the stored tables"
    )

    unused = subparsers.add_parser(
        "unused", help="list the data folders that no stored table needs"
    )
    unused.set_defaults(command=_unused)
    unused.add_argument(
        "--output", required=True, help="the folder of the stored tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quartercast").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)
