"""Command-line interface for running a corpus operator on a directory of tables to write Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from quartercast.llm import queries
from quartercast.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("quartercast.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__ and not name.startswith("_"):
            job_parser = subparsers.add_parser(
                name, help=inspect.getdoc(job).splitlines()[0]
            )
            job_parser.add_argument("source", help="the folder with the tables")
            job_parser.add_argument(
                "output", help="a new folder for the result, as Parquet"
            )
            job_parser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    options = _build_parser().parse_args(argv)
    options.job(build_session(options.master), options.source).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
