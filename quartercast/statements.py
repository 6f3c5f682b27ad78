"""Reference DuckDB SQL for each report, using the default settings.

The statements are deliberately naive, using cross joins and ignoring data volume, so they share
none of the Spark code's optimizations. The tests compare every report with its statement. Each one
lives in the ``sql`` directory next to its report and declares dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    """List the reports and shared intermediate steps that have a SQL statement."""
    return list(_find_sql_files())


def _text(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8").strip()


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of a statement and its transitive dependencies in topological order."""
    dependencies = re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses:(.*)", _text(name), re.MULTILINE))
    )
    return list(
        dict.fromkeys(
            [
                *(step for dep in dependencies for step in _resolve_dependencies(dep)),
                name,
            ]
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained query over views named after the source tables."""
    ctes = ",\n".join(
        f"{step} AS (\n{_text(step)}\n)" for step in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
