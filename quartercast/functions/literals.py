"""Literal expressions for small lookup tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def struct_array_literal(rows: Iterable[Mapping[str, object]], schema: str) -> Column:
    """Build a literal array of structs whose fields are defined by the DDL string ``schema``.

    Exploding it with ``F.inline`` repeats each input row once per element (e.g. month or scenario)
    without a join or a shuffle. The optimizer constant-folds the array into a single literal.
    """
    return F.from_json(
        F.lit(json.dumps(list(rows), default=str)), f"array<struct<{schema}>>"
    )
