"""Filter predicates shared across reports."""

from __future__ import annotations

import operator
from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartercast.settings import Scope

_FRIDAY = 6


def in_scope(scope: Scope, struct_col: str | None = None) -> Column:
    """Check whether the territory columns, optionally nested in ``struct_col``, match ``scope``."""
    prefix = f"{struct_col}." if struct_col else ""
    levels = {name: value for name, value in asdict(scope).items() if value is not None}
    return reduce(
        operator.and_, (F.col(prefix + name) == value for name, value in levels.items())
    )


def is_friday(date_col: str) -> Column:
    """Check whether a date is a Friday, the day on which weekly reports sample daily series."""
    return F.dayofweek(date_col) == _FRIDAY
