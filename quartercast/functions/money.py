"""Arithmetic on monetary amounts.

Amounts remain decimals from the sources to the stored tables, so sums are independent of row order.
Only ratios use doubles.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def or_zero(value: Column | str) -> Column:
    """Coalesce null to 0."""
    return F.coalesce(value, F.lit(0))


def row_sum(columns: Iterable[Column | str]) -> Column:
    """Sum columns row-wise, treating nulls as 0."""
    return reduce(operator.add, map(or_zero, columns))


def zero_fill_exprs(columns: Iterable[str]) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that fills nulls with 0 in the given columns."""
    return {name: or_zero(name) for name in columns}


def sum_exprs(columns: Iterable[str]) -> list[Column]:
    """Build a sum aggregate per column, aliased to the column name. All-null groups yield null."""
    return [F.sum(name).alias(name) for name in columns]


def max_exprs(columns: Iterable[str]) -> list[Column]:
    """Build a max aggregate per column, aliased to the column name."""
    return [F.max(name).alias(name) for name in columns]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def growth_rate(current: Column | str, prior: Column | str) -> Column:
    """Return the relative change from ``prior`` to ``current``, or null if it is undefined."""
    return safe_divide(_to_column(current) - _to_column(prior), prior)


def safe_divide_decimal(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide to 18 decimal places, for ratios that will be rounded later.

    Doubles can't distinguish an exact rounding tie from a nearby value. Neither can Spark's default
    division of high-precision decimals, which reduces the scale to 6, so the operands are cast to a
    lower precision first.
    """
    return F.try_divide(
        _to_column(numerator).cast("decimal(24,6)"),
        _to_column(denominator).cast("decimal(24,2)"),
    )
