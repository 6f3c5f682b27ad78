"""String templating with column values."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_template(template: str, **values: Column) -> Column:
    """Fill each ``{name}`` placeholder from ``values``, falling back to the column of that name.

    Returns null if any substituted value is null, whereas Spark's ``format_string`` writes "null".
    """
    parts = []
    for literal_text, name, _, _ in Formatter().parse(template):
        if literal_text:
            parts.append(F.lit(literal_text))
        if name:
            parts.append(values.get(name, name))
    return F.concat(*parts)
