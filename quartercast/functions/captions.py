"""One-line forecast summaries for dashboard captions.

Values are rounded as decimals using half-even rounding. A negative value keeps its sign even when
it rounds to zero. A caption is null if any of its metrics is undefined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartercast.functions.money import safe_divide_decimal
from quartercast.functions.text import format_template

# Number formats in java.text.DecimalFormat syntax.
_PERCENT_FORMAT = "0.#%"
_PRECISE_PERCENT_FORMAT = "0.##%"
_DOLLAR_FORMAT = "$#,##0.#"


def _format_number(value: Column, pattern: str) -> Column:
    return F.call_function("format_number", value, F.lit(pattern))


def attainment_caption(forecast: Column, target: Column, previous: Column) -> Column:
    """Format attainment, QoQ growth and gap to target, e.g. ``95% | 18.8% | -$5,000``."""
    return format_template(
        "{attainment} | {growth} | {gap}",
        attainment=_format_number(
            safe_divide_decimal(forecast, target), _PERCENT_FORMAT
        ),
        growth=_format_number(
            safe_divide_decimal(forecast - previous, previous), _PERCENT_FORMAT
        ),
        gap=_format_number(forecast - target, _DOLLAR_FORMAT),
    )


def growth_caption(forecast: Column, target: Column, previous: Column) -> Column:
    """Format QoQ growth and gap to target, e.g. ``QoQ: 18.75%, gap: -$5,000``."""
    return format_template(
        "QoQ: {growth}, gap: {gap}",
        growth=_format_number(
            safe_divide_decimal(forecast - previous, previous), _PRECISE_PERCENT_FORMAT
        ),
        gap=_format_number(forecast - target, _DOLLAR_FORMAT),
    )
