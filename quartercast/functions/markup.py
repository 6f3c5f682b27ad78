"""HTML fragments for dashboard table cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartercast.functions.text import format_template

NEW_TAB_LINK = '<a href="{url}" target="_blank">{caption}</a>'
PLAIN_LINK = '<a href="{url}">{caption}</a>'

# Escape the ampersand first to avoid double-escaping the other entities.
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def escape_html(column: str) -> Column:
    """Cast a column to string and escape ``&``, ``<`` and ``>``."""
    text = F.col(column).cast("string")
    for character, entity in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def record_link(
    url_template: str, id_col: str, caption_col: str, link_template: str = NEW_TAB_LINK
) -> Column:
    """Build an HTML link to a record, substituting its ID for ``{}`` in ``url_template``.

    Returns null if the ID or the caption is null.
    """
    prefix, suffix = url_template.split("{}")
    url = F.concat(F.lit(prefix), escape_html(id_col), F.lit(suffix))
    return format_template(link_template, url=url, caption=escape_html(caption_col))
