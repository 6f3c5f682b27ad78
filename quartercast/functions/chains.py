"""Helpers for reporting chains: comma-separated emails of a row's owner, then their managers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ","


def _trim_entries(chain_col: str, separator: str) -> Column:
    """Trim spaces around each entry. The regex is only evaluated for chains containing a space."""
    trimmed = F.regexp_replace(F.trim(chain_col), f" *({re.escape(separator)}) *", "$1")
    return F.when(F.col(chain_col).contains(" "), trimmed).otherwise(F.col(chain_col))


def split_chain(chain_col: str = "chain", separator: str = SEPARATOR) -> Column:
    """Split a chain into distinct, trimmed, non-empty entries. A null chain returns null."""
    entries = F.split(_trim_entries(chain_col, separator), re.escape(separator))
    return F.array_distinct(F.array_remove(entries, ""))


def chain_contains_email(email: str) -> Column:
    """Check whether any chain entry equals ``email``. An empty ``email`` matches every row."""
    if not email:
        return F.lit(True)
    delimited = F.concat(
        F.lit(SEPARATOR), _trim_entries("chain", SEPARATOR), F.lit(SEPARATOR)
    )
    # The first predicate is logically redundant, but it can be pushed down to the Parquet scan.
    return F.col("chain").contains(email) & delimited.contains(
        SEPARATOR + email + SEPARATOR
    )
