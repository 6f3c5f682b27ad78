"""Copy a dataset, injecting the data quality issues seen in real extracts at a higher rate.

All corrupted values are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Non-nullable columns for each table.
REQUIRED = {
    "sellers": ("snapshot_date", "user_id", "staff_kind"),
    "accounts": ("account_id", "snapshot_date"),
    "deals": ("deal_id",),
    "deal_changes": ("deal_id", "period"),
    "blockers": ("blocker_id", "snapshot_date"),
    "approvals": ("request_id",),
    "quotas": ("grain",),
    "submissions": ("grain", "snapshot_date"),
    "model_forecasts": ("account_id", "snapshot_date"),
    "usage_daily": ("account_id", "loaded_at", "usage_date"),
    "usage_quarterly": ("account_id", "quarter_start"),
    "feature_daily": ("usage_date",),
}

# Tables where rows that share a key must be exact duplicates. Deals are never duplicated.
EXACT_DUPLICATE_TABLES = (
    "sellers",
    "accounts",
    "deal_changes",
    "blockers",
    "usage_daily",
)


def _corrupt_value(value, other_value, rng: random.Random):
    """Randomly return null, another row's value, or an edge-case value of the same type."""
    choices = [None, other_value]
    if isinstance(value, str):
        choices += [
            "",
            f" {value} ",
            value.upper(),
            f"{value},{value}",
            f"<{value}> & é𝄞",
        ]
    elif isinstance(value, Decimal):
        choices += [Decimal(0), -value, value * 1000, Decimal("0.01")]
    elif isinstance(value, bool):
        choices += [not value]
    elif isinstance(value, int):
        choices += [0, -value, value + 1]
    elif isinstance(value, date):
        choices += [value - timedelta(1), value - timedelta(400)]
    elif isinstance(value, list):
        choices += [
            [],
            value * 2,
            [None, *value],
            [_corrupt_value(item, item, rng) for item in value],
        ]
    elif isinstance(value, dict):
        choices += [{key: rng.choice([None, item]) for key, item in value.items()}]
    return rng.choice(choices)


def write_dirty_sources(
    source_dir: Path, target_dir: Path, seed: int, rate: float = 0.04
) -> str:
    """Copy the source tables, corrupting values and duplicating rows at roughly ``rate``."""
    rng = random.Random(seed)
    for table, required_columns in REQUIRED.items():
        arrow_table = pq.read_table(source_dir / f"{table}.parquet")
        clean_rows = arrow_table.to_pylist()
        if table in EXACT_DUPLICATE_TABLES:
            # Deduplicate by key. Duplicates are added after corruption so they stay identical.
            clean_rows = list(
                {
                    tuple(row[name] for name in required_columns): row
                    for row in clean_rows
                }.values()
            )
        elif table != "deals":
            clean_rows += rng.sample(clean_rows, int(rate * len(clean_rows)))
        rows = [dict(row) for row in clean_rows]
        for row in rows:
            for name in row:
                if name not in required_columns and rng.random() < rate:
                    row[name] = _corrupt_value(
                        row[name], rng.choice(clean_rows)[name], rng
                    )
        if table != "deals":
            rows += rng.sample(rows, int(rate * len(rows)))
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_table.schema),
            target_dir / f"{table}.parquet",
        )
    return str(target_dir)
