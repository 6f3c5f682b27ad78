"""Tests for snapshot history (SCD Type 2), including replay validation before publishing."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from quartercast.operators import versions
from quartercast.plans.history_reports import refresh_snapshot_history, snapshot_changes
from quartercast.sources.store import TableStore
from tests.support import add_rows

JAN, FEB, MAR, APR, MAY = DATES = [date(2026, month, 1) for month in range(1, 6)]

# Each account's state in the five snapshots; None means the account is absent.
A = {"chain": "a"}
B = {"chain": "A", "owner_id": 2}
BLANK = {"chain": "a", "territory": {}}
STATES = {
    1: [A, A, B, B, None],
    2: [None, A, None, A, BLANK],
    3: [A] * 5,
    4: [B, A, None, None, B],
}
ACCOUNTS = [
    {"account_id": account_id, "snapshot_date": snapshot_date, **state}
    for account_id, states in STATES.items()
    for snapshot_date, state in zip(DATES, states)
    if state
]


def test_history_tracks_versions_and_is_not_published_when_replay_fails(
    spark, sources, tmp_path
):
    source = sources(accounts=ACCOUNTS * 2)
    store = TableStore(spark, str(tmp_path))
    actual = refresh_snapshot_history(spark, source, output_dir=str(tmp_path)).collect()
    assert sorted(row[1:] for row in actual) == [
        (1, JAN, MAR, "initial", "changed", None, "a"),
        (1, MAR, MAY, "changed", "left", "chain,owner_id", "A"),
        (2, FEB, MAR, "joined", "left", None, "a"),
        (2, APR, MAY, "joined", "changed", None, "a"),
        (2, MAY, None, "changed", None, "territory", "a"),
        (3, JAN, None, "initial", None, None, "a"),
        (4, JAN, FEB, "initial", "changed", None, "A"),
        (4, FEB, MAR, "changed", "left", "chain,owner_id", "a"),
        (4, MAY, None, "joined", None, None, "A"),
    ]
    as_of_df = store.read("accounts_history").filter(
        versions.is_valid_on(F.lit(date(2026, 3, 15)))
    )
    assert sorted(as_of_df.select("account_id", "owner_id").collect()) == [
        (1, 2),
        (3, None),
    ]

    published_locations = store.table("accounts_history").locations()
    # Add a conflicting row: the history cannot represent two different March rows for account 3.
    add_rows(
        source, "accounts", [{"account_id": 3, "snapshot_date": MAR, "chain": "other"}]
    )
    with pytest.raises(ValueError, match="row for account_id 3"):
        refresh_snapshot_history(spark, source, output_dir=str(tmp_path))
    assert store.table("accounts_history").locations() == published_locations


def test_snapshot_changes_since_date_report_old_and_new_values(spark, sources):
    actual = snapshot_changes(
        spark, sources(accounts=ACCOUNTS), since=date(2026, 2, 9)
    ).collect()
    assert sorted(row[1:] for row in actual) == [
        (1, "left", None, None, None),
        (2, "changed", "territory", None, "{}"),
        (4, "changed", "chain", "a", "A"),
        (4, "changed", "owner_id", None, "2"),
    ]
