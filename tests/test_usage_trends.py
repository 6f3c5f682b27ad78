"""Tests for trailing rates, usage spells, retention cohorts and the ramp backtest.

Expected values come from Python reference implementations or are calculated by hand.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import accumulate
from random import Random

import pytest

from quartercast.operators.windows import TrailingWindow, compute_running_totals
from quartercast.plans import usage_reports
from tests.support import (
    assert_same_rows,
    column,
    with_sequential_ids,
    make_df,
    write_sources,
)

START = date(2026, 1, 1)


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Return sources with gaps, credits and restatements, and the latest row per account-day."""
    rng, rows = Random(7), []
    for account_id in range(5):
        for offset in accumulate(rng.choices([1, 1, 1, 2, 6, 7, 8, 28, 29], k=40)):
            for load_day in rng.sample(range(1, 9), rng.randint(1, 3)):
                amounts = rng.choice([None, 0, -7, 7, 14, 0.07]), rng.choice(
                    [None, 1, 1.01, 2.02]
                )
                base_row = {
                    "account_id": account_id,
                    "usage_date": START + timedelta(offset),
                }
                base_row |= {"loaded_at": datetime(2028, 1, load_day), "t28d": 0.5}
                rows += [
                    base_row | dict(zip(("amount", "t7d"), amounts))
                ] * rng.randint(1, 2)
    sorted_rows = sorted(rows, key=lambda row: (row["usage_date"], row["loaded_at"]))
    latest = {(row["account_id"], row["usage_date"]): row for row in sorted_rows}
    return write_sources(tmp_path_factory.mktemp("history"), usage_daily=rows), latest


def test_trailing_rates_match_reference(spark, history):
    source, latest = history
    expected = []
    for (account_id, day), row in latest.items():
        past = [
            latest.get((account_id, day - timedelta(n)), {}).get("amount")
            for n in range(56)
        ]
        windows = past[:7], past[:28], past[7:14], past[28:]
        rates = [
            sum(Fraction(str(a or 0)) for a in window) / len(window)
            for window in windows
        ]
        non_null_counts = [len(window) - window.count(None) for window in windows[:2]]
        supplied = row["t7d"], row["t28d"]
        mismatches = [
            s and 100 * abs(Fraction(str(s)) - r) > 1 for s, r in zip(supplied, rates)
        ]
        expected.append(
            (account_id, day, *rates, *non_null_counts, *supplied, *mismatches)
        )
    assert {row[-2] for row in expected} == {True, False, None}
    assert_same_rows(usage_reports.daily_trailing_rates(spark, source), expected)


@pytest.mark.parametrize("gap", [7, 1])
def test_usage_spells_match_reference(spark, history, gap):
    source, latest = history
    cutoff, spells = max(day for _, day in latest), []
    for (account_id, day), row in sorted(latest.items()):
        if (amount := row["amount"] or 0) <= 0:
            continue
        prev = spells[-1] if spells and spells[-1][0] == account_id else None
        status = "churned" if (cutoff - day).days >= gap else "ongoing"
        if prev and (day - prev[3]).days <= gap:
            prev[3:] = day, prev[4] + 1, prev[5] + amount, prev[6], status
        elif prev:
            prev[7], idle_days = "resumed", (day - prev[3]).days - 1
            spells.append(
                [account_id, prev[1] + 1, day, day, 1, amount, idle_days, status]
            )
        else:
            spells.append([account_id, 1, day, day, 1, amount, None, status])
    assert_same_rows(
        usage_reports.usage_spells(spark, source, max_gap_days=gap), spells
    )


def test_cohorts_count_each_change_once_and_include_inactive_months(spark, sources):
    monthly_usage = {
        1: [10, 15, -4, None, 3, 9],
        2: [20, 12, 0, 0, 0, 9],
        3: [10, 0, 0, 0, 0, 0],
    }
    monthly_usage[4] = [-5, 0, 0, 8, 8, 1]
    rows = [
        {
            "account_id": account_id,
            "usage_date": date(2026, month, 20),
            "amount": amount,
        }
        for account_id, amounts in monthly_usage.items()
        for month, amount in enumerate(amounts, 1)
    ]
    actual = usage_reports.usage_retention_cohorts(
        spark, sources(usage_daily=rows)
    ).collect()
    assert sorted((row[0].month, row[1].month, *row[2:]) for row in actual) == [
        (1, 1, 3, 3, 40, 1, 40, 0, 0, 0, 0),
        (1, 2, 3, 2, 27, 0.675, 0, 0, 5, -8, -10),
        (1, 3, 3, 0, 0, 0, 0, 0, 0, 0, -27),
        (1, 4, 3, 0, 0, 0, 0, 0, 0, 0, 0),
        (1, 5, 3, 1, 3, 0.075, 0, 3, 0, 0, 0),
        (4, 4, 1, 1, 8, 1, 8, 0, 0, 0, 0),
        (4, 5, 1, 1, 8, 1, 0, 0, 0, 0, 0),
    ]


def test_usage_is_attributed_to_owner_as_of_usage_date(spark, sources):
    may, june = date(2026, 5, 10), date(2026, 6, 10)
    accounts = [{"owner_id": 7, "snapshot_date": may}] * 2 + [{"snapshot_date": june}]
    accounts += [{"account_id": 2, "owner_id": 8, "snapshot_date": may}]
    usage = [
        {"usage_date": d - timedelta(n), "amount": 1 + n}
        for d in (may, june)
        for n in (0, 1)
    ]
    source = sources(
        accounts=accounts, usage_daily=[*usage, {"account_id": 2}, {"account_id": 3}]
    )
    actual = (
        usage_reports.usage_by_owner_as_of(spark, source).drop("owner_name").collect()
    )
    assert {(row[0], row[1].month, *row[2:]) for row in actual} == {
        (1, 5, "backdated", may, 7, None, True, 1, 2),
        (1, 5, "as_of", may, 7, None, True, 1, 1),
        (1, 6, "as_of", may, 7, None, True, 1, 2),
        (1, 6, "as_of", june, None, None, False, 1, 1),
        (2, 6, "as_of", may, 8, None, True, 1, 0),
        (3, 6, "unknown", None, None, None, False, 1, 0),
    }


def test_ramp_backtest_and_usage_gaps_match_hand_calculated_values(spark, sources):
    # The account uses 2 a day until 31 March, 5 a day in April, and then nothing until 1 June.
    days = [date(2026, 3, 4) + timedelta(n) for n in range(58)] + [date(2026, 6, 1)]
    usage = [{"usage_date": day, "amount": 2 if day.month == 3 else 5} for day in days]
    april, may = date(2026, 4, 1), date(2026, 5, 1)
    deals = with_sequential_ids(
        "deal_id",
        {"onboarding_date": april, "live_date": may, "monthly_amount": 930},
        {"onboarding_date": may, "live_date": date(9999, 12, 31)},
        {
            "onboarding_date": date(2026, 4, 29),
            "live_date": april,
            "monthly_amount": 930,
        },
        {"onboarding_date": april - timedelta(1), "live_date": may, "stage": 6},
    )
    source = sources(deals=deals, usage_daily=usage)
    # The ramp rises by 31 a day from 15 April: 31 x (1 + ... + 15) / 30, plus 16 x 31 / 31 in May.
    assert sorted(usage_reports.ramp_backtest(spark, source).collect()) == [
        (1, 1, 3, 31, 30, 150, 2, 88, 140, 52, 1),
        (2, 1, 3, 32, 1, 5, 5, -155, 0, 155, 1),
        (3, 1, 3, 0, 0, 0, 5, 0, 0, 0, 0),
    ]
    gaps = usage_reports.find_onboarding_usage_gaps(spark, source)
    assert column(gaps, ("pause_start", "idle_days"), by="deal_id") == {
        1: (may, 1),
        2: (may, 31),
    }


def test_running_totals_carry_across_range_partitions_of_skewed_key(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(2)
    keys = rng.choices(["large", "small", None], [8, 1, 1], k=400)
    rows = [(key, rng.randrange(150), rng.choice([None, -1, 5])) for key in keys]
    df = make_df(spark, rows, "key string, at long, n long")

    def expected_total(key, at):
        return sum(
            n or 0 for row_key, position, n in rows if row_key == key and position <= at
        )

    result_df = compute_running_totals(df, ["key"], ["at"], ["n"])
    assert_same_rows(
        result_df, [(key, at, expected_total(key, at)) for key, at, _ in rows]
    )


def test_trailing_window_rejects_zero_days():
    with pytest.raises(ValueError, match="at least one day"):
        TrailingWindow(0)
