"""Tests for the seller roster and for attributing deals and amounts to sellers."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal

import pytest

from quartercast.operators import attribution
from quartercast.plans import reference_data
from tests.support import ANN, BOB, LEAD, TEAM, column, with_sequential_ids


def test_roster_returns_distinct_active_sellers_from_latest_snapshot(spark, sources):
    sellers = [
        *TEAM,
        TEAM[0],
        {"user_id": 4, "level": 9},
        {"user_id": 5, "is_active": False},
        {"user_id": 6, "staff_kind": "field"},
        {"user_id": 7, "region_1": "west"},
        {"user_id": 8, "snapshot_date": date(2026, 6, 17)},
    ]
    roster = reference_data.seller_roster(spark, sources(sellers=sellers))
    assert column(roster, "sales_level", by="user_id") == {
        1: "AE",
        2: "AE",
        3: "BU+3 Lead",
        4: None,
    }


def test_exact_attribution_matches_only_whole_chain_entries(spark, sources):
    chains = [f" {ANN} ,{LEAD},,{LEAD},", f"jo{ANN}", ANN.upper(), f"\t{BOB}", "", None]
    source = sources(
        sellers=TEAM,
        deals=with_sequential_ids("deal_id", *({"chain": c} for c in chains)),
    )
    exact_df = reference_data.deal_attribution(spark, source)
    assert column(exact_df, "email", by=("deal_id", "user_id")) == {
        (1, 1): ANN,
        (1, 3): LEAD,
    }
    substring_df = reference_data.deal_attribution_by_substring(spark, source)
    assert column(substring_df, "is_exact", by=("deal_id", "user_id")) == {
        (1, 1): True,
        (1, 3): True,
        (2, 1): False,
        (4, 2): False,
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_substring_attribution_matches_brute_force(spark, seed):
    rng = random.Random(seed)

    def make_string_rows(count, max_length):
        strings = (
            "".join(rng.choices("ab@,_% é𝄞", k=rng.randint(0, max_length)))
            for _ in range(count)
        )
        return list(enumerate([None, *strings]))

    chains = make_string_rows(150, 25)
    emails = make_string_rows(120, 4)
    attributed_df = attribution.attribute_by_substring(
        spark.createDataFrame(chains, "deal_id long, chain string"),
        spark.createDataFrame(emails, "user_id long, email string"),
    )
    assert column(attributed_df, "is_exact", by=("deal_id", "user_id")) == {
        (deal_id, user_id): email in [entry.strip(" ") for entry in chain.split(",")]
        for deal_id, chain in chains
        for user_id, email in emails
        if chain and email and email in chain
    }


def test_sum_by_member_rolls_up_to_managers_with_custom_separator(spark):
    facts = [
        (f"{ANN} | {LEAD}", "Q1", Decimal("0.10")),
        (f"{BOB}|{LEAD}|{LEAD}", "Q1", Decimal("-0.31")),
        (f"{BOB}|{LEAD}", None, None),
    ]
    totals = attribution.sum_by_member(
        spark.createDataFrame(facts, "chain string, fq string, amount decimal(18,2)"),
        spark.createDataFrame(
            [(1, ANN), (3, LEAD), (4, LEAD)], "user_id long, email string"
        ),
        ["fq"],
        ["amount"],
        separator="|",
    )
    assert column(totals, "amount", by=("user_id", "fq")) == {
        (1, "Q1"): Decimal("0.10"),
        (3, "Q1"): Decimal("-0.21"),
        (4, "Q1"): Decimal("-0.21"),
        (3, None): None,
        (4, None): None,
    }
