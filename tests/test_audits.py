"""Tests for input validation, and for both graph traversals against reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from quartercast.operators import graphs, relational
from quartercast.plans import audits
from quartercast.sources.store import TableStore
from tests.support import (
    ANN,
    BOB,
    LEAD,
    TEAM,
    assert_matches_statement,
    column,
    with_sequential_ids,
)


def test_invalid_rows_are_quarantined_once_per_rule_and_overwritten_on_rerun(
    spark, sources, tmp_path
):
    valid_deal = {
        "onboarding_date": date(2026, 1, 1),
        "live_date": date(2026, 1, 1),
        "chain": ANN,
    }
    invalid_deal = {"monthly_amount": -1, "account_id": None, "health": "green"}
    base_tables = {"sellers": TEAM, "accounts": [{"account_id": 1}]}
    source = sources(
        **base_tables,
        deals=with_sequential_ids("deal_id", valid_deal, invalid_deal),
        usage_daily=[{}, {}],
    )
    counts = audits.validate_inputs(spark, source, output_dir=str(tmp_path))
    actual = column(counts, ("checked_rows", "failed_rows"), by=("source", "rule_name"))
    assert actual["deals", "dates_reversed"] == (2, 0)
    assert actual["usage_daily", "key_repeated"] == (2, 2)

    store = TableStore(spark, str(tmp_path))
    failed_rules = [
        "dates_missing",
        "amount_negative",
        "health_unlisted",
        "account_unknown",
        "unattributed",
    ]
    quarantined = column(
        store.read("quarantine_deals"), ("deal_id", "health"), by="rule_name"
    )
    assert quarantined == dict.fromkeys(failed_rules, (2, "green"))

    clean_source = sources(
        **base_tables, deals=with_sequential_ids("deal_id", valid_deal)
    )
    audits.validate_inputs(spark, clean_source, output_dir=str(tmp_path))
    assert store.read("quarantine_deals").isEmpty()


def test_chain_audit_reports_extra_and_missing_entries(spark, sources):
    sellers = [
        {"user_id": 1, "email": ANN, "manager_id": 2, "chain": f"{ANN}, {BOB}"},
        {"user_id": 2, "email": None, "manager_id": 3, "chain": LEAD},
        {"user_id": 3, "email": LEAD, "manager_id": 3, "chain": LEAD},
    ]
    findings = audits.chain_audit(spark, sources(sellers=sellers))
    assert sorted(map(tuple, findings.collect())) == [
        (1, BOB, "extra", None),
        (1, LEAD, "missing", 2),
    ]


def test_management_closure_handles_long_chains_and_cycles(spark):
    rng = random.Random(13)
    managers = {user_id: user_id + 1 for user_id in range(70)}
    managers |= {100 + offset: 100 + (offset + 1) % 16 for offset in range(16)}
    managers |= {
        user_id: rng.choice([None, *managers, 200, 201]) for user_id in range(200, 240)
    }
    expected = {}
    for user_id in managers:
        lead_id, depth = user_id, 0
        while lead_id in managers and (user_id, lead_id) not in expected:
            expected[user_id, lead_id] = depth
            lead_id, depth = managers[lead_id], depth + 1
    users_df = spark.createDataFrame(
        [(user_id, None, manager_id) for user_id, manager_id in managers.items()],
        "user_id long, email string, manager_id long",
    )
    closure_df = graphs.build_management_closure(users_df)
    assert column(closure_df, "steps_up", by=("user_id", "lead_id")) == expected


@pytest.mark.parametrize("shape", ["path", "star", "random"])
def test_account_families_match_transitive_closure(spark, sources, shape):
    rng = random.Random(17)
    edges = {
        "path": [(name, name + step) for name in range(120) for step in (0, 1)],
        "star": [(0, parent) for parent in range(100)]
        + [(name, 7) for name in range(100)],
        "random": [(rng.randrange(150), rng.randrange(150)) for _ in range(170)],
    }[shape]
    accounts = [
        {"account_name": f"{name}", "parent_account": f"{parent}"}
        for name, parent in edges
    ]
    incomplete_accounts = [
        {"account_name": "0"},
        {"parent_account": "none"},
        {"account_name": "", "parent_account": ""},
    ]
    source = sources(
        accounts=with_sequential_ids("account_id", *accounts, *incomplete_accounts)
    )
    assert_matches_statement(
        audits.account_families(spark, source), "account_families", source
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_spreads_hot_key(
    spark, configure, monkeypatch, how
):
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(relational, "SLICE_ROWS", 20)
    left = spark.range(6000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 500, 7)) AS key"
    )
    right = spark.range(450).selectExpr("id % 400 AS key", "id AS value")
    joined = relational.selective_salted_join(left, right, "key", ["id"], how)
    actual = joined.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row[:-1] for row in actual) == Counter(
        left.join(right, "key", how).collect()
    )
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 4


@pytest.mark.usefixtures("no_broadcast")
def test_salting_hot_keys_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(relational, "SLICE_ROWS", 20)
    star_edges = spark.range(1, 401).selectExpr(
        "id AS node", "if(id % 2 = 0, 0L, 999L) AS other"
    )
    nodes_by_component = {}
    for node, component in graphs.connected_components(star_edges).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = [list(range(0, 401, 2)), [*range(1, 401, 2), 999]]
    assert sorted(map(sorted, nodes_by_component.values())) == expected
