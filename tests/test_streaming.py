"""Merged loads and streams: late, restated and resent rows, in any order and across restarts."""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quartercast import DEFAULT_SETTINGS, Scope
from quartercast.operators import snapshots
from quartercast.sources.reader import open_sources
from quartercast.sources.store import StoredTable, TableStore
from quartercast.streaming import changes, jobs, ledger
from quartercast.streaming.runner import STATE_STORE_CONFIG, Pace, TableStream
from tests.support import (
    ANN,
    BOB,
    LEAD,
    TEAM,
    add_rows,
    assert_matches_statement,
    column,
    with_sequential_ids,
    add_file_missing_column,
)

USAGE_STREAMS = [
    jobs.stream_seller_weekly_usage,
    jobs.stream_live_run_rate,
    jobs.stream_product_activation,
    jobs.stream_usage_drop_alerts,
]


def make_shuffled_loads(seed: int, files: int) -> list[list[dict]]:
    """Days around a quarter's start, each loaded up to three times and dealt out at random."""
    rng = random.Random(seed)
    rows = [
        {
            "account_id": account,
            "usage_date": date(2026, 4, 24) + timedelta(offset),
            "loaded_at": datetime(2026, 6, load),
            "amount": rng.choice([None, -2, 3.5, 10]),
            "t7d": rng.choice([None, 1, 2]),
            "chain": rng.choice([f"{ANN},{LEAD}", BOB, None]),
            "region_1": rng.choice(["WEST", "WEST", "EAST"]),
            "database_t28d_sum": rng.choice([None, 5000, 5001]),
            "database_t28d_sum_prev": rng.choice([5000, 5001]),
        }
        for account in range(3)
        for offset in range(0, 45, 2)
        for load in rng.sample(range(20, 25), rng.randint(1, 3))
    ]
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    return [rows[file::files] for file in range(files)]


@pytest.mark.parametrize("job", USAGE_STREAMS)
def test_a_stream_equals_the_batch_result_whatever_the_arrival_order(
    spark, sources, tmp_path, job
):
    first, *later = make_shuffled_loads(seed=1, files=3)
    source = sources(sellers=TEAM, usage_daily=first)
    assert_matches_statement(
        job(spark, source, output_dir=str(tmp_path)), job.__name__, source
    )
    for rows in later:
        add_rows(source, "usage_daily", rows)
    resumed = job(spark, source, output_dir=str(tmp_path), pace=Pace(max_files=1))
    assert_matches_statement(resumed, job.__name__, source)
    assert_matches_statement(
        job(spark, source, output_dir=str(tmp_path)), job.__name__, source
    )


@pytest.mark.parametrize("job", [*USAGE_STREAMS, ledger.merge_usage_loads])
def test_a_batch_that_dies_after_its_first_write_is_repeated(
    spark, sources, tmp_path, job
):
    first, second = make_shuffled_loads(seed=2, files=2)
    source = sources(sellers=TEAM, usage_daily=first)
    job(spark, source, output_dir=str(tmp_path))
    add_rows(source, "usage_daily", second)
    publish = StoredTable._publish

    def publish_and_die(*arguments, **details):
        publish(*arguments, **details)
        raise RuntimeError("the job dies here")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="dies here"
    ):
        patch.setattr(StoredTable, "_publish", publish_and_die)
        job(spark, source, output_dir=str(tmp_path))
    assert_matches_statement(
        job(spark, source, output_dir=str(tmp_path)), job.__name__, source
    )


def test_a_restatement_takes_a_week_away_from_its_former_owner(
    spark, sources, tmp_path
):
    source = sources(sellers=TEAM, usage_daily=[{"chain": ANN, "amount": 5}])

    def amounts():
        rows = jobs.stream_seller_weekly_usage(spark, source, output_dir=str(tmp_path))
        return column(rows, ("week_end", "amount"), by="user_id")

    assert amounts() == {1: (date(2026, 6, 26), 5)}
    add_rows(source, "usage_daily", [{"chain": BOB, "loaded_at": datetime(2026, 9, 1)}])
    assert amounts() == {2: (date(2026, 6, 26), 0)}
    moved_away = {"chain": BOB, "region_1": "EAST", "loaded_at": datetime(2026, 9, 2)}
    add_rows(source, "usage_daily", [moved_away])
    assert amounts() == {}


def test_a_stream_refuses_to_go_on_with_another_scope(spark, sources, tmp_path):
    source = sources()
    east = replace(DEFAULT_SETTINGS, scope=Scope("BU1", "EAST"))
    jobs.stream_seller_weekly_usage(spark, source, output_dir=str(tmp_path))
    with pytest.raises(ValueError, match="needs a new folder"):
        jobs.stream_seller_weekly_usage(spark, source, east, str(tmp_path))


def test_a_stream_with_an_interval_keeps_following_a_catalog_table(spark, sources):
    def load(**row):
        rows = open_sources(spark, sources(usage_daily=[row]))["usage_daily"]
        rows.write.saveAsTable("metering.usage_daily", mode="append")

    spark.sql("CREATE DATABASE metering")
    load(amount=1)
    pace = Pace(interval="1 second")
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            jobs.stream_live_run_rate, spark, "catalog:metering", pace=pace
        )
        while not spark.streams.active and not running.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                load(amount=2, usage_date=date(2026, 5, 1))
                query.processAllAvailable()
            finally:
                query.stop()
    assert column(running.result(), "quarter_to_date", by="account_id") == {1: 3}


def test_a_change_record_delivered_again_counts_once(spark, sources, tmp_path):
    change = {
        "stage_prior": 4,
        "stage_latest": 3,
        "amount_latest": 9,
        "live_quarter": "Q",
    }
    changes = with_sequential_ids("deal_id", change, {**change, "amount_prior": 5})
    deals = with_sequential_ids(
        "deal_id", *[{"quarterly_amount": 9, "live_quarter": "Q"}] * 2
    )
    source = sources(deals=deals, deal_changes=changes[:1])
    jobs.stream_deal_movement(spark, source, output_dir=str(tmp_path))
    add_rows(source, "deal_changes", changes * 2)
    rows = jobs.stream_deal_movement(spark, source, output_dir=str(tmp_path))
    assert [tuple(row) for row in rows.collect()] == [
        (None, "Negative change", 2, 0, 2, 0, 4)
    ]


def test_loads_merge_in_any_order_and_any_number_of_times(spark, sources, tmp_path):
    source = sources(usage_daily=make_shuffled_loads(seed=3, files=1)[0])
    usage = open_sources(spark, source)["usage_daily"]
    table = TableStore(spark, str(tmp_path)).table("current_usage")
    for day in (23, 20, 24, 23, 22, 21):
        load = usage.filter(f"day(loaded_at) = {day}")
        ledger.upsert_usage(table, load)
    assert_matches_statement(table.read(), "current_usage", source)


def test_a_later_run_rewrites_only_the_days_that_its_load_touches(
    spark, sources, tmp_path
):
    source = sources(usage_daily=make_shuffled_loads(seed=4, files=1)[0])
    store = TableStore(spark, str(tmp_path))
    ledger.merge_usage_loads(spark, source, output_dir=str(tmp_path))
    before = set(store.table("current_usage").locations())
    late = {
        "usage_date": date(2026, 4, 24),
        "loaded_at": datetime(2026, 6, 25),
        "amount": 99,
    }
    add_rows(source, "usage_daily", [late])
    rows = ledger.merge_usage_loads(spark, source, output_dir=str(tmp_path))
    assert_matches_statement(rows, "merge_usage_loads", source)
    (rewritten,) = set(store.table("current_usage").locations()) - before
    assert rewritten.endswith("2026-04-24")


def test_a_later_run_takes_up_backdated_and_grown_loads(spark, sources, tmp_path):
    first, second = make_shuffled_loads(seed=5, files=2)
    source = sources(usage_daily=first)
    ledger.merge_usage_loads(spark, source, output_dir=str(tmp_path))
    add_rows(
        source,
        "usage_daily",
        [*second, {"account_id": 9, "loaded_at": datetime(2025, 1, 1)}],
    )
    rows = ledger.merge_usage_loads(spark, source, output_dir=str(tmp_path))
    assert_matches_statement(rows, "merge_usage_loads", source)


@pytest.mark.parametrize("in_catalog", [False, True])
def test_a_corrected_load_of_the_same_size_is_merged(
    spark, sources, tmp_path, in_catalog
):
    spark.sql("CREATE DATABASE IF NOT EXISTS corrected")
    for amount, hour in (5, 3), (9, 9):
        source = sources(
            usage_daily=[{"amount": amount, "loaded_at": datetime(2026, 6, 23, hour)}]
        )
        if in_catalog:
            usage = open_sources(spark, source)["usage_daily"]
            source = "catalog:corrected"
            usage.write.saveAsTable("corrected.usage_daily", mode="overwrite")
        rows = ledger.merge_usage_loads(spark, source, output_dir=str(tmp_path))
        assert [row.amount for row in rows.collect()] == [amount]


def test_only_new_files_are_read_again(spark, sources):
    source = sources(usage_daily=[{"amount": 1}])
    _, files = open_sources(spark, source).unread("usage_daily", None)
    read = spark.createDataFrame(files.toArrow())
    assert open_sources(spark, source).unread("usage_daily", read)[0].isEmpty()
    add_rows(source, "usage_daily", [{"amount": 2}])
    rows, _ = open_sources(spark, source).unread("usage_daily", read)
    assert [row.amount for row in rows.collect()] == [2] and len(rows.inputFiles()) == 1


def test_one_late_row_rewrites_one_week_of_each_table(spark, sources, tmp_path):
    job = jobs.stream_seller_weekly_usage
    source = sources(sellers=TEAM, usage_daily=make_shuffled_loads(seed=6, files=1)[0])
    store = TableStore(spark, str(tmp_path))
    job(spark, source, output_dir=str(tmp_path))
    before = {name: set(store.table(name).locations()) for name in store.names()}
    late = {
        "usage_date": date(2026, 5, 2),
        "loaded_at": datetime(2026, 9, 1),
        "chain": ANN,
    }
    add_rows(source, "usage_daily", [late])
    job(spark, source, output_dir=str(tmp_path))
    for name, earlier in before.items():
        assert (
            len(earlier) > 1 and len(set(store.table(name).locations()) - earlier) == 1
        )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (jobs.stream_live_run_rate, [300, 300]),
        (jobs.stream_product_activation, [300]),
        (jobs.stream_deal_movement, [1, 300]),
    ],
)
def test_a_batch_writes_only_the_keys_that_it_changes(
    spark, sources, tmp_path, job, expected
):
    day = {"amount": 1, "database_t28d_sum": 6000, "database_t28d_sum_prev": 6000}
    usage = with_sequential_ids("account_id", *[day] * 3000)
    change = {"stage_latest": 3, "amount_latest": 9, "live_quarter": "Q"}
    records = with_sequential_ids("deal_id", *[change] * 3300)
    deals = with_sequential_ids(
        "deal_id", *[{"quarterly_amount": 9, "live_quarter": "Q"}] * 3300
    )
    source = sources(usage_daily=usage, deals=deals, deal_changes=records[:3000])
    store = TableStore(spark, str(tmp_path))
    job(spark, source, output_dir=str(tmp_path))
    before = {name: set(store.table(name).locations()) for name in store.names()}
    # Half of the batch is only sent again.
    later = [row | {"usage_date": date(2026, 6, 23)} for row in usage[:300]]
    add_rows(source, "usage_daily", later + usage[-300:])
    add_rows(source, "deal_changes", records[2700:])
    assert_matches_statement(
        job(spark, source, output_dir=str(tmp_path)), job.__name__, source
    )
    written = [
        set(store.table(name).locations()) - earlier for name, earlier in before.items()
    ]
    assert [spark.read.parquet(*folders).count() for folders in written] == expected


def test_late_rows_raise_change_and_withdraw_alerts(spark, sources, tmp_path):
    friday = date(2026, 5, 1)
    late = {"loaded_at": datetime(2026, 12, 1)}

    def day(account, offset, amount):
        return {
            "account_id": account,
            "usage_date": friday + timedelta(offset),
            "amount": amount,
        }

    # Account 3 is at exactly half, and account 4 has not reached the Friday yet.
    last_days = {1: (0, 7), 2: (0, 7), 3: (0, 35), 4: (-1, None), 5: (0, 14)}
    rows = [
        row for n, last in last_days.items() for row in (day(n, -7, 280), day(n, *last))
    ]
    source = sources(usage_daily=rows)

    def alerts():
        found = jobs.stream_usage_drop_alerts(spark, source, output_dir=str(tmp_path))
        return sorted(
            (n, (end - friday).days, *rates) for n, end, *rates in found.collect()
        )

    assert alerts() == [(1, 0, 1, 10, 0.9), (2, 0, 1, 10, 0.9), (5, 0, 2, 10, 0.8)]
    restated = [
        day(1, -3, 28) | late,
        day(2, 0, -7) | late,
        day(4, 400, 0),
        day(5, 1, 3),
    ]
    add_rows(source, "usage_daily", restated * 2000 + rows)
    idle_weeks = [(4, days, 0, 10, 1) for days in (0, 7, 14, 21)]
    assert alerts() == [(2, 0, -1, 10, 1.1), *idle_weeks, (5, 0, 2, 10, 0.8)]
    written = TableStore(spark, str(tmp_path)).table("usage_drop_alerts").written(["1"])
    changed = sorted(written.select("account_id", "is_removed").collect())
    assert changed == [(1, True), (2, False), *[(4, False)] * 4]
    assert list(tmp_path.glob("usage_drop_alerts/_checkpoint/state/**/*.changelog"))
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONFIG)


def test_folding_a_log_and_repeating_a_batch_change_no_row(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changes, "FOLD_AFTER_BATCHES", 2)
    table = TableStore(spark, str(tmp_path)).table("t")
    scope = spark.range(9)
    for batch, (first, stop) in (0, (0, 4)), (1, (1, 5)), (2, (2, 6)), (2, (2, 6)):
        rows = spark.range(first, stop).selectExpr(
            "id", f"if(id = 3, {batch}, 0) AS value"
        )
        changes.ChangeLog(table, ["id"], batch).restate(rows, scope)
    assert table.parts == ["1", "2"]
    assert column(table.read(), "value", by="id") == {2: 0, 3: 2, 4: 0, 5: 0}
    assert table.written().count() == 4 + 3


def test_a_view_follows_a_stream_over_three_batches(spark, sources, tmp_path):
    activated = {"database_t28d_sum": 6000, "database_t28d_sum_prev": 6000}
    source = sources(usage_daily=[activated])
    for account in 2, 3:
        add_rows(
            source, "usage_daily", [activated, {"account_id": account, **activated}]
        )
    spark.sql("CREATE DATABASE live")
    TableStore(spark, str(tmp_path)).register_views("live")
    jobs.stream_product_activation(
        spark, source, output_dir=str(tmp_path), pace=Pace(max_files=1)
    )
    assert spark.table("live.product_activation").count() == 3


def test_a_running_stream_stops_at_a_file_that_lacks_a_column(spark, sources, tmp_path):
    source = sources()
    job = TableStream(TableStore(spark, str(tmp_path)), "t", Pace(), None)
    rows = job.read(open_sources(spark, source), "usage_daily")
    add_file_missing_column(source, "usage_daily", "amount", "late.parquet")
    with pytest.raises(Exception, match="amount is missing"):
        job.run(rows, lambda batch, _: job.table.replace(batch))
    assert not job.table.exists


def make_daily_loads(spark, accounts, loaded_at):
    """Three days of each account, whose amount tells the load."""
    return spark.range(3 * accounts).select(
        F.expr("nullif(id div 3, 0)").alias("account_id"),
        F.date_add(F.lit(date(2026, 6, 1)), (F.col("id") % 3).cast("int")).alias(
            "usage_date"
        ),
        F.lit(loaded_at).alias("loaded_at"),
        F.lit(loaded_at).alias("amount"),
    )


def test_a_first_load_is_shuffled_once(spark, parquet_writes, tmp_path):
    ledger.upsert_usage(
        TableStore(spark, str(tmp_path)).table("days"), make_daily_loads(spark, 50, 1)
    )
    (written,) = parquet_writes
    assert (
        written._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


@pytest.mark.parametrize(("most_keys", "merged_rows"), [(6, 12), (2, 4 + 2 * 52)])
def test_late_rows_meet_only_the_stored_rows_that_they_may_replace(
    spark, tmp_path, monkeypatch, most_keys, merged_rows
):
    def merge(rows):
        sizes.append(rows.count())
        return snapshots.latest_loads(rows)

    monkeypatch.setattr(ledger, "_MOST_BROADCAST_KEYS", most_keys)
    sizes = []
    table = TableStore(spark, str(tmp_path)).table("days")
    ledger.upsert_usage(table, make_daily_loads(spark, 50, 1))
    ledger.upsert(
        table, make_daily_loads(spark, 2, 2), F.col("usage_date"), merge, ["account_id"]
    )
    assert sizes == [merged_rows]
    assert dict(table.read().groupBy("amount").count().collect()) == {1: 144, 2: 6}


def test_an_account_that_was_resent_over_and_over_is_thinned_before_it_moves(
    spark, monkeypatch
):
    monkeypatch.setattr(snapshots, "SLICE_ROWS", 20)
    resent = make_daily_loads(spark, 2, 2).crossJoin(spark.range(30)).drop("id")
    thinned = snapshots.deduplicate_skewed_accounts(
        make_daily_loads(spark, 5, 1).union(resent)
    )
    assert dict(thinned.groupBy("amount").count().collect()) == {1: 9, 2: 6}
