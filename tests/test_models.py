"""Tests for the ML models: holdout accuracy, data leakage, model reuse and sparse training data."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quartercast.models import deal_win, usage_forecast
from quartercast.models.registry import load_model
from quartercast.sources.reader import open_sources
from quartercast.sources.store import TableStore
from tests.support import ANN, CUTOFF, LEAD, TEAM, column, with_sequential_ids

FORECAST_ORIGIN = CUTOFF - timedelta(28)


def test_win_model_beats_constant_baseline_and_reproduces_scores(
    spark, data_dir, tmp_path
):
    source = str(data_dir / "sf0.1")
    store = TableStore(spark, str(tmp_path))
    rows = deal_win.deal_win_model(spark, source, str(tmp_path)).collect()
    train, holdout = (
        [row for row in rows if row.split == name] for name in ("train", "holdout")
    )
    win_rate = sum(row.won for row in train) / len(train)
    model_error = sum((row.win_probability - row.won) ** 2 for row in holdout) / len(
        holdout
    )
    constant_error = sum((win_rate - row.won) ** 2 for row in holdout) / len(holdout)
    assert len(holdout) >= 500 and model_error < 0.9 * constant_error

    metrics = store.read("deal_win_evaluation").first()
    assert metrics.model_error == pytest.approx(model_error)
    assert metrics.constant_error == pytest.approx(constant_error)

    # Columns that leak the label must not affect the predictions.
    masks = dict.fromkeys(
        ["stage", "days_live", "days_onboarding", "days_evaluating"], F.lit(0)
    )
    masked_df = open_sources(spark, source)["deals"].withColumns(masks)
    scored_df = deal_win.score(load_model(store, deal_win.MODEL_NAME), masked_df)
    scores = column(
        scored_df.select("deal_id", "win_probability"), "win_probability", by="deal_id"
    )
    assert all(scores[row.deal_id] == row.win_probability for row in rows)


def test_win_probability_defaults_to_half_without_training_data(spark, sources):
    deals = [
        {"deal_id": 1, "health": "Red"},
        {"deal_id": -5, "stage": 6},
        {"deal_id": 2, "stage": None},
    ]
    df = deal_win.deal_win_model(spark, sources(deals=deals))
    assert column(df, ("split", "won", "win_probability"), by="deal_id") == {
        1: ("open", None, 0.5),
        -5: ("holdout", True, 0.5),
    }


def test_win_model_handles_single_class_training_data(spark, sources):
    deals = with_sequential_ids(
        "deal_id", *[{"stage": 6, "monthly_amount": -7}] * 20, {"blocker_count": 10**9}
    )
    rows = deal_win.deal_win_model(spark, sources(deals=deals)).collect()
    assert all(0.5 < row.win_probability < 1 for row in rows)


def test_ramp_is_weighted_by_saved_model(spark, sources, tmp_path):
    july_dates = {"onboarding_date": date(2026, 7, 1), "live_date": date(2026, 7, 2)}
    open_deals = [
        {
            **july_dates,
            "health": "Green",
            "monthly_amount": 1_000,
            "chain": f"{ANN},{LEAD}",
        },
        {**july_dates, "health": "Red", "monthly_amount": 100, "chain": LEAD},
        {"chain": ANN},
    ]
    closed_deals = [{"stage": 6, "health": "Green"}, {"stage": 7, "health": "Red"}] * 20
    source = sources(
        sellers=TEAM, deals=with_sequential_ids("deal_id", *open_deals, *closed_deals)
    )
    probs = column(
        deal_win.deal_win_model(spark, source), "win_probability", by="deal_id"
    )
    assert probs[1] > 0.8 > 0.2 > probs[2]
    expected = {
        (1, "FY27-Q2"): (1_000, 900, pytest.approx(1_000 * probs[1], abs=0.01)),
        (3, "FY27-Q2"): (
            1_100,
            920,
            pytest.approx(1_000 * probs[1] + 100 * probs[2], abs=0.02),
        ),
    }
    # The first run fits the model. The second has no closed deals, so it must have reused it.
    for source_dir in (
        source,
        sources(sellers=TEAM, deals=with_sequential_ids("deal_id", *open_deals)),
    ):
        df = deal_win.win_weighted_ramp(spark, source_dir, output_dir=str(tmp_path))
        measures = ("incremental", "by_health", "by_model")
        assert column(df, measures, by=("user_id", "fq")) == expected


def make_trending_usage(factor_after_origin: int) -> list[dict]:
    """Generate daily usage with a linear trend per account, plus noise."""
    rng, rows = random.Random(19), []
    for account_id in range(60):
        base_amount = rng.uniform(50, 5000)
        slope = rng.uniform(-0.004, 0.006)
        for days_ago in range(140):
            amount = base_amount * (1 - slope * days_ago) * rng.uniform(0.97, 1.03)
            amount *= factor_after_origin if days_ago < 28 else 1
            row_key = {
                "account_id": account_id,
                "usage_date": CUTOFF - timedelta(days_ago),
            }
            rows.append({**row_key, "amount": round(amount, 2)})
    return rows


def total_absolute_error(rows, forecast_column):
    return sum(abs(row[forecast_column] - row.actual) for row in rows)


def test_usage_model_learns_trends_without_leakage(spark, sources, tmp_path):
    source = sources(usage_daily=make_trending_usage(1))
    rows = usage_forecast.usage_forecast_model(spark, source, str(tmp_path)).collect()
    assert total_absolute_error(rows, "predicted") < 0.7 * total_absolute_error(
        rows, "flat_forecast"
    )
    predictions = {row.account_id: row.predicted for row in rows}

    perturbed_df = usage_forecast.usage_forecast_model(
        spark, sources(usage_daily=make_trending_usage(9))
    )
    assert column(perturbed_df, "predicted", by="account_id") == predictions

    # Given only usage up to the forecast origin, the saved model reproduces its predictions.
    history_source = sources(
        usage_daily=[
            row
            for row in make_trending_usage(1)
            if row["usage_date"] <= FORECAST_ORIGIN
        ]
    )
    outlook_df = usage_forecast.usage_outlook(spark, history_source, str(tmp_path))
    assert column(outlook_df, "predicted", by="account_id") == predictions


def test_usage_model_trains_on_full_history(spark, sources):
    def predict(historical_amount):
        amounts_by_age = {0: 1, 28: 100, 28 * 30: historical_amount, 28 * 31: 100}
        usage = [
            {"usage_date": CUTOFF - timedelta(age), "amount": n}
            for age, n in amounts_by_age.items()
        ]
        df = usage_forecast.usage_forecast_model(spark, sources(usage_daily=usage))
        return df.first().predicted

    # A larger historical amount means a steeper drop to zero usage, which lowers the prediction.
    assert predict(300) < predict(150)


def test_usage_model_is_no_worse_than_flat_forecast_on_sample_data(spark, data_dir):
    rows = usage_forecast.usage_forecast_model(spark, str(data_dir / "sf0.1")).collect()
    assert len(rows) >= 500
    assert all(math.isfinite(row.predicted) and row.predicted >= 0 for row in rows)
    assert total_absolute_error(rows, "predicted") <= total_absolute_error(
        rows, "flat_forecast"
    )


def test_usage_model_falls_back_to_flat_forecast_without_history(spark, sources):
    usage = [
        {"usage_date": FORECAST_ORIGIN, "amount": 100},
        {
            "usage_date": FORECAST_ORIGIN,
            "amount": 7,
            "loaded_at": datetime(2026, 6, 24),
        },
        {"usage_date": FORECAST_ORIGIN - timedelta(27), "amount": 1},
        {"usage_date": CUTOFF, "amount": 3},
        {"account_id": 2, "usage_date": FORECAST_ORIGIN, "amount": -4},
        {"account_id": 3, "usage_date": FORECAST_ORIGIN},
        {"account_id": 4, "usage_date": FORECAST_ORIGIN + timedelta(1), "amount": 9},
    ]
    df = usage_forecast.usage_forecast_model(spark, sources(usage_daily=usage))
    assert column(df, ("flat_forecast", "actual", "predicted"), by="account_id") == {
        1: (8, 3, 8),
        2: (-4, 0, 0),
        3: (0, 0, 0),
    }
    assert usage_forecast.usage_forecast_model(spark, sources(usage_daily=[])).isEmpty()


def test_outlook_fits_model_when_none_is_saved(spark, sources):
    df = usage_forecast.usage_outlook(spark, sources(usage_daily=[{"amount": 5}] * 2))
    assert [tuple(row) for row in df.collect()] == [(1, CUTOFF, 5, 5)]
