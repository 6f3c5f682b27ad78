"""Forecast each account's next 28 days of usage with a model trained on earlier 28-day windows.

The flat run rate weights the last four weeks equally and treats a missing daily reading as zero
usage. The model is trained across all accounts and learns a coefficient for each week and for the
pace (the run rate over days that have a reading). The pace matters most for new accounts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.functions.money import or_zero, safe_divide
from quartercast.models.registry import has_model, load_model, publish_model
from quartercast.operators.snapshots import get_latest_amounts, latest_date
from quartercast.sources.reader import open_sources
from quartercast.sources.scratch import (
    materialize,
    removing_steps,
    materialize_with_cleanup,
)
from quartercast.sources.store import TableStore

MODEL_NAME = "usage_forecast"
HORIZON_DAYS = 28

_WEEKS = [f"week_{number}" for number in range(1, HORIZON_DAYS // 7 + 1)]

# For sample weights, absolute residuals are floored at this fraction of usage plus one unit.
_TOLERANCE = 0.05


def build_horizon_features(usage_daily: DataFrame, origin: Column) -> DataFrame:
    """Aggregate usage per account and ``lag`` for the 28 days up to and after a forecast origin.

    ``lag`` is the number of horizons before ``origin``; lags cover all available history.
    ``week_1`` is the week ending on the lagged origin, ``flat_forecast`` is the four-week total and
    ``actual`` is the total for the next 28 days. ``pace`` is 28 times the average reading, or 0 if
    the last week has no readings. Only accounts with a row in those four weeks are included, and
    only the latest load of each day is used.
    """
    weekly_usage = (
        get_latest_amounts(
            usage_daily.filter(F.col("usage_date") <= F.date_add(origin, HORIZON_DAYS))
        )
        # With one row per account and day, both aggregations below can share a single shuffle.
        .repartition("account_id")
        .withColumn("weeks_back", F.floor(F.datediff(origin, "usage_date") / 7))
        .groupBy("account_id", "weeks_back")
        .agg(F.sum("amount").alias("amount"), F.count("amount").alias("readings"))
    )
    # Each week contributes to the features of one lag and to the actuals of the next.
    feature_lag = F.floor(F.col("weeks_back") / len(_WEEKS)).cast("int")
    week_offset = F.col("weeks_back") - F.col("lag") * len(_WEEKS)

    def sum_if(condition: Column, measure: str = "amount") -> Column:
        return or_zero(F.sum(F.when(condition, F.col(measure)))).cast("double")

    pace = HORIZON_DAYS * safe_divide(
        sum_if(week_offset >= 0), sum_if(week_offset >= 0, "readings")
    )
    return (
        weekly_usage.withColumn("lag", F.explode(F.array(feature_lag, feature_lag + 1)))
        .filter(F.col("lag") >= 0)
        .groupBy("account_id", "lag")
        .agg(
            F.bool_or(week_offset >= 0).alias("has_history"),
            *(
                sum_if(week_offset == offset).alias(name)
                for offset, name in enumerate(_WEEKS)
            ),
            F.when(sum_if(week_offset == 0, "readings") > 0, pace)
            .otherwise(0)
            .alias("pace"),
            sum_if(week_offset >= 0).alias("flat_forecast"),
            sum_if(week_offset < 0).alias("actual"),
        )
        .filter("has_history")
        .withColumn("origin", F.date_sub(origin, F.col("lag") * HORIZON_DAYS))
        .drop("has_history")
    )


def fit(examples: DataFrame) -> PipelineModel:
    """Regress the flat forecast's residual on the four weekly totals and the pace, in one pass.

    Examples are weighted by their inverse absolute residual. This is one reweighted least squares
    step from the flat forecast towards least absolute error, and it stops a few large or volatile
    accounts from dominating the coefficients. An all-zero row is added so that the model falls back
    to the flat forecast when there is no history.
    """
    placeholder_row = examples.sparkSession.range(1, numPartitions=1).select()
    training_data = examples.unionByName(
        placeholder_row, allowMissingColumns=True
    ).fillna(0)
    residual = F.col("actual") - F.col("flat_forecast")
    weight = 1 / F.greatest(F.abs(residual), 1 + _TOLERANCE * F.abs("flat_forecast"))
    regression = LinearRegression(
        labelCol="miss",
        weightCol="weight",
        predictionCol="correction",
        regParam=1e-6,
        solver="normal",
    )
    stages = [
        VectorAssembler(inputCols=[*_WEEKS, "pace"], outputCol="features"),
        regression,
    ]
    return Pipeline(stages=stages).fit(
        training_data.withColumns({"miss": residual, "weight": weight})
    )


def predict(model: PipelineModel, accounts: DataFrame) -> DataFrame:
    """Add ``predicted`` to :func:`build_horizon_features` rows, floored at 0, rounded to cents."""
    corrected = F.greatest(F.col("flat_forecast") + F.col("correction"), F.lit(0.0))
    predicted = F.round(corrected, 2).alias("predicted")
    return model.transform(accounts).select(*accounts.columns, predicted)


def evaluate(forecasts: DataFrame) -> DataFrame:
    """Compute the total absolute error of the model and of the flat forecast."""
    actual = F.col("actual")
    return forecasts.select(
        F.count("*").alias("accounts"),
        F.sum(F.abs(F.col("predicted") - actual)).alias("model_error"),
        F.sum(F.abs(F.col("flat_forecast") - actual)).alias("flat_error"),
    )


def _run_backtest(usage_daily: DataFrame, store: TableStore) -> DataFrame:
    """Fit and publish a model as of one horizon ago, and return its forecasts for that horizon."""
    origin = F.date_sub(latest_date(usage_daily, "usage_date"), HORIZON_DAYS)
    examples = materialize(build_horizon_features(usage_daily, origin))
    model = fit(examples.filter(F.col("lag") > 0))
    forecasts = predict(model, examples.filter(F.col("lag") == 0))
    publish_model(store, MODEL_NAME, model, evaluate(forecasts))
    return forecasts


def usage_forecast_model(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and store the model with the last 28 days of usage held out, and backtest it on them."""
    usage = open_sources(spark, source_dir)["usage_daily"]
    forecasts = materialize_with_cleanup(
        lambda: _run_backtest(usage, TableStore(spark, output_dir))
    )
    return forecasts.select(
        "account_id", "origin", "flat_forecast", "actual", "predicted"
    )


def usage_outlook(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return flat and model forecasts per account for the 28 days after the latest usage date.

    Uses the model stored in ``output_dir``, fitting one first if none exists.
    """
    usage = open_sources(spark, source_dir)["usage_daily"]
    store = TableStore(spark, output_dir)
    if not has_model(store, MODEL_NAME):
        with removing_steps():
            _run_backtest(usage, store)
    origin = latest_date(usage, "usage_date")
    features = build_horizon_features(
        usage.filter(F.col("usage_date") > F.date_sub(origin, HORIZON_DAYS)), origin
    )
    forecasts = predict(load_model(store, MODEL_NAME), features)
    return forecasts.select("account_id", "origin", "flat_forecast", "predicted")
