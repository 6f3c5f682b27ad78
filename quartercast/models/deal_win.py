"""Predict each open deal's probability of going live, using a model trained on closed deals."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.functions.money import or_zero
from quartercast.models.registry import has_model, load_model, publish_model
from quartercast.operators.attribution import sum_by_member
from quartercast.operators.deals import LIVE
from quartercast.operators.forecast import best_case_ramp
from quartercast.operators.ramp import HEALTH_COLUMNS, filter_open_quarter_increments
from quartercast.plans.tables import Tables, cast_decimals_to_double
from quartercast.settings import DEFAULT_SETTINGS, Settings
from quartercast.sources.reader import open_sources
from quartercast.sources.schemas import MONEY
from quartercast.sources.store import TableStore

MODEL_NAME = "deal_win"

# One in five closed deals is held out from training for evaluation.
HOLDOUT_MODULUS = 5

_CATEGORICAL_FEATURES = (
    "health",
    "eval_path",
    "product",
    "cloud",
    "size_band",
    "is_migration",
)
_NUM_HASH_FEATURES = 1024
_REG_PARAM = 0.01


def _build_feature_columns() -> dict[str, Column]:
    """Build features known while a deal is open. Later durations would cause target leakage."""
    return {
        **{
            f"f_{name}": F.lower(F.col(name).cast("string"))
            for name in _CATEGORICAL_FEATURES
        },
        "f_has_partner": F.col("partner").isNotNull(),
        "f_has_specialist": F.col("specialist").isNotNull(),
        **{
            f"f_{name}": F.log1p(F.greatest(or_zero(name), F.lit(0)))
            for name in ("monthly_amount", "blocker_count", "days_scoping")
        },
    }


def with_outcome(deals: DataFrame) -> DataFrame:
    """Drop deals with a null stage, and add ``split`` and the ``won`` label (null while open)."""
    stage = F.col("stage")
    split = (
        F.when(stage < LIVE, "open")
        .when(F.col("deal_id") % HOLDOUT_MODULUS == 0, "holdout")
        .otherwise("train")
    )
    won = F.when(stage >= LIVE, stage == LIVE)
    return deals.filter(stage.isNotNull()).withColumns({"split": split, "won": won})


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression to predict ``won``. Feature hashing avoids collecting a vocabulary.

    One synthetic win and one loss with null inputs are added to the training data. They keep the
    fit finite when all deals have the same label, and give a probability of 0.5 on empty input.
    """
    features = _build_feature_columns()
    synthetic_rows = train_df.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("won")
    )
    examples = train_df.unionByName(
        synthetic_rows, allowMissingColumns=True
    ).withColumns({**features, "label": F.col("won").cast("double")})
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    regression = LogisticRegression(regParam=_REG_PARAM, family="binomial", tol=1e-4)
    return Pipeline(stages=[hasher, regression]).fit(
        examples.select("label", *features)
    )


def score(model: PipelineModel, deals: DataFrame) -> DataFrame:
    """Add each deal's ``win_probability``."""
    scored = model.transform(deals.withColumns(_build_feature_columns()))
    return scored.select(
        *deals.columns, vector_to_array("probability")[1].alias("win_probability")
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Compute the holdout mean squared error of the model and of a training win rate baseline."""
    won = F.col("won").cast("double")
    holdout_label = F.when(F.col("split") == "holdout", won)
    train_rate = F.col("training_win_rate")
    holdout_rate = F.col("holdout_win_rate")
    return scored.select(
        F.count(holdout_label).alias("holdout_rows"),
        F.coalesce(F.avg(F.when(F.col("split") == "train", won)), F.lit(0.5)).alias(
            "training_win_rate"
        ),
        F.avg(holdout_label).alias("holdout_win_rate"),
        F.avg((F.col("win_probability") - holdout_label) ** 2).alias("model_error"),
    ).withColumn(
        "constant_error",
        holdout_rate * (1 - train_rate) ** 2 + (1 - holdout_rate) * train_rate**2,
    )


def _fit_and_publish(deals: DataFrame, store: TableStore) -> PipelineModel:
    model = fit(deals.filter(F.col("split") == "train"))
    closed_deals = deals.filter(F.col("split") != "open")
    publish_model(store, MODEL_NAME, model, evaluate(score(model, closed_deals)))
    return model


def deal_win_model(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and store the model, and return every deal's probability of going live."""
    deals = with_outcome(open_sources(spark, source_dir)["deals"])
    model = _fit_and_publish(deals, TableStore(spark, output_dir))
    return score(model, deals).select("deal_id", "split", "won", "win_probability")


def win_weighted_ramp(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Sum open-deal increments per member and open quarter, weighted by health and by the model.

    Comparing the two shows where the manual confidence weights are optimistic or conservative.
    Uses the model stored in ``output_dir``, fitting one first if none exists.
    """
    tables = Tables(spark, source_dir, settings)
    store = TableStore(spark, output_dir)
    if has_model(store, MODEL_NAME):
        model = load_model(store, MODEL_NAME)
    else:
        model = _fit_and_publish(with_outcome(tables.sources["deals"]), store)
    tables.open_deals = score(model, tables.open_deals)
    expected_amount = (F.col("incremental") * F.col("win_probability")).cast(MONEY)
    increments = filter_open_quarter_increments(
        tables.quarterly_increments, settings.today
    ).withColumn("by_model", expected_amount)
    measures = ["incremental", "by_model", *HEALTH_COLUMNS]
    by_health = best_case_ramp(settings.scenario).alias("by_health")
    totals = sum_by_member(increments, tables.members, ["fq"], measures)
    return cast_decimals_to_double(
        totals.select("user_id", "fq", "incremental", by_health, "by_model")
    )
