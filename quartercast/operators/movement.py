"""Changes in deal stage, go-live date and amount over a comparison period.

A direction is 1 for a positive change (a later stage, an earlier date, a larger amount, a new
deal), 0 for no change and -1 otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.functions.filters import in_scope
from quartercast.functions.money import or_zero
from quartercast.functions.text import format_template
from quartercast.settings import Scope

# Overall change labels, and (positive, negative) message templates per attribute.
POSITIVE_CHANGE = "Positive change"
NEGATIVE_CHANGE = "Negative change"
NEW_DEAL = "New in pipeline"
MESSAGE_TEMPLATES = {
    "stage": ("Advanced from stage {prior}", "Regressed from stage {prior}"),
    "date": (
        "Pulled forward by {days} days from {prior}",
        "Pushed back by {days} days from {prior}",
    ),
    "amount": (
        "Increased by ${dollars} per quarter",
        "Decreased by ${dollars} per quarter",
    ),
}

# Default value of each movement column for an unchanged deal.
NO_CHANGE_DEFAULTS = {
    "stage_direction": 0,
    "date_direction": 0,
    "amount_direction": 0,
    "stage_text": "No stage change",
    "date_text": "No target date change",
    "amount_text": "No amount change",
    "day_delta": None,
    "amount_delta": 0,
    "change_label": "No change",
}

# Maps each 0/1 counter to the direction column and value that set it to 1.
COUNTERS = {
    "stage_advanced": ("stage_direction", 1),
    "stage_regressed": ("stage_direction", -1),
    "date_pulled": ("date_direction", 1),
    "date_pushed": ("date_direction", -1),
    "amount_grew": ("amount_direction", 1),
    "amount_shrank": ("amount_direction", -1),
}

FLAG_COLUMNS = (*NO_CHANGE_DEFAULTS, *COUNTERS)


def deal_movement(
    changes: DataFrame,
    deals: DataFrame,
    scope: Scope,
    period: str,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Classify and describe the change records of one period, one row per deal.

    A record is included only if its latest stage, amount and go-live quarter match the deal's
    current state. ``keep`` lists deal columns to pass through to the output.
    """
    current_state = deals.filter(in_scope(scope)).select(
        "deal_id",
        F.col("stage").alias("stage_latest"),
        F.col("quarterly_amount").alias("amount_latest"),
        "live_quarter",
        *keep,
    )
    current_changes = (
        changes.filter(
            (F.col("period") == period) & (F.col("change_type") != "no change")
        )
        .drop("period", "change_type")
        .distinct()
        .join(
            current_state, ["deal_id", "stage_latest", "amount_latest", "live_quarter"]
        )
    )
    return _with_descriptions(_with_directions(current_changes)).select(
        "deal_id", *keep, *NO_CHANGE_DEFAULTS
    )


def _with_directions(changes: DataFrame) -> DataFrame:
    def get_direction(prior_col: str, delta: Column) -> Column:
        return (
            F.when(F.col(prior_col).isNull() | (delta > 0), 1)
            .when(delta == 0, 0)
            .otherwise(-1)
        )

    day_delta = F.datediff("live_date_latest", "live_date_prior")
    amount_delta = F.col("amount_latest") - F.col("amount_prior")
    stage_delta = F.col("stage_latest") - F.col("stage_prior")
    return changes.withColumns(
        {
            "day_delta": day_delta,
            "amount_delta": amount_delta,
            "stage_direction": get_direction("stage_prior", stage_delta),
            "date_direction": get_direction("live_date_prior", -day_delta),
            "amount_direction": get_direction("amount_prior", amount_delta),
        }
    )


def _with_descriptions(changes: DataFrame) -> DataFrame:
    abs_deltas = {"days": F.abs("day_delta"), "dollars": F.floor(F.abs("amount_delta"))}

    def describe_change(attribute: str, prior: Column) -> Column:
        direction = F.col(f"{attribute}_direction")
        positive, negative = (
            format_template(template, prior=prior, **abs_deltas)
            for template in MESSAGE_TEMPLATES[attribute]
        )
        return (
            F.when(prior.isNull(), NEW_DEAL)
            .when(direction > 0, positive)
            .when(direction < 0, negative)
            .otherwise(NO_CHANGE_DEFAULTS[f"{attribute}_text"])
        )

    direction_columns = ("stage_direction", "date_direction", "amount_direction")
    label = (
        F.when(F.least(*direction_columns) < 0, NEGATIVE_CHANGE)
        .when(F.greatest(*direction_columns) > 0, POSITIVE_CHANGE)
        .otherwise(NO_CHANGE_DEFAULTS["change_label"])
    )
    return changes.withColumns(
        {
            "stage_text": describe_change("stage", F.col("stage_prior")),
            "date_text": describe_change("date", F.col("live_date_prior")),
            "amount_text": describe_change("amount", F.col("amount_prior")),
            "change_label": label,
        }
    )


def _build_counter_column(name: str) -> Column:
    column, direction = COUNTERS[name]
    return (F.col(column) == direction).cast("int")


def with_movement(deals: DataFrame, movement: DataFrame) -> DataFrame:
    """Left join :func:`deal_movement`, fill no-change defaults and add counters for dashboards."""
    defaults = {
        column: F.coalesce(column, F.lit(value))
        for column, value in NO_CHANGE_DEFAULTS.items()
    }
    joined = deals.join(movement, "deal_id", "left").withColumns(defaults)
    return joined.withColumns({name: _build_counter_column(name) for name in COUNTERS})


def count_deal_movements(movement: DataFrame, *keys: str) -> DataFrame:
    """Aggregate deal counts, direction counters and amount deltas by ``keys`` and change label."""
    counter_names = ("stage_advanced", "stage_regressed", "date_pushed")
    return movement.groupBy(*keys, "change_label").agg(
        F.count("*").alias("deal_count"),
        *(F.sum(_build_counter_column(name)).alias(name) for name in counter_names),
        F.sum(or_zero("amount_delta")).alias("amount_delta"),
    )
