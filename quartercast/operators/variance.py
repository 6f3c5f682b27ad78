"""Forecast variance against the target, the previous quarter and other forecasts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.functions.captions import attainment_caption
from quartercast.functions.money import growth_rate, or_zero, safe_divide
from quartercast.operators import forecast
from quartercast.operators.forecast_inputs import with_owner
from quartercast.operators.organisation import LEAD_COLUMNS, LOWER_LEVELS, UPPER_LEVELS
from quartercast.operators.periods import Quarters, days_left
from quartercast.operators.relational import union_by_name
from quartercast.settings import Scenario

CaptionBuilder = Callable[[Column, Column, Column], Column]

OTHER_FORECASTS = (
    "best",
    "worst",
    "flat_t7d",
    "flat_t28d",
    "weighted",
    "model",
    "directs",
)
FORECASTS = ("own_call", *OTHER_FORECASTS)
LABELS = tuple(f"label_{name}" for name in FORECASTS)
VIEW_KEY = ("view_name", "user_id", "account_id", "fq")

ORG_VIEW = "Org Forecast"
ACCOUNT_VIEW = "Account Forecast"
INDIVIDUAL_VIEW = "Individual Forecast"
ALL_ACCOUNTS = "All"

# Maps each bar of the gap chart to the column compared with the seller's call. DS (data science)
# is the statistical model and WP the weighted projection.
WATERFALL_BARS = {
    "Gap to Target": "target",
    "Gap to DS": "model",
    "Gap to Worst Case": "worst",
    "Gap to Best Case": "best",
    "Gap to T7D Proj": "flat_t7d",
    "Gap to WP": "weighted",
}


def union_views(org_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Union the seller and account rows, tagging each with its ``view_name``."""
    org_view_df = org_df.withColumns(
        {"view_name": F.lit(ORG_VIEW), "account_name": F.lit(ALL_ACCOUNTS)}
    )
    return union_by_name(
        [org_view_df, accounts_df.withColumn("view_name", F.lit(ACCOUNT_VIEW))]
    )


def _build_forecast_variance_columns() -> dict[str, Column]:
    columns = {f"gap_{name}": F.col(name) - F.col("target") for name in FORECASTS}
    columns |= {f"delta_{name}": F.col(name) - F.col("previous") for name in FORECASTS}
    columns["call_minus_directs"] = F.col("own_call") - F.col("directs")
    for call in ("own_call", "directs"):
        columns[f"{call}_attainment"] = or_zero(safe_divide(call, "target"))
        columns[f"{call}_growth"] = or_zero(growth_rate(call, "previous"))
    return columns


def _build_variance_columns() -> dict[str, Column]:
    columns = _build_forecast_variance_columns()
    rates = {rate: f"{rate}_prev" for rate in ("t7d", "t28d")}
    columns |= {
        f"{curr}_change": or_zero(F.col(curr) - F.col(prev))
        for curr, prev in rates.items()
    }
    columns |= {
        f"{curr}_growth": or_zero(growth_rate(curr, prev))
        for curr, prev in rates.items()
    }
    return columns


def _with_labels(views_df: DataFrame, caption_builder: CaptionBuilder) -> DataFrame:
    # Apply one expression over an array, because eight copies are too large for the JVM to compile.
    captions = F.transform(
        F.array(*FORECASTS),
        lambda value: caption_builder(value, F.col("target"), F.col("previous")),
    )
    labels = {name: F.get("captions", index) for index, name in enumerate(LABELS)}
    return views_df.withColumn("captions", captions).withColumns(labels)


def forecast_variance(views_df: DataFrame) -> DataFrame:
    """Compute each forecast's gap to target and quarter-over-quarter change, plus rate trends.

    Forecast differences are null if either operand is null; ratios and rate trends default to 0.
    """
    variance_columns = _build_variance_columns()
    return views_df.withColumns(variance_columns).select(
        *VIEW_KEY, "account_name", *variance_columns
    )


def forecast_labels(
    views_df: DataFrame, caption_builder: CaptionBuilder = attainment_caption
) -> DataFrame:
    """Build a caption for each forecast, using one of the styles in ``functions.captions``."""
    return _with_labels(views_df, caption_builder).select(*VIEW_KEY, *LABELS)


def forecast_summary(
    views_df: DataFrame,
    roster_df: DataFrame,
    quarters: Quarters,
    cutoff: Column,
    scenario: Scenario,
) -> DataFrame:
    """Return the unioned views' measures, variances and captions, with the seller and their leads.

    Also includes the waterfall chart components for the best and worst cases. Seller rows use the
    seller's regions, and account rows use the regions of the account's territory.
    """
    seller_columns = (
        "email",
        "name",
        "is_account_exec",
        "sales_level",
        *LEAD_COLUMNS,
        *UPPER_LEVELS,
    )
    sellers_df = roster_df.select(
        "user_id", *seller_columns, F.struct(*LOWER_LEVELS).alias("own")
    )
    is_org = F.col("view_name") == ORG_VIEW
    region_columns = [
        F.when(is_org, F.col(f"own.{level}")).otherwise(F.col(level)).alias(level)
        for level in LOWER_LEVELS
    ]
    derived_columns = (
        forecast.build_scenario_components(scenario) | _build_variance_columns()
    )
    enriched_df = quarters.attach(with_owner(views_df.drop("email"), sellers_df), "fq")
    return _with_labels(enriched_df, attainment_caption).select(
        *VIEW_KEY,
        "account_name",
        *seller_columns,
        *region_columns,
        "is_closed",
        "is_current",
        days_left(cutoff).alias("days_left"),
        *forecast.PLAN_COLUMNS,
        "actuals",
        *forecast.RATE_COLUMNS,
        *forecast.SCENARIO_COLUMNS,
        *(column.alias(name) for name, column in derived_columns.items()),
        *LABELS,
    )


def build_gap_columns(measures: Sequence[str]) -> list[Column]:
    """Build a ``gap_to_X`` column for each measure X: the seller's call minus X."""
    return [
        (F.col("own_call") - F.col(name)).alias(f"gap_to_{name}") for name in measures
    ]


def build_parent_summary(totals_df: DataFrame) -> DataFrame:
    """Return parent-account and total rows with gaps, variances and captions for all forecasts."""
    measures = (
        "target",
        "actuals",
        "previous",
        "baseline",
        *FORECASTS,
        "target_growth",
    )
    return _with_labels(totals_df, attainment_caption).select(
        "user_id",
        "is_total",
        "parent_account",
        "fq",
        *measures,
        *build_gap_columns(["target", *OTHER_FORECASTS]),
        *(
            column.alias(name)
            for name, column in _build_forecast_variance_columns().items()
        ),
        *LABELS,
    )


def call_gaps(org_df: DataFrame) -> DataFrame:
    """Compute the gaps from each seller's own call to their target and to every other forecast."""
    return org_df.select(
        "user_id", "fq", "own_call", *build_gap_columns(["target", *OTHER_FORECASTS])
    )


def get_viewer_forecast(
    org_df: DataFrame, reporting_line_df: DataFrame, viewer_email: str
) -> DataFrame:
    """Return the forecasts for everyone in a reporting line, tagging the viewer's own rows."""
    view_name = F.when(F.col("email") == viewer_email, INDIVIDUAL_VIEW).otherwise(
        ORG_VIEW
    )
    visible_df = org_df.join(
        reporting_line_df.select("user_id", "name", "sales_level"), "user_id"
    )
    return visible_df.select(
        view_name.alias("view_name"), *org_df.columns, "name", "sales_level"
    )


def build_gap_waterfall(viewer_forecast_df: DataFrame) -> DataFrame:
    """Unpivot each :func:`get_viewer_forecast` row into one row per bar, dropping null gaps."""
    keys = ["user_id", "fq"]
    detail_columns = ["name", "sales_level", "own_call", "target"]
    gap_columns = [
        (F.col("own_call") - F.col(measure)).alias(label)
        for label, measure in WATERFALL_BARS.items()
    ]
    return (
        viewer_forecast_df.unpivot(
            keys + detail_columns, gap_columns, "gap_name", "gap"
        )
        .filter(F.col("gap").isNotNull())
        .select(*keys, "gap_name", *detail_columns, "gap")
    )
