"""Additional forecast views: scenario sweeps, territories, shortfalls, coverage, organic growth."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions.literals import struct_array_literal
from quartercast.functions.money import or_zero, safe_divide, sum_exprs, zero_fill_exprs
from quartercast.operators.attribution import sum_by_member
from quartercast.operators.forecast import best_case_ramp, worst_case_ramp
from quartercast.operators.organisation import get_current_accounts
from quartercast.operators.periods import FISCAL_QUARTER, Quarters, days_left
from quartercast.operators.ramp import HEALTH_COLUMNS
from quartercast.operators.relational import union_by_name, sum_by
from quartercast.settings import Scenario

_ONE_PERCENT = Decimal("0.01")


def sweep_scenarios(
    org_forecast: DataFrame,
    quarters: Quarters,
    scenario: Scenario,
    growth_pcts: Sequence[int] = (90, 95, 100, 105, 110),
    confidence_pcts: Sequence[int] = (50, 75, 100),
    adjustments: Sequence[int] = (0, 25_000),
) -> DataFrame:
    """Project each seller's open quarters for every growth, confidence and adjustment combination.

    ``confidence_pct`` scales all four of the scenario's deal confidences.
    """
    param_names = ("growth_pct", "confidence_pct", "adjustment")
    combinations = product(growth_pcts, confidence_pcts, adjustments)
    param_grid = struct_array_literal(
        (dict(zip(param_names, values)) for values in combinations),
        ", ".join(f"{name} int" for name in param_names),
    )
    scaled = F.col("baseline") * F.col("growth_pct") + F.col("deals") * F.col(
        "confidence_pct"
    )
    return (
        quarters.attach(org_forecast, "fq")
        .filter(~F.col("is_closed"))
        .withColumn("deals", best_case_ramp(scenario))
        .select("*", F.inline(param_grid))
        .withColumn(
            "projection", F.col("actuals") + scaled * _ONE_PERCENT + F.col("adjustment")
        )
        .withColumn("gap", F.col("projection") - F.col("target"))
        .withColumn("meets_target", F.col("gap") >= 0)
        .select("user_id", "fq", *param_names, "projection", "gap", "meets_target")
    )


def roll_up_by_territory(account_forecast: DataFrame) -> DataFrame:
    """Aggregate account forecasts by quarter and district, with region subtotals and a grand total.

    An account has one owner at a time, so unlike sums across managers these do not double count.
    """
    measures = ("actuals", "target", "own_call", "model", "best", "worst")
    district_keys = ["fq", "region_2", "region_3"]
    level_name = (
        F.when(F.grouping("region_2") == 1, "total")
        .when(F.grouping("region_3") == 1, "region_2")
        .otherwise("region_3")
    )
    # Each account belongs to one territory, so distinct counts per district are additive.
    account_count = F.count_distinct("account_id").alias("account_count")
    district_totals = sum_by(account_forecast, district_keys, measures, account_count)
    return (
        district_totals.groupingSets(
            [district_keys, ["fq", "region_2"], ["fq"]], *district_keys
        )
        .agg(level_name.alias("rollup_level"), *sum_exprs(["account_count", *measures]))
        .select(
            "rollup_level", "region_2", "region_3", "fq", "account_count", *measures
        )
        .withColumn("attainment", safe_divide("own_call", "target"))
    )


def get_top_shortfalls(
    account_forecast: DataFrame,
    reporting_lines: DataFrame,
    quarters: Quarters,
    limit: int = 10,
) -> DataFrame:
    """Return each viewer's top accounts by run rate shortfall against this quarter's target.

    An account outside its owner's top N can't be in any manager's, so the limit is applied per
    owner before the join fans rows out to viewers.
    """

    def get_top_n(df: DataFrame, partition_col: str) -> DataFrame:
        window = Window.partitionBy(partition_col).orderBy(
            F.desc("shortfall"), "account_id", "user_id"
        )
        return df.withColumn("place", F.row_number().over(window)).filter(
            F.col("place") <= limit
        )

    columns = (
        "account_id",
        "user_id",
        "account_name",
        "target",
        "flat_t7d",
        "shortfall",
    )
    shortfalls = (
        quarters.attach(account_forecast, "fq")
        .filter("is_current")
        .withColumn("shortfall", F.col("target") - F.col("flat_t7d"))
        .filter(F.col("shortfall") > 0)
        .select(*columns)
    )
    viewer_shortfalls = get_top_n(shortfalls, "user_id").join(
        reporting_lines.select("viewer_id", "user_id"), "user_id"
    )
    return get_top_n(viewer_shortfalls, "viewer_id").select(
        "viewer_id", "place", *columns
    )


def split_by_coverage(
    usage: DataFrame,
    increments: DataFrame,
    accounts: DataFrame,
    members: DataFrame,
    quarters: Quarters,
    scenario: Scenario,
) -> DataFrame:
    """Aggregate each member's usage and open deals per quarter, split by ``is_interim``.

    An account with a null flag, or missing from the latest snapshot, is treated as not interim.
    """
    usage_measures = ["actuals", "t7d"]
    deal_measures = ["incremental", *HEALTH_COLUMNS]
    measures = usage_measures + deal_measures
    keys = ["account_id", "chain", "fq"]
    quarterly_usage = quarters.attach(usage, "quarter_start").select(
        *keys, *usage_measures
    )
    facts = (
        union_by_name([quarterly_usage, sum_by(increments, keys, deal_measures)])
        .join(
            get_current_accounts(accounts, "is_interim").filter("is_interim"),
            "account_id",
            "left",
        )
        .fillna({"is_interim": False})
    )
    return (
        sum_by_member(facts, members, ["fq", "is_interim"], measures)
        .select("user_id", "fq", "is_interim", *measures)
        .withColumns(zero_fill_exprs(measures))
        .withColumns(
            {
                "best_deals": best_case_ramp(scenario),
                "worst_deals": worst_case_ramp(scenario),
            }
        )
    )


def compute_organic_outlook(
    realised_ramp: DataFrame,
    targets: DataFrame,
    calls: DataFrame,
    actuals: DataFrame,
    quarters: Quarters,
    cutoff: Column,
    growth_factor: Decimal,
) -> DataFrame:
    """Project quarters that have both a target and a forecast call, using only organic growth.

    ``open_projection`` applies growth to the run rate over the remaining days. ``organic_value``
    compounds the seller's most recent prior closed quarter once per elapsed quarter, including
    across fiscal years. ``realised_ramp`` holds the ramp realised by each member's open deals per
    quarter.
    """
    is_closed = F.col("is_closed")
    ordinal = F.col("fiscal_year") * 4 + F.col("fiscal_quarter")
    closed_value = F.when(is_closed, F.coalesce("actuals", "own_call"))
    user_window = Window.partitionBy("user_id").orderBy("quarter_start")
    last_closed = F.last(
        F.when(
            is_closed, F.struct(ordinal.alias("ordinal"), closed_value.alias("value"))
        ),
        ignorenulls=True,
    ).over(user_window.rowsBetween(Window.unboundedPreceding, -1))
    elapsed_quarters = ordinal - F.col("last_closed.ordinal")
    projection = F.col("actuals") + F.col("t7d") * days_left(cutoff) * growth_factor
    compounded = F.col("last_closed.value") * F.pow(
        F.lit(growth_factor), elapsed_quarters
    )
    join_keys = ["user_id", "quarter_start"]
    return (
        quarters.attach(realised_ramp, "fq")
        .join(
            quarters.attach(targets, *FISCAL_QUARTER).select(*join_keys, "target"),
            join_keys,
        )
        .join(
            quarters.attach(calls, "quarter_end").select(*join_keys, "own_call"),
            join_keys,
        )
        .join(actuals, join_keys, "left")
        .withColumn("own_call", or_zero("own_call"))
        .withColumn("last_closed", last_closed)
        .select(
            "user_id",
            "fq",
            "is_closed",
            "target",
            "own_call",
            "realised",
            closed_value.alias("closed_value"),
            F.when(is_closed, 0).otherwise(projection).alias("open_projection"),
            elapsed_quarters.alias("quarters_since_closed"),
            F.when(elapsed_quarters.isNull(), 0)
            .otherwise(compounded)
            .alias("organic_value"),
        )
    )
