"""Product adoption metrics computed from daily usage, by far the largest table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.fiscal_calendar import FiscalCalendar
from quartercast.functions.chains import split_chain
from quartercast.functions.filters import in_scope, is_friday
from quartercast.functions.fiscal import (
    fiscal_year,
    quarter_label,
    normalize_quarter_label,
)
from quartercast.functions.money import safe_divide_decimal, or_zero
from quartercast.operators.relational import sum_by
from quartercast.settings import Scope
from quartercast.sources.schemas import ACTIVATION_PRODUCTS, PRODUCT_MEASURES, PRODUCTS

# The products whose open deals are tracked.
DEAL_PRODUCTS = ("models", "dashboards", "warehouse", "gateway", "database")

# Decimal places for each product's percentage of usage. Newer products need more precision.
SHARE_DECIMALS = {"database": 4, "gateway": 4, "warehouse": 2}

# HyperLogLog sketches have 2**14 registers: at most 16 kB, with a standard error of 0.8%.
_SKETCH_BITS = 14

# The number of salt buckets used to spread a parent's accounts across window partitions.
_PARENT_SALT_BUCKETS = 1024

_MEASURES = ("t7d", "t28d", *PRODUCT_MEASURES)


def scoped_usage(usage_daily: DataFrame, scope: Scope) -> DataFrame:
    """Filter daily usage to the scope and select the columns shared by the adoption reports."""
    return usage_daily.filter(in_scope(scope)).select(
        "account_id",
        "parent_account",
        "chain",
        "business_unit",
        "region_1",
        "region_2",
        "usage_date",
        "fiscal_year",
        "quarter_label",
        *_MEASURES,
    )


def _filter_active_usage(usage: DataFrame, first_year: int) -> DataFrame:
    return usage.filter((F.col("t7d") > 0) & (F.col("fiscal_year") >= first_year))


def is_activated(product: str, threshold: int) -> Column:
    """Check whether a product's usage exceeded the threshold in two consecutive 28-day windows."""
    current_sum = F.col(f"{product}_t28d_sum")
    previous_sum = F.col(f"{product}_t28d_sum_prev")
    return (current_sum > threshold) & (previous_sum > threshold)


def product_adoption(
    usage: DataFrame, cutoff: Column, first_year: int, threshold: int
) -> DataFrame:
    """Compute each product's usage share and activation flag per parent account, chain and week.

    Weeks are sampled on Fridays, and the current partial week is sampled on ``cutoff``.
    """
    keys = (
        "chain",
        "region_2",
        "parent_account",
        "fiscal_year",
        "fq",
        "usage_date",
        "is_latest",
    )
    activations = {
        f"{name}_activated": is_activated(name, threshold)
        for name in ACTIVATION_PRODUCTS
    }
    shares = {
        f"{name}_{rate}_pct": F.round(
            safe_divide_decimal(F.col(f"{name}_{rate}") * 100, rate), decimals
        )
        for name, decimals in SHARE_DECIMALS.items()
        for rate in ("t7d", "t28d")
    }
    sampled_df = (
        _filter_active_usage(usage, first_year)
        .withColumn("is_latest", F.col("usage_date") == cutoff)
        .filter(is_friday("usage_date") | F.col("is_latest"))
        .withColumn("fq", normalize_quarter_label("quarter_label"))
    )
    return sum_by(sampled_df, keys, _MEASURES).withColumns(activations | shares)


def get_activation_spans(usage_daily: DataFrame, threshold: int) -> DataFrame:
    """Return a one-day span for each activated product in each row. Supports streaming input."""
    products = (
        F.when(is_activated(name, threshold), name) for name in ACTIVATION_PRODUCTS
    )
    return usage_daily.select(
        "account_id",
        F.explode(F.array(*products)).alias("product"),
        F.col("usage_date").alias("first_date"),
        F.col("usage_date").alias("last_date"),
        F.col("loaded_at").alias("first_seen_at"),
    ).dropna(subset="product")


def product_activation(spans: DataFrame) -> DataFrame:
    """Aggregate spans into the first and last activation dates per account and product."""
    return spans.groupBy("account_id", "product").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min("first_seen_at").alias("first_seen_at"),
    )


def product_deal_outlook(
    usage: DataFrame,
    usage_quarterly: DataFrame,
    calendar: FiscalCalendar,
    current_year: int,
) -> DataFrame:
    """Compute each product's weighted projection and deal count per consuming account and quarter.

    Consuming accounts are included from the calendar's first year, and deals from its second.
    An account without deals keeps one row of nulls, indicating no sales activity.
    """
    account_columns = ("account_id", "parent_account", "chain", "region_2")
    agg_exprs = [
        or_zero(
            F.sum(F.when(F.col("entry.product") == product, F.col(f"entry.{field}")))
        ).alias(f"{product}_{name}")
        for product in DEAL_PRODUCTS
        for name, field in (("weighted", "weighted"), ("deals", "deal_count"))
    ]
    second_year = calendar.year(calendar.first_year + 1)
    outlook_df = (
        usage_quarterly.filter(F.col("quarter_start") >= second_year.start)
        .select(
            "account_id",
            quarter_label("quarter_start", calendar, "year_form").alias("quarter_name"),
            (fiscal_year("quarter_start", calendar) == current_year).alias(
                "is_current_year"
            ),
            F.explode("product_deals").alias("entry"),
        )
        .groupBy("account_id", "quarter_name", "is_current_year")
        .agg(*agg_exprs)
    )
    consuming_accounts = (
        _filter_active_usage(usage, calendar.first_year)
        .select(*account_columns)
        .distinct()
    )
    return consuming_accounts.join(outlook_df, "account_id", "left")


def quarter_end_run_rate(usage: DataFrame, first_year: int) -> DataFrame:
    """Compute each parent account's average 28-day rate on its last usage date in each quarter.

    Ties between chains or regions on that date are broken by sort order. Each task keeps only its
    latest date per parent and quarter, so earlier dates are never shuffled. Salting spreads a
    large parent's accounts across several window partitions.
    """
    tie_breakers = ("chain", "region_2", "fiscal_year")
    parent_window = Window.partitionBy("parent_account", "fq").orderBy(
        F.desc("usage_date"), *tie_breakers
    )
    salt = F.pmod(F.xxhash64("account_id"), F.lit(_PARENT_SALT_BUCKETS))
    salted_window = Window.partitionBy("parent_account", "fq", "salt").orderBy(
        F.desc("usage_date")
    )
    daily_totals = (
        usage.filter(F.col("fiscal_year") >= first_year)
        .withColumns({"fq": normalize_quarter_label("quarter_label"), "salt": salt})
        .withColumn("day_rank", F.rank().over(salted_window))
        .filter(F.col("day_rank") == 1)
        .groupBy("parent_account", "fq", *tie_breakers, "usage_date")
        .agg(F.sum("t28d").alias("total"), F.count("t28d").alias("readings"))
    )
    return (
        daily_totals.withColumn("place", F.row_number().over(parent_window))
        .filter(F.col("place") == 1)
        .withColumn("t28d", F.round(safe_divide_decimal("total", "readings"), 2))
        .drop("total", "readings", "place")
    )


def approx_count_consuming_accounts(usage: DataFrame, members: DataFrame) -> DataFrame:
    """Estimate the number of distinct consuming accounts per member, month and product.

    Distinct counts aren't additive across a hierarchy, but HyperLogLog sketches can be merged. One
    sketch is built per chain, month and product, and only the sketches fan out to the managers.
    """
    rates = {"any": "t7d"} | {product: f"{product}_t7d" for product in PRODUCTS}
    # Pre-aggregate daily rows by month, since plain aggregation is much faster than sketching.
    account_months = usage.groupBy(
        "chain", F.trunc("usage_date", "month").alias("month_start"), "account_id"
    ).agg(*(F.bool_or(F.col(rate) > 0).alias(name) for name, rate in rates.items()))
    chain_sketches = account_months.groupBy("chain", "month_start").agg(
        *(
            F.hll_sketch_agg(
                F.when(F.col(name), F.col("account_id")), _SKETCH_BITS
            ).alias(name)
            for name in rates
        )
    )
    return (
        chain_sketches.withColumn("email", F.explode(split_chain()))
        .groupBy("email", "month_start")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in rates
            )
        )
        .join(members, "email")
        .unpivot(["user_id", "month_start"], list(rates), "product", "account_estimate")
        .filter(F.col("account_estimate") > 0)
    )
