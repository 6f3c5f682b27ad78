"""Weekly feature adoption metrics per parent account.

Feature usage is keyed by account name only. A name's usage is fully attributed to every parent that
has ever had an account with that name; ``graphs.account_families`` shows where this
double-counts usage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.fiscal_calendar import FiscalCalendar
from quartercast.functions.chains import chain_contains_email
from quartercast.functions.filters import in_scope, is_friday
from quartercast.functions.fiscal import fiscal_year, quarter_label
from quartercast.functions.money import row_sum, safe_divide_decimal, max_exprs, or_zero
from quartercast.operators.relational import semi_join_on_keys, salted_join, sum_by
from quartercast.operators.snapshots import latest_date
from quartercast.settings import Scope
from quartercast.sources.schemas import FEATURE_SPEND, FEATURE_USERS, FEATURES

# Window length in days of each trailing spend sum.
_WINDOW_DAYS = {
    "spend_t7d": 7,
    "spend_t7d_lag28": 7,
    "spend_t28d": 28,
    "spend_t28d_lag28": 28,
}
_USER_COLUMNS = (*FEATURE_USERS, "users_start", "users_gain")


def name_parents(accounts: DataFrame) -> DataFrame:
    """Return the distinct (account name, parent account) pairs across all snapshots."""
    return accounts.select("account_name", "parent_account").dropna().distinct()


def _sum_by_parent(
    features: DataFrame, parents: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` by date and parent, keeping all ``parents`` columns except the account name.

    Rows are pre-aggregated by account name and date to avoid a many-to-many join: a name shared by
    many accounts also has many parents. The join is salted by date to spread these skewed names
    across tasks.
    """
    name_totals = sum_by(features, ["account_name", "usage_date"], measures)
    group_keys = [*parents.drop("account_name").columns, "usage_date"]
    return sum_by(
        salted_join(name_totals, parents, "account_name", ["usage_date"]),
        group_keys,
        measures,
    )


def _build_boundary_date_flags(
    features: DataFrame, calendar: FiscalCalendar
) -> dict[str, Column]:
    """Build flags for the first and last dates with feature data in the latest fiscal year."""
    year_bounds = (
        features.select("usage_date")
        .distinct()
        .groupBy(fiscal_year("usage_date", calendar))
        .agg(
            F.min("usage_date").alias("first_day"),
            F.max("usage_date").alias("last_day"),
        )
    )
    usage_date = F.col("usage_date")
    return {
        "is_year_start": usage_date == latest_date(year_bounds, "first_day"),
        "is_latest": usage_date == latest_date(year_bounds, "last_day"),
    }


def _users_at_year_start() -> Column:
    """Return each parent's year-start user count. Window partitions have at most one row per day."""
    year_start_users = F.when(F.col("is_year_start"), F.col("users_t28d"))
    return F.max(year_start_users).over(Window.partitionBy("parent_account"))


def feature_adoption(
    features: DataFrame, parents: DataFrame, usage: DataFrame, calendar: FiscalCalendar
) -> DataFrame:
    """Compute users, daily spend and fiscal year-to-date user gain across all features.

    Weeks are sampled on Fridays, and the incomplete week on its latest date. A parent's metrics are
    repeated for every chain and region in which it has ``usage``, so dashboards can filter on them.
    """
    measures = (*FEATURE_USERS, *FEATURE_SPEND)
    boundary_flags = _build_boundary_date_flags(features, calendar)
    is_sampled = F.col("usage_date").between(calendar.start, calendar.end) & (
        is_friday("usage_date") | F.col("is_latest")
    )
    feature_totals = {
        name: row_sum(f"{feature}_{name}" for feature in FEATURES) for name in measures
    }
    daily_averages = {
        name: F.round(safe_divide_decimal(name, F.lit(days)), 2)
        for name, days in _WINDOW_DAYS.items()
    }
    filtered_features = features.withColumns(boundary_flags).filter(
        is_sampled | F.col("is_year_start")
    )
    weekly_metrics = (
        _sum_by_parent(filtered_features.withColumns(feature_totals), parents, measures)
        .withColumns(boundary_flags)
        .withColumn("users_start", or_zero(_users_at_year_start()))
        .filter(is_sampled)
        .withColumns(
            {
                **daily_averages,
                "users_gain": F.col("users_t28d") - F.col("users_start"),
                "fq": quarter_label("usage_date", calendar),
            }
        )
    )
    coverage = (
        usage.filter(F.col("usage_date") >= calendar.start)
        .select("parent_account", "chain", "region_2")
        .distinct()
    )
    # Salt the join: a large parent has many chains, each producing one row per week.
    return salted_join(
        weekly_metrics, coverage, "parent_account", ["usage_date"]
    ).select(
        *coverage.columns,
        "usage_date",
        "fq",
        "is_latest",
        *_USER_COLUMNS,
        "spend_t1d",
        *daily_averages,
    )


def get_viewer_parents(
    parents: DataFrame,
    usage_daily: DataFrame,
    viewer: str,
    scope: Scope,
    calendar: FiscalCalendar,
) -> DataFrame:
    """Filter :func:`name_parents` to the parents with usage under the viewer.

    ``is_regional`` is true if any of that usage is in scope.
    """
    viewer_parents = (
        usage_daily.filter(
            (F.col("usage_date") >= calendar.start) & chain_contains_email(viewer)
        )
        .groupBy("parent_account")
        .agg(F.bool_or(in_scope(scope)).alias("is_regional"))
    )
    return salted_join(parents, viewer_parents, "parent_account", ["account_name"])


def viewer_feature_adoption(
    features: DataFrame, parents: DataFrame, calendar: FiscalCalendar, feature: str
) -> DataFrame:
    """Compute one feature's weekly users and spend per parent account, sorted by date and parent.

    ``parents`` comes from :func:`get_viewer_parents`; spend is null for non-regional parents.
    ``spend_t7d_prev`` lags by seven daily rows, so a missing date shifts it. Rows are filtered to
    the viewer's account names before aggregation.
    """
    spend_columns = ("spend_t1d", "spend_t7d", "spend_t28d", "spend_t28d_lag28")
    recent_features = features.filter(F.col("usage_date") >= calendar.start)
    rename_map = {
        f"{feature}_{name}": name for name in (*FEATURE_USERS, *spend_columns)
    }
    viewer_features = semi_join_on_keys(
        recent_features, parents.select("account_name").distinct()
    )
    daily_totals = _sum_by_parent(
        viewer_features.withColumnsRenamed(rename_map),
        parents,
        list(rename_map.values()),
    )
    latest_dates = recent_features.groupBy("account_name").agg(
        *max_exprs(["usage_date"])
    )
    viewer_latest_date = latest_date(
        latest_dates.join(parents, "account_name", "left_semi"), "usage_date"
    )
    parent_window = Window.partitionBy("parent_account").orderBy("usage_date")
    return (
        daily_totals.withColumns(_build_boundary_date_flags(recent_features, calendar))
        .withColumns(
            {name: F.when(F.col("is_regional"), F.col(name)) for name in spend_columns}
        )
        .withColumns(
            {
                "is_latest": F.col("usage_date") == viewer_latest_date,
                "users_start": _users_at_year_start(),
                "spend_t7d_prev": F.lag("spend_t7d", 7).over(parent_window),
            }
        )
        .filter(is_friday("usage_date") | F.col("is_latest"))
        .withColumn("users_gain", F.col("users_t28d") - F.col("users_start"))
        .select(
            "usage_date",
            "parent_account",
            quarter_label("usage_date", calendar).alias("fq"),
            "is_latest",
            *_USER_COLUMNS,
            "spend_t1d",
            "spend_t7d",
            "spend_t7d_prev",
            "spend_t28d",
            "spend_t28d_lag28",
        )
        .orderBy("usage_date", "parent_account")
    )
