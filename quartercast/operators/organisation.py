"""Staff and account dimensions of the sales organisation, as of their latest snapshots.

Every table here is unique on its key, because duplicate dimension rows would fan out joins and
inflate amounts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.functions.chains import chain_contains_email
from quartercast.functions.filters import in_scope
from quartercast.operators.attribution import attribute_to_chain
from quartercast.operators.relational import salted_join, union_by_name
from quartercast.operators.snapshots import get_latest_snapshot
from quartercast.settings import Scope

# Display name of each sales hierarchy level in reports.
SALES_LEVELS = {7: "AE", 6: "BU+3 Lead", 5: "BU+2 Lead", 4: "BU+1 Lead"}

UPPER_LEVELS = ("business_unit", "region_1")
LOWER_LEVELS = ("region_2", "region_3")
TERRITORY_COLUMNS = (*UPPER_LEVELS, *LOWER_LEVELS)
LEAD_COLUMNS = tuple(
    f"lead_{rank}_{field}" for field in ("name", "email") for rank in (1, 2, 3)
)
ROSTER_COLUMNS = (
    "email",
    "name",
    "is_account_exec",
    "sales_level",
    *LEAD_COLUMNS,
    "chain",
    *TERRITORY_COLUMNS,
)


def _get_current_staff(sellers: DataFrame, scope: Scope, staff_kind: str) -> DataFrame:
    return get_latest_snapshot(sellers).filter(
        in_scope(scope) & (F.col("staff_kind") == staff_kind)
    )


def seller_roster(
    sellers: DataFrame, scope: Scope, columns: tuple[str, ...] = ROSTER_COLUMNS
) -> DataFrame:
    """Return the scope's members (active sellers and managers), one row per ``user_id``.

    E-mail addresses may be duplicated or null. Request only the ``columns`` you need, so the rest
    are pruned from the scan.
    """
    level_names = F.create_map(
        *(F.lit(value) for pair in SALES_LEVELS.items() for value in pair)
    )
    active_sellers = _get_current_staff(sellers, scope, "sales").filter("is_active")
    roster = active_sellers.withColumn(
        "sales_level", F.try_element_at(level_names, "level")
    )
    return roster.select("user_id", *columns).distinct()


def get_reporting_line(roster: DataFrame, viewer_email: str) -> DataFrame:
    """Return the viewer and all their reports: members whose chain contains ``viewer_email``."""
    return roster.filter(chain_contains_email(viewer_email))


def reporting_lines(roster: DataFrame) -> DataFrame:
    """Compute :func:`get_reporting_line` for all members, one row per viewer and visible member."""
    viewers = roster.select(F.col("user_id").alias("viewer_id"), "email")
    members = roster.select(
        "user_id", F.col("email").alias("own"), "name", "sales_level", "chain"
    )
    return attribute_to_chain(members, viewers, "user_id").select(
        "viewer_id",
        "user_id",
        F.col("email").alias("viewer_email"),
        F.col("own").alias("email"),
        "name",
        "sales_level",
    )


def business_units(sellers: DataFrame, scope: Scope) -> DataFrame:
    """Return the business units that have sales staff in the scope."""
    return (
        _get_current_staff(sellers, scope, "sales").select("business_unit").distinct()
    )


def region_tree(sellers: DataFrame, scope: Scope) -> DataFrame:
    """Return the territory hierarchy paths that have sales staff, active or not."""
    return (
        _get_current_staff(sellers, scope, "sales")
        .select(*TERRITORY_COLUMNS)
        .distinct()
    )


def sales_directory(sellers: DataFrame, scope: Scope) -> DataFrame:
    """Return the valid sales users for dashboard filters."""
    valid_users = _get_current_staff(sellers, scope, "sales").filter(
        "is_valid_sales_user"
    )
    return valid_users.select(
        "email", "name", "chain", *UPPER_LEVELS, "region_2"
    ).distinct()


def field_directory(sellers: DataFrame, scope: Scope) -> DataFrame:
    """Return the technical staff for dashboard filters."""
    return (
        _get_current_staff(sellers, scope, "field").select("email", "chain").distinct()
    )


def stack_pick_lists(pick_lists: Mapping[str, DataFrame]) -> DataFrame:
    """Union the pick lists into one table, filling missing columns with null."""
    labelled_dfs = (
        df.withColumn("list_name", F.lit(name)) for name, df in pick_lists.items()
    )
    return union_by_name(labelled_dfs).select(
        "list_name", "email", "name", "chain", *TERRITORY_COLUMNS
    )


def get_current_accounts(accounts: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns from the latest account snapshot, one row per ``account_id``."""
    return get_latest_snapshot(accounts).select("account_id", *columns).distinct()


def build_account_directory(accounts: DataFrame, scope: Scope) -> DataFrame:
    """Return the current in-scope accounts for dashboard filters."""
    detail_columns = (
        "account_name",
        "parent_account",
        "owner_id",
        "owner_name",
        "is_interim",
        "chain",
    )
    return get_current_accounts(accounts, *detail_columns, *TERRITORY_COLUMNS).filter(
        in_scope(scope)
    )


def account_territory(accounts: DataFrame, scope: Scope) -> DataFrame:
    """Return current accounts with their original territory, where that territory is in scope."""
    level_columns = (F.col(f"territory.{level}") for level in TERRITORY_COLUMNS)
    territory_name = F.col("territory.name").alias("territory_name")
    return get_current_accounts(accounts, territory_name, *level_columns).filter(
        in_scope(scope)
    )


def architect_seller_map(
    accounts: DataFrame, quotas: DataFrame, scope: Scope
) -> DataFrame:
    """Map each quota-carrying seller to the architect chains that have ever covered their accounts.

    Both sides repeat per snapshot, account and quarter, so both are deduplicated before the join.
    """
    coverage = accounts.select(
        F.col("owner_id").alias("user_id"), "architect_chain"
    ).dropna()
    quota_sellers = quotas.filter(
        (F.col("grain") == "seller") & in_scope(scope)
    ).select("user_id", "email", "name", "region_2")
    pairs = salted_join(
        coverage.distinct(), quota_sellers.distinct(), "user_id", ["architect_chain"]
    )
    return pairs.drop("user_id").distinct()
