"""Data quality checks for source rows that would silently distort the reports.

Each check returns one row per failing record and violated rule, tagged with ``rule_name``.
Cross-row checks first find the invalid keys with a skew-resistant aggregation over the key
columns alone, and only then fetch the full rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.operators.attribution import attribute_to_chain
from quartercast.operators.deals import open_deals
from quartercast.operators.relational import semi_join_on_keys, union_by_name
from quartercast.operators.snapshots import get_latest_snapshot
from quartercast.settings import Scope

# Row-level deal checks, mapping each rule name to the SQL condition that flags a violation.
DEAL_VIOLATION_CONDITIONS = {
    "dates_missing": "onboarding_date IS NULL OR live_date IS NULL",
    "dates_reversed": "live_date < onboarding_date",
    "amount_negative": "monthly_amount < 0",
    "health_unlisted": "health NOT IN ('Green', 'Yellow', 'Red')",
}

ACCOUNT_UNKNOWN = "account_unknown"
UNATTRIBUTED = "unattributed"
DEAL_UNKNOWN = "deal_unknown"
DUPLICATE_KEY = "key_repeated"
NAME_UNMAPPED = "name_unmapped"

RULES = {
    "deals": (*DEAL_VIOLATION_CONDITIONS, ACCOUNT_UNKNOWN, UNATTRIBUTED),
    "blockers": (DEAL_UNKNOWN,),
    "usage_daily": (DUPLICATE_KEY,),
    "usage_quarterly": (DUPLICATE_KEY,),
    "feature_daily": (NAME_UNMAPPED,),
}


def _get_violations_by_key(
    df: DataFrame, keys_df: DataFrame, rule_name: str
) -> DataFrame:
    return semi_join_on_keys(df, keys_df).withColumn("rule_name", F.lit(rule_name))


def _find_unmatched_rows(
    df: DataFrame, reference_df: DataFrame, key: str, rule_name: str
) -> DataFrame:
    """Return the rows whose ``key`` is null or missing from ``reference_df``."""
    all_keys_df = df.select(key, F.lit(False).alias("is_known")).union(
        reference_df.select(key, F.col(key).isNotNull())
    )
    keys_df = all_keys_df.groupBy(key).agg(F.bool_or("is_known").alias("is_known"))
    return _get_violations_by_key(
        df, keys_df.filter(~F.col("is_known")).select(key), rule_name
    )


def find_invalid_deals(
    deals: DataFrame, accounts: DataFrame, members: DataFrame, scope: Scope
) -> DataFrame:
    """Return deals that fail row-level checks, have no current account, or are unattributed."""
    violations = F.array(
        *(
            F.when(F.expr(condition), name)
            for name, condition in DEAL_VIOLATION_CONDITIONS.items()
        )
    )
    open_deals_df = open_deals(deals, scope)
    attributed_chains = attribute_to_chain(
        open_deals_df.select("chain").distinct(), members, "chain"
    )
    return (
        deals.withColumn("rule_name", F.explode(violations))
        .filter(F.col("rule_name").isNotNull())
        .union(
            _find_unmatched_rows(
                deals, get_latest_snapshot(accounts), "account_id", ACCOUNT_UNKNOWN
            )
        )
        .union(
            _find_unmatched_rows(
                open_deals_df, attributed_chains, "chain", UNATTRIBUTED
            )
        )
    )


def find_orphaned_blockers(blockers: DataFrame, deals: DataFrame) -> DataFrame:
    """Return blockers that have no matching deal."""
    return _find_unmatched_rows(blockers, deals, "deal_id", DEAL_UNKNOWN)


def find_duplicate_key_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Return all rows with a duplicate key, which would be double-counted in sums."""
    duplicate_keys = df.groupBy(*keys).count().filter(F.col("count") > 1)
    return _get_violations_by_key(df, duplicate_keys.select(*keys), DUPLICATE_KEY)


def find_unmapped_features(features: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return feature usage omitted from reports because its account name has no parent account."""
    mapped_accounts = accounts.filter(F.col("parent_account").isNotNull())
    return _find_unmatched_rows(
        features, mapped_accounts, "account_name", NAME_UNMAPPED
    )


def count_rule_violations(
    source: str, df: DataFrame, violations_df: DataFrame
) -> DataFrame:
    """Count checked and failed rows for each rule of a source, including rules with no failures."""
    checked_counts = df.select(F.count("*").alias("checked_rows")).withColumn(
        "rule_name", F.explode(F.lit(list(RULES[source])))
    )
    return (
        union_by_name([checked_counts, violations_df.select("rule_name")])
        .groupBy(F.lit(source).alias("source"), "rule_name")
        .agg(
            F.max("checked_rows").alias("checked_rows"),
            F.count_if(F.col("checked_rows").isNull()).alias("failed_rows"),
        )
    )
