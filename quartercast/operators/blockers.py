"""Summarize deal blockers, their linked product ideas, and approval requests.

A blocker is counted once per linked idea, or once if it has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.functions.filters import in_scope
from quartercast.functions.markup import PLAIN_LINK, escape_html, record_link
from quartercast.functions.money import sum_exprs
from quartercast.functions.text import format_template
from quartercast.operators.deals import ONBOARDING, VALIDATING
from quartercast.operators.relational import salted_join
from quartercast.settings import Links, Scope

SUMMARY_COLUMNS = ("blocked_count", "friction_count", "blocker_digest")

_IDEA_FIELDS = ("reference", "name", "status", "link")
_IMPACT_COLUMNS = (
    "deal_link",
    "monthly_amount",
    "blocked_amount",
    "blocked_count",
    "friction_amount",
    "friction_count",
    *(f"idea_{field}" for field in _IDEA_FIELDS),
)
_DETAIL_COLUMNS = ("owner_name", "category", "blocker_type", "comment")
_DIGEST_SEPARATOR = ". "


def blocker_summary(blockers: DataFrame, scope: Scope, links: Links) -> DataFrame:
    """Return blocked and friction counts and a sorted digest per deal, across all snapshots.

    A blocker with a null type counts as blocked. Entries are deduplicated in a distributed
    aggregation first, so each deal's collected list holds only the distinct entries of its digest.
    """
    entry_parts = F.array(
        record_link(links.idea, "idea.reference", "idea.reference"),
        escape_html("idea.name"),
        record_link(links.issue, "issue_id", "issue_id"),
        escape_html("issue_title"),
        escape_html("comment"),
    )
    blocker_type = F.coalesce("blocker_type", F.lit("Blocked"))
    entries = (
        blockers.filter(in_scope(scope))
        .withColumn("idea", F.explode_outer("ideas"))
        .groupBy(
            "deal_id",
            F.array_join(F.array_remove(entry_parts, ""), " - ").alias("entry"),
        )
        .agg(
            F.count_if(blocker_type == "Blocked").alias("blocked_count"),
            F.count_if(blocker_type == "Friction").alias("friction_count"),
        )
    )
    sorted_entries = F.sort_array(F.array_remove(F.collect_list("entry"), ""))
    return entries.groupBy("deal_id").agg(
        *sum_exprs(["blocked_count", "friction_count"]),
        F.array_join(sorted_entries, _DIGEST_SEPARATOR).alias("blocker_digest"),
    )


def _with_impact(blockers: DataFrame, deals: DataFrame, links: Links) -> DataFrame:
    """Return one row per blocker and idea for in-progress deals, with the affected usage.

    The added ``split`` column is the input partition ID, used to salt exact duplicates in the join.
    """
    blockers = blockers.withColumn("split", F.spark_partition_id())
    in_progress_deals = deals.filter(F.col("stage").between(VALIDATING, ONBOARDING))
    amounts = in_progress_deals.select("deal_id", "monthly_amount")
    columns = {f"idea_{field}": F.col(f"idea.{field}") for field in _IDEA_FIELDS}
    columns["deal_link"] = record_link(links.deal, "deal_id", "deal_name")
    for blocker_type in ("Blocked", "Friction"):
        matches_type = F.col("blocker_type") == blocker_type
        columns[f"{blocker_type.lower()}_amount"] = F.when(
            matches_type, F.col("monthly_amount")
        ).otherwise(0)
        columns[f"{blocker_type.lower()}_count"] = F.when(matches_type, 1).otherwise(0)
    return (
        salted_join(blockers, amounts, "deal_id", ["blocker_id", "split"])
        .withColumn("idea", F.explode_outer("ideas"))
        .withColumns(columns)
    )


def blocker_register(blockers: DataFrame, deals: DataFrame, links: Links) -> DataFrame:
    """Return blockers on in-progress deals, one row per idea, with the monthly usage at risk."""
    return _with_impact(blockers, deals, links).select(
        "blocker_id",
        "deal_id",
        "blocker_name",
        "account_name",
        *_DETAIL_COLUMNS,
        "chain",
        "region_3",
        *_IMPACT_COLUMNS,
    )


def build_blocker_list(
    blockers: DataFrame, deals: DataFrame, links: Links
) -> DataFrame:
    """Return :func:`blocker_register` rows sorted for display by account, deal, blocker."""
    sort_columns = (
        "account_name",
        "deal_name",
        "blocker_name",
        "snapshot_date",
        "blocker_id",
    )
    sorted_blockers = _with_impact(blockers, deals, links).orderBy(
        *sort_columns, "split"
    )
    return sorted_blockers.select(
        *sort_columns, "deal_id", *_DETAIL_COLUMNS, *_IMPACT_COLUMNS
    )


def approval_summary(
    approvals: DataFrame, deals: DataFrame, scope: Scope, links: Links
) -> DataFrame:
    """Build a sorted digest of the in-scope approval requests linked to each deal in ``deals``.

    Requests with a null template field are omitted. Duplicate requests are repeated in the digest,
    but are shuffled as a single row with a count.
    """
    entry = format_template(
        "{link}: {request_type} - {owner_name} ({status})",
        link=record_link(links.request, "request_id", "request_name", PLAIN_LINK),
        **{
            name: escape_html(name) for name in ("request_type", "owner_name", "status")
        },
    )
    entries = (
        approvals.filter(in_scope(scope))
        .groupBy("deal_id", entry.alias("entry"))
        .agg(F.count("*").cast("int").alias("copies"))
        .join(deals, "deal_id", "left_semi")
    )
    repeated_text = F.array_join(
        F.array_repeat("entry", F.col("copies")), _DIGEST_SEPARATOR
    )
    entry_struct = F.when(
        F.col("entry").isNotNull(), F.struct("entry", repeated_text.alias("text"))
    )
    sorted_entries = F.sort_array(F.collect_list(entry_struct))["text"]
    return entries.groupBy("deal_id").agg(
        F.array_join(sorted_entries, _DIGEST_SEPARATOR).alias("approval_digest")
    )
