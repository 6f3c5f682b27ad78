"""Enrich open deals and attribute them to the responsible sellers and managers."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.fiscal_calendar import FiscalCalendar
from quartercast.functions.chains import chain_contains_email
from quartercast.functions.filters import in_scope
from quartercast.functions.money import safe_divide, zero_fill_exprs
from quartercast.operators import blockers, deals, movement, ramp, rules
from quartercast.operators.attribution import attribute_to_chain, sum_by_member
from quartercast.settings import Scope, Settings
from quartercast.sources.schemas import SCHEMAS

FINDING_COLUMNS = (
    "deal_id",
    "account_id",
    "stage",
    *deals.HEADLINE_COLUMNS,
    *blockers.SUMMARY_COLUMNS,
    *deals.MARKER_COLUMNS,
    *deals.FRESHNESS_COLUMNS,
    *deals.COUNTDOWN_COLUMNS,
    *deals.DOCUMENT_COLUMNS,
    *rules.SLIPPAGE_COLUMNS,
    *rules.HYGIENE_COLUMNS,
    *movement.FLAG_COLUMNS,
)

_NOT_APPLICABLE = "N/A"


def deal_findings(
    open_deals: DataFrame,
    blocker_summary: DataFrame,
    deal_movement: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Enrich each open deal with its blockers, movement, note findings and rule results.

    Notes are parsed before the joins, so reports that don't select the raw notes never shuffle them.
    """
    thresholds = settings.thresholds
    return (
        open_deals.transform(deals.with_note_markers)
        .transform(deals.with_countdown, settings.today)
        .transform(deals.with_documents, thresholds.document_min_amount)
        .transform(rules.with_slippage)
        .transform(
            rules.with_hygiene, rules.hygiene_rules(thresholds.document_min_amount)
        )
        .transform(deals.with_headline, settings.calendar, settings.links)
        .transform(
            deals.with_note_freshness, settings.today, thresholds.stale_after_days
        )
        .transform(movement.with_movement, deal_movement)
        .join(blocker_summary, "deal_id", "left")
        .withColumns(zero_fill_exprs(["blocked_count", "friction_count"]))
    )


def _attribute_to_members(
    df: DataFrame, columns: Sequence[Column | str], members: DataFrame
) -> DataFrame:
    """Return the given columns of each deal, with one row per member in its chain.

    The columns are packed into a struct so that the join copies them as a single value. With
    separate columns, the join's generated code would be too large for the JVM to compile.
    """
    packed = df.select("deal_id", "chain", F.struct(*columns).alias("deal"))
    return attribute_to_chain(packed, members, "deal_id").select(
        "user_id", "email", "deal.*"
    )


def enriched_deals(findings: DataFrame, members: DataFrame) -> DataFrame:
    """Return :func:`deal_findings` with one row per member in each deal's chain."""
    return _attribute_to_members(findings, FINDING_COLUMNS, members)


def deal_board(
    findings: DataFrame,
    approval_summary: DataFrame,
    members: DataFrame,
    calendar: FiscalCalendar,
) -> DataFrame:
    """Build one wide row per deal and member email, with findings, attributes, ramp and approvals.

    ``findings`` is :func:`deal_findings` after ``ramp.with_levels``. Members are deduplicated by
    email, keeping the lowest user ID. Deals are fully enriched before fanning out to members.
    """
    attributes = [
        name for name in SCHEMAS["deals"].names if name not in FINDING_COLUMNS
    ]
    pivot_columns = [
        *ramp.build_quarter_pivot_columns(calendar),
        *ramp.build_month_pivot_columns(calendar),
    ]
    enriched = (
        findings.join(approval_summary, "deal_id", "left")
        .withColumn("migration_source", F.nullif(F.trim("migration_source"), F.lit("")))
        .fillna(_NOT_APPLICABLE, ["migration_source", "approval_digest"])
    )
    unique_members = members.groupBy("email").agg(F.min("user_id").alias("user_id"))
    return _attribute_to_members(
        enriched,
        [*FINDING_COLUMNS, *attributes, *pivot_columns, "approval_digest"],
        unique_members,
    )


def filter_visible_deals(df: DataFrame, viewer: str, scope: Scope) -> DataFrame:
    """Filter deals or board rows to those in ``scope`` whose chain includes the viewer."""
    return df.filter(in_scope(scope) & chain_contains_email(viewer))


def deduplicate_deals(board: DataFrame, viewer: str) -> DataFrame:
    """Keep the viewer's :func:`deal_board` rows, or each deal's lowest user ID if no viewer."""
    if viewer:
        return board.filter(F.col("email") == viewer)
    row_number = F.row_number().over(Window.partitionBy("deal_id").orderBy("user_id"))
    return (
        board.withColumn("place", row_number).filter(F.col("place") == 1).drop("place")
    )


def build_risk_scorecard(findings: DataFrame, roster: DataFrame) -> DataFrame:
    """Count each member's open deals by risk flag and sum the usage at risk.

    ``flagged_amount`` counts a deal once, even if it has several flags.
    """
    risk_flags = {
        "stale_deals": F.col("is_stale"),
        "slipping_deals": F.col("live_at_risk") | F.col("onboarding_at_risk"),
        "blocked_deals": F.col("blocked_count") > 0,
        "untidy_deals": F.col("has_hygiene_issues"),
        "worsened_deals": F.col("change_label") == movement.NEGATIVE_CHANGE,
    }
    measures = {
        "deal_count": F.lit(1),
        "total_amount": F.col("monthly_amount"),
        **{name: flag.cast("int") for name, flag in risk_flags.items()},
        "flagged_amount": F.when(
            reduce(operator.or_, risk_flags.values()), F.col("monthly_amount")
        ),
    }
    members = roster.select("user_id", "email", "sales_level")
    totals = sum_by_member(findings.withColumns(measures), members, [], list(measures))
    return (
        members.join(totals.select("user_id", *measures), "user_id", "left")
        .select("user_id", "sales_level", *measures)
        .withColumns(zero_fill_exprs(measures))
        .withColumn("flagged_share", safe_divide("flagged_amount", "total_amount"))
    )
