"""Rules for flagging open deals that need attention.

A rule set is plain data, so a team can pass its own. Conditions are Spark SQL expressions over a
deal's raw columns and those added by ``deals.with_countdown`` and ``deals.with_documents``. A
condition that evaluates to null doesn't match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.functions.text import format_template
from quartercast.operators.deals import CONFIRMING, ONBOARDING

SLIPPAGE_COLUMNS = (
    "live_at_risk",
    "onboarding_at_risk",
    "live_message",
    "onboarding_message",
    "slippage_label",
)
HYGIENE_COLUMNS = ("hygiene_rules", "has_hygiene_issues")

DAYS_PER_STAGE = 30


class Rule(NamedTuple):
    """A message and the SQL condition that triggers it."""

    message: str
    condition: str


_LIVE_SOON = "days_to_live BETWEEN 0 AND 30"
_ONBOARDING_SOON = "days_to_onboarding BETWEEN 0 AND 30"

# Rule messages appear verbatim on dashboards. U3 to U5 are stages 3 to 5.
NO_HEALTH = Rule("Health status not defined", "health IS NULL")
LIVE_OVERDUE = Rule("Go live date in the past", "days_to_live < 0")
ONBOARDING_OVERDUE = Rule(
    "Past Onboarding date / not U5", "days_to_onboarding < 0 AND stage < 5"
)
LIVE_EARLY_STAGE = Rule("Go live < 30 / Not U5", f"{_LIVE_SOON} AND stage < 5")
LIVE_RED = Rule("Go live < 30 days / Red", f"{_LIVE_SOON} AND health = 'Red'")
LIVE_YELLOW = Rule("Go live < 30 days / Yellow", f"{_LIVE_SOON} AND health = 'Yellow'")
LIVE_NEAR = Rule("Go live < 30", _LIVE_SOON)
ONBOARDING_RED = Rule(
    "Onboarding < 30 / Red", f"{_ONBOARDING_SOON} AND stage < 5 AND health = 'Red'"
)
ONBOARDING_YELLOW = Rule(
    "Onboarding < 30 / Yellow",
    f"{_ONBOARDING_SOON} AND stage < 5 AND health = 'Yellow'",
)
ONBOARDING_EARLY_STAGE = Rule(
    "Onboarding < 30 / <=U3", f"{_ONBOARDING_SOON} AND stage <= 3"
)
ONBOARDING_NEAR = Rule("Onboarding < 30 / U4", f"{_ONBOARDING_SOON} AND stage = 4")
LIVE_SLIPPAGE_TEMPLATE = "Go live in {days} days from stage {stage_name}"
ONBOARDING_SLIPPAGE_TEMPLATE = "Onboarding in {days} days from stage {stage_name}"

LIVE_RISKS = (LIVE_EARLY_STAGE, LIVE_RED, LIVE_YELLOW)
ONBOARDING_RISKS = (ONBOARDING_RED, ONBOARDING_YELLOW, ONBOARDING_EARLY_STAGE)
LIVE_WARNINGS = (*LIVE_RISKS, LIVE_NEAR)
ONBOARDING_WARNINGS = (*ONBOARDING_RISKS, ONBOARDING_NEAR)
WARNINGS = (*LIVE_WARNINGS, *ONBOARDING_WARNINGS)


def hygiene_rules(document_min_amount: int) -> tuple[Rule, ...]:
    """Build the data hygiene rules. Deals of at least the given monthly amount need documents."""
    is_large = f"monthly_amount >= {document_min_amount}"
    return (
        NO_HEALTH,
        LIVE_OVERDUE,
        ONBOARDING_OVERDUE,
        LIVE_RED,
        Rule("Eval doc required", "eval_doc = 'Required'"),
        Rule(
            "Onboarding doc required",
            f"onboarding_doc IS NULL AND stage = 4 AND {is_large}",
        ),
    )


def build_triage_rules(horizon_days: int) -> dict[str, Sequence[Rule]]:
    """Build the triage rules by category, in priority order.

    Opportunities to accelerate a deal are limited to ``horizon_days``. A go-live exactly 30 days
    away does not trigger a warning in this rule set.
    """
    live_warnings = [
        Rule(rule.message, f"{rule.condition} AND days_to_live < 30")
        for rule in LIVE_WARNINGS
    ]
    onboarding_in_horizon = f"days_to_onboarding BETWEEN 0 AND {horizon_days}"
    return {
        "Hygiene": (LIVE_OVERDUE, NO_HEALTH, ONBOARDING_OVERDUE),
        "Warning": (*live_warnings, *ONBOARDING_WARNINGS),
        "Opportunity": (
            Rule(
                f"Go live < {horizon_days} / U5",
                f"days_to_live < {horizon_days} AND stage = 5",
            ),
            Rule(
                "Tech win to accelerate", f"{onboarding_in_horizon} AND stage IN (2, 3)"
            ),
        ),
    }


def _build_message_columns(rules: Sequence[Rule]) -> list[Column]:
    """Build one column per rule, containing its message if it matches and null otherwise."""
    return [F.when(F.expr(rule.condition), rule.message) for rule in rules]


def with_hygiene(deals: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the messages of all violated rules, in rule order, and a ``has_hygiene_issues`` flag."""
    checked_df = deals.withColumn(
        "hygiene_rules", F.concat_ws("; ", *_build_message_columns(rules))
    )
    return checked_df.withColumn("has_hygiene_issues", F.col("hygiene_rules") != "")


def match_rules(deals: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per deal and matching rule. Rules are numbered from 1."""
    messages = F.posexplode(F.array(*_build_message_columns(rules))).alias(
        "position", "message"
    )
    return (
        deals.select("deal_id", messages)
        .filter(F.col("message").isNotNull())
        .select("deal_id", (F.col("position") + 1).alias("rule_number"), "message")
    )


def with_triage(deals: DataFrame, rules: Mapping[str, Sequence[Rule]]) -> DataFrame:
    """Add the ``category`` and ``message`` of the first matching rule, or nulls if none matches."""
    first_messages = {
        category: F.coalesce(*_build_message_columns(group))
        for category, group in rules.items()
    }
    categories = (
        F.when(message.isNotNull(), category)
        for category, message in first_messages.items()
    )
    return deals.withColumns(
        {
            "category": F.coalesce(*categories),
            "message": F.coalesce(*first_messages.values()),
        }
    )


def with_slippage(deals: DataFrame) -> DataFrame:
    """Flag milestones that leave too little time for the deal's remaining stages.

    Each stage takes about 30 days. A deal that is already in the last stage before a milestone
    is at risk only in the final 30 days, and only if its health is set and isn't green.
    """
    return _with_risks(
        deals,
        live=_build_stage_pace_risk(LIVE_SLIPPAGE_TEMPLATE, "days_to_live", ONBOARDING),
        onboarding=_build_stage_pace_risk(
            ONBOARDING_SLIPPAGE_TEMPLATE, "days_to_onboarding", CONFIRMING
        ),
    )


def with_fixed_window_slippage(deals: DataFrame) -> DataFrame:
    """Flag milestones in the next 30 days that are at risk given the deal's stage or health."""
    live_message, onboarding_message = (
        F.coalesce(*_build_message_columns(rules))
        for rules in (LIVE_RISKS, ONBOARDING_RISKS)
    )
    return _with_risks(
        deals,
        live=_Risk(live_message.isNotNull(), live_message),
        onboarding=_Risk(onboarding_message.isNotNull(), onboarding_message),
    )


class _Risk(NamedTuple):
    applies: Column
    message: Column


def _build_stage_pace_risk(template: str, days_column: str, last_stage: int) -> _Risk:
    days = F.col(days_column)
    stages_left = last_stage - F.col("stage")
    days_needed = (
        F.when(stages_left > 0, stages_left * DAYS_PER_STAGE)
        .when((stages_left == 0) & (F.col("health") != "Green"), DAYS_PER_STAGE)
        .otherwise(0)
    )
    health_message = format_template(template + " ({health})", days=days)
    message = F.when(stages_left == 0, health_message).otherwise(
        format_template(template, days=days)
    )
    return _Risk(F.coalesce((days >= 0) & (days < days_needed), F.lit(False)), message)


def _with_risks(deals: DataFrame, live: _Risk, onboarding: _Risk) -> DataFrame:
    flagged_df = deals.withColumns(
        {"live_at_risk": live.applies, "onboarding_at_risk": onboarding.applies}
    )
    live_at_risk = F.col("live_at_risk")
    onboarding_at_risk = F.col("onboarding_at_risk")
    label = (
        F.when(onboarding_at_risk, "Slippage risk with onboarding date")
        .when(live_at_risk, "Slippage risk with live date")
        .otherwise("No Risk")
    )
    return flagged_df.withColumns(
        {
            "live_message": F.when(live_at_risk, live.message).otherwise("Ok"),
            "onboarding_message": F.when(
                onboarding_at_risk, onboarding.message
            ).otherwise("Ok"),
            "slippage_label": label,
        }
    )
