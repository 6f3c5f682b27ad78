"""Filter open deals and derive row-level columns.

The ``with_`` functions are narrow transformations that only add columns, so they run in the same
stage as the scan. Columns that a report doesn't select are pruned and never computed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.fiscal_calendar import FiscalCalendar
from quartercast.functions import notes
from quartercast.functions.filters import in_scope
from quartercast.functions.fiscal import quarter_label
from quartercast.functions.markup import NEW_TAB_LINK, record_link
from quartercast.functions.text import format_template
from quartercast.settings import Links, Scope

# Deal stages. Values above LIVE mean lost or disqualified.
VALIDATING, SCOPING, EVALUATING, CONFIRMING, ONBOARDING, LIVE = range(1, 7)

# Default values that reports display in place of null.
DISPLAY_DEFAULTS = {
    "monthly_amount": 0,
    "blocker_count": 0,
    "specialist": "No",
    "partner": "No",
    "health": "Unknown",
}

SCHEDULE_COLUMNS = ("onboarding_mid", "live_mid", "ramp_days")
HEADLINE_COLUMNS = (
    *DISPLAY_DEFAULTS,
    *SCHEDULE_COLUMNS,
    "onboarding_fq",
    "live_fq",
    "deal_link",
)
MARKER_COLUMNS = (
    "mitigation_plan",
    "acceleration_plan",
    "manager_note",
    "is_key_win",
    "planned_win_date",
)
FRESHNESS_COLUMNS = ("last_update", "is_stale")
COUNTDOWN_COLUMNS = ("stage_age", "days_to_live", "days_to_onboarding", "is_overdue")
DOCUMENT_COLUMNS = ("eval_doc", "onboarding_doc")


def open_deals(
    deals: DataFrame, scope: Scope, positive_only: bool = False
) -> DataFrame:
    """Return in-scope incremental (non-upgrade) deals that are not live, lost or disqualified.

    Deals with a zero or negative amount are included unless ``positive_only`` is set.
    """
    filtered_deals = deals.filter(
        in_scope(scope) & F.col("is_incremental") & (F.col("stage") <= ONBOARDING)
    )
    return (
        filtered_deals.filter(F.col("monthly_amount") > 0)
        if positive_only
        else filtered_deals
    )


def with_schedule(deals: DataFrame) -> DataFrame:
    """Add the onboarding and go-live mid-month dates, and the days from onboarding to go-live."""
    return deals.withColumns(
        {
            "onboarding_mid": F.date_add(F.trunc("onboarding_date", "month"), 14),
            "live_mid": F.date_add(F.trunc("live_date", "month"), 14),
            "ramp_days": F.datediff("live_date", "onboarding_date"),
        }
    )


def coalesce_display_default(column: str) -> Column:
    """Replace nulls in ``column`` with its default from :data:`DISPLAY_DEFAULTS`."""
    return F.coalesce(column, F.lit(DISPLAY_DEFAULTS[column])).alias(column)


def with_headline(
    deals: DataFrame, calendar: FiscalCalendar, links: Links
) -> DataFrame:
    """Add the schedule, its fiscal quarters and a deal link, and fill nulls with display defaults.

    Apply this after the rules, which need to distinguish nulls from default values.
    """
    return with_schedule(deals).withColumns(
        {
            **{column: coalesce_display_default(column) for column in DISPLAY_DEFAULTS},
            "onboarding_fq": quarter_label("onboarding_date", calendar),
            "live_fq": quarter_label("live_date", calendar),
            "deal_link": record_link(links.deal, "deal_id", "deal_name"),
        }
    )


def with_note_markers(deals: DataFrame) -> DataFrame:
    """Add the plans and technical-win tags parsed from the seller's deal notes."""
    with_markers = deals.withColumns(
        {
            "mitigation_plan": notes.extract_section("notes", "[Risk Mitigation]"),
            "acceleration_plan": notes.extract_section("notes", "[Acceleration]"),
            "is_key_win": F.col("notes").contains("#keytechwin"),
            "planned_win_date": notes.extract_tagged_date(
                "notes", "#planned_tech_win_date"
            ),
        }
    )
    return with_markers.withColumn(
        "manager_note", F.coalesce("mitigation_plan", "acceleration_plan")
    )


def with_note_freshness(
    deals: DataFrame, today: date, stale_after_days: int
) -> DataFrame:
    """Add the last update date parsed from the notes, and flag it as stale if missing or too old.

    A date without a year defaults to today's year, so it may be in the future and count as fresh.
    """
    is_stale = F.datediff(F.lit(today), "last_update") > stale_after_days
    with_last_update = deals.withColumn(
        "last_update", notes.extract_note_date("notes", today.year)
    )
    return with_last_update.withColumn("is_stale", F.coalesce(is_stale, F.lit(True)))


def stage_age() -> Column:
    """Bucket the number of days a deal has spent in its current stage."""
    days = F.col("days_in_stage")
    return (
        F.when(days > 120, "120+ days")
        .when(days > 60, "61-120 days")
        .when(days > 30, "31-60 days")
        .otherwise("0-30 days")
    )


def with_countdown(deals: DataFrame, today: date) -> DataFrame:
    """Add the stage age and the days until each milestone, which is due at the end of its month."""
    days_to_live = F.datediff(F.last_day("live_date"), F.lit(today))
    return deals.withColumns(
        {
            "stage_age": stage_age(),
            "days_to_live": days_to_live,
            "days_to_onboarding": F.datediff(
                F.last_day("onboarding_date"), F.lit(today)
            ),
            "is_overdue": F.coalesce(days_to_live < 0, F.lit(False)),
        }
    )


def with_documents(deals: DataFrame, min_amount: int) -> DataFrame:
    """Add links to the evaluation and onboarding documents.

    If the evaluation document is missing, ``eval_doc`` shows whether one is required. It is required
    for a guided proof of concept of at least ``min_amount`` a month, from scoping to confirming.
    """
    is_required = (
        (F.col("monthly_amount") >= min_amount)
        & F.col("stage").between(SCOPING, CONFIRMING)
        & F.col("eval_path").contains("Guided POC")
    )
    requirement_label = (
        F.when(is_required, "Required")
        .when(F.col("eval_path").isNull(), "Unknown")
        .otherwise("Not Required")
    )
    return deals.withColumns(
        {
            "eval_doc": F.coalesce(_first_document_link("Eval Doc"), requirement_label),
            "onboarding_doc": _first_document_link("Onboarding Doc"),
        }
    )


def _first_document_link(doc_type: str) -> Column:
    index = (F.array_position("documents.type", doc_type) - 1).cast("int")
    return format_template(
        NEW_TAB_LINK, url=F.get("documents.link", index), caption=F.lit(doc_type)
    )
