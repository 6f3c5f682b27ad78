"""Reports on open deals and which of them need attention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartercast.functions.chains import chain_contains_email
from quartercast.operators import blockers, board, deals, movement, rules
from quartercast.plans.tables import Tables, cast_decimals_to_double
from quartercast.settings import DEFAULT_SETTINGS, Settings


def _load_open_deals_with_countdown(
    spark: SparkSession, source_dir: str, settings: Settings
) -> DataFrame:
    return deals.with_countdown(
        Tables(spark, source_dir, settings).open_deals, settings.today
    )


def open_deals(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return in-scope open, incremental deals with defaults, ramp anchors, quarters and a link."""
    tables = Tables(spark, source_dir, settings)
    deals_df = deals.with_headline(tables.open_deals, settings.calendar, settings.links)
    return cast_decimals_to_double(
        deals_df.select("deal_id", "account_id", "stage", *deals.HEADLINE_COLUMNS)
    )


def blocker_summary(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each deal's blocker and friction counts, with a summary of the issues."""
    return cast_decimals_to_double(Tables(spark, source_dir, settings).blocker_summary)


def viewer_blocker_list(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return sorted blockers and linked ideas for the viewer's unfinished deals in all snapshots."""
    tables = Tables(spark, source_dir, settings)
    visible_df = tables.scoped("blockers").filter(
        chain_contains_email(settings.viewer.email)
    )
    return cast_decimals_to_double(
        blockers.build_blocker_list(visible_df, tables.sources["deals"], settings.links)
    )


def deal_movement(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return changes in each deal's stage, go-live date and amount over the comparison period."""
    return cast_decimals_to_double(Tables(spark, source_dir, settings).deal_movement)


def movement_flags(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each open deal's movement, with no-change defaults and additive dashboard counters."""
    tables = Tables(spark, source_dir, settings)
    deals_df = movement.with_movement(tables.open_deals, tables.deal_movement)
    return cast_decimals_to_double(deals_df.select("deal_id", *movement.FLAG_COLUMNS))


def approval_summary(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a summary of the approval requests linked to each open deal."""
    return cast_decimals_to_double(Tables(spark, source_dir, settings).approval_summary)


def note_markers(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract mitigation and acceleration plans and technical-win tags from open deals' notes."""
    deals_df = deals.with_note_markers(Tables(spark, source_dir, settings).open_deals)
    return deals_df.select("deal_id", *deals.MARKER_COLUMNS)


def note_freshness(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the last-updated date from each open deal's notes and flag stale notes."""
    tables = Tables(spark, source_dir, settings)
    max_age_days = settings.thresholds.stale_after_days
    deals_df = deals.with_note_freshness(
        tables.open_deals, settings.today, max_age_days
    )
    return deals_df.select("deal_id", *deals.FRESHNESS_COLUMNS)


def deal_countdown(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each open deal's time in its current stage and the days left to its milestones."""
    return _load_open_deals_with_countdown(spark, source_dir, settings).select(
        "deal_id", *deals.COUNTDOWN_COLUMNS
    )


def document_compliance(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return open deals' document links, or whether a missing evaluation document is required."""
    tables = Tables(spark, source_dir, settings)
    deals_df = deals.with_documents(
        tables.open_deals, settings.thresholds.document_min_amount
    )
    return deals_df.select("deal_id", *deals.DOCUMENT_COLUMNS)


def slippage_risk(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag open deals whose onboarding or go-live date is too close for their current stage."""
    deals_df = rules.with_slippage(
        _load_open_deals_with_countdown(spark, source_dir, settings)
    )
    return deals_df.select("deal_id", *rules.SLIPPAGE_COLUMNS)


def slippage_risk_fixed_window(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag open deals whose stage or health puts a milestone due within 30 days at risk."""
    deals_df = rules.with_fixed_window_slippage(
        _load_open_deals_with_countdown(spark, source_dir, settings)
    )
    return deals_df.select("deal_id", *rules.SLIPPAGE_COLUMNS)


def hygiene_checks(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all data hygiene rule violations for each open deal."""
    min_amount = settings.thresholds.document_min_amount
    with_documents_df = deals.with_documents(
        _load_open_deals_with_countdown(spark, source_dir, settings), min_amount
    )
    deals_df = rules.with_hygiene(with_documents_df, rules.hygiene_rules(min_amount))
    return deals_df.select("deal_id", *rules.HYGIENE_COLUMNS)


def deal_warnings(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row for each near-term milestone warning that applies to an open deal."""
    return rules.match_rules(
        _load_open_deals_with_countdown(spark, source_dir, settings), rules.WARNINGS
    )


def deal_triage(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each open deal's top-priority finding: an issue, warning or acceleration opportunity."""
    triage_rules = rules.build_triage_rules(settings.thresholds.triage_horizon_days)
    deals_df = rules.with_triage(
        _load_open_deals_with_countdown(spark, source_dir, settings), triage_rules
    )
    return deals_df.select("deal_id", "category", "message")


def seller_risk_scorecard(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize each member's at-risk open deals.

    Covers deals that are stale, slipping, blocked, failing hygiene checks or regressing.
    """
    tables = Tables(spark, source_dir, settings)
    roster_df = tables.roster("email", "sales_level")
    return cast_decimals_to_double(
        board.build_risk_scorecard(tables.deal_findings, roster_df)
    )


def viewer_deal_board(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the deal board row for each open deal the viewer is responsible for in their region.

    Given the ``output_dir`` of a refresh, reads only that region's partition of the stored board.
    """
    tables = Tables(spark, source_dir, settings)
    viewer_email = settings.viewer.email
    scope = settings.viewer_scope
    if output_dir:
        tables.read_stored(output_dir, "deal_board")
    else:
        tables.open_deals = board.filter_visible_deals(
            tables.open_deals, viewer_email, scope
        )
    visible_df = board.filter_visible_deals(tables.deal_board, viewer_email, scope)
    return cast_decimals_to_double(board.deduplicate_deals(visible_df, viewer_email))
