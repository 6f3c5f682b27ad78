"""Reading deal notes. The notes, the garbled ones included, are made up for the tests."""

from __future__ import annotations

import random
from datetime import date

import pytest

from quartercast.plans import deal_reports
from tests.support import assert_matches_statement, column, with_sequential_ids

JUNE_5 = date(2026, 6, 5)
JUNE_15 = date(2026, 6, 15)

EXPECTED_DATES_BY_NOTE = {
    "call [AB - 5 June 2026]": JUNE_5,
    "call [5 JUN 2026, AB]": JUNE_5,
    "call\r\n[5-jun-2026]": JUNE_5,
    "2026-6-5 call": JUNE_5,
    "2026/06/05 call": JUNE_5,
    "2026_06_05 call": JUNE_5,
    "05/06/2026 call": JUNE_5,
    "6/5/2026 call": JUNE_5,
    "06/15/2026 is no day and month": JUNE_15,
    "5/6/26 call": JUNE_5,
    "6/15/26 call": JUNE_15,
    "05-06-2026 call": JUNE_5,
    "20260605 call": JUNE_5,
    "260605_AB call": JUNE_5,
    "06.05.2026 call": JUNE_5,
    "05.06.26 call": JUNE_5,
    "5th June 2026 call": JUNE_5,
    "#tag #another\n5 Jun 2026 call": JUNE_5,
    "JUN  - 5 call": JUNE_5,
    "5-Jun call": JUNE_5,
    "5/06: call": JUNE_5,
    "6/15\ncall": JUNE_15,
    "5-6-26 call": JUNE_5,
    "Jun \t\n 5th, call": JUNE_5,
    "june 5": JUNE_5,
    "2026-06-20 brackets win [AB - 5 June 2026]": JUNE_5,
    "2026-06-20 [AB] renewal due 5 January 2025 [CD]": date(2025, 1, 5),
    "15 Jun 2026 [3 teams 2026 come first, 5 June 2026]": JUNE_15,
    "5/6/99 is in this century": date(2099, 6, 5),
    "2026-02-30 is no date": None,
    "0000-01-01 is none either": None,
    "[5 June 2026\n] spans lines": None,
    "#one\n#two\n2026-06-05": None,
    " 2026-06-05 is not at the start": None,
    "20260605x": None,
    "5/06,": None,
    "Sept 5": None,
    "": None,
    None: None,
}


def read(spark, sources, report, notes, value):
    deals = with_sequential_ids("deal_id", *({"notes": note} for note in notes))
    found = column(report(spark, sources(deals=deals)), value, by="deal_id")
    return {deal["notes"]: found[deal["deal_id"]] for deal in deals}


@pytest.mark.parametrize("parser_policy", ["CORRECTED", "EXCEPTION", "LEGACY"])
def test_every_spelling_and_their_precedence(spark, sources, configure, parser_policy):
    configure("spark.sql.legacy.timeParserPolicy", parser_policy)
    assert (
        read(
            spark,
            sources,
            deal_reports.note_freshness,
            EXPECTED_DATES_BY_NOTE,
            "last_update",
        )
        == EXPECTED_DATES_BY_NOTE
    )


def test_notes_go_stale_after_thirty_days(spark, sources):
    stale = {
        "25 May 2026": False,
        "24 May 2026": True,
        "Dec 5": False,
        "no date": True,
        None: True,
    }
    assert read(spark, sources, deal_reports.note_freshness, stale, "is_stale") == stale


def test_long_and_hostile_notes_are_read_to_the_end(spark, sources):
    notes = {
        "[" * 200_000 + "\n[5 June 2026]": JUNE_5,
        "[1 May 2026 " * 20_000 + "\n[5 June 2026]": JUNE_5,
        "Jun" + " " * 200_000 + "5": JUNE_5,
    }
    assert (
        read(spark, sources, deal_reports.note_freshness, notes, "last_update") == notes
    )


def test_a_section_runs_to_a_blank_line_or_the_end(spark, sources):
    plans = {
        "x [Risk Mitigation] one\ntwo \r\n \t\r\nthree": "one\ntwo",
        "[Risk Mitigation]\none\r\n": "\none",
        "[Risk Mitigation] one\r": "one\r",
        "[Risk Mitigation]  \n\n[Acceleration] two": "two",
        "[Acceleration] two\n\n[Risk Mitigation] one\n\n[Risk Mitigation] three": "one",
        "[risk mitigation] one": None,
        None: None,
    }
    assert (
        read(spark, sources, deal_reports.note_markers, plans, "manager_note") == plans
    )


def test_technical_win_tags(spark, sources):
    tags = {
        "#keytechwins #planned_tech_win_date\n5-JUN-2026": (True, JUNE_5),
        "#planned_tech_win_date soon #planned_tech_win_date 05-JUN-2026": (
            False,
            JUNE_5,
        ),
        "#planned_tech_win_date 31-JUN-2026 #planned_tech_win_date 5-JUN-2026": (
            False,
            None,
        ),
        "#KeyTechWin #planned_tech_win_date 5-Jun-2026": (False, None),
        None: (None, None),
    }
    columns = ("is_key_win", "planned_win_date")
    assert read(spark, sources, deal_reports.note_markers, tags, columns) == tags


def test_garbled_notes_read_as_the_sql_statements_read_them(spark, sources):
    rng = random.Random(3)
    scraps = [
        *"0123 /-._:[]#\n\té",
        "\r\n",
        "th",
        "May",
        "[Acceleration]",
        "[Risk Mitigation]",
    ]

    def garble(note):
        for _ in range(rng.randint(1, 3)):
            cut = rng.randint(0, len(note))
            note = (
                note[:cut] + rng.choice(["", *scraps]) + note[cut + rng.randint(0, 1) :]
            )
        return note

    notes = [
        {"notes": garble(note)}
        for note in EXPECTED_DATES_BY_NOTE
        if note
        for _ in range(150)
    ]
    source = sources(deals=with_sequential_ids("deal_id", *notes))
    for report in (deal_reports.note_freshness, deal_reports.note_markers):
        assert_matches_statement(report(spark, source), report.__name__, source)
