"""Extract sections, tags and dates from sellers' free-text deal notes."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartercast.functions.text import format_template

_MONTHS = (
    "january february march april may june july august september october november december"
).split()

_FIELD_PATTERNS = {
    "yyyy": r"\d{4}",
    "yy": r"\d\d",
    "MMMM": "[A-Za-z]++",
    "MMM": "[A-Za-z]{3}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}

_NO_DIGIT = r"(?!\d)"
_WORD_END = r"(?![\p{L}\p{Nd}_])"
_COLON_OR_SPACE = r"(?=[:\s])"


class DateFormat(NamedTuple):
    """A date format to match in free text.

    In ``pattern``, d and M match one or two digits, MMM and MMMM match case-insensitive English
    month names, and yy is a year from 2000 to 2099. ``then`` is a lookahead assertion applied after
    the date. ``separator`` is a regex that overrides the pattern's literal separator.
    """

    pattern: str
    then: str = ""
    separator: str | None = None

    def read(
        self, text: Column, prefix: str = "", default_year: int | None = None
    ) -> Column:
        """Parse the first match of this format that directly follows the regex ``prefix``.

        Returns null if there is no match or the date is invalid. The date is assembled from its
        fields because the behavior of Spark's date parser depends on the session configuration.
        """
        tokens = re.findall("y+|M+|d+|.", self.pattern)
        regex = prefix + "".join(map(self._shape_of, tokens)) + self.then
        fields = [token for token in tokens if token in _FIELD_PATTERNS]
        date_parts = {"y": F.lit(default_year)} | {
            field[0]: _parse_date_field(F.regexp_extract(text, regex, group), field)
            for group, field in enumerate(fields, 1)
        }
        return F.when(
            text.rlike(regex),
            format_template("{y}-{M}-{d}", **date_parts).try_cast("date"),
        )

    def _shape_of(self, token: str) -> str:
        if token in _FIELD_PATTERNS:
            return f"({_FIELD_PATTERNS[token]})"
        return self.separator or f"[{token}]"


def _parse_date_field(raw_value: Column, field: str) -> Column:
    if field == "yyyy":
        return F.nullif(raw_value, F.lit("0000"))
    if field == "yy":
        return F.concat(F.lit("20"), raw_value)
    if field.startswith("MMM"):
        month_names = _MONTHS if field == "MMMM" else [name[:3] for name in _MONTHS]
        return F.find_in_set(F.lower(raw_value), F.lit(",".join(month_names)))
    return raw_value


# Date formats recognized inside square brackets, in order of precedence.
BRACKETED_DATE_FORMATS = (
    DateFormat("d MMMM yyyy"),
    DateFormat("d MMM yyyy"),
    DateFormat("d-MMM-yyyy"),
)

# Date formats recognized at the start of a note, in order of precedence. The order resolves
# ambiguous dates: 03/04/2026 is 3 April, but 3/4/2026 is 4 March.
LEADING_DATE_FORMATS = (
    DateFormat("yyyy-M-d"),
    DateFormat("yyyy/MM/dd"),
    DateFormat("yyyy_MM_dd"),
    DateFormat("dd/MM/yyyy"),
    DateFormat("M/d/yyyy"),
    DateFormat("d/M/yy", _NO_DIGIT),
    DateFormat("M/d/yy", _NO_DIGIT),
    DateFormat("dd-MM-yyyy"),
    DateFormat("yyyyMMdd", _WORD_END),
    DateFormat("yyMMdd_"),
    DateFormat("MM.dd.yyyy"),
    DateFormat("dd.MM.yy", _WORD_END),
    DateFormat("d MMMM yyyy"),
    DateFormat("d MMM yyyy"),
    DateFormat("MMM-d", _WORD_END, separator=" *- *"),
    DateFormat("d-MMM", _WORD_END),
    DateFormat("d/MM", _COLON_OR_SPACE),
    DateFormat("M/dd", _COLON_OR_SPACE),
    DateFormat("d-M-yy", _NO_DIGIT),
    DateFormat("MMM d", _WORD_END, separator=r"\s+"),
    DateFormat("MMMM d", _WORD_END, separator=r"\s+"),
)


def extract_section(notes_col: str, heading: str) -> Column:
    """Extract the text after the first ``heading``, up to a blank line or the end of the note.

    Surrounding spaces are trimmed. Line breaks are preserved, except a trailing one at the end of
    the note. Returns null if the section is missing or empty.
    """
    regex = rf"(?s)\Q{heading}\E(.*?)(?:\r?\n[^\S\n]*+\n|(?:\r?\n)?\z)"
    return F.nullif(F.trim(F.regexp_extract(notes_col, regex, 1)), F.lit(""))


def extract_tagged_date(notes_col: str, tag: str) -> Column:
    """Extract the first date like ``7-OCT-2026`` after ``tag``; null if missing or invalid."""
    date_text = F.regexp_extract(
        notes_col, rf"\Q{tag}\E\s++(\d\d?-[A-Z]{{3}}-\d{{4}})", 1
    )
    return DateFormat("d-MMM-yyyy").read(date_text)


def _extract_bracketed_text(notes_col: str) -> Column:
    """Extract the text between each line's first ``[`` and last ``]``, joined with newlines."""
    # Each match consumes the rest of its line, so a line with many brackets is scanned only once.
    spans = F.regexp_extract_all(notes_col, F.lit(r"(?d)\[(?:(.*)\])?.*"))
    return F.array_join(spans, "\n")


def _extract_leading_words(notes_col: str) -> Column:
    """Extract the first three words of a note, stripping ordinal suffixes (``22nd`` to ``22``).

    One leading line of #tags is skipped. No supported date format spans more than three words.
    """
    words = F.regexp_extract(notes_col, r"\A(?:#[^\n]*+\n)?+((?:\S++\s*+){0,3})", 1)
    return F.regexp_replace(words, rf"(?<=\d)(?:st|nd|rd|th){_WORD_END}", "")


def extract_note_date(notes_col: str, default_year: int) -> Column:
    """Extract a note's date using the first format that yields a valid date.

    Bracketed dates take precedence over leading dates. Dates without a year use ``default_year``.
    """
    return F.coalesce(
        _parse_first_date(
            _extract_bracketed_text(notes_col), "", BRACKETED_DATE_FORMATS, default_year
        ),
        _parse_first_date(
            _extract_leading_words(notes_col), r"\A", LEADING_DATE_FORMATS, default_year
        ),
    )


def _parse_first_date(
    text: Column, prefix: str, formats: Sequence[DateFormat], default_year: int
) -> Column:
    def try_formats(candidate: Column) -> Column:
        return F.coalesce(
            *(fmt.read(candidate, prefix, default_year) for fmt in formats)
        )

    # Transforming a single-element array evaluates the text once rather than once per format. It
    # also keeps the parsing out of codegen, whose output would be too large for the JVM to compile.
    return F.get(F.transform(F.array(text), try_formats), 0)
