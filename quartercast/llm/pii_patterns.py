"""Linear-time PII detection using regexes and check digits."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A PII match, with offsets in code points. The end is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_card(text: str) -> bool:
    """Return whether the text has 13 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def is_ip(text: str) -> bool:
    """Return whether the text is an IPv4 address: four dot-separated numbers of at most 255."""
    octets = [re.fullmatch(r"0*([0-9]{1,3})", octet) for octet in text.split(".")]
    return len(octets) == 4 and all(octet and int(octet[1]) <= 255 for octet in octets)


def is_phone(text: str, fewest_digits: int = 9) -> bool:
    """Return whether the text has a plausible digit count for a phone number."""
    return fewest_digits <= len(_extract_digits(text)) <= 15


# Maps each kind to (regex, required character, validator). A match only counts if it captures the
# "rest" group. Where that group is optional, a long non-matching run is consumed once instead of
# being rescanned from each of its characters.
_PATTERNS: dict[str, tuple[str, str, Callable[[str], bool]]] = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?",
        "@",
        bool,
    ),
    "ip": (r"[0-9]++(?P<rest>(?:\.[0-9]++){3})?", ".", is_ip),
    "card": (r"[0-9](?P<rest>(?:[ -]?[0-9]++)+)", "", is_card),
    "phone": (r"\+[0-9](?P<rest>[ ().0-9-]+[0-9])", "+", is_phone),
}

PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches, dropping any that fail validation."""
    for kind, (pattern, required_char, is_valid) in _PATTERNS.items():
        if required_char in text:
            for match in re.finditer(pattern, text):
                if match["rest"] and is_valid(match[0]):
                    yield Span(kind, *match.span())
