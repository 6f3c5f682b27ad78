"""Convert texts to templates, with typed placeholders for numbers, names and units."""

from __future__ import annotations

import string
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quartercast.llm.arrays import (
    sizes_to_offsets,
    combine_hashes,
    factorize,
    group_sums,
    concat_ranges,
    window_hashes,
)
from quartercast.llm.texts import Spans, TextBatch, Tokens

# English words for numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Suffixes of ordinal numbers, as in 1st and 2nd.
ORDINAL_SUFFIXES = ["st", "nd", "rd", "th"]

# Units of length, area, mass, volume, time, speed, money and others, in the singular.
UNIT_WORDS = """
    mm cm km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inche
    foot feet ft yard mile acre hectare mg kg milligram gram kilogram ton tonne ounce oz pound lb ml
    milliliter millilitre liter litre gallon pint quart cup second minute min hour hr day week month
    year mph kph dollar cent euro yen rupee peso usd eur gbp percent degree watt volt joule calorie
""".split()

# One-letter units, recognized only after a number.
UNIT_LETTERS = ["m", "g", "l", "s", "h"]

# Pronouns are normalized to one value because they change when a name is substituted.
PRONOUNS = ["he", "she", "they", "him", "her", "them", "his", "hers", "their", "theirs"]

# Words that often begin a sentence, so they are not treated as names when capitalized.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can did do does each every find for from
    given how i if in is it let of on so suppose that the then there these this to was we what when
    where which while who why with you
""".split()

# Code point ranges of scripts written without spaces: Thai, Lao, Tibetan, Myanmar, Khmer, kana
# and CJK ideographs. WIDE_PUNCTUATION covers their full-width punctuation.
UNSPACED_SCRIPTS = [
    (0x0E00, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
]
WIDE_PUNCTUATION = [
    (0x3000, 0x303F),
    (0xFF01, 0xFF0F),
    (0xFF1A, 0xFF20),
    (0xFF5B, 0xFF65),
]


class SlotType(IntEnum):
    """The type of a placeholder. Literal words use ``NONE``."""

    NONE = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


@dataclass(frozen=True)
class SymbolBatch:
    """A batch of texts encoded as symbols: hashed words, and placeholders with their values."""

    kinds: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    has_placeholders: bool
    # The starting word offset of each symbol, followed by the end offset of the last one.
    word_bounds: np.ndarray

    @cached_property
    def _symbols(self) -> np.ndarray:
        return np.where(
            self.kinds == SlotType.NONE, self.values, self.kinds.astype(np.uint64)
        )

    def keys(self, width: int) -> np.ndarray:
        """Hash the window starting at each symbol, including windows that cross text boundaries."""
        return window_hashes(self._symbols, width) + np.uint64(self.has_placeholders)

    def wordings(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Hash each window using the actual values of its placeholders."""
        return combine_hashes(
            *(self.values[starts + offset] for offset in range(width))
        )

    def whole(self, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``starts`` whose window lies within a single text, and their text indices."""
        text_indices = np.searchsorted(self.bounds, starts, "right") - 1
        in_bounds = starts + width <= self.bounds[text_indices + 1]
        return starts[in_bounds], text_indices[in_bounds]

    def slots(self, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened placeholder positions of all windows, and per-window offsets."""
        positions = np.flatnonzero(self.kinds)
        first_slots = np.searchsorted(positions, starts)
        counts = np.searchsorted(positions, starts + width) - first_slots
        return positions[concat_ranges(first_slots, counts)], sizes_to_offsets(counts)


def _decode_wide_characters(
    texts: TextBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and code point of each three- or four-byte UTF-8 character."""
    starts = np.flatnonzero(texts.data >= 0xE0)
    first, second, third, fourth = (
        texts.data[starts + n].astype(np.int32) for n in range(4)
    )
    code_points = (first & 15) << 12 | (second & 63) << 6 | third & 63
    is_four_byte = first >= 0xF0
    return (
        starts,
        starts + 3 + is_four_byte,
        np.where(is_four_byte, code_points << 6 | fourth & 63, code_points),
    )


def _in_unicode_blocks(
    code_points: np.ndarray, blocks: list[tuple[int, int]]
) -> np.ndarray:
    return (
        np.searchsorted((np.array(blocks) + [0, 1]).ravel(), code_points, "right") % 2
        == 1
    )


def _tokenize(texts: TextBatch) -> Tokens:
    """Split texts into runs of letters, and numbers such as 7, 1,200.5, 3/4, 9:30 and 2nd.

    In scripts written without spaces, each character is a separate token.
    """
    is_digit = texts.among(string.digits)
    is_letter = texts.letters()
    starts, ends, code_points = _decode_wide_characters(texts)
    is_letter[
        starts[_in_unicode_blocks(code_points, WIDE_PUNCTUATION), None] + np.arange(3)
    ] = False
    is_numeric = is_digit | (
        texts.among(".,/:") & np.roll(is_digit, 1) & np.roll(is_digit, -1)
    )
    suffix_starts = (
        np.flatnonzero(
            is_digit[:-3] & is_letter[1:-2] & is_letter[2:-1] & ~is_letter[3:]
        )
        + 1
    )
    ordinal_starts = suffix_starts[
        _is_in(
            Spans(texts.raw.lower(), suffix_starts, suffix_starts + 2).values(),
            ORDINAL_SUFFIXES,
        )
    ]
    is_numeric[ordinal_starts] = is_numeric[ordinal_starts + 1] = True
    split_mask = is_numeric != np.roll(is_numeric, 1)
    is_unspaced = _in_unicode_blocks(code_points, UNSPACED_SCRIPTS)
    split_mask[starts[is_unspaced]] = split_mask[ends[is_unspaced]] = True
    return texts.tokens(is_letter | is_numeric, split_mask)


def _is_in(words: pa.Array, vocabulary: list[str]) -> np.ndarray:
    return np.asarray(pc.is_in(words, pa.array(vocabulary, words.type)))


def _classify_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's slot type, its normalized hash, and whether it is a one-letter unit."""
    lowered = pc.utf8_lower(words)
    spans = Spans.of(lowered)
    hashes = spans.hashes()
    slot_types = np.zeros(len(words), np.int8)
    is_pronoun = _is_in(lowered, PRONOUNS)
    hashes[is_pronoun] = len(SlotType)
    is_mixed_case = np.asarray(
        pc.and_not(pc.not_equal(words, lowered), pc.utf8_is_upper(words))
    )
    slot_types[is_mixed_case & ~is_pronoun & ~_is_in(lowered, SENTENCE_OPENERS)] = (
        SlotType.NAME
    )
    starts_with_digit = (spans.prefixes(1) - np.uint64(ord("0"))) < 10
    slot_types[starts_with_digit | _is_in(lowered, NUMBER_WORDS)] = SlotType.NUMBER
    is_unit = _is_in(
        lowered, [unit + suffix for unit in UNIT_WORDS for suffix in ("", "s")]
    )
    slot_types[is_unit] = SlotType.UNIT
    hashes[is_unit] = Spans.of(pc.utf8_rtrim(lowered.filter(is_unit), "s")).hashes()
    return slot_types, hashes, _is_in(lowered, UNIT_LETTERS)


def encode_symbols(texts: TextBatch) -> tuple[SymbolBatch, SymbolBatch]:
    """Return literal and template encodings of the texts, ignoring case, spacing and punctuation.

    The literal encoding matches duplicates that are mostly numbers, or whose changed case breaks
    name detection. In the template, a multi-word name or number becomes a single placeholder.
    """
    tokens = _tokenize(texts)
    codes, unique_words = factorize(tokens.values().view(pa.large_string()))
    slot_types, hashes, is_unit_letter = (
        values[codes] for values in _classify_words(unique_words)
    )
    has_previous = np.ones(len(tokens), bool)
    has_previous[tokens.bounds[tokens.bounds < len(tokens)]] = False
    slot_types[
        is_unit_letter & has_previous & (np.roll(slot_types, 1) == SlotType.NUMBER)
    ] = SlotType.UNIT

    merge_candidates = np.flatnonzero(
        has_previous
        & (slot_types != SlotType.NONE)
        & (slot_types == np.roll(slot_types, 1))
    )
    gap_starts = tokens.ends[merge_candidates - 1]
    should_merge = (tokens.starts[merge_candidates] == gap_starts + 1) & np.isin(
        texts.data[gap_starts], list(b" -")
    )
    word_offsets = np.arange(len(tokens) + 1)
    symbol_offsets = np.delete(word_offsets, merge_candidates[should_merge])
    merged_hashes = group_sums(combine_hashes(hashes), symbol_offsets)
    return (
        SymbolBatch(
            np.zeros_like(slot_types), hashes, tokens.bounds, False, word_offsets
        ),
        SymbolBatch(
            slot_types[symbol_offsets[:-1]],
            merged_hashes,
            np.searchsorted(symbol_offsets, tokens.bounds),
            True,
            symbol_offsets,
        ),
    )
