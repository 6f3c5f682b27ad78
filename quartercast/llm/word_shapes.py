"""Tokenization and word-shape features for PII tagging."""

from __future__ import annotations

import re
import string
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from quartercast.llm.arrays import combine_hashes, factorize, window_hashes
from quartercast.llm.texts import WHITE_SPACE, Spans, TextBatch, Tokens

# Context words that help classify neighbouring tokens, grouped by cue class.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau mme monsieur madame señor señora",
    "naming": "name named signed sincerely regards",
    "addressing": "dear contact attn",
    "birth": "born dob birth birthday birthdate",
    "account": "iban account acct",
    "on": "on",
    "copula": "is was",
    "phone": "phone tel telephone mobile fax call",
    "secret": "password passwd pwd passphrase token secret apikey api_key access_key bearer",
    "street": "street road avenue lane drive boulevard st ave rd blvd",
    "at": "at",
    "dot": "dot",
    "national": "ssn",
    "impersonal": "version build order invoice isbn commit checksum ticket serial reference",
}

# Number of tokens on each side of the context window.
CONTEXT_RADIUS = 3

# Punctuation that stays inside a token when it has a letter or digit on both sides.
_INTRA_TOKEN_PUNCTUATION = ".-_@+/:%'"

_ALPHANUMERIC_BYTES = (
    string.ascii_uppercase + string.digits + string.ascii_lowercase
).encode()
_SHAPE_OF_BYTE = bytes.maketrans(
    _ALPHANUMERIC_BYTES + bytes(range(128, 256)),
    b"X" * 26 + b"d" * 10 + b"x" * (26 + 128),
)

# Feature templates: the token offsets whose fine shapes or coarse classes form each feature.
_FINE_FEATURES = [(-1,), (0,), (1,)]
_COARSE_FEATURES = [(-3,), (0,), (3,), (-2, -1), (-1, 0), (0, 1), (1, 2)]
_COARSE_FEATURES += [(-2, -1, 0), (-1, 0, 1), (0, 1, 2)]


def tokenize_for_shapes(texts: TextBatch) -> Tokens:
    """Split into alphanumeric runs with inner punctuation. Each other symbol is its own token."""
    is_alnum = texts.letters(also=string.digits)
    in_word = is_alnum | (
        texts.among(_INTRA_TOKEN_PUNCTUATION)
        & np.roll(is_alnum, 1)
        & np.roll(is_alnum, -1)
    )
    split_mask = texts.character_starts() & ~(in_word & np.roll(in_word, 1))
    return texts.tokens(~texts.among(WHITE_SPACE), split_mask)


def _summarize_shape(shape: str) -> tuple[str, str]:
    """Return fine and coarse summaries of a word shape made of X, x, d and punctuation."""
    has_letters = "x" in shape.lower()
    if "@" in shape and len(shape) > 1:
        return (
            ("mail", "mail") if "." in shape.partition("@")[2] else ("handle", "handle")
        )
    if shape.count(":") >= 5:
        return f"colons {shape.count(':')}", "colons"
    if "d" in shape and has_letters:
        char_classes = "".join(sorted(set(shape)))
        coarse_shape = f"{'account' if re.match('XXdd', shape) else 'mixed'} {min(len(shape) // 5, 4)}"
        return f"{coarse_shape} {char_classes}", coarse_shape
    if "d" in shape:
        digit_pattern = re.sub("d+", "d", shape)
        return shape, (
            f"d{min(len(shape), 13)}" if digit_pattern == "d" else digit_pattern[:7]
        )
    if re.fullmatch(r"Xx*['-]Xx+|Xxx?Xx+", shape):
        return "Xx", "Xx"
    short_shape = re.sub(r"(X{2}|x)[Xx]*?(?=[^Xx]|$)", r"\1", shape)[:5]
    return short_shape, short_shape


@cache
def _build_cue_lookup() -> tuple[pd.Index, np.ndarray]:
    """Return an index of cue word hashes and the corresponding class hashes."""
    class_by_word = {
        word: name for name, words in CUE_WORDS.items() for word in words.split()
    }
    class_hashes = [
        xxh3_64_intdigest(f"cue {name}".encode()) for name in class_by_word.values()
    ]
    return pd.Index(Spans.of(pa.array(list(class_by_word))).hashes()), np.array(
        class_hashes, np.uint64
    )


def extract_shape_features(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed features of each distinct context, and each token's context index.

    Prose has few distinct contexts, so this is much cheaper than featurizing and scoring per token.
    """
    codes, shapes = factorize(
        tokens.within(tokens.raw.translate(_SHAPE_OF_BYTE)).values()
    )
    summaries = [_summarize_shape(shape.decode()) for shape in shapes.to_pylist()]
    hashes = [
        xxh3_64_intdigest(summary.encode()) for pair in summaries for summary in pair
    ]
    fine, coarse = np.array(hashes, np.uint64).reshape(-1, 2).T[:, codes]
    cue_lookup, class_hashes = _build_cue_lookup()
    cue_indices = cue_lookup.get_indexer(tokens.within(tokens.raw.lower()).hashes())
    coarse[cue_indices >= 0] = class_hashes[cue_indices[cue_indices >= 0]]

    (fine, positions), (coarse, _) = tokens.spaced(fine, CONTEXT_RADIUS), tokens.spaced(
        coarse, CONTEXT_RADIUS
    )
    context_hashes = window_hashes(
        combine_hashes(fine, coarse), 2 * CONTEXT_RADIUS + 1
    )[positions - CONTEXT_RADIUS]
    context_indices, unique_contexts = factorize(pa.array(context_hashes))
    sample_positions = np.zeros(len(unique_contexts), np.int64)
    sample_positions[context_indices] = positions
    templates = [(fine, offsets) for offsets in _FINE_FEATURES]
    templates += [(coarse, offsets) for offsets in _COARSE_FEATURES]
    features = [
        combine_hashes(
            *(values[sample_positions + offset] for offset in offsets), template_id
        )
        for template_id, (values, offsets) in enumerate(templates)
    ]
    return (
        np.column_stack([*features, np.zeros(len(sample_positions), np.uint64)]),
        context_indices,
    )
