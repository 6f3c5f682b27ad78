"""PII detection and redaction using regexes and a conditional random field (CRF) over word shapes.

The regexes match well-formed e-mail addresses, IP addresses, card numbers and international phone
numbers. The tagger adds PII that requires context: numbers that run together or have no country
code, spelled-out addresses, names, streets, account numbers, credentials and dates of birth.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.llm.arrays import reduce_groups
from quartercast.llm.chain_field import OUTSIDE, LinearChainCRF, fit_crf
from quartercast.llm.frames import Columns, map_texts
from quartercast.llm.pii_patterns import (
    PATTERN_KINDS,
    Span,
    is_card,
    is_ip,
    is_phone,
    find_pattern_spans,
)
from quartercast.llm.texts import TextBatch, Tokens
from quartercast.llm.word_shapes import extract_shape_features, tokenize_for_shapes

PII_KINDS = (
    *PATTERN_KINDS,
    "name",
    "address",
    "national_id",
    "account",
    "secret",
    "birth_date",
)

# Word shapes alone can't rule out false positives, so these kinds must also pass validation.
_VALIDATORS = {
    "email": re.compile(r"(?i)\w.*?(@|\bat\b).*?\w(\.|\W+dot\W+)\w").match,
    "card": is_card,
    "ip": lambda text: ":" in text or is_ip(text),
    "phone": partial(is_phone, fewest_digits=7),
}

# A secret may contain any symbol, so extend it to the next space or quote, minus end punctuation.
_SECRET_SUFFIX_PATTERN = re.compile(r"""(?:[^\s"'`<>]*[^\s"'`<>.,;:)\]}])?""")


def _code_point_offsets(
    texts: TextBatch, tokens: Tokens
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start and end offsets within its text, in code points."""
    continuation_bytes = np.flatnonzero(~texts.character_starts())

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    text_starts = to_char_offsets(texts.bounds)[tokens.owners]
    return (
        to_char_offsets(tokens.starts) - text_starts,
        to_char_offsets(tokens.ends) - text_starts,
    )


@dataclass(frozen=True)
class PiiTagger:
    """A fitted CRF with BIO labels: for kind k, 2k + 1 begins a span and 2k + 2 continues it."""

    field: LinearChainCRF

    def tag(self, texts: TextBatch) -> list[list[Span]]:
        """Decode each text's most likely label sequence into spans."""
        tokens = tokenize_for_shapes(texts)
        labels = self.field.decode(*extract_shape_features(tokens), tokens.bounds)
        indices = np.flatnonzero(labels != OUTSIDE)
        tagged = tokens[indices]
        spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
        columns = (
            indices,
            labels[indices],
            tagged.owners,
            *_code_point_offsets(texts, tagged),
        )
        for token_index, label, text_index, start, end in zip(
            *(values.tolist() for values in columns)
        ):
            kind = PII_KINDS[(label - 1) // 2]
            spans = spans_by_text[text_index]
            if (
                label % 2 == 0
                and spans
                and labels[token_index - 1] in (label - 1, label)
            ):
                start = spans.pop().start
            spans.append(Span(kind, start, end))
        return spans_by_text

    def find(self, texts: TextBatch) -> list[dict[Span, bool]]:
        """Map each text's spans, sorted by kind and start, to whether a regex matched them."""
        may_match = reduce_groups(
            np.logical_or, texts.among("0123456789@"), texts.bounds
        )
        spans_by_text = []
        for raw, tagged_spans, needs_scan in zip(
            texts.values, self.tag(texts), may_match
        ):
            text = raw.decode() if tagged_spans or needs_scan else ""
            spans = dict.fromkeys(find_pattern_spans(text), True)
            covered = bytearray(len(text))
            for _, start, end in spans:
                covered[start:end] = b"\1" * (end - start)
            secret_end = 0
            for kind, start, end in tagged_spans:
                if end <= secret_end:
                    continue
                if kind == "secret":
                    end = secret_end = _SECRET_SUFFIX_PATTERN.match(text, end).end()
                if not all(covered[start:end]) and _VALIDATORS.get(kind, bool)(
                    text[start:end]
                ):
                    spans[Span(kind, start, end)] = False
            sorted_spans = sorted(
                spans, key=lambda span: (PII_KINDS.index(span.kind), span)
            )
            spans_by_text.append({span: spans[span] for span in sorted_spans})
        return spans_by_text


def fit_tagger(
    labelled_df: DataFrame, max_rows: int = 5000, max_chars: int = 2000
) -> PiiTagger:
    """Fit a tagger on a table of ``text`` and ``spans`` (kind, start, end); see ``pii_examples``.

    Up to ``max_rows`` texts of at most ``max_chars`` characters are sampled by hash. Null texts,
    null spans and spans of unknown kinds are ignored. With no rows, the tagger finds nothing.
    """
    eligible_df = labelled_df.select("text", "spans").filter(
        F.length("text") <= max_chars
    )
    rows = eligible_df.orderBy(F.xxhash64("text", "spans")).limit(max_rows).collect()
    return _fit(
        TextBatch(row.text.encode() for row in rows), [row.spans or [] for row in rows]
    )


def _fit(texts: TextBatch, spans_by_text: Sequence[Sequence[Span]]) -> PiiTagger:
    tokens = tokenize_for_shapes(texts)
    starts, ends = _code_point_offsets(texts, tokens)
    labels = np.full(len(tokens), OUTSIDE)
    for first, last, spans in zip(tokens.bounds, tokens.bounds[1:], spans_by_text):
        for span in spans:
            if span and None not in span and span.kind in PII_KINDS:
                overlaps = (ends[first:last] > span.start) & (
                    starts[first:last] < span.end
                )
                indices = first + np.flatnonzero(overlaps)
                labels[indices] = 2 * PII_KINDS.index(span.kind) + 2
                labels[indices[:1]] -= 1
    n_labels = 2 * len(PII_KINDS) + 1
    return PiiTagger(
        fit_crf(*extract_shape_features(tokens), tokens.bounds, labels, n_labels)
    )


def detect_pii(
    docs: DataFrame,
    tagger: PiiTagger,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's PII ``spans``, with ``kind``, ``start``, ``end`` and a ``by_pattern`` flag.

    Offsets are in code points and the end is exclusive. Spans are ordered by :data:`PII_KINDS` and
    then by start. All regex spans are kept, and tagger spans are added unless fully covered by
    them. Full texts are scanned without a shuffle. A null or empty text has no spans, and duplicate
    rows are preserved. Empty input returns no rows, and a ``spans`` column in ``keep`` is replaced.
    """

    def detect_batch(texts: TextBatch) -> Columns:
        return [
            [
                [(*span, by_pattern) for span, by_pattern in spans.items()]
                for spans in tagger.find(texts)
            ]
        ]

    schema = (
        "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    )
    return map_texts(docs, text_col, detect_batch, schema, keep)


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    segments, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            segments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])


def redact(
    docs: DataFrame,
    tagger: PiiTagger,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``text`` with each :func:`detect_pii` span replaced by a placeholder like ``[EMAIL]``.

    Overlapping spans merge into one placeholder with the first span's kind. A null text stays null,
    and a text without spans is unchanged.
    """

    def redact_batch(texts: TextBatch) -> Columns:
        pairs = zip(texts.values, tagger.find(texts))
        return [
            [
                _redact_spans(raw.decode(), list(spans)) if spans else raw
                for raw, spans in pairs
            ]
        ]

    return map_texts(docs, text_col, redact_batch, "text string", keep)
