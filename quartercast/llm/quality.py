"""Document quality scoring with an additive model over surface statistics of the full text."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from quartercast.llm.additive import AdditiveModel, BoostingSettings, fit_additive_model
from quartercast.llm.arrays import (
    group_sums,
    to_list_array,
    reduce_groups,
    window_hashes,
)
from quartercast.llm.frames import (
    Columns,
    binary_labels,
    select_keyed_texts,
    labelled_sample,
    map_texts,
)
from quartercast.llm.learning import sigmoid
from quartercast.llm.texts import TextBatch, Tokens

_SENTENCE_PUNCTUATION = ".,;:?'\"()-"
_OTHER_PUNCTUATION = "".join(
    sorted(set(string.punctuation) - set(_SENTENCE_PUNCTUATION))
)
_TEXT_INDEX_BITS = 20


def _repetition_counts(
    tokens: Tokens, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of duplicate tokens and the count of its most frequent token."""
    text_prefixes = tokens.owners.astype(np.uint64) << np.uint64(64 - _TEXT_INDEX_BITS)
    keys = np.sort(text_prefixes | hashes >> np.uint64(_TEXT_INDEX_BITS))
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    bounds = np.searchsorted(run_starts, tokens.bounds)
    max_frequency = reduce_groups(
        np.maximum, np.diff(run_starts, append=len(keys)), bounds
    )
    return tokens.counts - np.diff(bounds), max_frequency


def text_statistics(texts: TextBatch) -> dict[str, np.ndarray]:
    """Compute vocabulary-independent features, keyed by name. All are zero for an empty text."""
    words = texts.words()
    lines = texts.tokens(~texts.among("\n\r"))
    hashes = words.within(texts.raw.lower()).hashes()
    padded, positions = words.spaced(hashes, 2)
    word_bytes = group_sums(words.sizes, words.bounds)
    is_letter = texts.letters()

    def per_byte(mask: np.ndarray) -> np.ndarray:
        return group_sums(mask, texts.bounds) / np.maximum(word_bytes, 1)

    def per_word(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(words.counts, 1)

    def per_line(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(lines.counts, 1)

    repeated_words, max_frequency = _repetition_counts(words, hashes)
    ends_sentence = np.isin(texts.data[lines.ends - 1], list(b'.?!"'))
    return {
        "log_words": np.log1p(words.counts),
        "word_length": per_word(word_bytes),
        "log_words_per_line": np.log1p(per_line(words.counts)),
        "letters": per_byte(is_letter),
        "capitals": per_byte(texts.among(string.ascii_uppercase)),
        "digits": per_byte(texts.among(string.digits)),
        "sentence_signs": per_byte(texts.among(_SENTENCE_PUNCTUATION)),
        "other_signs": per_byte(texts.among(_OTHER_PUNCTUATION)),
        "short_words": per_word(group_sums(words.sizes <= 3, words.bounds)),
        "long_words": per_word(group_sums(words.sizes > 20, words.bounds)),
        "non_words": per_word(group_sums(~is_letter[words.starts], words.bounds)),
        "stutters": per_word(group_sums(hashes == padded[positions - 1], words.bounds)),
        "repeated_words": per_word(repeated_words),
        "commonest_word": per_word(np.maximum(max_frequency - 1, 0)),
        "repeated_trigrams": per_word(
            _repetition_counts(words, window_hashes(padded, 3)[positions])[0]
        ),
        "repeated_lines": per_line(_repetition_counts(lines, lines.hashes())[0]),
        "finished_lines": per_line(group_sums(ends_sentence, lines.bounds)),
    }


FEATURES = tuple(text_statistics(TextBatch([b""])))


def _feature_matrix(texts: TextBatch) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    max_rows: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> AdditiveModel:
    """Fit a quality model on the text-only :data:`FEATURES` of up to ``max_rows`` labelled texts.

    Labels other than 0 and 1 are ignored, and 1 takes precedence if a document or text has both.
    Without labelled rows, every text scores 0.5.
    """
    keyed_df = select_keyed_texts(docs, id_col, text_col)
    sample_df = labelled_sample(
        keyed_df, binary_labels(labels, id_col, label_col), max_rows
    )

    def extract_features(texts: TextBatch) -> Columns:
        return [
            to_list_array(
                _feature_matrix(texts).ravel(),
                np.arange(len(texts) + 1) * len(FEATURES),
            )
        ]

    features_df = map_texts(
        sample_df,
        "text",
        extract_features,
        "row array<double>",
        ["text_hash", "label", "weight"],
    )
    table = features_df.toArrow().sort_by("text_hash")
    features = (
        table["row"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        features, table["label"].to_numpy(), table["weight"].to_numpy(), settings
    )


def score_quality(
    docs: DataFrame,
    model: AdditiveModel,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute a quality ``score`` between 0 and 1 from each row's full text, without a shuffle.

    A null text is scored as empty, a value on a bin edge goes to the lower bin, and duplicate rows
    are preserved. Empty input returns no rows, and a ``score`` column in ``keep`` is replaced.
    """

    def score_batch(texts: TextBatch) -> Columns:
        return [sigmoid(model.logits(_feature_matrix(texts)))]

    return map_texts(docs, text_col, score_batch, "score double", keep)
