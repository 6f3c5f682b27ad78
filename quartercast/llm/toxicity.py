"""Toxicity scoring with a convolutional classifier and per-language threshold tuning."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.llm.arrays import combine_hashes
from quartercast.llm.convolution import Network, NetworkSettings, fit_network
from quartercast.llm.frames import (
    Columns,
    binary_labels,
    select_keyed_texts,
    labelled_sample,
    map_texts,
)
from quartercast.llm.learning import sigmoid
from quartercast.llm.texts import TextBatch
from quartercast.operators.relational import salted_join
from quartercast.sources.scratch import materialize

# A word's second hash bucket comes from its prefix, a stem shared by its inflected forms.
_STEM_BYTES = 4
_THRESHOLD_STEPS = 100


def _hash_words_and_stems(texts: TextBatch) -> list[np.ndarray]:
    """Return the 32-bit hash buckets of each word and its stem, grouped by text."""
    texts = texts.lower()
    words = texts.tokens(texts.letters(also="0123456789"))
    hashes = np.column_stack(
        [words.hashes(), combine_hashes(words.prefixes(_STEM_BYTES))]
    )
    return np.split(hashes.astype(np.uint32), words.bounds[1:-1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    max_rows: int = 10_000,
    max_bytes: int = 2**24,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Network:
    """Fit on up to ``max_rows`` labelled, untruncated texts totalling at most ``max_bytes``.

    Text is the only feature. Labels other than 0 and 1 are ignored, and conflicting labels for a
    document or text resolve to 1. With no labelled rows, every text gets the same low score.
    """
    keyed_texts = select_keyed_texts(docs, id_col, text_col)
    sample = labelled_sample(
        keyed_texts, binary_labels(labels, id_col, label_col), max_rows, max_bytes
    )

    def hash_batch(texts: TextBatch) -> Columns:
        return [[buckets.tobytes() for buckets in _hash_words_and_stems(texts)]]

    features = map_texts(
        sample, "text", hash_batch, "buckets binary", ["text_hash", "label", "weight"]
    )
    table = features.toArrow().sort_by("text_hash")
    hashed_texts = [
        np.frombuffer(row.as_buffer(), np.uint32).reshape(-1, 2)
        for row in table["buckets"]
    ]
    return fit_network(
        hashed_texts, table["label"].to_numpy(), table["weight"].to_numpy(), settings
    )


def score_toxicity(
    docs: DataFrame,
    network: Network,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute each row's ``score`` from 0 to 1, pooled over its full text, without a shuffle.

    A null or empty text is scored like a text of unknown words. Duplicate rows are preserved.
    Empty input returns no rows. An output column replaces any ``keep`` column of the same name.
    """
    broadcast_network = docs.sparkSession.sparkContext.broadcast(network)

    def score_batch(texts: TextBatch) -> Columns:
        return [sigmoid(broadcast_network.value.logits(_hash_words_and_stems(texts)))]

    return map_texts(docs, text_col, score_batch, "score double", keep)


def tune_language_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    default: float = 0.3,
    min_examples: int = 5,
    label_col: str = "toxic",
) -> DataFrame:
    """Choose a ``threshold`` per language from rows with ``doc_id``, ``lang`` and ``score``.

    Searches in steps of 0.01 for the lowest cost over all of the language's labelled rows. A false
    positive costs ``default`` and a false negative ``1 - default``, so ``default`` is optimal for
    perfectly calibrated scores. Ties go to the threshold closest to ``default``. Languages with
    fewer than ``min_examples`` of either label use the default. A null ``lang`` is its own group.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    is_toxic = F.col("label") == 1
    is_clean = F.col("label") == 0
    histogram = (
        scored.select("doc_id", "lang", score_bin)
        .join(binary_labels(labels, "doc_id", label_col), "doc_id", "left")
        .groupBy("lang", "step")
        .agg(F.count_if(is_toxic).alias("toxic"), F.count_if(is_clean).alias("clean"))
    )
    cutoffs = F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    is_flagged = (F.col("step") >= F.col("cut")).cast("long")
    false_positives = F.sum(is_flagged * F.col("clean"))
    false_negatives = F.sum((1 - is_flagged) * F.col("toxic"))
    has_min_examples = F.least(F.sum("toxic"), F.sum("clean")) >= min_examples
    threshold = F.col("cut") / _THRESHOLD_STEPS
    cost = default * false_positives + (1 - default) * false_negatives
    sort_key = F.struct("cost", F.abs(threshold - default), "cut")
    best_threshold = F.min_by(
        F.when(F.col("is_enough"), threshold).otherwise(default), sort_key
    )
    return (
        histogram.withColumn("cut", cutoffs)
        .groupBy("lang", "cut")
        .agg(cost.alias("cost"), has_min_examples.alias("is_enough"))
        .groupBy("lang")
        .agg(best_threshold.alias("threshold"))
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``threshold`` and ``flagged`` to the rows passed to :func:`tune_language_thresholds`."""
    join_key = F.struct("lang").alias("key")
    keyed_rows = scored.drop("threshold", "flagged").select(
        join_key, "doc_id", F.struct("*").alias("row")
    )
    joined = salted_join(
        keyed_rows,
        materialize(thresholds.select(join_key, "threshold")),
        "key",
        ["doc_id"],
    )
    is_flagged = (F.col("row.score") >= F.col("threshold")).alias("flagged")
    return joined.select("row.*", "threshold", is_flagged)
