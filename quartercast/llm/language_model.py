"""Language-model scoring with a hashed maximum-entropy model and a class-factored softmax.

A token's probability is P(class | history) x P(group | class, history) x P(token | group). The most
frequent tokens each get their own group, and the rest are grouped by suffix. The first two factors
are softmaxes over n-gram and skip-gram features of the preceding tokens' hashes and groups; the
group features generalize to unseen tokens. The third is the token's relative frequency within its
group, based on exact corpus-wide counts that are kept in a DataFrame.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with one end-of-text token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.llm.arrays import (
    sizes_to_offsets,
    combine_hashes,
    factorize,
    group_sums,
    to_list_array,
    to_struct_array,
)
from quartercast.llm.frames import (
    Batches,
    Columns,
    column,
    map_batches,
    map_texts,
    sum_arrays,
    iter_text_slices,
    to_utf8,
)
from quartercast.llm.learning import normalize_rows
from quartercast.llm.texts import WHITE_SPACE, Spans, TextBatch, Tokens
from quartercast.operators.relational import selective_salted_join
from quartercast.sources.scratch import CheckpointScope, materialize

# Additive smoothing applied to every token count, including unseen tokens.
SMOOTHING = 0.1

_TOKEN_COUNT_BUFFER_SIZE = 2**22
_TOKENS_PER_BATCH = 2**12
# Each training task emits a full gradient, so tasks are large; retrying one takes minutes.
_MAX_TOKENS_PER_TASK = 2**27
# Using an idle core only pays off if the task's input outweighs the gradient it would emit.
_MIN_TOKENS_PER_TASK = 2**20

# The features of one history are updated together, so this many Newton steps are split among them.
_STEPS_PER_HISTORY = 2.0
_PRIOR_CURVATURE = 1.0
_CURVATURE_DECAY = 0.5
_MAX_WEIGHT = 8.0


@dataclass(frozen=True)
class MaxentSettings:
    """Corpus-independent model hyperparameters. Every token is counted and used for training."""

    # Lookback offsets of the tokens in each feature: a bigram, a trigram and a skip bigram.
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    # Lookback offsets of the tokens whose groups are also used as features.
    group_features: tuple[int, ...] = (1, 2, 3)
    # Number of classes, and of groups per class. Must be even.
    width: int = 16
    # Number of gradient updates. Each document is used in exactly one.
    updates: int = 6
    # Rows per feature hash table. More rows reduce collisions but enlarge every task's gradient.
    rows: int = 2**14
    # Maximum size of the broadcast vocabulary. Counts for the remaining tokens are joined.
    listed_tokens: int = 2**19


def _tokenize(texts: TextBatch) -> Tokens:
    """Split texts into words, using each text's trailing newline as its end-of-text token."""
    texts = texts.lower_ascii()
    is_end = np.zeros(len(texts.data), bool)
    is_end[texts.bounds[1:] - 1] = True
    return texts.tokens(~texts.among(WHITE_SPACE) | is_end, is_end | np.roll(is_end, 1))


def token_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return the ``count`` of each ``token``, pre-aggregating within tasks to avoid hot keys."""

    def count_buffer(buffer: list[pa.Array]) -> Columns:
        return pa.chunked_array(buffer, pa.large_binary()).value_counts().flatten()

    def count_tokens(batches: Batches) -> Iterator[Columns]:
        buffer: list[pa.Array] = []
        for texts, _ in iter_text_slices(batches):
            buffer.append(_tokenize(texts).values())
            if sum(map(len, buffer)) >= _TOKEN_COUNT_BUFFER_SIZE:
                yield count_buffer(buffer)
                buffer = []
        yield count_buffer(buffer)

    partial = map_batches(
        docs.select(to_utf8(text_col)), count_tokens, "token binary, count long"
    )
    return partial.groupBy("token").agg(F.sum("count").alias("count"))


class Vocabulary:
    """A ranked vocabulary of the most frequent tokens that also maps any token to a group."""

    def __init__(self, top_tokens: pa.Table, num_groups: int) -> None:
        top_tokens = top_tokens.sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        tokens = Spans.of(top_tokens["token"].combine_chunks())
        self.counts = top_tokens["count"].to_numpy()
        self._ranks = pd.Index(tokens.hashes())
        suffixes = tokens.endings()
        top_k = min(num_groups // 2, len(tokens))

        # Tokens outside the top k share groups: suffix ranges with roughly equal total counts.
        order = top_k + np.argsort(suffixes[top_k:], kind="stable")
        targets = (
            np.arange(1, num_groups - top_k)
            / (num_groups - top_k)
            * self.counts[top_k:].sum()
        )
        split_indices = np.searchsorted(np.cumsum(self.counts[order]), targets)
        self._cuts = np.append(suffixes[order], np.uint64(0))[split_indices]

        # Assign group IDs in suffix order so that each class holds tokens with similar suffixes.
        sort_keys = np.concatenate(
            [suffixes[:top_k], np.zeros(1, np.uint64), self._cuts]
        )
        group_ids = np.argsort(np.argsort(sort_keys, kind="stable")).astype(np.int32)
        self._shared = group_ids[top_k:]
        self._groups = np.concatenate(
            [group_ids[:top_k], self._by_ending(suffixes[top_k:]), [0]]
        )

    def _by_ending(self, suffixes: np.ndarray) -> np.ndarray:
        return self._shared[np.searchsorted(self._cuts, suffixes, "right")]

    def look_up(self, tokens: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's rank, or -1 if it is out of vocabulary (OOV), and its group."""
        ranks = self._ranks.get_indexer(tokens.hashes())
        groups = self._groups[ranks]
        oov_indices = np.flatnonzero(ranks < 0)
        groups[oov_indices] = self._by_ending(tokens[oov_indices].endings())
        return ranks, groups


class GroupPredictor:
    """The class and group softmaxes. With zero weights they predict relative group frequencies."""

    def __init__(
        self, vocab: Vocabulary, masses: np.ndarray, settings: MaxentSettings
    ) -> None:
        self.lexicon, self.masses = vocab, masses
        self._settings = settings
        self._width = settings.width
        # Each history has one row for the class softmax, then one per class for its group softmax.
        sizes = [settings.rows + self._width] * len(settings.features)
        sizes += [(masses.size + 1) * (self._width + 1)] * len(settings.group_features)
        self._tables = sizes_to_offsets(sizes)[:-1, None]
        self.weights = np.zeros((sum(sizes), self._width), np.float32)
        masses_by_class = masses.reshape(self._width, self._width)
        priors = normalize_rows(
            np.vstack([masses_by_class.sum(axis=1), masses_by_class])
        )
        self._biases = np.log(priors).astype(np.float32)

    def _decisions(
        self, tokens: Tokens, groups: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the token slice, weight rows, probabilities and targets per batch and softmax."""
        features = self._settings.features
        group_features = self._settings.group_features
        max_lag = max([*map(max, features), *group_features])
        padded_hashes, positions = tokens.spaced(tokens.hashes(), max_lag)
        padded_groups, _ = tokens.spaced(groups, max_lag, self.masses.size)
        classes, members = np.divmod(groups, self._width)

        def hash_feature(feature: tuple[int, ...], indices: np.ndarray) -> np.ndarray:
            key = combine_hashes(*(padded_hashes[indices - lag] for lag in feature))
            return (key >> np.uint64(32)).view(np.int64) * self._settings.rows >> 32

        for start in range(0, len(tokens), _TOKENS_PER_BATCH):
            batch = slice(start, start + _TOKENS_PER_BATCH)
            keys = [hash_feature(feature, positions[batch]) for feature in features]
            keys += [
                padded_groups[positions[batch] - lag] * (self._width + 1)
                for lag in group_features
            ]
            history_rows = self._tables + np.stack(keys)
            for softmax_id, targets in (0, classes[batch]), (
                1 + classes[batch],
                members[batch],
            ):
                rows = history_rows + softmax_id
                logits = self._biases.take(
                    np.broadcast_to(softmax_id, len(targets)), axis=0
                )
                for feature_rows in rows:
                    logits += self.weights.take(feature_rows, axis=0)
                yield batch, rows, normalize_rows(np.exp(logits, out=logits)), targets

    def log10_probabilities(self, tokens: Tokens, groups: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability minus the log10 of its smoothed count."""
        probabilities = 1 / self.masses[groups]
        for batch, _, predicted, targets in self._decisions(tokens, groups):
            probabilities[batch] *= predicted[np.arange(len(targets)), targets]
        return np.log10(probabilities)

    def add_feature_counts(self, counts: np.ndarray, texts: TextBatch) -> None:
        """Accumulate observed and expected counts per weight. Their difference is the gradient."""
        tokens = _tokenize(texts)
        _, groups = self.lexicon.look_up(tokens)
        # Pack two floats into one complex number to halve the scattered writes. Processing one pair
        # at a time keeps the writes within the CPU cache.
        observed = np.zeros(self.weights.size, np.float32)
        expected = np.zeros((self._width // 2, len(self.weights)), np.complex64)
        for _, rows, predicted, targets in self._decisions(tokens, groups):
            np.add.at(observed, (rows * self._width + targets).ravel(), np.float32(1))
            for sums, pair in zip(expected, predicted.view(np.complex64).T.copy()):
                for feature_rows in rows:
                    np.add.at(sums, feature_rows, pair)
        counts[0] += observed.reshape(self.weights.shape)
        counts.view(np.complex64)[1] += expected.T

    def update(self, counts: np.ndarray, curvature: np.ndarray) -> None:
        """Take a gradient step, scaled per weight by a running estimate of its ``curvature``."""
        observed, expected = counts
        curvature *= _CURVATURE_DECAY
        curvature += (observed + expected) / 2
        damping = min(1.0, _STEPS_PER_HISTORY / len(self._tables))
        self.weights += damping * (observed - expected) / (curvature + _PRIOR_CURVATURE)
        np.clip(self.weights, -_MAX_WEIGHT, _MAX_WEIGHT, out=self.weights)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the full token count table, its totals, and a predictor of bounded size."""

    counts: DataFrame
    total: int
    distinct: int
    least_listed_count: int
    predictor: GroupPredictor

    def score(
        self, docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` per row.

        ``score`` is the model's log10 probability of the full text, regardless of length.
        ``base_score`` is the equivalent under the smoothed unigram counts alone. A null or empty
        text is scored as a single end-of-text token, and duplicate rows are scored independently.
        Empty input produces empty output. Result columns replace ``keep`` columns of the same name.
        """
        result_cols = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
        passthrough_cols = [name for name in keep if name.lower() not in result_cols]
        aliases = [f"kept_{i}" for i in range(len(passthrough_cols))]
        df = docs.select(column(text_col), *map(column, passthrough_cols)).toDF(
            "text", *aliases
        )
        partials = materialize(
            self._score_listed(df, aliases).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        joined = partials.drop("unlisted").join(
            self._score_unlisted(partials), "row", "left"
        )
        log_counts = F.col("log_counts") + F.coalesce("more_log_counts", F.lit(0.0))
        smoothed_total = self.total + SMOOTHING * (self.distinct + 1)
        return joined.select(
            *aliases,
            "n_tokens",
            F.col("n_listed") + F.coalesce("more_known", F.lit(0)),
            F.lit(self.total).cast("long"),
            log_counts - F.col("n_tokens") * math.log10(smoothed_total),
            log_counts + F.col("log_context"),
        ).toDF(*passthrough_cols, *result_cols)

    def _score_listed(self, docs: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Compute partial scores without a join, treating OOV (``unlisted``) tokens as unseen."""
        broadcast_predictor = docs.sparkSession.sparkContext.broadcast(self.predictor)

        def score_batch(texts: TextBatch) -> Columns:
            predictor = broadcast_predictor.value
            tokens = _tokenize(texts)
            ranks, groups = predictor.lexicon.look_up(tokens)
            in_vocab = ranks >= 0
            counts = np.zeros(len(tokens))
            counts[in_vocab] = predictor.lexicon.counts[ranks[in_vocab]]
            return (
                tokens.counts,
                group_sums(in_vocab, tokens.bounds),
                group_sums(np.log10(counts + SMOOTHING), tokens.bounds),
                group_sums(
                    predictor.log10_probabilities(tokens, groups), tokens.bounds
                ),
                _term_frequencies(tokens[~in_vocab]),
            )

        schema = (
            "n_tokens long, n_listed long, log_counts double, log_context double,"
            " unlisted array<struct<token: binary, times: long>>"
        )
        return map_texts(docs, "text", score_batch, schema, keep)

    def _score_unlisted(self, partials: DataFrame) -> DataFrame:
        """Compute each row's score correction from the exact counts of its OOV tokens.

        Join skew is limited because each token appears once per row and all frequent training
        tokens are in the vocabulary. Tokens that are frequent only in the scored rows are salted.
        """
        rare = self.counts.where(F.col("count") < self.least_listed_count)
        correction = F.col("times") * F.log10(1 + F.col("count") / SMOOTHING)
        return (
            selective_salted_join(
                partials.select("row", F.inline("unlisted")), rare, "token", ["row"]
            )
            .groupBy("row")
            .agg(
                F.sum("times").alias("more_known"),
                F.sum(correction).alias("more_log_counts"),
            )
        )


def _term_frequencies(tokens: Tokens) -> pa.ListArray:
    """Return each text's distinct tokens and their frequencies."""
    codes, uniques = factorize(tokens.values())
    keys, counts = np.unique(tokens.owners << 32 | codes, return_counts=True)
    offsets = np.searchsorted(keys >> 32, np.arange(len(tokens.bounds)))
    return to_list_array(
        to_struct_array(token=uniques.take(keys & 0xFFFFFFFF), times=counts), offsets
    )


def fit(
    docs: DataFrame,
    settings: MaxentSettings = MaxentSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Count tokens and train on every row of ``docs``. Empty input produces an untrained model.

    Documents are assigned to mini-batches by ID hash, one batch per update. Within an update, every
    task computes its gradient with the same weights, so the model is independent of partitioning
    up to floating-point rounding.
    """
    if settings.width % 2:
        raise ValueError("the width must be even")
    counts = materialize(token_counts(docs, text_col))
    # Safe to collect: there are fewer than sqrt(2 * total tokens) distinct count values.
    histogram = counts.groupBy("count").agg(F.count("*").alias("tokens")).toArrow()
    freqs, num_types = (
        values.to_numpy() for values in histogram.sort_by([("count", "descending")])
    )
    min_count = (
        int(freqs[np.cumsum(num_types) > settings.listed_tokens].max(initial=0)) + 1
    )
    vocab = Vocabulary(
        counts.where(F.col("count") >= min_count).toArrow(), settings.width**2
    )
    predictor = GroupPredictor(
        vocab, _smoothed_group_counts(counts, vocab, settings.width**2), settings
    )

    curvature = np.zeros_like(predictor.weights)
    batch_id = F.pmod(F.xxhash64(column(id_col)), F.lit(settings.updates))
    total_tokens = int(freqs @ num_types)
    cores = docs.sparkSession.sparkContext.defaultParallelism
    batch_size = total_tokens // max(settings.updates, 1)
    num_tasks = max(
        1,
        min(cores, batch_size // _MIN_TOKENS_PER_TASK),
        batch_size // _MAX_TOKENS_PER_TASK,
    )
    with CheckpointScope() as checkpoints:
        # Partition by mini-batch so that the texts are scanned only once across all updates.
        batched = checkpoints.write(
            docs.select(to_utf8(text_col).alias("text"), batch_id.alias("turn")), "turn"
        )
        for step in range(settings.updates):
            texts = (
                batched.where(F.col("turn") == step).select("text").coalesce(num_tasks)
            )
            predictor.update(_aggregate_feature_counts(texts, predictor), curvature)
    return LanguageModel(
        counts, total_tokens, int(num_types.sum()), min_count, predictor
    )


def _smoothed_group_counts(
    counts: DataFrame, vocab: Vocabulary, num_groups: int
) -> np.ndarray:
    """Sum the smoothed token counts by group, including one unseen token per group."""
    broadcast_vocab = counts.sparkSession.sparkContext.broadcast(vocab)

    def accumulate(masses: np.ndarray, batches: Batches) -> None:
        for batch in batches:
            _, groups = broadcast_vocab.value.look_up(Spans.of(batch["token"]))
            masses += np.bincount(
                groups, batch["count"].to_numpy() + SMOOTHING, num_groups
            )

    masses = sum_arrays(counts, accumulate, (num_groups,))
    broadcast_vocab.destroy()
    return masses + SMOOTHING


def _aggregate_feature_counts(
    texts: DataFrame, predictor: GroupPredictor
) -> np.ndarray:
    broadcast_predictor = texts.sparkSession.sparkContext.broadcast(predictor)

    def accumulate(counts: np.ndarray, batches: Batches) -> None:
        for batch, _ in iter_text_slices(batches):
            broadcast_predictor.value.add_feature_counts(counts, batch)

    counts = sum_arrays(texts, accumulate, (2, *predictor.weights.shape), np.float32)
    broadcast_predictor.destroy()
    return counts
