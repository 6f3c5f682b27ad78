"""A convolutional text classifier: hashed embeddings, filters of several widths and max pooling.

It follows Kim, "Convolutional neural networks for sentence classification", EMNLP 2014. A word's
embedding is the sum of its hash buckets' embeddings. Only buckets seen in training are stored; the
rest are zero, so the hash space can be large enough to avoid collisions between neutral and
predictive words.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from quartercast.llm.arrays import sizes_to_offsets, window_hashes
from quartercast.llm.learning import prior_log_odds, sigmoid

_POSITIONS_AT_ONCE = 2**13
_ADAM_DECAYS = 0.9, 0.999
# Initial log-odds contribution of a channel activated by a predictive word.
_LANE_WEIGHT = 3


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters."""

    dimensions: int = 16
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    # Minimum number of optimiser steps. Training always runs whole epochs.
    steps: int = 200
    batch_size: int = 32
    learning_rate: float = 0.01
    # Minimum document frequency for a bucket to get an embedding.
    min_texts: int = 2
    seed: int = 0


class Network:
    """A CNN that scores texts given as arrays with one row of hash buckets per word."""

    def __init__(
        self, buckets: np.ndarray, bucket_scores: np.ndarray, settings: NetworkSettings
    ) -> None:
        """Initialise randomly, except for two dimensions per bucket set to ``bucket_scores``.

        One filter of each width reads the first dimension. Max pooling passes gradients to only a
        few words per text, so without this warm start the model would overfit before finding the
        predictive words. The second is one of several channels, each with its own filter. A single
        maximum can't distinguish one isolated word from many distinct ones, but the sum of the
        per-channel maxima can.
        """
        rng = np.random.default_rng(settings.seed)
        self._widths = settings.widths
        dim = settings.dimensions
        per_width = settings.filters_per_width

        def random_normal(scale: float, *shape: int) -> np.ndarray:
            return scale * rng.standard_normal(shape, np.float32)

        self._buckets = pd.Index(buckets)
        self.embeddings = random_normal(0.02, len(buckets) + 1, dim)
        self.embeddings[:-1, 0], self.embeddings[-1] = bucket_scores, 0
        # Filters are padded to the maximum width; the mask keeps the padding at 0.
        filter_widths = np.repeat(self._widths, per_width)
        self._mask = (np.arange(max(self._widths))[:, None] < filter_widths)[:, :, None]
        self.filters = (
            random_normal(0.1, max(self._widths), len(filter_widths), dim) * self._mask
        )
        self.filters[0, ::per_width, 0] = 1
        self.filter_biases = np.zeros(len(filter_widths), np.float32)
        self.output = random_normal(0.1, len(filter_widths))
        channels = (
            np.arange(min(dim, per_width))[1:]
            if min(dim, per_width) > 1
            else np.zeros(1, int)
        )
        self.embeddings[np.arange(len(buckets)), channels[buckets % len(channels)]] = (
            bucket_scores
        )
        self.filters[0, channels, channels] = 1
        self.output[::per_width], self.output[channels] = 0, _LANE_WEIGHT
        self.bias = np.zeros(1, np.float32)

    def encode(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding indices of all words, and each text's offsets into them.

        Texts are padded on both sides so that no filter spans two texts.
        """
        pad = max(self._widths)
        lengths = np.array([len(text) for text in texts])
        words = np.concatenate(texts)
        offsets = sizes_to_offsets(lengths + pad)
        input_ids = np.full((words.shape[1], offsets[-1] + pad), -1)
        idx = np.arange(len(words)) + np.repeat(
            np.arange(1, len(texts) + 1) * pad - 1, lengths
        )
        for row, buckets in zip(input_ids, words.T):
            row[idx] = self._buckets.get_indexer(buckets)
        return input_ids, offsets

    def _convolve(self, input_ids: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Compute every filter's response at the positions from ``start`` to ``stop``."""
        chunk_ids = input_ids[:, start : stop + len(self.filters)]
        count = stop - start
        vectors = self.embeddings.take(chunk_ids, axis=0).sum(axis=0)
        return sum(
            taps @ vectors[i : i + count].T for i, taps in enumerate(self.filters)
        )

    def _pool(
        self, input_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled ReLU activation and its position for each text and filter."""
        maxima = np.full((len(offsets) - 1, len(self.output)), -np.inf, np.float32)
        positions = np.zeros(maxima.shape, np.int64)
        filter_ids = np.arange(len(self.output))
        for start in range(0, offsets[-1], _POSITIONS_AT_ONCE):
            stop = min(start + _POSITIONS_AT_ONCE, offsets[-1])
            responses = self._convolve(input_ids, start, stop)
            for i in range(
                offsets.searchsorted(start, "right") - 1, offsets.searchsorted(stop)
            ):
                first = max(offsets[i] - start, 0)
                max_idx = first + responses[:, first : offsets[i + 1] - start].argmax(
                    axis=1
                )
                is_new_max = responses[filter_ids, max_idx] > maxima[i]
                maxima[i, is_new_max] = responses[filter_ids, max_idx][is_new_max]
                positions[i, is_new_max] = start + max_idx[is_new_max]
        return np.maximum(maxima + self.filter_biases, 0), positions

    def logits(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log odds of label 1 for each text."""
        pooled, _ = self._pool(*self.encode(texts))
        return pooled.astype(np.float64) @ self.output + self.bias

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Backpropagate the mean log loss.

        Return the gradients of :attr:`dense`, the embedding indices used, and their gradients.
        """
        input_ids, offsets = self.encode(texts)
        pooled, positions = self._pool(input_ids, offsets)
        errors = (
            (sigmoid(pooled @ self.output + self.bias) - labels) / len(labels)
        ).astype("f4")
        d_max = np.outer(errors, self.output) * (pooled > 0)
        window_ids = input_ids[
            :, positions + np.arange(len(self.filters))[:, None, None]
        ]
        d_filters = np.einsum(
            "tf,otfd->ofd", d_max, self.embeddings[window_ids].sum(axis=0)
        )
        d_words = np.einsum("tf,ofd->otfd", d_max, self.filters)
        known = window_ids >= 0
        used_ids, inverse = np.unique(window_ids[known], return_inverse=True)
        d_emb = np.zeros((len(used_ids), self.embeddings.shape[1]), np.float32)
        np.add.at(
            d_emb,
            inverse,
            np.broadcast_to(d_words, (len(input_ids), *d_words.shape))[known],
        )
        d_dense = [
            d_filters * self._mask,
            d_max.sum(axis=0),
            errors @ pooled,
            errors.sum()[None],
        ]
        return d_dense, used_ids, d_emb

    @property
    def dense(self) -> list[np.ndarray]:
        """The parameters with dense gradients, i.e. all except the embeddings."""
        return [self.filters, self.filter_biases, self.output, self.bias]


def _bucket_context_counts(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's buckets and each one's log-scaled count of distinct preceding words."""
    prev_words = np.roll(text[:, :1], 1).astype(np.uint64)
    pairs = np.sort(text.astype(np.uint64) << np.uint64(32) | prev_words, axis=None)
    distinct = pairs[np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]]
    buckets, counts = np.unique(
        (distinct >> np.uint64(32)).astype(np.uint32), return_counts=True
    )
    return buckets, np.log2(1 + counts, dtype=np.float32)


def _score_buckets(
    texts: Sequence[np.ndarray], labels: np.ndarray, min_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets to embed, with a 0-to-1 score of how specific each is to label 1.

    The score is the bucket's purity weighted by its significance, corrected for multiple testing.
    Near-duplicate texts are deduplicated by trigram MinHash; otherwise all their words would look
    predictive.
    """
    deduped = {}
    for i, (text, label) in enumerate(zip(texts, labels)):
        trigrams = window_hashes(text[:, 0], 3)
        deduped[label, trigrams.min() if len(trigrams) > 20 else i] = (
            _bucket_context_counts(text)
        )
    all_buckets = np.concatenate(
        [np.zeros(0, np.uint32), *(ids for ids, _ in deduped.values())]
    )
    buckets, doc_freq = np.unique(all_buckets, return_counts=True)
    label_counts = np.zeros((2, len(buckets)))
    for (label, _), (ids, counts) in deduped.items():
        label_counts[label, np.searchsorted(buckets, ids)] += counts
    prior = (label_counts[1].sum() + 0.5) / (label_counts.sum() + 1)
    buckets = buckets[doc_freq >= min_texts]
    label_counts = label_counts[:, doc_freq >= min_texts]
    total = label_counts.sum(axis=0)
    positive = label_counts[1]
    rate = np.clip(positive / total, prior, 1 - 1e-9)
    log_ratio = positive * np.log(rate / prior) + label_counts[0] * np.log(
        (1 - rate) / (1 - prior)
    )
    purity = (rate - prior) / (1 - prior)
    return buckets, purity**4 * sigmoid(log_ratio - np.log(1 + len(buckets) / 10))


def _make_minibatches(count: int, settings: NetworkSettings) -> list[np.ndarray]:
    """Return the text indices for each step. Every epoch is reshuffled and split evenly."""
    rng = np.random.default_rng(settings.seed)
    batches = []
    while count and len(batches) < settings.steps:
        batches += np.array_split(
            rng.permutation(count), math.ceil(count / settings.batch_size)
        )
    return batches


def fit_network(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    weights: np.ndarray,
    settings: NetworkSettings,
) -> Network:
    """Train with Adam on the dense parameters and sparse SGD on the embeddings.

    ``weights`` are sample weights: the number of texts each example represents. They only adjust
    the bias after training, so that the scores are calibrated to the true class distribution.
    """
    network = Network(*_score_buckets(texts, labels, settings.min_texts), settings)
    sample_log_odds = prior_log_odds(labels, np.ones(len(labels)))
    network.bias += sample_log_odds - 3
    batches = _make_minibatches(len(texts), settings)
    adam_state = [np.zeros((2, *param.shape), np.float32) for param in network.dense]
    for step, batch in enumerate(batches, 1):
        d_dense, used_ids, d_emb = network.gradients(
            [texts[i] for i in batch], labels[batch]
        )
        lr = settings.learning_rate * min(1, 2 * (1 - step / (len(batches) + 1)))
        network.embeddings[used_ids] -= 10 * lr * d_emb
        for param, gradient, moments in zip(network.dense, d_dense, adam_state):
            for moment, decay, power in zip(moments, _ADAM_DECAYS, (1, 2)):
                moment += (1 - decay) / (1 - decay**step) * (gradient**power - moment)
            param -= lr * moments[0] / (np.sqrt(moments[1]) + 1e-4)
    network.bias += prior_log_odds(labels, weights) - sample_log_odds
    return network
