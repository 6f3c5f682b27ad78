"""A linear-chain conditional random field (CRF) over hashed features.

Label 0 means "outside". Every sequence is implicitly padded with an outside token at both ends.
Sequences are concatenated and delimited by offsets, and each timestep is vectorised across them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from quartercast.llm.learning import minimize

OUTSIDE = 0

_ITERATIONS = 35
_FEATURE_PENALTY = 0.02
# Regularise transitions strongly, so most tokens can be labelled outside from emissions alone.
_TRANSITION_PENALTY = 0.5
# Training margin for outside tokens over every other label, to reduce false positives.
_OUTSIDE_MARGIN = 3.0


def _indices_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Group token indices by timestep: all first tokens, then all second tokens, and so on."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    starts = offsets[order]
    return [starts[:count] + step for step, count in enumerate(active_counts.tolist())]


def _last_token_indices(offsets: np.ndarray) -> np.ndarray:
    return offsets[1:][np.diff(offsets) > 0] - 1


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring labels for every sequence. Ties go to the lower label."""
    steps = _indices_by_timestep(offsets)
    scores = emissions + transitions[OUTSIDE]
    backpointers = np.zeros(emissions.shape, np.int16)
    for idx in steps[1:]:
        candidates = scores[idx - 1, None, :] + transitions.T
        backpointers[idx] = candidates.argmax(axis=2)
        scores[idx] = candidates.max(axis=2) + emissions[idx]
    labels = np.zeros(len(emissions), np.int64)
    last_idx = _last_token_indices(offsets)
    labels[last_idx] = (scores[last_idx] + transitions[:, OUTSIDE]).argmax(axis=1)
    for idx in reversed(steps[1:]):
        labels[idx - 1] = backpointers[idx, labels[idx]]
    return labels


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log partition function, per-token marginals and expected transition counts."""
    steps = _indices_by_timestep(offsets)
    last_idx = _last_token_indices(offsets)
    row_max = emissions.max(axis=1, keepdims=True)
    exp_emit = np.exp(emissions - row_max)
    exp_trans = np.exp(transitions)
    forward = np.empty_like(exp_emit)
    scales = np.empty_like(row_max)
    for step, idx in enumerate(steps):
        unscaled = (
            forward[idx - 1] @ exp_trans if step else exp_trans[OUTSIDE]
        ) * exp_emit[idx]
        scales[idx] = unscaled.sum(axis=1, keepdims=True)
        forward[idx] = unscaled / scales[idx]
    end_scales = forward[last_idx] @ exp_trans[:, [OUTSIDE]]
    backward = np.empty_like(exp_emit)
    counts = np.zeros_like(exp_trans)
    backward[last_idx] = exp_trans[:, OUTSIDE] / end_scales
    for idx in reversed(steps[1:]):
        message = backward[idx] * exp_emit[idx] / scales[idx]
        backward[idx - 1] = message @ exp_trans.T
        counts += exp_trans * (forward[idx - 1].T @ message)
    marginals = forward * backward
    counts[OUTSIDE] += marginals[steps[0]].sum(axis=0)
    counts[:, OUTSIDE] += marginals[last_idx].sum(axis=0)
    return (
        float(np.log(scales).sum() + row_max.sum() + np.log(end_scales).sum()),
        marginals,
        counts,
    )


@dataclass(frozen=True)
class LinearChainCRF:
    """Transition scores and feature-by-label weights. The last weight row is for unseen features."""

    features: pd.Index
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the label scores for each context, given one row of hashed features per context."""
        return sum(
            self.weights[self.features.get_indexer(hashes)] for hashes in features.T
        )

    def decode(
        self, features: np.ndarray, contexts: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Predict token labels. ``contexts`` maps each token to its row of ``features``.

        If a token's "outside" score leads by more than any two transitions could offset, labelling
        it outside improves every path. Such tokens are pruned up front, and Viterbi runs on the
        short spans between them. The result is the same as decoding the full sequences.
        """
        emissions = self.emissions(features)
        trans = self.transitions
        max_gain = (trans - trans[:, [OUTSIDE]]).max(axis=0) + (
            trans - trans[OUTSIDE]
        ).max(axis=1)
        is_candidate = (emissions + max_gain > emissions[:, [OUTSIDE]]).any(axis=1)
        candidates = np.flatnonzero(is_candidate[contexts])
        is_span_start = (np.diff(candidates, prepend=-2) > 1) | np.isin(
            candidates, offsets
        )
        span_offsets = np.append(np.flatnonzero(is_span_start), len(candidates))
        labels = np.full(len(contexts), OUTSIDE)
        labels[candidates] = viterbi(
            emissions[contexts[candidates]], trans, span_offsets
        )
        return labels


def fit_crf(
    features: np.ndarray,
    contexts: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    n_labels: int,
) -> LinearChainCRF:
    """Maximise the L2-penalised likelihood of ``labels``. See ``decode`` for the other arguments."""
    vocabulary, feature_ids = np.unique(features.T, return_inverse=True)
    shape = len(vocabulary) + 1 + n_labels, n_labels
    penalties = np.full(shape, _FEATURE_PENALTY)
    penalties[-n_labels:] = _TRANSITION_PENALTY
    prev_labels = np.roll(labels, 1)
    prev_labels[offsets[offsets < len(labels)]] = OUTSIDE
    observed_trans = np.zeros((n_labels, n_labels))
    np.add.at(observed_trans, (prev_labels, labels), 1)
    np.add.at(observed_trans, (labels[_last_token_indices(offsets)], OUTSIDE), 1)
    false_positive_mask = np.outer(labels == OUTSIDE, np.arange(n_labels) != OUTSIDE)
    margins = np.float32(_OUTSIDE_MARGIN) * false_positive_mask
    gold_idx = np.arange(len(labels)), labels
    flat_context_idx = (contexts[:, None] * n_labels + np.arange(n_labels)).ravel()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params.reshape(shape).astype(np.float32)
        trans = weights[-n_labels:]
        emissions = sum(weights.take(ids, axis=0) for ids in feature_ids).take(
            contexts, axis=0
        )
        log_z, errors, expected_trans = forward_backward(
            emissions + margins, trans, offsets
        )
        errors[gold_idx] -= 1
        context_grad = np.bincount(
            flat_context_idx, errors.ravel(), len(features) * n_labels
        )
        gradient = penalties * weights
        loss = log_z - emissions[gold_idx].sum() - (trans * observed_trans).sum()
        loss += (gradient * weights).sum() / 2
        gradient[-n_labels:] += expected_trans - observed_trans
        for ids in feature_ids:
            flat_idx = (ids[:, None] * n_labels + np.arange(n_labels)).ravel()
            np.add.at(gradient.reshape(-1), flat_idx, context_grad)
        return loss, gradient.ravel()

    frequencies = np.bincount(feature_ids[:, contexts].ravel(), minlength=shape[0])
    frequencies[-n_labels:] = np.bincount(labels, minlength=n_labels)
    curvatures = np.repeat(np.sqrt(1 + frequencies), n_labels)
    params = (
        minimize(objective, curvatures, _ITERATIONS) if len(labels) else 0 * curvatures
    )
    weights = params.reshape(shape).astype(np.float32)
    return LinearChainCRF(
        pd.Index(vocabulary), weights[:-n_labels], weights[-n_labels:]
    )
