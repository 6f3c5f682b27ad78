"""Extracts the main text of web pages with a conditional random field (CRF) over each DOM tree.

Each node is labelled boilerplate, content or mixed (containing both). Node features determine the
unary potentials, and all parent-child edges share one table of pairwise potentials. Upward and
downward sum-product passes compute each text block's probability of being content. This context
keeps a one-word paragraph inside an article, and drops a long comment inside a comment thread.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.llm.frames import Columns, map_texts
from quartercast.llm.learning import minimize, normalize_rows
from quartercast.llm.page_trees import Forest
from quartercast.llm.texts import TextBatch

BOILERPLATE, CONTENT, MIXED = STATES = range(3)

_ITERATIONS = 50
_PENALTY = 1.0


def sum_product(
    unary: np.ndarray,
    pairwise: np.ndarray,
    parent: np.ndarray,
    levels: Sequence[np.ndarray],
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log partition function, node marginals and expected parent-child state counts.

    Potentials are in log space, and ``pairwise`` is indexed by the parent's state first. Message
    passing is vectorized across all trees, one level at a time.
    """
    edge_potentials = np.exp(pairwise)
    inside = unary.copy()
    upward = np.ones_like(unary)
    roots = np.flatnonzero(parent == np.arange(len(parent)))
    log_partition = 0.0
    for level in [*reversed(levels), roots]:
        max_scores = np.maximum.reduce(list(inside[level].T))
        beliefs = np.exp(inside[level] - max_scores[:, None])
        log_partition += max_scores.sum()
        inside[level], upward[level] = beliefs, beliefs @ edge_potentials.T
        if level is not roots:
            for state_scores, message in zip(inside.T, np.log(upward[level]).T):
                np.add.at(state_scores, parent[level], message)
    log_partition += np.log(inside[roots].sum(axis=1)).sum()

    marginals = normalize_rows(inside)
    expected_counts = np.zeros_like(edge_potentials)
    for level in levels:
        downward = marginals[parent[level]] / upward[level]
        marginals[level] = inside[level] * (downward @ edge_potentials)
        expected_counts += edge_potentials * (downward.T @ inside[level])
    return float(log_partition), marginals, expected_counts


@dataclass(frozen=True)
class ContentModel:
    """A tree CRF with weights per feature and state, and pairwise parent-child potentials."""

    weights: np.ndarray
    pairwise: np.ndarray

    def unary(self, forest: Forest, features: np.ndarray) -> np.ndarray:
        """Compute each node's unary potentials. Text blocks cannot be ``MIXED``."""
        potentials = self.weights.take(features, axis=0).sum(axis=0)
        potentials[forest.is_text, MIXED] = -np.inf
        return potentials

    def content_probabilities(self, forest: Forest) -> np.ndarray:
        """Return the marginal probability that each text block is content."""
        unary = self.unary(forest, forest.features()[0])
        _, marginals, _ = sum_product(
            unary, self.pairwise, forest.parent, forest.levels
        )
        return marginals[forest.is_text, CONTENT]

    def extract(self, html_pages: Sequence[str]) -> list[str]:
        """Return each page's text blocks with content probability above 0.5, one per line."""
        forest = Forest(html_pages)
        content_blocks: list[list[str]] = [[] for _ in html_pages]
        content_mask = self.content_probabilities(forest) > 0.5
        for page, text, is_content in zip(
            forest.page[forest.is_text], forest.texts, content_mask
        ):
            if is_content:
                content_blocks[page].append(text)
        return ["\n".join(blocks) for blocks in content_blocks]


def _label_nodes(forest: Forest, articles: Sequence[str]) -> np.ndarray:
    """Label nodes by matching text blocks to article lines, using each occurrence at most once."""
    line_counts = [
        Counter(" ".join(line.split()) for line in text.split("\n"))
        for text in articles
    ]
    is_content = np.zeros(len(forest.parent), bool)
    for node, text in zip(np.flatnonzero(forest.is_text), forest.texts):
        is_content[node] = line_counts[forest.page[node]][text] > 0
        line_counts[forest.page[node]][text] -= 1
    num_content = forest.subtree_sums(is_content)
    num_blocks = forest.subtree_sums(forest.is_text)
    return np.select(
        [num_content == 0, num_content == num_blocks], [BOILERPLATE, CONTENT], MIXED
    )


def _fit(html_pages: Sequence[str], articles: Sequence[str]) -> ContentModel:
    forest = Forest(html_pages)
    (features, num_features), labels = forest.features(), _label_nodes(forest, articles)
    nodes = np.arange(len(labels))
    children = nodes[forest.parent != nodes]
    observed_counts = np.zeros((len(STATES), len(STATES)))
    np.add.at(observed_counts, (labels[forest.parent[children]], labels[children]), 1)

    def unpack_model(params: np.ndarray) -> ContentModel:
        return ContentModel(*np.split(params.reshape(-1, len(STATES)), [num_features]))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack_model(params)
        unary = model.unary(forest, features)
        loss, errors, expected_counts = sum_product(
            unary, model.pairwise, forest.parent, forest.levels
        )
        loss -= unary[nodes, labels].sum() + (model.pairwise * observed_counts).sum()
        errors[nodes, labels] -= 1
        weight_grads = [
            sum(np.bincount(ids, error, num_features) for ids in features)
            for error in errors.T
        ]
        gradient = np.vstack(
            [np.transpose(weight_grads), expected_counts - observed_counts]
        ).ravel()
        return loss + _PENALTY * (params @ params) / 2, gradient + _PENALTY * params

    frequencies = np.append(
        np.bincount(features.ravel(), minlength=num_features),
        observed_counts.sum(axis=1),
    )
    return unpack_model(
        minimize(
            objective, np.repeat(np.sqrt(1 + frequencies), len(STATES)), _ITERATIONS
        )
    )


def fit_content_model(
    labelled: DataFrame, max_pages: int = 3000, max_chars: int = 100_000
) -> ContentModel:
    """Fit a model on a DataFrame of ``html`` and its expected ``text``; see ``page_examples``.

    Collects up to ``max_pages`` rows of at most ``max_chars`` characters, sampled by hash. Rows with
    a null in either column are ignored. A model fitted on no rows extracts nothing.
    """
    eligible = labelled.select("html", "text").filter(
        F.length(F.concat("html", "text")) <= max_chars
    )
    rows = eligible.orderBy(F.xxhash64("html", "text")).limit(max_pages).collect()
    return _fit([row.html for row in rows], [row.text for row in rows])


def extract_main_text(
    pages: DataFrame,
    model: ContentModel,
    html_col: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Extract each page's main ``text`` and its ``n_chars``, without truncation or a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. A line break ends a block, and a block with probability exactly
    0.5 is dropped. A null or empty page yields empty text, and duplicate rows are preserved.
    Empty input returns no rows. A result column replaces any ``keep`` column of the same name.
    """

    def extract_batch(batch: TextBatch) -> Columns:
        texts = model.extract(batch.strings())
        return texts, list(map(len, texts))

    return map_texts(pages, html_col, extract_batch, "text string, n_chars long", keep)
