"""Test the language model against brute-force counts, its scoring formula and held-out text."""

from __future__ import annotations

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from quartercast.llm import language_model, queries
from quartercast.llm.arrays import combine_hashes
from quartercast.llm.language_model import MaxentSettings
from quartercast.operators import relational
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    make_text_batch,
)

# Keep the lexicon small so that most token counts come from the join.
SETTINGS = MaxentSettings(width=8, updates=3, listed_tokens=200)
TRAINING_ROWS = [
    (doc_id, generate_text(doc_id, 80, ("en", "de")[doc_id % 2]))
    for doc_id in range(300)
]
TRAINING_ROWS += [(300, None), (301, "MIXED Case\x0bÉ é \x1c\xa0")]


def tokens(text):
    return [*(text or "").encode().lower().split(), b"\n"]


@pytest.fixture(scope="module")
def model(spark):
    return language_model.fit(make_documents_df(spark, TRAINING_ROWS), SETTINGS)


def test_counts_and_base_scores_are_exact_on_edge_case_rows(spark, model):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    rows = [
        (*row, index)
        for index, row in enumerate([*EDGE_CASE_ROWS, *TRAINING_ROWS[-9:]])
    ]
    scored_df = model.score(
        make_documents_df(spark, rows, ", place int"), keep=["place", "row", "Score"]
    )
    actual = sorted(scored_df.collect())
    assert len(actual) == len(rows)
    for (_, text, _), row in zip(rows, actual):
        token_counts = [counts[token] for token in tokens(text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert (row.train_tokens, row.row) == (counts.total(), "extra")
        assert row.base_score == pytest.approx(
            np.log10((np.array(token_counts) + 0.1) / smoothed_total).sum()
        )
        assert -math.inf < row.score < 0


@pytest.mark.usefixtures("no_broadcast")
def test_uses_salted_join_for_token_rare_only_in_training(spark, model, monkeypatch):
    monkeypatch.setattr(relational, "SLICE_ROWS", 10)
    scored_df = model.score(
        make_documents_df(spark, [(n, f"mixed MIXED unseen{n}") for n in range(100)])
    )
    smoothed_total = model.total + 0.1 * (model.distinct + 1)
    base_score = math.log10(
        1.1 * 1.1 * 0.1 * (len(TRAINING_ROWS) + 0.1) / smoothed_total**4
    )
    assert "slice" in scored_df._jdf.queryExecution().optimizedPlan().toString()
    actual = [(row.n_known, row.base_score) for row in scored_df.collect()]
    assert actual == [(3, pytest.approx(base_score))] * 100


def test_context_raises_held_out_scores_and_lowers_mixed_language_score(spark, model):
    english = generate_text(1000, 200)
    german = generate_text(1001, 200, "de")
    alternating = " ".join(map(" ".join, zip(english.split(), german.split())))
    docs_df = make_documents_df(spark, list(enumerate([english, german, alternating])))
    scored_rows = sorted(model.score(docs_df).collect())
    gains = [(row.score - row.base_score) / row.n_tokens for row in scored_rows]
    assert min(gains[:2]) > 0.1 and gains[2] < 0


def test_next_token_probabilities_sum_to_one(model):
    counts = {bytes(token).decode(): count for token, count in model.counts.collect()}
    token_spans = language_model._tokenize(
        make_text_batch(f"th er {token}" for token in counts)
    )
    log10_probs = model.predictor.log10_probabilities(
        token_spans, model.predictor.lexicon.look_up(token_spans)[1]
    )
    total = 10 ** log10_probs[token_spans.bounds[:-1] + 2] @ (
        np.array(list(counts.values())) + 0.1
    )
    # The groups reserve the remaining probability mass for unseen tokens.
    assert 0.998 < total < 1


def test_score_matches_per_token_product_of_three_factors(spark, model):
    text = f"{generate_text(7, 30)} unheard-of"
    predictor = model.predictor
    width = SETTINGS.width
    counts = Counter(
        token for _, training_text in TRAINING_ROWS for token in tokens(training_text)
    )
    token_spans = language_model._tokenize(make_text_batch([text]))
    hashes = [np.zeros(1, np.uint64)] * 3 + list(token_spans.hashes()[:, None])
    groups = [width**2] * 3 + predictor.lexicon.look_up(token_spans)[1].tolist()
    masses = predictor.masses.reshape(width, width)
    expected = 0.0
    for position, token in enumerate(tokens(text), 3):
        keys = [
            int(combine_hashes(*(hashes[position - lag] for lag in f))[0])
            for f in SETTINGS.features
        ]
        weight_rows = [key * SETTINGS.rows >> 64 for key in keys]
        weight_rows += [
            groups[position - lag] * (width + 1) for lag in SETTINGS.group_features
        ]
        class_id, subclass_id = divmod(groups[position], width)
        for offset, priors, target in (0, masses.sum(axis=1), class_id), (
            1 + class_id,
            masses[class_id],
            subclass_id,
        ):
            scores = priors * np.exp(
                sum(predictor.weights[predictor._tables.ravel() + weight_rows + offset])
            )
            expected += math.log10(scores[target] / scores.sum())
        expected += math.log10((counts[token] + 0.1) / masses[class_id, subclass_id])
    assert model.score(
        make_documents_df(spark, [(1, text)])
    ).first().score == pytest.approx(expected)


def test_query_excludes_held_out_rows_from_training(spark, tmp_path):
    rows = [(doc_id, f"common own{doc_id}") for doc_id in range(40)]
    make_documents_df(spark, rows).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    held_out = [crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(40)]
    actual = sorted(queries.language_model_scores(spark, str(tmp_path)).collect())
    train_tokens = 3 * held_out.count(False)
    assert [row[1:5] for row in actual] == [
        (is_held_out, 3, 3 - is_held_out, train_tokens) for is_held_out in held_out
    ]


def test_weights_do_not_depend_on_partitioning(spark, model):
    refitted_model = language_model.fit(
        make_documents_df(spark, TRAINING_ROWS[::-1]).coalesce(1), SETTINGS
    )
    np.testing.assert_allclose(
        refitted_model.predictor.weights, model.predictor.weights, atol=1e-4
    )


def test_empty_input_preserves_model_shape(spark):
    empty_df = make_documents_df(spark, [])
    model = language_model.fit(empty_df, MaxentSettings(updates=1))
    assert len(model.predictor.weights) == 3 * (2**14 + 16) + 3 * 257 * 17
    assert model.score(empty_df).collect() == []
    (row,) = model.score(make_documents_df(spark, [(1, "a b")])).collect()
    assert row[:5] == (1, 3, 0, 0, pytest.approx(0)) and row.score < 0
