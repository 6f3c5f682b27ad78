"""Tests for the toxicity and quality classifiers: held-out accuracy, capacity and edge cases.

The "toxic" words in the synthetic texts are made up.
"""

from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quartercast.llm import additive, convolution, quality, queries, toxicity
from quartercast.llm.frames import read_table, create_arrow_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    make_text_batch,
)

CLASSIFIERS = {
    "toxic": (toxicity.fit_toxicity, toxicity.score_toxicity, queries.toxicity_scores),
    "quality": (quality.fit_quality, quality.score_quality, queries.quality_scores),
}


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_held_out_accuracy(spark, data_dir, label):
    source_dir = str(data_dir / "sf0.1")
    scores_df = CLASSIFIERS[label][2](spark, source_dir).filter("held_out")
    rows = scores_df.join(read_table(spark, source_dir, "labels"), "doc_id").collect()
    for value in 0, 1:
        assert (
            np.mean([row.predicted == value for row in rows if row[label] == value])
            > 0.9
        )


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, data_dir, tmp_path, label
):
    source_dir = str(data_dir / "sf0.001")
    query = CLASSIFIERS[label][2]
    docs_df, labels_df = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    masked_df = docs_df.withColumns(
        {"lang": F.lit("xx"), "source": F.lit("s")}
    ).repartition(3)
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    flipped = F.when(is_held_out, 1 - F.col(label)).otherwise(F.col(label))
    labels_df.withColumn(label, flipped).write.parquet(str(tmp_path / "labels.parquet"))
    before, after = (
        sorted(query(spark, path).collect()) for path in (source_dir, str(tmp_path))
    )
    assert [row.score for row in after] == pytest.approx(
        [row.score for row in before], abs=1e-6
    )


@pytest.mark.parametrize("label", CLASSIFIERS)
@pytest.mark.parametrize(
    "marks", [[], [(901, 0), (904, 1), (906, 1), (906, None), (None, 0)]]
)
def test_handles_edge_case_rows_and_labels(spark, label, marks):
    fit, score, _ = CLASSIFIERS[label]
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    fit_kwargs = (
        {"settings": convolution.NetworkSettings(steps=1)} if label == "toxic" else {}
    )
    model = fit(
        docs_df,
        create_arrow_dataframe(spark, marks, f"doc_id long, {label} int"),
        **fit_kwargs,
    )
    scores = [row.score for row in score(docs_df, model, keep=["Score"]).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= value <= 1 for value in scores
    )
    assert scores[0] == pytest.approx(scores[1]) and scores[5] == pytest.approx(
        scores[6]
    )
    assert score(make_documents_df(spark, []), model).collect() == []


def test_wider_filters_detect_phrase_anywhere_in_long_text():
    def make_text(seed, num_words=12):
        filler = Random(seed).choices(["a", "b", "c", "d"], k=num_words)
        return " ".join([*filler, ("zork blap", "blap zork")[seed % 2], *filler[:3]])

    def encode(strings):
        return toxicity._hash_words_and_stems(make_text_batch(strings))

    labels = np.arange(200) % 2
    settings = convolution.NetworkSettings(steps=600)
    train_features = encode(map(make_text, range(200)))
    network = convolution.fit_network(train_features, labels, np.ones(200), settings)
    held_out = [
        make_text(200),
        make_text(201),
        make_text(202, 30_000),
        make_text(203, 30_000),
    ]
    assert (network.logits(encode(held_out)) > 0).tolist() == [False, True, False, True]


def test_network_distinguishes_one_toxic_word_from_several_distinct_words():
    toxic_words = [f"{letter}ork" for letter in "bdghjklmnqvz"]

    def make_text(seed, num_toxic):
        rng = Random(seed)
        words = rng.choices(["a", "b", "c", "d"], k=30)
        # Cycle through the toxic words so that each appears in a negative training example.
        single_word = [toxic_words[seed // 8 % len(toxic_words)]]
        words[: 6 * num_toxic : 6] = (
            single_word if num_toxic == 1 else rng.sample(toxic_words, num_toxic)
        )
        return " ".join(words)

    def make_features(counts, start_seed):
        return toxicity._hash_words_and_stems(
            make_text_batch(make_text(*case) for case in enumerate(counts, start_seed))
        )

    counts = np.array([5, 0, 0, 0, 5, 0, 0, 1] * 50)
    settings = convolution.NetworkSettings()
    network = convolution.fit_network(
        make_features(counts, 0), counts // 5, np.ones(400), settings
    )
    assert (network.logits(make_features([1, 5] * 20, 400)) > 0).tolist() == [
        False,
        True,
    ] * 20


def test_gradients_match_finite_differences():
    texts = toxicity._hash_words_and_stems(
        make_text_batch(generate_text(seed, 9) for seed in range(4))
    )
    buckets = np.unique(np.concatenate(texts))
    labels = np.array([0, 1, 1, 0])
    bucket_scores = np.random.default_rng(0).random(len(buckets))
    network = convolution.Network(buckets, bucket_scores, convolution.NetworkSettings())
    dense_grads, embedding_ids, embedding_grads = network.gradients(texts, labels)
    max_index = np.abs(embedding_grads[:, 0]).argmax()
    cases = [
        (params.reshape(-1), grads.flat[0])
        for params, grads in zip(network.dense, dense_grads)
    ]
    for params, gradient in [
        *cases,
        (network.embeddings[embedding_ids[max_index]], embedding_grads[max_index, 0]),
    ]:
        losses = []
        for delta in 1e-3, -1e-3:
            params[0] += delta
            losses.append(
                np.logaddexp(0, (1 - 2 * labels) * network.logits(texts)).mean()
            )
        assert (losses[0] - losses[1]) / 1e-3 == pytest.approx(gradient, abs=5e-3)


def test_per_language_thresholds_separate_labels(spark):
    class_scores = {
        "en": (0.05, 0.9),
        "de": (0.555, 0.9),
        "fr": (0.01, 0.125),
        None: (0.605, 0.9),
    }
    rows = [
        (lang, scores[label], label)
        for lang, scores in class_scores.items()
        for label in (0, 1)
    ] * 5
    rows += [("es", 0.7, 0), ("es", 0.9, 1), ("it", 0.3, None)]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    scored_df = create_arrow_dataframe(
        spark, rows_with_ids, "doc_id long, lang string, score double, toxic int"
    )
    flagged = toxicity.flag_toxic(
        scored_df, toxicity.tune_language_thresholds(scored_df, scored_df)
    ).collect()
    expected = {"en": 0.3, "de": 0.56, "fr": 0.12, None: 0.61, "es": 0.3, "it": 0.3}
    assert (
        len(flagged) == len(rows)
        and {row.lang: row.threshold for row in flagged} == expected
    )
    assert all(row.flagged == (row.toxic != 0) for row in flagged if row.lang != "es")


def test_learning_xor_requires_pairwise_interaction_term():
    features = np.random.default_rng(0).integers(8, size=(4000, 4)).astype(float)
    labels = ((features[:, 1] > 3) ^ (features[:, 3] > 3)).astype(int)

    def fit_and_evaluate(num_pairs):
        settings = additive.BoostingSettings(pairs=num_pairs)
        model = additive.fit_additive_model(
            features[:3000], labels[:3000], np.ones(3000), settings
        )
        return model.terms[-1].features, np.mean(
            (model.logits(features[3000:]) > 0) == labels[3000:]
        )

    assert fit_and_evaluate(1) == ((1, 3), 1.0) and fit_and_evaluate(0)[1] < 0.6


def test_text_statistics_match_hand_computed_values():
    actual = quality.text_statistics(
        make_text_batch([None, "Go go go | 42.\nGo go go | 42."])
    )
    assert not any(values[0] for values in actual.values())
    expected = {"word_length": 2, "capitals": 0.1, "digits": 0.2, "other_signs": 0.1}
    expected |= {"stutters": 0.4, "repeated_words": 0.7, "commonest_word": 0.5}
    expected |= {"repeated_lines": 0.5, "finished_lines": 1}
    assert {name: actual[name][1] for name in expected} == pytest.approx(expected)


def test_network_matches_reference_convolution_and_max_pooling(monkeypatch):
    monkeypatch.setattr(convolution, "_POSITIONS_AT_ONCE", 7)
    rng = np.random.default_rng(1)
    settings = convolution.NetworkSettings()
    network = convolution.Network(
        np.arange(20, dtype=np.uint32), rng.random(20), settings
    )
    network.filter_biases += rng.normal(0, 0.1, len(network.output)).astype(np.float32)
    texts = [
        rng.integers(25, size=(num_words, 2)).astype(np.uint32)
        for num_words in (0, 1, 2, 30)
    ]
    for text, logit in zip(texts, network.logits(texts)):
        padding = [np.zeros(settings.dimensions)] * 3
        word_vectors = [
            sum(network.embeddings[min(bucket, 20)] for bucket in word) for word in text
        ]
        vectors = np.array([*padding, *word_vectors, *padding])
        windows = (vectors[start : start + 3] for start in range(len(vectors) - 2))
        responses = [
            np.einsum("ofd,od->f", network.filters, window) for window in windows
        ]
        pooled = np.maximum(np.max(responses, axis=0) + network.filter_biases, 0)
        assert logit == pytest.approx(
            pooled @ network.output + network.bias[0], abs=1e-4
        )


def test_stump_and_additive_logits_match_reference_loops():
    rng = np.random.default_rng(3)
    histogram = np.array([rng.normal(size=9), rng.random(9)])
    stumps = []
    for split in range(1, 10):
        sums = [
            side.sum(axis=1) for side in (histogram[:, :split], histogram[:, split:])
        ]
        values = np.repeat(
            [gradient / (hessian + 1) for gradient, hessian in sums], [split, 9 - split]
        )
        stumps.append((values @ histogram[0], values.tolist()))
    np.testing.assert_allclose(additive._fit_stump(histogram), max(stumps)[1])

    edges = np.array([1.0, 2.0])
    main_effect = rng.normal(size=3)
    interaction = rng.normal(size=(3, 3))
    terms = [
        additive.Term((1,), (edges,), main_effect),
        additive.Term((0, 1), (edges, edges), interaction),
    ]
    features = rng.integers(4, size=(30, 2)).astype(float)
    bins = [[sum(value > edges) for value in row] for row in features]
    expected = [
        0.5 + main_effect[second] + interaction[first, second] for first, second in bins
    ]
    np.testing.assert_allclose(
        additive.AdditiveModel(0.5, terms).logits(features), expected
    )


@pytest.mark.parametrize("seed", range(5))
def test_interaction_tree_matches_exhaustive_three_split_search(seed):
    rng = np.random.default_rng(seed)
    gradients = rng.normal(size=(5, 4))
    hessians = rng.random((5, 4))
    bins, trees = np.indices(gradients.shape), []
    for first, second in bins, bins[::-1]:
        for root_split, left_split, right_split in product(range(5), repeat=3):
            leaf_ids = np.where(
                first <= root_split, second > left_split, 2 + (second > right_split)
            )
            values = np.zeros(gradients.shape)
            for leaf_mask in (leaf_ids == leaf_id for leaf_id in range(4)):
                values[leaf_mask] = gradients[leaf_mask].sum() / (
                    hessians[leaf_mask].sum() + 1
                )
            trees.append(((values * gradients).sum(), values.tolist()))
    np.testing.assert_allclose(
        additive._fit_interaction_tree(np.array([gradients, hessians])), max(trees)[1]
    )


@pytest.mark.parametrize(("count", "passes"), [(1, 200), (100, 50), (10_000, 1)])
def test_minibatches_sample_every_text_equally_often(count, passes):
    settings = convolution.NetworkSettings()
    batches = convolution._make_minibatches(count, settings)
    assert np.bincount(np.concatenate(batches)).tolist() == [passes] * count
    assert (
        len(batches) >= settings.steps and max(map(len, batches)) <= settings.batch_size
    )
