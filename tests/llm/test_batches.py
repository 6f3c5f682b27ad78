"""Tests for the array and Spark helpers shared by the operators."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quartercast.llm import frames
from quartercast.llm.arrays import batch_by_size
from quartercast.llm.learning import minimize
from quartercast.llm.texts import Spans
from tests.llm.support import make_documents_df, generate_text, make_text_batch


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab \t\n\x00é😀", max_size=60)))
def test_words_and_hashes_match_whitespace_split(strings):
    words = make_text_batch(strings).words()
    expected = [(text or "").encode().split() for text in strings]
    flat = [word for text in expected for word in text]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.values().to_pylist() == flat
    assert (
        len(set(flat))
        == len(set(words.hashes()))
        == len(set(zip(flat, words.hashes())))
    )
    assert Spans.of(words.values()).hashes().tolist() == words.hashes().tolist()


def test_batch_by_size_does_not_split_items():
    assert list(batch_by_size(np.array([2, 2, 9, 1, 3]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 30.0, 900.0])
    optimum = np.array([7.0, -2.0, 0.5])

    def loss_and_gradient(point):
        return scales @ (point - optimum) ** 2, 2 * scales * (point - optimum)

    np.testing.assert_allclose(
        minimize(loss_and_gradient, np.ones(3), 50), optimum, atol=1e-6
    )


def test_sum_arrays_aggregates_across_tasks_and_blocks(spark):
    def accumulate(acc, batches):
        for batch in batches:
            np.add.at(acc, batch["id"].to_numpy() % 3 * 70_000, 1)

    total = frames.sum_arrays(spark.range(100, numPartitions=4), accumulate, (200_000,))
    assert total[::70_000].tolist() == [34, 33, 33] and total.sum() == 100


def test_sum_arrays_uses_tree_aggregation_for_many_partitions(spark, monkeypatch):
    def accumulate(acc, batches):
        acc += sum(map(len, batches))

    def map_batches_spy(df, *args, map_batches=frames.map_batches):
        partition_counts.append(df.rdd.getNumPartitions())
        return map_batches(df, *args)

    partition_counts = []
    monkeypatch.setattr(frames, "_SUM_FAN_IN", 3)
    monkeypatch.setattr(frames, "map_batches", map_batches_spy)
    assert (
        frames.sum_arrays(spark.range(100, numPartitions=12), accumulate, (2,)).tolist()
        == [100] * 2
    )
    assert partition_counts == [12, 4, 2, 1]


def test_map_texts_replaces_invalid_utf8(spark):
    # The first byte is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT CAST(X'FF61' AS STRING) AS text")
    result_df = frames.map_texts(
        docs_df, "text", lambda texts: [texts.strings()], "text string", ["text"]
    )
    assert result_df.collect() == [("�a",)]


def test_labelled_sample_respects_limits_and_preserves_label_proportions(spark):
    rows = [(doc_id, generate_text(doc_id, 5)) for doc_id in range(100)]
    label_rows = [(doc_id, int(doc_id < 4)) for doc_id in range(100)] + [
        (0, 0),
        (None, 1),
        (5, 7),
    ]
    labels_df = frames.binary_labels(
        frames.create_arrow_dataframe(spark, label_rows, "id long, y int"), "id", "y"
    )
    docs_df = frames.select_keyed_texts(
        make_documents_df(spark, rows + rows), "doc_id", "text"
    )
    sample = frames.labelled_sample(
        docs_df, labels_df, max_rows=20, max_bytes=400
    ).collect()
    assert 4 < len(sample) <= 20 and sum(len(row.text) for row in sample) <= 400
    weight_totals = [
        sum(row.weight for row in sample if row.label == label) for label in (0, 1)
    ]
    np.testing.assert_allclose(weight_totals, [96, 4])
