"""Tests for anti-joins against key sets that are too large to broadcast."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quartercast.llm import frames


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(("words", "count"), [(2**20, 300), (1, 300), (2**20, 0)])
def test_anti_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words, count
):
    monkeypatch.setattr(frames, "_MAX_FILTER_WORDS", words)
    rows = [
        (None, None),
        (None, "a"),
        (1, ""),
        *((n, f"text {n % 700}") for n in range(1000)),
    ]
    rows += [(None, None), (None, "b"), (1, None), (5, "text 5"), (999, "text 299")]
    docs_df = frames.create_arrow_dataframe(spark, rows, "key long, bits string")
    excluded_df = frames.create_arrow_dataframe(
        spark, rows[:count], "key long, bits string"
    )
    result_df = frames.anti_join_documents(
        docs_df, frames.select_keyed_texts(excluded_df, "key", "bits"), "key", "bits"
    )
    assert result_df.columns == docs_df.columns
    assert Counter(result_df.collect()) == Counter(
        row for row in rows if row not in rows[:count]
    )


def test_bloom_filter_flags_all_matches_with_few_false_positives(spark):
    df = spark.range(50_000).select("id", F.struct(frames.text_hash("id")).alias("key"))
    candidates_df = frames._flag_candidate_matches(df, df.filter("id < 5000")).filter(
        "is_suspect"
    )
    candidate_ids = {row.id for row in candidates_df.select("id").collect()}
    assert candidate_ids >= set(range(5000)) and len(candidate_ids) < 5500
