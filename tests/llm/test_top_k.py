"""Tests for top-k search against brute force and the reference SQL."""

from __future__ import annotations

import math
from operator import mul
from random import Random

import pytest
from pyspark.sql import functions as F

from quartercast.llm import queries, top_k
from quartercast.llm.frames import create_arrow_dataframe
from tests.llm.support import run_reference_sql, with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        create_arrow_dataframe(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(query_rows, candidates, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(map(mul, query, vector)), n)
            for n, vector in candidates
            if n != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_sample_matches_reference_sql(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    result_rows = queries.nearest_embeddings(spark, str(source_dir)).collect()
    assert sorted(result_rows) == run_reference_sql("nearest_embeddings", source_dir)


def test_cutoff_prunes_candidates_when_vectors_share_a_direction(spark, monkeypatch):
    def record_entry_count(entries_df, original=top_k._summed):
        entry_counts.append(entries_df.count())
        return original(entries_df)

    rng, entry_counts = Random(1), []
    monkeypatch.setattr(top_k, "_summed", record_entry_count)
    rows = [
        (n, [180, *(round(rng.gauss(0, 20)) for _ in range(31))]) for n in range(3000)
    ]
    result_df = top_k.search(table(spark, rows[:20]), table(spark, rows), 5)
    assert sorted(result_df.collect()) == sorted(brute_force_top_k(rows[:20], rows, 5))
    assert entry_counts[1] < 20 * 3000 / 10


@pytest.mark.parametrize("most_tasks", [top_k._MOST_TASKS, 5])
def test_handles_ties_duplicates_negative_scores_and_invalid_rows_across_tiles(
    spark, monkeypatch, most_tasks
):
    monkeypatch.setattr(top_k, "_MOST_TASKS", most_tasks)
    rng = Random(0)
    vectors = [
        [rng.randint(1, 3) for _ in range(rng.choice([5, 7]))] for _ in range(150)
    ]
    candidates = list(enumerate(vectors + [[3] * 7] * 60))
    query_rows = [
        (0, vectors[0]),
        (155, [3] * 7),
        (300, [0] * 7),
        (301, [-1] * 7),
        (302, []),
    ]
    query_rows += [(303, [2**54 + 1, -(2**54)])]
    query_rows += [(400 + n, [rng.randint(-3, 3) for _ in range(7)]) for n in range(30)]
    invalid_rows = [(500, None), (501, [9, None]), (None, [9] * 7), (1, [9] * 7)]
    settings = top_k.SearchSettings(
        3, candidates_per_block=60, queries_per_block=20, depth=1
    )
    inputs = (
        query_rows * 2 + invalid_rows[:3],
        candidates + candidates[:5] + invalid_rows,
    )
    result_df = top_k.search(*(table(spark, rows) for rows in inputs), 4, settings)
    assert sorted(result_df.collect()) == sorted(
        brute_force_top_k(query_rows, candidates, 4)
    )


@pytest.mark.parametrize("rows", [[], [(1, [1, 2]), (2, [-3, 4]), (3, [5, -6])]])
def test_handles_fewer_than_k_candidates(spark, rows):
    result_df = top_k.search(table(spark, rows), table(spark, rows), 5)
    assert sorted(result_df.collect()) == sorted(brute_force_top_k(rows, rows, 5))


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [([0.5, -0.001],), ([math.nan],), ([-math.inf],), ([1.0, None],), (None,)]
    result_df = create_arrow_dataframe(spark, rows, "v array<float>").select(
        top_k.quantize(F.col("v"), 256)
    )
    assert [vector for (vector,) in result_df.collect()] == [
        [128, -1],
        None,
        None,
        None,
        None,
    ]
