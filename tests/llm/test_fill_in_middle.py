"""Test fill-in-the-middle (FIM) and its inverse against string slicing. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from quartercast.llm import fill_in_middle, queries
from quartercast.llm.fill_in_middle import (
    FimSettings,
    apply_fim,
    invert_fim,
    round_trip,
)
from quartercast.llm.frames import create_arrow_dataframe
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, run_reference_sql


def digest(text):
    return sha256(text.encode()).hexdigest()


def reference_fill_in_middle(doc_id, text, settings):
    text, seeded_hash = text or "", digest(
        f"{settings.seed}:{'' if doc_id is None else doc_id}"
    )
    h1, h2, h3, h4 = (
        int(seeded_hash[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if not text or any(s in text for s in settings.sentinels) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    low, high = sorted(h % (len(text) + 1) for h in (h1, h2))
    parts = text[:low], text[low:high], text[high:]
    prefix, middle, suffix = map("".join, zip(settings.sentinels, parts))
    if h4 % 100 < settings.suffix_first_percent:
        return len(text), "spm", low, high - low, suffix + prefix + middle
    return len(text), "psm", low, high - low, prefix + suffix + middle


def test_query_matches_reference_sql_on_sample_data(spark, data_dir):
    rows = sorted(queries.infilling_examples(spark, str(data_dir / "sf0.01")).collect())
    assert rows == run_reference_sql("infilling_examples", data_dir / "sf0.01")
    assert {row.form for row in rows} == {"plain", "psm", "spm"}


@pytest.mark.parametrize(
    ("settings", "more"),
    [
        (FimSettings(), EDGE_CASE_ROWS),
        (FimSettings(piece_chars=1), []),
        (FimSettings(7, 90, 50, ("<|PS|>", "§", "[𝄞]"), piece_chars=2), []),
    ],
)
def test_handles_partial_sentinels_across_chunks_and_batches(
    spark, configure, settings, more
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = Random(5)
    fragments = ["<", ">", "P", "S", "M", "<S", "M>", "<|", "é", "𝄞", "\n", " "]
    rows = [
        (n - 9, "".join(rng.choices(fragments, k=rng.randint(0, 12))))
        for n in range(200)
    ]
    rows += [(500, "a <M> inside"), *[(501, "repeated row")] * 3, *more]
    docs_df = make_documents_df(spark, rows)
    expected = [
        (doc_id, *reference_fill_in_middle(doc_id, text, settings), text or "")
        for doc_id, text in rows
    ]

    output_df = apply_fim(docs_df, settings)
    assert Counter(output_df.collect()) == Counter(
        (*r[:-1], digest(r[-2])) for r in expected
    )
    restored_df = invert_fim(output_df, settings).select("doc_id", "restored")
    assert Counter(restored_df.collect()) == Counter((r[0], r[-1]) for r in expected)
    expected_digests = Counter((*r[:-2], *map(digest, r[-2:])) for r in expected)
    assert Counter(round_trip(docs_df, settings).collect()) == expected_digests


def test_invert_fim_restores_from_output_and_returns_null_if_malformed(spark):
    # All but the first four rows are deliberately malformed.
    rows = [
        ("psm", "<P>a<S>c<M>b", "abc"),
        ("spm", "<S><P><M>", ""),
        ("plain", "x<P>y", "x<P>y"),
        ("plain", None, ""),
        ("psm", "<P>a<S>c<M", None),
        ("spm", "<P>a<S>c<M>b", None),
        ("psm", "z<P>a<S>c<M>b", None),
        ("psm", None, None),
        ("other", "text", None),
        (None, "", None),
    ]
    examples_df = create_arrow_dataframe(
        spark, rows, "form string, output string, wanted string"
    )
    actual = invert_fim(
        examples_df, FimSettings(piece_chars=2), keep=["wanted"]
    ).collect()
    assert len(actual) == len(rows) and all(
        row.restored == row.wanted for row in actual
    )


def test_preserves_passthrough_columns_and_overwrites_conflicting_column(spark):
    extra_columns = {
        "form": F.lit(1),
        "tags": F.create_map(F.lit("k"), F.array(F.lit(2))),
    }
    docs_df = make_documents_df(spark, [(3, "some text")]).withColumns(extra_columns)
    (row,) = apply_fim(docs_df, keep=["doc_id", "form", "tags", "a.b", "row"]).collect()
    assert (row.tags, row["a.b"], row.row) == ({"k": [2]}, "extra", "extra")
    assert row.form == reference_fill_in_middle(3, "some text", FimSettings())[1]


def test_duplicate_rows_do_not_skew_partitions_and_text_is_shuffled_once(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = spark.range(0, 3200, 1, 32).select(
        F.lit(1).alias("doc_id"), F.lit("abc").alias("text")
    )
    splits_df = fill_in_middle._plan_splits(
        docs_df, FimSettings(), "doc_id", "text", [F.col("doc_id")]
    )
    chunks_df = fill_in_middle._build_output_chunks(splits_df, FimSettings())
    partition_sizes = [
        row["count"]
        for row in chunks_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
    assert (
        round_trip(docs_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )


def test_handles_empty_input(spark):
    assert not round_trip(make_documents_df(spark, [])).collect()


@pytest.mark.parametrize(
    "sentinels", [("<a>", "<a>", "c"), ("ab", "bc", "x"), ("aa", "b", "c")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="sentinels"):
        FimSettings(sentinels=sentinels)
