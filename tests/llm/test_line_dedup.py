"""Tests for line deduplication against a brute-force reference. All texts are synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from quartercast.llm import line_dedup, queries
from quartercast.llm.frames import select_keyed_texts
from quartercast.llm.line_dedup import LineDedupSettings, drop_repeated_lines
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    run_reference_sql,
)

BANNER = "This site uses cookies to remember what you chose last time."


def brute_force_line_dedup(rows, settings):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    select_doc_id = max if settings.keep_in_greatest else min
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = []
        seen = set()
        for line in lines:
            ids = doc_ids_by_line[normalize(line)]
            is_shared = (
                len(normalize(line)) >= settings.min_chars
                and len(ids) >= settings.min_documents
            )
            is_repeat = settings.keep_once and normalize(line) in seen
            if not is_shared or (
                doc_id == select_doc_id(ids - {None}, default=None) and not is_repeat
            ):
                kept_lines.append(line)
            seen.add(normalize(line))
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def run_line_dedup(docs_df, settings=LineDedupSettings()):
    return Counter(
        map(tuple, drop_repeated_lines(docs_df, settings).drop("keep_bitmap").collect())
    )


def test_sample_matches_reference_sql_without_python_udfs(spark, data_dir):
    result_df = queries.deduplicated_lines(spark, str(data_dir / "sf0.01"))
    rows = sorted(result_df.collect())
    assert rows == run_reference_sql("deduplicated_lines", data_dir / "sf0.01")
    assert any(row.n_dropped for row in rows)
    assert not re.search(
        "Python|Arrow|Pandas|RDD", result_df._jdf.queryExecution().toString()
    )


@pytest.mark.parametrize(
    ("settings", "threshold"),
    [
        (LineDedupSettings(), "10m"),
        (LineDedupSettings(0, 2, keep_in_greatest=False, keep_once=True), "-1"),
    ],
)
def test_matches_brute_force_on_hot_lines_and_edge_cases(
    spark, configure, monkeypatch, settings, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    monkeypatch.setattr(line_dedup, "_PROBED_SHARE", 1.0)
    rng = Random(3)
    shared_lines = [
        BANNER,
        f" \t{BANNER.upper()}\r",
        f"\xa0{BANNER}",
        "É" * 40,
        "é" * 40,
        "𝄞" * 39,
        "",
    ]
    shared_lines += [generate_text(seed, 12) for seed in range(120)]
    weights = [40] * 7 + [1] * 120
    rows = [
        (n, "\n".join(rng.choices(shared_lines, weights, k=1 + n % 12)))
        for n in range(300)
    ]
    rows += [
        (
            400,
            "\n".join(generate_text(n, 12) for n in range(100, 400)) + f"\n{BANNER}\n",
        )
    ]
    # Neither duplicate rows nor repeats within one document should make a line count as shared.
    rows += [(401, generate_text(401))] * 50 + [
        (402, "\n".join([generate_text(402)] * 70)),
        (None, BANNER),
    ]
    rows += EDGE_CASE_ROWS
    assert run_line_dedup(make_documents_df(spark, rows), settings) == Counter(
        brute_force_line_dedup(rows, settings)
    )


def test_keep_bitmap_stores_only_words_with_dropped_lines(spark):
    lines = ["short"] * 200_000
    lines[1] = lines[63] = lines[64 * 1000 + 2] = BANNER
    rows = [(1, "\n".join(lines))] + [(n, BANNER) for n in range(2, 6)]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"n_lines": F.lit("mine"), "extra": F.lit(7)}
    )
    result_df = drop_repeated_lines(
        docs_df, keep=["doc_id", "n_lines", "a.b", "extra"]
    ).orderBy("doc_id")
    assert result_df.columns[:4] == ["doc_id", "a.b", "extra", "n_lines"]
    long_doc, emptied_doc, *_, unchanged_doc = result_df.collect()
    assert long_doc.keep_bitmap == [(0, 2**63 - 3), (999, -5)]
    assert (long_doc.n_lines, long_doc.n_dropped) == (200_000, 3)
    assert long_doc.kept_text == "\n".join(["short"] * 199_997)
    assert (
        emptied_doc.kept_text,
        unchanged_doc.kept_text,
        unchanged_doc.keep_bitmap,
    ) == ("", BANNER, [])


def test_salting_spreads_hot_line_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    text = F.concat(F.lit(f"{BANNER}\n"), F.sha2(F.col("id").cast("string"), 256))
    docs_df = select_keyed_texts(
        spark.range(40_000).withColumn("text", text), "id", "text"
    )
    salted_df = line_dedup._salt_hot_lines(
        line_dedup._line_occurrences(docs_df, LineDedupSettings())
    )
    ranked_df = line_dedup._rank_occurrences(
        salted_df, ["high", "low", "slice"], LineDedupSettings()
    )
    plan = ranked_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange (\w+)partitioning", plan) == ["range"]
    partition_sizes = ranked_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 80_000 / 4


def test_empty_input_returns_no_rows(spark):
    assert not run_line_dedup(make_documents_df(spark, []))


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="min_documents"):
        LineDedupSettings(min_documents=0)
