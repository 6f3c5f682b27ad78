"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from quartercast.llm import pieces
from quartercast.llm.frames import create_arrow_dataframe
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text

EXTRA_COLUMNS = ", lang string, source string, n_chars long"


@pytest.fixture
def corpus(spark, tmp_path):
    """Return a function that writes the given documents and a single-item benchmark table."""

    def write_corpus(rows):
        make_documents_df(spark, rows, EXTRA_COLUMNS).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        benchmark_df = create_arrow_dataframe(
            spark, [(1, generate_text(500, 30))], "item_id long, text string"
        )
        benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write_corpus


def test_applies_all_stages_and_retains_clean_documents(
    spark, corpus, checkpoint_folder
):
    rows = [
        (doc_id, generate_text(doc_id, 2000), "en", "a", None) for doc_id in range(3)
    ]
    rows += [
        (3, generate_text(3, 60, "de"), "de", None, None),
        (4, "Совсем другой язык и алфавит", None, "a", None),
        (5, rows[0][1] + " again", "en", "b", None),
        (6, f"{generate_text(6)} {generate_text(500, 30)}", "en", "b", None),
        (7, f"{generate_text(7)} jo@example.org", "en", "b", 1),
        *((doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_ROWS),
    ]
    result_df = corpus_pipeline.run(spark, corpus(rows))
    assert len(list(checkpoint_folder.iterdir())) == 1

    result_rows = result_df.collect()
    assert Counter(row.doc_id for row in result_rows) == Counter(
        [0, 1, 2, 3, 7, 904, 906, 907, None]
    )
    assert all(row.round_trips and row.n_chars == len(row.text) for row in result_rows)
    assert all(row.key == row["a.b"] == "extra" for row in result_rows)
    decoded_df = pieces.decode(result_df.filter("doc_id = 7"), pieces.PieceModel.load())
    assert decoded_df.first().text == f"{generate_text(7)} [EMAIL]"


def test_language_filter_retains_all_documents_when_none_are_labeled(spark):
    docs_df = make_documents_df(
        spark, [(1, "???", None, "a", 3), (2, None, "", None, None)], EXTRA_COLUMNS
    )
    assert (
        corpus_pipeline.keep_identified_languages(spark, docs_df, "unused").count() == 2
    )


def test_empty_corpus_returns_no_rows(spark, corpus):
    result_df = corpus_pipeline.run(spark, corpus([]))
    assert "token_ids" in result_df.columns and result_df.collect() == []
