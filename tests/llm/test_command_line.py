"""Tests for running corpus operators from the command line."""

from __future__ import annotations

import pytest

from quartercast.llm.__main__ import main
from tests.llm.support import make_documents_df, generate_text


def test_job_writes_parquet_output(spark, tmp_path):
    make_documents_df(spark, [(1, generate_text(1))]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["document_tokens", str(tmp_path), str(tmp_path / "tokens")])
    output_df = spark.read.parquet(str(tmp_path / "tokens"))
    assert output_df.select("doc_id", "round_trips").collect() == [(1, True)]


def test_help_lists_jobs_and_excludes_helpers(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "near_duplicates" in help_text and "read_table" not in help_text
