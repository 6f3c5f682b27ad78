"""Small test corpora and shared helpers. All texts are synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random

import duckdb

from quartercast import statements
from quartercast.llm.frames import create_arrow_dataframe
from quartercast.llm.texts import TextBatch

# Syllables for two synthetic languages.
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es ing".split(),
    "de": "sch ung keit ach ein ber lich zu pf tz ö ü".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "Score key row text_hash label weight fingerprint group spans token_ids n_tokens c0 count copy"
    " language host rank slots kept_0 a.b"
).split()


def generate_text(seed: int, num_words: int = 60, language: str = "en") -> str:
    """Generate synthetic text that shares no long passage with text from another seed."""
    rng, syllables = Random(seed), SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(words) + "."


# Null, empty and blank texts, a very long text and word, a duplicate row, duplicate and null IDs.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (904, generate_text(904, 220_000)),
    (905, "x" * 50_000),
    (906, generate_text(906)),
    (906, generate_text(906)),
    (907, generate_text(907)),
    (907, "日本語 ünï ▁ \x00 😀"),
    (None, generate_text(908)),
]


def make_text_batch(strings) -> TextBatch:
    """Encode strings as a UTF-8 ``TextBatch``."""
    return TextBatch(None if text is None else text.encode() for text in strings)


def with_conflicting_columns(df):
    """Add columns whose names conflict with the operators' internal columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def make_documents_df(spark, rows, extra_schema: str = ""):
    """Create a DataFrame with ``doc_id``, ``text``, ``extra_schema`` and conflicting columns."""
    return with_conflicting_columns(
        create_arrow_dataframe(spark, rows, f"doc_id long, text string{extra_schema}")
    )


def run_reference_sql(job_name: str, source_dir: Path) -> list[tuple]:
    """Run a job's SQL in DuckDB on the sample tables in ``source_dir`` and return sorted rows."""
    with duckdb.connect() as connection:
        for table in "documents", "embeddings":
            connection.read_parquet(str(source_dir / f"{table}.parquet")).to_view(table)
        return sorted(connection.sql(statements.build_statement(job_name)).fetchall())
