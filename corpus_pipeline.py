"""Corpus pipeline: language filtering, deduplication, decontamination, PII redaction, tokenization.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py SOURCE OUTPUT

Every stage except the last returns exactly its input columns, including any extra ones. All stages
accept an empty DataFrame.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.llm import (
    decontamination,
    language_id,
    pieces,
    pii,
    pii_examples,
    simhash,
)
from quartercast.llm.frames import column, read_table, text_hash, anti_join_documents
from quartercast.session import build_session
from quartercast.sources.scratch import materialize_with_cleanup


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is ambiguous or is not one of the corpus languages.

    Texts that are null, empty or contain no letters are also dropped. The ``lang`` column is used
    only to train the text model, so a null or incorrect label does not cause a document to be
    dropped. If no row is labeled, no model can be trained and all rows are kept. Rows with the same
    ID and text are kept or dropped together.
    """
    model = language_id.fit_text_model(docs)
    if not model.languages:
        return docs
    text = F.col("text")
    signals = text, language_id.declared_language(text), F.col("source")
    predictions = language_id.identify(
        docs, model, F.struct("doc_id", text_hash("text")), *signals
    )
    return anti_join_documents(
        docs, predictions.filter(~F.col("accepted")).select("key.*"), "doc_id", "text"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping a single row with the lowest ID in each group.

    Long texts are fingerprinted in full. Null, empty and blank texts form a single group.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item anywhere in their text, whatever its length.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Items of only a
    few short words are ignored because they can match by chance.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    Null texts stay null, long texts are scanned in full, and duplicate rows are preserved.
    """
    tagger = pii.fit_tagger(pii_examples.starter_table(spark))
    redacted_df = pii.redact(docs, tagger, keep=docs.columns)
    result_df = redacted_df.withColumn("n_chars", F.length("text").cast("long"))
    return result_df.select(*map(column, docs.columns))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the text, adding or overwriting ``token_ids``, ``n_tokens`` and ``round_trips``.

    Null and empty texts produce no token IDs, long texts are encoded in full, and duplicate rows
    are preserved.
    """
    return pieces.encode(docs, pieces.PieceModel.load(), keep=docs.columns)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the checkpoint directory and read back by the next
    stage, so losing an executor only recomputes part of one stage. Intermediate outputs are cleaned
    up, leaving only the final result.
    """

    def apply_stages() -> DataFrame:
        *upstream_stages, final_stage = (stage for _, stage in STAGES)
        docs = read_table(spark, sf_dir, "documents")
        for stage in upstream_stages:
            docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_with_cleanup(apply_stages)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
