"""Queries that run each operator on its full table, given a Spark session and source directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.llm import (
    decontamination,
    fill_in_middle,
    language_id,
    language_model,
    line_dedup,
    main_text,
    manifest,
    page_examples,
    pieces,
    pii,
    pii_examples,
    quality,
    simhash,
    top_k,
    toxicity,
)
from quartercast.llm.frames import read_table
from quartercast.llm.pii_patterns import PATTERN_KINDS
from quartercast.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is held out from training. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(True)
    )


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [
        F.col("doc_id"),
        _is_held_out(4, 2).alias("held_out"),
        F.col("score"),
        predicted,
    ]


def _training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "labels").filter(~_is_held_out(4, 2))


def document_tokens(
    spark: SparkSession, source_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether its text round-trips."""
    docs = read_table(spark, source_dir, "documents")
    return pieces.encode(docs, pieces.PieceModel.load(model_path))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model fitted on a 90% training split."""
    docs = read_table(spark, source_dir, "documents").withColumn(
        "held_out", _is_held_out(10, 0)
    )
    model = language_model.fit(docs.filter(~F.col("held_out")))
    scores = model.score(docs, keep=["doc_id", "held_out"])
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different values."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each document's PII: counts and a digest of regex spans, and all spans as text."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    tagger = pii.fit_tagger(pii_examples.starter_table(spark))
    return pii.detect_pii(read_table(spark, source_dir, "documents"), tagger).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def corpus_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify the language of each document and page; a row has a ``doc_id`` or a ``page_id``.

    The documents' ``lang`` is only used to train the text model. A document's source serves as its
    host, while a page supplies its URL and the language declared in its markup.
    """
    docs = read_table(spark, source_dir, "documents")
    pages = read_table(spark, source_dir, "pages").select(
        "page_id",
        language_id.visible_text(F.col("html")).alias("text"),
        language_id.declared_language(F.col("html")).alias("declared"),
        F.col("url").alias("source"),
    )
    corpus = docs.select("doc_id", "text", "source").unionByName(
        pages, allowMissingColumns=True
    )
    input_cols = F.col("text"), F.col("declared"), F.col("source")
    model = language_id.fit_text_model(docs)
    predictions = language_id.identify(
        corpus, model, F.struct("doc_id", "page_id"), *input_cols
    )
    return predictions.select("key.*", *predictions.columns[1:])


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's main content, removing menus, notices, adverts and comments."""
    model = main_text.fit_content_model(page_examples.build_example_table(spark))
    return main_text.extract_main_text(read_table(spark, source_dir, "pages"), model)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the global and per-language thresholds."""
    docs = read_table(spark, source_dir, "documents")
    labels = _training_labels(spark, source_dir)
    model = toxicity.fit_toxicity(docs, labels)
    scored_df = materialize(
        toxicity.score_toxicity(docs, model, keep=["doc_id", "lang"])
    )
    flagged_df = toxicity.flag_toxic(
        scored_df,
        toxicity.tune_language_thresholds(scored_df, labels, TOXICITY_THRESHOLD),
    )
    return flagged_df.select(
        *_prediction_columns(TOXICITY_THRESHOLD), "lang", "threshold", "flagged"
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the five others with the highest inner product."""
    vectors = read_table(spark, source_dir, "embeddings").select(
        "vec_id", top_k.quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k.search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, source_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the probability that each document is high-quality prose."""
    docs = read_table(spark, source_dir, "documents")
    model = quality.fit_quality(docs, _training_labels(spark, source_dir))
    return quality.score_quality(docs, model).select(
        *_prediction_columns(QUALITY_THRESHOLD)
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop frequently repeated lines and return each document's line counts and output digest."""
    deduplicated_df = line_dedup.drop_repeated_lines(
        read_table(spark, source_dir, "documents")
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", digest)


def infilling_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's infilling split and the digests of its output and restored text."""
    return fill_in_middle.round_trip(read_table(spark, source_dir, "documents"))


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's Merkle leaf and its inclusion proof for the dataset root."""
    return manifest.build_manifest(read_table(spark, source_dir, "documents"))
