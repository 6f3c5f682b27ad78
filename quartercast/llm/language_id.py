"""Language identification that combines a text model with metadata about the document's source.

The posterior of a language is proportional to the product of

- the likelihood of the text under a naive Bayes model of hashed byte trigrams,
- the likelihood of the language declared in the markup, estimated from how often that declaration
  co-occurs with each language in this corpus, and
- a per-host prior, smoothed hierarchically: host towards domain, domain towards top-level domain
  (the suffix), and suffix towards the whole corpus.

The text likelihood dominates for long texts. The metadata disambiguates short ones.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.llm.arrays import group_sums, to_list_array
from quartercast.llm.frames import (
    Batches,
    Columns,
    column,
    map_texts,
    sum_arrays,
    iter_text_slices,
    to_utf8,
)
from quartercast.llm.learning import normalize_rows, softmax
from quartercast.llm.texts import TextBatch
from quartercast.operators.relational import salted_join
from quartercast.sources.scratch import materialize, materialize_with_cleanup

UNDETERMINED = "und"

# Primary language of each country-code TLD. Corpus counts quickly outweigh this prior.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cn": "zh",
    "de": "de",
    "es": "es",
    "fr": "fr",
    "it": "it",
    "jp": "ja",
    "mx": "es",
    "nl": "nl",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "uk": "en",
}

# Second-level labels used by country-code registries, as in example.co.uk and example.com.br.
REGISTRY_LABELS = (
    "ac co com edu go gob gouv gov ltd me mil ne net nom or org plc sch".split()
)

_BUCKET_BITS = 16
# Weight of the uniform distribution mixed into each language. Caps the penalty for loanwords.
_NOISE_RATE = 0.1
# Each byte appears in three trigrams, so their log-likelihoods are divided by three.
_TRIGRAM_OVERLAP = 3

_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]{2,3})\b"""
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"
_HTML_ENTITY_PATTERN = re.compile(rb"&#?\w{1,32};")
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)"


@dataclass(frozen=True)
class FusionSettings:
    """Settings for weighting the evidence and accepting a prediction."""

    # Weight of the parent distribution at each level of the hierarchy, as a document pseudocount.
    smoothing: float = 5.0
    # Prior confidence in a declared language or country-code TLD, before corpus counts apply.
    trust: float = 0.8
    suffix_languages: Mapping[str, str] = field(default_factory=SUFFIX_LANGUAGES.copy)
    min_probability: float = 0.5
    # Languages to accept. Defaults to all languages in the text model.
    wanted: tuple[str, ...] | None = None


def declared_language(markup: Column) -> Column:
    """Extract the primary language declared on the ``html`` element, or an empty string."""
    return F.lower(F.regexp_extract(markup, _HTML_LANG_PATTERN, 1))


def visible_text(markup: Column) -> Column:
    """Strip tags, scripts, styles and comments. HTML entities are left for the model to decode."""
    return F.regexp_replace(markup, _MARKUP_PATTERN, " ")


def registered_domain(host: Column) -> Column:
    """Extract the registered domain: the last two labels, or three for suffixes such as co.uk."""
    has_registry_label = host.rlike(rf"\.({'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}\z")
    return F.when(has_registry_label, F.substring_index(host, ".", -3)).otherwise(
        F.substring_index(host, ".", -2)
    )


def _unescape_html(texts: TextBatch) -> TextBatch:
    """Decode the HTML entities in each text."""

    def decode_entity(match: re.Match[bytes]) -> bytes:
        return html.unescape(match[0].decode()).encode()

    if b"&" not in texts.raw:
        return texts
    return TextBatch(
        text and _HTML_ENTITY_PATTERN.sub(decode_entity, text) for text in texts.values
    )


def _trigram_buckets(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram around each letter byte, and the per-text offsets."""
    texts = _unescape_html(texts).lower()
    is_letter = texts.letters()
    masked = (texts.data * is_letter).astype(np.uint32)
    trigrams = (np.roll(masked, 1) << 16 | masked << 8 | np.roll(masked, -1))[is_letter]
    buckets = trigrams * np.uint32(2654435761) >> np.uint32(32 - _BUCKET_BITS)
    return buckets.astype(np.int64), np.append(
        0, np.cumsum(group_sums(is_letter, texts.bounds))
    )


@dataclass(frozen=True)
class TextModel:
    """Per-language trigram log-likelihood ratios against a uniform noise model."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def likelihoods(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's normalized likelihoods (languages, then noise) and trigram count."""
        buckets, offsets = _trigram_buckets(texts)
        scores = [
            group_sums(ratios.take(buckets), offsets) for ratios in self.log_ratios
        ]
        logits = np.column_stack([*scores, np.zeros(len(texts))]) / _TRIGRAM_OVERLAP
        return softmax(logits), np.diff(offsets)


def fit_text_model(
    labelled: DataFrame,
    language_col: str = "lang",
    text_col: str = "text",
    max_languages: int = 256,
) -> TextModel:
    """Fit a trigram model on the rows with a language label. With none, the model is empty.

    The model is broadcast at 256 KB per language, so exceeding ``max_languages`` raises an error.
    """
    language = F.lower(F.trim(column(language_col).cast("string"))).alias("language")
    train_df = labelled.select(to_utf8(text_col).alias("text"), language)
    train_df = train_df.filter(~F.col("language").isin("", UNDETERMINED))
    language_rows = (
        train_df.select("language").distinct().limit(max_languages + 1).collect()
    )
    if len(language_rows) > max_languages:
        raise ValueError(f"{language_col} holds more than {max_languages} languages")
    languages = tuple(sorted(row.language for row in language_rows))

    def accumulate(counts: np.ndarray, batches: Batches) -> None:
        for texts, (labels,) in iter_text_slices(batches):
            buckets, offsets = _trigram_buckets(texts)
            language_ids = pc.index_in(
                labels, pa.array(languages, labels.type)
            ).to_numpy()
            flat_indices = (
                np.repeat(language_ids << _BUCKET_BITS, np.diff(offsets)) + buckets
            )
            np.add.at(counts.reshape(-1), flat_indices, 1.0)

    counts = sum_arrays(train_df, accumulate, (len(languages), 2**_BUCKET_BITS))
    ratios = (1 - _NOISE_RATE) * normalize_rows(
        counts + 1e-12
    ) * 2**_BUCKET_BITS + _NOISE_RATE
    return TextModel(languages, np.log(ratios).astype(np.float32))


class _Fusion:
    """Column expressions for distributions, stored as arrays with one entry per language label."""

    def __init__(self, model: TextModel, settings: FusionSettings) -> None:
        self.names = [*model.languages, UNDETERMINED]
        self._settings = settings

    def each(self, element_fn: Callable[[int], Column]) -> Column:
        """Build an array column by calling ``element_fn`` with each language index."""
        return F.array(*map(element_fn, range(len(self.names))))

    def summed(self, array_col: str) -> Column:
        """Sum an array column element-wise within each group."""
        return self.each(lambda i: F.coalesce(F.sum(F.col(array_col)[i]), F.lit(0.0)))

    def hinted(self, prior: Column, language: Column) -> Column:
        """Shift ``prior`` towards ``language``. An unknown language leaves it unchanged."""
        weight = F.when(language.isin(self.names), self._settings.trust).otherwise(0.0)
        return F.zip_with(
            prior,
            F.lit(self.names),
            lambda prob, name: (1 - weight) * prob
            + F.when(name == language, weight).otherwise(0),
        )

    def smoothed(self, counts_col: str, prior: Column) -> Column:
        """Return the group's leave-one-out distribution, smoothed towards ``prior``."""
        other_counts = F.zip_with(
            counts_col, "own", lambda n, own: F.greatest(n - own, F.lit(0.0))
        )
        weight = self._settings.smoothing
        return _normalize_weights(
            F.zip_with(other_counts, prior, lambda n, prob: n + weight * prob)
        )


def _normalize_weights(weights: Column) -> Column:
    """Normalize weights to sum to 1, binding them to a lambda variable to evaluate them once."""

    def normalize(values: Column) -> Column:
        def divide_by(total: Column) -> Column:
            return F.transform(values, lambda value: value / total)

        return F.aggregate(
            values, F.lit(0.0), lambda acc, value: acc + value, divide_by
        )

    return F.transform(F.array(weights), normalize)[0]


def _compute_evidence(docs: DataFrame, model: TextModel) -> DataFrame:
    """Compute each row's text ``likelihood`` and its contribution to the soft counts (``own``)."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: TextBatch) -> Columns:
        likelihoods, trigram_counts = broadcast_model.value.likelihoods(texts)
        offsets = np.arange(len(texts) + 1) * likelihoods.shape[1]
        return to_list_array(likelihoods.ravel(), offsets), trigram_counts > 0

    schema = "likelihood array<double>, has_letters boolean"
    scored = map_texts(docs, "text", score_batch, schema, ["key", "declared", "host"])
    has_letters = F.col("has_letters").cast("double")
    return scored.withColumn(
        "own", F.transform("likelihood", lambda prob: prob * has_letters)
    )


def _host_counts(evidence: DataFrame, fusion: _Fusion) -> DataFrame:
    """Return each host's ``suffix`` and the soft counts at host, domain and suffix level."""
    hosts = evidence.groupBy("host").agg(fusion.summed("own").alias("by_host"))
    levels = {
        "domain": registered_domain(F.col("host")),
        "suffix": F.regexp_extract("host", r"\.([a-z][a-z0-9-]*)$", 1),
    }
    hosts = joined = materialize(hosts.withColumns(levels))
    for level in levels:
        totals = hosts.groupBy(level).agg(fusion.summed("by_host").alias(f"by_{level}"))
        joined = salted_join(joined, totals, level, ["host"])
    return joined


def identify(
    docs: DataFrame,
    model: TextModel,
    key: Column,
    text: Column,
    declared: Column | None = None,
    url: Column | None = None,
    settings: FusionSettings = FusionSettings(),
) -> DataFrame:
    """Identify the language of each row.

    Returns ``key``, ``language``, ``probability``, ``accepted`` and ``text_language``, which is the
    prediction from the full text alone. ``url`` may be a bare host; ``declared`` is a language tag.

    A text that matches no known language is labelled ``und`` and rejected. Null or empty texts and
    those without letters are also rejected, with probability 0. Null or empty declarations are
    ignored, and rows without a URL are grouped as one host. Ties are broken alphabetically.
    Duplicate rows are preserved, and each row is excluded from its own priors. Empty input produces
    empty output. No other column of ``docs`` is read, regardless of its name.
    """
    fusion = _Fusion(model, settings)

    def extract(value: Column | None, pattern: str) -> Column:
        normalized = F.lower(F.trim(F.lit(value).cast("string")))
        return F.coalesce(F.regexp_extract(normalized, pattern, 1), F.lit(""))

    def argmax_language(probs_col: str) -> Column:
        position = F.array_position(probs_col, F.array_max(probs_col)).cast("int")
        return F.when(F.col("has_letters"), F.element_at(F.lit(fusion.names), position))

    def build_predictions() -> DataFrame:
        inputs = docs.select(
            key, text, extract(declared, "^([a-z]*)"), extract(url, _HOST_PATTERN)
        )
        evidence = materialize(
            _compute_evidence(inputs.toDF("key", "text", "declared", "host"), model)
        )
        declaration_counts = materialize(
            evidence.groupBy("declared").agg(
                fusion.summed("own").alias("by_declaration")
            )
        )
        corpus_counts = F.lit(
            declaration_counts.agg(fusion.summed("by_declaration")).first()[0]
        )
        joined = salted_join(
            evidence, materialize(_host_counts(evidence, fusion)), "host", ["key"]
        )
        joined = salted_join(joined, declaration_counts, "declared", ["key"])
        uniform_prior = F.array_repeat(F.lit(1 / len(fusion.names)), len(fusion.names))
        joined = joined.withColumn("by_corpus", corpus_counts)
        joined = joined.withColumn(
            "corpus", fusion.smoothed("by_corpus", uniform_prior)
        )

        corpus_prior = F.col("corpus")
        hints = settings.suffix_languages
        language_by_suffix = F.map_from_arrays(
            F.lit(["", *hints]), F.lit(["", *hints.values()])
        )
        prior = fusion.hinted(
            corpus_prior, F.try_element_at(language_by_suffix, F.col("suffix"))
        )
        for level in "by_suffix", "by_domain", "by_host":
            prior = fusion.smoothed(level, prior)
        # By Bayes' rule, P(declared | lang) is proportional to P(lang | declared) / P(lang).
        conditional = fusion.smoothed(
            "by_declaration", fusion.hinted(corpus_prior, F.col("declared"))
        )
        conditional = F.when(F.col("declared") != "", conditional).otherwise(
            corpus_prior
        )
        joined = joined.withColumns({"prior": prior, "given": conditional})
        factors = F.arrays_zip("likelihood", "prior", "given", "corpus")
        weights = F.transform(
            factors, lambda x: x.likelihood * x.prior * x.given / x.corpus
        )

        language = F.coalesce(argmax_language("posterior"), F.lit(UNDETERMINED))
        probability = F.when(F.col("has_letters"), F.array_max("posterior")).otherwise(
            0.0
        )
        is_allowed = language.isin(list(settings.wanted or model.languages))
        return joined.withColumn("posterior", _normalize_weights(weights)).select(
            "key",
            language.alias("language"),
            probability.alias("probability"),
            (is_allowed & (probability >= settings.min_probability)).alias("accepted"),
            F.coalesce(argmax_language("likelihood"), F.lit(UNDETERMINED)).alias(
                "text_language"
            ),
        )

    return materialize_with_cleanup(build_predictions)
