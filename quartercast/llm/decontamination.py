"""Detect benchmark items in a corpus, even when their numbers, names or units were changed.

Documents and items are both encoded as templates, and their n-grams are joined by hash. Matches at
the same relative offset form an alignment. An alignment is accepted if its slot bindings are
consistent: values repeated in the item repeat in the document, and distinct names stay distinct.

Many documents and many items may share one passage or template. To avoid a many-to-many join, items
are aligned with distinct excerpts instead of documents. An excerpt is a document's set of matching
n-grams, ignoring their absolute position and any slot values unknown to the benchmark.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.llm.arrays import combine_hashes, to_list_array, to_struct_array
from quartercast.llm.frames import (
    Batches,
    Columns,
    select_keyed_texts,
    map_batches,
    sum_arrays,
    iter_text_slices,
    to_utf8,
    anti_join_documents,
)
from quartercast.llm.templates import SlotType, encode_symbols
from quartercast.operators.relational import salted_join
from quartercast.sources.scratch import materialize, materialize_with_cleanup

_FILTER_BITS_PER_HASH = 256
_MAX_FILTER_BYTES = 2**25


@dataclass(frozen=True)
class OverlapSettings:
    """Thresholds for leak detection. Lengths are in tokens (words and placeholders)."""

    # N-gram size. A shorter item is treated as a single n-gram.
    window: int = 8
    # Items with fewer words are only matched verbatim. If they also have fewer alphanumeric
    # characters than telling_characters, they may occur by chance, so their matches are counted
    # separately and are not leaks.
    short_item_words: int = 5
    telling_characters: int = 24
    # Minimum literal words per template n-gram; otherwise any sequence of numbers would match.
    min_literals: int = 3
    # A document leaks an item if it covers at least this many of its tokens, or this fraction.
    min_covered: int = 13
    min_coverage: float = 0.8
    # Minimum slots for a template to match by fraction alone. A short question with its only
    # value changed is a different question.
    min_slots: int = 2
    # Minimum fraction of consistent slots in an alignment. Numbers may be equal by chance.
    min_consistency: float = 0.75


def _item_ngrams(items: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Extract the n-grams of every distinct item, with their positions and ``slots``."""

    def extract_ngrams(batches: Batches) -> Iterator[Columns]:
        for texts, keys in iter_text_slices(batches):
            alnum_counts = np.array(
                [sum(map(str.isalnum, text)) for text in texts.strings()]
            )
            for encoded in encode_symbols(texts):
                lengths = np.diff(encoded.bounds)
                widths = np.repeat(np.minimum(lengths, settings.window), lengths)
                for width in np.unique(widths).tolist():
                    starts, row_idx = encoded.whole(
                        np.flatnonzero(widths == width), width
                    )
                    slot_idx, offsets = encoded.slots(starts, width)
                    item_starts = np.repeat(encoded.bounds[row_idx], np.diff(offsets))
                    values = encoded.values[slot_idx].view(np.int64)
                    first_word = encoded.word_bounds[encoded.bounds[row_idx]]
                    yield (
                        *(key.take(row_idx) for key in keys),
                        encoded.keys(width)[starts].view(np.int64),
                        encoded.wordings(starts, width).view(np.int64),
                        np.full(len(starts), encoded.has_placeholders),
                        starts - encoded.bounds[row_idx],
                        np.full(len(starts), width),
                        lengths[row_idx],
                        alnum_counts[row_idx],
                        encoded.word_bounds[starts] - first_word,
                        encoded.word_bounds[starts + width] - first_word - 1,
                        to_list_array(
                            to_struct_array(
                                at=slot_idx - item_starts,
                                kind=encoded.kinds[slot_idx],
                                value=values,
                            ),
                            offsets,
                        ),
                    )

    schema = (
        f"item_id {items.schema['doc_id'].dataType.simpleString()}, item_hash long, key long,"
        " item_wording long, is_template boolean, item_start long, width long, length long,"
        " characters long, first_word long, last_word long,"
        " slots array<struct<at: long, kind: byte, value: long>>"
    )
    distinct_items = items.distinct().select(to_utf8("text"), "doc_id", "text_hash")
    ngrams = map_batches(distinct_items, extract_ngrams, schema)
    is_short = F.col("length") < settings.short_item_words
    has_literals = F.col("width") - F.size("slots") >= settings.min_literals
    is_chance = is_short & (F.col("characters") < settings.telling_characters)
    valid_ngrams = ngrams.filter(~F.col("is_template") | (has_literals & ~is_short))
    return valid_ngrams.withColumn("is_chance", is_chance).drop("characters")


def _bloom_positions(
    keys: np.ndarray, size: int, probe: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's byte index and bit mask for probe 0 or 1 in a ``size``-byte filter."""
    bits = (keys >> np.uint64(32 * probe) & np.uint64(8 * size - 1)).view(np.int64)
    return bits >> 3, np.uint8(1) << (bits & 7).astype(np.uint8)


def _build_bloom_filter(hashes: DataFrame, count: int) -> np.ndarray:
    """Build a size-capped Bloom filter over a hash column. Saturation only adds false positives."""
    target_bytes = max(1, count) * _FILTER_BITS_PER_HASH / 8
    size = min(2 ** math.ceil(math.log2(target_bytes)), _MAX_FILTER_BYTES)

    def set_bits(bitmap: np.ndarray, batches: Batches) -> None:
        for batch in batches:
            for probe in 0, 1:
                keys = batch.column(0).to_numpy().view(np.uint64)
                np.bitwise_or.at(bitmap, *_bloom_positions(keys, size, probe))

    return sum_arrays(hashes, set_bits, (size,), np.uint8, np.bitwise_or)


def _candidate_document_ngrams(
    docs: DataFrame, item_ngrams: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Extract the document n-grams that pass a Bloom filter of the item n-grams.

    ``wording`` is 0 if no item has that wording. For each slot, ``fillers`` holds the position at
    which its value first appears in a slot of the document's candidate n-grams.
    """
    count, widths = item_ngrams.agg(F.count("*"), F.collect_set("width")).first()
    hashes = item_ngrams.select(F.explode(F.array("key", "item_wording")))
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(hashes, 2 * count)
    )

    def is_bit_set(keys: np.ndarray, probe: int) -> np.ndarray:
        byte_idx, masks = _bloom_positions(keys, len(bloom_filter.value), probe)
        return bloom_filter.value[byte_idx] & masks != 0

    def extract_candidates(batches: Batches) -> Iterator[Columns]:
        for texts, ids in iter_text_slices(batches):
            for encoded in encode_symbols(texts):
                for width in widths:
                    keys = encoded.keys(width)
                    hits = np.flatnonzero(is_bit_set(keys, 1))
                    starts, row_idx = encoded.whole(
                        hits[is_bit_set(keys[hits], 0)], width
                    )
                    if width < min(settings.short_item_words, settings.window):
                        # The n-gram is a whole item, so one occurrence per document is enough.
                        idx = np.unique(
                            combine_hashes(keys[starts], row_idx), return_index=True
                        )[1]
                        starts, row_idx = starts[idx], row_idx[idx]
                    wordings = encoded.wordings(starts, width)
                    slot_idx, offsets = encoded.slots(starts, width)
                    doc_starts = np.repeat(encoded.bounds[row_idx], np.diff(offsets))
                    slot_keys = combine_hashes(encoded.values[slot_idx], doc_starts)
                    _, first, inverse = np.unique(
                        slot_keys, return_index=True, return_inverse=True
                    )
                    yield (
                        *(values.take(row_idx) for values in ids),
                        keys[starts].view(np.int64),
                        wordings.view(np.int64)
                        * (is_bit_set(wordings, 0) & is_bit_set(wordings, 1)),
                        starts - encoded.bounds[row_idx],
                        to_list_array(slot_idx[first[inverse]] - doc_starts, offsets),
                    )

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, key long,"
        " wording long, start long, fillers array<long>"
    )
    return map_batches(
        docs.select(to_utf8("text"), "doc_id", "text_hash"), extract_candidates, schema
    )


def _match_excerpts(doc_ngrams: DataFrame, item_ngrams: DataFrame) -> DataFrame:
    """Keep the n-grams that match an item, with positions relative to the document's first match.

    The added ``excerpt`` column fingerprints all of a document's matching n-grams, so documents
    with the same excerpt leak the same items.
    """
    doc_key = ["doc_id", "text_hash"]
    item_keys = item_ngrams.select("key", "is_template").distinct()
    origin = F.min("start").over(Window.partitionBy(*doc_key, "is_template"))
    ngram_hash = F.xxhash64("key", "wording", "start", "fillers")
    return (
        salted_join(doc_ngrams, item_keys, "key", ["doc_id", "start"])
        .distinct()
        .repartition(*doc_key)
        .withColumn("origin", origin)
        .withColumn("start", F.col("start") - F.col("origin"))
        .withColumn(
            "fillers", F.transform("fillers", lambda pos: pos - F.col("origin"))
        )
        .withColumn("excerpt", F.bit_xor(ngram_hash).over(Window.partitionBy(*doc_key)))
        .drop("origin", "is_template")
    )


def _array_union_agg(arrays: Column | str) -> Column:
    """Aggregate a group's arrays into their union. Here its size is bounded by the item length."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _binding_consistency(bindings: Column) -> Column:
    """Return 1 minus the fraction of conflicting slot bindings.

    A conflict is one value bound to several fillers, or several names bound to the same filler.
    """

    def count_distinct(slots: Column, *fields: str) -> Column:
        projected = F.transform(
            slots, lambda slot: F.struct(*(slot[name] for name in fields))
        )
        return F.size(F.array_distinct(projected))

    names = F.filter(bindings, lambda slot: slot["kind"] == int(SlotType.NAME))
    one_to_many = count_distinct(bindings, "kind", "value", "filler") - count_distinct(
        bindings, "kind", "value"
    )
    many_to_one = count_distinct(names, "value", "filler") - count_distinct(
        names, "filler"
    )
    return 1 - (one_to_many + many_to_one) / F.greatest(F.size(bindings), F.lit(1))


def _leaks(
    excerpts: DataFrame, items: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Find the items in each ``excerpt``, with ``coverage``, ``reparameterised`` and ``is_chance``.

    A name next to a verbatim copy can merge into its first or last slot, which then looks changed.
    An n-gram therefore counts as changed only if the literal matches don't cover all its words.
    """

    def bind(slot: Column, filler: Column) -> Column:
        return slot.withField("filler", filler)

    group_cols = [
        "excerpt",
        "item_id",
        "item_hash",
        "is_template",
        "length",
        "is_chance",
    ]
    covered = F.sequence("item_start", F.col("item_start") + F.col("width") - 1)
    is_changed = F.col("wording") != F.col("item_wording")
    alignments = (
        salted_join(excerpts, items, "key", ["excerpt", "start"])
        .groupBy(*group_cols, F.col("start") - F.col("item_start"))
        .agg(
            _array_union_agg(covered).alias("covered"),
            _array_union_agg(F.zip_with("slots", "fillers", bind)).alias("bindings"),
            _array_union_agg(
                F.when(is_changed, F.sequence("first_word", "last_word"))
            ).alias("changed"),
        )
        .filter(_binding_consistency(F.col("bindings")) >= settings.min_consistency)
    )
    coverage = F.size("covered") / F.col("length")
    is_literal = ~F.col("is_template")
    is_match = (F.size("covered") >= settings.min_covered) | (
        (coverage >= settings.min_coverage)
        & (is_literal | (F.size("slots") >= settings.min_slots))
    )
    union_cols = {"covered": "covered", "changed": "changed", "slots": "bindings.at"}
    changed_words, verbatim_words = (
        _array_union_agg(F.when(condition, F.col(col_name)))
        for condition, col_name in ((is_match, "changed"), (is_literal, "covered"))
    )
    return (
        alignments.groupBy(*group_cols)
        .agg(
            *(
                _array_union_agg(arrays).alias(name)
                for name, arrays in union_cols.items()
            )
        )
        .groupBy("excerpt", "item_id")
        .agg(
            F.max(F.when(is_match, coverage)).alias("coverage"),
            (F.size(F.array_except(changed_words, verbatim_words)) > 0).alias(
                "reparameterised"
            ),
            F.bool_and(F.when(is_match, F.col("is_chance"))).alias("is_chance"),
        )
        .filter(F.col("coverage").isNotNull())
    )


def _summarise_per_document(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings,
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``summarise`` to each excerpt's :func:`_leaks` and join the result to its documents."""

    def build() -> DataFrame:
        items = materialize(
            _item_ngrams(select_keyed_texts(benchmark, "item_id", "text"), settings)
        )
        ngrams = materialize(
            _match_excerpts(_candidate_document_ngrams(docs, items, settings), items)
        )
        # The join fans out these few rows, so they must not be coalesced into one partition first.
        partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        excerpts = (
            ngrams.drop("doc_id", "text_hash")
            .distinct()
            .repartition(partitions, "excerpt")
        )
        summary = materialize(summarise(_leaks(excerpts, items, settings)))
        doc_excerpts = ngrams.select("doc_id", "text_hash", "excerpt").distinct()
        return salted_join(
            doc_excerpts, summary, "excerpt", ["doc_id", "text_hash"]
        ).drop("excerpt")

    return materialize_with_cleanup(build)


def _summarise_leaks(leaks: DataFrame) -> DataFrame:
    """Aggregate per excerpt into ``n_items``, the ``best`` covered item and ``n_short_items``."""
    details = F.struct("item_id", "coverage", "reparameterised")
    is_leak = ~F.col("is_chance")
    rank = F.when(is_leak, F.struct(-F.col("coverage"), "reparameterised", "item_id"))
    return leaks.groupBy("excerpt").agg(
        F.count_if(is_leak).alias("n_items"),
        F.min_by(details, rank).alias("best"),
        F.count_if("is_chance").alias("n_short_items"),
    )


def _drop_chance_matches(leaks: DataFrame) -> DataFrame:
    return leaks.filter(~F.col("is_chance")).drop("is_chance")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text_hash``) and leaked ``item_id``.

    ``benchmark`` has the columns ``item_id`` and ``text``. ``coverage`` is the fraction of the item
    that matched, and ``reparameterised`` indicates whether any slot value differs from the item's.
    Texts are searched in full. Null and empty texts match nothing, duplicate rows on either side
    count once, a null id is treated like any other id, and the result is empty if either input is
    empty.
    """
    keyed_docs = select_keyed_texts(docs, id_col, text_col)
    return _summarise_per_document(
        keyed_docs, benchmark, settings, _drop_chance_matches
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Summarise :func:`find_leaks` per input row as a ``contaminated`` flag and ``n_items`` count.

    ``item_id``, ``coverage`` and ``reparameterised`` describe the best-covered item. Ties prefer
    unchanged values, then the lowest id. For a clean document they are null, 0 and false.
    ``n_short_items`` counts matched items that are too short to prove a leak. Document-item pairs
    are never materialised, however many of each share a template.
    """
    join_key = F.struct("doc_id", "text_hash").alias("key")
    keyed_docs = select_keyed_texts(docs, id_col, text_col)
    summary = _summarise_per_document(keyed_docs, benchmark, settings, _summarise_leaks)
    return (
        keyed_docs.select(join_key)
        .join(
            summary.select(join_key, "n_items", "best", "n_short_items"), "key", "left"
        )
        .select(
            "key.doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce("best.reparameterised", F.lit(False)).alias("reparameterised"),
            F.coalesce("n_short_items", F.lit(0)).alias("n_short_items"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` detects a leak, preserving all columns."""

    def select_contaminated(leaks: DataFrame) -> DataFrame:
        return _drop_chance_matches(leaks).select("excerpt").distinct()

    contaminated = _summarise_per_document(
        select_keyed_texts(docs, id_col, text_col),
        benchmark,
        settings,
        select_contaminated,
    )
    return anti_join_documents(docs, contaminated, id_col, text_col)
