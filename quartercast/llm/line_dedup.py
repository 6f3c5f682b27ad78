"""Removes lines duplicated across many documents, such as banners, notices and licence lines.

Each long line is mapped to a 128-bit hash with its document and position. These occurrences are
range-partitioned by hash and sorted by document and position, so a single pass over each partition
sees a line's first occurrence before its duplicates. The result is joined back to each document as
a compressed bitmap of the lines to keep, rather than text. Only built-in Spark functions are used.

To handle skew, hot lines are salted into slices spread across partitions. The first pass resolves
all but the first few documents of each slice, and a small second pass ranks those across slices.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.llm.frames import (
    column,
    select_keyed_texts,
    passthrough_columns,
    text_hash,
)
from quartercast.llm.texts import WHITE_SPACE
from quartercast.operators.relational import fits_broadcast
from quartercast.sources.scratch import materialize, materialize_with_cleanup

_HASH_COLUMNS = ("high", "low")
_DOCUMENT_KEY = ("doc_id", "text_hash")
_WORD_BITS = 64

# Fraction of occurrences sampled to detect hot lines. Sampling only affects partitioning, never
# which lines are dropped.
_PROBED_SHARE = 1 / 32
_MIN_PROBED = 8
# Caps the broadcast table of hot lines at about 4 MB.
_MAX_HOT_LINES = 2**17


@dataclass(frozen=True)
class LineDedupSettings:
    """Thresholds for duplicate lines, and rules for which occurrences to keep.

    Lines are compared after trimming ASCII whitespace and lowercasing A to Z.
    """

    min_chars: int = 40
    min_documents: int = 5
    # Keep a duplicate line in the document with the highest id if true, or the lowest if false.
    keep_in_greatest: bool = True
    # Whether to keep only the line's first occurrence within that document.
    keep_once: bool = False

    def __post_init__(self) -> None:
        if self.min_chars < 0 or self.min_documents < 1:
            raise ValueError(
                "min_chars cannot be negative, and min_documents must be at least 1"
            )


def _text(name: str) -> Column:
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def _line_occurrences(docs: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return the hash, document key and ``position`` of each line of at least ``min_chars``."""
    lines = docs.select(*_DOCUMENT_KEY, F.posexplode(F.split(_text("text"), "\n")))
    stripped = lines.withColumn("line", F.btrim("col", F.lit(WHITE_SPACE)))
    normalized = stripped.filter(F.length("line") >= settings.min_chars).withColumn(
        "key", F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    hash_cols = (F.xxhash64(F.lit(name), "key").alias(name) for name in _HASH_COLUMNS)
    return normalized.select(*hash_cols, *_DOCUMENT_KEY, F.col("pos").alias("position"))


def _salt_hot_lines(occurrences: DataFrame) -> DataFrame:
    """Add a ``slice`` salt column, which is null except for hot lines.

    Both the number of slices and their size grow with the square root of the line's count.
    """
    num_slices = F.ceil(F.sqrt(F.col("count") / _MIN_PROBED))
    hot_lines = (
        occurrences.sample(_PROBED_SHARE, seed=0)
        .groupBy(*_HASH_COLUMNS)
        .count()
        .filter(F.col("count") > _MIN_PROBED)
        .orderBy(F.desc("count"), *_HASH_COLUMNS)
        .limit(_MAX_HOT_LINES)
        .select(*_HASH_COLUMNS, num_slices.alias("slices"))
    )
    # Include the partition id to spread exact duplicate rows across slices.
    salt = F.pmod(
        F.xxhash64(*_DOCUMENT_KEY, "position", F.spark_partition_id()), "slices"
    )
    joined = occurrences.join(
        F.broadcast(materialize(hot_lines)), list(_HASH_COLUMNS), "left"
    )
    return joined.withColumn("slice", salt).drop("slices")


def _rank_occurrences(
    occurrences: DataFrame, partition_cols: Sequence[str], settings: LineDedupSettings
) -> DataFrame:
    """Add the document's ``rank`` within ``partition_cols`` and an ``is_repeat`` flag."""
    doc_id = F.col("doc_id")
    doc_order = (
        doc_id.desc_nulls_last()
        if settings.keep_in_greatest
        else doc_id.asc_nulls_last()
    )
    sort_cols = doc_order, "text_hash", "position"
    window = Window.partitionBy(*partition_cols)
    rank_cols = {"rank": F.dense_rank().over(window.orderBy(doc_order))}
    if settings.keep_once:
        rank_cols["place"] = F.dense_rank().over(window.orderBy(*sort_cols))
    is_after_first = F.col("place" if settings.keep_once else "rank") > 1
    meets_threshold = F.max("rank").over(window) >= settings.min_documents
    partitioned = occurrences.repartitionByRange(*partition_cols).sortWithinPartitions(
        *partition_cols, *sort_cols
    )
    return partitioned.withColumns(rank_cols).withColumn(
        "is_repeat", is_after_first & meets_threshold
    )


def _find_duplicate_lines(
    occurrences: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return the document key and position of every line to drop."""
    is_unresolved = F.col("slice").isNotNull() & (
        F.col("rank") <= settings.min_documents
    )
    first_pass = materialize(
        _rank_occurrences(
            _salt_hot_lines(occurrences), [*_HASH_COLUMNS, "slice"], settings
        )
        .filter(F.col("is_repeat") | is_unresolved)
        .select(*occurrences.columns, is_unresolved.alias("is_open"))
    )
    second_pass = _rank_occurrences(
        first_pass.filter("is_open").distinct(), _HASH_COLUMNS, settings
    )
    line_key = (*_DOCUMENT_KEY, "position")
    duplicates = first_pass.filter(~F.col("is_open")).select(*line_key)
    return duplicates.union(second_pass.filter("is_repeat").select(*line_key))


def _encode_bitmaps(duplicates: DataFrame) -> DataFrame:
    def encode_entry(word: Column, index: Column) -> Column:
        prev_word_index = F.coalesce(F.get("words", index - 1)["word"], F.lit(-1))
        return F.struct(
            (word["word"] - prev_word_index - 1).alias("full"),
            word["bits"].alias("bits"),
        )

    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("position") % _WORD_BITS
    )
    word_index = F.floor(F.col("position") / _WORD_BITS).cast("int").alias("word")
    return (
        duplicates.groupBy(*_DOCUMENT_KEY, word_index)
        .agg(F.bitwise_not(F.bit_or(bit_mask)).alias("bits"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words"))
        .select(*_DOCUMENT_KEY, F.transform("words", encode_entry).alias("keep_bitmap"))
    )


def build_keep_bitmaps(
    docs: DataFrame,
    settings: LineDedupSettings = LineDedupSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build a ``keep_bitmap`` for each document (``doc_id``, ``text_hash``) with lines to drop.

    Bit ``i % 64`` of word ``i // 64`` is set if line ``i`` is kept. All-ones words are run-length
    encoded: each entry holds the number of ``full`` words skipped, then the next word's ``bits``.
    All lines after the last entry are kept.
    """

    def build() -> DataFrame:
        occurrences = materialize(
            _line_occurrences(select_keyed_texts(docs, id_col, text_col), settings)
        )
        return _encode_bitmaps(_find_duplicate_lines(occurrences, settings))

    return materialize_with_cleanup(build)


def kept_text(text: Column, bitmap: Column) -> Column:
    """Return the lines of ``text`` selected by ``bitmap``, joined with newlines."""

    def decode_entry(entry: Column) -> Column:
        full_words = F.array_repeat(F.lit(-1).cast("long"), entry["full"])
        return F.concat(full_words, F.array(entry["bits"]))

    def filter_lines(words: Column) -> Column:
        def should_keep(_: Column, position: Column) -> Column:
            word = F.get(words, F.floor(position / _WORD_BITS).cast("int"))
            return F.coalesce(F.bit_get(word, position % _WORD_BITS) == 1, F.lit(True))

        return F.array_join(F.filter(F.split(text, "\n"), should_keep), "\n")

    # Transform a single-element array so the bitmap is decoded once rather than once per line.
    decoded = F.array(F.flatten(F.transform(bitmap, decode_entry)))
    return F.when(
        F.size(bitmap) > 0, F.get(F.transform(decoded, filter_lines), 0)
    ).otherwise(text)


def drop_repeated_lines(
    docs: DataFrame,
    settings: LineDedupSettings = LineDedupSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Deduplicate lines across documents, returning one row per input row.

    The output has the ``keep`` columns, ``n_lines``, ``n_dropped``, ``keep_bitmap`` and
    ``kept_text``. A result column replaces any ``keep`` column of the same name.

    Null or empty text counts as one empty line, and ``kept_text`` is empty if every line is dropped.
    Time and memory per text are linear in its length. Rows with the same id count as one document,
    but all are returned. Null ids also count as one document, which ranks last when choosing where
    to keep a line. Empty input returns no rows.

    No text is shuffled if the materialized bitmaps are small enough to broadcast. Otherwise a
    shuffle hash join shuffles each text once, without sorting.
    """
    bitmaps = build_keep_bitmaps(docs, settings, id_col, text_col)
    bitmaps = bitmaps if fits_broadcast(bitmaps) else bitmaps.hint("shuffle_hash")
    text = F.col("text")
    bitmap = F.coalesce("keep_bitmap", F.array())
    dropped_counts = F.transform(
        bitmap, lambda entry: F.bit_count(F.bitwise_not(entry["bits"]))
    )
    result_cols = {
        "n_lines": F.regexp_count(text, F.lit("\n")).cast("long") + 1,
        "n_dropped": F.aggregate(
            dropped_counts, F.lit(0).cast("long"), lambda acc, x: acc + x
        ),
        "keep_bitmap": bitmap,
        "kept_text": kept_text(text, bitmap),
    }
    join_key = F.struct(column(id_col).alias("doc_id"), text_hash(text_col)).alias(
        "key"
    )
    passthrough = F.struct(*passthrough_columns(keep, list(result_cols))).alias("row")
    return (
        docs.select(join_key, passthrough, _text(text_col).alias("text"))
        .join(
            bitmaps.select(F.struct(*_DOCUMENT_KEY).alias("key"), "keep_bitmap"),
            "key",
            "left",
        )
        .select("row.*", *(value.alias(name) for name, value in result_cols.items()))
    )
