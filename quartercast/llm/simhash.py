"""Near-duplicate detection by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat
from operator import getitem

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quartercast.llm.arrays import concat_ranges
from quartercast.llm.frames import (
    column,
    select_keyed_texts,
    map_texts,
    text_hash,
    anti_join_documents,
)
from quartercast.llm.pigeonhole import find_spanning_edges
from quartercast.llm.texts import TextBatch
from quartercast.operators.graphs import connected_components
from quartercast.operators.relational import salted_join
from quartercast.sources.scratch import materialize, materialize_with_cleanup

_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate detection settings. ``parts`` and ``tile_rows`` only affect performance."""

    shingle_words: int = 4
    max_distance: int = 4
    # The number of bit partitions; by default it is derived from the number of fingerprints.
    parts: int | None = None
    tile_rows: int = 1024


def _fingerprint_batch(texts: TextBatch, shingle_words: int) -> np.ndarray:
    words = TextBatch(
        b" ".join((text or b"").lower().split()) for text in texts.values
    ).words()
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    last_words = first_words + np.repeat(widths - 1, shingle_counts)
    spans = map(
        slice, memoryview(words.starts[first_words]), memoryview(words.ends[last_words])
    )
    digests = map(
        xxh64_intdigest, map(getitem, repeat(words.raw), spans), repeat(_SEED)
    )
    hashes = np.fromiter(digests, "<u8", len(first_words))
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = 4,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute each row's 64-bit ``fingerprint``, the bitwise majority of its XXH64 shingle hashes.

    The full text is ASCII-lower-cased and split on ASCII whitespace. Repeated shingles all count,
    and a tied bit is 0. A text with too few words forms one shingle; a null or blank text gives 0.
    """

    def hash_batch(texts: TextBatch) -> list[np.ndarray]:
        return [_fingerprint_batch(texts, shingle_words)]

    return map_texts(docs, text_col, hash_batch, "fingerprint long", keep)


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``fingerprint``, ``group`` and ``component_id``.

    A ``group`` is a connected component of fingerprint pairs within ``settings.max_distance``.
    ``component_id`` is its minimum id, or null if all its ids are null. Null and blank texts share
    the fingerprint 0. Duplicate rows are preserved, and empty input returns no rows.

    Only distinct fingerprints are searched, so exact duplicates add no search cost.
    """

    def build_groups() -> DataFrame:
        keyed_df = select_keyed_texts(docs, id_col, text_col)
        key_cols = ["doc_id", "text_hash"]
        hashed_df = materialize(
            compute_fingerprints(keyed_df, settings.shingle_words, keep=key_cols)
        )
        min_id = F.min("doc_id").alias("least_id")
        distinct_df = materialize(hashed_df.groupBy("fingerprint").agg(min_id))
        fingerprints = distinct_df.select("fingerprint")
        edges = find_spanning_edges(
            fingerprints, settings.max_distance, settings.parts, settings.tile_rows
        )
        components = connected_components(edges).toDF("fingerprint", "group")
        labelled_df = materialize(
            distinct_df.join(components, "fingerprint", "left").withColumn(
                "group", F.coalesce("group", "fingerprint")
            )
        )
        groups = labelled_df.groupBy("group").agg(
            F.min("least_id").alias("component_id")
        )
        group_lookup = salted_join(
            labelled_df.drop("least_id"), groups, "group", ["fingerprint"]
        )
        grouped_df = salted_join(
            hashed_df, materialize(group_lookup), "fingerprint", ["doc_id"]
        )
        return grouped_df.select(
            "doc_id", "text_hash", "fingerprint", "group", "component_id"
        )

    return materialize_with_cleanup(build_groups)


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to one row per group, keeping the row with the minimum id and all its columns.

    A row with a null id is kept only if all ids in its group are null. Ties on id are broken by a
    content hash, so the result is deterministic. Null and blank texts form one group, and empty
    input returns no rows.

    Duplicates are removed by an anti-join on their keys, which avoids shuffling most texts.
    Retained rows that share their id and text with another row require a sort.
    """
    groups = near_duplicate_groups(docs, settings, id_col, text_col)
    key = F.struct("doc_id", "text_hash")
    min_key = F.min_by(key, F.struct(F.col("doc_id").isNull(), key)).alias("key")
    canonical_keys = groups.groupBy("group").agg(min_key)
    key_counts = (
        groups.groupBy(key.alias("key")).count().join(canonical_keys, "key", "left")
    )
    duplicate_keys = materialize(
        key_counts.filter(F.col("group").isNull() | (F.col("count") > 1))
    )
    unique_docs = anti_join_documents(
        docs, duplicate_keys.select("key.*"), id_col, text_col
    )
    tied_keys = duplicate_keys.filter(F.col("group").isNotNull()).select("key")
    if tied_keys.isEmpty():
        return unique_docs
    join_key = F.struct(column(id_col).alias("doc_id"), text_hash(text_col)).alias(
        "key"
    )
    dedup_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return unique_docs.union(
        docs.select(join_key, F.struct("*").alias("row"))
        .join(materialize(tied_keys), "key", "left_semi")
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter(F.col("copy") == 1)
        .select("row.*")
    )
