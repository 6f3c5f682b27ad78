"""Tests for SimHash, threshold allocation and connected components against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from quartercast.llm import pigeonhole, queries, simhash
from quartercast.llm.frames import create_arrow_dataframe
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def find_pairs_within_hamming_distance(values, max_distance):
    return [
        (a, b)
        for a, b in product(values, values)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_allocates_minimum_cost_valid_thresholds():
    costs = np.random.default_rng(0).random((3, 6, 40)).cumsum(axis=1)
    valid_allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for i, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        optimal = min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, i].sum(),
        )
        assert tuple(thresholds + 1) == optimal


def test_correlated_bits_are_partitioned_together():
    bits = np.random.default_rng(0).integers(2, size=(2000, 64)).astype(float)
    bits[:, [17, 40, 63]] = bits[:, [3]]
    parts = pigeonhole.partition_bits_by_correlation(bits.T @ bits, len(bits), 3)
    assert sorted(np.concatenate(parts)) == list(range(64))
    assert any({3, 17, 40, 63} <= set(part) for part in parts)


@pytest.mark.parametrize(
    "distance, parts, tile_rows",
    [(4, None, 8), (4, None, 64), (4, 2, 1024), (6, 5, 16)],
)
def test_spanning_edges_preserve_connected_components(
    spark, distance, parts, tile_rows
):
    rng = Random(distance)
    values = [rng.getrandbits(64) for _ in range(10)]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 8)))
        values.append(rng.choice([values[0], rng.choice(values)]) ^ flip_mask)
    values = np.unique(np.array(values, "u8")).view("i8").tolist()
    fingerprints_df = create_arrow_dataframe(
        spark, [(value,) for value in values], "fingerprint long"
    )
    edges = pigeonhole.find_spanning_edges(
        fingerprints_df, distance, parts, tile_rows
    ).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_hamming_distance(values, distance)
    )


def test_skewed_bucket_is_split_into_small_tiles(spark):
    # Fingerprints that differ only in ten correlated bits collide in every other part's bucket.
    fingerprints_df = spark.range(1000).toDF("fingerprint")
    plan = pigeonhole.plan_probes(fingerprints_df, 4)
    entries = pigeonhole._build_tiled_entries(fingerprints_df, plan, 100).toPandas()
    members = entries[entries.is_probe == 0]
    probes = entries[entries.is_probe == 1]
    assert members.groupby("bucket").fingerprint.nunique().max() == 1000
    assert entries.groupby(["bucket", "tile"]).size().max() < 300

    # Each probe is paired with each member of its bucket exactly once.
    sides = members, probes
    tile_counts = [side.groupby(["bucket", "tile"]).size() for side in sides]
    distinct_counts = [side.groupby("bucket").fingerprint.nunique() for side in sides]
    assert (
        (tile_counts[0] * tile_counts[1]).sum()
        == (distinct_counts[0] * distinct_counts[1]).sum()
        > 0
    )


def test_groups_match_brute_force_on_edge_case_rows(spark):
    base_text = generate_text(1, 3000)
    rows = [
        (3, base_text),
        (2, base_text.upper()),
        (5, base_text + " more"),
        (6, "a B"),
        (7, "A\x0cb"),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    components = find_connected_components(
        values, find_pairs_within_hamming_distance(values, 4)
    )

    def get_component_id(value):
        return min(
            (n for n, other in fingerprints if other in components[value] and n),
            default=None,
        )

    result_rows = simhash.near_duplicate_groups(
        make_documents_df(spark, rows)
    ).collect()
    assert get_component_id(fingerprints[2][1]) == 2
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result_rows
    ) == (
        Counter(
            (doc_id, value, get_component_id(value)) for doc_id, value in fingerprints
        )
    )


@pytest.mark.usefixtures("no_broadcast")
def test_deduplicates_to_one_row_per_group(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (None, generate_text(906)), (None, generate_text(908))]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = Counter([901, 904, 905, 906, 907, 907, None])
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected


def test_query_formats_fingerprint_as_16_digit_unsigned_hex(spark, tmp_path):
    rows = [
        (0, None),
        *((doc_id, generate_text(doc_id)) for doc_id in range(1, 20)),
        (20, generate_text(1)),
    ]
    make_documents_df(spark, rows).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (n, f"{reference_fingerprint(text):016x}", n if n < 20 else 1)
        for n, text in rows
    ]
    assert sorted(queries.near_duplicates(spark, str(tmp_path)).collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []
