"""Tests for the manifest against a level-by-level reference Merkle tree. All rows are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quartercast.llm import manifest, queries
from quartercast.llm.frames import read_table, create_arrow_dataframe
from quartercast.llm.manifest import LEAF_FIELDS, MerkleFrontier, TreeShape
from tests.llm.plain_merkle import (
    digest,
    leaf_of,
    build_reference_manifest,
    build_merkle_tree,
)
from tests.llm.support import EDGE_CASE_ROWS, with_conflicting_columns

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def table(spark, rows):
    names = "tree", "index", "size", "digest", "order", "leaf", "claim"
    conflicting_columns = dict.fromkeys(names, F.lit(0))
    return with_conflicting_columns(
        create_arrow_dataframe(spark, rows, SCHEMA)
    ).withColumns(conflicting_columns)


def assert_matches_reference_manifest(manifest_df, rows, arity=3):
    actual = Counter(
        (*row[:-1], tuple(map(tuple, row.witness))) for row in manifest_df.collect()
    )
    assert actual == Counter(
        (row[0], *rest) for row, *rest in build_reference_manifest(rows, arity)
    )


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_frontier_matches_reference_tree_at_each_size(arity):
    for size in range(1, 90):
        nodes, witnesses = [digest(str(n)) for n in range(size)], [
            [] for _ in range(size)
        ]
        frontier = MerkleFrontier(arity, TreeShape(arity, 9).levels(size))
        for node, witness in zip(nodes, witnesses):
            frontier.append(node, [witness])
        root = frontier.close()
        proofs = [
            tuple((s["left"], s["right"]) for s in witness) for witness in witnesses
        ]
        assert (root, proofs) == build_merkle_tree(nodes, arity)


def test_sample_matches_reference_manifest(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    rows = list(
        map(
            tuple,
            read_table(spark, source_dir, "documents").select(*LEAF_FIELDS).collect(),
        )
    )
    assert_matches_reference_manifest(queries.dataset_manifest(spark, source_dir), rows)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("shape", [TreeShape(3, 2), TreeShape(2, 3)], ids=str)
def test_handles_edge_cases_across_tiers_partitions_and_batches(
    spark, configure, shape
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    # The last two source names sort in opposite orders by UTF-8 bytes and UTF-16 code units.
    sizes = {"hot": 100, None: 10, "": 9, "B": 8, "a": 1, "～": 2, "𝄞": 28}
    sizes |= {f"small {n}": 1 + n % 4 for n in range(12)}
    sources = [name for name, size in sizes.items() for _ in range(size)]
    rows = [
        (n * 37 % 251 - 50, name, "en", 3, f"t{n}") for n, name in enumerate(sources)
    ]
    rows += [(doc_id, "odd", None, None, text) for doc_id, text in EDGE_CASE_ROWS]
    rows += [(7, "copies", "-", 1, "x")] * 40
    assert_matches_reference_manifest(
        manifest.build_manifest(table(spark, rows), shape=shape), rows, shape.arity
    )


def test_single_row_root_equals_leaf_hash(spark):
    row = (1, None, "é", 0, "")
    (actual,) = manifest.build_manifest(
        table(spark, [row]), keep=["a.b", "leaf", "size"]
    ).collect()
    assert leaf_of(row) == digest("1:1-2:é1:00:")
    assert actual == ("extra", 0, 0, leaf_of(row), leaf_of(row), leaf_of(row), [])


def test_empty_input_returns_no_rows(spark):
    assert not manifest.build_manifest(table(spark, [])).collect()


def test_only_unmodified_copies_pass_verification(spark):
    rows = [
        (n, f"s{n % 2}", "en", 1, None if n == 4 else f"text {n}") for n in range(9)
    ]
    tampered_text = F.when(F.col("doc_id") == 3, "forged").otherwise(F.col("text"))
    docs_df = table(spark, rows).withColumn("received", tampered_text)
    audited_df = manifest.audit_copies(docs_df, {"text": "received"})
    audited_rows = audited_df.collect()
    assert [row.doc_id for row in audited_rows if not row.verified] == [3]
    assert all(row.verified == (row.folded_root == row.root) for row in audited_rows)

    # Deliberately tamper with the stored manifest so that it lists the forged row.
    forged_leaf = F.when(F.col("doc_id") == 3, leaf_of((3, "s1", "en", 1, "forged")))
    manifest_df = audited_df.withColumn("leaf", forged_leaf.otherwise(F.col("leaf")))
    copies_df = table(spark, [*rows, rows[0], (9, "s1", "en", 1, "added")]).withColumn(
        "text", tampered_text
    )
    result_rows = manifest.verify_copies(
        copies_df, manifest_df, audited_rows[0].root
    ).collect()
    assert len(result_rows) == 11
    assert sorted(row.doc_id for row in result_rows if not row.verified) == [3, 9]
