"""Builds a Merkle manifest: a root hash for a dataset and an inclusion proof (witness) per row.

Rows are the leaves of one tree per source, and those subroots are the leaves of a top-level tree.
Nodes are appended in order to a frontier of subtrees that hold their leaves' partial proofs. A
completed subtree adds its digest to its left siblings' proofs, and their digests to its own.

Each tree is split into aligned blocks that are distributed across tasks, so neither a large source
nor a large number of sources causes skew. Block roots form the next tier, which is processed the
same way, and each block root's proof completes the proofs within its block. Tiers are hashed
bottom-up, then proofs are built top-down, so the leaf proofs, which dominate the data volume, are
never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartercast.llm.frames import (
    Batches,
    Columns,
    column,
    passthrough_columns,
    map_batches,
)
from quartercast.sources.scratch import materialize, materialize_with_cleanup

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# One step per level, holding the concatenated digests of the left and of the right siblings.
MerkleProof = list[dict[str, str]]
_PROOF_SCHEMA = "array<struct<left: string, right: string>>"

_RESULT_COLUMNS = ("leaf_index", "leaf", "subroot", "root", "witness")
_PROOFS_PER_BATCH = 2048


@dataclass(frozen=True)
class TreeShape:
    """The tree's arity and levels per block. ``block_levels`` does not affect the results."""

    arity: int = 3
    block_levels: int = 6

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "a node needs at least two children, and a block at least one level"
            )

    @property
    def block_size(self) -> int:
        """The number of nodes in a full block."""
        return self.arity**self.block_levels

    def levels(self, size: int) -> int:
        """Return the height of each block in a tier of ``size`` nodes."""
        return sum(self.arity**level < size for level in range(self.block_levels))


def leaf_hash(*fields: Column | str) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<bytes>:<text>``, or ``-`` if null."""
    texts = [(column(f) if isinstance(f, str) else f).cast("string") for f in fields]
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(
        F.concat(*(F.coalesce(text, F.lit("-")) for text in length_prefixed)), 256
    )


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and proof. Only the original leaf gives the manifest root."""

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(F.concat(step["left"], node, step["right"]), 256)

    return F.aggregate(proof, leaf, hash_parent)


def concat_sibling_hashes(proof: Column) -> Column:
    """Concatenate a proof's sibling digests, bottom-up and left to right within each level."""
    return F.array_join(
        F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""
    )


class _Subtree(NamedTuple):
    digest: str
    witnesses: list[MerkleProof]
    # The last step of every proof in ``witnesses``, shared by reference.
    step: dict[str, str]


class MerkleFrontier:
    """The unmerged subtrees of an append-only Merkle tree, fewer than ``arity`` per level."""

    def __init__(self, arity: int, levels: int) -> None:
        self._arity = arity
        self._open: list[list[_Subtree]] = [[] for _ in range(levels)]
        self._root = ""

    def append(self, digest: str, proofs: list[MerkleProof], level: int = 0) -> None:
        """Add a completed subtree. Its leaf ``proofs`` are extended in place as the tree grows."""
        if level == len(self._open):
            self._root = digest
            return
        siblings = self._open[level]
        for sibling in siblings:
            sibling.step["right"] += digest
        step = {"left": "".join(sibling.digest for sibling in siblings), "right": ""}
        for proof in proofs:
            proof.append(step)
        siblings.append(_Subtree(digest, proofs, step))
        if len(siblings) == self._arity:
            self._complete(level)

    def close(self) -> str:
        """Merge the remaining partial sibling groups and return the root."""
        for level in range(len(self._open)):
            if self._open[level]:
                self._complete(level)
        return self._root

    def _complete(self, level: int) -> None:
        children, self._open[level] = self._open[level], []
        digest = hashlib.sha256(
            "".join(child.digest for child in children).encode()
        ).hexdigest()
        self.append(
            digest,
            [proof for child in children for proof in child.witnesses],
            level + 1,
        )


def _assign_node_indices(nodes: DataFrame) -> DataFrame:
    """Add each node's ``index`` in its ``tree`` (by ``order`` and digest) and the tree's ``size``.

    Rows are numbered within sorted range partitions, then offset by their tree's row count in the
    preceding partitions. For any one tree, a task or window therefore sees at most one partition
    of rows or one count per partition.
    """

    def build() -> DataFrame:
        # Materialize so that the range partitioner's sampling pass does not rehash the texts.
        hashed = materialize(nodes.withColumn("copy", F.monotonically_increasing_id()))
        sort_cols = "tree", "order", "digest", "copy"
        position_cols = {
            "range": F.spark_partition_id(),
            "place": F.monotonically_increasing_id(),
        }
        partitioned = (
            hashed.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumns(position_cols)
        )
        partitioned = materialize(partitioned.drop("order", "copy"))
        window = Window.partitionBy("tree")
        start_index = F.sum("count").over(window.orderBy("range")) - F.col("count")
        join_key = F.struct("tree", "range").alias("share")
        offsets = (
            partitioned.groupBy("tree", "range")
            .agg(F.count("*").alias("count"), F.min("place").alias("first"))
            .withColumns(
                {
                    "shift": start_index - F.col("first"),
                    "size": F.sum("count").over(window),
                }
            )
            .select(join_key, "shift", "size")
        )
        index = (F.col("place") + F.col("shift")).alias("index")
        joined = partitioned.select("*", join_key).join(materialize(offsets), "share")
        return joined.select("tree", index, "size", "digest", "row")

    return materialize_with_cleanup(build)


def _assign_blocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    index = F.col("index")
    is_last = ((index + 1) % shape.block_size == 0) | (index + 1 == F.col("size"))
    return nodes.withColumns(
        {"block": F.expr(f"index div {shape.block_size}"), "is_last": is_last}
    )


def _partition_by_block(df: DataFrame) -> DataFrame:
    return df.repartition("tree", "block").sortWithinPartitions(
        "tree", "block", "index"
    )


def _iter_rows(batch: pa.RecordBatch, *col_names: str) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in col_names))


def _block_roots(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Compute the root of each block to form the next tier."""

    def hash_blocks(batches: Batches) -> Iterator[Columns]:
        frontier = None
        for batch in batches:
            roots = []
            for digest, size, is_last in _iter_rows(batch, "digest", "size", "is_last"):
                frontier = frontier or MerkleFrontier(shape.arity, shape.levels(size))
                frontier.append(digest, [])
                if is_last:
                    roots.append(frontier.close())
                    frontier = None
            yield *batch.filter(batch["is_last"]).select(
                ["tree", "block", "size"]
            ).columns, roots

    blocks = _partition_by_block(_assign_blocks(nodes.drop("row"), shape))
    roots = map_batches(
        blocks, hash_blocks, "tree string, index long, size long, digest string"
    )
    return roots.withColumn("size", F.expr(f"(size - 1) div {shape.block_size} + 1"))


def _build_block_proofs(
    nodes: DataFrame, roots: DataFrame, shape: TreeShape
) -> DataFrame:
    """Add a complete proof to each node, given the proofs of the block ``roots``.

    A block's root has a null index, so it sorts immediately before the block's nodes.
    """
    node_cols = nodes.columns
    inherited_cols = ("witness", "subroot", "root")

    def build_proofs(batches: Batches) -> Iterator[Columns]:
        frontier, block_root, partial_proofs, completed, pending_batches = (
            None,
            None,
            [],
            [],
            [],
        )
        for batch in batches:
            for digest, size, is_last, header in _iter_rows(
                batch, "digest", "size", "is_last", "above"
            ):
                if header:
                    block_root = header
                    continue
                frontier = frontier or MerkleFrontier(shape.arity, shape.levels(size))
                partial_proofs.append([])
                frontier.append(digest, partial_proofs[-1:])
                if is_last:
                    frontier.close()
                    root_proof, *digests = (block_root[name] for name in inherited_cols)
                    completed += [
                        (proof + root_proof, *digests) for proof in partial_proofs
                    ]
                    frontier, partial_proofs = None, []
            node_batch = batch.filter(batch["index"].is_valid()).select(node_cols)
            rows = pa.concat_batches([*pending_batches, node_batch])
            for start in range(0, len(completed), _PROOFS_PER_BATCH):
                chunk = completed[start : start + _PROOFS_PER_BATCH]
                yield *rows.slice(start, len(chunk)).columns, *zip(*chunk)
            pending_batches = [rows.slice(len(completed))]
            completed = []

    headers = roots.select(
        "tree", F.col("index").alias("block"), F.struct(*inherited_cols).alias("above")
    )
    blocks = _partition_by_block(
        _assign_blocks(nodes, shape).unionByName(headers, allowMissingColumns=True)
    )
    proof_fields = StructType.fromDDL(
        f"witness {_PROOF_SCHEMA}, subroot string, root string"
    )
    return map_batches(
        blocks,
        build_proofs,
        StructType([*blocks.select(*node_cols).schema, *proof_fields]),
    )


def _attach_proofs(
    leaves: DataFrame,
    shape: TreeShape,
    attach_root_proofs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add a proof to each leaf. ``attach_root_proofs`` supplies each tree's proof suffix."""
    tiers = [_assign_node_indices(leaves)]
    (max_tree_size,) = tiers[0].agg(F.coalesce(F.max("size"), F.lit(0))).first()
    while max_tree_size > shape.block_size ** (len(tiers) - 1) or len(tiers) == 1:
        tiers.append(materialize(_block_roots(tiers[-1], shape)))
    nodes = attach_root_proofs(tiers.pop())
    for tier in reversed(tiers):
        nodes = _build_block_proofs(tier, nodes, shape)
    return nodes


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    shape: TreeShape = TreeShape(),
    id_col: str = "doc_id",
    source_col: str = "source",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Build a Merkle manifest with one row per input row.

    The output has the ``keep`` columns, ``leaf_index``, ``leaf``, ``subroot``, ``root`` and
    ``witness`` (the inclusion proof). A result column replaces any ``keep`` column of the same name.

    A leaf is the :func:`leaf_hash` of the row's ``fields``, so null and empty text hash differently.
    Text of any length is read once, and only its hash is passed on. Each source's leaves are sorted
    by id (nulls first), then by hash, and duplicate rows each get a leaf. Nodes are hashed in groups
    of ``arity``, including a final partial group, until one remains. Subroots are sorted bytewise by
    source, nulls first. For single-row input, the leaf is the root and the proof is empty. Empty
    input returns no rows.
    """

    def attach_empty_proof(root: DataFrame) -> DataFrame:
        proof_cols = {
            "witness": F.array().cast(_PROOF_SCHEMA),
            "subroot": F.lit(None).cast("string"),
        }
        return root.withColumns({**proof_cols, "root": F.col("digest")})

    def attach_subroot_proofs(subroots: DataFrame) -> DataFrame:
        source, digest = F.col("tree"), F.col("digest")
        leaf_cols = {"tree": F.lit(""), "order": source, "row": source}
        proofs = _attach_proofs(
            subroots.withColumns(leaf_cols).select(*leaf_cols, digest),
            shape,
            attach_empty_proof,
        )
        subroot_cols = {
            "tree": F.col("row"),
            "index": F.lit(0).cast("long"),
            "subroot": digest,
        }
        return proofs.withColumns(subroot_cols)

    leaves = docs.select(
        F.make_valid_utf8(column(source_col).cast("string")).alias("tree"),
        column(id_col).alias("order"),
        leaf_hash(*fields).alias("digest"),
        F.struct(*passthrough_columns(keep or [id_col], _RESULT_COLUMNS)).alias("row"),
    )
    renames = {"index": "leaf_index", "digest": "leaf"}
    manifest = _attach_proofs(leaves, shape, attach_subroot_proofs)
    return manifest.withColumnsRenamed(renames).select("row.*", *_RESULT_COLUMNS)


def audit_copies(
    docs: DataFrame,
    copy_cols: Mapping[str, str],
    fields: Sequence[str] = LEAF_FIELDS,
    shape: TreeShape = TreeShape(),
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Run :func:`build_manifest` and verify the copy stored in each row against that row's proof.

    ``copy_cols`` maps each field that may differ to the column holding the copy's value. The output
    has ``doc_id``, the manifest columns, the copy's recomputed ``folded_root``, and ``verified``.
    """
    copy_hash = leaf_hash(*(copy_cols.get(name, name) for name in fields)).alias(
        "claim"
    )
    field_cols = [column(name).alias(f"field_{i}") for i, name in enumerate(fields)]
    key_cols = column(id_col).alias("doc_id"), column(source_col).alias("source")
    df = docs.select(*field_cols, *key_cols, copy_hash)
    manifest = build_manifest(
        df, df.columns[: len(field_cols)], shape, keep=["doc_id", "claim"]
    )
    recomputed = manifest.withColumn(
        "folded_root", root_from_proof(F.col("claim"), F.col("witness"))
    )
    return recomputed.withColumn(
        "verified", F.col("folded_root") == F.col("root")
    ).drop("claim")


def verify_copies(
    copies: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = LEAF_FIELDS,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return the ``doc_id``, ``leaf`` and a ``verified`` flag for each row of ``copies``.

    A row is verified if the stored ``manifest`` has a proof linking its leaf to the trusted
    ``root``. Modified or added rows fail even if the manifest was altered to match. Proofs are
    checked map-side, so only leaves are shuffled.
    """
    valid_entries = manifest.filter(
        root_from_proof(F.col("leaf"), F.col("witness")) == root
    )
    verified_leaves = materialize(
        valid_entries.select("leaf", F.lit(True).alias("verified")).distinct()
    )
    leaves = copies.select(
        column(id_col).alias("doc_id"), leaf_hash(*fields).alias("leaf")
    )
    joined = leaves.join(verified_leaves, "leaf", "left").fillna({"verified": False})
    return joined.select("doc_id", "leaf", "verified")
