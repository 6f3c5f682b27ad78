"""Pure-Python reference implementation of the Merkle manifest, with each tree level in a list."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256


def digest(*parts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated strings."""
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    """Return the leaf hash of an (id, source, language, length, text) row."""
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[tuple]]:
    """Return the root hash and each leaf's proof, as (left, right) sibling hashes per level."""
    positions, proofs = list(range(len(nodes))), [()] * len(nodes)
    while len(nodes) > 1:
        for leaf_index, position in enumerate(positions):
            start = position - position % arity
            siblings = nodes[start:position], nodes[position + 1 : start + arity]
            proofs[leaf_index] += (tuple(map("".join, siblings)),)
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def build_reference_manifest(rows: list[tuple], arity: int = 3) -> list[tuple]:
    """Return each row with its index within its source, leaf hash, subroot, root and proof."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    ):
        rows_by_source[row[1]].append(row)
    source_names = sorted(
        rows_by_source, key=lambda name: (name is not None, (name or "").encode())
    )
    subtrees = [
        build_merkle_tree(list(map(leaf_of, rows_by_source[name])), arity)
        for name in source_names
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row, index, leaf_of(row), subroot, root, leaf_proofs[index] + subroot_proof)
        for name, (subroot, leaf_proofs), subroot_proof in zip(
            source_names, subtrees, subroot_proofs
        )
        for index, row in enumerate(rows_by_source[name])
    ]
