"""In-memory reference implementation of a dataset's Merkle trees and inclusion proofs."""

from hashlib import sha256
from itertools import batched, groupby


def hash_parts(*parts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated parts."""
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(row: dict) -> str:
    """Hash a document's five fields."""
    values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return hash_parts(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def fold(leaf: str, proof: list[tuple[str, str]]) -> str:
    """Compute the Merkle root from a leaf hash and its inclusion proof."""
    for left, right in proof:
        leaf = hash_parts(left, leaf, right)
    return leaf


def _build_tree(nodes: list[str], arity: int) -> tuple[str, list[list]]:
    indices, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for proof, index in zip(proofs, indices):
            siblings, offset = groups[index // arity], index % arity
            proof.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        nodes, indices = [hash_parts(*siblings) for siblings in groups], [
            index // arity for index in indices
        ]
    return nodes[0], proofs


def build_proofs(rows: list[dict], arity: int = 3) -> list[tuple]:
    """Return (row, leaf hash, subroot, root, proof) for each document."""

    def source_key(row):
        return row["source"] is not None, (row["source"] or "").encode()

    def sort_key(row):
        return (
            source_key(row),
            row["doc_id"] is not None,
            row["doc_id"] or 0,
            leaf_hash(row),
        )

    if not rows:
        return []
    groups = [
        list(group) for _, group in groupby(sorted(rows, key=sort_key), source_key)
    ]
    trees = [_build_tree([leaf_hash(row) for row in group], arity) for group in groups]
    root, subroot_proofs = _build_tree([subroot for subroot, _ in trees], arity)
    return [
        (row, leaf_hash(row), subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]
