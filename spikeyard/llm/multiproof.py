"""Octopus multiproofs: task-local proof generation for one partition of a manifest's leaves.

The paths from adjacent leaves to the root converge quickly. Any node on one of these paths can be
derived, so only off-path siblings have to be fetched.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa

# Id of the tree built over the subroots. A source tree's id is its leaf index in this top tree.
TOP_TREE_ID = -1

_REQUEST_SCHEMA = pa.schema(
    {
        "partition": pa.int64(),
        "tree": pa.int64(),
        "level": pa.int32(),
        "index": pa.int64(),
    }
)


def tree_height(size: int, arity: int) -> int:
    """Return the number of levels above the leaves in a tree with `size` leaves."""
    levels = 0
    while arity**levels < size:
        levels += 1
    return levels


def _iter_sibling_groups(
    leaves: Iterable[int], size: int, arity: int
) -> Iterator[tuple[int, int, range]]:
    """Yield (level, parent, children) for each sibling group on the leaves' paths, bottom-up."""
    on_path = leaves
    for level in range(tree_height(size, arity)):
        width = -(-size // arity**level)
        on_path = sorted({index // arity for index in on_path})
        for parent in on_path:
            yield level, parent, range(parent * arity, min((parent + 1) * arity, width))


def _iter_off_path_siblings(
    leaves: Iterable[int], size: int, arity: int
) -> Iterator[tuple[int, int]]:
    """Yield (level, index) for each sibling that cannot be derived from the given leaves."""
    derived = {(0, index) for index in leaves}
    for level, parent, children in _iter_sibling_groups(leaves, size, arity):
        yield from (
            (level, child) for child in children if (level, child) not in derived
        )
        derived.add((level + 1, parent))


def _iter_rows(table: pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in columns))


def _group_leaves_by_tree(
    leaves: pa.Table, n_sources: int
) -> dict[tuple[int, int], list[int]]:
    """Group leaf indexes by (tree, size). The top tree, indexed by source tree id, comes last."""
    indexes = defaultdict(list)
    for tree, size, index in _iter_rows(leaves, "tree", "size", "index"):
        indexes[tree, size].append(index)
    return {**indexes, (TOP_TREE_ID, n_sources): [tree for tree, _ in indexes]}


def find_missing_nodes(n_sources: int, arity: int, leaves: pa.Table) -> pa.Table:
    """Return the keys of the nodes that one partition of leaves has to fetch."""
    partition = leaves["partition"][0].as_py()
    requests = [
        {"partition": partition, "tree": tree, "level": level, "index": index}
        for (tree, size), indexes in _group_leaves_by_tree(leaves, n_sources).items()
        for level, index in _iter_off_path_siblings(indexes, size, arity)
    ]
    return pa.Table.from_pylist(requests, _REQUEST_SCHEMA)


def expand_proofs(
    n_sources: int, arity: int, leaves: pa.Table, nodes: pa.Table
) -> pa.Table:
    """Add `subroot` and `proof` to a partition, given the nodes `find_missing_nodes` requested."""
    hashes = dict(
        zip(_iter_rows(nodes, "tree", "level", "index"), nodes["hash"].to_pylist())
    )
    leaf_rows = list(_iter_rows(leaves, "tree", "index", "leaf"))
    hashes.update(((tree, 0, index), leaf) for tree, index, leaf in leaf_rows)

    # Store each proof step once; paths that share a step reference it by index.
    lefts, rights, paths = [], [], defaultdict(list)
    for (tree, size), indexes in _group_leaves_by_tree(leaves, n_sources).items():
        sibling_groups = []
        for level, parent, children in _iter_sibling_groups(indexes, size, arity):
            child_hashes = [hashes[tree, level, child] for child in children]
            hashes[tree, level + 1, parent] = sha256(
                "".join(child_hashes).encode()
            ).hexdigest()
            sibling_groups.append((level, parent, children, child_hashes))
        hashes[TOP_TREE_ID, 0, tree] = hashes[tree, tree_height(size, arity), 0]
        for level, parent, children, child_hashes in reversed(sibling_groups):
            for position, child in enumerate(children):
                paths[tree, level, child] = [
                    len(lefts),
                    *paths[tree, level + 1, parent],
                ]
                lefts.append("".join(child_hashes[:position]))
                rights.append("".join(child_hashes[position + 1 :]))

    full_paths = [
        paths[tree, 0, index] + paths[TOP_TREE_ID, 0, tree]
        for tree, index, _ in leaf_rows
    ]
    step_indexes = pa.array(full_paths, pa.list_(pa.int32()))
    sibling_arrays = [pa.array(side, pa.string()) for side in (lefts, rights)]
    steps = pa.StructArray.from_arrays(sibling_arrays, ["left", "right"]).take(
        step_indexes.values
    )
    subroots = pa.array(
        [hashes[TOP_TREE_ID, 0, tree] for tree, _, _ in leaf_rows], pa.string()
    )
    proofs = pa.ListArray.from_arrays(step_indexes.offsets, steps)
    return leaves.append_column("subroot", subroots).append_column("proof", proofs)
