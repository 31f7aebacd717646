"""Audit replicas of WARC files with Merkle trees.

Records that start in the same offset range are hashed into a leaf, and adjacent ranges are hashed
together recursively, up to one root per file and replica. Ranges are fixed by offset, so corruption
in one does not affect the nodes of the others. An audit compares the roots, then descends only into
nodes that differ between replicas or have a malformed record in their subtree.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_set,
    explode,
    expr,
    format_string,
    get,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
)

from spikeyard.llm.frames import stage
from spikeyard.operators.keyed import lookup


class MerkleTrees(NamedTuple):
    """Tables of `replica`, `file`, `node`, `parent`, `hash` and `is_sound` (subtree is valid)."""

    # Ordered from the roots down to the leaf offset ranges.
    levels: list[DataFrame]
    # A record's node id is its offset.
    records: DataFrame


def build_trees(
    records: DataFrame, range_bytes: int = 1 << 16, fanout: int = 16
) -> MerkleTrees:
    """Build one Merkle tree per replica and file from the output of `warc.hash_records`.

    Each node hashes its children's positions and hashes in order. Duplicate rows count once.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    record_id_exprs = ["offset AS node", f"offset div {range_bytes} AS parent"]
    records = stage(records.selectExpr("*", *record_id_exprs))
    children = sort_array(collect_set(format_string("%016x%s", "node", F.hex("hash"))))
    max_leaf_id = records.agg(F.max("parent")).first()[0] or 0
    levels = []
    while not levels or fanout ** (len(levels) - 1) <= max_leaf_id:
        child_level = levels[0] if levels else records
        nodes = child_level.groupBy("replica", "file", "parent").agg(
            unhex(sha2(array_join(children, ""), 256)).alias("hash"),
            bool_and("is_sound").alias("is_sound"),
        )
        node_id_exprs = ["parent AS node", f"parent div {fanout} AS parent"]
        levels.insert(
            0,
            stage(
                nodes.selectExpr("replica", "file", *node_id_exprs, "hash", "is_sound")
            ),
        )
    return MerkleTrees(levels, records)


def _summarize_replicas(roots: DataFrame) -> DataFrame:
    """List the replicas with each file (`holders`) and with a well-formed copy (`witnesses`)."""
    return roots.groupBy("file").agg(
        expr("sort_array(collect_set(replica)) AS holders"),
        expr("sort_array(collect_set(IF(is_sound, replica, NULL))) AS witnesses"),
    )


def _mismatches(nodes: DataFrame, *details: str) -> DataFrame:
    """Return nodes that are missing, malformed or different in any holder, with their `copies`."""
    copy_struct = struct("replica", "hash", "is_sound", *details)
    is_mismatch = (
        "size(copies) != size(holders) OR size(array_distinct(copies.hash)) > 1"
    )
    return (
        nodes.groupBy("file", "node", "holders", "witnesses")
        .agg(sort_array(collect_set(copy_struct)).alias("copies"))
        .filter(f"{is_mismatch} OR array_contains(copies.is_sound, false)")
    )


def _get_child_nodes(nodes: DataFrame, mismatched: DataFrame) -> DataFrame:
    parents = stage(
        mismatched.selectExpr("file", "node AS parent", "holders", "witnesses")
    )
    return nodes.join(parents, ["file", "parent"])


def _reclassify_shifted_records(findings: DataFrame) -> DataFrame:
    """Revise findings whose expected (`due`) or actual (`held`) record only moved in its copy."""
    copy_keys = ["replica", "file"]
    moved = findings.select(*copy_keys, "due").intersect(
        findings.select(*copy_keys, "held")
    )
    for hash_col in ("due", "held"):
        flags = moved.selectExpr(
            *copy_keys, f"due AS {hash_col}", f"true AS {hash_col}_moved"
        )
        findings = findings.join(flags, [*copy_keys, hash_col], "left")
    finding_expr = """CASE
        WHEN due_moved THEN 'displaced'
        WHEN held_moved AND finding = 'altered' THEN 'missing'
        ELSE finding END"""
    remaining = findings.filter("held_moved IS NULL OR finding != 'unexpected'")
    unexpected = findings.filter(
        "due_moved AND held IS NOT NULL AND held_moved IS NULL"
    )
    unexpected = unexpected.withColumns(
        {"finding": lit("unexpected"), "one": get("own", 0)}
    )
    return remaining.withColumn("finding", expr(finding_expr)).union(unexpected)


def find_corrupt_records(trees: MerkleTrees, replicas: Sequence[str]) -> DataFrame:
    """Return `finding`, `length` and `target_uri` per corrupt `replica`, `file` and `offset`.

    The expected record at each offset is chosen by majority vote. Each valid record votes for
    itself, and a fully well-formed copy of the file with no record there votes for its absence.
    Copies that disagree with the majority are 'altered', 'missing' or 'unexpected'. Without a
    majority, an invalid byte range is 'malformed', even if all replicas share it, and the other
    copies are 'disputed'. An intact record shifted by inserted or deleted bytes is only 'displaced'
    and is reported at its expected offset. Replicas that lack the file are excluded.
    """
    is_selected = col("replica").isin(*replicas)
    roots, *lower_levels = (
        nodes.filter(is_selected) for nodes in (*trees.levels, trees.records)
    )
    frontier = roots.join(_summarize_replicas(roots), "file")
    for level in lower_levels:
        frontier = _get_child_nodes(level, _mismatches(frontier))

    votes = "size(filter(sound, other -> other.hash = copy.hash))"
    finding_expr = """CASE
        WHEN agreed IS NOT NULL AND size(own) = 0 THEN 'missing'
        WHEN agreed IS NOT NULL THEN IF(exists(own, c -> c.hash != agreed.hash), 'altered', NULL)
        WHEN n_for_none > size(sound) THEN IF(size(own) > 0, 'unexpected', NULL)
        WHEN array_contains(own.is_sound, false) THEN 'malformed'
        WHEN size(sound) > 0 THEN 'disputed' END"""
    majority = f"get(filter(sound, copy -> 2 * {votes} > size(sound) + n_for_none), 0)"
    findings = stage(
        _mismatches(frontier, "length", "target_uri")
        .withColumn("sound", expr("filter(copies, copy -> copy.is_sound)"))
        .withColumn("n_for_none", expr("size(array_except(witnesses, copies.replica))"))
        .selectExpr("*", f"{majority} AS agreed")
        .withColumn("replica", explode("holders"))
        .selectExpr("*", "filter(copies, copy -> copy.replica = replica) AS own")
        .selectExpr(
            "*",
            f"{finding_expr} AS finding",
            "coalesce(agreed, get(own, 0), copies[0]) AS one",
        )
        .filter("finding IS NOT NULL")
        .selectExpr("*", "agreed.hash AS due", "get(own, 0).hash AS held")
        .select("replica", "file", "node", "finding", "one", "own", "due", "held")
    )
    return _reclassify_shifted_records(findings).selectExpr(
        "replica", "file", "node AS offset", "finding", "one.length", "one.target_uri"
    )


def audit(trees: MerkleTrees, replicas: Sequence[str]) -> DataFrame:
    """Return the `find_corrupt_records` rows plus a null-offset row per remaining file and replica.

    The extra rows are marked 'missing' if the copy is absent, 'only_copy' if there is no other copy
    to verify it against, and 'intact' otherwise. Each row includes its copy's `root` hash, if any.
    The result is empty if there are no files.
    """
    roots = trees.levels[0].filter(col("replica").isin(*replicas))
    expected = _summarize_replicas(roots).select(
        "*", explode(lit(list(replicas))).alias("replica")
    )
    copy_keys = ["replica", "file"]
    copies = expected.join(
        roots.selectExpr(*copy_keys, "lower(hex(hash)) AS root"), copy_keys, "left"
    )
    default_finding = (
        "IF(root IS NULL, 'missing', IF(size(holders) = 1, 'only_copy', 'intact'))"
    )
    return (
        lookup(copies, find_corrupt_records(trees, replicas), copy_keys, "left")
        .withColumn("finding", expr(f"nvl(finding, {default_finding})"))
        .drop("holders", "witnesses")
    )
