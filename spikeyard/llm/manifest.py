"""Merkle manifest for a dataset: a root hash that commits to every row, plus inclusion proofs.

Each source's rows, sorted by id, are the leaves of a tree whose root is the source's *subroot*. The
subroots, sorted by source, are the leaves of the top tree (`TOP_TREE_ID`). A parent node is the
SHA-256 of its children's concatenated hex digests. Nodes are keyed by `tree`, `level` and `index`.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    nvl,
    octet_length,
    sha2,
)

from spikeyard.llm import multiproof
from spikeyard.llm.frames import literal_table, stage
from spikeyard.llm.multiproof import TOP_TREE_ID
from spikeyard.operators.keyed import lookup, union_by_name
from spikeyard.operators.ordered import number_rows, with_preceding_aggregates

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEAVES_PER_PARTITION = 4096
_NODE_KEY = ["tree", "level", "index"]


class Manifest(NamedTuple):
    """The Merkle trees of a dataset and their metadata.

    `leaves` has one row per document: `doc_id`, `source`, the `leaf` hash, its global `ordinal`,
    and its `index` in a `tree` of `size` leaves. `nodes` holds the `hash` of every node.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    n_sources: int
    arity: int
    fields: Sequence[str]


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row. Values are length-prefixed, so distinct rows never share an encoding."""
    values = [col(name).cast("string") for name in fields]
    encoded = [nvl(concat(octet_length(v), lit(":"), v), lit("-")) for v in values]
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root hash from a leaf hash and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def _build_tree_levels(
    leaves: DataFrame, max_tree_size: int, arity: int, nodes_per_tile: int
) -> DataFrame:
    """Build all nodes of a forest from its leaves, each with the `width` of its level.

    Nodes are grouped into tiles of whole subtrees, so one shuffle computes several levels.
    """
    height = multiproof.tree_height(max_tree_size, arity)
    tile_height = max(1, multiproof.tree_height(nodes_per_tile + 1, arity) - 1)
    node_dfs = [
        leaves.selectExpr("tree", "0 AS level", "index", "hash", "size AS width")
    ]
    for base_level in range(0, height, tile_height):
        tiles = (
            node_dfs[-1]
            .filter(f"level = {base_level} AND width > 1")
            .groupBy("tree", "width", expr(f"index div {arity**tile_height} AS tile"))
            .agg(expr("sort_array(collect_list(struct(index, hash))).hash AS up0"))
        )
        for offset in range(1, tile_height + 1):
            parents_sql = f"""transform(sequence(1, size(up{offset - 1}), {arity}),
                first -> sha2(array_join(slice(up{offset - 1}, first, {arity}), ''), 256))"""
            tiles = tiles.withColumn(f"up{offset}", expr(parents_sql))
        levels_sql = ", ".join(
            f"struct({base_level + offset} AS level, {arity**offset}L AS span, up{offset} AS hashes)"
            for offset in range(1, tile_height + 1)
        )
        nodes = (
            tiles.selectExpr("tree", "width", "tile", f"inline(array({levels_sql}))")
            .filter(f"width * {arity} > span")
            .selectExpr("*", "posexplode(hashes) AS (place, hash)")
            .selectExpr(
                "tree",
                "level",
                f"tile * ({arity**tile_height} div span) + place AS index",
                "hash",
                "(width + span - 1) div span AS width",
            )
        )
        node_dfs.append(stage(nodes))
    return union_by_name(node_dfs)


def build_manifest(
    docs: DataFrame,
    arity: int = 3,
    fields: Sequence[str] = FIELDS,
    nodes_per_tile: int = 2500,
) -> Manifest:
    """Hash each row's `fields` into one Merkle tree per `source` and combine them under one root.

    Each group of `arity` consecutive nodes gets a parent, as does a final partial group. A
    single-leaf tree uses that leaf as its subroot. Null sources and ids sort first, and rows with
    the same id sort by hash. Duplicate rows each get a leaf. Null and empty values hash
    differently, and texts of any length are hashed in full, before any shuffle. Other columns are
    ignored. An empty table has no leaves and no root.

    No task holds more than `nodes_per_tile` nodes at once, regardless of source size.
    """
    if arity < 2:
        raise ValueError("arity must be at least 2")
    hashed = stage(docs.select("doc_id", "source", leaf_hash(fields).alias("leaf")))
    ordered = number_rows(hashed, ["source", "doc_id", "leaf"], "ordinal", after=-1)
    source_ranges = ordered.groupBy("source").agg(
        F.min("ordinal").alias("first"), count("*").alias("size")
    )
    sources = number_rows(source_ranges, ["source"], "tree", after=-1)
    n_sources, max_tree_size = sources.selectExpr(
        "count(*)", "nvl(max(size), 0)"
    ).first()
    indexed = lookup(ordered, sources, ["source"]).withColumn(
        "index", expr("ordinal - first")
    )
    leaves = stage(indexed.drop("first"))

    forest = _build_tree_levels(
        leaves.withColumnRenamed("leaf", "hash"), max_tree_size, arity, nodes_per_tile
    )
    subroots = forest.filter("width = 1").selectExpr(
        f"{TOP_TREE_ID}L AS tree", "tree AS index", "hash", f"{n_sources}L AS size"
    )
    top_tree = _build_tree_levels(subroots, n_sources, arity, nodes_per_tile)
    root_row = top_tree.filter("width = 1").first()
    nodes = forest.unionByName(top_tree).drop("width")
    return Manifest(
        leaves, nodes, root_row and root_row.hash, n_sources, arity, tuple(fields)
    )


def write_manifest(manifest: Manifest, path: str) -> None:
    """Write a manifest to a new directory. The summary is written last as a completion marker."""
    leaves, nodes, *metadata = manifest
    leaves.write.parquet(f"{path}/leaves")
    nodes.write.parquet(f"{path}/nodes")
    schema = "root: string, n_sources: bigint, arity: int, fields: array<string>"
    summary = dict(zip(Manifest._fields[2:], metadata))
    literal_table(leaves.sparkSession, [summary], schema).write.parquet(
        f"{path}/summary"
    )


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a manifest written by `write_manifest`."""
    leaves, nodes, summary = (
        spark.read.parquet(f"{path}/{table}")
        for table in ("leaves", "nodes", "summary")
    )
    return Manifest(leaves, nodes, *summary.first())


def _assign_partitions(leaves: DataFrame, leaves_per_partition: int) -> DataFrame:
    return leaves.withColumn("partition", expr(f"ordinal div {leaves_per_partition}"))


def build_multiproofs(
    manifest: Manifest,
    leaves: DataFrame,
    leaves_per_partition: int = LEAVES_PER_PARTITION,
) -> DataFrame:
    """Return the minimal set of nodes needed to prove each `partition` of the given leaves.

    A partition is a range of ordinals. Each requests the nodes it cannot derive from its leaves,
    and a single join fetches them. A complete partition needs only the nodes on its two boundaries.
    """
    positions = _assign_partitions(
        leaves.select("ordinal", "tree", "size", "index"), leaves_per_partition
    )
    tree_params = manifest.n_sources, manifest.arity
    requests = positions.groupBy("partition").applyInArrow(
        lambda partition_leaves: multiproof.find_missing_nodes(
            *tree_params, partition_leaves
        ),
        "partition long, tree long, level int, index long",
    )
    return stage(lookup(stage(requests), manifest.nodes, _NODE_KEY))


def attach_proofs(
    manifest: Manifest,
    leaves: DataFrame | None = None,
    leaves_per_partition: int = LEAVES_PER_PARTITION,
) -> DataFrame:
    """Add `subroot` and `proof` columns to the given rows of `manifest.leaves` (default: all).

    A proof has one step per level, from the leaf through the subroot to the root. Each step holds
    the concatenated `left` and `right` sibling hashes. Each partition computes its shared internal
    nodes once from the `build_multiproofs` output, then emits an individual proof for every leaf.
    """
    leaves = manifest.leaves if leaves is None else leaves
    proof_nodes = build_multiproofs(manifest, leaves, leaves_per_partition).groupBy(
        "partition"
    )
    partitioned = _assign_partitions(leaves, leaves_per_partition)
    output_template = partitioned.selectExpr(
        "*",
        "string(NULL) AS subroot",
        "CAST(NULL AS array<struct<left: string, right: string>>) AS proof",
    )
    tree_params = manifest.n_sources, manifest.arity
    cogrouped = partitioned.groupBy("partition").cogroup(proof_nodes)
    with_proofs = cogrouped.applyInArrow(
        lambda rows, nodes: multiproof.expand_proofs(*tree_params, rows, nodes),
        output_template.schema.toNullable(),
    )
    return with_proofs.drop("partition")


def verify(
    manifest: Manifest,
    docs: DataFrame,
    leaves_per_partition: int = LEAVES_PER_PARTITION,
) -> DataFrame:
    """Verify a full or partial copy of the dataset against the manifest's root.

    Returns one row per row of `docs`: its `doc_id`; the manifest's `leaf`, `subroot`, `root` and
    `proof` for that id; the `folded_root` recomputed from the row; and `verified`, true if the
    roots match. Rows that share an id, including null, are matched to its leaves in hash order.
    Unmatched rows have no proof and fail verification. Other columns are ignored, and an empty
    table returns no rows.
    """

    def with_rank_per_id(df: DataFrame, hash_col: str) -> DataFrame:
        df = df.withColumn("tiebreak", monotonically_increasing_id())
        return with_preceding_aggregates(
            df, ["doc_id"], [hash_col, "tiebreak"], turn=("sum", "1")
        ).drop("tiebreak")

    actual = stage(docs.select("doc_id", leaf_hash(manifest.fields).alias("found")))
    actual = with_rank_per_id(actual, "found")
    expected = with_rank_per_id(manifest.leaves, "leaf")
    joined = stage(lookup(actual, expected, ["doc_id", "turn"], "left"))
    with_proofs = attach_proofs(
        manifest, joined.filter("leaf IS NOT NULL"), leaves_per_partition
    )
    return (
        union_by_name([with_proofs, joined.filter("leaf IS NULL")])
        .withColumn("root", lit(manifest.root).cast("string"))
        .withColumn("folded_root", compute_root_from_proof("found", "proof"))
        .withColumn("verified", expr("nvl(folded_root = root, false)"))
        .select("doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified")
    )
