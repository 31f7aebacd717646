"""Test Merkle manifests and multiproofs against in-memory reference trees."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from spikeyard.llm import jobs, manifest, multiproof
from tests.comparing import assert_rows, rows_of
from tests.llm.corpus import documents, edge_case_rows
from tests.llm.merkle import build_proofs

# One source holds most of the rows; the rest are small, with sizes around powers of three.
SKEWED_ROWS = [(n, f"text {n}", "en", "hot") for n in range(250)] + [
    (1000 * size + n, "same", None, f"small {size}")
    for size in range(1, 12)
    for n in range(size)
]


def assert_proofs(doc_manifest, proofs_df, expected):
    actual = [
        (
            row.doc_id,
            row.leaf,
            row.subroot,
            doc_manifest.root,
            [tuple(step) for step in row.proof],
        )
        for row in proofs_df.collect()
    ]
    assert_rows(actual, [(row["doc_id"], *rest) for row, *rest in expected])


@pytest.fixture(scope="module")
def skewed(spark):
    docs = documents(spark, SKEWED_ROWS)
    return docs, manifest.build_manifest(docs, nodes_per_tile=9)


@pytest.mark.parametrize(
    ("rows", "arity"), [(edge_case_rows(), 2), (edge_case_rows()[:1], 3), ([], 3)]
)
def test_handles_edge_case_single_row_and_empty_inputs(spark, rows, arity):
    docs = documents(spark, rows)
    doc_manifest = manifest.build_manifest(docs, arity)
    actual = manifest.verify(doc_manifest, docs)
    assert_proofs(doc_manifest, actual, build_proofs(docs.toArrow().to_pylist(), arity))
    assert actual.filter("NOT verified").isEmpty()


@pytest.mark.parametrize("every", [1, 7])
def test_proofs_do_not_depend_on_tiles_or_partitions(skewed, like_a_cluster, every):
    docs, doc_manifest = skewed
    leaves = doc_manifest.leaves.filter(col("doc_id") % every == 0)
    all_proofs = build_proofs(docs.toArrow().to_pylist())
    expected = [proof for proof in all_proofs if proof[0]["doc_id"] % every == 0]
    assert_proofs(
        doc_manifest,
        manifest.attach_proofs(doc_manifest, leaves, leaves_per_partition=40),
        expected,
    )


def test_partition_fetches_only_boundary_nodes(skewed):
    _, doc_manifest = skewed
    assert manifest.build_multiproofs(doc_manifest, doc_manifest.leaves).isEmpty()
    # The first 81 leaves form a complete subtree in the first of the twelve sources.
    actual = manifest.build_multiproofs(doc_manifest, doc_manifest.leaves, 81).filter(
        "partition = 0"
    )
    source_tree_nodes = [(0, 4, 1), (0, 4, 2), (0, 5, 1)]
    top_tree_nodes = [(-1, 0, 1), (-1, 0, 2), (-1, 1, 1), (-1, 1, 2), (-1, 2, 1)]
    assert_rows(
        actual.select("tree", "level", "index"), source_tree_nodes + top_tree_nodes
    )


@given(st.integers(2, 5), st.sets(st.integers(0, 99), min_size=1), st.integers(1, 30))
def test_missing_nodes_are_siblings_not_on_any_leaf_to_root_path(
    arity, indexes, size_margin
):
    size = max(indexes) + size_margin
    path_nodes, siblings = set(), set()
    for level in range(multiproof.tree_height(size, arity)):
        path_nodes |= {(level, index // arity**level) for index in indexes}
        parents = {index // arity ** (level + 1) for index in indexes}
        nodes = {index // arity**level for index in range(size)}
        siblings |= {(level, node) for node in nodes if node // arity in parents}
    leaves = [
        {"partition": 0, "tree": 0, "size": size, "index": index} for index in indexes
    ]
    missing = multiproof.find_missing_nodes(1, arity, pa.Table.from_pylist(leaves))
    assert sorted(rows_of(missing.select(["level", "index"]))) == sorted(
        siblings - path_nodes
    )


def test_modified_moved_added_and_duplicate_rows_fail_verification(spark, skewed):
    # Deliberately corrupted copies of the first rows, plus two valid rows.
    rows = [
        SKEWED_ROWS[0],
        (1, "text 1 ", "en", "hot"),
        (2, "text 2", "en", "other"),
        (-5, "new"),
    ]
    actual = manifest.verify(
        skewed[1], documents(spark, [*rows, SKEWED_ROWS[3], SKEWED_ROWS[3]])
    )
    expected = [(0, True), (1, False), (2, False), (-5, False), (3, True), (3, False)]
    assert_rows(actual.select("doc_id", "verified"), expected)


def test_documents_verify_against_published_manifest(spark, odd_corpus, tmp_path):
    proofs = jobs.publish_manifest(spark, odd_corpus, str(tmp_path))
    assert (
        proofs.filter(
            manifest.compute_root_from_proof("leaf", "proof") == col("root")
        ).count()
        == 24
    )
    actual = jobs.verify_documents(spark, odd_corpus, str(tmp_path))
    assert_rows(actual.select("verified"), [(True,)] * 24)
