"""Test the manifest against in-memory reference Merkle trees. All rows are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from labelmill.llm.manifest import (
    SEALED_COLUMNS,
    Manifest,
    TreeShape,
    fold,
    proof_siblings,
)
from tests.helpers import assert_same_rows, lookup, collect_rows
from tests.llm.helpers import EDGE_CASE_ROWS, documents, edge_case_documents


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_hash(row: dict) -> str:
    values = (row[name] for name in SEALED_COLUMNS)
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof path: its left and right sibling digests at every level."""
    paths, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, path in enumerate(paths):
            node_index = leaf_index // span
            group_start = node_index - node_index % arity
            path.append(
                (
                    "".join(nodes[group_start:node_index]),
                    "".join(nodes[node_index + 1 : group_start + arity]),
                )
            )
        nodes, span = [
            sha256("".join(nodes[n : n + arity])) for n in range(0, len(nodes), arity)
        ], span * arity
    return nodes[0], paths


def brute_force(rows: list[dict], arity: int = 3) -> list[dict]:
    """Compute the expected ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``path`` for every row."""
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"], leaf_hash(row))
    ):
        by_source[row["source"]].append(row)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        build_merkle_tree([leaf_hash(row) for row in by_source[source]], arity)
        for source in sources
    ]
    root, subroot_paths = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        {
            "doc_id": row["doc_id"],
            "leaf": leaf_hash(row),
            "subroot": subroot,
            "root": root,
            "path": path + subroot_path,
        }
        for source, (subroot, paths), subroot_path in zip(sources, trees, subroot_paths)
        for row, path in zip(by_source[source], paths)
    ]


def assert_matches_brute_force(manifest: Manifest, docs) -> None:
    expected = brute_force(
        collect_rows(docs.select(*SEALED_COLUMNS)), manifest.shape.arity
    )
    for row in expected:
        row.update(
            siblings="".join(left + right for left, right in row.pop("path")),
            verified=True,
        )
    columns = (
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_siblings("proof").alias("siblings"),
        "verified",
    )
    assert_same_rows(manifest.audit(docs).select(*columns), expected)


@pytest.mark.parametrize("shape", [TreeShape(3, 2), TreeShape(2, 3)])
def test_multi_tier_manifest_matches_brute_force_for_varied_source_sizes(
    spark, tmp_path, as_if_large, shape
):
    sizes = {
        None: 2,
        "": 1,
        "hot": 82,
        "ｚ": 9,
        "🌵": 10,
        "Z": 3,
        **{f"s{size}": size for size in (4, 8, 17, 28)},
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs = documents(
        spark,
        [
            (n * 37 % 211 - 50, f"text {n}", "en", source)
            for n, source in enumerate(sources)
        ],
    )
    manifest = Manifest.create(docs, f"{tmp_path}/manifest", shape=shape)
    assert_matches_brute_force(manifest, docs)
    assert lookup(manifest.subroots(), "source", "n_rows") == sizes


def test_edge_case_rows_all_have_valid_proofs(spark, tmp_path):
    docs = edge_case_documents(spark).withColumn(
        "doc_id", F.expr("if(doc_id > 100, doc_id + 1, doc_id)")
    )
    manifest = Manifest.create(docs, f"{tmp_path}/manifest")
    assert_matches_brute_force(manifest, docs)
    proofs = Manifest(spark, f"{tmp_path}/manifest").proofs().collect()
    assert [fold(row.leaf, row.proof) for row in proofs] == [manifest.root] * len(
        EDGE_CASE_ROWS
    )
    with pytest.raises(FileExistsError):
        Manifest.create(docs, f"{tmp_path}/manifest")


def test_audit_detects_changed_missing_and_unlisted_rows(spark, tmp_path):
    original = [
        (1, "same", "en", "a"),
        (2, "", "en", "a"),
        (3, "gone", "en", "b"),
        (4, "moved", "en", "b"),
    ]
    modified = [
        original[0],
        (2, None, "en", "a"),
        (4, "moved", "en", "a"),
        (5, "slipped in", "en", "b"),
    ]
    audited = collect_rows(
        Manifest.create(documents(spark, original), f"{tmp_path}/manifest").audit(
            documents(spark, modified)
        )
    )
    findings = {1: "intact", 2: "changed", 3: "missing", 4: "changed", 5: "unlisted"}
    assert lookup(audited, "doc_id", "finding") == findings
    assert lookup(audited, "doc_id", "verified") == {
        doc_id: doc_id == 1 for doc_id in findings
    }


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark, tmp_path):
    single_row_df = documents(spark, [(1, "alone")])
    empty_df = documents(spark, [])
    (row,) = (
        Manifest.create(single_row_df, f"{tmp_path}/lone")
        .audit(single_row_df)
        .collect()
    )
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof == ""
    empty_manifest = Manifest.create(empty_df, f"{tmp_path}/empty")
    assert empty_manifest.root is None and empty_manifest.audit(empty_df).isEmpty()


def test_diffs_releases_using_only_manifests(spark, tmp_path):
    unchanged = [(100 + n, f"text {n}", "en", None) for n in range(30)]
    old = [
        (1, "same"),
        (2, ""),
        (3, "gone"),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
        (6, "moved"),
    ]
    new = [
        (1, "same"),
        (2, None),
        (4, "twice"),
        (5, "new"),
        (None, "no id"),
        (None, "no id"),
    ]
    releases = [
        [*unchanged, *((*row, "en", "web") for row in old)],
        [
            *unchanged,
            *((*row, "en", "web") for row in new),
            (6, "moved", "en", "books"),
        ],
        [],
    ]
    before, after, empty = (
        Manifest.create(documents(spark, rows), f"{tmp_path}/{number}")
        for number, rows in enumerate(releases)
    )
    assert set(map(tuple, after.changes_since(before).collect())) == {
        (2, 1, 1, "changed"),
        (3, 0, 1, "removed"),
        (4, 0, 1, "removed"),
        (5, 1, 0, "added"),
        (6, 1, 1, "changed"),
        (None, 1, 0, "added"),
    }
    assert before._leaves_unlike(after, sign=-1).count() == len(old)
    assert after.changes_since(after).isEmpty()
    assert sum(row.n_removed for row in empty.changes_since(before).collect()) == len(
        releases[0]
    )
