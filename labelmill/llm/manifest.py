"""A Merkle tree manifest of a dataset, with one root hash covering every row and an inclusion proof per row.

Each row is a leaf. The leaves of a source are sorted by id and hashed in sibling groups up to that source's *subroot*;
the subroots are sorted by source and hashed up to the *root*. Trees are processed in *superblocks*, aligned subtrees
of bounded size, so a source of any size can be distributed across tasks. Only the levels at superblock boundaries,
called *tiers*, are stored. Proofs are built top-down: a superblock's nodes are cogrouped with the proof of its
top node (its *outer proof*), which is the only external input it needs.

A proof is a string with one step per level, from the leaf up. Each step concatenates the digests of a sibling group,
with ``*`` as a placeholder for the node on the path, and ends with ``/``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from labelmill.operators.partitioning import salted_join, repartition_if_small
from labelmill.operators.relational import add_row_numbers
from labelmill.session import scratch_table, create_local_df
from labelmill.sources.filesystem import FileSystem
from labelmill.sources.stores import Folder

SEALED_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_OWN, _STEP_END = "*", "/"
_SUMMARY_SCHEMA = "root string, columns array<string>, arity int, superblock_levels int, source_tiers int, tiers int"
# ``place`` is a node's index among the ``width`` nodes that its ``tree`` has in that tier.
_NODE_COLUMNS = "tree", "place", "width", "digest"
_TOP_NODE_SCHEMA = "tree bigint, place bigint, width bigint, digest string"
_OUTER_PROOF_SCHEMA = "tree bigint, block bigint, proof string, subroot string"
_FOLDED_PROOF_SCHEMA = (
    "doc_id string, leaf string, subroot string, proof string, folded_root string"
)


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout, with ``arity`` children per parent and ``superblock_levels`` levels per superblock.

    The last parent in a level may have fewer children. The arity affects the digests, whereas the superblock size
    only affects how the work is partitioned.
    """

    arity: int = 3
    superblock_levels: int = 6

    def __post_init__(self) -> None:
        if self.arity < 2 or self.superblock_levels < 1:
            raise ValueError(
                f"a tree needs an arity of at least 2 and superblocks of at least 1 level, unlike {self}"
            )

    @property
    def superblock_size(self) -> int:
        return self.arity**self.superblock_levels


DEFAULT_SHAPE = TreeShape()


def leaf_digest(columns: Sequence[str] = SEALED_COLUMNS) -> Column:
    """Return the hex SHA-256 of the values, each encoded unambiguously as ``<bytes>:<text>``, or ``-`` if null."""
    values = [F.col(f"`{name}`").cast("string") for name in columns]
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )
        for value in values
    )
    return F.sha2(F.concat(*encoded), 256)


def fold(leaf: str, proof: str) -> str:
    """Recompute the root from ``leaf`` and ``proof``, so that a row can be verified without the rest of the dataset."""
    for step in proof.split(_STEP_END)[:-1]:
        leaf = _sha256_hex(step.replace(_OWN, leaf))
    return leaf


def proof_siblings(proof: Column | str) -> Column:
    """Return the concatenated sibling digests of a proof, level by level and left to right."""
    return F.replace(F.replace(proof, F.lit(_OWN)), F.lit(_STEP_END))


class Manifest:
    """The manifest stored at ``path``. Its ``root`` is None if the dataset is empty."""

    def __init__(self, spark: SparkSession, path: str):
        self._tables = Folder(spark, path)
        self._summary = self._tables.read("summary").first()
        self.root: str | None = self._summary.root
        self.shape = TreeShape(self._summary.arity, self._summary.superblock_levels)

    @classmethod
    def create(
        cls,
        docs: DataFrame,
        path: str,
        columns: Sequence[str] = SEALED_COLUMNS,
        shape: TreeShape = DEFAULT_SHAPE,
    ) -> Manifest:
        """Write a manifest of the given ``columns`` of ``docs`` to the new folder ``path``.

        ``docs`` must also have ``doc_id`` and ``source``. The folder is created atomically. Texts are read once and
        never shuffled or truncated. Every row becomes a leaf, including duplicates. Null is distinct from empty text;
        null sources and ids sort first, and rows with the same id are ordered by digest. Other columns are ignored,
        regardless of their names.
        """
        with FileSystem(docs.sparkSession, path).new_folder(path) as staging_path:
            _store_trees(
                _build_leaves(docs, columns, "source"),
                Folder(docs.sparkSession, staging_path),
                columns,
                shape,
            )
        return cls(docs.sparkSession, path)

    def subroots(self) -> DataFrame:
        """Return ``source``, ``n_rows`` and ``subroot``. If these match in two manifests, so do that source's rows."""
        return self._sources().selectExpr("source", "width AS n_rows", "subroot")

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot`` and ``proof`` for every row in the manifest."""
        return self._folded(
            self._tier(0).withColumn("shown", F.lit(None).cast("string"))
        ).drop("folded_root")

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify ``docs``, returning ``proofs`` plus ``root``, ``folded_root``, ``verified`` and ``finding``.

        ``folded_root`` is the root recomputed from a manifest row's proof and the row of ``docs`` with the same id;
        the row is ``verified`` if it equals ``root``. ``finding`` is ``intact`` or ``changed``; ``missing``, with a
        null ``folded_root``, if the row is not in ``docs``; or ``unlisted``, with nulls, if it is not in the manifest.
        Rows that share an id, including null, are paired in digest order. Other edge cases are handled
        as in ``create``.
        """
        actual = _build_leaves(docs, self._summary.columns).selectExpr(
            "struct(doc_id, copy) AS row", "digest AS shown"
        )
        expected = self._tier(0).selectExpr("*", "struct(doc_id, copy) AS row")
        unlisted = actual.join(expected, "row", "left_anti").select("row.doc_id")
        recomputed = self._folded(expected.join(actual, "row", "left")).unionByName(
            unlisted, allowMissingColumns=True
        )
        finding_expr = """CASE WHEN leaf IS NULL THEN 'unlisted' WHEN folded_root IS NULL THEN 'missing'
                          WHEN folded_root = root THEN 'intact' ELSE 'changed' END"""
        results = recomputed.withColumn(
            "root", F.lit(self.root).cast("string")
        ).withColumn("finding", F.expr(finding_expr))
        return results.selectExpr(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            "proof",
            "folded_root",
            "finding = 'intact' AS verified",
            "finding",
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return each ``doc_id`` whose rows differ between two releases of a dataset, without reading any text.

        ``n_added`` and ``n_removed`` count its rows added and removed since ``previous``, and ``change`` is ``added``,
        ``removed`` or, if both, ``changed``. Sources with equal subroots are skipped. Duplicate rows count once
        per occurrence, and null is treated as an ordinary id. Identical or empty releases return no rows.
        """
        if self._summary.columns != previous._summary.columns:
            raise ValueError(
                f"one manifest seals {self._summary.columns}, and the other {previous._summary.columns}"
            )
        signed_leaves = self._leaves_unlike(previous, sign=1).union(
            previous._leaves_unlike(self, sign=-1)
        )
        deltas = (
            signed_leaves.groupBy("doc_id", "digest")
            .agg(F.sum("sign").alias("surplus"))
            .where("surplus <> 0")
        )
        count_exprs = (
            "sum(greatest(surplus, 0)) AS n_added",
            "sum(greatest(-surplus, 0)) AS n_removed",
        )
        change_expr = "CASE WHEN n_removed = 0 THEN 'added' WHEN n_added = 0 THEN 'removed' ELSE 'changed' END"
        return (
            deltas.groupBy("doc_id")
            .agg(*map(F.expr, count_exprs))
            .withColumn("change", F.expr(change_expr))
        )

    def _leaves_unlike(self, other: Manifest, sign: int) -> DataFrame:
        """Return the leaves of sources that are missing or different in ``other``, tagged with ``sign``."""
        join_key = "struct(source, width, subroot) AS sealed"
        changed_sources = (
            self._sources()
            .selectExpr("tree", join_key)
            .join(other._sources().selectExpr(join_key), "sealed", "anti")
        )
        leaves = salted_join(
            self._tier(0),
            scratch_table(changed_sources.select("tree"), "trees"),
            ["tree"],
            "left_semi",
        )
        return leaves.selectExpr("doc_id", "digest", f"{sign} AS sign")

    def _sources(self) -> DataFrame:
        subroots = self._tier(self._summary.source_tiers).selectExpr(
            "place AS tree", "digest AS subroot"
        )
        return self._tables.read("sources").join(subroots, "tree")

    def _tier(self, tier: int) -> DataFrame:
        return self._tables.read(f"tier_{tier}")

    def _folded(self, leaves: DataFrame) -> DataFrame:
        """Build each leaf's full proof, superblock by superblock, and recompute the root from its ``shown`` digest."""
        shape = self.shape

        def recompute_roots(
            nodes: pd.DataFrame, outer_proof: pd.DataFrame
        ) -> pd.DataFrame:
            nodes = _with_proofs(nodes, outer_proof, shape)
            roots = [
                None if pd.isna(leaf) else fold(leaf, proof)
                for leaf, proof in zip(nodes.shown, nodes.proof)
            ]
            result = nodes.assign(leaf=nodes.digest, folded_root=roots)
            return result[["doc_id", "leaf", "subroot", "proof", "folded_root"]]

        # Cast ids to strings, because pandas converts integer columns that contain nulls to floats.
        leaf_nodes = leaves.selectExpr(
            *_NODE_COLUMNS, "string(doc_id) AS doc_id", "shown"
        )
        return self._with_outer_proofs(
            leaf_nodes, 0, recompute_roots, _FOLDED_PROOF_SCHEMA
        ).withColumn("doc_id", F.col("doc_id").cast("long"))

    def _outer_proofs(self, tier: int) -> DataFrame:
        """Return, for each superblock in a tier, the proof of its top node and the subroot above it."""
        if tier == self._summary.tiers - 1:
            return create_local_df(
                self._tables.spark,
                [(0, 0, "", None)] if self.root else [],
                _OUTER_PROOF_SCHEMA,
            )
        shape = self.shape
        is_parent_subroot_tier = tier + 1 == self._summary.source_tiers

        def propagate_proofs(
            nodes: pd.DataFrame, outer_proof: pd.DataFrame
        ) -> pd.DataFrame:
            nodes = _with_proofs(nodes, outer_proof, shape)
            source_tree_cols = {
                "tree": nodes.place,
                "block": 0,
                "subroot": nodes.digest,
            }
            child_cols = (
                source_tree_cols if is_parent_subroot_tier else {"block": nodes.place}
            )
            return nodes.assign(**child_cols)[["tree", "block", "proof", "subroot"]]

        return self._with_outer_proofs(
            self._tier(tier + 1), tier + 1, propagate_proofs, _OUTER_PROOF_SCHEMA
        )

    def _with_outer_proofs(
        self, nodes: DataFrame, tier: int, func: Callable, schema: str
    ) -> DataFrame:
        outer_proofs = self._outer_proofs(tier).groupBy("tree", "block")
        return (
            _group_by_superblock(nodes, self.shape)
            .cogroup(outer_proofs)
            .applyInPandas(func, schema)
        )


def _build_leaves(
    docs: DataFrame, columns: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``extra_cols`` and ``copy``, its index among rows with the same id."""
    passthrough_cols = F.col("doc_id").cast("long"), *(
        F.col(name).cast("string") for name in extra_cols
    )
    leaves = scratch_table(
        repartition_if_small(docs, "doc_id").select(
            *passthrough_cols, leaf_digest(columns).alias("digest")
        ),
        "leaves",
    )
    if leaves.groupBy("doc_id").count().where("count > 1").isEmpty():
        return leaves.withColumn("copy", F.lit(0).cast("long"))
    numbered_leaves, _ = add_row_numbers(leaves, "id", order_by=["doc_id", "digest"])
    doc_offsets = numbered_leaves.groupBy("doc_id").agg(F.min("id").alias("first"))
    return salted_join(
        numbered_leaves, doc_offsets, ["doc_id"], null_safe=True
    ).selectExpr(*leaves.columns, "id - first AS copy")


def _store_trees(
    leaves: DataFrame, tables: Folder, columns: Sequence[str], shape: TreeShape
) -> None:
    """Write the sources, tiers and summary. Leaf positions within each source come from one range-partitioned sort."""
    numbered_leaves, _ = add_row_numbers(
        leaves, "id", order_by=["source", "doc_id", "digest"]
    )
    source_ranges = numbered_leaves.groupBy("source").agg(
        F.min("id").alias("first"), F.count("*").alias("width")
    )
    numbered_sources, n_sources = add_row_numbers(
        source_ranges, "tree", start=0, order_by=["first"]
    )
    sources = tables.create("sources", numbered_sources)
    leaf_nodes = salted_join(
        numbered_leaves, sources, ["source"], null_safe=True
    ).withColumn("place", F.expr("id - first"))
    tiers: list[DataFrame] = []

    def write_tiers(nodes: DataFrame, max_width: int) -> DataFrame:
        tiers.append(tables.create(f"tier_{len(tiers)}", nodes))
        top_nodes = _group_by_superblock(
            tiers[-1].select(*_NODE_COLUMNS), shape
        ).applyInPandas(lambda block: _compute_top_node(block, shape), _TOP_NODE_SCHEMA)
        return (
            write_tiers(top_nodes, -(-max_width // shape.superblock_size))
            if max_width > shape.superblock_size
            else top_nodes
        )

    subroots = write_tiers(
        leaf_nodes.select(*_NODE_COLUMNS, "doc_id", "copy"),
        sources.agg(F.max("width")).first()[0] or 0,
    )
    source_tiers = len(tiers)
    subroot_nodes = subroots.selectExpr(
        "0L AS tree", "tree AS place", f"{n_sources}L AS width", "digest"
    )
    root_node = write_tiers(subroot_nodes, n_sources).first()
    summary = (
        root_node and root_node.digest,
        columns,
        shape.arity,
        shape.superblock_levels,
        source_tiers,
        len(tiers),
    )
    tables.create("summary", create_local_df(tables.spark, [summary], _SUMMARY_SCHEMA))


def _group_by_superblock(nodes: DataFrame, shape: TreeShape) -> GroupedData:
    return nodes.withColumn(
        "block", F.expr(f"place DIV {shape.superblock_size}")
    ).groupBy("tree", "block")


def _sha256_hex(content: str) -> str:
    return hashlib.sha256(content.encode()).hexdigest()


def _build_levels(nodes: pd.DataFrame, shape: TreeShape) -> list[list[str]]:
    """Return the digests at each level of a sorted superblock, bottom-up.

    A node with no siblings is still rehashed as long as its tree has other nodes at that level.
    """
    levels = [nodes.digest.tolist()]
    width = int(nodes.width.iat[0])
    while width > 1 and len(levels) <= shape.superblock_levels:
        sibling_groups = (
            levels[-1][start : start + shape.arity]
            for start in range(0, len(levels[-1]), shape.arity)
        )
        levels.append([_sha256_hex("".join(siblings)) for siblings in sibling_groups])
        width = -(-width // shape.arity)
    return levels


def _compute_top_node(nodes: pd.DataFrame, shape: TreeShape) -> pd.DataFrame:
    (digest,), first_node = (
        _build_levels(nodes.sort_values("place"), shape)[-1],
        nodes.iloc[0],
    )
    top_node = (
        first_node.tree,
        first_node.block,
        -(-first_node.width // shape.superblock_size),
        digest,
    )
    return pd.DataFrame([top_node], columns=_NODE_COLUMNS)


def _with_proofs(
    nodes: pd.DataFrame, outer_proof: pd.DataFrame, shape: TreeShape
) -> pd.DataFrame:
    """Sort a superblock's nodes and add their full ``proof`` and the ``subroot`` from the single ``outer_proof`` row."""
    nodes, proofs = nodes.sort_values("place"), [outer_proof.proof.iat[0]]
    for level in reversed(_build_levels(nodes, shape)[:-1]):
        sibling_groups = (
            level[start : start + shape.arity]
            for start in range(0, len(level), shape.arity)
        )
        proofs = [
            "".join([*siblings[:i], _OWN, *siblings[i + 1 :], _STEP_END, parent_proof])
            for siblings, parent_proof in zip(sibling_groups, proofs, strict=True)
            for i in range(len(siblings))
        ]
    return nodes.assign(proof=proofs, subroot=outer_proof.subroot.iat[0])
