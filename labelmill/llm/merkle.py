"""Fingerprints documents with Merkle trees: equal roots mean equal texts, and differing branches locate edits.

The tree levels are root, section, paragraph and sentence. A paragraph is a line plus its trailing line breaks,
and is hashed from its sentences so that edits can be located within long paragraphs. Sections end at a blank
line or at a content-defined boundary (based on the paragraph hash), so inserting a paragraph affects no other section.
Very long sentences are likewise chunked by word hash, which keeps leaves small for text without punctuation.
"""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise, repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from labelmill.llm.batches import Batches, limit_batch_size, map_batches
from labelmill.llm.documents import sanitise_utf8, one_row_per_id
from labelmill.operators.grouping import flag_likely_members
from labelmill.operators.relational import find_changed_keys
from labelmill.session import scratch_table

_PARAGRAPH = re.compile(r"[^\n]*\n+|.+", re.DOTALL)
_SENTENCE = re.compile(r"[^.!?。]*[.!?。]+\s*|.+", re.DOTALL)
_PARAGRAPHS_PER_SECTION = 8
_LONGEST_LEAF, _WORDS_PER_CLAUSE = 256, 8
# Matches a word plus trailing whitespace, or a short chunk of text that has no whitespace.
_WORD = re.compile(r"\S{1,24}\s*|\s+")
# Domain separation: leaves and internal nodes use different hash prefixes, so text cannot be mistaken for a branch.
_LEAF, _BRANCH = b"\0", b"\1"

# Serialised node: an 8-byte hash prefix and the range of its children (of its code points, for a sentence).
_NODE_FORMAT = "<8sII"
_NODE_BYTES = struct.calcsize(_NODE_FORMAT)
_Node = tuple[bytes, int, int]

_TREE_TYPE = pa.struct(
    {"root": pa.string(), "n_chars": pa.int64(), "levels": pa.list_(pa.binary())}
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_COMPARISON_TYPE = pa.struct(
    {"likeness": pa.float64(), "removed": _SPANS_TYPE, "added": _SPANS_TYPE}
)
_RUN_COMPARISON_SCHEMA = pa.schema(
    dict.fromkeys(("fingerprint", "edited_fingerprint"), pa.string())
    | dict.fromkeys(("near_edited", "near_next"), pa.float64())
)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (the root hash) and ``tree`` per row (``doc_id``, ``text``), without a shuffle.

    Null text is treated as empty, and text is never truncated. Rows are processed independently, including duplicates
    and rows with a null id. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    trees = docs.select("doc_id", merkle_tree("text").alias("tree"))
    return trees.select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def find_changed_documents(old: DataFrame, new: DataFrame) -> DataFrame:
    """Find the documents that differ between two stored ``fingerprint_documents`` results, without reading their text.

    Returns ``doc_id``, ``change`` (``new``, ``gone`` or ``edited``) and the fields of ``compare_trees``, which are null
    unless the document was edited. Roots are compared first, so very few trees of unchanged documents are shuffled.

    Rows with a null id are dropped, and duplicate ids keep the row with the greatest fingerprint. If either
    table is empty, every document is reported as ``new`` or ``gone``.
    """
    columns = F.col("doc_id").cast("long"), "fingerprint", "tree"
    old, new = (
        one_row_per_id(df.select(*columns), content="fingerprint") for df in (old, new)
    )
    changed_keys = scratch_table(
        find_changed_keys(old.drop("tree"), new.drop("tree"), "doc_id"), "changed"
    )

    def select_candidate_trees(df: DataFrame, alias: str) -> DataFrame:
        flagged = flag_likely_members(df, changed_keys, ["doc_id"], "may_differ")
        return flagged.where("may_differ").select("doc_id", F.col("tree").alias(alias))

    joined = (
        select_candidate_trees(old, "old")
        .join(select_candidate_trees(new, "new"), "doc_id", "full")
        .where("NOT old.root <=> new.root")
    )
    change_type = F.expr(
        "CASE WHEN old IS NULL THEN 'new' WHEN new IS NULL THEN 'gone' ELSE 'edited' END AS change"
    )
    return joined.withColumn("edit", compare_trees("old", "new")).select(
        "doc_id", change_type, "edit.*"
    )


def compare_documents_in_runs(runs: DataFrame) -> DataFrame:
    """Compute each document's similarity to its edited version and, as a baseline, to the next document.

    ``runs`` is the output of ``neighbours.descending_runs``, in its original order, plus an ``edited`` text column.
    ``text`` and ``edited`` are replaced by ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``;
    the last two are similarity scores as in ``compare_trees``. Each tree is built once. A null ``edited`` is treated
    as empty. Other columns pass through unless their names collide with those four output columns.
    """
    passthrough_fields = [
        field
        for field in runs.schema
        if field.name not in ("text", "edited", *_RUN_COMPARISON_SCHEMA.names)
    ]

    def compare_batches(batches: Batches) -> Batches:
        prev_row, prev_tree = [], []
        for batch in batches:
            rows = pa.concat_batches([*prev_row, batch])
            trees = [*prev_tree, *map(_build_tree_record, batch["text"].to_pylist())]
            edited_trees = (
                _build_tree_record(text or "") for text in rows["edited"].to_pylist()
            )
            comparisons = [
                (
                    tree["root"],
                    edited_tree["root"],
                    _diff_trees(tree, edited_tree)[0],
                    _diff_trees(tree, next_tree)[0],
                )
                for (tree, next_tree), edited_tree in zip(pairwise(trees), edited_trees)
            ]
            passthrough = rows.select([field.name for field in passthrough_fields])[:-1]
            metrics = pa.array(comparisons, pa.struct(_RUN_COMPARISON_SCHEMA)).flatten()
            result = pa.record_batch(
                [*passthrough.columns, *metrics],
                [*passthrough.schema.names, *_RUN_COMPARISON_SCHEMA.names],
            )
            yield result.filter(result["doc_id"].is_valid())
            prev_row, prev_tree = [rows[-1:]], trees[-1:]

    return map_batches(
        runs,
        compare_batches,
        StructType([*passthrough_fields, *from_arrow_schema(_RUN_COMPARISON_SCHEMA)]),
    )


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree: ``root`` (hex SHA-256), ``n_chars``, and the serialised ``levels`` in top-down order."""
    limit_batch_size(SparkSession.active())

    @F.arrow_udf(from_arrow_type(_TREE_TYPE))
    def build_trees(texts: pa.Array) -> pa.Array:
        return pa.array([_build_tree(text) for text in texts.to_pylist()], _TREE_TYPE)

    return build_trees(sanitise_utf8(text))


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two texts using only their Merkle trees. Returns null if either tree is null.

    ``removed`` and ``added`` are the half-open code point ranges of the old and new text, respectively, that have
    no match in the other. ``likeness`` is the fraction of both texts outside those ranges, or 1 if both
    are empty. Moved content still counts as a match, so compare the roots to test for equality.
    """

    @F.arrow_udf(from_arrow_type(_COMPARISON_TYPE))
    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        pairs = zip(old_trees.to_pylist(), new_trees.to_pylist(), strict=True)
        return pa.array(
            [_diff_trees(*pair) if all(pair) else None for pair in pairs],
            _COMPARISON_TYPE,
        )

    return compare(old, new)


def _build_tree_record(text: str) -> dict:
    return dict(zip(_TREE_TYPE.names, _build_tree(text), strict=True))


def _split_into_leaves(paragraph: str) -> list[str]:
    sentences = _SENTENCE.findall(paragraph)
    if max(map(len, sentences)) <= _LONGEST_LEAF:
        return sentences
    return [
        leaf
        for sentence in sentences
        for leaf in (
            _split_into_clauses(sentence)
            if len(sentence) > _LONGEST_LEAF
            else [sentence]
        )
    ]


def _split_into_clauses(sentence: str) -> Iterator[str]:
    start = end = 0
    for word in _WORD.findall(sentence):
        end += len(word)
        if (
            zlib.crc32(word.encode()) % _WORDS_PER_CLAUSE == 0
            or end - start > _LONGEST_LEAF
            or end == len(sentence)
        ):
            yield sentence[start:end]
            start = end


def _build_tree(text: str) -> tuple[str, int, list[bytes]]:
    paragraphs = _PARAGRAPH.findall(text)
    leaves_by_paragraph = [_split_into_leaves(paragraph) for paragraph in paragraphs]
    sentences = [sentence for leaves in leaves_by_paragraph for sentence in leaves]

    char_bounds = [0, *accumulate(map(len, sentences))]
    sentence_hashes = [
        hashlib.sha256(_LEAF + sentence.encode()).digest() for sentence in sentences
    ]
    sentence_bounds = [0, *accumulate(map(len, leaves_by_paragraph))]
    paragraph_hashes = _branch_hashes(sentence_hashes, sentence_bounds)
    paragraph_bounds = [0] + [
        count
        for count, (paragraph, digest) in enumerate(
            zip(paragraphs, paragraph_hashes, strict=True), start=1
        )
        if paragraph.endswith("\n\n")
        or digest[-1] % _PARAGRAPHS_PER_SECTION == 0
        or count == len(paragraphs)
    ]
    section_hashes = _branch_hashes(paragraph_hashes, paragraph_bounds)
    (root,) = _branch_hashes(section_hashes, [0, len(section_hashes)])

    levels = (
        (section_hashes, paragraph_bounds),
        (paragraph_hashes, sentence_bounds),
        (sentence_hashes, char_bounds),
    )
    packed_levels = [
        b"".join(map(struct.pack, repeat(_NODE_FORMAT), hashes, bounds, bounds[1:]))
        for hashes, bounds in levels
    ]
    return root.hex(), len(text), packed_levels


def _branch_hashes(children: Sequence[bytes], bounds: Sequence[int]) -> list[bytes]:
    return [
        hashlib.sha256(_BRANCH + b"".join(children[start:end])).digest()
        for start, end in pairwise(bounds)
    ]


def _diff_trees(
    old: dict, new: dict
) -> tuple[float, list[tuple[int, int]], list[tuple[int, int]]]:
    """Traverse both trees top-down, expanding only the nodes that have no matching hash in the other tree."""
    if old["root"] == new["root"]:
        return 1.0, [], []
    removed, added = (
        [(0, len(tree["levels"][0]) // _NODE_BYTES)] for tree in (old, new)
    )
    for old_level, new_level in zip(old["levels"], new["levels"], strict=True):
        old_nodes = _unpack_nodes(old_level, removed)
        new_nodes = _unpack_nodes(new_level, added)
        removed, added = _unmatched_ranges(old_nodes, new_nodes), _unmatched_ranges(
            new_nodes, old_nodes
        )
    changed_chars = sum(end - start for start, end in removed + added)
    return 1 - changed_chars / (old["n_chars"] + new["n_chars"]), removed, added


def _unpack_nodes(level: bytes, ranges: Iterable[tuple[int, int]]) -> list[_Node]:
    node_bytes = b"".join(
        level[start * _NODE_BYTES : end * _NODE_BYTES] for start, end in ranges
    )
    return list(struct.iter_unpack(_NODE_FORMAT, node_bytes))


def _unmatched_ranges(
    nodes: Iterable[_Node], other_nodes: Iterable[_Node]
) -> list[tuple[int, int]]:
    """Return the merged ranges of ``nodes`` with no match in ``other_nodes``, each of which matches at most once."""
    available = Counter([digest for digest, _, _ in other_nodes])
    ranges: list[tuple[int, int]] = []
    for digest, start, end in nodes:
        if available.get(digest):
            available[digest] -= 1
        elif ranges and ranges[-1][1] == start:
            ranges[-1] = (ranges[-1][0], end)
        else:
            ranges.append((start, end))
    return ranges
