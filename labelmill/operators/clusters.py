"""Cluster spellings connected by chains of single-character OCR errors, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.functions.text import normalise_ocr_text
from labelmill.operators.components import connected_components
from labelmill.operators.partitioning import salted_join, repartition_if_small
from labelmill.session import scratch_table

# Shorter spellings are within edit distance 1 of too many unrelated ones.
MIN_LINKED_LENGTH = 6


def cluster_spellings(
    strings: DataFrame, min_length: int = MIN_LINKED_LENGTH
) -> DataFrame:
    """Return one row per distinct spelling, with its cluster's size and most frequent spelling."""
    counts = strings.groupBy(
        normalise_ocr_text("array_to_string").alias("spelling")
    ).agg(F.expr("count(*) AS n_rows"))
    nodes = counts.filter("spelling <> ''").withColumn(
        "node", F.monotonically_increasing_id()
    )
    spellings = scratch_table(nodes, "spellings")
    roots = connected_components(single_edit_edges(spellings, min_length))
    members = spellings.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    clusters = members.groupBy("root").agg(
        F.expr("min(struct(-n_rows, spelling)).spelling AS usual_spelling"),
        F.expr("count(*) AS cluster_size"),
        F.expr("sum(n_rows) AS cluster_rows"),
    )
    clustered = salted_join(members, clusters, ["root"], like=roots)
    return clustered.select(
        "spelling", "n_rows", "usual_spelling", "cluster_size", "cluster_rows"
    )


def single_edit_edges(spellings: DataFrame, min_length: int) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connected components as all pairs at edit distance 1.

    Each spelling emits its deletion variants: itself and every single-character deletion. Spellings with
    the same variant at the same position differ by a substitution, and are linked to their minimum node.
    If the variant is itself a spelling, they are linked to that instead. A variant is shared by at most
    one spelling per position and alphabet character, so group size is bounded regardless of data volume.
    """
    eligible = repartition_if_small(
        spellings.filter(F.char_length("spelling") >= min_length), "node"
    )
    variants = (
        eligible.selectExpr(
            "node", "spelling", "explode(sequence(0, char_length(spelling))) AS place"
        ).selectExpr(
            "node",
            "place",
            "if(place = 0, spelling, overlay(spelling, '', place, 1)) AS rest",
        )
        # Replace each variant with a 128-bit hash so that shuffle row size is independent of spelling length.
        .selectExpr(
            "node", "place", "xxhash64(1, rest) AS high", "xxhash64(2, rest) AS low"
        )
    )
    root_expr = """coalesce(min(if(place = 0, node, NULL)) OVER (PARTITION BY high, low),
                       min(node) OVER (PARTITION BY high, low, place)) AS root"""
    return variants.selectExpr("node", root_expr).filter("node <> root")
