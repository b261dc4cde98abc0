"""Connected components of a graph given as an edge list of integer node ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.operators.partitioning import salted_join
from labelmill.session import scratch_table

EDGE_SCHEMA = "node bigint, root bigint"
# Approximate number of edges that a task buffers at a time.
LINKS_PER_MERGE = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """Map every ``node`` to ``root``, the minimum node id in its component. Roots have no row of their own.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which shorten paths
    geometrically. Before each iteration, every task also contracts the edges in its partition.
    """
    while True:
        materialised = scratch_table(links, "links")
        coalesced = materialised.coalesce(materialised.count() // LINKS_PER_MERGE + 1)
        links = scratch_table(
            coalesced.mapInArrow(_contract_batches, EDGE_SCHEMA), "links"
        )
        if _is_star_forest(links):
            return links
        links = _small_star(scratch_table(_large_star(links), "links"))


def contract_edges(links: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract a stream of 2-by-n edge arrays into stars within a task, preserving connectivity."""
    buffer, count = [], 0
    for chunk in links:
        buffer.append(chunk)
        count += chunk.shape[1]
        if count >= LINKS_PER_MERGE:
            yield _contract_to_stars(np.hstack(buffer))
            buffer, count = [], 0
    if count:
        yield _contract_to_stars(np.hstack(buffer))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = links.selectExpr("node", "1 AS as_leaf").union(
        links.selectExpr("root", "0")
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("sum(as_leaf) AS as_leaf"), F.expr("count(*) AS in_all")
    )
    return degrees.filter("as_leaf > 0 AND in_all > 1").isEmpty()


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.expr("min(root) AS smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour. Edges point from larger to smaller ids."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "root")
    joined = salted_join(links, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = salted_join(links, _min_neighbours(links), ["node"])
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _contract_to_stars(links: np.ndarray) -> pa.RecordBatch:
    """Connect each node directly to the minimum node of its local component. The edge count never increases."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    endpoints = endpoints.reshape(links.shape)
    parent = np.arange(len(nodes))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        np.minimum.at(
            parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    is_leaf = parent != np.arange(len(nodes))
    return pa.RecordBatch.from_pydict(
        {"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]}
    )
