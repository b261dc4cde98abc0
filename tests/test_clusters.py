"""Clusters of spellings. The misread names are made up for the tests."""

import random

from labelmill.operators.clusters import cluster_spellings
from labelmill.operators.components import connected_components
from labelmill.queries import names
from labelmill.session import create_local_df
from tests import brute_force
from tests.helpers import assert_same_rows, make_df, lookup, stored_rows


def test_spelling_clusters_match_brute_force(spark, tables):
    texts = [row["array_to_string"] for row in stored_rows(tables, "name_queries")]
    assert_same_rows(
        names.spelling_clusters(spark, tables), brute_force.spelling_clusters(texts)
    )


def test_links_require_edit_distance_one_and_minimum_length(spark):
    rng = random.Random(3)
    texts = [
        "garcia",
        "GARCIA*",
        "gracia",
        "garci",
        "garcía",
        "garcías",
        "gar𝔩cia",
        "",
        "###",
        None,
    ]
    texts += ["".join(rng.choices("abñ", k=rng.randint(5, 8))) for _ in range(300)]
    queries_df = make_df(
        spark, "name_queries", [{"array_to_string": text} for text in texts]
    )
    assert_same_rows(
        cluster_spellings(queries_df), brute_force.spelling_clusters(texts)
    )


def test_empty_input_yields_no_clusters(spark):
    assert cluster_spellings(make_df(spark, "name_queries", [])).isEmpty()


def test_connected_components_handles_chain_and_star_graphs_across_partitions(
    spark, as_if_large
):
    chain = random.Random(5).sample(range(400), 400)
    edges = [*zip(chain, chain[1:]), *((1000 + leaf, 2000) for leaf in range(200))]
    edges_df = create_local_df(spark, edges, "node bigint, root bigint").repartition(8)
    expected = dict.fromkeys(range(1, 400), 0) | dict.fromkeys(
        [*range(1001, 1200), 2000], 1000
    )
    assert lookup(connected_components(edges_df), "node", "root") == expected
