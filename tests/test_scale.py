"""Operators for large or skewed data match their standard equivalents and balance work across tasks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelmill.operators import partitioning, statistics
from labelmill.operators.features import assign_contiguous_folds
from labelmill.operators.grouping import flag_likely_members, with_group_aggregates
from labelmill.operators.partitioning import salted_join
from labelmill.operators.relational import add_row_numbers
from labelmill.session import checkpoint, scratch_table, create_local_df
from tests.helpers import assert_same_rows, collect_rows, settings


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows are exact duplicates and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 = 1 THEN NULL ELSE string(id % 500) END AS key"
    return spark.range(0, 3000, 1, 24).selectExpr(
        "if(id % 3 = 0, 0, id) AS n", key_expr
    )


@pytest.fixture
def per_key(spark):
    keys = ["hot", "hot", None, *map(str, range(400))]
    return create_local_df(spark, zip(keys, range(len(keys))), "key string, value int")


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(
    skewed, per_key, as_if_large, how, null_safe
):
    join_condition = (
        skewed.key.eqNullSafe(per_key.key) if null_safe else skewed.key == per_key.key
    )
    salted_df = salted_join(skewed, per_key, ["key"], how, null_safe=null_safe)
    assert_same_rows(
        salted_df,
        skewed.join(per_key, join_condition, how)
        .drop(per_key.key)
        .select(*salted_df.columns),
    )


@pytest.mark.parametrize("hot_side", ["rows", "lookup"])
def test_hot_key_on_either_side_is_spread_across_partitions(
    skewed, per_key, as_if_large, hot_side
):
    df, lookup_df = (skewed, per_key) if hot_side == "rows" else (per_key, skewed)
    joined_df = checkpoint(salted_join(df, lookup_df, ["key"], many_to_many=True))
    assert_same_rows(joined_df, df.join(lookup_df, "key"))
    hot_key_df = joined_df.select("key", F.spark_partition_id().alias("task")).where(
        "key = 'hot'"
    )
    partition_sizes = [
        count for _, count in hot_key_df.groupBy("task").count().collect()
    ]
    assert len(partition_sizes) >= 6 and max(partition_sizes) < sum(partition_sizes) / 3


def test_filters_are_pushed_down_through_salted_join(spark, per_key, as_if_large):
    df = scratch_table(
        spark.range(3000).selectExpr("id", "if(id % 3 = 0, 'hot', string(id)) AS key"),
        "rows",
    )
    joined_df = salted_join(df, per_key, ["key"], "left").where("id < 100")
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "_n_slices" in plan and "LessThan(id,100)" in plan


def test_hot_key_detection_scales_to_many_keys(spark, as_if_large):
    df = spark.range(1500 * 30).selectExpr("id % 1500 AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        assert partitioning._find_hot_keys(df, ["key"]).count() == 1500


def test_group_aggregates_match_window_and_spread_hot_key_across_partitions(
    spark, as_if_large
):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id % 500) AS key")
    result_df = checkpoint(
        with_group_aggregates(
            df, ["key"], "id", last=(F.max, "id"), size=(F.sum, F.lit(1))
        )
    )
    window = "OVER (PARTITION BY key)"
    assert_same_rows(
        result_df,
        df.selectExpr(
            "id", "key", f"max(id) {window} AS last", f"count(*) {window} AS size"
        ),
    )
    assert (
        result_df.select("key", F.spark_partition_id())
        .where("key = -1")
        .distinct()
        .count()
        > 3
    )


@pytest.mark.parametrize("address_bits", [0, 20])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, address_bits):
    flagged_df = flag_likely_members(
        spark.range(5000), spark.range(0, 5000, 10), ["id"], "likely", address_bits
    )
    flagged_ids = {row.id for row in flagged_df.where("likely").collect()}
    assert flagged_df.count() == 5000 and flagged_ids >= set(range(0, 5000, 10))
    assert len(flagged_ids) > 4000 if address_bits == 0 else len(flagged_ids) < 505


def test_bloom_filter_preserves_columns_that_collide_with_internal_names(spark):
    df = spark.range(2).selectExpr(
        "id", "'a' AS _word", "'b' AS _word_", "'c' AS _BITS"
    )
    flagged_df = flag_likely_members(df, spark.range(1), ["id"], "likely")
    assert sorted(flagged_df.collect()) == [
        (0, "a", "b", "c", True),
        (1, "a", "b", "c", False),
    ]


def test_broadcast_join_is_preserved_after_aqe_replanning(spark, skewed):
    lookup_df = skewed.groupBy("key").agg(F.max("n").alias("last"))
    with settings(spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "1"}):
        counts_df = (
            salted_join(skewed.union(skewed), lookup_df, ["key"])
            .groupBy("key")
            .agg(F.count_distinct("n"))
        )
        counts_df.collect()
    final_plan = (
        counts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert "BroadcastHashJoin" in final_plan and "SortMergeJoin" not in final_plan


def test_row_numbers_are_ordered_across_partitions(spark, as_if_large):
    numbered_df, count = add_row_numbers(
        spark.range(1000).repartition(5), "place", start=10, order_by=["id"]
    )
    assert count == 1000 and numbered_df.where("place <> id + 10").isEmpty()
    assert numbered_df.rdd.getNumPartitions() > 1


def test_row_numbers_are_consecutive_with_duplicates_and_empty_partitions(spark):
    df = (
        spark.range(0, 100, 1, 10)
        .where("id BETWEEN 25 AND 34 OR id > 94")
        .select(F.lit("same"))
    )
    numbered_df, _ = add_row_numbers(df, "place", start=2**40)
    assert sorted(row.place - 2**40 for row in numbered_df.collect()) == list(range(15))


@pytest.mark.parametrize(
    ("count", "folds"), [(10, [0, 0, 0, 1, 1, 1, 2, 2, 3, 3]), (2, [0, 1])]
)
def test_remainder_rows_are_assigned_to_first_folds(spark, count, folds):
    df = spark.range(count).withColumn("label", F.lit("family"))
    assert [row.fold for row in sorted(assign_contiguous_folds(df).collect())] == folds


@pytest.mark.parametrize("summaries_to_broadcast", [1000, 0])
def test_quartiles_are_exact_for_groups_large_enough_to_use_bracketing(
    spark, monkeypatch, summaries_to_broadcast
):
    monkeypatch.setattr(statistics, "_MAX_BROADCAST_SUMMARIES", summaries_to_broadcast)
    features = {
        "smooth": "randn(1)",
        "rising": "id",
        "tied": "id % 2",
        "spiked": "if(id % 3 = 0, 0.4D, rand(2))",
    }
    label_expr = "CASE WHEN id = 0 THEN 'single' WHEN id < 7 THEN 'small' WHEN id < 20010 THEN 'medium' ELSE 'large' END"
    feature_exprs = (f"{expr} AS {name}" for name, expr in features.items())
    df = checkpoint(
        spark.range(0, 120_000, 1, 12).selectExpr(
            f"{label_expr} AS label", *feature_exprs
        )
    )
    expected = []
    for label, group_pdf in df.toArrow().to_pandas().groupby("label"):
        for name in features:
            count, mean, std, *quantiles = group_pdf[name].describe()
            moments = {
                "label": label,
                "feature": name,
                "n": count,
                "mean": mean,
                "std": None if np.isnan(std) else std,
            }
            expected.append(
                moments | dict(zip(("min", "q1", "median", "q3", "max"), quantiles))
            )
    assert_same_rows(statistics.describe(df, "label", list(features)), expected)


def test_approximate_quartiles_are_within_rank_tolerance(spark):
    df = spark.range(1, 50_001).withColumn("label", F.lit("family"))
    (summary,) = collect_rows(statistics.estimate_quartiles(df, "label", ["id"]))
    assert (summary["n"], summary["min"], summary["max"]) == (50_000, 1, 50_000)
    assert [summary[name] / 50_000 for name in statistics.QUARTILES] == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.001
    )
