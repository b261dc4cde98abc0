"""Settling rows that share an id, and bringing decisions to their documents. The texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from labelmill.llm.documents import one_row_per_id, left_join_sparse
from labelmill.session import scratch_table
from tests.helpers import lookup
from tests.llm.helpers import documents, executed_plan


def test_keeps_max_text_and_breaks_ties_on_other_columns(spark):
    rows = [
        (1, "b", "de"),
        (1, "b", "fr"),
        (1, "a", "zu"),
        (2, None, "zu"),
        (2, "", "en"),
        (3, None, "es"),
    ]
    assert lookup(one_row_per_id(documents(spark, rows)), "doc_id", "lang") == {
        1: "fr",
        2: "en",
        3: "es",
    }


def test_rows_with_unique_ids_are_not_shuffled(spark, as_if_large):
    columns = (
        "if(id % 3 = 0, -1, id) AS doc_id",
        "string(id) AS text",
        "id DIV 500 AS task",
    )
    deduplicated_df = one_row_per_id(spark.range(0, 3000, 1, 6).selectExpr(*columns))
    rows = deduplicated_df.withColumn("task_now", F.spark_partition_id()).collect()
    assert len(rows) == 2001
    assert [(row.doc_id, row.text) for row in rows if row.task_now != row.task] == [
        (-1, "999")
    ]


def test_selecting_deduplicated_ids_prunes_text_column(spark):
    stored_df = scratch_table(
        documents(spark, [(1, "a"), (1, "b"), (2, "c")]), "documents"
    )
    ids_df = one_row_per_id(stored_df).select("doc_id")
    assert "text:string" not in executed_plan(ids_df) and sorted(ids_df.collect()) == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize(("max_sieved", "most_shuffled"), [(500, 505), (499, 5000)])
def test_sparse_join_shuffles_only_matches_unless_over_limit(
    spark, monkeypatch, as_if_large, max_sieved, most_shuffled
):
    monkeypatch.setattr("labelmill.llm.documents._MAX_SIEVED", max_sieved)
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id", "'extra' AS may_differ", "'extra' AS mark"
    )
    joined_df = left_join_sparse(
        docs_df, spark.range(10, 5010, 10).selectExpr("id AS doc_id", "-id AS mark")
    )
    rows = joined_df.selectExpr("doc", "mark", "spark_partition_id() AS task").collect()
    expected = [
        ((n, "extra", "extra"), -n if n and n % 10 == 0 else None) for n in range(5000)
    ]
    assert sorted((tuple(row.doc), row.mark) for row in rows) == expected
    join_partitions = {row.task for row in rows if row.mark}
    assert (
        most_shuffled - 10
        < sum(row.task in join_partitions for row in rows)
        <= most_shuffled
    )
