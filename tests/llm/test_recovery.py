"""Work that is redone after the loss of an executor gives the same rows. All rows are made up for the tests."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from labelmill.llm.chat import format_chats
from labelmill.llm.collocations import mine_collocations
from labelmill.llm.decontamination import BenchmarkIndex, find_leaks
from labelmill.llm.documents import one_row_per_id
from labelmill.llm.manifest import Manifest
from labelmill.llm.packing import pack_pieces
from labelmill.session import scratch_path, create_local_df

# Operators whose output could depend on input row order, each paired with input that has many ties.
CASES = {
    "packing": (
        lambda df: pack_pieces(df, 64, 30_000),
        ["id % 700 doc_id", "0 piece", "id % 7 * 9 + 1 length"],
    ),
    "chats": (
        format_chats,
        ["id % 3 conv_id", "id % 2 turn", "string(id % 5) role", "hex(id) text"],
    ),
    "repeated_ids": (
        one_row_per_id,
        ["id % 100 doc_id", "'the same' text", "string(id) source"],
    ),
}


def lose_shuffle_files(spark: SparkSession) -> None:
    """Simulate executor loss by unregistering all shuffle map outputs."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("case", CASES)
def test_recomputed_result_is_independent_of_row_order(spark, case):
    operator, columns = CASES[case]
    rows_read = spark.sparkContext.accumulator(0)

    def permute_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch.take(np.random.default_rng().permutation(len(batch)))

    input_df = spark.range(0, 2000, 1, 4).selectExpr(*columns)
    result_df = operator(input_df.mapInArrow(permute_rows, input_df.schema))
    first_result = result_df.collect()
    rows_read_before = rows_read.value
    lose_shuffle_files(spark)
    assert sorted(result_df.collect()) == sorted(first_result)
    assert rows_read.value > rows_read_before


def leaks(docs: DataFrame) -> DataFrame:
    items = create_local_df(
        docs.sparkSession, [(1, "w1 w2 w3"), (2, "w0 w0")], "item_id long, text string"
    )
    return find_leaks(docs, BenchmarkIndex(items))


def audit(docs: DataFrame) -> DataFrame:
    return Manifest.create(docs, scratch_path(docs.sparkSession, "manifest")).audit(
        docs
    )


@pytest.mark.parametrize("operator", [leaks, mine_collocations, audit])
def test_task_retries_and_shuffle_loss_do_not_change_result(spark, operator):
    def fail_on_first_attempt(batches):
        for batch in batches:
            permuted = batch.take(np.random.default_rng().permutation(len(batch)))
            yield permuted[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("a loss that is made up for the test")
            yield permuted[len(batch) // 2 :]

    text_expr = "concat('w', id % 3, ' w', id % 5, ' w', id % 7) text"
    docs = spark.range(0, 2000, 1, 2).selectExpr(
        "id doc_id", text_expr, "'en' lang", "string(id % 4) source", "8L n_chars"
    )
    expected = sorted(operator(docs).collect())
    retried_df = operator(docs.mapInArrow(fail_on_first_attempt, docs.schema))
    assert expected and sorted(retried_df.collect()) == expected
    lose_shuffle_files(spark)
    assert sorted(retried_df.collect()) == expected
