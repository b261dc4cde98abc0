"""Pairs each document with the next one in descending id order, shuffling the texts only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelmill.llm.documents import sanitise_utf8, one_row_per_id
from labelmill.operators.key_ranges import KeyRanges
from labelmill.operators.partitioning import get_shuffle_partitions
from labelmill.operators.relational import max_across_tables

_RUNS_PER_TASK = 4


def descending_runs(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text``, the text of the next smaller id (the smallest wraps to the largest).

    Each partition holds runs of consecutive documents in descending id order. Runs are roughly equal in size, even for
    sparse ids. Each run ends with a boundary row that has a null id and the text of its last document's successor, so
    a task reading its rows in order always sees a document immediately followed by its successor.

    Null text is treated as empty, and text is never truncated. Null and duplicate ids are handled by
    ``one_row_per_id``. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    docs = one_row_per_id(
        docs.select(F.col("doc_id").cast("long"), sanitise_utf8("text").alias("text"))
    )
    ranges = KeyRanges.of(docs, "doc_id", get_shuffle_partitions(docs) * _RUNS_PER_TASK)
    upper_bounds = sorted({*ranges.bounds, max_across_tables("doc_id", docs) or 0})
    with_run = docs.withColumn("run", ranges.number())
    boundary_rows = with_run.filter(F.col("doc_id").isin(upper_bounds)).select(
        "text", ((F.col("run") + 1) % len(upper_bounds)).alias("run")
    )
    partitioned = with_run.unionByName(
        boundary_rows, allowMissingColumns=True
    ).repartitionById(get_shuffle_partitions(docs), "run")
    run_window = Window.partitionBy("run").orderBy(F.desc_nulls_last("doc_id"))
    return partitioned.select(
        "doc_id", "text", F.lead("text").over(run_window).alias("next_text")
    )
