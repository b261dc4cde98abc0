"""Scratch tables are cleaned up when the scope that created them completes."""

import os

import pytest

from labelmill.session import (
    passing_scratch,
    scratch_path,
    scratch_table,
    run_concurrently,
)
from labelmill.streaming.batches import materialize_batch, write_batches
from tests.helpers import Crash


def is_stored(rows) -> bool:
    return all(os.path.exists(uri.removeprefix("file:")) for uri in rows.inputFiles())


def test_scope_deletes_only_its_own_tables_across_threads(spark):
    def create_scratch_table():
        return scratch_table(spark.range(3), "numbers")

    unscoped_df = create_scratch_table()
    with passing_scratch(spark):
        outer_df = create_scratch_table()
        with passing_scratch(spark):
            inner_dfs = run_concurrently(
                spark, create_scratch_table, create_scratch_table
            )
            assert all(map(is_stored, inner_dfs))
        assert is_stored(outer_df) and not any(map(is_stored, inner_dfs))
    assert (
        is_stored(unscoped_df)
        and not is_stored(outer_df)
        and is_stored(create_scratch_table())
    )


def test_failed_scope_retains_its_tables_and_restores_scratch_path(spark):
    with pytest.raises(Crash), passing_scratch(spark):
        retained_df = scratch_table(spark.range(3), "numbers")
        raise Crash("made up for the test")
    assert is_stored(retained_df) and "passing" not in scratch_path(spark, "later")


def test_stream_deletes_scratch_tables_after_each_micro_batch(spark, tmp_path, output):
    spark.range(0, 20, 1, 2).write.parquet(f"{tmp_path}/numbers")
    stream_df = spark.readStream.load(
        f"{tmp_path}/numbers", "parquet", "id bigint", maxFilesPerTrigger=1
    )
    sink_table, batch_dfs = output.table("copy"), []

    def write_batch(batch_df, tag):
        assert not any(map(is_stored, batch_dfs))
        batch_dfs.append(materialize_batch(batch_df, sink_table))
        sink_table.append(batch_dfs[-1], tag)

    write_batches(stream_df, sink_table, f"{output.root}/progress", write_batch)
    assert len(batch_dfs) == 2 and not any(map(is_stored, batch_dfs))
    assert sorted(row.id for row in sink_table.read().collect()) == list(range(20))
