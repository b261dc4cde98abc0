"""Tests for partitioned and bucketed tables: pruning on merge, shuffle-free joins and concurrent reads and writes."""

import threading
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from labelmill.operators.extent import compute_text_extents
from labelmill.operators.key_ranges import KeyRanges
from labelmill.operators.labels import weak_labels
from labelmill.plans.colocated import ColocatedRecords
from labelmill.session import create_local_df
from labelmill.sources import table as tables
from labelmill.sources.layouts import Bucketed, Partitioned
from labelmill.sources.stores import Folder, Warehouse
from labelmill.sources.table import UnfinishedChange
from tests.helpers import (
    Crash,
    assert_same_rows,
    crash_after_publishing,
    input_file_paths,
    make_df,
    lookup,
    unreadable,
    make_word,
)

SCHEMA = "name string, number int"
RANGES = Partitioned(key="name", bounds=("k2", "k4", "k6", "l"))
BUCKETS = Bucketed(key="name", buckets=4)


def test_key_ranges_assign_every_key_to_a_partition(spark):
    keys_df = create_local_df(
        spark, [(key,) for key in (None, "", "b", "b ", "d", "ｚ", "🌵")], "key string"
    )
    assert [
        n
        for (n,) in keys_df.select(
            KeyRanges("key", ("b", "d", "ｚ")).number()
        ).collect()
    ] == [0, 0, 0, 1, 1, 2, 3]
    skewed_df = spark.range(9000).selectExpr("if(id % 3 = 0, 7, id * id) AS key")
    partition_sizes = sorted(
        n
        for _, n in skewed_df.groupBy(KeyRanges.of(skewed_df, "key", 9).number())
        .count()
        .collect()
    )
    assert len(partition_sizes) >= 6 and partition_sizes[-2] < 1500


@pytest.mark.parametrize("layout", [RANGES, BUCKETS], ids=["ranges", "buckets"])
@pytest.mark.parametrize("place", ["folder", "catalog"])
def test_single_key_update_reads_and_rewrites_only_its_partition(
    spark, tmp_path, place, layout
):
    store = (
        Folder(spark, f"{tmp_path}/año 1")
        if place == "folder"
        else Warehouse.scratch(spark, "test")
    )
    expected = {f"k{n}": n for n in range(10, 90)} | {None: 0}
    initial_files = input_file_paths(
        store.create("t", create_local_df(spark, expected.items(), SCHEMA), layout)
    )
    table = store.table("t")
    update_df = create_local_df(spark, [("k33", -1)], SCHEMA)
    pruned_files = initial_files - input_file_paths(table.near(update_df))
    assert len(pruned_files) == len(initial_files) - 1 == 3
    with unreadable(pruned_files):
        table.update("name", update_df)
        table.replace("name", update_df.withColumn("number", F.lit(-2)))
    assert (
        table.append(create_local_df(spark, [("new", 1)], SCHEMA), "late_1.5").count()
        == 1
    )

    reloaded_df = (Folder(spark, store.root) if place == "folder" else store).read("t")
    assert reloaded_df.columns == update_df.columns and lookup(
        reloaded_df, "name", "number"
    ) == expected | {"k33": -2, "new": 1}
    assert_same_rows(spark.read.parquet(table.path), reloaded_df)
    assert (
        reloaded_df.filter("name IN ('new', 'k33')").groupBy("name").count().count()
        == 2
    )


def test_incomplete_catalog_commit_fails_reads_until_writer_recovers_it(
    spark, monkeypatch
):
    monkeypatch.setattr(tables, "READER_PATIENCE_SECONDS", 0.0)
    store = Warehouse.scratch(spark, "test")
    store.create("t", create_local_df(spark, [("k1", 1), ("k3", 3)], SCHEMA), RANGES)
    with crash_after_publishing("/merge.part-"), pytest.raises(Crash):
        store.table("t").update(
            "name", create_local_df(spark, [("k1", 5), ("k3", 7)], SCHEMA), "merge"
        )
    table = store.table("t")
    table_dir = Path(urlparse(table.path).path)
    files_after_crash = set(table_dir.rglob("*"))
    for read in (table.read, lambda: store.read("t")):
        with pytest.raises(UnfinishedChange):
            read()
    assert (
        table.exists()
        and table.has("merge")
        and set(table_dir.rglob("*")) == files_after_crash
    )
    store.changeable("t")
    assert lookup(store.read("t"), "name", "number") == {"k1": 5, "k3": 7}


def test_appends_are_atomic_for_concurrent_readers(spark, output):
    batch_df = spark.range(0, 6, 1, 3)
    output.create("t", batch_df)
    writer = threading.Thread(
        target=lambda: [output.table("t").append(batch_df) for _ in range(6)]
    )
    writer.start()
    reader = Folder(spark, output.root).table("t")
    counts = []
    while writer.is_alive():
        counts.append(reader.read().count())
    assert all(count % 6 == 0 for count in counts) and reader.read().count() == 42


def test_colocated_records_avoid_shuffle_except_for_hot_keys(spark, as_if_large):
    keys = [
        "hot" if n % 3 == 0 else None if n == 1 else f"d{n % 200}" for n in range(1800)
    ]
    words_df = make_df(
        spark,
        "ocr_words",
        [make_word(n, "Rosa", occid=key) for n, key in enumerate(keys)],
    )
    records_df = make_df(
        spark,
        "occurrences",
        [{"occid": key, "family": "Rosaceae"} for key in set(keys)],
    )
    warehouse = Warehouse.scratch(spark, "test")
    late_words_df = make_df(spark, "ocr_words", [make_word(-1, "late", occid="d7")])
    ColocatedRecords.create(
        warehouse, words_df, records_df.select("occid", "family"), buckets=4
    )
    warehouse.append("ocr_words", late_words_df)
    colocated = ColocatedRecords(warehouse)
    assert colocated.hot_keys == ["hot"]

    def label_words(record_words_df, candidates_df):
        return weak_labels(record_words_df, candidates_df, ["family"])

    for operator in (
        label_words,
        lambda record_words_df, _: compute_text_extents(record_words_df),
    ):
        assert (
            "Exchange"
            not in colocated.of_ordinary_records(operator)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert_same_rows(
            colocated.per_record(operator),
            operator(words_df.union(late_words_df), records_df),
        )
    partition_counts = (
        colocated.of_hot_records(label_words)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(count for _, count in partition_counts) < 0.3 * keys.count("hot")
