"""Tests for stored tables, storage backends and shared folder configuration."""

from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest

from labelmill.schemas import SchemaError
from labelmill.session import SHARED_FOLDER_SETTING, shared_folder, create_local_df
from labelmill.sources.stores import Database, Folder, Warehouse, open_store
from tests.helpers import (
    Crash,
    assert_same_rows,
    crash_after_publishing,
    crash_before_publishing,
    make_df,
    lookup,
)


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, "name string, number int")


def content(table) -> list[tuple]:
    """Return the table's rows sorted by number, asserting that a plain Parquet read returns the same rows."""
    current_df = table.read()
    assert_same_rows(table.spark.read.parquet(table.path), current_df)
    assert "Join" not in current_df._jdf.queryExecution().toString()
    return sorted(map(tuple, current_df.collect()), key=lambda row: row[1])


def snapshot_files(folder: Folder) -> dict[Path, bytes]:
    return {
        path: path.read_bytes()
        for path in Path(folder.root).rglob("*")
        if path.is_file()
    }


def test_create_writes_plain_parquet_and_never_overwrites(spark, output, rows):
    output.create("t", rows(("a", 1)))
    with pytest.raises(FileExistsError):
        output.create_all(other=rows(), t=rows())
    assert not output.exists("other")
    assert_same_rows(spark.read.parquet(f"{output.root}/t.parquet"), rows(("a", 1)))


def test_writes_apply_in_order_and_retain_previous_files(spark, output, rows):
    table = output.table("t")
    table.create(rows(("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)))
    initial_snapshot = snapshot_files(output)
    table.append(rows(("a", 6)).select("number", "name"), "first")
    table.replace(
        "name", rows(("a", 7), (None, 8)), deleting=rows(("b", 0)), tag="second"
    )
    table.append(rows(("a", 9), ("b", 10)))
    table.replace("number", rows(("z", 9)))
    assert content(Folder(spark, output.root).table("t")) == [
        ("c", 5),
        ("a", 7),
        (None, 8),
        ("z", 9),
        ("b", 10),
    ]

    assert table.rewrite(
        rows(("y", 0)).selectExpr("*", "true AS flag")
    ).first().flag and content(table) == [("y", 0)]
    assert table.has("first") and not table.has("third")
    assert lookup(table.appended_by("first"), "number", "name") == {6: "a"}
    assert set(initial_snapshot.values()) <= set(snapshot_files(output).values())
    with pytest.raises(FileExistsError):
        table.append(rows(), "first")


def test_update_applies_latest_values_to_existing_rows_only(output, rows):
    table = output.table("t")
    table.create(rows(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    table.update("name", rows(("a", 5), ("b", 6), (None, 0), ("unknown", 0)))
    table.update("name", rows(("a", 7)))
    table.append(rows(("a", 8)))
    assert content(table) == [(None, 4), ("b", 6), ("a", 7), ("a", 7), ("a", 8)]

    table.replace("name", rows(("b", 9)))
    assert content(table) == [(None, 4), ("a", 7), ("a", 7), ("a", 8), ("b", 9)]


def test_merge_rewrites_only_changed_files(spark, tmp_path, rows):
    table = Folder(spark, f"{tmp_path}/año 1").table("t")
    for number, name in enumerate("abc"):
        table.append(rows((name, number)), f"ñ{name}")
    initial_files = set(table.read().inputFiles())
    table.update("name", rows(("a", 0), ("unknown", 5)))
    assert set(table.read().inputFiles()) == initial_files
    table.update("name", rows(("a", 0), ("b", 7)))
    assert len(initial_files - set(table.read().inputFiles())) == 1 and content(
        table
    ) == [("a", 0), ("c", 2), ("b", 7)]


@pytest.mark.parametrize(
    ("crash", "survives"),
    [
        (crash_before_publishing("_pending/merge"), False),
        (crash_after_publishing("_pending/merge"), True),
        (crash_after_publishing("/merge.part-"), True),
        (crash_after_publishing("_replaced/"), True),
    ],
)
def test_interrupted_merge_is_atomic_after_recovery(
    spark, output, rows, crash, survives
):
    output.table("t").append(rows(("a", 1), ("a", 2), ("b", 3)).repartition(3))
    with crash, pytest.raises(Crash):
        output.table("t").replace("name", rows(("a", 4), ("a", 5)), tag="merge")
    table = Folder(spark, output.root).table("t")
    assert table.has("merge") == survives
    table.recover()
    assert [number for _, number in content(table)] == (
        [3, 4, 5] if survives else [1, 2, 3]
    )


def test_append_rejects_hive_partitioned_table(output, rows):
    rows(("a", 1)).write.parquet(f"{output.root}/t.parquet", partitionBy="name")
    with pytest.raises(ValueError, match="partitioned"):
        output.append("t", rows(("b", 2)))


def test_merge_handles_hot_keys(output, rows, as_if_large):
    table = output.table("t")
    table.create(
        rows(*((None if number % 2 else "hot", number) for number in range(200)))
    )
    table.replace("name", rows((None, -1)))
    assert content(table) == [
        (None, -1),
        *(("hot", number) for number in range(0, 200, 2)),
    ]


def test_schema_is_validated_on_read_and_write(spark, output, rows):
    make_df(spark, "images", []).selectExpr(
        "string(imgid) AS imgid", "url", "occid"
    ).write.parquet(f"{output.root}/images.parquet")
    with pytest.raises(
        SchemaError,
        match="imgid should be bigint but is string; originalurl .* missing",
    ):
        output.read("images")
    with pytest.raises(SchemaError):
        output.create("rawlabels", rows())
    with pytest.raises(FileNotFoundError):
        output.read("rawlabels")


@pytest.mark.parametrize("layout", ["plain", "partitioned", "changed"])
def test_copy_writes_current_rows_to_separate_files(spark, tmp_path, rows, layout):
    source = Folder(spark, f"{tmp_path}/año 1")
    target = Folder(spark, f"{tmp_path}/año 2")
    partition_columns = ["name"] if layout == "partitioned" else []
    rows(("a", 1), ("a", 2)).write.parquet(
        f"{source.root}/t.parquet", partitionBy=partition_columns
    )
    if layout == "changed":
        source.table("t").replace("number", rows(("b", 2)))
    copied_df = target.copy_from(source, "t").read()
    assert_same_rows(copied_df, source.read("t"))
    assert not set(copied_df.inputFiles()) & set(source.read("t").inputFiles())


def test_catalog_store_supports_create_append_and_read(spark, rows):
    store = open_store(spark, "catalog:default")
    assert isinstance(store, Warehouse) and not store.exists("copied")
    assert_same_rows(store.create("copied", rows(("a", 1))), rows(("a", 1)))
    with pytest.raises(FileExistsError):
        store.create("copied", rows())
    store.append("copied", rows(("b", 2)).select("number", "name"))
    assert_same_rows(store.read("copied"), rows(("a", 1), ("b", 2)))


def test_jdbc_read_is_range_partitioned_and_uses_declared_types(spark, monkeypatch):
    """Check the generated SQL and reader options, using DuckDB in place of a real JDBC connection."""
    load_calls = []

    def fake_load(database: Database, **options):
        load_calls.append(options)
        with duckdb.connect() as connection:
            connection.sql(
                "CREATE TABLE rawlabels AS FROM (VALUES (3, 'a'), (9, NULL)) t(imgid, rawstr)"
            )
            result = connection.sql(
                options.get("query") or f"FROM {options['dbtable']}"
            )
            return spark.createDataFrame(result.to_arrow_table())

    monkeypatch.setattr(Database, "_load", fake_load)
    store = open_store(spark, "jdbc:postgresql://db.example/labels#main")
    assert store.exists("rawlabels") and not store.exists("images")
    assert store.read("rawlabels").dtypes == [("imgid", "bigint"), ("rawstr", "string")]
    assert load_calls[-1] == {
        "dbtable": "main.rawlabels",
        "partitionColumn": "imgid",
        "lowerBound": 3,
        "upperBound": 9,
    }


def test_shared_folder_is_required_outside_local_mode():
    def make_fake_session(master: str, conf: dict[str, str]):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(
            make_fake_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(shared_folder(make_fake_session("local[2]", {}))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
            shared_folder(make_fake_session(master, {}))
