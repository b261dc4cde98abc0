"""Parquet tables stored as plain directories, with atomic create, append and merge operations.

An append adds files, and a merge rewrites only the files that contain its keys, so any Parquet reader sees the
current rows. In a table with a keyed ``Layout``, a merge also skips reading unaffected partitions.

A change is staged in a hidden directory and is committed when that directory is renamed to ``_pending/<tag>``.
Its files are then moved into the table, and the files they replace are archived in ``_replaced``. Readers never
move files: they wait for the moves to finish, and if the writer was interrupted partway, reads fail until a writer
calls ``recover``. A table assumes a single writer at a time and a file system with atomic renames.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labelmill.operators.partitioning import salted_join
from labelmill.operators.relational import conform_to_schema, update_from
from labelmill.schemas import check_schema
from labelmill.session import scratch_table
from labelmill.sources.filesystem import FileSystem, to_parquet_bytes, temp_sibling_path
from labelmill.sources.layouts import (
    FLAT,
    Bucketed,
    KeyedLayout,
    Layout,
    layout_from_dict,
    part_in_name,
)

PENDING_DIR = "_pending"
# How long a reader waits for a writer to finish moving files.
READER_PATIENCE_SECONDS = 20.0

_DONE = "_done"
_REPLACED = "_replaced/files"
_REPLACES = "_replaces.json"
_LAYOUT = "_layout.json"
# Spark reports URI-encoded file names. Escape literal plus signs so that url_decode does not turn them into spaces.
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS _file"

_Seen = TypeVar("_Seen")


class LayoutError(ValueError):
    """The table's storage layout does not support in-place modification."""


class UnfinishedChange(RuntimeError):
    """The table has a partially applied commit because its writer is slow or was interrupted."""


@dataclass
class _StagedChange:
    """An uncommitted change: its staging ``folder`` and the names of the files it ``replaces``."""

    tag: str
    folder: str
    replaces: Sequence[str] = ()


class Table:
    """A Parquet table at ``path``. If a schema is declared, reads and writes are validated against it.

    Write methods take an optional ``tag`` that identifies the unit of work, such as a batch. A restarted job
    calls ``recover`` and then ``has(tag)`` to check whether that work is already committed.
    ``append`` and ``replace`` create the table if it does not exist.
    """

    def __init__(
        self, spark: SparkSession, path: str, declared: StructType | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.declared = declared
        self._schema: StructType | None = None
        self._layout: Layout = FLAT
        self._files = FileSystem(spark, self.path)

    @property
    def schema(self) -> StructType:
        return self._schema or self.read().schema

    @property
    def layout(self) -> Layout:
        if self._schema is None and self._files.exists(f"{self.path}/{_LAYOUT}"):
            metadata = json.loads(self._files.read_note(f"{self.path}/{_LAYOUT}"))
            self._layout, self._schema = layout_from_dict(
                metadata["layout"]
            ), self._checked(StructType.fromJson(metadata["schema"]))
        return self._layout

    def exists(self) -> bool:
        return self.layout is not FLAT or self._files.holds_data(self.path)

    def has(self, tag: str) -> bool:
        return any(
            self._files.exists(f"{self.path}/{state}/{tag}")
            for state in (PENDING_DIR, _DONE)
        )

    def require_changeable(self) -> None:
        if not self._files.is_flat_folder(self.path):
            raise LayoutError(
                f"{self.path} is a single file or is partitioned into folders; change a copy instead"
            )

    def read(self, *columns: str) -> DataFrame:
        """Read the current rows. The returned DataFrame is valid until the next merge."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        scan = self._scan if self._schema else self.spark.read.parquet
        df = self.between_changes(lambda: scan(self.path))
        self._schema = self._schema or self._checked(df.schema)
        return df.selectExpr(*columns) if columns else df

    def near(self, keys: DataFrame) -> DataFrame:
        """Read only the partitions that may contain ``keys``, or the whole table if ``keys`` lacks the layout key."""
        return (
            self._scan_files(self._files_near(keys))
            if self.layout.key in keys.columns
            else self.read()
        )

    def file_names(self) -> list[str]:
        return self.between_changes(lambda: self._files.data_names(self.path))

    def in_files(self, names: Sequence[str]) -> DataFrame:
        """Read the given data files, adding each row's file name as ``_file``."""
        return self._scan_files(names).selectExpr("*", _FILE_NAME_EXPR)

    def between_changes(self, read_fn: Callable[[], _Seen]) -> _Seen:
        """Return the result of ``read_fn``, retrying until it runs without overlapping a commit."""
        pending_dir = f"{self.path}/{PENDING_DIR}"
        done_dir = f"{self.path}/{_DONE}"
        deadline = time.monotonic() + READER_PATIENCE_SECONDS
        while True:
            completed_tags = self._files.names_in(done_dir)
            if not self._files.holds_data(pending_dir):
                result = read_fn()
                if (
                    not self._files.holds_data(pending_dir)
                    and self._files.names_in(done_dir) == completed_tags
                ):
                    return result
            elif time.monotonic() > deadline:
                raise UnfinishedChange(
                    f"{self.path} holds half a change; start its job again, or recover the table"
                )
            time.sleep(0.1)

    def appended_by(self, tag: str) -> DataFrame:
        """Return the rows originally appended under ``tag``, even if they were later updated or deleted."""
        folders = filter(self._files.exists, (self.path, f"{self.path}/{_REPLACED}"))
        return self._scan(*folders, pathGlobFilter=f"{tag}.part-*")

    def create(self, df: DataFrame, layout: Layout = FLAT) -> DataFrame:
        """Create the table from ``df`` and return the stored rows. Fails if the table already exists."""
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")
        schema = self._checked(df.schema)
        staging_dir = temp_sibling_path(self.path)
        if layout is FLAT:
            df.write.parquet(staging_dir)
        else:
            tag = uuid.uuid4().hex
            layout.writer(df).parquet(f"{staging_dir}/{_DONE}/{tag}")
            self._move_in(f"{staging_dir}/{_DONE}/{tag}", staging_dir, layout, tag)
            write_layout_metadata(self._files, staging_dir, layout, schema)
        self._files.rename(staging_dir, self.path)
        self._layout, self._schema = layout, schema
        self._show_to_readers()
        return self._scan(self.path)

    def start_empty(self, schema: StructType, layout: KeyedLayout) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            write_layout_metadata(
                self._files, self.path, layout, self._checked(schema.toNullable())
            )

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``df``, matching columns by name, and return the appended rows as stored."""
        with self._changing(tag) as change:
            self._stage(df, change)
        return self.appended_by(change.tag)

    def rewrite(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return a materialized copy of ``df``.

        Extra columns, such as update status flags, are kept in the copy but are not written to the table.
        """
        check_schema(self.path, df.schema, self.schema)
        with self._changing(tag) as change:
            materialized_df = scratch_table(df, "rewrite")
            self._stage(materialized_df, change)
            change.replaces = self._files.data_names(self.path)
        return materialized_df

    def replace(
        self,
        key: str,
        df: DataFrame,
        deleting: DataFrame | None = None,
        tag: str | None = None,
        *,
        all_listed: bool = False,
    ) -> None:
        """Atomically delete every row whose ``key`` occurs in ``df`` or ``deleting``, and insert ``df``.

        Key matching is null-safe. Set ``all_listed`` if ``deleting`` is materialized, has distinct keys and includes
        every key in ``df``. It is then used directly, which avoids reading back the staged rows.
        """
        with self._changing(tag) as change:
            self._stage(df, change)
            if all_listed:
                keys = deleting.select(key)
            else:
                keys = self._scan(change.folder).select(key)
                keys = (
                    keys if deleting is None else keys.union(deleting.select(key))
                ).distinct()
            change.replaces = (
                self._files_holding(keys, are_stored=all_listed)
                if self.exists()
                else ()
            )
            if change.replaces:
                existing_df = self._scan_files(change.replaces)
                self._stage(
                    salted_join(existing_df, keys, [key], "left_anti", null_safe=True),
                    change,
                )

    def merge(
        self,
        keys: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        tag: str | None = None,
    ) -> None:
        """Atomically rewrite the files that may contain ``keys`` by applying ``merge_fn`` to their rows.

        ``merge_fn`` also receives rows with other keys and must preserve them. ``keys`` must be distinct and
        should be materialized.
        """
        with self._changing(tag) as change:
            change.replaces = self._files_holding(keys)
            self._stage(merge_fn(self._scan_files(change.replaces)), change)

    def update(
        self,
        key: str,
        values: DataFrame,
        tag: str | None = None,
        near: DataFrame | None = None,
    ) -> None:
        """Update rows matching on ``key`` with the other columns of ``values``, rewriting only files that change.

        ``values`` must have one row per key. It is read several times, so it should be materialized. If the table is
        partitioned by a different key, ``near`` can list that key's values for the affected rows to prune partitions.
        """
        with self._changing(tag) as change:
            check_schema(self.path, self.schema, values.schema)
            values_by_file = self._located(
                self.near(values.select(key) if near is None else near), values.columns
            )
            change.replaces = self._files_of(
                update_from(values_by_file, values, key).where("changed")
            )
            if change.replaces:
                self._stage(
                    update_from(self._scan_files(change.replaces), values, key), change
                )

    def recover(self) -> None:
        """Finish applying any pending commit, such as one left by an interrupted writer. Only the writer may call this."""
        for tag in self._files.data_names(f"{self.path}/{PENDING_DIR}"):
            pending_dir = f"{self.path}/{PENDING_DIR}/{tag}"
            self._move_in(pending_dir, self.path, self.layout, tag)
            for name in json.loads(self._files.read_note(f"{pending_dir}/{_REPLACES}")):
                if self._files.exists(f"{self.path}/{name}"):
                    self._files.rename(
                        f"{self.path}/{name}", f"{self.path}/{_REPLACED}/{name}"
                    )
            self._show_to_readers()
            self._files.rename(pending_dir, f"{self.path}/{_DONE}/{tag}")

    def _show_to_readers(self) -> None:
        """Write an empty Parquet file if a keyed table has no data files, so external readers can infer the schema."""
        if self.layout is not FLAT and not self._files.holds_data(self.path):
            self._files.write_note(
                f"{self.path}/empty.parquet",
                to_parquet_bytes(to_arrow_schema(self.schema).empty_table()),
            )

    def _move_in(self, staged: str, table: str, layout: Layout, tag: str) -> None:
        for name in self._files.data_names(staged, 1 if layout is FLAT else 2):
            self._files.rename(
                f"{staged}/{name}", f"{table}/{layout.stored_name(name, tag)}"
            )

    def _checked(self, schema: StructType) -> StructType:
        if self.declared is not None:
            check_schema(self.path, schema, self.declared)
        return schema

    def _stage(self, df: DataFrame, change: _StagedChange) -> None:
        """Stage ``df`` with the table's schema. Missing columns outside the declared schema are filled with nulls."""
        if self._schema is None and not self.exists():
            self._schema = self._checked(df.schema)
        check_schema(self.path, df.schema, self.declared or self.schema)
        self.layout.writer(conform_to_schema(df, self.schema)).parquet(
            change.folder, "append"
        )

    def _scan(self, *paths: str, **options: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema).options(
            recursiveFileLookup=self.layout is not FLAT, **options
        )
        return reader.parquet(*paths)

    def _scan_files(self, names: Sequence[str]) -> DataFrame:
        return self._scan(*(f"{self.path}/{name}" for name in names))

    @staticmethod
    def _located(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the distinct values of ``columns`` per ``_file``."""
        return df.selectExpr(*columns, _FILE_NAME_EXPR).distinct()

    def _files_near(self, keys: DataFrame) -> list[str]:
        names = self.file_names()
        return names and self.layout.files_for(
            conform_to_schema(keys, StructType([self.schema[self.layout.key]])), names
        )

    def _files_holding(self, keys: DataFrame, are_stored: bool = False) -> list[str]:
        """Return the names of the files to rewrite for ``keys``.

        If each matching partition has a single file, return those without scanning, so new keys are merged into them.
        """
        if self.layout.key in keys.columns:
            names = self._files_near(keys)
            if len(set(map(part_in_name, names)) - {None}) == len(names):
                return names
            df = self._scan_files(names)
        else:
            df = self.read()
        # Keys are deduplicated per file, so none is hot. Checking materialized keys for skew avoids a table scan.
        keys_by_file = self._located(df, keys.columns)
        skew_reference = keys if are_stored else None
        return self._files_of(
            salted_join(
                keys_by_file,
                keys,
                keys.columns,
                "left_semi",
                like=skew_reference,
                null_safe=True,
            )
        )

    @staticmethod
    def _files_of(df: DataFrame) -> list[str]:
        return [name for (name,) in df.select("_file").distinct().collect()]

    @contextmanager
    def _changing(self, tag: str | None) -> Iterator[_StagedChange]:
        """Yield a staged change and commit it if the block exits without an error."""
        tag = tag or uuid.uuid4().hex
        if not re.fullmatch(r"[^\W_][\w.-]*", tag):
            raise ValueError(
                f"a tag consists of letters and digits, with dots and dashes within, unlike {tag!r}"
            )
        self.recover()
        if self.has(tag):
            raise FileExistsError(f"{self.path} already holds {tag}")
        self.require_changeable()
        pending_dir = f"{self.path}/{PENDING_DIR}/{tag}"
        yield (change := _StagedChange(tag, temp_sibling_path(pending_dir)))
        self._files.write_note(
            f"{change.folder}/{_REPLACES}", json.dumps(change.replaces)
        )
        self._files.rename(change.folder, pending_dir)
        self.recover()


class NamedTable(Table):
    """A Parquet table in the session catalog, modified in place so that it keeps its name and schema.

    It may be flat, bucketed by one column, or ``Partitioned`` by range. Changes are visible to this session
    immediately. As with any external write, other sessions that have already read the table need a ``REFRESH TABLE``.
    """

    def __init__(
        self, spark: SparkSession, name: str, declared: StructType | None = None
    ):
        details = describe_table(spark, name)
        if details.get("provider", "").lower() != "parquet":
            raise LayoutError(
                f"{name} is no Parquet table; change a copy of it instead"
            )
        super().__init__(spark, details["location"], declared)
        self.name = name
        bucket_columns = details.get("bucket_columns", [])
        if "partition_columns" in details or len(bucket_columns) > 1:
            raise LayoutError(
                f"{name} has partition columns, or buckets by several columns; change a copy instead"
            )
        if self.layout is FLAT and bucket_columns:
            self._layout = Bucketed(
                key=bucket_columns[0].strip("`"), buckets=int(details["num_buckets"])
            )
        self._schema = self._checked(spark.table(name).schema)

    def exists(self) -> bool:
        """Always return True, since a catalog table exists even when it has no data files."""
        return True

    def _show_to_readers(self) -> None:
        self.spark.catalog.refreshTable(self.name)


def describe_table(spark: SparkSession, name: str) -> dict:
    return json.loads(
        spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
        ).first()[0]
    )


def write_layout_metadata(
    files: FileSystem, table: str, layout: KeyedLayout, schema: StructType
) -> None:
    files.write_note(
        f"{table}/{_LAYOUT}",
        json.dumps({"layout": asdict(layout), "schema": schema.jsonValue()}),
    )
