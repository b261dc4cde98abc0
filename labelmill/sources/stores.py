"""Storage backends for named tables: a Parquet folder, a Spark catalog database or a JDBC database."""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from labelmill.operators.partitioning import spread_in_runs
from labelmill.operators.relational import conform_to_schema
from labelmill.schemas import TABLES, check_schema
from labelmill.session import scratch_path, run_concurrently
from labelmill.sources.files import read_hocr_folder, read_image_folder
from labelmill.sources.filesystem import FileSystem
from labelmill.sources.layouts import FLAT, Bucketed, Layout
from labelmill.sources.table import (
    LayoutError,
    NamedTable,
    Table,
    describe_table,
    write_layout_metadata,
)

# Tables that may be stored as raw files instead of Parquet, mapped to their subfolder and reader function.
_FILE_FOLDERS = {
    "hocr_files": ("hocr", read_hocr_folder),
    "image_files": ("images", read_image_folder),
}

# Numeric partition columns for parallel JDBC reads of the large tables.
RANGE_COLUMNS = {
    "source_records": "id_biodiversity_work",
    "source_images": "id_biodiversity_work",
    "images": "imgid",
    "rawlabels": "imgid",
    "ocr_words": "id",
}


class ParameterError(ValueError):
    """Raised when a job would resume from results produced with different parameters."""


class Store(ABC):
    """A collection of named tables. Tables with a declared schema are validated on read."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table as a DataFrame."""

    @abstractmethod
    def create(self, name: str, df: DataFrame, layout: Layout = FLAT) -> DataFrame:
        """Write a new table, failing if it exists, and return its rows as stored."""

    @abstractmethod
    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an existing table, matching columns by name."""

    def table(self, name: str) -> Table:
        """Return a table handle that supports atomic appends and merges."""
        raise LayoutError(
            f"{name} can only be changed in place in a folder or in Spark's catalog"
        )

    def changeable(self, *names: str) -> list[Table]:
        """Open tables for writing: recover them and check that they exist, are writable and match their schemas."""
        tables = [self.table(name) for name in names]
        for table in tables:
            table.require_changeable()
            table.recover()
        self.read_all(*names)
        return tables

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read and validate several tables concurrently."""
        return run_concurrently(
            self.spark, *(lambda name=name: self.read(name) for name in names)
        )

    def create_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Create several tables concurrently. Nothing is written if any of them exists."""
        self.require_absent(*tables)
        return run_concurrently(
            self.spark,
            *(lambda item=item: self.create(*item) for item in tables.items()),
        )

    def create_once(
        self, name: str, compute: Callable[[], DataFrame], layout: Layout = FLAT
    ) -> DataFrame:
        """Read the table if a previous run of the job created it; otherwise compute and create it."""
        return (
            self.read(name)
            if self.exists(name)
            else self.create(name, compute(), layout)
        )

    def require_absent(self, *names: str) -> None:
        if existing := [name for name in names if self.exists(name)]:
            raise FileExistsError(f"the target already holds {', '.join(existing)}")

    def _fitted(self, name: str, df: DataFrame) -> DataFrame:
        return conform_to_schema(self._checked(name, df), self.read(name).schema)

    @staticmethod
    def _checked(name: str, df: DataFrame) -> DataFrame:
        if name in TABLES:
            check_schema(name, df.schema, TABLES[name])
        return df


class Folder(Store):
    """Tables stored as ``<root>/<name>.parquet``, so that the output of a job can feed the next."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = str(root).rstrip("/")
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Folder:
        """Return a new, empty store under the session's shared folder."""
        return cls(spark, scratch_path(spark, purpose))

    def table(self, name: str) -> Table:
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark, f"{self.root}/{name}.parquet", TABLES.get(name)
            )
        return self._tables[name]

    def subfolder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of all entries in the folder."""
        return FileSystem(self.spark, self.root).names_in(self.root)

    def exists(self, name: str) -> bool:
        return self.table(name).exists()

    def read(self, name: str) -> DataFrame:
        if name in _FILE_FOLDERS and not self.exists(name):
            subfolder, read_files = _FILE_FOLDERS[name]
            return read_files(self.spark, f"{self.root}/{subfolder}")
        return self.table(name).read()

    def create(self, name: str, df: DataFrame, layout: Layout = FLAT) -> DataFrame:
        return self.table(name).create(df, layout)

    def append(self, name: str, df: DataFrame) -> None:
        self.table(name).recover()
        self.table(name).append(self._fitted(name, df))

    def recover(self) -> None:
        """Complete any interrupted commits in this folder's tables. Only the tables' writer may call this."""
        for entry in self.names():
            if entry.endswith(".parquet"):
                self.table(entry.removesuffix(".parquet")).recover()

    def pin_parameters(self, job: str, **parameters: object) -> None:
        """Record a job's parameters on its first run. On a rerun, check that they match and recover the tables."""
        filesystem = FileSystem(self.spark, self.root)
        path = f"{self.root}/_{job}.parameters.json"
        requested_json = json.dumps(parameters, sort_keys=True)
        if not filesystem.exists(path):
            filesystem.write_note(path, requested_json)
        elif (stored_json := filesystem.read_note(path)) != requested_json:
            raise ParameterError(
                f"{self.root} holds results for {stored_json}; use another folder for {requested_json}"
            )
        else:
            self.recover()

    def copy_from(self, source: Store, name: str, layout: Layout = FLAT) -> Table:
        """Copy a table from ``source`` unless it already exists in this folder, and return the copy."""
        if not self.exists(name):
            df = source.read(name)
            self.create(name, spread_in_runs(df) if layout is FLAT else df, layout)
        return self.table(name)


class Warehouse(Store):
    """Tables in one Spark catalog database. ``names`` maps logical table names to catalog names where they differ."""

    def __init__(
        self, spark: SparkSession, database: str, names: Mapping[str, str] | None = None
    ):
        super().__init__(spark)
        self.database = database
        self._names = dict(names or {})

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Warehouse:
        """Create an empty database located under the session's shared folder."""
        sql_args = {
            "name": f"labelmill_{purpose}_{uuid.uuid4().hex}",
            "folder": scratch_path(spark, purpose),
        }
        spark.sql("CREATE DATABASE IDENTIFIER(:name) LOCATION :folder", sql_args)
        return cls(spark, sql_args["name"])

    def full_name(self, name: str) -> str:
        """Return the qualified table name for use in SQL."""
        return f"{self.database}.{self._names.get(name, name)}"

    def table(self, name: str) -> Table:
        if not self.exists(name):
            raise FileNotFoundError(f"there is no table {self.full_name(name)}")
        return NamedTable(self.spark, self.full_name(name), TABLES.get(name))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(name))

    def read(self, name: str) -> DataFrame:
        """Read a table. As with ``Folder``, this fails if the table has a partially applied commit."""
        if (table := self._if_changeable(name)) is None:
            return self._checked(name, self.spark.table(self.full_name(name)))
        return table.between_changes(lambda: self.spark.table(self.full_name(name)))

    def create(self, name: str, df: DataFrame, layout: Layout = FLAT) -> DataFrame:
        self.require_absent(name)
        if layout is FLAT or isinstance(layout, Bucketed):
            writer = df.write if layout is FLAT else layout.catalog_writer(df)
            writer.saveAsTable(self.full_name(name), format="parquet")
        else:
            # The catalog does not support range partitioning, so write a staging table's files directly and rename it.
            table_names = {
                "staged": f"{self.database}.writing_{uuid.uuid4().hex}",
                "final": self.full_name(name),
            }
            self.spark.catalog.createTable(
                table_names["staged"], source="parquet", schema=df.schema.toNullable()
            )
            location = describe_table(self.spark, table_names["staged"])["location"]
            write_layout_metadata(
                FileSystem(self.spark, location), location, layout, df.schema
            )
            NamedTable(self.spark, table_names["staged"], TABLES.get(name)).append(df)
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(:staged) RENAME TO IDENTIFIER(:final)",
                table_names,
            )
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> None:
        if (table := self._if_changeable(name)) is None:
            self._fitted(name, df).write.insertInto(self.full_name(name))
        else:
            table.append(conform_to_schema(self._checked(name, df), table.schema))

    def _if_changeable(self, name: str) -> Table | None:
        """Return a table handle, or None for views and other formats, catalogs or layouts that only Spark writes."""
        try:
            return NamedTable(self.spark, self.full_name(name), TABLES.get(name))
        except (AnalysisException, LayoutError):
            return None


class Database(Store):
    """Tables in a relational database such as PostgreSQL or MySQL, accessed over JDBC.

    ``options`` are Spark's JDBC options, for example ``user`` and ``fetchsize``. Tables listed in
    ``range_columns`` are read in parallel over several connections, range-partitioned by that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str = "public",
        options: Mapping[str, str] | None = None,
        connections: int = 16,
        range_columns: Mapping[str, str] = RANGE_COLUMNS,
    ):
        super().__init__(spark)
        self.schema = schema
        self.range_columns = range_columns
        self.options = {
            "url": url,
            "numPartitions": str(connections),
            "fetchsize": "10000",
            **(options or {}),
        }

    def exists(self, name: str) -> bool:
        tables_df = self._load(
            query="SELECT table_schema, table_name FROM information_schema.tables"
        )
        return not tables_df.filter(
            (tables_df[0] == self.schema) & (tables_df[1] == name)
        ).isEmpty()

    def read(self, name: str) -> DataFrame:
        table = f"{self.schema}.{name}"
        partition_options = {}
        if column := self.range_columns.get(name):
            bounds_query = (
                f"SELECT min({column}) AS low, max({column}) AS high FROM {table}"
            )
            low, high = self._load(query=bounds_query).first()
            partition_options = {
                "partitionColumn": column,
                "lowerBound": low or 0,
                "upperBound": high or 0,
            }
        df = self._load(dbtable=table, **partition_options)
        if name in TABLES:
            # Cast to the declared types: databases store serial ids as 32-bit integers and may store page sizes as text.
            present_fields = [
                field
                for field in TABLES[name]
                if field.name in map(str.lower, df.columns)
            ]
            df = df.withColumns(
                {
                    field.name: df[field.name].cast(field.dataType)
                    for field in present_fields
                }
            )
        return self._checked(name, df)

    def create(self, name: str, df: DataFrame, layout: Layout = FLAT) -> DataFrame:
        if layout is not FLAT:
            raise LayoutError(f"a relational database lays {name} out by itself")
        df.write.save(format="jdbc", dbtable=f"{self.schema}.{name}", **self.options)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows. Each partition commits in its own transaction, so a failure may leave a partial write."""
        writer = self._fitted(name, df).write.mode("append")
        writer.save(format="jdbc", dbtable=f"{self.schema}.{name}", **self.options)

    def _load(self, **options) -> DataFrame:
        return self.spark.read.load(format="jdbc", **self.options, **options)


def open_store(spark: SparkSession, location: str) -> Store:
    """Open the store at ``location``: ``jdbc:<url>[#<schema>]``, ``catalog:<database>`` or a folder path."""
    if location.startswith("jdbc:"):
        url, _, schema = location.partition("#")
        return Database(spark, url, schema or "public")
    if location.startswith("catalog:"):
        return Warehouse(spark, location.removeprefix("catalog:"))
    return Folder(spark, location)
