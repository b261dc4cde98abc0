"""File system helpers. Only ``passing_folder`` deletes anything, and only the temporary folder it created."""

from __future__ import annotations

import io
import os
import stat
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession

# Prefix for files and folders that are still being written. Spark and other Parquet readers skip these paths.
TEMP_PREFIX = "_writing-"

_HIDDEN_PREFIXES = ("_", ".")
# Suffixes that download tools use for incomplete files.
_PARTIAL_DOWNLOAD_SUFFIXES = (".part", ".crdownload")


class ListedFile(NamedTuple):
    """Metadata identifying one version of a file. ``modified`` is in microseconds since the Unix epoch."""

    name: str
    modified: int
    length: int


def temp_sibling_path(path: str) -> str:
    """Return a unique temporary path next to ``path``, to write to before renaming."""
    parent, separator, _ = path.rpartition("/")
    return f"{parent}{separator}{TEMP_PREFIX}{uuid.uuid4().hex}"


def to_parquet_bytes(table: pa.Table) -> bytes:
    """Serialize a small Arrow table to Parquet in memory."""
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer)
    return buffer.getvalue().to_pybytes()


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``, using Spark's connectors and credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._store = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, with the scheme and host that Spark resolves it to."""
        return self._store.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``. A missing path gives none, and a file gives its own name."""
        path = self._path(folder)
        if not self._store.exists(path):
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._store.listStatus(path)
        )
        # Fetch the paths as a single string to avoid a Py4J round trip per entry.
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry
        )

    def data_names(self, folder: str, depth: int = 1) -> list[str]:
        """Return the relative paths ``depth`` levels below ``folder`` that are visible to Parquet readers."""
        names = [
            name
            for name in self.names_in(folder)
            if not name.startswith(_HIDDEN_PREFIXES)
        ]
        if depth == 1:
            return names
        return [
            f"{name}/{child}"
            for name in names
            for child in self.data_names(f"{folder}/{name}", depth - 1)
        ]

    def holds_data(self, path: str) -> bool:
        return self._first_data_name(path) is not None

    def is_flat_folder(self, path: str) -> bool:
        """Return whether data files can be added to ``path``, i.e. it is neither a file nor Hive-partitioned."""
        return not self._store.isFile(self._path(path)) and "=" not in (
            self._first_data_name(path) or ""
        )

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if ``target`` already exists."""
        self._store.mkdirs(self._store.makeQualified(self._path(target)).getParent())
        # If the target folder is created concurrently, the rename moves the source inside it.
        nested_path = f"{target}/{source.rpartition('/')[2]}"
        renamed = not self.exists(target) and self._store.rename(
            self._path(source), self._path(target)
        )
        if not renamed or self.exists(nested_path):
            raise FileExistsError(f"{target} is already taken")

    @contextmanager
    def new_folder(self, path: str, is_made_by_block: bool = False) -> Iterator[str]:
        """Yield an empty staging folder that is renamed to ``path`` only if the block succeeds."""
        if self.exists(path):
            raise FileExistsError(f"{path} is already taken")
        staging_path = temp_sibling_path(path.rstrip("/"))
        if not is_made_by_block:
            self._store.mkdirs(self._path(staging_path))
        yield staging_path
        self.rename(staging_path, path)

    @contextmanager
    def passing_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary folder in ``parent`` that is deleted recursively if the block succeeds."""
        temp_folder = f"{parent}/passing-{uuid.uuid4().hex}"
        self._store.mkdirs(self._path(temp_folder))
        yield temp_folder
        self._store.delete(self._path(temp_folder), True)

    def read_note(self, path: str) -> str:
        """Read a small file as text."""
        with closing(self._store.open(self._path(path))) as file:
            return file.readAllBytes().decode()

    def write_note(self, path: str, content: str | bytes) -> None:
        """Atomically write a small file, failing if it already exists."""
        temp_path = temp_sibling_path(path)
        with closing(self._store.create(self._path(temp_path))) as file:
            file.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        self.rename(temp_path, path)

    def _first_data_name(self, path: str) -> str | None:
        entries = (
            self._store.listStatusIterator(self._path(path))
            if self.exists(path)
            else None
        )
        while entries is not None and entries.hasNext():
            if not (name := entries.next().getPath().getName()).startswith(
                _HIDDEN_PREFIXES
            ):
                return name
        return None


class TaskFolder:
    """Arrow-based access to a folder from Python code running in a task. File writes are atomic."""

    def __init__(self, uri: str):
        self._store, self._root = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://"))

    def has(self, name: str) -> bool:
        return self._store.get_file_info(f"{self._root}/{name}").is_file

    def open(self, name: str) -> BinaryIO:
        return io.BufferedReader(self._store.open_input_file(f"{self._root}/{name}"))

    def read(self, name: str) -> bytes:
        with self._store.open_input_file(f"{self._root}/{name}") as file:
            return file.read()

    def can_open(self, name: str) -> bool:
        try:
            self.open(name).close()
        except OSError:
            return False
        return True

    def files(self, shard: int = 0, num_shards: int = 1) -> Iterator[ListedFile]:
        """List one shard of the top-level files, including empty files but skipping incomplete and checksum files."""
        return filter(
            None, (stat_file() for _, stat_file in self.listing(shard, num_shards))
        )

    def listing(
        self, shard: int, num_shards: int
    ) -> Iterator[tuple[str, Callable[[], ListedFile | None]]]:
        """Yield each name in a shard with a callable that returns its metadata, or None if it is not a file.

        On a mounted file system, names are streamed and metadata is fetched lazily. Other file systems
        only support fetching the full listing.
        """

        def should_include(name: str) -> bool:
            is_checksum = name.startswith(".") and name.endswith(".crc")
            is_incomplete = name.startswith(TEMP_PREFIX) or name.endswith(
                _PARTIAL_DOWNLOAD_SUFFIXES
            )
            return (
                not (is_checksum or is_incomplete)
                and zlib.crc32(os.fsencode(name)) % num_shards == shard
            )

        if isinstance(self._store, fs.LocalFileSystem):
            with os.scandir(self._root) as entries:
                yield from (
                    (_decode_entry_name(entry), partial(_stat_local_entry, entry))
                    for entry in entries
                    if should_include(entry.name)
                )
        else:
            all_entries = self._store.get_file_info(fs.FileSelector(self._root))
            shard_entries = (
                entry
                for entry in all_entries
                if entry.is_file and should_include(entry.base_name)
            )
            yield from (
                (entry.base_name, partial(self._listed, entry))
                for entry in shard_entries
            )

    def table_files(self, name: str) -> list[ListedFile]:
        """Recursively list the non-hidden files under ``name`` in sorted order, or ``name`` itself if it is a file."""
        entry = self._store.get_file_info(f"{self._root}/{name}")
        return sorted(map(self._listed, self._files_within(entry)))

    def holds_data(self, name: str) -> bool:
        """Return whether the subfolder ``name`` exists and contains any non-hidden entries."""
        return bool(self._visible_in(self._store.get_file_info(f"{self._root}/{name}")))

    @contextmanager
    def writing(self, name: str) -> Iterator[BinaryIO]:
        """Open a temporary file for writing, and rename it to ``name`` only if the block succeeds."""
        path = f"{self._root}/{name}"
        temp_path = temp_sibling_path(path)
        self._store.create_dir(path.rpartition("/")[0])
        with self._store.open_output_stream(temp_path) as file:
            yield file
        self._store.move(temp_path, path)

    def write(self, name: str, content: bytes) -> None:
        with self.writing(name) as file:
            file.write(content)

    def set_aside(self, name: str, subfolder: str) -> None:
        """Move a file unchanged into ``subfolder`` so that its name can be reused."""
        self._store.create_dir(f"{self._root}/{subfolder}")
        self._store.move(
            f"{self._root}/{name}",
            f"{self._root}/{subfolder}/{name.rpartition('/')[2]}",
        )

    def _listed(self, entry: fs.FileInfo) -> ListedFile:
        return ListedFile(
            entry.path[len(self._root) :].lstrip("/"),
            entry.mtime_ns // 1000,
            entry.size,
        )

    def _visible_in(self, folder: fs.FileInfo) -> list[fs.FileInfo]:
        if folder.type != fs.FileType.Directory:
            return []
        entries = self._store.get_file_info(
            fs.FileSelector(folder.path, allow_not_found=True)
        )
        return [
            entry
            for entry in entries
            if not entry.base_name.startswith(_HIDDEN_PREFIXES)
        ]

    def _files_within(self, entry: fs.FileInfo) -> Iterator[fs.FileInfo]:
        if entry.is_file:
            yield entry
        for child in self._visible_in(entry):
            yield from self._files_within(child)


def _decode_entry_name(entry: os.DirEntry) -> str:
    return os.fsencode(entry.name).decode(errors="replace")


def _stat_local_entry(entry: os.DirEntry) -> ListedFile | None:
    """Return file metadata, or None for a folder.

    Broken symlinks, non-UTF-8 names and concurrently deleted files are still listed, and fail on read.
    """
    name = _decode_entry_name(entry)
    try:
        status = entry.stat()
    except OSError:
        return ListedFile(name, 0, 0)
    return (
        ListedFile(name, status.st_mtime_ns // 1000, status.st_size)
        if stat.S_ISREG(status.st_mode)
        else None
    )
