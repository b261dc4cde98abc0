"""Table layouts that assign rows to files by key, so that a merge can prune files without reading them.

The part number (range partition or bucket) is encoded in the file name, as in Spark's bucketed tables. Partition
directories would appear as an extra column; this way every reader sees only the table's own columns.
"""

from __future__ import annotations

import math
import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from labelmill.operators.key_ranges import MAX_RANGES, KeyRanges
from labelmill.operators.partitioning import estimate_size_bytes

MIN_PARTS = 8
BYTES_PER_PART = 128 << 20

_PART_COLUMN = "part_of_table"
_PART_NUMBER_PATTERN = re.compile(r"_(\d+)\.c\d+\.[a-z0-9.]+$")
# Spark's size estimate is at least this large when it has no statistics, e.g. for a JDBC table.
_UNKNOWN_SIZE = 1 << 60
_PARTS_OF_UNKNOWN_SIZE = 64


def num_parts_for_size(size_bytes: int) -> int:
    """Return a suitable number of partitions or buckets for a table of the given size."""
    if size_bytes >= _UNKNOWN_SIZE:
        return _PARTS_OF_UNKNOWN_SIZE
    return min(max(MIN_PARTS, math.ceil(size_bytes / BYTES_PER_PART)), MAX_RANGES)


def part_in_name(name: str) -> int | None:
    return int(match[1]) if (match := _PART_NUMBER_PATTERN.search(name)) else None


class Layout:
    """Unpartitioned layout, in which any file may contain any key. Subclasses split a table into numbered *parts*."""

    key: str | None = None

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def stored_name(self, output_path: str, tag: str) -> str:
        """Return the final name within the table for a file produced by ``writer``."""
        return f"{tag}.{output_path}"


FLAT = Layout()


class KeyedLayout(Layout, ABC):
    @abstractmethod
    def part(self) -> Column:
        """Return an expression for each row's part number."""

    def files_for(self, keys_df: DataFrame, file_names: Sequence[str]) -> list[str]:
        """Return the files that may contain the given keys, including externally added files with no part number."""
        parts = {part for (part,) in keys_df.select(self.part()).distinct().collect()}
        return [
            name
            for name in file_names
            if part_in_name(name) in parts or part_in_name(name) is None
        ]

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that writes each part to its own partition directory."""
        return self._arranged(df).write.partitionBy(_PART_COLUMN)

    def stored_name(self, output_path: str, tag: str) -> str:
        partition_dir, _, name = output_path.partition("/")
        stem, _, extensions = name.partition(".")
        return f"{tag}.{stem}_{int(partition_dir.partition('=')[2]):05d}.{extensions}"

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort into one file per part. Oversized parts (e.g. from a hot key) are split across tasks."""
        rebalanced_df = df.withColumn(_PART_COLUMN, self.part()).hint(
            "rebalance", _PART_COLUMN
        )
        return rebalanced_df.sortWithinPartitions(
            _PART_COLUMN, self.key, *({"id"} & set(df.columns))
        )


@dataclass(frozen=True, kw_only=True)
class Partitioned(KeyedLayout):
    """Range partitioning by the ``KeyRanges`` with these bounds, which co-locates adjacent keys."""

    key: str
    bounds: tuple

    @classmethod
    def to_fit(
        cls, df: DataFrame, key: str, num_parts: int | None = None
    ) -> Partitioned:
        """Create a layout whose ranges split the stored table ``df`` evenly."""
        return cls(
            key=key,
            bounds=KeyRanges.of(
                df, key, num_parts or num_parts_for_size(estimate_size_bytes(df))
            ).bounds,
        )

    def part(self) -> Column:
        return KeyRanges(self.key, self.bounds).number()


@dataclass(frozen=True, kw_only=True)
class Bucketed(KeyedLayout):
    """Spark hash bucketing, suited to keys that are not known in advance and to shuffle-free joins."""

    key: str
    buckets: int = MIN_PARTS

    def part(self) -> Column:
        return F.pmod(F.hash(self.key), self.buckets)

    def catalog_writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for a new catalog table that registers the bucket spec in the catalog."""
        return (
            self._arranged(df)
            .drop(_PART_COLUMN)
            .write.bucketBy(self.buckets, self.key)
            .sortBy(self.key)
        )


def layout_from_dict(fields: Mapping) -> KeyedLayout:
    """Deserialize a layout from the output of ``dataclasses.asdict``."""
    return (
        Bucketed(**fields)
        if "buckets" in fields
        else Partitioned(key=fields["key"], bounds=tuple(fields["bounds"]))
    )
