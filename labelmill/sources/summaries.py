"""Incrementally maintained aggregates, stored alongside a table so that jobs can find pending work without a full scan.

Files with a part number are immutable and their names are never reused. A file's summary therefore stays valid as long
as the file belongs to the table, regardless of who wrote it, and only files added since the last call are read.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.operators.partitioning import salted_join
from labelmill.session import create_local_df
from labelmill.sources.layouts import FLAT, part_in_name
from labelmill.sources.table import Table

SUMMARIES_DIR = "_summaries"

# Columns shared by all words from one OCR run of a scan.
_SCAN_COLUMNS = ("occid", "filename", "processed", "catalognumber", "x", "y")


def summarize_scans(words_table: Table) -> DataFrame:
    """Return the scan-level columns and maximum ``id`` for the scans and markers in the word table.

    Use this instead of the word table when word counts do not matter; a scan may have several rows. No summary is
    cached for a flat table, since every merge scans it in full anyway. Only the table's writer may call this.
    """
    words_table.recover()
    if words_table.layout is FLAT:
        return words_table.read(*_SCAN_COLUMNS, "id")
    return get_cached_file_summary(
        words_table, "scans", _SCAN_COLUMNS, F.max("id").alias("id")
    )


def get_cached_file_summary(
    table: Table, name: str, keys: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Compute ``aggregations`` grouped by ``keys`` for each file of ``table``, caching the results under ``name``.

    Files without a part number may be overwritten by the tool that added them, so they are re-read on every call.
    """

    def summarize_files(files: Collection[str]) -> DataFrame:
        return table.in_files(sorted(files)).groupBy("_file", *keys).agg(*aggregations)

    def filter_by_files(df: DataFrame, files: Collection[str]) -> DataFrame:
        return salted_join(
            df,
            create_local_df(table.spark, zip(files), "_file string"),
            ["_file"],
            "left_semi",
        )

    cache = Table(table.spark, f"{table.path}/{SUMMARIES_DIR}/{name}")
    current_files = set(table.file_names())
    immutable_files = {file for file in current_files if part_in_name(file) is not None}
    if not immutable_files:
        return summarize_files(current_files).drop("_file")
    cache.recover()
    cached_files = (
        {file for (file,) in cache.read("_file").distinct().collect()}
        if cache.exists()
        else set()
    )
    if immutable_files - cached_files:
        cache.append(summarize_files(immutable_files - cached_files))
    # Compact the cache once stale files outnumber current ones. Until then, their rows are filtered out on read.
    if len(cached_files - immutable_files) > len(immutable_files):
        cache.rewrite(filter_by_files(cache.read(), immutable_files))
    summary_df = (
        filter_by_files(cache.read(), immutable_files)
        if cached_files - immutable_files
        else cache.read()
    )
    return (
        summary_df.unionByName(summarize_files(current_files - immutable_files))
        if current_files - immutable_files
        else summary_df
    ).drop("_file")
