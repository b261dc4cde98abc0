"""Shared I/O helpers for the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelmill.operators.catalogue import Catalogue
from labelmill.plans.catalogue import read_catalogue
from labelmill.sources.layouts import FLAT, Partitioned
from labelmill.sources.stores import Folder
from labelmill.sources.table import Table


def read_catalogue_and_words(
    spark: SparkSession, folder: str
) -> tuple[Catalogue, DataFrame]:
    """Read the catalogue and the OCR words, the inputs to all labelling and training queries."""
    return read_catalogue(Folder(spark, folder), "ocr_words")


def create_working_copy(
    source: Folder, table_name: str, ranges_of: str | None = None
) -> Table:
    """Create a writable scratch copy of an input table, range-partitioned on the ``ranges_of`` column if given."""
    layout = (
        Partitioned.to_fit(source.read(table_name), ranges_of) if ranges_of else FLAT
    )
    return Folder.scratch(source.spark, table_name).copy_from(
        source, table_name, layout
    )


def materialize(table_name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` to a new scratch table and read it back."""
    return Folder.scratch(df.sparkSession, table_name).create(table_name, df)
