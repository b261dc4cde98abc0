"""Queries that load, copy and audit the catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from labelmill.operators import audits
from labelmill.operators.catalogue import refresh_addresses
from labelmill.operators.ingest import pending_queue
from labelmill.operators.labels import field_columns
from labelmill.operators.partitioning import spread_in_runs
from labelmill.operators.versions import fill_from_versions
from labelmill.plans.catalogue import (
    hand_over,
    read_catalogue,
    register_records,
    register_scans,
    set_up,
)
from labelmill.plans.collection import COLLECTION_TABLES, CollectionUpdate
from labelmill.plans.corrections import merge_records
from labelmill.queries.inputs import (
    read_catalogue_and_words,
    materialize,
    create_working_copy,
)
from labelmill.schemas import (
    FIELD_VERSIONS,
    LABEL_FIELDS,
    TRANSCRIBED_FIELDS,
    VERSION_SUFFIXES,
)
from labelmill.session import run_concurrently
from labelmill.sources.stores import Folder, Warehouse


def set_up_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Initialise a new catalogue from the delivery, and return its row counts per record key."""
    return audits.inventory(
        set_up(Folder(spark, folder), Folder.scratch(spark, "catalogue"))
    )


def append_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Append the delivery's records to the record table, and return them as stored."""
    source = Folder(spark, folder)
    return register_records(
        source.read("source_records"),
        create_working_copy(source, "occurrences"),
        "delivery",
    )


def merge_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivery into the record table by key, and return every record with its merge ``action``.

    ``versions`` lists the four stored versions of each catalogue field, in table column order.
    """
    source = Folder(spark, folder)
    records = create_working_copy(source, "occurrences", ranges_of="occid")
    reports = Folder.scratch(spark, "merge")
    merged = merge_records(source.read("source_records"), records, reports, "delivery")
    versions_expr = f"array({', '.join(field_columns(FIELD_VERSIONS))}) AS versions"
    return merged.selectExpr(
        "occid",
        "processingstatus",
        "catalognumber",
        versions_expr,
        *LABEL_FIELDS,
        "action",
    )


def append_images(spark: SparkSession, folder: str) -> DataFrame:
    """Register the delivery's scans with new sequential ids, and return them with their raw-label rows."""
    source = Folder(spark, folder)
    source_images, images, raw_labels = run_concurrently(
        spark,
        lambda: source.read("source_images"),
        lambda: create_working_copy(source, "images"),
        lambda: create_working_copy(source, "rawlabels"),
    )
    return register_scans(source_images, images, raw_labels, "delivery")


def refresh_image_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Update the URLs of stored images from the delivery, and flag the matched and changed rows."""
    source = Folder(spark, folder)
    images = create_working_copy(source, "images")
    return images.rewrite(
        refresh_addresses(images.read(), source.read("source_images"))
    )


def fill_label_fields(
    spark: SparkSession, folder: str, order: Sequence[str] = VERSION_SUFFIXES
) -> DataFrame:
    """Append the delivery, backfill blank transcribed fields from their versions, and count fields whose versions conflict."""
    source = Folder(spark, folder)
    records = create_working_copy(source, "occurrences")
    register_records(source.read("source_records"), records, "delivery")
    filled = records.rewrite(fill_from_versions(records.read(), order))
    return filled.select(
        "occid", "catalognumber", *TRANSCRIBED_FIELDS, "n_filled", "n_disputed"
    )


def update_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the collection into warehouse tables, ingest the delivery and new scans into them, and return row counts."""
    source = Folder(spark, folder)
    warehouse = Warehouse.scratch(spark, "collection")
    warehouse.create_all(
        **dict(
            zip(
                COLLECTION_TABLES,
                map(spread_in_runs, source.read_all(*COLLECTION_TABLES)),
            )
        )
    )
    CollectionUpdate(source, source, warehouse, "delivery").run()
    return audits.holdings(*read_catalogue(warehouse, "ocr_words"))


def candidate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the OCR candidates: one row per released scan of each record that is not on hold."""
    (catalogue,) = read_catalogue(Folder(spark, folder))
    return materialize("candidate_records", catalogue.candidates())


def pending_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the work queue: candidates with no stored result, each with the file to read."""
    catalogue, words = read_catalogue_and_words(spark, folder)
    return pending_queue(catalogue.scan_choices(), words)


def copy_word_table(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the word and candidate tables to a second store, and return the copied words."""
    return hand_over(Folder(spark, folder), Folder.scratch(spark, "second-store"))


def digitisation_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the digitisation stage of each catalogued record, from ``no_image`` to ``read``."""
    return audits.record_stages(*read_catalogue_and_words(spark, folder))


def catalogue_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys and referential integrity violations across records, scans, raw labels and words."""
    return audits.broken_links(*read_catalogue_and_words(spark, folder))


def file_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find distinct scan URLs that would be saved under the same image or hOCR file name."""
    return audits.clashing_file_names(*read_catalogue(Folder(spark, folder)))
