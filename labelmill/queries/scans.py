"""Queries that parse hOCR files and images and ingest the results into the word table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelmill.operators import hocr, images
from labelmill.operators.ingest import stored_counts, without_double_reads
from labelmill.operators.partitioning import repartition_if_small
from labelmill.operators.relational import max_across_tables
from labelmill.plans import ingest
from labelmill.plans.catalogue import IntegrityError, read_catalogue
from labelmill.plans.corrections import replace_rescans
from labelmill.plans.inspect_files import check_documents, extract_words, measure_scans
from labelmill.queries.inputs import materialize, create_working_copy
from labelmill.schemas import WORDS
from labelmill.session import scratch_path, run_concurrently
from labelmill.sources.stores import Folder
from labelmill.sources.table import Table


def _load_ingest_inputs(
    spark: SparkSession, folder: str, ranges_of: str | None = None
) -> tuple[Table, DataFrame, DataFrame]:
    """Return a working copy of the word table, the scan selected for each candidate record, and the hOCR files."""
    source = Folder(spark, folder)
    word_table, (catalogue, hocr_files) = run_concurrently(
        spark,
        lambda: create_working_copy(source, "ocr_words", ranges_of),
        lambda: read_catalogue(source, "hocr_files"),
    )
    return word_table, catalogue.scan_choices(), hocr_files


def hocr_words(spark: SparkSession, folder: str) -> DataFrame:
    """Parse hOCR files into one row per word. Words missing an id or bounding box also go to a reject table."""
    return extract_words(
        Folder(spark, folder).read("hocr_files"), Folder.scratch(spark, "hocr")
    )


def hocr_words_in_jvm(spark: SparkSession, folder: str) -> DataFrame:
    """Return the same rows as ``hocr_words``, parsed in the JVM for clusters whose executors have no Python."""
    hocr_files = repartition_if_small(Folder(spark, folder).read("hocr_files"), "path")
    return hocr.explode_words(
        hocr.parse_documents_in_jvm(hocr_files.select("path", "hocr")), "path"
    )


def hocr_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report the status and word counts of every hOCR file, and quarantine those whose status is not ok."""
    return check_documents(
        Folder(spark, folder).read("hocr_files"), Folder.scratch(spark, "hocr")
    )


def hocr_page_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the width and height of every page, as declared in the hOCR files."""
    return hocr.page_sizes(
        hocr.parse_files(Folder(spark, folder).read("hocr_files"), with_words=False)
    )


def ingest_pending_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the words of every pending record, writing a marker row if its scan fails, and return the new rows."""
    return ingest.store_pending_scans(*_load_ingest_inputs(spark, folder))


def resume_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest in batches, stop once the second batch is claimed, restart twice, and return row counts per record.

    Each run reopens the word table and the progress folder, so it relies only on persisted state.
    """
    word_table, selected_scans, hocr_files = _load_ingest_inputs(spark, folder)
    progress_path = scratch_path(spark, "progress")
    max_existing_id = max_across_tables("id", word_table.read())

    def run_ingest(stop_at_batch: int | None = None) -> list[int]:
        ingest_args = (
            Table(spark, word_table.path, word_table.declared),
            selected_scans,
            hocr_files,
            Folder(spark, progress_path),
        )
        return ingest.store_in_batches(
            *ingest_args, should_stop=lambda batch: batch == stop_at_batch
        )

    run_ingest(stop_at_batch=1)
    run_ingest()
    if reprocessed_batches := run_ingest():
        raise IntegrityError(
            f"batches {reprocessed_batches} were stored after the queue was finished"
        )
    added_count_expr = f"count_if(id > {max_existing_id or 0}) AS n_added"
    return stored_counts(
        word_table.read(), added_count_expr, "count(DISTINCT id) AS n_ids"
    )


def retry_failed_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Retry failed records, replace their marker rows with words where possible, and report each outcome."""
    return ingest.retry_failed(*_load_ingest_inputs(spark, folder, ranges_of="occid"))


def replace_rescanned_words(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the words of rescanned files and return the word table, with ``old_id`` null on new rows."""
    source = Folder(spark, folder)
    word_table, file_dfs, max_existing_id = run_concurrently(
        spark,
        lambda: create_working_copy(source, "ocr_words", ranges_of="occid"),
        lambda: source.read_all("hocr_files", "image_files"),
        lambda: max_across_tables("id", source.read("ocr_words")),
    )
    replace_rescans(word_table, *file_dfs, Folder.scratch(spark, "rescans"), "rescans")
    return word_table.read(
        f"if(id <= {max_existing_id or 0}, id, NULL) AS old_id", *WORDS.names[1:]
    )


def overlong_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find pending scans with values that exceed the relational column widths, and quarantine their rows."""
    catalogue, words, hocr_files = read_catalogue(
        Folder(spark, folder), "ocr_words", "hocr_files"
    )
    return ingest.quarantine_overlong(
        words, catalogue.scan_choices(), hocr_files, Folder.scratch(spark, "overlong")
    )


def image_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the width and height of every readable scan. Paths of unreadable scans go to a separate table."""
    return measure_scans(
        Folder(spark, folder).read("image_files"), Folder.scratch(spark, "sizes")
    )


def unreadable_images(spark: SparkSession, folder: str) -> DataFrame:
    """List the files that are not images or have a truncated header, and should be downloaded again."""
    return images.unreadable_paths(
        images.measure_images(Folder(spark, folder).read("image_files"))
    )


def update_page_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each scan's width and height into the word table, and flag the rows that changed."""
    source = Folder(spark, folder)
    output = Folder.scratch(spark, "sizes")
    word_table, sizes = run_concurrently(
        spark,
        lambda: output.copy_from(source, "ocr_words"),
        lambda: measure_scans(source.read("image_files"), output),
    )
    return ingest.merge_page_sizes(word_table, sizes)


def remove_double_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the word table and drop stale marker rows, then write and return the result."""
    deduplicated_df = materialize(
        "ocr_words", without_double_reads(Folder(spark, folder).read("ocr_words"))
    )
    return deduplicated_df.select(
        "id", "occid", "filename", "processed", "word_id", "text", "n_copies"
    )
