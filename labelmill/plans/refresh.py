"""Incrementally refreshes the digitisation job's tables by recomputing only the records affected by new data."""

from __future__ import annotations

from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.operators import images
from labelmill.operators.catalogue import Catalogue
from labelmill.operators.grouping import flag_likely_members
from labelmill.operators.labels import Fields
from labelmill.operators.relational import find_changed_keys
from labelmill.plans.derived import (
    merge_staged,
    of_records,
    redo_records,
    resized_records,
)
from labelmill.plans.ingest import store_pending_scans
from labelmill.plans.inspect_files import note_measured
from labelmill.schemas import LABEL_FIELDS, STATUS_WORD
from labelmill.session import scratch_table
from labelmill.sources.stores import Folder, ParameterError
from labelmill.sources.summaries import summarize_scans

_FILE_VERSION_COLUMNS = ["path", "modified"]
# In priority order: if several reasons apply to a record, the first is reported.
_REFRESH_REASONS = ("new_words", "page_size", "record_changed")
_PROGRESS_PREFIX = "refresh-"


def refresh_features(
    tables: Folder,
    catalogue: Catalogue,
    hocr_files: DataFrame,
    image_files: DataFrame,
    run: str,
    fields: Fields = LABEL_FIELDS,
) -> DataFrame:
    """Ingest new scans, page sizes and corrected records, and recompute the affected records in the derived tables.

    ``tables`` must contain ``ocr_words``, ``text_extent`` and ``word_features``. The digitisation job's other tables
    are refreshed if they exist. Records that were corrected, added, removed or put on hold are detected by diffing
    against its ``candidate_records``. Only new or modified images are measured. If the word table has a keyed layout,
    reads are pruned to the partitions or buckets of affected records, plus files not yet covered by its scan summary.

    Rerunning with the same ``run`` name resumes an interrupted refresh and is otherwise a no-op. Other run names are
    rejected until that refresh completes. Returns each affected record with its ``reason``, its feature row counts
    before and after, and whether it has an extent.
    """
    tables.pin_parameters("labelling", fields=fields)
    _require_other_runs_finished(tables, run)
    progress = tables.subfolder(_PROGRESS_PREFIX + run)
    words = tables.table("ocr_words")
    get_scan_summary = cache(lambda: summarize_scans(words))

    measured = progress.create_once(
        "measured_images",
        lambda: images.measure_images(_new_or_modified_files(image_files, tables)),
    )
    known_sizes = note_measured(measured, tables, run)
    if not words.has(ingest_tag := f"{run}-ingest"):
        store_pending_scans(
            words,
            catalogue.scan_choices(),
            hocr_files,
            ingest_tag,
            known_sizes,
            get_scan_summary(),
        )

    # Persist the affected records first, because the changes can no longer be detected once the tables are merged.
    sizes = images.readable_sizes(measured)
    new_rows = words.appended_by(ingest_tag)
    affected = progress.create_once(
        "touched",
        lambda: _find_affected_records(
            tables, catalogue, get_scan_summary(), new_rows, sizes
        ),
    )
    if not words.has(run):
        words.update("filename", sizes, run, near=affected)

    affected_catalogue = replace(
        catalogue, records=of_records(catalogue.records, affected)
    )
    candidates = progress.create_once(
        "candidate_records", affected_catalogue.candidates
    )
    redo_records(tables, progress, affected, candidates, fields, run)
    if tables.exists("candidate_records"):
        merge_staged(tables, progress, affected, run, "candidate_records")
    return progress.create_once(
        "report",
        lambda: _build_refresh_report(
            affected, *progress.read_all("word_features", "text_extent")
        ),
    )


def _require_other_runs_finished(tables: Folder, run: str) -> None:
    """Raise if another refresh is incomplete: its ingested data would look already processed, leaving records stale."""
    started_runs = {
        name.removeprefix(_PROGRESS_PREFIX)
        for name in tables.names()
        if name.startswith(_PROGRESS_PREFIX)
    }
    for other_run in sorted(started_runs - {run}):
        is_finished = tables.subfolder(_PROGRESS_PREFIX + other_run).exists("report")
        if not is_finished and tables.table("measured_images").has(other_run):
            raise ParameterError(
                f"the refresh {other_run} of {tables.root} was stopped; finish it before starting {run}"
            )


def _new_or_modified_files(image_files: DataFrame, tables: Folder) -> DataFrame:
    """Select new or modified files without shuffling the image data. May include a few false positives."""
    if not tables.exists("measured_images"):
        return image_files
    new_versions = image_files.select(_FILE_VERSION_COLUMNS).subtract(
        tables.read("measured_images").select(_FILE_VERSION_COLUMNS)
    )
    return flag_likely_members(
        image_files, new_versions, _FILE_VERSION_COLUMNS, "is_new"
    ).filter("is_new")


def _find_affected_records(
    tables: Folder,
    catalogue: Catalogue,
    scan_summary: DataFrame,
    new_rows: DataFrame,
    sizes: DataFrame,
) -> DataFrame:
    """Find the records to recompute. Includes the null key, whose words have page sizes and an extent but no features."""
    causes = new_rows.filter(f"processed = {STATUS_WORD}").selectExpr(
        "occid", "0 AS cause"
    )
    causes = causes.union(resized_records(scan_summary, sizes).selectExpr("occid", "1"))
    if tables.exists("candidate_records"):
        stored_candidates = tables.read("candidate_records")
        changed_keys = find_changed_keys(
            stored_candidates,
            catalogue.candidates().select(stored_candidates.columns),
            "occid",
        )
        causes = causes.union(changed_keys.selectExpr("occid", "2"))
    reasons = causes.groupBy("occid").agg(
        F.get(F.lit(list(_REFRESH_REASONS)), F.min("cause")).alias("reason")
    )
    affected = scratch_table(reasons, "touched")
    return affected.join(
        _count_rows_per_record(
            tables.table("word_features").near(affected), "n_before"
        ),
        "occid",
        "left",
    )


def _build_refresh_report(
    affected: DataFrame, features: DataFrame, extents: DataFrame
) -> DataFrame:
    return (
        affected.filter("occid IS NOT NULL")
        .join(_count_rows_per_record(features, "n_after"), "occid", "left")
        .join(extents.selectExpr("occid", "true AS has_extent"), "occid", "left")
        .fillna({"n_before": 0, "n_after": 0, "has_extent": False})
    )


def _count_rows_per_record(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy("occid").agg(F.count("*").alias(count_column))
