"""Jobs that correct stored rows by key. With a keyed layout, only the affected partitions or buckets are rewritten.

Each job stages its results in the ``reports`` folder and then updates its table in one atomic commit tagged ``run``.
Rerunning with the same run name and folder resumes an interrupted run, and is otherwise a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from labelmill.operators import deliveries, rescans
from labelmill.operators.ingest import new_word_rows, read_arrived_scans
from labelmill.operators.partitioning import salted_join
from labelmill.operators.relational import max_across_tables
from labelmill.schemas import STATUS_WORD
from labelmill.session import scratch_table, run_concurrently
from labelmill.sources.stores import Folder
from labelmill.sources.summaries import summarize_scans
from labelmill.sources.table import Table


def replace_rescans(
    words: Table,
    hocr_files: DataFrame,
    image_files: DataFrame,
    reports: Folder,
    run: str,
) -> None:
    """Replace all words of each stored scan that has a usable new hOCR file of its own, preserving marker rows.

    New rows get ids above the current maximum. The ``unused_files`` report lists the remaining files of stored
    scans, with the reason each was skipped.
    """
    scan_summary = summarize_scans(words)

    def parse_files() -> DataFrame:
        scans = scratch_table(
            rescans.scans_with_files(scan_summary, hocr_files), "scans"
        )
        return read_arrived_scans(
            scratch_table(rescans.build_rescan_queue(scans, image_files), "queue"),
            hocr_files,
        )

    parsed_scans, max_id = run_concurrently(
        words.spark,
        lambda: reports.create_once("rescans", parse_files),
        lambda: max_across_tables("id", scan_summary),
    )
    reports.create_once("unused_files", lambda: rescans.unused_files(parsed_scans))
    if not words.has(run):
        valid_scans = parsed_scans.filter("outcome = 'ok'")
        keys = valid_scans.selectExpr(*rescans.SCAN_KEY, f"{STATUS_WORD} AS processed")
        new_words = new_word_rows(valid_scans, max_id)

        def replace_words(existing: DataFrame) -> DataFrame:
            return salted_join(existing, keys, keys.columns, "left_anti").unionByName(
                new_words, allowMissingColumns=True
            )

        words.merge(keys, replace_words, run)


def merge_records(
    source_records: DataFrame, records: Table, reports: Folder, run: str
) -> DataFrame:
    """Upsert a delivery into the record table by key, and return all rows of the table with their merge action.

    Rows with a null key, and all rows of a key delivered with conflicting values, are written to ``quarantine``.
    """
    records.recover()
    validated = reports.create_once(
        "delivered", lambda: deliveries.validate_delivery(source_records)
    )
    accepted = validated.filter("reason IS NULL").drop("reason")
    merged, _ = run_concurrently(
        records.spark,
        lambda: reports.create_once(
            "merged",
            lambda: deliveries.upsert_records(records.near(accepted), accepted),
        ),
        lambda: reports.create_once(
            "quarantine", lambda: validated.filter("reason IS NOT NULL")
        ),
    )
    changed_keys = merged.filter("action <> 'unchanged'").select("occid").distinct()
    if not records.has(run) and not changed_keys.isEmpty():
        records.replace(
            "occid", salted_join(merged, changed_keys, ["occid"], "left_semi"), tag=run
        )
    return deliveries.with_merge_actions(records.read(), validated, merged)
