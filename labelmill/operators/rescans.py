"""Selects the stored scans to be replaced by new OCR output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.functions.filenames import hocr_path, image_path
from labelmill.operators.grouping import flag_likely_members
from labelmill.operators.images import measure_images, readable_sizes
from labelmill.operators.partitioning import salted_join
from labelmill.schemas import STATUS_WORD

# Composite key that identifies the scan a word belongs to.
SCAN_KEY = ("occid", "filename")


def scans_with_files(words_df: DataFrame, hocr_files_df: DataFrame) -> DataFrame:
    """Return the stored scans that have a file at ``hocr_path``, with their catalogue number and stored page size."""
    scan_words_df = words_df.filter(f"processed = {STATUS_WORD}").dropna(
        subset=SCAN_KEY
    )
    agg_exprs = "min(catalognumber) AS catalognumber", "max(x) AS x", "max(y) AS y"
    scans_df = (
        scan_words_df.groupBy(*SCAN_KEY)
        .agg(*map(F.expr, agg_exprs))
        .withColumn("hocr_path", hocr_path("filename"))
    )
    return salted_join(
        scans_df,
        hocr_files_df.selectExpr("path AS hocr_path"),
        ["hocr_path"],
        "left_semi",
    )


def build_rescan_queue(scans_df: DataFrame, image_files_df: DataFrame) -> DataFrame:
    """Build a queue for ``read_arrived_scans`` with one row per hOCR file in ``scans_df``.

    A file shared by several scans is ambiguous, so it is flagged as ``name_taken``. The page size comes from the
    image if it is readable. An approximate membership filter avoids measuring most unrelated images.
    """
    first_scan = F.min(F.struct(*SCAN_KEY, "catalognumber", "x", "y")).alias("scan")
    per_file_df = scans_df.groupBy("hocr_path").agg(
        first_scan, F.expr("count(*) > 1 AS name_taken")
    )
    flagged_images_df = flag_likely_members(
        image_files_df,
        scans_df.select(image_path("filename").alias("path")),
        ["path"],
        "wanted",
    )
    sizes_df = readable_sizes(measure_images(flagged_images_df.filter("wanted")))
    joined_df = per_file_df.withColumn("filename", F.col("scan.filename")).join(
        sizes_df, "filename", "left"
    )
    page_size_exprs = (f"coalesce({axis}, scan.{axis}) AS {axis}" for axis in "xy")
    return joined_df.selectExpr(
        "scan.occid",
        "scan.catalognumber",
        "filename",
        *page_size_exprs,
        "hocr_path",
        "name_taken",
    )


def unused_files(results_df: DataFrame) -> DataFrame:
    """Return the ``path`` and ``reason`` for each file in a processed queue that replaces no scan."""
    reason = F.expr(
        "if(outcome = 'name_taken', 'shared_by_several_scans', outcome) AS reason"
    )
    return results_df.filter("outcome <> 'ok'").select(
        hocr_path("filename").alias("path"), reason
    )
