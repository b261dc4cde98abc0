"""Downloads pending scans and runs OCR on them in parallel on the executors.

The job populates the ``images`` and ``hocr`` subfolders read by the ingest jobs. Files are written
atomically and existing files are kept, so tasks and runs are idempotent.
"""

from __future__ import annotations

import subprocess
import uuid
from collections.abc import Callable, Iterator
from http.client import HTTPException
from urllib.parse import urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.functions.filenames import image_path
from labelmill.functions.image_header import parse_image_size
from labelmill.operators.partitioning import cpu_bound_partition_count
from labelmill.session import scratch_table
from labelmill.sources.filesystem import FileSystem, TaskFolder

_DOWNLOAD_TIMEOUT_SECONDS = 120
_OCR_TIMEOUT_SECONDS = 600
# Quarantine folder: a stored non-image file, such as an error page, is moved here once the real image is fetched.
_NOT_IMAGES = "not_images"

# Errors that a single URL or scan can cause. Anything else, such as a full disk, fails the task.
_SCAN_ERRORS = (OSError, ValueError, HTTPException, subprocess.SubprocessError)


def download(url: str) -> bytes:
    """Download an HTTP(S) URL. Other schemes are rejected because the URLs come from input data."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"not a web address: {url}")
    with urlopen(url, timeout=_DOWNLOAD_TIMEOUT_SECONDS) as response:
        return response.read()


def run_tesseract(image: bytes) -> bytes:
    """Run the executor's ``tesseract`` binary on an image and return the hOCR document."""
    command = ["tesseract", "stdin", "stdout", "hocr"]
    try:
        result = subprocess.run(
            command,
            input=image,
            capture_output=True,
            check=True,
            timeout=_OCR_TIMEOUT_SECONDS,
        )
    except FileNotFoundError as error:
        raise RuntimeError("tesseract is not installed on this executor") from error
    return result.stdout


def _acquire_scan(
    scan: dict,
    folder: TaskFolder,
    fetch: Callable[[str], bytes],
    recognise: Callable[[bytes], bytes],
) -> tuple[str, str | None]:
    """Download and OCR one scan, skipping completed steps. Return the outcome and the error message, if any."""
    if folder.has(scan["hocr_path"]) and folder.has(scan["image_path"]):
        return "already_there", None
    image_exists = folder.has(scan["image_path"])
    image = folder.read(scan["image_path"]) if image_exists else b""
    if not parse_image_size(image):
        try:
            image = (
                scan["content"]
                if parse_image_size(scan["content"] or b"")
                else fetch(scan["url"])
            )
        except _SCAN_ERRORS as error:
            return "download_failed", str(error)
        if not parse_image_size(image):
            return "download_failed", "the response is not an image"
        if image_exists:
            folder.set_aside(scan["image_path"], f"{_NOT_IMAGES}/{uuid.uuid4().hex}")
        folder.write(scan["image_path"], image)
    if not folder.has(scan["hocr_path"]):
        try:
            document = recognise(image)
        except _SCAN_ERRORS as error:
            return "recognition_failed", str(error)
        folder.write(scan["hocr_path"], document)
    return "read", None


def fetch_and_ocr_scans(
    queue_df: DataFrame,
    root: str,
    mirror_df: DataFrame | None = None,
    fetch: Callable[[str], bytes] = download,
    recognise: Callable[[bytes], bytes] = run_tesseract,
) -> DataFrame:
    """Write an image and an hOCR file under ``root`` for each queued record, and return each record's outcome.

    ``mirror_df`` holds previously fetched scans in the ``image_files`` schema; these are not downloaded again.
    If several records map to the same hOCR file, only the first is processed so that no file is overwritten.
    """
    queue_df = scratch_table(
        queue_df.withColumn("image_path", image_path("filename")), "queue"
    )
    is_valid_filename = "filename NOT IN ('', '.', '..') AND octet_length(filename) <= 250 AND instr(filename, '\\0') = 0"
    by_hocr_path = queue_df.filter(f"NOT name_taken AND {is_valid_filename}").groupBy(
        "hocr_path"
    )
    scans_df = queue_df.join(
        by_hocr_path.agg(F.expr("min(occid) AS occid")).select("occid"),
        "occid",
        "left_semi",
    )
    scans_df = scans_df.repartition(cpu_bound_partition_count(scans_df), "image_path")
    if mirror_df is None:
        scans_df = scans_df.withColumn("content", F.lit(None).cast("binary"))
    else:
        # Force a sort-merge join: however well images compress on disk, they are too large to broadcast or hash join.
        scans_df = scans_df.join(
            mirror_df.selectExpr("path AS image_path", "content").hint("merge"),
            "image_path",
            "left",
        )

    uri = FileSystem(queue_df.sparkSession, root).uri(root)

    def acquire_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = TaskFolder(uri)
        for batch in batches:
            results = [
                _acquire_scan(scan, folder, fetch, recognise)
                for scan in batch.to_pylist()
            ]
            outcomes, errors = (
                pa.array([result[i] for result in results], pa.string()) for i in (0, 1)
            )
            yield pa.RecordBatch.from_pydict(
                {"occid": batch["occid"], "outcome": outcomes, "error": errors}
            )

    results_df = scratch_table(
        scans_df.mapInArrow(
            acquire_batches, "occid string, outcome string, error string"
        ),
        "fetched",
    )
    skip_reason = f"CASE WHEN url IS NULL THEN 'no_url' WHEN {is_valid_filename} THEN 'name_taken' ELSE 'unusable_name' END"
    return queue_df.join(results_df, "occid", "left").selectExpr(
        "occid",
        "url",
        "image_path",
        "hocr_path",
        f"coalesce(outcome, {skip_reason}) AS outcome",
        "error",
    )
