"""Builds WARC 1.1 records (ISO 28500) from pages, splits them for archiving, and extracts their metadata."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.llm.archive import RECORD_END, Archive, payload_address
from labelmill.llm.documents import one_row_per_id, null_to_empty
from labelmill.operators.grouping import with_group_aggregates
from labelmill.session import scratch_table

# Below this size, a revisit record's extra header fields cancel out most of the space it saves.
MIN_REVISIT_BYTES = 1000
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)
UNKNOWN_URL = "about:blank"

_CRLF = "\r\n"
_HEADER_TERMINATOR = "\r\n\r\n"
_URL_ESCAPES = {"\r": "%0D", "\n": "%0A", "\t": "%09", " ": "%20"}


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> Archive:
    """Write a new archive at ``path`` with one record per page (``page_id``, ``url``, ``html``).

    Among pages with identical payloads of at least ``min_revisit_bytes``, the largest id gets a response record
    and the rest get revisit records that refer to it. Pages with smaller payloads always get response records.
    Payloads are deduplicated in storage either way.

    Null html becomes an empty payload, and payloads are never truncated. A null or empty URL becomes
    ``UNKNOWN_URL``, and whitespace in URLs is percent-encoded. Null and duplicate ids are resolved by
    ``one_row_per_id``. Empty input produces an empty archive. Other columns are ignored, regardless of name.
    """
    cleaned = one_row_per_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        F.col("page_id").cast("long").alias("id"),
        _target_uri(F.col("url")).alias("uri"),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    metadata_cols = {
        "address": payload_address("payload"),
        "sha1": F.sha1("payload"),
        "size": F.octet_length("payload"),
    }
    metadata = scratch_table(
        cleaned.withColumns(metadata_cols).drop("payload"), "pages"
    )
    grouped = with_group_aggregates(
        metadata, ["address"], "id", last=(F.max, F.struct("id", "uri"))
    )
    is_revisit = (F.col("size") >= min_revisit_bytes) & (
        F.col("id") != F.col("last.id")
    )
    header = _build_page_header(is_revisit, captured_at).alias("header")
    headers = grouped.select(
        "id", header, "address", (~is_revisit).alias("has_payload")
    )
    return Archive.create(headers, cleaned.select("payload"), path)


def archive_records(records: DataFrame, path: str) -> Archive:
    """Write a new archive at ``path`` from raw records of any type, as returned by ``warc_files.read_warc_files``.

    ``file`` and ``position`` are stored with each header. Rows with a null ``record`` are written, with their
    ``error``, to a third archive table named ``damage``.
    """
    parts = split_records(records.select("file", "position", "error", "record"))
    metadata = scratch_table(
        parts.withColumn("address", payload_address("payload")).drop("payload"),
        "records",
    )
    headers = metadata.filter("header IS NOT NULL").selectExpr(
        "xxhash64(file, position) AS id",
        "file",
        "position",
        "header",
        "address",
        "true AS has_payload",
    )
    payloads = split_records(records.select("record").dropna()).select("payload")
    corrupt_records = metadata.filter("header IS NULL").select(
        "file", "position", "error"
    )
    return Archive.create(headers, payloads, path, damage=corrupt_records)


def split_records(records: DataFrame) -> DataFrame:
    """Split ``record`` into ``header`` and ``payload`` columns. HTTP headers are included in ``header``."""
    size = F.octet_length("record") - len(RECORD_END)
    # Casts preserve the bytes and substring_index compares raw bytes, so binary payloads are safe.
    content = F.substring("record", 1, size).cast("string")
    is_http = _get_header_field(
        F.substring_index(content, _HEADER_TERMINATOR, 1), "Content-Type"
    ).startswith("application/http")
    header_blocks = F.call_function(
        "substring_index",
        content,
        F.lit(_HEADER_TERMINATOR),
        F.when(is_http, 2).otherwise(1),
    )
    header_end = F.least(F.octet_length(header_blocks) + len(_HEADER_TERMINATOR), size)
    parts = {
        "header": F.substring("record", 1, header_end),
        "payload": F.substring("record", header_end + 1, size - header_end),
    }
    return records.withColumns(parts).drop("record")


def describe_captures(records: DataFrame) -> DataFrame:
    """Extract metadata from the response and revisit records in ``records``, using only their raw bytes.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1), ``record_type``, ``refers_to`` and
    ``url``. A revisit takes its payload fields from the response it refers to, and ``refers_to`` is that response's
    page id. These fields are null if the response is not in ``records``.
    """
    warc_header = F.substring_index(
        F.col("header").cast("string"), _HEADER_TERMINATOR, 1
    )
    fields = split_records(records.select("record")).select(
        _get_header_field(warc_header, "WARC-Type").alias("record_type"),
        _get_header_field(warc_header, "WARC-Record-ID").alias("record_id"),
        _get_header_field(warc_header, "WARC-Refers-To").alias("referred_id"),
        _get_header_field(warc_header, "WARC-Page-ID")
        .try_cast("long")
        .alias("page_id"),
        _get_header_field(warc_header, "WARC-Target-URI").alias("url"),
        F.octet_length("payload").cast("long").alias("size"),
        F.sha1("payload").alias("sha1"),
    )
    is_revisit = F.col("record_type") == "revisit"
    captures = (
        scratch_table(fields, "captures")
        .filter("record_type IN ('response', 'revisit')")
        .withColumn(
            "response_id",
            F.when(is_revisit, F.col("referred_id")).otherwise(F.col("record_id")),
        )
    )
    response_payload = F.when(~is_revisit, F.struct("size", "sha1", "page_id"))
    resolved = with_group_aggregates(
        captures, ["response_id"], "record_id", response=(F.max, response_payload)
    )
    payload = F.coalesce(response_payload, F.col("response"))
    return resolved.select(
        "page_id",
        payload["size"].alias("payload_bytes"),
        payload["sha1"].alias("payload_digest"),
        "record_type",
        F.when(is_revisit, payload["page_id"]).alias("refers_to"),
        "url",
    )


def _get_header_field(header: Column, name: str) -> Column:
    """Return the value of a header field, or an empty string if it is absent."""
    return F.btrim(
        F.regexp_extract(header, rf"(?i)\r\n{name}:([^\r\n]*)", 1), F.lit(" \t")
    )


def _target_uri(url: Column) -> Column:
    for character, escaped in _URL_ESCAPES.items():
        url = F.replace(url, F.lit(character), F.lit(escaped))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit(UNKNOWN_URL))


def _record_id(page_id_col: str, date: str) -> Column:
    """Build a deterministic name-based UUID, so revisits can reference their response and reruns give the same ids."""
    digest = F.md5(F.concat_ws(" ", page_id_col, F.hex("address"), F.lit(date)))
    return F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_header_block(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a block of header lines, omitting fields with null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat(
        F.concat_ws(_CRLF, F.lit(first_line), *lines), F.lit(_HEADER_TERMINATOR)
    )


def _build_page_header(is_revisit: Column, captured_at: datetime) -> Column:
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    http_header = _build_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": F.col("size")},
    )
    revisit_fields = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _record_id("last.id", date),
        "WARC-Refers-To-Target-URI": F.col("last.uri"),
        "WARC-Refers-To-Date": date,
    }
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("id", date),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Page-ID": F.col("id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(_build_header_block("WARC/1.1", fields), http_header).cast("binary")
