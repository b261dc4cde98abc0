"""The web archive and its WARC records. Pages, records and damaged files are made up for the tests."""

import gzip
import hashlib
import io
from email.parser import BytesHeaderParser

import pytest
from pyspark.sql import functions as F

from labelmill.llm import archive as archives
from labelmill.llm import queries, queries_sql, warc_records
from labelmill.llm.warc import archive_pages, archive_records, describe_captures
from labelmill.llm.warc_files import read_warc_files, write_warc_files
from labelmill.session import create_local_df
from labelmill.sources.stores import Folder
from tests.helpers import assert_same_rows, lookup, collect_rows, drop_columns
from tests.llm.helpers import LONG_TEXT, run_corpus_sql, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def brute_force(pages: dict) -> list[dict]:
    payloads = {
        page_id: (html or "").encode() for page_id, html in sorted(pages.items())
    }
    max_page_ids = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= 1000
    }
    return [
        {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha1(payload).hexdigest(),
            "record_type": (
                "response"
                if max_page_ids.get(payload, page_id) == page_id
                else "revisit"
            ),
            "refers_to": (
                None
                if max_page_ids.get(payload) == page_id
                else max_page_ids.get(payload)
            ),
        }
        for page_id, payload in payloads.items()
    ]


def record(fields: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%s\r\ncontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


def test_archived_pages_matches_sql(spark, tables):
    assert_same_rows(
        queries.archived_pages(spark, tables),
        run_corpus_sql(tables, queries_sql.PAGE_CAPTURES),
    )


def test_deduplicates_payloads_and_writes_revisits_from_1000_bytes(
    spark, tmp_path, as_if_large
):
    fake_header = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
    pages = dict(
        enumerate(
            ["é" * 500] * 90
            + ["x" * 999] * 90
            + ["y" * 1000, fake_header, fake_header * 40, fake_header * 40]
        )
    )
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in pages.items()
    ]
    archive = archive_pages(
        create_local_df(spark, rows, PAGES_SCHEMA), str(tmp_path / "archive")
    )
    assert archive.payloads().count() == 5
    assert_same_rows(
        drop_columns(describe_captures(archive.records()), "url"), brute_force(pages)
    )

    headers = {}
    for page_id, raw_record in lookup(archive.records(), "id", "record").items():
        header, _, body = raw_record.partition(b"\r\n\r\n")
        headers[page_id] = BytesHeaderParser().parsebytes(
            header.removeprefix(b"WARC/1.1\r\n")
        )
        assert body[int(headers[page_id]["Content-Length"]) :] == b"\r\n\r\n"
    assert headers[0]["WARC-Refers-To"] == headers[89]["WARC-Record-ID"]
    assert headers[0]["WARC-Payload-Digest"] == headers[89]["WARC-Payload-Digest"]
    assert len({header["WARC-Record-ID"] for header in headers.values()}) == len(pages)


def test_external_warc_files_round_trip_byte_for_byte(spark, tmp_path):
    image = bytes(range(256)) * 9 + b"\r\n\r\n\xff\xc3"
    response_fields = (
        b"WARC-Type: response\r\nContent-Type:application/http;msgtype=response"
    )
    records = [
        record(b"WARC-Type: warcinfo\r\nX-Note: caf\xe9", b"software: made up\r\n"),
        record(response_fields, b"HTTP/1.0 200 OK\r\nX: \xf0\r\n\r\n" + image),
        record(response_fields, b"HTTP/1.0 304 cut off"),
        record(b"WARC-Type: resource", image),
        record(b"WARC-Type: metadata", b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "_plain.warc").write_bytes(b"".join(records))
    (tmp_path / "in" / "zipped.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    archive = archive_records(
        read_warc_files(spark, str(tmp_path / "in")), str(tmp_path / "archive")
    )
    assert archive.payloads().count() == 3

    sorted_df = (
        archive.records().repartition(1).sortWithinPartitions("file", "position")
    )
    assert write_warc_files(sorted_df, str(tmp_path / "out")) == 10
    (output_file,) = (tmp_path / "out").iterdir()
    assert gzip.decompress(output_file.read_bytes()) == b"".join(records * 2)


def test_corrupt_files_yield_valid_records_and_report_errors(spark, tmp_path):
    valid_record = record(b"WARC-Type: resource", b"content")
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-6])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    )
    (tmp_path / "noise.warc").write_bytes(valid_record + b"no header")
    (tmp_path / "empty.warc").touch()
    rows = read_warc_files(spark, str(tmp_path)).collect()
    outcomes = sorted((row.position, row.record, row.error is None) for row in rows)
    assert outcomes == [(0, valid_record, True)] * 3 + [(1, None, False)] * 3

    archive = archive_records(
        read_warc_files(spark, str(tmp_path)), str(tmp_path / "archive")
    )
    assert [row.record for row in archive.records().collect()] == [valid_record] * 3
    errors_df = Folder(spark, archive.path).read("damage")
    assert lookup(errors_df, "file", "position") == {
        "cut.warc": 1,
        "cut.warc.gz": 1,
        "noise.warc": 1,
    }


@pytest.mark.parametrize("chunk_bytes", [5, 1 << 14])
@pytest.mark.parametrize("is_gzip", [False, True])
def test_reads_all_valid_records_around_unusual_or_corrupt_bytes(
    monkeypatch, is_gzip, chunk_bytes
):
    monkeypatch.setattr(warc_records, "_CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(warc_records, "TRUSTED_RECORD_BYTES", 200)
    valid_records = [
        record(b"WARC-Type: resource", b"content %d" % number * number)
        for number in range(30)
    ]

    def encode(content: bytes) -> bytes:
        return gzip.compress(content) if is_gzip else content

    def parse_between_valid_records(segment: bytes) -> list:
        content = b"".join(
            [*map(encode, valid_records[:2]), segment, *map(encode, valid_records[2:])]
        )
        parsed = list(warc_records.iter_records(lambda: io.BytesIO(content), is_gzip))
        assert parsed[:2] + parsed[-28:] == valid_records
        return [item if isinstance(item, bytes) else "damage" for item in parsed[2:-28]]

    padded = b"WARC/1.0\r\nContent-Length: 0000000000002\r\n\r\nok\r\n\r\n"
    long_header = record(b"Note: " + b"x" * 100 * chunk_bytes, b"content")
    assert parse_between_valid_records(
        encode(padded) + encode(b"\r\n") + encode(long_header)
    ) == [padded, long_header]
    too_long, too_short = (
        padded.replace(b"0000000000002", length) for length in (b"9" * 15, b"1")
    )
    for malformed in (
        too_long,
        too_short,
        b"WARC/1.0\r\nWARC-Type: cut off\r\n",
        b"noise" * 9,
    ):
        assert parse_between_valid_records(encode(malformed)) == ["damage"]
    assert parse_between_valid_records(encode(valid_records[9])[:-30]) == ["damage"]


def test_failed_export_leaves_no_output_and_can_be_retried(spark, tmp_path):
    records_df = spark.range(0, 4, 1, 4).selectExpr(
        "id", "binary(string(id)) AS record"
    )
    output_dir = tmp_path / "out"
    with pytest.raises(Exception, match="stopped"):
        write_warc_files(
            records_df.selectExpr(
                "if(id < 3, record, raise_error('stopped')) AS record"
            ),
            str(output_dir),
        )
    assert not output_dir.exists()
    assert (
        write_warc_files(records_df, f"{output_dir}/")
        == len(list(output_dir.iterdir()))
        == 4
    )
    with pytest.raises(FileExistsError):
        write_warc_files(records_df, str(output_dir))


def test_corrupt_payload_fails_the_job(spark, tmp_path):
    archive = archive_pages(
        create_local_df(spark, [(1, "u", "sound")], PAGES_SCHEMA),
        str(tmp_path / "sound"),
    )
    archive.headers().write.parquet(f"{tmp_path}/damaged/headers.parquet")
    archive.payloads().withColumn("payload", F.lit(b"sounD")).write.parquet(
        f"{tmp_path}/damaged/payloads.parquet"
    )
    with pytest.raises(Exception, match="no intact payload"):
        archives.Archive(spark, f"{tmp_path}/damaged").records().collect()


def test_payload_address_collision_fails_the_job(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        archives, "payload_address", lambda payload: F.substring(payload, 1, 1)
    )
    payloads_df = create_local_df(spark, [(b"one",), (b"other",)], "payload binary")
    with pytest.raises(Exception, match="share an address"):
        archives.Archive.create(
            payloads_df.select(F.lit(b"o").alias("address")),
            payloads_df,
            str(tmp_path / "archive"),
        )
    assert not (tmp_path / "archive").exists()


def test_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    rows = [
        (None, "u", "no id"),
        (1, None, None),
        (2, "", ""),
        (3, "a b\r\nWARC-Type: revisit\r\n\r\n", "z"),
    ]
    rows += [
        (3, "u", "a"),
        (4, "u", LONG_TEXT),
        (4, "u", LONG_TEXT),
        (-5, "u", LONG_TEXT),
    ]
    archive = archive_pages(
        with_clashing_columns(create_local_df(spark, rows, PAGES_SCHEMA)),
        str(tmp_path / "archive"),
    )
    captures = collect_rows(describe_captures(archive.records()))
    assert_same_rows(
        drop_columns(captures, "url"),
        brute_force({1: None, 2: "", 3: "z", 4: LONG_TEXT, -5: LONG_TEXT}),
    )
    urls = lookup(captures, "page_id", "url")
    assert urls[1] == urls[2] == "about:blank" and urls[3].startswith("a%20b%0D%0A")


def test_empty_input_yields_no_captures(spark, tmp_path):
    assert describe_captures(
        archive_pages(
            create_local_df(spark, [], PAGES_SCHEMA), str(tmp_path / "a")
        ).records()
    ).isEmpty()
