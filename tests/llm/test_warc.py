"""Tests for writing, normalising and reading WARC archives. All pages and corrupt archives are synthetic."""

import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.llm.corpora import random_text, table
from tests.support import assert_same_rows
from tickerloom.llm import warc


def make_warc_record(warc_type: str, block: bytes) -> bytes:
    return (
        f"WARC/1.0\r\nwarc-type: {warc_type}\r\ncontent-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def create_paths_df(spark, *paths):
    return table(spark, enumerate(paths), "id", "path")


def test_round_trip_stores_duplicates_as_revisit_records(spark, tmp_path):
    duplicate_html, short_html = "é" * 50, "x" * 99
    nested_warc_html = f"<p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n{random_text('long', 200_000)}"
    # Each tuple is (page ID, URL, HTML, ID of the original page if a revisit record is expected).
    pages = [
        (5, "http://a.example/5", duplicate_html, 3),
        (3, "http://a.example/\r\nWARC-Type: revisit", duplicate_html, None),
        (3, "http://a.example/again", duplicate_html, None),
        (None, None, duplicate_html, 3),
        (6, "", short_html, None),
        (7, "http://a.example/ü ", short_html, None),
        (8, "http://a.example/8", None, None),
        (0, "http://a.example/0", nested_warc_html, None),
        (9, "http://a.example/9", nested_warc_html, 0),
    ]
    pages_df = table(spark, [page[:3] for page in pages], "page_id", "url", "html")
    archives_df = warc.write_archives(
        pages_df, str(tmp_path / "whole"), bytes_per_archive=1_000
    )
    actual_df = warc.read_pages(
        warc.read_index(
            warc.normalize_archives(archives_df, str(tmp_path / "seekable"))
        )
    )
    expected = []
    for page_id, _, html, original_id in pages:
        payload = (html or "").encode()
        warc_type, stored_payload = (
            ("response", payload) if original_id is None else ("revisit", None)
        )
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
        expected.append(
            (page_id, warc_type, original_id, len(payload), digest, stored_payload)
        )
    assert archives_df.count() > 3
    assert_same_rows(actual_df.drop("url"), expected)


def test_normalize_writes_one_gzip_member_per_record(spark, tmp_path):
    response = make_warc_record("response", b"HTTP/1.1 200 OK\r\n\r\n\x1f\x8b")
    records = [
        make_warc_record("warcinfo", b"made: up"),
        response,
        make_warc_record("request", b""),
    ]
    stream = b"".join(records)
    source = tmp_path / "foreign.warc.gz"
    source.write_bytes(gzip.compress(stream[:70]) + gzip.compress(stream[70:]))
    archives_df = warc.normalize_archives(
        create_paths_df(spark, str(source), str(source), None),
        str(tmp_path / "seekable"),
    )
    (archive,) = archives_df.collect()
    archive_bytes = Path(archive.path).read_bytes()
    index_df = warc.read_index(archives_df)
    assert archive.n_records == 3
    assert gzip.decompress(archive_bytes) == stream
    assert [
        gzip.decompress(archive_bytes[row.offset :][: row.length])
        for row in index_df.collect()
    ] == records
    assert_same_rows(
        warc.read_pages(index_df).select("page_id", "payload"), [(None, b"\x1f\x8b")]
    )


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
def test_corrupt_archive_error_includes_filename(spark, tmp_path, pack):
    (tmp_path / "bad.gz").write_bytes(
        pack(make_warc_record("response", b"0123456789")[:-8])
    )
    with pytest.raises(PySparkException, match="bad.gz is damaged"):
        warc.normalize_archives(
            create_paths_df(spark, str(tmp_path / "bad.gz")), str(tmp_path / "seekable")
        )


def test_handles_empty_input(spark, tmp_path):
    archives_df = warc.write_archives(
        table(spark, [], "page_id", "url", "html"), str(tmp_path / "whole")
    )
    assert (
        warc.read_pages(
            warc.read_index(
                warc.normalize_archives(archives_df, str(tmp_path / "seekable"))
            )
        ).count()
        == 0
    )
