from __future__ import annotations

import gzip
import os
from hashlib import sha1

import pytest

from changelake.llm import lookups, queries, warc
from changelake.llm.warc_format import (
    FramingError,
    parse_http_payload,
    build_http_response,
    serialize_record,
)
from tests.llm.support import pages, generate_text, read_parquet_rows
from tests.support.compare import collect_sorted_values
from tests.support.sessions import as_if_large

SMALL_SEGMENT_LAYOUT = warc.ArchiveLayout(segment_bytes=301, chunk_bytes=97)
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def expected_index(rows):
    def build_entry(page_id, html):
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in rows
            if other_html == html and other_id is not None
        )
        is_revisit = len(payload) >= 1000 and page_id != canonical_id
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        return (
            page_id,
            len(payload),
            sha1(payload).hexdigest(),
            *type_and_reference,
            None,
        )

    return [build_entry(page_id, html) for page_id, _, html in rows]


def test_round_trip_with_segments_chunks_and_revisits(spark, tmp_path):
    large_html = "é" * 500
    framing_text = "0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 20
    rows = [
        (1, "http://a.example/x y\r\nWARC-Type: forged", None),
        (2, None, ""),
        (3, "u", large_html),
        (4, "u", large_html),
        (4, "u", large_html),
        (5, "u", "x" * 999),
        (6, "u", "x" * 999),
        (7, "u", framing_text),
        (8, "u", generate_text(200_000, 1)),
        (None, "u", large_html),
    ]
    archives_df = warc.write_archives(
        pages(spark, rows), str(tmp_path), SMALL_SEGMENT_LAYOUT
    )
    assert (
        warc.read_records(archives_df).where("record_type = 'continuation'").count()
        > 3000
    )
    records_df = warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    assert collect_sorted_values(
        records_df.where("page_id IN (1, 7)"), "url", "payload"
    ) == [
        ("http://a.example/x%20y%0D%0AWARC-Type:%20forged", b""),
        ("u", framing_text.encode()),
    ]
    index_df = warc.build_capture_index(records_df)
    assert collect_sorted_values(index_df, *index_df.columns) == expected_index(
        list(dict.fromkeys(rows))
    )


def test_resolves_skewed_payload_without_broadcasting_all_digests(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_VALUES", 0)
    rows = [
        (page_id, "u", generate_text(300, max(page_id // 2, 40)))
        for page_id in range(91)
    ]
    archives_df = warc.write_archives(pages(as_if_large(spark), rows), str(tmp_path))
    index_df = warc.build_capture_index(warc.read_archives(archives_df))
    assert collect_sorted_values(index_df, *index_df.columns) == expected_index(rows)


def test_resolves_relative_path_with_special_characters(spark, tmp_path):
    archive_dir = os.path.relpath(tmp_path / "crawl 100% #1")
    warc.write_archives(pages(spark, [(1, "u", "text")]), archive_dir)
    assert collect_sorted_values(
        warc.read_records(warc.list_archives(spark, archive_dir)), "page_id"
    ) == [1]


def build_segment_record(origin_id, segment_number, block, total_length=None):
    first_headers = {"WARC-Type": "resource", "WARC-Record-ID": origin_id}
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": f"{origin_id}{segment_number}",
        "WARC-Segment-Origin-ID": origin_id,
    }
    segment_headers = {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return serialize_record(
        (first_headers if segment_number == 1 else continuation_headers)
        | segment_headers,
        block,
    )


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    # Synthetic records, most of them intentionally corrupted.
    valid_segments = [
        build_segment_record("good", i, b"%x" % i, 12 if i == 12 else None)
        for i in range(1, 13)
    ]
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "chunks",
        "Content-Type": "application/http",
    }
    corrupt_records = [
        *(
            build_segment_record("gap", 1, b"a"),
            build_segment_record("gap", 3, b"c", 2),
        ),
        build_segment_record("headless", 2, b"b", 2),
        build_segment_record("open", 1, b"a"),
        *(
            build_segment_record("short", 1, b"a"),
            build_segment_record("short", 2, b"b", 3),
        ),
        *(
            build_segment_record("torn", 1, b"a"),
            build_segment_record("torn", 2, b"b", 2),
            build_segment_record("torn", 2, b"c", 2),
        ),
        serialize_record(warc_headers, CHUNKED_RESPONSE_HEADERS + b"5\r\nab"),
    ]
    (tmp_path / "a b.warc").write_bytes(
        b"".join([*valid_segments[:3:-1], *corrupt_records])
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, valid_segments[:6]))
    )
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(valid_segments[0])[:-20])
    records_df = warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    assert collect_sorted_values(records_df, "record_id", "payload", "fault") == [
        ("chunks", None, "broken_chunks"),
        ("gap", None, "missing_segment"),
        ("good", b"123456789abc", None),
        ("headless", None, "missing_segment"),
        ("open", None, "missing_segment"),
        ("short", None, "wrong_total_length"),
        ("torn", None, "conflicting_segments"),
        (None, None, "broken_archive"),
    ]


def test_reports_payload_digest_mismatch(spark, tmp_path):
    warc_headers = {
        "WARC-Type": "response",
        "Content-Type": "application/http",
        "WARC-Payload-Digest": "sha1:" + "0" * 40,
    }
    (tmp_path / "a.warc").write_bytes(
        serialize_record(warc_headers, build_http_response(b"altered", 4))
    )
    index_df = warc.build_capture_index(
        warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    )
    assert collect_sorted_values(index_df, "payload_bytes", "fault") == [
        (7, "wrong_digest")
    ]


def test_chunked_framing_with_extensions_and_trailers():
    assert (
        parse_http_payload(
            CHUNKED_RESPONSE_HEADERS
            + b"2;a=b\r\nab\r\nA \r\n0123456789\r\n0\r\nExpires: 0\r\n\r\n"
        )
        == b"ab0123456789"
    )
    assert parse_http_payload(b"HTTP/1.0 200 OK\n\n2\r\nab") == b"2\r\nab"
    for body in (
        b"",
        b"2\r\nabc\r\n0\r\n\r\n",
        b"2\r\nab\r\n",
        b"-1\r\n",
        b"f" * 40 + b"\r\nab",
    ):
        with pytest.raises(FramingError):
            parse_http_payload(CHUNKED_RESPONSE_HEADERS + body)


def test_empty_input_produces_no_archives(spark, tmp_path):
    archives_df = warc.write_archives(pages(spark, []), str(tmp_path))
    assert (
        archives_df.isEmpty()
        and warc.build_capture_index(warc.read_archives(archives_df)).isEmpty()
    )


def test_sample_pages_round_trip(spark, data_dirs):
    rows = sorted(
        tuple(page.values()) for page in read_parquet_rows(data_dirs["sample"], "pages")
    )
    index_df = queries.warc_round_trip(spark, data_dirs["sample"])
    assert collect_sorted_values(index_df, *index_df.columns) == expected_index(rows)
