"""Tests for WARC archives using round trips and hand-written records. Pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import zlib

import pytest

from playmart.llm import jobs, warc, warc_format
from playmart.llm.warc_format import MalformedRecordError
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

NESTED_WARC_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n0\r\n\r\n\r\r\n\r"


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )


def sha1_base32(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_segmented_records(record_id, payload, segment_bytes=60):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2020-01-01",
        "WARC-Target-URI": record_id,
    }
    headers["WARC-Payload-Digest"] = f"sha1:{sha1_base32(payload)}"
    return list(
        warc_format.format_segmented_records(
            headers, warc_format.build_http_response(payload.encode()), segment_bytes
        )
    )


def test_job_round_trips_all_pages(spark, small_dir):
    rows = read_table_rows(small_dir, "pages", "page_id", "html")
    latest_id_by_html = {html: page_id for page_id, html in sorted(rows)}
    types_and_refs = [
        (
            ("response", None)
            if latest_id_by_html[html] == page_id
            else ("revisit", latest_id_by_html[html])
        )
        for page_id, html in rows
    ]
    expected = [
        (page_id, len(html.encode()), sha1_base32(html), *type_and_ref)
        for (page_id, html), type_and_ref in zip(rows, types_and_refs)
    ]
    assert_same_rows(jobs.archive_round_trip(spark, small_dir), expected)


def test_edge_cases_round_trip_with_segments_across_files(spark, tmp_path, any_cluster):
    long_text = generate_prose(1, 30_000)
    responses = [
        (100 + n, f"http://a.example/{n}", html)
        for n, html in enumerate(
            [*EDGE_CASE_TEXTS[1:], NESTED_WARC_PAYLOAD * 99, long_text]
        )
    ]
    responses.append((None, None, "no id"))
    latest_id_by_html = {html: page_id for page_id, _, html in responses}
    revisits = [
        (1, "http://a.example/x y\r\nZ: é", long_text),
        (2, None, None),
        (None, "", "one"),
        *responses[2:4] * 2,
    ]
    archive_dir = tmp_path / "archives"
    warc.write_archives(
        make_pages_df(spark, responses + revisits),
        str(archive_dir),
        segment_bytes=1000,
        records_per_file=50,
    )

    result_df = warc.read_archives(spark, str(archive_dir))
    expected = [
        (
            page_id,
            "response",
            html.encode(),
            len(html.encode()),
            sha1_base32(html),
            None,
            None,
        )
        for page_id, _, html in responses
    ]
    expected += [
        (
            page_id,
            "revisit",
            None,
            len((html or "").encode()),
            sha1_base32(html),
            latest_id_by_html[html or ""],
            None,
        )
        for page_id, _, html in revisits
    ]
    columns = [
        "page_id",
        "record_type",
        "payload",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "problem",
    ]
    assert_same_rows(result_df.select(columns), expected)
    assert result_df.select("record_id").distinct().count() == len(expected)
    urls_df = result_df.filter("page_id < 3").select("url")
    assert_same_rows(urls_df, [("http://a.example/x%20y%0D%0AZ:%20é",), (warc.NO_URL,)])

    files = sorted(archive_dir.glob("*.warc.gz"))
    first_member = zlib.decompressobj(31).decompress(files[0].read_bytes())
    assert len(files) > 4 and len(list(warc_format.parse_records([first_member]))) == 1
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "tiny"), (1, "u", "tiny"), (2, "u", "large"), (3, "u", "large")]
    warc.write_archives(
        make_pages_df(spark, rows),
        str(tmp_path / "archives"),
        min_revisit_bytes=5,
        segment_bytes=40,
    )
    result_df = warc.read_archives(spark, str(tmp_path / "archives")).select(
        "page_id", "payload", "refers_to"
    )
    assert_same_rows(
        result_df,
        [(1, b"tiny", None), (1, b"tiny", None), (2, None, 3), (3, b"large", None)],
    )


def test_handles_out_of_order_duplicate_missing_and_corrupted_segments(spark, tmp_path):
    payload = generate_prose(2, 30)
    intact, with_gap, wrong_length, corrupted = (
        make_segmented_records(record_id, payload)
        for record_id in ("whole", "gap", "short", "flipped")
    )
    wrong_length[-1] = wrong_length[-1].replace(b"Total-Length: ", b"Total-Length: 1")
    corrupted[2] = corrupted[2][:-5] + b"#\r\n\r\n"
    orphan_revisit = warc_format.format_record(
        {"WARC-Type": "revisit", "WARC-Target-URI": "lone", "WARC-Refers-To": "gap"},
        b"",
    )
    warcinfo = warc_format.format_record({"WARC-Type": "warcinfo"}, b"software: none")
    records = [
        warcinfo,
        *intact[:1:-1],
        intact[2],
        with_gap[0],
        *with_gap[2:],
        *wrong_length,
        *corrupted,
        *make_segmented_records("cut", payload)[:-1],
        orphan_revisit,
    ]
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "b.warc").write_bytes(b"".join(intact[:2]) + warcinfo[:-9])

    assert_same_rows(
        warc.read_archives(spark, str(tmp_path)).select("url", "payload", "problem"),
        [
            ("whole", payload.encode(), None),
            ("gap", None, "segments are missing"),
            ("cut", None, "segments are missing"),
            ("short", None, "wrong total length"),
            ("flipped", None, "wrong payload digest"),
            ("lone", None, "original is missing"),
            (None, None, "file ends inside a record"),
        ],
    )


def test_parsing_is_independent_of_input_chunk_size():
    stream = b"".join(make_segmented_records("a", NESTED_WARC_PAYLOAD))
    bytewise_records = warc_format.parse_records(
        stream[offset : offset + 1] for offset in range(len(stream))
    )
    assert list(bytewise_records) == list(warc_format.parse_records([stream]))


def test_extract_http_payload_handles_chunk_extensions_trailers_and_unchunked_bodies():
    http_headers = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
    assert (
        warc_format.extract_http_payload(
            http_headers + b"A ;x=1\r\n0123\r\n6789\r\n1\r\n!\r\n0\r\nX: y\r\n\r\n"
        )
        == b"0123\r\n6789!"
    )
    assert warc_format.extract_http_payload(b"HTTP/1.0 200 OK\r\n\r\n1\r\n") == b"1\r\n"


@pytest.mark.parametrize(
    "body",
    [b"", b"3\r\nabc\r\n", b"3\r\nabcd\r\n0\r\n\r\n", b"-1\r\n\r\n", b"ff\r\nabc"],
)
def test_decode_chunked_rejects_malformed_chunks(body):
    with pytest.raises(MalformedRecordError):
        warc_format.decode_chunked(body)


def test_empty_input_returns_no_rows(spark, tmp_path):
    warc.write_archives(make_pages_df(spark, []), str(tmp_path / "archives"))
    assert warc.read_archives(spark, str(tmp_path / "archives")).collect() == []
