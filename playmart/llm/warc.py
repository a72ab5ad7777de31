"""Read and write web pages as WARC archives, with support for revisits, segmented records and chunked responses."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    sha1,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from playmart.llm import warc_format
from playmart.llm.corpus import stored, sanitize_text
from playmart.llm.record_files import read_records, write_records
from playmart.llm.tasks import SLICE_BYTES, Batches, map_batches, slice_batches
from playmart.llm.warc_format import BLANK_LINE, MalformedRecordError
from playmart.operators.joins import splittable_join
from playmart.storage import StoragePath

SEGMENT_BYTES, MAX_SEGMENT_BYTES = 2**14, 2**23
RECORDS_PER_FILE = 100_000
COMPRESSION_LEVEL = 1
NO_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")

# Maps each column to the WARC header field it is read from.
_COLUMN_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "stated_digest": "warc-payload-digest",
    "original_id": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_TEXT_COLUMNS = [*_COLUMN_FIELDS, "file", "problem"]
_RECORD_SCHEMA = pa.schema(
    [*[(name, pa.string()) for name in _TEXT_COLUMNS], ("block", pa.binary())]
)
_RECORD_COLUMNS = ", ".join(f"{field.name} {field.type}" for field in _RECORD_SCHEMA)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to ``.warc.gz`` files in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: one row with the highest ID is
    written as the response, and the rest, including duplicates of that row, as revisit records.

    Null HTML is treated as empty, null IDs sort lowest, and null URLs become ``NO_URL``. Spaces and control
    characters in URLs are percent-encoded. Large pages are split into segments, extra columns are ignored,
    and empty input produces no records.
    """
    if not 0 < segment_bytes <= MAX_SEGMENT_BYTES:
        raise ValueError(f"A segment must have from 1 to {MAX_SEGMENT_BYTES} bytes")
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    # Each record is a separate gzip member. A member ends with the high byte of its uncompressed size,
    # which is always zero here. Strip that byte, since the writer restores it as the record delimiter.
    def serialize_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "payload"):
            records = [
                record
                for capture in batch.to_pylist()
                for record in _format_capture_records(capture, warc_date, segment_bytes)
            ]
            if max(map(len, records)) >= 2**24:
                raise ValueError("An address is too long for a record's header")
            gzip_members = [
                warc_format.gzip_member(record, COMPRESSION_LEVEL)[:-1]
                for record in records
            ]
            yield pa.record_batch({"member": gzip_members})

    gzip_members = map_batches(
        _build_captures(pages, min_revisit_bytes), serialize_batches, "member binary"
    )
    write_records(
        gzip_members,
        StoragePath(pages.sparkSession, output_dir),
        "pages-*.warc.gz",
        "\0",
        records_per_file,
    )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the response and revisit records from all ``.warc.gz`` and ``.warc`` files under a directory.

    Each row has ``record_id``, ``record_type``, ``page_id``, ``url`` and ``file``. Responses include the
    ``payload``, and revisits include the original page ID in ``refers_to``. Both have ``payload_bytes`` and
    ``payload_digest``, computed from the bytes actually read.

    Corrupt records are reported in ``problem``: an unrecoverable record has a null payload, and the
    unparseable remainder of a file becomes one row with a null type. A corrupt gzip stream fails the
    read. Compressed files are streamed, but each uncompressed file must fit in a task's memory.
    """
    records = stored(_read_raw_records(StoragePath(spark, input_dir)), "records")
    reassembled = records.filter("segment IS NULL").unionByName(
        _reassemble_segments(records.filter("segment IS NOT NULL"))
    )
    filtered = reassembled.filter(
        "record_type IN ('response', 'revisit') OR problem IS NOT NULL"
    )
    decoded = map_batches(
        filtered, _decode_payloads, f"{_RECORD_COLUMNS}, payload_digest string"
    )
    numeric_columns = {
        "page_id": col("page_id").try_cast("bigint"),
        "payload_bytes": length("block").cast("bigint"),
    }
    captures = stored(decoded.withColumns(numeric_columns), "captures")

    is_revisit = col("record_type").eqNullSafe("revisit")
    payload_metadata = F.max(
        struct("payload_bytes", "payload_digest", col("page_id").alias("refers_to"))
    ).alias("facts")
    originals = (
        captures.filter("payload_digest IS NOT NULL")
        .groupBy(col("record_id").alias("original_id"))
        .agg(payload_metadata)
    )
    revisits = splittable_join(
        captures.filter(is_revisit), originals, ["original_id"], "left"
    )
    problem = coalesce("problem", when(isnull("facts"), "original is missing")).alias(
        "problem"
    )
    common_columns = [
        "record_id",
        "record_type",
        "page_id",
        "url",
        "file",
        col("block").alias("payload"),
    ]
    responses = captures.filter(~is_revisit).select(
        *common_columns, "payload_bytes", "payload_digest", "problem"
    )
    return revisits.select(*common_columns, "facts.*", problem).unionByName(
        responses, allowMissingColumns=True
    )


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one row per page with a unique ``name``. Revisits reference their ``original`` and have no payload.

    Responses are selected by aggregation, so each task shuffles only one copy of a duplicated payload.
    """
    rows = pages.select(
        "page_id",
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    rows = rows.withColumn("key", sha2("payload", 256))
    is_large = (
        length("payload") >= min_revisit_bytes if min_revisit_bytes > 0 else lit(True)
    )

    def build_record_name(page: Column, *extra_columns: Column | str) -> Column:
        return to_json(
            struct(
                page["page_id"].alias("page_id"),
                page["url"].alias("url"),
                "key",
                *extra_columns,
            )
        )

    current_page = struct("page_id", "url")
    latest_page = col("latest")
    small_pages = rows.filter(~is_large).withColumn(
        "row", monotonically_increasing_id()
    )
    small_pages = small_pages.select(
        "page_id",
        "url",
        "payload",
        build_record_name(current_page, "row").alias("name"),
    )
    deduplicated = (
        rows.filter(is_large)
        .groupBy("key")
        .agg(F.max(struct("page_id", "url", "payload")).alias("latest"))
    )
    responses = deduplicated.select(
        "latest.*", build_record_name(latest_page).alias("name")
    ).unionByName(small_pages)

    digests = rows.filter(is_large).select(
        "page_id", "url", "key", unhex(sha1("payload")).alias("sha1")
    )
    visits = stored(digests.withColumn("row", monotonically_increasing_id()), "visits")
    originals = visits.groupBy("key").agg(
        expr("max(struct(page_id, url, row)) AS latest"), expr("count(*) AS n")
    )
    revisits = splittable_join(visits, originals.filter("n > 1"), ["key"]).filter(
        "row <> latest.row"
    )
    revisit_columns = [
        build_record_name(current_page, "row").alias("name"),
        build_record_name(latest_page).alias("original"),
        latest_page["url"].alias("original_url"),
    ]
    return responses.unionByName(
        revisits.select("page_id", "url", "sha1", *revisit_columns),
        allowMissingColumns=True,
    )


def _format_capture_records(
    capture: dict, warc_date: str, segment_bytes: int
) -> Iterable[bytes]:
    is_revisit = capture["original"] is not None
    digest = (
        warc_format.encode_base32(capture["sha1"])
        if is_revisit
        else warc_format.digest(capture["payload"])
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": warc_format.record_id(capture["name"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _to_target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not is_revisit:
        return warc_format.format_segmented_records(
            headers, warc_format.build_http_response(capture["payload"]), segment_bytes
        )
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": warc_format.record_id(capture["original"]),
        "WARC-Refers-To-Target-URI": _to_target_uri(capture["original_url"]),
        "WARC-Refers-To-Date": warc_date,
    }
    return [warc_format.format_record(headers | revisit_headers, warc_format.HTTP_HEAD)]


def _to_target_uri(url: str | None) -> str:
    return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url) if url else NO_URL


def _read_raw_records(input_dir: StoragePath) -> DataFrame:
    """Parse the WARC files in a directory into one row per raw record.

    Spark never splits a gzip file, so its blank-line-delimited fragments reach a single task in order.
    """
    fragments = read_records(input_dir, "*.warc.gz", BLANK_LINE.decode())
    fragments = fragments.withColumn("record", concat("record", lit(BLANK_LINE)))
    return map_batches(
        fragments.union(read_records(input_dir, "*.warc", None)),
        _parse_batches,
        _RECORD_COLUMNS,
    )


def _parse_batches(batches: Batches) -> Batches:
    fragments = (
        fragment
        for batch in slice_batches(batches, "record")
        for fragment in zip(*batch.to_pydict().values())
    )
    rows, buffered_size = [], 0
    for file, group in groupby(fragments, itemgetter(0)):
        for row in _parse_file(file, map(itemgetter(1), group)):
            rows.append(row)
            buffered_size += sum(len(value) for value in row.values() if value)
            if buffered_size >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_file(file: str, fragments: Iterable[bytes]) -> Iterator[dict]:
    try:
        for headers, block in warc_format.parse_records(fragments):
            columns = {
                column: headers.get(field) for column, field in _COLUMN_FIELDS.items()
            }
            yield {**columns, "file": file, "block": block}
    except MalformedRecordError as error:
        yield {"file": file, "problem": str(error)}


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble segments into one record per origin ID, across files. Duplicate segments are dropped."""
    keyed = segments.selectExpr(
        "*", "coalesce(origin_id, record_id) AS origin", "try_cast(segment AS int) AS n"
    )
    grouped = (
        keyed.repartition("origin")
        .dropDuplicates(["origin", "n"])
        .groupBy("origin")
        .agg(
            F.min(struct("n", *_TEXT_COLUMNS)).alias("first"),
            sort_array(collect_list(struct("n", "block"))).alias("parts"),
            F.sum(length("block")).alias("length"),
            F.max(col("total_length").try_cast("bigint")).alias("stated_length"),
        )
    )
    is_complete = expr(
        "parts.n = sequence(1, size(parts)) AND stated_length IS NOT NULL"
    )
    problem = when(~is_complete, "segments are missing").when(
        expr("length <> stated_length"), "wrong total length"
    )
    block = array_join(col("parts.block").cast("array<string>"), "").cast("binary")
    header_columns = [
        f"first.{column}" for column in _TEXT_COLUMNS if column != "problem"
    ]
    return grouped.select(
        *header_columns, problem.alias("problem"), block.alias("block")
    )


def _decode_payloads(batches: Batches) -> Batches:
    """Replace each block with its HTTP payload and add a ``payload_digest`` column."""
    for batch in slice_batches(batches, "block"):
        columns = [
            batch[name].to_pylist()
            for name in ("record_type", "block", "stated_digest", "problem")
        ]
        payloads, digests, problems = zip(*map(_extract_payload, *columns))
        decoded = batch.drop_columns(["problem", "block"]).append_column(
            "problem", pa.array(problems, pa.string())
        )
        decoded = decoded.append_column("block", pa.array(payloads, pa.binary()))
        yield decoded.append_column("payload_digest", pa.array(digests, pa.string()))


def _extract_payload(
    record_type: str | None,
    block: bytes | None,
    stated_digest: str | None,
    problem: str | None,
) -> tuple[bytes | None, str | None, str | None]:
    if problem or record_type != "response":
        return None, None, problem
    try:
        payload = warc_format.extract_http_payload(block)
    except MalformedRecordError as error:
        return None, None, str(error)
    digest = warc_format.digest(payload)
    algorithm, _, expected_digest = (stated_digest or "").upper().partition(":")
    if (
        algorithm == "SHA1"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    ):
        return None, None, "wrong payload digest"
    return payload, digest, None
