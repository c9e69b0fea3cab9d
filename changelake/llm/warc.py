"""Write pages to WARC archives and read archives that contain segmented records.

An oversized record is stored as a first segment plus continuation records, which may be in other files. The reader
groups segments by origin ID, sorts them by segment number, validates the total length and decodes the payload's
chunked transfer encoding. Only segments are shuffled; unsegmented records are not.

Tasks stream archives through ``pyarrow.fs``, so the folder must be accessible from every executor. Paths are
resolved as in Spark: a path without a scheme refers to the cluster's default file system.
"""

from __future__ import annotations

import base64
import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from changelake.folders import Folder
from changelake.llm.batches import SLICE_BYTES, slice_by_bytes, sanitize_text
from changelake.llm.lookups import join_lookup
from changelake.llm.warc_format import (
    FramingError,
    parse_http_payload,
    build_http_response,
    parse_records,
    serialize_record,
)
from changelake.operators.skew import lookup_join
from changelake.scratch import materialize

# The WARC standard's profile URI for a revisit record whose payload matches the original.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "content_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "refers_to_id": pa.string(),
        "origin_id": pa.string(),
        "segment_number": pa.int64(),
        "total_length": pa.int64(),
        "block": pa.binary(),
        "fault": pa.string(),
    }
)
_HEADER_COLUMNS = RECORDS_SCHEMA.names[: RECORDS_SCHEMA.names.index("origin_id")]
_RECORDS_PER_BATCH = 4096


@dataclass(frozen=True)
class ArchiveLayout:
    """Blocks over ``segment_bytes`` are segmented. Payloads of at least ``revisit_bytes`` are deduplicated."""

    segment_bytes: int = 32 << 10
    chunk_bytes: int = 4 << 10
    revisit_bytes: int = 1000
    gzip_level: int = 1


def write_archives(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the new ``archive`` paths.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with the same payload, the one with the
    highest ID is the response and the rest, including those with a null ID, are revisits. Duplicate rows produce
    duplicate records. A null ID or URL is omitted; whitespace and control characters in URLs are percent-encoded.

    Files are renamed to their final path only when complete, and a retried task overwrites its earlier output.
    """
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    duplicates = (
        payloads.where(F.length("payload") >= layout.revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    payloads = join_lookup(
        payloads, duplicates.drop("copies"), "digest", values_per_row="8"
    )
    uri = Folder(pages.sparkSession, folder).uri()
    warc_date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stem = f"{uri}/part-{TaskContext.get().partitionId():05}"
        files: dict[str, BinaryIO] = {}
        page_batches = (
            batch[span].to_pylist()
            for batch in batches
            for span in slice_by_bytes(batch["payload"])
        )
        with ExitStack() as stack:
            for page in chain.from_iterable(page_batches):
                for segment_index, record in enumerate(
                    _serialize_page(page, warc_date, layout)
                ):
                    path = (
                        f"{stem}-continued.warc.gz"
                        if segment_index
                        else f"{stem}.warc.gz"
                    )
                    if path not in files:
                        files[path] = stack.enter_context(_atomic_write(path))
                    files[path].write(gzip.compress(record, layout.gzip_level, mtime=0))
        yield pa.record_batch({"archive": pa.array(list(files), pa.string())})

    return materialize(payloads.mapInArrow(write_partition, "archive string"))


def _serialize_page(
    page: dict, warc_date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    """Yield the serialized record for a page, followed by any continuation records."""

    def make_record_id(page_id: int | None, segment_number: int = 1) -> str:
        name = f"{page['digest']}/{page_id}/{segment_number}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    url = page["url"] and re.sub(
        r"[\s\x00-\x1f]", lambda match: quote(match[0]), page["url"]
    )
    common_fields = {"WARC-Date": warc_date, "WARC-Target-URI": url}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        **common_fields,
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    payload = page["payload"]
    if page["original"] not in (None, page["page_id"]):
        original_id = make_record_id(page["original"])
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original_id,
        }
        payload = None
    block = build_http_response(payload, layout.chunk_bytes)
    segment_bytes = layout.segment_bytes
    yield serialize_record(
        fields | {"WARC-Segment-Number": 1 if len(block) > segment_bytes else None},
        block[:segment_bytes],
    )
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": make_record_id(page["page_id"], segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield serialize_record(continuation, block[start : start + segment_bytes])


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a file system and path, mapping Hadoop's ``s3a`` and ``s3n`` schemes to ``s3``."""
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


@contextmanager
def _atomic_write(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file, then move it to ``path`` so that readers never see partial output."""
    fs, fs_path = _resolve_filesystem(path)
    parent = fs_path.rpartition("/")[0]
    fs.create_dir(parent)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.open"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the plain and gzipped WARC files at ``path`` in an ``archive`` column."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(path).selectExpr("_metadata.file_path AS archive")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read each ``archive`` and return one row per reassembled record, with its ``payload``.

    The payload is the decoded body for HTTP messages, null for revisits, and the raw block for other records.
    Corrupt data never fails the job. It produces a row with a null payload and a ``fault``: ``broken_archive``
    (one row for the unreadable remainder of a file), ``broken_chunks`` or a fault from :func:`reassemble_segments`.
    """

    def parse_http_bodies(messages: pa.Array) -> pa.Array:
        return pa.array(map(_try_parse_http_body, messages.to_pylist()), pa.binary())

    records = reassemble_segments(read_records(archives))
    block = F.when(F.expr("record_type IS DISTINCT FROM 'revisit'"), F.col("block"))
    is_http = F.col("content_type").ilike("application/http%")
    payload = F.when(
        is_http, F.arrow_udf(parse_http_bodies, "binary")(F.when(is_http, block))
    ).otherwise(block)
    is_malformed = block.isNotNull() & F.col("payload").isNull()
    fault = F.coalesce("fault", F.when(is_malformed, "broken_chunks"))
    return records.withColumn("payload", payload).select(
        *_HEADER_COLUMNS, "payload", fault.alias("fault")
    )


def _try_parse_http_body(message: bytes | None) -> bytes | None:
    try:
        return message and parse_http_payload(message)
    except FramingError:
        return None


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Merge segmented :data:`RECORDS_SCHEMA` rows into one row per origin, with its header and complete ``block``.

    Segments are deduplicated, so each group is the size of one record, which must fit in a single row. The block
    is null if there is a ``fault``: ``conflicting_segments``, ``missing_segment`` or
    ``wrong_total_length``.
    """
    groups = (
        records.where("segment_number IS NOT NULL")
        .groupBy(F.coalesce("origin_id", "record_id", F.sha1("block")).alias("origin"))
        .agg(
            F.min_by(
                F.struct(*_HEADER_COLUMNS), F.struct("segment_number", "archive")
            ).alias("head"),
            F.sort_array(F.collect_set(F.struct("segment_number", "block"))).alias(
                "segments"
            ),
            F.max("total_length").alias("total_length"),
        )
    )
    # Spark strings can hold arbitrary bytes and, unlike binary values, can be concatenated without repeated copying.
    full_block = F.expr(
        "cast(array_join(cast(segments.block AS array<string>), '') AS binary)"
    )
    fault = F.expr("""
        CASE WHEN size(array_distinct(segments.segment_number)) < size(segments) THEN 'conflicting_segments'
             WHEN total_length IS NULL OR segments.segment_number != sequence(1L, size(segments)) THEN 'missing_segment'
             WHEN length(joined) != total_length THEN 'wrong_total_length' END""")
    merged = groups.withColumns(
        {
            "joined": full_block,
            "head": F.col("head").withField("record_id", F.col("origin")),
        }
    )
    assembled = merged.withColumn("fault", fault).selectExpr(
        "head.*", "if(fault IS NULL, joined, NULL)", "fault"
    )
    return (
        records.where("segment_number IS NULL")
        .select(*_HEADER_COLUMNS, "block", "fault")
        .union(assembled)
    )


def read_records(archives: DataFrame) -> DataFrame:
    """Read each distinct ``archive`` as :data:`RECORDS_SCHEMA` rows without reassembly, one file per task."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["archive"].to_pylist():
                yield from _batch_records(_iter_archive_records(path))

    paths = materialize(archives.select("archive").dropna().distinct())
    partitioned_paths = paths.repartitionByRange(max(paths.count(), 1), "archive")
    return partitioned_paths.mapInArrow(
        read_partition, from_arrow_schema(RECORDS_SCHEMA)
    )


def _iter_archive_records(path: str) -> Iterator[dict]:
    fs, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(
        fs.open_input_stream(fs_path, compression=None), SLICE_BYTES
    ) as raw:
        stream = (
            io.BufferedReader(gzip.GzipFile(fileobj=raw))
            if raw.peek(2)[:2] == b"\x1f\x8b"
            else raw
        )
        try:
            for fields, block in parse_records(stream):
                yield {
                    "archive": path,
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "content_type": fields.get("content-type"),
                    "page_id": _try_parse_int64(fields.get("page-id")),
                    "url": fields.get("warc-target-uri"),
                    "payload_digest": _sha1_to_hex(
                        fields.get("warc-payload-digest", "")
                    ),
                    "refers_to_id": fields.get("warc-refers-to"),
                    "origin_id": fields.get("warc-segment-origin-id"),
                    "segment_number": _try_parse_int64(
                        fields.get("warc-segment-number")
                    ),
                    "total_length": _try_parse_int64(
                        fields.get("warc-segment-total-length")
                    ),
                    "block": block,
                }
        except (FramingError, EOFError, gzip.BadGzipFile, zlib.error):
            yield {"archive": path, "fault": "broken_archive"}


def _try_parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def _sha1_to_hex(digest_header: str) -> str | None:
    match = re.fullmatch(
        r"(?ai)sha-?1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", digest_header
    )
    return match and (
        base64.b32decode(match[1], casefold=True).hex()
        if match[1]
        else match[2].lower()
    )


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record.get("block", b""))
        if batch_bytes >= SLICE_BYTES or len(batch) >= _RECORDS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(batch, RECORDS_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, RECORDS_SCHEMA)


def build_capture_index(records: DataFrame) -> DataFrame:
    """Return the payload size and SHA-1 for each response and revisit record from :func:`read_archives`.

    Both are computed from the bytes read. A revisit inherits them from the response it ``refers_to``, or gets nulls
    if that response is missing. Records with a ``fault`` are included; a digest mismatch is flagged ``wrong_digest``.
    """
    record_stats = materialize(
        records.selectExpr(
            "* EXCEPT (payload)",
            "bigint(length(payload)) AS size",
            "sha1(payload) AS digest",
        )
    )
    responses = record_stats.where("record_type = 'response'").groupBy(
        F.col("record_id").alias("refers_to_id")
    )
    originals = materialize(
        responses.agg(F.max(F.struct("size", "digest", "page_id")).alias("original"))
    )
    captures = record_stats.where(
        "record_type IN ('response', 'revisit') OR fault IS NOT NULL"
    )
    # Most records have a null join key. Exclude them from the join to avoid skewing them all into one task.
    resolved = lookup_join(
        captures.where("refers_to_id IS NOT NULL"), originals, ["refers_to_id"]
    )
    return resolved.unionByName(
        captures.where("refers_to_id IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "page_id",
        "coalesce(size, original.size) AS payload_bytes",
        "coalesce(digest, original.digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "coalesce(fault, if(payload_digest != coalesce(digest, original.digest), 'wrong_digest', NULL)) AS fault",
    )
