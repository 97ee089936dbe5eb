"""Write web pages to WARC archives and read them back, tolerating corruption.

Each archive is streamed by a single task, so only a few records are in memory at a time. Folders
can be on any file system supported by both Hadoop and PyArrow.
"""

from __future__ import annotations

import base64
import hashlib
import io
import logging
import re
import string
import zlib
from collections.abc import Iterator, Sequence
from contextlib import suppress
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_extract, sha1

from hangarcast.llm.tasks import Columns, map_batches, settle
from hangarcast.operators.hot_keys import skew_aware_join
from hangarcast.runtime import hadoop_path, write_table

MIN_REVISIT_BYTES = 1000
# A record or gzip member whose declared or decompressed size exceeds this is treated as corrupt.
MAX_RECORD_BYTES = 1 << 30
COMPRESSION_LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GAP = "gap"
ENTRY_COLUMNS = {
    "archive": "string",
    "offset": "long",
    "length": "long",
    "record_type": "string",
    "record_id": "string",
    "refers_to": "string",
    "url": "string",
    "date": "string",
    "payload": "binary",
    "payload_bytes": "long",
    "payload_digest": "string",
    "fault": "string",
}

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(r"([\w-]+):[ \t]*(.*)")
_HTTP_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})\s*$")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_CHUNK_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 20
_BATCH_BYTES = 1 << 21

log = logging.getLogger(__name__)


class DamagedRecord(ValueError):
    """Raised when record validation fails. ``intact`` holds any records that were recovered."""

    def __init__(self, fault: str, intact: Sequence[dict] = ()):
        super().__init__(fault)
        self.intact = intact


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``; return an archive manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id``
    is stored as a response record and the rest as revisit records. Null html becomes an empty
    payload and a null url becomes ``about:blank``. Duplicate rows are all written, and a row with
    a null id is never a revisit target. Empty input produces no archives. The folder must be new
    or empty. An archive is renamed into place only once complete, so a retried task replaces the
    whole file.
    """
    file_system, path = hadoop_path(pages.sparkSession, folder)
    if file_system.exists(path) and len(file_system.listStatus(path)):
        raise FileExistsError(f"{folder} is not empty")
    file_system.mkdirs(path)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("binary"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    revisit_targets = settle(
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, file_system.makeQualified(path).toUri().toASCIIString(), date
    )
    records = skew_aware_join(hashed_pages, revisit_targets, ["digest"], "left")
    return settle(
        map_batches(
            records, write_partition, "archive string, records long, bytes long"
        )
    )


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return one row of ``ENTRY_COLUMNS`` per record, plain or gzipped, and per corrupt byte range.

    A valid record decompresses, has the required fields, and matches its content length and block
    digest. After a validation failure the reader scans for the next valid gzip member or version
    line. The skipped range is logged and emitted as a row of type ``gap`` with the first error in
    ``fault``, so the output accounts for every byte. A revisit record has no ``payload``, only the
    size and hex digest of the referenced payload. Empty files and folders produce no rows.

    A gzip member with multiple records is scanned internally in the same way, and all its rows
    carry the member's ``offset`` and ``length``. A truncated or corrupt member is reported as a
    gap, but still yields any records that decompress and are verified by a block digest.
    """
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}"
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in ENTRY_COLUMNS.items()
    )
    read_partition = partial(_read_archives, max_record_bytes)
    return map_batches(files.select("_metadata.file_path"), read_partition, schema)


def salvage_archives(
    spark: SparkSession, folder: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Read the archives once into a new Parquet table; return its records and quarantined gaps."""
    entries = write_table(read_archives(spark, folder), output)
    is_gap = col("fault").isNotNull()
    gaps = entries.filter(is_gap).select("archive", "offset", "length", "fault")
    return entries.filter(~is_gap).drop("fault"), gaps


def parse_page_id(record_id_col: str) -> Column:
    """Extract the page id from a record id written by ``write_archives``, or null if it has none."""
    return regexp_extract(record_id_col, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    if (first_batch := next(batches, None)) is None:
        return
    task_context, (file_system, path) = TaskContext.get(), _resolve_filesystem(folder)
    file_name = f"part-{task_context.partitionId():05d}.warc.gz"
    temp_path = f"{path}/.{file_name}.{task_context.taskAttemptId()}"
    record_count = 0
    bytes_written = 0
    with file_system.open_output_stream(temp_path, None, _BATCH_BYTES) as archive:
        for batch in chain([first_batch], batches):
            record_count += len(batch)
            bytes_written += archive.write(
                b"".join(_build_gzip_member(date, **page) for page in batch.to_pylist())
            )
    file_system.move(temp_path, f"{path}/{file_name}")
    yield {
        "archive": [f"{folder}/{file_name}"],
        "records": [record_count],
        "bytes": [bytes_written],
    }


def _build_gzip_member(
    date: str,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    """Serialize a page as a WARC record in its own gzip member."""
    is_revisit = original is not None and original != page_id
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    block = http_header % len(payload) + _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", string.punctuation),
        "WARC-Payload-Digest": _format_sha1_digest(bytes.fromhex(digest)),
        "WARC-Block-Digest": _format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{original}:{digest}>"
        fields["WARC-Profile"] = REVISIT_PROFILE
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = header.encode() + _BLANK_LINE + block + _BLANK_LINE
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=zlib.MAX_WBITS | 16)
    return compressor.compress(record) + compressor.flush()


def _read_archives(limit: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for archive_uri in chain.from_iterable(batch[0].to_pylist() for batch in batches):
        file_system, path = _resolve_filesystem(archive_uri)
        with file_system.open_input_file(path) as file:
            buffer, buffered_bytes = [], 0
            for entry in _iter_entries(
                io.BufferedReader(file, _BATCH_BYTES), file.size(), limit
            ):
                if "fault" in entry:
                    log.warning("Quarantined a gap in %s: %s", archive_uri, entry)
                buffer.append({"archive": archive_uri, **entry})
                buffered_bytes += (
                    len(entry.get("payload") or b"") + len(ENTRY_COLUMNS) * 32
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield {
                        name: [row.get(name) for row in buffer]
                        for name in ENTRY_COLUMNS
                    }
                    buffer, buffered_bytes = [], 0
            yield {name: [row.get(name) for row in buffer] for name in ENTRY_COLUMNS}


def _iter_entries(
    stream: BinaryIO, size: int, limit: int, inflated: bool = False
) -> Iterator[dict]:
    """Yield the records and gaps of an archive, or of a decompressed gzip member if ``inflated``."""
    offset, gap, recovered_ids = 0, None, set()
    while offset < size:
        stream.seek(offset)
        is_gzipped = not inflated and stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        stream.seek(offset)
        try:
            records = (
                _read_member(stream, limit)
                if is_gzipped
                else [_read_record(stream, size, limit)]
            )
        except DamagedRecord as error:
            gap = gap or {"record_type": GAP, "offset": offset, "fault": str(error)}
            recovered_ids.update(record["record_id"] for record in error.intact)
            yield from _with_byte_range(error.intact, offset, stream.tell())
            offset = _find_next_record_offset(stream, offset + 1, size)
            continue
        # Skip recovered records, which the scan finds again if their member stored them uncompressed.
        if not is_gzipped and records[0]["record_id"] in recovered_ids:
            offset = stream.tell()
            continue
        if gap:
            yield {**gap, "length": offset - gap["offset"]}
        end = stream.tell()
        yield from _with_byte_range(records, offset, end)
        offset, gap, recovered_ids = end, None, set()
    if gap:
        yield {**gap, "length": size - gap["offset"]}


def _with_byte_range(entries: Sequence[dict], offset: int, end: int) -> Iterator[dict]:
    return ({**entry, "offset": offset, "length": end - offset} for entry in entries)


def _find_next_record_offset(stream: BinaryIO, offset: int, size: int) -> int:
    for chunk_start in range(offset, size, _CHUNK_BYTES):
        stream.seek(chunk_start)
        if match := _RECORD_START.search(
            stream.read(_CHUNK_BYTES + len(b"WARC/1.1\r\n"))
        ):
            return chunk_start + match.start()
    return size


def _read_member(stream: BinaryIO, limit: int) -> list[dict]:
    fault = _inflate(stream, buffer := io.BytesIO(), limit)
    entries = list(_iter_entries(buffer, buffer.tell(), limit, inflated=True))
    if fault:
        # In a single-record member the corruption must belong to that record, so don't recover it.
        has_multiple_records = _VERSION_LINE.search(buffer.getvalue(), 1)
        raise DamagedRecord(
            fault,
            [
                entry
                for entry in entries
                if has_multiple_records and entry.get("vouched")
            ],
        )
    if all("fault" in entry for entry in entries):
        raise DamagedRecord(entries[0]["fault"] if entries else "no version line")
    return entries


def _inflate(stream: BinaryIO, buffer: BinaryIO, limit: int) -> str | None:
    """Decompress as much of one gzip member as possible; return the failure reason, if any."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    while not decompressor.eof:
        if not (chunk := stream.read(_CHUNK_BYTES)):
            return "truncated gzip member"
        snapshot = decompressor.copy()
        try:
            buffer.write(decompressor.decompress(chunk))
        except zlib.error:
            # A failed call returns no output, so replay the chunk byte by byte up to the error.
            with suppress(zlib.error):
                buffer.writelines(snapshot.decompress(bytes([byte])) for byte in chunk)
            return "corrupt gzip member"
        if buffer.tell() > limit:
            return "oversized gzip member"
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return None


def _read_record(stream: BinaryIO, size: int, limit: int) -> dict:
    fields = _read_fields(stream)
    content_length = fields["content-length"]
    max_length = min(limit, size - stream.tell() - len(_BLANK_LINE))
    if (
        not re.fullmatch("[0-9]{1,18}", content_length)
        or int(content_length) > max_length
    ):
        raise DamagedRecord("impossible content length")
    block = stream.read(int(content_length))
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise DamagedRecord("wrong content length")
    block_digest = _parse_sha1_field(fields, "warc-block-digest")
    if block_digest not in (None, hashlib.sha1(block).hexdigest()):
        raise DamagedRecord("wrong block digest")

    is_http = fields.get("content-type", "").startswith("application/http")
    http_header, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    if fields["warc-type"] == "revisit":
        payload = None
        length = _HTTP_LENGTH.search(http_header)
        length = length and int(length[1])
        digest = _parse_sha1_field(fields, "warc-payload-digest")
    else:
        length = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "payload": payload,
        "payload_bytes": length,
        "payload_digest": digest,
        "vouched": block_digest is not None,
    }


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    if not _VERSION_LINE.fullmatch(stream.readline(_CHUNK_BYTES)):
        raise DamagedRecord("no version line")
    fields = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace").rstrip()
        # A truncated header is followed directly by the next record's version line.
        overlaps_next_record = (
            _VERSION_LINE.search(line) and "-uri:" not in text.lower()
        )
        if overlaps_next_record or not line.endswith(b"\r\n"):
            raise DamagedRecord("truncated header")
        if name and line[:1] in b" \t":
            fields[name] += f" {text.lstrip()}"
            continue
        field_match = _FIELD.fullmatch(text)
        name = field_match and field_match[1].lower()
        if not name or (name in fields and name in _REQUIRED_FIELDS):
            raise DamagedRecord("malformed header")
        fields[name] = field_match[2]
    if not _REQUIRED_FIELDS <= fields.keys():
        raise DamagedRecord("missing header field")
    return fields


def _format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _parse_sha1_field(fields: dict[str, str], name: str) -> str | None:
    """Return a field's Base32 or Base16 SHA-1 digest as hex, or None if it has no SHA-1 digest."""
    algorithm, _, value = fields.get(name, "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    try:
        return (
            base64.b32decode(value.upper())
            if len(value) == 32
            else bytes.fromhex(value)
        ).hex()
    except ValueError as error:
        raise DamagedRecord("malformed digest") from error


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
