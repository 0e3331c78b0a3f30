"""Pack web pages into WARC files (ISO 28500) and index their records.

A collection of WARC files is either a folder or a table with ``file_path`` and ``file_bytes``
columns. Files ending in ``.gz`` contain one gzip member per record.
"""

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.sources.stores import open_contents

TARGET_FILE_BYTES = 1 << 26

_GZIP_WBITS = 31
_GZIP_SIGNATURE = b"\x1f\x8b\x08"
_WARC_SIGNATURE = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 14
_BUFFER_BYTES = 1 << 22
_BATCH_ROWS = 10_000
_RECORD_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "readable": pa.bool_(),
        "digest": pa.string(),
    }
)


def pack_warc(
    pages: DataFrame, captured_at: datetime, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Build gzipped WARC files with one resource record per ``page_id``, ``url`` and ``html`` row.

    Pages are hash-partitioned by id and URL into files of about ``file_bytes`` of HTML each, and
    sorted by id. The output is deterministic. Null HTML becomes an empty block, a null URL becomes
    ``about:blank``, and line breaks are stripped from URLs. Duplicate rows are kept.
    """

    @F.arrow_udf("binary")
    def gzip_records(records: pa.Array) -> pa.Array:
        members = (
            zlib.compress(record.as_buffer(), 1, _GZIP_WBITS) for record in records
        )
        return pa.array(members, pa.binary())

    block = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.translate(F.coalesce("url", F.lit("about:blank")), "\r\n", "")
    page_hash = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), url))
    header = F.format_string(
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:%s>\r\nWARC-Date: %s\r\n"
        "WARC-Target-URI: %s\r\nContent-Type: text/html\r\nContent-Length: %d\r\n\r\n",
        F.regexp_replace(page_hash, "^(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-3$3-8$4-"),
        F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        url,
        F.length(block),
    )
    member = gzip_records(F.concat(header.cast("binary"), block, F.lit(_BLANK_LINE)))
    file_count = max(
        1, ceil((pages.agg(F.sum(F.length(block))).first()[0] or 0) / file_bytes)
    )
    path = F.format_string(
        "pages-%05d.warc.gz", F.pmod(F.xxhash64(page_hash), file_count)
    )
    return (
        pages.select(path.alias("file_path"), "page_id", member.alias("member"))
        .groupBy("file_path")
        .agg(
            F.expr(
                "listagg(member) WITHIN GROUP (ORDER BY page_id, md5(member)) AS file_bytes"
            )
        )
    )


def index_warc_records(files: DataFrame, folder: str | None = None) -> DataFrame:
    """Index records by ``file_path``, ``offset``, ``length``, ``record_id`` and SHA-256 ``digest``.

    Files of any size are streamed from the fully qualified ``folder`` if given, and otherwise read
    from the ``file_bytes`` column. Every byte belongs to one record: a corrupt range up to the next
    signature yields a record with ``readable`` false, as does an empty or null file. Rows with a
    null path are skipped.
    """

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (path, *record)
            for batch in batches
            for path, content in zip(
                batch["file_path"].to_pylist(), open_contents(batch, folder)
            )
            for record in _iter_records(content, path.endswith(".gz"))
        )
        for rows in batched(records, _BATCH_ROWS):
            yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)

    content_cols = (
        [] if folder else [F.coalesce("file_bytes", F.lit(b"")).alias("file_bytes")]
    )
    valid_files = files.where(F.isnotnull("file_path")).select(
        "file_path", *content_cols
    )
    return valid_files.mapInArrow(index_batches, from_arrow_schema(_RECORD_SCHEMA))


class _ReadBuffer:
    """Buffered file reader that serves many small reads from a few large ones."""

    def __init__(self, content: pa.NativeFile):
        self.size = content.size()
        self._content = content
        self._start = 0
        self._held = b""

    def read(self, start: int, length: int = _CHUNK_BYTES) -> bytes:
        end = min(start + length, self.size)
        if start < end and not self._start <= start <= end <= self._start + len(
            self._held
        ):
            self._start, self._held = start, self._content.read_at(_BUFFER_BYTES, start)
        return self._held[start - self._start : end - self._start]

    def find(self, signature: bytes, start: int) -> int:
        """Return the offset of the next ``signature``, or the file size if there is none."""
        for offset in range(start, self.size, _CHUNK_BYTES - len(signature)):
            if (index := self.read(offset).find(signature)) >= 0:
                return offset + index
        return self.size


def _iter_records(content: pa.NativeFile, is_gzipped: bool) -> Iterator[tuple]:
    scan_record, signature = (
        (_scan_gzip_member, _GZIP_SIGNATURE)
        if is_gzipped
        else (_scan_uncompressed_record, _WARC_SIGNATURE)
    )
    with content:
        window, start = _ReadBuffer(content), 0
        while True:
            record_end, head = scan_record(window, start)
            end = record_end or window.find(signature, start + 1)
            digest = hashlib.sha256()
            for offset in range(start, end, _CHUNK_BYTES):
                digest.update(window.read(offset, min(_CHUNK_BYTES, end - offset)))
            record_id = _extract_header_field(head, rb"WARC-Record-ID: *<?([!-=?-~]+)")
            yield start, end - start, record_id, record_end is not None, digest.hexdigest()
            if (start := end) == window.size:
                return


def _scan_gzip_member(window: _ReadBuffer, start: int) -> tuple[int | None, bytes]:
    """Return a gzip member's end offset and its first decompressed bytes.

    The offset is None if the member fails to decompress or fails its checksum.
    """
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    head = b""
    offset = start
    try:
        while not decompressor.eof and (chunk := window.read(offset)):
            decompressed = decompressor.decompress(chunk)
            head, offset = head or decompressed, offset + len(chunk)
    except zlib.error:
        return None, head
    return (offset - len(decompressor.unused_data) if decompressor.eof else None), head


def _scan_uncompressed_record(
    window: _ReadBuffer, start: int
) -> tuple[int | None, bytes]:
    """Return a record's end offset and its first bytes.

    The offset is None unless the header is valid and Content-Length points to the final blank line.
    """
    head = window.read(start)
    content_length = _extract_header_field(head, rb"Content-Length: *([0-9]{1,18})")
    if not (
        head.startswith(_WARC_SIGNATURE) and _BLANK_LINE in head and content_length
    ):
        return None, head
    block_end = start + head.index(_BLANK_LINE) + len(_BLANK_LINE) + int(content_length)
    is_terminated = window.read(block_end, len(_BLANK_LINE)) == _BLANK_LINE
    return (block_end + len(_BLANK_LINE) if is_terminated else None), head


def _extract_header_field(head: bytes, pattern: bytes) -> str | None:
    match = re.search(rb"\r\n" + pattern, head.partition(_BLANK_LINE)[0], re.IGNORECASE)
    return match and match[1].decode()
