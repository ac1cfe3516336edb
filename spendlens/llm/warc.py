"""Read and write WARC 1.1 archives (ISO 28500), one row per record.

See ``captures`` for combining the records of a transaction.
"""

import gzip
import re
import zlib
from collections.abc import Iterable, Iterator
from io import BufferedReader, RawIOBase
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    raise_error,
    regexp_replace,
    replace,
    sha1,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spendlens.scaling.joins import skew_join
from spendlens.sources.files import HadoopFileSystem
from spendlens.sources.scratch import materialize

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRLF = "\r\n"

# Maps record columns to WARC header field names.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}

_BATCH_BYTES = 4 << 20
_COMPRESSION_LEVEL = 3
_BLANK_LINE = (2 * CRLF).encode()
_CONTENT_LENGTH = re.compile(r"\nContent-Length:[ \t]*0*([0-9]{1,9})\s", re.IGNORECASE)
_HEADER_CONTINUATION = re.compile(r"\n[ \t]+")
_HTTP_HEADER_END = re.compile(rb"\n\r?\n")
_FIELD_NAMES = [name.lower() for name in FIELDS.values()]
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "position": pa.int64(),
        **dict.fromkeys(FIELDS, pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "header": pa.string(),
        "http_header": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def record_id(role: str, key: Column) -> Column:
    """Build a deterministic, name-based UUID URN from a record's role and key."""
    digest = sha1(concat_ws(" ", lit(role), key.cast("string")))
    return regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def build_response_records(
    pages: DataFrame, date: str, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Build a WARC record, captured at ``date``, for each row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the highest page id becomes the response and the others become revisits that refer
    to it. A page with a null id is always a response. The record id is derived from all three
    columns, so only identical rows share one. A null URL is written as ``about:blank``.
    ``page_id`` is passed through but is not a WARC field.
    """
    payload = coalesce("html", lit("")).cast("binary")
    record_key = to_json(struct("page_id", "url", "digest"))
    hashed_pages = (
        pages.select("page_id", "url", payload.alias("payload"))
        .withColumn("digest", sha1("payload"))
        .withColumn("record_id", record_id("response", record_key))
    )
    duplicate_digests = materialize(
        hashed_pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "record_id")).alias("original"),
            count("*").alias("rows"),
        )
        .filter(col("rows") > 1)
    )
    is_revisit = coalesce(col("page_id") < col("original.page_id"), lit(False))
    http_header = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        length("payload"),
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    return skew_join(hashed_pages, duplicate_digests, "digest", "left").select(
        "page_id",
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        lit(date).alias("date"),
        coalesce("url", lit("about:blank")).alias("target_uri"),
        when(is_revisit, col("original.record_id")).alias("refers_to"),
        when(is_revisit, REVISIT_PROFILE).alias("profile"),
        concat(lit("sha1:"), "digest").alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(http_header.cast("binary"), body).alias("block"),
    )


def write_archives(
    records: DataFrame, output_dir: str, records_per_file: int = 10_000
) -> None:
    """Write records to ``.warc.gz`` files in a new directory, one gzip member per record.

    ``records`` has a binary ``block`` (null is written as empty), any of the columns in ``FIELDS``,
    and an optional ``concurrent_to`` array. Null fields are omitted, and line breaks in fields are
    percent-encoded. Files are committed by Spark's built-in writer, so task retries leave no
    duplicates on any file system.
    """

    def format_field(name: str, value: Column) -> Column:
        escaped = replace(replace(value, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
        return concat(lit(f"{name}: "), escaped)

    def compress(frames: pa.Array) -> pa.Array:
        codec = pa.Codec("gzip", _COMPRESSION_LEVEL)
        return pa.array(
            [
                _compress_truncated_member(data, codec)
                for data in _to_python_values(frames)
            ],
            pa.binary(),
        )

    block = coalesce("block", lit(b""))
    header_lines = [
        format_field(name, col(column))
        for column, name in FIELDS.items()
        if column in records.columns
    ]
    if "concurrent_to" in records.columns:
        header_lines.append(
            transform(
                "concurrent_to",
                lambda other_id: format_field("WARC-Concurrent-To", other_id),
            )
        )
    length_line = format_field("Content-Length", length(block).cast("string"))
    header = concat_ws(CRLF, lit(VERSION), *header_lines, length_line, lit(CRLF))
    frame = concat(header.cast("binary"), block, lit(_BLANK_LINE))
    gzip_members = records.select(arrow_udf(compress, "binary")(frame).cast("string"))
    gzip_members.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    HadoopFileSystem(records.sparkSession, output_dir).change_suffixes(
        output_dir, ".txt", ".warc.gz"
    )


def read_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read records from plain or gzipped archives of up to 2 GB each. Tasks load whole files.

    Each row has ``file``, ``position``, the columns in ``FIELDS``, ``concurrent_to`` and the raw
    ``header``. HTTP blocks are split into ``http_header`` and an undecoded ``payload``; other
    blocks go entirely into ``payload``. Corrupt input produces a row with an ``error``, and parsing
    resumes at the next record unless the gzip stream itself is corrupt.
    """
    return _parse_records(
        spark.read.format("binaryFile").load(paths).select("path", "content")
    )


def stream_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Like ``read_records``, but stream ``.gz`` archives of any size a few records at a time.

    Spark handles decompression, so a corrupt gzip stream fails the job. So does any other file
    extension, because Spark could split such a file across tasks. ``read_records`` handles both.
    """
    path = col("_metadata.file_path")
    validated_path = when(path.endswith(".gz"), path).otherwise(
        raise_error(concat(lit("Not a .gz archive: "), path))
    )
    chunks = spark.read.text(paths, lineSep=_BLANK_LINE.decode())
    return _parse_records(chunks.select(validated_path, col("value").cast("binary")))


def _parse_records(chunks: DataFrame) -> DataFrame:
    """Parse records from (path, bytes) rows holding whole files or chunks split on blank lines."""

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        input_rows = chain.from_iterable(
            zip(*map(_to_python_values, batch.columns)) for batch in batches
        )
        for path, file_rows in groupby(input_rows, itemgetter(0)):
            for position, (header, block, error) in enumerate(
                _iter_frames(map(itemgetter(1), file_rows))
            ):
                rows.append(
                    (path, position, *_parse_record_fields(header, block), error)
                )
                buffered_bytes += len(path) + len(header) + len(block)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)

    return chunks.toDF("path", "content").mapInArrow(
        parse_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _parse_record_fields(header: str, block: bytes) -> tuple:
    """Parse the columns from ``FIELDS`` through ``payload``. Repeated fields use the first value."""
    fields, concurrent_to, http_header = {}, [], None
    for line in _HEADER_CONTINUATION.sub(" ", header.replace(CRLF, "\n")).split("\n"):
        name, _, value = line.partition(":")
        if (name := name.lower()) == "warc-concurrent-to":
            concurrent_to.append(value.strip(" \t"))
        elif name not in fields:
            fields[name] = value.strip(" \t")
    if fields.get("content-type", "").lower().startswith("application/http"):
        end = match.end() if (match := _HTTP_HEADER_END.search(block)) else len(block)
        http_header = block[:end].decode("latin-1")
        block = block[end:]
    return *map(fields.get, _FIELD_NAMES), concurrent_to, header, http_header, block


def _to_python_values(column: pa.Array) -> Iterable:
    """Convert an Arrow column to Python objects in bulk rather than element by element."""
    return column.to_numpy(zero_copy_only=False)


def _compress_truncated_member(frame: bytes, codec: pa.Codec) -> bytes:
    """Gzip a frame and drop the trailing zero byte, which the text writer restores as ``lineSep``.

    That is the most significant byte of the uncompressed size. It is nonzero for frames of 16 MiB
    or more, so an empty gzip member is appended in that case.
    """
    member = codec.compress(frame, asbytes=True)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


class _ChunkStream(RawIOBase):
    """A readable stream that joins byte chunks with blank lines."""

    def __init__(self, chunks: Iterable[bytes]):
        parts = chain.from_iterable((_BLANK_LINE, chunk) for chunk in chunks)
        self._parts = filter(None, islice(parts, 1, None))
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        part = self._unread or memoryview(next(self._parts, b""))
        size = min(len(part), len(buffer))
        buffer[:size], self._unread = part[:size], part[size:]
        return size


def _iter_frames(chunks: Iterable[bytes]) -> Iterator[tuple[str, bytes, str | None]]:
    """Yield ``(header, block, error)`` for each record in a file."""
    stream = BufferedReader(_ChunkStream(chunks), 1 << 16)
    is_compressed = stream.peek().startswith(b"\x1f\x8b")
    try:
        yield from _stream_frames(gzip.open(stream) if is_compressed else stream)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield "", b"", f"broken compression: {error}"


def _stream_frames(stream: BinaryIO) -> Iterator[tuple[str, bytes, str | None]]:
    is_resyncing = False
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip() and not is_resyncing:
                is_resyncing = True
                yield "", b"", "bytes outside a record"
            continue
        header_lines = [line]
        while (line := stream.readline()).strip():
            header_lines.append(line)
        header = b"".join(header_lines).decode(errors="replace")
        length_match = _CONTENT_LENGTH.search(header)
        is_resyncing = not length_match
        if is_resyncing:
            yield header, b"", "no content length"
        else:
            block = stream.read(int(length_match[1]))
            yield header, block, (
                "cut short" if len(block) < int(length_match[1]) else None
            )
