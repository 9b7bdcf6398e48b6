"""Streaming reader and writer that convert between WARC 1.1 files and a chunked record table.

The table has one row per chunk of a record's payload, and at least one row per record:

- ``record_id`` and the 0-based ``chunk_no`` identify the row; ``is_last`` marks a record's last chunk.
- ``header`` and ``http_header`` are the record's WARC and HTTP header blocks, including the trailing blank line.
- ``data`` holds the chunk's bytes. ``end_offset`` and ``digest`` (base32 SHA-1) are cumulative: they cover the
  payload up to and including this chunk.

Neither the reader nor the writer buffers a whole record, so a payload may be larger than a task's memory.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from racetrace.llm.arrays import SLICE_BYTES, split_batches_by_bytes
from racetrace.session import get_shuffle_partitions
from racetrace.storage import folders

# Spark batches thousands of rows at a time; this size keeps a batch of full chunks within tens of megabytes.
CHUNK_BYTES = 16 << 10
ARCHIVE_BYTES = 256 << 20

_CHUNK_SCHEMA = """record_id string, chunk_no bigint, is_last boolean, header string, http_header binary, data binary,
             end_offset bigint, digest string"""
_MANIFEST_NAME = "manifest"
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_HEADER_FIELD_PATTERN = re.compile(r"^([\w-]+):[ \t]*([^\r\n]*)", re.MULTILINE)


class Chunk(NamedTuple):
    """A row of the chunked record table, limited to the columns needed to write an archive."""

    record_id: str
    chunk_no: int
    is_last: bool
    header: str
    http_header: bytes
    data: bytes


def write_archives(
    chunks: DataFrame,
    folder: str,
    in_order: bool = False,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write a chunked record table as ``.warc.gz`` files of about ``archive_bytes``, one gzip member per record.

    Set ``in_order`` to skip the shuffle when each record's chunks are already contiguous and sorted within one
    partition. A missing or duplicate chunk raises an error. Each task attempt writes to unique file names, and the
    manifest lists only files from committed attempts, so a retry after executor loss never duplicates a record.
    """
    uri = folders.to_arrow_uri(chunks.sparkSession, folder)
    chunks = chunks.select(*Chunk._fields)
    if not in_order:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        file_system.create_dir(path)
        chunk_iter = _iter_validated_chunks(batches)
        for first_chunk in chunk_iter:
            name = f"{uuid.uuid4().hex}.warc.gz"
            with file_system.open_output_stream(
                f"{path}/{name}", compression=None, buffer_size=SLICE_BYTES
            ) as file:
                record_count = _fill(
                    file, chain([first_chunk], chunk_iter), archive_bytes
                )
            yield pa.record_batch({"name": [name], "records": [record_count]})

    chunks.mapInArrow(write_partition, "name string, records bigint").write.parquet(
        f"{folder}/{_MANIFEST_NAME}"
    )


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the archives listed in a folder's manifest into a chunked record table.

    Without a manifest, all ``.warc`` and ``.warc.gz`` files are read. A truncated or malformed file raises an error.
    """
    if chunk_bytes < 1:
        raise ValueError("a chunk holds at least one byte")
    uri = folders.to_arrow_uri(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))
    if folders.exists(spark, f"{folder}/{_MANIFEST_NAME}"):
        file_names = spark.read.schema("name string").parquet(
            f"{folder}/{_MANIFEST_NAME}"
        )
    else:
        files_df = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.{warc,warc.gz}")
            .load(folder)
        )
        file_names = files_df.selectExpr("substring_index(path, '/', -1) AS name")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
            file_system, path = FileSystem.from_uri(f"{uri}/{quote(name)}")
            with file_system.open_input_stream(path, compression=None) as file:
                stream = (
                    gzip.GzipFile(fileobj=file)
                    if name.endswith(".gz")
                    else io.BufferedReader(file)
                )
                yield from _to_record_batches(
                    stream_chunks(stream, chunk_bytes), schema
                )

    return file_names.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, _CHUNK_SCHEMA
    )


def stream_chunks(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[Chunk, int, str]]:
    """Yield each chunk of an uncompressed WARC stream with the cumulative length and digest of its payload."""
    while header := _read_header_block(stream, _MAX_HEADER_BYTES).decode(
        errors="replace"
    ):
        fields = {
            name.lower(): value.rstrip()
            for name, value in _HEADER_FIELD_PATTERN.findall(header)
        }
        record_id = fields.get("warc-record-id")
        declared_length = fields.get("content-length", "")
        if not (header.startswith("WARC/") and record_id and declared_length.isdigit()):
            raise ValueError(f"not a WARC header: {header[:200]!r}")
        content_length = int(declared_length)
        is_http = fields.get("content-type", "").startswith("application/http")
        http_header = (
            _read_header_block(stream, min(content_length, _MAX_HEADER_BYTES))
            if is_http
            else b""
        )
        payload_bytes = content_length - len(http_header)
        bytes_read = 0
        digest = hashlib.sha1()
        for chunk_no in count():
            data = stream.read(
                read_size := min(chunk_bytes, payload_bytes - bytes_read)
            )
            bytes_read += read_size
            is_last = bytes_read == payload_bytes
            if (
                len(data) < read_size
                or is_last
                and stream.read(len(_RECORD_END)) != _RECORD_END
            ):
                raise ValueError(
                    f"record {record_id} does not have its declared length"
                )
            digest.update(data)
            chunk = Chunk(record_id, chunk_no, is_last, header, http_header, data)
            yield chunk, bytes_read, base64.b32encode(digest.digest()).decode()
            if is_last:
                break


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    block = bytearray()
    while line := stream.readline(max_bytes - len(block)):
        block += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(block)


def _to_record_batches(
    chunks: Iterator[tuple[Chunk, int, str]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for chunk, end_offset, digest in chunks:
        rows.append((*chunk, end_offset, digest))
        batch_bytes += len(chunk.header) + len(chunk.http_header) + len(chunk.data)
        if batch_bytes >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)


def _iter_validated_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """Yield a partition's chunks, raising if a record is incomplete or its chunks are out of order."""
    expected_key = None
    for batch in split_batches_by_bytes(batches, "data"):
        for chunk in map(Chunk, *(column.to_pylist() for column in batch.columns)):
            if (chunk.record_id, chunk.chunk_no) != (
                expected_key or (chunk.record_id, 0)
            ):
                raise ValueError(
                    f"chunk {chunk.chunk_no} of record {chunk.record_id} is out of sequence"
                )
            expected_key = (
                None if chunk.is_last else (chunk.record_id, chunk.chunk_no + 1)
            )
            yield chunk
    if expected_key:
        raise ValueError(f"record {expected_key[0]} lacks its last chunk")


def _fill(file: BinaryIO, chunks: Iterator[Chunk], archive_bytes: int) -> int:
    """Write records until the file reaches ``archive_bytes`` or the input is exhausted; return the record count."""
    record_count = bytes_written = 0
    for chunk in chunks:
        if chunk.chunk_no == 0:
            compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=16 + zlib.MAX_WBITS)
            bytes_written += file.write(
                compressor.compress(chunk.header.encode() + chunk.http_header)
            )
        bytes_written += file.write(compressor.compress(chunk.data))
        if chunk.is_last:
            bytes_written += file.write(
                compressor.compress(_RECORD_END) + compressor.flush()
            )
            record_count += 1
            if bytes_written >= archive_bytes:
                break
    return record_count
