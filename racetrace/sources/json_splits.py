"""Parallel reads of files or strings that each contain a single, arbitrarily large JSON array.

An arbitrary byte offset may fall inside a string or a nested value, so a task cannot simply split at the next comma.
Each file is therefore read in two passes:

1. Each byte range is summarized for both possible initial states: outside a string and inside one. Prefix sums over
   the summaries then give each range's actual state, its initial nesting depth, and the number of preceding elements.
2. The file is split at each range's first top-level comma. Each chunk is wrapped in brackets to form a small array
   that Spark parses like any response. The file is well formed if and only if all chunks are, and none is empty.

A task holds one range or one element in memory, whichever is larger. This module is pickled by value for the workers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from racetrace.functions.expressions import let, alias_exprs
from racetrace.functions.json_values import parse_json_records
from racetrace.schemas import LONG, TEXT, build_schema
from racetrace.session import configure, get_shuffle_partitions
from racetrace.sources.json_files import infer_schema
from racetrace.storage.workspace import materialize
from racetrace.workers import register_pickle_by_value

register_pickle_by_value(__name__)

SPLIT_BYTES = 1 << 20
# Splitting a response body across tasks bounds the records per task, but costs several extra passes.
LONG_BODY_BYTES = 64 << 20
_BYTES_PER_TASK = 32 << 20

_QUOTE, _COMMA = b'",'
# Lookup tables by byte value: the change in nesting depth, and whether the byte is a structural character.
_DEPTH_DELTA = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
_IS_STRUCTURAL_BYTE = np.array([byte in b'[]{},"' for byte in range(256)])

# Only a range's minimum-depth commas can separate top-level elements. Depths are relative to the start of the range.
_SCAN_CASE_SCHEMA = build_schema(
    depth_change=LONG, comma_depth=LONG, commas=LONG, first_comma=LONG
)
_RANGE_SUMMARY_SCHEMA = build_schema(
    file=TEXT, start=LONG, quotes=LONG, cases=ArrayType(_SCAN_CASE_SCHEMA)
)


def read_large_json_arrays(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Return one row per array element, with its ``file``, its exact index in the file as ``src_seq``, and its fields.

    Missing and mistyped fields are null, as are all fields of a non-object element. If ``schema`` is omitted, it is
    inferred in an extra pass over all records. A non-empty file that is not a single well-formed array fails the job.
    The files must be uncompressed UTF-8, on a file system that Arrow supports.
    """
    chunks_df = split_array_files(spark, path, split_bytes)
    if schema is None:
        schema = infer_schema(chunks_df, "body", StructType())
    error_expr = (
        "raise_error(concat('not a JSON array: ', file, ' from byte ', first_byte))"
    )
    return (
        parse_chunks(chunks_df, schema)
        .selectExpr(
            "file",
            "first_index",
            f"posexplode(coalesce(records, {error_expr})) AS (index, record)",
        )
        .selectExpr("file", "first_index + index AS src_seq", "record.*")
    )


def parse_chunks(chunks_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each chunk into typed ``records``, null in at least one chunk if the input is not a well-formed array."""
    parsed_df = chunks_df.select(
        "*", *alias_exprs(records=parse_json_records("body", schema))
    )
    return parsed_df.withColumn(
        "records", F.expr("IF(size(records) > 0 OR is_whole, records, NULL)")
    )


def split_array_files(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Split each ``file`` into chunks, each an array ``body`` starting at ``first_index`` and ``first_byte``."""
    if split_bytes < 1:
        raise ValueError("a split holds at least one byte")
    listing_df = (
        configure(spark).read.format("binaryFile").load(path).where("length > 0")
    )
    files_df = listing_df.selectExpr(
        "regexp_replace(_metadata.file_path, '^s3a:', 's3:') AS file", "length"
    )
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        math.ceil(total_bytes / _BYTES_PER_TASK), spark.sparkContext.defaultParallelism
    )

    ranges_df = files_df.selectExpr(
        "*", f"explode(sequence(0L, length - 1, {split_bytes:d})) AS start"
    )
    ranges_df = ranges_df.selectExpr(
        "file", "start", f"least(start + {split_bytes:d}, length) AS end"
    )
    summaries_df = materialize(
        ranges_df.repartition(num_partitions, "file", "start").mapInArrow(
            _summarize_file_ranges, _RANGE_SUMMARY_SCHEMA
        ),
        "outlines",
    )
    boundaries_df = _compute_chunk_boundaries(summaries_df).repartition(
        num_partitions, "file", "first_byte"
    )
    return boundaries_df.mapInArrow(
        _pieces, f"{boundaries_df.schema.toDDL()}, body binary"
    ).selectExpr(
        "file",
        "first_byte",
        "first_index",
        "first_byte = 0 AND end_byte IS NULL AS is_whole",
        "string(body) AS body",
    )


def split_array_texts(texts_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Split the arrays in ``body`` like :func:`split_array_files`. Rows with the same ``file`` must be identical.

    The task that scans a body only splits it into byte ranges, so it is never shuffled or parsed as a whole.
    Null and empty bodies produce no chunks.
    """
    ranges_df = texts_df.where("body != ''").selectExpr(
        "file", f"inline({byte_ranges_sql('body', split_bytes)})"
    )
    deduplicated_df = ranges_df.repartition(
        get_shuffle_partitions(texts_df.sparkSession), "file", "start"
    ).dropDuplicates(["file", "start"])
    return chunks_from_ranges(materialize(deduplicated_df, "ranges"), split_bytes)


def byte_ranges_sql(body_expr: str, split_bytes: int) -> str:
    """Return SQL that splits non-empty JSON text into byte ranges with ``start``, total ``length`` and ``data``."""
    if split_bytes < 1:
        raise ValueError("a split holds at least one byte")
    # Rewrite escaped backslashes and quotes as Unicode escapes, so no range depends on the backslashes before it.
    normalized_expr = rf"""binary(replace(replace({body_expr}, r'\\', r'\' || 'u005c'), r'\"', r'\' || 'u0022'))"""
    range_expr = f"struct(start AS start, length(text) AS length, substr(text, int(start) + 1, {split_bytes}) AS data)"
    return let(
        "text",
        normalized_expr,
        f"transform(sequence(0L, length(text) - 1, {split_bytes:d}), start -> {range_expr})",
    )


def chunks_from_ranges(ranges_df: DataFrame, split_bytes: int) -> DataFrame:
    """Build chunks like :func:`split_array_files` from materialized, deduplicated :func:`byte_ranges_sql` rows."""
    min_partitions = get_shuffle_partitions(ranges_df.sparkSession)
    lengths_df = ranges_df.where("start = 0").select("file", "length")
    end_expr = "coalesce(end_byte, length)"
    starts_expr = f"sequence(first_byte - first_byte % {split_bytes}, greatest({end_expr} - 1, first_byte), {split_bytes})"
    boundaries_df = _compute_chunk_boundaries(
        ranges_df.mapInArrow(_summarize_stored_ranges, _RANGE_SUMMARY_SCHEMA)
    ).join(lengths_df, "file")
    chunk_ranges_df = boundaries_df.selectExpr(
        "*", f"explode({starts_expr}) AS start"
    ).hint("shuffle_hash")
    part_expr = f"string(substr(left(data, int({end_expr} - start)), int(greatest(first_byte - start, 0)) + 1))"
    concat_expr = "array_join(sort_array(collect_list(struct(start, part))).part, '')"
    return (
        # Left join: if the text ends in a comma, the final chunk may start past the last range and must not be dropped.
        chunk_ranges_df.join(ranges_df.drop("length"), ["file", "start"], "left")
        .select(
            "file",
            "first_byte",
            "first_index",
            "end_byte",
            "start",
            *alias_exprs(part=part_expr),
        )
        .repartition(
            max(min_partitions, ranges_df.count() * split_bytes // _BYTES_PER_TASK),
            "file",
            "first_byte",
        )
        .groupBy("file", "first_byte", "first_index", "end_byte")
        .agg(
            *alias_exprs(
                body=f"IF(first_byte = 0, '', '[') || {concat_expr} || IF(end_byte IS NULL, '', ']')"
            )
        )
        .selectExpr(
            "file",
            "first_byte",
            "first_index",
            "first_byte = 0 AND end_byte IS NULL AS is_whole",
            "body",
        )
    )


def _compute_chunk_boundaries(summaries_df: DataFrame) -> DataFrame:
    """Compute each chunk's ``first_byte``, ``first_index`` and ``end_byte`` (null for a file's last chunk)."""

    def sum_preceding(expr: str) -> str:
        window_spec = "PARTITION BY file ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"coalesce(sum({expr}) OVER ({window_spec}), 0)"

    chunk_start_exprs = "IF(start = 0, 0L, NULL), 0L, IF(separators > 0, actual.first_comma + 1, NULL), earlier + 1"
    return (
        summaries_df.select(
            "*", *alias_exprs(actual=f"cases[int({sum_preceding('quotes')} % 2)]")
        )
        .select("*", *alias_exprs(depth=sum_preceding("actual.depth_change")))
        .select(
            "*",
            *alias_exprs(
                separators="IF(depth + actual.comma_depth = 1, actual.commas, 0)"
            ),
        )
        .select("*", *alias_exprs(earlier=sum_preceding("separators")))
        .selectExpr(
            "file", f"stack(2, {chunk_start_exprs}) AS (first_byte, first_index)"
        )
        .where("first_byte IS NOT NULL")
        .select(
            "*",
            *alias_exprs(
                end_byte="lead(first_byte) OVER (PARTITION BY file ORDER BY first_byte) - 1"
            ),
        )
    )


def _summarize_file_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_RANGE_SUMMARY_SCHEMA)
    for row in (row for batch in batches for row in batch.to_pylist()):
        with _open_input_file(row["file"]) as file:
            summary = summarize_range(file, row["start"], row["end"])
        yield pa.RecordBatch.from_pylist(
            [{"file": row["file"], "start": row["start"], **summary}], schema
        )


def _summarize_stored_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def summarize_row(row: dict) -> dict:
        summary = summarize_range(pa.BufferReader(row["data"]), 0, len(row["data"]))
        for case in summary["cases"]:
            case["first_comma"] += row["start"]
        return {"file": row["file"], "start": row["start"], **summary}

    schema = to_arrow_schema(_RANGE_SUMMARY_SCHEMA)
    return (
        pa.RecordBatch.from_pylist(list(map(summarize_row, batch.to_pylist())), schema)
        for batch in batches
    )


def summarize_range(file: pa.NativeFile, start: int, end: int) -> dict:
    """Return a range's count of unescaped ``quotes`` and its scan ``cases``: starting outside, then inside a string."""
    data = file.read_at(end - start, start)
    if _count_preceding_backslashes(file, start) % 2:
        data = b" " + data[1:]
    byte_values = np.frombuffer(
        data.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8
    )
    offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE[byte_values])
    tokens = byte_values[offsets]
    quote_parity = np.cumsum(tokens == _QUOTE) % 2

    def scan_case(is_outside_string: np.ndarray) -> dict:
        depth_deltas = _DEPTH_DELTA[tokens] * is_outside_string
        comma_indices = np.flatnonzero(is_outside_string & (tokens == _COMMA))
        depths = np.cumsum(depth_deltas, dtype=np.int64)[comma_indices]
        min_depth_stats = (0, 0, 0)
        if len(comma_indices):
            min_depth_stats = (
                depths.min(),
                (depths == depths.min()).sum(),
                start + offsets[comma_indices[depths.argmin()]],
            )
        return dict(
            zip(
                _SCAN_CASE_SCHEMA.names,
                map(int, (depth_deltas.sum(), *min_depth_stats)),
                strict=True,
            )
        )

    return {
        "quotes": int((tokens == _QUOTE).sum()),
        "cases": [scan_case(quote_parity == 0), scan_case(quote_parity == 1)],
    }


def _count_preceding_backslashes(file: pa.NativeFile, position: int) -> int:
    count = 0
    while size := min(position - count, 4096):
        stripped_length = len(file.read_at(size, position - count - size).rstrip(b"\\"))
        count += size - stripped_length
        if stripped_length:
            break
    return count


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, boundary in enumerate(batch.to_pylist()):
            start = boundary["first_byte"]
            end = boundary["end_byte"]
            with _open_input_file(boundary["file"]) as file:
                data = file.read_at(
                    (file.size() if end is None else end) - start, start
                )
            body = (b"[" if start else b"") + data + (b"" if end is None else b"]")
            yield batch.slice(index, 1).append_column(
                "body", pa.array([body], pa.binary())
            )


def _open_input_file(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)
