"""Write valid and rejected rows to separate partitions, so that every input row is accounted for."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from racetrace.functions.expressions import alias_exprs
from racetrace.functions.json_values import parse_json_records
from racetrace.operators.skew import spread
from racetrace.racing.quality import position_verdicts
from racetrace.sources.json_splits import (
    LONG_BODY_BYTES,
    SPLIT_BYTES,
    parse_chunks,
    split_array_texts,
)
from racetrace.sources.resources import Resource
from racetrace.sources.responses import filter_by_resource, with_outcome
from racetrace.storage import folders
from racetrace.storage.versioned import VersionStore
from racetrace.storage.workspace import materialize


@dataclass(frozen=True)
class ValidationResult:
    """The persisted output of a validation; ``clean`` and ``quarantine`` each read only their own partition."""

    rows: DataFrame

    @property
    def clean(self) -> DataFrame:
        """The rows that passed validation."""
        return self.rows.where("part = 'clean'").drop("part")

    @property
    def quarantine(self) -> DataFrame:
        """The rows that failed validation, with their raw values and the rejection reason."""
        return self.rows.where("part = 'quarantine'").drop("part")


def validate_positions(
    positions: DataFrame, sessions: DataFrame, target: str
) -> ValidationResult:
    """Store each distinct position record as clean or quarantined, with its ``verdict`` and ``copies``."""
    classified = position_verdicts(positions, sessions).select(
        "*", *alias_exprs(part=_partition_label("verdict = 'ok'"))
    )
    with VersionStore(classified.sparkSession, target).writing() as folder:
        classified.write.parquet(folder, partitionBy="part")
    return ValidationResult(
        classified.sparkSession.read.schema(classified.schema).parquet(folder)
    )


def validate_responses(
    responses: DataFrame,
    resource: Resource,
    target: str,
    split_bytes: int = SPLIT_BYTES,
    long_bytes: int = LONG_BODY_BYTES,
) -> ValidationResult:
    """Store a resource's valid calls as typed ``records``, and quarantine the rest with their ``body`` and ``outcome``.

    The log is scanned once. Bodies larger than ``long_bytes`` are staged during that pass, then decoded in parallel
    chunks. A valid one yields a row per chunk of ``split_bytes``, with the offset of the chunk's first record in
    ``first_index``. A malformed one is rejected in full.
    """
    spark = responses.sparkSession
    calls = spread(filter_by_resource(responses, resource), "response_id")
    is_long_body = (
        f"status = 200 AND octet_length(body) > {max(long_bytes, split_bytes):d}"
    )
    records_expr = f"CASE WHEN {is_long_body} THEN NULL WHEN status = 200 THEN {parse_json_records('body', resource.schema)} END"
    partition_expr = _partition_label("records IS NOT NULL")
    first_pass = calls.select("*", *alias_exprs(first_index="0L", records=records_expr))
    classified = _classify_calls(
        first_pass, f"IF({is_long_body}, 'long', {partition_expr})"
    )
    with VersionStore(spark, target).writing() as folder:
        classified.write.parquet(folder, partitionBy="part")
        if folders.exists(spark, f"{folder}/part=long"):
            long_calls = spark.read.parquet(f"{folder}/part=long").drop(
                "outcome", "first_index", "records"
            )
            chunks = _classify_calls(
                _decode_in_chunks(long_calls, resource.schema, split_bytes),
                partition_expr,
            )
            chunks.write.parquet(folder, mode="append", partitionBy="part")
    return ValidationResult(
        spark.read.schema(classified.schema).parquet(folder).where("part != 'long'")
    )


def _decode_in_chunks(
    calls: DataFrame, schema: StructType, split_bytes: int
) -> DataFrame:
    """Decode the call bodies in chunks.

    A valid call yields one row per chunk, with ``first_index`` and ``records``. Any other call yields a single row
    with its ``body``.
    """
    # Key by content hash so that identical bodies, such as those of a repeated call, are decoded only once.
    calls = calls.select("*", *alias_exprs(file="sha2(body, 256)"))
    chunks = parse_chunks(split_array_texts(calls, split_bytes), schema)
    chunks = materialize(chunks.select("file", "first_index", "records"), "pieces")
    malformed_files = chunks.where("records IS NULL").select("file").distinct()
    valid_calls = materialize(
        calls.drop("body").join(malformed_files, "file", "left_anti"), "good-calls"
    )
    return chunks.join(valid_calls, "file").unionByName(
        calls.join(valid_calls, "file", "left_anti"), allowMissingColumns=True
    )


def _classify_calls(decoded_calls: DataFrame, partition_expr: str) -> DataFrame:
    columns = (
        "response_id",
        "base_url",
        "request",
        "status",
        "outcome",
        "first_index",
        "records",
    )
    return with_outcome(decoded_calls).select(
        *columns,
        *alias_exprs(body="IF(records IS NULL, body, NULL)", part=partition_expr),
    )


def _partition_label(is_clean: str) -> str:
    """Build the SQL expression that routes rows to ``part=clean`` or ``part=quarantine``, so one pass writes both."""
    return f"IF({is_clean}, 'clean', 'quarantine')"
