"""Streaming jobs that ingest raw input into clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from racetrace import schemas
from racetrace.functions.expressions import alias_exprs
from racetrace.functions.timestamps import instant
from racetrace.operators.pruning import prune_by_keys
from racetrace.racing.log import filter_complete_records, with_instant
from racetrace.schemas import INSTANT, LONG, TEXT, build_schema
from racetrace.sources.long_answers import (
    LongCalls,
    get_responses_and_ranges,
    is_long_body,
)
from racetrace.sources.resources import POSITIONS
from racetrace.sources.responses import (
    IS_VALID_RESPONSE,
    REQUEST_KEY,
    filter_by_resource,
    decoded,
    get_latest_valid_responses,
    explode_records,
    with_outcome,
)
from racetrace.storage.versioned import VersionedTable
from racetrace.storage.workspace import cached, materialize
from racetrace.streaming.job import StreamJob


class ResponseIngest(StreamJob):
    """Parses raw responses into position records, upserting the latest valid response for each request.

    A response is stored as one row, so an empty response still supersedes older ones. A body larger than
    ``spark.racetrace.longBodyBytes`` is decoded across many tasks and stored in chunks, which are replaced together.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        response_schema = build_schema(
            base_url=TEXT,
            request=TEXT,
            response_id=LONG,
            first_index=LONG,
            records=ArrayType(POSITIONS.schema),
        )
        self.answers = VersionedTable(
            spark,
            f"{folder}/answers",
            response_schema,
            REQUEST_KEY,
            layout=["response_id"],
        )
        self.quarantine = VersionedTable(
            spark,
            f"{folder}/quarantine",
            build_schema(*schemas.RESPONSES, outcome=TEXT),
        )

    def read(self) -> DataFrame:
        """Return one row per record of each request's latest valid response."""
        return explode_records(self.answers.read(), *REQUEST_KEY, "response_id").select(
            *REQUEST_KEY,
            "src_seq",
            "response_id",
            "session_key",
            "driver_number",
            "position",
            *alias_exprs(datetime=instant("date")),
        )

    def _writer(self, responses: DataFrame) -> DataStreamWriter:
        # A long body cannot be validated until its chunks are decoded.
        is_valid = f"IF({is_long_body(self.spark)}, NULL, {IS_VALID_RESPONSE})"
        return self._per_batch(
            filter_by_resource(responses, POSITIONS).select(
                "*", *alias_exprs(is_good=is_valid)
            ),
            self._store,
        )

    def _store(self, batch_df: DataFrame, tag: str) -> None:
        with cached(batch_df) as responses:
            min_response_id, long_body_count = responses.selectExpr(
                "min(response_id)", "count_if(is_good IS NULL)"
            ).first()
            # Only a later response can supersede an incoming one, so skip files of earlier responses for all requests.
            existing = prune_by_keys(
                self.answers.read().where(col("response_id") >= min_response_id),
                responses,
                "base_url",
            )
            stored_ids = existing.where("coalesce(first_index, 0) = 0").selectExpr(
                *REQUEST_KEY, "response_id AS stored_id"
            )

            def filter_newer(df: DataFrame) -> DataFrame:
                joined = df.join(stored_ids, list(REQUEST_KEY), "left")
                return joined.where("stored_id IS NULL OR response_id > stored_id")

            rejected = with_outcome(
                decoded(responses.where("NOT is_good"), POSITIONS.schema)
            )
            if long_body_count:
                candidates = get_responses_and_ranges(
                    responses.where("is_good IS NOT FALSE"), POSITIONS.schema
                )
                long_calls = LongCalls(
                    materialize(candidates, "answers"), POSITIONS.schema
                )
                valid = materialize(long_calls.good, "good-calls")
                malformed = responses.where("is_good IS NULL").join(
                    valid, valid.columns, "left_anti"
                )
                malformed = malformed.withColumn("outcome", lit("not_array"))
                rejected = rejected.unionByName(malformed, allowMissingColumns=True)
                accepted = filter_newer(long_calls.answers())
            else:
                parsed = decoded(
                    filter_newer(
                        get_latest_valid_responses(responses.where("is_good"))
                    ),
                    POSITIONS.schema,
                )
                accepted = parsed.selectExpr("*", "0L AS first_index")
            self.quarantine.append(rejected, tag)
            self.answers.upsert(accepted, tag)


class PositionDedup(StreamJob):
    """Deduplicates records on (session, driver, instant, position) and quarantines incomplete ones.

    Both outputs are partitions of a single file sink, so each batch commits them atomically.
    """

    _FACT = ("session_key", "driver_number", "instant", "position")
    _STORED = build_schema(*schemas.POSITIONS, instant=INSTANT, part=TEXT)

    def read(self) -> DataFrame:
        """Return the deduplicated records written so far."""
        deduplicated = self._appended(self._STORED).where("part = 'clean'")
        return deduplicated.select(*self._FACT).withColumnRenamed("instant", "datetime")

    def quarantined(self) -> DataFrame:
        """Return the raw records that lack a driver, a position or a parseable date."""
        return (
            self._appended(self._STORED)
            .where("part = 'quarantine'")
            .select(*schemas.POSITIONS.names)
        )

    def _writer(self, positions: DataFrame) -> DataStreamWriter:
        deduplicated = (
            filter_complete_records(positions).select(*self._FACT).dropDuplicates()
        )
        incomplete = with_instant(positions).where(
            "driver_number IS NULL OR position IS NULL OR instant IS NULL"
        )
        combined = incomplete.selectExpr("*", "'quarantine' AS part").unionByName(
            deduplicated.selectExpr("*", "'clean' AS part"), allowMissingColumns=True
        )
        return self._appending(combined).partitionBy("part")
