"""Track the history of each race's result as reloads revise it (SCD Type 2)."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType

from racetrace.functions.expressions import alias_exprs
from racetrace.functions.timestamps import from_utc_ntz, instant
from racetrace.operators.ordered import OrderedGroups
from racetrace.operators.pruning import prune_by_keys
from racetrace.operators.running import lead, last_non_null, lag, row_number
from racetrace.operators.skew import spread
from racetrace.racing.log import races
from racetrace.schemas import INSTANT, LONG, TEXT, build_schema
from racetrace.session import run_concurrently, configure
from racetrace.sources.resources import POSITIONS, SESSIONS
from racetrace.sources.responses import (
    filter_by_resource,
    decoded,
    explode_records,
    get_position_calls,
)
from racetrace.storage.versioned import VersionedTable
from racetrace.storage.workspace import materialize

_RACE_KEY_SCHEMA = build_schema(base_url=TEXT, session_key=LONG)
_FINISH_SCHEMA = build_schema(driver_number=LONG, finish_position=LONG)
_RESULT_SCHEMA = build_schema(
    *_RACE_KEY_SCHEMA,
    response_id=LONG,
    known_at=INSTANT,
    finishes=ArrayType(_FINISH_SCHEMA),
)

HISTORY_SCHEMA = build_schema(
    *_RACE_KEY_SCHEMA,
    driver_number=LONG,
    from_response=LONG,
    to_response=LONG,
    finish_position=LONG,
    valid_from=INSTANT,
    valid_to=INSTANT,
)


class ResultHistory:
    """A history ``table`` with one row per feed, race, driver and validity interval of a finish position.

    Each successful call for a race's positions is a full snapshot of its result, and an interval spans consecutive
    snapshots with the same finish. Each snapshot's small list of finishes is stored alongside the history, so calls
    can be applied in any order, even before their session is listed as a race, and no body is decoded twice.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(
            configure(spark),
            f"{folder}/history",
            HISTORY_SCHEMA,
            _RACE_KEY_SCHEMA.names,
        )
        self._results = VersionedTable(
            spark, f"{folder}/results", _RESULT_SCHEMA, layout=["session_key"]
        )
        self._races = VersionedTable(
            spark, f"{folder}/races", _RACE_KEY_SCHEMA, layout=["session_key"]
        )

    def apply(self, responses: DataFrame) -> None:
        """Merge a call log, rewriting only the races with new data. Calls that were already applied write nothing."""
        updates = {
            "results": self._new_results(responses),
            "races": self._new_races(responses),
        }
        new_results, new_races = run_concurrently(
            responses.sparkSession,
            [partial(materialize, updates[name], name) for name in updates],
        )
        changed_keys = new_results.select(*_RACE_KEY_SCHEMA.names).union(new_races)
        if changed_keys.isEmpty():
            return

        def union_with_stored(table: VersionedTable, new_rows: DataFrame) -> DataFrame:
            return prune_by_keys(table.read(), changed_keys, "session_key").unionByName(
                new_rows
            )

        affected_races = union_with_stored(self._races, new_races).join(
            changed_keys, _RACE_KEY_SCHEMA.names, "left_semi"
        )
        history = _build_history(
            union_with_stored(self._results, new_results).join(
                affected_races, _RACE_KEY_SCHEMA.names, "left_semi"
            )
        )
        # Write the history first, so that a retry after a failure still treats anything missing from it as new.
        self.table.replace_keys(affected_races, history)
        self._results.append(new_results)
        self._races.append(new_races)

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return each driver's ``finish_position`` as known at ``timestamp``, which must be timezone-aware."""
        if timestamp.utcoffset() is None:
            raise ValueError("the time needs a zone, such as +00:00")
        is_valid = (col("valid_from") <= timestamp) & (
            col("valid_to").isNull() | (col("valid_to") > timestamp)
        )
        # Validity intervals overlap only if a feed's clock went backwards; the later call then takes precedence.
        latest_finish = alias_exprs(
            finish_position="max_by(finish_position, from_response)"
        )
        return (
            self.table.read()
            .where(is_valid)
            .groupBy(*_RACE_KEY_SCHEMA.names, "driver_number")
            .agg(*latest_finish)
        )

    def _new_races(self, responses: DataFrame) -> DataFrame:
        listings = decoded(
            filter_by_resource(responses, SESSIONS),
            SESSIONS.only("session_key", "session_name").schema,
        )
        race_keys = (
            races(explode_records(listings, "base_url"))
            .select(*_RACE_KEY_SCHEMA.names)
            .dropna()
            .distinct()
        )
        return race_keys.join(self._races.read(), _RACE_KEY_SCHEMA.names, "left_anti")

    def _new_results(self, responses: DataFrame) -> DataFrame:
        calls = get_position_calls(responses).where("status = 200")
        if self._results.is_ready():
            stored_results = prune_by_keys(self._results.read(), calls, "session_key")
            calls = calls.join(
                stored_results, [*_RACE_KEY_SCHEMA.names, "response_id"], "left_anti"
            )
        call_columns = [*_RACE_KEY_SCHEMA.names, "response_id", "known_at"]
        timestamped_calls = spread(calls, "response_id").select(
            "*", *alias_exprs(known_at=from_utc_ntz("fetched_at"))
        )
        records = decoded(
            timestamped_calls,
            POSITIONS.only("driver_number", "position", "date").schema,
        )
        # Append a null element so that successful calls with no records survive the explode. Null arrays stay null.
        records = explode_records(
            records.withColumn("records", expr("records || array(NULL)")), *call_columns
        )
        finisher_expr = "IF(position IS NULL OR instant IS NULL, NULL, driver_number)"
        finishes_expr = "collect_list(struct(driver_number, finish_position)) FILTER (WHERE driver_number IS NOT NULL)"
        return (
            records.select("*", *alias_exprs(instant=instant("date")))
            .groupBy(*call_columns, *alias_exprs(driver_number=finisher_expr))
            .agg(
                *alias_exprs(
                    finish_position="max_by(position, struct(instant, ~src_seq))"
                )
            )
            .groupBy(*call_columns)
            .agg(*alias_exprs(finishes=finishes_expr))
        )


def _build_history(results: DataFrame) -> DataFrame:
    is_unchanged = (
        "before.result_no = result_no - 1 AND before.finish_position = finish_position"
    )
    return (
        OrderedGroups.of(results, _RACE_KEY_SCHEMA.names, ["response_id"])
        .over(result_no=row_number(), next=lead("struct(response_id, known_at)"))
        .transform(lambda df: df.selectExpr("*", "inline(finishes)").drop("finishes"))
        .over("driver_number", before=lag("struct(result_no, finish_position)"))
        .over(
            "driver_number",
            from_response=last_non_null(f"IF({is_unchanged}, NULL, response_id)"),
        )
        .aggregate(
            *_FINISH_SCHEMA.names,
            "from_response",
            valid_from="min_by(known_at, response_id)",
            to_response="max_by(next.response_id, response_id)",
            valid_to="max_by(next.known_at, response_id)",
        )
        .rows()
    )
