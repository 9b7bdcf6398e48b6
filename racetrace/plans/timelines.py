"""Plans for session events and timelines. See :class:`racetrace.operators.timeline.Timeline` for the semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from racetrace.jobs.hot_sessions import LogSummary, load_sizing
from racetrace.operators.events import (
    count_events,
    explode_event_range,
    with_row_index,
    number_events,
    get_rows_at_event,
    get_starter_rows,
)
from racetrace.plans.logs import load_position_changes, load_timelines
from racetrace.racing import moves
from racetrace.racing.flat import LOCATION_LOG, ChosenSessions
from racetrace.racing.log import RACE, races, with_instant
from racetrace.sources.tables import Tables
from racetrace.storage.workspace import new_work_folder

_RECORD_COLUMNS = ("session_key", "src_seq", "driver_number", "position")


def event_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every position record with its parsed timestamp and its event number within the session."""
    tables = Tables(spark, data_dir)
    numbered_df = number_events(
        with_instant(tables.positions), sized_by=load_sizing(tables)
    )
    return numbered_df.selectExpr(*_RECORD_COLUMNS, "instant AS datetime", "event_no")


def summarised_event_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number events using the skewed sessions and split points from a single-pass summary of the log."""
    positions = Tables(spark, data_dir).positions
    summary = LogSummary(spark, new_work_folder(spark, "log-summary"))
    summary.add(positions)
    numbered_df = number_events(with_instant(positions), sized_by=summary.sizing())
    return numbered_df.selectExpr(*_RECORD_COLUMNS, "instant AS datetime", "event_no")


def race_timeline(
    spark: SparkSession, data_dir: str, session_name: str = RACE
) -> DataFrame:
    """Return the flat race rows for all locations, with ``lapno`` as the event number within each location."""
    selected_sessions = ChosenSessions.of(Tables(spark, data_dir), session_name)
    return number_events(
        selected_sessions.flat(), LOCATION_LOG, selected_sessions.sizing()
    ).selectExpr(
        "location",
        "session_name",
        "meeting_key",
        "session_key",
        "driver_number",
        "position",
        "date",
        "event_no AS lapno",
    )


def starting_lineup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's starting grid: all raw records of its first event."""
    return event_slice(spark, data_dir, event_no=1).drop("datetime")


def event_slice(spark: SparkSession, data_dir: str, event_no: int = 2) -> DataFrame:
    """The records that happened together at one event of every session."""
    tables = Tables(spark, data_dir)
    event_df = get_rows_at_event(
        with_instant(tables.positions), event_no, sized_by=load_sizing(tables)
    )
    return event_df.selectExpr(*_RECORD_COLUMNS, "instant AS datetime")


def driver_event_lookup(
    spark: SparkSession, data_dir: str, event_no: int = 2, driver_number: int = 7
) -> DataFrame:
    """Return one driver's records at the given event number in each session, without forward-filling."""
    return (
        event_slice(spark, data_dir, event_no)
        .where(col("driver_number") == driver_number)
        .drop("driver_number")
    )


def max_event_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's last event number."""
    return count_events(with_instant(Tables(spark, data_dir).positions))


def event_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each session's event numbers from 1 to the last, used as the chart's x-axis ticks."""
    return explode_event_range(max_event_no(spark, data_dir)).select(
        "session_key", "event_no"
    )


def roster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's starters in arrival order, last event number and count of drivers who joined later."""
    rosters = load_timelines(Tables(spark, data_dir)).rosters()
    return rosters.selectExpr(
        "session_key",
        "starters",
        "array_join(roster, ',') AS roster",
        "max_event_no",
        "latecomers AS late_drivers",
    )


def roster_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the numbered records to starters, preserving the event numbers assigned across all drivers."""
    tables = Tables(spark, data_dir)
    return get_starter_rows(
        with_instant(tables.positions), sized_by=load_sizing(tables)
    ).select(*_RECORD_COLUMNS, "event_no")


def ordered_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's lineup followed by its changes, indexed from 0 in event and arrival order."""
    tables = Tables(spark, data_dir)
    position_log = with_instant(tables.positions).select(*_RECORD_COLUMNS, "instant")
    return with_row_index(position_log, sized_by=load_sizing(tables)).selectExpr(
        "session_key",
        "row_index",
        "event_no",
        "IF(event_no = 1, 'lineup', 'change') AS kind",
        "src_seq",
        "driver_number",
        "position",
    )


def first_change_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one record per starter and event, with the number of candidate records."""
    return (
        load_timelines(Tables(spark, data_dir))
        .changes()
        .withColumnRenamed("arrival", "src_seq")
    )


def event_roster_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per starter and event, flagging reported cells and leaving gaps unfilled."""
    return load_timelines(Tables(spark, data_dir)).grid().drop("arrival", "candidates")


def grid_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per starter and event with its source record, if any, to trace the lineage of chart points."""
    grid = load_timelines(Tables(spark, data_dir)).grid()
    return grid.drop("reported").withColumnRenamed("arrival", "src_seq")


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every starter's position at every event of every session."""
    return load_timelines(Tables(spark, data_dir)).cells()


def position_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the log to validity intervals for point-in-time lookups of a driver's position."""
    return moves.compute_stints(load_position_changes(Tables(spark, data_dir)))


def standings_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's full running order at the end of every minute that contains a position change."""
    tables = Tables(spark, data_dir)
    standings = moves.compute_standings_by_period(
        load_position_changes(tables, races(tables.sessions)), seconds=60
    )
    return standings.withColumnRenamed("period_start", "minute_start")
