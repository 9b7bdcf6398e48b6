"""Pipeline stages from stored tables to charts. Each writes to a new work folder and is read back from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from racetrace.functions.expressions import literal, alias_exprs
from racetrace.jobs import stages
from racetrace.jobs.season import run_season
from racetrace.plans.defaults import LOCATION, YEAR
from racetrace.racing.flat import ChosenSessions
from racetrace.racing.log import RACE, build_session_timelines
from racetrace.sources.feeds import RecordedFeeds
from racetrace.sources.tables import Tables
from racetrace.storage.workspace import new_work_folder


def session_data_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the unfiltered flat table as JSON records."""
    target = stages.flat_export(spark, new_work_folder(spark, "flat"))
    return stages.publish_flat(Tables(spark, data_dir), target).read()


def race_transform(
    spark: SparkSession,
    data_dir: str,
    session_name: str = RACE,
    location: str = LOCATION,
) -> DataFrame:
    """Run the transform stage on the flat table to assign event numbers for one location."""
    upstream = stages.publish_flat(
        Tables(spark, data_dir),
        stages.flat_table(spark, new_work_folder(spark, "flat")),
    )
    numbered_table = stages.transform_race(
        upstream, session_name, location, new_work_folder(spark, "transform")
    )
    return numbered_table.read().select(
        "location", "driver_number", "position", "event_no"
    )


def race_chart(
    spark: SparkSession,
    data_dir: str,
    session_name: str = RACE,
    location: str = LOCATION,
) -> DataFrame:
    """Run the display stage on one location's numbered race events to publish its chart points."""
    tables = Tables(spark, data_dir)
    output_dir = new_work_folder(spark, "chart")
    selected_sessions = ChosenSessions.of(tables, session_name, location)
    numbered_table = stages.publish_numbered_race(
        selected_sessions.flat(), output_dir, selected_sessions.sizing()
    )
    return stages.chart_race(numbered_table, tables.palette, output_dir).read()


def json_stage_handoff(
    spark: SparkSession, data_dir: str, session_name: str = RACE
) -> DataFrame:
    """Run all stages for every location, exchanging only JSON, and return the records that the charts use."""
    export = stages.flat_export(
        spark, new_work_folder(spark, "flat"), with_arrival_order=True
    )
    stages.publish_flat(Tables(spark, data_dir), export)
    numbered_table = stages.transform_race(
        export, session_name, None, new_work_folder(spark, "transform")
    )
    return stages.trace_race(numbered_table, new_work_folder(spark, "display")).read()


def season_end_to_end(
    spark: SparkSession, data_dir: str, year: int = YEAR, session_name: str = RACE
) -> DataFrame:
    """Build a season's race timelines from the recorded feeds, stopping after the load stage and then resuming."""
    feeds = RecordedFeeds(Tables(spark, data_dir).responses)
    output_dir = new_work_folder(spark, "season")
    run_season(spark, feeds, year, session_name, output_dir, stop_after="load")
    return run_season(spark, feeds, year, session_name, output_dir).read()


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each stage stores or outputs, without materializing joined rows or timeline cells."""
    tables = Tables(spark, data_dir)

    def aggregate_counts(df: DataFrame, **count_exprs: str) -> DataFrame:
        totals = df.agg(
            *alias_exprs(
                **{stage: f"coalesce({expr}, 0)" for stage, expr in count_exprs.items()}
            )
        )
        return totals.unpivot([], list(count_exprs), "stage", "row_count")

    session_counts = tables.positions.groupBy("session_key").agg(
        *alias_exprs(records="count(*)")
    )
    joined = session_counts.join(tables.sessions, "session_key").join(
        tables.meetings.select("meeting_key"), "meeting_key"
    )
    race_rows_expr = f"sum(IF(session_name = {literal(RACE)}, records, 0))"
    rosters = build_session_timelines(tables.positions).rosters()
    return reduce(
        DataFrame.union,
        [
            *(
                aggregate_counts(table, **{name: "count(*)"})
                for name, table in tables.season().items()
            ),
            aggregate_counts(
                joined, session_data="sum(records)", race_rows=race_rows_expr
            ),
            aggregate_counts(
                rosters,
                events="sum(max_event_no)",
                timeline_cells="sum(max_event_no * starters)",
            ),
        ],
    )
