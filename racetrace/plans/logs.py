"""Position log loaders shared by the plans. They use the stored log summary as a size hint when available."""

from __future__ import annotations

from pyspark.sql import DataFrame

from racetrace.jobs.hot_sessions import load_sizing
from racetrace.operators.ordered import OrderedGroups
from racetrace.operators.timeline import Timeline
from racetrace.racing.log import get_position_changes, build_session_timelines
from racetrace.sources.tables import Tables


def load_timelines(tables: Tables) -> Timeline:
    """Return the timelines of all sessions."""
    return build_session_timelines(tables.positions, sized_by=load_sizing(tables))


def load_position_changes(
    tables: Tables, sessions: DataFrame | None = None
) -> OrderedGroups:
    """Return the position changes in time order for the given sessions, or for all sessions by default."""
    return get_position_changes(tables.positions, sessions, load_sizing(tables))
