"""Event numbering for change logs. An event is a distinct timestamp, numbered from 1 within each group.

Rows with a null timestamp all belong to the first event.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from racetrace.functions.expressions import join_column_names, alias_exprs, quoted
from racetrace.operators.ordered import OrderedGroups
from racetrace.operators.running import (
    dense_rank,
    max_before,
    group_min,
    lag,
    running_sum,
)
from racetrace.operators.skew import (
    SizeHint,
    SkewSplit,
    repartition_by_keys,
    get_hot_group_threshold,
    split_hot_groups,
)
from racetrace.operators.slices import SLICE_COLUMN

BLOCK_SIZE = 1000


@dataclass(frozen=True)
class LogColumns:
    """Column mapping for a change log.

    Attributes:
        group: key columns; events are numbered separately within each group.
        entity: column identifying the entity whose value changes.
        time: timestamp of the change; any sortable type.
        value: column holding the new value.
        arrival: integer columns giving the arrival order; among updates with equal timestamps, the first is used.
    """

    group: tuple[str, ...] = ("session_key",)
    entity: str = "driver_number"
    time: str = "instant"
    value: str = "position"
    arrival: tuple[str, ...] = ("src_seq",)

    @property
    def arrival_key(self) -> str:
        """The arrival order as a single sortable SQL expression."""
        return (
            quoted(self.arrival[0])
            if len(self.arrival) == 1
            else f"struct({join_column_names(self.arrival)})"
        )


DEFAULT_COLUMNS = LogColumns()


def number_events(
    log: DataFrame,
    columns: LogColumns = DEFAULT_COLUMNS,
    sized_by: SizeHint | None = None,
) -> DataFrame:
    """Add ``event_no`` to every row.

    This is a dense rank, computed slice by slice for hot groups. If a single timestamp or duplicated row accounts for
    a large share of the log, hot groups are indexed row by row instead, so that even those rows can be split.
    """
    return _numbered(log, columns, sized_by).rows()


def get_starter_rows(
    log: DataFrame,
    columns: LogColumns = DEFAULT_COLUMNS,
    sized_by: SizeHint | None = None,
) -> DataFrame:
    """Return all rows of the entities present at each group's first event, with ``event_no`` from the full log."""
    return (
        _numbered(log, columns, sized_by)
        .where(f"{quoted(columns.entity)} IS NOT NULL")
        .over(columns.entity, _first_event=group_min("event_no"))
        .where("_first_event = 1")
        .rows()
        .drop("_first_event")
    )


def get_rows_at_event(
    log: DataFrame,
    event_no: int,
    columns: LogColumns = DEFAULT_COLUMNS,
    sized_by: SizeHint | None = None,
) -> DataFrame:
    """Return each group's rows at the given event. Event 1 is the starting lineup.

    Each task emits only its earliest timestamps, so the rest of the log is never shuffled.
    """
    rank_expr = f"dense_rank() OVER (PARTITION BY {join_column_names(columns.group)} ORDER BY {quoted(columns.time)})"

    def filter_to_event(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("*", f"{rank_expr} AS _rank")
            .where(f"_rank = {event_no:d}")
            .drop("_rank")
        )

    split = split_hot_groups(log, columns.group, sized_by)
    if split.hot is None:
        return filter_to_event(log)
    keys = [*columns.group, columns.time]
    targets = filter_to_event(split.hot.select(*keys).distinct()).selectExpr(
        f"struct({join_column_names(keys)}) AS _wanted"
    )
    # Safe to broadcast: there is at most one row per hot group.
    hot_df = split.hot.join(
        broadcast(targets),
        expr(f"struct({join_column_names(keys)}) = _wanted"),
        "left_semi",
    )
    return filter_to_event(split.ordinary).union(hot_df)


def starters(log: DataFrame, columns: LogColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Return the distinct non-null entities at each group's first event, without numbering the whole log."""
    time_col = quoted(columns.time)
    return (
        log.groupBy(*columns.group, columns.entity)
        .agg(
            *alias_exprs(
                _first_seen=f"IF(count({time_col}) = count(*), min({time_col}), NULL)"
            )
        )
        .selectExpr(
            "*",
            f"rank() OVER (PARTITION BY {join_column_names(columns.group)} ORDER BY _first_seen) AS _rank",
        )
        .where(f"_rank = 1 AND {quoted(columns.entity)} IS NOT NULL")
        .select(*columns.group, columns.entity)
    )


def count_events(log: DataFrame, columns: LogColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Return the number of events in each group as ``max_event_no``."""
    distinct_times = log.select(*columns.group, columns.time).distinct()
    return distinct_times.groupBy(*columns.group).agg(
        *alias_exprs(max_event_no="count(*)")
    )


def explode_event_range(bounds: DataFrame, end_col: str = "max_event_no") -> DataFrame:
    """Explode each row into one row per ``event_no`` from 1 to ``end_col``, spreading long ranges across tasks."""
    end = quoted(end_col)
    block_expr = f"explode(sequence(0L, ({end} - 1) DIV {BLOCK_SIZE})) AS _block"
    event_expr = f"explode(sequence(_block * {BLOCK_SIZE} + 1, least({end}, (_block + 1) * {BLOCK_SIZE}))) AS event_no"
    blocks = bounds.where(f"{end} >= 1").selectExpr("*", block_expr)
    return (
        repartition_by_keys(blocks, *blocks.columns, expanding=True)
        .selectExpr("*", event_expr)
        .drop("_block")
    )


def with_row_index(
    log: DataFrame,
    columns: LogColumns = DEFAULT_COLUMNS,
    sized_by: SizeHint | None = None,
) -> DataFrame:
    """Add ``event_no`` and a consecutive 0-based ``row_index`` within each group, ordered by event and arrival."""
    deduplicated = _counted(split_hot_groups(log, columns.group, sized_by), columns)
    return (
        _explode_duplicates(deduplicated)
        .rows()
        .select(*log.columns, "event_no", "row_index")
    )


def with_timeline_flags(
    log: DataFrame, columns: LogColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Add the :func:`with_row_index` columns and a ``counts`` flag marking the rows that supply timeline values."""
    is_update = f"(event_no = 1 OR {quoted(columns.value)} IS NOT NULL)"
    annotated = _counted(split_hot_groups(log, columns.group), columns).over(
        columns.entity,
        _first_event=group_min("event_no"),
        _reported=max_before(f"IF({is_update}, event_no, NULL)"),
    )
    is_starter = f"{quoted(columns.entity)} IS NOT NULL AND _first_event = 1"
    first_copy_index = f"IF({is_starter} AND {is_update} AND NOT _reported <=> event_no, _last - _copies, NULL)"
    indexed_df = _explode_duplicates(
        annotated.with_columns(_counting=first_copy_index)
    ).rows()
    return indexed_df.select(
        *log.columns,
        "event_no",
        "row_index",
        *alias_exprs(counts="row_index <=> _counting"),
    )


def _numbered(
    log: DataFrame, columns: LogColumns, sized_by: SizeHint | None = None
) -> OrderedGroups:
    split = split_hot_groups(log, columns.group, sized_by)
    ordinary_df = repartition_by_keys(
        split.ordinary, *columns.group, estimated_rows=split.estimated_rows
    )
    groups = OrderedGroups(
        columns.group, (columns.time,), ordinary_df, estimated_rows=split.estimated_rows
    )
    if split.hot is None:
        return groups.over(event_no=dense_rank())
    time_slices = split.slices(groups.order)
    if time_slices.largest_tie < get_hot_group_threshold(log.sparkSession):
        return replace(groups, hot=split.hot, slices=time_slices).over(
            event_no=dense_rank()
        )
    indexed = _explode_duplicates(_counted(split, columns))
    hot_df = indexed.hot.select(*log.columns, "event_no", SLICE_COLUMN)
    return replace(
        groups.over(event_no=dense_rank()), hot=hot_df, slices=indexed.slices
    )


def _counted(split: SkewSplit, columns: LogColumns) -> OrderedGroups:
    """Deduplicate rows, adding their count (``_copies``), the last copy's position (``_last``) and ``event_no``."""

    def count_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).agg(*alias_exprs(_copies="count(*)"))

    time_col = quoted(columns.time)
    return (
        OrderedGroups.of_split(
            split, columns.group, [columns.time, *columns.arrival], count_duplicates
        )
        .over(_last=running_sum("_copies"), _before=lag(time_col))
        .over(
            event_no=running_sum(
                f"IF(_last > _copies AND {time_col} <=> _before, 0, 1)"
            )
        )
    )


def _explode_duplicates(deduplicated: OrderedGroups) -> OrderedGroups:
    """Expand deduplicated rows back to one row per copy, each with its own ``row_index``."""
    return (
        deduplicated.with_columns(_first="_last - _copies + 1")
        .in_blocks("_first", "_last", BLOCK_SIZE)
        .with_columns(row_index="explode(sequence(_first - 1, _last - 1))")
    )
