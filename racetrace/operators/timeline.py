"""Reconstruct the full state at every event from a change log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from racetrace.functions.expressions import join_column_names, alias_exprs, quoted
from racetrace.operators.events import BLOCK_SIZE, DEFAULT_COLUMNS, LogColumns
from racetrace.operators.ordered import OrderedGroups
from racetrace.operators.reshape import to_wide
from racetrace.operators.running import (
    WindowFunction,
    dense_rank,
    lead,
    max_dense_rank,
    group_min,
)
from racetrace.operators.skew import SizeHint


class Timeline:
    """Forward-fill a change log to get each starter's value at every event.

    Rules:

    * Starters are the entities present at event 1. Entities that appear later get no series, but their
      records still create events.
    * Records are deduplicated per entity and event, keeping the first to arrive.
    * A null value is kept at event 1. Later nulls are ignored and the previous value is carried forward.
    * A value is valid until the starter's next record, or through the group's last event.

    Each record becomes a *run*: the range of events for which its value is valid. Only these sparse runs are
    shuffled and sorted; the dense views explode them in the final stage, if at all.
    """

    def __init__(
        self,
        log_df: DataFrame,
        columns: LogColumns = DEFAULT_COLUMNS,
        sized_by: SizeHint | None = None,
    ) -> None:
        self._columns = columns
        self._entity = quoted(columns.entity)
        self._value = quoted(columns.value)
        self._cell = [*map(quoted, columns.group), "_event AS event_no", self._entity]
        self._reports = OrderedGroups.of(
            log_df,
            columns.group,
            [columns.time],
            reduce=self._first_reports,
            sized_by=sized_by,
        ).over(event_no=dense_rank(), max_event_no=max_dense_rank())

    def changes(self) -> DataFrame:
        """Return the deduplicated record per starter and event, with its ``arrival`` and ``candidates`` count."""
        cols = self._columns
        return (
            self._runs()
            .rows()
            .select(
                *cols.group,
                "event_no",
                cols.entity,
                cols.value,
                "arrival",
                "candidates",
            )
        )

    def cells(self, scatter: bool = False) -> DataFrame:
        """Return one row per starter and event, with values forward-filled.

        Args:
            scatter: distribute each group's expansion across tasks. Use for logs with only a few groups.
        """
        return self._expanded(scatter).rows().selectExpr(*self._cell, self._value)

    def grid(self) -> DataFrame:
        """Return one row per starter and event, with the change columns null unless ``reported`` is true.

        Equivalent to left joining :meth:`changes` onto all event and starter pairs, without shuffling the pairs.
        """
        is_reported = "_event = event_no"
        change_exprs = [
            f"IF({is_reported}, {name}, NULL) AS {name}"
            for name in (self._value, "arrival", "candidates")
        ]
        return (
            self._expanded()
            .rows()
            .selectExpr(*self._cell, f"{is_reported} AS reported", *change_exprs)
        )

    def wide(
        self, column_names: Mapping[object, str], scatter: bool = False
    ) -> DataFrame:
        """Pivot the cells to one row per event and one column per entity, as mapped by ``column_names``."""
        cols = self._columns
        return (
            self._expanded(scatter, nameless=True)
            .transform(
                lambda df: to_wide(
                    df,
                    [*cols.group, "block", "_event"],
                    cols.entity,
                    cols.value,
                    column_names,
                )
            )
            .rows()
            .drop("block")
            .withColumnRenamed("_event", "event_no")
        )

    def series(self, segment_size: int = BLOCK_SIZE) -> DataFrame:
        """Return each starter's series as two arrays in event order, ``events`` and ``series``.

        Series are split into numbered segments so that row size stays bounded as the log grows. ``line_no`` is
        the starter's zero-based index within its group, in ascending entity order.
        """
        cols = self._columns
        # Each segment contains all of a group's starters and is already in a single partition.
        line_no = f"row_number() OVER (PARTITION BY {join_column_names(cols.group)}, block ORDER BY {self._entity}) - 1"
        series = "flatten(transform(runs, run -> array_repeat(run.held, int(run.last_event - run.event_no + 1))))"
        return (
            self._runs()
            .in_blocks("event_no", "last_event", segment_size)
            .aggregate(
                cols.entity,
                "block",
                first_event="min(event_no)",
                last_event="max(last_event)",
                runs=f"sort_array(collect_list(struct(event_no, last_event, {self._value} AS held)))",
            )
            .with_columns(line_no=line_no)
            .with_columns(
                segment="block",
                events="sequence(first_event, last_event)",
                series=series,
            )
            .rows()
            .select(*cols.group, cols.entity, "segment", "events", "series", "line_no")
        )

    def buckets(self, num_buckets: int) -> DataFrame:
        """Downsample each series to at most ``num_buckets`` equal-width buckets with first/last/min/max values."""

        def events_before(bucket_expr: str) -> str:
            return f"(({bucket_expr}) * max_event_no + {num_buckets - 1}) DIV {num_buckets}"

        # With fewer events than buckets, each event is its own step and empty buckets are skipped.
        steps = f"least(max_event_no, {num_buckets})"
        first_step, last_step = (
            f"({event} - 1) * {steps} DIV max_event_no"
            for event in ("event_no", "last_event")
        )
        return (
            self._runs()
            .with_columns(_step=f"explode(sequence({first_step}, {last_step}))")
            .with_columns(bucket=f"_step * {num_buckets} DIV {steps}")
            .aggregate(
                self._columns.entity,
                "max_event_no",
                "bucket",
                first_event=f"{events_before('bucket')} + 1",
                last_event=events_before("bucket + 1"),
                **self._outline(),
            )
            .rows()
        )

    def turns(self, num_buckets: int) -> DataFrame:
        """Aggregate each starter's records into at most ``num_buckets`` event buckets, omitting empty buckets.

        At one bucket per pixel column, the first, last, min and max values render the same as the full series.
        A null initial value gets its own row, with ``is_known`` false. ``moves`` counts the records that are
        followed by a different value.
        """
        series_keys = (self._columns.entity, "max_event_no")
        moves = (
            f"count_if(_next_value IS NOT NULL AND NOT _next_value <=> {self._value})"
        )
        return (
            self._runs(_next_value=lead(self._value))
            .with_columns(
                bucket=f"(event_no - 1) * {num_buckets} DIV max_event_no",
                is_known=f"{self._value} IS NOT NULL",
            )
            .aggregate(
                *series_keys,
                "bucket",
                "is_known",
                first_event="min(event_no)",
                moves=moves,
                **self._outline(),
            )
            .rows()
        )

    def rosters(self) -> DataFrame:
        """Return each group's ``starters`` and ``latecomers`` counts, ``roster`` in arrival order and last event."""
        is_starter = f"{self._entity} IS NOT NULL AND first_event = 1"
        sorted_starters = f"sort_array(collect_list(IF({is_starter}, struct(arrival, {self._entity} AS entity), NULL)))"
        return (
            self._reports.aggregate(
                self._columns.entity,
                first_event="min(event_no)",
                last_event="max(event_no)",
                arrival="min_by(_first_arrival, event_no)",
            )
            .aggregate(
                starters=f"count_if({is_starter})",
                roster=f"{sorted_starters}.entity",
                max_event_no="max(last_event)",
                latecomers=f"count_if({self._entity} IS NOT NULL AND first_event > 1)",
            )
            .rows()
        )

    def rankings(self) -> DataFrame:
        """Validate the ranking at each event: ``sound`` is true if the values are a permutation of 1..``starters``."""
        rank_expr = f"IF({self._entity} IS NULL, 0, {self._value})"
        # Count distinct ranks with 64-bit bitmaps so that the aggregation state has a fixed size.
        return (
            self._expanded(nameless=True)
            .with_columns(_place=rank_expr, _word=f"shiftright({rank_expr}, 6)")
            .aggregate(
                "block",
                "_event",
                "_word",
                _starters=f"count({self._entity})",
                _taken="bit_or(IF(_place > 0, shiftleft(1L, int(_place & 63)), 0L))",
                _worst="max(_place)",
            )
            .aggregate(
                "block",
                "_event",
                starters="sum(_starters)",
                sound="sum(bit_count(_taken)) = sum(_starters) AND max(_worst) <=> sum(_starters)",
            )
            .rows()
            .select(
                *self._columns.group,
                *alias_exprs(event_no="_event"),
                "starters",
                "sound",
            )
        )

    def _outline(self) -> dict[str, str]:
        """Return the aggregate expressions for a bucket's first, last, min and max values."""
        return {
            "first_value": f"min_by({self._value}, event_no)",
            "last_value": f"max_by({self._value}, event_no)",
            "min_value": f"min({self._value})",
            "max_value": f"max({self._value})",
        }

    def _first_reports(self, log_df: DataFrame) -> DataFrame:
        """Deduplicate to one row per entity and timestamp.

        Keeps both the first value and the first non-null value, as the event number decides which one applies.
        """
        cols, value = self._columns, self._value
        non_null_arrival = f"IF({value} IS NULL, NULL, {cols.arrival_key})"
        return log_df.groupBy(*cols.group, cols.time, cols.entity).agg(
            *alias_exprs(
                _first_value=f"min_by({value}, {cols.arrival_key})",
                _first_arrival=f"min({cols.arrival_key})",
                _reports="count(*)",
                _known_value=f"min_by({value}, {non_null_arrival})",
                _known_arrival=f"min({non_null_arrival})",
                _known_reports=f"count({value})",
            )
        )

    def _runs(
        self, nameless: bool = False, **window_functions: WindowFunction
    ) -> OrderedGroups:
        """Return the starters' records, each valid from ``event_no`` through ``last_event``.

        With ``nameless``, records with a null entity also form a series, so that a group without starters
        keeps its events.
        """
        cols = self._columns
        records = (
            self._reports
            if nameless
            else self._reports.where(f"{self._entity} IS NOT NULL")
        )
        resolved_cols = alias_exprs(
            **{cols.value: "IF(event_no = 1, _first_value, _known_value)"},
            arrival="IF(event_no = 1, _first_arrival, _known_arrival)",
            candidates="IF(event_no = 1, _reports, _known_reports)",
        )
        return (
            records.where("event_no = 1 OR _known_value IS NOT NULL")
            .transform(
                lambda df: df.select(
                    *cols.group,
                    cols.time,
                    cols.entity,
                    "event_no",
                    "max_event_no",
                    *resolved_cols,
                )
            )
            .over(
                cols.entity,
                _first_event=group_min("event_no"),
                _next_event=lead("event_no"),
                **window_functions,
            )
            .where("_first_event = 1")
            .with_columns(last_event="coalesce(_next_event - 1, max_event_no)")
        )

    def _expanded(self, scatter: bool = False, nameless: bool = False) -> OrderedGroups:
        """Explode each run into one row per ``_event`` it covers. A ``block`` is never split across partitions."""
        return (
            self._runs(nameless)
            .with_columns(_from="event_no")
            .in_blocks("_from", "last_event", BLOCK_SIZE, scatter=scatter)
            .with_columns(_event="explode(sequence(_from, last_event))")
        )
