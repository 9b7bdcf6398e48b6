"""Range-partitioned window functions for groups too large to sort in a single task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import rand
from pyspark.sql.types import IntegralType, TimestampNTZType, TimestampType

from racetrace.functions.expressions import (
    join_column_names,
    literal,
    alias_exprs,
    quoted,
)
from racetrace.functions.timestamps import from_utc_ntz
from racetrace.operators.running import WindowFrames, WindowFunction
from racetrace.session import (
    in_bounded_tasks,
    get_shuffle_partitions,
    compute_num_tasks,
)

SLICE_COLUMN = "_slice"

_SLICES_PER_TASK = 8
_MAX_SLICES = 10_000
_SAMPLES_PER_SLICE = 20
_NULL_SORT_KEY = -(2**63)


def over_whole_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, WindowFunction],
) -> DataFrame:
    """Add window columns, sorting each group in a single task."""
    frames = WindowFrames(join_column_names(keys), join_column_names(order_by))
    return rows.selectExpr(
        "*",
        *(
            f"{func.value('NULL', frames)} AS {quoted(name)}"
            for name, func in columns.items()
        ),
    )


@dataclass(frozen=True)
class RangeSlices:
    """A range partitioning of an order key into slices with roughly equal row counts.

    The order columns may have any sortable type and are sorted ascending with nulls first.

    Attributes:
        cuts: the lower boundary key of each slice, with each column value encoded as JSON.
        ties: the estimated row count of each frequent key. Rows with equal keys cannot be split across slices.
        estimated_rows: the estimated total row count across all slices.
    """

    order: tuple[str, ...]
    cuts: tuple[tuple[str, ...], ...]
    ties: Mapping[tuple[str, ...], int]
    estimated_rows: int = 0

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        order_by: Sequence[str],
        estimated_rows: int,
        row_weight: float = 1,
    ) -> RangeSlices:
        """Choose slice boundaries from a bounded sample. Poor boundaries affect load balance, not correctness.

        Each input row represents ``row_weight`` of the ``estimated_rows``.
        """
        num_tasks = max(
            get_shuffle_partitions(rows.sparkSession),
            compute_num_tasks(rows.sparkSession, estimated_rows),
        )
        num_slices = min(_SLICES_PER_TASK * num_tasks, _MAX_SLICES)
        sample_size = num_slices * _SAMPLES_PER_SLICE
        keys_df = rows.select(*alias_exprs(**_sort_key_exprs(rows, order_by)))
        sample_df = keys_df.sample(
            fraction=min(1.0, sample_size * row_weight / max(estimated_rows, 1)), seed=0
        )
        sorted_df = (
            sample_df.orderBy(rand(0)).limit(2 * sample_size).orderBy(*keys_df.columns)
        )
        json_rows = sorted_df.selectExpr(
            *(f"to_json(array({key}))" for key in keys_df.columns)
        ).collect()
        sample = [tuple(json_array[1:-1] for json_array in row) for row in json_rows]
        boundaries = dict.fromkeys(sample[:: max(1, len(sample) // num_slices)])
        tie_counts = {
            key: (count - 1) * estimated_rows // len(sample)
            for key, count in Counter(sample).items()
            if count > 1
        }
        return cls(tuple(order_by), tuple(boundaries), tie_counts, estimated_rows)

    @property
    def largest_tie(self) -> int:
        """The estimated row count of the most frequent key."""
        return max(self.ties.values(), default=0)

    def reduced(
        self,
        rows: DataFrame,
        group: Sequence[str],
        reduce: Callable[[DataFrame], DataFrame],
        hot_key_threshold: int,
    ) -> DataFrame:
        """Aggregate by group and order key, in tasks of bounded size.

        Most keys have few rows, so map-side aggregation would hold nearly a whole input split in memory. Only keys
        with at least ``hot_key_threshold`` rows are pre-aggregated, as the shuffle would send each to a single task.
        """

        def shuffle_then_reduce(df: DataFrame) -> DataFrame:
            return reduce(
                in_bounded_tasks(df, [*group, *self.order], self.estimated_rows)
            )

        hot_keys = [
            key for key, count in self.ties.items() if count >= hot_key_threshold
        ]
        if not hot_keys:
            return shuffle_then_reduce(rows)
        key_exprs = _sort_key_exprs(rows, self.order)
        hot_key_arrays = _key_array_exprs(
            rows.select(*alias_exprs(**key_exprs)), list(key_exprs), hot_keys
        )
        is_hot_key = " AND ".join(
            f"array_contains({hot_key_arrays[name]}, {key}) <=> true"
            for name, key in key_exprs.items()
        )
        return shuffle_then_reduce(rows.where(f"NOT ({is_hot_key})")).unionByName(
            reduce(rows.where(is_hot_key))
        )

    def over(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        columns: Mapping[str, WindowFunction],
    ) -> DataFrame:
        """Add ``SLICE_COLUMN`` and the window columns partitioned by ``keys``, sorting each slice independently.

        The shuffle output is read twice: once to compute per-slice summaries, and once to evaluate the windows
        with the carry from the other slices. Only the summaries, one row per slice, are gathered in a single task.
        """
        # Packing rows into a struct gives both readers the same projection, so Spark reuses one shuffle instead of
        # column-pruning two copies of the plan. Packing the keys also makes the join null-safe.
        slice_keys = [SLICE_COLUMN, "_keys"]
        payload = join_column_names(
            name for name in rows.columns if name != SLICE_COLUMN
        )
        packed_df = self._numbered(rows).selectExpr(
            SLICE_COLUMN,
            f"struct({join_column_names(keys)}) AS _keys",
            f"struct({payload}) AS _row",
        )
        sliced_df = in_bounded_tasks(
            packed_df, slice_keys, self.estimated_rows
        ).selectExpr(*slice_keys, "inline(array(_row))")
        first_key, *other_keys = _sort_key_exprs(rows, self.order).values()
        order_key = (
            f"struct({', '.join([first_key, *other_keys])})"
            if other_keys
            else first_key
        )
        slice_frames = WindowFrames("_keys", SLICE_COLUMN)
        row_frames = WindowFrames(
            join_column_names(slice_keys), join_column_names(self.order)
        )
        funcs_by_carry = {f"_carry{i}": func for i, func in enumerate(columns.values())}

        carries_df = (
            sliced_df.groupBy(*slice_keys)
            .agg(
                *alias_exprs(
                    **{
                        name: func.summary(order_key)
                        for name, func in funcs_by_carry.items()
                    }
                )
            )
            # With many groups spanning the same key range, there can be nearly as many summaries as rows.
            .transform(in_bounded_tasks, ["_keys"], self.estimated_rows)
            .select(
                *slice_keys,
                *alias_exprs(
                    **{
                        name: func.carry(name, slice_frames)
                        for name, func in funcs_by_carry.items()
                    }
                ),
            )
        )
        value_exprs = {
            name: funcs_by_carry[carry].value(carry, row_frames)
            for name, carry in zip(columns, funcs_by_carry, strict=True)
        }
        joined_df = sliced_df.join(carries_df.hint("shuffle_hash"), slice_keys, "left")
        return joined_df.select("*", *alias_exprs(**value_exprs)).drop(
            "_keys", *funcs_by_carry
        )

    def _numbered(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, the number of boundaries at or before the row's key, unless it already exists."""
        if SLICE_COLUMN in rows.columns:
            return rows
        key_exprs = _sort_key_exprs(rows, self.order)
        keyed_df = rows.select("*", *alias_exprs(**key_exprs))
        at_or_after = "true"
        for key, boundaries in reversed(
            _key_array_exprs(keyed_df, list(key_exprs), self.cuts).items()
        ):
            boundary = f"try_element_at({boundaries}, _found + _stride)"
            at_or_after = (
                f"({key} > {boundary} OR {key} = {boundary} AND {at_or_after})"
            )
        strides = ", ".join(
            str(1 << bit)
            for bit in reversed(range(max(len(self.cuts), 1).bit_length()))
        )
        binary_search = f"aggregate(array({strides}), 0, (_found, _stride) -> IF({at_or_after}, _found + _stride, _found))"
        return keyed_df.selectExpr(
            "*", f"coalesce({binary_search}, 0) AS {SLICE_COLUMN}"
        ).drop(*key_exprs)


def _key_array_exprs(
    keyed_df: DataFrame, column_names: Sequence[str], keys: Sequence[tuple[str, ...]]
) -> dict[str, str]:
    """Map each column name to a SQL array expression holding that column's values from ``keys``."""
    array_exprs = {}
    for i, name in enumerate(column_names):
        # A JSON string keeps thousands of keys to a single literal to parse; the optimizer folds it into an array.
        json_literal = literal(f"[{','.join(key[i] for key in keys)}]")
        array_type = literal(f"ARRAY<{keyed_df.schema[name].dataType.simpleString()}>")
        array_exprs[name] = f"from_json({json_literal}, {array_type})"
    return array_exprs


def _sort_key_exprs(rows: DataFrame, order_by: Sequence[str]) -> dict[str, str]:
    """Map temporary column names to non-null expressions that sort the same way as the order columns."""
    return {f"_key{i}": _sort_key_expr(rows, name) for i, name in enumerate(order_by)}


def _sort_key_expr(rows: DataFrame, name: str) -> str:
    data_type = rows.schema[name].dataType
    column = quoted(name)
    if isinstance(data_type, TimestampType):
        bigint_expr = f"unix_micros({column})"
    elif isinstance(data_type, TimestampNTZType):
        bigint_expr = f"unix_micros({from_utc_ntz(column)})"
    elif isinstance(data_type, IntegralType):
        bigint_expr = f"bigint({column})"
    else:
        # A struct works for any type, but only integer keys let the slice summaries avoid a sort-based aggregation.
        return f"named_struct('value', {column})"
    return f"coalesce({bigint_expr}, {_NULL_SORT_KEY}L)"
