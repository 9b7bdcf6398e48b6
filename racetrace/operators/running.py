"""Window functions that can be evaluated in parallel over range slices of a group.

Each function defines a partial aggregate per slice (the summary), how to merge the other slices' summaries
into a carry value, and how to combine that carry with the current slice's rows. For an unsliced group the
carry is null and the expression is equivalent to the plain window function.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass


class WindowFrames:
    """SQL ``OVER`` clauses for the common window frames of a given partitioning and ordering."""

    def __init__(self, partition_by: str, order_by: str) -> None:
        prefix = f"OVER (PARTITION BY {partition_by} ORDER BY {order_by}"
        self.ordered = f"{prefix})"
        self.earlier = f"{prefix} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        self.so_far = f"{prefix} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        self.whole = (
            f"{prefix} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        )


@dataclass(frozen=True)
class WindowFunction:
    """A window function defined by three SQL expression builders.

    Attributes:
        summary: builds the partial aggregate for one slice, given the order key.
        carry: builds the value a slice needs from other slices, given the summary column and the frames over slices.
        value: builds the final result, given the carry and the frames over a slice's rows.
    """

    summary: Callable[[str], str]
    carry: Callable[[str, WindowFrames], str]
    value: Callable[[str, WindowFrames], str]


def lag(column: str) -> WindowFunction:
    """Return the previous row's value, or null for the first row."""
    return WindowFunction(
        summary=lambda order_key: f"max_by({column}, {order_key})",
        carry=lambda summary, frames: f"lag({summary}) {frames.ordered}",
        value=lambda carry, frames: f"lag({column}, 1, {carry}) {frames.ordered}",
    )


def lead(column: str) -> WindowFunction:
    """Return the next row's value, or null for the last row."""
    return WindowFunction(
        summary=lambda order_key: f"min_by({column}, {order_key})",
        carry=lambda summary, frames: f"lead({summary}) {frames.ordered}",
        value=lambda carry, frames: f"lead({column}, 1, {carry}) {frames.ordered}",
    )


def last_non_null(column: str) -> WindowFunction:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return WindowFunction(
        summary=lambda order_key: f"max_by({column}, {order_key}) FILTER (WHERE ({column}) IS NOT NULL)",
        carry=lambda summary, frames: f"last({summary}, true) {frames.earlier}",
        value=lambda carry, frames: f"coalesce(last({column}, true) {frames.so_far}, {carry})",
    )


def max_before(column: str) -> WindowFunction:
    """Return the maximum over all preceding rows, excluding the current row."""
    return WindowFunction(
        summary=lambda order_key: f"max({column})",
        carry=lambda summary, frames: f"max({summary}) {frames.earlier}",
        value=lambda carry, frames: f"greatest(max({column}) {frames.earlier}, {carry})",
    )


def running_sum(column: str) -> WindowFunction:
    """Return the cumulative sum of a non-null integer column, including the current row."""
    return _additive_window(
        lambda order_key: f"sum({column})",
        lambda frames: f"sum({column}) {frames.so_far}",
    )


def row_number() -> WindowFunction:
    """Return the 1-based row number."""
    return _additive_window(
        lambda order_key: "count(*)", lambda frames: f"row_number() {frames.ordered}"
    )


def dense_rank() -> WindowFunction:
    """Return the 1-based dense rank of the row's order key."""
    return _additive_window(
        lambda order_key: f"count(DISTINCT {order_key})",
        lambda frames: f"dense_rank() {frames.ordered}",
    )


def max_dense_rank() -> WindowFunction:
    """Return the number of distinct order keys in the group."""
    return WindowFunction(
        summary=dense_rank().summary,
        carry=lambda summary, frames: f"sum({summary}) {frames.whole}",
        value=lambda carry, frames: f"coalesce({carry}, bigint(max(dense_rank() {frames.ordered}) {frames.whole}))",
    )


def group_max(column: str) -> WindowFunction:
    """Return the maximum over the entire group."""
    return _group_aggregate("max", column)


def group_min(column: str) -> WindowFunction:
    """Return the minimum over the entire group."""
    return _group_aggregate("min", column)


def _additive_window(
    summary: Callable[[str], str], local_value: Callable[[WindowFrames], str]
) -> WindowFunction:
    return WindowFunction(
        summary=summary,
        carry=lambda subtotal, frames: f"sum({subtotal}) {frames.earlier}",
        value=lambda carry, frames: f"{local_value(frames)} + coalesce({carry}, 0L)",
    )


def _group_aggregate(agg_func: str, column: str) -> WindowFunction:
    return WindowFunction(
        summary=lambda order_key: f"{agg_func}({column})",
        carry=lambda summary, frames: f"{agg_func}({summary}) {frames.whole}",
        value=lambda carry, frames: f"coalesce({carry}, {agg_func}({column}) {frames.whole})",
    )
