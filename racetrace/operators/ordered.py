"""Skew-tolerant window functions and aggregations over ordered groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from racetrace.functions.expressions import alias_exprs
from racetrace.operators.running import WindowFunction
from racetrace.operators.skew import (
    SizeHint,
    SkewSplit,
    repartition_by_keys,
    get_hot_group_threshold,
    split_hot_groups,
)
from racetrace.operators.slices import SLICE_COLUMN, RangeSlices, over_whole_groups

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows whose window functions run in parallel regardless of group size.

    Ordinary groups are shuffled once by group key, and later windows and aggregations within the group
    reuse that shuffle. Hot groups are split off and range-partitioned with :class:`RangeSlices`. Both paths
    apply the same transformations and produce the same results::

        quotes = OrderedGroups.of(log, ["market"], ["quoted_at"])
        moves = quotes.over("product", before=lag("price")).where("price != before").rows()
    """

    group: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None = None
    slices: RangeSlices | None = None
    estimated_rows: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        group: Sequence[str],
        order_by: Sequence[str],
        *,
        reduce: Transform = _identity,
        sized_by: SizeHint | None = None,
    ) -> OrderedGroups:
        """Partition rows by group, splitting off hot groups.

        Args:
            order_by: columns of any sortable type, ascending with nulls first.
            reduce: a per-group aggregation that collapses rows with equal order keys, which range partitioning
                cannot separate. It must not combine rows with different order keys.
            sized_by: a hint for estimating group sizes more cheaply than computing ``rows``.
        """
        return cls.of_split(
            split_hot_groups(rows, group, sized_by), group, order_by, reduce
        )

    @classmethod
    def of_split(
        cls,
        split: SkewSplit,
        group: Sequence[str],
        order_by: Sequence[str],
        reduce: Transform,
    ) -> OrderedGroups:
        """Like :meth:`of`, but starting from an existing :class:`SkewSplit`."""
        ordinary_df = repartition_by_keys(
            split.ordinary, *group, estimated_rows=split.estimated_rows
        )
        groups = cls(
            tuple(group),
            tuple(order_by),
            reduce(ordinary_df),
            estimated_rows=split.estimated_rows,
        )
        if split.hot is None:
            return groups
        hot_df, slices = split.hot, split.slices(order_by)
        if reduce is not _identity:
            hot_df = slices.reduced(
                hot_df, group, reduce, get_hot_group_threshold(hot_df.sparkSession)
            )
        return replace(groups, hot=hot_df, slices=slices)

    def over(self, *extra_keys: str, **columns: WindowFunction) -> OrderedGroups:
        """Add window columns, partitioned by the group columns and ``extra_keys``."""
        partition_keys = [*self.group, *extra_keys]
        return replace(
            self,
            ordinary=over_whole_groups(
                self.ordinary, partition_keys, self.order, columns
            ),
            hot=(
                None
                if self.hot is None
                else self.slices.over(self.hot, partition_keys, columns)
            ),
        )

    def transform(self, func: Transform) -> OrderedGroups:
        """Apply a per-group transformation. It must preserve the group and order columns if windows follow."""
        return replace(
            self,
            ordinary=func(self.ordinary),
            hot=None if self.hot is None else func(self.hot),
        )

    def with_columns(self, **expressions: str) -> OrderedGroups:
        """Add columns from row-level SQL expressions."""
        columns = alias_exprs(**expressions)
        return self.transform(lambda rows: rows.select("*", *columns))

    def where(self, condition: str) -> OrderedGroups:
        """Filter rows by a SQL condition."""
        return self.transform(lambda rows: rows.where(condition))

    def aggregate(self, *extra_keys: str, **aggregates: str) -> OrderedGroups:
        """Aggregate by the group columns and ``extra_keys``."""
        return self.transform(
            lambda rows: rows.groupBy(*self.group, *extra_keys).agg(
                *alias_exprs(**aggregates)
            )
        )

    def in_blocks(
        self, first: str, last: str, size: int, *, scatter: bool = False
    ) -> OrderedGroups:
        """Split each row's integer range, from column ``first`` to column ``last``, into fixed-size blocks.

        ``block`` 0 covers 1 to ``size``, and so on. Both bounds are clamped to the block, so exploding a row
        yields at most ``size`` rows. Hot groups are always repartitioned by block. With ``scatter``, ordinary
        groups are too, which improves parallelism when there are only a few groups.
        """
        block_expr = f"explode(sequence(({first} - 1) DIV {size}, ({last} - 1) DIV {size})) AS block"
        clamped_bounds = {
            first: expr(f"greatest({first}, block * {size} + 1)"),
            last: expr(f"least({last}, (block + 1) * {size})"),
        }

        def explode_blocks(rows: DataFrame, shuffle: bool, num_rows: int) -> DataFrame:
            blocks_df = rows.selectExpr("*", block_expr).withColumns(clamped_bounds)
            return (
                repartition_by_keys(
                    blocks_df,
                    *self.group,
                    "block",
                    expanding=True,
                    estimated_rows=num_rows,
                )
                if shuffle
                else blocks_df
            )

        hot_df = (
            None
            if self.hot is None
            else explode_blocks(self.hot, True, self.slices.estimated_rows)
        )
        return replace(
            self,
            ordinary=explode_blocks(self.ordinary, scatter, self.estimated_rows),
            hot=hot_df,
        )

    def rows(self) -> DataFrame:
        """Union the ordinary and hot groups into one DataFrame."""
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop(SLICE_COLUMN))
        )
