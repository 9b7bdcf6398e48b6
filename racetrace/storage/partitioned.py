"""A large fact table partitioned by a small dimension table, so that dimension filters prune fact partitions.

Fact table keys rarely correlate with query filters, so any broad query would hit every partition if the table were
partitioned by key. Instead, the *directory*, a dimension table that describes the keys, is sorted by the common filter
columns and split into ranges by cumulative fact count. Partitions are therefore evenly sized regardless of skew, and a
key with more facts than fit in one partition is spread across several. A refresh adds partitions only for changed keys
and updates the directory to point to them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import IntegerType, StructType

from racetrace.functions.expressions import join_column_names, alias_exprs
from racetrace.operators.ordered import OrderedGroups
from racetrace.operators.running import running_sum
from racetrace.schemas import build_schema
from racetrace.session import run_concurrently
from racetrace.storage.formats import PARQUET, create_empty_df
from racetrace.storage.placements import (
    LAYER_COLUMN,
    PLACEMENT_FIELDS,
    NewLayer,
    has_same_rows,
)
from racetrace.storage.versioned import VersionStore
from racetrace.storage.workspace import materialize

PARTITION = "partition_no"

ROWS_PER_PARTITION = 20_000_000
# Beyond this limit, partitions grow in size instead of count. It also caps the partition numbers a query broadcasts.
MAX_PARTITIONS = 100_000

_PARTITION_RANGE_FIELDS = {
    "first_partition": IntegerType(),
    "last_partition": IntegerType(),
}


class PartitionedTable:
    """A fact table and its directory, whose only common column is the join ``key``. Both are updated atomically."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        directory: StructType,
        facts: StructType,
    ) -> None:
        self.spark = spark
        self.key = key
        self.versions = VersionStore(spark, root)
        self._directory, self._facts = directory, facts

    def replace(
        self,
        directory: DataFrame,
        facts: DataFrame,
        order_by: Sequence[str],
        rows_per_partition: int = ROWS_PER_PARTITION,
    ) -> None:
        """Overwrite both tables, clustering facts by the directory's ``order_by`` columns. Unmatched facts go first."""
        layer = NewLayer.of_all(facts.select(*self._facts.names), self.key)
        self._write(
            layer,
            directory.select(*self._directory.names),
            order_by,
            rows_per_partition,
        )

    def refresh(
        self,
        directory: DataFrame,
        facts: DataFrame,
        order_by: Sequence[str],
        rows_per_partition: int = ROWS_PER_PARTITION,
        affected_keys: DataFrame | None = None,
    ) -> bool:
        """Like :meth:`replace`, but write only the facts of changed keys. Return whether anything changed.

        Args:
            affected_keys: a superset of the keys whose facts changed or were deleted. If given, the facts of other
                keys are not read.
        """
        if not (current_versions := self.versions.current()):
            self.replace(directory, facts, order_by, rows_per_partition)
            return True
        directory = directory.select(*self._directory.names)
        latest_folder = current_versions[-1].folder
        stored_placements = PARQUET.read(
            self.spark,
            build_schema(
                self._facts[self.key], **PLACEMENT_FIELDS, **_PARTITION_RANGE_FIELDS
            ),
            f"{latest_folder}/keys",
        )
        layer = NewLayer.of_changes(
            facts.select(*self._facts.names),
            self.key,
            self.versions,
            stored_placements,
            affected_keys,
        )
        if not layer.changes_facts and has_same_rows(
            directory, self._stored_directory(latest_folder)
        ):
            return False
        self._write(layer, directory, order_by, rows_per_partition)
        return True

    def select(self, condition: Column | str) -> DataFrame:
        """Return the directory rows that match the condition, joined to their facts.

        The result is lazy. On evaluation, dynamic partition pruning finds the matching partition numbers first and
        scans only those partitions, regardless of how many keys match.
        """
        current_versions = self.versions.current()
        if not current_versions:
            return create_empty_df(self.spark, self._directory).join(
                create_empty_df(self.spark, self._facts), self.key
            )
        filtered_directory = self._stored_directory(current_versions[-1].folder).where(
            condition
        )
        partitioned_schema = build_schema(*self._facts, **{PARTITION: IntegerType()})

        def read_pruned_layer(layer_number: int) -> DataFrame:
            facts = PARQUET.read(
                self.spark,
                partitioned_schema,
                f"{current_versions[layer_number].folder}/facts",
            )
            # Dynamic partition pruning needs a comparison predicate on the filtering side, which `condition` may lack.
            layer_directory = filtered_directory.where(
                f"{LAYER_COLUMN} = {layer_number}"
            )
            partition_numbers = layer_directory.selectExpr(
                f"explode(sequence({join_column_names(_PARTITION_RANGE_FIELDS)})) AS {PARTITION}"
            ).distinct()
            return facts.join(
                broadcast(partition_numbers), PARTITION, "left_semi"
            ).withColumn(LAYER_COLUMN, lit(layer_number))

        facts = reduce(
            DataFrame.union, map(read_pruned_layer, range(len(current_versions)))
        )
        return filtered_directory.join(facts, [self.key, LAYER_COLUMN]).drop(
            LAYER_COLUMN, PARTITION, *_PARTITION_RANGE_FIELDS
        )

    def _stored_directory(self, folder: str) -> DataFrame:
        schema = build_schema(
            *self._directory, **{LAYER_COLUMN: IntegerType()}, **_PARTITION_RANGE_FIELDS
        )
        return PARQUET.read(self.spark, schema, f"{folder}/directory")

    def _write(
        self,
        layer: NewLayer,
        directory: DataFrame,
        order_by: Sequence[str],
        rows_per_partition: int,
    ) -> None:
        if rows_per_partition < 1:
            raise ValueError("a partition holds at least one row")
        ranges = materialize(
            self._ranges(layer, directory, order_by, rows_per_partition), "ranges"
        )
        placements = layer.placements(ranges)
        columns = layer.facts.columns
        directory_with_ranges = directory.join(
            placements.select(self.key, LAYER_COLUMN, *_PARTITION_RANGE_FIELDS),
            self.key,
            "left",
        )
        partition_expr = f"first_partition + int(pmod(xxhash64({join_column_names(columns)}), last_partition - first_partition + 1))"
        facts_with_partition = layer.facts.join(ranges, self.key).select(
            *columns, *alias_exprs(**{PARTITION: partition_expr})
        )
        sorted_facts = facts_with_partition.hint(
            "rebalance", PARTITION
        ).sortWithinPartitions(PARTITION, self.key)
        with layer.writing(self.versions) as folder:
            writes = [
                partial(PARQUET.write, placements, f"{folder}/keys"),
                partial(
                    PARQUET.write,
                    directory_with_ranges.sortWithinPartitions(
                        LAYER_COLUMN, *_PARTITION_RANGE_FIELDS
                    ),
                    f"{folder}/directory",
                ),
                partial(
                    sorted_facts.write.partitionBy(PARTITION).parquet, f"{folder}/facts"
                ),
            ]
            run_concurrently(self.spark, writes)

    def _ranges(
        self,
        layer: NewLayer,
        directory: DataFrame,
        order_by: Sequence[str],
        min_rows_per_partition: int,
    ) -> DataFrame:
        """Compute each key's first and last partition. A key that fits in one partition is never split."""
        sort_keys = directory.groupBy(self.key).agg(
            *alias_exprs(_place=f"min(struct({join_column_names(order_by)}))")
        )
        key_sizes = (
            layer.sizes.join(sort_keys, self.key, "left")
            .selectExpr("*", "_place.*", "0 AS _table")
            .drop("_place")
        )
        partition_size = max(
            min_rows_per_partition, math.ceil(layer.row_count() / MAX_PARTITIONS)
        )
        return (
            OrderedGroups.of(
                materialize(key_sizes, "sizes"), ["_table"], [*order_by, self.key]
            )
            .over(_reached=running_sum("_rows"))
            .with_columns(
                first_partition=f"int((_reached - _rows) DIV {partition_size})"
            )
            .with_columns(
                last_partition=f"first_partition + int((_rows - 1) DIV {partition_size})"
            )
            .rows()
            .select(*layer.sizes.columns, *_PARTITION_RANGE_FIELDS)
        )
