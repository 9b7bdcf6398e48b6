"""A dimension and a fact table that are shuffled and sorted once on write instead of on every join.

Both are bucketed and sorted by the join key and a sub-bucket salt, the ``share`` column. The facts of a hot key are
salted across many sub-buckets, which hash to different buckets, and its dimension rows are replicated once per
sub-bucket. Every other key uses only sub-bucket 0.

A refresh writes the facts of changed keys to an additional table with the same bucketing, so joins stay shuffle-free.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import IntegerType, StructType

from racetrace.functions.expressions import join_column_names, alias_exprs, quoted
from racetrace.schemas import LONG, build_schema
from racetrace.session import run_concurrently, get_shuffle_partitions
from racetrace.storage.catalog import BucketSpec, Database
from racetrace.storage.formats import PARQUET
from racetrace.storage.placements import (
    LAYER_COLUMN,
    PLACEMENT_FIELDS,
    NewLayer,
    has_same_rows,
)
from racetrace.storage.versioned import Version, VersionStore

SUB_BUCKET_COLUMN = "share"

# Sub-buckets are assigned to buckets by hash, so bucket sizes only balance if each bucket gets enough of them.
_SUB_BUCKETS_PER_BUCKET = 32
_VERSION_TAG = "buckets"


class BucketedJoin:
    """A dimension and a fact table whose only common column is the join ``key``. Both are updated atomically."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        dimension: StructType,
        facts: StructType,
    ) -> None:
        self.spark = spark
        self.key = key
        self.versions = VersionStore(spark, root)
        self._dimension = dimension.names
        self._facts = facts.names
        self._stored = {
            "dimension": build_schema(
                *dimension, **{SUB_BUCKET_COLUMN: LONG, LAYER_COLUMN: IntegerType()}
            ),
            "facts": build_schema(*facts, **{SUB_BUCKET_COLUMN: LONG}),
            "keys": build_schema(
                facts[key],
                **PLACEMENT_FIELDS,
                _shares=LONG,
                **{SUB_BUCKET_COLUMN: LONG},
            ),
        }

    def replace(
        self, dimension: DataFrame, facts: DataFrame, num_buckets: int | None = None
    ) -> None:
        """Overwrite both tables with one file per bucket. ``num_buckets`` defaults to the shuffle partition count."""
        bucket_spec = BucketSpec(
            num_buckets or get_shuffle_partitions(self.spark),
            (self.key, SUB_BUCKET_COLUMN),
        )
        self._write(
            NewLayer.of_all(facts.select(*self._facts), self.key),
            dimension.select(*self._dimension),
            bucket_spec,
        )

    def refresh(
        self,
        dimension: DataFrame,
        facts: DataFrame,
        affected_keys: DataFrame | None = None,
    ) -> bool:
        """Like :meth:`replace`, but write only the facts of changed keys. Return whether anything changed.

        Args:
            affected_keys: a superset of the keys whose facts changed or were deleted. If given, the facts of other
                keys are not read.
        """
        if not (current_versions := self.versions.current()):
            self.replace(dimension, facts)
            return True

        def read_stored(name: str) -> DataFrame:
            df = PARQUET.read(
                self.spark, self._stored[name], f"{current_versions[-1].folder}/{name}"
            )
            return df.where(f"{SUB_BUCKET_COLUMN} = 0").drop(SUB_BUCKET_COLUMN)

        dimension = dimension.select(*self._dimension)
        layer = NewLayer.of_changes(
            facts.select(*self._facts),
            self.key,
            self.versions,
            read_stored("keys"),
            affected_keys,
        )
        if not layer.changes_facts and has_same_rows(
            dimension, read_stored("dimension")
        ):
            return False
        self._write(layer, dimension, self._layout_of(current_versions[-1]))
        return True

    def attach(
        self, database: Database, dimension: str, facts: str, joined_view: str
    ) -> None:
        """Register views with the given names for the current rows of each table and for their inner join.

        None of the views needs a shuffle or a sort. Call again after :meth:`replace` or :meth:`refresh`, or in a new
        catalog.
        """
        if not (current_versions := self.versions.current()):
            raise FileNotFoundError(f"no bucketed tables in {self.versions.root}")

        def register_table(table: str, name: str, version: Version) -> str:
            database.attach(
                table,
                self._stored[name],
                f"{version.folder}/{name}",
                self._layout_of(version),
            )
            return database.full_name(table)

        dimension_table = register_table(
            f"{dimension}_buckets", "dimension", current_versions[-1]
        )
        keys_table = register_table(f"{facts}_keys", "keys", current_versions[-1])
        layer_tables = [
            register_table(f"{facts}_buckets{n or ''}", "facts", version)
            for n, version in enumerate(current_versions)
        ]

        def build_join_clause(table: str, layer_number: int) -> str:
            return f"JOIN (SELECT * FROM {table} WHERE {LAYER_COLUMN} = {layer_number}) USING ({quoted(self.key)}, {SUB_BUCKET_COLUMN})"

        def create_view(view: str, columns: list[str], sources: list[str]) -> None:
            selects = (
                f"SELECT {join_column_names(dict.fromkeys(columns))} FROM {source}"
                for source in sources
            )
            database.define(view, " UNION ALL ".join(selects))

        create_view(
            dimension,
            self._dimension,
            [f"{dimension_table} WHERE {SUB_BUCKET_COLUMN} = 0"],
        )
        # The latest layer has no superseded rows, so only older layers need the semi join.
        filtered_layers = [
            f"{table} SEMI {build_join_clause(keys_table, n)}"
            for n, table in enumerate(layer_tables[:-1])
        ]
        create_view(facts, self._facts, [*filtered_layers, layer_tables[-1]])
        joins = [
            f"{table} {build_join_clause(dimension_table, n)}"
            for n, table in enumerate(layer_tables)
        ]
        create_view(joined_view, [self.key, *self._dimension, *self._facts], joins)

    def _layout_of(self, version: Version) -> BucketSpec:
        return BucketSpec(
            int(version.tag.removeprefix(_VERSION_TAG)), (self.key, SUB_BUCKET_COLUMN)
        )

    def _write(
        self, layer: NewLayer, dimension: DataFrame, bucket_spec: BucketSpec
    ) -> None:
        rows_per_sub_bucket = (
            layer.row_count() // (bucket_spec.count * _SUB_BUCKETS_PER_BUCKET) + 1
        )
        sub_bucket_counts = layer.sizes.select(
            "*", *alias_exprs(_shares=f"(_rows - 1) DIV {rows_per_sub_bucket} + 1")
        )
        # Safe to broadcast: there are always fewer hot keys than the target number of sub-buckets.
        hot_keys = broadcast(
            sub_bucket_counts.where("_shares > 1").select(self.key, "_shares")
        )
        keys = layer.placements(sub_bucket_counts).select(
            "*",
            *alias_exprs(**{SUB_BUCKET_COLUMN: "explode(sequence(0L, _shares - 1))"}),
        )
        salt = expr(
            f"pmod(xxhash64({join_column_names(self._facts)}), coalesce(_shares, 1))"
        )
        tables = {
            "keys": keys,
            "dimension": dimension.join(keys, self.key, "left").fillna(
                {SUB_BUCKET_COLUMN: 0}
            ),
            "facts": layer.facts.join(hot_keys, self.key, "left").withColumn(
                SUB_BUCKET_COLUMN, salt
            ),
        }
        # Spark only supports bucketed writes to catalog tables. The files remain after the catalog entry is dropped.
        with layer.writing(
            self.versions, f"{_VERSION_TAG}{bucket_spec.count}"
        ) as folder, Database.temporary(self.spark) as temp_db:

            def write_table(name: str) -> None:
                temp_db.write_buckets(
                    name,
                    tables[name].select(*self._stored[name].names),
                    bucket_spec,
                    f"{folder}/{name}",
                )

            run_concurrently(
                self.spark, [partial(write_table, name) for name in tables]
            )
