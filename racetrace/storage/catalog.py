"""Manage tables and views in the Spark catalog for SQL access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from racetrace.functions.expressions import join_column_names, literal, quoted
from racetrace.storage.folders import qualified
from racetrace.storage.workspace import new_work_folder


@dataclass(frozen=True)
class BucketSpec:
    """A table's bucketing: rows are hashed into ``count`` buckets by ``columns`` and sorted by the same columns."""

    count: int
    columns: tuple[str, ...]

    def clause(self) -> str:
        """Return the bucketing clause for a ``CREATE TABLE`` statement."""
        return f"CLUSTERED BY ({join_column_names(self.columns)}) SORTED BY ({join_column_names(self.columns)}) INTO {self.count:d} BUCKETS"


class Database:
    """A catalog database of Parquet tables, created at ``folder`` if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, folder: str) -> None:
        self.spark = spark
        self.name = name
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {literal(qualified(spark, folder))}"
        )

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator[Database]:
        """Yield an empty database in a new work folder and drop both on exit. External table files are kept."""
        database = cls(
            spark, f"racetrace_{uuid.uuid4().hex}", new_work_folder(spark, "database")
        )
        try:
            yield database
        finally:
            spark.sql(f"DROP DATABASE {database.name} CASCADE")

    def create_if_absent(self, table: str, schema: StructType) -> None:
        """Create an empty table with the given schema. An existing table keeps its rows and schema."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name(table)} ({schema.toDDL()}) USING parquet"
        )

    def attach(
        self,
        table: str,
        schema: StructType,
        path: str,
        bucket_spec: BucketSpec | None = None,
    ) -> None:
        """Register Parquet files as an external table, replacing any external table with the same name."""
        name = self.full_name(table)
        catalog = self.spark.catalog
        if catalog.tableExists(name) and catalog.getTable(name).tableType == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {name}")
        bucket_clause = "" if bucket_spec is None else bucket_spec.clause()
        location = literal(qualified(self.spark, path))
        self.spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION {location}"
        )

    def write_buckets(
        self, table: str, df: DataFrame, bucket_spec: BucketSpec, path: str
    ) -> None:
        """Write a new external table to a new folder, with one sorted file per bucket."""
        writer = df.repartition(bucket_spec.count, *bucket_spec.columns).write.option(
            "path", qualified(self.spark, path)
        )
        writer = writer.bucketBy(bucket_spec.count, *bucket_spec.columns).sortBy(
            *bucket_spec.columns
        )
        writer.saveAsTable(self.full_name(table), format="parquet")

    def define(self, view: str, sql: str) -> None:
        """Create or replace a view. ``sql`` must use fully qualified table names."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(view)} AS {sql}")

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Overwrite a table's rows and schema with those of ``df``."""
        df.write.saveAsTable(self.full_name(table), format="parquet", mode="overwrite")

    def table(self, table: str) -> DataFrame:
        """Return a table as a DataFrame."""
        return self.spark.table(self.full_name(table))

    def query(self, sql: str, **parameters: object) -> DataFrame:
        """Run SQL, resolving unqualified table names in this database and binding ``:name`` parameters."""
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(quoted(self.name))
        try:
            return self.spark.sql(sql, args=parameters)
        finally:
            catalog.setCurrentDatabase(previous_database)

    def profile(self, *tables: str) -> DataFrame:
        """Return one row per table column with its data type, the table's row count and its non-null count."""

        def profile_table(table: str) -> DataFrame:
            df = self.table(table)
            stack_args = ", ".join(
                f"{literal(column.name)}, {literal(column.dataType.simpleString())}, count({quoted(column.name)})"
                for column in df.schema
            )
            return df.selectExpr(
                f"{literal(table)} AS table_name",
                "count(*) AS row_count",
                f"stack({len(df.schema)}, {stack_args}) AS (column_name, data_type, non_null)",
            )

        profiles = reduce(DataFrame.union, map(profile_table, tables))
        return profiles.select(
            "table_name", "column_name", "data_type", "row_count", "non_null"
        )

    def full_name(self, table: str) -> str:
        """Return the quoted, fully qualified table name."""
        return f"{quoted(self.name)}.{quoted(table)}"
