"""File formats for storing and publishing results."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with the read and write options needed for a lossless round trip."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, folder: str) -> None:
        """Write a DataFrame to a folder, which must not already exist."""
        df.write.save(folder, self.name, **self.write_options)

    def read(self, spark: SparkSession, schema: StructType, *folders: str) -> DataFrame:
        """Read the folders into one DataFrame. With no folders, return an empty DataFrame with the given schema."""
        if not folders:
            return create_empty_df(spark, schema)
        return spark.read.load(list(folders), self.name, schema, **self.read_options)


PARQUET = FileFormat("parquet")

# JSON Lines. By default Spark would omit null fields and truncate timestamps to milliseconds.
JSON_RECORDS = FileFormat(
    "json",
    write_options={
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
    read_options={"mode": "FAILFAST"},
)

# Gzipped JSON Lines, for exports that repeat their field names for every log record. Gzip is not splittable, so
# large exports roll over into multiple files.
GZIPPED_JSON_RECORDS = replace(
    JSON_RECORDS,
    write_options={
        **JSON_RECORDS.write_options,
        "compression": "gzip",
        "zlib.compress.level": "THREE",
        "maxRecordsPerFile": "500000",
    },
)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(lit(None).cast(column.dataType).alias(column.name) for column in schema)
    )
