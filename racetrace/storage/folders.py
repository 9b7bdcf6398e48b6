"""Ready markers, folder listings and path helpers for any file system that Spark can access."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import SparkSession

READY_MARKER = "_READY"


def mark_ready(spark: SparkSession, folder: str) -> None:
    """Write the marker file that tells readers the folder is complete. Call this after all other writes."""
    file_system, marker_path = _resolve_hadoop_path(spark, f"{folder}/{READY_MARKER}")
    file_system.create(marker_path).close()


def is_ready(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the ready marker."""
    return exists(spark, f"{folder}/{READY_MARKER}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder and its subfolders."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualified(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert the path to a URI that tasks can open with Arrow's file systems."""
    return quote(qualified(spark, path), safe="/:@").replace("s3a://", "s3://", 1)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
