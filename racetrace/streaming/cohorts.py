"""A data layout that lets a micro-batch read only the history of its own keys, regardless of key count.

Keys are not correlated with time, so looking up a thousand of them would hit every file of a table sorted by key.
However, keys that first appear together stay active together. A key's *cohort* is the number of the batch in which it
first appeared. Stored rows carry their cohort and are sorted by it, so a batch can prune files by its few cohorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from racetrace.operators.pruning import prune_by_keys
from racetrace.schemas import LONG, build_schema
from racetrace.storage.versioned import VersionedTable
from racetrace.storage.workspace import materialize
from racetrace.streaming.job import parse_batch_number


class CohortIndex:
    """Persistent mapping from every key seen so far to its ``cohort``."""

    def __init__(self, spark: SparkSession, folder: str, key: StructField) -> None:
        self.key = key.name
        self.layout = ("cohort", key.name)
        self.table = VersionedTable(
            spark, folder, build_schema(key, cohort=LONG), layout=[key.name]
        )

    def of_batch(self, batch_df: DataFrame, tag: str) -> DataFrame:
        """Register new keys and return the batch's distinct keys with their cohorts. Idempotent on replay."""
        keys = (
            batch_df.select(self.key)
            .distinct()
            .join(self.table.read(), self.key, "left")
        )
        members = materialize(
            keys.fillna({"cohort": parse_batch_number(tag)}), "members"
        )
        self.table.append(members.where(f"cohort = {parse_batch_number(tag)}"), tag)
        return members


def get_member_history(history: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``history`` whose key is in ``members``, pruning files by cohort and key."""
    return (
        prune_by_keys(history, members, "cohort", key)
        .join(members.select(key), key, "left_semi")
        .select(*history.columns)
    )
