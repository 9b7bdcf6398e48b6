"""Helpers for building and checking small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Simulate a cluster with many small tasks and no partition coalescing.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.shuffle.partitions": "5",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row bucket digest rank tie count total part parts block kept entities identity first variant size payload
    document arc term label copies dimensions record_id
""".split()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def embeddings(
    spark: SparkSession, rows: list[tuple], element_type: str = "double"
) -> DataFrame:
    return make_df(spark, f"vec_id bigint, embedding array<{element_type}>", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in CONFLICTING_COLUMNS, with the name as its value."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def random_words(
    rng: random.Random, count: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def cosine_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def reference_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def max_share_deviation(order: list, shares: dict) -> float:
    """Return the maximum deviation, in slots, of any source from its target share over all prefixes.

    The deviation peaks just before or after one of the source's slots, or at the end of the schedule.
    """
    counts, max_deviation = Counter(), 0
    for slot, source in enumerate(order):
        max_deviation = max(
            max_deviation,
            shares[source] * slot - counts[source],
            counts[source] + 1 - shares[source] * (slot + 1),
        )
        counts[source] += 1
    return max(
        max_deviation,
        *(share * len(order) - counts[source] for source, share in shares.items()),
    )


def plan_uses_python(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
