"""Profile how position changes are distributed over each race, and cluster races by profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType

from racetrace.functions.expressions import alias_exprs
from racetrace.functions.timestamps import micros_between
from racetrace.racing.log import filter_complete_records, schedule
from racetrace.schemas import DOUBLE, LONG, build_schema
from racetrace.storage.versioned import VersionedTable

NUM_TIME_BINS = 10

RACE_CLUSTER_SCHEMA = build_schema(
    cluster=LONG, races=LONG, mean_profile=ArrayType(DOUBLE)
)


def compute_action_profiles(sessions: DataFrame, positions: DataFrame) -> DataFrame:
    """Count each session's ``changes`` during its scheduled time, and their shares in ``NUM_TIME_BINS`` equal bins."""
    time_bin_expr = f"{micros_between('starts', 'instant')} * {NUM_TIME_BINS} DIV {micros_between('starts', 'ends')}"
    bin_shares = ", ".join(
        f"count_if(span = {i}) / count(*)" for i in range(NUM_TIME_BINS)
    )
    return (
        filter_complete_records(
            positions.join(
                schedule(sessions).select("session_key", "starts", "ends"),
                "session_key",
            )
        )
        .where("instant >= starts AND instant < ends")
        .select(
            "session_key", "driver_number", "instant", *alias_exprs(span=time_bin_expr)
        )
        .distinct()
        .groupBy("session_key")
        .agg(*alias_exprs(changes="count(*)", profile=f"array({bin_shares})"))
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int, target_path: str, max_steps: int = 1000
) -> DataFrame:
    """Add each stored profile's k-means ``cluster`` and its ``distance`` from that cluster's centroid.

    Cluster centroids and sizes are written to ``target_path``. Raises ``RuntimeError`` if k-means does not
    converge within ``max_steps`` iterations.
    """
    # Spark's k-means requires at least two distinct points.
    if len(profiles.select("profile").distinct().take(2)) < 2:
        assignments = profiles.selectExpr("*", "0L AS cluster")
    else:
        features = profiles.withColumn("features", array_to_vector("profile"))
        model = KMeans(k=num_clusters, seed=0, maxIter=max_steps + 1).fit(features)
        if model.summary.numIter > max_steps:
            raise RuntimeError(f"the clusters have not settled after {max_steps} steps")
        assignments = model.transform(features).select(
            *profiles.columns, *alias_exprs(cluster="bigint(prediction)")
        )

    cluster_table = VersionedTable(
        profiles.sparkSession, target_path, RACE_CLUSTER_SCHEMA
    )
    bin_means = ", ".join(f"avg(profile[{i}])" for i in range(NUM_TIME_BINS))
    cluster_table.replace(
        assignments.groupBy("cluster").agg(
            *alias_exprs(races="count(*)", mean_profile=f"array({bin_means})")
        )
    )
    squared_distance_expr = " + ".join(
        f"pow(profile[{i}] - mean_profile[{i}], 2)" for i in range(NUM_TIME_BINS)
    )
    # Safe to broadcast: the table has only one row per cluster.
    with_centroids = assignments.join(broadcast(cluster_table.read()), "cluster")
    return with_centroids.select(
        *assignments.columns, *alias_exprs(distance=f"sqrt({squared_distance_expr})")
    )
