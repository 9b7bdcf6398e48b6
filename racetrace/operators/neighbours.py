"""K-nearest-neighbour search for low-dimensional vectors, with a bounded number of comparisons per point."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from racetrace.functions.expressions import alias_exprs
from racetrace.operators.cells import (
    SEARCH_RESULT_SCHEMA,
    KDTree,
    compute_tree_depth,
    search_region,
    to_vector_matrix,
)
from racetrace.storage.workspace import materialize
from racetrace.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_SAMPLES_PER_REGION = 16
# Caps the sample size. Beyond a few billion points, regions grow in size rather than number; cell size is unaffected.
_MAX_REGIONS = 1 << 16
_POINT_BATCH_SIZE = 256


def find_nearest_neighbours(
    points: DataFrame, k: int, **search_options: int
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each point (``id``, ``vector``) as ``rank``, ``neighbour`` and ``distance``.

    ``search_options`` are passed to :class:`KNNSearch`, which documents when the result is exact. Duplicate vectors
    are queried once and contribute at most ``k + 1`` candidate ids, so heavy duplication adds no search cost. Ties
    are broken by the smaller id.
    """
    k_with_self = k + 1
    numbered_df = points.selectExpr(
        "id", "vector", "row_number() OVER (PARTITION BY vector ORDER BY id) AS copy"
    )
    candidates = materialize(numbered_df.where(f"copy <= {k_with_self}"), "points")
    queries = candidates.where("copy = 1").drop("copy")
    top_k_df = (
        KNNSearch(candidates.drop("copy"), k_with_self, **search_options)
        .run(queries)
        .groupBy("id")
        .agg(
            *alias_exprs(
                found="flatten(collect_list(arrays_zip(distances, neighbours)))"
            )
        )
        .selectExpr("id", f"slice(sort_array(found), 1, {k_with_self}) AS closest")
    )
    neighbours_expr = f"slice(filter(closest, found -> found.neighbours != id), 1, {k})"
    return (
        points.join(queries.join(top_k_df, "id").drop("id"), "vector")
        .selectExpr("id", f"posexplode({neighbours_expr}) AS (place, found)")
        .selectExpr(
            "id",
            "bigint(place + 1) AS rank",
            "found.neighbours AS neighbour",
            "found.distances AS distance",
        )
    )


class KNNSearch:
    """Best-first search for the ``k`` nearest neighbours among materialized candidates.

    A k-d tree fitted on a sample partitions the space into regions of about ``region_size`` points, one per task.
    Each task splits its region into cells of at most ``cell_size`` points. A query probes the nearest cells of its
    home region, then any cells in other regions that are closer than both the last probed cell and its farthest
    neighbour so far. The result is exact unless more than ``probes`` cells lie within a point's neighbour radius;
    in ten dimensions the defaults give over 98% recall.
    """

    def __init__(
        self,
        candidates: DataFrame,
        k: int,
        cell_size: int = 16,
        probes: int = 128,
        region_size: int = 65_536,
    ) -> None:
        num_candidates = max(candidates.count(), 1)
        depth = compute_tree_depth(
            num_candidates, max(region_size, math.ceil(num_candidates / _MAX_REGIONS))
        )
        sample_size = _SAMPLES_PER_REGION << depth
        sample_df = (
            candidates.select("vector")
            .sample(fraction=min(1.0, sample_size / num_candidates), seed=0)
            .limit(2 * sample_size)
        )
        self._regions, _ = KDTree.fit(
            to_vector_matrix(sample_df.toArrow()) if depth else np.zeros((1, 1)), depth
        )
        self._settings = k, cell_size, probes
        self._candidates = self._routed(candidates, at_home=True)

    def run(self, queries: DataFrame) -> DataFrame:
        """Return ``neighbours``, ``distances`` and the ``compared`` count for each query and searched region."""
        home_results = materialize(
            self._searched(self._routed(queries, at_home=True)), "neighbours"
        )
        if len(self._regions.cuts) == 1:
            return home_results
        bounded_queries = queries.join(home_results.select("id", "reach"), "id")
        return home_results.union(
            self._searched(self._routed(bounded_queries, at_home=False))
        )

    def _searched(self, routed_queries: DataFrame) -> DataFrame:
        settings = self._settings
        empty_result = to_arrow_schema(
            StructType.fromDDL(SEARCH_RESULT_SCHEMA)
        ).empty_table()

        def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return (
                search_region(queries, candidates, *settings)
                if len(queries) and len(candidates)
                else empty_result
            )

        return (
            routed_queries.groupBy("region")
            .cogroup(self._candidates.groupBy("region"))
            .applyInArrow(search, SEARCH_RESULT_SCHEMA)
        )

    def _routed(self, points: DataFrame, at_home: bool) -> DataFrame:
        """Assign each point its home ``region`` if ``at_home``, else emit a row per other region within its ``reach``."""
        regions, probes = self._regions, self._settings[2]

        def assign_regions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for offset in range(0, len(batch), _POINT_BATCH_SIZE):
                    chunk = batch.slice(offset, _POINT_BATCH_SIZE)
                    region_ids, lower_bounds = regions.nearest(
                        to_vector_matrix(chunk), 1 if at_home else probes
                    )
                    probe_mask = lower_bounds <= chunk["reach"].to_numpy()[:, None]
                    probe_mask[:, 0] = at_home
                    yield chunk.take(np.nonzero(probe_mask)[0]).append_column(
                        "region", pa.array(region_ids[probe_mask])
                    )

        points_with_radius = points.selectExpr(
            "id", "vector", "double('Infinity') AS reach" if at_home else "reach"
        )
        return points_with_radius.mapInArrow(
            assign_regions,
            "id bigint, vector array<double>, reach double, region bigint",
        )
