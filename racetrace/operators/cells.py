"""Executor-side routines for the nearest-neighbour search."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from racetrace.workers import register_pickle_by_value

register_pickle_by_value(__name__)

SEARCH_RESULT_SCHEMA = "id bigint, neighbours array<bigint>, distances array<double>, reach double, compared bigint"

_QUERY_BATCH_SIZE = 64
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class KDTree:
    """A balanced k-d tree stored as arrays, where node n has children 2n and 2n + 1."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> tuple[KDTree, np.ndarray]:
        """Build a tree of the given ``depth``, splitting each node at the median of its highest-variance axis.

        Also returns the point indices of each leaf, padded with -1 so that all leaves have the same size.
        """
        padded_size = max(1, math.ceil(len(points) / (1 << depth))) << depth
        indices = np.arange(padded_size)[None]
        axes = [[0]]
        thresholds = [[0.0]]
        for _ in range(depth):
            node_points = points[indices % len(points)]
            axes.append(node_points.var(axis=1).argmax(axis=1))
            values = node_points[np.arange(len(node_points)), :, axes[-1]]
            order = values.argsort(axis=1)
            half = indices.shape[1] // 2
            thresholds.append(
                np.take_along_axis(values, order[:, half - 1 : half + 1], axis=1).mean(
                    axis=1
                )
            )
            indices = np.take_along_axis(indices, order, axis=1).reshape(-1, half)
        return cls(np.concatenate(axes), np.concatenate(thresholds)), np.where(
            indices < len(points), indices, -1
        )

    def nearest(
        self, points: np.ndarray, num_leaves: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's ``num_leaves`` nearest leaves and their distances, its containing leaf first."""
        nodes = np.ones((len(points), 1), np.int64)
        rows = np.arange(len(points))[:, None]
        # Squared distance from each point to each node's bounding box, per axis and summed over all axes.
        axis_sq_dist = np.zeros((len(points), 1, points.shape[1]))
        sq_dist = np.zeros(nodes.shape)
        for _ in range(len(self.cuts).bit_length() - 1):
            axes = self.axes[nodes]
            slots = np.arange(nodes.shape[1])
            offsets = points[rows, axes] - self.cuts[nodes]
            child_sq_dist = np.hstack(
                [sq_dist, sq_dist - axis_sq_dist[rows, slots, axes] + offsets**2]
            )
            closest = child_sq_dist.argsort(axis=1, kind="stable")[:, :num_leaves]
            is_far, parent = np.divmod(closest, len(slots))
            nodes = (2 * nodes + (offsets > 0))[rows, parent] ^ is_far
            axis_sq_dist = axis_sq_dist[rows, parent]
            sq_dist = child_sq_dist[rows, closest]
            point, slot = np.nonzero(is_far)
            axis_sq_dist[point, slot, axes[point, parent[point, slot]]] = (
                offsets[point, parent[point, slot]] ** 2
            )
        return nodes - len(self.cuts), np.sqrt(np.maximum(sq_dist, 0))


def search_region(
    queries: pa.Table, candidates: pa.Table, k: int, cell_size: int, num_probes: int
) -> pa.Table:
    """Find each query's ``k`` nearest candidates, probing up to ``num_probes`` closest cells within its ``reach``.

    The returned ``reach`` is the search radius for other regions: a cell beyond it cannot improve the result or is
    not among the closest cells. Ties are broken by the smaller id.
    """
    ids = candidates["id"].to_numpy()
    vectors = to_vector_matrix(candidates)
    tree, cell_members = KDTree.fit(vectors, compute_tree_depth(len(ids), cell_size))
    result_batches = []
    for batch in filter(len, queries.to_batches(_QUERY_BATCH_SIZE)):
        points = to_vector_matrix(batch)
        cell_ids, bounds = tree.nearest(points, num_probes)
        in_radius = bounds <= batch["reach"].to_numpy()[:, None]
        probed_idx = np.where(in_radius[..., None], cell_members[cell_ids], -1).reshape(
            len(points), -1
        )
        query, slot = np.nonzero(probed_idx >= 0)
        distances = np.full((len(points), max(probed_idx.shape[1], k)), np.inf)
        distances[query, slot] = np.linalg.norm(
            points[query] - vectors[probed_idx[query, slot]], axis=1
        )

        radii = np.partition(distances, k - 1, axis=1)[:, k - 1]
        query, slot = np.nonzero((distances <= radii[:, None]) & np.isfinite(distances))
        order = np.lexsort(
            (ids[probed_idx[query, slot]], distances[query, slot], query)
        )
        query, slot = query[order], slot[order]
        offsets = pa.array(
            np.searchsorted(query, np.arange(len(points) + 1)), pa.int32()
        )
        columns = {
            "id": batch["id"],
            "neighbours": pc.list_slice(
                pa.ListArray.from_arrays(offsets, ids[probed_idx[query, slot]]), 0, k
            ),
            "distances": pc.list_slice(
                pa.ListArray.from_arrays(offsets, distances[query, slot]), 0, k
            ),
            "reach": (
                np.minimum(radii, bounds[:, -1])
                if len(cell_members) > num_probes
                else radii
            )
            + _ROUNDING_TOLERANCE,
            "compared": np.count_nonzero(probed_idx >= 0, axis=1),
        }
        result_batches.append(pa.record_batch(columns))
    return pa.Table.from_batches(result_batches)


def compute_tree_depth(num_points: int, leaf_size: int) -> int:
    """Return the minimum tree depth that gives at most ``leaf_size`` points per leaf."""
    return (max(1, math.ceil(num_points / leaf_size)) - 1).bit_length()


def to_vector_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``vector`` column of a non-empty table or batch to a 2-D array."""
    return np.asarray(pc.list_flatten(table["vector"])).reshape(len(table), -1)
