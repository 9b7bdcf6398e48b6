"""Range-partition vectors into cells by random projections, so that a search can prune cells."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from racetrace.llm.arrays import list_array_to_matrix, matrix_to_list_array
from racetrace.llm.vectors import VectorBlock, batch_by_dimension

MAX_LEVELS = 14
# Split points are medians of a sample with about this many vectors per cell, or at most about half a million in total.
SAMPLES_PER_CELL = 32


@dataclass(frozen=True)
class ProjectionPartitioner:
    """A random projection tree with one projection per level. Node ``n`` splits into ``2 n`` and ``2 n + 1``."""

    cuts: np.ndarray
    seed: int = 1

    @classmethod
    def fit(cls, vectors: DataFrame, cell_size: int) -> ProjectionPartitioner:
        """Fit split points for about ``cell_size`` vectors per cell or fewer. Poor splits affect speed, not recall."""
        num_vectors = vectors.count()
        partitioner = cls(
            np.zeros(
                1
                << min((max(num_vectors - 1, 0) // cell_size).bit_length(), MAX_LEVELS)
            )
        )
        if partitioner.levels == 0:
            return partitioner

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batch_by_dimension(batches):
                yield pa.record_batch(
                    {
                        "values": matrix_to_list_array(
                            partitioner._projected(VectorBlock.of(batch))
                        )
                    }
                )

        sample_modulus = max(
            1, num_vectors // (SAMPLES_PER_CELL * max(len(partitioner.cuts), 128))
        )
        sample = vectors.where(
            f"pmod(xxhash64(vec_id), {sample_modulus}) = 0"
        ).mapInArrow(project, "values array<double>")
        cuts = np.zeros_like(partitioner.cuts)
        points_by_node = {1: list_array_to_matrix(sample.toArrow()["values"])}
        for node in range(1, len(cuts)):
            points = points_by_node.pop(node)
            values = points[:, node.bit_length() - 1]
            cuts[node] = np.median(values) if len(values) else 0
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[values <= cuts[node]],
                points[values > cuts[node]],
            )
        return cls(cuts)

    @property
    def levels(self) -> int:
        """The number of projections. There are ``2 ** levels`` cells."""
        return len(self.cuts).bit_length() - 1

    def cells(self, vectors: VectorBlock) -> np.ndarray:
        """Return the zero-based cell index of each vector."""
        nodes = np.ones(len(vectors.ids), np.int64)
        for values in self._projected(vectors).T:
            nodes = 2 * nodes + (values > self.cuts[nodes])
        return nodes - len(self.cuts)

    def touched(
        self, vectors: VectorBlock, radii: np.ndarray, miss_probability: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired arrays of row indices and the cells that overlap each row's projected search intervals.

        A neighbour within a vector's radius falls outside these cells with probability at most ``miss_probability``.
        """
        z_score = (
            NormalDist().inv_cdf(1 - miss_probability / max(self.levels, 1))
            if miss_probability
            else np.inf
        )
        rows = np.arange(len(radii))
        nodes = np.ones(len(radii), np.int64)
        for values in self._projected(vectors).T:
            split_offset = values[rows] - self.cuts[nodes]
            margin = radii[rows] * z_score
            visit_left = split_offset <= margin
            visit_right = split_offset > -margin
            rows = np.append(rows[visit_left], rows[visit_right])
            nodes = np.append(2 * nodes[visit_left], 2 * nodes[visit_right] + 1)
        return rows, nodes - len(self.cuts)

    def _projected(self, vectors: VectorBlock) -> np.ndarray:
        directions = np.random.default_rng(self.seed).standard_normal(
            (vectors.values.shape[1], self.levels)
        )
        return vectors.units() @ directions
