"""Utilities for embedding vectors and double-precision cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from racetrace.functions.expressions import alias_exprs
from racetrace.llm.arrays import list_array_to_matrix

_IS_VALID_EMBEDDING = """forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
                    AND exists(embedding, x -> x != 0)"""


def deduplicate_by_vec_id(vectors: DataFrame) -> DataFrame:
    """Return one row per non-null ``vec_id``, with its lexicographically smallest valid embedding, or null if none.

    An embedding is invalid if it is null, empty or all zeros, or contains a null or non-finite component.
    """
    return (
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id",
            f"if({_IS_VALID_EMBEDDING}, embedding, NULL) AS embedding",
        )
        .where("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(*alias_exprs(embedding="min(embedding)"))
    )


def batch_by_dimension(
    batches: Iterator[pa.RecordBatch], max_rows: int = 1024
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_rows`` rows and a single embedding dimension."""
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        for group in (batch.filter(lengths == length) for length in np.unique(lengths)):
            yield from (
                group.slice(start, max_rows) for start in range(0, len(group), max_rows)
            )


class VectorBlock(NamedTuple):
    """Vectors of equal dimension, each scaled by a power of two so squaring cannot overflow. Cosines are unaffected."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> VectorBlock:
        """Build a block from a non-empty table or record batch."""
        values = list_array_to_matrix(rows["embedding"]).astype(float)
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(
            rows["vec_id"].to_numpy(), values, np.sqrt((values * values).sum(axis=1))
        )

    def take(self, rows: np.ndarray | slice) -> VectorBlock:
        """Return a block containing the selected rows."""
        return VectorBlock(self.ids[rows], self.values[rows], self.norms[rows])

    def units(self) -> np.ndarray:
        """Return the L2-normalised vectors."""
        return self.values / self.norms[:, None]

    def cosines(self, other: VectorBlock) -> np.ndarray:
        """Return the pairwise cosine similarity matrix between this block and ``other``."""
        return self.values @ other.values.T / np.outer(self.norms, other.norms)

    def cosines_with(self, other: VectorBlock, row: int) -> np.ndarray:
        """Return each vector's cosine similarity with one row of ``other``.

        Identical vectors get exactly the same result, regardless of which block they are in.
        """
        return (self.values * other.values[row]).sum(axis=1) / (
            self.norms * other.norms[row]
        )
