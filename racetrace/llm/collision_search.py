"""Approximate nearest neighbour search by query-aware collision counting (Huang, Feng, Zhang, Fang and Ng, VLDB 2015).

The index holds one sorted array per random projection of the unit vectors. A vector *collides* with a query in a
projection if it falls in a window centred on the query's projected value. Vectors that collide in enough projections
become candidates and are scored exactly. Virtual rehashing widens the windows, without rebuilding the index, until the
search radius covers the k-th nearest vector found so far. Collision counts are updated incrementally.

Vectors are range-partitioned into shards on a separate set of projections. Each query searches its home shard first.
The resulting radius bounds its windows in all other shards, and it is routed only to the shards those windows overlap.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from racetrace.functions.expressions import alias_exprs
from racetrace.llm.arrays import combine, lengths_to_offsets, ranges
from racetrace.llm.frames import stored
from racetrace.llm.projection_ranges import ProjectionPartitioner
from racetrace.llm.vectors import VectorBlock, batch_by_dimension, deduplicate_by_vec_id
from racetrace.session import get_shuffle_partitions

_FEWEST_QUERIES_PER_TASK = 64
_MOST_QUERIES_PER_TASK = 4096
# Maximum Euclidean distance between two unit vectors.
_MAX_DISTANCE = 2.0
# Tolerance added to the search radius so that rounding errors do not drop equidistant vectors.
_EPSILON = 1e-6

_TILE_KEYS = ("shard", "block", "dimensions")

SearchResult = tuple[np.ndarray, np.ndarray]
# Arguments: the queries, the maximum search radius per query, the shard, and the number of neighbours.
SearchFn = Callable[[VectorBlock, np.ndarray, VectorBlock, int], Iterator[SearchResult]]


@dataclass(frozen=True)
class CollisionCountingSearch:
    """Collision-counting search with windows of ``width`` times the radius, which grows by at most ``ratio`` per round.

    ``miss`` bounds the probability that a vector within the radius stays below the collision threshold.
    """

    projections: int = 128
    width: float = 3.4
    first_radius: float = 0.25
    ratio: float = 2.0
    miss: float = 0.02
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            1 <= self.projections <= 1000
            and min(self.width, self.first_radius, self.ratio - 1) > 0
        ):
            raise ValueError(
                "need 1 to 1000 projections, a positive width and radius, and a ratio above 1"
            )

    def threshold(self) -> int:
        """Return the minimum number of collisions for a vector to become a candidate."""
        n = self.projections
        p = math.erf(self.width / 2 / math.sqrt(2))
        binomial_pmf = (
            math.comb(n, hits) * p**hits * (1 - p) ** (n - hits) for hits in range(n)
        )
        return sum(cdf <= self.miss for cdf in accumulate(binomial_pmf))

    def __call__(
        self, queries: VectorBlock, limits: np.ndarray, shard: VectorBlock, k: int
    ) -> Iterator[SearchResult]:
        """Yield, for each query, the ids and cosine similarities of the ``k`` nearest vectors found in the shard."""
        directions = np.random.default_rng(self.seed).standard_normal(
            (self.projections, shard.values.shape[1])
        )
        index = SortedProjections(directions @ shard.units().T)
        threshold = self.threshold()
        for query_idx, (centres, max_radius) in enumerate(
            zip(queries.units() @ directions.T, limits, strict=True)
        ):
            windows = QueryWindows(index, centres)
            unseen = shard.ids != queries.ids[query_idx]
            best = (shard.ids[:0], shard.norms[:0])
            radius = 0.0
            # If another shard has already bounded the radius, start there instead of growing it again.
            min_radius = self.first_radius if math.isinf(max_radius) else max_radius
            while radius < min(max_radius, _MAX_DISTANCE):
                radius = min(max(radius * self.ratio, min_radius), max_radius)
                is_candidate = (windows.widen(radius * self.width / 2) >= threshold) | (
                    radius >= _MAX_DISTANCE
                )
                candidates = shard.take(np.flatnonzero(is_candidate & unseen))
                unseen &= ~is_candidate
                scored = candidates.ids, candidates.cosines_with(queries, query_idx)
                best = _top_k(*map(np.concatenate, zip(best, scored, strict=True)), k)
                if len(best[0]) == k:
                    max_radius = min(
                        max_radius, math.sqrt(max(0.0, 2 - 2 * best[1][-1]))
                    )
            yield best


class SortedProjections:
    """Vector indices sorted by projected value, one run per projection, concatenated in ``rows``."""

    def __init__(self, projected: np.ndarray) -> None:
        order = np.argsort(projected, axis=1)
        self.size = order.shape[1]
        self.rows = order.ravel().astype(np.min_scalar_type(self.size))
        # Offset each projection into its own value range so that a single searchsorted call covers all of them.
        self._bound = np.abs(projected).max() + 1
        self._shifts = 2 * self._bound * np.arange(len(order))
        self._values = (
            np.take_along_axis(projected, order, axis=1) + self._shifts[:, None]
        ).ravel()

    def places(self, values: np.ndarray, side: str) -> np.ndarray:
        """Return the insertion points in ``rows`` for one value per projection."""
        return np.searchsorted(
            self._values,
            np.clip(values, -self._bound, self._bound) + self._shifts,
            side,
        )


class QueryWindows:
    """Tracks one query's window in each projection and the collision count of each vector."""

    def __init__(self, index: SortedProjections, centres: np.ndarray) -> None:
        self._index, self._centres = index, centres
        self._first = self._end = index.places(centres, "left")
        self._collisions = np.zeros(index.size, np.int64)

    def covered(self) -> int:
        """Return the total number of entries across all windows."""
        return int((self._end - self._first).sum())

    def widen(self, half_width: float) -> np.ndarray:
        """Expand the windows to ``half_width`` on each side and return the updated collision counts."""
        start = self._index.places(self._centres - half_width, "left")
        end = self._index.places(self._centres + half_width, "right")
        size = self._index.size
        offsets = self._index.size * np.arange(len(start))
        num_covered = (end - start).sum()
        # Once the windows cover nearly all entries, it is faster to count the complement.
        if len(self._index.rows) - num_covered < num_covered - self.covered():
            self._collisions = len(start) - self._counted(
                (offsets, start), (end, offsets + size)
            )
        else:
            self._collisions += self._counted((start, self._first), (self._end, end))
        self._first, self._end = start, end
        return self._collisions

    def _counted(self, *bounds: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        slices = (
            entries
            for starts, ends in bounds
            for entries in map(slice, starts.tolist(), ends.tolist())
        )
        return np.bincount(
            np.concatenate([self._index.rows[entries] for entries in slices]),
            None,
            self._index.size,
        )


def exhaustive(
    queries: VectorBlock, limits: np.ndarray, shard: VectorBlock, k: int
) -> Iterator[SearchResult]:
    """Run an exact brute-force search, which ``compute_recall`` uses as ground truth."""
    for query_idx, query_id in enumerate(queries.ids):
        not_self = shard.ids != query_id
        yield _top_k(
            shard.ids[not_self], shard.cosines_with(queries, query_idx)[not_self], k
        )


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    search: SearchFn = CollisionCountingSearch(),
    shard_size: int = 8192,
    shard_miss: float = 0.02,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and cosine ``score``.

    Every vector is indexed. ``shard_miss`` bounds the probability of skipping the shard that holds a true neighbour.
    A query never matches its own id. Ties are broken by the smaller id, and a query with at most ``k`` candidates
    returns all of them.

    Rows without an id or a valid direction are dropped, and ids are deduplicated; see ``deduplicate_by_vec_id``.
    Only vectors of the same dimension are compared. Other columns are ignored. Empty input gives an empty result.
    """
    if min(k, shard_size) < 1 or not 0 <= shard_miss < 0.5:
        raise ValueError(
            "k and the shard size must be positive, and the chance to miss a shard below one half"
        )
    queries, vectors = (
        stored(deduplicate_by_vec_id(df).dropna(), "vectors")
        for df in (queries, vectors)
    )
    layout = _ShardLayout.of(vectors, shard_size)
    vectors, queries = (
        stored(layout.with_own(df), "sharded") for df in (vectors, queries)
    )

    unbounded = queries.selectExpr("*", "double('Infinity') AS radius")
    home_matches = stored(_searched(unbounded, vectors, k, search), "found")
    radius_expr = (
        f"if(count(*) = {k}, sqrt(greatest(2 - 2 * min(score), 0)) + {_EPSILON}, NULL)"
    )
    radii = home_matches.groupBy(*alias_exprs(vec_id="query_id")).agg(
        *alias_exprs(radius=radius_expr)
    )
    bounded = queries.join(radii, "vec_id", "left").fillna({"radius": math.inf})
    other_matches = _searched(
        stored(layout.with_others(bounded, shard_miss), "visits"), vectors, k, search
    )

    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        home_matches.union(other_matches)
        .selectExpr("query_id", rank_expr, "vec_id", "score")
        .where(f"rank <= {k}")
    )


@dataclass(frozen=True)
class _ShardLayout:
    """Maps cell ``n`` to the shards in ``[offsets[n], offsets[n + 1])``. Oversized cells are split by hash."""

    ranges: ProjectionPartitioner
    offsets: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, shard_size: int) -> _ShardLayout:
        partitioner = ProjectionPartitioner.fit(vectors, shard_size)
        num_shards = np.ones(len(partitioner.cuts), np.int64)
        for cell, count in (
            cls(partitioner, lengths_to_offsets(num_shards))
            .with_own(vectors)
            .groupBy("shard")
            .count()
            .collect()
        ):
            num_shards[cell] = max(1, round(count / shard_size))
        return cls(partitioner, lengths_to_offsets(num_shards))

    def with_own(self, vectors: DataFrame) -> DataFrame:
        """Add a ``shard`` column with each vector's home shard."""

        def assign_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batch_by_dimension(batches):
                cells, hashes = self.ranges.cells(
                    block := VectorBlock.of(batch)
                ), combine(block.ids, 0).view(np.int64)
                yield batch.append_column(
                    "shard",
                    pa.array(
                        self.offsets[cells] + hashes % np.diff(self.offsets)[cells]
                    ),
                )

        return vectors.mapInArrow(
            assign_shards, f"{vectors.schema.toDDL()}, shard bigint"
        )

    def with_others(self, queries: DataFrame, miss_probability: float) -> DataFrame:
        """Replicate each query to every ``shard`` within its ``radius``, excluding its home shard."""

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batch_by_dimension(batches, _FEWEST_QUERIES_PER_TASK):
                rows, cells = self.ranges.touched(
                    VectorBlock.of(batch), batch["radius"].to_numpy(), miss_probability
                )
                counts = np.diff(self.offsets)[cells]
                rows = np.repeat(rows, counts)
                shards = ranges(self.offsets[cells], counts)
                probes = np.flatnonzero(shards != batch["shard"].to_numpy()[rows])
                for chunk in np.array_split(
                    probes, len(probes) // _MOST_QUERIES_PER_TASK + 1
                ):
                    yield batch.take(rows[chunk]).drop_columns("shard").append_column(
                        "shard", pa.array(shards[chunk])
                    )

        input_df = queries.select("vec_id", "embedding", "radius", "shard")
        return input_df.mapInArrow(route_queries, input_df.schema)


def _searched(
    probes: DataFrame, vectors: DataFrame, k: int, search: SearchFn
) -> DataFrame:
    """Return the matches for each (query, shard) probe. Hot shards are salted across several tasks."""
    num_partitions = get_shuffle_partitions(vectors.sparkSession)
    per_task = min(
        max(probes.count() // num_partitions, _FEWEST_QUERIES_PER_TASK),
        _MOST_QUERIES_PER_TASK,
    )
    block_counts = stored(
        probes.groupBy("shard").agg(
            *alias_exprs(blocks=f"ceil(count(*) / {per_task})")
        ),
        "blocks",
    )

    def group_by_tile(df: DataFrame, block_expr: str) -> GroupedData:
        salted = df.join(block_counts, "shard").selectExpr(
            "*", "size(embedding) AS dimensions", f"{block_expr} AS block"
        )
        # Tiles are small but compute-heavy, so fix the partition count to stop AQE from coalescing them.
        return (
            salted.drop("blocks")
            .repartition(num_partitions, *_TILE_KEYS)
            .groupBy(*_TILE_KEYS)
        )

    def search_tile(queries: pa.Table, shard: pa.Table) -> pa.Table:
        limits = queries["radius"].to_numpy()
        results = (
            list(search(VectorBlock.of(queries), limits, VectorBlock.of(shard), k))
            if len(queries) and len(shard)
            else []
        )
        ids, scores = zip((np.zeros(0, np.int64), np.zeros(0)), *results, strict=True)
        query_ids = np.repeat(
            queries["vec_id"].to_numpy()[: len(results)],
            [len(match_ids) for match_ids, _ in results],
        )
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )

    tiles = group_by_tile(probes, "pmod(xxhash64(vec_id), blocks)").cogroup(
        group_by_tile(vectors, "explode(sequence(0L, blocks - 1))")
    )
    return tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score double"
    )


def compute_recall(
    results: DataFrame, queries: DataFrame, vectors: DataFrame, k: int = 5
) -> float:
    """Return recall@k: the fraction of the true ``k`` nearest neighbours in ``results``, or 1 if there are none."""
    expected = find_nearest_neighbours(
        queries, vectors, k, exhaustive, shard_miss=0
    ).select("query_id", "vec_id")
    return (
        expected.join(results, expected.columns, "left")
        .selectExpr("coalesce(avg(int(rank IS NOT NULL)), 1)")
        .first()[0]
    )


def _top_k(ids: np.ndarray, scores: np.ndarray, k: int) -> SearchResult:
    candidates = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(ids) > k
        else np.arange(len(ids))
    )
    order = candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]
    return ids[order], scores[order]
