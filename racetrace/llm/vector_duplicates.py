"""Find near-duplicate embeddings with p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, high cosine similarity is equivalent to small Euclidean distance. Each hash table buckets vectors by
a few quantised Gaussian projections, and vectors in the same bucket are compared exactly. Identical vectors are hashed
once. Large buckets are split into tiles, and each tile emits one count and one link per vector rather than every pair.

Vectors are shuffled as 128-bit SimHash signatures, and the full embedding is only joined back when a signature is close
to another in its bucket. Except in oversized buckets, entries are packed and shuffled a few tables at a time, so
shuffle disk usage does not grow with the number of tables.

Vectors within half the threshold angle of a common point form a clique, called a *core*. Each cluster (``crowd``) that
causes oversized buckets is searched for a core. Links within a core are counted without pairwise comparison, so its
cost is linear in its size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from racetrace.functions.expressions import alias_exprs
from racetrace.llm.arrays import (
    build_binary_array,
    combine,
    get_list_buffers,
    matrix_to_list_array,
    offsets_to_parent_indices,
    find_run_offsets,
    iter_sorted_groups,
    get_text_buffers,
)
from racetrace.llm.frames import stored
from racetrace.llm.vectors import VectorBlock, batch_by_dimension, deduplicate_by_vec_id
from racetrace.operators.components import (
    compute_component_labels,
    find_component_roots,
)
from racetrace.schemas import LONG, build_schema
from racetrace.session import get_shuffle_partitions
from racetrace.storage.formats import create_empty_df

# Cell width as a multiple of the maximum distance between linked vectors.
_WIDTH_PER_DISTANCE = 4
# Comparing a vector with this many unrelated ones in a matrix product is cheaper than shuffling it to another table.
_RANDOM_COLLISIONS_PER_BUCKET = 128
_SIGN_BITS = 128
# Fraction of the false-negative budget allocated to the signature prefilter; the rest goes to the hash tables.
_SIGN_MISS_RATE = 0.01
_EPSILON = 1e-9
# Dot products of multiples of this step are exact in any summation order, so every task computes the same buckets.
_QUANTISATION_STEP = 2.0**-20

# Oversized buckets are detected by sampling. A bucket that exactly fills a tile has about this many sampled members.
_SAMPLES_PER_TILE = 32
# Each pass processes this many tables, or more if it would have too few entries to justify the task overhead.
_TABLES_PER_PASS, _ENTRIES_PER_PASS = 8, 1 << 21
_ENTRIES_PER_RANGE = 1 << 19

_TILE_KEYS = ("bucket", "low", "high")
_ENTRY_DTYPE = np.dtype(
    [
        ("bucket", "<i8"),
        ("vec_id", "<i8"),
        ("core", "<i8"),
        ("signs", "<u8", _SIGN_BITS // 64),
    ]
)

Hasher = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class PStableLSH:
    """LSH with ``tables`` hash functions, each combining ``projections`` values ``floor((dot(a, x) + b) / width)``."""

    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, min_cosine: float, miss: float, seed: int = 0
    ) -> PStableLSH:
        """Choose enough projections to separate ``num_vectors`` unrelated vectors and enough tables for the recall target."""
        max_distance = math.sqrt(max(2 - 2 * min_cosine, 1e-6))
        width = _WIDTH_PER_DISTANCE * max_distance
        random_collision_prob = collision_probability(math.sqrt(2), width)
        projections = max(
            1,
            math.ceil(
                math.log(max(num_vectors, 1) / _RANDOM_COLLISIONS_PER_BUCKET)
                / -math.log(random_collision_prob)
            ),
        )
        tables = math.ceil(
            math.log(miss)
            / math.log1p(-(collision_probability(max_distance, width) ** projections))
        )
        return cls(tables, projections, width, seed)

    def hasher(self, dimensions: int, tables: slice = slice(None)) -> Hasher:
        """Return a function that maps unit vectors to their bucket in each table.

        Bucket ids are not shared across tables or vector dimensions.
        """
        rng = np.random.default_rng(self.seed)
        directions = _quantise(
            rng.standard_normal((self.projections, dimensions, self.tables))[
                ..., tables
            ]
        )
        shifts = rng.random((self.projections, 1, self.tables))[..., tables]

        def compute_buckets(unit_vectors: np.ndarray) -> np.ndarray:
            cells = np.floor(
                _quantise(unit_vectors) @ directions / self.width + shifts
            ).astype(np.int64)
            return reduce(
                combine, cells, combine(np.arange(self.tables)[tables], dimensions)
            ).view(np.int64)

        return compute_buckets

    def signer(self, dimensions: int) -> Hasher:
        """Return a function that maps unit vectors to bit-packed SimHash signatures, using separate projections."""
        hyperplanes = np.random.default_rng([self.seed, 1]).standard_normal(
            (dimensions, _SIGN_BITS)
        )
        return lambda unit_vectors: np.packbits(unit_vectors @ hyperplanes > 0, axis=1)


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two vectors at this distance collide under one quantised projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )


def max_hamming_distance(cosine: float, miss: float) -> int:
    """Return the signature Hamming distance that a pair at this cosine exceeds with probability at most ``miss``."""
    bits = _SIGN_BITS
    flip_prob = math.acos(cosine - _EPSILON) / math.pi
    pmf = (
        math.comb(bits, n) * flip_prob**n * (1 - flip_prob) ** (bits - n)
        for n in range(bits, 0, -1)
    )
    return bits - sum(tail_prob <= miss for tail_prob in accumulate(pmf))


def find_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    miss: float = 1e-3,
    tile_side: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate vectors, returning ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

    Vectors that share a bucket are linked if their cosine similarity is at least ``min_cosine``. Regardless of input
    size, a pair exactly at the threshold is missed with probability at most ``miss``, and closer pairs far less often.
    Identical vectors are always linked. ``component_id`` is the smallest id in the connected component, and only that
    id is marked ``kept``.

    Invalid embeddings are never linked, nor are vectors of different dimensions. Rows with a null id are dropped and
    repeated ids are deduplicated; see ``deduplicate_by_vec_id``. Other columns are ignored. Empty input produces an
    empty result.
    """
    if not (0 < min_cosine <= 1 and 0 < miss < 1 and tile_side >= 1):
        raise ValueError(
            "need a cosine in (0, 1], a miss probability in (0, 1) and a positive tile side"
        )
    vectors = stored(deduplicate_by_vec_id(vectors), "vectors")
    distinct_vectors = (
        vectors.dropna()
        .groupBy("embedding")
        .agg(*alias_exprs(vec_id="min(vec_id)", copies="count(*)"))
    )
    distinct_vectors = stored(distinct_vectors, "distinct")
    num_vectors = distinct_vectors.count()
    lsh = PStableLSH.sized_for(
        num_vectors, min_cosine, miss * (1 - _SIGN_MISS_RATE), seed
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_hasher = cache(lsh.hasher)
        for tile in iter_sorted_groups(batches, *_TILE_KEYS):
            a, b = (
                _find_tile_edges(tile, min_cosine, get_hasher)
                if len(tile) > 1
                else ((), ())
            )
            if len(a):
                yield _aggregate_edges_by_vector(tile, a, b)

    max_hamming = max_hamming_distance(min_cosine, miss * _SIGN_MISS_RATE)
    oversized_buckets = _find_oversized_buckets(distinct_vectors, lsh, tile_side)
    if oversized_buckets.isEmpty():
        cores = create_empty_df(
            vectors.sparkSession, build_schema(vec_id=LONG, core=LONG, links=LONG)
        )
        candidate_dfs = []
        annotated_vectors = distinct_vectors.select(
            "*", *alias_exprs(core="vec_id", crowded_in="CAST(NULL AS array<int>)")
        )
    else:
        members = stored(
            _assign_lsh_buckets(distinct_vectors, lsh).join(
                oversized_buckets, "bucket"
            ),
            "members",
        )
        clusters = members.groupBy("vec_id").agg(
            *alias_exprs(crowd="min(crowd)", crowded_in="collect_list(table)")
        )
        cores = _find_dense_cores(
            distinct_vectors.join(clusters := stored(clusters, "crowds"), "vec_id"),
            min_cosine,
        )
        tiles = _tiles(
            members.drop("crowd").join(cores.drop("links"), "vec_id", "left"), tile_side
        )
        candidate_dfs = [stored(_prefilter_tiles(tiles, max_hamming), "candidates")]
        annotated_vectors = stored(
            distinct_vectors.join(clusters, "vec_id", "left").join(
                cores, "vec_id", "left"
            ),
            "marked",
        )
    tables_per_pass = max(_TABLES_PER_PASS, _ENTRIES_PER_PASS // max(num_vectors, 1))
    for start in range(0, lsh.tables, tables_per_pass):
        entries = _pack_bucket_entries(
            annotated_vectors, lsh, slice(start, start + tables_per_pass), num_vectors
        )
        candidate_dfs.append(
            stored(_prefilter_entries(entries, max_hamming), "candidates")
        )

    tiles = _repartition_by_tile(
        reduce(DataFrame.unionByName, candidate_dfs).join(distinct_vectors, "vec_id")
    )
    tile_links = stored(
        tiles.mapInArrow(compare_tiles, "vec_id bigint, links bigint, root bigint"),
        "links",
    )
    valid_results = _map_components_to_ids(
        vectors,
        distinct_vectors,
        tile_links.union(cores.select("vec_id", "links", "core")),
    )
    invalid_results = vectors.where("embedding IS NULL").selectExpr(
        "vec_id", "0L", "vec_id"
    )
    return valid_results.union(invalid_results).selectExpr(
        "vec_id", "n_links", "first AS component_id", "vec_id = first AS kept"
    )


def _map_components_to_ids(
    vectors: DataFrame, distinct_vectors: DataFrame, found: DataFrame
) -> DataFrame:
    """Return each id's ``n_links`` and the smallest id in its component as ``first``.

    Only vectors with exact duplicates are joined back on ``embedding``.
    """
    link_counts = found.groupBy("vec_id").agg(*alias_exprs(links="sum(links)"))
    labels = compute_component_labels(
        found.selectExpr("root AS a", "vec_id AS b")
    ).toDF("vec_id", "component")
    result_exprs = alias_exprs(
        n_links="copies - 1 + coalesce(links, 0)", first="coalesce(component, vec_id)"
    )
    labelled_vectors = distinct_vectors.join(
        stored(link_counts.join(labels, "vec_id", "left"), "linked"), "vec_id", "left"
    )
    results_by_embedding = stored(
        labelled_vectors.where("copies > 1").select("embedding", *result_exprs),
        "copied",
    )
    duplicate_results = vectors.join(results_by_embedding, "embedding").select(
        "vec_id", "n_links", "first"
    )
    return (
        labelled_vectors.where("copies = 1")
        .select("vec_id", *result_exprs)
        .union(duplicate_results)
    )


def _assign_lsh_buckets(distinct_vectors: DataFrame, lsh: PStableLSH) -> DataFrame:
    """Return one row per vector and ``table``, with the vector's ``bucket`` and signature (``signs``)."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_hasher = cache(lsh.hasher)
        get_signer = cache(lsh.signer)
        for block in map(VectorBlock.of, batch_by_dimension(batches)):
            unit_vectors = block.units()
            dimensions = block.values.shape[1]
            signatures = build_binary_array(
                np.arange(len(unit_vectors) + 1) * _SIGN_BITS // 8,
                get_signer(dimensions)(unit_vectors).ravel(),
            )
            yield pa.record_batch(
                {
                    "vec_id": block.ids,
                    "signs": signatures,
                    "buckets": matrix_to_list_array(
                        get_hasher(dimensions)(unit_vectors)
                    ),
                }
            )

    hashed = distinct_vectors.mapInArrow(
        hash_batches, "vec_id bigint, signs binary, buckets array<bigint>"
    )
    return hashed.selectExpr(
        "vec_id", "signs", "posexplode(buckets) AS (table, bucket)"
    )


def _pack_bucket_entries(
    annotated_vectors: DataFrame, lsh: PStableLSH, tables: slice, num_vectors: int
) -> DataFrame:
    """Pack the bucket entries for the given tables into binary blobs, grouped by table and bucket ``range``.

    Each vector is skipped in the tables where its bucket is oversized (``crowded_in``).
    """
    num_ranges = math.ceil(
        max(
            num_vectors / _ENTRIES_PER_RANGE,
            get_shuffle_partitions(annotated_vectors.sparkSession) / 2,
        )
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_hasher = cache(lambda dimensions: lsh.hasher(dimensions, tables))
        get_signer = cache(lsh.signer)
        for batch in batch_by_dimension(batches, _ENTRIES_PER_RANGE):
            unit_vectors = VectorBlock.of(batch).units()
            entries = np.empty(len(batch), _ENTRY_DTYPE)
            entries["vec_id"], entries["core"] = batch["vec_id"], batch["core"]
            entries["signs"] = get_signer(unit_vectors.shape[1])(unit_vectors).view(
                "<u8"
            )
            offsets, skipped_tables = get_list_buffers(batch["crowded_in"])
            for table, buckets in enumerate(
                get_hasher(unit_vectors.shape[1])(unit_vectors).T, tables.start
            ):
                entries["bucket"] = buckets
                rows = np.delete(
                    np.arange(len(batch)),
                    offsets_to_parent_indices(offsets)[skipped_tables == table],
                )
                sorted_entries = entries.take(
                    rows[np.lexsort([buckets[rows], buckets[rows] % num_ranges])]
                )
                run_offsets = find_run_offsets(
                    range_ids := sorted_entries["bucket"] % num_ranges
                )
                keys = {
                    "table": np.full(len(run_offsets) - 1, table, np.int32),
                    "range": range_ids[run_offsets[:-1]],
                }
                yield pa.record_batch(
                    {
                        **keys,
                        "entries": build_binary_array(
                            run_offsets * _ENTRY_DTYPE.itemsize,
                            sorted_entries.view(np.uint8),
                        ),
                    }
                )

    input_df = annotated_vectors.selectExpr(
        "vec_id", "embedding", "coalesce(core, vec_id) AS core", "crowded_in"
    )
    return input_df.mapInArrow(pack_batches, "table int, range bigint, entries binary")


def _prefilter_entries(packed_entries: DataFrame, max_hamming: int) -> DataFrame:
    """Keep entries whose signature is within ``max_hamming`` bits of another in their bucket. Each bucket is one tile."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in iter_sorted_groups(batches, "table", "range"):
            matches = _filter_by_hamming_distance(
                get_text_buffers(group["entries"])[1].view(_ENTRY_DTYPE), max_hamming
            )
            columns = {
                name: matches[name].copy() for name in ("bucket", "vec_id", "core")
            }
            yield pa.record_batch(
                {"table": pa.repeat(group["table"][0], len(matches)), **columns}
            )

    partitioned_entries = packed_entries.repartition(
        "table", "range"
    ).sortWithinPartitions("table", "range")
    candidates = partitioned_entries.mapInArrow(
        filter_batches, "table int, bucket bigint, vec_id bigint, core bigint"
    )
    return candidates.select("*", *alias_exprs(part="0L", low="0L", high="0L"))


def _filter_by_hamming_distance(entries: np.ndarray, max_hamming: int) -> np.ndarray:
    """Keep entries within ``max_hamming`` bits of another entry in the same bucket but a different core.

    To vectorise across many small buckets, entries are sorted by descending bucket size and each iteration compares
    every entry with the one ``step`` positions ahead.
    """
    bucket_order = np.argsort(entries["bucket"])
    run_lengths = np.diff(find_run_offsets(entries["bucket"][bucket_order]))
    bucket_sizes = np.repeat(run_lengths, run_lengths)
    entries = entries.take(bucket_order[np.argsort(-bucket_sizes, kind="stable")])
    signature_words = entries["signs"].T.copy()
    bucket = entries["bucket"].copy()
    core = entries["core"].copy()
    is_candidate = np.zeros(len(entries), bool)
    num_in_larger_buckets = len(entries) - np.cumsum(np.bincount(bucket_sizes))
    for step, end in enumerate(num_in_larger_buckets[1:-1], 1):
        distances = reduce(
            np.add,
            (
                np.bitwise_count(word[: end - step] ^ word[step:end])
                for word in signature_words
            ),
        )
        matches = np.flatnonzero(distances <= max_hamming)
        matches = matches[
            (bucket[matches] == bucket[matches + step])
            & (core[matches] != core[matches + step])
        ]
        is_candidate[matches] = is_candidate[matches + step] = True
    return entries[is_candidate]


def _repartition_by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)


def _prefilter_tiles(tiles: DataFrame, max_hamming: int) -> DataFrame:
    """Keep rows whose signature is within ``max_hamming`` bits of a row on the other side of their tile."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (
            tile for tile in iter_sorted_groups(batches, *_TILE_KEYS) if len(tile) > 1
        ):
            signs = (
                np.unpackbits(get_text_buffers(tile["signs"])[1]).reshape(len(tile), -1)
                * np.float32(2)
                - 1
            )
            low, high = _split_tile_sides(tile)
            core = tile["core"].to_numpy()
            is_candidate = np.zeros(len(tile), bool)
            is_match = (signs[low] @ signs[high].T >= _SIGN_BITS - 2 * max_hamming) & (
                core[low, None] != core[high]
            )
            if is_match.any():
                is_candidate[low[is_match.any(axis=1)]] = is_candidate[
                    high[is_match.any(axis=0)]
                ] = True
                yield tile.filter(is_candidate).drop_columns("signs")

    return _repartition_by_tile(tiles).mapInArrow(
        filter_batches, tiles.drop("signs").schema
    )


def _split_tile_sides(tile: pa.RecordBatch) -> list[np.ndarray]:
    """Return the row indices of the tile's ``low`` and ``high`` parts, which are identical for a diagonal tile."""
    part = tile["part"].to_numpy()
    return [np.flatnonzero(part == tile[side][0].as_py()) for side in ("low", "high")]


def _find_oversized_buckets(
    distinct_vectors: DataFrame, lsh: PStableLSH, tile_side: int
) -> DataFrame:
    """Return the buckets that need more than one tile, with the minimum hash of their sampled ids as ``crowd``.

    Sizes are estimated from a sample, so a borderline bucket may be classified either way. It is fully compared in
    both cases.
    """
    sample_interval = max(tile_side // _SAMPLES_PER_TILE, 1)
    members = _assign_lsh_buckets(
        distinct_vectors.where(f"pmod(hash(vec_id), {sample_interval}) = 0"), lsh
    )
    buckets = members.groupBy("bucket").agg(
        *alias_exprs(
            size=f"{sample_interval} * count(*)", crowd="min(xxhash64(vec_id))"
        )
    )
    return stored(buckets.where(f"size > {tile_side}").drop("size"), "overfull")


def _find_dense_cores(clustered_vectors: DataFrame, min_cosine: float) -> DataFrame:
    """For each vector in a core, return the core's smallest id as ``core`` and its ``links`` to the other members.

    A vector's cluster (``crowd``) is the minimum hash across its oversized buckets, so similar vectors almost always
    share a cluster. The core consists of the vectors near the cluster centroid. Poor clustering affects performance
    but never loses links.
    """

    def normalise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_by_dimension(batches):
            yield batch.drop_columns("embedding").append_column(
                "unit", matrix_to_list_array(VectorBlock.of(batch).units())
            )

    clustered_vectors = clustered_vectors.select(
        "crowd", "vec_id", "copies", "embedding"
    )
    clustered_vectors = clustered_vectors.mapInArrow(
        normalise_batches,
        "crowd bigint, vec_id bigint, copies bigint, unit array<double>",
    )
    centroids = (
        clustered_vectors.selectExpr("crowd", "posexplode(unit) AS (axis, value)")
        .groupBy("crowd", "axis")
        .agg(*alias_exprs(value="sum(value)"))
        .groupBy("crowd")
        .agg(
            *alias_exprs(
                centre="sort_array(collect_list(struct(axis, value))).value",
                norm="sqrt(sum(value * value))",
            )
        )
    )
    dot_product_expr = "aggregate(zip_with(unit, centre, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _EPSILON
    core_members = clustered_vectors.join(stored(centroids, "centres"), "crowd").where(
        f"{dot_product_expr} > norm * {half_angle_cosine}D"
    )
    core_members = stored(core_members.select("crowd", "vec_id", "copies"), "cores")
    core_sizes = stored(
        core_members.groupBy("crowd").agg(
            *alias_exprs(core="min(vec_id)", total="sum(copies)")
        ),
        "core-sizes",
    )
    return stored(
        core_members.join(core_sizes, "crowd").selectExpr(
            "vec_id", "core", "total - copies AS links"
        ),
        "core-links",
    )


def _tiles(members: DataFrame, tile_side: int) -> DataFrame:
    """Split oversized buckets into parts and replicate each member to one tile per part, including its own ``part``.

    The parts of a bucket's largest core are numbered after the other (``loose``) parts and are not paired with each
    other.
    """
    core_size_expr = "if(core IS NULL, 0, count)"
    part_count_exprs = alias_exprs(
        loose=f"ceil((size - main_size) / {tile_side})",
        tight=f"ceil(main_size / {tile_side})",
    )
    bucket_layouts = (
        members.groupBy("bucket", "core")
        .count()
        .groupBy("bucket")
        .agg(
            *alias_exprs(
                size="sum(count)",
                main=f"max_by(core, {core_size_expr})",
                main_size=f"max({core_size_expr})",
            )
        )
        .select("bucket", "main", *part_count_exprs)
    )
    part_expr = "if(core = main, loose + pmod(xxhash64(vec_id), tight), pmod(xxhash64(vec_id), loose)) AS part"
    paired_part_expr = (
        "explode(sequence(0, if(core = main, loose, loose + tight) - 1)) AS facing"
    )
    return (
        members.join(stored(bucket_layouts, "buckets"), "bucket")
        .where("loose > 0")
        .selectExpr("*", part_expr, paired_part_expr)
        .selectExpr("*", "least(part, facing) AS low", "greatest(part, facing) AS high")
        .withColumn("core", coalesce("core", "vec_id"))
        .drop("main", "loose", "tight", "facing")
    )


def _find_tile_edges(
    tile: pa.RecordBatch, min_cosine: float, get_hasher: Callable[[int], Hasher]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's linked pairs, excluding pairs within the same core.

    A pair is only counted in the first table where it collides. Linked vectors are rehashed to find that table,
    because carrying all their bucket ids would make shuffle size per vector quadratic in the number of tables.
    """
    block = VectorBlock.of(tile)
    part = tile["part"].to_numpy()
    core = tile["core"].to_numpy()
    low, high = _split_tile_sides(tile)
    row, column = np.nonzero(block.take(low).cosines(block.take(high)) >= min_cosine)
    a, b = low[row], high[column]
    keep_mask = ((part[a] != part[b]) | (a < b)) & (core[a] != core[b])
    a, b = a[keep_mask], b[keep_mask]
    if len(a) and (table := tile["table"][0].as_py()):
        is_linked = np.zeros(len(tile), bool)
        earlier_buckets = np.zeros((table, len(tile)), np.int64)
        is_linked[a] = is_linked[b] = True
        earlier_buckets[:, is_linked] = get_hasher(block.values.shape[1])(
            block.take(is_linked).units()
        ).T[:table]
        for buckets in earlier_buckets:
            no_collision = buckets[a] != buckets[b]
            a, b = a[no_collision], b[no_collision]
    return a, b


def _aggregate_edges_by_vector(
    tile: pa.RecordBatch, a: np.ndarray, b: np.ndarray
) -> pa.RecordBatch:
    """Return each linked vector's link count and the ``root`` of its connected component within the tile."""
    ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = (
        np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    ).astype(np.int64)
    roots = find_component_roots(a, b, len(ids))
    is_linked = link_counts > 0
    return pa.record_batch(
        {
            "vec_id": ids[is_linked],
            "links": link_counts[is_linked],
            "root": ids[roots[is_linked]],
        }
    )


def _quantise(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTISATION_STEP) * _QUANTISATION_STEP
