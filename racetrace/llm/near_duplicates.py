"""Near-duplicate detection with weighted MinHash: TF-IDF shingles, consistent weighted sampling, LSH and verification.

The more copies a text has, the lower the IDF of its shingles relative to each copy's edits. Every bag of shingles is
therefore also hashed and compared by term frequency alone, which is independent of other texts. A match under either
weighting adds an edge between the pair.

Texts with the same band key share an LSH bucket. The bucket's most central text is its *hub*, and the rest are *spokes*.
Spokes that match their hub are already connected. Only the unmatched spokes are then compared with all of the hub's
spokes, so no connection within a bucket is lost and the cost for a group of close copies is linear in its size.
Comparisons run in tiles of bounded size, each returning only the edges needed to connect its matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from racetrace.functions.expressions import alias_exprs
from racetrace.llm.arrays import get_list_buffers, matrix_to_list_array
from racetrace.llm.frames import pack_passthrough_columns, stored
from racetrace.llm.shingles import ShingleConfig, build_weighted_bags
from racetrace.llm.weighted_minhash import (
    compute_band_keys,
    compute_weighted_minhash,
    weighted_jaccard,
)
from racetrace.operators.components import (
    compute_component_labels,
    find_component_roots,
)

# Target shingle count per tile side, and the minimum count charged per text, which bounds the texts per tile.
_SHINGLES_PER_SIDE, _LEAST_LOAD = 1 << 19, 1 << 10
# Groups that would fill only a few tiles are split further by this factor, up to this many splits, for parallelism.
_FINER, _MOST_FINE_PARTS = 8, 16
# Tolerance for rounding in sums of weights, so that a similarity exactly at the threshold still matches.
_EPSILON = 1e-9

_DIGEST_EXPR = "unhex(sha2(coalesce(text, ''), 256)) AS digest"


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingling: ShingleConfig = ShingleConfig(),
    bands: int = 20,
    rows_per_band: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, the text ``digest``, ``class_id``, ``class_size`` and a ``kept`` flag for each input row.

    Two texts match if they are identical, or if they share a band or a hub and have a weighted Jaccard similarity of
    at least ``threshold`` under TF-IDF or term frequency weighting. Each weighting has its own ``bands``; with the
    defaults, 99.96% of pairs with similarity 0.8 share one. A cluster is a connected component of matches. Its
    ``class_id`` is its smallest id, whose row is kept. Document frequencies count identical texts once.

    Null text is treated as empty, and texts without words match only if identical. Texts are compared in full.
    If different texts share the smallest id, the lowest digest is kept; duplicate rows get the same result. A null
    id is the ``class_id`` only if the cluster has no other id. Other columns are ignored. Empty input gives empty output.
    """
    if not 0 < threshold <= 1 or min(bands, rows_per_band, shingling.words) < 1:
        raise ValueError(
            "need a threshold in (0, 1], and at least one band, row per band and word per shingle"
        )
    threshold -= _EPSILON
    hashed_docs = docs.selectExpr("bigint(doc_id) AS doc_id", _DIGEST_EXPR, "text")
    texts = hashed_docs.groupBy("digest").agg(
        *alias_exprs(first_id="min(doc_id)", copies="count(*)", text="first(text)")
    )
    # The generated ids are only stable once the table is materialised.
    numbered = texts.selectExpr(
        "*", "monotonically_increasing_id() AS text_no", "octet_length(text) AS size"
    )
    texts = stored(numbered, "texts")

    # A text's similarity to any other is bounded by the fraction of its shingles that also occur in other texts.
    bags = stored(
        _with_lsh_buckets(
            build_weighted_bags(texts, shingling, threshold), bands, rows_per_band, seed
        ),
        "bags",
    )
    labels = compute_component_labels(_find_similarity_edges(bags, threshold)).toDF(
        "text_no", "component"
    )

    labelled = texts.join(labels, "text_no", "left")
    labelled = labelled.selectExpr(
        "digest", "first_id", "copies", "coalesce(component, text_no) AS component"
    )
    labelled = stored(labelled, "labelled")
    clusters = labelled.groupBy("component").agg(
        *alias_exprs(
            keeper="min(struct(first_id IS NULL, first_id, digest))",
            class_size="sum(copies)",
        )
    )
    text_clusters = labelled.join(stored(clusters, "classes"), "component")
    return hashed_docs.join(text_clusters, "digest").selectExpr(
        "doc_id",
        "digest",
        "keeper.first_id AS class_id",
        "class_size",
        "doc_id <=> keeper.first_id AND digest = keeper.digest AS kept",
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Return one row per ``cluster_near_duplicates`` cluster, with all columns, even if that row is duplicated."""
    representatives = cluster_near_duplicates(docs, **kwargs).where("kept")
    representatives = stored(
        representatives.selectExpr("struct(doc_id, digest) AS identity"), "keepers"
    )
    rows = pack_passthrough_columns(
        docs, [], f"struct(bigint(doc_id) AS doc_id, {_DIGEST_EXPR}) AS identity"
    )
    # Break ties between rows that differ only in other columns by content hash, so that retries keep the same row.
    deduplicated = rows.groupBy("identity").agg(
        *alias_exprs(row="min_by(row, xxhash64(string(row)))")
    )
    return deduplicated.join(representatives.distinct(), "identity").select("row.*")


def _compute_term_weights(bags: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the weight of each shingle occurrence: one row for TF-IDF and one for term frequency alone."""
    idf = get_list_buffers(bags["weights"])[1]
    return np.stack([idf, np.ones_like(idf)])


def _with_lsh_buckets(
    bags: DataFrame, bands: int, rows_per_band: int, seed: int
) -> DataFrame:
    def append_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, elements = get_list_buffers(batch["elements"])
            weightings, num_hashes = _compute_term_weights(batch), bands * rows_per_band
            signatures = [
                np.concatenate(
                    [
                        compute_weighted_minhash(
                            elements[bag], weights[bag], num_hashes, seed
                        )
                        for weights in weightings
                    ]
                )
                for bag in map(slice, offsets[:-1], offsets[1:])
            ]
            yield batch.append_column(
                "buckets",
                matrix_to_list_array(
                    compute_band_keys(np.array(signatures), bands * len(weightings))
                ),
            )

    bags_with_load = bags.selectExpr(
        "*", f"greatest(size(elements), {_LEAST_LOAD}) AS load"
    )
    return bags_with_load.mapInArrow(
        append_buckets, f"{bags_with_load.schema.toDDL()}, buckets array<bigint>"
    )


def _find_similarity_edges(bags: DataFrame, threshold: float) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect all similar texts that share a bucket."""
    hub_rank_expr = "struct(centrality, xxhash64(buckets), text_no) AS standing"
    members = bags.selectExpr("*", hub_rank_expr).selectExpr(
        "*", "explode(buckets) AS bucket"
    )
    hubs = (
        members.groupBy("bucket")
        .agg(*alias_exprs(hub="max(standing).text_no", size="count(*)"))
        .where("size > 1")
    )
    # Close copies collide in most bands, so deduplicate the hub-spoke pairs.
    spokes = members.join(stored(hubs, "hubs"), "bucket").where("text_no != hub")
    spokes = stored(
        spokes.select("hub", "text_no", "shared", "total", "load").distinct(), "spokes"
    )
    widths = stored(
        spokes.groupBy("hub").agg(
            *alias_exprs(width=_split_count("sum(load)"), spokes="count(*)")
        ),
        "widths",
    )

    hub_edges = stored(
        _verify_candidates(
            _build_hub_tiles(spokes.join(widths, "hub")), bags, threshold
        ),
        "links",
    )
    unmatched = stored(
        spokes.join(hub_edges.toDF("hub", "text_no"), ["hub", "text_no"], "left_anti"),
        "strays",
    )
    heights = unmatched.groupBy("hub").agg(
        *alias_exprs(height=_split_count("sum(load)"), least_own="min(total - shared)")
    )
    grids = stored(heights.join(widths.where("spokes > 1"), "hub"), "grids")
    tiles = _build_unmatched_tiles(
        unmatched.join(grids, "hub"), spokes.join(grids, "hub"), threshold
    )
    return hub_edges.union(_verify_candidates(tiles, bags, threshold))


def _build_hub_tiles(spokes: DataFrame) -> DataFrame:
    """Build tiles that compare each hub with its spokes, hash-partitioned into ``width`` splits."""
    tile_expr = "array(hub, pmod(xxhash64(text_no), width)) AS tile"
    return spokes.selectExpr(
        tile_expr, "stack(2, true, hub, false, text_no) AS (is_probe, text_no)"
    ).distinct()


def _build_unmatched_tiles(
    unmatched: DataFrame, spokes: DataFrame, threshold: float
) -> DataFrame:
    """Build a grid of tiles per hub: ``height`` splits of its unmatched spokes by ``width`` splits of all its spokes."""
    probes = unmatched.selectExpr(
        "*",
        "true AS is_probe",
        "pmod(xxhash64(text_no), height) AS y",
        "explode(sequence(0, width - 1)) AS x",
    )
    # Shingles unique to one text lower its similarity to every other, so some spokes can be pruned before comparison.
    candidates = spokes.where(
        f"shared >= {threshold} * (total + least_own)"
    ).selectExpr(
        "*",
        "false AS is_probe",
        "explode(sequence(0, height - 1)) AS y",
        "pmod(xxhash64(text_no), width) AS x",
    )
    return probes.unionByName(candidates).selectExpr(
        "array(hub, y, x) AS tile", "is_probe", "text_no"
    )


def _verify_candidates(
    tiles: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Compare each tile's probes with its candidates, and link each matched text to the first text in its component."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        is_probe = tile["is_probe"].to_numpy()
        tile = tile.take(np.argsort(~is_probe, kind="stable"))
        num_probes = np.count_nonzero(is_probe)
        similarities = weighted_jaccard(
            *get_list_buffers(tile["elements"]), _compute_term_weights(tile), num_probes
        ).max(axis=0)
        probe_idx, candidate_idx = np.nonzero(similarities >= threshold)
        text_ids = tile["text_no"].to_numpy()
        roots = text_ids[
            find_component_roots(probe_idx, num_probes + candidate_idx, len(text_ids))
        ]
        return pa.table(
            {"a": roots[roots != text_ids], "b": text_ids[roots != text_ids]}
        )

    tiles_with_bags = tiles.join(
        bags.select("text_no", "elements", "weights"), "text_no"
    )
    return tiles_with_bags.groupBy("tile").applyInArrow(
        verify_tile, "a bigint, b bigint"
    )


def _split_count(load: str) -> str:
    base_splits = f"{load} / {_SHINGLES_PER_SIDE}"
    return f"ceil(greatest({base_splits}, least({_FINER} * {base_splits}, {_MOST_FINE_PARTS})))"
