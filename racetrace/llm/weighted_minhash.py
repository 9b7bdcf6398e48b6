"""Weighted MinHash signatures, LSH band keys and weighted Jaccard similarity for bags of shingles."""

from __future__ import annotations

from functools import reduce

import numpy as np

from racetrace.llm.arrays import combine, offsets_to_parent_indices, find_run_offsets
from racetrace.llm.shingles import hash_occurrences

_SHINGLES_PER_STEP = 256
_MATMUL_BLOCK_COLUMNS = 2048


def compute_weighted_minhash(
    elements: np.ndarray, weights: np.ndarray, num_samples: int, seed: int = 0
) -> np.ndarray:
    """Compute the signature of one sorted, non-empty bag by improved consistent weighted sampling (Ioffe, ICDM 2010).

    Two signatures match at each position with probability equal to the weighted Jaccard similarity of their bags.
    Each shingle's random draws are derived from its hash, so they are deterministic across tasks.
    """
    run_starts = find_run_offsets(elements)[:-1]
    shingles = elements[run_starts]
    log_weights = np.log(np.add.reduceat(weights, run_starts))
    salts = combine(np.arange(2 * num_samples), seed).reshape(2, num_samples, 1)
    min_log_a = np.full(num_samples, np.inf)
    signature = np.zeros(num_samples, np.uint64)
    rows = np.arange(num_samples)
    for start in range(0, len(shingles), _SHINGLES_PER_STEP):
        batch = slice(start, start + _SHINGLES_PER_STEP)
        # Split each hash into four uniform draws; r and c are Gamma(2, 1), each the sum of two exponentials.
        draws = (
            combine(shingles[batch], salts)
            .view(np.uint16)
            .reshape(2, num_samples, -1, 4)
        )
        r = -np.log(
            _bits_to_uniform(draws[0, ..., 0]) * _bits_to_uniform(draws[0, ..., 1])
        )
        c = -np.log(
            _bits_to_uniform(draws[1, ..., 0]) * _bits_to_uniform(draws[1, ..., 1])
        )
        beta = _bits_to_uniform(draws[0, ..., 2])
        t = np.floor(log_weights[batch] / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = log_a.argmin(axis=1)
        is_new_min = log_a[rows, min_idx] < min_log_a
        min_log_a[is_new_min] = log_a[rows, min_idx][is_new_min]
        signature[is_new_min] = combine(
            shingles[batch][min_idx], t[rows, min_idx].astype(np.int64)
        )[is_new_min]
    return signature


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per signature and band, salted with the band index."""
    band_rows = signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1)
    return reduce(combine, band_rows, np.arange(num_bands)).view(np.int64)


def weighted_jaccard(
    offsets: np.ndarray, elements: np.ndarray, weights: np.ndarray, num_probes: int
) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity between the first ``num_probes`` bags and the remaining bags.

    A shingle has the same weight in every bag, so the sum of minima is a weighted dot product of indicator vectors.
    Only occurrences present on both sides get a column. If ``weights`` is 2-D, one matrix is returned per row.
    """
    bag_ids = offsets_to_parent_indices(offsets)
    num_bags = len(offsets) - 1
    occurrences, occurrence_idx = np.unique(
        hash_occurrences(offsets, elements), return_inverse=True
    )
    present_by_side = np.zeros((2, len(occurrences)), bool)
    present_by_side[np.int8(bag_ids >= num_probes), occurrence_idx] = True
    on_both_sides = present_by_side.all(axis=0)
    shared_idx = np.flatnonzero(on_both_sides[occurrence_idx])
    block_ids, cols = np.divmod(
        (np.cumsum(on_both_sides) - 1)[occurrence_idx[shared_idx]],
        _MATMUL_BLOCK_COLUMNS,
    )

    weightings = np.atleast_2d(weights)
    intersections = np.zeros((len(weightings), num_probes, num_bags - num_probes))
    for block_id in range(block_ids.max(initial=-1) + 1):
        in_block = block_ids == block_id
        indicators = np.zeros((num_bags, cols[in_block].max() + 1))
        rows = bag_ids[shared_idx[in_block]]
        for intersection, weighting in zip(intersections, weightings, strict=True):
            indicators[rows, cols[in_block]] = np.where(
                rows < num_probes, weighting[shared_idx[in_block]], 1
            )
            intersection += indicators[:num_probes] @ indicators[num_probes:].T
    totals = np.array(
        [np.bincount(bag_ids, weighting, num_bags) for weighting in weightings]
    )
    similarities = intersections / (
        totals[:, :num_probes, None] + totals[:, None, num_probes:] - intersections
    )
    return similarities if weights.ndim > 1 else similarities[0]


def _bits_to_uniform(draws: np.ndarray) -> np.ndarray:
    """Map 16-bit random integers to floats in the open interval (0, 1)."""
    return (draws.astype(np.float32) + 0.5) / (1 << 16)
