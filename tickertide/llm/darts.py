"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash", 2020).

Each element has a weight-rank plane containing pseudorandom points ("darts") whose positions are
determined by hashing. A dart hits a set if it lies below the set's weight for that element, and
each signature coordinate keeps the hit with the lowest rank. Two sets match in a coordinate with
probability equal to their weighted Jaccard similarity. Only low-rank darts are generated: about
k ln k per set for k coordinates, instead of k hashes per element.
"""

from __future__ import annotations

import math

import numpy as np

from tickertide.llm.words import GOLDEN_GAMMA, concat_ranges, mix64

# CDF of the Poisson distribution with mean 1, scaled to 32 bits.
_POISSON_CDF = (
    np.cumsum([2**32 / math.e / math.factorial(n) for n in range(12)])
).astype(np.uint32)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_rank: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and ranks of the darts that hit a set, up to ``max_rank``.

    Region r of an element covers the weights from 2**r - 1 to 2**(r + 1) - 1. It is divided along
    the rank axis into unit-area cells, each containing a Poisson-distributed number of darts.
    """
    hashes, ranks = [], []
    for region in range(math.ceil(math.log2(weights.max() + 1))):
        width = 1 << region
        in_region = weights > width - 1
        elements = mix64(elements[in_region])
        weights = weights[in_region]
        num_rows = math.ceil(max_rank * width)
        row_seeds = np.arange(1, num_rows + 1, dtype=np.uint64) * GOLDEN_GAMMA
        cell_hashes = mix64(elements[:, None] + row_seeds).ravel()
        counts = np.searchsorted(_POISSON_CDF, (cell_hashes >> 32).astype(np.uint32))
        cell_idx = np.repeat(np.arange(len(cell_hashes)), counts)
        darts = mix64(
            cell_hashes[cell_idx] + concat_ranges(counts).view(np.uint64) * GOLDEN_GAMMA
        )
        element_idx, row_idx = np.divmod(cell_idx, num_rows)
        dart_ranks = (row_idx + (darts >> 24) / 2**40) / width
        dart_weights = width - 1 + (darts & 0xFFFFFF) * (width / 2**24)
        is_hit = (dart_weights < weights[element_idx]) & (dart_ranks <= max_rank)
        hashes.append(darts[is_hit])
        ranks.append(dart_ranks[is_hit])
    return np.concatenate(hashes), np.concatenate(ranks)


def compute_signature(
    elements: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return the lowest-rank dart's hash per coordinate, for 64-bit elements of positive weight."""
    max_rank = num_hashes * (math.log(num_hashes) + 2) / weights.sum()
    while True:
        darts, ranks = _generate_darts(elements, weights, max_rank)
        buckets = (((darts * GOLDEN_GAMMA) >> 32) * num_hashes >> 32).view(np.int64)
        min_ranks = np.full(num_hashes, np.inf)
        np.minimum.at(min_ranks, buckets, ranks)
        if min_ranks.max() < np.inf:
            is_min = ranks == min_ranks[buckets]
            signature = np.empty(num_hashes, np.uint64)
            signature[buckets[is_min]] = darts[is_min]
            return signature
        max_rank *= 2
