"""Weighted MinHash signatures (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element has its own strip of the (weight, rank) plane, containing deterministic pseudorandom
points called darts. A dart hits a weighted set if its weight is below that of its element. Each
dart maps to one signature coordinate, which keeps the hit with the minimum rank. The probability
that two sets match in a coordinate then equals their weighted Jaccard similarity.

Each strip is split into regions that double in width along the weight axis, and each region into
unit-area cells whose darts are derived from a hash. Only low-rank cells are visited, so a signature
with k coordinates costs about ``elements + k log k`` hashes instead of ``elements * k``.
"""

import math

import numpy as np

from candlemill.llm.arrays import (
    splitmix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    places,
    row_sums,
)

COORDINATES = 256

# With this many hits, about 1 in 20 sets still has an empty coordinate and needs another pass.
_INITIAL_DART_COUNT = COORDINATES * (math.log(COORDINATES) + 3)

# CDF of the number of darts per cell (Poisson with mean 1), scaled to 32 bits.
_POISSON_CDF = np.cumsum(
    [2**32 / math.e / math.factorial(n) for n in range(12)]
).astype(np.uint64)


def signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute a signature of `COORDINATES` hashes for each set in a ragged array of 64-bit elements.

    Weights must be positive, ideally scaled to at least 1. All empty sets get the same signature.
    """
    total_weights = row_sums(weights, offsets)
    set_idx = offsets_to_row_indices(offsets)
    min_ranks = np.full((len(total_weights), COORDINATES), np.inf)
    is_pending = total_weights > 0
    dart_count = _INITIAL_DART_COUNT
    while is_pending.any():
        element_mask = is_pending[set_idx]
        rank_limits = dart_count / total_weights[set_idx[element_mask]]
        element_idx, coords, ranks = _generate_darts(
            elements[element_mask], weights[element_mask], rank_limits
        )
        np.minimum.at(
            min_ranks.ravel(),
            set_idx[element_mask][element_idx] * COORDINATES + coords,
            ranks,
        )
        # Darts beyond a set's rank limit are incomplete, so a lower-ranked one may have been missed.
        is_pending[is_pending] = (
            min_ranks[is_pending].max(axis=1) > dart_count / total_weights[is_pending]
        )
        dart_count *= 2
    return splitmix64(min_ranks.view(np.uint64))


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, coordinate and rank of each dart in cells starting below the rank limit.

    Darts that miss the set get an infinite rank.
    """
    # Region n spans the weights from 2**n - 1 up to 2**(n + 1) - 1.
    element_idx, levels = _expand_counts(np.ceil(np.log2(weights + 1.0)))
    widths = np.exp2(levels)
    coverage = (weights[element_idx] + 1) / widths - 1
    region_hashes = splitmix64(elements[element_idx] + levels.view(np.uint64))

    region_idx, cell_positions = _expand_counts(
        np.ceil(rank_limits[element_idx] * widths)
    )
    cell_hashes = splitmix64(region_hashes[region_idx] + cell_positions.view(np.uint64))

    cell_idx, dart_positions = _expand_counts(
        np.searchsorted(_POISSON_CDF, cell_hashes >> 32, "right")
    )
    # A dart's hash encodes its rank within the cell (40 bits), weight (16) and coordinate (8).
    dart_hashes = splitmix64(
        cell_hashes[cell_idx] + dart_positions.view(np.uint64)
    ).view(np.int64)
    region_idx = region_idx[cell_idx]
    ranks = (
        cell_positions[cell_idx] + (dart_hashes >> 24 & 2**40 - 1) * 2.0**-40
    ) / widths[region_idx]
    ranks[(dart_hashes >> 8 & 0xFFFF) >= (coverage * 2**16)[region_idx]] = np.inf
    return element_idx[region_idx], dart_hashes & COORDINATES - 1, ranks


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-parent counts into each child's parent index and position within that parent."""
    offsets = sizes_to_offsets(counts.astype(np.int64))
    return offsets_to_row_indices(offsets), places(offsets)
