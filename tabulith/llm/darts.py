"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

An element of weight w defines a region of height w along an unbounded time axis. Darts are points drawn in that region
by a Poisson process seeded with the element's hash, so two sets share the darts where their regions overlap. Each dart
is hashed to one signature coordinate, which keeps the earliest dart. Two signatures match in each coordinate
independently, with probability equal to the weighted Jaccard similarity. About k ln k darts fill k coordinates, whereas
k separate hash functions would each have to visit every element.
"""

import math

import numpy as np

from tabulith.llm.arrays import (
    derive_hashes,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)

# Poisson(1) CDF scaled to 64 bits. A hash above the first n thresholds gives n darts in a unit-area cell.
_POISSON_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(16)]) * 2.0**64
).astype(np.uint64)
# Darts generated per coordinate in each round, for sets whose signature is still incomplete.
_DARTS_PER_ROUND = 2


def unit_strips(
    elements: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split regions into unit-height strips and return each strip's hash, element index and covered fraction."""
    counts = np.ceil(weights).astype(np.int64)
    element_idx = np.repeat(np.arange(len(elements)), counts)
    level = concat_ranges(0, counts)
    return (
        derive_hashes(mix64(elements)[element_idx], level),
        element_idx,
        np.minimum(weights[element_idx] - level, 1.0),
    )


def dart_minhash_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return each set's earliest dart time in each of `size` coordinates. The time identifies the dart.

    Sets with zero total weight get infinite times. The cost grows with the total weight, and also when weights are far
    below 1, so weights should be on the scale of counts.
    """
    strips, element_idx, coverage = unit_strips(elements, weights)
    set_idx = offsets_to_row_indices(offsets)[element_idx]
    total_weights = row_sums(weights.astype(float), offsets)
    round_length = np.ceil(
        _DARTS_PER_ROUND * size / np.maximum(total_weights, 1)
    ).astype(np.int64)
    signatures = np.full((len(total_weights), size), np.inf)
    elapsed = np.zeros(len(total_weights), np.int64)
    while len(strips):
        # A cell spans one strip and one unit of time.
        cell_strip = np.repeat(np.arange(len(strips)), round_length[set_idx])
        cell_time = concat_ranges(elapsed[set_idx], round_length[set_idx])
        cell_hash = derive_hashes(strips[cell_strip], cell_time)
        dart_counts = _POISSON_THRESHOLDS.searchsorted(cell_hash)
        cell = np.repeat(np.arange(len(dart_counts)), dart_counts)
        time_hash = derive_hashes(cell_hash[cell], concat_ranges(0, dart_counts))
        strip = cell_strip[cell]
        position_hash = mix64(time_hash)
        in_region = (position_hash >> 32) < coverage[strip] * 2.0**32
        coordinate = ((position_hash & 0xFFFFFFFF) * size >> 32).astype(np.int64)
        time = cell_time[cell] + (time_hash >> 11) * 2.0**-53
        np.minimum.at(
            signatures.ravel(),
            set_idx[strip] * size + coordinate,
            np.where(in_region, time, np.inf),
        )
        elapsed += round_length
        incomplete = np.isinf(signatures).any(axis=1)[set_idx]
        strips = strips[incomplete]
        set_idx = set_idx[incomplete]
        coverage = coverage[incomplete]
    return signatures
