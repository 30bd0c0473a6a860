"""Link 64-bit fingerprints within a Hamming radius, using bit slicing to run 64 comparisons in parallel.

Fingerprints are transposed into bit planes: plane ``p`` holds bit ``p`` of every fingerprint. A *block* is one word
from each plane and represents 64 fingerprints. Their distances from a query are accumulated in bit-sliced counters.
"""

import numpy as np

from dockpulse.llm.batches import slice_by_size, concat_ranges

_ALL_LANES_MASK = ~np.uint64(0)
_BLOCKS_PER_BATCH = 1 << 14
_PLANES_BETWEEN_CHECKS = 8


def find_spanning_edges(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs forming a spanning forest of the matches within each group delimited by ``offsets``.

    Emits at most one edge per fingerprint, regardless of how many are within ``radius`` of each other.
    """
    planes = to_bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    group_ends = np.repeat(offsets[1:], np.diff(offsets))
    n_blocks = (group_ends - 1) // 64 - indices // 64 + 1
    roots = indices.copy()
    for start, end in slice_by_size(n_blocks, _BLOCKS_PER_BATCH):
        query_idx = np.repeat(indices[start:end], n_blocks[start:end])
        block_idx = concat_ranges(indices[start:end] // 64, n_blocks[start:end])
        candidate_masks = _low_lanes_mask(
            group_ends[query_idx] - 64 * block_idx
        ) & ~_low_lanes_mask(query_idx + 1 - 64 * block_idx)
        match_masks = find_lanes_within_radius(
            planes, fingerprints[query_idx], block_idx, candidate_masks, radius
        )
        match_idx = np.flatnonzero(match_masks)
        row, lane = np.nonzero(
            np.unpackbits(
                match_masks[match_idx].view(np.uint8), bitorder="little"
            ).reshape(-1, 64)
        )
        _union_sets(
            roots, query_idx[match_idx[row]], 64 * block_idx[match_idx[row]] + lane
        )
    non_root_idx = np.flatnonzero(roots != indices)
    return non_root_idx, roots[non_root_idx]


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 bit planes.

    Bit ``i`` of word ``b`` in plane ``p`` is bit ``p`` of fingerprint ``64 * b + i``.
    """
    padded = np.append(fingerprints, np.zeros(-len(fingerprints) % 64, np.uint64))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        np.uint64
    )


def find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> np.ndarray:
    """For each query and block pair, return a bitmask of the candidate lanes within Hamming distance ``radius``.

    Counters are initialised to overflow exactly when a distance exceeds the radius. A carry-save adder accumulates
    two planes at a time, and a block is pruned once all its lanes have overflowed.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(
            len(blocks), _ALL_LANES_MASK if initial_count >> bit & 1 else 0, np.uint64
        )
        for bit in range(counter_bits)
    ]
    result, active_idx = np.zeros(len(blocks), np.uint64), np.arange(len(blocks))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[p][blocks] ^ ((queries >> p & 1) * _ALL_LANES_MASK)
            for p in (plane, plane + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry, counters[0] = (diff_a & diff_b) | (counters[0] & partial_sum), counters[
            0
        ] ^ partial_sum
        for bit in range(1, counter_bits):
            carry, counters[bit] = counters[bit] & carry, counters[bit] ^ carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            keep_idx = np.flatnonzero(lane_masks)
            active_idx, queries, blocks, lane_masks, *counters = (
                x[keep_idx]
                for x in (active_idx, queries, blocks, lane_masks, *counters)
            )
    result[active_idx] = lane_masks
    return result


def _low_lanes_mask(counts: np.ndarray) -> np.ndarray:
    return np.where(
        counts >= 64,
        _ALL_LANES_MASK,
        (np.uint64(1) << np.clip(counts, 0, 63).astype(np.uint64)) - np.uint64(1),
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. On entry and exit, ``roots`` maps each element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
