"""Bit-sliced Hamming distance search: each word operation compares against 64 fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ordermart.llm.arrays import (
    split_by_weight,
    mark_run_starts,
    concat_ranges,
    find_runs,
)

LANES = 64
_ALL_LANES = np.uint64((1 << LANES) - 1)
_PLANES_BETWEEN_CHECKS = 8
_COMPARISON_BATCH_SIZE = 1 << 14


def to_bit_matrix(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: word ``[p, b]`` holds bit ``p`` of block ``b``'s 64 fingerprints."""
    bits = to_bit_matrix(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def find_hamming_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of fingerprints that share a bucket and differ in at most ``radius`` bits.

    Each bucket must be contiguous. Every fingerprint probes the blocks containing the rest of its
    bucket, so small buckets share blocks. Pairs are yielded in batches of bounded size.
    """
    planes = to_bit_planes(fingerprints)
    bucket_starts, bucket_sizes = find_runs(mark_run_starts(buckets))
    scan_start = np.arange(len(buckets)) + 1
    scan_stop = np.repeat(bucket_starts + bucket_sizes, bucket_sizes)
    n_blocks = np.where(
        scan_start < scan_stop, (scan_stop - 1) // LANES - scan_start // LANES + 1, 0
    )
    for batch in split_by_weight(n_blocks, _COMPARISON_BATCH_SIZE):
        probes = np.repeat(np.arange(batch.start, batch.stop), n_blocks[batch])
        blocks = concat_ranges(scan_start[batch] // LANES, n_blocks[batch])
        lanes_before = np.maximum(scan_start[probes] - blocks * LANES, 0).astype(
            np.uint64
        )
        lanes_after = np.maximum((blocks + 1) * LANES - scan_stop[probes], 0).astype(
            np.uint64
        )
        lane_masks = (_ALL_LANES << lanes_before) & (_ALL_LANES >> lanes_after)
        matched, lane_masks = _find_lanes_within_radius(
            planes, fingerprints[probes], blocks, lane_masks, radius
        )
        match_idx, lane_idx = np.nonzero(to_bit_matrix(lane_masks))
        yield probes[matched[match_idx]], blocks[matched[match_idx]] * LANES + lane_idx


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the comparisons with a match within ``radius``.

    Each lane counts mismatches in a bit-sliced counter (one word per counter bit), initialized to
    overflow once the count exceeds the radius. A comparison is pruned when all its lanes overflow.
    """
    n_bits = max(radius.bit_length(), 1)
    initial_count = (1 << n_bits) - 1 - radius
    counter_bits = [
        np.full_like(lane_masks, _ALL_LANES * (initial_count >> i & 1))
        for i in range(n_bits)
    ]
    indices = np.arange(len(probes))
    for plane in range(0, 64, 2):
        a, b = (
            planes[p][blocks] ^ (probes >> p & 1) * _ALL_LANES
            for p in (plane, plane + 1)
        )
        # Carry-save adder: add two planes to the lowest counter bit, producing a single carry.
        partial_sum = a ^ b
        counter_bits[0], carry = counter_bits[0] ^ partial_sum, (a & b) | (
            counter_bits[0] & partial_sum
        )
        for i in range(1, n_bits):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            indices, probes, blocks, lane_masks = (
                indices[active],
                probes[active],
                blocks[active],
                lane_masks[active],
            )
            counter_bits = [bit[active] for bit in counter_bits]
    return indices, lane_masks


def find_component_roots(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component of `find_hamming_pairs`."""
    roots = np.arange(len(fingerprints))
    for src, dst in find_hamming_pairs(buckets, fingerprints, radius):
        while (unmerged := roots[src] != roots[dst]).any():
            src = roots[src[unmerged]]
            dst = roots[dst[unmerged]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots
