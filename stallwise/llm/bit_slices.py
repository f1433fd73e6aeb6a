"""Bit-sliced Hamming distance search over 64-bit fingerprints, comparing 64 per machine word.

Fingerprints are transposed into bit planes: plane b of a block holds bit b of 64 fingerprints, one
per lane. XOR with a query's bit flags the mismatching lanes, and carry-save adders count mismatches
for all lanes in parallel. A block is pruned once every lane exceeds the radius, which for unrelated
fingerprints happens after about a third of the planes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from stallwise.llm.ragged import lengths_to_offsets, iter_chunks, concat_ranges

_LANES = 64

# Query-block comparisons per vectorized batch, sized so that the counters fit in the CPU cache.
_COMPARISONS_PER_BATCH = 2**14

# Entry n has the lowest n lanes set.
_LOW_LANE_MASKS = np.array([2**count - 1 for count in range(_LANES + 1)], np.uint64)


def find_spanning_edges(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges spanning each component of `find_close_pairs`, at most one per fingerprint."""
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    for left, right in find_close_pairs(fingerprints, offsets, radius):
        _union_sets(roots, nodes[left], nodes[right])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return distinct[roots[non_roots]], distinct[non_roots]


def find_close_pairs(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs within Hamming distance `radius` in each group, in bounded batches."""
    values = fingerprints.view(np.uint64)
    planes = _bit_planes(values)
    # Each fingerprint is compared with those after it, up to the end of its group.
    starts = np.arange(1, len(values) + 1)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    block_counts = np.where(
        starts < ends, (ends - 1) // _LANES - starts // _LANES + 1, 0
    )
    for chunk in iter_chunks(lengths_to_offsets(block_counts), _COMPARISONS_PER_BATCH):
        queries = np.repeat(np.arange(chunk.start, chunk.stop), block_counts[chunk])
        blocks = concat_ranges(starts[chunk] // _LANES, block_counts[chunk])
        start_mask, end_mask = (
            _LOW_LANE_MASKS[np.clip(bound[queries] - blocks * _LANES, 0, _LANES)]
            for bound in (starts, ends)
        )
        matches, lanes = _within_radius(
            planes, values[queries], blocks, end_mask & ~start_mask, radius
        )
        hits, lane = np.nonzero(_unpack_bits(lanes))
        yield queries[matches[hits]], blocks[matches[hits]] * _LANES + lane


def _within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of comparisons that have an active lane within `radius`.

    The counters are also bit-sliced, with one word per binary digit. They are initialized so that
    they overflow exactly when a distance exceeds the radius.
    """
    num_digits = max(2, radius.bit_length())
    initial_count = 2**num_digits - 1 - radius
    counters = [
        lane_masks * np.uint64(initial_count >> digit & 1)
        for digit in range(num_digits)
    ]
    indices = np.arange(len(queries))
    for first_bit in range(0, 64, 4):
        a, b, c, d = (
            planes[bit][blocks] ^ -(queries >> np.uint64(bit) & np.uint64(1))
            for bit in range(first_bit, first_bit + 4)
        )
        carry_ab, counters[0] = _carry_save_add(counters[0], a, b)
        carry_cd, counters[0] = _carry_save_add(counters[0], c, d)
        carry, counters[1] = _carry_save_add(counters[1], carry_ab, carry_cd)
        for digit in range(2, num_digits):
            carry, counters[digit] = counters[digit] & carry, counters[digit] ^ carry
        lane_masks = lane_masks & ~carry
        if not lane_masks.all():
            remaining = np.flatnonzero(lane_masks)
            indices, queries, blocks, lane_masks, *counters = (
                array[remaining]
                for array in (indices, queries, blocks, lane_masks, *counters)
            )
            if not len(remaining):
                break
    return indices, lane_masks


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in every lane and return the carry and sum bits."""
    partial_sum = a ^ b
    return a & b | partial_sum & c, partial_sum ^ c


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(value_bytes, axis=1, bitorder="little")


def _bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose values into 64 bit planes, with one row per bit and one word per block."""
    transposed = np.ascontiguousarray(
        _unpack_bits(np.pad(values, (0, -len(values) % _LANES))).T
    )
    return np.packbits(transposed, axis=1, bitorder="little").view("<u8")


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, pointing every node at the lowest index in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
