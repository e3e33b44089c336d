"""Bit-sliced Hamming distances between 64-bit fingerprints, computed 64 at a time.

Plane ``b`` holds bit ``b`` of every fingerprint, so each machine word in it covers a *block* of 64
fingerprints. Distances from a query to a block use the same layout, with one word per bit of the
64 counters, and are accumulated with carry-save adders.
"""

from collections.abc import Iterator

import numpy as np

from tallywind.llm.arrays import expand_counts

BLOCK_SIZE = 64
BLOCKS_PER_BATCH = 2**13
FULL_MASK = ~np.uint64(0)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 bit planes, each with one word per block."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BLOCK_SIZE)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of indices ``i, j`` within Hamming ``radius``, for ``starts[i] <= j < ends[i]``."""
    planes = to_bit_planes(fingerprints)
    block_counts = np.where(
        starts < ends, (ends - 1) // BLOCK_SIZE - starts // BLOCK_SIZE + 1, 0
    )
    all_queries, block_offsets = expand_counts(block_counts)
    for batch_start in range(0, len(all_queries), BLOCKS_PER_BATCH):
        queries = all_queries[batch_start : batch_start + BLOCKS_PER_BATCH]
        blocks = (
            starts[queries] // BLOCK_SIZE
            + block_offsets[batch_start : batch_start + BLOCKS_PER_BATCH]
        )
        lane_masks = _lane_mask_from(starts[queries], blocks) & ~_lane_mask_from(
            ends[queries], blocks
        )
        matches, lane_masks = _find_lanes_within_radius(
            planes, fingerprints[queries], blocks, lane_masks, radius
        )
        index, lane = np.nonzero(unpack_bits(lane_masks))
        yield queries[matches[index]], blocks[matches[index]] * BLOCK_SIZE + lane


def _lane_mask_from(positions: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    shift = np.maximum(positions - blocks * BLOCK_SIZE, 0).astype(np.uint64)
    return np.where(shift < BLOCK_SIZE, FULL_MASK << shift, np.uint64(0))


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of query-block pairs with a match within ``radius``.

    Counters are initialized to overflow exactly when a distance exceeds the radius. A carry out of
    the top bit clears that lane, and a block is pruned once all its lanes are cleared.
    """
    counter_bits = max(radius.bit_length(), 2)
    initial_count = 2**counter_bits - 1 - radius
    counts = [
        np.full_like(lane_masks, FULL_MASK if initial_count >> digit & 1 else 0)
        for digit in range(counter_bits)
    ]
    candidates = np.arange(len(queries))
    for low_bit in range(0, 64, 4):
        a, b, c, d = (
            planes[bit][blocks] ^ (queries >> np.uint64(bit) & np.uint64(1)) * FULL_MASK
            for bit in range(low_bit, low_bit + 4)
        )
        counts[0], carry_ab = _carry_save_add(counts[0], a, b)
        counts[0], carry_cd = _carry_save_add(counts[0], c, d)
        counts[1], carry = _carry_save_add(counts[1], carry_ab, carry_cd)
        for digit in range(2, counter_bits):
            counts[digit], carry = counts[digit] ^ carry, counts[digit] & carry
        lane_masks = lane_masks & ~carry
        if not lane_masks.all():
            active = np.flatnonzero(lane_masks)
            candidates, queries, blocks, lane_masks, *counts = (
                array[active]
                for array in (candidates, queries, blocks, lane_masks, *counts)
            )
    return candidates, lane_masks


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)
