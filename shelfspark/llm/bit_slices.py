"""Bit-sliced Hamming distance search over 64-bit fingerprints, with 64 comparisons per machine word.

Fingerprints are transposed into bit planes in blocks of 64: word `b` of a block holds bit `b` of each fingerprint, one
per lane. Distances from a probe to a block's lanes use the same layout, with one word per counter bit.
"""

import numpy as np

from shelfspark.llm.batches import iter_bounded_slices, runs
from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BLOCKS_PER_STEP = 1 << 14
_LOW_LANE_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


def to_bit_matrix(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, indexed by bit and block."""
    bits = to_bit_matrix(np.pad(fingerprints, (0, -len(fingerprints) % 64)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def find_lanes_within_radius(
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    planes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's active lanes; return the indices of matching probes and their lane masks.

    Counters are initialized to overflow when a distance exceeds `radius`, which deactivates that lane.
    Blocks with no active lanes are pruned after every eight planes.
    """
    num_digits = max(radius.bit_length(), 1)
    bias = 2**num_digits - 1 - radius
    counters = [
        np.full(len(probes), _LOW_LANE_MASKS[64 * (bias >> digit & 1)])
        for digit in range(num_digits)
    ]
    probe_indices = np.arange(len(probes))
    for first_bit in range(8):
        differences = [
            planes[bit][blocks] ^ -(probes >> bit & 1)
            for bit in range(first_bit, 64, 8)
        ]
        for left, right in zip(differences[::2], differences[1::2]):
            # Carry-save adder: add two planes to the lowest digit, then propagate a single carry to the higher digits.
            partial_sum = left ^ right
            counters[0], carry = (
                counters[0] ^ partial_sum,
                left & right | counters[0] & partial_sum,
            )
            for digit in range(1, num_digits):
                counters[digit], carry = (
                    counters[digit] ^ carry,
                    counters[digit] & carry,
                )
            lane_masks = lane_masks & ~carry
        active = np.flatnonzero(lane_masks)
        state = (probe_indices, probes, blocks, lane_masks, *counters)
        probe_indices, probes, blocks, lane_masks, *counters = (
            values[active] for values in state
        )
    return probe_indices, lane_masks


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the pairs and return each element's root, the smallest member of its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def find_spanning_edges(
    fingerprints: np.ndarray, group_sizes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a spanning forest that connects fingerprints within `radius` of each other in each group.

    Groups are contiguous in `fingerprints`. Each fingerprint is compared with all later ones in its group.
    """
    planes = to_bit_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    group_ends = np.repeat(np.cumsum(group_sizes), group_sizes)
    block_counts = (group_ends - 1) // 64 - (roots + 1) // 64 + 1
    for chunk in iter_bounded_slices(block_counts, _BLOCKS_PER_STEP):
        probe_indices, block_offsets = runs(block_counts[chunk])
        probe_indices += chunk.start
        blocks = (probe_indices + 1) // 64 + block_offsets
        first_lane, end_lane = np.clip(
            [probe_indices + 1, group_ends[probe_indices]] - 64 * blocks, 0, 64
        )
        lane_masks = _LOW_LANE_MASKS[end_lane] ^ _LOW_LANE_MASKS[first_lane]
        matches, lane_masks = find_lanes_within_radius(
            fingerprints[probe_indices], blocks, lane_masks, planes, radius
        )
        match_indices, lanes = np.nonzero(to_bit_matrix(lane_masks))
        roots = _union_pairs(
            roots,
            probe_indices[matches[match_indices]],
            64 * blocks[matches[match_indices]] + lanes,
        )
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return fingerprints[non_roots], fingerprints[roots[non_roots]]
