"""A minimal perfect hash function, which maps a fixed set of n keys to slots 0 to n - 1 without storing the keys.

See Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017). Keys are hashed into a
bit array. Keys without a collision set their bit, and colliding keys are rehashed into a smaller level. A key's slot
is the rank of its bit, i.e. the number of set bits before it. The levels use about 3.3 bits per key.
"""

from typing import NamedTuple, Self

import numpy as np

from shelfspark.llm.batches import mix
from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BITS_PER_KEY = 2


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys[:, 0] ^ mix(keys[:, 1] + level)) % size).astype(np.int64)


class PerfectHash(NamedTuple):
    """The size of each level and the `bits` of all levels, packed into 64-bit words. Keys are rows of two uint64s."""

    level_sizes: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build the hash function for a non-empty array of keys."""
        pending_keys, levels = np.unique(keys, axis=0), []
        while len(pending_keys):
            size = 64 * (_BITS_PER_KEY * len(pending_keys) // 64 + 1)
            positions = _bit_positions(pending_keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            pending_keys = pending_keys[~levels[-1][positions]]
        bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls(np.array([len(level) for level in levels], np.int64), bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. A key outside the original set maps to -1 or to another key's slot."""
        popcounts = np.bitwise_count(self.bits).astype(np.int64)
        word_ranks = np.cumsum(popcounts) - popcounts
        slots = np.full(len(keys), -1)
        pending_indices = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes.tolist()):
            word, bit = np.divmod(
                level_start + _bit_positions(keys[pending_indices], level, size), 64
            )
            prefix_bits = self.bits[word] << (63 - bit).astype(np.uint64)
            found = prefix_bits >> 63 == 1
            slots[pending_indices[found]] = (
                word_ranks[word[found]] + np.bitwise_count(prefix_bits[found]) - 1
            )
            pending_indices = pending_indices[~found]
            level_start = level_start + size
        return slots
