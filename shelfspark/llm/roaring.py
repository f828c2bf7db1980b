"""A Roaring bitmap of integer positions with vectorized rank and select queries.

See Lemire et al., "Consistently Faster and Smaller Compressed Bitmaps with Roaring" (2016). Positions are split into
chunks of 65,536, and each non-empty chunk is stored in the most compact of three container types. For every type,
`rank` counts the members below a position, and `select` returns the member with a given rank.
"""

from typing import NamedTuple, Self

import numpy as np

from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK = 1 << 16


def _prefix_sums(counts: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of `counts`, followed by the total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


class ArrayContainer(NamedTuple):
    """Container for sparse chunks: a sorted array of members."""

    members: np.ndarray

    @classmethod
    def of(cls, mask: np.ndarray) -> Self:
        return cls(np.flatnonzero(mask).astype(np.uint16))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.members, positions)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.members[ranks]


class BitmapContainer(NamedTuple):
    """Container for dense chunks: one bit per position, plus the member count `before` each 64-bit word."""

    words: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, mask: np.ndarray) -> Self:
        words = np.packbits(mask, bitorder="little").view("<u8")
        return cls(words, _prefix_sums(np.bitwise_count(words))[:-1].astype(np.uint16))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx, bit_idx = np.divmod(positions, 64)
        return self.before[word_idx] + np.bitwise_count(
            self.words[word_idx] & (1 << bit_idx.astype(np.uint64)) - 1
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word_idx = np.searchsorted(self.before, ranks, "right") - 1
        bits = np.unpackbits(
            self.words[word_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        return 64 * word_idx + (
            bits.cumsum(axis=1, dtype=np.int8)
            <= (ranks - self.before[word_idx])[:, None]
        ).sum(axis=1)


class RunContainer(NamedTuple):
    """Run-length encoded container: `starts` holds the run starts, and `before` the prefix sums of the run lengths."""

    starts: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, mask: np.ndarray) -> Self:
        starts, ends = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
        )
        return cls(
            starts.astype(np.uint16), _prefix_sums(ends - starts).astype(np.int32)
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        run_idx = np.maximum(np.searchsorted(self.starts, positions, "right") - 1, 0)
        return np.clip(
            self.before[run_idx] + positions - self.starts[run_idx],
            0,
            self.before[run_idx + 1],
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run_idx = np.searchsorted(self.before, ranks, "right") - 1
        return self.starts[run_idx] + ranks - self.before[run_idx]


Container = ArrayContainer | BitmapContainer | RunContainer


def _smallest_container(mask: np.ndarray, cardinality: int) -> Container:
    num_runs = np.count_nonzero(mask[1:] > mask[:-1]) + int(mask[0])
    sizes = {
        ArrayContainer: 2 * cardinality,
        BitmapContainer: 10 * CHUNK // 64,
        RunContainer: 6 * num_runs + 4,
    }
    return min(sizes, key=sizes.get).of(mask)


class RoaringSet(NamedTuple):
    """The non-empty `chunks` and their `containers`; `before` holds the prefix sums of their cardinalities."""

    chunks: np.ndarray
    containers: list[Container]
    before: np.ndarray

    @classmethod
    def of(cls, mask: np.ndarray) -> Self:
        """Build the set of positions where `mask` is true."""
        chunk_masks = np.pad(mask, (0, -len(mask) % CHUNK)).reshape(-1, CHUNK)
        counts = np.array(
            [np.count_nonzero(chunk_mask) for chunk_mask in chunk_masks], np.int64
        )
        chunks = np.flatnonzero(counts)
        containers = [
            _smallest_container(chunk_masks[chunk], counts[chunk]) for chunk in chunks
        ]
        return cls(chunks, containers, _prefix_sums(counts[chunks]))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of members below each position."""
        chunks, offsets = np.divmod(positions, CHUNK)
        container_indices = np.searchsorted(self.chunks, chunks)
        ranks = self.before[container_indices]
        for idx in np.unique(container_indices[container_indices < len(self.chunks)]):
            in_chunk = chunks == self.chunks[idx]
            ranks[in_chunk] += self.containers[idx].rank(offsets[in_chunk])
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each rank: binary search for its container, then select within that container."""
        container_indices = np.searchsorted(self.before, ranks, "right") - 1
        positions = self.chunks[container_indices] * CHUNK
        for idx in np.unique(container_indices):
            in_chunk = container_indices == idx
            positions[in_chunk] += self.containers[idx].select(
                ranks[in_chunk] - self.before[idx]
            )
        return positions
