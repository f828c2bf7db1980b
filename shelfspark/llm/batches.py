"""Array helpers, and NumPy views of the Arrow batches of text that tasks receive."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Texts are worked on in slices of about this many bytes, which bounds the arrays made from them.
SLICE_BYTES = 1 << 20

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers with the finaliser of SplitMix64."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of the given lengths laid end to end: each element's run, and its place in that run."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes sum to at most `limit` plus that of their last element."""
    before = np.cumsum(sizes) - sizes
    starts = np.flatnonzero(np.diff(before // limit, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in slices of about `limit` bytes. No text is cut."""
    return (
        texts[part]
        for part in iter_bounded_slices(pc.binary_length(texts).to_numpy() + 1, limit)
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets at which the texts begin and the last one ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_at_offsets(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of `data` between consecutive byte offsets, without copying it."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


class WordSpans(NamedTuple):
    """The words of some texts, as stretches of `data`. Text `i` has the words from `bounds[i]` to `bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, byte_map: bytes | None = None) -> Self:
        """Words are what spaces and control characters separate, once `byte_map` has translated the texts."""
        nothing, line_feed = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        lines, text_starts = get_bytes_and_offsets(
            pc.binary_join_element_wise(
                texts.cast(pa.large_binary()), nothing, line_feed
            )
        )
        data = b"".join([b"\n", lines, b" " * 8]).translate(byte_map)
        inside = np.frombuffer(data, np.uint8) > 0x20
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts = edges[::2].copy()
        return cls(
            data, starts, edges[1::2] - starts, np.searchsorted(starts, text_starts + 1)
        )

    def eight_bytes_at(self, offsets: np.ndarray) -> np.ndarray:
        """The bytes from each offset on, as one little-endian number."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[offsets]

    def hashes(self) -> np.ndarray:
        """A hash of all bytes of each word. The first, middle and last eight are all that most words have."""
        values = (
            self.eight_bytes_at(self.starts)
            & LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long = np.flatnonzero(self.lengths > 8)
        starts = self.starts[long]
        rest = self.lengths[long] - 8
        ending = mix(mix(self.eight_bytes_at(starts + rest)) + rest.astype(np.uint64))
        values[long] ^= mix(self.eight_bytes_at(starts + rest // 2) ^ ending)
        longer = long[rest > 16]
        word, piece = runs(self.lengths[longer] // 8)
        pieces = self.eight_bytes_at(self.starts[longer[word]] + 8 * piece)
        np.add.at(values, longer[word], mix(pieces ^ mix(piece.astype(np.uint64))))
        return mix(values)
