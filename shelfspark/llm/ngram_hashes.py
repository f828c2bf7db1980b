"""Compute the CRC-32 of every word n-gram in a batch of texts, without materialising the n-grams as strings.

CRC-32 is incremental: the checksum of 'a b' is the checksum of 'a' updated with a space and 'b'. Updates are vectorised
across all words in a batch, one byte position at a time.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfspark.llm.batches import WordSpans, runs
from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Per-byte lookup table for updating the CRC register, which holds the checksum with all bits inverted.
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte]), 0xFFFFFFFF) ^ 0xFFFFFFFF for byte in range(256)],
    np.uint32,
)
# Longer words are too rare to be worth vectorising, so they fall back to individual zlib calls.
_MAX_VECTORIZED_BYTES = 48
_NORMALIZE_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts into words on ASCII punctuation, spaces and control characters. Only A to Z are lowercased."""
    return WordSpans.split(texts, _NORMALIZE_TABLE)


def _update_crc(registers: np.ndarray, next_bytes: np.ndarray | int) -> np.ndarray:
    return _CRC_TABLE.take(registers.astype(np.uint8) ^ next_bytes) ^ registers >> 8


def _update_crc_with_words(registers: np.ndarray, words: WordSpans) -> np.ndarray:
    """Return each CRC register updated with all bytes of the corresponding word."""
    vectorized_lengths = np.where(
        words.lengths <= _MAX_VECTORIZED_BYTES, words.lengths, 0
    ).astype(np.uint8)
    order = np.argsort(vectorized_lengths, kind="stable")
    data = np.frombuffer(words.data, np.uint8)
    starts = words.starts[order]
    sorted_registers = registers[order]
    for offset, first_active in enumerate(
        np.cumsum(np.bincount(vectorized_lengths))[:-1]
    ):
        sorted_registers[first_active:] = _update_crc(
            sorted_registers[first_active:], data[offset:].take(starts[first_active:])
        )
    updated = np.empty_like(registers)
    updated[order] = sorted_registers
    for word in np.flatnonzero(vectorized_lengths == 0):
        start = words.starts[word]
        updated[word] = (
            zlib.crc32(data[start : start + words.lengths[word]], int(~registers[word]))
            ^ 0xFFFFFFFF
        )
    return updated


def iter_ngram_checksums(
    words: WordSpans, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n from 1 to `max_n`, yield the text index and CRC-32 of every n-gram, joined by single spaces."""
    text_indices, positions = runs(np.diff(words.bounds))
    registers = np.full(len(text_indices), 0xFFFFFFFF, np.uint32)
    for prefix_length in range(max_n):
        registers = _update_crc_with_words(registers, words)
        is_complete = positions >= prefix_length
        yield text_indices[is_complete], ~registers[is_complete]
        registers = np.roll(_update_crc(registers, 0x20), 1)
