"""Inputs for the toxicity network: sliding windows of words, with hashed word and character n-gram features."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfspark.llm.batches import LOW_BYTE_MASKS, WordSpans, split_at_offsets, runs
from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

BUCKET_BITS = 20
WINDOW, STRIDE = 192, 144

_NGRAM_SIZES = (5, 6, 7)
_ODD_MULTIPLIERS = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], np.uint64)
_PUNCTUATION_TO_SPACES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
)


class WordFeatures(NamedTuple):
    """Hashed features for a batch of words: whole-word features first, then character n-grams grouped by word.

    Each feature hashes to two `buckets`, one per row. Two features rarely collide in both.
    """

    buckets: np.ndarray
    gram_counts: np.ndarray

    @classmethod
    def of(cls, distinct_words: pa.Array) -> Self:
        """Hash each word and its n-grams. N-grams include the word boundaries and are truncated there."""
        words = WordSpans.split(distinct_words)
        word_ids, positions = runs(words.lengths)
        packed, remaining = (
            words.eight_bytes_at(words.starts[word_ids] + positions - 1),
            words.lengths[word_ids] - positions + 2,
        )
        packed &= LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        ngrams = np.stack(
            [packed & LOW_BYTE_MASKS[size] | size << 56 for size in _NGRAM_SIZES],
            axis=1,
        )
        buckets = (
            np.concatenate([words.hashes(), ngrams.ravel()]) * _ODD_MULTIPLIERS
            >> 64 - BUCKET_BITS
        )
        return cls(buckets.view(np.int64), words.lengths * len(_NGRAM_SIZES))

    def embedded(self, table: np.ndarray) -> np.ndarray:
        """Look up `table[dimension, bucket]` and stack the word embeddings above the max-pooled n-gram embeddings.

        Each feature takes the minimum of its two buckets, so a single hash collision cannot inflate its value.
        """
        values = np.minimum(*(table.take(buckets, axis=1) for buckets in self.buckets))
        word_values, ngram_values = np.split(values, [len(self.gram_counts)], axis=1)
        return np.concatenate(
            [
                word_values,
                np.maximum.reduceat(
                    ngram_values, np.cumsum(self.gram_counts) - self.gram_counts, 1
                ),
            ]
        )

    def bucket_gradients(
        self, d_embedded: np.ndarray, vocabulary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through `embedded`, returning the buckets of in-vocabulary features and their gradients.

        Every n-gram receives its word's gradient, not just the argmax, since any of them may become the maximum.
        """
        word_ids = np.arange(len(self.gram_counts))
        in_vocabulary = vocabulary[self.buckets].all(axis=0)
        source_columns = np.concatenate(
            [word_ids, np.repeat(len(word_ids) + word_ids, self.gram_counts)]
        )[in_vocabulary]
        buckets, inverse = np.unique(
            self.buckets[:, in_vocabulary].ravel(), return_inverse=True
        )
        d_features = np.hstack(np.split(d_embedded, 2))[
            :, np.tile(source_columns, len(self.buckets))
        ]
        return buckets, np.array(
            [np.bincount(inverse, row, len(buckets)) for row in d_features]
        )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the `distinct` words, a `sequence` of indices into them, and text offsets in `bounds`."""

    distinct: pa.Array
    sequence: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Lowercase the texts and split them into words on non-alphanumeric ASCII characters."""
        words = WordSpans.split(pc.utf8_lower(texts), _PUNCTUATION_TO_SPACES)
        offsets = np.append(
            np.column_stack([words.starts, words.starts + words.lengths]),
            len(words.data),
        )
        words_and_separators = split_at_offsets(
            np.frombuffer(words.data, np.uint8), offsets
        )
        encoded = words_and_separators.take(
            2 * np.arange(len(words.starts))
        ).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), words.bounds)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows covering every word: each window's text index and its word ids, padded with -1.

        Every text has at least one window, and its last window is aligned with the end of the text.
        """
        max_starts = np.maximum(np.diff(self.bounds) - WINDOW, 0)
        text_indices, window_indices = runs(-(-max_starts // STRIDE) + 1)
        positions = (
            self.bounds[text_indices]
            + np.minimum(window_indices * STRIDE, max_starts[text_indices])
        )[:, None] + np.arange(WINDOW)
        return (
            text_indices,
            np.append(self.sequence, -1)[
                np.where(positions < self.bounds[text_indices + 1, None], positions, -1)
            ],
        )
