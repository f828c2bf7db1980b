"""Feature extraction for the quality classifier: text measures for labelling, and hashed features for scoring."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfspark.llm.batches import WordSpans, mix, runs
from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

FEATURE_BITS = 18

# All measures except the word count are ratios.
MEASURES = (
    "words",
    "plain_words",
    "symbol_words",
    "capital_words",
    "echoed_words",
    "short_words",
    "sentence_ends",
    "commonest_word",
    "distinct_pairs",
    "closed_lines",
)

# One bit flag per byte class. Non-ASCII characters are treated as uncased letters.
_LOWER, _UPPER, _UNCASED, _DIGIT, _STOP, _PAUSE, _SYMBOL = (
    1 << bit for bit in range(7)
)
_BYTES_BY_CLASS = {
    0: bytes(range(0x21)),
    _LOWER: string.ascii_lowercase.encode(),
    _UPPER: string.ascii_uppercase.encode(),
    _UNCASED: bytes(range(0x80, 0x100)),
    _DIGIT: string.digits.encode(),
    _STOP: b".!?",
    _PAUSE: b",;:'\"()-",
}
_BYTE_CLASS_TABLE = bytes(
    next((flag for flag in _BYTES_BY_CLASS if byte in _BYTES_BY_CLASS[flag]), _SYMBOL)
    for byte in range(256)
)

# A long word is elongated if nearly every byte recurs 12 positions later, which covers repeating units of 1 to 4 bytes.
_DRAWN_OUT_BYTES = 24
_PERIOD = 12
_REPEATED_SHARE = 0.9

# All elongated words share one word shape, which maps to this bucket.
ELONGATED_WORD_BUCKET = (1 << FEATURE_BITS) - 1


class _WordAttributes(NamedTuple):
    """Per-word arrays: the index of the source `text`, the word hash, the hash of the bigram ending at the word, its
    length, the classes of all its bytes and of its last two, and flags for whether it repeats one of the previous two
    words, ends a line or is elongated.
    """

    text: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    length: np.ndarray
    kinds: np.ndarray
    before_last: np.ndarray
    last: np.ndarray
    echoed: np.ndarray
    ends_line: np.ndarray
    drawn_out: np.ndarray


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format with one row per text, sorted by row."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


def _lag_within_text(values: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return the previous word's value, or 0 for the first word of a text."""
    return np.roll(values, 1) * (np.diff(text_idx, prepend=-1) == 0)


def _is_elongated(words: WordSpans) -> np.ndarray:
    long_words = np.flatnonzero(words.lengths >= _DRAWN_OUT_BYTES)
    data = np.frombuffer(words.data, np.uint8)
    word_idx, byte_idx = runs(words.lengths[long_words] - _PERIOD)
    offsets = words.starts[long_words[word_idx]] + byte_idx
    repeats = np.bincount(
        long_words[word_idx],
        data[offsets] == data[offsets + _PERIOD],
        len(words.lengths),
    )
    return (repeats > 0) & (repeats >= _REPEATED_SHARE * (words.lengths - _PERIOD))


def _extract_word_attributes(texts: pa.Array) -> _WordAttributes:
    words = WordSpans.split(texts)
    (text_idx, _), hashes, ends = (
        runs(np.diff(words.bounds)),
        words.hashes(),
        words.starts + words.lengths,
    )
    byte_classes = np.frombuffer(words.data.translate(_BYTE_CLASS_TABLE), np.uint8)
    prev_hashes = _lag_within_text(hashes, text_idx)
    next_bytes = np.frombuffer(words.data, np.uint8)[ends]
    return _WordAttributes(
        text=text_idx,
        word=hashes,
        pair=hashes + 3 * prev_hashes,
        length=words.lengths,
        kinds=np.bitwise_or.reduceat(byte_classes, words.starts),
        before_last=byte_classes[ends - 2],
        last=byte_classes[ends - 1],
        echoed=(hashes == prev_hashes)
        | (hashes == _lag_within_text(prev_hashes, text_idx)),
        ends_line=(next_bytes == 0x0A) | (next_bytes == 0x0D),
        drawn_out=_is_elongated(words),
    )


def _count_hash_buckets(
    text_idx: np.ndarray, hashes: np.ndarray, num_bits: int
) -> SparseFeatures:
    """Count hashes per text and bucket, using the top `num_bits` bits of each hash as its bucket."""
    keys, counts = np.unique(
        text_idx << num_bits | (hashes >> 64 - num_bits).view(np.int64),
        return_counts=True,
    )
    return SparseFeatures(keys >> num_bits, keys & (1 << num_bits) - 1, counts)


def compute_text_measures(texts: pa.Array) -> pa.Array:
    """Compute a struct of `MEASURES` for each text.

    A plain word contains letters, has no symbols or digits, and is neither all caps nor a repeat of either of the
    previous two words.
    """
    attrs = _extract_word_attributes(texts)

    def count_words(mask: np.ndarray) -> np.ndarray:
        return np.bincount(attrs.text[mask], minlength=len(texts))

    is_symbol_word = (
        (attrs.kinds & _SYMBOL > 0)
        | (attrs.last & attrs.before_last == _STOP)
        | attrs.drawn_out
    )
    is_all_caps = (attrs.kinds & (_UPPER | _LOWER) == _UPPER) & (attrs.length > 1)
    is_alphabetic = (attrs.kinds & (_LOWER | _UPPER | _UNCASED) > 0) & (
        attrs.kinds & _DIGIT == 0
    )
    is_plain = is_alphabetic & ~(is_symbol_word | is_all_caps | attrs.echoed)
    ends_sentence = (attrs.last == _STOP) | (attrs.last == _PAUSE) & (
        attrs.before_last == _STOP
    )
    max_term_freqs = np.zeros(len(texts), np.int64)
    term_freqs = _count_hash_buckets(attrs.text, attrs.word, 32)
    np.maximum.at(max_term_freqs, term_freqs.rows, term_freqs.values)

    word_counts = np.bincount(attrs.text, minlength=len(texts))
    counts = {
        "plain_words": count_words(is_plain),
        "symbol_words": count_words(is_symbol_word),
        "capital_words": count_words(is_all_caps),
        "echoed_words": count_words(attrs.echoed),
        "short_words": count_words(is_plain & (attrs.length <= 4)),
        "sentence_ends": count_words(ends_sentence),
        "commonest_word": max_term_freqs,
        "distinct_pairs": np.bincount(
            _count_hash_buckets(attrs.text, attrs.pair, 32).rows, minlength=len(texts)
        ),
    }
    measures = {
        "words": word_counts.astype(float),
        "closed_lines": count_words(attrs.ends_line & ends_sentence)
        / np.maximum(count_words(attrs.ends_line), 1),
        **{name: value / np.maximum(word_counts, 1) for name, value in counts.items()},
    }
    return pa.StructArray.from_arrays([measures[name] for name in MEASURES], MEASURES)


def extract_hashed_features(texts: pa.Array) -> SparseFeatures:
    """Hash each text's words, word shapes and shape bigrams into features weighted by sqrt(count / word count).

    The relative frequencies of each feature type sum to 1, so vectors of short and long texts have the same norm.
    """
    attrs = _extract_word_attributes(texts)
    length_bin = np.minimum(attrs.length // 5, 3)
    shape_fields = (
        attrs.kinds,
        attrs.before_last & (_STOP | _SYMBOL),
        attrs.last,
        attrs.echoed,
        length_bin,
    )
    shapes = mix(
        sum(
            field.astype(np.uint64) << 8 * byte_idx
            for byte_idx, field in enumerate(shape_fields, 1)
        )
    )
    shapes[attrs.drawn_out] = ELONGATED_WORD_BUCKET << 64 - FEATURE_BITS
    hashes = np.concatenate(
        [attrs.word, shapes, mix(shapes + 3 * _lag_within_text(shapes, attrs.text))]
    )
    rows, buckets, counts = _count_hash_buckets(
        np.tile(attrs.text, 3), hashes, FEATURE_BITS
    )
    relative_freqs = counts / np.bincount(attrs.text)[rows]
    return SparseFeatures(
        rows, buckets.astype(np.int32), np.sqrt(relative_freqs, dtype=np.float32)
    )
