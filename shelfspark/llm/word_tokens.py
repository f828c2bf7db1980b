"""Fast encoding for byte-level BPE tokenizers that lowercase, drop whitespace and use an end-of-word suffix.

Their tokens never span two words, so each distinct word is encoded once per batch, and frequent words are cached for
the lifetime of the worker. Plain Latin words, which need no normalising or splitting, are encoded by `tiktoken` with
the file's vocabulary, which is several times faster. Other tokenizer types fall back to `encode_texts`.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from shelfspark.llm.batches import (
    SLICE_BYTES,
    get_bytes_and_offsets,
    split_at_offsets,
    iter_text_slices,
)
from shelfspark.llm.tokens import Vocabulary, token_bytes, encode_texts
from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_CACHE_SIZE = 200_000

# Normalisers that are independent of a word's context, and pre-tokenizers that split letters, digits and symbols.
_LOWERCASE = {"type": "Lowercase"}
_WORD_LEVEL_NORMALISERS = (
    _LOWERCASE,
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Matches words of Latin letters that each lowercase to a single character, where the last letter is ASCII.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-įı-ſ]*[A-Za-z]$"


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def is_word_level_bpe(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer is a lowercasing word-level BPE with an end-of-word suffix and ids in merge order."""
    config = json.loads(tokenizer.to_str())
    normalisers = _get_stage_steps(config["normalizer"], "normalizers")
    model = config["model"]
    return (
        _LOWERCASE in normalisers
        and all(step in _WORD_LEVEL_NORMALISERS for step in normalisers)
        and _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and all(token["special"] for token in config["added_tokens"])
        and bool(model.get("end_of_word_suffix"))
        and not (model["dropout"] or model["continuing_subword_prefix"])
        and all(
            model["vocab"]["".join(pair)] == rank
            for rank, pair in enumerate(model["merges"], 2 * 256)
        )
    )


def _build_tiktoken_encoding(tokenizer: Tokenizer) -> tuple[Encoding, np.ndarray]:
    """Build an encoding that marks a word's final letter with uppercase, and a mask of the end-of-word token ids."""
    ranks = {}
    suffix = tokenizer.model.end_of_word_suffix
    ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
    for token, rank in tokenizer.get_vocab().items():
        raw_bytes, ends_word[rank] = token_bytes(
            token.removesuffix(suffix)
        ), token.endswith(suffix)
        if raw_bytes == raw_bytes.lower() and (
            raw_bytes[-1:].isalpha() or not ends_word[rank]
        ):
            ranks[
                (
                    raw_bytes[:-1] + raw_bytes[-1:].upper()
                    if ends_word[rank]
                    else raw_bytes
                )
            ] = rank
    return (
        Encoding(
            "plain words",
            pat_str="[^A-Z]*[A-Z]",
            mergeable_ranks=ranks,
            special_tokens={},
        ),
        ends_word,
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words and each text's first word index. An ASCII symbol or digit after an ASCII letter starts a word."""
    data, offsets = get_bytes_and_offsets(texts)
    is_space = (data == 0x20) | (data - 0x09 < 5)
    is_letter = (data | 0x20) - ord("a") < 26
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (is_space[:-1] != is_space[1:]) | (
        is_letter[:-1] > is_letter[1:]
    ) & (data[1:] < 0x80)
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    word_indices = np.flatnonzero(~is_space[splits[:-1]])
    return split_at_offsets(data, splits).take(word_indices).view(
        pa.large_string()
    ), np.searchsorted(splits[word_indices], offsets)


class WordEncoder:
    """Encodes texts exactly as the tokenizer does, caching the first words seen, which tend to be the most frequent."""

    def __init__(self, vocabulary: Vocabulary, remembered_words: int = WORD_CACHE_SIZE):
        self._vocabulary = vocabulary
        self._remembered_words = remembered_words
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self._twin = (
            _build_tiktoken_encoding(vocabulary[0])
            if is_word_level_bpe(vocabulary[0])
            else None
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Encode each text as a list of token ids, yielding one array per consecutive slice of the input."""
        if self._twin is None:
            return encode_texts(texts, self._vocabulary)
        return map(self._by_words, iter_text_slices(texts, 4 * SLICE_BYTES))

    def _encoded_by_tokenizer(self, words: pa.Array) -> pa.Array:
        tokenizer = self._vocabulary[0]
        tokenizer.encode_special_tokens = True
        encoding = tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.LargeListArray.from_arrays(
            offsets, pa.array(encoding.ids, pa.uint32())
        )

    def _encoded_by_twin(self, words: pa.Array) -> pa.Array:
        (encoding, ends_word), (data, offsets) = self._twin, get_bytes_and_offsets(
            pc.utf8_lower(words)
        )
        marked_bytes = data.copy()
        marked_bytes[offsets[1:] - 1] -= ord("a") - ord("A")
        ids = encoding.encode_to_numpy(
            marked_bytes.tobytes().decode(), disallowed_special=()
        )
        return pa.LargeListArray.from_arrays(
            np.concatenate([[0], np.flatnonzero(ends_word[ids]) + 1]), ids
        )

    def _encoded(self, words: pa.Array) -> pa.Array:
        # tiktoken's running time is quadratic in word length.
        is_short = pc.binary_length(words).to_numpy() < 256
        is_plain = is_short & pc.match_substring_regex(
            words, _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        encoded = [
            self._encoded_by_tokenizer(words.filter(~is_plain)),
            self._encoded_by_twin(words.filter(is_plain)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _by_words(self, texts: pa.Array) -> pa.Array:
        (words, text_offsets), num_cached = _split_into_words(texts), len(self._words)
        # Put cached words first so that they keep their dictionary indices and new words are appended.
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids = map(
            self._encoded,
            iter_text_slices(dict_array.dictionary[num_cached:], SLICE_BYTES // 8),
        )
        ids = pa.concat_arrays([self._ids, *new_ids])
        self._words, self._ids = (
            dict_array.dictionary[: self._remembered_words],
            ids[: self._remembered_words],
        )
        ids_per_word = ids.take(dict_array.indices[num_cached:])
        return pa.LargeListArray.from_arrays(
            ids_per_word.offsets.take(text_offsets), ids_per_word.values
        )
