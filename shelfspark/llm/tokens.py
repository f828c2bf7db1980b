"""Batch tokenisation that produces exactly the same token ids as a `tokenizers` file.

A byte-level BPE tokenizer never merges across the space before a word. Texts are therefore split into words, and only
the distinct words of a batch are encoded, in one `tiktoken` call using the file's vocabulary. This is several times
faster. Other tokenizer types fall back to encoding whole texts.
"""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer

from shelfspark.llm.batches import (
    get_bytes_and_offsets,
    split_at_offsets,
    iter_text_slices,
)
from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_FILE = "byte_bpe_50k.json"

# The pre-tokenisation regex that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A byte-level vocabulary maps these bytes to themselves and the rest to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)
# Bytes that never start a whitespace character in UTF-8.
_IS_WORD_START_BYTE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)
# Longer words could overflow the stack of tiktoken's regex engine.
_MAX_WORD_BYTES = 1 << 16
# Bytes of text per dictionary of distinct words. Larger values are faster but use more memory.
_BYTES_PER_DICTIONARY = 6 << 20
_ID_LIST_TYPE = pa.large_list(pa.uint32())

# A tokenizer and, for plain byte-level BPE, the equivalent tiktoken encoding with each token's length in bytes.
Vocabulary = tuple[Tokenizer, tuple[Encoding, np.ndarray] | None]


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check that only the standard split and merges apply, and that ids after the 256 bytes are in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and model["type"] == "BPE"
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(token["special"] for token in config["added_tokens"])
        and all(
            model["vocab"]["".join(pair)] == rank
            for rank, pair in enumerate(model["merges"], 256)
        )
    )


def token_bytes(token: str) -> bytes:
    """Decode a token from a byte-level vocabulary to its raw bytes."""
    return token.translate(_NON_PRINTABLE_BYTES).encode("latin-1")


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a `tokenizers` file, by default `DEFAULT_FILE` in `TOKENIZER_DIR`. Only the driver needs the file.

    Special token strings are encoded as plain text, so documents cannot inject special tokens.
    """
    tokenizer = Tokenizer.from_file(
        str(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    if not _is_plain_byte_bpe(config):
        return tokenizer, None
    token_strings = map(
        tokenizer.id_to_token, range(256 + len(config["model"]["merges"]))
    )
    tokens = list(map(token_bytes, token_strings))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = Encoding(
        "words", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return tokenizer, (encoding, np.array([len(token) for token in tokens]))


def _encode_individually(texts: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    tokenizer.encode_special_tokens = True
    id_lists = (
        tokenizer.encode(text.as_py(), add_special_tokens=False).ids
        for text in texts.cast(pa.large_string())
    )
    return pa.array(id_lists, _ID_LIST_TYPE)


def _encode_concatenated(
    words: pa.Array, encoding: Encoding, token_lengths: np.ndarray
) -> pa.Array:
    data, offsets = get_bytes_and_offsets(words)
    ids = encoding.encode_to_numpy(data.tobytes().decode(), disallowed_special=())
    return pa.LargeListArray.from_arrays(
        np.searchsorted(np.cumsum(token_lengths[ids]), offsets, "right"), ids
    )


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions that hold a space followed by a word in the same text."""
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == 0x20) & _IS_WORD_START_BYTE[data[1:]]
    mask[offsets - 1] = False
    return mask


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts, including leading spaces, and the index of each text's first word."""
    data, offsets = get_bytes_and_offsets(texts)
    splits = np.flatnonzero(_word_start_mask(data, offsets))
    splits_before = np.searchsorted(splits, offsets)
    return split_at_offsets(
        data, np.insert(splits, splits_before, offsets)
    ), splits_before + np.arange(len(offsets))


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return each word's token ids. A text's first word has no leading space as a delimiter, so it is encoded alone."""
    tokenizer, fast_encoder = vocabulary
    data, offsets = get_bytes_and_offsets(words)
    can_concat = _word_start_mask(data, offsets)[offsets[:-1]] & (
        np.diff(offsets) <= _MAX_WORD_BYTES
    )
    batched_ids = [
        _encode_concatenated(chunk, *fast_encoder)
        for chunk in iter_text_slices(words.filter(can_concat))
    ]
    encoded = pa.concat_arrays(
        [*batched_ids, _encode_individually(words.filter(~can_concat), tokenizer)]
    )
    return encoded.take(
        np.where(
            can_concat, np.cumsum(can_concat), can_concat.sum() + np.cumsum(~can_concat)
        )
        - 1
    )


def _encode_with_word_dedup(
    texts: pa.Array, vocabulary: Vocabulary
) -> Iterator[pa.Array]:
    words, offsets_per_slice = zip(*map(_split_into_words, iter_text_slices(texts)))
    words = pa.chunked_array(words).dictionary_encode().combine_chunks()
    encoded = _encode_words(words.dictionary, vocabulary)
    slice_start = 0
    for text_offsets in offsets_per_slice:
        ids_per_word = encoded.take(
            words.indices[slice_start : slice_start + text_offsets[-1]]
        )
        yield pa.LargeListArray.from_arrays(
            ids_per_word.offsets.take(text_offsets), ids_per_word.values
        )
        slice_start += text_offsets[-1]


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> Iterator[pa.Array]:
    """Encode each text as a list of token ids, yielding one array per consecutive slice of the input."""
    tokenizer, fast_encoder = vocabulary
    for chunk in iter_text_slices(texts, _BYTES_PER_DICTIONARY):
        yield from (
            _encode_with_word_dedup(chunk, vocabulary)
            if fast_encoder
            else [_encode_individually(chunk, tokenizer)]
        )
