"""Encoding of text to token ids, using a tokenizer file from the ``tokenizers`` library.

A byte-level tokenizer never merges a space or line feed with a preceding non-whitespace character, or a
punctuation mark with a preceding letter. Texts are therefore split into words at those boundaries, and only distinct
words missing from the encoder's cache are encoded, which produces the same ids in a fraction of the time. All other
tokenizers fall back to encoding whole texts.
"""

import json
import os
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from contentrec.batches import (
    to_binary_array,
    to_list_array,
    flatten_lists,
    from_binary_array,
    lengths_to_offsets,
    slice_by_cost,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SPACE, _LINE_FEED = b" \n"
_PUNCTUATION = b".,!?"
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_SPACE_ENDINGS = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]
_BYTES_PER_CALL = 2048
# Memory limit for an encoder's cache of words and their token ids.
_REMEMBERED_BYTES = 32 * 2**20


def read_tokenizer(path: str | None = None) -> str:
    """Read a local tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def _supports_per_word_encoding(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens = definition["added_tokens"]
    spans_words = any(
        token["lstrip"] or token["rstrip"] or {" ", "\n"} & set(token["content"])
        for token in added_tokens
    )
    markers = (
        definition["model"].get(name)
        for name in ("unk_token", "continuing_subword_prefix", "end_of_word_suffix")
    )
    return is_byte_level and not (
        definition["normalizer"] or spans_words or any(markers)
    )


def _may_follow_whitespace(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets whose preceding character may be whitespace."""
    last = data.take(offsets - 1, mode="clip")
    second_last = data.take(offsets - 2, mode="clip")
    return (last <= _SPACE) | np.isin(
        second_last.astype(np.uint16) << 8 | last, _SPACE_ENDINGS
    )


def _safe_split_pairs(added_tokens: list[dict]) -> np.ndarray:
    """Build a lookup table of the (byte, punctuation) pairs that can be split without affecting an added token."""
    can_split = np.zeros((256, 256), bool)
    can_split[np.ix_(list(ascii_letters.encode()), list(_PUNCTUATION))] = not any(
        token["single_word"] for token in added_tokens
    )
    for token in added_tokens:
        content = list(token["content"].encode())
        can_split[content[:-1], content[1:]] = False
    return can_split


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == _SPACE) | (data == _LINE_FEED)


class Encoder:
    """A worker-local tokenizer that does not add special tokens, truncate or pad."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = None
        if _supports_per_word_encoding(config := json.loads(definition)):
            sizes = {
                token_id: len(token)
                for token, token_id in self._tokenizer.get_vocab().items()
            }
            sizes |= {
                token["id"]: len(token["content"].encode())
                for token in config["added_tokens"]
            }
            self._token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
                np.int64
            )
            self._parts = _safe_split_pairs(config["added_tokens"])
            self._known = pa.array([], pa.binary())
            self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Nulls are treated as empty."""
        data, sizes = from_binary_array(texts, np.uint8)
        if self._token_bytes is None or not len(data):
            return self._each(to_binary_array(data, sizes))
        spaces = np.flatnonzero(_is_space_or_newline(data))
        is_boundary = np.zeros(len(data) + 1, bool)
        for punctuation in _PUNCTUATION:
            prev_offsets = np.flatnonzero(data[1:] == punctuation)
            is_boundary[prev_offsets + 1] = self._parts[data[prev_offsets], punctuation]
        is_boundary[spaces[~_may_follow_whitespace(data, spaces)]] = is_boundary[
            lengths_to_offsets(sizes)
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, np.diff(boundaries)).dictionary_encode()
        ids, counts = flatten_lists(
            self._remembered_ids(words.dictionary).take(words.indices)
        )
        return ids.to_numpy(), np.diff(
            lengths_to_offsets(counts)[
                np.searchsorted(boundaries, lengths_to_offsets(sizes))
            ]
        )

    def _remembered_ids(self, words: pa.Array) -> pa.Array:
        """Look up or encode each distinct word. The cache never evicts, because common words appear early."""
        cache_idx = np.full(len(words), -1)
        word_idx = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(misses))
        ids = (
            pa.concat_arrays([self._known_ids, self._word_ids(misses)])
            if len(misses)
            else self._known_ids
        )
        if self._known.nbytes + misses.nbytes + ids.nbytes <= _REMEMBERED_BYTES:
            self._known, self._known_ids = pa.concat_arrays([self._known, misses]), ids
        return ids.take(cache_idx)

    def _each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batches = (
            self._tokenizer.encode_batch_fast(
                [text.as_py().decode()], add_special_tokens=False
            )
            for text in texts
        )
        ids = [
            np.array(encoding.ids, np.uint32)
            for encoding in chain.from_iterable(batches)
        ]
        return np.concatenate([np.empty(0, np.uint32), *ids]), np.array(
            list(map(len, ids)), np.int64
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words that are safe to concatenate in any order are encoded in batches."""
        data, sizes = from_binary_array(words, np.uint8)
        offsets = lengths_to_offsets(sizes)
        is_batchable = _is_space_or_newline(
            data[offsets[:-1]]
        ) & ~_may_follow_whitespace(data, offsets[1:])
        data, sizes = from_binary_array(words.filter(is_batchable), np.uint8)
        batch_sizes = np.array(
            [sizes[batch].sum() for batch in slice_by_cost(sizes, _BYTES_PER_CALL)],
            np.int64,
        )
        ids, _ = self._each(to_binary_array(data, batch_sizes))
        counts = np.diff(
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), lengths_to_offsets(sizes)
            )
        )
        id_lists = pa.concat_arrays(
            [
                to_list_array(*self._each(words.filter(~is_batchable))),
                to_list_array(ids, counts),
            ]
        )
        return id_lists.take(np.argsort(np.argsort(is_batchable, kind="stable")))
