"""Words, which are the runs of characters between ASCII white space: as columns, and inside a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from contentrec.batches import flatten_lists, slice_by_cost

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_TEXT_BYTES_PER_BATCH = 2 * 2**20
_BYTES_PER_ROW = 64


def extract_words(text: Column | str) -> Column:
    """The words of a text. Null has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """The number of words in a text. Null has none."""
    return F.size(extract_words(text)).cast("bigint")


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = _TEXT_BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """The rows in batches whose column ``text`` is small enough to be blown up into arrays of numbers."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        for piece in slice_by_cost(sizes + _BYTES_PER_ROW, size):
            yield batch[piece]


class TokenizedTexts(NamedTuple):
    """The words of several texts, one text after the other, as places in their joint vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Each word as a 64-bit hash that is the same in every task."""
        return hash_strings(self.vocabulary)[self.ids]


def split_words(texts: pa.Array, *, lower: bool) -> TokenizedTexts:
    """The same words as :func:`words_of`. ``lower`` folds the letters A to Z only."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower else texts)
    worded = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    words, counts = flatten_lists(pc.ascii_split_whitespace(worded))
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary.cast(pa.binary()), encoded.indices.to_numpy(), counts
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers."""
    return pd.util.hash_array(values)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A signed 64-bit hash of every run of ``width`` consecutive word hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for shift in range(width):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[shift : shift + count]
    return mix64(combined).view(np.int64)
