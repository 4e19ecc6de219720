"""Tests for keyword extraction on large batches."""

import tracemalloc

import numpy as np
import pyarrow as pa

from contentrec.batches import to_list_array
from contentrec.operators.keywords import _textrank


def test_large_batch_matches_per_row_keywords_with_bounded_memory():
    words = pa.array(np.random.default_rng(0).integers(5000, size=600_000)).cast(
        pa.string()
    )
    sequences = to_list_array(words, np.full(3000, 200))
    tracemalloc.start()
    try:
        keywords = _textrank(sequences, 3)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(keywords) == 3000 and peak_bytes < 30 * 2**20
    for i in (0, 1500, 2999):
        assert (
            keywords[i : i + 1].to_pylist()
            == _textrank(sequences[i : i + 1], 3).to_pylist()
        )
