"""Test that scoring does not hold an entire batch's predictions in memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from contentrec.models.linear import _SparseWeightMatrix


def test_prediction_memory_does_not_grow_with_batch_size():
    labels = pa.array([f"tag{i:03}" for i in range(400)])
    peak_bytes = []
    matrix = _SparseWeightMatrix(np.ones(400, np.int64), np.arange(400), np.ones(400))
    for batch_size in (2500, 10_000):
        term_lists = pa.array([[labels[i % 400].as_py()] for i in range(batch_size)])
        tracemalloc.start()
        try:
            prediction_chunks = matrix.best_for_terms(term_lists, labels, labels, 200)
            top_labels = [
                chunk.values.field("class_label")[::200] for chunk in prediction_chunks
            ]
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
    assert peak_bytes[1] < 1.2 * peak_bytes[0]
    assert pa.concat_arrays(top_labels) == term_lists.flatten()
