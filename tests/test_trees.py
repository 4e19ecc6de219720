"""Tests that growing a subtree within a task keeps peak memory usage low."""

import tracemalloc

import numpy as np

from contentrec.models.trees import BoostingParams, SparseRows, grow_subtrees


def test_subtree_peak_memory_per_feature_value_is_bounded():
    num_samples = 20_000
    num_features = 25
    fixed_point_unit = 2.0**-20
    values = np.random.default_rng(0).integers(4, size=(num_samples, num_features))
    bin_indices = (4 * np.arange(num_features) + values).ravel().astype(np.uint8)
    bins = np.arange(4 * num_features)
    row_lengths = np.full(num_samples, num_features)
    gradients = 0.5 - (values[:, 3] > 1)
    stats = np.array(
        [
            gradients / fixed_point_unit,
            np.full(num_samples, 0.25 / fixed_point_unit),
            row_lengths + 1,
        ],
        np.int64,
    )
    tracemalloc.start()
    try:
        rows = SparseRows.unpacked((row_lengths, bin_indices, bins // 4, bins % 4.0))
        splits = grow_subtrees(
            rows,
            np.ones(num_samples, np.int64),
            stats,
            BoostingParams(),
            fixed_point_unit,
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert splits[np.isfinite(splits["gain"])][
        ["feature_id", "threshold"]
    ].tolist() == [(3, 2.0)]
    assert peak_bytes < 30 * num_samples * num_features
