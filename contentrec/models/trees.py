"""Task-local routines for regularised decision trees on sparse samples (following Chen and Guestrin, 2016).

Node ids start at 1 for the root. Node ``n`` routes a sample to ``2n`` if its value for the split feature is below
the threshold, or if the feature is missing and the split is ``missing_left``; otherwise to ``2n + 1``. Only the
features present in a sample are accessed, so cost is independent of the total number of features.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from contentrec.batches import (
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    slice_by_cost,
)

# Statistics summed over a node's samples. The first two are fixed-point integers, so they sum exactly in
# any order and the trees do not depend on how the samples are partitioned.
SUMS = ("gradient", "cover", "entries")

_SPLIT_FIELDS = [
    ("node_id", "i8"),
    ("feature_id", "i8"),
    ("threshold", "f8"),
    ("missing_left", "?"),
    ("gain", "f8"),
]
# A node's best split with the sums for both children. The gain is -inf if the node has no valid split.
SPLIT_DTYPE = np.dtype(
    _SPLIT_FIELDS
    + [(f"{side}_{name}", "i8") for side in ("left", "right") for name in SUMS]
)
# A tree is an array of these records sorted by node id. Internal nodes have a NaN leaf value.
NODE_DTYPE = np.dtype(_SPLIT_FIELDS + [("cover", "f8"), ("leaf_value", "f8")])

_CELLS_PER_STEP = 2**18


class BoostingParams(NamedTuple):
    """Hyperparameters for ``tree_count`` logistic-loss trees with learning rate ``step_size`` and leaf penalty ``l2``.

    A node's cover is the sum of its samples' Hessians. A split requires at least ``min_gain``, and ``min_cover`` in
    each child. Each feature has up to ``bins`` candidate thresholds; the lowest tests whether the feature is present.
    """

    tree_count: int = 30
    max_depth: int = 8
    step_size: float = 0.2
    min_gain: float = 1.0
    min_cover: float = 1.0
    l2: float = 1.0
    bins: int = 32


def as_table(records: np.ndarray) -> pa.Table:
    """Convert a structured array of splits or nodes to an Arrow table."""
    return pa.table({name: records[name].copy() for name in records.dtype.names})


def as_records(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Convert an Arrow table to a structured array. Inverse of :func:`as_table`."""
    return np.asarray(
        np.rec.fromarrays([table[name].to_numpy() for name in dtype.names], dtype)
    )


def _distinct_bins(
    entry_features: np.ndarray, entry_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode (feature, value) pairs, returning each entry's bin index and each bin's feature and value."""
    (feature_codes, features), (value_codes, values) = pd.factorize(
        entry_features
    ), pd.factorize(entry_values, use_na_sentinel=False)
    bin_idx, pairs = pd.factorize(feature_codes * len(values) + value_codes)
    return bin_idx, features[pairs // len(values)], values[pairs % len(values)]


class SparseRows:
    """Sparse samples, each a list of ``(feature_id, feature_value)`` entries with unique feature ids."""

    def __init__(self, features: pa.Array | pa.ChunkedArray):
        entries, self.lengths = flatten_lists(features)
        self._feature, self._value = (
            entries.field(name).to_numpy() for name in ("feature_id", "feature_value")
        )

    @cached_property
    def _bins(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _distinct_bins(self._feature, self._value)

    @cached_property
    def _starts(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)[:-1]

    def packed(self, rows: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, ...]:
        """Pack the selected samples into plain arrays, dictionary-encoding each entry as a compact integer."""
        (bin_idx, features, values), lengths = self._bins, self.lengths[rows]
        bin_idx, used_bins = pd.factorize(
            bin_idx[concat_ranges(self._starts[rows], lengths)]
        )
        return (
            lengths,
            bin_idx.astype(np.min_scalar_type(len(used_bins))),
            features[used_bins],
            values[used_bins],
        )

    @classmethod
    def unpacked(cls, *pieces: tuple[np.ndarray, ...]) -> "SparseRows":
        """Unpack and concatenate outputs of :meth:`packed`, preserving their order."""
        lengths, local_indices, features, values = zip(*pieces)
        bin_mapping, *pairs = _distinct_bins(
            np.concatenate(features), np.concatenate(values)
        )
        offsets = lengths_to_offsets(list(map(len, features)))
        rows = cls.__new__(cls)
        bin_mapping = bin_mapping.astype(np.min_scalar_type(len(bin_mapping)))
        bin_idx = np.concatenate(
            [
                bin_mapping[offset:].take(local_idx)
                for offset, local_idx in zip(offsets, local_indices)
            ]
        )
        rows.lengths, rows._bins = np.concatenate(lengths), (bin_idx, *pairs)
        rows._feature = rows._value = None
        return rows

    def _values_of(self, feature_ids: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield dense chunks of samples, with one column per requested feature and a final column for all others.

        NaN marks a missing value. An explicit NaN in a sample is never below a threshold, so it is mapped to infinity.
        """
        is_packed = self._feature is None
        num_cols = len(feature_ids) + 1
        bin_idx, features, values = (
            self._bins if is_packed else (None, self._feature, self._value)
        )
        columns = pd.Index(feature_ids).get_indexer(features) % num_cols
        values = np.fmin(values, np.inf)
        for rows in slice_by_cost(self.lengths + num_cols, _CELLS_PER_STEP):
            lengths = self.lengths[rows]
            start = self._starts[rows.start]
            row_offsets = np.repeat(np.arange(len(lengths)) * num_cols, lengths)
            entry_slice = slice(start, start + len(row_offsets))
            value_idx = (
                bin_idx[entry_slice].astype(np.intp) if is_packed else entry_slice
            )
            dense = np.full(len(lengths) * num_cols, np.nan)
            dense[row_offsets + columns[value_idx]] = values[value_idx]
            yield rows, dense.reshape(-1, num_cols)

    def descend(
        self, splits: np.ndarray, sample_nodes: np.ndarray | None = None
    ) -> np.ndarray:
        """Traverse the splits from ``sample_nodes`` (by default the root) and return the node each sample reaches.

        The entries are scanned once; each level then costs one lookup per sample that has not yet reached a leaf.
        """
        sample_nodes = (
            np.ones(len(self.lengths), np.int64)
            if sample_nodes is None
            else sample_nodes.copy()
        )
        if not len(splits):
            return sample_nodes
        ids, feature, threshold, missing_left = (
            splits[name].copy() for name, _ in _SPLIT_FIELDS[:4]
        )
        (column, feature_ids), children, ids = (
            pd.factorize(feature),
            (2 * ids[:, None] + [0, 1]).ravel(),
            pd.Index(ids),
        )
        start_split_idx = ids.get_indexer(sample_nodes)
        next_split_idx = ids.get_indexer(children)
        for rows, dense in self._values_of(feature_ids):
            split_idx = start_split_idx[rows]
            chunk_nodes = sample_nodes[rows]
            row_idx = np.arange(len(dense))
            while len(active := np.flatnonzero(split_idx >= 0)):
                split_idx = split_idx[active]
                row_idx = row_idx[active]
                value = dense.take(row_idx * dense.shape[1] + column[split_idx])
                child_idx = 2 * split_idx + ~(
                    (value < threshold[split_idx])
                    | (np.isnan(value) & missing_left[split_idx])
                )
                chunk_nodes[row_idx], split_idx = (
                    children[child_idx],
                    next_split_idx[child_idx],
                )
        return sample_nodes

    def leaf_values(self, trees: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield every sample's leaf value, one array per tree."""
        for tree in trees:
            leaves = self.descend(tree[np.isnan(tree["leaf_value"])])
            yield tree["leaf_value"][np.searchsorted(tree["node_id"], leaves)]

    def histogram(
        self, sample_nodes: np.ndarray, sums: np.ndarray, active_nodes: np.ndarray
    ) -> pa.Table:
        """Aggregate ``SUMS`` by active node and observed feature and value. Rows with a null feature are node totals."""
        bin_idx, features, values = self._bins
        # Each node has one cell per bin, plus a final cell for its total. Samples in inactive nodes share the first cells.
        stride = len(features) + 1
        node_offsets = (pd.Index(active_nodes).get_indexer(sample_nodes) + 1) * stride
        num_cells = (len(active_nodes) + 1) * stride
        entry_cells = np.repeat(node_offsets, self.lengths)
        sample_cells = node_offsets + stride - 1
        entry_cells += bin_idx
        if num_cells <= len(bin_idx):
            cells = np.arange(num_cells)
        else:
            cell_codes, cells = pd.factorize(
                np.concatenate([entry_cells, sample_cells])
            )
            entry_cells, sample_cells = np.split(cell_codes, [len(bin_idx)])
        totals = np.zeros((len(SUMS), len(cells)), np.int64)
        for total, sample_stats in zip(totals, sums):
            np.add.at(total, entry_cells, np.repeat(sample_stats, self.lengths))
            np.add.at(total, sample_cells, sample_stats)
        is_populated = (cells >= stride) & (totals[SUMS.index("entries")] > 0)
        node_idx, cell_bins = np.divmod(cells[is_populated] - stride, stride)
        cell_bins = pa.array(cell_bins, mask=cell_bins == stride - 1)
        keys = {
            "feature_id": pa.array(features).take(cell_bins),
            "value": pa.array(values).take(cell_bins),
        }
        return pa.table(
            {
                "node_id": active_nodes[node_idx],
                **keys,
                **dict(zip(SUMS, totals[:, is_populated])),
            }
        )


def best_split_per_node(splits: np.ndarray) -> np.ndarray:
    """Return the highest-gain split for each node, breaking ties by lowest feature id, then lowest threshold."""
    order = np.lexsort(
        (splits["threshold"], splits["feature_id"], -splits["gain"], splits["node_id"])
    )
    return splits[order[np.unique(splits["node_id"][order], return_index=True)[1]]]


def _build_splits(
    split_fields: Iterable, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return np.asarray(
        np.rec.fromarrays(
            np.broadcast_arrays(*split_fields, *left, *right), SPLIT_DTYPE
        )
    )


def find_best_splits(
    histogram: pa.Table, params: BoostingParams, unit: float
) -> np.ndarray:
    """Find each node's best split among its features in the histogram, which must contain all of their bins."""
    ordered = histogram.sort_by(
        [(name, "ascending") for name in ("node_id", "feature_id", "value")]
    )
    node_totals = ordered.filter(ordered["feature_id"].is_null())
    bins = ordered.filter(ordered["feature_id"].is_valid())
    node_sums, bin_sums = (
        np.array([table[name].to_numpy() for name in SUMS])
        for table in (node_totals, bins)
    )
    node, feature, value = (
        bins[name].to_numpy() for name in ("node_id", "feature_id", "value")
    )
    total = node_sums[:, np.searchsorted(node_totals["node_id"].to_numpy(), node)]

    is_group_start = (np.diff(node, prepend=0) != 0) | (
        np.diff(feature, prepend=0) != 0
    )
    bounds = np.append(np.flatnonzero(is_group_start), len(node))
    group = np.cumsum(is_group_start)
    prefix_sums = np.pad(bin_sums.cumsum(axis=1), ((0, 0), (1, 0)))
    below = prefix_sums[:, :-1] - prefix_sums[:, bounds[group - 1]]
    above = prefix_sums[:, bounds[group]] - prefix_sums[:, :-1]

    def structure_score(sums: np.ndarray) -> np.ndarray:
        return (sums[0] * unit) ** 2 / (sums[1] * unit + params.l2)

    candidates = [
        _build_splits(
            (node_totals["node_id"].to_numpy(), 0, 0.0, True, -np.inf),
            node_sums,
            0 * node_sums,
        )
    ]
    for missing_left, left, right in (
        (True, total - above, above),
        (False, below, total - below),
    ):
        gain = structure_score(left) + structure_score(right) - structure_score(total)
        min_child_sums = np.minimum(left, right)
        is_valid = (
            (gain >= params.min_gain)
            & (min_child_sums[1] * unit >= params.min_cover)
            & (min_child_sums[2] > 0)
        )
        split_fields = (
            node[is_valid],
            feature[is_valid],
            value[is_valid],
            missing_left,
            gain[is_valid],
        )
        candidates.append(
            _build_splits(split_fields, left[:, is_valid], right[:, is_valid])
        )
    return best_split_per_node(np.concatenate(candidates))


def get_splittable_children(
    splits: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and entry counts of the child nodes that can be split further."""
    parents = splits[
        np.isfinite(splits["gain"]) & (2 * splits["node_id"] < 2**params.max_depth)
    ]
    children = np.concatenate([2 * parents["node_id"], 2 * parents["node_id"] + 1])
    return children, np.concatenate([parents["left_entries"], parents["right_entries"]])


def grow_subtrees(
    rows: SparseRows,
    sample_nodes: np.ndarray,
    sums: np.ndarray,
    params: BoostingParams,
    unit: float,
) -> np.ndarray:
    """Grow the subtrees rooted at ``sample_nodes`` and return their splits. Requires all samples of those nodes."""
    levels, active_nodes = [], np.unique(sample_nodes)
    while len(active_nodes):
        levels.append(
            find_best_splits(
                rows.histogram(sample_nodes, sums, active_nodes), params, unit
            )
        )
        sample_nodes = rows.descend(
            levels[-1][np.isfinite(levels[-1]["gain"])], sample_nodes
        )
        active_nodes, _ = get_splittable_children(levels[-1], params)
    return np.concatenate(levels)


def assemble_tree(
    splits: np.ndarray, params: BoostingParams, unit: float
) -> np.ndarray:
    """Build a tree from the best split of each node."""
    nodes = {}

    def make_leaf(node_id: int, gradient: int, cover: int) -> tuple:
        value = -params.step_size * gradient * unit / (cover * unit + params.l2)
        return node_id, 0, np.nan, False, np.nan, cover * unit, value

    for (
        node_id,
        *split_fields,
        gain,
        left_gradient,
        left_cover,
        _,
        right_gradient,
        right_cover,
        _,
    ) in best_split_per_node(splits).tolist():
        nodes[node_id] = make_leaf(
            node_id, left_gradient + right_gradient, left_cover + right_cover
        )
        if gain > -np.inf:
            nodes[node_id] = (
                node_id,
                *split_fields,
                gain,
                (left_cover + right_cover) * unit,
                np.nan,
            )
            nodes[2 * node_id] = make_leaf(2 * node_id, left_gradient, left_cover)
            nodes[2 * node_id + 1] = make_leaf(
                2 * node_id + 1, right_gradient, right_cover
            )
    return np.array(sorted(nodes.values()), NODE_DTYPE)
