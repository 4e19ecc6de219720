"""Distributed gradient-boosted tree training on Spark, for any number of sparse features.

Trees are grown level-wise. Each task builds sparse gradient and Hessian histograms from its samples, Spark aggregates
them, and split finding runs on the executors, so only each node's best split is collected to the driver.
If the combined size of all tasks' histograms is below a fixed limit, they are collected instead, saving two shuffles.
A non-root node whose samples fit in one task is assigned to a single task, which grows its subtree locally without
further passes (following Panda et al., 2009). All strategies produce the same splits.

The samples are scanned hundreds of times, so they are stored in packed binary blocks that are opaque to Spark.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentrec.batches import to_list_array, flatten_lists, get_parent_indices
from contentrec.models import trees
from contentrec.models.descent import logistic
from contentrec.models.trees import SPLIT_DTYPE, SUMS, BoostingParams, SparseRows
from contentrec.operators.exchange import group_round_robin
from contentrec.operators.skew import join_lookup
from contentrec.sources.scratch import Workspace

# A node with at most this many feature values has its subtree grown locally in a single task.
SUBTREE_ENTRIES = 2**21

# Maximum number of bins across all tasks (about 25 MB) to aggregate on the driver without a shuffle.
# Also the maximum number of thresholds shipped to every task.
MAX_COLLECTED_BINS = 2**19

_ENTRIES_PER_BLOCK = 2**19
_BINS_PER_STRIPE = 2**19
_MIN_STRIPES = 2
# Each pass re-evaluates the trees added since the margins were last checkpointed, so checkpoint after this many passes.
_CHECKPOINT_INTERVAL = 8
_MAX_HESSIAN = 0.25

_SUMS_SCHEMA = ", ".join(f"{name} bigint" for name in SUMS)
_BIN_KEY_COLUMNS = ["node_id", "feature_id", "value"]
_BLOCK_SCHEMA = "block binary"
_SPLITS_SCHEMA = "splits binary"


def _bin_features(
    encoded: DataFrame, params: BoostingParams, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Round each value down to its feature's nearest threshold, and return the sample blocks and threshold count.

    One child of every split contains only samples that have the split feature. A feature too rare to give that child
    ``min_cover`` can therefore never be selected, and is dropped. The samples are shuffled only if there are too many
    thresholds to fit in a task's memory.
    """
    quantiles = F.percentile_approx(
        "feature_value", [i / params.bins for i in range(params.bins)]
    )
    by_feature = encoded.select(F.inline("features")).groupBy("feature_id")
    thresholds = by_feature.agg(
        F.count("*").alias("samples"), F.array_distinct(quantiles).alias("cuts")
    )
    thresholds = workspace.table(
        thresholds.where(F.col("samples") * _MAX_HESSIAN >= params.min_cover)
    )
    num_bins = thresholds.agg(F.sum(F.size("cuts"))).first()[0] or 0
    if num_bins <= MAX_COLLECTED_BINS:
        bin_batches = partial(
            _floor_to_thresholds, thresholds=thresholds.dropna().toArrow()
        )
        return (
            encoded.mapInArrow(
                lambda batches: _build_sample_blocks(bin_batches(batches)),
                _BLOCK_SCHEMA,
            ),
            num_bins,
        )

    entries = encoded.withColumn("sample", F.monotonically_increasing_id()).select(
        "*", F.inline_outer("features")
    )
    # Give samples without features a placeholder join key, because a null key cannot be salted.
    entries = entries.drop("features").fillna({"feature_id": 0})
    joined = join_lookup(
        entries, thresholds, ["feature_id"], "left", salt_by=["sample"]
    )
    binned_value = F.array_max(
        F.filter("cuts", lambda cut: cut <= F.col("feature_value"))
    )
    joined = joined.withColumn("feature_value", binned_value + 0.0)
    features = F.collect_list(
        F.when(F.isnotnull("feature_value"), F.struct("feature_id", "feature_value"))
    )
    samples = joined.groupBy("sample", "label").agg(features.alias("features"))
    return (
        samples.select("label", "features").mapInArrow(
            _build_sample_blocks, _BLOCK_SCHEMA
        ),
        num_bins,
    )


def _floor_to_thresholds(
    batches: Iterator[pa.RecordBatch], thresholds: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Round each value down to the nearest of its feature's ``cuts``, dropping values that have no such cut."""
    (cuts, cut_counts), feature_index = flatten_lists(thresholds["cuts"]), pd.Index(
        thresholds["feature_id"].to_numpy()
    )
    unique_cuts, cut_ranks = np.unique(cuts.to_numpy() + 0.0, return_inverse=True)
    # Composite keys sort by feature, then by value. The first key is a sentinel smaller than any lookup key.
    stride = len(unique_cuts) + 1
    keys = np.append(
        -2 * stride, np.sort(get_parent_indices(cut_counts) * stride + cut_ranks + 1)
    )
    for batch in batches:
        entries, lengths = flatten_lists(batch["features"])
        fields = pa.RecordBatch.from_arrays(
            entries.flatten(), [field.name for field in entries.type]
        )
        ids = fields["feature_id"].fill_null(0).to_numpy()
        values = fields["feature_value"]
        feature_idx = feature_index.get_indexer(ids)
        ranks = np.searchsorted(unique_cuts, values.fill_null(0).to_numpy(), "right")
        matched_feature, cut_idx = np.divmod(
            keys[np.searchsorted(keys, feature_idx * stride + ranks, "right") - 1],
            stride,
        )
        is_valid = (matched_feature == feature_idx) & values.is_valid().to_numpy(
            zero_copy_only=False
        )
        binned = pa.StructArray.from_arrays(
            [ids[is_valid], unique_cuts[cut_idx[is_valid] - 1]],
            ["feature_id", "feature_value"],
        )
        features = to_list_array(
            binned,
            np.bincount(get_parent_indices(lengths)[is_valid], minlength=len(batch)),
        )
        yield pa.record_batch({"label": batch["label"], "features": features})


def _serialise_block(*content) -> pa.RecordBatch:
    return pa.record_batch({"block": [pickle.dumps(content, pickle.HIGHEST_PROTOCOL)]})


def _deserialise_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        pickle.loads(block.as_buffer()) for batch in batches for block in batch["block"]
    )


def _build_sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield serialised blocks of packed samples, their labels and zero-initialised margins."""

    def build_block(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        samples = pa.Table.from_batches(buffer)
        return _serialise_block(
            SparseRows(samples["features"]).packed(),
            samples["label"].to_numpy(),
            np.zeros(len(samples)),
        )

    buffer, num_entries = [], 0
    for batch in batches:
        buffer, num_entries = [*buffer, batch], num_entries + len(batch) + len(
            batch["features"].flatten()
        )
        if num_entries >= _ENTRIES_PER_BLOCK:
            yield build_block(buffer)
            buffer, num_entries = [], 0
    if num_entries:
        yield build_block(buffer)


def _merge_histograms(histograms: Iterable[pa.Table]) -> pa.Table:
    by_bin = pa.concat_tables(histograms).group_by(_BIN_KEY_COLUMNS, use_threads=False)
    sums = by_bin.aggregate([(name, "sum") for name in SUMS])
    return sums.select(
        [*_BIN_KEY_COLUMNS, *(f"{name}_sum" for name in SUMS)]
    ).rename_columns([*_BIN_KEY_COLUMNS, *SUMS])


class _BoostingRound(NamedTuple):
    """Task state for growing one tree: the trees added since the last checkpoint and the sums' fixed-point unit."""

    settings: BoostingParams
    unit: float
    recent: list[np.ndarray]

    def _placed(
        self, batches: Iterator[pa.RecordBatch], splits: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each block's samples, their node assignments under the current splits, and their ``SUMS``."""
        for packed, labels, margins in _deserialise_blocks(batches):
            rows = SparseRows.unpacked(packed)
            probs = logistic(sum(rows.leaf_values(self.recent), margins))
            derivatives = np.rint(
                np.array([probs - labels, probs * (1 - probs)]) / self.unit
            )
            sample_nodes = rows.descend(splits[np.isfinite(splits["gain"])])
            yield rows, sample_nodes, np.vstack(
                [derivatives.astype(np.int64), rows.lengths + 1]
            )

    def with_new_margins(self, samples: DataFrame) -> DataFrame:
        """Add the recent trees' predictions to the samples' margins."""

        def update_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for packed, labels, margins in _deserialise_blocks(batches):
                yield _serialise_block(
                    packed,
                    labels,
                    sum(SparseRows.unpacked(packed).leaf_values(self.recent), margins),
                )

        return samples.mapInArrow(update_margins, _BLOCK_SCHEMA)

    def split_level(
        self,
        samples: DataFrame,
        splits: np.ndarray,
        nodes: np.ndarray,
        num_stripes: int,
    ) -> np.ndarray:
        """Find each node's best split from histograms hash-partitioned into stripes. Node totals go to every stripe."""

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, sample_nodes, sums in self._placed(batches, splits):
                yield from rows.histogram(sample_nodes, sums, nodes).to_batches()

        def find_splits(histogram: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "splits": [
                        trees.find_best_splits(
                            histogram, self.settings, self.unit
                        ).tobytes()
                    ]
                }
            )

        histograms = samples.mapInArrow(
            build_histograms,
            f"node_id bigint, feature_id bigint, value double, {_SUMS_SCHEMA}",
        )
        aggregated = histograms.groupBy(*_BIN_KEY_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in SUMS)
        )
        hashed_stripe = F.array(
            F.pmod(F.hash("node_id", "feature_id"), F.lit(num_stripes))
        )
        stripe = F.explode(
            F.when(
                F.isnull("feature_id"), F.sequence(F.lit(0), F.lit(num_stripes - 1))
            ).otherwise(hashed_stripe)
        )
        return _collect_best_splits(
            aggregated.withColumn("stripe", stripe)
            .groupBy("stripe")
            .applyInArrow(find_splits, _SPLITS_SCHEMA)
        )

    def split_narrow_level(
        self, samples: DataFrame, splits: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Find the same splits as :meth:`split_level` in one stage, by collecting one small histogram per task."""

        def build_partition_histogram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            merged = []
            for rows, sample_nodes, sums in self._placed(batches, splits):
                merged = [
                    _merge_histograms(
                        [*merged, rows.histogram(sample_nodes, sums, nodes)]
                    )
                ]
            yield from map(_serialise_block, merged)

        histograms = samples.mapInArrow(
            build_partition_histogram, _BLOCK_SCHEMA
        ).collect()
        return trees.find_best_splits(
            _merge_histograms(pickle.loads(block)[0] for (block,) in histograms),
            self.settings,
            self.unit,
        )

    def finish_subtrees(
        self, samples: DataFrame, splits: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Shuffle each node's samples to a single task, grow its subtree there, and return all resulting splits."""

        def partition_by_node(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, sample_nodes, sums in self._placed(batches, splits):
                for node_idx in np.flatnonzero(np.isin(nodes, sample_nodes)):
                    row_idx = np.flatnonzero(sample_nodes == nodes[node_idx])
                    yield _serialise_block(
                        rows.packed(row_idx), sums[:, row_idx]
                    ).append_column("number", pa.array([node_idx]))

        def grow_subtree(group: pa.Table) -> pa.Table:
            chunks, sums = zip(*_deserialise_blocks(group.to_batches()))
            rows = SparseRows.unpacked(*chunks)
            sample_nodes = np.full(len(rows.lengths), nodes[group["number"][0].as_py()])
            subtree_splits = trees.grow_subtrees(
                rows, sample_nodes, np.hstack(sums), self.settings, self.unit
            )
            return pa.table({"splits": [subtree_splits.tobytes()]})

        node_blocks = samples.mapInArrow(
            partition_by_node, f"{_BLOCK_SCHEMA}, number bigint"
        )
        return _collect_best_splits(
            group_round_robin(node_blocks, "number", len(nodes)).applyInArrow(
                grow_subtree, _SPLITS_SCHEMA
            )
        )


def _collect_best_splits(candidates: DataFrame) -> np.ndarray:
    return trees.best_split_per_node(
        np.frombuffer(
            b"".join(splits for (splits,) in candidates.collect()), SPLIT_DTYPE
        )
    )


def _grow_tree(
    samples: DataFrame,
    boost_round: _BoostingRound,
    num_bins: int,
    num_tasks: int,
    subtree_entries: int,
) -> tuple[np.ndarray, int]:
    """Grow one tree and return its splits and the number of passes made, each running ``num_tasks`` tasks."""
    splits = np.empty(0, SPLIT_DTYPE)
    small_nodes = []
    num_passes = 0
    nodes = np.array([1])
    entry_counts = np.array([num_bins])
    while len(nodes):
        num_cells = np.minimum(entry_counts, num_bins).sum()
        if num_tasks * (num_cells + len(nodes)) <= MAX_COLLECTED_BINS:
            level_splits = boost_round.split_narrow_level(samples, splits, nodes)
        else:
            level_splits = boost_round.split_level(
                samples,
                splits,
                nodes,
                max(_MIN_STRIPES, math.ceil(num_cells / _BINS_PER_STRIPE)),
            )
        splits = np.concatenate([splits, level_splits])
        num_passes = num_passes + 1
        nodes, entry_counts = trees.get_splittable_children(
            level_splits, boost_round.settings
        )
        small_nodes.extend(nodes[entry_counts <= subtree_entries])
        nodes = nodes[entry_counts > subtree_entries]
        entry_counts = entry_counts[entry_counts > subtree_entries]
    if small_nodes:
        return (
            np.concatenate(
                [
                    splits,
                    boost_round.finish_subtrees(samples, splits, np.sort(small_nodes)),
                ]
            ),
            num_passes + 1,
        )
    return splits, num_passes


def train_boosted_trees(
    encoded: DataFrame, params: BoostingParams, subtree_entries: int = SUBTREE_ENTRIES
) -> list[np.ndarray]:
    """Train boosted trees on materialised samples with a 0/1 ``label`` and ``features``, using a base margin of 0."""
    num_samples, ensemble = encoded.count(), []
    if not num_samples:
        raise ValueError("there are no samples to train on")
    if params.max_depth < 1:
        raise ValueError("a tree must be allowed one split")
    unit = 2.0 ** -min(44, 62 - num_samples.bit_length())
    recent_trees = []
    num_passes = 0
    with Workspace(encoded.sparkSession) as workspace:
        binned, num_bins = _bin_features(
            encoded.select("label", "features"), params, workspace
        )
        samples = workspace.replacing("samples", binned)
        num_tasks = samples.rdd.getNumPartitions()
        for _ in range(params.tree_count):
            if num_passes >= _CHECKPOINT_INTERVAL:
                samples = workspace.replacing(
                    "samples",
                    _BoostingRound(params, unit, recent_trees).with_new_margins(
                        samples
                    ),
                )
                recent_trees, num_passes, num_tasks = (
                    [],
                    0,
                    samples.rdd.getNumPartitions(),
                )
            splits, tree_passes = _grow_tree(
                samples,
                _BoostingRound(params, unit, recent_trees),
                num_bins,
                num_tasks,
                subtree_entries,
            )
            ensemble.append(trees.assemble_tree(splits, params, unit))
            recent_trees, num_passes = [
                *recent_trees,
                ensemble[-1],
            ], num_passes + tree_passes
    return ensemble
