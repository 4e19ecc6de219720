"""Exact hard negative mining using score bounds propagated along a spanning tree of the anchors.

Two anchors' scores for a candidate differ by at most their distance times the candidate's norm. Similar anchors are
grouped into blocks, each block gets a minimum spanning tree, and a task traverses one tree for one candidate shard.
A child widens its parent's score intervals by that bound and scores only the candidates whose interval overlaps one
of its score windows; the other intervals propagate to its children. The savings depend on how close the anchors are.

Neither anchors nor candidates are broadcast, and a task returns only the top k candidates per window.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentrec.llm.rows import assign_row_ids
from contentrec.llm.vectors import as_matrix
from contentrec.operators.exchange import group_round_robin
from contentrec.operators.skew import rank_within, top_k_per_key
from contentrec.sources.scratch import materialize

BLOCK_ANCHORS = 2048
SHARD_ROWS = 8192

_MIN_SHARDS = 4
# Bounds are floating-point, so each edge is padded by this fraction of its endpoint norms to absorb rounding error.
_ROUNDING_TOLERANCE = 1e-9
_MATCH_SCHEMA = "anchor bigint, anchor_id bigint, positive bigint, other bigint, other_id bigint, score bigint"


class MiningRule(NamedTuple):
    """Mine up to ``positives`` per anchor and up to ``negatives`` per positive, scoring between ``lowest`` and
    ``highest`` times that positive's score. Each component ``x`` is quantized to ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 10
    lowest: float = 0.3
    highest: float = 0.9
    scale: int = 256

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive score range for negatives. The range is empty if ``positive_score`` is below 0."""
        min_score, max_score = (
            Fraction(str(ratio)) * positive_score
            for ratio in (self.lowest, self.highest)
        )
        return math.ceil(min_score), math.floor(max_score)


def build_spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run Prim's algorithm and return the insertion order and, for each point, its parent's index in that order."""
    points = points.astype(np.float64)
    squared_norms = (points**2).sum(axis=1)
    order = [0]
    min_distances = np.full(len(points), np.inf)
    parent = np.full(len(points), -1)
    unvisited = np.ones(len(points), bool)
    for position in range(len(points) - 1):
        current = order[-1]
        unvisited[current], min_distances[current] = False, np.inf
        distances = (
            squared_norms + squared_norms[current] - 2 * (points @ points[current])
        )
        is_closer = unvisited & (distances < min_distances)
        min_distances[is_closer], parent[is_closer] = distances[is_closer], position
        order.append(int(min_distances.argmin()))
    return np.array(order), parent[order]


def _build_child_lists(parent: np.ndarray) -> list[list[int]]:
    """Return each node's children by descending subtree size. Parents must precede their children in the input."""
    children = [[] for _ in parent]
    subtree_sizes = np.ones(len(parent), np.int64)
    for node in range(len(parent) - 1, 0, -1):
        subtree_sizes[parent[node]] += subtree_sizes[node]
    for node in np.argsort(-subtree_sizes, kind="stable")[1:]:
        children[parent[node]].append(node)
    return children


def walk_tree(
    anchors: np.ndarray,
    parent: np.ndarray,
    points: np.ndarray,
    overlaps: Callable[..., np.ndarray],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each anchor with the indices and scores of points whose bounds pass ``overlaps(anchor, lower, upper)``.

    The largest subtree is visited last, so only O(log n) ancestors' bounds are held in memory.
    """
    point_norms = np.linalg.norm(points, axis=1)
    anchor_norms = np.linalg.norm(anchors, axis=1)
    # Treat the origin, whose scores are all 0, as the root's parent.
    edge_lengths = np.where(
        parent < 0, anchor_norms, np.linalg.norm(anchors - anchors[parent], axis=1)
    )
    edge_lengths += _ROUNDING_TOLERANCE * (anchor_norms + anchor_norms[parent])
    children = _build_child_lists(parent)
    stack = [(0, np.zeros(len(points)), np.zeros(len(points)))]
    while stack:
        anchor, lower, upper = stack.pop()
        slack = edge_lengths[anchor] * point_norms
        lower, upper = lower - slack, upper + slack
        selected = np.flatnonzero(overlaps(anchor, lower, upper))
        lower[selected] = upper[selected] = scores = points[selected] @ anchors[anchor]
        stack.extend((child, lower, upper) for child in children[anchor])
        yield anchor, selected, scores


class _Tile:
    """One task's anchor block and candidate shard. Candidates are sorted by ``row_id`` to break ties."""

    def __init__(
        self, anchors: pa.Table, candidates: pa.Table, width: int, rule: MiningRule
    ):
        self.anchors = anchors
        self.candidates = candidates.sort_by("row_id")
        self.rule = rule
        quantized = [
            np.floor(rule.scale * as_matrix(table["embedding"], width))
            for table in (anchors, self.candidates)
        ]
        if (
            math.prod(
                np.linalg.norm(matrix, axis=1).max(initial=1) for matrix in quantized
            )
            >= 2**62
        ):
            raise OverflowError("the scores do not fit 64 bits; choose a smaller scale")
        self.queries, self.points = (matrix.astype(np.int64) for matrix in quantized)
        labels = pa.concat_arrays(
            [table["label"].combine_chunks() for table in (anchors, self.candidates)]
        )
        self.own_label, self.label = np.split(
            labels.dictionary_encode().indices.to_numpy(), [len(anchors)]
        )

    def positives(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield each anchor's top same-label candidates, excluding itself, as ``(anchor, 0, candidate, score)``."""
        row_ids = self.candidates["row_id"].to_numpy()
        for anchor, anchor_row_id in enumerate(self.anchors["row_id"].to_pylist()):
            same_label = np.flatnonzero(
                (self.label == self.own_label[anchor]) & (row_ids != anchor_row_id)
            )
            scores = self.points[same_label] @ self.queries[anchor]
            for idx in np.argsort(-scores, kind="stable")[: self.rule.positives]:
                yield anchor, 0, same_label[idx], scores[idx]

    def negatives(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield the top different-label candidates per score window as ``(anchor, positive, candidate, score)``."""
        windows = [
            list(map(self.rule.window, scores))
            for scores in self.anchors["positive_scores"].to_pylist()
        ]

        def overlaps(anchor: int, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
            overlap_masks = [
                (upper >= low) & (lower <= high)
                for low, high in windows[anchor]
                if low <= high
            ]
            return np.any(overlap_masks, axis=0) & (
                self.label != self.own_label[anchor]
            )

        for anchor, selected, scores in walk_tree(
            self.queries, self.anchors["parent"].to_numpy(), self.points, overlaps
        ):
            for positive, (low, high) in enumerate(windows[anchor]):
                in_window = np.flatnonzero((scores >= low) & (scores <= high))
                for idx in in_window[
                    np.argsort(-scores[in_window], kind="stable")[: self.rule.negatives]
                ]:
                    yield anchor, positive, selected[idx], scores[idx]


def _search_tiles(
    find: Callable[[_Tile], Iterator[tuple]],
    anchors: DataFrame,
    rows: DataFrame,
    grid: tuple[int, int],
    **settings
) -> DataFrame:
    """Apply ``find`` to every combination of anchor block and candidate shard, and return the matches."""
    n_blocks, n_shards = grid

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        tile = _Tile(block.sort_by("place"), shard, **settings)
        anchor, positive, candidate, score = (
            np.array(list(find(tile)) if len(block) else [], np.int64).reshape(-1, 4).T
        )
        anchor_ids, candidate_ids = (
            table.select(["row_id", "vec_id"])
            for table in (tile.anchors, tile.candidates)
        )
        columns = [
            *anchor_ids.take(anchor).columns,
            positive,
            *candidate_ids.take(candidate).columns,
            score,
        ]
        return pa.table(
            columns, ["anchor", "anchor_id", "positive", "other", "other_id", "score"]
        )

    block_tiles = F.sequence(
        F.col("block") * n_shards, (F.col("block") + 1) * n_shards - 1
    )
    shard_tiles = F.sequence(
        F.pmod(F.xxhash64("row_id"), F.lit(n_shards)),
        F.lit(n_blocks * n_shards - 1),
        F.lit(n_shards),
    )
    grouped_anchors, grouped_candidates = (
        group_round_robin(
            df.withColumn("tile", F.explode(tiles)), "tile", n_blocks * n_shards
        )
        for df, tiles in ((anchors, block_tiles), (rows, shard_tiles))
    )
    return grouped_anchors.cogroup(grouped_candidates).applyInArrow(
        search_tile, _MATCH_SCHEMA
    )


def _with_spanning_trees(anchors: DataFrame, n_blocks: int, width: int) -> DataFrame:
    """Add each anchor's index in its block's spanning tree (``place``) and its parent's index (``parent``)."""

    def build_block_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by("place").drop_columns(["place", "task"])
        order, parent = build_spanning_tree(as_matrix(block["embedding"], width))
        return (
            block.take(order)
            .append_column("place", [np.arange(len(order))])
            .append_column("parent", [parent])
        )

    schema = (
        anchors.drop("place")
        .schema.toNullable()
        .add("place", "long")
        .add("parent", "long")
    )
    return group_round_robin(anchors, "block", n_blocks).applyInArrow(
        build_block_tree, schema
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    rule: MiningRule = MiningRule(),
    block_anchors: int = BLOCK_ANCHORS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Mine ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` from labelled vectors.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label`` columns, and ``is_anchor`` selects the anchor rows.
    Scores are integer inner products with the anchor. Positives are the top-scoring other rows with the anchor's
    label. Each positive's negatives are the top-scoring rows with a different label within the :class:`MiningRule`
    window, ranked from 1. Ties are broken by ascending id, nulls last. The result is exact; ``block_anchors`` and
    ``shard_rows`` only limit task size.

    Rows with a null label or vector, or a null or non-finite component, are excluded. Empty and zero vectors
    score 0, and short vectors are zero-padded. Rows with null or duplicate ids are treated as distinct, so a row
    can be a positive for its own duplicate. Other columns are ignored regardless of name, and the result is empty
    if there are no anchors. Scores that overflow 64 bits raise an error.
    """
    input_df = vectors.select(
        "vec_id", "label", "embedding", is_anchor.alias("is_anchor")
    )
    valid_df = input_df.filter(
        F.isnotnull("label")
        & F.forall("embedding", lambda value: F.abs(value) < math.inf)
    )
    rows = (
        assign_row_ids(valid_df, "vec_id")
        .select("row_id", "row.*")
        .withColumn("vec_id", F.col("vec_id").cast("bigint"))
    )
    n_rows, n_anchors, width = valid_df.agg(
        F.count("*"), F.count_if("is_anchor"), F.max(F.size("embedding"))
    ).first()
    grid = max(1, math.ceil(n_anchors / block_anchors)), max(
        _MIN_SHARDS, math.ceil(n_rows / shard_rows)
    )
    search = partial(
        _search_tiles, rows=rows.drop("is_anchor"), grid=grid, width=width, rule=rule
    )

    # Anchors with the same label and sign pattern tend to be close, which keeps each block's tree edges short.
    locality_order = [
        "label",
        F.transform("embedding", lambda value: value > 0),
        "row_id",
    ]
    ranked = rank_within(rows.filter("is_anchor"), [], locality_order).withColumn(
        "place", F.col("list_rank") - 1
    )
    block = F.floor(F.col("place") / block_anchors).alias("block")
    anchors = materialize(
        ranked.select("row_id", "vec_id", "label", "embedding", "place", block)
    )

    score_order = [F.desc("score"), "other"]
    top_positives = top_k_per_key(
        search(_Tile.positives, anchors), ["anchor"], score_order, rule.positives
    )
    positives_array = F.sort_array(
        F.collect_list(F.struct("list_rank", "other_id", "score"))
    ).alias("positives")
    positives = materialize(top_positives.groupBy("anchor").agg(positives_array))

    scored_anchors = anchors.join(
        positives.select("anchor", "positives.score").toDF("row_id", "positive_scores"),
        "row_id",
    )
    candidates = search(
        _Tile.negatives, _with_spanning_trees(scored_anchors, grid[0], width)
    )
    negatives = top_k_per_key(
        candidates, ["anchor", "positive"], score_order, rule.negatives
    ).join(positives, "anchor")
    positive = F.get("positives", F.col("positive").cast("int"))
    return negatives.select(
        "anchor_id",
        positive["other_id"].alias("positive_id"),
        F.col("list_rank").cast("int").alias("rank"),
        F.col("other_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
