"""Tests for hard-negative mining against a brute-force reference, and for the score bounds used in pruning."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from contentrec.llm.hard_negatives import (
    MiningRule,
    mine_hard_negatives,
    build_spanning_tree,
    walk_tree,
)
from tests.llm.support import VECTOR_SCHEMA, frame, make_invalid_vectors
from tests.support import rows

LABELLED_VECTOR_SCHEMA = VECTOR_SCHEMA.append(pa.field("label", pa.string()))


def create_labelled_df(spark, vectors):
    return frame(
        spark,
        [dict(zip(LABELLED_VECTOR_SCHEMA.names, row)) for row in vectors],
        LABELLED_VECTOR_SCHEMA,
    )


def brute_force_hard_negatives(vectors, is_anchor, rule):
    def is_valid(vector, label):
        return None not in (vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        )

    valid_rows = sorted(
        (row for row in vectors if is_valid(*row[1:])),
        key=lambda row: (row[0] is None, row[0]),
    )
    ids, embeddings, labels = zip(*valid_rows)
    points = [
        [math.floor(rule.scale * float(np.float32(x))) for x in vector]
        for vector in embeddings
    ]
    min_ratio = Fraction(str(rule.lowest))
    max_ratio = Fraction(str(rule.highest))
    triplets = []
    for anchor in (i for i, vec_id in enumerate(ids) if is_anchor(vec_id)):
        scores = [sum(x * y for x, y in zip(points[anchor], point)) for point in points]
        ranked = sorted(set(range(len(ids))) - {anchor}, key=lambda i: (-scores[i], i))
        negatives = [i for i in ranked if labels[i] != labels[anchor]]
        for positive in [i for i in ranked if labels[i] == labels[anchor]][
            : rule.positives
        ]:
            min_score, max_score = (
                min_ratio * scores[positive],
                max_ratio * scores[positive],
            )
            for rank, i in enumerate(
                [i for i in negatives if min_score <= scores[i] <= max_score][
                    : rule.negatives
                ],
                1,
            ):
                triplets.append(
                    (
                        ids[anchor],
                        ids[positive],
                        rank,
                        ids[i],
                        scores[positive],
                        scores[i],
                    )
                )
    return sorted(triplets, key=repr)


def make_clustered_vectors(n_vectors, cluster_std, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(6, 12))[rng.integers(6, size=n_vectors)] + rng.normal(
        0, cluster_std, (n_vectors, 12)
    )


@pytest.mark.parametrize(
    "rule",
    [
        MiningRule(),
        MiningRule(positives=2, negatives=30, lowest=0.5, highest=1, scale=1),
    ],
)
def test_mining_matches_brute_force_across_blocks_and_shards(
    spark, without_broadcasts, rule
):
    # Skewed input: a third of the rows share a vector and half share a label. Coarse quantization ties most scores.
    points = np.vstack([make_clustered_vectors(400, 0.1), np.ones((200, 12))]).tolist()
    vectors = [
        (index, point, "aaabcd"[index % 6]) for index, point in enumerate(points)
    ]
    triplets_df = mine_hard_negatives(
        create_labelled_df(spark, vectors), F.col("vec_id") % 7 == 0, rule, 25, 100
    )
    assert (
        rows(triplets_df)
        == brute_force_hard_negatives(vectors, lambda vec_id: vec_id % 7 == 0, rule)
        != []
    )


def test_handles_edge_case_rows_and_score_range_boundaries(spark):
    vectors = [
        (1, [1.0, 0.0], "a"),
        (2, [10.0, 0.0], "a"),
        (3, [-1.0, 5.0], "a"),
        (4, [1.0, 1.0], None),
    ]
    vectors += [(10 + x, [float(x)], "b") for x in (2, 3, 9, 10)]
    vectors += [
        (None, [5.0, 0.0, 7.0], "b"),
        (7, [2.0, 2.0], "c"),
        (8, [4.0, 1.0], "d"),
        (8, [4.0, 1.0], "d"),
    ]
    vectors += [
        (vec_id, vector, "ab"[vec_id % 2]) for vec_id, vector in make_invalid_vectors()
    ]
    triplets = rows(
        mine_hard_negatives(
            create_labelled_df(spark, vectors), F.lit(True), MiningRule(scale=1)
        )
    )
    assert triplets == brute_force_hard_negatives(
        vectors, lambda vec_id: True, MiningRule(scale=1)
    )
    assert [row[3] for row in triplets if row[:2] == (1, 2)] == [19, None, 8, 8, 13]


def test_returns_no_rows_without_anchors(spark):
    for vectors in ([], [(1, [1.0], "a"), (2, [1.0], "a")]):
        assert (
            rows(mine_hard_negatives(create_labelled_df(spark, vectors), F.lit(False)))
            == []
        )


def test_raises_on_int64_score_overflow(spark):
    with pytest.raises(Exception, match="smaller scale"):
        mine_hard_negatives(
            create_labelled_df(spark, [(1, [1e30], "a"), (2, [1e30], "a")]), F.lit(True)
        ).count()


def test_builds_minimum_spanning_tree():
    points = np.random.default_rng(1).permutation(50)[:, None] ** 2
    order, parent = build_spanning_tree(points)
    assert sorted(order) == list(range(50)) and (parent < np.arange(50)).all()
    assert np.abs(points[order] - points[order][parent])[1:].sum() == 49**2


def test_bounds_hold_and_prune_most_candidates_for_nearby_anchors():
    points = np.floor(256 * make_clustered_vectors(3000, 0.02)).astype(np.int64)
    order, parent = build_spanning_tree(points[:300])
    anchors, (min_score, max_score) = points[order], (100_000, 110_000)

    def overlaps_score_range(anchor, lower, upper):
        exact_scores = points @ anchors[anchor]
        assert (lower <= exact_scores).all() and (exact_scores <= upper).all()
        return (upper >= min_score) & (lower <= max_score)

    rescored_counts = {
        anchor: len(candidates)
        for anchor, candidates, _ in walk_tree(
            anchors, parent, points, overlaps_score_range
        )
    }
    assert len(rescored_counts) == len(anchors) and sum(
        rescored_counts.values()
    ) < 0.25 * len(anchors) * len(points)
