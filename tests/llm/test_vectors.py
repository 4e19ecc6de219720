"""Tests for graph-based nearest-neighbour search and embedding deduplication against brute-force results."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from contentrec.batches import label_connected_components, matrix_to_list_array
from contentrec.llm import vector_dedup
from contentrec.llm.graph import GraphSettings, robust_prune
from contentrec.llm.neighbours import build_index, find_indexed_neighbours, search
from contentrec.llm.vector_dedup import DedupSettings, embedding_components
from contentrec.llm.vectors import l2_normalise
from tests.llm.support import make_invalid_vectors, create_vector_df
from tests.support import rows


def add_noise(rng, points, stddev):
    return points + stddev * rng.normal(size=points.shape)


def shuffle_and_round_to_float32(*arrays):
    return (
        np.random.default_rng(0)
        .permutation(np.vstack(arrays))
        .astype(np.float32)
        .astype(np.float64)
    )


def test_pruning_drops_occluded_neighbour_unless_alpha_is_relaxed():
    angles = np.array([0, 0.1, 0.7, -0.9])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)

    def prune(degree, alpha):
        return robust_prune(
            points,
            np.array([0]),
            np.array([[3, 2, 1, 0, 1, -1]]),
            GraphSettings(degree, 4, alpha),
        )

    assert prune(3, alpha=1).tolist() == [[1, 3, -1]]
    assert prune(3, alpha=1.3).tolist() == [[1, 2, 3]]
    assert prune(2, alpha=1.3).tolist() == [[1, 3]]


def test_recall_with_varying_norms_and_many_near_duplicates(spark, as_if_large):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(3000, 32)) * rng.lognormal(0, 0.4, (3000, 1))
    vectors = shuffle_and_round_to_float32(
        base_vectors, add_noise(rng, np.tile(base_vectors[0], (1500, 1)), 0.01)
    )
    index = build_index(
        create_vector_df(spark, list(enumerate(vectors.tolist()))),
        GraphSettings(16, 32),
        shard_rows=1500,
    )
    neighbours_by_query = defaultdict(dict)
    for query_id, rank, neighbour_id, score in rows(
        find_indexed_neighbours(index, F.col("vec_id") % 20 == 0, k=10, beam=12)
    ):
        assert neighbour_id != query_id and score == pytest.approx(
            vectors[query_id] @ vectors[neighbour_id], rel=1e-12
        )
        neighbours_by_query[query_id][rank] = neighbour_id
    assert index.nodes.count() == len(vectors) and set(neighbours_by_query) == set(
        range(0, len(vectors), 20)
    )
    assert all(
        sorted(neighbours) == list(range(1, 11))
        for neighbours in neighbours_by_query.values()
    )
    scores = vectors @ vectors.T - np.diag(np.full(len(vectors), np.inf))
    hits = [
        len(set(np.argsort(-scores[query_id])[:10]) & set(neighbours.values()))
        for query_id, neighbours in neighbours_by_query.items()
    ]
    assert np.mean(hits) >= 9.3


def test_neighbours_with_ties_duplicates_and_invalid_vectors(spark):
    vectors = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (5, [2.0, 1.0]),
        (3, [2.0]),
        (None, [2.0, 7.0]),
        (8, [-1.0, 0.0]),
    ]
    index = build_index(create_vector_df(spark, vectors + make_invalid_vectors()))
    neighbours_df = find_indexed_neighbours(
        index, F.col("vec_id").isin(0, 9000, 9002), k=20
    )
    assert rows(neighbours_df) == [
        (0, 1, 3, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 5, 2.0),
        (0, 4, None, 2.0),
        (0, 5, 8, -1.0),
    ]
    queries_df = create_vector_df(
        spark, [(0, [0.0, 1.0, 4.0]), *make_invalid_vectors()]
    )
    assert rows(search(index, queries_df, k=2)) == [(0, 1, None, 7.0), (0, 2, 5, 1.0)]
    assert rows(search(build_index(create_vector_df(spark, [])), queries_df, k=2)) == []


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark):
    index = build_index(
        create_vector_df(spark, [(vec_id, [1.0, 2.0]) for vec_id in range(500)]),
        shard_rows=200,
    )
    assert rows(
        find_indexed_neighbours(index, F.col("vec_id") == 1, k=3), "rank", "vec_id"
    ) == [(1, 0), (2, 2), (3, 3)]


def make_vectors_with_known_clusters():
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(900, 24))
    loose_cluster = add_noise(rng, np.tile(base_vectors[0], (600, 1)), 0.25)
    duplicates = np.tile(base_vectors[1], (50, 1))
    dense_clusters = add_noise(rng, np.tile(base_vectors[[0, 2]], (450, 1)), 0.05)
    vectors = shuffle_and_round_to_float32(
        base_vectors,
        add_noise(rng, base_vectors[:300], 0.4),
        loose_cluster,
        duplicates,
        dense_clusters,
    )
    adjacency = (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    return (
        vectors,
        adjacency.sum(axis=1),
        label_connected_components(len(vectors), *np.nonzero(adjacency)),
    )


def test_links_are_counted_once_across_overlapping_and_split_clusters(
    spark, without_broadcasts
):
    vectors, true_link_counts, true_component_ids = make_vectors_with_known_clusters()
    settings = DedupSettings(
        shard_rows=400, overlap=1, sample_rows=1000, audit_rows=500, recall=0.98
    )
    components_df = embedding_components(
        create_vector_df(spark, list(enumerate(vectors.tolist()))), 0.9, settings
    )
    ids, link_counts, component_ids, is_kept, recall, _ = map(
        np.array, zip(*sorted(rows(components_df)))
    )
    assert (link_counts <= true_link_counts).all() and (
        link_counts[true_link_counts > 0] / true_link_counts[true_link_counts > 0]
    ).mean() >= 0.97
    assert (true_component_ids[component_ids] == true_component_ids).all() and (
        component_ids == true_component_ids
    ).mean() >= 0.98
    assert (is_kept == (component_ids == ids)).all() and 0.98 <= recall[0] <= 1


def test_dense_cluster_does_not_mask_missed_pairs_in_recall_audit(spark):
    rng = np.random.default_rng(4)
    base_vectors = l2_normalise(rng.normal(size=(1200, 64)))
    originals = base_vectors[1:41]
    orthogonal = rng.normal(size=(40, 64))
    orthogonal = l2_normalise(
        orthogonal - originals * (orthogonal * originals).sum(axis=1, keepdims=True)
    )
    dense_cluster = add_noise(rng, np.tile(base_vectors[0], (2000, 1)), 0.005)
    vectors = shuffle_and_round_to_float32(
        base_vectors,
        0.91 * originals + np.sqrt(1 - 0.91**2) * orthogonal,
        dense_cluster,
    )
    is_paired = (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.9).sum(
        axis=1
    ) == 2
    settings = DedupSettings(shard_rows=400, overlap=2, audit_rows=100)
    components_df = embedding_components(
        create_vector_df(spark, list(enumerate(vectors.tolist()))), 0.9, settings
    )
    _, link_counts, _, _, recall, _ = map(np.array, zip(*sorted(rows(components_df))))
    assert is_paired.sum() == 80 and link_counts[is_paired].mean() >= 0.97
    assert recall[0] == pytest.approx(link_counts[is_paired].mean())


def test_audit_without_duplicates_is_bounded_and_reports_probe_recall(
    spark, monkeypatch
):
    audited_rows = []
    original_link_counts = vector_dedup._true_link_counts
    monkeypatch.setattr(
        vector_dedup,
        "_true_link_counts",
        lambda *args: audited_rows.extend(args[1]) or original_link_counts(*args),
    )
    points = shuffle_and_round_to_float32(
        np.random.default_rng(5).normal(size=(40_000, 48))
    )
    vectors_df = spark.createDataFrame(
        pa.table(
            {
                "vec_id": np.arange(len(points)),
                "embedding": matrix_to_list_array(points),
            }
        )
    )
    [(link_count, audit_recall, probe_recall)] = set(
        rows(
            embedding_components(vectors_df), "n_links", "audit_recall", "probe_recall"
        )
    )
    assert (
        len(audited_rows) == DedupSettings().max_audit_rows
        and (link_count, audit_recall) == (0, None)
        and 0.9 <= probe_recall <= 1
    )


def test_finds_dense_centre_for_cluster_with_one_in_500_rows():
    rng = np.random.default_rng(6)
    base_vectors = rng.normal(size=(DedupSettings().sample_rows, 64))
    dense_cluster = l2_normalise(
        add_noise(rng, np.tile(base_vectors[0], (len(base_vectors) // 500, 1)), 0.02)
    )
    [centre] = vector_dedup._find_dense_centres(
        rng.permutation(np.vstack([l2_normalise(base_vectors), dense_cluster])), 0.9
    )
    assert (dense_cluster @ centre >= vector_dedup._core_cosine_threshold(0.9)).all()


def test_audit_recall_is_null_without_links(spark):
    components_df = embedding_components(
        create_vector_df(spark, list(enumerate(np.eye(3).tolist())))
    )
    assert (
        rows(components_df, "audit_recall") == [(None,)] * 3
        and dict(components_df.dtypes)["audit_recall"] == "double"
    )


def test_raises_when_audit_recall_is_too_low(spark):
    vectors_df = create_vector_df(
        spark, list(enumerate(np.random.default_rng(3).normal(size=(600, 5)).tolist()))
    )
    with pytest.raises(RuntimeError, match="audited recall"):
        embedding_components(
            vectors_df, 0.9, DedupSettings(shard_rows=40, overlap=1, max_overlap=1)
        )


def test_components_with_duplicates_and_invalid_vectors(spark):
    vectors = [
        (4, [1.0, 0.0]),
        (2, [3.0, 1.0]),
        (7, [1.0, 0.8]),
        (7, [1.0, 0.8]),
        (None, [5.0]),
        (1, [-1.0, 0.0]),
    ]
    components_df = embedding_components(
        create_vector_df(spark, vectors + make_invalid_vectors() + [(9000, None)])
    )
    expected_linked = [
        (2, 4, 2, True),
        (4, 2, 2, False),
        (7, 2, 2, False),
        (7, 2, 2, False),
        (None, 2, 2, False),
    ]
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (1, 9000, *range(9000, 9006))
    ]
    assert rows(components_df.drop("audit_recall", "probe_recall")) == sorted(
        expected_linked + expected_singletons, key=repr
    )
    assert rows(embedding_components(create_vector_df(spark, []))) == []
