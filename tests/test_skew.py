"""Skew-aware operators must match brute-force results and spread hot keys across partitions."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from contentrec.operators import skew
from contentrec.operators.auc import exact_auc
from contentrec.operators.components import clusters
from contentrec.operators.skew import join_lookup, join_salted, rank_within
from contentrec.operators.terms import inverted_index
from tests.support import rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def create_skewed_df(spark, num_rows=3000):
    """Create a DataFrame in which half the rows share one hot key."""
    key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 101)
    return spark.range(num_rows).select(
        "id", key.alias("key"), (F.xxhash64("id") % 7).alias("score")
    )


def test_rank_within_matches_window_functions(spark):
    order = [F.desc("score"), "id"]
    window = Window.partitionBy("key")
    expected = create_skewed_df(spark).select(
        "*", F.row_number().over(window.orderBy(*order)), F.count("*").over(window)
    )
    assert rows(rank_within(create_skewed_df(spark), ["key"], order)) == rows(expected)


def test_global_rank_has_no_gaps(spark):
    assert rows(
        rank_within(spark.range(500), [], [F.desc("id")]), "id", "list_rank"
    ) == rows(spark.range(500).select("id", 500 - F.col("id")))


def test_salted_join_matches_plain_join_and_splits_hot_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 50)
    counts_df = create_skewed_df(spark).groupBy("key").count()
    joined_df = join_salted(
        create_skewed_df(spark), counts_df, ["key"], size="count", salt_by="id"
    )
    actual = rows(joined_df.withColumn("task", F.spark_partition_id()))
    assert [row[:-1] for row in actual] == rows(
        create_skewed_df(spark).join(counts_df, "key")
    )
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 3


def test_lookup_too_large_to_broadcast_uses_salted_join(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 50)
    lookup_df = spark.range(-2, 100).select(
        F.floor(F.col("id") / 2).alias("key"), F.col("id").alias("value")
    )
    joined_df = join_lookup(
        create_skewed_df(spark), lookup_df, ["key"], "left", salt_by=["id"]
    )
    actual = rows(joined_df.withColumn("task", F.spark_partition_id()))
    assert [row[:-1] for row in actual] == rows(
        create_skewed_df(spark).join(lookup_df, "key", "left")
    )
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 3


@pytest.mark.parametrize("block_size", [10, 50])
def test_long_posting_lists_are_split_into_ordered_blocks(spark, block_size):
    ids_by_term = {
        term: sorted(f"d{i}" for i in range(freq))
        for term, freq in zip("abcdef", (3, 25, 1, 90, 40, 2))
    }
    postings = [
        (doc_id, term, 1) for term, ids in ids_by_term.items() for doc_id in ids
    ]
    index = inverted_index(
        spark.createDataFrame(postings, "doc_id string, term string, tf bigint"),
        block_size,
    )
    assert list(map(tuple, index.collect())) == [
        (
            term,
            block_index,
            len(ids),
            " ".join(f"{doc_id}:1" for doc_id in ids[start : start + block_size]),
        )
        for term, ids in ids_by_term.items()
        for block_index, start in enumerate(range(0, len(ids), block_size))
    ]


def test_auc_matches_pairwise_comparison(spark):
    rng = Random(0)
    data = [
        (rng.choice([0.5, round(rng.random(), 2)]), rng.random() < 0.3)
        for _ in range(600)
    ]
    groups = {
        "many": data,
        "example": [(0.9, True), (0.5, True), (0.5, False), (0.1, False)],
        "single": [(1.0, True)],
    }
    records = [
        (name, *sample) for name, samples in groups.items() for sample in samples
    ]
    scored = spark.createDataFrame(
        records, "name string, score double, is_positive boolean"
    )
    wins = [
        (pos > neg) + (pos == neg) / 2
        for pos, label in data
        if label
        for neg, other_label in data
        if not other_label
    ]
    expected = {
        "many": pytest.approx(sum(wins) / len(wins), abs=1e-12),
        "example": 0.875,
        "single": None,
    }
    assert dict(rows(exact_auc(scored, ["name"]), "name", "auc")) == expected


def reference_connected_components(edges):
    neighbors = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            neighbors[src].add(dst)
            neighbors[dst].add(src)
    components = {}
    for start in sorted(neighbors):
        if start not in components:
            members, frontier = set(), {start}
            while frontier:
                members |= frontier
                frontier = (
                    set().union(*(neighbors[node] for node in frontier)) - members
                )
            components |= dict.fromkeys(members, (start, len(members)))
    return components


def test_clusters_match_reference_for_chain_star_and_random_edges_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 50)
    rng = Random(0)
    edges = [(node, node + 1) for node in range(700)] + [
        (1500, node) for node in range(1000, 2000)
    ]
    edges += [
        (rng.randrange(3000, 3600), rng.randrange(3000, 3600)) for _ in range(300)
    ]
    edges += [(9, 8), (9000, 9000)]
    actual = clusters(
        spark.createDataFrame(edges, "a bigint, b bigint"),
        "a",
        "b",
        edges_per_share=200,
    )
    assert rows(actual) == sorted(
        (
            (node, *cluster)
            for node, cluster in reference_connected_components(edges).items()
        ),
        key=repr,
    )


def test_self_loops_produce_no_clusters(spark):
    assert (
        rows(
            clusters(
                spark.createDataFrame([("a", "a")], "a string, b string"), "a", "b"
            )
        )
        == []
    )
