"""Tests for gradient-boosted trees against a brute-force reference implementation."""

import math
from collections import defaultdict
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from contentrec.models.boosting import train_boosted_trees
from contentrec.models.clicks import ClickModel
from contentrec.models.trees import BoostingParams
from contentrec.operators.checks import CheckFailed
from contentrec.operators.impressions import with_identity_features
from contentrec.plans import clicks
from contentrec.plans.training import samples_from_logs
from contentrec.queries.snapshot import LAST_DAY, Snapshot
from contentrec.sources.scratch import materialize
from contentrec.sources.versions import require_latest_version
from tests.support import get_data_dir, rows, get_shuffle_write_bytes

SAMPLE_SCHEMA = (
    "label int, features array<struct<feature_id: bigint, feature_value: double>>"
)


def assert_valid_trees(dump_df, samples, feature_col, params, every_threshold):
    """Assert that each node's statistics match its samples and no allowed split has a higher gain.

    Candidates split on feature presence, or on every observed value if `every_threshold` is set.
    """
    nodes = {(row["boost_round"], row["node_id"]): row for row in dump_df.collect()}
    margins = np.zeros(len(samples))

    def compute_gain(sample_ids, left_ids):
        sums = [
            (gradient[list(ids)].sum(), hessian[list(ids)].sum())
            for ids in (left_ids, sample_ids - left_ids, sample_ids)
        ]
        left_score, right_score, parent_score = (
            grad_sum**2 / (hess_sum + 1) for grad_sum, hess_sum in sums
        )
        return (
            left_score + right_score - parent_score
            if min(sums[0][1], sums[1][1]) >= params.min_cover
            else -math.inf
        )

    def iter_candidate_gains(sample_ids):
        values_by_feature = defaultdict(dict)
        for sample_id in sample_ids:
            for feature, value in samples[sample_id][1].items():
                values_by_feature[feature][sample_id] = value
        for values in (
            values for values in values_by_feature.values() if len(values) >= 4
        ):
            for threshold in set(values.values()) if every_threshold else [-math.inf]:
                above_ids = {
                    sample_id
                    for sample_id, value in values.items()
                    if value >= threshold
                }
                yield from (
                    compute_gain(sample_ids, above_ids),
                    compute_gain(sample_ids, values.keys() - above_ids),
                )

    for boost_round in range(1, params.tree_count + 1):
        probability = 1 / (1 + np.exp(-margins))
        node_queue = [(1, set(range(len(samples))))]
        gradient, hessian = probability - [
            label for label, _ in samples
        ], probability * (1 - probability)
        for node_id, sample_ids in node_queue:
            node = nodes.pop((boost_round, node_id))
            best_gain = (
                max(iter_candidate_gains(sample_ids), default=-math.inf)
                if node_id < 2**params.max_depth
                else -math.inf
            )
            assert node["cover"] == pytest.approx(hessian[list(sample_ids)].sum())
            if node["gain"] is None:
                leaf_value = (
                    -params.step_size
                    * gradient[list(sample_ids)].sum()
                    / (node["cover"] + 1)
                )
                assert best_gain < params.min_gain + 1e-9 and node[
                    "leaf_value"
                ] == pytest.approx(leaf_value, abs=1e-9)
                margins[list(sample_ids)] += leaf_value
                continue
            missing_value = -math.inf if node["missing_left"] else math.inf
            left_ids = {
                sample_id
                for sample_id in sample_ids
                if samples[sample_id][1].get(node[feature_col], missing_value)
                < node["threshold"]
            }
            assert (
                max(best_gain - 1e-9, params.min_gain)
                <= node["gain"]
                == pytest.approx(compute_gain(sample_ids, left_ids))
            )
            node_queue += [
                (2 * node_id, left_ids),
                (2 * node_id + 1, sample_ids - left_ids),
            ]
    assert not nodes


def test_histograms_and_subtree_tasks_both_choose_the_best_splits(spark, as_if_large):
    rng, samples = Random(0), []
    for _ in range(900):
        values = {
            feature: float(rng.randint(-2, 2))
            for feature in range(60)
            if rng.random() < 2 / (3 + feature)
        }
        log_odds = values.get(0, -3) * values.get(1, 1) + 2 * (7 in values)
        samples.append((int(rng.random() < 1 / (1 + math.exp(-log_odds))), values))
    records = [(label, list(values.items())) for label, values in samples] + [(0, None)]
    samples_df = materialize(spark.createDataFrame(records, SAMPLE_SCHEMA))
    params = BoostingParams(3, 4, 0.5, 1.5, 2)
    histogram_dump_df, hybrid_dump_df = (
        ClickModel(train_boosted_trees(samples_df, params, subtree_entries)).dump(spark)
        for subtree_entries in (0, 2000)
    )
    assert (
        rows(histogram_dump_df) == rows(hybrid_dump_df)
        and len(set(rows(hybrid_dump_df, "missing_left"))) == 3
    )
    assert_valid_trees(
        hybrid_dump_df, [*samples, (0, {})], "feature_id", params, every_threshold=True
    )


def test_finds_informative_features_among_150000(spark):
    row_id = F.col("id")
    feature_ids = F.array(row_id % 200, 1000 + row_id % 30_000, 100_000 + row_id)
    features = F.transform(
        feature_ids,
        lambda feature_id: F.struct(
            feature_id.alias("feature_id"), F.lit(1.0).alias("feature_value")
        ),
    )
    samples_df = (
        spark.range(120_000)
        .select((row_id % 200 < 3).cast("int"), features)
        .toDF("label", "features")
    )
    model = ClickModel.fit(samples_df, BoostingParams(tree_count=2))
    assert rows(model.importances(spark), "feature_id") == [(0,), (1,), (2,)]
    assert (
        model.score(samples_df).filter("(click_score > 0.5) <> (label = 1)").isEmpty()
    )


def test_model_with_identity_features_is_published_only_if_dump_round_trips(
    spark, tmp_path, monkeypatch
):
    input_paths = Snapshot(spark, get_data_dir("sf0.01")).paths(
        "feature_dumps", "session_logs", "config_lines"
    )
    days = [date(2024, 1, 28), date(2024, 1, 29)]
    output_path = f"{tmp_path}/trees"
    args = (spark, *input_paths, f"{tmp_path}/training", output_path, days, LAST_DAY)
    version = clicks.train_sparse_click_trees(*args, tree_count=5)
    labelled_rows = with_identity_features(
        samples_from_logs(spark, *input_paths[:2], days)
    ).collect()
    samples = [(row["label"], dict(row["features"])) for row in labelled_rows]
    assert_valid_trees(
        version.read("trees"),
        samples,
        "feature_name",
        BoostingParams(5),
        every_threshold=False,
    )
    feature_names = {
        name for (name,) in rows(version.read("dictionary"), "feature_name")
    }
    assert all(
        f"pair:{row['user_id']}:{row['item_id']}" in feature_names
        for row in labelled_rows
    )
    assert version.read("auc").first().auc > 0.55

    original_from_dump = ClickModel.from_dump
    monkeypatch.setattr(
        ClickModel,
        "from_dump",
        lambda dump_df: original_from_dump(dump_df.withColumn("threshold", F.lit(0.0))),
    )
    with pytest.raises(CheckFailed):
        clicks.train_sparse_click_trees(*args, tree_count=1)
    assert require_latest_version(spark, output_path).folder == version.folder


def test_each_tree_shuffles_few_bytes_per_feature_value(spark):
    feature_expr = "named_struct('feature_id', bigint(at), 'feature_value', double(pmod(hash(id, at), 4)))"
    columns = (
        "pmod(hash(id, 1), 2) AS label",
        f"transform(sequence(1, 50), at -> {feature_expr}) AS features",
    )
    samples_df = materialize(spark.range(4000).selectExpr(*columns))
    shuffle_bytes = []
    for tree_count in (1, 3):
        bytes_before = get_shuffle_write_bytes(spark)
        assert all(
            len(tree) > 3
            for tree in train_boosted_trees(samples_df, BoostingParams(tree_count, 3))
        )
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
    assert (shuffle_bytes[1] - shuffle_bytes[0]) / 2 < 1.5 * 4000 * 50


def test_narrow_levels_produce_identical_splits_without_a_shuffle(spark, monkeypatch):
    feature_expr = "named_struct('feature_id', bigint(at), 'feature_value', double(pmod(hash(id, at), 4)))"
    columns = (
        "pmod(hash(id, 1), 2) AS label",
        f"transform(sequence(1, 1 + int(id % 9)), at -> {feature_expr}) AS features",
    )
    samples_df = materialize(spark.range(2000).selectExpr(*columns))
    shuffle_bytes = []
    for max_depth in (1, 4):
        bytes_before = get_shuffle_write_bytes(spark)
        trees = train_boosted_trees(
            samples_df, BoostingParams(2, max_depth), subtree_entries=0
        )
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
    assert (
        all(len(tree) > 3 for tree in trees)
        and shuffle_bytes[1] < 1.05 * shuffle_bytes[0]
    )
    monkeypatch.setattr("contentrec.models.boosting.MAX_COLLECTED_BINS", 0)
    distributed_trees = train_boosted_trees(
        samples_df, BoostingParams(2, 4), subtree_entries=0
    )
    assert [tree.tobytes() for tree in trees] == [
        tree.tobytes() for tree in distributed_trees
    ]


def test_feature_values_are_binned_without_shuffling_samples(spark, monkeypatch):
    special_cases = "WHEN 0 THEN NULL WHEN 1 THEN double('NaN') WHEN 2 THEN double('-0.0') WHEN 3 THEN double('-inf')"
    value_expr = f"CASE pmod(hash(at, id), 20) {special_cases} ELSE double(hash(id, at) % 40) END"
    feature_expr = f"named_struct('feature_id', IF(at = 1, 100 + id, at), 'feature_value', {value_expr})"
    features_expr = f"IF(id % 50 = 0, NULL, slice(transform(sequence(1, 3), at -> {feature_expr}), 1, int(id % 4))) AS features"
    samples_df = materialize(
        spark.range(0, 40_000, 1, 1).selectExpr(
            "int(hash(id, 2) % 40 > id % 7) AS label", features_expr
        )
    )
    trees, shuffle_bytes = [], []
    for _ in range(2):
        bytes_before = get_shuffle_write_bytes(spark)
        trees += train_boosted_trees(
            samples_df, BoostingParams(1, 3), subtree_entries=0
        )
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
        monkeypatch.setattr("contentrec.models.boosting.MAX_COLLECTED_BINS", 0)
    assert len(trees[0]) > 7 and trees[0].tobytes() == trees[1].tobytes()
    assert shuffle_bytes[0] < shuffle_bytes[1] / 2
