"""Tests for training data: negative downsampling, stable feature IDs, and LIBSVM output for the tree trainer."""

import math
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from contentrec.functions.times import DAY
from contentrec.operators import features
from contentrec.plans import training
from contentrec.queries import training as queries
from contentrec.queries import training_sql
from contentrec.queries.snapshot import LAST_DAY, Snapshot
from contentrec.sources import schemas
from contentrec.sources.samples import parse_samples
from tests.support import assert_matches_sql, rows


def sample_lines(spark, *lines: str):
    return spark.createDataFrame(
        [(i, date(2024, 1, 30), line) for i, line in enumerate(lines)],
        schemas.SAMPLE_LINES,
    )


def test_sampling_keeps_ten_percent_regardless_of_partitioning(spark):
    samples_df = spark.range(40_000).withColumn("label", F.lit(0))
    sampled_rows = rows(samples_df.filter(features.is_sampled(["id"])))
    assert abs(len(sampled_rows) - 4000) <= 1 + 1.5 * math.sqrt(40_000)
    assert (
        rows(samples_df.repartition(3).filter(features.is_sampled(["id"])))
        == sampled_rows
    )
    assert (
        len(
            set(rows(samples_df.filter(features.is_sampled(["id"], seed=1))))
            & set(sampled_rows)
        )
        < 600
    )


def test_downsampling_keeps_all_nonzero_labels(spark, folders):
    expected_sql = f"SELECT DISTINCT sample_id, dt, request_id, label FROM ({training_sql.SAMPLE_ENTRIES}) WHERE label <> '0'"
    sampled_df = queries.downsample_negatives(spark, folders["awkward"])
    assert_matches_sql(
        sampled_df.filter("label <> '0'"), expected_sql, folders["awkward"]
    )


def test_training_day_includes_all_features_and_clicks(spark, folders):
    training_df = queries.build_training_day(spark, folders["awkward"])
    assert_matches_sql(
        training_df.drop("kept"), training_sql.TRAINING_DAY_FEATURES, folders["awkward"]
    )
    assert training_df.filter("label = 1 AND NOT kept").isEmpty()


def test_backfill_matches_daily_runs_and_rerun_preserves_feature_ids(
    spark, folders, tmp_path
):
    inputs = Snapshot(spark, folders["awkward"]).paths(
        "feature_dumps", "session_logs", "config_lines"
    )
    backfill_path = str(tmp_path / "at-once")
    daily_path = str(tmp_path / "daily")
    version = training.build_training_days(
        spark, *inputs, backfill_path, LAST_DAY - DAY, LAST_DAY
    )
    for day in (LAST_DAY - DAY, LAST_DAY, LAST_DAY - DAY):
        training.build_training_days(spark, *inputs, daily_path, day)

    assert rows(training.read_dictionary(spark, daily_path)) == rows(
        training.read_dictionary(spark, backfill_path)
    )
    assert rows(training.read_training_days(spark, daily_path, "encoded")) == rows(
        version.read("encoded")
    )
    assert (
        spark.read.text(version.path("lines")).count()
        == version.read("samples").filter("kept").count()
    )


def test_day_without_samples_logs_warning_and_writes_no_rows(
    spark, folders, tmp_path, caplog
):
    inputs = Snapshot(spark, folders["awkward"]).paths(
        "feature_dumps", "session_logs", "config_lines"
    )
    assert (
        training.build_training_days(spark, *inputs, str(tmp_path), date(2020, 1, 1))
        .read("encoded")
        .isEmpty()
    )
    assert "2020-01-01 have only 0 feature names" in caplog.text


def test_feature_ids_stay_reserved_across_runs_and_output_is_valid_libsvm(
    spark, tmp_path
):
    (tmp_path / "config").mkdir()
    (tmp_path / "config/feature_dict").write_text("old\t2\nb\t7\nb\t3\n")
    sample_lines(spark, "r\t1\tb:1").write.parquet(str(tmp_path / "first"))
    sample_lines(spark, "r\t1\tx:y:2.50\ta:1\tb:0\ta:4", "r\t0").write.parquet(
        str(tmp_path / "second")
    )
    paths = (str(tmp_path / "config"), str(tmp_path / "training"))

    training.extend_dictionary(spark, str(tmp_path / "first"), *paths)
    libsvm_path = training.encode_sample_lines(
        spark, str(tmp_path / "second"), *paths
    ).path("lines/dt=2024-01-30")
    assert rows(training.read_dictionary(spark, paths[1])) == [
        ("a", 8),
        ("b", 3),
        ("old", 2),
        ("x:y", 9),
    ]
    assert rows(spark.read.text(libsvm_path)) == [("0",), ("1 3:0 8:4 9:2.50",)]
    assert (
        spark.read.load(libsvm_path, "libsvm", numFeatures=9)
        .filter("label = 1")
        .first()
        .features[8]
        == 2.5
    )


@pytest.mark.parametrize("names_in_plan", [0, 10])
def test_encode_raises_on_unknown_feature_unless_skip_unknown_is_set(
    spark, monkeypatch, names_in_plan
):
    monkeypatch.setattr(features, "MAX_NAMES_IN_PLAN", names_in_plan)
    samples_df = parse_samples(sample_lines(spark, "r\t1\ta:1\tstranger:2"))
    dictionary_df = spark.createDataFrame(
        [("a", 5)], "feature_name string, feature_id bigint"
    )
    assert rows(
        features.encode(samples_df, dictionary_df, skip_unknown=True),
        "features.feature_id",
    ) == [([5],)]
    with pytest.raises(SparkRuntimeException, match="stranger"):
        features.encode(samples_df, dictionary_df).collect()


def test_early_downsampling_with_dictionary_join_produces_same_training_rows(
    spark, folders, tmp_path, monkeypatch
):
    inputs = Snapshot(spark, folders["awkward"]).paths("sample_lines", "config_lines")
    full_df = training.encode_sample_lines(
        spark, *inputs, str(tmp_path / "whole")
    ).read("encoded")
    monkeypatch.setattr(features, "MAX_NAMES_IN_PLAN", 0)
    options = {"expected_days": [LAST_DAY], "only_training_rows": True}
    sampled_df = training.encode_sample_lines(
        spark, *inputs, str(tmp_path / "thinned"), **options
    ).read("encoded")
    assert (
        rows(sampled_df)
        == rows(full_df.filter(F.col("kept") & (F.col("dt") == LAST_DAY)))
        != []
    )
