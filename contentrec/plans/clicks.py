"""Jobs that evaluate, train and publish the click model from a training data directory."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contentrec.models.clicks import ClickModel
from contentrec.models.trees import BoostingParams
from contentrec.operators.auc import exact_auc
from contentrec.operators.checks import assert_checks_passed
from contentrec.operators.features import encode, is_positive, training_days
from contentrec.operators.impressions import with_identity_features
from contentrec.operators.skew import rank_within
from contentrec.plans.training import (
    build_training_days,
    publish_dictionary,
    read_dictionary,
    read_training_days,
    samples_from_logs,
)
from contentrec.session import run_concurrently
from contentrec.sources.scratch import materialize
from contentrec.sources.versions import (
    Version,
    publish_table,
    require_latest_version,
    publishing,
)

_DEFAULT_BOOSTING_PARAMS = BoostingParams()

_log = logging.getLogger(__name__)


def _read_downsampled(
    spark: SparkSession, training: str, days: Sequence[date]
) -> DataFrame:
    return (
        read_training_days(spark, training, "encoded", days)
        .filter("kept")
        .select("dt", "label", "features")
    )


def _assert_scores_match(
    fitted_model: ClickModel, loaded_model: ClickModel, samples: DataFrame
) -> None:
    scores = loaded_model.score(fitted_model.score(samples, "fitted"), "loaded").select(
        "fitted", "loaded"
    )
    assert_checks_passed(
        scores,
        F.col("fitted").eqNullSafe(F.col("loaded")),
        "the saved model scores differently",
    )


def _write_evaluation(
    version: Version, model: ClickModel, encoded_samples: DataFrame, day: date
) -> None:
    """Score the test day's samples and write the ``scores`` and ``auc`` tables."""
    scores = version.write("scores", model.score(encoded_samples).drop("features"))
    labeled_scores = scores.select(
        F.col("click_score").alias("score"), is_positive().alias("is_positive")
    )
    _log.info(
        "AUC on %s: %s",
        day,
        version.write("auc", exact_auc(labeled_scores)).first().auc,
    )


def _save_and_verify_model(
    version: Version, model: ClickModel, samples: DataFrame, dictionary: DataFrame
) -> ClickModel:
    """Save the model and feature dictionary, then reload the model and fail if its scores differ."""
    run_concurrently(
        version.spark,
        lambda: model.save(version.spark, version.path("model")),
        lambda: version.write("dictionary", dictionary),
    )
    loaded_model = ClickModel.load(version.spark, version.path("model"))
    _assert_scores_match(model, loaded_model, samples)
    return loaded_model


def _ranked_importance(model: ClickModel, dictionary: DataFrame) -> DataFrame:
    # A manually maintained dictionary may map several names to one ID, so split its importance evenly among them.
    importance_per_name = F.coalesce("importance", F.lit(0.0)) / F.count("*").over(
        Window.partitionBy("feature_id")
    )
    joined = dictionary.join(
        model.importances(dictionary.sparkSession), "feature_id", "left"
    )
    importances = joined.select(
        "feature_name", "feature_id", importance_per_name.alias("importance")
    )
    return rank_within(importances, [], [F.desc("importance"), "feature_name"]).drop(
        "list_size"
    )


def load_click_model(spark: SparkSession, location: str) -> ClickModel:
    """Load the latest model published at ``location``."""
    return ClickModel.load(spark, require_latest_version(spark, location).path("model"))


def measure_click_model(
    spark: SparkSession,
    training: str,
    output: str,
    day: date,
    tree_count: int = _DEFAULT_BOOSTING_PARAMS.tree_count,
    max_depth: int = _DEFAULT_BOOSTING_PARAMS.max_depth,
    step_size: float = _DEFAULT_BOOSTING_PARAMS.step_size,
    min_gain: float = _DEFAULT_BOOSTING_PARAMS.min_gain,
    min_cover: float = _DEFAULT_BOOSTING_PARAMS.min_cover,
) -> Version:
    """Train on the two days before ``day``, test on ``day``, and publish train and test ``auc`` per boosting round."""
    samples = _read_downsampled(spark, training, training_days(day)).withColumns(
        {
            "data_split": F.when(F.col("dt") == day, "test").otherwise("train"),
            "is_positive": is_positive(),
        }
    )
    params = BoostingParams(tree_count, max_depth, step_size, min_gain, min_cover)
    model = ClickModel.fit(samples.filter(F.col("dt") < day), params)
    keys = ["boost_round", "data_split"]
    metrics = exact_auc(model.staged_scores(samples, "data_split", "is_positive"), keys)
    expected_keys = spark.range(1, tree_count + 1).select(
        F.col("id").cast("int"), F.explode(F.lit(["train", "test"]))
    )
    sample_count = F.coalesce(F.col("positives") + F.col("negatives"), F.lit(0)).alias(
        "sample_count"
    )
    return publish_table(
        output,
        "auc",
        expected_keys.toDF(*keys)
        .join(metrics, keys, "left")
        .select(*keys, sample_count, "auc"),
    )


def train_click_model(
    spark: SparkSession,
    training: str,
    output: str,
    day: date,
    tree_count: int = _DEFAULT_BOOSTING_PARAMS.tree_count,
    max_depth: int = _DEFAULT_BOOSTING_PARAMS.max_depth,
    step_size: float = _DEFAULT_BOOSTING_PARAMS.step_size,
    min_gain: float = _DEFAULT_BOOSTING_PARAMS.min_gain,
    min_cover: float = _DEFAULT_BOOSTING_PARAMS.min_cover,
) -> Version:
    """Train the production model on the three days ending on ``day``.

    Publishes the ``model``, its ``dictionary`` and the ``importance`` of those days' features as one version,
    and only if the reloaded model produces the same scores as the fitted model.
    """
    days = training_days(day)
    dictionary = read_dictionary(spark, training)
    samples = _read_downsampled(spark, training, days)
    model = ClickModel.fit(
        samples, BoostingParams(tree_count, max_depth, step_size, min_gain, min_cover)
    )

    def write_importance() -> None:
        feature_names = read_training_days(spark, training, "counts", days).select(
            "feature_name"
        )
        version.write(
            "importance",
            _ranked_importance(
                model, dictionary.join(feature_names, "feature_name", "left_semi")
            ),
        )

    with publishing(spark, output) as version:
        run_concurrently(
            spark,
            lambda: _save_and_verify_model(version, model, samples, dictionary),
            write_importance,
        )
    return version


def logs_to_click_model(
    spark: SparkSession,
    dumps: str,
    sessions: str,
    config: str,
    training: str,
    output: str,
    day: date,
) -> Version:
    """Build samples from raw logs, train on the two days before ``day``, and evaluate on ``day``.

    Publishes ``model`` and ``dictionary``, the ``scores`` of all the day's impressions, and their ``auc``.
    """
    *train_days, _ = training_days(day)
    _, test_samples = run_concurrently(
        spark,
        lambda: build_training_days(
            spark, dumps, sessions, config, training, train_days[0], train_days[-1]
        ),
        lambda: materialize(samples_from_logs(spark, dumps, sessions, [day])),
    )
    train_samples = _read_downsampled(spark, training, train_days)
    dictionary = read_dictionary(spark, training)
    with publishing(spark, output) as version:
        model = _save_and_verify_model(
            version, ClickModel.fit(train_samples), train_samples, dictionary
        )
        _write_evaluation(
            version, model, encode(test_samples, dictionary, skip_unknown=True), day
        )
    return version


def _encode_by_name_hash(samples: DataFrame) -> DataFrame:
    """Encode features by name hash, which avoids a join and distinguishes names that share a manually assigned ID."""

    def hash_feature(feature: Column) -> Column:
        feature_id = F.xxhash64(feature["feature_name"]).alias("feature_id")
        return F.struct(feature_id, feature["feature_value"].alias("feature_value"))

    return samples.withColumn("features", F.transform("features", hash_feature))


def train_sparse_click_trees(
    spark: SparkSession,
    dumps: str,
    sessions: str,
    config: str,
    training: str,
    output: str,
    days: Sequence[date],
    test_day: date,
    tree_count: int = _DEFAULT_BOOSTING_PARAMS.tree_count,
    max_depth: int = _DEFAULT_BOOSTING_PARAMS.max_depth,
    step_size: float = _DEFAULT_BOOSTING_PARAMS.step_size,
    min_gain: float = _DEFAULT_BOOSTING_PARAMS.min_gain,
    min_cover: float = _DEFAULT_BOOSTING_PARAMS.min_cover,
) -> Version:
    """Train boosted trees on all impressions from ``days``, with a feature per user, video and user-video pair.

    Publishes the ``trees`` (one row per node, with feature names), the extended ``dictionary``, and the test day's
    ``scores`` and ``auc``, but only if the reloaded trees produce the same scores as the fitted model.
    """
    samples = materialize(
        with_identity_features(
            samples_from_logs(spark, dumps, sessions, [*days, test_day])
        )
    )
    train_samples = samples.filter(F.col("dt").isin(*days))
    encoded_samples = _encode_by_name_hash(samples)
    feature_names = train_samples.select(
        F.explode("features.feature_name").alias("feature_name")
    ).distinct()
    params = BoostingParams(tree_count, max_depth, step_size, min_gain, min_cover)
    model, _ = run_concurrently(
        spark,
        lambda: ClickModel.fit(_encode_by_name_hash(train_samples), params),
        lambda: publish_dictionary(
            materialize(feature_names), config, f"{training}/dictionary"
        ),
    )
    with publishing(spark, output) as version:
        dictionary = version.write("dictionary", read_dictionary(spark, training))
        name_hash = F.xxhash64("feature_name")
        tree_nodes = model.dump(spark).withColumnRenamed("feature_id", "key")
        split_features = dictionary.withColumn("key", name_hash).join(
            F.broadcast(tree_nodes), "key", "left_semi"
        )
        saved_nodes = version.write(
            "trees", tree_nodes.join(split_features, "key", "left").drop("key")
        )
        loaded_model = ClickModel.from_dump(
            saved_nodes.withColumn("feature_id", name_hash)
        )
        _assert_scores_match(model, loaded_model, encoded_samples)
        _write_evaluation(
            version,
            loaded_model,
            encoded_samples.filter(F.col("dt") == test_day),
            test_day,
        )
    return version
