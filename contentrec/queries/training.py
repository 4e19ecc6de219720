"""Queries that prepare training data and train, evaluate and explain the click model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentrec.functions.fields import is_finite
from contentrec.functions.times import DAY
from contentrec.operators import features, impressions
from contentrec.operators.auc import exact_auc
from contentrec.plans import clicks, training
from contentrec.queries.snapshot import LAST_DAY, Snapshot
from contentrec.sources import samples, schemas
from contentrec.sources.scratch import materialize
from contentrec.sources.tables import broadcast_if_small

BACKFILL_START = LAST_DAY - 4 * DAY

LABELLED_COLUMNS = (
    "dt",
    "user_id",
    "request_id",
    "item_id",
    "dump_id",
    "score",
    "label",
)

_LOG_TABLES = ("feature_dumps", "session_logs")


def _labelled_impressions(
    spark: SparkSession, sf_dir: str, *passthrough_columns: str
) -> DataFrame:
    snapshot = Snapshot(spark, sf_dir)
    log_dfs = snapshot.read("feature_dumps", schemas.FEATURE_DUMPS), snapshot.read(
        "session_logs", schemas.SESSION_LOGS
    )
    return impressions.label_impressions(*log_dfs, carry=passthrough_columns)


def _valid_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    return samples.read_samples(spark, Snapshot(spark, sf_dir).path("sample_lines"))


def _encoded_location(snapshot: Snapshot, only_training_rows: bool = False) -> str:
    input_paths = snapshot.paths("sample_lines", "config_lines")
    training_path = snapshot.output("training")
    options = {
        "expected_days": features.training_days(LAST_DAY),
        "only_training_rows": only_training_rows,
    }
    training.encode_sample_lines(snapshot.spark, *input_paths, training_path, **options)
    return training_path


def label_impressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily video impressions with their click label and latest feature dump from the past three days."""
    snapshot = Snapshot(spark, sf_dir)
    output = training.label_logs(
        spark, *snapshot.paths(*_LOG_TABLES), snapshot.output("labelled")
    )
    return output.read("samples").select(*LABELLED_COLUMNS)


def dense_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each labelled impression's per-request normalised score, video age and hour of day."""
    features_df = impressions.with_dense_features(
        materialize(_labelled_impressions(spark, sf_dir, "item_ts"))
    )
    return features_df.select(
        "dt", "user_id", "request_id", "item_id", *impressions.DENSE_FEATURES
    )


def evaluate_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact daily AUC of the serving score against the click labels."""
    scored_df = _labelled_impressions(spark, sf_dir).filter(is_finite("score"))
    return exact_auc(
        scored_df.withColumn("is_positive", features.is_positive()), ["dt"]
    )


def build_training_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per sample and feature for the last day, with the feature id and downsampling flag."""
    snapshot = Snapshot(spark, sf_dir)
    training_path = snapshot.output("training")
    output = training.build_training_days(
        spark, *snapshot.paths(*_LOG_TABLES, "config_lines"), training_path, LAST_DAY
    )
    exploded_df = output.read("samples").select("*", F.inline("features"))
    return exploded_df.join(
        broadcast_if_small(training.read_dictionary(spark, training_path)),
        "feature_name",
    ).select(
        "user_id",
        "request_id",
        "item_id",
        "feature_name",
        "label",
        "feature_id",
        "feature_value",
        "kept",
    )


def backfill_training_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the last five days with a shared dictionary and return each feature's id and daily coverage."""
    snapshot = Snapshot(spark, sf_dir)
    training_path = snapshot.output("training")
    output = training.build_training_days(
        spark,
        *snapshot.paths(*_LOG_TABLES, "config_lines"),
        training_path,
        BACKFILL_START,
        LAST_DAY,
    )
    coverage_df = output.read("coverage")
    joined_df = coverage_df.join(
        training.read_dictionary(spark, training_path), "feature_name"
    )
    return joined_df.select(
        "dt",
        "feature_name",
        "feature_id",
        *coverage_df.drop("dt", "feature_name").columns,
    )


def parse_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse sample lines into one row per feature. Rejected lines and lines with no features yield one row each."""
    parsed_df = samples.parse_samples(
        samples.read_sample_lines(spark, Snapshot(spark, sf_dir).path("sample_lines"))
    )
    return parsed_df.select("*", F.posexplode_outer("features")).select(
        "sample_id",
        F.zeroifnull(F.col("pos") + 1).alias("feature_pos"),
        *(
            "reject_reason",
            "request_id",
            "label",
            "col.feature_name",
            "col.feature_value",
        ),
    )


def feature_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily occurrences of each feature name in the valid sample lines."""
    snapshot = Snapshot(spark, sf_dir)
    return training.count_features(
        spark, snapshot.path("sample_lines"), snapshot.output("counts")
    ).read("counts")


def feature_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each feature's occurrences and positive values, separately for clicked and other samples."""
    return features.feature_coverage(_valid_samples(spark, sf_dir))


def extend_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign ids to new feature names in the sample lines and return the extended dictionary."""
    snapshot = Snapshot(spark, sf_dir)
    output = training.extend_dictionary(
        spark,
        *snapshot.paths("sample_lines", "config_lines"),
        snapshot.output("training"),
    )
    return output.read("dictionary")


def downsample_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the valid samples with negatives downsampled to 10%."""
    return (
        _valid_samples(spark, sf_dir)
        .filter(features.is_sampled(["sample_id"]))
        .drop("features")
    )


def encode_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each valid sample as a LIBSVM line for training tree models."""
    encoded_df = training.read_training_days(
        spark, _encoded_location(Snapshot(spark, sf_dir)), "encoded"
    )
    return encoded_df.select(
        "sample_id", "dt", features.to_libsvm_line("value_text").alias("encoded_line")
    )


def rolling_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the train/test split of the last three days' samples for both run modes."""
    snapshot = Snapshot(spark, sf_dir)
    splits_df = training.split_samples(
        spark, snapshot.path("sample_lines"), snapshot.output("sets"), LAST_DAY
    ).read("sets")
    return splits_df.select("run_mode", "sample_id", "dt", "data_split", "label")


def measure_click_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the AUC by boosting round on the two training days and the held-out last day."""
    snapshot = Snapshot(spark, sf_dir)
    training_path = _encoded_location(snapshot, only_training_rows=True)
    return clicks.measure_click_model(
        spark, training_path, snapshot.output("measured"), LAST_DAY
    ).read("auc")


def train_click_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and publish a model on the last three days, then score every valid sample with it."""
    snapshot = Snapshot(spark, sf_dir)
    training_path = _encoded_location(snapshot)
    model_path = snapshot.output("click-model")
    clicks.train_click_model(spark, training_path, model_path, LAST_DAY)
    scored_df = clicks.load_click_model(spark, model_path).score(
        training.read_training_days(spark, training_path, "encoded")
    )
    in_training_days = (
        F.col("dt").isin(features.training_days(LAST_DAY)).alias("in_training_days")
    )
    return scored_df.select(
        "sample_id",
        features.is_positive().alias("is_positive"),
        in_training_days,
        "click_score",
    )


def feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return feature names ranked by their share of the production model's total split gain."""
    snapshot = Snapshot(spark, sf_dir)
    training_path = _encoded_location(snapshot, only_training_rows=True)
    return clicks.train_click_model(
        spark, training_path, snapshot.output("click-model"), LAST_DAY
    ).read("importance")


def logs_to_click_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the last day's impressions with a model trained on the previous two days' logs."""
    snapshot = Snapshot(spark, sf_dir)
    paths = [
        *snapshot.paths(*_LOG_TABLES, "config_lines"),
        snapshot.output("training"),
        snapshot.output("click-model"),
    ]
    scores_df = clicks.logs_to_click_model(spark, *paths, LAST_DAY).read("scores")
    return scores_df.select("user_id", "request_id", "item_id", "label", "click_score")


def sparse_click_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all nodes of 30 trees trained on the two days before the last, including user and video id features."""
    snapshot = Snapshot(spark, sf_dir)
    paths = [
        *snapshot.paths(*_LOG_TABLES, "config_lines"),
        snapshot.output("training"),
        snapshot.output("click-trees"),
    ]
    *train_days, test_day = features.training_days(LAST_DAY)
    nodes_df = clicks.train_sparse_click_trees(
        spark, *paths, train_days, test_day
    ).read("trees")
    split_columns = ("feature_name", "threshold", "missing_left", "gain")
    return nodes_df.select(
        "boost_round",
        F.col("node_id").cast("int"),
        *split_columns,
        "cover",
        "leaf_value",
    )
