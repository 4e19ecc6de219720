"""Jobs that prepare the click model's training data, from server logs or from sample lines.

Both sources produce the same directory layout: ``dictionary`` holds the feature dictionary, and ``days``
holds the ``encoded`` samples, their LIBSVM ``lines`` and the feature ``counts``, partitioned by day.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentrec.functions.times import date_range
from contentrec.operators import features, impressions
from contentrec.operators.features import (
    NEGATIVE_RATE,
    SAMPLING_SEED,
    FeatureDictionary,
)
from contentrec.operators.impressions import DENSE_FEATURES
from contentrec.session import run_concurrently
from contentrec.sources import schemas
from contentrec.sources.config import read_config
from contentrec.sources.samples import read_samples
from contentrec.sources.scratch import materialize
from contentrec.sources.tables import read_input
from contentrec.sources.versions import (
    Version,
    get_latest_version,
    require_latest_version,
    publishing,
    read_daily_partitions,
)

MIN_FEATURE_NAMES = 10

_log = logging.getLogger(__name__)


def read_dictionary(spark: SparkSession, training: str) -> DataFrame:
    """Read the latest ``(feature_name, feature_id)`` mapping from a training directory."""
    return (
        require_latest_version(spark, f"{training}/dictionary")
        .read("dictionary")
        .select("feature_name", "feature_id")
    )


def read_training_days(
    spark: SparkSession, training: str, name: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read the given daily partitions of a training table, or all partitions by default."""
    return read_daily_partitions(spark, f"{training}/days", name, days)


def publish_dictionary(
    feature_names: DataFrame,
    config: str,
    output: str,
    order_by: Sequence[str] = ("feature_name",),
) -> Version:
    """Extend and publish the latest feature dictionary, using the manually maintained one on the first run."""
    spark = feature_names.sparkSession
    if latest_version := get_latest_version(spark, output):
        entries = latest_version.read("dictionary").select("feature_name", "feature_id")
        base_dictionary = FeatureDictionary(entries, latest_version.notes["highest_id"])
    else:
        base_dictionary = FeatureDictionary.from_config(read_config(spark, config))
    with publishing(spark, output) as version:
        dictionary = version.write(
            "dictionary", base_dictionary.extended(feature_names, order_by)
        )
        run_entries = dictionary.filter("in_run")
        added_count, *_ = run_concurrently(
            spark,
            dictionary.filter("is_new").count,
            lambda: version.write(
                "run_dictionary", run_entries.select("feature_name", "feature_id")
            ),
            lambda: version.write_lines(
                "run_names", run_entries.select("feature_name")
            ),
        )
        version.notes["highest_id"] = base_dictionary.highest_id + added_count
    return version


def _read_logs(
    spark: SparkSession, dumps: str, sessions: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, dumps, schemas.FEATURE_DUMPS), read_input(
        spark, sessions, schemas.SESSION_LOGS
    )


def samples_from_logs(
    spark: SparkSession,
    dumps: str,
    sessions: str,
    days: Sequence[date],
    dense_features: Sequence[str] = DENSE_FEATURES,
) -> DataFrame:
    """Return labelled impressions for ``days``, with ``dense_features`` appended to the logged ``features``."""
    labelled = impressions.label_impressions(
        *_read_logs(spark, dumps, sessions), days, carry=["item_ts", "features"]
    )
    samples = impressions.with_model_features(
        impressions.with_dense_features(materialize(labelled)), dense_features
    )
    return samples.select(*impressions.IMPRESSION_KEYS, "dt", "label", "features")


def _publish_by_day(output: str, name: str, rows: DataFrame) -> Version:
    with publishing(rows.sparkSession, output) as version:
        version.write(name, rows, partition_by=["dt"])
        version.claim_days(version.days_written(name))
    return version


def _warn_if_few_features(counts: DataFrame, days: Sequence[date]) -> None:
    features_per_day = dict(counts.groupBy("dt").count().collect())
    for day in days:
        if features_per_day.get(day, 0) < MIN_FEATURE_NAMES:
            _log.warning(
                "the samples of %s have only %d feature names",
                day,
                features_per_day.get(day, 0),
            )


def label_logs(spark: SparkSession, dumps: str, sessions: str, output: str) -> Version:
    """Join feature dumps with impressions and clicks, and publish labelled ``samples`` partitioned by day."""
    return _publish_by_day(
        output,
        "samples",
        impressions.label_impressions(*_read_logs(spark, dumps, sessions)),
    )


def build_training_days(
    spark: SparkSession,
    dumps: str,
    sessions: str,
    config: str,
    training: str,
    day: date,
    last_day: date | None = None,
    negative_rate: float = NEGATIVE_RATE,
    seed: int = SAMPLING_SEED,
    dense_features: Sequence[str] = DENSE_FEATURES,
) -> Version:
    """Build training data from the server logs for one day or an inclusive date range.

    Writes the encoded samples after negative downsampling, plus all labelled ``samples`` and their feature
    ``coverage``. New feature IDs are assigned in order of first-seen date, so a range backfill matches
    daily runs. A rerun overwrites only its own partitions and never changes existing IDs.
    """
    days = date_range(day, last_day or day)
    is_sampled = features.is_sampled(
        ["dt", *impressions.IMPRESSION_KEYS], negative_rate, seed
    )
    labelled = samples_from_logs(
        spark, dumps, sessions, days, dense_features
    ).withColumn("kept", is_sampled)

    def write_encoded() -> None:
        feature_names = coverage.groupBy("feature_name").agg(
            F.min("dt").alias("first_day")
        )
        dictionary = publish_dictionary(
            feature_names,
            config,
            f"{training}/dictionary",
            ["first_day", "feature_name"],
        )
        encoded = features.encode(samples.filter("kept"), dictionary.read("dictionary"))
        encoded = version.write("encoded", encoded, partition_by=["dt"])
        version.write_lines(
            "lines",
            encoded.select("dt", features.to_libsvm_line()),
            partition_by=["dt"],
        )

    def write_counts() -> None:
        occurrences = (F.col("positive_count") + F.col("other_count")).alias(
            "occurrences"
        )
        counts = version.write(
            "counts",
            coverage.select("dt", "feature_name", occurrences),
            partition_by=["dt"],
        )
        _warn_if_few_features(counts, days)

    with publishing(spark, f"{training}/days") as version:
        version.claim_days(days)
        samples = version.write("samples", labelled, partition_by=["dt"])
        coverage = version.write(
            "coverage", features.daily_coverage(samples), partition_by=["dt"]
        )
        run_concurrently(spark, write_encoded, write_counts)
    return version


def count_features(spark: SparkSession, samples: str, output: str) -> Version:
    """Publish the ``counts`` of each feature name in the sample lines, partitioned by day."""
    return _publish_by_day(
        output, "counts", features.feature_counts(read_samples(spark, samples))
    )


def extend_dictionary(
    spark: SparkSession, samples: str, config: str, training: str
) -> Version:
    """Assign the next available IDs to new feature names in the sample lines. Existing IDs never change.

    Publishes the full ``dictionary``, this run's subset ``run_dictionary``, and its ``run_names`` as text.
    """
    feature_names = read_samples(spark, samples).select(
        F.explode("features.feature_name").alias("feature_name")
    )
    return publish_dictionary(
        materialize(feature_names.distinct()), config, f"{training}/dictionary"
    )


def encode_sample_lines(
    spark: SparkSession,
    samples: str,
    config: str,
    training: str,
    negative_rate: float = NEGATIVE_RATE,
    seed: int = SAMPLING_SEED,
    expected_days: Sequence[date] = (),
    only_training_rows: bool = False,
) -> Version:
    """Encode all valid sample lines with the extended dictionary; ``kept`` flags rows retained by downsampling.

    Overwrites the partitions for days in the input, and for ``expected_days`` even if they have no rows.
    With ``only_training_rows``, features are still counted over all lines, but only the retained rows are
    encoded and written, restricted to ``expected_days`` if given.
    """
    is_sampled = features.is_sampled(["sample_id"], negative_rate, seed)
    is_training_row = (
        is_sampled & F.col("dt").isin(*expected_days) if expected_days else is_sampled
    )
    parsed = read_samples(spark, samples)
    selected = (
        read_samples(spark, samples, only=is_training_row)
        if only_training_rows
        else parsed
    )
    with publishing(spark, f"{training}/days") as version:
        counts = version.write(
            "counts", features.feature_counts(parsed), partition_by=["dt"]
        )
        dictionary = publish_dictionary(
            counts.select("feature_name").distinct(), config, f"{training}/dictionary"
        )
        encoded = features.encode(
            selected.drop("request_id"), dictionary.read("dictionary")
        ).withColumn("kept", is_sampled)
        encoded = version.write("encoded", encoded, partition_by=["dt"])
        version.write_lines(
            "lines",
            encoded.select("dt", features.to_libsvm_line("value_text")),
            partition_by=["dt"],
        )
        version.claim_days({*version.days_written("encoded"), *expected_days})
    return version


def split_samples(spark: SparkSession, samples: str, output: str, day: date) -> Version:
    """Publish the last three days of samples as train/test ``sets`` for evaluation and production."""
    with publishing(spark, output) as version:
        splits = features.rolling_split(read_samples(spark, samples), day)
        version.write("sets", splits, partition_by=["run_mode", "data_split"])
    return version
