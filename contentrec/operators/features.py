"""Feature statistics, the feature dictionary, and downsampling and encoding of training samples.

A sample has a string or numeric ``label`` and a ``features`` array of structs with ``feature_name`` and
``feature_value``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentrec.functions.lists import (
    array_literal,
    last_per_key,
    empty_if_null,
    binary_search,
)
from contentrec.functions.times import DAY, date_range
from contentrec.operators.skew import join_lookup, rank_within
from contentrec.sources.config import parse_dictionary_lines

NEGATIVE_RATE = 0.1
SAMPLING_SEED = 0
TRAINING_DAYS = 3
MAX_NAMES_IN_PLAN = 20_000

_DRAWS = 2**53
_COVERAGE = ("positive_count", "other_count", "positive_set", "other_set")


def is_positive() -> Column:
    """Return whether the sample is a click."""
    return F.col("label").cast("string") == "1"


def is_sampled(
    key: Sequence[str], rate: float = NEGATIVE_RATE, seed: int = SAMPLING_SEED
) -> Column:
    """Build a negative downsampling filter that keeps label 0 with probability ``rate`` and all other labels.

    Sampling hashes the seed and key, so it is deterministic across reruns, task retries and file layouts.
    """
    return (F.col("label").cast("string") != "0") | (
        F.pmod(F.xxhash64(F.lit(seed), *key), _DRAWS) < rate * _DRAWS
    )


def feature_counts(samples: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each feature name per day."""
    names = samples.select(
        "dt", F.explode("features.feature_name").alias("feature_name")
    )
    return names.groupBy("dt", "feature_name").agg(F.count("*").alias("occurrences"))


def _coverage_counts() -> list[Column]:
    is_set = F.col("feature_value") > 0
    conditions = (
        is_positive(),
        ~is_positive(),
        is_positive() & is_set,
        ~is_positive() & is_set,
    )
    return [
        F.count_if(condition).alias(name)
        for name, condition in zip(_COVERAGE, conditions)
    ]


def daily_coverage(samples: DataFrame) -> DataFrame:
    """Count how often each feature is present and how often it exceeds 0, per day, for clicks and non-clicks."""
    entries = samples.select("dt", "label", F.inline("features"))
    return entries.groupBy("dt", "feature_name").agg(*_coverage_counts())


def feature_coverage(samples: DataFrame) -> DataFrame:
    """Compute coverage over all days, plus an ``is_total`` row with the sample count in every count column."""
    # Prepend a null entry to each array to count samples in the same scan. The extra row with a null label
    # does not affect the counts, but guarantees a total row for empty input.
    entries = samples.select("label", F.inline(F.array_prepend("features", None)))
    entries = entries.unionByName(
        samples.sparkSession.range(1).select(), allowMissingColumns=True
    )
    counts = entries.groupBy("feature_name").agg(*_coverage_counts())
    is_total = F.isnull("feature_name")
    sample_count = F.col("positive_count") + F.col("other_count")
    return counts.select(
        is_total.alias("is_total"),
        F.coalesce("feature_name", F.lit("total")).alias("feature_name"),
        *(
            F.when(is_total, sample_count).otherwise(F.col(name)).alias(name)
            for name in _COVERAGE
        ),
    )


@dataclass(frozen=True)
class FeatureDictionary:
    """A ``(feature_name, feature_id)`` mapping and the highest id ever assigned."""

    entries: DataFrame
    highest_id: int

    @classmethod
    def from_config(cls, config: DataFrame) -> "FeatureDictionary":
        """Load the manually maintained file. Duplicate names use their last line; earlier ids stay reserved."""
        lines = parse_dictionary_lines(config)
        entries = lines.groupBy("feature_name").agg(
            F.max_by("feature_id", "line_no").alias("feature_id")
        )
        return cls(entries, max(lines.agg(F.max("feature_id")).first()[0] or 0, 0))

    def extended(
        self, names: DataFrame, order_cols: Sequence[str] = ("feature_name",)
    ) -> DataFrame:
        """Assign the next free ids to unseen names and return all entries with ``is_new`` and ``in_run`` flags.

        ``names`` must have one row per name and is read more than once.
        """
        unseen = rank_within(
            names.join(self.entries, "feature_name", "left_anti"), [], order_cols
        )
        new_entries = unseen.select(
            "feature_name",
            (F.col("list_rank") + self.highest_id).alias("feature_id"),
            F.lit(True).alias("is_new"),
            F.lit(True).alias("in_run"),
        )
        existing = self.entries.join(
            names.select("feature_name", F.lit(True).alias("seen")),
            "feature_name",
            "left",
        )
        return new_entries.union(
            existing.select(
                "feature_name", "feature_id", F.lit(False), F.isnotnull("seen")
            )
        )


def _ids_by_lookup(samples: DataFrame, entries: list[tuple[str, int]]) -> DataFrame:
    names = [name for name, _ in entries]
    ids = array_literal([feature_id for _, feature_id in entries], "bigint")
    feature_ids = F.transform(
        "features.feature_name",
        lambda name: F.get(ids, binary_search(names, "string", name)),
    )
    return samples.withColumn("ids", feature_ids)


def _ids_by_join(samples: DataFrame, dictionary: DataFrame) -> DataFrame:
    key_cols = samples.drop("features").columns
    entries = samples.select(
        *key_cols, F.posexplode_outer("features").alias("at", "entry")
    )
    entries = entries.withColumn("feature_name", F.col("entry.feature_name"))
    indexed_entry = F.when(F.isnotnull("at"), F.struct("at", "entry", "feature_id"))
    grouped = join_lookup(
        entries, dictionary, ["feature_name"], "left", salt_by=key_cols
    ).groupBy(*key_cols)
    collected = grouped.agg(F.sort_array(F.collect_list(indexed_entry)).alias("found"))
    return collected.select(
        *key_cols,
        F.col("found.entry").alias("features"),
        F.col("found.feature_id").alias("ids"),
    )


def encode(
    samples: DataFrame, dictionary: DataFrame, *, skip_unknown: bool = False
) -> DataFrame:
    """Replace each feature name with its ``feature_id``, sorting by id and keeping the last value of duplicates.

    A dictionary of up to ``MAX_NAMES_IN_PLAN`` names is inlined in the query plan to avoid a shuffle. A larger
    one is joined, which requires the columns other than ``features`` to uniquely identify a sample. A name
    missing from the dictionary fails the job unless ``skip_unknown`` is set.
    """
    value_fields = [
        name
        for name in samples.schema["features"].dataType.elementType.names
        if name != "feature_name"
    ]
    dictionary = dictionary.select("feature_name", "feature_id")
    entries = sorted(dictionary.take(MAX_NAMES_IN_PLAN + 1))
    fits_in_plan = len(entries) <= MAX_NAMES_IN_PLAN
    with_ids = (
        _ids_by_lookup(samples, entries)
        if fits_in_plan
        else _ids_by_join(samples, dictionary)
    )

    def encode_feature(feature: Column, feature_id: Column) -> Column:
        fields = (feature[name].alias(name) for name in value_fields)
        entry = F.when(
            feature_id.isNotNull(), F.struct(feature_id.alias("feature_id"), *fields)
        )
        error = F.raise_error(
            F.concat(F.lit("feature not in the dictionary: "), feature["feature_name"])
        )
        return (
            entry
            if skip_unknown
            else entry.when(feature["feature_name"].isNotNull(), error)
        )

    features = last_per_key(
        F.array_compact(empty_if_null(F.zip_with("features", "ids", encode_feature))),
        "feature_id",
    )
    return with_ids.select(
        *samples.drop("features").columns, features.alias("features")
    )


def to_libsvm_line(value: str = "feature_value") -> Column:
    """Format an encoded sample as a LIBSVM line (``label id:value ...``) for training tree models."""
    pairs = F.transform(
        "features",
        lambda feature: F.concat_ws(":", feature["feature_id"], feature[value]),
    )
    return F.concat_ws(" ", F.col("label").cast("string"), pairs)


def training_days(last_day: date) -> list[date]:
    """Return the dates in the training window ending on ``last_day``."""
    return date_range(last_day - (TRAINING_DAYS - 1) * DAY, last_day)


def rolling_split(samples: DataFrame, day: date) -> DataFrame:
    """Return the samples in the training window ending on ``day``, once per ``run_mode``, with their ``data_split``.

    Mode ``measure`` holds out the last day as ``test``; ``production`` trains on the full window.
    """
    window_samples = samples.filter(F.col("dt").isin(training_days(day)))
    with_mode = window_samples.withColumn(
        "run_mode", F.explode(F.lit(["measure", "production"]))
    )
    is_held_out = (F.col("run_mode") == "measure") & (F.col("dt") == day)
    return with_mode.withColumn(
        "data_split", F.when(is_held_out, "test").otherwise("train")
    )
