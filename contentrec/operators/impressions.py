"""Join server-side scoring dumps with user impressions and clicks to build training samples."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentrec.functions.fields import is_finite
from contentrec.functions.lists import last_per_key, empty_if_null
from contentrec.functions.times import DAY, hour_of_day
from contentrec.operators.skew import join_salted

# A video may be shown up to this many days after it was scored.
LOOKBACK_DAYS = 2

# request_id comes first because it is the most selective key, which makes sorting by these keys cheap.
IMPRESSION_KEYS = ("request_id", "user_id", "item_id")
DENSE_FEATURES = ("norm_score", "age_hours", "hour_of_day")


def session_events(sessions: DataFrame) -> DataFrame:
    """Return the impression keys, ``dt`` and binary click ``label`` of each session row."""
    return sessions.select(
        *IMPRESSION_KEYS,
        "dt",
        F.col("clicked").eqNullSafe(True).cast("int").alias("label"),
    )


def dump_record(carry: Sequence[str] = ()) -> Column:
    """Build the ``dump`` struct from the dump columns that a sample retains."""
    return F.struct("ts", "dump_id", "score", *carry).alias("dump")


def latest_dump() -> Column:
    """Aggregate to the latest ``dump`` by timestamp, breaking ties by the highest id."""
    return F.max_by(
        "dump", F.when(F.isnotnull("dump"), F.struct("dump.ts", "dump.dump_id"))
    ).alias("dump")


def label_impressions(
    dumps: DataFrame,
    sessions: DataFrame,
    days: Sequence[date] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return labelled samples for ``days`` (all days by default), with ``dt``, the impression keys, ``label``,
    and the latest matching dump's ``ts``, ``dump_id``, ``score`` and ``carry`` columns.

    Sessions are deduplicated to one row per day and impression, and each dump is shuffled once for the join.
    Nothing is keyed by user alone, which would cause skew because all signed-out visitors share one user id.
    """
    if days is not None:
        dumps = dumps.filter(
            F.col("dt").between(min(days) - LOOKBACK_DAYS * DAY, max(days))
        )
        sessions = sessions.filter(F.col("dt").isin(*days))
    impressions = (
        session_events(sessions)
        .groupBy(*IMPRESSION_KEYS, "dt")
        .agg(F.max("label").alias("label"))
    )
    scored = dumps.select(
        *IMPRESSION_KEYS, F.col("dt").alias("dump_day"), dump_record(carry)
    )
    matched = scored.join(impressions, list(IMPRESSION_KEYS)).filter(
        F.datediff("dt", "dump_day").between(0, LOOKBACK_DAYS)
    )
    return (
        matched.groupBy(*IMPRESSION_KEYS, "dt", "label")
        .agg(latest_dump())
        .select("*", "dump.*")
        .drop("dump")
    )


def with_dense_features(samples: DataFrame) -> DataFrame:
    """Add ``norm_score`` (min-max scaled per request), the video's ``age_hours`` and ``hour_of_day``.

    ``samples`` is scanned twice, so it should be materialized.
    """
    request_keys = ["request_id", "user_id", "dt"]
    # Halving is exact, and prevents overflow when subtracting two extreme scores.
    score = F.when(is_finite("score"), F.col("score") / 2)
    low = F.col("low")
    high = F.col("high")
    score_ranges = samples.groupBy(*request_keys).agg(
        F.min(score).alias("low"),
        F.max(score).alias("high"),
        F.count("*").alias("items"),
    )
    age_hours = (F.unix_micros("ts") - F.unix_micros("item_ts")) / 3_600_000_000
    return (
        join_salted(
            samples, score_ranges, request_keys, size="items", salt_by="item_id"
        )
        .withColumn(
            "norm_score", (score - low) / F.when(high > low, high - low).otherwise(1.0)
        )
        .withColumn("age_hours", F.when(age_hours < 0, 0.0).otherwise(age_hours))
        .withColumn("hour_of_day", hour_of_day("ts"))
        .drop("low", "high", "items")
    )


def with_model_features(
    samples: DataFrame, dense_cols: Sequence[str] = DENSE_FEATURES
) -> DataFrame:
    """Append ``dense_cols`` to ``features``, drop unnamed or non-finite entries, and keep the last per name."""
    dense_features = (
        F.struct(
            F.lit(name).alias("feature_name"),
            F.col(name).cast("double").alias("feature_value"),
        )
        for name in dense_cols
    )
    valid_features = F.filter(
        F.concat(empty_if_null("features"), F.array(*dense_features)),
        lambda feature: feature["feature_name"].isNotNull()
        & is_finite(feature["feature_value"]),
    )
    return samples.withColumn("features", last_per_key(valid_features, "feature_name"))


def with_identity_features(samples: DataFrame) -> DataFrame:
    """Add the features ``user:ID``, ``item:ID`` and ``pair:USER:ITEM``, each with the value 1."""
    id_cols_by_prefix = {
        "user": ["user_id"],
        "item": ["item_id"],
        "pair": ["user_id", "item_id"],
    }
    id_features = (
        F.struct(
            F.concat_ws(":", F.lit(prefix), *id_cols).alias("feature_name"),
            F.lit(1.0).alias("feature_value"),
        )
        for prefix, id_cols in id_cols_by_prefix.items()
    )
    return samples.withColumn(
        "features",
        last_per_key(F.concat("features", F.array(*id_features)), "feature_name"),
    )
