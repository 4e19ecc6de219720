"""Data quality checks and reports for the feeds, the store and the training data."""

import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from contentrec.functions.lists import expand_struct
from contentrec.functions.times import timestamp_literal, utc_day
from contentrec.functions.urls import host_as_written

VOLUME_THRESHOLDS = {"lines": 100, "bytes": 10_000, "feature_names": 10}


class CheckFailed(Exception):
    """Raised when a strict data quality check fails."""


def assert_checks_passed(results: DataFrame, passed: Column, check_name: str) -> None:
    """Raise :class:`CheckFailed` with the first few failing rows if any check failed."""
    failures = results.filter(~passed).take(10)
    if failures:
        raise CheckFailed(
            f"{check_name}: " + "; ".join(str(row.asDict()) for row in failures)
        )


def crawler_traffic(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Union crawl requests and delivered records as ``(at, host, is_request)``. Supports streaming input."""

    def to_events(df: DataFrame, time_col: str, is_request: bool) -> DataFrame:
        return df.select(
            F.col(time_col).alias("at"),
            host_as_written("url").alias("host"),
            F.lit(is_request).alias("is_request"),
        )

    return to_events(requests, "submitted_at", True).unionByName(
        to_events(records, "arrived_at", False)
    )


def count_traffic(traffic: DataFrame, period: Column) -> DataFrame:
    """Count ``submitted`` URLs and ``delivered`` records per period and host."""
    return traffic.groupBy(period, "host").agg(
        F.count_if("is_request").alias("submitted"),
        F.count_if(~F.col("is_request")).alias("delivered"),
    )


def _day_and_outcome() -> list[Column]:
    return [
        utc_day("arrived_at").alias("arrival_day"),
        F.coalesce("reject_reason", F.lit("accepted")).alias("outcome"),
    ]


def _with_day_share(counts: DataFrame) -> DataFrame:
    day_total = F.sum("record_count").over(Window.partitionBy("arrival_day"))
    return counts.withColumn("day_share", F.col("record_count") / day_total)


def reject_counts(articles: DataFrame) -> DataFrame:
    """Compute ``record_count`` and ``day_share`` per day and ``outcome`` over one feed's distinct inputs."""
    inputs = articles.select("source_id", *_day_and_outcome()).distinct()
    return _with_day_share(
        inputs.groupBy("arrival_day", "outcome").agg(F.count("*").alias("record_count"))
    )


class OutcomeCounter:
    """Collects :func:`reject_counts` for deduplicated inputs during the write, avoiding a second scan.

    Observed metrics cannot be grouped, so (day, outcome) pairs are tracked in a frequent-items sketch. The
    sketch is exact as long as all pairs fit; otherwise the counter falls back to scanning the written rows.
    """

    def __init__(self, max_pairs: int = 10_000):
        self._observation = Observation()
        self._max_pairs = max_pairs

    def watching(self, articles: DataFrame) -> DataFrame:
        """Return the same rows with the observation attached. The result should be written only once."""
        with_pair = articles.withColumn(
            "pair", F.to_json(F.struct(*_day_and_outcome()))
        )
        pairs = F.to_json(
            F.expr(f"approx_top_k(pair, {self._max_pairs}, {2 * self._max_pairs})")
        )
        return with_pair.observe(
            self._observation, pairs.alias("pairs"), F.count("*").alias("rows")
        ).drop("pair")

    def reject_counts(self, written: DataFrame) -> DataFrame:
        """Return the outcome counts. Call this after the write has completed."""
        metrics = self._observation.get
        if sum(
            pair["count"] for pair in json.loads(metrics.get("pairs") or "[]")
        ) != metrics.get("rows"):
            return reject_counts(written)
        pairs = F.from_json(
            F.lit(metrics["pairs"]), "array<struct<item: string, count: bigint>>"
        )
        pair = F.from_json("item", "arrival_day date, outcome string")
        counts = written.sparkSession.range(1, numPartitions=1).select(F.inline(pairs))
        return _with_day_share(
            counts.select(expand_struct(pair), F.col("count").alias("record_count"))
        )


def check_freshness(
    updates: DataFrame, limits: DataFrame, as_of: datetime
) -> DataFrame:
    """Return ``last_update`` and ``status`` (ok, stale or missing) for each ``(dataset, limit_minutes)``.

    ``updates`` has columns ``(dataset, at)``; timestamps after ``as_of`` are ignored.
    """
    latest = (
        updates.filter(F.col("at") <= timestamp_literal(as_of))
        .groupBy("dataset")
        .agg(F.max("at").alias("last_update"))
    )
    age_micros = F.unix_micros(timestamp_literal(as_of)) - F.unix_micros("last_update")
    is_stale = age_micros > F.col("limit_minutes").cast("bigint") * 60_000_000
    status = (
        F.when(F.isnull("last_update"), "missing")
        .when(is_stale, "stale")
        .otherwise("ok")
    )
    monitored = limits.join(latest, "dataset", "left")
    return monitored.select(
        "dataset", "last_update", "limit_minutes", status.alias("status")
    )


def store_sizes(
    store: DataFrame, start: datetime, end: datetime, every: timedelta
) -> DataFrame:
    """Compute ``(checked_at, row_count)`` at regular intervals in a single scan of the store."""
    step_micros = every // timedelta(microseconds=1)
    start_micros = F.unix_micros(timestamp_literal(start))
    check_index = F.greatest(
        F.ceil((F.unix_micros("created_at") - start_micros) / step_micros), F.lit(0)
    )
    insert_counts = store.groupBy(check_index.alias("id")).count()
    # From here on there is only one row per check, regardless of the size of the store.
    checks = (
        store.sparkSession.range((end - start) // every + 1)
        .join(insert_counts, "id", "left")
        .fillna(0)
    )
    return checks.select(
        F.timestamp_micros(start_micros + F.col("id") * step_micros).alias(
            "checked_at"
        ),
        F.sum("count").over(Window.orderBy("id")).alias("row_count"),
    )


def check_growth(size_log: DataFrame) -> DataFrame:
    """Add ``previous_count`` to each check and set ``alert`` if the row count is unchanged."""
    with_previous = size_log.withColumn(
        "previous_count", F.lag("row_count").over(Window.orderBy("checked_at"))
    )
    return with_previous.withColumn(
        "alert", F.col("row_count").eqNullSafe(F.col("previous_count"))
    )


def check_volume(
    lines: DataFrame,
    days: Sequence[date],
    thresholds: Mapping[str, int] = VOLUME_THRESHOLDS,
) -> DataFrame:
    """Check parsed sample lines against minimum volumes, with ``observed`` and ``passed`` per day and ``measure``."""
    # Prepend a null name that counts each line's size once, so that a single scan covers all measures.
    entries = lines.filter(F.col("dt").isin(*days)).select(
        "dt",
        F.octet_length("raw_line").alias("bytes"),
        F.explode(F.array_prepend("features.feature_name", None)).alias("name"),
    )
    per_name = entries.groupBy("dt", "name").agg(
        F.count("*").alias("lines"), F.sum("bytes").alias("bytes")
    )
    per_day = per_name.groupBy("dt").agg(
        *(
            F.sum(F.when(F.isnull("name"), F.col(measure))).alias(measure)
            for measure in ("lines", "bytes")
        ),
        F.count("name").alias("feature_names"),
    )
    date_spine = lines.sparkSession.range(1).select(
        F.explode(F.lit(list(days))).alias("dt")
    )
    observed = (
        date_spine.join(per_day, "dt", "left")
        .fillna(0)
        .unpivot("dt", list(thresholds), "measure", "observed")
    )
    threshold = F.coalesce(
        *(F.when(F.col("measure") == name, value) for name, value in thresholds.items())
    ).cast("bigint")
    return observed.withColumns(
        {"floor_value": threshold, "passed": F.col("observed") >= threshold}
    )
