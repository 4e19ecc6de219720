"""Jobs that report on crawler traffic and monitor the feeds, the document store and the training data.

With ``strict=True``, a monitor raises ``CheckFailed`` instead of returning its results if any check fails,
so that the scheduler can send an alert.
"""

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentrec.functions.times import (
    HOUR,
    as_utc,
    date_range,
    is_in_date_range,
    utc_day,
)
from contentrec.functions.urls import host_as_written
from contentrec.operators import checks
from contentrec.sources import schemas
from contentrec.sources.feeds import CRAWL_FEED, PARTNER_FEED
from contentrec.sources.keyed import KeyedTable, read_documents
from contentrec.sources.samples import parse_samples, read_sample_lines
from contentrec.sources.tables import read_input
from contentrec.sources.versions import Version, publishing

FEED_LIMIT_MINUTES = 30
HOST_LIMIT_MINUTES = 180


def report_crawl(
    spark: SparkSession, requests: str, crawl: str, output: str, day: date | None = None
) -> Version:
    """Publish a daily ``report`` of request and record counts per host. With ``day``, overwrite only that partition."""
    traffic = checks.crawler_traffic(
        read_input(spark, requests, schemas.CRAWL_REQUESTS),
        CRAWL_FEED.read(spark, crawl),
    )
    if day:
        traffic = traffic.filter(is_in_date_range("at", day, day))
    with publishing(spark, output) as version:
        report = checks.count_traffic(traffic, utc_day("at").alias("report_day"))
        version.write("report", report, partition_by=["report_day"])
        version.claim_days([day] if day else version.days_written("report"))
    return version


def monitor_freshness(
    spark: SparkSession,
    store: str,
    crawl: str,
    partner: str,
    requests: str,
    as_of: datetime,
    feed_limit_minutes: int = FEED_LIMIT_MINUTES,
    host_limit_minutes: int = HOST_LIMIT_MINUTES,
    strict: bool = False,
) -> DataFrame:
    """Check that the store, both feeds and every requested host were updated within their freshness thresholds."""

    def host_dataset_name() -> Column:
        return F.concat(F.lit("host:"), host_as_written("url"))

    update_times = [
        read_documents(spark, store).select(F.lit("store"), "updated_at"),
        PARTNER_FEED.read(spark, partner).select(F.lit("partner"), "arrived_at"),
        CRAWL_FEED.read(spark, crawl).select(
            F.explode(F.array(F.lit("crawl"), host_dataset_name())), "arrived_at"
        ),
    ]
    requests_df = read_input(spark, requests, schemas.CRAWL_REQUESTS).filter(
        host_as_written("url") != ""
    )
    thresholds = [
        spark.range(1).select(
            F.explode(F.lit(["store", "partner", "crawl"])), F.lit(feed_limit_minutes)
        ),
        requests_df.select(host_dataset_name(), F.lit(host_limit_minutes)).distinct(),
    ]
    check_results = checks.check_freshness(
        reduce(DataFrame.union, update_times).toDF("dataset", "at"),
        reduce(DataFrame.union, thresholds).toDF("dataset", "limit_minutes"),
        as_of,
    )
    if strict:
        checks.assert_checks_passed(check_results, F.col("status") == "ok", "not fresh")
    return check_results


def monitor_growth(
    spark: SparkSession,
    store: str,
    log: str,
    as_of: datetime,
    since: datetime | None = None,
    every: timedelta = HOUR,
    strict: bool = False,
) -> DataFrame:
    """Log the store's row count at ``as_of`` and alert if it has not changed since the previous check.

    If ``since`` is set, backfills checks from that time. Existing log entries are never overwritten.
    """
    log_table = KeyedTable(
        spark,
        log,
        "checked_at timestamp, row_count bigint",
        ("checked_at",),
        min_buckets=1,
    )
    start_time = as_utc(since or as_of)
    end_time = as_utc(as_of)
    row_counts = checks.store_sizes(
        read_documents(spark, store), start_time, end_time, every
    )
    log_table.upsert(row_counts.join(log_table.read(), "checked_at", "left_anti"))
    check_results = checks.check_growth(log_table.read()).filter(
        F.col("checked_at").between(start_time, end_time)
    )
    if strict:
        checks.assert_checks_passed(
            check_results, ~F.col("alert"), "the store has not grown"
        )
    return check_results


def monitor_training_volume(
    spark: SparkSession,
    samples: str,
    day: date,
    last_day: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check that ``day``, or each day through ``last_day``, has enough sample lines, bytes and feature names."""
    check_results = checks.check_volume(
        parse_samples(read_sample_lines(spark, samples)),
        date_range(day, last_day or day),
    )
    if strict:
        checks.assert_checks_passed(
            check_results, F.col("passed"), "too little training data"
        )
    return check_results
