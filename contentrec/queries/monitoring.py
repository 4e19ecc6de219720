"""Queries that report on the crawler and check freshness, growth and volume."""

from pyspark.sql import DataFrame, SparkSession

from contentrec.functions.times import DAY
from contentrec.plans import monitoring
from contentrec.queries.snapshot import AS_OF, LAST_DAY, Snapshot


def crawl_report_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count submitted URLs and delivered crawl records per day and host."""
    data = Snapshot(spark, sf_dir)
    report = monitoring.report_crawl(
        spark, *data.paths("crawl_requests", "crawl_records"), data.output("report")
    )
    return report.read("report")


def monitor_feed_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the store, each feed and each requested host against their freshness thresholds."""
    input_paths = Snapshot(spark, sf_dir).paths(
        "doc_store", "crawl_records", "partner_articles", "crawl_requests"
    )
    return monitoring.monitor_freshness(spark, *input_paths, AS_OF)


def monitor_store_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the store's hourly row count for the last three days, with an alert where it is unchanged."""
    data = Snapshot(spark, sf_dir)
    return monitoring.monitor_growth(
        spark,
        data.path("doc_store"),
        data.output("growth"),
        AS_OF,
        since=AS_OF - 3 * DAY,
    )


def check_training_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each of the last five days has enough sample lines, bytes and feature names for training."""
    samples_path = Snapshot(spark, sf_dir).path("sample_lines")
    return monitoring.monitor_training_volume(
        spark, samples_path, LAST_DAY - 4 * DAY, LAST_DAY
    )
