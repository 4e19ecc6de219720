"""Label impressions from streaming feature dumps and session logs, so a day's samples are ready when it closes.

Each log must arrive in date order, but either may be ahead of the other. The streaming state holds the latest
feature dump and the label for each impression in an open daily window. A window closes, and its samples are
written once, when both logs have advanced to a later day or when it is closed manually.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentrec.functions.times import day_start, utc_day
from contentrec.operators.impressions import (
    IMPRESSION_KEYS,
    LOOKBACK_DAYS,
    dump_record,
    latest_dump,
    session_events,
)
from contentrec.sources import schemas
from contentrec.sources.tables import read_table
from contentrec.streaming.runner import FILES_PER_BATCH, read_file_stream, run

_SAMPLE_SCHEMA = """
    request_id string, user_id bigint, item_id bigint, label int, ts timestamp, dump_id bigint, score double, dt date
"""


def _build_dump_events(dumps: DataFrame) -> DataFrame:
    """Explode each dump, without its features, into one event per day ``dt`` on which a session may match it."""
    days = F.explode(
        F.array(*(F.date_add("dt", offset) for offset in range(LOOKBACK_DAYS + 1)))
    )
    return dumps.select(*IMPRESSION_KEYS, days.alias("dt"), dump_record())


def _with_day_watermark(
    events: DataFrame, closed_days: DataFrame, days_ahead: int
) -> DataFrame:
    """Add a watermark at the latest day the log has reached. Events may be dated up to ``days_ahead`` days later."""
    sentinel_events = closed_days.select(
        F.date_add("closed_day", 1 + days_ahead).alias("dt")
    )
    all_events = events.dropna(subset=IMPRESSION_KEYS).unionByName(
        sentinel_events, allowMissingColumns=True
    )
    return all_events.withColumn("day_start", day_start("dt")).withWatermark(
        "day_start", f"{days_ahead} days"
    )


def stream_label_impressions(
    spark: SparkSession,
    dumps: str,
    sessions: str,
    output: str,
    close_day: date | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: timedelta | None = None,
) -> None:
    """Label impressions from both input directories and write each day's samples when its window closes.

    ``close_day`` marks the logs as complete through that day, closing its window without waiting for later data.
    """
    closed_days = read_file_stream(
        spark, f"{output}/closings/*.parquet", "closed_day date"
    )
    dumps_df = _build_dump_events(
        read_file_stream(spark, dumps, schemas.FEATURE_DUMPS, files_per_batch)
    )
    sessions_df = session_events(
        read_file_stream(spark, sessions, schemas.SESSION_LOGS, files_per_batch)
    )
    dumps_df = _with_day_watermark(dumps_df, closed_days, LOOKBACK_DAYS)
    sessions_df = _with_day_watermark(sessions_df, closed_days, 0)
    grouped_events = dumps_df.unionByName(
        sessions_df, allowMissingColumns=True
    ).groupBy(*IMPRESSION_KEYS, F.window("day_start", "1 day"))
    labelled_df = grouped_events.agg(
        latest_dump(), F.max("label").alias("label")
    ).dropna(subset=["dump", "label"])
    samples = labelled_df.select(
        *IMPRESSION_KEYS, "label", "dump.*", utc_day("window.start").alias("dt")
    )
    writer = (
        samples.writeStream.format("parquet")
        .partitionBy("dt")
        .option("path", f"{output}/samples")
    )

    run(writer, output, every)
    # Close the day only after draining the backlog, or the watermark would advance past its unprocessed rows.
    if close_day:
        spark.range(1).select(F.lit(close_day).alias("closed_day")).write.mode(
            "append"
        ).parquet(f"{output}/closings")
        run(writer, output, None)


def read_streamed_samples(spark: SparkSession, output: str) -> DataFrame:
    """Read the samples for all closed days."""
    return read_table(spark, f"{output}/samples", _SAMPLE_SCHEMA)
