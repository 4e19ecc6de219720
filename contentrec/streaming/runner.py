"""Helpers for reading directories as streams and running queries in available-now or processing-time mode."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from contentrec.sources.feeds import Feed
from contentrec.sources.lines import BINARY_FILE_SCHEMA
from contentrec.sources.scratch import one_batch
from contentrec.sources.tables import date_from_file_path

# Maximum number of files per micro-batch. Backlogs are processed oldest first.
FILES_PER_BATCH = 10_000

# Spark ignores files older than maxFileAge relative to the newest file it has seen. Backfilled files keep their
# original modification times when moved in, so the limit is effectively disabled.
_MAX_FILE_AGE = "365000d"

_log = logging.getLogger(__name__)


def _create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
        recursiveFileLookup=True,
    )


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files under a directory, picking up new files regardless of name or age.

    If a file has no ``dt`` column, the value is derived from its date partition directory.
    """
    df = _create_stream_reader(spark, schema, files_per_batch).parquet(input_dir)
    return (
        df.withColumn("dt", F.coalesce("dt", date_from_file_path()))
        if "dt" in df.columns
        else df
    )


def create_batch_writer(
    stream_df: DataFrame, sink: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a writer that passes each micro-batch to ``sink`` and then releases the batch's scratch space."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with one_batch(stream_df.sparkSession):
            sink(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch)


def create_feed_writer(
    spark: SparkSession,
    feed: Feed,
    input_dir: str,
    sink: Callable[[DataFrame, int], None],
    files_per_batch: int,
) -> DataStreamWriter:
    """Create a writer that passes the rows of new files under a directory to ``sink``.

    Only file paths are streamed. Each micro-batch is loaded with the batch reader, so streaming and batch jobs
    support the same formats and assign the same line IDs.
    """

    def read_batch(files_df: DataFrame, batch_id: int) -> None:
        paths = sorted(
            path
            for (path,) in files_df.filter(F.col("length") > 0).select("path").collect()
        )
        sink(feed.read_to_parse(spark, *paths), batch_id)

    file_stream_df = (
        _create_stream_reader(spark, BINARY_FILE_SCHEMA, files_per_batch)
        .load(input_dir, "binaryFile")
        .select("path", "length")
    )
    return create_batch_writer(file_stream_df, read_batch)


def run(writer: DataStreamWriter, output_dir: str, every: timedelta | None) -> None:
    """Run a streaming query. Each batch is checkpointed after its write, so a restart replays at most one batch."""
    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
        .start()
    )
    query.awaitTermination()
    if any(
        state.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for state in progress.stateOperators
    ):
        _log.warning(
            "rows arrived for periods that %s had closed; rebuild those with the batch job",
            output_dir,
        )
