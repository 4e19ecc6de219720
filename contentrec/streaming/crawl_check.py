"""Running hourly counts of URLs submitted to the crawler and records it delivered."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentrec.functions.times import hour_start
from contentrec.operators.checks import count_traffic, crawler_traffic
from contentrec.sources import schemas
from contentrec.sources.keyed import KeyedTable
from contentrec.sources.scratch import materialize
from contentrec.streaming.runner import (
    FILES_PER_BATCH,
    create_batch_writer,
    read_file_stream,
    run,
)

_COUNT_COLUMNS = ("submitted", "delivered")


def get_hourly_counts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the counts table maintained by :func:`check_crawl_hourly`."""
    schema = "hour_start timestamp, host string, submitted bigint, delivered bigint"
    return KeyedTable(spark, f"{output}/counts", schema, ("hour_start", "host"))


@dataclass(frozen=True)
class CountingSink:
    """An idempotent ``foreachBatch`` sink that adds each batch's counts to the table.

    The table is the only state, so no watermark is needed and late rows are never dropped. The
    batch id is committed with the counts so that a replayed batch can be detected and skipped.
    """

    table: KeyedTable

    def __call__(self, traffic: DataFrame, batch_id: int) -> None:
        if self.table.notes().get("batch_id") == batch_id:
            return
        join_keys = list(self.table.key)
        batch_counts = materialize(
            count_traffic(traffic, hour_start("at").alias("hour_start"))
        )
        joined_df = batch_counts.join(
            self.table.rows_for(batch_counts).select(
                *join_keys, F.struct(*_COUNT_COLUMNS).alias("before")
            ),
            join_keys,
            "left",
        )
        totals = (
            (F.col(name) + F.zeroifnull(f"before.{name}")).alias(name)
            for name in _COUNT_COLUMNS
        )
        self.table.upsert(joined_df.select(*join_keys, *totals), batch_id=batch_id)


def check_crawl_hourly(
    spark: SparkSession,
    requests: str,
    crawl: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: timedelta | None = None,
) -> None:
    """Stream both input directories and maintain counts of submitted URLs and delivered records per hour and host."""
    traffic = crawler_traffic(
        read_file_stream(spark, requests, schemas.CRAWL_REQUESTS, files_per_batch),
        read_file_stream(spark, crawl, schemas.CRAWL_RECORDS, files_per_batch),
    )
    run(
        create_batch_writer(
            traffic, CountingSink(get_hourly_counts_table(spark, output))
        ),
        output,
        every,
    )
