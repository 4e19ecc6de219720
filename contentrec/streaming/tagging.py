"""Streaming tagging of incoming feed files with exactly-once semantics per record."""

from dataclasses import dataclass
from datetime import timedelta
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentrec.operators.tagging import TAGGED, Tagger
from contentrec.plans.tagging import load_tagger, write_tagged
from contentrec.sources.feeds import (
    Decoder,
    Feed,
    filter_accepted,
    json_payload,
    get_feed,
)
from contentrec.sources.versions import (
    iter_published_versions,
    publishing,
    read_appended,
    read_versions,
)
from contentrec.streaming.runner import FILES_PER_BATCH, create_feed_writer, run


@dataclass(frozen=True)
class TaggingSink:
    """Idempotent ``foreachBatch`` sink that tags unseen records and appends them as a new version.

    Deduplicating against the existing output handles both duplicate deliveries and replayed batches,
    however late they arrive, without unbounded state. Duplicates share an arrival time, so only versions
    whose high-water mark is at or after the batch's earliest arrival need to be read.
    """

    spark: SparkSession
    feed: Feed
    tagger: Tagger
    location: str

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        arrival_micros = F.unix_micros("arrived_at")
        min_arrival, max_arrival = rows.agg(
            F.min(arrival_micros), F.max(arrival_micros)
        ).first()
        if min_arrival is None:
            return
        versions = iter_published_versions(self.spark, self.location)
        overlapping_versions = list(
            takewhile(
                lambda version: version.notes["tagged_up_to"] >= min_arrival, versions
            )
        )
        if overlapping_versions:
            join_keys = [self.feed.id_column, "arrived_at"]
            tagged_keys_df = (
                read_versions(overlapping_versions, "tagged")
                .select("source_id", "arrived_at")
                .toDF(*join_keys)
            )
            rows = rows.join(
                tagged_keys_df.filter(arrival_micros.between(min_arrival, max_arrival)),
                join_keys,
                "left_anti",
            )
            max_arrival = max(
                max_arrival, overlapping_versions[0].notes["tagged_up_to"]
            )
        with publishing(self.spark, self.location, tagged_up_to=max_arrival) as version:
            write_tagged(version, self.tagger.tag(self.feed.articles(rows)))


def tag_new_files(
    spark: SparkSession,
    feed: str,
    source: str,
    config: str,
    models: str,
    output: str,
    tag_models: str | None = None,
    decoder: Decoder = json_payload,
    files_per_batch: int = FILES_PER_BATCH,
    every: timedelta | None = None,
) -> None:
    """Incrementally tag new ``crawl`` or ``partner`` files. Each feed has its own checkpoint."""
    feed_spec = get_feed(feed, decoder)
    tagger = load_tagger(spark, config, models, tag_models)
    sink = TaggingSink(spark, feed_spec, tagger, f"{output}/{feed}/batches")
    run(
        create_feed_writer(spark, feed_spec, source, sink, files_per_batch),
        f"{output}/{feed}",
        every,
    )


def read_tagged(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Read all articles that :func:`tag_new_files` has tagged so far for a feed."""
    return filter_accepted(
        read_appended(spark, f"{output}/{feed}/batches", "tagged", TAGGED)
    )
