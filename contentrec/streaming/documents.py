"""Streaming ingestion of crawl records into the document store and the URL ledger."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentrec.operators.categories import INGEST_HANDLERS
from contentrec.operators.documents import resolve_upserts
from contentrec.plans.ingest import Enricher, classify_and_publish_pages
from contentrec.session import run_concurrently
from contentrec.sources.feeds import CRAWL_FEED, Decoder, decode_crawl, json_payload
from contentrec.sources.keyed import KeyedTable, get_document_store, url_ledger
from contentrec.streaming.runner import FILES_PER_BATCH, create_feed_writer, run


@dataclass(frozen=True)
class DocumentSink:
    """A ``foreachBatch`` sink for crawl records from any source, such as files or a Kafka topic.

    Document versions are ordered only by timestamp and record id, so late records never overwrite newer ones and
    replays are idempotent. Each batch publishes its pages and quarantined records as a version under ``batches``.
    """

    store: KeyedTable
    ledger: KeyedTable
    enricher: Enricher
    batches: str
    decoder: Decoder = json_payload

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        decoded_df = decode_crawl(records, self.decoder)
        ledger_df = self.ledger.rows_for(records)
        pages = classify_and_publish_pages(
            decoded_df,
            ledger_df,
            self.enricher,
            self.batches,
            keep_unchanged=True,
            batch_id=batch_id,
        )
        run_concurrently(
            self.store.spark,
            lambda: self.ledger.upsert(
                pages.filter(F.col("status") == "new").select("url", "doc_id")
            ),
            lambda: self._store(pages.drop("status", "content_hash")),
        )

    def _store(self, pages: DataFrame) -> None:
        self.store.upsert(
            resolve_upserts(
                self.enricher.enrich(pages),
                self.store.rows_for(pages),
                ties_by_record=True,
            )
        )


def stream_documents(
    spark: SparkSession,
    crawl: str,
    store: str,
    ledger: str,
    config: str,
    models: str,
    output: str,
    handlers: Sequence[str] = INGEST_HANDLERS,
    decoder: Decoder = json_payload,
    files_per_batch: int = FILES_PER_BATCH,
    every: timedelta | None = None,
) -> None:
    """Attribute, categorise and upsert crawl records streamed from a directory, without filtering by content hash."""
    enricher = Enricher(spark, config, models, handlers)
    sink = DocumentSink(
        get_document_store(spark, store),
        url_ledger(spark, ledger),
        enricher,
        f"{output}/batches",
        decoder,
    )
    run(
        create_feed_writer(spark, CRAWL_FEED, crawl, sink, files_per_batch),
        output,
        every,
    )
