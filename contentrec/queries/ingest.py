"""Queries for each stage of ingesting a crawl into the document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentrec.functions.lists import join_non_null, sorted_distinct
from contentrec.functions.times import DAY, is_recent
from contentrec.plans import ingest, lookup
from contentrec.queries.snapshot import AS_OF, Snapshot

REPROCESS_AGE = 30 * DAY


def _with_outcome(documents: DataFrame, upserted: DataFrame) -> DataFrame:
    return documents.join(
        upserted.select("doc_id", "outcome"), "doc_id", "left"
    ).fillna({"outcome": "kept"})


def decode_crawl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return deduplicated crawl records with their decoded text or rejection reason."""
    snapshot = Snapshot(spark, sf_dir)
    records = ingest.decode_records(
        spark, snapshot.path("crawl_records"), snapshot.output("decoded")
    ).read("records")
    return records.select(
        "record_id",
        "url",
        "reject_reason",
        "global_id",
        "lang",
        "title",
        "body",
        "published_at",
    )


def filter_changed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return URLs whose latest valid record is new or changed relative to the ledger, with its content hash."""
    snapshot = Snapshot(spark, sf_dir)
    ledger_path = snapshot.working_ledger().location
    changed = ingest.filter_changed(
        spark, snapshot.path("crawl_records"), ledger_path, snapshot.output("changed")
    )
    return changed.read("records").select("url", "record_id", "content_hash", "status")


def map_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each crawled URL to its existing store key, or to a new key prefixed with its arrival date."""
    snapshot = Snapshot(spark, sf_dir)
    return ingest.assign_keys(
        spark, snapshot.path("crawl_records"), snapshot.working_ledger().location
    )


def convert_crawl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one keyed document per crawled URL, built from its latest valid record."""
    snapshot = Snapshot(spark, sf_dir)
    converted = ingest.convert_crawl(
        spark,
        *snapshot.paths("crawl_records", "url_ledger"),
        snapshot.output("converted"),
    )
    return converted.read("documents").select(
        *(
            "url",
            "doc_id",
            "record_id",
            "host",
            "lang",
            "title",
            "body",
            "published_at",
            "updated_at",
        ),
        "site_category",
        *(
            join_non_null(name).alias(name)
            for name in ("inlinks", "breadcrumbs", "tags")
        ),
    )


def upsert_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the crawl into the store and return all documents with their upsert outcome."""
    snapshot = Snapshot(spark, sf_dir)
    store, ledger = snapshot.working_tables()
    upserted = ingest.upsert_crawl(
        spark, snapshot.path("crawl_records"), store.location, ledger.location
    )
    merged = _with_outcome(store.read(), upserted)
    return merged.select(
        "doc_id", "outcome", "url", "title", "body", "created_at", "updated_at"
    )


def ingest_crawl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full ingest job and return all stored documents with their upsert outcome."""
    snapshot = Snapshot(spark, sf_dir)
    store, ledger = snapshot.working_tables()
    upserted = ingest.ingest_crawl(
        spark,
        snapshot.crawl_delivery(),
        store.location,
        ledger.location,
        *snapshot.paths("config_lines", "model_weights"),
        snapshot.output("ingest"),
    )
    return _with_outcome(store.read(), upserted).select(
        *(
            "doc_id",
            "outcome",
            "url",
            "title",
            "updated_at",
            "source_name",
            "source_rank",
        ),
        join_non_null(sorted_distinct("categories")).alias("categories"),
    )


def reprocess_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rerun the category handlers on the last 30 days of documents and return the categories of all documents."""
    snapshot = Snapshot(spark, sf_dir)
    store = snapshot.working_store()
    input_paths = snapshot.paths("config_lines", "model_weights")
    updated = ingest.reprocess_store(
        spark, store.location, *input_paths, AS_OF, REPROCESS_AGE
    )
    documents = store.read().join(
        updated.select("doc_id", "added_count"), "doc_id", "left"
    )
    return documents.select(
        "doc_id",
        is_recent("updated_at", AS_OF, REPROCESS_AGE).alias("reprocessed"),
        join_non_null(sorted_distinct("categories")).alias("categories"),
        F.zeroifnull("added_count").cast("bigint").alias("added_count"),
        "updated_at",
    )


def lookup_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return point-in-time lookups of each day's requested URLs as daily crawl batches are upserted into the store."""
    snapshot = Snapshot(spark, sf_dir)
    paths = (table.location for table in snapshot.working_tables())
    return lookup.look_up_daily(
        spark,
        *snapshot.paths("crawl_requests", "crawl_records"),
        *paths,
        snapshot.output("lookups"),
    )
