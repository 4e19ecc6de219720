"""Jobs that ingest crawled pages into the document store and keep their categories up to date."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentrec.models.linear import read_weights
from contentrec.operators.categories import (
    ALL_HANDLERS,
    INGEST_HANDLERS,
    apply_handlers,
    build_handlers,
)
from contentrec.operators.documents import (
    map_keys,
    only_changed,
    recent_documents,
    to_documents,
    resolve_upserts,
)
from contentrec.operators.rules import attach_source
from contentrec.operators.terms import with_terms
from contentrec.session import run_concurrently
from contentrec.sources import files
from contentrec.sources.config import audit_rules, read_config, stop_words
from contentrec.sources.feeds import (
    CRAWL_FEED,
    Decoder,
    filter_accepted,
    decode_crawl,
    json_payload,
)
from contentrec.sources.keyed import (
    KeyedTable,
    get_document_store,
    read_documents,
    url_ledger,
)
from contentrec.sources.scratch import materialize
from contentrec.sources.tables import spread
from contentrec.sources.versions import (
    Version,
    get_latest_version,
    publish_table,
    publishing,
)

SECTION_MODEL = "section"


class Enricher:
    """Enriches incoming documents with terms, publisher and categories."""

    def __init__(
        self,
        spark: SparkSession,
        config: str,
        models: str,
        handlers: Sequence[str] = INGEST_HANDLERS,
    ):
        self._config = read_config(spark, config)
        self._stop_words = stop_words(self._config)
        weights = read_weights(spark, models, SECTION_MODEL)
        self._handlers = build_handlers(
            handlers, self._config, weights, reuse_terms=True
        )

    def with_terms(self, documents: DataFrame) -> DataFrame:
        """Add the ``terms`` column that is stored with each document."""
        return with_terms(documents, self._stop_words)

    def enrich(self, pages: DataFrame) -> DataFrame:
        """Add source and categories. ``pages`` must be materialized, unique by URL and have a ``terms`` column."""
        # Several URLs may share a doc_id, so temporarily key the pages by URL for the handlers.
        pages_by_url = pages.withColumns(
            {"store_key": F.col("doc_id"), "doc_id": F.col("url")}
        )
        categorized_pages = apply_handlers(pages_by_url, self._handlers).withColumn(
            "doc_id", F.col("store_key")
        )
        return attach_source(categorized_pages, self._config).drop(
            "store_key", "gathered", "matched_by"
        )


def _write_quarantine(version: Version, decoded_records: DataFrame) -> None:
    """Write rejected records and their reasons to ``quarantine``, and counts per reason to ``reject_counts``."""
    rejected_records = decoded_records.filter(F.isnotnull("reject_reason")).select(
        "record_id", "url", "fetched_at", "arrived_at", "payload", "reject_reason"
    )
    quarantine = version.write("quarantine", rejected_records.distinct())
    version.write(
        "reject_counts",
        quarantine.groupBy("reject_reason").agg(F.count("*").alias("record_count")),
    )


def _usable_pages(
    spark: SparkSession, ledger: str, decoder: Decoder, *crawl_paths: str
) -> DataFrame:
    """Return one document, with its ``doc_id``, for each URL that has a valid record."""
    records = reduce(
        DataFrame.unionByName,
        (CRAWL_FEED.read_to_parse(spark, path) for path in crawl_paths),
    )
    return to_documents(
        filter_accepted(decode_crawl(records, decoder)),
        url_ledger(spark, ledger).rows_for(records),
    )


def create_store(
    spark: SparkSession, documents: str, known_urls: str, store: str, ledger: str
) -> None:
    """Bootstrap the document store and URL ledger from existing Parquet tables, bucketing each by key."""
    run_concurrently(
        spark,
        lambda: get_document_store(spark, store).start_from(documents),
        lambda: url_ledger(spark, ledger).start_from(known_urls),
    )


def rebucket_store(
    spark: SparkSession, store: str, ledger: str, buckets: int | None = None
) -> None:
    """Rewrite the store and ledger into ``buckets`` buckets (default: 128 MB each). Use more for smaller batches."""
    tables = get_document_store(spark, store), url_ledger(spark, ledger)
    run_concurrently(spark, *(partial(table.rebucket, buckets) for table in tables))


def load_rules(spark: SparkSession, config: str, output: str) -> Version:
    """Validate the rule files and publish the active ``rules`` and the ``ignored`` lines with their reasons."""
    with publishing(spark, output) as version:
        lines = materialize(audit_rules(read_config(spark, config)))
        is_used = F.col("verdict") == "used"
        version.write(
            "rules",
            lines.filter(is_used).select(
                "file_name", "rule_key", "rule_value", "line_no"
            ),
        )
        version.write(
            "ignored",
            lines.filter(~is_used).select(
                "file_name", "line_no", "verdict", "raw_line"
            ),
        )
    return version


def decode_records(
    spark: SparkSession, crawl: str, output: str, decoder: Decoder = json_payload
) -> Version:
    """Decode a crawl and publish its deduplicated ``records``, also writing rejected records to ``quarantine``."""
    decoded_records = decode_crawl(
        CRAWL_FEED.read(spark, crawl).distinct(), decoder
    ).drop("paragraphs")
    decoded_records = decoded_records.withColumn(
        "payload", F.when(F.isnotnull("reject_reason"), F.col("payload"))
    )
    with publishing(spark, output) as version:
        _write_quarantine(version, version.write("records", decoded_records))
    return version


def filter_changed(
    spark: SparkSession,
    crawl: str,
    ledger: str,
    output: str,
    decoder: Decoder = json_payload,
) -> Version:
    """Publish a crawl's new and changed pages as ``records``, along with their content ``hashes``."""
    changed_pages = only_changed(_usable_pages(spark, ledger, decoder, crawl))
    with publishing(spark, output) as version:
        version.write(
            "hashes",
            version.write("records", changed_pages).select(
                "url", "doc_id", "content_hash"
            ),
        )
    return version


def assign_keys(
    spark: SparkSession, crawl: str, ledger: str, decoder: Decoder = json_payload
) -> DataFrame:
    """Map each crawled URL to a ``doc_id`` and insert new URLs into the ledger without a content hash."""
    ledger_table = url_ledger(spark, ledger)
    records = CRAWL_FEED.read_to_parse(spark, crawl)
    url_keys = materialize(
        map_keys(
            filter_accepted(decode_crawl(records, decoder)),
            ledger_table.rows_for(records),
        )
    )
    ledger_table.upsert(url_keys.filter("is_new").drop("is_new"))
    return url_keys


def convert_crawl(
    spark: SparkSession,
    crawl: str,
    ledger: str,
    output: str,
    increment: str | None = None,
    lang: str | None = None,
    decoder: Decoder = json_payload,
) -> Version:
    """Publish a crawl and any incremental crawl as ``documents``, one per URL, optionally filtered by ``lang``."""
    documents = _usable_pages(
        spark, ledger, decoder, *filter(None, (crawl, increment))
    ).drop("status")
    return publish_table(
        output,
        "documents",
        documents.filter(F.col("lang") == lang) if lang else documents,
    )


def upsert_crawl(
    spark: SparkSession,
    crawl: str,
    store: str,
    ledger: str,
    decoder: Decoder = json_payload,
) -> DataFrame:
    """Upsert a crawl's pages into the store without enrichment and return the written rows with their ``outcome``."""
    store_table = get_document_store(spark, store)
    updates = materialize(
        _usable_pages(spark, ledger, decoder, crawl).drop("status", "content_hash")
    )
    return store_table.upsert(resolve_upserts(updates, store_table.rows_for(updates)))


def classify_and_publish_pages(
    decoded_records: DataFrame,
    ledger_rows: DataFrame,
    enricher: Enricher,
    output: str,
    *,
    keep_unchanged: bool = False,
    **tag,
) -> DataFrame:
    """Publish valid records as ``pages``, with their change status relative to the matching ``ledger_rows``,
    and quarantine the rejected records.

    Pages already published with the same ``tag`` are reused, because an interrupted run may have updated the
    ledger after change detection. The body of unchanged pages is set to null unless ``keep_unchanged`` is set.
    """
    spark = decoded_records.sparkSession
    latest_version = get_latest_version(decoded_records.sparkSession, output)
    if tag and latest_version and latest_version.notes == tag:
        return latest_version.read("pages")

    pages = to_documents(filter_accepted(decoded_records), ledger_rows)
    if not keep_unchanged:
        pages = pages.withColumn(
            "body", F.when(F.col("status") != "unchanged", F.col("body"))
        )
    with publishing(spark, output, **tag) as version:
        run_concurrently(
            spark,
            lambda: version.write("pages", enricher.with_terms(pages)),
            lambda: _write_quarantine(version, decoded_records),
        )
    return version.read("pages")


def _store_pages(
    pages: DataFrame, store: KeyedTable, ledger: KeyedTable, enricher: Enricher
) -> DataFrame:
    """Upsert into the store, then the ledger, so a failure in between causes reprocessing rather than data loss."""
    changed_pages = only_changed(pages)
    enriched_pages, existing_documents = run_concurrently(
        store.spark,
        lambda: enricher.enrich(changed_pages.drop("status", "content_hash")),
        lambda: store.rows_for(changed_pages),
    )
    upserted_documents = store.upsert(
        resolve_upserts(enriched_pages, existing_documents)
    )
    ledger.upsert(changed_pages.select("url", "doc_id", "content_hash"))
    return upserted_documents


def ingest_crawl(
    spark: SparkSession,
    crawl: str,
    store: str,
    ledger: str,
    config: str,
    models: str,
    output: str,
    handlers: Sequence[str] = INGEST_HANDLERS,
    decoder: Decoder = json_payload,
) -> DataFrame:
    """Add source and categories to a crawl's new and changed pages, and upsert them into the store and ledger.

    Fails if the crawl directory has no success marker. Rejected records are quarantined and counted in
    ``output``. Returns the upserted documents with their ``outcome``.
    """
    files.get_completion_tag(spark, crawl)
    enricher = Enricher(spark, config, models, handlers)
    ledger_table = url_ledger(spark, ledger)
    records = CRAWL_FEED.read_to_parse(spark, crawl)
    pages = classify_and_publish_pages(
        decode_crawl(records, decoder), ledger_table.rows_for(records), enricher, output
    )
    return _store_pages(pages, get_document_store(spark, store), ledger_table, enricher)


def ingest_delivery(
    spark: SparkSession,
    day: date,
    deliveries: str,
    store: str,
    ledger: str,
    config: str,
    models: str,
    output: str,
    handlers: Sequence[str] = INGEST_HANDLERS,
    decoder: Decoder = json_payload,
) -> Version:
    """Ingest the delivery in ``deliveries/yyyy-MM-dd``, skipping it if it is unchanged since it was last ingested.

    Publishes a ``receipt`` with each page's status and whether it was ``written``. The receipt records
    the delivery's completion tag and is written last, so an interrupted run can safely be retried.
    """
    crawl = f"{deliveries}/{day}"
    pages_output = f"{output}/{day}/pages"
    receipt_output = f"{output}/{day}/receipt"
    tag = {"input_tag": files.get_completion_tag(spark, crawl)}
    receipt_version = get_latest_version(spark, receipt_output)
    if receipt_version and receipt_version.notes == tag:
        return receipt_version

    enricher = Enricher(spark, config, models, handlers)
    ledger_table = url_ledger(spark, ledger)
    records = CRAWL_FEED.read_to_parse(spark, crawl)
    pages = classify_and_publish_pages(
        decode_crawl(records, decoder),
        ledger_table.rows_for(records),
        enricher,
        pages_output,
        **tag,
    )
    upserted_documents = _store_pages(
        pages, get_document_store(spark, store), ledger_table, enricher
    )

    outcomes = pages.join(upserted_documents.select("url", "outcome"), "url", "left")
    with publishing(spark, receipt_output, **tag) as receipt_version:
        columns = (
            "url",
            "record_id",
            "doc_id",
            "status",
            F.isnotnull("outcome").alias("written"),
        )
        receipt_version.write(
            "receipt", outcomes.select(F.lit(day).alias("delivery_day"), *columns)
        )
    return receipt_version


def categorize_documents(
    spark: SparkSession,
    store: str,
    config: str,
    models: str,
    output: str,
    handlers: Sequence[str] = ALL_HANDLERS,
) -> Version:
    """Recompute every document's categories with the given handlers and publish the result as ``documents``."""
    handler_chain = build_handlers(
        handlers, read_config(spark, config), read_weights(spark, models, SECTION_MODEL)
    )
    return publish_table(
        output,
        "documents",
        apply_handlers(spread(read_documents(spark, store), "doc_id"), handler_chain),
    )


def reprocess_store(
    spark: SparkSession,
    store: str,
    config: str,
    models: str,
    as_of: datetime,
    max_age: timedelta,
    handlers: Sequence[str] = INGEST_HANDLERS,
) -> DataFrame:
    """Add the handlers' categories to documents updated within ``max_age``, or to all documents if it is zero.

    Only documents that gain a category are upserted. Returns those documents with their ``added_count``.
    """
    store_table = get_document_store(spark, store)
    weights = read_weights(spark, models, SECTION_MODEL)
    handler_chain = build_handlers(
        ["stored", *handlers], read_config(spark, config), weights
    )
    categorized_documents = apply_handlers(
        spread(recent_documents(store_table.read(), as_of, max_age), "doc_id"),
        handler_chain,
    )
    added_count = F.array_size(F.array_remove("gathered.first_handler", "stored"))
    return store_table.upsert(
        categorized_documents.withColumn("added_count", added_count)
        .filter(F.col("added_count") > 0)
        .drop("gathered")
    )
