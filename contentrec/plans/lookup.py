"""Jobs that look up documents in the store by key. Their cost scales with the number of requests."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentrec.functions.times import is_in_date_range, utc_day
from contentrec.operators.documents import to_documents, resolve_upserts
from contentrec.operators.skew import join_lookup
from contentrec.session import run_concurrently
from contentrec.sources import schemas
from contentrec.sources.feeds import (
    CRAWL_FEED,
    Decoder,
    filter_accepted,
    decode_crawl,
    json_payload,
)
from contentrec.sources.keyed import KeyedTable, get_document_store, url_ledger
from contentrec.sources.scratch import materialize, one_batch
from contentrec.sources.tables import read_input
from contentrec.sources.versions import (
    Version,
    get_latest_version,
    publish_table,
    publishing,
    read_appended,
)

ANSWERS = "request_day date, url string, status string, doc_id string, title string, body string, updated_at timestamp"


def resolve_lookups(
    requests: DataFrame, store: KeyedTable, ledger: KeyedTable
) -> DataFrame:
    """Return ``(url, status, doc_id, title, body, updated_at)`` for each distinct request.

    Requests specify a ``url``, a ``doc_id`` or both. A missing ``doc_id`` is looked up by URL in the ledger. The
    status is ``unknown`` if the ledger has no match, ``gone`` if the ID is not in the store, and otherwise ``found``.
    """
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in ("url", "doc_id")
        if name not in requests.columns
    }
    distinct_requests = (
        requests.withColumns(missing_columns).select("url", "doc_id").distinct()
    )
    ledger_keys = ledger.rows_for(distinct_requests.filter(F.isnull("doc_id"))).select(
        "url", F.col("doc_id").alias("known_key")
    )
    doc_id = F.coalesce("doc_id", "known_key").alias("doc_id")
    keyed_requests = materialize(
        distinct_requests.join(ledger_keys, "url", "left").select("url", doc_id)
    )
    documents = materialize(
        store.rows_for(keyed_requests).select("doc_id", "title", "body", "updated_at")
    )
    # Exclude null join keys, which would all shuffle to one partition and cause skew.
    results = join_lookup(
        keyed_requests.dropna(subset="doc_id"),
        documents,
        ["doc_id"],
        "left",
        salt_by=["url"],
    )
    results = results.unionByName(
        keyed_requests.filter(F.isnull("doc_id")), allowMissingColumns=True
    )
    status = (
        F.when(F.isnull("doc_id"), "unknown")
        .when(F.isnull("updated_at"), "gone")
        .otherwise("found")
    )
    return results.select("url", status.alias("status"), *documents.columns)


def look_up(
    spark: SparkSession, requests: str, store: str, ledger: str, output: str
) -> Version:
    """Look up documents by ``url`` or ``doc_id`` and publish the ``answers`` without modifying the store or ledger."""
    requests_df = read_input(spark, requests, "url string, doc_id string")
    return publish_table(
        output,
        "answers",
        resolve_lookups(
            requests_df, get_document_store(spark, store), url_ledger(spark, ledger)
        ),
    )


def _merge(
    records: DataFrame, store: KeyedTable, ledger: KeyedTable, decoder: Decoder
) -> None:
    """Add keys for new URLs to the ledger and upsert the latest pages into the store. This is idempotent."""
    pages = materialize(
        to_documents(
            filter_accepted(decode_crawl(records, decoder)), ledger.rows_for(records)
        )
    )
    run_concurrently(
        store.spark,
        partial(
            ledger.upsert,
            pages.filter(F.col("status") == "new").select("url", "doc_id"),
        ),
        lambda: store.upsert(
            resolve_upserts(pages.drop("status", "content_hash"), store.rows_for(pages))
        ),
    )


def _distinct_days(rows: DataFrame, timestamp_column: str) -> set[date]:
    return set(rows.agg(F.collect_set(utc_day(timestamp_column))).first()[0])


def look_up_daily(
    spark: SparkSession,
    requests: str,
    crawl: str,
    store: str,
    ledger: str,
    output: str,
    decoder: Decoder = json_payload,
) -> DataFrame:
    """For each day in order, look up the crawler's requests in the store, then upsert that day's records.

    Each day's results are published before its upsert and are never recomputed, so an interrupted run can safely be
    retried and every lookup sees exactly the preceding days' upserts. Returns the results for all days.
    """
    tables = (get_document_store(spark, store), url_ledger(spark, ledger))
    latest_version = get_latest_version(spark, output)
    requests_df = read_input(spark, requests, schemas.CRAWL_REQUESTS)
    records = CRAWL_FEED.read_to_parse(spark, crawl)
    last_published_day = (
        date.fromisoformat(latest_version.notes["day"]) if latest_version else date.min
    )
    delivery_days = _distinct_days(records, "arrived_at")
    for day in sorted(
        day
        for day in _distinct_days(requests_df, "submitted_at") | delivery_days
        if day >= last_published_day
    ):
        with one_batch(spark):
            if day > last_published_day:
                results = resolve_lookups(
                    requests_df.filter(is_in_date_range("submitted_at", day, day)),
                    *tables
                )
                with publishing(spark, output, day=day.isoformat()) as version:
                    version.write(
                        "answers", results.select(F.lit(day).alias("request_day"), "*")
                    )
            if day in delivery_days:
                _merge(
                    records.filter(is_in_date_range("arrived_at", day, day)),
                    *tables,
                    decoder
                )
    return read_appended(spark, output, "answers", ANSWERS)
