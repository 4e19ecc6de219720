"""Jobs that extract stored documents and publish the serving index with its detail tables."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentrec.functions.times import DAY
from contentrec.operators import serving
from contentrec.operators.categories import INGEST_HANDLERS
from contentrec.operators.documents import (
    documents_in_key_range,
    recent_documents,
    merge_fresh_documents,
)
from contentrec.operators.rules import attach_source
from contentrec.operators.term_similarity import (
    index_vectors,
    similarity_links,
    story_clusters,
)
from contentrec.operators.terms import TermIndex, document_weights, inverted_index
from contentrec.plans.ingest import ingest_crawl
from contentrec.session import run_concurrently
from contentrec.sources.config import read_config, stop_words
from contentrec.sources.feeds import Decoder, json_payload
from contentrec.sources.files import IncompleteInput
from contentrec.sources.keyed import read_documents
from contentrec.sources.scratch import materialize_lookup, materialize
from contentrec.sources.tables import spread
from contentrec.sources.tuples import format_tuple_lines
from contentrec.sources.versions import (
    Version,
    publish_table,
    require_latest_version,
    publishing,
)

FULL_BUILD_AGE = 180 * DAY
FRESH_MAX_AGE = DAY
MIN_DOCUMENTS = 10
NEAR_DUPLICATE_THRESHOLD = 0.9

# Tables from other jobs, with one row per document, that can be joined into the serving output.
_SIDE_RESULT_TABLES = ("annotations", "embeddings", "mixtures")


class TooFewDocuments(Exception):
    """Raised when a build has too few documents to replace the last published version."""


def _require_min_documents(documents: DataFrame, min_documents: int) -> None:
    document_count = len(documents.select("doc_id").take(min_documents))
    if document_count < min_documents:
        raise TooFewDocuments(
            f"{document_count} documents to serve, but {min_documents} are required"
        )


def _with_side_results(df: DataFrame, locations: Sequence[str]) -> DataFrame:
    for location in locations:
        version = require_latest_version(df.sparkSession, location)
        table_names = [name for name in _SIDE_RESULT_TABLES if name in version.schemas]
        if not table_names:
            raise IncompleteInput(
                f"{location} holds none of {', '.join(_SIDE_RESULT_TABLES)}"
            )
        df = df.join(version.read(table_names[0]), "doc_id", "left")
    return df


def _write_details(version: Version, documents: DataFrame, *side_results: str) -> None:
    run_concurrently(
        version.spark,
        lambda: version.write(
            "detail", serving.detail_table(documents), sort_by=["doc_id"]
        ),
        lambda: version.write(
            "info", serving.info_table(documents, *side_results), sort_by=["doc_id"]
        ),
    )


def _write_index(version: Version, index: DataFrame, min_documents: int) -> DataFrame:
    written = version.write(
        "index", index.sortWithinPartitions("index_key", "list_rank")
    )
    # Checking the top min_documents rows of each posting list is enough to validate the whole index.
    _require_min_documents(
        written.filter(F.col("list_rank") <= min_documents).select("doc_id").distinct(),
        min_documents,
    )
    return written


def _write_rule_index(
    version: Version,
    documents: DataFrame,
    config: DataFrame,
    min_documents: int,
    *extra_cols: str,
) -> None:
    statistics = serving.index_statistics(serving.score_postings(documents, config))
    run_concurrently(
        version.spark,
        lambda: _write_index(
            version,
            serving.build_rule_index(documents, config, *extra_cols),
            min_documents,
        ),
        lambda: version.write("statistics", statistics),
    )


def _write_freshness_index(
    version: Version, documents: DataFrame, as_of: datetime, *extra_cols: str
) -> None:
    index = _write_index(
        version,
        serving.index_by_freshness(documents, as_of, *extra_cols),
        min_documents=1,
    )
    version.write("statistics", serving.index_statistics(index, min_list_size=1))


def extract_documents(
    spark: SparkSession,
    store: str,
    output: str,
    as_of: datetime,
    max_age: timedelta = FULL_BUILD_AGE,
) -> Version:
    """Publish the ``documents`` updated within ``max_age`` before ``as_of``, or all if ``max_age`` is zero."""
    return publish_table(
        output,
        "documents",
        recent_documents(read_documents(spark, store), as_of, max_age),
    )


def extract_key_range(
    spark: SparkSession, store: str, output: str, day: date
) -> Version:
    """Publish the ``documents`` first stored on ``day`` or the day before, selected by key range."""
    return publish_table(
        output, "documents", documents_in_key_range(read_documents(spark, store), day)
    )


def export_tuples(spark: SparkSession, store: str, output: str) -> Version:
    """Publish the documents as ``(doc_id,body)`` text ``lines`` for non-Spark consumers."""
    with publishing(spark, output) as version:
        version.write_lines(
            "lines", format_tuple_lines(read_documents(spark, store), "doc_id", "body")
        )
    return version


def build_detail(
    spark: SparkSession,
    store: str,
    config: str,
    output: str,
    as_of: datetime,
    max_age: timedelta = FULL_BUILD_AGE,
) -> Version:
    """Publish the ``detail`` and ``info`` tables for recent documents."""
    documents = recent_documents(read_documents(spark, store), as_of, max_age)
    with publishing(spark, output) as version:
        _write_details(version, attach_source(documents, read_config(spark, config)))
    return version


def build_serving_tables(
    spark: SparkSession,
    store: str,
    config: str,
    output: str,
    as_of: datetime,
    max_age: timedelta = FULL_BUILD_AGE,
    min_documents: int = MIN_DOCUMENTS,
    side_results: Sequence[str] = (),
) -> Version:
    """Run a full build over recent documents: cluster near-duplicates and index by engagement.

    Atomically publishes ``index``, ``detail``, ``info``, ``statistics``, the ``forward`` and ``inverted``
    term indexes, and the ``documents`` table used as the base for incremental refreshes.
    ``side_results`` lists output paths of the topic, embedding or annotation jobs to join into ``info``.
    """
    config_df = read_config(spark, config)
    extracted = recent_documents(read_documents(spark, store), as_of, max_age)
    _require_min_documents(extracted, min_documents)
    term_index = TermIndex.build(spread(extracted, "doc_id"), stop_words(config_df))

    with publishing(spark, output) as version:
        clusters, forward, _ = run_concurrently(
            spark,
            lambda: story_clusters(
                extracted,
                similarity_links(index_vectors(term_index), NEAR_DUPLICATE_THRESHOLD),
            ),
            lambda: version.write("forward", term_index.forward()),
            lambda: version.write("inverted", inverted_index(term_index.counts)),
        )
        enrichments = _with_side_results(
            document_weights(extracted, forward).join(clusters, "doc_id"), side_results
        )
        enriched = extracted.join(enrichments, "doc_id", "left")
        documents = version.write(
            "documents", attach_source(enriched, config_df).drop("matched_by")
        )
        version.notes["side_results"] = enrichments.drop("doc_id").columns
        run_concurrently(
            spark,
            lambda: _write_rule_index(
                version, documents, config_df, min_documents, "cluster_id"
            ),
            lambda: _write_details(version, documents, *version.notes["side_results"]),
        )
    return version


def _refresh_documents(
    full_build: Version, fresh: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return fresh documents with the full build's side results, and all documents with an ``is_fresh`` flag."""
    base_documents = full_build.read("documents")
    fresh_keys = materialize_lookup(fresh.select("doc_id"))
    if side_result_cols := full_build.notes.get("side_results"):
        enrichments = base_documents.select("doc_id", *side_result_cols).join(
            fresh_keys, "doc_id", "left_semi"
        )
        fresh = materialize(fresh.join(enrichments, "doc_id", "left"))
    return fresh, merge_fresh_documents(base_documents, fresh, fresh_keys)


def refresh_serving_tables(
    spark: SparkSession,
    store: str,
    full_build: str,
    config: str,
    output: str,
    as_of: datetime,
    max_age: timedelta = FRESH_MAX_AGE,
    min_documents: int = MIN_DOCUMENTS,
) -> Version:
    """Reindex the last full build merged with fresh documents, writing details for fresh documents only.

    Fresh documents keep their weights, cluster and other side results from the full build. These columns
    are null for documents that were not in that build.
    """
    config_df = read_config(spark, config)
    base_version = require_latest_version(spark, full_build)
    fresh, documents = _refresh_documents(
        base_version, recent_documents(read_documents(spark, store), as_of, max_age)
    )
    with publishing(spark, output) as version:
        run_concurrently(
            spark,
            lambda: _write_rule_index(
                version, documents, config_df, min_documents, "cluster_id", "is_fresh"
            ),
            lambda: _write_details(
                version,
                attach_source(fresh, config_df),
                *base_version.notes["side_results"],
            ),
        )
    return version


def ingest_and_refresh(
    spark: SparkSession,
    crawl: str,
    store: str,
    ledger: str,
    full_build: str,
    config: str,
    models: str,
    output: str,
    as_of: datetime,
    handlers: Sequence[str] = INGEST_HANDLERS,
    decoder: Decoder = json_payload,
) -> Version:
    """Run the hourly job: ingest a crawl and, only if that succeeds, refresh the serving tables."""
    ingest_crawl(
        spark,
        crawl,
        store,
        ledger,
        config,
        models,
        f"{output}/ingest",
        handlers,
        decoder,
    )
    return refresh_serving_tables(
        spark, store, full_build, config, f"{output}/serving", as_of
    )


def build_freshness_index(
    spark: SparkSession, store: str, output: str, as_of: datetime
) -> Version:
    """Publish a newest-first ``index`` of all stored ``documents``, with ``detail``, ``info`` and ``statistics``."""
    documents = read_documents(spark, store)
    with publishing(spark, output) as version:
        run_concurrently(
            spark,
            lambda: _write_freshness_index(version, documents, as_of),
            lambda: _write_details(version, documents),
            lambda: version.write("documents", documents),
        )
    return version


def refresh_freshness_index(
    spark: SparkSession,
    store: str,
    full_build: str,
    output: str,
    as_of: datetime,
    max_age: timedelta = FRESH_MAX_AGE,
) -> Version:
    """Reindex the last full build and fresh documents newest first, writing details for fresh documents only."""
    fresh = recent_documents(read_documents(spark, store), as_of, max_age)
    fresh, documents = _refresh_documents(
        require_latest_version(spark, full_build), fresh
    )
    with publishing(spark, output) as version:
        run_concurrently(
            spark,
            lambda: _write_freshness_index(version, documents, as_of, "is_fresh"),
            lambda: _write_details(version, fresh),
        )
    return version
