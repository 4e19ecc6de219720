"""Transform decoded crawl records into documents for the keyed store."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentrec.functions.times import DAY, is_recent, utc_day
from contentrec.functions.urls import host

_PAGE_FIELDS = (
    "lang",
    "title",
    "body",
    "published_at",
    "site_category",
    "inlinks",
    "breadcrumbs",
    "tags",
)

# Columns carried over from the stored version when the update does not include them.
_INHERITED_COLUMNS = ("created_at", "categories", "signals")


def _store_key() -> Column:
    """Return the ledger's ``doc_id``, falling back to the URL's first arrival date followed by its MD5 hash."""
    return F.coalesce(
        "doc_id",
        F.concat(F.date_format(utc_day("first_arrived_at"), "yyMMdd"), F.md5("url")),
    )


def _latest_row(rows: DataFrame, time_col: str, *exclude_cols: str) -> Column:
    """Build an aggregate that selects the latest row as a struct, breaking ties by highest record id."""
    row = F.struct(*(name for name in rows.columns if name not in exclude_cols))
    return F.max_by(row, F.struct(time_col, "record_id")).alias("newest")


def map_keys(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Map each URL in the valid records to its ``doc_id``, flagging newly generated keys with ``is_new``."""
    urls = records.groupBy("url").agg(F.min("arrived_at").alias("first_arrived_at"))
    return urls.join(ledger, "url", "left").select(
        "url", _store_key().alias("doc_id"), F.isnull("doc_id").alias("is_new")
    )


def to_documents(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build one keyed document per URL from its latest valid record.

    ``status`` compares the record's ``content_hash`` with the ledger: ``new``, ``changed`` or
    ``unchanged``.
    """
    pages = records.select(
        "url", "arrived_at", "fetched_at", "record_id", "content_hash", *_PAGE_FIELDS
    )
    latest = pages.groupBy("url").agg(
        _latest_row(pages, "fetched_at", "url", "arrived_at"),
        F.min("arrived_at").alias("first_arrived_at"),
    )
    status = (
        F.when(F.isnull("doc_id"), "new")
        .when(F.col("content_hash") == F.col("newest.content_hash"), "unchanged")
        .otherwise("changed")
    )
    documents = latest.join(ledger, "url", "left").select(
        _store_key().alias("doc_id"),
        "url",
        host(F.col("url")).alias("host"),
        "newest.*",
        status.alias("status"),
    )
    return documents.withColumnRenamed("fetched_at", "updated_at")


def only_changed(documents: DataFrame) -> DataFrame:
    """Filter to documents that are new or changed relative to the ledger."""
    return documents.filter(F.col("status") != "unchanged")


def resolve_upserts(
    updates: DataFrame, store: DataFrame, *, ties_by_record: bool = False
) -> DataFrame:
    """Return the rows to upsert into the store, with their ``outcome``: inserted or replaced.

    The latest update per key is applied unless the stored version is newer. Timestamp ties go to the update,
    which keeps the merge idempotent. With ``ties_by_record``, a tied update is skipped if the stored version
    has a higher record id, so the result does not depend on arrival order.
    """
    latest = (
        updates.groupBy("doc_id")
        .agg(_latest_row(updates, "updated_at", "doc_id"))
        .select("doc_id", "newest.*")
    )
    inherited_cols = [
        name for name in _INHERITED_COLUMNS if name not in updates.columns
    ]
    stored = store.select(
        "doc_id",
        *inherited_cols,
        F.col("updated_at").alias("stored_at"),
        F.col("record_id").alias("stored_record")
    )
    is_stale = F.col("updated_at") < F.col("stored_at")
    if ties_by_record:
        is_stale |= (F.col("updated_at") == F.col("stored_at")) & (
            F.col("record_id") < F.col("stored_record")
        )
    return (
        latest.join(stored, "doc_id", "left")
        .filter(~is_stale.eqNullSafe(True))
        .withColumn("created_at", F.coalesce("created_at", "updated_at"))
        .withColumn(
            "outcome", F.when(F.isnull("stored_at"), "inserted").otherwise("replaced")
        )
        .drop("stored_at", "stored_record")
    )


def recent_documents(
    store: DataFrame, as_of: datetime, max_age: timedelta
) -> DataFrame:
    """Return documents last updated within ``max_age`` before ``as_of``, or all of them if ``max_age`` is zero."""
    return store.filter(is_recent("updated_at", as_of, max_age))


def documents_in_key_range(store: DataFrame, day: date) -> DataFrame:
    """Return documents whose key has a date prefix in the range ``[day - 1, day + 1)``."""
    start, stop = ((day + offset).strftime("%y%m%d") for offset in (-DAY, DAY))
    return store.filter((F.col("doc_id") >= start) & (F.col("doc_id") < stop))


def merge_fresh_documents(
    full: DataFrame, fresh: DataFrame, fresh_keys: DataFrame
) -> DataFrame:
    """Union ``fresh`` with the rows of ``full`` not in ``fresh_keys``, flagging the source with ``is_fresh``."""
    retained = full.join(fresh_keys, "doc_id", "left_anti").select(*fresh.columns)
    return fresh.withColumn("is_fresh", F.lit(True)).unionByName(
        retained.withColumn("is_fresh", F.lit(False))
    )


def to_side_result(
    rows: DataFrame, attribute: Column, value: Column | str
) -> DataFrame:
    """Convert a job's per-document output to the shared ``(doc_id, attribute, value)`` schema."""
    return rows.select("doc_id", attribute.alias("attribute"), value).toDF(
        "doc_id", "attribute", "value"
    )


def merge_side_results(
    documents: DataFrame, results: DataFrame, attributes: list[str]
) -> DataFrame:
    """Pivot the given attributes into document columns. Results with no matching document are dropped."""
    columns = (
        F.max(F.when(F.col("attribute") == name, F.col("value"))).alias(name)
        for name in attributes
    )
    return documents.join(results.groupBy("doc_id").agg(*columns), "doc_id", "left")
