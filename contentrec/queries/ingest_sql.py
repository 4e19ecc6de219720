"""DuckDB reference SQL for the ingest queries."""

from contentrec.queries.categories_sql import ingest_categories, sources
from contentrec.queries.shared_sql import AS_OF, join_non_null, join_distinct, utc_day

_PAYLOAD = """{"global_id": "VARCHAR", "lang": "VARCHAR", "title": "VARCHAR", "site_category": "VARCHAR",
    "published": "BIGINT", "paragraphs": ["VARCHAR"], "inlinks": ["VARCHAR"], "breadcrumbs": ["VARCHAR"],
    "tags": ["VARCHAR"]}"""

PARSED_RECORDS = f"""
WITH texts AS (SELECT DISTINCT *, TRY(CAST(decode(from_base64(payload)) AS JSON)) AS content FROM crawl_records),
parsed AS (SELECT *, if(json_type(content) = 'OBJECT', from_json(content, '{_PAYLOAD}'), NULL) AS page FROM texts)
SELECT record_id, url, fetched_at, arrived_at, md5(payload) AS content_hash, page.*,
    if(page IS NULL, NULL, {join_non_null("page.paragraphs", "chr(10)")}) AS body,
    to_timestamp(page.published) AS published_at,
    CASE WHEN page IS NULL THEN 'decode_failed'
        WHEN coalesce(page.title, '') = '' OR coalesce(list_count(page.paragraphs), 0) = 0 THEN 'empty_input'
    END AS reject_reason
FROM parsed"""

USABLE_RECORDS = f"SELECT * FROM ({PARSED_RECORDS}) WHERE reject_reason IS NULL"

DECODED_RECORDS = f"""
SELECT record_id, url, reject_reason, global_id, lang, title, body, published_at FROM ({PARSED_RECORDS})"""

STORE_KEYS = f"""
SELECT url, coalesce(l.doc_id, strftime({utc_day("first_arrival")}, '%y%m%d') || md5(url)) AS doc_id,
    l.doc_id IS NULL AS is_new
FROM (SELECT url, min(arrived_at) AS first_arrival FROM ({USABLE_RECORDS}) GROUP BY ALL)
LEFT JOIN url_ledger l USING (url)"""

CRAWLED_DOCUMENTS = f"""
SELECT *, fetched_at AS updated_at,
    if(contains(url, '://'), lower(regexp_extract(url, '://([^/:?#]*)', 1)), NULL) AS host
FROM ({USABLE_RECORDS}) JOIN ({STORE_KEYS}) USING (url)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, record_id DESC) = 1"""

_CHANGED_DOCUMENTS = f"SELECT * FROM ({CRAWLED_DOCUMENTS}) ANTI JOIN url_ledger USING (url, content_hash)"

CHANGED_PAGES = f"""
SELECT url, record_id, content_hash, if(is_new, 'new', 'changed') AS status FROM ({_CHANGED_DOCUMENTS})"""

CONVERTED_DOCUMENTS = f"""
SELECT url, doc_id, record_id, host, lang, title, body, published_at, updated_at, site_category,
    {join_non_null("inlinks")} AS inlinks, {join_non_null("breadcrumbs")} AS breadcrumbs, {join_non_null("tags")} AS tags
FROM ({CRAWLED_DOCUMENTS})"""


def merged_store(updates_sql: str) -> str:
    """Build SQL for the store after upserting the rows of ``updates_sql``, with an ``outcome`` per document."""
    return f"""
    WITH newest AS (
        SELECT * FROM ({updates_sql})
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC, record_id DESC) = 1
    ), winners AS (
        SELECT u.*, coalesce(s.created_at, u.updated_at) AS created_at, s.categories, s.signals,
            if(s.doc_id IS NULL, 'inserted', 'replaced') AS outcome
        FROM newest u LEFT JOIN doc_store s ON u.doc_id = s.doc_id
        WHERE s.doc_id IS NULL OR s.updated_at <= u.updated_at
    )
    SELECT * FROM winners
    UNION ALL BY NAME SELECT *, 'kept' AS outcome FROM doc_store ANTI JOIN winners USING (doc_id)"""


def enriched_store(updates_sql: str) -> str:
    """Build SQL that extends ``merged_store`` with source metadata and new categories for upserted documents."""
    return f"""
    WITH merged AS ({merged_store(updates_sql)}), written AS (SELECT * FROM merged WHERE outcome <> 'kept')
    SELECT * REPLACE (if(outcome = 'kept', categories, given) AS categories)
    FROM merged LEFT JOIN ({sources("written")}) USING (doc_id)
    LEFT JOIN ({ingest_categories("written")}) USING (doc_id)"""


STORE_AFTER_UPSERT = merged_store(CRAWLED_DOCUMENTS)
STORE_AFTER_INGEST = enriched_store(_CHANGED_DOCUMENTS)

UPSERT_OUTCOMES = f"SELECT doc_id, outcome, url, title, body, created_at, updated_at FROM ({STORE_AFTER_UPSERT})"

INGEST_OUTCOMES = f"""
SELECT doc_id, outcome, url, title, updated_at, source_name, source_rank, {join_distinct("categories")} AS categories
FROM ({STORE_AFTER_INGEST})"""

REPROCESSED_STORE = f"""
WITH marked AS (
    SELECT *, updated_at > TIMESTAMPTZ '2024-01-01 00:00:00+00' AND updated_at <= {AS_OF} AS reprocessed FROM doc_store
), chosen AS (SELECT * FROM marked WHERE reprocessed)
SELECT doc_id, reprocessed, {join_distinct("list_concat(m.categories, given)")} AS categories,
    coalesce(len(list_distinct(list_concat(m.categories, given))), 0)
        - coalesce(len(list_distinct(m.categories)), 0) AS added_count,
    updated_at
FROM marked m LEFT JOIN ({ingest_categories("chosen")}) USING (doc_id)"""

# A lookup returns the latest version merged before the request day. Timestamp ties go to the most recent merge.
DAILY_LOOKUPS = f"""
WITH crawled AS (
    SELECT *, {utc_day("arrived_at")} AS merged_on FROM ({USABLE_RECORDS}) JOIN ({STORE_KEYS}) USING (url)
), keys AS (
    SELECT url, doc_id, min(merged_on) AS merged_on FROM crawled WHERE is_new GROUP BY ALL
    UNION ALL SELECT url, doc_id, DATE '0001-01-01' FROM url_ledger
), versions AS (
    SELECT doc_id, title, body, fetched_at AS updated_at, merged_on, record_id FROM crawled
    UNION ALL SELECT doc_id, title, body, updated_at, DATE '0001-01-01', 0 FROM doc_store
)
SELECT request_day, r.url,
    CASE WHEN k.doc_id IS NULL THEN 'unknown' WHEN v.doc_id IS NULL THEN 'gone' ELSE 'found' END AS status,
    k.doc_id, title, body, updated_at
FROM (SELECT DISTINCT {utc_day("submitted_at")} AS request_day, url FROM crawl_requests) r
LEFT JOIN keys k ON k.url = r.url AND k.merged_on < request_day
LEFT JOIN versions v ON v.doc_id = k.doc_id AND v.merged_on < request_day
QUALIFY 1 = row_number() OVER (
    PARTITION BY request_day, r.url ORDER BY updated_at DESC, v.merged_on DESC, record_id DESC)"""
