"""DuckDB reference SQL for the extraction and serving queries."""

from contentrec.queries.categories_sql import rules, sources
from contentrec.queries.ingest_sql import STORE_AFTER_INGEST, STORE_AFTER_UPSERT
from contentrec.queries.shared_sql import (
    AS_OF,
    LAST_MIDNIGHT,
    forward_index,
    join_distinct,
    story_clusters,
)

_RECENT = f"SELECT * FROM doc_store WHERE updated_at > {AS_OF} - INTERVAL (180 * 24) HOUR AND updated_at <= {AS_OF}"

RECENT_DOCUMENTS = f"""
SELECT doc_id, url, title, published_at, updated_at, updated_at > {LAST_MIDNIGHT} AS is_fresh FROM ({_RECENT})"""

DOCUMENTS_IN_KEY_RANGE = """
SELECT doc_id, left(doc_id, 6) AS key_day, url, title, updated_at
FROM doc_store WHERE doc_id >= '240129' AND doc_id < '240131'"""

ROUND_TRIP_TUPLES = r"""
SELECT split_part(line, ',', 1) AS doc_key, substr(line, strpos(line, ',') + 1) AS doc_value
FROM (SELECT regexp_replace(concat(doc_id, ',', body), '[\r\n]', ' ', 'g') AS line FROM doc_store)"""

DOCUMENT_DETAILS = f"""
WITH recent AS ({_RECENT})
SELECT doc_id, url, title, body, published_at, source_name, lang, source_rank,
    {join_distinct("categories")} AS categories, {join_distinct("tags")} AS tags, signals.view_count
FROM recent JOIN ({sources("recent")}) USING (doc_id)"""

_POSTINGS = """
SELECT *, unnest(list_distinct(list_concat(
    ['lang_' || lower(trim(x, ' ')) FOR x IN [lang] IF trim(x, ' ') <> ''],
    ['category_' || lower(trim(x, ' ')) FOR x IN categories IF trim(x, ' ') <> ''],
    ['tag_' || lower(trim(x, ' ')) FOR x IN tags IF trim(x, ' ') <> '']
))) AS index_key FROM chosen"""

_SCORED_POSTINGS = f"""
SELECT *, coalesce(signals.view_count, 0) * w[1] + coalesce(signals.like_count, 0) * w[2]
    + coalesce(signals.comment_count, 0) * w[3] + coalesce(signals.share_count, 0) * w[4] AS score
FROM (
    SELECT *, coalesce(CAST(v[2:5] AS DOUBLE[]), [1, 1, 1, 1]) AS w
    FROM ({_POSTINGS}) LEFT JOIN {rules("index_scoring")} ON index_key = k[1]
)"""


def _index_by_rules(extra_columns: str) -> str:
    return f"""
    SELECT index_key, doc_id, score,
        row_number() OVER (PARTITION BY index_key ORDER BY score DESC, doc_id) AS list_rank, {extra_columns}
    FROM ({_SCORED_POSTINGS}) QUALIFY count(*) OVER (PARTITION BY index_key) >= 20"""


def _index_by_age(extra_columns: str = "") -> str:
    return f"""
    SELECT index_key, doc_id,
        greatest(epoch_us({AS_OF}) - epoch_us(coalesce(published_at, updated_at)), 0) // 1000000 AS age_seconds,
        row_number() OVER (PARTITION BY index_key ORDER BY age_seconds, doc_id) AS list_rank, {extra_columns}
        pow(0.5, age_seconds / 86400) AS score
    FROM ({_POSTINGS})"""


def _merge_fresh_documents(base_sql: str, store_sql: str) -> str:
    return f"""
    WITH fresh AS (SELECT * FROM ({store_sql}) WHERE updated_at > {LAST_MIDNIGHT} AND updated_at <= {AS_OF})
    SELECT *, true AS is_fresh FROM fresh
    UNION ALL BY NAME SELECT *, false AS is_fresh FROM ({base_sql}) ANTI JOIN fresh USING (doc_id)"""


INDEX_STATISTICS = f"""
WITH chosen AS ({_RECENT})
SELECT index_key, count(*) AS list_size, min(score) AS min_score, avg(score) AS mean_score, max(score) AS max_score,
    count(*) >= 20 AS is_served
FROM ({_SCORED_POSTINGS}) GROUP BY ALL"""

SERVING_INDEX = f"""
WITH recent AS ({_RECENT}), chosen AS (SELECT * FROM recent JOIN ({story_clusters("recent", 0.9)}) USING (doc_id))
{_index_by_rules("cluster_id")}"""

REFRESHED_SERVING_INDEX = f"WITH chosen AS ({_merge_fresh_documents(_RECENT, STORE_AFTER_INGEST)}) {_index_by_rules('is_fresh')}"

FRESH_DOCUMENT_INFO = f"""
WITH recent AS ({_RECENT}), built AS (
    SELECT doc_id, cluster_id, cluster_size, count(term) AS distinct_terms,
        sqrt(coalesce(sum(weight * weight), 0)) AS l2_norm
    FROM ({story_clusters("recent", 0.9)}) LEFT JOIN ({forward_index("recent")}) USING (doc_id) GROUP BY ALL
)
SELECT doc_id, url, title, cluster_id, cluster_size, distinct_terms, l2_norm
FROM ({STORE_AFTER_INGEST}) LEFT JOIN built USING (doc_id)
WHERE updated_at > {LAST_MIDNIGHT} AND updated_at <= {AS_OF}"""

FRESHNESS_INDEX = f"WITH chosen AS (FROM doc_store) {_index_by_age()}"

REFRESHED_FRESHNESS_INDEX = f"""
WITH chosen AS ({_merge_fresh_documents("FROM doc_store", STORE_AFTER_UPSERT)}) {_index_by_age("is_fresh,")}"""
