"""DuckDB reference SQL for the feed and tagging queries."""

from contentrec.queries.ingest_sql import PARSED_RECORDS, USABLE_RECORDS
from contentrec.queries.shared_sql import (
    DOCUMENT_TEXT,
    parse_decimal,
    join_non_null,
    margins,
    item_name,
    strip,
    utc_day,
    item_value,
)

_PARTNER_LINES = f"""
SELECT line_id, arrived_at, if(len(fields) < 3, 'too_few_fields', NULL) AS reject_reason,
    if(len(fields) < 3, NULL, fields[1]) AS article_id, if(len(fields) < 3, NULL, fields[2]) AS title, fields[3] AS html
FROM (SELECT *, string_split({strip("raw_line")}, chr(9)) AS fields FROM partner_articles)"""

PARTNER_ARTICLES = f"SELECT * EXCLUDE (arrived_at) FROM ({_PARTNER_LINES})"

PLAIN_PAGES = (
    "SELECT page_id, regexp_replace(html, '<[^>]+>', '', 'g') AS plain_text FROM pages"
)

_CRAWL_TEXTS = f"""
SELECT record_id AS source_id, global_id AS article_id, title,
    title || chr(9) || {join_non_null("paragraphs", "' '")} AS input_text
FROM ({USABLE_RECORDS})"""

_PARTNER_TEXTS = f"""
SELECT line_id AS source_id, article_id, title, title || ' ' || regexp_replace(html, '<[^>]+>', '', 'g') AS input_text
FROM ({_PARTNER_LINES}) WHERE reject_reason IS NULL"""

CLASSIFIER_TEXTS = f"""
SELECT 'crawl' AS feed, * EXCLUDE (title) FROM ({_CRAWL_TEXTS})
UNION ALL SELECT 'partner', * EXCLUDE (title) FROM ({_PARTNER_TEXTS})"""

REJECT_COUNTS = f"""
SELECT *, record_count / sum(record_count) OVER (PARTITION BY feed, arrival_day) AS day_share FROM (
    SELECT feed, {utc_day("arrived_at")} AS arrival_day, coalesce(reject_reason, 'accepted') AS outcome,
        count(*) AS record_count
    FROM (
        SELECT 'crawl' AS feed, arrived_at, reject_reason FROM ({PARSED_RECORDS})
        UNION ALL SELECT 'partner', arrived_at, reject_reason FROM ({_PARTNER_LINES})
    ) GROUP BY ALL
)"""


def _top_labels(model: str, k: int, table: str, key: str, text_expr: str) -> str:
    return f"""
    SELECT {key}, row_number() OVER (PARTITION BY {key} ORDER BY margin DESC, class_label) AS list_pos,
        class_label, odds / sum(odds) OVER (PARTITION BY {key}) AS score
    FROM (
        SELECT *, exp(margin - max(margin) OVER (PARTITION BY {key})) AS odds FROM ({margins(model, table, key, text_expr)})
    )
    QUALIFY list_pos <= {k}"""


TOP_CATEGORIES = f"""
SELECT doc_id, list_pos AS list_rank, class_label, score
FROM ({_top_labels("category", 5, "doc_store", "doc_id", DOCUMENT_TEXT)})"""

PARSED_PREDICTIONS = f"""
WITH answers AS (
    SELECT call_id, 'category' AS list_kind, string_split({strip("category_output")}, ';') AS items
    FROM classifier_outputs
    UNION ALL SELECT call_id, 'tag', string_split({strip("tag_output")}, ';') FROM classifier_outputs
), parsed AS (
    SELECT *, substr({item_name("item")}, 10) AS class_label, {parse_decimal(item_value("item"))} AS score
    FROM (SELECT call_id, list_kind, generate_subscripts(items, 1) AS place, unnest(items) AS item FROM answers)
)
SELECT call_id, list_kind,
    CAST(row_number() OVER (PARTITION BY call_id, list_kind ORDER BY place) AS INTEGER) AS list_pos,
    class_label, score
FROM parsed WHERE class_label <> '' AND score IS NOT NULL"""


def _select_categories(predictions_sql: str, key: str) -> str:
    return f"""
    SELECT {key}, string_agg(class_label, ';' ORDER BY list_pos) AS categories
    FROM (SELECT *, arg_min(score, list_pos) OVER (PARTITION BY {key}) AS top FROM ({predictions_sql}))
    WHERE list_pos = 1 OR (score > 0.1 AND score > top / 3) GROUP BY ALL"""


def _select_tags(predictions_sql: str, key: str, titles_table: str) -> str:
    return f"""
    SELECT {key}, string_agg(class_label, ';' ORDER BY list_pos) AS tags
    FROM (
        SELECT *, min(if(score > 0.001, list_pos, NULL)) OVER own AS top_pos,
            arg_min(score, if(score > 0.001, list_pos, NULL)) OVER own AS top
        FROM ({predictions_sql}) WINDOW own AS (PARTITION BY {key})
    ) JOIN {titles_table} USING ({key})
    WHERE list_pos = top_pos OR (list_pos <= 5 AND score > 0.01 AND score > top / 10) OR contains(title, class_label)
    GROUP BY ALL"""


def _predictions_by_kind(kind: str) -> str:
    return f"SELECT * FROM ({PARSED_PREDICTIONS}) WHERE list_kind = '{kind}'"


SELECTED_CATEGORIES = f"""
SELECT call_id, article_id, coalesce(categories, '') AS categories
FROM classifier_outputs LEFT JOIN ({_select_categories(_predictions_by_kind("category"), "call_id")}) USING (call_id)"""

SELECTED_TAGS = f"""
SELECT call_id, article_id, coalesce(tags, '') AS tags
FROM classifier_outputs LEFT JOIN ({_select_tags(_predictions_by_kind("tag"), "call_id", "classifier_outputs")}) USING (call_id)"""


def _tag_articles(articles_sql: str, id_column: str) -> str:
    categories_sql, tags_sql = (
        _top_labels(model, k, "articles", "source_id", "input_text")
        for model, k in (("category", 5), ("tag", 200))
    )
    return f"""
    WITH articles AS ({articles_sql})
    SELECT source_id AS {id_column}, article_id, coalesce(categories, '') AS categories, coalesce(tags, '') AS tags
    FROM articles
    LEFT JOIN ({_select_categories(categories_sql, "source_id")}) USING (source_id)
    LEFT JOIN ({_select_tags(tags_sql, "source_id", "articles")}) USING (source_id)"""


TAGGED_CRAWL = _tag_articles(_CRAWL_TEXTS, "record_id")
TAGGED_PARTNER = _tag_articles(_PARTNER_TEXTS, "line_id")
