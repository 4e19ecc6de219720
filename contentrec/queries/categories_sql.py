"""DuckDB reference SQL for the source attribution and category queries."""

from contentrec.queries.shared_sql import (
    parse_decimal,
    parse_integer,
    join_non_null,
    join_distinct,
    margins,
    strip,
)

_RULE_LINES = f"""
WITH layouts(file_name, width, key_from, key_to, folded) AS (VALUES
    ('source_domain', 4, 1, 1, true), ('source_prefix', 4, 1, 1, false), ('category_inlink', 4, 2, 2, false),
    ('category_section', 3, 1, 2, true), ('category_crumbs', 3, 1, 2, true), ('category_expand', 3, 1, 2, false),
    ('category_url', 2, 1, 1, false), ('index_scoring', 7, 2, 2, true)
), cut AS (
    SELECT *, [{strip("field")} FOR field IN string_split(raw_line, chr(9))] AS fields
    FROM config_lines JOIN layouts USING (file_name)
), checked AS (
    SELECT *, {join_non_null("fields[key_from:key_to]", "chr(9)")} AS written_key,
        len(fields) = width AND NOT list_contains(fields, '') AND NOT starts_with(fields[1], '#')
        AND (file_name NOT LIKE 'source%' OR {parse_integer("fields[4]")} IS NOT NULL)
        AND (file_name <> 'index_scoring' OR list_count([{parse_decimal("field")} FOR field IN fields[4:7]]) = 4) AS is_rule
    FROM cut
)
SELECT file_name, line_no, raw_line, is_rule, if(folded, lower(written_key), written_key) AS rule_key,
    {join_non_null("fields[key_to + 1:]", "chr(9)")} AS rule_value
FROM checked"""

RULES_IN_FORCE = f"""
SELECT file_name, rule_key, rule_value, line_no FROM ({_RULE_LINES}) WHERE is_rule
QUALIFY line_no = max(line_no) OVER (PARTITION BY file_name, rule_key)"""

IGNORED_RULE_LINES = f"""
SELECT file_name, line_no, if(is_rule, 'overridden', 'skipped') AS verdict, raw_line
FROM ({_RULE_LINES}) ANTI JOIN ({RULES_IN_FORCE}) USING (file_name, line_no)"""


def rules(file_name: str) -> str:
    """Build a subquery for one file's active rules, with key fields in list ``k`` and value fields in list ``v``."""
    return f"""(
    SELECT string_split(rule_key, chr(9)) AS k, string_split(rule_value, chr(9)) AS v
    FROM ({RULES_IN_FORCE}) WHERE file_name = '{file_name}')"""


_ON_SITE = "ends_with('.' || lower(host), '.' || k[1])"


def sources(table: str) -> str:
    """Build a query for the publisher of each document in ``table``."""
    return f"""
    WITH matches AS (
        SELECT doc_id, k, v, 'prefix' AS matched_by FROM {table} JOIN {rules("source_prefix")} ON starts_with(url, k[1])
        UNION ALL
        SELECT doc_id, k, v, 'domain' FROM {table} JOIN {rules("source_domain")} ON {_ON_SITE}
    )
    SELECT doc_id, v[1] AS source_name, CAST(v[3] AS BIGINT) AS source_rank, matched_by
    FROM {table} LEFT JOIN matches USING (doc_id)
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY matched_by DESC, length(k[1]) DESC) = 1"""


def _categories_by_inlink(table: str) -> str:
    return f"""
    SELECT doc_id, v[1] AS category
    FROM (SELECT doc_id, unnest(inlinks) AS inlink FROM {table}) JOIN {rules("category_inlink")} ON inlink = k[1]"""


def ingest_categories(table: str) -> str:
    """Build a ``(doc_id, given)`` query listing the categories assigned by the section model and inlink rules."""
    return f"""
    SELECT doc_id, list(DISTINCT category) AS given FROM (
        ({_categories_by_inlink(table)}) UNION ALL SELECT doc_id, class_label FROM ({margins("section", table)}) WHERE margin > 0
    ) GROUP BY ALL"""


def _expansions(categories_table: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT doc_id, unnest([{strip("entry")} FOR entry IN string_split(v[1], ',')]) AS category
        FROM {categories_table} JOIN doc_store USING (doc_id)
        JOIN {rules("category_expand")} ON category = k[1] AND list_contains(tags, k[2])
    ) WHERE category <> ''"""


DOCUMENT_SOURCES = sources("doc_store")

CATEGORIES_BY_INLINK = f"""
SELECT doc_id, {join_distinct("list(category)")} AS categories, count(DISTINCT category) AS category_count
FROM doc_store LEFT JOIN ({_categories_by_inlink("doc_store")}) USING (doc_id) GROUP BY doc_id"""

CATEGORY_BY_SECTION = f"""
SELECT doc_id, v[1] AS category, k[1] AS matched_site
FROM doc_store LEFT JOIN {rules("category_section")} ON k[2] = lower({strip("site_category")}) AND {_ON_SITE}
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY length(k[1]) DESC) = 1"""

CATEGORY_BY_BREADCRUMBS = f"""
WITH trails AS (
    SELECT doc_id, host, [lower({strip("crumb")}) FOR crumb IN breadcrumbs IF {strip("crumb")} <> ''] AS trail
    FROM doc_store
), matches AS (
    SELECT doc_id, depth, k, v FROM (SELECT *, generate_subscripts(trail, 1) AS depth FROM trails)
    JOIN {rules("category_crumbs")} ON k[2] = {join_non_null("trail[:depth]", "','")} AND {_ON_SITE}
)
SELECT doc_id, v[1] AS category, CAST(coalesce(depth, 0) AS INTEGER) AS matched_depth
FROM doc_store LEFT JOIN matches USING (doc_id)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY depth DESC, length(k[1]) DESC) = 1"""

CATEGORY_BY_URL = f"""
SELECT doc_id, v[1] AS category, k[1] AS matched_prefix
FROM (SELECT doc_id, if(contains(url, '://'), substr(url, strpos(url, '://') + 3), url) AS address FROM doc_store)
LEFT JOIN {rules("category_url")} ON starts_with(address, k[1])
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY length(k[1]) DESC) = 1"""

EXPANDED_CATEGORIES = f"""
WITH kept AS (SELECT * FROM (SELECT doc_id, unnest(categories) AS category FROM doc_store) WHERE category IS NOT NULL)
SELECT doc_id, category, bool_and(is_added) AS is_added
FROM (SELECT *, false AS is_added FROM kept UNION ALL SELECT *, true FROM ({_expansions("kept")})) GROUP BY ALL"""

ASSIGNED_SECTIONS = (
    f"SELECT * FROM ({margins('section', 'doc_store')}) WHERE margin > 0"
)

HANDLER_CATEGORIES = f"""
WITH early AS (
    SELECT doc_id, class_label AS category, 1 AS step FROM ({ASSIGNED_SECTIONS})
    UNION ALL SELECT doc_id, category, 2 FROM ({_categories_by_inlink("doc_store")})
    UNION ALL SELECT doc_id, category, 3 FROM ({CATEGORY_BY_SECTION})
    UNION ALL SELECT doc_id, category, 4 FROM ({CATEGORY_BY_BREADCRUMBS})
    UNION ALL SELECT doc_id, category, 5 FROM ({CATEGORY_BY_URL})
)
SELECT doc_id, category, ['model', 'inlink', 'section', 'crumbs', 'url', 'expand'][min(step)] AS first_handler
FROM (SELECT * FROM early UNION ALL SELECT *, 6 FROM ({_expansions("early")}))
WHERE category IS NOT NULL GROUP BY doc_id, category"""
