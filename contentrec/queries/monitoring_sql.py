"""DuckDB reference SQL for the reporting and monitoring queries."""

from contentrec.queries.shared_sql import AS_OF, utc_day
from contentrec.queries.training_sql import FEATURE_COUNTS


def traffic_by_period(period_expr: str) -> str:
    """Build SQL counting requests and records by host and ``period_expr``, an aliased expression on ``seen_at``."""
    return f"""
    SELECT {period_expr}, split_part(url, '/', 3) AS host,
        count(*) FILTER (side = 'in') AS submitted, count(*) FILTER (side = 'out') AS delivered
    FROM (
        SELECT url, submitted_at AS seen_at, 'in' AS side FROM crawl_requests
        UNION ALL SELECT url, arrived_at, 'out' FROM crawl_records
    ) GROUP BY ALL"""


DAILY_CRAWL_REPORT = traffic_by_period(f"{utc_day('seen_at')} AS report_day")

FEED_FRESHNESS = f"""
WITH updates AS (
    SELECT 'store' AS dataset, updated_at AS seen_at FROM doc_store
    UNION ALL SELECT 'crawl', arrived_at FROM crawl_records
    UNION ALL SELECT 'partner', arrived_at FROM partner_articles
    UNION ALL SELECT 'host:' || split_part(url, '/', 3), arrived_at FROM crawl_records
), limits AS (
    SELECT unnest(['store', 'crawl', 'partner']) AS dataset, 30 AS limit_minutes
    UNION SELECT 'host:' || split_part(url, '/', 3), 180 FROM crawl_requests WHERE split_part(url, '/', 3) <> ''
)
SELECT dataset, last_update, limit_minutes,
    CASE WHEN last_update IS NULL THEN 'missing'
        WHEN last_update < {AS_OF} - to_minutes(limit_minutes) THEN 'stale' ELSE 'ok' END AS status
FROM limits
LEFT JOIN (SELECT dataset, max(seen_at) AS last_update FROM updates WHERE seen_at <= {AS_OF} GROUP BY ALL)
    USING (dataset)"""

STORE_GROWTH = f"""
SELECT *, lag(row_count) OVER (ORDER BY checked_at) AS previous_count,
    coalesce(row_count = previous_count, false) AS alert
FROM (
    SELECT checked_at, count(doc_id) AS row_count
    FROM (SELECT {AS_OF} - to_hours(range) AS checked_at FROM range(73)) LEFT JOIN doc_store ON created_at <= checked_at
    GROUP BY ALL
)"""

TRAINING_VOLUME = f"""
WITH measured AS (
    SELECT dt, 'lines' AS measure, count(*) AS amount FROM sample_lines GROUP BY ALL
    UNION ALL SELECT dt, 'bytes', sum(strlen(raw_line)) FROM sample_lines GROUP BY ALL
    UNION ALL SELECT dt, 'feature_names', count(*) FROM ({FEATURE_COUNTS}) GROUP BY ALL
), expected AS (
    SELECT DATE '2024-01-26' + CAST(range AS INTEGER) AS dt, measure, CAST(minimum AS BIGINT) AS floor_value
    FROM range(5), (VALUES ('lines', 100), ('bytes', 10000), ('feature_names', 10)) floors(measure, minimum)
)
SELECT dt, measure, CAST(coalesce(amount, 0) AS BIGINT) AS observed, floor_value, observed >= floor_value AS passed
FROM expected LEFT JOIN measured USING (dt, measure)"""
