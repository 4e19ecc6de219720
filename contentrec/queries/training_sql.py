"""DuckDB reference SQL for the training data queries."""

from contentrec.queries.shared_sql import (
    parse_decimal,
    parse_integer,
    item_name,
    strip,
    item_value,
)

_SAMPLES_SQL = """
SELECT s.*, d.dump_id, d.score, d.ts, d.item_ts, d.features
FROM (SELECT dt, user_id, request_id, item_id, max(if(clicked, 1, 0)) AS label FROM session_logs GROUP BY ALL) s
JOIN feature_dumps d ON s.user_id = d.user_id AND s.request_id = d.request_id AND s.item_id = d.item_id
    AND d.dt BETWEEN s.dt - 2 AND s.dt
QUALIFY row_number() OVER (
    PARTITION BY s.dt, s.user_id, s.request_id, s.item_id ORDER BY d.ts DESC, d.dump_id DESC
) = 1"""

LABELLED_IMPRESSIONS = f"SELECT dt, user_id, request_id, item_id, dump_id, score, label FROM ({_SAMPLES_SQL})"

_DENSE_FEATURES_SQL = f"""
SELECT *, if(high = low, finite - low, (finite - low) / (high - low)) AS norm_score,
    if(item_ts > ts, 0, (epoch_us(ts) - epoch_us(item_ts)) / 3600000000) AS age_hours,
    CAST(hour(make_timestamp(epoch_us(ts))) AS INTEGER) AS hour_of_day
FROM (
    SELECT *, min(finite) OVER request AS low, max(finite) OVER request AS high
    FROM (SELECT *, if(isfinite(score), score, NULL) AS finite FROM ({_SAMPLES_SQL}))
    WINDOW request AS (PARTITION BY dt, user_id, request_id)
)"""

DENSE_FEATURES = f"SELECT dt, user_id, request_id, item_id, norm_score, age_hours, hour_of_day FROM ({_DENSE_FEATURES_SQL})"

DAILY_AUC = f"""
WITH ranked AS (
    SELECT dt, label,
        rank() OVER (PARTITION BY dt ORDER BY score) + (count(*) OVER (PARTITION BY dt, score) - 1) / 2 AS place
    FROM ({_SAMPLES_SQL}) WHERE isfinite(score)
)
SELECT dt, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    (sum(place * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY dt"""


def _build_dictionary_sql(feature_names_sql: str) -> str:
    """Build SQL that extends the manually maintained dictionary from a ``(feature_name, first_day)`` query."""
    return f"""
    WITH given AS (
        SELECT line_no, fields[1] AS feature_name, {parse_integer("fields[2]")} AS feature_id
        FROM (SELECT *, string_split({strip("raw_line")}, chr(9)) AS fields FROM config_lines)
        WHERE file_name = 'feature_dict' AND feature_id IS NOT NULL
    ), known AS (SELECT feature_name, arg_max(feature_id, line_no) AS old_id FROM given GROUP BY ALL)
    SELECT feature_name,
        coalesce(old_id, (SELECT greatest(max(feature_id), 0) FROM given)
            + row_number() OVER (PARTITION BY old_id ORDER BY first_day, feature_name)) AS feature_id,
        old_id IS NULL AS is_new, first_day IS NOT NULL AS in_run
    FROM known FULL JOIN ({feature_names_sql}) USING (feature_name)"""


def _build_encoded_features_sql(first_day: str) -> str:
    return f"""
    WITH listed AS (
        SELECT *, list_concat(features, [
            struct_pack(feature_name := 'norm_score', feature_value := norm_score),
            struct_pack(feature_name := 'age_hours', feature_value := age_hours),
            struct_pack(feature_name := 'hour_of_day', feature_value := hour_of_day)
        ]) AS entries
        FROM ({_DENSE_FEATURES_SQL}) WHERE dt BETWEEN DATE '{first_day}' AND DATE '2024-01-30'
    ), usable AS (
        SELECT * FROM (
            SELECT dt, user_id, request_id, item_id, label, generate_subscripts(entries, 1) AS place,
                unnest(entries, recursive := true)
            FROM listed
        ) WHERE feature_name IS NOT NULL AND isfinite(feature_value)
        QUALIFY place = max(place) OVER (PARTITION BY dt, user_id, request_id, item_id, feature_name)
    )
    SELECT * FROM usable
    JOIN ({_build_dictionary_sql("SELECT feature_name, min(dt) AS first_day FROM usable GROUP BY ALL")}) USING (feature_name)"""


# Omits the `kept` column, which comes from pseudorandom downsampling.
TRAINING_DAY_FEATURES = f"""
SELECT user_id, request_id, item_id, feature_name, label, feature_id, feature_value
FROM ({_build_encoded_features_sql("2024-01-30")})"""

BACKFILL_COVERAGE = f"""
SELECT dt, feature_name, feature_id,
    count(*) FILTER (label = 1) AS positive_count, count(*) FILTER (label = 0) AS other_count,
    count(*) FILTER (label = 1 AND feature_value > 0) AS positive_set,
    count(*) FILTER (label = 0 AND feature_value > 0) AS other_set
FROM ({_build_encoded_features_sql("2024-01-26")}) GROUP BY ALL"""

SAMPLE_ENTRIES = f"""
WITH lines AS (SELECT *, string_split({strip("raw_line")}, chr(9)) AS fields FROM sample_lines),
entries AS (
    SELECT sample_id, place, {item_name("item")} AS feature_name, {item_value("item")} AS value_text,
        {parse_decimal("value_text")} AS feature_value
    FROM (
        SELECT sample_id, generate_subscripts(fields[3:], 1) AS place,
            unnest([{strip("x")} FOR x IN fields[3:]]) AS item
        FROM lines
    )
), judged AS (
    SELECT *, CASE WHEN len(fields) < 2 THEN 'too_few_fields'
        WHEN sample_id IN (SELECT sample_id FROM entries WHERE feature_name = '' OR feature_value IS NULL)
        THEN 'bad_feature' END AS reject_reason
    FROM lines
)
SELECT j.sample_id, CAST(coalesce(place, 0) AS INTEGER) AS feature_pos, reject_reason,
    if(reject_reason IS NULL, fields[1], NULL) AS request_id, if(reject_reason IS NULL, fields[2], NULL) AS label,
    feature_name, feature_value, value_text, dt
FROM judged j LEFT JOIN entries e ON if(reject_reason IS NULL, j.sample_id, NULL) = e.sample_id"""

PARSED_SAMPLES = f"SELECT * EXCLUDE (value_text, dt) FROM ({SAMPLE_ENTRIES})"

_VALID_ENTRIES_SQL = f"SELECT * FROM ({SAMPLE_ENTRIES}) WHERE reject_reason IS NULL"

FEATURE_COUNTS = f"SELECT dt, feature_name, count(*) AS occurrences FROM ({_VALID_ENTRIES_SQL}) WHERE feature_pos > 0 GROUP BY ALL"

FEATURE_COVERAGE = f"""
WITH entries AS ({_VALID_ENTRIES_SQL})
SELECT false AS is_total, feature_name,
    count(*) FILTER (label = '1') AS positive_count, count(*) FILTER (label <> '1') AS other_count,
    count(*) FILTER (label = '1' AND feature_value > 0) AS positive_set,
    count(*) FILTER (label <> '1' AND feature_value > 0) AS other_set
FROM entries WHERE feature_pos > 0 GROUP BY feature_name
UNION ALL SELECT true, 'total', n, n, n, n FROM (SELECT count(DISTINCT sample_id) AS n FROM entries)"""

EXTENDED_DICTIONARY = _build_dictionary_sql(
    f"SELECT DISTINCT feature_name, 0 AS first_day FROM ({FEATURE_COUNTS})"
)

ENCODED_SAMPLES = f"""
SELECT sample_id, dt,
    concat(label, string_agg(' ' || feature_id || ':' || value_text, '' ORDER BY feature_id)) AS encoded_line
FROM (
    SELECT * FROM ({_VALID_ENTRIES_SQL}) LEFT JOIN ({EXTENDED_DICTIONARY}) USING (feature_name)
    QUALIFY feature_pos = max(feature_pos) OVER (PARTITION BY sample_id, feature_id)
) GROUP BY sample_id, dt, label"""

ROLLING_SPLIT = f"""
SELECT run_mode, sample_id, dt,
    if(run_mode = 'measure' AND dt = DATE '2024-01-30', 'test', 'train') AS data_split, label
FROM (SELECT *, unnest(['measure', 'production']) AS run_mode FROM ({_VALID_ENTRIES_SQL}) WHERE feature_pos <= 1)
WHERE dt BETWEEN DATE '2024-01-28' AND DATE '2024-01-30'"""
