"""DuckDB expressions and subqueries shared by the reference queries."""

AS_OF = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"
LAST_MIDNIGHT = "TIMESTAMPTZ '2024-01-30 00:00:00+00'"


def strip(text: str) -> str:
    """Build SQL that trims leading and trailing ASCII whitespace."""
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def parse_decimal(text: str) -> str:
    """Build SQL that parses a finite decimal number, returning null for invalid input."""
    return rf"""(CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END)"""


def parse_integer(text: str) -> str:
    """Build SQL that parses an integer, returning null for invalid input."""
    return rf"(CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN TRY_CAST({text} AS BIGINT) END)"


def item_name(item: str) -> str:
    """Build SQL that extracts the text before the last colon, or an empty string if there is no colon."""
    return f"regexp_extract({item}, '(?s)^(.*):', 1)"


def item_value(item: str) -> str:
    """Build SQL that extracts the text after the last colon."""
    return f"regexp_extract({item}, '[^:]*$')"


def join_non_null(values: str, separator: str = "';'") -> str:
    """Build SQL that concatenates non-null elements, returning an empty string if there are none."""
    return f"coalesce(list_aggregate({values}, 'string_agg', {separator}), '')"


def join_distinct(values: str) -> str:
    """Build SQL that deduplicates, sorts and concatenates non-null elements."""
    return join_non_null(f"list_sort(list_distinct({values}))")


def utc_day(timestamp: str) -> str:
    """Build SQL that converts a timestamp to its UTC date."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def utc_hour(timestamp: str) -> str:
    """Build SQL that truncates a timestamp to the UTC hour."""
    return f"to_timestamp(floor(epoch({timestamp}) / 3600) * 3600)"


def tokens(text: str) -> str:
    """Build SQL that tokenises text. Runs of Han characters are padded with spaces, then split into bigrams."""
    han_pattern = r"[\x{4E00}-\x{9FFF}]"
    word_pattern = r"[\p{L}\p{M}\p{N}]+"
    runs = rf"regexp_extract_all(regexp_replace(lower({text}), '{han_pattern}+', ' \0 ', 'g'), '{word_pattern}')"
    return f"""flatten([CASE WHEN regexp_matches(run, '^{han_pattern}{han_pattern}')
        THEN [substr(run, place, 2) FOR place IN range(1, length(run))] ELSE [run] END FOR run IN {runs}])"""


DOCUMENT_TEXT = "concat(title, chr(10), body)"

STOP_WORDS = f"SELECT lower({strip('raw_line')}) FROM config_lines WHERE file_name = 'stop_words'"


def terms(table: str, key: str = "doc_id", text: str = DOCUMENT_TEXT) -> str:
    """Build SQL returning ``(key, place, term)`` for each token in a table's text, excluding stop words."""
    return f"""
    SELECT * FROM (
        SELECT {key}, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS term
        FROM (SELECT {key}, {tokens(text)} AS tokens FROM {table})
    ) WHERE term NOT IN ({STOP_WORDS})"""


def margins(
    model_name: str, table: str, key: str = "doc_id", text: str = DOCUMENT_TEXT
) -> str:
    """Build SQL returning ``(key, class_label, margin)`` for each text and each label of a pretrained model."""
    return f"""
    WITH model AS (SELECT * FROM model_weights WHERE model_name = '{model_name}'),
    biases AS (SELECT class_label, sum(if(term = '<bias>', weight, 0)) AS bias FROM model GROUP BY ALL),
    sums AS (
        SELECT {key}, class_label, sum(weight) AS total
        FROM (SELECT DISTINCT {key}, term FROM ({terms(table, key, text)})) JOIN model USING (term) GROUP BY ALL
    )
    SELECT {key}, class_label, bias + coalesce(total, 0) AS margin
    FROM (SELECT {key}, class_label, bias FROM {table}, biases) LEFT JOIN sums USING ({key}, class_label)"""


def forward_index(table: str) -> str:
    """Build SQL returning ``(doc_id, term, tf, weight)``, with TF-IDF document frequencies from the same table."""
    return f"""
    SELECT *, tf * ln(((SELECT count(*) FROM {table}) + 1) / (count(*) OVER (PARTITION BY term) + 1)) AS weight
    FROM (SELECT doc_id, term, count(*) AS tf FROM ({terms(table)}) GROUP BY ALL)"""


def unit_vectors(weights_sql: str) -> str:
    """Build SQL that L2-normalises the term weights of ``weights_sql``, returning ``(doc_id, term, unit)``."""
    return f"""
    SELECT doc_id, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY doc_id)) AS unit
    FROM ({weights_sql}) WHERE weight > 0"""


def cosines(table: str) -> str:
    """Build brute-force SQL returning ``(doc_id, other_id, cosine)`` for all ordered pairs that share a term."""
    return f"""
    WITH vectors AS ({unit_vectors(forward_index(table))})
    SELECT a.doc_id, b.doc_id AS other_id, sum(a.unit * b.unit) AS cosine
    FROM vectors a JOIN vectors b ON a.term = b.term AND a.doc_id <> b.doc_id GROUP BY ALL"""


def connected_components(edges_sql: str) -> str:
    """Build SQL returning ``(doc_id, cluster_id, cluster_size)`` from a query of ``(doc_id, other_id)`` edges."""
    return f"""
    WITH RECURSIVE given AS (SELECT doc_id, other_id FROM ({edges_sql}) WHERE doc_id <> other_id),
    both_ways AS (SELECT * FROM given UNION SELECT other_id, doc_id FROM given),
    reaches AS (
        SELECT doc_id, doc_id AS origin FROM both_ways
        UNION
        SELECT other_id, origin FROM reaches JOIN both_ways USING (doc_id) WHERE origin < other_id
    )
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
    FROM (SELECT doc_id, min(origin) AS cluster_id FROM reaches GROUP BY ALL)"""


def story_clusters(table: str, threshold: float) -> str:
    """Build SQL returning ``(doc_id, cluster_id, cluster_size)`` for every document in a table."""
    edges_sql = f"SELECT * FROM ({cosines(table)}) WHERE round(cosine, 6) > {threshold}"
    return f"""
    SELECT doc_id, coalesce(cluster_id, doc_id) AS cluster_id, coalesce(cluster_size, 1) AS cluster_size
    FROM {table} LEFT JOIN ({connected_components(edges_sql)}) USING (doc_id)"""
