"""DuckDB reference SQL for the text corpus queries."""

from contentrec.queries.shared_sql import (
    DOCUMENT_TEXT,
    forward_index,
    strip,
    terms,
    tokens,
    utc_day,
)

_SENTENCE_END = r"[.!?\n\x{0964}\x{3002}\x{FF01}\x{FF1F}]"
_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"

ANNOTATED_TEXT = f"""
WITH found AS (
    SELECT doc_id, count(*) AS term_count, string_agg(term, ' ' ORDER BY place) AS terms
    FROM ({terms("doc_store")}) GROUP BY ALL
)
SELECT doc_id,
    len([1 FOR piece IN regexp_split_to_array({DOCUMENT_TEXT}, '{_SENTENCE_END}')
        IF regexp_matches(piece, '{_WORD_CHARACTER}')]) AS sentence_count,
    len({tokens(DOCUMENT_TEXT)}) AS token_count, coalesce(term_count, 0) AS term_count, coalesce(terms, '') AS terms
FROM doc_store LEFT JOIN found USING (doc_id)"""

ARTICLE_CORPUS = f"""
SELECT doc_id, array_to_string(words, ' ') AS tokens, len(words) AS token_count
FROM (SELECT doc_id, {tokens(DOCUMENT_TEXT)} AS words FROM doc_store) WHERE len(words) > 0"""

CORPUS_IDF = f"""
SELECT term, df, ln(((SELECT count(*) FROM doc_store) + 1) / (df + 1)) AS idf
FROM (SELECT term, count(DISTINCT doc_id) AS df FROM ({terms("doc_store")}) GROUP BY ALL)"""

FORWARD_INDEX = forward_index("doc_store")

INVERTED_INDEX = f"""
SELECT term, block_no, df, string_agg(doc_id || ':' || tf, ' ' ORDER BY doc_id) AS postings FROM (
    SELECT *, (row_number() OVER (PARTITION BY term ORDER BY doc_id) - 1) // 1000 AS block_no,
        count(*) OVER (PARTITION BY term) AS df
    FROM ({FORWARD_INDEX})
) GROUP BY ALL"""

DOCUMENT_WEIGHTS = f"""
SELECT doc_id, count(term) AS distinct_terms, coalesce(sqrt(sum(weight * weight)), 0) AS l2_norm
FROM doc_store LEFT JOIN ({FORWARD_INDEX}) USING (doc_id) GROUP BY ALL"""

_TEXTRANK_STEPS = ",".join(f"""
    scores_{step} AS (
        SELECT e.doc_id, e.other AS term, 0.15 + 0.85 * sum(score / degree) AS score
        FROM edges e JOIN scores_{step - 1} s ON e.doc_id = s.doc_id AND e.term = s.term GROUP BY ALL
    )""" for step in range(1, 11))

TEXTRANK_KEYWORDS = f"""
WITH steps AS (
    SELECT doc_id, term, lead(term) OVER (PARTITION BY doc_id ORDER BY place) AS other FROM ({terms("doc_store")})
), edges AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id, term) AS degree
    FROM (SELECT * FROM steps UNION SELECT doc_id, other, term FROM steps) WHERE term <> other
), scores_0 AS (SELECT DISTINCT doc_id, term, CAST(1 AS DOUBLE) AS score FROM steps), {_TEXTRANK_STEPS}
SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, keyword) AS list_rank FROM (
    SELECT doc_id, term AS keyword, coalesce(s.score, 0.15) AS score
    FROM scores_0 LEFT JOIN scores_10 s USING (doc_id, term)
) QUALIFY list_rank <= 10"""

KEYWORD_RELATIONS = f"""
WITH keywords AS (SELECT doc_id, keyword, count(*) OVER (PARTITION BY keyword) AS docs FROM ({TEXTRANK_KEYWORDS})),
pairs AS (
    SELECT a.keyword, b.keyword AS other_keyword, count(*) AS shared_docs,
        count(*) / (max(a.docs + b.docs) - count(*)) AS strength
    FROM keywords a JOIN keywords b ON a.doc_id = b.doc_id AND a.keyword <> b.keyword GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY strength DESC, shared_docs DESC, other_keyword) AS list_rank
FROM pairs QUALIFY list_rank <= 10"""

HOT_LISTS = f"""
SELECT list_name, phrase, row_number() OVER (PARTITION BY list_name ORDER BY min(line_no)) AS list_rank
FROM (SELECT file_name AS list_name, {strip("raw_line")} AS phrase, line_no FROM config_lines)
WHERE starts_with(list_name, 'hot_') AND phrase <> '' GROUP BY list_name, phrase"""

HOT_TOPICS = f"""
WITH dated AS (
    SELECT DISTINCT doc_id, term, {utc_day("published_at")} AS published_on
    FROM ({terms("doc_store")}) JOIN doc_store USING (doc_id)
), counts AS (
    SELECT term, count(*) FILTER (published_on = DATE '2024-01-30') AS day_docs,
        count(*) FILTER (published_on BETWEEN DATE '2024-01-25' AND DATE '2024-01-29') AS prior_docs
    FROM dated GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY burst DESC, day_docs DESC, term) AS list_rank,
    term IN (SELECT lower(phrase) FROM ({HOT_LISTS})) AS on_hot_list
FROM (SELECT *, 5 * (day_docs + 1) / (prior_docs + 5) AS burst FROM counts WHERE day_docs > 0)
QUALIFY list_rank <= 100"""
