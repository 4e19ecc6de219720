"""DuckDB reference SQL for the similarity queries. All searches are brute force."""

from contentrec.queries.corpus_sql import HOT_LISTS
from contentrec.queries.shared_sql import (
    AS_OF,
    LAST_MIDNIGHT,
    connected_components,
    cosines,
    parse_decimal,
    forward_index,
    story_clusters,
    strip,
    terms,
    unit_vectors,
)
from contentrec.queries.tagging_sql import PARTNER_ARTICLES

NEIGHBOR_EDGES = f"""
WITH lines AS (
    SELECT line_id, string_split({strip("raw_line")}, chr(9)) AS fields
    FROM neighbor_lines WHERE {strip("raw_line")} <> ''
), entries AS (
    SELECT line_id, place, split_part(entry, ',', 1) AS other_id, {parse_decimal("split_part(entry, ',', 4)")} AS score
    FROM (SELECT line_id, generate_subscripts(fields[4:], 1) AS place, unnest(fields[4:]) AS entry FROM lines)
)
SELECT line_id, CAST(coalesce(place, 0) AS INTEGER) AS list_pos, fields[1] AS doc_id, fields[2] AS weight_1,
    fields[3] AS weight_2, other_id, score
FROM lines LEFT JOIN (SELECT * FROM entries WHERE other_id <> '' AND score IS NOT NULL) USING (line_id)"""

RERANKED_EDGES = f"""
SELECT line_id,
    if(list_pos = 0, 0, row_number() OVER (PARTITION BY line_id ORDER BY score DESC, list_pos)) AS list_rank,
    doc_id, other_id, score
FROM (SELECT * REPLACE (if(score >= 0.7, -score, score) AS score) FROM ({NEIGHBOR_EDGES}))"""

RELATED_RECORDS = f"""
SELECT doc_id, count(other_id) AS neighbor_count,
    coalesce(string_agg(other_id || ',' || CAST(round(score * 1000) AS BIGINT), ';' ORDER BY list_rank), '') AS related
FROM (SELECT * FROM ({RERANKED_EDGES}) QUALIFY line_id = max(line_id) OVER (PARTITION BY doc_id)) GROUP BY ALL"""

SIMILARITY_EDGES = f"""
SELECT cluster_level, line_id, list_pos, doc_id, other_id, score
FROM ({NEIGHBOR_EDGES}) JOIN (VALUES (1, 0.95), (2, 0.9)) levels(cluster_level, threshold) ON score > threshold"""


def _clusters_by_level(pairs_sql: str, score_expr: str) -> str:
    edge_queries = (
        f"SELECT * FROM ({pairs_sql}) WHERE {score_expr} > {threshold}"
        for threshold in (0.95, 0.9)
    )
    return " UNION ALL ".join(
        f"SELECT {level} AS cluster_level, * FROM ({connected_components(edges_sql)})"
        for level, edges_sql in enumerate(edge_queries, 1)
    )


DUPLICATE_CLUSTERS = _clusters_by_level(NEIGHBOR_EDGES, "score")

MERGED_SIDE_RESULTS = f"""
WITH weights AS (
    SELECT doc_id, arg_max(concat(weight_1, ' ', weight_2), line_id) AS weight FROM ({NEIGHBOR_EDGES}) GROUP BY ALL
), clusters AS (
    SELECT doc_id, max(cluster_id) FILTER (cluster_level = 1) AS cluster1,
        max(cluster_id) FILTER (cluster_level = 2) AS cluster2
    FROM ({DUPLICATE_CLUSTERS}) GROUP BY ALL
)
SELECT doc_id, title, weight, cluster1, cluster2
FROM doc_store LEFT JOIN weights USING (doc_id) LEFT JOIN clusters USING (doc_id)"""

SIMILAR_PAIRS = f"SELECT * FROM ({cosines('doc_store')}) WHERE doc_id < other_id AND round(cosine, 6) > 0.8"

STORY_CLUSTERS = story_clusters("doc_store", 0.8)


def _nearest_neighbors(pairs_sql: str, key: str = "doc_id") -> str:
    return f"""
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY round(cosine, 6) DESC, other_id) AS list_rank
    FROM ({pairs_sql}) QUALIFY list_rank <= 20"""


EXACT_RELATED_LISTS = f"""
SELECT doc_id, other_id, cosine, CAST(round(direction * cosine * 1000) AS BIGINT) AS score_milli,
    row_number() OVER (PARTITION BY doc_id ORDER BY direction * round(cosine, 6) DESC, other_id) AS list_rank
FROM (SELECT *, if(round(cosine, 6) >= 0.7, -1, 1) AS direction FROM ({_nearest_neighbors(cosines("doc_store"))}))
WHERE cosine > 0"""

CLUSTERS_OF_RELATED_LISTS = _clusters_by_level(EXACT_RELATED_LISTS, "round(cosine, 6)")

_FRESH_WEIGHTS = f"""
SELECT doc_id, term, count(*) * max(idf) AS weight
FROM ({terms("fresh")}) JOIN (SELECT term, max(weight / tf) AS idf FROM known GROUP BY ALL) USING (term) GROUP BY ALL"""

_FRESH_COSINES = f"""
WITH older AS (SELECT * FROM doc_store WHERE updated_at <= {LAST_MIDNIGHT}),
fresh AS (
    SELECT * FROM doc_store ANTI JOIN ({NEIGHBOR_EDGES}) USING (doc_id)
    WHERE updated_at > {LAST_MIDNIGHT} AND updated_at <= {AS_OF}
), known AS ({forward_index("older")})
SELECT a.doc_id, b.doc_id AS other_id, sum(a.unit * b.unit) AS cosine
FROM ({unit_vectors(_FRESH_WEIGHTS)}) a JOIN ({unit_vectors("FROM known")}) b USING (term) GROUP BY ALL"""

EXACT_FRESH_RELATED_LISTS = (
    f"SELECT * FROM ({_nearest_neighbors(_FRESH_COSINES)}) WHERE cosine > 0"
)

_SEARCH_COSINES = f"""
WITH asked AS (SELECT phrase FROM ({HOT_LISTS}) UNION SELECT title FROM ({PARTNER_ARTICLES})),
fresh AS (SELECT phrase AS doc_id, phrase AS title, '' AS body FROM asked), known AS ({forward_index("doc_store")})
SELECT a.doc_id, b.doc_id AS other_id, sum(a.unit * b.unit) AS cosine
FROM ({unit_vectors(_FRESH_WEIGHTS)}) a JOIN ({unit_vectors("FROM known")}) b USING (term) GROUP BY ALL"""

TOP_SEARCH_RESULTS = f"SELECT doc_id AS query_text, other_id AS doc_id, cosine, list_rank FROM ({_nearest_neighbors(_SEARCH_COSINES)})"

_VECTOR_COSINES = """
WITH usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS entries FROM embeddings
    WHERE len([1 FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([1 FOR x IN embedding IF x <> 0]) > 0
)
SELECT a.vec_id, b.vec_id AS other_id, list_cosine_similarity(a.entries, b.entries) AS cosine
FROM usable a JOIN usable b ON len(a.entries) = len(b.entries) AND a.vec_id <> b.vec_id"""

NEAREST_VECTORS = _nearest_neighbors(_VECTOR_COSINES, "vec_id")
