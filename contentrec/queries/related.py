"""Queries that find related articles, near-duplicates and stories from text, vectors or precomputed lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentrec.functions.lists import join_non_null
from contentrec.functions.times import DAY
from contentrec.operators import related as lists
from contentrec.operators import term_similarity
from contentrec.operators.terms import TermIndex
from contentrec.operators.vector_similarity import nearest_by_vector
from contentrec.plans import related, search
from contentrec.queries.corpus import text_job_locations
from contentrec.queries.snapshot import AS_OF, Snapshot
from contentrec.sources import schemas
from contentrec.sources.config import parse_hot_lists
from contentrec.sources.feeds import PARTNER_FEED, filter_accepted, parse_partner_lines
from contentrec.sources.neighbors import read_neighbor_lists

_TERM_NEIGHBOR_COLUMNS = ("doc_id", "other_id", "cosine", "score_milli", "list_rank")
_VECTOR_NEIGHBOR_COLUMNS = ("doc_id", "other_id", "list_rank", "cosine", "score_milli")


def _read_snapshot_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_neighbor_lists(spark, Snapshot(spark, sf_dir).path("neighbor_lines"))


def _read_snapshot_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Snapshot(spark, sf_dir).read("embeddings", schemas.EMBEDDINGS)


def parse_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse adjacency lists into scored edges. A list with no edges yields one row at position 0."""
    edges = (
        _read_snapshot_neighbors(spark, sf_dir)
        .select("*", F.inline_outer("edges"))
        .fillna({"list_pos": 0})
    )
    return edges.select(
        "line_id", "list_pos", "doc_id", "weight_1", "weight_2", "other_id", "score"
    )


def rerank_related(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rerank each adjacency list for serving, negating near-duplicate scores so they sort last."""
    edges = _read_snapshot_neighbors(spark, sf_dir).select(
        "line_id", "doc_id", F.posexplode_outer(lists.reranked("edges"))
    )
    return edges.select(
        "line_id",
        F.zeroifnull(F.col("pos") + 1).cast("bigint").alias("list_rank"),
        "doc_id",
        "col.*",
    )


def export_related(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each document's last adjacency list as a serving record, with scores scaled by 1000."""
    data = Snapshot(spark, sf_dir)
    records = related.export_neighbor_lists(
        spark, data.path("neighbor_lines"), data.output("related")
    ).read("records")
    entries = F.transform(
        "related",
        lambda entry: F.concat_ws(",", entry["other_id"], entry["score_milli"]),
    )
    neighbor_count = F.size("related").cast("bigint").alias("neighbor_count")
    return records.select(
        "doc_id", neighbor_count, join_non_null(entries).alias("related")
    )


def similarity_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the adjacency list edges that link near-duplicates, at both clustering levels."""
    edges = lists.similarity_edges(_read_snapshot_neighbors(spark, sf_dir))
    return edges.select(
        "cluster_level", "line_id", "list_pos", "doc_id", "other_id", "score"
    )


def duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return connected components of near-duplicates at both levels, each labelled by its minimum document ID."""
    data = Snapshot(spark, sf_dir)
    return related.cluster_duplicates(
        spark, data.path("neighbor_lines"), data.output("duplicates")
    ).read("clusters")


def merge_side_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich every stored document with the weight and two cluster IDs derived from the adjacency lists."""
    data = Snapshot(spark, sf_dir)
    merged = related.merge_neighbor_results(
        spark, *data.paths("doc_store", "neighbor_lines"), data.output("merged")
    )
    return merged.read("documents").select(
        "doc_id", "title", "weight", "cluster1", "cluster2"
    )


def similar_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all pairs of stored documents with TF-IDF cosine similarity above 0.8."""
    data = Snapshot(spark, sf_dir)
    index = TermIndex.build(data.texts(), data.stop_words())
    return term_similarity.SimilarDocuments.find(
        term_similarity.index_vectors(index)
    ).pairs()


def story_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a story cluster, its connected component in the similarity graph."""
    return related.cluster_stories(
        spark, *text_job_locations(spark, sf_dir, "stories")
    ).read("clusters")


def build_related_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each article's exact 20 nearest neighbors, with near-duplicates ranked last."""
    version = related.build_related_lists(
        spark, *text_job_locations(spark, sf_dir, "related"), exact=True
    )
    return version.read("neighbors").select(*_TERM_NEIGHBOR_COLUMNS)


def related_lists_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build related lists using the linear-time approximate search for very large stores.

    A low-similarity neighbor may be replaced by a less similar one.
    """
    version = related.build_related_lists(
        spark, *text_job_locations(spark, sf_dir, "related"), exact=False
    )
    return version.read("neighbors").select(*_TERM_NEIGHBOR_COLUMNS)


def search_term_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact top 20 stored articles for each trending phrase and partner headline."""
    data = Snapshot(spark, sf_dir)
    index = search.build_search_index(
        spark, *text_job_locations(spark, sf_dir, "search-index")
    )
    headlines = filter_accepted(
        parse_partner_lines(PARTNER_FEED.read(spark, data.path("partner_articles")))
    ).select("title")
    queries = (
        parse_hot_lists(data.config())
        .select("phrase")
        .union(headlines)
        .toDF("query_text")
    )
    return search.best_articles(index, queries, k=20)


def cluster_related_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at both levels, using related lists built from the stored text."""
    store_path, config_path, related_path = text_job_locations(spark, sf_dir, "related")
    related.build_related_lists(
        spark, store_path, config_path, related_path, exact=True
    )
    return related.cluster_duplicates(
        spark, related_path, Snapshot(spark, sf_dir).output("duplicates")
    ).read("clusters")


def related_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find related older articles for the last day's documents that have no related list yet."""
    data = Snapshot(spark, sf_dir)
    store_path, neighbors_path, config_path = data.paths(
        "doc_store", "neighbor_lines", "config_lines"
    )
    index_path = data.output("search-index")
    search.build_search_index(spark, store_path, config_path, index_path, AS_OF - DAY)
    version = related.relate_fresh_documents(
        spark, store_path, index_path, neighbors_path, data.output("related"), AS_OF
    )
    return version.read("neighbors").drop("score_milli")


def related_by_vector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each input vector's exact 20 nearest neighbors by cosine similarity."""
    return nearest_by_vector(
        _read_snapshot_embeddings(spark, sf_dir), "vec_id", "embedding", exact=True
    )


def related_by_vector_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each input vector's 20 approximate nearest neighbors from the probed hash buckets."""
    return nearest_by_vector(
        _read_snapshot_embeddings(spark, sf_dir), "vec_id", "embedding"
    )


def related_by_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's 20 nearest neighbors by learned topic distribution."""
    version = related.relate_by_topics(
        spark, *text_job_locations(spark, sf_dir, "related")
    )
    return version.read("neighbors").select(*_VECTOR_NEIGHBOR_COLUMNS)


def related_by_embedding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's 20 nearest neighbors by learned embedding."""
    data = Snapshot(spark, sf_dir)
    version = related.relate_by_embedding(
        spark, data.path("doc_store"), data.output("related")
    )
    return version.read("neighbors").select(*_VECTOR_NEIGHBOR_COLUMNS)
