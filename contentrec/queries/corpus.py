"""Queries over the full text corpus: terms, term indexes, topics, embeddings and keywords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentrec.functions.lists import join_non_null
from contentrec.functions.times import utc_midnight
from contentrec.operators import keywords, terms
from contentrec.plans import corpus
from contentrec.queries.snapshot import LAST_DAY, Snapshot
from contentrec.session import run_concurrently


def text_job_locations(spark: SparkSession, sf_dir: str, output_name: str) -> list[str]:
    """Return the store path, config path and a new output path, in the order most text jobs expect."""
    snapshot = Snapshot(spark, sf_dir)
    return [*snapshot.paths("doc_store", "config_lines"), snapshot.output(output_name)]


def annotate_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's terms in text order, with its sentence, token and term counts."""
    snapshot = Snapshot(spark, sf_dir)
    return terms.annotate(snapshot.texts(), snapshot.stop_words()).withColumn(
        "terms", join_non_null("terms", " ")
    )


def article_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the token sequences exported for embedding training, excluding documents with no tokens."""
    snapshot = Snapshot(spark, sf_dir)
    exported = corpus.export_corpus(
        spark, snapshot.path("doc_store"), snapshot.output("corpus")
    ).read("corpus")
    token_count = F.size("tokens").cast("bigint").alias("token_count")
    return exported.select(
        "doc_id", join_non_null("tokens", " ").alias("tokens"), token_count
    )


def corpus_idf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each term's document frequency and inverse document frequency over the full corpus."""
    return corpus.build_idf(spark, *text_job_locations(spark, sf_dir, "idf")).read(
        "idf"
    )


def forward_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the term frequency and TF-IDF weight for each (document, term) pair."""
    return corpus.build_forward_index(
        spark, *text_job_locations(spark, sf_dir, "forward")
    ).read("forward")


def inverted_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each term's posting list, sorted by document ID and split into blocks of 1,000."""
    return corpus.build_inverted_index(
        spark, *text_job_locations(spark, sf_dir, "inverted")
    ).read("inverted")


def document_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's distinct term count and the L2 norm of its TF-IDF vector."""
    return corpus.build_document_weights(
        spark, *text_job_locations(spark, sf_dir, "weights")
    ).read("weights")


def topic_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's distribution over 20 learned topics."""
    mixtures = corpus.learn_topics(
        spark, *text_job_locations(spark, sf_dir, "topics")
    ).read("mixtures")
    return mixtures.select(
        "doc_id", F.posexplode("mixture").alias("topic", "topic_share")
    )


def topic_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all terms for each of 20 learned topics, ranked by frequency within the topic."""
    return corpus.learn_topics(
        spark, *text_job_locations(spark, sf_dir, "topics")
    ).read("topic_terms")


def embed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a 64-dimensional embedding, trained on the corpus, for each document that has text."""
    snapshot = Snapshot(spark, sf_dir)
    return corpus.embed_documents(
        spark, snapshot.path("doc_store"), snapshot.output("embeddings")
    ).read("embeddings")


def infer_fresh_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all topic distributions and embeddings, inferring the last day's with models trained on older data only."""
    snapshot = Snapshot(spark, sf_dir)
    cutoff = utc_midnight(LAST_DAY)
    (store, config, topics), embeddings = text_job_locations(
        spark, sf_dir, "topics"
    ), snapshot.output("embeddings")
    trained_versions = run_concurrently(
        spark,
        lambda: corpus.learn_topics(spark, store, config, topics, as_of=cutoff),
        lambda: corpus.embed_documents(spark, store, embeddings, as_of=cutoff),
    )
    inferred = corpus.infer_documents(
        spark, store, topics, embeddings, snapshot.output("inferred"), since=cutoff
    )
    documents = snapshot.documents().select(
        "doc_id", (F.col("updated_at") > cutoff).alias("is_fresh")
    )
    for trained, name in zip(trained_versions, ("mixtures", "embeddings")):
        documents = documents.join(
            trained.read(name).union(inferred.read(name)), "doc_id", "left"
        )
    return documents.withColumnRenamed("mixture", "topic_shares")


def textrank_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's top 10 keywords by TextRank over its term adjacency graph."""
    snapshot = Snapshot(spark, sf_dir)
    extracted = keywords.textrank_keywords(snapshot.texts(), snapshot.stop_words())
    exploded = extracted.select("doc_id", F.posexplode_outer("keywords")).filter(
        F.isnotnull("pos")
    )
    return exploded.select(
        "doc_id", "col.*", (F.col("pos") + 1).cast("bigint").alias("list_rank")
    )


def keyword_relations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each keyword's top 10 related keywords by co-occurrence within articles."""
    return corpus.relate_keywords(
        spark, *text_job_locations(spark, sf_dir, "relations")
    ).read("relations")


def keyword_relations_by_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top co-occurring keywords within each learned topic's articles."""
    return corpus.relate_keywords_by_topic(
        spark, *text_job_locations(spark, sf_dir, "relations")
    ).read("relations")


def load_hot_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ranked phrases from all trending lists."""
    snapshot = Snapshot(spark, sf_dir)
    return corpus.load_hot_lists(
        spark, snapshot.path("config_lines"), snapshot.output("hot-lists")
    ).read("hot_lists")


def hot_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 terms by burst score, comparing the last day with the previous five days."""
    return corpus.find_hot_topics(
        spark, *text_job_locations(spark, sf_dir, "hot-topics"), LAST_DAY
    ).read("hot_topics")
