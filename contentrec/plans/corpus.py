"""Text analysis jobs over the document store: term indexes, topics, embeddings, keywords and trends."""

from datetime import date, datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentrec.functions.lists import join_non_null
from contentrec.functions.text import document_text
from contentrec.functions.times import timestamp_literal
from contentrec.models.embeddings import (
    DIMENSIONS,
    Contexts,
    fit_word_vectors,
    infer_embeddings,
)
from contentrec.models.external import apply_model
from contentrec.models.topics import (
    TOPIC_COUNT,
    Sampling,
    dominant_topic,
    fit_topics,
    infer_mixtures,
    ranked_terms,
)
from contentrec.operators import keywords, terms
from contentrec.operators.terms import TermIndex
from contentrec.session import run_concurrently
from contentrec.sources.config import parse_hot_lists, read_config, stop_words
from contentrec.sources.keyed import read_documents
from contentrec.sources.scratch import materialize
from contentrec.sources.tables import spread
from contentrec.sources.versions import (
    Version,
    publish_table,
    require_latest_version,
    publishing,
)


def read_documents_as_of(
    spark: SparkSession, store: str, as_of: datetime | None = None
) -> DataFrame:
    """Read documents for tokenisation, optionally limited to those last updated at or before ``as_of``."""
    documents = spread(read_documents(spark, store), "doc_id")
    return (
        documents.filter(F.col("updated_at") <= timestamp_literal(as_of))
        if as_of
        else documents
    )


def read_texts(
    spark: SparkSession, store: str, config: str, as_of: datetime | None = None
) -> tuple[DataFrame, list[str]]:
    """Return the documents from ``read_documents_as_of`` and the configured stop words."""
    return read_documents_as_of(spark, store, as_of), stop_words(
        read_config(spark, config)
    )


def annotate_documents(
    spark: SparkSession, store: str, output: str, loader: str, annotation_type: str
) -> Version:
    """Apply a user-supplied pretrained language model to every document and publish the ``annotations``.

    ``loader`` is the ``module:function`` path of a function that loads the model. The model takes a list of
    texts and returns one value of the SQL type ``annotation_type`` per text.
    """
    annotation = apply_model(
        document_text(), resolve_name(loader), annotation_type
    ).alias("annotation")
    return publish_table(
        output,
        "annotations",
        spread(read_documents(spark, store), "doc_id").select("doc_id", annotation),
    )


def build_idf(spark: SparkSession, store: str, config: str, output: str) -> Version:
    """Publish the document frequency and ``idf`` of every term."""
    documents, stop_word_list = read_texts(spark, store, config)
    idf = terms.inverse_document_frequency(
        terms.distinct_terms(documents, stop_word_list), documents.count()
    )
    return publish_table(output, "idf", idf)


def build_forward_index(
    spark: SparkSession, store: str, config: str, output: str
) -> Version:
    """Publish the ``forward`` index of TF-IDF weights per document and term."""
    return publish_table(
        output, "forward", TermIndex.build(*read_texts(spark, store, config)).forward()
    )


def build_inverted_index(
    spark: SparkSession, store: str, config: str, output: str
) -> Version:
    """Publish the ``inverted`` index, with posting lists split into bounded blocks and sorted by term and block."""
    term_counts = materialize(terms.term_counts(*read_texts(spark, store, config)))
    return publish_table(output, "inverted", terms.inverted_index(term_counts))


def build_document_weights(
    spark: SparkSession, store: str, config: str, output: str
) -> Version:
    """Publish each document's distinct term count and vector norm as ``weights``."""
    documents, stop_word_list = read_texts(spark, store, config)
    return publish_table(
        output,
        "weights",
        terms.document_weights(
            documents, TermIndex.build(documents, stop_word_list).forward()
        ),
    )


def write_corpus(
    version: Version, store: str, as_of: datetime | None = None
) -> DataFrame:
    """Write each document's tokens as ``corpus``."""
    return version.write(
        "corpus",
        terms.article_corpus(read_documents_as_of(version.spark, store, as_of)),
    )


def export_corpus(spark: SparkSession, store: str, output: str) -> Version:
    """Publish each document's ID and tokens as the ``corpus`` table and as plain-text ``lines``."""
    with publishing(spark, output) as version:
        corpus = write_corpus(version, store)
        version.write_lines(
            "lines",
            corpus.select(F.concat_ws("\t", "doc_id", join_non_null("tokens", " "))),
        )
    return version


def write_embeddings(
    version: Version, corpus: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Train on a materialized corpus and write the ``word_vectors`` and document ``embeddings``."""
    fit_result, version.notes["dimensions"] = (
        fit_word_vectors(corpus, Contexts(dimensions)),
        dimensions,
    )
    version.write("word_vectors", fit_result.model)
    return version.write("embeddings", fit_result.documents)


def embed_documents(
    spark: SparkSession,
    store: str,
    output: str,
    dimensions: int = DIMENSIONS,
    as_of: datetime | None = None,
) -> Version:
    """Train and publish ``word_vectors`` and ``embeddings`` for documents with text, optionally up to ``as_of``."""
    with publishing(spark, output) as version:
        write_embeddings(version, write_corpus(version, store, as_of), dimensions)
    return version


def write_topic_mixtures(
    version: Version,
    documents: DataFrame,
    stop_word_list: list[str],
    topics: int = TOPIC_COUNT,
) -> DataFrame:
    """Fit a topic model and write the per-term ``topic_counts`` and per-document topic ``mixtures``."""
    fit_result = fit_topics(
        terms.with_terms(documents, stop_word_list), Sampling(topics)
    )
    version.notes |= {"topics": topics, "stop_words": stop_word_list}
    version.write("topic_counts", fit_result.model)
    return version.write("mixtures", fit_result.documents)


def learn_topics(
    spark: SparkSession,
    store: str,
    config: str,
    output: str,
    topics: int = TOPIC_COUNT,
    as_of: datetime | None = None,
) -> Version:
    """Fit a topic model on all documents, or on those last updated at or before ``as_of``.

    Publishes ``mixtures`` for documents that have terms, and each topic's ranked ``topic_terms``.
    """
    with publishing(spark, output) as version:
        write_topic_mixtures(version, *read_texts(spark, store, config, as_of), topics)
        version.write("topic_terms", ranked_terms(version.read("topic_counts")))
    return version


def infer_documents(
    spark: SparkSession,
    store: str,
    topic_model: str,
    embedding_model: str,
    output: str,
    since: datetime | None = None,
) -> Version:
    """Infer and publish document ``mixtures`` and ``embeddings`` using the latest models, without retraining.

    ``topic_model`` and ``embedding_model`` are the output paths of the training jobs and are not modified.
    If ``since`` is set, only documents updated after it are processed.
    """
    documents, topic_version, embedding_version = (
        read_documents_as_of(spark, store),
        require_latest_version(spark, topic_model),
        require_latest_version(spark, embedding_model),
    )
    if since:
        documents = documents.filter(F.col("updated_at") > timestamp_literal(since))

    def write_inferred_mixtures() -> None:
        documents_with_terms = terms.with_terms(
            documents, topic_version.notes["stop_words"]
        )
        version.write(
            "mixtures",
            infer_mixtures(
                topic_version.read("topic_counts"),
                topic_version.notes["topics"],
                documents_with_terms,
            ),
        )

    def write_inferred_embeddings() -> None:
        corpus = terms.article_corpus(documents)
        version.write(
            "embeddings",
            infer_embeddings(
                embedding_version.read("word_vectors"),
                embedding_version.notes["dimensions"],
                corpus,
            ),
        )

    with publishing(spark, output) as version:
        run_concurrently(spark, write_inferred_mixtures, write_inferred_embeddings)
    return version


def relate_keywords(
    spark: SparkSession, store: str, config: str, output: str
) -> Version:
    """Publish ``relations``: the keywords that most often co-occur with each keyword in the same article."""
    document_keywords = keywords.textrank_keywords(*read_texts(spark, store, config))
    return publish_table(
        output, "relations", keywords.keyword_relations(document_keywords)
    )


def relate_keywords_by_topic(
    spark: SparkSession, store: str, config: str, output: str, topics: int = TOPIC_COUNT
) -> Version:
    """Fit a topic model and publish keyword ``relations`` per topic, assigning each article to its dominant topic."""
    text_inputs = read_texts(spark, store, config)
    with publishing(spark, output) as version:
        dominant_topics = write_topic_mixtures(version, *text_inputs, topics).select(
            "doc_id", dominant_topic().alias("topic")
        )
        document_keywords = keywords.textrank_keywords(*text_inputs).join(
            dominant_topics, "doc_id"
        )
        version.write(
            "relations", keywords.keyword_relations(document_keywords, within=["topic"])
        )
    return version


def load_hot_lists(spark: SparkSession, config: str, output: str) -> Version:
    """Publish the trending lists as one ranked table, ``hot_lists``."""
    return publish_table(
        output, "hot_lists", parse_hot_lists(read_config(spark, config))
    )


def find_hot_topics(
    spark: SparkSession, store: str, config: str, output: str, day: date
) -> Version:
    """Publish ``hot_topics``: terms whose frequency spikes on ``day`` relative to the preceding days."""
    hot_lists = parse_hot_lists(read_config(spark, config))
    return publish_table(
        output,
        "hot_topics",
        keywords.hot_topics(*read_texts(spark, store, config), hot_lists, day),
    )
