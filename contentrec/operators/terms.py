"""Per-document text processing, TF-IDF weighting, and forward and inverted term indexes."""

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentrec.functions import text
from contentrec.functions.lists import join_non_null, expand_struct
from contentrec.operators.skew import join_salted, rank_in_blocks
from contentrec.session import run_concurrently
from contentrec.sources.scratch import materialize

POSTINGS_PER_BLOCK = 1_000

# Broadcast up to this many of the most frequent terms (about 100 MB). The rest use a salted join.
MAX_BROADCAST_TERMS = 1_000_000


def with_terms(documents: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Add the ``terms`` of the title and body, in order of appearance."""
    return documents.withColumn("terms", text.terms(text.document_text(), stop_words))


def annotate(documents: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return each document's ``terms`` with its sentence, token and term counts."""
    tokenized = documents.select(
        "doc_id",
        text.sentence_count(text.document_text())
        .cast("bigint")
        .alias("sentence_count"),
        text.tokens(text.document_text()).alias("tokens"),
    )
    return tokenized.withColumn(
        "terms", text.remove_stop_words("tokens", stop_words)
    ).select(
        "doc_id",
        "sentence_count",
        F.size("tokens").cast("bigint").alias("token_count"),
        F.size("terms").cast("bigint").alias("term_count"),
        "terms",
    )


def article_corpus(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``tokens``, including stop words, for documents with at least one token."""
    tokens = F.struct(text.tokens(text.document_text()).alias("tokens"))
    return documents.select("doc_id", expand_struct(tokens)).filter(
        F.size("tokens") > 0
    )


def term_counts(documents: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return ``(doc_id, term, tf)`` for each distinct term in each document, without a shuffle."""
    return documents.select(
        "doc_id",
        F.inline(text.count_terms(text.terms(text.document_text(), stop_words))),
    )


def distinct_terms(documents: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return ``(doc_id, term)`` for each distinct term in each document. Cheaper than :func:`term_counts`."""
    unique_terms = F.array_distinct(text.terms(text.document_text(), stop_words))
    return documents.select("doc_id", F.explode(unique_terms).alias("term"))


def inverse_document_frequency(counts: DataFrame, document_count: int) -> DataFrame:
    """Return ``(term, df, idf)`` with ``idf = ln((N + 1) / (df + 1))``; N includes documents without terms."""
    frequencies = counts.groupBy("term").agg(F.count("*").alias("df"))
    return frequencies.withColumn(
        "idf", F.log((document_count + 1) / (F.col("df") + 1))
    )


def with_tfidf(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add the vocabulary columns and ``weight = tf * idf``, all of which are null for out-of-vocabulary terms."""
    joined = join_salted(counts, vocabulary, ["term"], size="df", salt_by="doc_id")
    return joined.withColumn("weight", F.col("tf") * F.col("idf"))


def rare_term_threshold(vocabulary: DataFrame, max_common_terms: int) -> int:
    """Return a ``df`` threshold, at least 1, that at most ``max_common_terms`` terms exceed.

    Terms are bucketed by the bit length of their ``df``.
    """
    histogram = vocabulary.groupBy(F.length(F.bin("df"))).count().collect()
    common_term_count = 0
    for bit_length, term_count in sorted(histogram, reverse=True):
        common_term_count += term_count
        if common_term_count > max_common_terms:
            return 2**bit_length - 1
    return 1


@dataclass(frozen=True)
class TermIndex:
    """Materialized term counts and vocabulary ``(term, df, idf)`` for a set of documents.

    Terms that occur in more than ``rare_df`` documents are few enough to broadcast.
    """

    counts: DataFrame
    vocabulary: DataFrame
    document_count: int
    rare_df: int

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        stop_words: Collection[str],
        max_broadcast_terms: int = MAX_BROADCAST_TERMS,
    ) -> "TermIndex":
        """Tokenize the documents once and count their terms."""
        counts, document_count = run_concurrently(
            documents.sparkSession,
            lambda: materialize(term_counts(documents, stop_words)),
            documents.count,
        )
        vocabulary = materialize(inverse_document_frequency(counts, document_count))
        return cls(
            counts,
            vocabulary,
            document_count,
            rare_term_threshold(vocabulary, max_broadcast_terms),
        )

    def weighted(self) -> DataFrame:
        """Return the counts with TF-IDF weights, like :func:`with_tfidf`, but shuffling only rare terms."""
        doc_freq = F.col("df")
        joined = self.counts.join(
            F.broadcast(self.vocabulary.filter(doc_freq > self.rare_df)), "term", "left"
        )
        if self.rare_df > 1:
            unmatched = joined.filter(doc_freq.isNull()).drop("df", "idf")
            rare_terms = self.vocabulary.filter(doc_freq.between(2, self.rare_df))
            rare_joined = join_salted(
                unmatched, rare_terms, ["term"], size="df", salt_by="doc_id"
            )
            joined = joined.filter(doc_freq.isNotNull()).unionByName(rare_joined)
        # Most terms occur in only one document, so fill in their df and idf instead of looking them up.
        joined = joined.fillna(
            {"df": 1, "idf": math.log((self.document_count + 1) / 2)}
        )
        return joined.withColumn("weight", F.col("tf") * F.col("idf"))

    def forward(self) -> DataFrame:
        """Return the forward index, ``(doc_id, term, tf, weight)``."""
        return self.weighted().select("doc_id", "term", "tf", "weight")


def document_weights(documents: DataFrame, forward_index: DataFrame) -> DataFrame:
    """Return each document's ``distinct_terms`` count and the ``l2_norm`` of its term weights."""
    doc_stats = forward_index.groupBy("doc_id").agg(
        F.count("*").alias("distinct_terms"),
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("l2_norm"),
    )
    return documents.select("doc_id").join(doc_stats, "doc_id", "left").fillna(0)


def inverted_index(
    counts: DataFrame, block_size: int = POSTINGS_PER_BLOCK
) -> DataFrame:
    """Build the inverted index, ``(term, block_no, df, postings)``.

    Each term's ``doc_id:tf`` postings are ordered by id and split into blocks of at most ``block_size``.
    The result is sorted by term and block, within and across partitions.
    """
    ranked = rank_in_blocks(
        counts.select("term", "doc_id", "tf"), ["term"], ["doc_id"], block_size
    )
    block_no = F.floor((F.col("list_rank") - 1) / block_size)
    entries = F.sort_array(
        F.collect_list(
            F.struct("list_rank", F.concat_ws(":", "doc_id", "tf").alias("text"))
        )
    )
    blocks = ranked.groupBy(
        "part", "term", block_no.alias("block_no"), F.col("list_size").alias("df")
    )
    postings = blocks.agg(join_non_null(entries["text"], " ").alias("postings"))
    return postings.drop("part").sortWithinPartitions("term", "block_no")
