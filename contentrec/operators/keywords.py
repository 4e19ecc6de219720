"""Keyword extraction, keyword co-occurrence and daily trending terms for articles."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentrec.batches import (
    to_list_array,
    top_k_per_group,
    flatten_lists,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    slice_by_cost,
)
from contentrec.functions.text import document_text, terms
from contentrec.functions.times import DAY, is_in_date_range
from contentrec.operators.exchange import group_count, apply_in_groups
from contentrec.operators.skew import join_salted, top_k_per_key
from contentrec.sources.scratch import materialize

KEYWORD_COUNT = 10
PARTNER_COUNT = 10
HOT_TOPIC_COUNT = 100
HOT_TOPIC_PRIOR_DAYS = 5

_BASE_SCORE = 0.15
_DAMPING = 0.85
_ITERATIONS = 10
_WORDS_PER_STEP = 2**16
# A keyword's pairs are salted across groups, with one group per this many documents containing the keyword.
_DOCS_PER_GROUP = 2**14


def _textrank(sequences: pa.Array, k: int) -> pa.Array:
    """Return the top ``k`` terms of each sequence, batching by word count to bound memory use."""
    batch_slices = list(
        slice_by_cost(flatten_lists(sequences)[1], _WORDS_PER_STEP)
    ) or [slice(0)]
    return pa.concat_arrays(
        [_textrank_batch(sequences[batch_slice], k) for batch_slice in batch_slices]
    )


def _textrank_batch(sequences: pa.Array, k: int) -> pa.Array:
    """Return the top ``k`` terms of each sequence, running TextRank on all of the batch's graphs at once."""
    words, lengths = flatten_lists(sequences)
    encoded = words.dictionary_encode()
    vocab_order = pc.sort_indices(encoded.dictionary).to_numpy()
    vocab_size = max(len(vocab_order), 1)
    doc_idx = get_parent_indices(lengths)
    word_idx = np.argsort(vocab_order)[encoded.indices.to_numpy()]
    nodes, node_idx = np.unique(doc_idx * vocab_size + word_idx, return_inverse=True)

    is_edge = (doc_idx[1:] == doc_idx[:-1]) & (node_idx[1:] != node_idx[:-1])
    left = node_idx[:-1][is_edge]
    right = node_idx[1:][is_edge]
    edges = pc.unique(
        np.minimum(left, right) * len(nodes) + np.maximum(left, right)
    ).to_numpy()
    low, high = np.divmod(edges, max(len(nodes), 1))
    src = np.concatenate([low, high])
    dst = np.concatenate([high, low])

    degree = np.maximum(np.bincount(src, minlength=len(nodes)), 1)
    score = np.ones(len(nodes))
    for _ in range(_ITERATIONS):
        score = _BASE_SCORE + _DAMPING * np.bincount(
            dst, (score / degree)[src], len(nodes)
        )

    doc_idx, word_idx = np.divmod(nodes, vocab_size)
    top_idx = top_k_per_group(doc_idx, score, word_idx, k)
    columns = [
        encoded.dictionary.take(vocab_order[word_idx[top_idx]]),
        pa.array(score[top_idx]),
    ]
    keywords = pa.StructArray.from_arrays(columns, ["keyword", "score"])
    return to_list_array(
        keywords, np.bincount(doc_idx[top_idx], minlength=len(lengths))
    )


def textrank_keywords(
    documents: DataFrame, stop_words: Collection[str], k: int = KEYWORD_COUNT
) -> DataFrame:
    """Return ``doc_id`` and ``keywords``, an array of ``(keyword, score)`` sorted by descending score.

    Runs TextRank (Mihalcea and Tarau, 2004) on the graph of adjacent terms. Each graph is built from a
    single document, so no shuffle is needed.
    """

    @F.arrow_udf("array<struct<keyword: string, score: double>>")
    def textrank(sequences: pa.Array) -> pa.Array:
        return _textrank(sequences, k)

    return documents.select(
        "doc_id", textrank(terms(document_text(), stop_words)).alias("keywords")
    )


def _sum_pair_counts(pairs: pa.Table) -> pa.Table:
    keys = pairs.drop_columns("shared_docs").column_names
    sums = pairs.group_by(keys, use_threads=False).aggregate([("shared_docs", "sum")])
    return sums.select(keys).append_column("shared_docs", sums["shared_docs_sum"])


def _count_keyword_pairs(
    lists: pa.RecordBatch, within: Sequence[str], groups: int
) -> pa.Table:
    """Count ordered pairs of distinct keywords in a batch of documents and assign each an aggregation group."""
    entries, lengths = flatten_lists(lists["entries"])
    (keywords, doc_counts, key_hash, salt_counts), doc_idx = (
        entries.flatten(),
        get_parent_indices(lengths),
    )
    left = get_parent_indices(lengths[doc_idx])
    right = concat_ranges(lengths_to_offsets(lengths)[doc_idx], lengths[doc_idx])
    key_hash = key_hash.to_numpy()
    salt_counts = salt_counts.fill_null(1).to_numpy()
    columns = {name: lists[name].take(doc_idx[left]) for name in within}
    columns |= {"keyword": keywords.take(left), "docs": doc_counts.take(left)}
    columns |= {
        "other_keyword": keywords.take(right),
        "other_docs": doc_counts.take(right),
    }
    columns |= {
        "group": (key_hash[left] + key_hash[right] % salt_counts[left]) % groups,
        "shared_docs": np.ones(len(left), np.int64),
    }
    return _sum_pair_counts(
        pa.table(columns).filter(
            pc.not_equal(columns["keyword"], columns["other_keyword"])
        )
    )


def _top_related_keywords(pairs: pa.Table, keys: list[str], k: int) -> pa.Table:
    """Return each keyword's top ``k`` related keywords by ``strength`` within one aggregation group."""
    pairs = _sum_pair_counts(pairs)
    union_size = pc.subtract(
        pc.add(pairs["docs"], pairs["other_docs"]), pairs["shared_docs"]
    )
    pairs = pairs.append_column(
        "strength", pc.divide(pairs["shared_docs"].cast(pa.float64()), union_size)
    )
    grouped = pairs.select(keys).to_pandas().groupby(keys, sort=False, dropna=False)
    pairs = pairs.append_column("list", [grouped.ngroup().to_numpy()])
    sort_keys = [
        ("strength", "descending"),
        ("shared_docs", "descending"),
        ("other_keyword", "ascending"),
    ]
    order = pc.sort_indices(pairs, [("list", "ascending"), *sort_keys]).to_numpy()
    list_ids = pairs["list"].to_numpy()[order]
    rank = np.arange(1, len(order) + 1) - np.searchsorted(list_ids, list_ids)
    top_pairs = pairs.select(
        [*keys, "docs", "other_keyword", "shared_docs", "strength"]
    ).take(order[rank <= k])
    return top_pairs.append_column("list_rank", [rank[rank <= k]])


def keyword_relations(
    documents: DataFrame, within: Sequence[str] = (), k: int = PARTNER_COUNT
) -> DataFrame:
    """Return each keyword's top ``k`` related keywords among documents with the same ``within`` values.

    ``strength`` is the Jaccard similarity: documents with both keywords (``shared_docs``) divided by
    documents with either. A document has only a few ``keywords``, so it yields a bounded number of pairs.
    Document counts are joined to the keywords before pairing, so each pair is shuffled only once.
    """
    keys = [*within, "keyword"]
    words = F.col("keywords.keyword").alias("words")
    keyword_lists = materialize(
        documents.select(*within, words, F.monotonically_increasing_id().alias("list"))
    )
    occurrences = keyword_lists.select(
        *within, "list", F.explode("words").alias("keyword")
    )
    doc_counts = materialize(occurrences.groupBy(*keys).agg(F.count("*").alias("docs")))
    num_groups = group_count(
        keyword_lists.sparkSession,
        keyword_lists.agg(F.sum(F.array_size("words") ** 2)).first()[0] or 0,
    )

    with_counts = join_salted(
        occurrences, doc_counts, keys, size="docs", salt_by="list"
    ).repartition(num_groups, "list")
    salt_count = F.ceil(F.col("docs") / _DOCS_PER_GROUP)
    entry = F.struct(
        "keyword", "docs", F.xxhash64(*keys).alias("key"), salt_count.alias("spread")
    )
    doc_entries = with_counts.groupBy(*within, "list").agg(
        F.collect_list(entry).alias("entries")
    )
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in doc_counts.dtypes)
    schema += (
        ", other_keyword string, shared_docs bigint, strength double, list_rank bigint"
    )
    rank_pairs = partial(_top_related_keywords, keys=keys, k=k)
    count_pairs = partial(_count_keyword_pairs, within=within, groups=num_groups)
    relations = materialize(
        apply_in_groups(doc_entries, num_groups, rank_pairs, schema, count_pairs)
    )

    is_salted = F.coalesce(salt_count > 1, F.lit(False))
    order = [F.desc("strength"), F.desc("shared_docs"), "other_keyword"]
    return (
        relations.where(~is_salted)
        .union(top_k_per_key(relations.where(is_salted), keys, order, k))
        .drop("docs")
    )


def hot_topics(
    documents: DataFrame,
    stop_words: Collection[str],
    hot_lists: DataFrame,
    day: date,
    prior_days: int = HOT_TOPIC_PRIOR_DAYS,
    k: int = HOT_TOPIC_COUNT,
) -> DataFrame:
    """Return the top ``k`` terms by ``burst`` score, with an ``on_hot_list`` flag.

    The burst score is the number of documents published on ``day`` that contain the term, divided by the
    daily mean over the preceding ``prior_days``, with add-one smoothing on both.
    """
    day_docs = F.col("day_docs")
    prior_docs = F.col("prior_docs")
    counts = (
        documents.where(is_in_date_range("published_at", day - prior_days * DAY, day))
        .select(
            is_in_date_range("published_at", day, day).alias("on_day"),
            F.explode(F.array_distinct(terms(document_text(), stop_words))).alias(
                "term"
            ),
        )
        .groupBy("term")
        .agg(
            F.count_if("on_day").alias("day_docs"),
            F.count_if(~F.col("on_day")).alias("prior_docs"),
        )
        .where(day_docs > 0)
        .withColumn("burst", prior_days * (day_docs + 1) / (prior_docs + prior_days))
    )
    top_terms = top_k_per_key(counts, [], [F.desc("burst"), day_docs.desc(), "term"], k)
    hot_list_terms = hot_lists.select(
        F.lower("phrase").alias("term"), F.lit(True).alias("on_hot_list")
    ).distinct()
    return top_terms.join(hot_list_terms, "term", "left").fillna({"on_hot_list": False})
