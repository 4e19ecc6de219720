"""Test that computing keyword relations shuffles each pair only once, regardless of keyword frequency."""

from collections import Counter, defaultdict
from itertools import permutations

import pytest

from contentrec.operators import keywords
from contentrec.sources.scratch import materialize
from tests.support import rows, get_shuffle_write_bytes


@pytest.mark.usefixtures("as_if_large")
def test_shuffle_bytes_per_keyword_pair_are_bounded(spark, monkeypatch):
    # Synthetic keywords: one shared by every document, plus nine drawn from a vocabulary of 3,000.
    words_expr = "array_union(array('all'), transform(sequence(1, 9), at -> concat('w', pmod(hash(id, at), 3000))))"
    keywords_expr = f"IF(id > 0, transform({words_expr}, word -> named_struct('keyword', word)), NULL) AS keywords"
    documents_df = materialize(
        spark.range(4000).selectExpr("int(id % 2) AS topic", keywords_expr)
    )
    monkeypatch.setattr(keywords, "_DOCS_PER_GROUP", 300, raising=False)
    bytes_before = get_shuffle_write_bytes(spark)
    actual = rows(keywords.keyword_relations(documents_df, ["topic"], k=3))
    shuffle_bytes = get_shuffle_write_bytes(spark) - bytes_before

    doc_keywords = rows(documents_df.dropna(), "topic", "keywords.keyword")
    candidates_by_keyword = defaultdict(list)
    doc_counts = Counter(
        (topic, word) for topic, words in doc_keywords for word in words
    )
    pair_counts = Counter(
        (topic, *pair)
        for topic, words in doc_keywords
        for pair in permutations(words, 2)
    )
    for (topic, word, related_word), pair_count in pair_counts.items():
        candidates_by_keyword[topic, word].append(
            (
                -pair_count
                / (
                    doc_counts[topic, word]
                    + doc_counts[topic, related_word]
                    - pair_count
                ),
                -pair_count,
                related_word,
            )
        )
    expected = [
        (*key, related_word, -neg_count, -neg_jaccard, rank)
        for key, candidates in candidates_by_keyword.items()
        for rank, (neg_jaccard, neg_count, related_word) in enumerate(
            sorted(candidates)[:3], 1
        )
    ]
    assert actual == sorted(expected, key=repr)
    assert shuffle_bytes / pair_counts.total() < 15
