"""Tests for the prefix-filtered Jaccard similarity join against a brute-force reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from contentrec.llm import jaccard
from contentrec.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from contentrec.operators import skew
from tests.llm.support import (
    ascii_lower,
    document,
    frame,
    make_edge_case_documents,
    generate_text,
    words,
)
from tests.support import rows


def brute_force_jaccard_dedup(corpus, width, threshold):
    corpus = sorted(corpus, key=lambda row: (row["doc_id"] is None, row["doc_id"]))
    token_lists = [words(ascii_lower(row["text"])) for row in corpus]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in token_lists
    ]
    roots = list(range(len(shingle_sets)))
    for left, right in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = [min_root if root == max_root else root for root in roots]
    ids = [row["doc_id"] for row in corpus]
    return sorted(
        (
            (ids[i], len(shingle_sets[i]), ids[min_root], min_root == i)
            for i, min_root in enumerate(roots)
        ),
        key=repr,
    )


def make_near_duplicates(vocab_size):
    """Generate documents through successive small edits so that many pairs fall near any similarity threshold."""
    rng = random.Random(vocab_size)
    token_lists = [
        generate_text(seed, rng.choice([2, 6, 12, 40, 150]), vocab_size).split()
        for seed in range(25)
    ]
    while len(token_lists) < 400:
        tokens = list(rng.choice(token_lists))
        for _ in range(rng.randint(0, 4)):
            position = rng.randint(0, len(tokens))
            tokens[position : position + rng.randint(0, 1)] = [
                f"W{rng.randrange(vocab_size)}"
            ] * rng.randint(0, 1)
        token_lists.append(tokens)
    rng.shuffle(token_lists)
    return [
        document(doc_id, " ".join(tokens)) for doc_id, tokens in enumerate(token_lists)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "vocabulary"), [(3, 0.9, 5000), (5, 0.8, 50), (2, 0.6, 12)]
)
def test_components_match_brute_force(spark, as_if_large, width, threshold, vocabulary):
    corpus = make_near_duplicates(vocabulary) + (
        make_edge_case_documents() if width == 3 else []
    )
    components_df = jaccard_components(
        frame(spark, corpus), width, threshold, block_bytes=20_000
    )
    assert rows(components_df) == brute_force_jaccard_dedup(corpus, width, threshold)


def test_dedup_with_salted_shuffle_joins_matches_brute_force(
    spark, without_broadcasts, monkeypatch
):
    for module in (jaccard, skew):
        monkeypatch.setattr(module, "ROWS_PER_SALT", 4)
    corpus = make_near_duplicates(50)
    expected = [
        (doc_id,)
        for doc_id, _, _, is_canonical in brute_force_jaccard_dedup(corpus, 5, 0.8)
        if is_canonical
    ]
    assert sorted(
        rows(drop_near_duplicates(frame(spark, corpus), block_bytes=5000), "doc_id")
    ) == sorted(expected)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    corpus = make_near_duplicates(300)
    shingle_sets = {
        row["doc_id"]: frozenset(words(ascii_lower(row["text"])))
        for row in corpus
        if row["text"]
    }
    canonical_ids = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    similarities = {
        tuple(sorted((canonical_ids[a], canonical_ids[b]))): len(a & b) / len(a | b)
        for a, b in combinations(canonical_ids, 2)
    }
    members_df, pairs_df = jaccard_pairs(
        frame(spark, corpus), shingle_words=1, threshold=0.75
    )
    assert sorted(rows(members_df)) == [
        (doc_id, canonical_ids[shingles]) for doc_id, shingles in shingle_sets.items()
    ]
    assert sorted(rows(pairs_df)) == sorted(
        (*pair, score) for pair, score in similarities.items() if score >= 0.75
    )


def test_deduplicates_pair_exactly_at_threshold(spark):
    texts = ["a b c d", "A B C D E", "a b c x y", "É", "é", None, None]
    docs_df = frame(
        spark, [document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    deduplicated_df = drop_near_duplicates(docs_df, shingle_words=1, threshold=0.8)
    assert rows(deduplicated_df) == rows(docs_df.filter("doc_id != 1"))


def test_verified_pair_count_is_linear_in_cluster_size(spark, monkeypatch):
    base_tokens = generate_text(1, 200).split()
    verified_pairs = []
    original_verify = jaccard._PrefixJoin.verified
    near_duplicates = [
        " ".join([*base_tokens[: i % 200], f"edit{i}", *base_tokens[i % 200 + 1 :]])
        for i in range(1500)
    ]
    monkeypatch.setattr(
        jaccard._PrefixJoin,
        "verified",
        lambda join, pairs_df: verified_pairs.extend(rows(pairs_df))
        or original_verify(join, pairs_df),
    )
    components_df = jaccard_components(
        frame(spark, [document(i, text) for i, text in enumerate(near_duplicates * 2)])
    )
    assert set(rows(components_df, "component_id")) == {(0,)}
    assert len(set(verified_pairs)) == len(verified_pairs) < 3 * len(near_duplicates)


def test_prefixes_are_sorted_by_document_frequency_across_blocks(spark):
    corpus = [
        document(seed, f"{generate_text(seed, 30, 4000)} {generate_text(seed, 30, 40)}")
        for seed in range(300)
    ]
    doc_freq = Counter(word for row in corpus for word in set(words(row["text"])))
    doc_freq_by_hash = dict(
        zip(
            np.concatenate(
                jaccard._build_shingle_sets(pa.array(list(doc_freq)), 1)
            ).tolist(),
            doc_freq.values(),
        )
    )
    texts_df = frame(spark, corpus).select(
        F.col("doc_id").alias("row_id"), "doc_id", "text"
    )
    for doc_id, n_singletons, prefix in rows(
        jaccard._build_set_profiles(texts_df, 1, Fraction(1, 2), 2000),
        "doc_id",
        "n_own",
        "prefix",
    ):
        counts = sorted(doc_freq[word] for word in set(words(corpus[doc_id]["text"])))
        assert (
            n_singletons == counts.count(1)
            and list(map(doc_freq_by_hash.get, prefix))
            == counts[n_singletons : len(counts) // 2 + 1]
        )


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(frame(spark, [])).count() == 0
