"""Tests for the maximum-entropy language model."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from contentrec.llm import language_model
from contentrec.llm.class_tree import (
    NUM_BANDS,
    NUM_CLASSES,
    NUM_SUFFIX_BUCKETS,
    LEVELS_PER_SEGMENT,
    REGION_LEVELS,
)
from contentrec.llm.language_model import (
    TrainingSettings,
    score_documents,
    train_and_score,
    train_language_model,
)
from contentrec.llm.words import mix64, hash_strings
from contentrec.operators import exchange
from tests.llm.support import (
    ascii_lower,
    document,
    frame,
    make_edge_case_documents,
    generate_text,
    words,
)
from tests.support import rows


def tokenize(text):
    return [*words(ascii_lower(text)), None]


def generate_markov_text(seed):
    """Generate text from a first-order Markov chain in which each word has two possible successors."""
    rng, word_ids = random.Random(seed), [seed % 30]
    while len(word_ids) < 60:
        word_ids.append((word_ids[-1] * 7 + rng.choice([1, 4])) % 30)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def reference_log_probability(model, leaf_by_word, text):
    """Compute the model's log10 probability of a text, one binary tree decision at a time."""
    token_bytes = [(token or "").encode() for token in tokenize(text)]
    word_hashes = hash_strings(pa.array(token_bytes)).view(np.int64).tolist()
    suffix_hashes = (
        hash_strings(
            pa.array([word[-language_model.SUFFIX_BYTES :] for word in token_bytes])
        )
        % 2**16
    ).tolist()
    features = [(word_hashes, distances) for distances in language_model.FEATURES]
    features += [
        (suffix_hashes, distances) for distances in language_model.BACKOFF_FEATURES
    ]
    log_prob = 0.0
    for position, word_hash in enumerate(word_hashes):
        context_hashes = []
        for context_hash, (hashes, distances) in enumerate(features, 1):
            for lag in distances:
                context_hash = (
                    (context_hash + (hashes[position - lag] if position >= lag else 0))
                    * language_model.CONTEXT_HASH_MULTIPLIER
                    % 2**32
                )
            context_hashes.append(context_hash ^ context_hash >> 16)
        within_class_code, word_class = divmod(
            leaf_by_word.get(
                word_hash,
                NUM_CLASSES + suffix_hashes[position] % NUM_SUFFIX_BUCKETS * NUM_BANDS,
            ),
            NUM_CLASSES,
        )
        path = f"{model.tree.codes[word_class]:b}"[1:] + f"{within_class_code:b}"[1:]
        for depth, bit in enumerate(path):
            segment_root, node = int(
                f"1{path[: depth // LEVELS_PER_SEGMENT * LEVELS_PER_SEGMENT]}", 2
            ), int(
                f"1{path[depth // LEVELS_PER_SEGMENT * LEVELS_PER_SEGMENT : depth]}", 2
            )
            table_quarter = min(depth // LEVELS_PER_SEGMENT, 3)
            region = f"{table_quarter:02b}{path[: REGION_LEVELS[table_quarter]]}"
            region_size, root_hash = len(model.weights) >> len(region), int(
                mix64(np.array([segment_root]))[0]
            )
            weight_indices = [
                int(region, 2) * region_size
                + (context_hash ^ root_hash ^ node) % region_size
                for context_hash in context_hashes
            ]
            log_odds = model.tree.odds[word_class, depth] + (2 * int(bit) - 1) * sum(
                model.weights[weight_indices].tolist()
            )
            log_prob -= math.log10(1 + math.exp(-log_odds))
    return log_prob


def test_scores_match_reference_implementation(spark):
    corpus = [
        document(seed, f"{generate_markov_text(seed)} {generate_text(seed, 20)}")
        for seed in range(200)
    ] + make_edge_case_documents()[:4]
    model, scores_df = train_and_score(
        frame(spark, corpus), F.col("doc_id") < 190, TrainingSettings(table_bits=16)
    )
    leaf_by_word = dict(rows(model.counts, "word", "leaf"))
    actual = dict(rows(scores_df, "doc_id", "score"))
    for row in corpus[180:]:
        assert actual[row["doc_id"]] == pytest.approx(
            reference_log_probability(model, leaf_by_word, row["text"]), rel=1e-5
        )
    assert rows(score_documents(frame(spark, corpus), model)) == [
        pytest.approx(row) for row in rows(scores_df)
    ]


@pytest.mark.parametrize(
    "block_bytes, blocks_per_relay", [(3000, 50), (3000, 1000), (2**22, 1000)]
)
def test_counts_are_exact_regardless_of_block_boundaries(
    spark, monkeypatch, block_bytes, blocks_per_relay
):
    monkeypatch.setattr(exchange, "BLOCKS_PER_RELAY", blocks_per_relay)
    train_docs = [
        document(seed, generate_text(seed, 50, 400).upper()) for seed in range(60)
    ] + make_edge_case_documents()
    eval_docs = make_edge_case_documents() + [
        document(seed, generate_text(seed, 80, 9000)) for seed in range(100, 120)
    ]
    counts = Counter(token for row in train_docs for token in tokenize(row["text"]))
    model = train_language_model(
        frame(spark, train_docs),
        TrainingSettings(updates=1, table_bits=14, block_bytes=block_bytes),
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))

    def build_expected_row(row):
        token_counts = [counts[token] for token in tokenize(row["text"])]
        score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        return row["doc_id"], len(token_counts), sum(map(bool, token_counts)), score

    actual = rows(score_documents(frame(spark, eval_docs), model))
    expected = sorted(map(build_expected_row, eval_docs), key=repr)
    assert [row[:4] for row in actual] == [
        (*row[:3], pytest.approx(row[3], rel=1e-9)) for row in expected
    ]
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_learns_word_order_regardless_of_partitioning(spark):
    train_docs = [document(seed, generate_markov_text(seed)) for seed in range(400)]
    eval_df = frame(
        spark,
        [
            document(0, generate_markov_text(999)),
            document(1, " ".join(sorted(generate_markov_text(999).split()))),
        ],
    )
    models = [
        train_language_model(frame(spark, train_docs, partitions=num_partitions))
        for num_partitions in (1, 5)
    ]
    (original, reordered), repartitioned_scores = (
        rows(score_documents(eval_df, model)) for model in models
    )
    assert original[3] == pytest.approx(reordered[3])
    assert original[4] > 0.5 * original[3] and reordered[4] < reordered[3]
    assert repartitioned_scores == [
        pytest.approx(original, rel=1e-4),
        pytest.approx(reordered, rel=1e-4),
    ]


def test_learns_word_order_for_rare_words_with_same_suffix(spark):
    # Synthetic vocabulary: each of the 1,100 filler words is more frequent than any of the paired words.
    fillers = " ".join(f"w{word_id}" for word_id in range(1100))
    train_docs = [document(seed, f"{fillers} f{seed}") for seed in range(100)]
    train_docs += [
        document(seed, f"f{seed} a{pair}ing b{pair}ing")
        for seed in range(80)
        for pair in range(8)
    ]
    texts = ["f1 a0ing b0ing", "f1 a0ing b7ing", "f1 a7ing b0ing", "f1 b0ing a0ing"]
    eval_df = frame(spark, [document(*row) for row in enumerate(texts)])
    models = [
        train_language_model(
            frame(spark, train_docs), TrainingSettings(block_bytes=size)
        )
        for size in (2**22, 2**15)
    ]
    large_block_scores, small_block_scores = (
        rows(score_documents(eval_df, model)) for model in models
    )
    original, *perturbed = large_block_scores
    assert all(
        row[3] == pytest.approx(original[3]) and row[4] < original[4] - 0.3
        for row in perturbed
    )
    assert small_block_scores == [
        pytest.approx(row, rel=1e-4) for row in large_block_scores
    ]
    assert models[0].counts.select("leaf").distinct().count() == models[0].n_distinct


def test_text_probabilities_sum_to_at_most_one(spark):
    texts = [" ".join(f"{i:b}"[1:]) for i in range(1, 2**10)]
    train_docs = [
        document(doc_id, texts[doc_id * doc_id % 15]) for doc_id in range(3000)
    ]
    model = train_language_model(frame(spark, train_docs))
    scores = rows(
        score_documents(frame(spark, [document(0, text) for text in texts]), model),
        "score",
    )
    assert 0.95 < sum(10**score for (score,) in scores) <= 1


def test_handles_empty_input(spark):
    model = train_language_model(frame(spark, []), TrainingSettings(updates=1))
    assert rows(score_documents(frame(spark, []), model)) == []
    [(_, n_tokens, n_known, unigram_score, score)] = rows(
        score_documents(frame(spark, [document(1, "a b")]), model)
    )
    assert (n_tokens, n_known, unigram_score) == (3, 0, 0) and -math.inf < score < 0


def test_training_collects_only_weight_updates_to_driver(spark):
    documents_df = spark.range(20).selectExpr(
        "id AS doc_id", "concat('a b ', id) AS text"
    )
    settings = TrainingSettings(updates=1)
    tracemalloc.start()
    try:
        model = train_language_model(documents_df, settings)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert model.weights.any() and peak_bytes < 12 * 2**settings.table_bits
