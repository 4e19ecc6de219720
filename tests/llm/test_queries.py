"""Tests for the predefined queries against the shared test tables."""

import zlib
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from tokenizers import Tokenizer

from contentrec.llm import queries, queries_sql
from contentrec.llm.token_ids import read_tokenizer
from contentrec.llm.vectors import l2_normalise
from tests.llm.support import (
    document,
    frame,
    generate_text,
    records,
    read_shared_table,
    create_vector_df,
    words,
)
from tests.support import assert_matches_sql, get_data_dir, rows


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="module")
def documents():
    return {row["doc_id"]: row for row in read_shared_table("documents")}


def test_exact_duplicate_queries_match_reference_sql(spark, folder):
    assert_matches_sql(
        queries.repeated_passages(spark, folder),
        queries_sql.REPEATED_PASSAGES_SQL,
        folder,
    )
    assert_matches_sql(
        queries.shingle_groups(spark, folder), queries_sql.SHINGLE_GROUPS_SQL, folder
    )


def test_infilling_digests_match_reference_sql(spark, folder):
    assert_matches_sql(
        queries.infilling_examples(spark, folder),
        queries_sql.INFILLING_DIGESTS_SQL,
        folder,
    )


def test_tiered_sequences_have_correct_checksums_and_minimal_padding(
    spark, folder, documents
):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    pieces = records(queries.tiered_sequences(spark, folder))
    token_ids_by_doc = {
        doc_id: [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1]
        for doc_id, row in documents.items()
    }
    sequence_lengths = Counter()
    for piece in pieces:
        piece_token_ids = token_ids_by_doc[piece["doc_id"]][
            piece["start"] : piece["start"] + piece["length"]
        ]
        assert (
            piece["ids_crc32"] == zlib.crc32(np.array(piece_token_ids, "<u4"))
            and len(piece_token_ids) == piece["length"]
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert sequence_lengths.total() == sum(map(len, token_ids_by_doc.values()))
    assert (
        sum(length not in (128, 512, 2048) for length in sequence_lengths.values()) <= 1
    )


def test_shards_contain_every_document(spark, folder, documents):
    texts = {doc_id: row["text"].encode() for doc_id, row in documents.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert (
        sorted(
            rows(queries.shuffled_shards(spark, folder), "doc_id", "size", "text_crc32")
        )
        == expected
    )


def test_nearest_neighbours_meet_recall_target(spark):
    vectors = np.array(
        [row["embedding"] for row in read_shared_table("embeddings", "sf0.1")]
    )
    actual = set(
        rows(
            queries.nearest_neighbours(spark, get_data_dir("sf0.1")),
            "query_id",
            "vec_id",
        )
    )
    scores = vectors @ vectors.T - np.diag(np.full(len(vectors), np.inf))
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 20)
        for vec_id in np.argsort(-scores[query_id])[:20]
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_source_mixture_meets_per_source_targets(spark, folder, documents):
    mixed_rows = records(queries.source_mixture(spark, folder))
    sampled_word_counts = Counter()
    for row in mixed_rows:
        assert (
            row["taken"]
            <= 2 * row["size"]
            == 2 * len(words(documents[row["doc_id"]]["text"]))
        )
        sampled_word_counts[row["source"]] += row["taken"]
    assert len(mixed_rows) == len(documents) and sampled_word_counts == {
        row["source"]: round(row["target"]) for row in mixed_rows
    }
    assert sampled_word_counts.total() == pytest.approx(
        1.5 * sum(row["size"] for row in mixed_rows), abs=len(sampled_word_counts)
    )

    source_sizes = Counter()
    for row in documents.values():
        source_sizes[row["source"]] += len(words(row["text"]))
    weights, low, high = (
        dict(zip(sorted(source_sizes), cycle([3, 1, 2]))),
        0,
        2 * source_sizes.total(),
    )
    # Binary search for the words per unit of weight at which the capped targets exhaust the budget.
    while high - low > 1e-7:
        targets = {
            source: min(2 * source_sizes[source], weight * (low + high) / 2)
            for source, weight in weights.items()
        }
        is_under_budget = sum(targets.values()) < 1.5 * source_sizes.total()
        low, high = (
            ((low + high) / 2, high) if is_under_budget else (low, (low + high) / 2)
        )
    assert {row["source"]: row["target"] for row in mixed_rows} == pytest.approx(
        targets
    )


def test_groups_near_duplicate_embeddings_with_originals(spark, tmp_path):
    originals = np.array([row["embedding"] for row in read_shared_table("embeddings")])
    vectors = np.vstack(
        [originals, originals[:60] + np.random.default_rng(0).normal(0, 0.06, (60, 64))]
    ).astype(np.float32)
    create_vector_df(spark, list(enumerate(vectors.tolist()))).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    unit_vectors = l2_normalise(vectors.astype(np.float64))
    expected = [
        (vec_id, sum(is_similar) - 1, is_similar.argmax())
        for vec_id, is_similar in enumerate(unit_vectors @ unit_vectors.T >= 0.9)
    ]
    assert (
        sorted(
            rows(
                queries.embedding_groups(spark, str(tmp_path)),
                "vec_id",
                "n_links",
                "component_id",
            )
        )
        == expected
    )
    assert 20 < sum(n_links for _, n_links, _ in expected) < 120


def test_packed_sequences_are_nearly_full(spark):
    lengths = [
        length
        for (length,) in rows(
            queries.packed_sequences(spark, get_data_dir("sf0.01")), "n_words"
        )
    ]
    total_words = sum(
        len(words(row["text"])) for row in read_shared_table("documents", "sf0.01")
    )
    assert 0.95 * 2048 * len(lengths) < sum(lengths) == total_words


def test_near_duplicates_do_not_share_a_sequence(spark, tmp_path):
    texts = [f"{generate_text(1, 100)} edit{i}" for i in range(3)] + [
        generate_text(2, 100)
    ]
    documents_df = frame(spark, [document(*row) for row in zip([1, 2, None, 4], texts)])
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    sequences = [
        row["texts"] for row in records(queries.packed_sequences(spark, str(tmp_path)))
    ]
    assert sorted(text for sequence in sequences for text in sequence) == sorted(texts)
    assert [len(set(sequence) & set(texts[:3])) for sequence in sequences] == [1, 1, 1]


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(spark):
    scored_rows = records(queries.language_model_scores(spark, get_data_dir("sf0.01")))
    held_out = [row for row in scored_rows if row["held_out"]]
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0)
        for row in scored_rows
    )
    assert scored_rows[0]["train_tokens"] == sum(
        row["n_tokens"] for row in scored_rows if not row["held_out"]
    )
    assert sum(row["score"] - row["base_score"] for row in held_out) > 0.1 * sum(
        row["n_tokens"] for row in held_out
    )


def test_language_predictions_are_accurate_on_held_out_texts(spark, folder, documents):
    held_out = [
        row
        for row in records(queries.language_predictions(spark, folder))
        if row["held_out"]
    ]
    assert (
        np.mean(
            [row["lang_pred"] == documents[row["doc_id"]]["lang"] for row in held_out]
        )
        >= 0.95
    )
