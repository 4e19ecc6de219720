"""Tests for block-level source mixing."""

from collections import Counter

import numpy as np
import pytest

from contentrec.llm.mixing import (
    allocate_word_budget,
    mix_sources,
    permuted,
    allocate_shard_slots,
)
from tests.llm.support import (
    document,
    frame,
    make_edge_case_documents,
    generate_text,
    records,
    words,
)
from tests.support import rows

CORPUS = [
    document(doc_id, generate_text(doc_id, doc_id % 70), source="aabc"[doc_id % 4])
    for doc_id in range(200)
]
WEIGHTS = {"a": 1, "b": 8, "c": 1.5, None: 0.5}


def test_budget_above_cap_is_redistributed_by_weight():
    sizes = {"a": 10, "b": 40, "c": 1000, "d": 0, "e": 5}
    weights = {"a": 3, "b": 2, "c": 1, "d": 9}
    assert allocate_word_budget(sizes, weights, 200, 2) == {
        "a": 20,
        "b": 80,
        "c": 100,
        "d": 0,
        "e": 0,
    }
    assert allocate_word_budget(sizes, weights, 110, 2) == {
        "a": 20,
        "b": 60,
        "c": 30,
        "d": 0,
        "e": 0,
    }
    assert allocate_word_budget(sizes, weights, 10**6, 1)["c"] == 1000


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_index_permutation_is_bijective_and_depends_on_key(size):
    first, second = (
        permuted(np.arange(size), np.full(size, size), np.full(size, key)).tolist()
        for key in (7, 2**40)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or first != second != sorted(second)


def test_shard_allocation_is_proportional_and_meets_quotas_exactly():
    quotas = np.array([6000, 0, 3000, 1003, 1])
    counts, offsets = map(
        np.array,
        zip(
            *(allocate_shard_slots(quotas, shard, 1000, seed=3) for shard in range(11))
        ),
    )
    assert counts.sum(axis=1).tolist() == [1000] * 10 + [4]
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == counts.cumsum(axis=0) - counts
    ).all()
    assert 0 < np.abs(counts[:10, 0] - 600).max() < 80


def test_blocks_match_document_text_and_meet_source_targets(spark, without_broadcasts):
    corpus = CORPUS + make_edge_case_documents()
    mixture = mix_sources(
        frame(spark, corpus), WEIGHTS, budget=0.15, block_words=32, shard_blocks=50
    )
    sizes = records(mixture.sizes)
    blocks = records(mixture.blocks)
    words_by_row_id = {
        row_id: words(text)
        for row_id, text in rows(mixture.records, "row_id", "row.text")
    }
    assert len(sizes) == len(corpus) and all(
        row["size"] == len(words_by_row_id[row["row_id"]]) for row in sizes
    )

    source_word_counts = Counter()
    usage_counts = Counter()
    for block in blocks:
        assert (
            0
            < sum(piece["n_words"] for piece in block["pieces"])
            == block["n_words"]
            <= 32
        )
        source_word_counts[block["source"]] += block["n_words"]
        for piece, text in zip(block["pieces"], block["texts"], strict=True):
            positions = range(
                piece["first_word"], piece["first_word"] + piece["n_words"]
            )
            assert text.split(" ") == [
                words_by_row_id[piece["row_id"]][position] for position in positions
            ]
            usage_counts.update(
                (piece["row_id"], position, block["epoch"]) for position in positions
            )
    assert source_word_counts == Counter(
        {row["source"]: round(row["target"]) for row in sizes}
    )
    assert (
        source_word_counts["b"]
        == 2 * sum(row["size"] for row in sizes if row["source"] == "b")
        and not source_word_counts["B"]
    )
    assert set(usage_counts.values()) == {1} and {
        epoch for _, _, epoch in usage_counts
    } == {0, 1}
    assert sum(block["n_words"] < 32 for block in blocks) <= 2 * len(WEIGHTS)
    assert sorted(block["shard"] * 50 + block["slot"] for block in blocks) == list(
        range(len(blocks))
    )


def test_mixed_documents_are_independent_of_partitioning(spark):
    baseline, repartitioned = (
        mix_sources(
            frame(spark, corpus, partitions=num_partitions), WEIGHTS, block_words=32
        )
        for corpus, num_partitions in ((CORPUS, 1), (CORPUS[::-1], 5))
    )
    mixed_rows = rows(baseline.documents(), "doc_id", "source", "text", "row")
    source_word_counts = Counter()
    assert mixed_rows == rows(
        repartitioned.documents(), "doc_id", "source", "text", "row"
    )
    for doc_id, source, text, _ in mixed_rows:
        assert all(line in CORPUS[doc_id]["text"] for line in text.split("\n"))
        source_word_counts[source] += len(words(text))
    assert source_word_counts == {
        source: round(target)
        for source, target in rows(baseline.sizes, "source", "target")
    }


@pytest.mark.parametrize("corpus", [[], [document(1, None), document(2, " ")]])
def test_corpus_without_words_produces_empty_mixture(spark, corpus):
    mixture = mix_sources(frame(spark, corpus), WEIGHTS)
    assert rows(mixture.blocks) == rows(mixture.documents()) == []
    assert rows(mixture.sizes, "size", "target") == [(0, 0.0)] * len(corpus)
