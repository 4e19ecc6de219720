"""Tests for best-fit sequence packing with conflict constraints."""

import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from contentrec.llm.blocks import Block
from contentrec.llm.packing import (
    SourceRules,
    _pack_block,
    pack_best_fit,
    pack_sequences,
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
    document(doc_id, generate_text(doc_id, doc_id * 7 % 130), source=f"s{doc_id % 5}")
    for doc_id in range(300)
]


@pytest.mark.parametrize(
    "rules", [SourceRules(), SourceRules(2), SourceRules(3, [("a", None), ("b", "b")])]
)
def test_assigns_each_piece_to_fullest_compatible_bin(rules):
    rng, bins = random.Random(2), []
    cluster_sets = [{0}, {0}, {1}, {2}, {1, 3}, {2, 3}, set()]
    pieces = [
        tuple(map(rng.choice, (range(1, 21), [*"abcd", None], cluster_sets)))
        for _ in range(400)
    ]

    def last_piece_fits(bin_pieces):
        sizes, sources, clusters = zip(*bin_pieces)
        has_source_conflict = any(
            {sources[-1], source} == set(pair)
            for source in sources[:-1]
            for pair in rules.apart
        )
        has_cluster_conflict = any(
            clusters[-1] & other_clusters for other_clusters in clusters[:-1]
        )
        return (
            sum(sizes) <= 20
            and len(set(sources)) <= (rules.max_sources or 9)
            and not has_source_conflict
            and not has_cluster_conflict
        )

    for piece, (bin_index, offset) in zip(
        pieces, pack_best_fit(*zip(*pieces), 20, rules), strict=True
    ):
        candidate_loads = {
            i: sum(size for size, _, _ in bin_pieces)
            for i, bin_pieces in enumerate(bins)
            if last_piece_fits([*bin_pieces, piece])
        }
        if not candidate_loads:
            candidate_loads, bins = {len(bins): 0}, [*bins, []]
        assert candidate_loads[bin_index] == offset == max(candidate_loads.values())
        bins[bin_index].append(piece)


def test_packs_every_word_once_and_separates_duplicates(spark, as_if_large):
    corpus = (
        CORPUS
        + make_edge_case_documents()
        + [document(1000 + i, "the same") for i in range(150)]
    )
    sequences = records(
        pack_sequences(
            frame(spark, corpus), 100, SourceRules(max_sources=3), block_rows=160
        )
    )
    actual, expected = Counter(), Counter()
    for sequence in sequences:
        assert (
            sum(sequence["lengths"]) == sequence["n_words"] <= 100
            and len(set(sequence["sources"])) <= 3
        )
        assert [len(words(text)) for text in sequence["texts"]] == sequence["lengths"]
        assert len(set(sequence["texts"])) == len(sequence["texts"])
        actual.update(
            zip(sequence["doc_ids"], sequence["first_words"], sequence["texts"])
        )
    for row in corpus:
        doc_words = words(row["text"])
        for start in range(0, len(doc_words), 100):
            piece = (
                row["text"]
                if len(doc_words) <= 100
                else " ".join(doc_words[start : start + 100])
            )
            expected[row["doc_id"], start, piece] += 1
    assert actual == expected
    assert sum(sequence["n_words"] for sequence in sequences) > 0.93 * 100 * len(
        sequences
    )


def test_separates_cluster_members_regardless_of_partitioning(spark):
    def pack_corpus(corpus, num_partitions):
        documents_df = frame(spark, corpus, partitions=num_partitions).withColumn(
            "size", F.col("doc_id") % 7
        )
        return rows(
            pack_sequences(documents_df, 400, clusters=["size"], block_rows=100),
            "sequence_id",
            "doc_ids",
        )

    sequences = pack_corpus(CORPUS, 1)
    assert sequences == pack_corpus(CORPUS[::-1], 6)
    assert all(
        len({doc_id % 7 for doc_id in doc_ids}) == len(doc_ids)
        for _, doc_ids in sequences
    )


def test_separates_documents_with_same_id_or_text(spark):
    id_text_pairs = [
        (1, "a b c d"),
        (1, "b c"),
        (2, "a b c d"),
        (None, "x"),
        (None, "y"),
    ]
    documents_df = frame(
        spark, [document(doc_id, text) for doc_id, text in id_text_pairs]
    )
    assert rows(pack_sequences(documents_df, 100), "doc_ids") == [
        ([1],),
        ([2, 1, None, None],),
    ]
    assert rows(pack_sequences(documents_df, 100, clusters=[]), "n_words") == [(12,)]


@pytest.mark.parametrize("corpus", [[], [document(1, None), document(2, "")]])
def test_corpus_without_words_produces_no_sequences(spark, corpus):
    assert rows(pack_sequences(frame(spark, corpus))) == []


def test_pack_block_avoids_full_copy_of_texts():
    # Each synthetic text repeats a single long word.
    texts = [f"{doc_id:015d} " * (700 + doc_id % 600) for doc_id in range(1000)]
    table = pa.table(
        {
            "doc_id": range(1000),
            "source": ["web"] * 1000,
            "text": texts,
            "clusters": [[]] * 1000,
        }
    )
    packed_ids = []
    tracemalloc.start()
    try:
        for batch in _pack_block(Block(table, 0, 1), 2048, SourceRules()):
            pieces = zip(
                batch["doc_ids"].flatten().to_pylist(),
                batch["texts"].flatten(),
                strict=True,
            )
            packed_ids += [
                doc_id for doc_id, text in pieces if text.as_py() == texts[doc_id]
            ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sorted(packed_ids) == list(range(1000))
    assert peak_bytes < table.nbytes / 3
