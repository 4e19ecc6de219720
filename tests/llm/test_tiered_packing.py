"""Tests for tokenization and sequence packing across multiple context window sizes."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from contentrec.batches import to_list_array
from contentrec.llm.tiered_packing import (
    balance_steps,
    pack_tiered_sequences,
    pack_tiers,
)
from contentrec.llm.token_ids import Encoder, read_tokenizer
from tests.llm.support import (
    document,
    frame,
    make_edge_case_documents,
    generate_text,
    records,
)
from tests.support import rows

END, WINDOWS = 1, (16, 64, 256)
CORPUS = [
    document(doc_id, generate_text(doc_id, doc_id**2 % 83 // (1 + doc_id % 9)))
    for doc_id in range(400)
]
FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0\u2003\u2028\u3000àéb1.'中😀\x00",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, reference_tokenizer = encoders
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert (
        to_list_array(*encoder.encode(pa.array(texts, pa.string()))).to_pylist()
        == expected
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30) | st.integers(1, 700), max_size=60), st.booleans())
def test_packs_every_token_exactly_once(sizes, cut_to_fill):
    sequences = pack_tiers(sizes, WINDOWS, cut_to_fill)
    pieces = sum(sequences, [])
    sequence_lengths = [
        sum(piece.length for piece in sequence) for sequence in sequences
    ]
    packed_positions = sorted(
        (doc_index, position)
        for length, doc_index, start in pieces
        for position in range(start, start + length)
    )
    assert packed_positions == [
        (doc_index, position)
        for doc_index, size in enumerate(sizes)
        for position in range(size)
    ]
    assert all(
        0 < length <= 256
        for length in [*sequence_lengths, *(piece.length for piece in pieces)]
    )
    if cut_to_fill:
        assert sum(length not in WINDOWS for length in sequence_lengths) <= 1
    else:
        assert len(pieces) == sum(-(-size // 256) for size in sizes)


def test_fills_long_windows_from_shorter_tiers_before_packing_remainder():
    sequences = pack_tiers([200, 50, 6, 40, 24, 9, 7], WINDOWS, cut_to_fill=False)
    assert [[piece.length for piece in sequence] for sequence in sequences] == [
        [200, 50, 6],
        [40, 24],
        [9, 7],
    ]


def test_each_step_has_one_window_size_and_balanced_replica_costs():
    rng = random.Random(0)
    window_sizes = np.array([256] * 400 + [64] * 320)
    costs = np.array([rng.randrange(size, size**2) for size in window_sizes])
    step_ids, replica_ids = balance_steps(window_sizes, costs, replicas=4, longest=256)
    token_counts, loads = (
        np.bincount(step_ids * 4 + replica_ids, weights).reshape(-1, 4)
        for weights in (window_sizes, costs)
    )
    assert (token_counts == 256).all() and len(set(zip(step_ids, window_sizes))) == len(
        token_counts
    )
    assert loads.max(axis=1).sum() < 1.02 * loads.mean(axis=1).sum()


def test_packed_sequences_round_trip_every_document(
    spark, without_broadcasts, tokenizer
):
    corpus = (
        CORPUS
        + make_edge_case_documents()
        + [document(7000, "a row repeated very often")] * 300
    )
    sequences = records(
        pack_tiered_sequences(
            frame(spark, corpus), END, windows=WINDOWS, block_bytes=100_000
        )
    )
    actual = Counter()
    expected = Counter()
    windows_by_step = defaultdict(set)
    for sequence in sequences:
        token_ids, pieces = (
            np.frombuffer(sequence["token_ids"], "<u4").tolist(),
            sequence["pieces"],
        )
        assert [piece["offset"] for piece in pieces] + [len(token_ids)] == [
            0,
            *np.cumsum([p["length"] for p in pieces]),
        ]
        assert len(token_ids) == sequence["n_tokens"] <= sequence["window"]
        windows_by_step[sequence["step"]].add(sequence["window"])
        for piece in pieces:
            indexed_tokens = enumerate(
                token_ids[piece["offset"] : piece["offset"] + piece["length"]],
                piece["start"],
            )
            actual.update(
                (piece["doc_id"], piece["doc_tokens"], *token)
                for token in indexed_tokens
            )
    for row in corpus:
        token_ids = [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            END,
        ]
        expected.update(
            (row["doc_id"], len(token_ids), *token) for token in enumerate(token_ids)
        )
    assert actual == expected
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    assert set(map(frozenset, windows_by_step.values())) == {
        frozenset([window]) for window in WINDOWS
    }

    num_blocks = -(-sum(len((row["text"] or "").encode()) for row in corpus) // 100_000)
    repeated_doc_sequence_ids = (
        row["sequence_id"]
        for row in sequences
        if any(piece["doc_id"] == 7000 for piece in row["pieces"])
    )
    assert (
        len({sequence_id % num_blocks for sequence_id in repeated_doc_sequence_ids})
        == num_blocks
        > 2
    )
    assert (
        sum(sequence["n_tokens"] < sequence["window"] for sequence in sequences)
        <= num_blocks
    )


def test_tiered_packing_is_independent_of_partitioning(spark):
    baseline, repartitioned = (
        rows(
            pack_tiered_sequences(
                frame(spark, corpus, partitions=num_partitions),
                END,
                windows=WINDOWS,
                block_bytes=10_000,
            )
        )
        for corpus, num_partitions in ((CORPUS, 1), (CORPUS[::-1], 5))
    )
    assert baseline == repartitioned


def test_empty_input_produces_no_sequences(spark):
    assert rows(pack_tiered_sequences(frame(spark, []), END)) == []
