"""Tests for suffix automata and substring deduplication against brute-force references."""

import random
from itertools import groupby

import numpy as np
import pytest

from contentrec.llm.substring_dedup import remove_repeated_passages
from contentrec.llm.suffix_automaton import NO_MATCH, SuffixAutomaton, build_automaton
from contentrec.sources import tables
from tests.llm.support import (
    document,
    frame,
    make_edge_case_documents,
    generate_text,
    words,
)
from tests.support import rows


def sliding_windows(tokens, width):
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def brute_force_substring_dedup(corpus, width):
    min_doc_id_by_window, result = {}, []
    for row in sorted(
        (row for row in corpus if row["doc_id"] is not None),
        key=lambda row: -row["doc_id"],
    ):
        min_doc_id_by_window.update(
            dict.fromkeys(sliding_windows(words(row["text"]), width), row["doc_id"])
        )
    for row in corpus:
        tokens, removed_positions = words(row["text"]), set()
        for start, window in enumerate(sliding_windows(tokens, width)):
            if (
                row["doc_id"] is not None
                and min_doc_id_by_window[window] < row["doc_id"]
            ):
                removed_positions.update(range(start, start + width))
        spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(tokens)), removed_positions.__contains__
            )
            if is_removed
        ]
        cleaned_text = (
            " ".join(
                token
                for position, token in enumerate(tokens)
                if position not in removed_positions
            )
            if removed_positions
            else row["text"]
        )
        result.append(
            (
                row["doc_id"],
                cleaned_text,
                [{"start": span[0], "end": span[-1] + 1} for span in spans],
                len(removed_positions),
            )
        )
    return sorted(result, key=repr)


def make_overlapping_corpus(vocab_size):
    rng = random.Random(vocab_size)
    texts = [generate_text(0, 80, vocab_size).split(), ["again", "and"] * 40]
    while len(texts) < 250:
        source_words = rng.choice(texts)
        start = rng.randint(0, 20)
        new_words = generate_text(len(texts), rng.randint(0, 30), vocab_size).split()
        boilerplate = texts[0][:25] if len(texts) % 3 == 0 else []
        texts.append(
            new_words[:9]
            + source_words[start : start + rng.choice([12, 13, 14, 60])]
            + new_words[9:]
            + boilerplate
        )
    rng.shuffle(texts)
    return [
        document(doc_id, "\n".join(text))
        for doc_id, text in enumerate(texts + texts[:20])
    ]


@pytest.mark.parametrize("seed", range(20))
def test_automaton_returns_first_passage_containing_each_window(seed):
    rng = np.random.default_rng(seed)
    width = seed % 6 + 1
    passages = [rng.integers(0, 3, rng.integers(1, 30)) for _ in range(8)]
    automaton = SuffixAutomaton(build_automaton(passages, range(8)))
    first_passage_by_window = {
        window: passage_id
        for passage_id in reversed(range(8))
        for window in sliding_windows(passages[passage_id], width)
    }
    for tokens in (*passages, rng.integers(0, 4, 200)):
        assert automaton.first_holders(tokens, width) == [
            first_passage_by_window.get(window, NO_MATCH)
            for window in sliding_windows(tokens, width)
        ]


@pytest.mark.parametrize(
    ("width", "vocabulary", "hot_anchor"),
    [(13, 5000, 1024), (13, 2, 20), (4, 9, 64), (1, 5000, 5)],
)
def test_substring_dedup_matches_brute_force(
    spark, as_if_large, monkeypatch, width, vocabulary, hot_anchor
):
    corpus = make_overlapping_corpus(vocabulary)
    if hot_anchor == 1024:
        corpus += make_edge_case_documents()
    else:
        monkeypatch.setattr(tables, "MAX_BROADCAST_FILE_BYTES", 0)
    deduplicated_df = remove_repeated_passages(
        frame(spark, corpus), width, shard_words=500, hot_anchor=hot_anchor
    )
    assert rows(
        deduplicated_df, "doc_id", "text", "removed", "n_removed"
    ) == brute_force_substring_dedup(corpus, width)
    assert set(rows(deduplicated_df, "spans", "kept")) == {("mine", "mine")}


def test_handles_empty_and_duplicate_free_input(spark):
    assert remove_repeated_passages(frame(spark, [])).count() == 0
    deduplicated_df = remove_repeated_passages(
        frame(spark, [document(1, "a b  c"), document(2, "A b c")]), min_words=3
    )
    assert rows(deduplicated_df, "text", "removed", "n_removed") == [
        ("A b c", [], 0),
        ("a b  c", [], 0),
    ]
