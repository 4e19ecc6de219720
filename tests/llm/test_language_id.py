"""Tests for language identification with error-correcting output codes."""

import random
from collections import Counter

import numpy as np
import pytest

from contentrec.llm.language_id import (
    codewords,
    decode,
    identify_languages,
    drop_ambiguous_language_rows,
    train_language_identifier,
)
from tests.llm.support import document, frame, make_edge_case_documents, records
from tests.support import rows


def generate_language_text(language: int, seed: int) -> str:
    """Generate text in a synthetic language. Languages share an alphabet, but each has its own syllables."""
    language_rng = random.Random(language)
    text_rng = random.Random(seed)
    syllables = ["".join(language_rng.choices("abcdefghijkl", k=2)) for _ in range(15)]
    return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(20))


@pytest.mark.parametrize("languages", [4, 6, 30])
def test_decode_corrects_single_bit_error(languages):
    codebook = codewords(languages)
    for bit in range(codebook.shape[1]):
        margins = 4.0 * codebook
        margins[:, bit] *= -1
        assert decode(margins, codebook, np.ones(codebook.shape)).argmax(
            axis=1
        ).tolist() == list(range(languages))


def test_decode_downweights_unreliable_bits():
    codebook = np.array([[1, 1], [-1, -1]])
    margins = np.array([[3.0, -2.0]])
    assert decode(margins, codebook, np.ones((2, 2))).argmax() == 0
    assert decode(margins, codebook, np.array([[0.2, 1.0], [0.2, 1.0]])).argmax() == 1


def test_identifies_languages_despite_class_imbalance_and_duplicates(spark):
    train_docs = [
        document(seed, generate_language_text(seed % 8, seed), f"l{seed % 8}")
        for seed in range(400)
    ]
    train_docs += [train_docs[0]] * 300 + [
        document(seed, generate_language_text(8, seed), "l8") for seed in range(4)
    ]
    held_out = [
        document(seed, generate_language_text(seed % 9, seed), f"l{seed % 9}")
        for seed in range(1000, 1090)
    ]
    model = train_language_identifier(frame(spark, train_docs), sample_size=180)
    assert all(
        row["lang_pred"] == row["lang"]
        for row in records(identify_languages(frame(spark, held_out), model))
    )


def test_predictions_match_reference_decoder(spark):
    corpus = [
        document(seed, generate_language_text(seed % 3, seed), f"l{seed % 3}")
        for seed in range(60)
    ]
    model = train_language_identifier(frame(spark, corpus[:45]))
    for row in records(identify_languages(frame(spark, corpus[45:]), model)):
        padded = f" {row['text']} ".encode()
        ngrams = [
            padded[start : start + size]
            for size in range(1, 5)
            for start in range(len(padded) - size + 1)
        ]
        counts = Counter(
            int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 15 for ngram in ngrams
        )
        margins = sum(
            (count / len(ngrams)) ** 0.5 * model.weights[feature]
            for feature, count in counts.items()
        )
        losses = np.average(
            np.log1p(np.exp(-model.codewords * margins)),
            axis=1,
            weights=model.reliability,
        )
        assert row["lang_pred"] == model.languages[losses.argmin()]
        assert row["lang_score"] == pytest.approx(
            np.exp(-2 * losses.min()) / np.exp(-2 * losses).sum(), rel=1e-4
        )


def test_handles_edge_case_rows_and_ambiguous_texts(spark):
    train_docs = [
        document(seed, generate_language_text(seed % 2, seed), "xy"[seed % 2])
        for seed in range(100)
    ]
    ignored_docs = [
        document(1, None, "z"),
        document(2, "123", "z"),
        document(3, generate_language_text(5, 5), None),
    ]
    model = train_language_identifier(frame(spark, train_docs + ignored_docs))
    assert model.languages == ["x", "y"]

    mixed_text = " ".join(generate_language_text(seed % 2, seed) for seed in range(40))
    corpus = make_edge_case_documents() + [
        document(1, "12 + 3 = ½ 😀"),
        document(2, mixed_text),
        document(3, generate_language_text(1, 777), "x"),
    ]
    documents_df = frame(spark, corpus)
    predictions_df = identify_languages(documents_df, model, min_lead=0.5)
    actual = {
        row[0]: row[1:]
        for row in rows(
            predictions_df, "doc_id", "lang_pred", "lang_score", "lang_ambiguous"
        )
    }
    assert rows(predictions_df, *documents_df.columns) == rows(documents_df)
    assert {actual[doc_id] for doc_id in (1, 9000, 9001, 9002)} == {("und", 0.0, True)}
    assert (
        actual[2][2]
        and actual[3][0] == "y"
        and 0.9 < actual[3][1] <= 1
        and not actual[3][2]
    )
    assert rows(drop_ambiguous_language_rows(documents_df, model, 0.5)) == rows(
        predictions_df.filter("NOT lang_ambiguous"), *documents_df.columns
    )


def test_handles_single_language_and_empty_input(spark):
    documents_df = frame(spark, [document(1, "some text", "x")])
    for train_df, expected in (
        (documents_df, ("x", 1.0)),
        (frame(spark, []), ("und", 0.0)),
    ):
        model = train_language_identifier(train_df)
        assert rows(
            identify_languages(documents_df, model), "lang_pred", "lang_score"
        ) == [expected]
        assert rows(identify_languages(frame(spark, []), model)) == []
