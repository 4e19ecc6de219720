"""Tests that Encoder matches the tokenizer's output and uses its cache to avoid redundant tokenizer calls."""

import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer

from contentrec.batches import to_list_array
from contentrec.llm import token_ids
from contentrec.llm.token_ids import Encoder, read_tokenizer

TEXTS = [
    "one two, three.\nFour!! two",
    "a.b it's.'s x.\n\ny ?\n z\n",
    "see example.com, two.two",
    "é. é,\n.a",
    "",
]


@pytest.mark.parametrize(
    "added", [[], ["example.com"], [AddedToken(".", single_word=True)], [".\nF"]]
)
@pytest.mark.parametrize("memory", [0, 2**20])
def test_cached_encoding_matches_full_text_tokenization(monkeypatch, added, memory):
    monkeypatch.setattr(token_ids, "_REMEMBERED_BYTES", memory)
    reference_tokenizer = Tokenizer.from_str(read_tokenizer())
    reference_tokenizer.add_tokens(added)
    encoder = Encoder(reference_tokenizer.to_str())
    for texts in (TEXTS[:2], TEXTS, TEXTS[::-1]):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert to_list_array(*encoder.encode(pa.array(texts))).to_pylist() == expected


def test_reuses_cached_words_regardless_of_trailing_punctuation(monkeypatch):
    encoder = Encoder(read_tokenizer())
    initial_ids, _ = encoder.encode(pa.array([" one, two. three\nfour"]))
    monkeypatch.delattr(Encoder, "_each")
    cached_ids, _ = encoder.encode(pa.array([" two, three. one\nfour"]))
    assert sorted(initial_ids) == sorted(cached_ids)
