"""Tokenization, term extraction and sentence counting for space-delimited scripts and unsegmented Han text."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from contentrec.functions.lists import let

_HAN_PATTERN = r"[一-鿿]"
_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_NON_HAN_WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^一-鿿]]++"

# The lookahead captures a word, a Han bigram or an isolated Han character. The match consumes a whole word but only
# the first character of a bigram, so that bigrams overlap. Consuming the next space avoids a failed match attempt.
_TOKEN_PATTERN = rf"(?=({_NON_HAN_WORD_PATTERN}|{_HAN_PATTERN}{_HAN_PATTERN}|(?<!{_HAN_PATTERN}){_HAN_PATTERN}))(?:{_HAN_PATTERN}|\1) ?"

# Latin sentence terminators, line feed, the Devanagari danda and full-width CJK punctuation.
_SENTENCE_TERMINATORS = r".!?\n।。！？"

# The second alternative captures and preserves trailing text with no closing '>', avoiding a rescan at every '<'.
_HTML_TAG_PATTERN = r"<[^>]++>|(<[^>]*+\z)"


def document_text() -> Column:
    """Join a document's title and body with a newline, skipping nulls."""
    return F.concat_ws("\n", "title", "body")


def tokens(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters, marks and numbers. Han runs yield overlapping bigrams."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 1)


def remove_stop_words(words: Column | str, stop_words: Collection[str]) -> Column:
    """Remove stop words from an array, preserving order."""
    return F.filter(words, lambda word: ~word.isin(*stop_words))


def terms(text: Column | str, stop_words: Collection[str]) -> Column:
    """Tokenize text and remove stop words, preserving order."""
    return remove_stop_words(tokens(text), stop_words) if stop_words else tokens(text)


def sentence_count(text: Column | str) -> Column:
    """Count the sentences that contain at least one token."""
    return F.regexp_count(
        text, F.lit(f"{_WORD_CHAR_PATTERN}[^{_SENTENCE_TERMINATORS}]*+")
    )


def count_terms(words: Column) -> Column:
    """Return the frequency of each distinct word as an array of ``(term, tf)`` structs.

    Counting within the row avoids shuffling every token in the corpus when building the term index.
    """

    def run_length_encode(sorted_words: Column) -> Column:
        def encode_run(ends: Column, end: Column, i: Column) -> Column:
            run_length = end - F.coalesce(F.get(ends, i - 1), F.lit(-1))
            return F.struct(
                sorted_words[end].alias("term"), run_length.cast("bigint").alias("tf")
            )

        run_ends = F.transform(
            sorted_words,
            lambda word, i: F.when(~word.eqNullSafe(F.get(sorted_words, i + 1)), i),
        )
        return let(
            F.array_compact(run_ends),
            lambda ends: F.transform(ends, lambda end, i: encode_run(ends, end, i)),
        )

    return let(F.sort_array(words), run_length_encode)


def strip_html(html: Column | str) -> Column:
    """Remove all ``<...>`` tags, leaving entities, whitespace and script contents unchanged."""
    return F.regexp_replace(html, _HTML_TAG_PATTERN, "$1")
