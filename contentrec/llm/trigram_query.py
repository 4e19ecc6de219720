"""Extraction of the trigrams that a text must contain to match a regular expression (based on Cox, 2012)."""

import re
import warnings
from collections.abc import Iterable
from re import _parser
from typing import NamedTuple

_MAX_EXACT_STRINGS = 64
_MAX_CHAR_CLASS_SIZE = 8
_INDEXED_TRIGRAM_PATTERN = re.compile("[!-~]{3}")


class Query(NamedTuple):
    """A boolean query: the AND of ``parts`` if ``needs_all``, else their OR. Parts are lowercase trigrams or subqueries."""

    needs_all: bool
    parts: frozenset

    def trigrams(self) -> set[str]:
        """Return all trigrams in the query and its subqueries."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )


MATCH_ALL = Query(True, frozenset())

# The result of analysing a subpattern: the exact set of strings it can match or, failing that, a trigram query.
_MatchInfo = set[str] | Query


def _all_of(parts: Iterable[Query | str]) -> Query:
    return Query(True, frozenset(parts) - {MATCH_ALL})


def _any_of(parts: Iterable[Query]) -> Query:
    alternatives = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in alternatives else Query(False, alternatives)


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(
            filter(
                _INDEXED_TRIGRAM_PATTERN.match,
                (text[i : i + 3] for i in range(len(text))),
            )
        )
        for text in known
    )


def _analyse_char_class(members: list) -> _MatchInfo:
    code_points = []
    for opcode, value in members:
        if opcode.name not in ("LITERAL", "RANGE"):
            return MATCH_ALL
        code_points += (
            [value] if opcode.name == "LITERAL" else range(value[0], value[1] + 1)
        )
    if len(code_points) > _MAX_CHAR_CLASS_SIZE:
        return MATCH_ALL
    return {
        chr(code_point).lower() if code_point < 128 else chr(code_point)
        for code_point in code_points
    }


def _analyse_node(opcode: str, value) -> _MatchInfo:
    if opcode == "LITERAL":
        return _analyse_char_class([(_parser.LITERAL, value)])
    if opcode == "IN":
        return _analyse_char_class(value)
    if opcode in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}
    if opcode == "SUBPATTERN":
        return _analyse_sequence(value[-1])
    if opcode == "BRANCH":
        branches = [_analyse_sequence(branch) for branch in value[1]]
        if all(isinstance(branch, set) for branch in branches):
            return set().union(*branches)
        return _any_of(map(_as_query, branches))
    if opcode.endswith("_REPEAT"):
        min_repeats = value[0]
        max_repeats = value[1]
        body = _analyse_sequence(value[2])
        if min_repeats:
            return _as_query(body)
        if max_repeats == 1 and isinstance(body, set):
            return body | {""}
    return MATCH_ALL


def _analyse_sequence(nodes: Iterable) -> _MatchInfo:
    clauses, exact_strings = [], {""}
    for opcode, value in nodes:
        match_info = _analyse_node(opcode.name, value)
        if isinstance(match_info, Query):
            clauses, exact_strings = [*clauses, exact_strings, match_info], {""}
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            clauses, exact_strings = [*clauses, exact_strings], match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        _all_of(map(_as_query, [*clauses, exact_strings])) if clauses else exact_strings
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query satisfied by every text that contains a match for ``pattern``.

    Returns ``MATCH_ALL`` if the pattern requires no printable ASCII trigram, or if it uses Java-only
    regex syntax.
    """
    with warnings.catch_warnings(action="error"):
        try:
            return _as_query(_analyse_sequence(_parser.parse(pattern, re.ASCII)))
        except (re.error, ValueError, FutureWarning):
            return MATCH_ALL
