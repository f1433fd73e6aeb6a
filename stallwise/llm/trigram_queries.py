"""Derive the trigrams that a text must contain to match a regular expression.

A trigram is three bytes of lowercased UTF-8 text. Queries may produce false positives but never
false negatives. Unsupported syntax adds no constraints.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as regex_syntax

# Stop expanding a subpattern into exact strings once the alternatives exceed these limits.
_MAX_EXACT_STRINGS = 16
_MAX_CLASS_SIZE = 6

# Syntax that Python parses differently from Java: octal and vertical-space escapes, set operations,
# nested character classes, and comment mode.
_AMBIGUOUS_SYNTAX_PATTERN = re.compile(
    r"\\[0v]|&&|\[\^?\]?(?:\\.|[^\]\\])*\[|\(\?[a-z]*x"
)


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean AND or OR over `parts`, each of which is a trigram or a nested query."""

    needs_all: bool
    parts: frozenset[TrigramQuery | bytes]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by the query."""
        nested = (
            part.trigrams() if isinstance(part, TrigramQuery) else {part}
            for part in self.parts
        )
        return set().union(*nested)


MATCH_ALL = TrigramQuery(True, frozenset())

# The exact strings a subpattern can match, if there are few; otherwise a query its matches satisfy.
_MatchInfo = frozenset[str] | TrigramQuery


def regex_to_query(pattern: str) -> TrigramQuery:
    """Convert a Java regex to a trigram query, or return `MATCH_ALL` if no trigram is required."""
    if _AMBIGUOUS_SYNTAX_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            parsed = regex_syntax.parse(pattern, re.ASCII)
    except (re.error, ValueError, Warning):
        return MATCH_ALL
    return _as_query(_analyze_sequence(parsed))


def _combine_queries(needs_all: bool, queries: Iterable[TrigramQuery]) -> TrigramQuery:
    queries = set(queries)
    if not needs_all and MATCH_ALL in queries:
        return MATCH_ALL
    if len(queries) == 1:
        return queries.pop()
    flattened = (
        query.parts if query.needs_all == needs_all else {query} for query in queries
    )
    return TrigramQuery(needs_all, frozenset().union(*flattened))


def _as_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    encoded = (literal.encode() for literal in known)
    trigram_sets = (
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in encoded
    )
    return _combine_queries(
        False, (TrigramQuery(True, trigrams) for trigrams in trigram_sets)
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    return _concatenate([_analyze_node(opcode.name, value) for opcode, value in nodes])


def _concatenate(parts: Iterable[_MatchInfo]) -> _MatchInfo:
    """Concatenate parts, taking the cross product of adjacent string sets so trigrams span them."""
    completed: list[_MatchInfo] = []
    current = frozenset({""})
    for part in parts:
        if isinstance(part, TrigramQuery):
            completed += [current, part]
            current = frozenset({""})
        elif len(current) * len(part) > _MAX_EXACT_STRINGS:
            completed.append(current)
            current = part
        else:
            current = frozenset(
                prefix + suffix for prefix in current for suffix in part
            )
    return (
        _combine_queries(True, map(_as_query, [*completed, current]))
        if completed
        else current
    )


def _alternate(branches: list[_MatchInfo]) -> _MatchInfo:
    if any(isinstance(branch, TrigramQuery) for branch in branches):
        return _combine_queries(False, map(_as_query, branches))
    return frozenset().union(*branches)


def _analyze_node(opcode: str, value: object) -> _MatchInfo:
    match opcode, value:
        case "LITERAL", code_point:
            return _analyze_char_class([code_point])
        case "RANGE", (first, last) if last - first < _MAX_CLASS_SIZE:
            return _analyze_char_class(range(first, last + 1))
        case "IN", members if len(members) <= _MAX_CLASS_SIZE:
            return _alternate([_analyze_sequence([member]) for member in members])
        case "BRANCH", (_, branches):
            return _alternate([_analyze_sequence(branch) for branch in branches])
        case ("SUBPATTERN", (_, _, _, inner)) | ("ATOMIC_GROUP", inner):
            return _analyze_sequence(inner)
        case (
            ("MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT"),
            (min_count, max_count, inner),
        ):
            inner_info = _analyze_sequence(inner)
            if max_count <= 3:
                return _alternate(
                    [
                        _concatenate([inner_info] * n)
                        for n in range(min_count, max_count + 1)
                    ]
                )
            return _as_query(_concatenate([inner_info] * min(min_count, 3)))
        case (("AT" | "ASSERT" | "ASSERT_NOT"), _):
            return frozenset({""})
    return MATCH_ALL


def _analyze_char_class(code_points: Iterable[int]) -> _MatchInfo:
    """Expand ASCII classes only, since lowercasing other characters can be context-dependent."""
    characters = "".join(map(chr, code_points))
    return frozenset(characters.lower()) if characters.isascii() else MATCH_ALL
