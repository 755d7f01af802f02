"""Derive the trigrams that a text must contain to match a regular expression.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lower case, so
one index serves both case-sensitive and case-insensitive rules. Only ASCII characters are used in trigrams.
"""

import re._parser as regex_parser
from collections.abc import Iterable
from dataclasses import dataclass

# A subpattern that matches more strings than this is represented by a trigram query instead of an exact set.
_MAX_EXACT_STRINGS = 8


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query over trigrams and nested queries. ``operator`` is ``all`` (AND) or ``any`` (OR)."""

    operator: str
    terms: tuple["TrigramQuery | str", ...]

    def trigrams(self) -> set[str]:
        """Return every trigram referenced by the query."""
        return {
            trigram
            for term in self.terms
            for trigram in ([term] if isinstance(term, str) else term.trigrams())
        }


MATCH_ALL = TrigramQuery("all", ())

# Analysis result for a subpattern: the exact set of strings it matches, or a query that all of them satisfy.
_MatchInfo = frozenset[str] | TrigramQuery


def trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies, or return ``MATCH_ALL`` if no trigram is required."""
    return _as_query(_analyse_sequence(regex_parser.parse(pattern)))


def _and_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = [
        term
        for query in queries
        for term in (query.terms if query.operator == "all" else [query])
    ]
    return TrigramQuery("all", tuple(dict.fromkeys(terms)))


def _or_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = tuple(dict.fromkeys(queries))
    if MATCH_ALL in terms:
        return MATCH_ALL
    return terms[0] if len(terms) == 1 else TrigramQuery("any", terms)


def _as_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _or_queries(
        TrigramQuery("all", tuple(text[i : i + 3] for i in range(len(text) - 2)))
        for text in sorted(known)
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    return _concatenate(part for node in nodes for part in _analyse_node(*node))


def _concatenate(parts: Iterable[_MatchInfo]) -> _MatchInfo:
    """Expand adjacent parts into exact strings for as long as possible, so that trigrams can span them."""
    completed, exact_strings = [], frozenset([""])
    for part in parts:
        if isinstance(part, TrigramQuery):
            completed += [exact_strings, part]
            exact_strings = frozenset([""])
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            completed.append(exact_strings)
            exact_strings = part
        else:
            exact_strings = frozenset(
                left + right for left in exact_strings for right in part
            )
    return (
        _and_queries(map(_as_query, [*completed, exact_strings]))
        if completed
        else exact_strings
    )


def _analyse_node(opcode: object, argument: tuple | list | int) -> list[_MatchInfo]:
    """Convert a parsed regex node into consecutive parts. Unsupported nodes are assumed to match anything."""
    match str(opcode), argument:
        case "LITERAL", code if code < 128:
            return [frozenset(chr(code).lower())]
        case "IN", members:
            return [_analyse_alternatives([[member] for member in members])]
        case "BRANCH", (_, alternatives):
            return [_analyse_alternatives(alternatives)]
        case "SUBPATTERN", (*_, body):
            return [_analyse_sequence(body)]
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (0, 1, body):
            return [_analyse_alternatives([[], body])]
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (min_repeats, _, body):
            return [_analyse_sequence(body)] * min(min_repeats, 3) + [MATCH_ALL]
    return [MATCH_ALL]


def _analyse_alternatives(alternatives: Iterable[Iterable[tuple]]) -> _MatchInfo:
    parts = [_analyse_sequence(nodes) for nodes in alternatives]
    if (
        all(isinstance(part, frozenset) for part in parts)
        and len(union := frozenset().union(*parts)) <= _MAX_EXACT_STRINGS
    ):
        return union
    return _or_queries(map(_as_query, parts))
