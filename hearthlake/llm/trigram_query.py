"""Derive the trigrams that a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The analysis is conservative:
unsupported syntax adds no constraints, so there are no false negatives. Trigrams are lowercase printable ASCII.
"""

import math
import re
import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser

# Expansion limits: maximum strings per pattern segment, and maximum characters per character class.
_MAX_STRINGS = 32
_MAX_CLASS = 8

_REPEATS = (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT)
# Spark evaluates patterns on the JVM, which parses nested character classes, class intersections, octal escapes,
# and the comments and Unicode case flags differently from Python.
_INCOMPATIBLE_SYNTAX = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*(?:\[|&&)|\\0|\\b\{|\(\?[a-z]*[ux]"
)


@dataclass(frozen=True)
class AllOf:
    """Logical AND of subqueries. Matches any text if empty."""

    parts: frozenset["TrigramQuery"]


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of subqueries."""

    parts: frozenset["TrigramQuery"]


TrigramQuery = str | AllOf | AnyOf
ANY_TEXT = AllOf(frozenset())


def trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies, or return `ANY_TEXT` if no required trigrams are found."""
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return ANY_TEXT
    try:
        with warnings.catch_warnings(action="ignore"):
            return _sequence_query(_parser.parse(pattern, re.ASCII))
    except re.error:
        return ANY_TEXT


def trigrams_in(query: TrigramQuery) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _all_of(subqueries: Iterable[TrigramQuery]) -> TrigramQuery:
    constraints = frozenset(subqueries) - {ANY_TEXT}
    return next(iter(constraints)) if len(constraints) == 1 else AllOf(constraints)


def _any_of(subqueries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(subqueries)
    if ANY_TEXT in alternatives:
        return ANY_TEXT
    return next(iter(alternatives)) if len(alternatives) == 1 else AnyOf(alternatives)


def _contains_one_of(strings: set[str]) -> TrigramQuery:
    minimal_strings = [
        text for text in strings if not any(other in text for other in strings - {text})
    ]
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in minimal_strings
    )


def _sequence_query(items: Sequence) -> TrigramQuery:
    """Expand the sequence in segments of up to `_MAX_STRINGS` strings, and require one string from each segment."""
    subqueries, strings = [], {""}
    for item in items:
        expansions = _expand_item(*item)
        if expansions and len(strings) * len(expansions) <= _MAX_STRINGS:
            strings = _concat_choices([strings, expansions])
        else:
            subqueries += [
                _contains_one_of(strings),
                ANY_TEXT if expansions else _item_query(*item),
            ]
            strings = expansions or {""}
    return _all_of([*subqueries, _contains_one_of(strings)])


def _item_query(op, argument) -> TrigramQuery:
    if op is ops.SUBPATTERN or (op in _REPEATS and argument[0] > 0):
        return _sequence_query(argument[-1])
    return _any_of(map(_sequence_query, argument[1])) if op is ops.BRANCH else ANY_TEXT


def _expand_item(op, argument) -> set[str] | None:
    """Return all strings that a parsed regex item can match, or None if it is unsupported or exceeds the limits."""
    if op is ops.LITERAL:
        return {chr(argument).lower()} if 0x20 <= argument < 0x7F else None
    if op in (ops.AT, ops.ASSERT, ops.ASSERT_NOT):
        return {""}
    if op is ops.RANGE and argument[1] - argument[0] < _MAX_CLASS:
        return _union_choices(
            [
                _expand_item(ops.LITERAL, code)
                for code in range(argument[0], argument[1] + 1)
            ],
            _MAX_CLASS,
        )
    if op is ops.IN:
        return _union_choices(
            [_expand_item(*member) for member in argument], _MAX_CLASS
        )
    if op is ops.BRANCH:
        return _union_choices(
            [_expand_sequence(branch) for branch in argument[1]], _MAX_STRINGS
        )
    if op is ops.SUBPATTERN:
        return _expand_sequence(argument[-1])
    if op in _REPEATS and argument[1] <= _MAX_STRINGS:
        min_count, max_count, expansions = *argument[:2], _expand_sequence(argument[2])
        return _union_choices(
            [
                _concat_choices([expansions] * n)
                for n in range(min_count, max_count + 1)
            ],
            _MAX_STRINGS,
        )
    return None


def _expand_sequence(items: Sequence) -> set[str] | None:
    return _concat_choices([_expand_item(*item) for item in items])


def _concat_choices(choices: list[set[str] | None]) -> set[str] | None:
    if None in choices or math.prod(map(len, choices)) > _MAX_STRINGS:
        return None
    return set(map("".join, product(*choices)))


def _union_choices(choices: list[set[str] | None], limit: int) -> set[str] | None:
    strings = set() if None in choices else set().union(*choices)
    return strings if 0 < len(strings) <= limit else None
