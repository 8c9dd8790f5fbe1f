"""Boolean trigram queries derived from regular expressions.

A document can match a regex only if it holds certain trigrams, so an inverted index from trigrams
to documents narrows the documents that the regex has to read. A query is True (no trigram is
mandatory), a trigram as an int, or ("and" | "or", parts). Trigrams are taken over lower-cased ASCII,
which keeps the queries right for case-insensitive parts too.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser as parser

#: Above this many alternative strings a sub-expression is described by its trigrams only.
MOST_STRINGS = 32

Query = bool | int | tuple


def trigram(text: str) -> int:
    a, b, c = text.encode("latin-1").lower()
    return a | b << 8 | c << 16


def combine(kind: str, parts: list[Query]) -> Query:
    """`parts` joined by "and" or "or", simplified where one of them is True."""
    if kind == "or" and (not parts or True in [p is True for p in parts]):
        return True
    parts = list(dict.fromkeys(p for p in parts if p is not True))
    if kind == "or":  # a part that asks for more than another one adds nothing
        asks = {p: set(p[1]) if isinstance(p, tuple) and p[0] == "and" else {p} for p in parts}
        parts = [p for p in parts if not any(asks[q] < asks[p] for q in parts)]
    return True if not parts else parts[0] if len(parts) == 1 else (kind, tuple(parts))


def _of_strings(strings: set[str]) -> Query:
    """What a text must hold if it holds one of `strings`."""
    return combine("or", [combine("and", [trigram(s[i : i + 3]) for i in range(len(s) - 2)]) for s in sorted(strings)])


def _characters(members: list) -> set[str] | None:
    """The lower-cased characters of a set, or None if it isn't a short list of ASCII characters."""
    found = set()
    for kind, value in members:
        if kind is op.LITERAL and value < 128:
            found.add(chr(value).lower())
        else:
            return None
    return found if len(found) <= 8 else None


def _strings(item: tuple) -> tuple[set[str] | None, Query]:
    """(all strings that the parsed item can match, or None if they aren't few; its query)."""
    kind, value = item
    if kind is op.LITERAL:
        return ({chr(value).lower()} if value < 128 else None), True
    if kind is op.IN:
        return _characters(value), True
    if kind is op.SUBPATTERN:
        return _sequence(value[3])
    if kind is op.BRANCH:
        branches = [_sequence(b) for b in value[1]]
        query = combine("or", [q if s is None else _of_strings(s) for s, q in branches])
        strings = None if any(s is None for s, _ in branches) else set().union(*(s for s, _ in branches))
        return strings, query
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT):
        least, most, inner = value
        strings, query = _sequence(inner)
        if (least, most) == (0, 1) and strings is not None:
            return strings | {""}, True
        return None, (True if least == 0 else query if strings is None else _of_strings(strings))
    return ({""} if kind in (op.AT, op.ASSERT, op.ASSERT_NOT) else None), True


def _sequence(items) -> tuple[set[str] | None, Query]:
    """As `_strings`, for items that follow each other."""
    run, queries, whole = {""}, [], True
    for item in items:
        strings, query = _strings(item)
        joined = None if strings is None else {a + b for a in run for b in strings}
        if joined is not None and len(joined) <= MOST_STRINGS:
            run = joined
            continue
        queries += [_of_strings(run), query if strings is None else _of_strings(strings)]
        run, whole = {""}, False
    return (run, _of_strings(run)) if whole else (None, combine("and", [*queries, _of_strings(run)]))


def trigram_query(pattern: str) -> Query:
    """The trigrams that every match of `pattern` holds."""
    strings, query = _sequence(parser.parse(pattern))
    return query if strings is None else _of_strings(strings)


def trigrams_of(query: Query) -> set[int]:
    if isinstance(query, tuple):
        return set().union(*map(trigrams_of, query[1]))
    return set() if query is True else {query}
