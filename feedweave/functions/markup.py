"""Cutting one XML document at its root's children, piece by piece and in any order.

A piece of a document ends right after a `>`. What surrounds it is unknown: it
may begin inside a comment, a CDATA section or an attribute value. Such a state
is written as the markup that opens it, so a piece is read from a state by
putting that markup in front of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

PLAIN = ""
REOPEN = {"comment": "<!--", "cdata": "<![CDATA[", "instruction": "<?", "double": '<a a="', "single": "<a a='"}
STATES = [PLAIN, *REOPEN.values()]
_IN_TAG = {REOPEN["double"], REOPEN["single"]}
_DEPTH = {"start": 1, "double": 1, "single": 1, "end": -1}

# The last group of a match names what the markup is, or what it leaves open at the end of the piece.
_MARKUP = re.compile(
    r"""
    <!--.*?(?:-->|(?P<comment>\Z))
    |<!\[CDATA\[.*?(?:\]\]>|(?P<cdata>\Z))
    |<\?.*?(?:\?>|(?P<instruction>\Z))
    |<![^\[>]*(?:\[[^\]]*\])?[^>]*>
    |</[^>]*(?P<end>>)
    |<[^>"'/]*(?:(?:"[^"]*"|'[^']*'|/(?!>))[^>"'/]*)*
     (?:(?P<empty>/>)|(?P<start>>)|(?P<double>"[^"]*\Z)|(?P<single>'[^']*\Z))
    """,
    re.VERBOSE | re.DOTALL,
)


def _markup(text: str, state: str) -> Iterator[tuple[int, int, str | None]]:
    """(start, end, kind) of each markup of `text`, read from `state`."""
    shift = len(state)
    for m in _MARKUP.finditer(state + text):
        yield max(m.start() - shift, 0), m.end() - shift, m.lastgroup


def passages(text: str) -> list[tuple[int, int]]:
    """What `text` does to each state of STATES: the state after it (by number) and the change of depth.

    Readings from different states soon meet at the end of the same markup; from
    there on they are one.
    """
    after: dict[int, int] = {}
    found: list[tuple[int, int]] = []
    for state in STATES:
        depth = -1 if state in _IN_TAG else 0
        left = state if not text else PLAIN
        for _, end, kind in _markup(text, state):
            depth += _DEPTH.get(kind, 0)
            left = REOPEN.get(kind, PLAIN)
            if state == PLAIN:
                after[end] = depth
            elif left == PLAIN and end in after:
                left, depth = STATES[found[0][0]], depth + found[0][1] - after[end]
                break
        found.append((STATES.index(left), depth))
    return found


def children(text: str, state: str, depth: int) -> Iterator[tuple[int, str, bool]]:
    """The root's children in `text`, which begins in `state` and `depth` elements deep.

    Yields (number, source, torn). Children that begin here are numbered from 1; 0 is
    the rest of one that began earlier. A torn child has more of its source in other pieces.
    """
    number, begin = 0, 0 if depth > 1 else None
    if state in _IN_TAG:
        depth -= 1
    for start, end, kind in _markup(text, state):
        if depth == 1 and begin is None and kind in ("start", "empty", "double", "single"):
            number, begin = number + 1, start
        depth += _DEPTH.get(kind, 0)
        if depth == 1 and begin is not None and kind in ("end", "empty"):
            yield number, text[begin:end], number == 0
            begin = None
    if begin is not None:
        yield number, text[begin:], True
