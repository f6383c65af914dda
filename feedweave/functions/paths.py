"""Fields of XML documents by paths that are stored as data.

A path leads from the root element through child elements, separated by `/`;
after `//` the next element may lie at any depth below. A name stands for that local
name in any namespace, `{uri}name` for one namespace and `{}name` for none.
`[@a='v']` keeps elements whose attribute a is exactly v, and a final `@a` takes
the attribute. Examples:

    images/image/imagepath
    link[@rel='enclosure']/@href
    //{http://ap.org/schemas/03/2005/apnm}ManagementSequenceNumber

All paths of a document are followed in one pass over its elements, so the first
match in document order is found without a search per path.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedweave.functions.xml import _parse, text_of

VALUES = "error string, values array<string>"

_NAME = r"(?:\{[^}]*\})?[^\s/\[\]@{}'\"=]+"
_CONDITION = rf"\[@({_NAME})=(?:'([^']*)'|\"([^\"]*)\")\]"
_STEP = re.compile(rf"(//|/|^)({_NAME})((?:{_CONDITION})*)")
_ATTRIBUTE = re.compile(rf"(?:/|^)@({_NAME})$")


class Step(NamedTuple):
    """An element on the way: its name, attributes that it must have, and whether it may lie at any depth."""

    name: str
    conditions: tuple[tuple[str, str], ...]
    deep: bool


class Path(NamedTuple):
    steps: tuple[Step, ...]
    attribute: str | None


def _is(tag: str, name: str) -> bool:
    if name.startswith("{"):
        return tag == name.removeprefix("{}")
    return tag.rpartition("}")[2] == name


def _attribute(element, name: str) -> str | None:
    return next((value for key, value in element.attrib.items() if _is(key, name)), None)


@lru_cache(maxsize=4096)
def compile_path(path: str) -> Path:
    """The steps of a path; ValueError if it is not one."""
    steps, at = [], 0
    while found := _STEP.match(path, at):
        conditions = tuple((name, single or double) for name, single, double in re.findall(_CONDITION, found[3]))
        steps.append(Step(found[2], conditions, found[1] == "//"))
        at = found.end()
    last = _ATTRIBUTE.match(path, at)
    if not path or path.startswith("/") and not path.startswith("//") or at < len(path) and not last:
        raise ValueError(f"not a path: {path!r}")
    return Path(tuple(steps), last[1] if last else None)


def first_values(root, paths: list[Path]) -> list[str | None]:
    """Per path the first match in document order: an element's whole text or an attribute; None without a match."""
    found: list[str | None] = [None if path.steps else _attribute(root, path.attribute) for path in paths]
    waiting = [(iter(root), [(i, 0) for i, path in enumerate(paths) if path.steps])]
    while waiting:
        element = next(waiting[-1][0], None)
        if element is None:
            waiting.pop()
            continue
        below: dict[tuple[int, int], None] = {}
        for i, at in waiting[-1][1]:
            steps, attribute = paths[i]
            if found[i] is not None or not isinstance(element.tag, str):
                continue
            if steps[at].deep:
                below[i, at] = None
            if _is(element.tag, steps[at].name) and all(_attribute(element, a) == v for a, v in steps[at].conditions):
                if at + 1 < len(steps):
                    below[i, at + 1] = None
                else:
                    found[i] = _attribute(element, attribute) if attribute else text_of(element)
        if below:
            waiting.append((iter(element), list(below)))
    return found


def _read(documents: pd.Series, paths: pd.Series) -> pd.DataFrame:
    rows = []
    for document, wanted in zip(documents, paths):
        try:
            rows.append((None, first_values(_parse(document), [compile_path(p) for p in wanted])))
        except (ET.ParseError, ValueError) as error:
            rows.append((str(error), None))
    return pd.DataFrame(rows, columns=["error", "values"])


def read_paths(document: Column, paths: Column) -> Column:
    """struct(error, values): what each of the `paths` (an array) finds in an XML document.

    A value is null where its path finds nothing. If the document is not
    well-formed or a path is none, `error` says so and `values` is null.
    """
    return F.pandas_udf(_read, VALUES).asNondeterministic()(document, paths)


def is_path(path: Column) -> Column:
    """Whether each text is a path."""
    def valid(paths: pd.Series) -> pd.Series:
        def one(path: str | None) -> bool:
            try:
                return path is not None and bool(compile_path(path))
            except ValueError:
                return False
        return paths.map(one).astype(bool)

    return F.pandas_udf(valid, "boolean")(path)
