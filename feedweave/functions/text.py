"""Whole-column string, key, hash, date and JSON functions.

Every function maps Columns to a Column built from Spark's own expressions,
so it runs inside whole-stage code generation with no Python in the path.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as feed normalization understands it: space, tab, CR, LF.
_XML_SPACE = "[ \\t\\r\\n]+"

# Characters dropped from a headline when it is turned into a guid:
# space, both quote marks and -!@#$%^&*(){}:<>[]\;,./=
HEADLINE_DROPPED = " \"'-!@#$%^&*(){}:<>[]\\;,./="

# Literal six-character escape texts that survive entity encoding, and the
# ASCII they fold to (upper-case hex only).
ESCAPE_FOLDS = [
    ("\\u00BB", ">>"),
    ("\\u00BC", " 1/4"),
    ("\\u00BD", " 1/2"),
    ("\\u00BE", " 3/4"),
    ("\\u2013", "-"),
    ("\\u2014", "-"),
    ("\\u2018", "'"),
    ("\\u2019", "'"),
    ("\\u201A", "'"),
    ("\\u201B", "'"),
    ("\\u201C", '"'),
    ("\\u201D", '"'),
    ("\\u201E", '"'),
    ("\\u201F", '"'),
    ("\\u2026", "..."),
    ("\\u0027", "'"),
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(s: str) -> Column:
    return F.lit(s)


def build_keys(*parts) -> Column:
    """Join key parts with ':'; a null part is written `null`; every `http://` is removed."""
    joined = F.concat_ws(":", *[F.coalesce(_col(p), _lit("null")) for p in parts])
    return F.replace(joined, _lit("http://"), _lit(""))


def content_hash(text) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes; null stays null."""
    return F.md5(_col(text))


def clean_text(text) -> Column:
    """Trim space, tab, CR and LF and collapse inner runs of them to one space."""
    return F.trim(F.regexp_replace(_col(text), _XML_SPACE, " "))


def before(text, delim: str) -> Column:
    """Text before the first `delim`, or '' when it does not occur."""
    t = _col(text)
    i = F.instr(t, delim)
    return F.when(i > 0, t.substr(F.lit(1), i - F.lit(1))).otherwise(F.lit(""))


def after(text, delim: str) -> Column:
    """Text after the first `delim`, or '' when it does not occur."""
    t = _col(text)
    i = F.instr(t, delim)
    return F.when(i > 0, t.substr(i + F.lit(len(delim)), F.lit(1 << 30))).otherwise(F.lit(""))


def ascii_entities(text, in_json: bool = False) -> Column:
    """Encode a string as ASCII.

    Code points 32-126 stay. A non-ASCII code point becomes `&#N;`, except
    U+FFFD which becomes `&#8212;`, and an immediate repeat of an encoded code
    point is dropped. Afterwards literal escape texts such as `\\u2019` fold
    to their ASCII look-alikes. With `in_json` the string is serialized JSON,
    where a backslash of a value stands doubled, and the result is valid JSON too.
    """
    t = _col(text)
    deduped = F.regexp_replace(t, "([^\\x20-\\x7E])\\1+", "$1")
    # Runs of printable ASCII, or one code point at a time otherwise.
    pieces = F.regexp_extract_all(deduped, _lit("(?s)[\\x20-\\x7E]+|."), F.lit(0))
    encoded = F.array_join(
        F.transform(
            pieces,
            lambda p: F.when(F.ascii(p).between(32, 126), p)
            .when(p == _lit("�"), _lit("&#8212;"))
            .otherwise(F.concat(_lit("&#"), F.ascii(p).cast("string"), _lit(";"))),
        ),
        "",
    )
    out = encoded
    for src, dst in ESCAPE_FOLDS:
        if in_json:
            src, dst = src.replace("\\", "\\\\"), json.dumps(dst)[1:-1]
        out = F.replace(out, _lit(src), _lit(dst))
    return F.when(t.isNotNull(), out)


def slugify(text) -> Column:
    """Slug for names and provenance keys.

    White space becomes '-', everything but ASCII letters, digits, '.', '_'
    and '-' is removed and runs of '-' collapse. A whole string of the shape
    `.ext.` gains an '_' before its last dot.
    """
    s = F.regexp_replace(_col(text), "[ \\t\\n\\x0B\\f\\r]", "-")
    s = F.regexp_replace(s, "[^a-zA-Z0-9._-]", "")
    s = F.regexp_replace(s, "-{2,}", "-")
    return F.regexp_replace(s, "^\\.([a-zA-Z]{2,5}[0-9]*)\\.$", ".$1_.")


def nitf_date(norm) -> Column:
    """`20160212T153000Z` -> `2016-02-12T15:30:00+00:00`; anything past char 15 is ignored."""
    n = _col(norm)
    return F.when(
        F.length(n) >= 15,
        F.concat(
            n.substr(1, 4), _lit("-"), n.substr(5, 2), _lit("-"), n.substr(7, 2), _lit("T"),
            n.substr(10, 2), _lit(":"), n.substr(12, 2), _lit(":"), n.substr(14, 2),
            _lit("+00:00"),
        ),
    )


def headline_guid(norm, headline) -> Column:
    """Guid of a bare NITF story: raw issue date followed by the stripped headline."""
    stripped = F.translate(F.coalesce(_col(headline), _lit("")), HEADLINE_DROPPED, "")
    return F.concat(F.coalesce(_col(norm), _lit("")), stripped)


def json_field(json, key: str) -> Column:
    """Top-level field of a JSON object, or of an array's first element, as text."""
    j = _col(json)
    return F.coalesce(F.get_json_object(j, f"$.{key}"), F.get_json_object(j, f"$[0].{key}"))


def trimmed(text) -> Column:
    """Text without leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.btrim(_col(text), F.lit(" \t\r\n"))


def is_integer_text(text) -> Column:
    """An optional sign and decimal digits only."""
    return _col(text).rlike(r"^[+-]?[0-9]+\z")


def to_int(text) -> Column:
    """Integer text as a 32-bit integer; anything else (or overflow) is null."""
    t = _col(text)
    return F.when(is_integer_text(t), t.try_cast("int"))


def to_long(text) -> Column:
    t = _col(text)
    return F.when(is_integer_text(t), t.try_cast("bigint"))


def is_success(code) -> Column:
    c = _col(code)
    return (c >= 200) & (c < 300)
