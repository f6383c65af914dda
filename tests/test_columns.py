"""Golden cases for the column functions (built-in Spark expressions only)."""

import hashlib

import pytest
from pyspark.sql import functions as F

from feedweave.functions import text


def one(spark, expr, *values, schema=None):
    cols = [f"c{i}" for i in range(len(values))]
    df = spark.createDataFrame([tuple(values)], schema or ", ".join(f"{c} string" for c in cols))
    return df.select(expr(*[F.col(c) for c in cols]).alias("r")).first()["r"]


def test_build_keys(spark):
    assert one(spark, lambda *c: text.build_keys(*c), "content", "external", "http://example.com/1") == "content:external:example.com/1"
    assert one(spark, lambda *c: text.build_keys(*c), "a", None, "https://x") == "a:null:https://x"


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("café", "caf&#233;"),
        ("éé", "&#233;"),
        ("éaé", "&#233;a&#233;"),
        ("“x”", "&#8220;x&#8221;"),
        ("😀", "&#128512;"),
        ("😀😀x", "&#128512;x"),
        ("a\tb", "a&#9;b"),
        ("��", "&#8212;"),
        ("say \\u2019hi\\u2019 \\u2026", "say 'hi' ..."),
        ("\\u00bb stays lower", "\\u00bb stays lower"),
        ("", ""),
    ],
)
def test_ascii_entities(spark, raw, expected):
    assert one(spark, text.ascii_entities, raw) == expected


def test_ascii_entities_null(spark):
    assert one(spark, text.ascii_entities, None) is None


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("Top  News & Views", "Top-News-Views"),
        ("café 1.jpg", "caf-1.jpg"),
        ("a.php.jpg", "a.php.jpg"),
        (".php.", ".php_."),
        (".jpeg2.", ".jpeg2_."),
        (" lead\ttab\n", "-lead-tab-"),
        ("Keep_Case.v2", "Keep_Case.v2"),
    ],
)
def test_slugify(spark, raw, expected):
    assert one(spark, text.slugify, raw) == expected


def test_nitf_date(spark):
    assert one(spark, text.nitf_date, "20160212T153000Z") == "2016-02-12T15:30:00+00:00"
    assert one(spark, text.nitf_date, "20160212T153000+0500") == "2016-02-12T15:30:00+00:00"
    assert one(spark, text.nitf_date, "2016") is None


def test_headline_guid(spark):
    assert one(spark, text.headline_guid, "20160212T153000Z", "Snow: who's ready?") == "20160212T153000ZSnowwhosready?"
    assert one(spark, text.headline_guid, None, 'A "b"_c+d\\e=f') == "Ab_c+def"


def test_clean_text(spark):
    assert one(spark, text.clean_text, "  a \t\r\n b  ") == "a b"
    assert one(spark, text.clean_text, " x ") == " x "


def test_before_after(spark):
    assert one(spark, lambda c: text.before(c, "25"), "<p>Up 125 points</p>") == "<p>Up 1"
    assert one(spark, lambda c: text.before(c, "25"), "none here") == ""
    assert one(spark, lambda c: text.after(c, "urn:x:"), "urn:x:abc") == "abc"
    assert one(spark, lambda c: text.after(c, "urn:x:"), "abc") == ""


def test_json_field(spark):
    assert one(spark, lambda c: text.json_field(c, "id"), '{"id": 12, "link": "x"}') == "12"
    assert one(spark, lambda c: text.json_field(c, "id"), '[{"id": "7"}]') == "7"
    assert one(spark, lambda c: text.json_field(c, "id"), "<html>oops</html>") is None


def test_content_hash(spark):
    assert one(spark, text.content_hash, "") == "d41d8cd98f00b204e9800998ecf8427e"
    assert one(spark, text.content_hash, "é😀") == hashlib.md5("é😀".encode("utf-8")).hexdigest()


def test_to_int(spark):
    assert one(spark, text.to_int, "+12") == 12
    assert one(spark, text.to_int, " 12") is None
    assert one(spark, text.to_int, "12\n") is None
    assert one(spark, text.to_int, "4.0") is None
    assert one(spark, text.to_int, "99999999999") is None


def test_trimmed(spark):
    assert one(spark, text.trimmed, "\t\n a b \r\n") == "a b"
