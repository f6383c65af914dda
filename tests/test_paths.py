"""Stored paths against documents made up for the tests."""

from xml.etree import ElementTree as ET

import pytest
from pyspark.sql import functions as F

from feedweave.functions.paths import compile_path, first_values, read_paths

DOC = """<show xmlns:m="urn:m" kind="talk">
  <part><note/></part>
  <part><sound rate="low" href="a.mp3"/><note>one <b>&amp; two</b><![CDATA[ <3]]></note></part>
  <m:sound rate="high" m:href="b.mp3"> text </m:sound>
  <box><box><name>inner</name></box><name>outer</name></box>
</show>"""


@pytest.mark.parametrize("path, value", [
    ("part/note", ""), ("part/sound/@href", "a.mp3"), ("@kind", "talk"), ("@none", None),
    ("sound[@rate='high']/@href", "b.mp3"), ("sound[@rate=\"low\"]", None), ("{urn:m}sound", " text "), ("{}sound", None),
    ("//sound/@href", "a.mp3"), ("//sound[@rate='high']", " text "), ("box//name", "inner"), ("//box/name", "inner"),
    ("part/note/b", "& two"), ("Part/note", None), ("part/none/note", None),
])
def test_first_match_in_document_order(path, value):
    others = [compile_path(p) for p in ("//note", "part/sound", "box/name")]
    assert first_values(ET.fromstring(DOC), [compile_path(path), *others]) == [value, "", "", "outer"]


@pytest.mark.parametrize("path", ["", "/", "/a", "a/", "a//", "a[1]", "a[@b=c]", "@a/b", "//@a", "a b"])
def test_texts_that_are_no_paths(path):
    with pytest.raises(ValueError):
        compile_path(path)


def test_a_broken_document_or_path_is_an_error_value(spark):
    rows = spark.createDataFrame([(DOC, ["@kind", "none"]), ("<a", ["b"]), (None, ["b"]), (DOC, ["a/"])], "d string, p array<string>")
    got = [r[0] for r in rows.coalesce(1).select(read_paths(F.col("d"), F.col("p"))).collect()]
    assert got[0].values == ["talk", None] and got[0].error is None
    assert all(r.error and r.values is None for r in got[1:])
