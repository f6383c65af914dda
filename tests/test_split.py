"""The feed splitter: exact item source text, namespaces, nesting, odd bodies."""

import gc
import xml.etree.ElementTree as ET

import pandas as pd

from feedweave.functions import xml as X
from feedweave.functions.xml import split_items, standalone

ATOM = "http://www.w3.org/2005/Atom"


def test_exact_source_and_order():
    body = '<?xml version="1.0"?><rss><channel><title>t</title><item><guid>1</guid></item>\n<item a="x>y"/><item ><![CDATA[<item>]]></item ></channel></rss>'
    err, items = split_items(body, "item", None)
    assert err is None
    assert [s for s, _, _ in items] == ['<item><guid>1</guid></item>', '<item a="x>y"/>', "<item ><![CDATA[<item>]]></item >"]


def test_namespace_first_then_literal_name():
    body = f'<feed xmlns="{ATOM}" xmlns:x="urn:x"><entry><x:y/></entry><x:entry/></feed>'
    err, items = split_items(body, "entry", ATOM)
    assert err is None and len(items) == 1
    src, cut, decls = items[0]
    item = standalone(src, cut, decls)
    assert src == "<entry><x:y/></entry>"
    root = ET.fromstring(item)
    assert root.tag == f"{{{ATOM}}}entry" and root[0].tag == "{urn:x}y"
    # No element in that namespace: literal tag names are used instead.
    err, items = split_items(body, "x:entry", "urn:none")
    assert [s for s, _, _ in items] == ["<x:entry/>"]
    assert ET.fromstring(standalone(*items[0])).tag == "{urn:x}entry"


def test_nested_items_are_rows():
    err, items = split_items("<r><i>a<i>b</i></i></r>", "i", None)
    assert [s for s, _, _ in items] == ["<i>a<i>b</i></i>", "<i>b</i>"]


def test_non_ascii_offsets():
    body = "<r><i>é😀</i><i>x</i></r>"
    err, items = split_items(body, "i", None)
    assert [s for s, _, _ in items] == ["<i>é😀</i>", "<i>x</i>"]


def test_bad_bodies():
    assert split_items(None, "item", None)[0] is not None
    assert split_items("<rss><item>", "item", None)[0] is not None
    assert split_items("", "item", None)[0] is not None
    # A DTD is never fetched; the declaration alone does not make a body invalid.
    err, items = split_items('<!DOCTYPE rss SYSTEM "http://example.invalid/x.dtd"><rss><item/></rss>', "item", None)
    assert err is None and len(items) == 1


def test_leading_bom_blank_lines_and_early_doctype_are_ignored():
    for prefix in ["\ufeff  \n", '<!DOCTYPE rss SYSTEM "https://dtd.example.invalid/rss.dtd">', "\n\n"]:
        body = prefix + '<?xml version="1.0" encoding="UTF-8"?><rss><item>é</item></rss>'
        err, items = split_items(body, "item", None)
        assert err is None
        assert [s for s, _, _ in items] == ["<item>é</item>"]
    # Text before the declaration is still malformed.
    assert split_items('x<?xml version="1.0"?><rss/>', "item", None)[0] is not None


def test_no_items():
    assert split_items("<rss><channel/></rss>", "item", None) == (None, [])


def test_a_body_is_freed_as_soon_as_it_is_split():
    gc.disable()
    try:
        X.split_items("<rss><item>a</item></rss>", "item", None)
        X.split_items("<rss><item>a</rss>", "item", None)
        assert not [o for o in gc.get_objects() if isinstance(o, X._Split)]
    finally:
        gc.enable()


def test_rows_of_many_large_polls_are_passed_on_in_parts():
    body = "<rss>" + "<item>" + "x" * (X.SPLIT_CHARS // 4) + "</item></rss>"
    polls = pd.DataFrame([("f", pd.Timestamp(i), None, 200, body, True, "item", None, False) for i in range(10)], columns=[
        "feed_id", "poll_ts", "landed_ts", "status", "body", "has_publisher", "item_element", "item_namespace", "reverse"])
    frames = list(X.split_polls(iter([polls])))
    assert max(f["src"].dropna().str.len().sum() for f in frames) < 2 * X.SPLIT_CHARS
    assert pd.concat(frames)["poll_ts"].tolist() == polls["poll_ts"].tolist()
