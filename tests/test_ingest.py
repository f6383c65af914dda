"""Items compared with an independent whole-document parse of every poll."""

import os
import xml.etree.ElementTree as ET

import duckdb
import pytest

from feedweave.plans import ingest


def canonical(el) -> str:
    return ET.canonicalize(ET.tostring(el, encoding="unicode"))


def lenient(body: str) -> str:
    """Drop a leading BOM and blank space, and a DOCTYPE ahead of the XML declaration."""
    text = body.lstrip("\ufeff \t\r\n")
    if text.startswith("<!DOCTYPE"):
        rest = text[text.index(">") + 1:].lstrip(" \t\r\n")
        if rest.startswith("<?xml"):
            text = rest
    return text


def expected_items(folder):
    con = duckdb.connect()
    polls = con.execute(
        f"""
        SELECT DISTINCT ON (p.feed_id, p.poll_ts) p.feed_id, p.poll_ts, p.status, p.body,
               r.fields['itemElement'], r.fields['itemNamespace'], r.fields['reSortOrder'], r.fields['pubid']
        FROM '{folder}/feed_polls.parquet' p JOIN '{folder}/registry.parquet' r ON r.key = 'publishers:' || p.feed_id
        """
    ).fetchall()
    out = {}
    for feed_id, poll_ts, status, body, element, ns, order, pubid in polls:
        if pubid is None or not pubid.lstrip("+-").isdigit() or status is None or not 200 <= status < 300 or body is None:
            continue
        try:
            root = ET.fromstring(lenient(body))
        except ET.ParseError:
            continue
        found = [e for e in root.iter(f"{{{ns}}}{element}")] if ns else []
        if not found:
            found = [e for e in root.iter(element)]
        if order == "reverse":
            found = found[::-1]
        ts = poll_ts.replace(tzinfo=None)
        for pos, e in enumerate(found):
            out[(feed_id, ts, pos)] = canonical(e)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_items_match_whole_document_parse(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    want = expected_items(folder)
    got = {
        (r.feed_id, r.poll_ts, r.pos): canonical(ET.fromstring(r.item))
        for r in ingest.ingest_feed_polls(spark, folder).collect()
    }
    assert got.keys() == want.keys()
    assert got == want
