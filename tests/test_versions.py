"""Versions of stories, polls and formats on small hand-built tables (all rows made up for the tests)."""

import datetime as dt
import hashlib
import os

import pytest
from test_scenarios import ATOM, T0, ap_entry, atom, item, publisher, rss, subscriber

from feedweave import schemas, workspace
from feedweave.plans import audits, feeds, ingest, reports

WIRE = f'<entry xmlns="{ATOM}" xmlns:apcm="http://ap.org/schemas/03/2005/apcm" xmlns:apnm="http://ap.org/schemas/03/2005/apnm">'


@pytest.fixture(scope="module")
def versions(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("versions"))
    hour = dt.timedelta(hours=1)
    show = '<item><part><sound rate="{}" href="{}.mp3"/></part></item>'
    tables = dict.fromkeys(schemas.TABLES, []) | {
        "registry": [
            ("publishers:news", publisher("RSS")),
            ("publishers:wire", {**publisher("AP", element="entry", ns=ATOM, out_root=WIRE, check="sequence"), "sourceType": "wire"}),
            ("publishers:show", publisher("Podcast")),
            ("subscribers:a:news", subscriber("a", 11)), ("subscribers:a:wire", subscriber("a", 14)),
        ],
        "feed_polls": [
            ("news", T0, T0, 200, rss([item("g1"), item("g2"), item("g2", "repeated")])),
            ("news", T0 + 2 * hour, T0, 200, rss([])),
            ("news", T0 + hour, T0 + 9 * hour, 200, rss([item("g2"), item("g1", "edited"), item(" g3\n"), item("")])),
            ("news", T0 + 3 * hour, T0, 200, rss([item("g1"), item("g2")])),
            ("wire", T0, T0, 200, atom([ap_entry(f"w{i}", seq, []) for i, seq in enumerate([1, 1, 3, 2, "x"])])),
            ("show", T0, T0, 200, rss([show.format("low", "a"), show.format("high", "b")])),
        ],
        "post_ledger": [
            ("delivered:WordPress:a:SRC:content:rss:g1", 1, None, "t", hashlib.md5(b"d").hexdigest(), None),
            ("delivered:WordPress:a:SRC:content:rss:g2", 2, None, "t", "older", None),
        ] + [(f"delivered:WordPress:a:SRC:content:wire:w{i}", 10 + i, None, "t", None, seq)
             for i, seq in enumerate([1, 5, 1, None, 1])],
        "delivery_log": [(i, "k", "a", "upload_media", "POST", "https://a.example/media/", attempt, code, result, None, T0)
                         for i, (attempt, code, result) in enumerate(
                             [(1, 201, "1"), (1, 201, "2"), (1, 500, "no"), (2, 201, "3"), (2, 201, "3")])],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def _errors(spark, text):
    return spark.read.parquet(workspace.location(spark, "errors")).filter(f"message like '%{text}%'").count()


def test_only_sites_with_an_older_version_get_an_update(spark, versions):
    """The site has w1 in a newer version than the feed, and w4 has no version that could be compared."""
    before = _errors(spark, "sequence is not") if os.path.isdir(workspace.location(spark, "errors")) else 0
    got = {r.post_id: (r.stored, r.current, r.endpoint) for r in audits.outdated_posts(spark, versions).collect()}
    assert got == {
        2: ("older", hashlib.md5(b"d").hexdigest(), "https://a.example/posts/2"),
        12: ("1", "3", "https://a.example/posts/12"), 13: (None, "2", "https://a.example/posts/13"),
    }
    assert _errors(spark, "sequence is not") > before


def test_items_that_each_poll_changed(spark, versions):
    got = {(r.poll_ts.hour - T0.hour, r.item_key, r.change, r.pos, r.old_pos)
           for r in feeds.poll_item_changes(spark, versions).filter("feed_id = 'news'").collect()}
    keyless = hashlib.md5(item("").encode()).hexdigest()
    assert got == {
        (0, "g1", "added", 0, None), (0, "g2", "added", 1, None),
        (1, "g1", "edited", 1, 0), (1, "g3", "added", 2, None), (1, keyless, "added", 3, None),
        (2, "g1", "removed", None, 1), (2, "g2", "removed", None, 0), (2, "g3", "removed", None, 2), (2, keyless, "removed", None, 3),
        (3, "g1", "added", 0, None), (3, "g2", "added", 1, None),
    }


def test_a_new_format_is_read_by_stored_paths(spark, versions):
    mapping = spark.createDataFrame(
        [("Podcast", "best", "part/sound[@rate='high']/@href"), ("Podcast", "any", "//sound/@href"), ("Podcast", "bad", "a/"),
         ("RSS", "name", "guid")], "feedType string, field string, path string")
    rows = ingest.mapped_fields(spark, versions, mapping).collect()
    assert {(r.pos, r.field, r.value) for r in rows if r.feed_id == "show"} == {
        (0, "best", ""), (1, "best", "b.mp3"), (0, "any", "a.mp3"), (1, "any", "b.mp3")}
    assert {r.value for r in rows if r.feed_id == "news"} == {"g1", "g2", " g3\n", ""}
    assert _errors(spark, "no path for Podcast bad") and _errors(spark, "no mapping for feed type AP")


def test_any_field_by_its_path(spark, versions):
    assert [r.seq for r in ingest.xml_field(spark, versions).orderBy("pos").collect()] == ["1", "1", "3", "2", "x"]
    assert {r.seq for r in ingest.xml_field(spark, versions, "part/none", "Podcast").collect()} == {None}


def test_images_sent_to_one_endpoint_are_requests_of_their_own(spark, versions):
    r = reports.delivery_health(spark, versions).first()
    assert (r.requests, r.attempts, r.retried, r.succeeded, r.failed, r.success_rate) == (3, 4, 1, 3, 0, 1.0)
