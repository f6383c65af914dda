"""Archives read in pieces, and the archive of all stories (all rows made up for the tests)."""

import datetime as dt
import os
import random

import pytest
from test_scenarios import ATOM, T0, ap_entry, atom, item, publisher, rss, subscriber

from feedweave import schemas, workspace
from feedweave.functions import markup
from feedweave.plans import archive, audits

ODD_ITEMS = [
    "<item><title> a\n b </title></item>", "<item/>", "<item><title>x</title><item>inner</item></item>",
    "<item><![CDATA[</item><item> > ]] > </archive>]]></item>", "<item><!-- <item> -> </item> --></item>",
    """<item a="1 > 0 /item>" b='"/>'><b c='>'/>é</item>""", "<item><?show <item> > ?></item>", "<other>\r\n</other>",
    "<item a='>'/>", "<item><title>x</title><item>inner</item></item>",
]
BETWEEN = ["", "\n", "<!-- > <item> -->", "<?x > ?>"]


def _document(items, seed=0):
    rng = random.Random(seed)
    body = "".join(i + rng.choice(BETWEEN) for i in items)
    return f'<?xml version="1.0"?><!DOCTYPE archive [<!ELEMENT item ANY>]><archive made="a > b">{body}</archive>\n'


def _pieces(text, size):
    parts = text.split(">")
    return [">".join(parts[i:i + size]) + ">" for i in range(0, len(parts), size)]


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
def test_pieces_of_any_size_give_the_same_children(size):
    text = _document(ODD_ITEMS * 3, seed=size)
    # The declaration has to fit the first piece.
    head, rest = text.split("]>", 1)
    state, depth, found = 0, 0, []
    for piece in [head + "]>", *_pieces(rest, size)]:
        for number, source, torn in markup.children(piece, markup.STATES[state], depth):
            if number:
                found.append(source)
            else:
                found[-1] += source
                assert torn
        change = markup.passages(piece)[state]
        state, depth = change[0], depth + change[1]
    assert found == ODD_ITEMS * 3
    assert (state, depth) == (0, 0)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("feeds"))
    hour = dt.timedelta(hours=1)
    head = (f'<entry xmlns="{ATOM}" xmlns:apcm="http://ap.org/schemas/03/2005/apcm" '
            'xmlns:apnm="http://ap.org/schemas/03/2005/apnm">')
    wire = {**publisher("AP", element="entry", ns=ATOM, out_root=head, check="sequence"), "sourceType": "wire"}
    entry = '<entry><id>{}</id><updated>{}</updated><link rel="enclosure" href="{}"/></entry>'
    nitf = ('<nitf><head><docdata><date.issue norm="20260901T120000Z"/></docdata></head>'
            "<body><body.head><hedline><hl1>{}</hl1></hedline></body.head></body></nitf>")
    tables = dict.fromkeys(schemas.TABLES, []) | {
        "registry": [
            ("publishers:news", publisher("RSS")), ("publishers:more", publisher("RSS")), ("publishers:007", publisher("RSS")),
            ("publishers:wire", wire),
            ("publishers:video", {**publisher("APV", phase="MultiPhase", element="entry", ns=ATOM), "sourceType": "video"}),
            ("subscribers:a:video", subscriber("a", 11)), ("subscribers:b:video", subscriber("b", 12)),
        ],
        "feed_polls": [
            ("news", T0, T0, 200, rss([item("g1"), item("g2"), item("")])),
            ("more", T0 + hour, T0, 200, rss([item("g1", "edited")])),
            ("news", T0 + 2 * hour, T0, 200, rss([item("g2")])),
            ("wire", T0, T0, 200, atom([ap_entry("w", 3, ["Sports"]), ap_entry("w", 1, [])])),
            ("video", T0, T0, 200, atom([entry.format("p1", "1", "u1"), entry.format("p2", "1", "u3")])),
            ("video", T0 + hour, T0, 200, atom([entry.format("p1", "2", "u2"), entry.format("p2", "2", "u3")])),
        ],
        "linked_pages": [(f"u{i}", 200, T0, nitf.format(head)) for i, head in [(1, "Storm"), (2, "Big storm"), (3, "Calm")]],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("block_bytes,piece_chars", [(2000, 150), (1 << 27, 1 << 22)])
def test_archives_shared_by_any_number_of_tasks(spark, feeds, tmp_path, block_bytes, piece_chars):
    texts = {"news": _document(ODD_ITEMS * 20), "007": _document(ODD_ITEMS[:1]), "more": "<archive/>",
             "unknown": "<archive><item><title>t</title></item><item>cut off"}
    # The declaration would have to fit the first piece.
    texts = {k: t.replace("<!DOCTYPE archive [<!ELEMENT item ANY>]>", "") for k, t in texts.items()}
    for feed, text in texts.items():
        os.makedirs(tmp_path / f"feed_id={feed}")
        (tmp_path / f"feed_id={feed}" / "archive.xml").write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block_bytes))
    try:
        rows = archive.import_archives(spark, feeds, str(tmp_path), piece_chars).orderBy("feed_id", "item_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    news = [r for r in rows if r.feed_id == "news"]
    assert [r.item for r in news] == ODD_ITEMS * 20
    assert [r.item_no for r in news] == list(range(len(news)))
    assert [r.title for r in news[:3]] == ["a b", "", "x"]
    assert [(r.item, r.title) for r in rows if r.feed_id == "007"] == [(ODD_ITEMS[0], "a b")]
    assert [r.item_no for r in rows if r.feed_id == "unknown"] == [0, 1]
    errors = spark.read.parquet(workspace.location(spark, "errors")).filter("stage = 'archive'")
    assert errors.filter("feed_key = 'unknown' and message like 'archive ends too early%'").count()
    assert not errors.filter("feed_key in ('news', 'more', '007')").count()


def test_story_archive_keeps_the_current_version_and_its_history(spark, feeds):
    rows = {r.content_key: r for r in archive.story_archive(spark, feeds).collect()}
    assert len(rows) == 6
    hour = dt.timedelta(hours=1)
    g1, g2, w = rows["content:rss:g1"], rows["content:rss:g2"], rows["content:wire:w"]
    assert (g1.title, g1.versions, g1.feeds, g1.first_seen, g1.last_seen) == ("edited", 2, ["more", "news"], T0, T0 + hour)
    assert (g2.title, g2.versions, g2.images, g2.subjects, g2.last_seen) == ("T", 1, [], [], T0 + 2 * hour)
    # The wire lists version 1 after version 3.
    assert (w.title, w.versions, w.subjects, w.feed_type) == ("H w", 2, ["Sports"], "AP")


def test_edits_that_would_post_a_wire_story_again(spark, feeds):
    rows = {(r.site, r.pointer_key): r for r in audits.repeated_wire_posts(spark, feeds).collect()}
    assert set(rows) == {("a", "content:video:p1"), ("b", "content:video:p1")}
    row = rows["a", "content:video:p1"]
    assert row.posts == 2 and row.keep == row.delivered_keys[-1]
    assert row.keep.endswith("Bigstorm") and row.delivered_keys[0].endswith("ZStorm")
