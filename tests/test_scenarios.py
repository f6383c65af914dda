"""End-to-end scenarios on small hand-built tables (all rows made up for the tests)."""

import datetime as dt
import os
import time
import zlib

import pytest
from pyspark.sql import functions as F

from feedweave import schemas
from feedweave.plans import audits, batch, config, delivery, feeds, ingest, stories
from feedweave.plans.context import Deployment
from feedweave.sources.state import StateStore
from feedweave.sources.transport import Response, Transport

ATOM = "http://www.w3.org/2005/Atom"
T0 = dt.datetime(2026, 9, 1, 12, 0, 0)


def rss(items, channel_title="t"):
    body = "".join(items)
    return f'<?xml version="1.0" encoding="UTF-8"?><rss><channel><title>{channel_title}</title>{body}</channel></rss>'


def item(guid, title="T", extra=""):
    return f"<item><guid>{guid}</guid><title>{title}</title><description>d{extra}</description></item>"


def ap_entry(guid, seq, subjects):
    subs = "".join(f'<apcm:SubjectClassification Authority="AP Subject" Value="{s}"/>' for s in subjects)
    return (
        f"<entry><id>urn:publicid:ap.org:{guid}</id><updated>2026-09-01T00:00:00Z</updated>"
        f'<apcm:ContentMetadata>{subs}</apcm:ContentMetadata>'
        f"<apnm:NewsManagement><apnm:ManagementId>{guid}</apnm:ManagementId>"
        f"<apnm:ManagementSequenceNumber>{seq}</apnm:ManagementSequenceNumber></apnm:NewsManagement>"
        f'<content><nitf xmlns=""><body><body.head><hedline><hl1>H {guid}</hl1></hedline></body.head></body></nitf></content></entry>'
    )


def atom(entries):
    return (
        f'<?xml version="1.0"?><feed xmlns="{ATOM}" xmlns:apcm="http://ap.org/schemas/03/2005/apcm" '
        f'xmlns:apnm="http://ap.org/schemas/03/2005/apnm"><title>x</title>{"".join(entries)}</feed>'
    )


def publisher(feed_type, source="SRC", cat="News", phase="SinglePhase", element="item", out_root="<item>",
              ns=None, check="content"):
    f = {"pubid": "1", "url": "http://feeds.example/x", "cat": cat, "api_url": "https://api.example/",
         "feedType": feed_type, "source": source, "sourceType": "rss", "phaseType": phase,
         "updateCheckType": check, "itemElement": element, "itemOutRoot": out_root}
    if ns:
        f["itemNamespace"] = ns
    return f


def subscriber(site, cat_id):
    return {"type": "WordPress", "name": site, "api_url": f"https://{site}.example/", "userid": "7",
            "catid": str(cat_id), "catname": "C", "accessType": "BASIC"}


@pytest.fixture(scope="module")
def deployment(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("deployment"))
    registry = [
        ("publishers:news", publisher("RSS")),
        ("publishers:AP:news", publisher("RSS", cat="Sports")),
        ("publishers:wire", {**publisher("AP", element="entry", ns=ATOM,
                                         out_root=f'<entry xmlns="{ATOM}" xmlns:apcm="http://ap.org/schemas/03/2005/apcm" xmlns:apnm="http://ap.org/schemas/03/2005/apnm">'),
                             "sourceType": "wire"}),
        ("publishers:podcast", publisher("Podcast")),
        ("publisher:noise", {"x": "y"}),
        ("subscribers:a:news", subscriber("a", 11)),
        ("subscribers:a:AP:news", subscriber("a", 12)),
        ("subscribers:news", subscriber("z", 13)),
        ("subscribers:a:wire", subscriber("a", 14)),
        ("taxonomy:WordPress:a:AP:tag:x", {"id": "5"}),
        ("taxonomy:WordPress:a:AP:tag:bad", {"id": "4.0"}),
    ]
    polls = [
        # news: poll 2 changes only channel metadata; poll 3 reorders items.
        ("news", T0, T0, 200, rss([item("g1"), item("g2")], "t1")),
        ("news", T0 + dt.timedelta(hours=1), T0, 200, rss([item("g1"), item("g2")], "t2")),
        ("news", T0 + dt.timedelta(hours=2), T0, 200, rss([item("g2"), item("g1")], "t3")),
        # AP:news carries g1 with different text (same source, same site, other category).
        ("AP:news", T0 + dt.timedelta(minutes=30), T0, 200, rss([item("g1", extra="!")])),
        ("AP:news", T0 + dt.timedelta(minutes=40), T0, 200, rss([item("")])),
        ("wire", T0, T0, 200, atom([ap_entry("w1", 1, ["x", "unknown", "x"]), ap_entry("w2", 1, ["x", "bad", "x"])])),
        ("podcast", T0, T0, 200, rss([item("p1")])),
        ("news", T0 + dt.timedelta(hours=3), T0, 200, "<rss><channel><item>"),
        ("gone", T0, T0, 200, rss([item("q")])),
    ]
    empty = {
        "linked_pages": [], "feed_state": [], "content_state": [], "post_ledger": [], "category_ledger": [],
        "image_ledger": [], "delivery_log": [], "error_log": [],
    }
    tables = {"registry": registry, "feed_polls": polls, **empty}
    for name, data in tables.items():
        spark.createDataFrame(data, schemas.TABLES[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_channel_change_releases_nothing_and_reorder_releases_all(spark, deployment):
    status = {(r.feed_id, r.poll_ts.hour, r.poll_ts.minute): r.status
              for r in feeds.content_changes(spark, deployment).collect()}
    assert status[("news", 12, 0)] == "new"
    assert status[("news", 13, 0)] == "unchanged"
    assert status[("news", 14, 0)] == "updated"
    released = feeds.changed_feeds(spark, deployment).filter(F.col("feed_id") == "news").collect()
    assert sorted(r.poll_ts.hour for r in released) == [12, 12, 14, 14]


def test_malformed_and_unknown_publisher_are_error_rows(spark, deployment):
    errs = {(r.stage, r.feed_key) for r in ingest.dead_letters(spark, deployment).collect()}
    assert errs == {("parse", "news"), ("publisher", "gone")}


def test_polls_and_stories_of_one_busy_feed_are_shared_by_tasks(spark, deployment):
    """Also where joins are not adapted at run time, as in stream batches, and the registry counts as large."""
    polls = spark.createDataFrame(
        [("news", T0 + dt.timedelta(minutes=i), T0, 200, rss([item(f"busy-{i}")])) for i in range(40)],
        "feed_id string, poll_ts timestamp, landed_ts timestamp, status int, body string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.files.maxPartitionBytes": "1m"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        flow = stories.StoryFlow(Deployment(spark, deployment, polls=polls))
        for table in (flow.d.split.rows, flow.parsed):
            # Each task writes a file of its own.
            rows = [r["count"] for r in table.groupBy(F.input_file_name()).count().collect()]
            assert sum(rows) == 40 and max(rows) < 20
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_unknown_format_is_an_error_row(spark, deployment):
    mappings = ingest.normalize(spark, deployment)
    assert mappings.filter(F.col("feed_id") == "podcast").count() == 0
    assert mappings.filter(F.col("feed_id") == "news").select("mapping").distinct().count() == 2


def test_suffix_matching_of_subscription_keys(spark, deployment):
    pairs = {(r.subscriber_key, r.feed_id) for r in config.route_subscribers(spark, deployment).collect()}
    assert ("subscribers:a:news", "news") in pairs
    assert ("subscribers:a:AP:news", "news") in pairs
    assert ("subscribers:a:AP:news", "AP:news") in pairs
    assert not any(k == "subscribers:news" for k, _ in pairs)


def test_one_post_two_categories_across_feeds_of_one_source(spark, deployment):
    # `subscribers:a:AP:news` names feed `news` too, so the first arrival of g1
    # reaches both subscriptions of site a: the lower key creates, the other adds.
    plan = delivery.plan_site_deliveries(spark, deployment).filter(F.col("delivered_key").endswith(":g1"))
    steps = sorted((r.step, tuple(r.categories)) for r in plan.collect())
    assert steps == [("add_category", (11,)), ("create_post", (12,))]


def test_stories_gate_drops_reordered_copies_and_empty_guids(spark, deployment):
    changed = stories.changed_stories(spark, deployment)
    got = sorted((r.feed_id, r.poll_ts.hour, r.content_key, r.status)
                 for r in changed.filter(F.col("feed_id").isin("news", "AP:news")).collect())
    # Keys span feeds and every document counts (this job does not apply the
    # feed gate): g1 switches to the AP:news version at 12:30 and back at 13:00
    # (A, B, A), then repeats unchanged; g2 never changes; the empty guid is an
    # error row.
    assert got == [
        ("AP:news", 12, "content:rss:g1", "updated"),
        ("news", 12, "content:rss:g1", "new"),
        ("news", 12, "content:rss:g2", "new"),
        ("news", 13, "content:rss:g1", "updated"),
    ]


def test_tags_keep_repeats_and_stop_at_a_bad_id(spark, deployment):
    tags = {r.pos: r.tags for r in delivery.resolve_tags(spark, deployment)
            .filter(F.col("feed_id") == "wire").collect()}
    assert tags[0] == [5, 5]
    assert tags[1] == [5]


class FeedServer(Transport):
    """Serves one made-up RSS feed for every publisher URL (test double, no network)."""

    def send(self, method, url, body, credential_ref, row):
        return Response(200, rss([item("live1")]))


def test_live_stream_fetches_and_plans(spark, deployment, tmp_path):
    from feedweave.streaming import delivery as sdelivery
    from feedweave.streaming.output import BatchOutput

    out = str(tmp_path / "out")
    q = sdelivery.live_syndicate_stream(
        spark, deployment, FeedServer(), str(tmp_path / "landing"), out, str(tmp_path / "ckpt"), interval="1 second"
    )
    try:
        results = BatchOutput(spark, out)
        deadline = time.time() + 240
        while not results.done(0) and time.time() < deadline:
            time.sleep(2)
    finally:
        q.stop()
    requests = BatchOutput(spark, out).read("requests", schemas.REQUESTS)
    keys = {r.delivered_key for r in requests.filter(F.col("step") == "create_post").collect()}
    assert "delivered:WordPress:a:SRC:content:rss:live1" in keys


class Site(Transport):
    """A made-up site that numbers its answers by address and body, and refuses the posts titled `refused`."""

    def __init__(self, refused=None):
        self.refused = refused

    def send(self, method, url, body, credential_ref, row):
        if row["step"] == "create_post" and self.refused and f'"title":"{self.refused}"' in body:
            return Response(503, "busy")
        return Response(201, '{"id": %d}' % (zlib.crc32(f"{row['delivered_key']} {url} {body}".encode()) + 1))


def test_a_refused_post_is_planned_again_and_a_delivered_one_never(spark, deployment, tmp_path):
    store = StateStore(spark, str(tmp_path / "state"), seed_dir=deployment)
    wire = "delivered:WordPress:a:SRC:content:wire:"

    def created(number, refused=None):
        sent = batch.syndicate(spark, deployment, store=store, batch_id=number, transport=Site(refused)).requests
        return sorted(r.delivered_key for r in sent.filter("step = 'create_post'").collect())

    first = created(0, refused="H w1")
    assert {wire + "w1", wire + "w2"} < set(first)
    ledger = {r.delivered_key: r for r in store.current("post_ledger").collect()}
    assert set(ledger) == set(first) - {wire + "w1"}
    post = ledger[wire + "w2"]
    assert post.location == f"https://a.example/posts/{post.post_id}" and post.title == "H w2" and post.md5
    assert created(1) == [wire + "w1"]
    assert created(2) == []
    assert sorted(r.delivered_key for r in store.current("post_ledger").collect()) == first
    categories = [(r.delivered_key, r.cat_id) for r in store.current("category_ledger").collect()]
    assert len(categories) == len(set(categories)) and (wire + "w1", 14) in categories
    g1 = "delivered:WordPress:a:SRC:content:rss:g1"
    assert {c for k, c in categories if k == g1} == {11, 12}


def test_subjects_without_a_usable_tag(spark, deployment):
    gaps = {(r.site, r.subject): (r.reason, r.stories, r.similar) for r in audits.taxonomy_gaps(spark, deployment).collect()}
    assert gaps == {("a", "unknown"): ("missing", 1, None), ("a", "bad"): ("invalid", 1, None)}


def test_catch_up_lists_what_feeds_hold_now(spark, deployment):
    rows = {r.delivered_key.rsplit(":", 1)[1]: (r.subscriber_key, r.poll_ts.hour, r.pos, r.categories)
            for r in audits.site_catch_up(spark, deployment).collect()}
    assert rows == {
        "g1": ("subscribers:a:AP:news", 14, 1, [11, 12]), "g2": ("subscribers:a:AP:news", 14, 0, [11, 12]),
        "w1": ("subscribers:a:wire", 12, 0, [14]), "w2": ("subscribers:a:wire", 12, 1, [14]),
    }


def test_token_history_tells_every_change_once(spark, sf001):
    wanted, last = {}, {}
    arrivals = stories.changed_pointers(spark, sf001).collect()
    for r in sorted(arrivals, key=lambda r: (r.pointer_key, r.poll_ts, r.feed_id, r.pos)):
        if r.status != "unchanged":
            last[r.pointer_key] = last.get(r.pointer_key, 0) + 1
            wanted[r.pointer_key, last[r.pointer_key]] = [r.token, r.poll_ts, 0]
        elif r.pointer_key in last:
            wanted[r.pointer_key, last[r.pointer_key]][2] += 1
    rows = audits.pointer_state_history(spark, sf001).collect()
    assert rows and {(r.pointer_key, r.change_no): [r.token, r.poll_ts, r.repeats] for r in rows} == wanted
    assert all(r.old_token != r.token for r in rows)


def test_reconciling_the_log_with_the_ledgers(spark, tmp_path):
    posts = "https://a.example/posts/"
    log = [
        ("lost", "create_post", posts, 500, "busy"), ("new", "create_post", posts, 201, '{"id": 5}'),
        ("other", "create_post", posts, 201, '{"id": 6}'), ("good", "create_post", posts, 201, '{"id": 8}'),
        ("good", "create_post", posts, 201, '{"id": 8}'), ("good", "add_category", posts + "8/categories/4", 200, "{}"),
        ("good", "upload_media", "https://a.example/media/", 201, '{"id": 90}'),
    ]
    tables = {
        "delivery_log": [(i, key, "a", step, "POST", url, 1, code, result, None, T0)
                         for i, (key, step, url, code, result) in enumerate(log)],
        "post_ledger": [("other", 7, None, None, None, None), ("good", 8, None, None, None, None)],
        "category_ledger": [("good", 3, "C"), ("good", 3, "C")],
        "image_ledger": [("good", "i", 91, None, 1, None, True)],
    }
    for name, data in tables.items():
        spark.createDataFrame(data, schemas.TABLES[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = sorted(tuple(r) for r in audits.reconcile_deliveries(spark, str(tmp_path)).collect())
    assert rows == [
        ("good", "category_unrecorded", "4"), ("good", "image_unattached", "91"), ("good", "image_unrecorded", "90"),
        ("lost", "not_posted", ""), ("new", "post_unrecorded", ""), ("other", "no_category", ""), ("other", "post_differs", ""),
    ]
