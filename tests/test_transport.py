"""Delivery and fetching through an in-process transport (no network, no server)."""

from pyspark.sql import functions as F

from feedweave.sources import fetch
from feedweave.sources.transport import Response, Transport


class Scripted(Transport):
    """Answers from a script: url -> list of status codes, one per attempt (made up for the test)."""

    def __init__(self, script):
        self.script = script

    def send(self, method, url, body, credential_ref, row):
        codes = self.script.get(url, [404])
        code = codes[min(row["attempt"], len(codes)) - 1]
        if 200 <= code < 300:
            return Response(code, '{"id": 42}', url + "42", b"bytes")
        return Response(code, '[{"code": "x", "message": "busy"}]')


def requests(spark, rows):
    return spark.createDataFrame(
        rows, "delivered_key string, step string, method string, endpoint string, body string, credential_ref string"
    )


def test_retry_once_then_success_and_double_failure(spark):
    reqs = requests(spark, [
        ("k1", "create_post", "POST", "https://a.example/posts/", "{}", "ref:1"),
        ("k2", "create_post", "POST", "https://b.example/posts/", "{}", "ref:2"),
        ("k3", "create_post", "POST", "https://c.example/posts/", "{}", None),
    ])
    t = Scripted({"https://a.example/posts/": [500, 201], "https://b.example/posts/": [500, 500],
                  "https://c.example/posts/": [201]})
    out = fetch.deliver(reqs, t).orderBy("delivered_key", "attempt").collect()
    got = [(r.delivered_key, r.attempt, r.code) for r in out]
    assert got == [("k1", 1, 500), ("k1", 2, 201), ("k2", 1, 500), ("k2", 2, 500), ("k3", 1, 201)]
    assert out[1].location == "https://a.example/posts/42"


def test_media_fetch_downloads_each_source_once(spark):
    imgs = spark.createDataFrame([("https://i.example/a.jpg",), ("https://i.example/a.jpg",), ("",), (None,)], "source string")
    out = fetch.media_fetch(imgs, Scripted({"https://i.example/a.jpg": [200]})).collect()
    assert [(r.source, r.status, bytes(r.content)) for r in out] == [("https://i.example/a.jpg", 200, b"bytes")]


def test_feed_fetch_lands_failures_as_polls(spark):
    pubs = spark.createDataFrame(
        [("f1", "https://feeds.example/1.xml", "ref"), ("f2", "https://feeds.example/2.xml", "ref")],
        "feed_id string, url string, credential_ref string",
    )
    out = fetch.feed_fetch(pubs, Scripted({"https://feeds.example/1.xml": [200]}))
    got = sorted((r.feed_id, r.status) for r in out.collect())
    assert got == [("f1", 200), ("f2", 404)]
    assert out.filter(F.col("poll_ts").isNull()).count() == 0
