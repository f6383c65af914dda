"""Fetching feeds, linked documents and images, reading posts back, and delivering.

All of these go through an injected Transport (feedweave.sources.transport).
Feed fetches and reads are tried once; deliveries are retried once at once
on a non-2xx status, and every attempt is a response row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.functions.text import is_success, json_field
from feedweave.sources.transport import Transport, host_of, send


def feed_fetch(publishers: DataFrame, transport: Transport, transport_columns: tuple[str, ...] = ()) -> DataFrame:
    """One GET per publisher feed, landed as feed poll rows (feed_polls schema).

    A failed fetch lands too, with its status, so ingest records it as an
    error row and the next poll retries. `transport_columns` are extra
    publisher columns handed to the transport with each request.
    """
    reqs = publishers.select(
        F.col("feed_id").alias("request_id"), F.lit("GET").alias("method"), F.col("url"),
        F.lit(None).cast("string").alias("body"), "credential_ref", host_of("url").alias("host"),
        *transport_columns,
    )
    resp = send(reqs, transport, attempts=1)
    return resp.select(
        F.col("request_id").alias("feed_id"), F.col("sent_ts").alias("poll_ts"),
        F.greatest(F.current_timestamp(), F.col("sent_ts")).alias("landed_ts"), F.col("code").alias("status"),
        F.col("result").alias("body"),
    )


def page_fetch(links: DataFrame, transport: Transport) -> DataFrame:
    """Fetch each distinct linked document once (linked_pages schema)."""
    reqs = links.select(F.trim("link").alias("url")).filter(F.col("url") != "").distinct().select(
        F.col("url").alias("request_id"), F.lit("GET").alias("method"), "url",
        F.lit(None).cast("string").alias("body"), F.lit(None).cast("string").alias("credential_ref"),
        host_of("url").alias("host"),
    )
    resp = send(reqs, transport, attempts=1)
    return resp.select(F.col("request_id").alias("url"), F.col("code").alias("status"),
                       F.col("sent_ts").alias("fetch_ts"), F.col("result").alias("body"))


#: The first bytes of each picture format, in hexadecimal.
SIGNATURES = {"jpeg": "FFD8FF", "png": "89504E470D0A1A0A", "gif": "47494638"}


def media_fetch(images: DataFrame, transport: Transport, transport_columns: tuple[str, ...] = ()) -> DataFrame:
    """Download each distinct image source once: source, status, format and bytes.

    `format` is null where the answer is no picture: a failure, an empty body or
    a web page. `transport_columns` depend on the source alone.
    """
    reqs = images.filter(F.coalesce(F.col("source"), F.lit("")) != "").dropDuplicates(["source"]).select(
        F.col("source").alias("request_id"), F.lit("GET").alias("method"), F.col("source").alias("url"),
        F.lit(None).cast("string").alias("body"), F.lit(None).cast("string").alias("credential_ref"),
        host_of("source").alias("host"), *transport_columns,
    )
    resp = send(reqs, transport, attempts=1)
    start = F.hex(F.substring("content", 1, 8))
    kind = F.coalesce(*[F.when(start.startswith(s), F.lit(name)) for name, s in SIGNATURES.items()])
    return resp.select(F.col("request_id").alias("source"), F.col("code").alias("status"),
                       F.when(is_success(F.col("code")), kind).alias("format"), "content")


def post_readback(ledger: DataFrame, transport: Transport, transport_columns: tuple[str, ...] = ()) -> DataFrame:
    """Read delivered posts back from their sites as id, location and body.

    `ledger` has the post ledger's columns and the site's `api_url`, which
    with the post id gives the address of a post without a location.
    """
    url = F.coalesce("location", F.concat("api_url", F.lit("posts/"), F.col("post_id").cast("string")))
    reqs = ledger.filter(url.isNotNull()).select(
        F.col("delivered_key").alias("request_id"), F.lit("GET").alias("method"), url.alias("url"),
        F.lit(None).cast("string").alias("body"), F.lit(None).cast("string").alias("credential_ref"),
        host_of(url).alias("host"), *transport_columns,
    )
    resp = send(reqs, transport, attempts=1)
    ok = resp.filter((F.col("code") >= 200) & (F.col("code") < 300))
    return ok.select(
        F.col("request_id").alias("delivered_key"), json_field(F.col("result"), "id").alias("id"),
        F.coalesce(F.col("location"), json_field(F.col("result"), "link")).alias("location"),
        F.col("result").alias("body"),
    )


def deliver(requests: DataFrame, transport: Transport, attempts: int = 2,
            transport_columns: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Send planned requests (delivered_key, step, method, endpoint, body, credential_ref).

    Grouped by site host; a non-2xx response is retried once at once. Returns
    one response row per attempt, in the delivery_log layout. Everything is sent
    before this returns: the result is the written table of responses, and
    reading it sends nothing again. Requests to one endpoint are told apart.
    `transport_columns` are extra request columns handed to the transport, and
    `keep` are request columns that each response row repeats.
    """
    spark = requests.sparkSession
    keyed = workspace.materialize(requests.withColumn("request_id", F.uuid()), spark, "sent-requests")
    reqs = keyed.select(
        "request_id", "method", F.col("endpoint").alias("url"), "body", "credential_ref",
        host_of("endpoint").alias("host"), *transport_columns,
    )
    resp = workspace.materialize(send(reqs, transport, attempts=attempts), spark, "responses")
    return resp.join(
        keyed.select("request_id", "delivered_key", "step", "method", "endpoint", *keep), "request_id"
    ).select("delivered_key", "step", "method", "endpoint", "attempt", "code", "result", "location", "sent_ts", *keep)
