"""Delivering posts completely, in waves that use the ids the sites answered.

First the posts are created. Then each created post gets its metadata, its
images and its further categories, and last the uploaded images get their
details and the first one becomes the featured image. A wave's requests are
written before they are sent, and its responses before anything reads them.
What depends on a refused request is not sent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.functions.text import is_success, to_int, to_long
from feedweave.operators import delivery
from feedweave.plans.delivery import DeliveryFlow, meta_rows
from feedweave.plans.stories import ITEM_KEY
from feedweave.sources import fetch
from feedweave.sources.errors import error_rows, union_errors
from feedweave.sources.state import StateStore
from feedweave.sources.transport import Transport

#: What a request carries besides what is sent; all but `wave` and `item` belong to media details.
DETAILS = ["title", "caption", "author", "date"]
KEPT = ["wave", "item", *DETAILS, "body"]


@dataclass
class Delivered:
    """What one run sent, and the ledger rows of what succeeded.

    `refused` are the failures that the next pass must mend by planning again
    (posts and categories); `failed` are the others, which are only logged.
    """

    requests: DataFrame
    ledgers: dict[str, DataFrame]
    refused: DataFrame
    failed: DataFrame


def _wave(number: int, requests: DataFrame, transport: Transport) -> DataFrame:
    """Send one wave and return its responses, one row per attempt."""
    missing = {c: F.lit(None).cast("string") for c in [*DETAILS, "body"] if c not in requests.columns}
    rows = requests.withColumns({"wave": F.lit(number), "method": F.lit("POST"), **missing})
    return fetch.deliver(rows, transport, transport_columns=("delivered_key", "step"), keep=tuple(KEPT))


def _answers(responses: DataFrame, step: str) -> DataFrame:
    """(delivered_key, item, id) of the requests of `step` that succeeded."""
    ok = responses.filter(is_success(F.col("code")) & (F.col("step") == step))
    return ok.select("delivered_key", "item", to_long(delivery.response_id(F.col("result"))).alias("id"))


def _refusals(responses: DataFrame) -> DataFrame:
    """(delivered_key, step, item, message) of the requests that failed at every attempt."""
    last = responses.groupBy("delivered_key", "step", "item").agg(
        F.max_by(F.struct("code", "result"), "attempt").alias("r"))
    message = F.coalesce(delivery.failure_message(F.col("r.result")), F.lit("<no message>"))
    return last.filter(~is_success(F.col("r.code"))).select("delivered_key", "step", "item", message.alias("message"))


def deliver_posts(f: DeliveryFlow, transport: Transport) -> Delivered:
    """Send everything that `f` plans through `transport`."""
    spark = f.spark
    first = _wave(1, f.create_requests().select(
        "delivered_key", F.lit("create_post").alias("step"), F.lit("").alias("item"), "endpoint", "body",
        "credential_ref"), transport)
    posts = f.creates.join(_answers(first, "create_post").drop("item"), "delivered_key").withColumn(
        "post_url", F.concat("api_url", F.lit("posts/"), F.col("id").cast("string")))
    posts = workspace.materialize(posts.select(
        "delivered_key", "feed_id", "api_url", "credential_ref", "post_url", F.col("id").alias("post_id"),
        "cat_id", "cat_name", F.col("post.title").alias("title"), "md5", "token", "update_check_type",
    ), spark, "created-posts")
    place = posts.select("delivered_key", "api_url", "credential_ref", "post_url", "post_id")

    meta = meta_rows(posts.select("delivered_key", "feed_id")).join(place, "delivered_key").select(
        "delivered_key", F.lit("post_meta").alias("step"), F.col("meta_key").alias("item"),
        F.concat("post_url", F.lit("/meta")).alias("endpoint"),
        F.to_json(F.struct(F.col("meta_key").alias("key"), F.col("meta_value").alias("value"))).alias("body"),
        "credential_ref")
    images = workspace.materialize(f.uploads().join(place, "delivered_key"), spark, "uploads")
    uploads = images.select(
        "delivered_key", F.lit("upload_media").alias("step"), F.col("image_key").alias("item"),
        F.concat("api_url", F.lit("media/")).alias("endpoint"),
        F.to_json(F.struct("source", "name")).alias("body"), "credential_ref")
    # A post that an earlier run created has its endpoint already; one refused just now has none.
    adds = f.category_adds().join(place.select("delivered_key", "post_url"), "delivered_key", "left").withColumn(
        "endpoint", F.coalesce("endpoint", F.concat("post_url", F.lit("/categories/"), F.col("cat_id").cast("string"))))
    adds = workspace.materialize(adds.filter("endpoint is not null").select(
        "delivered_key", *ITEM_KEY, "content_key", F.col("cat_id").cast("string").alias("item"), "cat_id", "cat_name",
        "endpoint", "credential_ref"), spark, "category-additions")
    categories = adds.select("delivered_key", F.lit("add_category").alias("step"), "item", "endpoint",
                             F.lit(None).cast("string").alias("body"), "credential_ref")
    second = _wave(2, meta.unionByName(uploads).unionByName(categories), transport)

    media = workspace.materialize(
        images.withColumnRenamed("image_key", "item").join(
            _answers(second, "upload_media"), ["delivered_key", "item"]).filter("id is not null"), spark, "media")
    details = media.select(
        "delivered_key", F.lit("update_media").alias("step"), "item",
        F.concat("api_url", F.lit("media/"), F.col("id").cast("string")).alias("endpoint"),
        F.to_json(F.struct(F.col("name").alias("title"), "caption", "author", "date", F.col("post_id").alias("post"))).alias("body"),
        "credential_ref", F.col("name").alias("title"), "caption", "author", "date")
    featured = media.filter("featured").select(
        "delivered_key", F.lit("set_featured").alias("step"), "item", F.col("post_url").alias("endpoint"),
        F.to_json(F.struct(F.col("id").alias("featured_media"))).alias("body"), "credential_ref",
        *[F.lit(None).cast("string").alias(c) for c in DETAILS])
    third = _wave(3, details.unionByName(featured), transport)

    responses = first.unionByName(second).unionByName(third)
    requests = responses.filter("attempt = 1").select("delivered_key", *KEPT, "step", "method", "endpoint")
    added = adds.join(_answers(second, "add_category").drop("id"), ["delivered_key", "item"])
    complete = _answers(third, "update_media").select("delivered_key", "item", F.lit(True).alias("complete"))
    by_hash = F.col("update_check_type") == "content"
    ledgers = {
        "post_ledger": posts.select(
            "delivered_key", "post_id", F.col("post_url").alias("location"), "title",
            F.when(by_hash, F.col("md5")).alias("md5"),
            F.when(~by_hash, F.coalesce(to_int("token"), F.lit(0))).alias("sequence")),
        "category_ledger": posts.filter("cat_id is not null").select("delivered_key", "cat_id", "cat_name").unionByName(
            added.select("delivered_key", "cat_id", "cat_name")),
        "image_ledger": media.join(complete, ["delivered_key", "item"], "left").select(
            "delivered_key", F.col("item").alias("guid"), F.col("id").alias("media_id"),
            F.col("id").cast("string").alias("location"), "post_id", "name",
            F.coalesce("complete", F.lit(False)).alias("complete")),
    }

    refusals = _refusals(responses)
    sources = f.creates.select("delivered_key", F.lit("create_post").alias("step"), F.lit("").alias("item"),
                               *ITEM_KEY, "content_key")
    sources = sources.unionByName(
        adds.select("delivered_key", F.lit("add_category").alias("step"), "item", *ITEM_KEY, "content_key"))
    refused = refusals.join(sources, ["delivered_key", "step", "item"]).join(
        f.s.loaded[0].select(*ITEM_KEY, "pointer_key"), ITEM_KEY, "left")
    failed = refusals.filter(~F.col("step").isin("create_post", "add_category"))
    return Delivered(
        requests=requests, ledgers=ledgers,
        refused=error_rows(refused, "deliver", F.col("message"), F.col("feed_id"), F.col("poll_ts"),
                           F.col("content_key"), F.col("pointer_key"), F.col("delivered_key")),
        failed=error_rows(failed, "media", F.concat("step", F.lit(": "), "message"), delivered_key=F.col("delivered_key")),
    )


def stage_ledgers(delivered: Delivered, store: StateStore, version: int) -> list[str]:
    """Stage the ledgers with the new rows, touching only the buckets these fall into; returns their names."""
    for name, rows in delivered.ledgers.items():
        rows = workspace.materialize(rows, store.spark, f"new-{name}")
        buckets = store.buckets_of(name, rows, "delivered_key")
        store.stage(name, store.current(name, buckets).unionByName(rows), version, buckets)
    return list(delivered.ledgers)


def failures(delivered: Delivered) -> DataFrame:
    """Every failure of a delivery as error rows."""
    return union_errors(delivered.refused, delivered.failed)
