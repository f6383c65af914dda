"""End-to-end syndication jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.functions import xml as X
from feedweave.functions.text import build_keys
from feedweave.operators import changes, routing
from feedweave.plans.context import Deployment

ARRIVAL = ["poll_ts", "feed_id", "pos"]


def rss_site_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which posts each subscribing site receives from the RSS polls alone, with no stored state.

    RSS items are keyed `content:{sourceType}:{guid}`; an item passes when its
    key is new or its source text differs from the key's previous arrival.
    Passing items fan out to the WordPress subscriptions of their feed, and
    per delivered key (site, source, story) only the first arrival creates a
    post, sent to the site's `posts/` endpoint.
    """
    d = Deployment(spark, data_dir)
    items = d.items.filter(F.col("feed_type") == "RSS")
    doc = X.read_doc(F.col("item"))
    items = items.select(
        "feed_id", "poll_ts", "pos", "src", "source", "source_type",
        doc["guid"].alias("guid"), doc["title"].alias("title"),
    )
    # Read once; the gate below uses its input twice (window and per-bucket aggregate).
    items = workspace.materialize(items, spark, "rss-items")
    items = items.filter(F.col("guid").isNotNull() & (F.col("guid") != ""))
    items = items.withColumn("content_key", build_keys(F.lit("content"), "source_type", "guid"))
    gated = changes.previous_values(items, "content_key", ARRIVAL, "src")
    passing = gated.filter(F.col("status") != changes.UNCHANGED)
    subs = d.subscribers.filter(F.lower(F.col("type")) == routing.WORDPRESS)
    fanned = routing.fan_out(passing, subs).withColumn("delivered_key", routing.delivered_key())
    # Only the first arrival of a delivered key creates; its values are all we need.
    order = F.struct(*[F.col(c) for c in ARRIVAL + ["subscriber_key"]])
    post = F.struct(
        F.col("name").alias("site"), "guid", "title",
        F.concat(F.col("api_url"), F.lit("posts/")).alias("endpoint"),
    )
    firsts = fanned.groupBy("delivered_key").agg(F.min_by(post, order).alias("p"))
    return firsts.select("delivered_key", "p.site", "p.guid", "p.title", "p.endpoint")
