"""Routing items and subscriptions, and fanning stories out to sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.functions.text import build_keys
from feedweave.sources.errors import error_rows
from feedweave.sources.registry import feed_suffixes

WORDPRESS = "wordpress"


def route_phase(phase_type) -> F.Column:
    """`inline` for SinglePhase, `pointer` for MultiPhase (any case), else null."""
    p = F.lower(F.col(phase_type) if isinstance(phase_type, str) else phase_type)
    return F.when(p == "singlephase", F.lit("inline")).when(p == "multiphase", F.lit("pointer"))


def subscriptions(subscribers: DataFrame, publishers: DataFrame) -> DataFrame:
    """(subscriber_key, feed_id) pairs: a subscription key names a publisher feed as a colon suffix.

    Both sides are configuration (sites x feeds), so the join is small.
    """
    return feed_suffixes(subscribers).join(publishers.select("feed_id", "source"), "feed_id")


def route_subscriptions(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep WordPress subscriptions (type in any case); others become error rows."""
    is_wp = F.lower(F.col("type")) == WORDPRESS
    good = pairs.filter(is_wp).withColumn("route", F.lit(WORDPRESS))
    bad = pairs.filter(~F.coalesce(is_wp, F.lit(False)))
    errors = error_rows(
        bad,
        "subscriber",
        F.concat(F.lit("no route for subscriber type "), F.coalesce(F.col("type"), F.lit("<absent>")),
                 F.lit(" of "), F.col("subscriber_key")),
        feed_key=F.col("feed_id"),
    )
    return good, errors


def fan_out(stories: DataFrame, subscribers: DataFrame) -> DataFrame:
    """One row per story and subscription whose key names the story's feed as a suffix.

    The subscription side is expanded to one row per candidate feed, so this
    is an equi-join on feed_id; stories without a subscriber drop out.
    """
    subs = feed_suffixes(subscribers)
    return stories.join(subs, "feed_id", "inner")


def delivered_key(content_key: str = "content_key") -> F.Column:
    """`delivered:{type}:{site}:{source}:{content_key}`: one post per site, not per feed."""
    return build_keys(F.lit("delivered"), "type", "name", "source", content_key)
