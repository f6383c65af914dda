"""Feed-level change detection: a feed's fingerprint gates all of its items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.functions.paths import read_paths
from feedweave.functions.text import clean_text, content_hash
from feedweave.functions.xml import ATOM
from feedweave.operators import changes
from feedweave.plans.context import Deployment


def content_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid poll marked new, updated or unchanged against the feed's previous fingerprint."""
    c = Deployment(spark, data_dir).feed_changes
    return c.select("feed_id", "poll_ts", "status", F.col("prev_value").alias("old_value"),
                    F.col("fingerprint").alias("new_value"))


def changed_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """All items of polls whose fingerprint is new or updated; the latest fingerprint is stored."""
    d = Deployment(spark, data_dir)
    changed = d.feed_changes.filter(F.col("status") != changes.UNCHANGED).select("feed_id", "poll_ts")
    workspace.materialize(d.next_feed_state(), spark, "feed_state")
    return d.split.items.join(changed, ["feed_id", "poll_ts"], "left_semi").select("feed_id", "poll_ts", "pos")


# Where an item of each feed type keeps its own key.
ITEM_KEY_PATHS = {"RSS": "{}guid", "GenericXML": "{}cId", "Migration": "{}article_uid",
                  "AP": f"{{{ATOM}}}id", "APV": f"{{{ATOM}}}id"}


def poll_item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The items that each valid poll of a feed adds, edits and removes against the feed's valid poll before it.

    Items are told apart by their own key, or by their text if they have none. Every
    item is compared once as part of its poll and once as what the next poll finds,
    so the comparison is one aggregation and no join.
    """
    d = Deployment(spark, data_dir)
    paths = F.create_map(*[F.lit(x) for pair in ITEM_KEY_PATHS.items() for x in pair])
    read = d.items.select(
        "feed_id", "poll_ts", "pos", content_hash("src").alias("version"),
        read_paths(F.col("item"), F.array(F.coalesce(paths[F.col("feed_type")], F.lit("{}-")))).alias("read"))
    own = clean_text(F.col("read.values")[0])
    items = workspace.materialize(read.select(
        "feed_id", "poll_ts", "pos", "version", F.when(own != "", own).otherwise(F.col("version")).alias("item_key"),
    ), spark, "keyed-items").groupBy("feed_id", "poll_ts", "item_key").agg(
        F.min(F.struct("pos", "version")).alias("item"))

    following = F.lead("poll_ts").over(Window.partitionBy("feed_id").orderBy("poll_ts"))
    polls = d.split.polls.select("feed_id", "poll_ts", following.alias("next_ts"))
    none = F.lit(None).cast("struct<pos:int,version:string>")
    now = items.select("feed_id", "poll_ts", "item_key", F.col("item").alias("new"), none.alias("old"))
    then = items.join(polls.filter("next_ts is not null"), ["feed_id", "poll_ts"]).select(
        "feed_id", F.col("next_ts").alias("poll_ts"), "item_key", none.alias("new"), F.col("item").alias("old"))
    both = now.union(then).groupBy("feed_id", "poll_ts", "item_key").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(
        F.col("new.version") != F.col("old.version"), "edited")
    return both.withColumn("change", change).filter("change is not null").select(
        "feed_id", "poll_ts", "item_key", "change", F.col("new.pos").alias("pos"), F.col("old.pos").alias("old_pos"))
