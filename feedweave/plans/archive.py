"""Archives of feeds: importing large ones, and building one of every polled story."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.functions import xml as X
from feedweave.functions.text import clean_text
from feedweave.operators import formats
from feedweave.plans.context import Deployment
from feedweave.plans.ingest import item_title
from feedweave.plans.stories import ITEM_KEY, ListedStories
from feedweave.sources.archives import PIECE_CHARS, read_archives
from feedweave.sources.errors import append_errors, error_rows, union_errors


def import_archives(spark: SparkSession, data_dir: str, folder: str, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Every item of the feed archives under `folder`, in its place, with its title.

    A feed's publisher (from the registry in `data_dir`) tells which element is the
    title; without one it is empty. Archives that end too early and items that do not
    parse, such as those with prefixes that only the root declares, keep their rows and
    give error rows too.
    """
    publishers = Deployment(spark, data_dir).publishers.select("feed_id", "feed_type")
    items, unfinished = read_archives(spark, folder, piece_chars)
    read = items.join(F.broadcast(publishers), "feed_id", "left").withColumn("doc", X.read_doc(F.col("item")))
    read = workspace.materialize(read.select(
        "feed_id", "item_no", "item", clean_text(item_title(F.col("feed_type"), F.col("doc"))).alias("title"),
        F.col("doc.error").alias("error")), spark, "archive-items")
    append_errors(union_errors(
        error_rows(unfinished, "archive", F.concat(F.lit("archive ends too early: "), "file"), feed_key=F.col("feed_id")),
        error_rows(read.filter("error is not null"), "archive",
                   F.concat(F.lit("item "), F.col("item_no").cast("string"), F.lit(": "), "error"), feed_key=F.col("feed_id")),
    ), spark)
    return read.drop("error")


def story_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per story that any feed ever listed: its current version in a common shape, and its history.

    The current version has the greatest sequence number, then the latest arrival, so
    a stale wire version never replaces a newer one. A text that polls repeat is read once.
    """
    s = ListedStories(Deployment(spark, data_dir))
    append_errors(union_errors(s.loaded[1], s.story_errors(), s.guid_errors()), spark)
    arrivals = s.changed.select(*ITEM_KEY, "content_key", "feed_type", "md5")
    history = arrivals.groupBy("content_key").agg(
        F.countDistinct("md5").alias("versions"), F.sort_array(F.collect_set("feed_id")).alias("feeds"),
        F.min("poll_ts").alias("first_seen"), F.max("poll_ts").alias("last_seen"))

    last = arrivals.groupBy("content_key", "feed_type", "md5").agg(
        F.max(F.struct("poll_ts", "feed_id", "pos")).alias("last")).select("content_key", "last.*")
    texts = s.parsed.select(*ITEM_KEY, "feed_type", "xml", F.col("story.subjects").alias("subjects")).join(last, ITEM_KEY)
    read = texts.withColumn("doc", X.read_doc(F.col("xml"))).withColumn("p", X.read_post(F.col("xml")))
    post = formats.dispatch(F.col("feed_type"), formats.POST_MAPPINGS, F.col("doc"), F.col("p"))
    versions = workspace.materialize(
        read.select(*ITEM_KEY, "content_key", "feed_type", "subjects", post.alias("post")), spark, "story-versions")

    current = versions.groupBy("content_key").agg(
        F.max(F.struct(F.col("post.sequence").alias("sequence"), "poll_ts", "feed_id", "pos")).alias("c")
    ).select("content_key", *[f"c.{k}" for k in ITEM_KEY])
    archive = versions.join(current, ["content_key", *ITEM_KEY]).join(history, "content_key").select(
        "content_key", "feed_type", "post.title", "post.date", "post.content", "post.excerpt", "subjects",
        F.coalesce("post.images.source", F.array().cast("array<string>")).alias("images"),
        "versions", "feeds", "first_seen", "last_seen")
    return workspace.materialize(archive, spark, "story-archive")
