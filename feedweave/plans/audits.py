"""Audits of what sites received against what feeds list, logs tell and ledgers hold."""

from __future__ import annotations

from functools import cached_property
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.functions import xml as X
from feedweave.functions.text import content_hash, is_success, to_long, trimmed
from feedweave.operators import changes, delivery, formats, routing
from feedweave.plans.context import Deployment
from feedweave.plans.delivery import ORDER, DeliveryFlow
from feedweave.plans.ledger import successful_uploads
from feedweave.plans.stories import ARRIVAL, ITEM_KEY, ListedStories, flow
from feedweave.sources.errors import append_errors, error_rows, union_errors


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the delivery log and the ledgers disagree on: lost, unrecorded and half-delivered posts.

    One row per delivered key, problem and item (the id of the category or
    image, '' for the post itself).
    """
    d = Deployment(spark, data_dir)
    log, images = d.table("delivery_log"), d.table("image_ledger")
    posts, categories = d.table("post_ledger"), d.table("category_ledger")
    creates = delivery.post_outcomes(log).select("delivered_key", "post_id")
    tried = log.filter("step = 'create_post'").select("delivered_key")
    added = log.filter(is_success(F.col("code")) & (F.col("step") == "add_category")).select(
        "delivered_key", to_long(F.regexp_extract("endpoint", r"/categories/([0-9]+)$", 1)).alias("cat_id"))
    uploads = successful_uploads(log).select("delivered_key", "media_id")

    def problem(name: str, rows: DataFrame, item: str | Column = F.lit("")) -> DataFrame:
        return rows.select("delivered_key", F.lit(name).alias("problem"), F.col(item).cast("string").alias("item")
                           if isinstance(item, str) else item.alias("item"))

    found = [
        problem("not_posted", tried.join(posts, "delivered_key", "left_anti").join(creates, "delivered_key", "left_anti")),
        problem("post_unrecorded", creates.join(posts, "delivered_key", "left_anti")),
        problem("post_differs", creates.join(posts, "delivered_key", "left_semi").join(
            posts, ["delivered_key", "post_id"], "left_anti")),
        problem("no_category", posts.join(categories, "delivered_key", "left_anti")),
        problem("category_unrecorded", added.filter("cat_id is not null").join(
            categories, ["delivered_key", "cat_id"], "left_anti"), "cat_id"),
        problem("image_unrecorded", uploads.filter("media_id is not null").join(
            images, ["delivered_key", "media_id"], "left_anti"), "media_id"),
        problem("image_unattached", images.filter("media_id is not null").join(
            posts, ["delivered_key", "post_id"], "left_anti"), "media_id"),
    ]
    every = found[0]
    for rows in found[1:]:
        every = every.unionByName(rows)
    return every.distinct()


def _folded(subject: str) -> Column:
    return F.translate(subject, ascii_uppercase, ascii_lowercase)


def taxonomy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The story subjects that each site has no usable tag for, and how many stories have them.

    `similar` names a tag of the site that differs only in the case of its letters.
    """
    s = flow(spark, data_dir)
    subjects = s.changed.select(
        "feed_id", "feed_type", "content_key", F.explode("story.subjects").alias("subject")
    ).filter("subject is not null").distinct()
    sites = routing.fan_out(subjects, s.d.subscribers).filter(F.lower("type") == routing.WORDPRESS)
    site = ["type", "name", "feed_type"]
    wanted = sites.select(*site, "subject", "content_key").distinct().groupBy(*site, "subject").agg(
        F.count("*").alias("stories"))
    tags = s.d.taxonomy.select(*site, "subject", "tag_id", F.lit(True).alias("known"))
    similar = tags.groupBy(*site, _folded("subject").alias("folded")).agg(F.min("subject").alias("similar"))
    gaps = wanted.join(tags, [*site, "subject"], "left").filter("tag_id is null")
    return gaps.withColumn("folded", _folded("subject")).join(similar, [*site, "folded"], "left").select(
        "type", F.col("name").alias("site"), "feed_type", "subject",
        F.when(F.col("known"), "invalid").otherwise("missing").alias("reason"), "stories",
        F.when(F.col("known").isNull(), F.col("similar")).alias("similar"))


def pointer_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of a pointer's update token, in order of arrival, with the linked page it led to.

    `repeats` counts the later arrivals with the same token before the next
    change; they fetched nothing.
    """
    s = flow(spark, data_dir)
    changed = F.col("status") != changes.UNCHANGED
    in_order = Window.partitionBy("pointer_key").orderBy(*ARRIVAL)
    numbered = s.gated_pointers.select(
        "pointer_key", *ITEM_KEY, F.col("prev_value").alias("old_token"), "token", changed.alias("changed"),
        F.coalesce(trimmed("link"), F.lit("")).alias("link"), F.sum(changed.cast("int")).over(in_order).alias("change_no"),
    ).filter("change_no > 0")
    numbered = workspace.materialize(numbered, spark, "pointer-arrivals")
    repeats = numbered.groupBy("pointer_key", "change_no").agg((F.count("*") - 1).alias("repeats"))
    pages = s.pages.select(F.col("url").alias("link"), "fetched_at")
    return numbered.filter("changed").join(repeats, ["pointer_key", "change_no"]).join(pages, "link", "left").select(
        "pointer_key", F.col("change_no").cast("int").alias("change_no"), *ITEM_KEY, "old_token", "token", "link",
        "fetched_at", "repeats")


class _LatestPolls(Deployment):
    """Releases the items of each feed's latest valid poll, changed or not."""

    @cached_property
    def released_items(self) -> DataFrame:
        latest = self.split.polls.groupBy("feed_id").agg(F.max("poll_ts").alias("poll_ts"))
        return self.split.items.join(latest, ["feed_id", "poll_ts"], "left_semi")


def site_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts that a site never received though a feed lists their stories now, and where to create them."""
    s = ListedStories(_LatestPolls(spark, data_dir))
    f = DeliveryFlow(s, sendable=True)
    append_errors(union_errors(s.loaded[1], s.story_errors(), s.guid_errors()), spark)
    missing = f.deliverable.join(f.post_ledger, "delivered_key", "left_anti")
    first = F.min_by(F.struct("subscriber_key", *ITEM_KEY, F.concat("api_url", F.lit("posts/")).alias("endpoint")),
                     F.struct(*ORDER))
    return missing.groupBy("delivered_key").agg(
        first.alias("first"), F.sort_array(F.collect_set("cat_id")).alias("categories")
    ).select("delivered_key", "first.*", "categories")


def outdated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that a site holds in an older version than its feeds list now, with the update each needs.

    The post ledger says which version every site has, so a site that missed an
    update gets it, and a version older than the site's own is never sent. Publishers
    checked by `content` compare the MD5 of the post's content, those checked by
    `sequence` the sequence number; one that is not an integer is an error row.
    """
    s = ListedStories(_LatestPolls(spark, data_dir))
    f = DeliveryFlow(s, sendable=True)
    ledger = f.post_ledger.select(
        "delivered_key", "post_id", F.col("md5").alias("stored_md5"), F.col("sequence").alias("stored_sequence"))
    listed = workspace.materialize(f.deliverable.join(ledger, "delivered_key").select(
        "delivered_key", *ITEM_KEY, "subscriber_key", "api_url", "feed_type", "update_check_type", "content_key",
        "post_id", "stored_md5", "stored_sequence"), spark, "listed-posts")

    # A document is read once, however many sites hold it.
    docs = s.document_text().join(listed.select(*ITEM_KEY, "feed_type").distinct(), ITEM_KEY).select(
        *ITEM_KEY, "feed_type", X.read_doc(F.col("xml")).alias("doc"), X.read_post(F.col("xml")).alias("p"))
    post = formats.dispatch(F.col("feed_type"), formats.POST_MAPPINGS, F.col("doc"), F.col("p"))
    current = workspace.materialize(docs.withColumn("post", post).select(
        *ITEM_KEY, content_hash("post.content").alias("md5"), F.col("post.sequence").alias("sequence")), spark, "current-versions")

    rows = listed.join(current, ITEM_KEY)
    last = rows.groupBy("delivered_key").agg(F.max_by(
        F.struct(*[c for c in rows.columns if c != "delivered_key"]),
        F.struct("sequence", "poll_ts", "feed_id", "pos", "subscriber_key")).alias("last")).select("delivered_key", "last.*")
    by_content = F.col("update_check_type") == "content"
    append_errors(
        error_rows(last.filter(~by_content & F.col("sequence").isNull()), "deliver", F.lit("sequence is not an integer"),
                   feed_key=F.col("feed_id"), poll_ts=F.col("poll_ts"), content_key=F.col("content_key"),
                   delivered_key=F.col("delivered_key")),
        spark,
    )
    outdated = F.when(by_content, ~F.col("md5").eqNullSafe(F.col("stored_md5"))).otherwise(
        F.col("sequence").isNotNull() & F.coalesce(F.col("sequence") > F.col("stored_sequence"), F.lit(True)))
    return workspace.materialize(last.filter(outdated).select(
        "delivered_key", "post_id", F.concat("api_url", F.lit("posts/"), F.col("post_id").cast("string")).alias("endpoint"),
        F.when(by_content, F.col("stored_md5")).otherwise(F.col("stored_sequence").cast("string")).alias("stored"),
        F.when(by_content, F.col("md5")).otherwise(F.col("sequence").cast("string")).alias("current"),
        "subscriber_key", *ITEM_KEY), spark, "post-updates")


def repeated_wire_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wire stories that a site would get as several new posts, because an edit changed their guid.

    A pointer keeps its key through all edits of its story. `keep` is the post of the newest version.
    """
    s = flow(spark, data_dir)
    f = DeliveryFlow(s, sendable=True)
    creates = f.status.filter("action = 'create'").select(*ITEM_KEY, "name", "subscriber_key", "delivered_key")
    posts = creates.join(s.pointers.select(*ITEM_KEY, "pointer_key"), ITEM_KEY)
    in_order = F.sort_array(F.collect_list(F.struct(*ORDER, "delivered_key")))
    return posts.groupBy(F.col("name").alias("site"), "pointer_key").agg(
        F.count("*").alias("posts"), in_order["delivered_key"].alias("delivered_keys")
    ).filter("posts > 1").withColumn("keep", F.element_at("delivered_keys", -1))
