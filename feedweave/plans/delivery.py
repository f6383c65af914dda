"""Delivery planning: from changed stories to per-site requests.

A changed story reaches every WordPress subscription whose key names its
feed. The delivered key names the site, the publisher's source and the
story, so one story arriving through two feeds of a source becomes one post
with two categories. Per delivered key, the first arrival with no post in
the ledger creates the post; every other arrival only adds its
subscription's category, once per (post, category).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.functions import xml as X
from feedweave.functions.text import ascii_entities, slugify, to_int
from feedweave.operators import changes, delivery, formats, routing
from feedweave.plans.stories import ARRIVAL, ITEM_KEY, StoryFlow, flow
from feedweave.sources.errors import append_errors, error_rows, union_errors
from feedweave.sources.state import upsert_fields

CHECK_TYPES = {"content": None, "sequence": ["AP", "Migration"]}
ACCESS_TYPES = ["oauth1", "basic"]
ORDER = ARRIVAL + ["subscriber_key"]


def _known_access() -> Column:
    return F.coalesce(F.lower("access_type").isin(*ACCESS_TYPES), F.lit(False))


class DeliveryFlow:
    """The delivery stage of one run.

    With `sendable`, subscriptions whose access type is unknown take no part:
    nothing could be sent for them, so a later subscription may create the post.
    """

    def __init__(self, stories: StoryFlow, republish: bool = False, sendable: bool = False):
        self.s = stories
        self.d = stories.d
        self.spark = stories.spark
        self.republish = republish
        self.sendable = sendable

    @cached_property
    def post_ledger(self) -> DataFrame:
        return self.d.table("post_ledger")

    @cached_property
    def subscriptions(self) -> DataFrame:
        """WordPress subscriptions of publisher feeds (configuration-sized)."""
        pairs = routing.subscriptions(self.d.subscribers, self.d.publishers).drop("source")
        good, _ = routing.route_subscriptions(pairs)
        return good.filter(_known_access()) if self.sendable else good

    def subscription_errors(self) -> DataFrame:
        pairs = routing.subscriptions(self.d.subscribers, self.d.publishers).drop("source")
        _, errors = routing.route_subscriptions(pairs)
        access = error_rows(
            pairs.filter(~_known_access()),
            "subscriber",
            F.concat(F.lit("unknown accessType "), F.coalesce("access_type", F.lit("<absent>")),
                     F.lit(" of "), F.col("subscriber_key")),
            feed_key=F.col("feed_id"),
        )
        return union_errors(errors, access)

    @cached_property
    def fanned(self) -> DataFrame:
        """Changed stories x WordPress subscriptions of their feed, with delivered keys."""
        stories = self.s.changed.select(
            *ITEM_KEY, "content_key", "md5", "status", "feed_type", "source", "update_check_type",
            F.col("story.subjects").alias("subjects"), F.col("story.token").alias("token"),
        )
        rows = stories.join(self.subscriptions, "feed_id")
        return rows.withColumn("delivered_key", routing.delivered_key())

    @cached_property
    def _checked(self):
        ct = F.col("update_check_type")
        ok = (ct == "content") | ((ct == "sequence") & F.col("feed_type").isin(*CHECK_TYPES["sequence"]))
        ok = F.coalesce(ok, F.lit(False))
        bad = self.fanned.filter(~ok)
        errors = error_rows(
            bad, "deliver",
            F.concat(F.lit("cannot check updates by "), F.coalesce(ct, F.lit("<absent>")),
                     F.lit(" for feed type "), F.coalesce("feed_type", F.lit("<absent>"))),
            feed_key=F.col("feed_id"), poll_ts=F.col("poll_ts"), content_key=F.col("content_key"),
            delivered_key=F.col("delivered_key"),
        )
        return self.fanned.filter(ok), errors

    @property
    def deliverable(self) -> DataFrame:
        """The fanned-out stories whose publisher's update check can be applied."""
        return self._checked[0]

    @cached_property
    def status(self) -> DataFrame:
        """Per arrival and subscription: `create` for the first arrival of a new key, else `add_category`."""
        rows = self.deliverable
        planned = self.d.state_rows("planned_posts", rows.select("delivered_key")).select(
            "delivered_key", F.lit(None).cast("bigint").alias("ledger_post_id"),
            F.lit(None).cast("string").alias("ledger_location"),
        ).join(self.post_ledger.select("delivered_key"), "delivered_key", "left_anti")
        ledger = self.post_ledger.select(
            "delivered_key", F.col("post_id").alias("ledger_post_id"), F.col("location").alias("ledger_location")
        ).unionByName(planned).withColumn("posted", F.lit(True))
        rows = changes.first_per_key(rows, "delivered_key", ORDER)
        rows = rows.join(ledger, "delivered_key", "left")
        action = F.when(F.col("is_first") & F.col("posted").isNull(), F.lit("create")).otherwise(F.lit("add_category"))
        out = rows.withColumn("action", action)
        return workspace.materialize(out, self.spark, "delivery-status")

    @cached_property
    def tagged(self) -> DataFrame:
        return delivery.resolve_tags(self.status, self.d.taxonomy)

    @cached_property
    def creates(self) -> DataFrame:
        """Create rows with their post mapping (documents read a second time, creates only)."""
        c = self.tagged.filter(F.col("action") == "create").join(self.s.document_text(), ITEM_KEY)
        c = c.select("*", X.read_doc(F.col("xml")).alias("doc"), X.read_post(F.col("xml")).alias("p"))
        post = formats.dispatch(F.col("feed_type"), formats.POST_MAPPINGS, F.col("doc"), F.col("p"))
        c = c.withColumn("post", post).drop("doc", "p")
        return workspace.materialize(c, self.spark, "creates")

    def create_requests(self) -> DataFrame:
        c = self.creates
        cats = F.when(F.col("cat_id").isNotNull(), F.array(F.col("cat_id"))).otherwise(
            F.array().cast("array<int>")
        )
        images = F.col("post.images")
        payload = F.struct(
            F.col("post.title").alias("title"), F.col("post.date").alias("date"),
            F.col("post.content").alias("content"), F.col("post.excerpt").alias("excerpt"),
            cats.alias("categories"), F.col("tags"), F.col("user_id").alias("author"),
            F.when(F.size(images) > 0, images).alias("images"),
        )
        return c.select(
            "delivered_key", *ITEM_KEY, "subscriber_key", "feed_type",
            F.concat(F.col("api_url"), F.lit("posts/")).alias("endpoint"),
            F.col("post.title").alias("title"), F.col("post.date").alias("date"),
            F.col("post.content").alias("content"), F.col("post.excerpt").alias("excerpt"),
            cats.alias("categories"), "tags", F.col("user_id").alias("author"), "credential_ref",
            ascii_entities(F.to_json(payload), in_json=True).alias("body"), F.col("post.images").alias("images"),
        )

    def category_adds(self) -> DataFrame:
        """(delivered_key, cat_id) pairs to add: not recorded, not set at creation, once each."""
        st = self.status.filter(F.col("cat_id").isNotNull())
        created = st.filter(F.col("action") == "create").select("delivered_key", "cat_id")
        recorded = self.d.table("category_ledger").select("delivered_key", "cat_id").unionByName(
            self.d.state_rows("planned_categories", st.select("delivered_key")).select("delivered_key", "cat_id")
        )
        adds = st.filter(F.col("action") == "add_category").join(
            created.unionByName(recorded), ["delivered_key", "cat_id"], "left_anti"
        )
        firsts = changes.first_per_key(
            adds.withColumn("_pair", F.struct("delivered_key", "cat_id")), "_pair", ORDER
        ).filter("is_first")
        location = F.coalesce(
            F.col("ledger_location"),
            F.concat(F.col("api_url"), F.lit("posts/"), F.col("ledger_post_id").cast("string")),
        )
        known = F.col("posted") & (F.col("ledger_post_id").isNotNull() | F.col("ledger_location").isNotNull())
        endpoint = F.when(known, F.concat(location, F.lit("/categories/"), F.col("cat_id").cast("string")))
        return firsts.withColumn("endpoint", endpoint).drop("_pair")

    def errors(self) -> DataFrame:
        return union_errors(self.subscription_errors(), self._checked[1], delivery.tag_errors(self.tagged))

    def images(self) -> DataFrame:
        c = self.creates.filter(F.col("feed_type").isin("AP", "APV", "Migration"))
        return c.select(
            "delivered_key", *ITEM_KEY, F.col("user_id").alias("author"), F.col("post.date").alias("date"),
            F.posexplode(F.col("post.images")).alias("img_pos", "img"),
        ).select(
            "delivered_key", *ITEM_KEY, "img_pos", F.col("img.source").alias("source"),
            F.col("img.guid").alias("guid"), slugify(F.col("img.name")).alias("name"),
            F.col("img.title").alias("title"), F.col("img.caption").alias("caption"),
            (F.col("img_pos") == 0).alias("featured"), "author", "date",
        )


    def uploads(self) -> DataFrame:
        """Images not yet uploaded to their post, once per post and image key, each as it first appears."""
        key = F.when(F.coalesce(F.col("guid"), F.lit("")) != "", F.col("guid")).otherwise(F.col("source"))
        imgs = self.images().withColumn("image_key", key).filter(F.coalesce(F.col("image_key"), F.lit("")) != "")
        done = self.d.table("image_ledger").select("delivered_key", F.col("guid").alias("image_key"))
        firsts = imgs.join(done, ["delivered_key", "image_key"], "left_anti").groupBy("delivered_key", "image_key").agg(
            F.min_by(F.struct("source", "name", "caption", "author", "date", "featured"),
                     F.struct("feed_id", "poll_ts", "pos", "img_pos")).alias("f"))
        return firsts.select("delivered_key", "image_key", "f.*")


def dflow(spark: SparkSession, data_dir: str, republish: bool = False, sendable: bool = False) -> DeliveryFlow:
    return DeliveryFlow(flow(spark, data_dir), republish=republish, sendable=sendable)


def meta_rows(posts: DataFrame) -> DataFrame:
    """(delivered_key, meta_key, meta_value): the feed key and the delivered story key of each post."""
    return posts.select("delivered_key", F.explode(F.array(
        F.struct(F.lit("feedKey").alias("meta_key"), F.col("feed_id").alias("meta_value")),
        F.struct(F.lit("deliveredStoryKey").alias("meta_key"), F.col("delivered_key").alias("meta_value")),
    )).alias("m")).select("delivered_key", "m.meta_key", "m.meta_value")


# -- jobs --------------------------------------------------------------------


def fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each changed story paired with every subscription key naming its feed as a suffix."""
    s = flow(spark, data_dir)
    stories = s.changed.select(*ITEM_KEY)
    return routing.fan_out(stories, s.d.subscribers).select(*ITEM_KEY, "subscriber_key")


def delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per story arrival and subscribing site: create the post or only add the category."""
    f = dflow(spark, data_dir)
    append_errors(f.errors(), spark)
    return f.status.select(*ITEM_KEY, "subscriber_key", "delivered_key", "action")


def resolve_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery's story subjects mapped to the site's tag ids."""
    s = flow(spark, data_dir)
    stories = s.changed.select(*ITEM_KEY, "content_key", "feed_type", F.col("story.subjects").alias("subjects"))
    rows = routing.fan_out(stories, s.d.subscribers).withColumn("delivered_key", F.lit(None).cast("string"))
    tagged = delivery.resolve_tags(rows, s.d.taxonomy)
    append_errors(delivery.tag_errors(tagged), spark)
    return tagged.select(*ITEM_KEY, "subscriber_key", "tags")


def new_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories to add to already posted stories, once per (post, category)."""
    adds = dflow(spark, data_dir).category_adds()
    return adds.select("delivered_key", "cat_id", "endpoint")


def create_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create requests for new delivered posts, written before anything is sent."""
    f = dflow(spark, data_dir)
    append_errors(f.errors(), spark)
    req = workspace.materialize(f.create_requests(), spark, "create-requests")
    return req.select("delivered_key", "endpoint", "title", "date", "content", "excerpt",
                      "categories", "tags", "author", "body")


def post_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON body of each planned post: ASCII-encoded, null fields omitted."""
    req = dflow(spark, data_dir).create_requests()
    return req.select("delivered_key", F.col("body").alias("json"))


def plan_site_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and add-category requests per delivered key, with tags resolved."""
    f = dflow(spark, data_dir, sendable=True)
    append_errors(f.errors(), spark)
    cols = ["delivered_key", "subscriber_key", "step", "endpoint", "categories", "tags", "author", *ITEM_KEY]
    creates = f.create_requests().select(
        "delivered_key", "subscriber_key", F.lit("create_post").alias("step"), "endpoint", "categories",
        "tags", "author", *ITEM_KEY,
    )
    adds = f.category_adds().select(
        "delivered_key", "subscriber_key", F.lit("add_category").alias("step"), "endpoint",
        F.array(F.col("cat_id")).alias("categories"), F.lit(None).cast("array<int>").alias("tags"),
        F.lit(None).cast("string").alias("author"), *ITEM_KEY,
    )
    plan = creates.select(*cols).unionByName(adds.select(*cols))
    return workspace.materialize(plan, spark, "requests")


def post_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata rows of each created post: its feed key and its delivered story key."""
    return meta_rows(dflow(spark, data_dir).status.filter(F.col("action") == "create"))


def post_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images of each created post, slugged names, the first one featured."""
    return dflow(spark, data_dir).images().select(
        "delivered_key", "img_pos", "source", "guid", "name", "title", "caption", "featured", "author", "date"
    )


def new_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images not yet uploaded to their post, once per post and image guid (or source)."""
    return dflow(spark, data_dir).uploads().select("delivered_key", "image_key", "source", "name")


def tag_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One request per resolved tag of a created post."""
    req = dflow(spark, data_dir).create_requests()
    return req.select("delivered_key", F.posexplode("tags").alias("tag_pos", "tag_id"))


def update_posts(spark: SparkSession, data_dir: str, republish: bool = True) -> DataFrame:
    """Changed stories sent to their existing post, when republishing is enabled.

    The ledger's check value advances to the story's: the hash for
    content-checked publishers, the sequence for sequence-checked ones.
    """
    f = dflow(spark, data_dir, republish=republish)
    st = f.status
    rows = st.filter(F.col("posted") & F.col("ledger_post_id").isNotNull()
                     & (F.col("status") == changes.UPDATED) & F.lit(republish))
    by_hash = rows.filter(F.col("update_check_type") == "content").select("delivered_key", *ARRIVAL, "md5")
    # Stories without a sequence count as 0, and a stale version never lowers the stored one.
    by_seq = rows.filter(F.col("update_check_type") == "sequence").groupBy("delivered_key").agg(
        F.max(F.coalesce(to_int("token"), F.lit(0))).alias("_newest"))
    ledger = upsert_fields(f.post_ledger, by_hash, "delivered_key", ARRIVAL, ["md5"])
    ledger = ledger.join(by_seq, "delivered_key", "left").withColumn(
        "sequence", F.greatest("sequence", "_newest")).drop("_newest")
    workspace.materialize(ledger, spark, "post_ledger")
    return rows.select(
        "delivered_key", *ITEM_KEY, F.col("ledger_post_id").alias("post_id"),
        F.concat(F.col("api_url"), F.lit("posts/"), F.col("ledger_post_id").cast("string")).alias("endpoint"),
    )


def media_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The image waves still to send: uploads of new images, then featured image and media details.

    Uploads go to `{api_url}media/` for images not yet in the image ledger.
    For logged successful uploads, the post's first upload becomes its
    featured image unless that was already set, and every upload whose media
    details were not set gets its title and post.
    """
    f = dflow(spark, data_dir)
    uploads = f.uploads().join(f.creates.select("delivered_key", "api_url"), "delivered_key").select(
        "delivered_key", F.lit("upload_media").alias("step"), F.lit("POST").alias("method"),
        F.concat(F.col("api_url"), F.lit("media/")).alias("endpoint"),
        F.to_json(F.struct("source", "name", "image_key", "featured")).alias("body"),
    )
    log = f.d.table("delivery_log")
    finals = delivery.classify(delivery.final_responses(log))
    # A post's images share one endpoint: every successful response is an upload of its own.
    uploaded = delivery.classify(log.filter(F.col("step") == "upload_media")).filter(F.col("ok") & F.col("id").isNotNull())
    up = uploaded.withColumnRenamed("id", "media_id").groupBy("delivered_key", "media_id").agg(
        F.min("sent_ts").alias("sent_ts"), F.min("log_id").alias("log_id"), F.first("endpoint").alias("endpoint"))
    names = f.d.table("image_ledger").select(
        "delivered_key", F.col("media_id").cast("string").alias("media_id"), F.col("name").alias("image")).distinct()
    featured_done = finals.filter((F.col("step") == "set_featured") & F.col("ok")).select("delivered_key").distinct()
    media_done = finals.filter((F.col("step") == "update_media") & F.col("ok")).select(
        "delivered_key", F.regexp_extract("endpoint", r"media/([0-9]+)$", 1).alias("media_id")
    )
    posts = f.post_ledger.select("delivered_key", "post_id", "location", "title")
    first_up = up.groupBy("delivered_key").agg(F.min_by("media_id", F.struct("sent_ts", "log_id")).alias("media_id"))
    featured = first_up.join(featured_done, "delivered_key", "left_anti").join(posts, "delivered_key").select(
        "delivered_key", F.lit("set_featured").alias("step"), F.lit("POST").alias("method"),
        F.col("location").alias("endpoint"),
        F.to_json(F.struct(F.col("media_id").cast("bigint").alias("featured_media"))).alias("body"),
    )
    details = up.join(media_done, ["delivered_key", "media_id"], "left_anti").join(
        names, ["delivered_key", "media_id"], "left").join(posts, "delivered_key").select(
        "delivered_key", F.lit("update_media").alias("step"), F.lit("POST").alias("method"),
        F.regexp_replace(F.col("endpoint"), "media/$", F.concat(F.lit("media/"), F.col("media_id"))).alias("endpoint"),
        F.to_json(F.struct(F.coalesce("image", "title").alias("title"), F.col("post_id").alias("post"))).alias("body"),
    )
    return uploads.unionByName(featured).unionByName(details)
