"""From items to changed stories: pointers, linked documents, story mappings, gates.

MultiPhase items are pointers: their update token is checked against stored
state before any linked document is used, and passing pointers are
replaced by the linked page. Inline items and fetched documents together
are the story documents; each is read once, mapped by its publisher's feed
type, hashed, and kept only when new or changed for its content key
(`content:{sourceType}:{guid}`, across all feeds).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.functions import xml as X
from feedweave.functions.text import build_keys, content_hash, is_success, slugify, to_int, trimmed
from feedweave.operators import changes, formats, routing
from feedweave.plans.context import Deployment
from feedweave.plans.ingest import rewritten
from feedweave.sources.errors import append_errors, error_rows, union_errors
from feedweave.sources.state import upsert_fields

ARRIVAL = ["poll_ts", "feed_id", "pos"]
ITEM_KEY = ["feed_id", "poll_ts", "pos"]
STORY_COLUMNS = ["guid", "token", "title", "view_uri", "subjects"]


def best_pages(pages: DataFrame) -> DataFrame:
    """Per url, the latest successful fetch with a body (an aggregate: hot urls stay cheap)."""
    ok = pages.filter(is_success(F.col("status")) & F.col("body").isNotNull())
    return ok.groupBy("url").agg(
        F.max_by(F.struct("fetch_ts", "body"), F.col("fetch_ts")).alias("page")
    ).select("url", F.col("page.fetch_ts").alias("fetched_at"), F.col("page.body").alias("body"))


def pointer_fields(read_items: DataFrame, *keep: str) -> DataFrame:
    """Fields of AP and APV pointers from items read to `doc`, with their pointer_key; others are left out."""
    p = read_items.filter(F.col("feed_type").isin(*formats.POINTER_MAPPINGS))
    mapped = formats.dispatch(F.col("feed_type"), formats.POINTER_MAPPINGS, F.col("doc"))
    p = p.select(*ITEM_KEY, *keep, "feed_type", "source_type", mapped.alias("m"))
    return p.select(
        *ITEM_KEY, *keep, "feed_type", "source_type",
        *[F.col(f"m.{c}").alias(c) for c in ("guid", "title", "token", "link", "subjects")],
    ).withColumn("pointer_key", build_keys(F.lit("content"), "source_type", "guid"))


class StoryFlow:
    """The story stage of one run over a deployment's tables."""

    def __init__(self, d: Deployment):
        self.d = d
        self.spark = d.spark

    # -- pointers ------------------------------------------------------------

    @cached_property
    def pointer_items(self) -> DataFrame:
        """Items routed `pointer`, read once: one row per item with its parts."""
        items = self.d.items.filter(routing.route_phase("phase_type") == "pointer")
        parsed = items.select(
            *ITEM_KEY, "feed_type", "source_type", "src", X.read_doc(F.col("item")).alias("doc")
        )
        return workspace.materialize(parsed, self.spark, "pointer-items")

    @cached_property
    def pointers(self) -> DataFrame:
        """AP and APV pointers: guid, title, token, link, subjects and pointer_key."""
        return pointer_fields(self.pointer_items)

    @cached_property
    def tokened(self) -> DataFrame:
        """Pointers with an update token; the others vanish silently."""
        return self.pointers.filter(F.col("token").isNotNull() & (F.col("token") != ""))

    @cached_property
    def content_state(self) -> DataFrame:
        """Stored content records of every key this run saw (pointer or story); the base of its upserts.

        Without a state store that is the whole table, and no document is read for its key.
        """
        if self.d.state is None:
            return self.d.table("content_state")
        keys = self.tokened.select(F.col("pointer_key").alias("content_key")).unionByName(
            self.keyed.select("content_key")
        )
        return self.d.state_rows("content_state", keys)

    @cached_property
    def gated_pointers(self) -> DataFrame:
        """Token gate: status per pointer against the stored update token."""
        keys = self.tokened.select(F.col("pointer_key").alias("content_key"))
        stored = self.d.state_rows("content_state", keys).select(
            F.col("content_key").alias("pointer_key"), F.col("update_token").alias("stored_value")
        )
        return changes.previous_values(self.tokened, "pointer_key", ARRIVAL, "token", stored)

    @cached_property
    def passing_pointers(self) -> DataFrame:
        return self.gated_pointers.filter(F.col("status") != changes.UNCHANGED)

    # -- linked documents ----------------------------------------------------

    @cached_property
    def pages(self) -> DataFrame:
        return best_pages(self.d.table("linked_pages"))

    @cached_property
    def links(self) -> DataFrame:
        """Every distinct enclosure link of MultiPhase items, trimmed, resolved to its page."""
        links = (
            self.pointer_items.select(trimmed("doc.enclosure").alias("link"))
            .filter(F.col("link").isNotNull() & (F.col("link") != ""))
            .distinct()
        )
        return links.join(self.pages, links.link == self.pages.url, "left").select(
            "link", F.col("body").isNotNull().alias("ok"), "fetched_at", "body"
        )

    @cached_property
    def loaded(self) -> tuple[DataFrame, DataFrame]:
        """Passing pointers with their linked document; a link without a usable page is an error row."""
        p = self.passing_pointers.withColumn("link", trimmed("link"))
        joined = p.join(self.pages, p.link == self.pages.url, "left")
        good = joined.filter(F.col("body").isNotNull()).select(
            *ITEM_KEY, "pointer_key", "token", "title", "link", "body"
        )
        bad = joined.filter(F.col("body").isNull())
        errors = error_rows(
            bad, "pointer", F.concat(F.lit("no usable page for link "), F.coalesce("link", F.lit("<none>"))),
            feed_key=F.col("feed_id"), poll_ts=F.col("poll_ts"), pointer_key=F.col("pointer_key"),
        )
        return good, errors

    def pointer_updates(self) -> DataFrame:
        """Field-level upsert of content state with the pointer fields of passing pointers."""
        updates = self.passing_pointers.select(
            F.col("pointer_key").alias("content_key"), *ARRIVAL,
            F.col("token").alias("update_token"), "title", trimmed("link").alias("source_url"),
        )
        return upsert_fields(self.content_state, updates, "content_key", ARRIVAL,
                             ["update_token", "title", "source_url"])

    # -- story documents -----------------------------------------------------

    @cached_property
    def documents(self) -> DataFrame:
        """Inline items (root rewritten) and fetched pointer documents: the story documents."""
        inline = self.d.items.filter(routing.route_phase("phase_type") == "inline").select(
            *ITEM_KEY, F.lit("inline").alias("phase"), rewritten().alias("xml")
        )
        fetched = self.loaded[0].select(*ITEM_KEY, F.lit("fetched").alias("phase"), F.col("body").alias("xml"))
        return inline.unionByName(fetched)

    @cached_property
    def parsed(self) -> DataFrame:
        """Story documents read once and mapped by feed type (written as a table)."""
        docs = self.documents.join(
            F.broadcast(self.d.publishers.select("feed_id", "feed_type", "source_type", "source", "cat", "url",
                                                 "update_check_type")),
            "feed_id",
        )
        docs = docs.select("*", X.read_doc(F.col("xml")).alias("doc"))
        story = formats.dispatch(F.col("feed_type"), formats.STORY_MAPPINGS, F.col("doc"))
        docs = docs.select(
            *ITEM_KEY, "phase", "xml", "feed_type", "source_type", "source", "cat", "url",
            "update_check_type", F.col("doc.error").alias("error"), story.alias("story"),
        )
        return workspace.materialize(docs, self.spark, "story-documents")

    def stories(self, feed_type: str | None = None) -> DataFrame:
        s = self.parsed.filter(F.col("error").isNull() & F.col("story").isNotNull())
        if feed_type is not None:
            s = s.filter(F.col("feed_type") == feed_type)
        return s.select(*ITEM_KEY, *[F.col(f"story.{c}").alias(c) for c in STORY_COLUMNS])

    def story_errors(self) -> DataFrame:
        p = self.parsed
        unparsed = error_rows(p.filter(F.col("error").isNotNull()), "story", F.col("error"),
                              feed_key=F.col("feed_id"), poll_ts=F.col("poll_ts"))
        unmapped = error_rows(
            p.filter(F.col("error").isNull() & F.col("story").isNull()), "story",
            F.concat(F.lit("no mapping "), F.coalesce("feed_type", F.lit("<absent>")), F.lit("_Story")),
            feed_key=F.col("feed_id"), poll_ts=F.col("poll_ts"),
        )
        return union_errors(unparsed, unmapped)

    # -- story gate ----------------------------------------------------------

    @cached_property
    def keyed(self) -> DataFrame:
        """Mapped story documents with content key and hash, without the document text.

        The gate shuffles these narrow rows only; the text is fetched again by
        item key for the few rows that create posts.
        """
        s = self.parsed.filter(F.col("error").isNull() & F.col("story").isNotNull())
        s = s.withColumn("guid", F.col("story.guid")).withColumn(
            "content_key", build_keys(F.lit("content"), "source_type", "guid")
        ).withColumn("md5", content_hash("xml"))
        return s.drop("xml")

    def document_text(self) -> DataFrame:
        """(feed_id, poll_ts, pos) -> xml of every parsed story document."""
        return self.parsed.select(*ITEM_KEY, "xml")

    @cached_property
    def gated_stories(self) -> DataFrame:
        """Every keyed story document with its change status against stored hashes."""
        ok = self.keyed.filter(F.col("guid").isNotNull() & (F.col("guid") != ""))
        stored = self.d.state_rows("content_state", ok.select("content_key")).select(
            "content_key", F.col("md5").alias("stored_value"))
        return changes.previous_values(ok, "content_key", ARRIVAL, "md5", stored)

    @cached_property
    def changed(self) -> DataFrame:
        """Story documents that are new or changed (materialized: the fan-out reads it)."""
        c = self.gated_stories.filter(F.col("status") != changes.UNCHANGED).drop("prev_value")
        return workspace.materialize(c, self.spark, "changed-stories")

    def guid_errors(self) -> DataFrame:
        bad = self.keyed.filter(F.col("guid").isNull() | (F.col("guid") == ""))
        return error_rows(bad, "story", F.lit("story has an empty guid"),
                          feed_key=F.col("feed_id"), poll_ts=F.col("poll_ts"))

    def provenance(self, base: DataFrame | None = None) -> DataFrame:
        """New content_state version: latest hash, title and view link, and feed category map.

        `base` is the content state to build on (default: the stored one).
        """
        c = self.changed
        order = F.struct(*ARRIVAL)
        last = c.groupBy("content_key").agg(
            F.max_by(F.struct("md5", F.col("story.title").alias("title"),
                              F.col("story.view_uri").alias("view_uri")), order).alias("a")
        )
        stored = self.content_state if base is None else base
        entries = c.select(
            "content_key", slugify("cat").alias("k"), F.col("url").alias("v"),
            F.struct(F.lit(1).alias("r"), *[F.col(x) for x in ARRIVAL]).alias("o"),
        ).unionByName(
            stored.select(
                "content_key", F.explode("feeds").alias("k", "v"),
            ).withColumn("o", F.struct(F.lit(0).alias("r"), F.lit(None).cast("timestamp").alias("poll_ts"),
                                       F.lit(None).cast("string").alias("feed_id"),
                                       F.lit(None).cast("int").alias("pos")))
        )
        entries = entries.filter(F.col("k").isNotNull())
        feeds = entries.groupBy("content_key", "k").agg(F.max_by("v", "o").alias("v")).groupBy(
            "content_key"
        ).agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("new_feeds"))
        merged = stored.join(last, "content_key", "full_outer").join(feeds, "content_key", "left")
        has = F.col("a").isNotNull()
        return merged.select(
            "content_key",
            F.when(has, F.col("a.md5")).otherwise(F.col("md5")).alias("md5"),
            F.when(has, F.col("a.title")).otherwise(F.col("title")).alias("title"),
            F.when(has, F.col("a.view_uri")).otherwise(F.col("view_uri")).alias("view_uri"),
            "update_token",
            "source_url",
            F.coalesce(F.col("new_feeds"), F.col("feeds"), F.create_map().cast("map<string,string>")).alias("feeds"),
        )


class ListedStories(StoryFlow):
    """Every story that the items list; stored hashes and tokens play no part."""

    @cached_property
    def loaded(self) -> tuple[DataFrame, DataFrame]:
        items = self.pointer_items.select(*ITEM_KEY, trimmed("doc.enclosure").alias("link"))
        joined = items.join(self.pages, items.link == self.pages.url, "left")
        errors = error_rows(
            joined.filter("body is null"), "pointer",
            F.concat(F.lit("no usable page for link "), F.coalesce("link", F.lit("<none>"))),
            feed_key=F.col("feed_id"), poll_ts=F.col("poll_ts"))
        return joined.filter("body is not null").select(*ITEM_KEY, "body"), errors

    @cached_property
    def changed(self) -> DataFrame:
        return self.keyed.filter("guid != ''").withColumn("status", F.lit(changes.NEW))


def flow(spark: SparkSession, data_dir: str) -> StoryFlow:
    return StoryFlow(Deployment(spark, data_dir))


# -- jobs --------------------------------------------------------------------

POINTER_OUT = [*ITEM_KEY, "guid", "title", "token", "link", "subjects"]


def ap_pointers(spark: SparkSession, data_dir: str) -> DataFrame:
    """AP Atom pointer entries: wire guid, title, update token, enclosure link, AP subjects."""
    return flow(spark, data_dir).pointers.filter(F.col("feed_type") == "AP").select(*POINTER_OUT)


def apv_pointers(spark: SparkSession, data_dir: str) -> DataFrame:
    """APV Atom pointer entries, keeping the whole entry id as guid."""
    return flow(spark, data_dir).pointers.filter(F.col("feed_type") == "APV").select(*POINTER_OUT)


def changed_pointers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token gate on MultiPhase pointers, before any link is used."""
    g = flow(spark, data_dir).gated_pointers
    return g.select(*ITEM_KEY, "pointer_key", "token", "status")


def linked_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enclosure link of MultiPhase items resolved to its latest good fetched page."""
    links = flow(spark, data_dir).links
    links = workspace.materialize(links, spark, "links")
    append_errors(
        error_rows(links.filter(~F.col("ok")), "fetch",
                   F.concat(F.lit("no usable page for "), F.col("link"))),
        spark,
    )
    return links


def multiphase_story_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing MultiPhase pointers replaced by their linked documents; tokens stored."""
    f = flow(spark, data_dir)
    good, errors = f.loaded
    append_errors(errors, spark)
    workspace.materialize(f.pointer_updates(), spark, "content_state")
    return good.select(*ITEM_KEY, "pointer_key", "token", "link", "body")


def state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """New content_state version with this batch's pointer fields written over the stored ones."""
    f = flow(spark, data_dir)
    return workspace.materialize(f.pointer_updates(), spark, "content_state")


def merge_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inline items and fetched pointer documents as one set of story documents."""
    return flow(spark, data_dir).documents


def _stories_of(feed_type: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        f = flow(spark, data_dir)
        append_errors(f.story_errors(), spark)
        return f.stories(feed_type)

    job.__name__ = f"{feed_type.lower()}_stories"
    job.__doc__ = f"Story documents of {feed_type} feeds: guid, token, title, view link and subjects."
    return job


ap_stories = _stories_of("AP")
apv_stories = _stories_of("APV")
rss_stories = _stories_of("RSS")
generic_stories = _stories_of("GenericXML")
migration_stories = _stories_of("Migration")


def changed_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Story documents whose hash is new or changed for their content key, across feeds."""
    f = flow(spark, data_dir)
    append_errors(union_errors(f.story_errors(), f.guid_errors()), spark)
    workspace.materialize(f.provenance(), spark, "content_state")
    return f.changed.select(*ITEM_KEY, "content_key", "md5", "status")


def story_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each story's stored record after this run: hash, title, view link and feed map."""
    f = flow(spark, data_dir)
    return workspace.materialize(f.provenance(), spark, "content_state")


def sequence_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """AP story versions: updated only when the sequence grows past every earlier one."""
    f = flow(spark, data_dir)
    s = f.stories("AP").join(f.d.publishers.select("feed_id", "source_type"), "feed_id")
    s = s.withColumn("content_key", build_keys(F.lit("content"), "source_type", "guid")).withColumn(
        "sequence", to_int("token")
    )
    valid = s.filter(F.col("sequence").isNotNull())
    invalid = s.filter(F.col("sequence").isNull())
    append_errors(
        error_rows(invalid, "story", F.concat(F.lit("sequence is not an integer: "), F.col("token")),
                   feed_key=F.col("feed_id"), poll_ts=F.col("poll_ts"), content_key=F.col("content_key")),
        spark,
    )
    judged = changes.running_max_before(valid, "content_key", ARRIVAL, "sequence")
    cols = [*ITEM_KEY, "content_key", "sequence", "stored", "status"]
    return judged.select(*cols).unionByName(
        invalid.select(*ITEM_KEY, "content_key", "sequence", F.lit(None).cast("int").alias("stored"),
                       F.lit(None).cast("string").alias("status"))
    )


def _posts(spark: SparkSession, data_dir: str, feed_type: str) -> DataFrame:
    """Post mapping of every story document of `feed_type` (documents read again for post fields)."""
    f = flow(spark, data_dir)
    docs = f.parsed.filter((F.col("feed_type") == feed_type) & F.col("error").isNull())
    docs = docs.select(*ITEM_KEY, "feed_type", X.read_doc(F.col("xml")).alias("d"), X.read_post(F.col("xml")).alias("p"))
    post = formats.dispatch(F.col("feed_type"), formats.POST_MAPPINGS, F.col("d"), F.col("p"))
    return docs.select(*ITEM_KEY, post.alias("post"))


def ap_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """AP stories mapped to posts: date, title, byline, source, body, excerpt, sequence and photos."""
    p = _posts(spark, data_dir, "AP")
    return p.select(*ITEM_KEY, *[F.col(f"post.{c}").alias(c) for c in (
        "guid", "sequence", "date", "title", "byline", "source", "content", "excerpt", "images")])


def apv_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bare NITF stories mapped to posts, without sequence or image guid."""
    p = _posts(spark, data_dir, "APV")
    return p.select(*ITEM_KEY, *[F.col(f"post.{c}").alias(c) for c in (
        "guid", "sequence", "date", "title", "byline", "source", "content", "excerpt", "images")])


def rss_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSS items mapped to posts: description as content, excerpt before the first `25`."""
    p = _posts(spark, data_dir, "RSS")
    return p.select(
        *ITEM_KEY, *[F.col(f"post.{c}").alias(c) for c in ("guid", "title", "date", "content", "excerpt")],
        F.array().cast("array<string>").alias("images"),
    )


def generic_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generic XML documents mapped to posts: publish and modified dates, headline, body, abstract."""
    p = _posts(spark, data_dir, "GenericXML")
    return p.select(*ITEM_KEY, *[F.col(f"post.{c}").alias(c) for c in (
        "guid", "date", "modified", "title", "content", "excerpt")])


def migration_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive articles mapped to posts with normalized fields, sequence 0 and their images."""
    p = _posts(spark, data_dir, "Migration")
    images = F.transform(F.col("post.images"), lambda i: F.struct(
        i["source"].alias("source"), i["guid"].alias("guid"), i["name"].alias("name"),
        i["title"].alias("title"), i["caption"].alias("caption")))
    return p.select(*ITEM_KEY, *[F.col(f"post.{c}").alias(c) for c in (
        "guid", "sequence", "date", "title", "byline", "source", "content", "excerpt")], images.alias("images"))
