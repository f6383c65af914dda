"""Jobs that turn raw polls into ordered, validated feed items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.functions import paths
from feedweave.functions import xml as X
from feedweave.functions.text import clean_text as ns
from feedweave.functions.text import content_hash as md5
from feedweave.operators import formats, routing
from feedweave.operators.ingest import distinct_polls
from feedweave.plans.context import Deployment
from feedweave.sources.errors import append_errors, error_rows


def feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid poll's item elements in document order, with their exact source text."""
    items = Deployment(spark, data_dir).split.items
    return items.select("feed_id", "poll_ts", "doc_pos", "src")


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing position of each item: document order, or reversed on request."""
    items = Deployment(spark, data_dir).split.items
    return items.select("feed_id", "poll_ts", "doc_pos", "pos")


def ingest_feed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate polls, quarantine bad ones as error rows and write one row per item in order."""
    d = Deployment(spark, data_dir)
    append_errors(d.split.errors, spark)
    items = d.split.items.select("feed_id", "poll_ts", "pos", "item")
    return workspace.materialize(items, spark, "feed-items")


def feed_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hash per valid poll over its ordered items only."""
    polls = Deployment(spark, data_dir).split.polls
    return polls.select("feed_id", "poll_ts", "n_items", "fingerprint")


def content_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 of every polled body, exactly as stored."""
    polls = distinct_polls(Deployment(spark, data_dir).table("feed_polls"))
    return polls.select("feed_id", "poll_ts", md5("body").alias("md5"))


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One error row per rejected poll, appended to the error log."""
    d = Deployment(spark, data_dir)
    errors = d.split.errors
    append_errors(errors, spark)
    return errors.select(F.col("stage"), "feed_key", "poll_ts", "message")


def route_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route items by phase: SinglePhase items hold the story, MultiPhase items point to it."""
    d = Deployment(spark, data_dir)
    items = d.items.withColumn("route", routing.route_phase("phase_type"))
    bad = items.filter(F.col("route").isNull()).select("feed_id", "poll_ts", "phase_type").distinct()
    append_errors(
        error_rows(bad, "route", F.concat(F.lit("unknown phaseType "), F.coalesce("phase_type", F.lit("<absent>"))),
                   feed_key=F.col("feed_id"), poll_ts=F.col("poll_ts")),
        spark,
    )
    return items.filter(F.col("route").isNotNull()).select("feed_id", "poll_ts", "pos", "route")


def _routed(d: Deployment, route: str) -> DataFrame:
    return d.items.filter(routing.route_phase("phase_type") == route)


def inline_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inline items keyed by the text of their own guid child (null when absent)."""
    items = _routed(Deployment(spark, data_dir), "inline")
    return items.select("feed_id", "poll_ts", "pos", X.read_doc(F.col("item"))["guid"].alias("guid"))


def rewrite_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item source with its literal root start tag replaced by the publisher's output root."""
    return Deployment(spark, data_dir).items.select("feed_id", "poll_ts", "pos", rewritten().alias("xml"))


def rewritten() -> F.Column:
    tag = F.concat(F.lit("<"), F.col("item_element"), F.lit(">"))
    return F.when(F.col("item_out_root").isNull(), F.col("src")).otherwise(
        F.replace(F.col("src"), tag, F.col("item_out_root"))
    )


def require_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """MultiPhase pointers of AP/APV feeds whose update token is present and non-empty."""
    items = _routed(Deployment(spark, data_dir), "pointer").filter(F.col("feed_type").isin("AP", "APV"))
    tok = X.read_doc(F.col("item"))["atom_updated"]
    return (
        items.select("feed_id", "poll_ts", "pos", tok.alias("token"))
        .filter(F.col("token").isNotNull() & (F.col("token") != ""))
    )


def normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mapping each item needs per stage, by feed type; unknown mappings are error rows."""
    d = Deployment(spark, data_dir)
    route = routing.route_phase("phase_type")
    stages = F.when(route == "pointer", F.array(F.lit("pointer"))).when(
        route == "inline", F.array(F.lit("story"), F.lit("post"))
    )
    rows = d.items.select("feed_id", "poll_ts", "pos", "feed_type", F.explode(stages).alias("stage"))
    suffix = F.when(F.col("stage") == "pointer", F.lit("MultiPhase")).when(
        F.col("stage") == "story", F.lit("Story")
    ).otherwise(F.lit("WordPress"))
    rows = rows.withColumn("mapping", F.concat(F.col("feed_type"), F.lit("_"), suffix))
    known = F.col("mapping").isin(formats.known_mappings())
    append_errors(
        error_rows(rows.filter(~F.coalesce(known, F.lit(False))), "normalize",
                   F.concat(F.lit("no mapping "), F.coalesce("mapping", F.lit("<unknown>"))),
                   feed_key=F.col("feed_id"), poll_ts=F.col("poll_ts")),
        spark,
    )
    return rows.filter(known).select("feed_id", "poll_ts", "pos", "stage", "mapping")


def item_title(feed_type: F.Column, doc: F.Column) -> F.Column:
    """The text of a read item's title element, '' without one."""
    return F.coalesce(
        F.when(feed_type == "RSS", doc["title"])
        .when(feed_type.isin("AP", "APV"), doc["atom_title"])
        .when(feed_type == "GenericXML", doc["headline"])
        .when(feed_type == "Migration", doc["heading"]),
        F.lit(""),
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space-normalized title of every item."""
    items = Deployment(spark, data_dir).items
    raw = item_title(F.col("feed_type"), X.read_doc(F.col("item")))
    return items.select("feed_id", "poll_ts", "pos", ns(raw).alias("ns"))


SEQUENCE_PATH = f"//{{{X.APNM}}}ManagementSequenceNumber"


def xml_field(spark: SparkSession, data_dir: str, path: str = SEQUENCE_PATH, feed_type: str = "AP") -> DataFrame:
    """What `path` finds in each item of a feed type, by default an AP item's sequence number.

    Items that do not parse become error rows.
    """
    paths.compile_path(path)
    items = Deployment(spark, data_dir).items.filter(F.col("feed_type") == feed_type)
    found = _read(items.withColumn("paths", F.array(F.lit(path))), spark, "xml_field")
    return found.select("feed_id", "poll_ts", "pos", F.col("values")[0].alias("seq"))


def _read(items: DataFrame, spark: SparkSession, stage: str) -> DataFrame:
    """`items` with the values at their `paths`; items that do not parse become error rows."""
    read = items.withColumn("read", paths.read_paths(F.col("item"), F.col("paths"))).drop("item", "src")
    read = workspace.materialize(read, spark, "path-values")
    append_errors(
        error_rows(read.filter("read.error is not null"), stage, F.col("read.error"),
                   feed_key=F.col("feed_id"), poll_ts=F.col("poll_ts")),
        spark,
    )
    return read.filter("read.error is null").withColumn("values", F.col("read.values"))


def mapped_fields(spark: SparkSession, data_dir: str, mapping: DataFrame) -> DataFrame:
    """The fields that `mapping` (feedType, field, path) names, read from every feed item.

    The mapping is data: a new format or field is a new row. Each item is read once
    for all fields of its feed type. Fields that an item lacks are empty. Mapping rows
    without a valid path, and items of feed types without a mapping, become error rows.
    """
    rows = workspace.materialize(mapping.withColumn("valid", paths.is_path(F.col("path"))), spark, "mapping")
    append_errors(
        error_rows(rows.filter("not valid"), "mapping", F.concat_ws(" ", F.lit("no path for"), "feedType", "field", "path")),
        spark,
    )
    fields = rows.filter("valid").groupBy(F.col("feedType").alias("feed_type")).agg(
        F.sort_array(F.collect_set(F.struct("field", "path"))).alias("fields"))
    items = Deployment(spark, data_dir).items.select("feed_id", "poll_ts", "pos", "feed_type", "item")
    items = items.join(fields, "feed_type", "left")
    append_errors(
        error_rows(items.filter("fields is null"), "mapping",
                   F.concat(F.lit("no mapping for feed type "), F.coalesce("feed_type", F.lit("<absent>"))),
                   feed_key=F.col("feed_id"), poll_ts=F.col("poll_ts")),
        spark,
    )
    found = _read(items.filter("fields is not null").withColumn("paths", F.col("fields.path")), spark, "mapping")
    pairs = F.explode(F.arrays_zip(F.col("fields.field").alias("field"), F.col("values").alias("value")))
    return found.select("feed_id", "poll_ts", "pos", pairs.alias("f")).select(
        "feed_id", "poll_ts", "pos", "f.field", F.coalesce("f.value", F.lit("")).alias("value"))


# Reference SQL (DuckDB): MD5 of every distinct poll body.
POLL_BODY_MD5_SQL = r"""
SELECT DISTINCT feed_id, poll_ts, md5(body) AS md5 FROM feed_polls
"""
