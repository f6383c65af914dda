"""Jobs over the configuration dump: typed publishers, subscribers, taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.functions.text import build_keys as join_keys
from feedweave.functions.text import slugify as slug
from feedweave.operators import routing
from feedweave.plans.context import Deployment
from feedweave.sources.errors import append_errors
from feedweave.sources.registry import publisher_rows


def publisher_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed publishers; a publisher whose pubid is not an integer is left out with an error row."""
    d = Deployment(spark, data_dir)
    append_errors(d.publisher_errors, spark)
    return workspace.materialize(d.publishers, spark, "publishers")


def subscriber_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed subscriptions: site, endpoint, author, category and access type per key."""
    return Deployment(spark, data_dir).subscribers


def taxonomy_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag taxonomy: which tag id each site uses for a subject of a feed type."""
    return Deployment(spark, data_dir).taxonomy


def route_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """WordPress subscriptions of each publisher feed; other subscriber types are error rows."""
    d = Deployment(spark, data_dir)
    pairs = routing.subscriptions(d.subscribers, d.publishers)
    good, errors = routing.route_subscriptions(pairs)
    append_errors(errors, spark)
    return good.select("subscriber_key", "feed_id", "route")


def build_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered-key prefix of every subscription: `delivered:{type}:{site}:{source}`."""
    d = Deployment(spark, data_dir)
    pairs = routing.subscriptions(d.subscribers, d.publishers)
    return pairs.select(
        "subscriber_key", "feed_id", join_keys(F.lit("delivered"), "type", "name", "source").alias("prefix")
    )


def slugify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slug of each publisher category, as used in provenance keys and image names."""
    pubs = publisher_rows(Deployment(spark, data_dir).registry)
    return pubs.filter(F.col("cat").isNotNull()).select("feed_id", "cat", slug("cat").alias("slug"))


# Reference SQL (DuckDB, stored tables as views) stating what the scans return.

# Typed publishers: `publishers:` keys whose pubid is an optional sign and digits.
TYPED_PUBLISHERS_SQL = r"""
SELECT substr(key, 12) AS feed_id,
       TRY_CAST(fields['pubid'] AS INTEGER) AS pub_id,
       fields['originator'] AS originator, fields['url'] AS url, fields['cat'] AS cat,
       fields['api_url'] AS api_url, fields['feedType'] AS feed_type, fields['source'] AS source,
       fields['sourceType'] AS source_type, fields['phaseType'] AS phase_type,
       fields['updateCheckType'] AS update_check_type, fields['itemElement'] AS item_element,
       fields['itemOutRoot'] AS item_out_root, fields['itemNamespace'] AS item_namespace,
       fields['reSortOrder'] AS sort_order, fields['credential_ref'] AS credential_ref
FROM registry
WHERE starts_with(key, 'publishers:')
  AND regexp_full_match(coalesce(fields['pubid'], ''), '[+-]?[0-9]+')
  AND TRY_CAST(fields['pubid'] AS INTEGER) IS NOT NULL
"""

# Subscriptions with at least three key segments.
TYPED_SUBSCRIPTIONS_SQL = r"""
SELECT key AS subscriber_key,
       string_split(key, ':')[2:] AS segments,
       fields['type'] AS type, fields['name'] AS name, fields['api_url'] AS api_url,
       fields['userid'] AS user_id,
       CASE WHEN regexp_full_match(coalesce(fields['catid'], ''), '[+-]?[0-9]+')
            THEN TRY_CAST(fields['catid'] AS INTEGER) END AS cat_id,
       fields['catname'] AS cat_name, fields['accessType'] AS access_type,
       fields['credential_ref'] AS credential_ref
FROM registry
WHERE starts_with(key, 'subscribers:') AND len(string_split(key, ':')) >= 3
"""

# Tag taxonomy keys `taxonomy:{type}:{name}:{feed_type}:tag:{subject}`.
TAG_TAXONOMY_SQL = r"""
SELECT regexp_extract(key, '^taxonomy:([^:]*):([^:]*):([^:]*):tag:(.*)$', 1) AS type,
       regexp_extract(key, '^taxonomy:([^:]*):([^:]*):([^:]*):tag:(.*)$', 2) AS name,
       regexp_extract(key, '^taxonomy:([^:]*):([^:]*):([^:]*):tag:(.*)$', 3) AS feed_type,
       regexp_extract(key, '^taxonomy:([^:]*):([^:]*):([^:]*):tag:(.*)$', 4) AS subject,
       fields['id'] AS raw_id,
       CASE WHEN regexp_full_match(coalesce(fields['id'], ''), '[+-]?[0-9]+')
            THEN TRY_CAST(fields['id'] AS INTEGER) END AS tag_id
FROM registry
WHERE regexp_matches(key, '^taxonomy:[^:]*:[^:]*:[^:]*:tag:')
"""

# Reference SQL (DuckDB): the slug of each publisher category.
CATEGORY_SLUGS_SQL = r"""
SELECT substr(key, 12) AS feed_id, fields['cat'] AS cat,
       regexp_replace(
         regexp_replace(
           regexp_replace(regexp_replace(fields['cat'], '[ \t\n\x0B\f\r]', '-', 'g'), '[^a-zA-Z0-9._-]', '', 'g'),
           '-{2,}', '-', 'g'),
         '^\.([a-zA-Z]{2,5}[0-9]*)\.$', '.\1_.') AS slug
FROM registry
WHERE starts_with(key, 'publishers:') AND fields['cat'] IS NOT NULL
"""

# Reference SQL (DuckDB): delivered-key prefix of every subscription key naming a typed publisher's feed.
SUBSCRIPTION_PREFIXES_SQL = r"""
WITH pubs AS (
  SELECT substr(key, 12) AS feed_id, fields['source'] AS source FROM registry
  WHERE starts_with(key, 'publishers:') AND regexp_full_match(coalesce(fields['pubid'], ''), '[+-]?[0-9]+')
    AND TRY_CAST(fields['pubid'] AS INTEGER) IS NOT NULL),
subs AS (
  SELECT key, fields['type'] AS type, fields['name'] AS name FROM registry
  WHERE starts_with(key, 'subscribers:') AND len(string_split(key, ':')) >= 3)
SELECT s.key AS subscriber_key, p.feed_id,
       replace(concat_ws(':', 'delivered', coalesce(s.type, 'null'), coalesce(s.name, 'null'),
                         coalesce(p.source, 'null')), 'http://', '') AS prefix
FROM subs s JOIN pubs p
  ON ends_with(s.key, ':' || p.feed_id) AND length(s.key) >= length('subscribers::' || p.feed_id)
"""
