"""Typed views of the configuration dump.

The dump is one row per store key with its hash as a map. Publishers,
subscribers and the tag taxonomy are selected by key shape and typed with
explicit casts; a value that does not type becomes an error row (publishers)
or a null (subscriber category, tag id), never a failed job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.functions.text import to_int
from feedweave.sources.errors import error_rows

PUBLISHER_PREFIX = "publishers:"
SUBSCRIBER_PREFIX = "subscribers:"

# Publisher hash fields and the column each becomes.
PUBLISHER_FIELDS = [
    ("originator", "originator"),
    ("url", "url"),
    ("cat", "cat"),
    ("api_url", "api_url"),
    ("feedType", "feed_type"),
    ("source", "source"),
    ("sourceType", "source_type"),
    ("phaseType", "phase_type"),
    ("updateCheckType", "update_check_type"),
    ("itemElement", "item_element"),
    ("itemOutRoot", "item_out_root"),
    ("itemNamespace", "item_namespace"),
    ("reSortOrder", "sort_order"),
    ("credential_ref", "credential_ref"),
]

# Subscriber hash fields and the column each becomes.
SUBSCRIBER_FIELDS = [
    ("type", "type"),
    ("name", "name"),
    ("api_url", "api_url"),
    ("userid", "user_id"),
    ("catid", "catid"),
    ("catname", "cat_name"),
    ("accessType", "access_type"),
    ("credential_ref", "credential_ref"),
]


def field(name: str) -> Column:
    return F.try_element_at(F.col("fields"), F.lit(name))


def publisher_rows(registry: DataFrame) -> DataFrame:
    """Every `publishers:` key with its raw fields, typed or not."""
    return registry.filter(F.col("key").startswith(PUBLISHER_PREFIX)).select(
        F.col("key").substr(len(PUBLISHER_PREFIX) + 1, 1 << 30).alias("feed_id"),
        field("pubid").alias("pubid"),
        *[field(f).alias(c) for f, c in PUBLISHER_FIELDS],
    )


PUBLISHER_COLUMNS = ["feed_id", "pub_id"] + [c for _, c in PUBLISHER_FIELDS]


def scan_publishers(registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Publishers keyed by feed id, and one error row per publisher whose pubid is not an integer."""
    rows = publisher_rows(registry).withColumn("pub_id", to_int("pubid"))
    good = rows.filter(F.col("pub_id").isNotNull()).select(*PUBLISHER_COLUMNS)
    bad = rows.filter(F.col("pub_id").isNull())
    errors = error_rows(
        bad,
        "publisher",
        F.concat(F.lit("pubid is not an integer: "), F.coalesce(F.col("pubid"), F.lit("<absent>"))),
        feed_key=F.col("feed_id"),
    )
    return good, errors


SUBSCRIBER_COLUMNS = [
    "subscriber_key", "segments", "type", "name", "api_url", "user_id", "cat_id",
    "cat_name", "access_type", "credential_ref",
]


def scan_subscribers(registry: DataFrame) -> DataFrame:
    """Subscriptions: every `subscribers:` key with at least three segments, typed."""
    parts = F.split(F.col("key"), ":", -1)
    return (
        registry.filter(F.col("key").startswith(SUBSCRIBER_PREFIX) & (F.size(parts) >= 3))
        .select(
            F.col("key").alias("subscriber_key"),
            F.slice(parts, 2, 1 << 20).alias("segments"),
            *[field(f).alias(c) for f, c in SUBSCRIBER_FIELDS],
        )
        .withColumn("cat_id", to_int("catid"))
        .select(*SUBSCRIBER_COLUMNS)
    )


TAXONOMY_KEY = r"(?s)^taxonomy:([^:]*):([^:]*):([^:]*):tag:(.*)$"


def scan_taxonomy(registry: DataFrame) -> DataFrame:
    """Tag taxonomy: (type, site, feed type, subject) -> tag id; a non-integer id stays as raw text."""
    k = F.col("key")
    return (
        registry.filter(k.rlike(TAXONOMY_KEY))
        .select(
            F.regexp_extract(k, TAXONOMY_KEY, 1).alias("type"),
            F.regexp_extract(k, TAXONOMY_KEY, 2).alias("name"),
            F.regexp_extract(k, TAXONOMY_KEY, 3).alias("feed_type"),
            F.regexp_extract(k, TAXONOMY_KEY, 4).alias("subject"),
            field("id").alias("raw_id"),
        )
        .withColumn("tag_id", to_int("raw_id"))
    )


def feed_suffixes(subscribers: DataFrame) -> DataFrame:
    """Every feed a subscription key can name: each colon suffix after its second segment.

    `subscribers:{site}:{feed}` names `{feed}`, and since feed ids may hold
    colons, `subscribers:a:AP:news` names both `AP:news` and `news`. One row
    per (subscription, candidate feed), so matching stories is an equi-join.
    """
    segs = F.col("segments")
    return subscribers.withColumn(
        "feed_id",
        F.explode(
            F.transform(
                F.sequence(F.lit(2), F.size(segs)),
                lambda i: F.array_join(F.slice(segs, i, F.size(segs)), ":"),
            )
        ),
    )

