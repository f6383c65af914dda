"""Operational reports over the polls and the delivery log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.functions.text import is_success, to_int
from feedweave.operators import changes, routing
from feedweave.operators.formats import STORY_MAPPINGS
from feedweave.operators.ingest import distinct_polls
from feedweave.plans.context import Deployment
from feedweave.plans.delivery import ACCESS_TYPES, CHECK_TYPES
from feedweave.sources.registry import feed_suffixes, field, publisher_rows, scan_subscribers, scan_taxonomy


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: polls received, rejected by stage, valid, changed, and items released.

    One row per feed id seen in the polls. Counts are over distinct polls; a
    poll is changed when its item fingerprint is new or differs from the
    feed's previous one.
    """
    d = Deployment(spark, data_dir)
    polls = distinct_polls(d.table("feed_polls")).groupBy("feed_id").agg(
        F.count("*").alias("polls"), F.max("poll_ts").alias("last_poll"),
        F.sum(F.when(F.col("landed_ts") > F.col("poll_ts") + F.expr("INTERVAL 1 HOUR"), 1).otherwise(0)).alias("late"),
    )
    rejected = d.split.errors.groupBy(F.col("feed_key").alias("feed_id")).agg(
        F.sum(F.when(F.col("stage") == "publisher", 1).otherwise(0)).alias("no_publisher"),
        F.sum(F.when(F.col("stage") == "fetch", 1).otherwise(0)).alias("fetch_failed"),
        F.sum(F.when(F.col("stage") == "parse", 1).otherwise(0)).alias("malformed"),
    )
    judged = d.feed_changes.groupBy("feed_id").agg(
        F.count("*").alias("valid"),
        F.sum(F.when(F.col("status") != changes.UNCHANGED, 1).otherwise(0)).alias("changed"),
        F.sum(F.when(F.col("status") != changes.UNCHANGED, F.col("n_items")).otherwise(0)).cast("bigint").alias("items_released"),
    )
    out = polls.join(rejected, "feed_id", "left").join(judged, "feed_id", "left")
    counts = ["no_publisher", "fetch_failed", "malformed", "valid", "changed", "items_released"]
    return out.select("feed_id", "polls", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
                      "late", "last_poll")


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and step: requests, attempts, retries, final successes and failures.

    Every first attempt is a request, since a post's images share one endpoint, and
    only a failed request is tried again. A response logged twice counts once.
    """
    log = Deployment(spark, data_dir).table("delivery_log")
    attempts = log.dropDuplicates([c for c in log.columns if c != "log_id"])
    retried, succeeded = F.count_if(F.col("attempt") > 1), F.count_if(is_success(F.col("code")))
    return attempts.groupBy("site", "step").agg(
        (F.count("*") - retried).alias("requests"), F.count("*").alias("attempts"), retried.alias("retried"),
        succeeded.alias("succeeded"),
    ).withColumn("failed", F.col("requests") - F.col("succeeded")).withColumn(
        "success_rate", F.round(F.col("succeeded") / F.nullif("requests", F.lit(0)), 4))


# Reference SQL (DuckDB): per site and step, requests and their outcomes.
DELIVERY_HEALTH_SQL = r"""
WITH attempts AS (SELECT DISTINCT * EXCLUDE (log_id) FROM delivery_log),
counts AS (
  SELECT site, step, count(*) FILTER (attempt = 1) AS requests, count(*) AS attempts,
         count(*) FILTER (attempt > 1) AS retried, count(*) FILTER (code BETWEEN 200 AND 299) AS succeeded
  FROM attempts GROUP BY ALL)
SELECT *, requests - succeeded AS failed, round(succeeded / requests, 4) AS success_rate FROM counts
"""


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings that would make polls, stories or deliveries fail: one row (key, problem, value) for each.

    An absent setting counts as invalid, and nothing is trimmed. `value` is the
    setting as stored.
    """
    registry = Deployment(spark, data_dir).registry
    publishers = publisher_rows(registry).withColumn("key", F.concat(F.lit("publishers:"), "feed_id"))
    subscribers = scan_subscribers(registry)
    named = feed_suffixes(subscribers).select("feed_id", "subscriber_key")
    by_sequence = (F.col("update_check_type") == "sequence") & F.col("feed_type").isin(*CHECK_TYPES["sequence"])
    return (
        _invalid(publishers, {
            "pubid": (to_int("pubid").isNotNull(), "pubid"),
            "feed_type": (F.col("feed_type").isin(*STORY_MAPPINGS), "feed_type"),
            "phase_type": (routing.route_phase("phase_type").isNotNull(), "phase_type"),
            "item_element": (F.col("item_element") != "", "item_element"),
            "update_check": ((F.col("update_check_type") == "content") | by_sequence, "update_check_type"),
        })
        .unionByName(_invalid(publishers.join(named, "feed_id", "left_anti"), {"no_subscriber": (F.lit(False), None)}))
        .unionByName(_invalid(subscribers.join(registry.select(F.col("key"), field("catid").alias("catid")),
                                               F.col("subscriber_key") == F.col("key")), {
            "type": (F.lower("type") == routing.WORDPRESS, "type"),
            "access_type": (F.lower("access_type").isin(*ACCESS_TYPES), "access_type"),
            "category": (F.col("cat_id").isNotNull(), "catid"),
        }))
        .unionByName(_invalid(
            subscribers.join(named.join(publishers, "feed_id", "left_semi"), "subscriber_key", "left_anti")
            .withColumn("key", F.col("subscriber_key")), {"no_publisher": (F.lit(False), None)}))
        .unionByName(_invalid(
            scan_taxonomy(registry).withColumn(
                "key", F.concat_ws(":", F.lit("taxonomy"), "type", "name", "feed_type", F.lit("tag"), "subject")),
            {"tag_id": (F.col("tag_id").isNotNull(), "raw_id")}))
    )


def _invalid(rows: DataFrame, checks: dict[str, tuple[Column, str | None]]) -> DataFrame:
    """(key, problem, value) for each check, as (what must hold, column with the setting), that fails."""
    found = [
        F.when(~F.coalesce(holds, F.lit(False)), F.struct(
            F.lit(problem).alias("problem"), (F.col(value) if value else F.lit(None)).cast("string").alias("value")))
        for problem, (holds, value) in checks.items()
    ]
    return rows.select("key", F.explode(F.array_compact(F.array(*found))).alias("found")).select("key", "found.*")
