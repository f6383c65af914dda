"""Failure resets: stored hashes and tokens named by failures become '' so the next poll retries.

A feed failure resets the feed fingerprint; story, pointer and delivery
failures also reset the story hash; a pointer failure resets the update
token; a delivery failure resets the post's check value. Keys that do not
exist are not created.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stages whose failures reset each kind of stored state.
CONTENT_RESET_STAGES = ["story", "pointer", "deliver", "media"]
TOKEN_RESET_STAGES = ["pointer"]
POST_RESET_STAGES = ["deliver", "media"]


def wanted_resets(errors: DataFrame) -> DataFrame:
    """(state, key, field) resets named by error rows (stage, feed_key, content_key, pointer_key, delivered_key)."""
    e = errors
    return (
        e.select(F.lit("feed").alias("state"), F.col("feed_key").alias("key"), F.lit("md5").alias("field"))
        .unionByName(e.filter(F.col("stage").isin(*CONTENT_RESET_STAGES)).select(
            F.lit("content").alias("state"), F.col("content_key").alias("key"), F.lit("md5").alias("field")))
        .unionByName(e.filter(F.col("stage").isin(*TOKEN_RESET_STAGES)).select(
            F.lit("content").alias("state"), F.col("pointer_key").alias("key"), F.lit("update_token").alias("field")))
        .unionByName(e.filter(F.col("stage").isin(*POST_RESET_STAGES)).select(
            F.lit("post").alias("state"), F.col("delivered_key").alias("key"), F.lit("md5").alias("field")))
        .filter(F.col("key").isNotNull())
        .distinct()
    )


def existing_resets(resets: DataFrame, feed_state: DataFrame, content_state: DataFrame, post_ledger: DataFrame) -> DataFrame:
    existing = (
        feed_state.select(F.lit("feed").alias("state"), F.col("feed_key").alias("key"))
        .unionByName(content_state.select(F.lit("content").alias("state"), F.col("content_key").alias("key")))
        .unionByName(post_ledger.select(F.lit("post").alias("state"), F.col("delivered_key").alias("key")))
    )
    return resets.join(existing, ["state", "key"], "left_semi")


def apply_resets(table: DataFrame, resets: DataFrame, state: str, key: str, fields: list[str]) -> DataFrame:
    """Set the reset `fields` of `table` rows named in `resets` to ''."""
    r = resets.filter(F.col("state") == state).groupBy(F.col("key").alias(key)).agg(
        F.collect_set("field").alias("_reset")
    )
    t = table.join(r, key, "left")
    for f in fields:
        hit = F.array_contains(F.coalesce(F.col("_reset"), F.array().cast("array<string>")), f)
        t = t.withColumn(f, F.when(hit, F.lit("")).otherwise(F.col(f)))
    return t.drop("_reset").select(*table.columns)
