"""Delivery planning and response handling operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.functions.text import is_success, json_field, to_long
from feedweave.sources.errors import error_rows


def tag_maps(taxonomy: DataFrame) -> DataFrame:
    """One row per (type, site, feed type) with a map subject -> struct(raw_id, tag_id).

    The taxonomy grows with sites x subjects, not with content, so this side
    stays small; the map lets a delivery resolve all its subjects with
    higher-order functions instead of exploding and regrouping.
    """
    return taxonomy.groupBy("type", "name", "feed_type").agg(
        F.map_from_entries(
            F.collect_list(F.struct("subject", F.struct("raw_id", "tag_id")))
        ).alias("tag_map")
    )


def resolve_tags(rows: DataFrame, taxonomy: DataFrame, subjects: str = "subjects") -> DataFrame:
    """Add `tags`: the site's tag id for each subject, in order, repeats kept.

    Subjects without a taxonomy entry are skipped; an entry whose id is not
    an integer ends the walk (`tag_error` is then true). No match gives [].
    """
    joined = rows.join(tag_maps(taxonomy), ["type", "name", "feed_type"], "left")
    subj = F.coalesce(F.col(subjects), F.array().cast("array<string>"))
    found = F.filter(
        F.transform(subj, lambda s: F.when(F.col("tag_map").isNotNull(), F.try_element_at(F.col("tag_map"), s))),
        lambda e: e.isNotNull(),
    )
    first_bad = F.array_position(F.transform(F.col("_found"), lambda e: e["tag_id"].isNull()), True)
    walked = F.when(F.col("_bad") > 0, F.slice(F.col("_found"), F.lit(1), F.col("_bad") - 1)).otherwise(F.col("_found"))
    return (
        joined.withColumn("_found", found)
        .withColumn("_bad", first_bad)
        .withColumn("tags", F.transform(walked, lambda e: e["tag_id"]))
        .withColumn("tag_error", F.when(F.col("_bad") > 0, F.col("_found")[F.col("_bad") - 1]["raw_id"]))
        .withColumn("tag_stopped", F.col("_bad") > 0)
        .drop("_found", "_bad", "tag_map")
    )


def tag_errors(rows: DataFrame) -> DataFrame:
    bad = rows.filter(F.col("tag_stopped"))
    return error_rows(
        bad, "deliver", F.concat(F.lit("tag id is not an integer: "), F.coalesce("tag_error", F.lit("<absent>"))),
        feed_key=F.col("feed_id"), poll_ts=F.col("poll_ts"), content_key=F.col("content_key"),
        delivered_key=F.col("delivered_key"),
    )


def final_responses(log: DataFrame) -> DataFrame:
    """Per (delivered_key, step, endpoint) the response with the highest (attempt, sent_ts, log_id).

    An aggregate, so a response logged twice counts once and a hot site is
    combined map-side.
    """
    cols = [c for c in log.columns]
    return log.groupBy("delivered_key", "step", "endpoint").agg(
        F.max_by(F.struct(*cols), F.struct("attempt", "sent_ts", "log_id")).alias("r")
    ).select("r.*")


def response_id(result: Column) -> Column:
    """The top-level `id` of a JSON response (or of its first element) as text."""
    raw = json_field(result, "id")
    return F.when(raw.rlike(r"^-?[0-9]+\.0+$"), F.regexp_replace(raw, r"\.0+$", "")).otherwise(raw)


def failure_message(result: Column) -> Column:
    """`message` of the first element of a JSON error array, else the body as it is."""
    is_array = F.ltrim(result).startswith("[")
    return F.when(is_array, F.get_json_object(result, "$[0].message")).otherwise(result)


def classify(log: DataFrame) -> DataFrame:
    ok = is_success(F.col("code"))
    return log.select(
        "*",
        ok.alias("ok"),
        F.when(ok, response_id(F.col("result"))).alias("id"),
        F.when(~ok, failure_message(F.col("result"))).alias("message"),
    )


def post_outcomes(log: DataFrame) -> DataFrame:
    """Successful final create_post responses: delivered_key, post_id, location."""
    finals = classify(final_responses(log.filter(F.col("step") == "create_post")))
    ok = finals.filter("ok").withColumn("post_id", to_long(F.col("id")))
    latest = ok.groupBy("delivered_key").agg(
        F.max_by(F.struct("post_id", "location", "endpoint", "id"), F.struct("attempt", "sent_ts", "log_id")).alias("r")
    )
    return latest.select(
        "delivered_key",
        F.col("r.post_id").alias("post_id"),
        F.coalesce(F.col("r.location"), F.concat(F.col("r.endpoint"), F.col("r.post_id").cast("string"))).alias("location"),
        F.col("r.id").alias("id"),
    )
