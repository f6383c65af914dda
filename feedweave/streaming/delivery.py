"""Ledger maintenance and the whole syndication pass under Structured Streaming."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import schemas
from feedweave.functions.text import is_success, to_long
from feedweave.operators import delivery
from feedweave.plans.batch import syndicate
from feedweave.plans.context import tune
from feedweave.sources.state import StateStore
from feedweave.streaming.feeds import landed, poll_stream, run_stream
from feedweave.streaming.output import BatchOutput

FINAL_ORDER = ["attempt", "sent_ts", "log_id"]

FINALS = schemas.CREATE_FINALS


def final_create_stream(log: DataFrame) -> DataFrame:
    """Streaming final create_post response per (delivered_key, endpoint).

    A streaming aggregate (state never expires): a response logged twice
    counts once, and arrival order does not matter because the final
    response is the highest (attempt, sent_ts, log_id).
    """
    creates = log.filter(F.col("step") == "create_post")
    return creates.groupBy("delivered_key", "endpoint").agg(
        F.max_by(F.struct("attempt", "sent_ts", "log_id", "code", "result", "location"),
                 F.struct(*FINAL_ORDER)).alias("r")
    )


def ledger_from_finals(finals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Post ledger rows: the final successful create response per key, else the stored row."""
    ok = finals.filter(is_success(F.col("r.code")))
    ident = to_long(delivery.response_id(F.col("r.result")))
    logged = ok.select(
        "delivered_key",
        ident.alias("post_id"),
        F.coalesce(F.col("r.location"), F.concat(F.col("endpoint"), ident.cast("string"))).alias("location"),
        F.struct(*[F.col(f"r.{c}") for c in FINAL_ORDER]).alias("o"),
    )
    latest = logged.groupBy("delivered_key").agg(F.max_by(F.struct("post_id", "location"), "o").alias("l"))
    merged = ledger.join(latest, "delivered_key", "full_outer")
    has = F.col("l").isNotNull()
    return merged.select(
        "delivered_key",
        F.when(has, F.col("l.post_id")).otherwise(F.col("post_id")).alias("post_id"),
        F.when(has, F.col("l.location")).otherwise(F.col("location")).alias("location"),
        *[c for c in ledger.columns if c not in ("delivered_key", "post_id", "location")],
    )


def delivery_outcomes_stream(
    spark: SparkSession, data_dir: str, landing_dir: str, out_dir: str, checkpoint: str, available_now: bool = True,
    max_files: int | None = 1,
):
    """Keep the post ledger current from delivery log rows as they land.

    Each micro-batch receives the finals that changed; they replace the
    previous finals of those keys in a new version of the finals table, and
    the post ledger is rebuilt from the finals and the stored ledger.
    """
    tune(spark)
    log = landed(spark, schemas.DELIVERY_LOG, landing_dir, max_files)
    finals = final_create_stream(log)
    store = StateStore(spark, os.path.join(out_dir, "state"), seed_dir=data_dir)
    keys = ["delivered_key", "endpoint"]

    def batch(changed: DataFrame, batch_id: int) -> None:
        if store.committed("post_ledger", batch_id):
            return
        touched = store.buckets_of("create_finals", changed, "delivered_key")
        prev = store.current("create_finals", touched)
        merged = prev.join(changed.select(*keys), keys, "left_anti").unionByName(changed.select(*FINALS.fieldNames()))
        store.stage("create_finals", merged, batch_id, touched)
        finals_now = store.staged("create_finals")
        ledger = ledger_from_finals(finals_now, store.current("post_ledger", touched))
        store.stage("post_ledger", ledger, batch_id, touched)
        store.commit(batch_id, ["create_finals", "post_ledger"])

    return run_stream(finals.writeStream.outputMode("update").foreachBatch(batch), checkpoint, available_now)


def syndicate_stream(
    spark: SparkSession, data_dir: str, landing_dir: str, out_dir: str, checkpoint: str,
    available_now: bool = True, max_files: int | None = 1,
):
    """The whole pass per micro-batch of landed polls, with state carried in versioned tables.

    Publishers and subscribers are re-read every batch. A batch's requests
    are committed together with its state versions under the batch id, then
    published once; a replayed batch finds its commit and is not applied
    twice.
    """
    tune(spark)
    store = StateStore(spark, os.path.join(out_dir, "state"), seed_dir=data_dir)

    out = BatchOutput(spark, out_dir)

    def batch(polls: DataFrame, batch_id: int) -> None:
        if out.done(batch_id):
            return
        if not store.committed("requests", batch_id):
            syndicate(spark, data_dir, polls=polls, store=store, batch_id=batch_id)
        # Publish exactly the requests committed with this batch's state.
        out.write(batch_id, {"requests": store.version_rows("requests", batch_id)})

    return run_stream(poll_stream(spark, landing_dir, max_files).writeStream.foreachBatch(batch), checkpoint, available_now)


def live_syndicate_stream(
    spark: SparkSession, data_dir: str, transport, landing_dir: str, out_dir: str, checkpoint: str,
    interval: str = "60 seconds",
):
    """Poll every publisher on a timer and run the whole pass on what was fetched.

    A `rate` source ticks once per trigger; each micro-batch re-reads the
    publishers, fetches their feeds through `transport` (grouped by host),
    lands the polls in `landing_dir` (the archive the batch jobs read), and
    runs the pass on them with state carried between batches.
    """
    from feedweave.plans.context import Deployment
    from feedweave.sources.fetch import feed_fetch

    tune(spark)
    store = StateStore(spark, os.path.join(out_dir, "state"), seed_dir=data_dir)
    out = BatchOutput(spark, out_dir)
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def batch(_ticks: DataFrame, batch_id: int) -> None:
        if out.done(batch_id):
            return
        if not store.committed("requests", batch_id):
            publishers = Deployment(spark, data_dir).publishers
            # A replayed batch fetches again, into a folder of its own.
            folder = os.path.join(landing_dir, f"batch={batch_id:09d}-{uuid.uuid4().hex[:12]}")
            feed_fetch(publishers, transport).write.mode("errorifexists").parquet(folder)
            polls = spark.read.schema(schemas.FEED_POLLS).parquet(folder)
            syndicate(spark, data_dir, polls=polls, store=store, batch_id=batch_id)
        out.write(batch_id, {"requests": store.version_rows("requests", batch_id)})

    return (
        ticks.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval).start()
    )
