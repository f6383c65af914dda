"""The pipeline under Structured Streaming.

Feed polls land as Parquet files in a folder; each stream reads that folder
(one or more files per micro-batch) in landing order. Exact repeats of a
poll are dropped with streaming deduplication on (feed_id, poll_ts) - its
state holds keys only and never expires, because a repeat may land at any
time and no row is ever dropped for lateness (there is no watermark).

Per-key state that must survive the stream's whole life (a feed's last
fingerprint, a story's highest sequence) lives in `applyInPandasWithState`
groups without timeout. Writes happen in `foreachBatch`; each batch's output
is committed once (feedweave.streaming.output), so a restarted query
neither repeats nor loses output. Everything restarts from the checkpoint
folder given.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedweave import schemas
from feedweave.functions import xml as X
from feedweave.functions.text import build_keys, clean_text, to_int
from feedweave.operators import ingest, routing
from feedweave.plans.context import Deployment, tune
from feedweave.sources.registry import scan_publishers
from feedweave.sources.tables import read_table
from feedweave.streaming.output import BatchOutput


def landed(spark: SparkSession, schema: T.StructType, landing_dir: str, max_files: int | None) -> DataFrame:
    """Rows of the Parquet files landing in `landing_dir`.

    A micro-batch takes the `max_files` oldest new files, or with None all new ones: then
    rows that land together may be spread over many files, which many tasks write and read.
    """
    files = spark.readStream.schema(schema)
    return (files.option("maxFilesPerTrigger", max_files) if max_files else files).parquet(landing_dir)


def poll_stream(spark: SparkSession, landing_dir: str, max_files: int | None = 1) -> DataFrame:
    """Feed polls landing in `landing_dir`, deduplicated across the whole stream."""
    return landed(spark, schemas.FEED_POLLS, landing_dir, max_files).dropDuplicates(["feed_id", "poll_ts"])


def run_stream(query_writer, checkpoint: str, available_now: bool):
    w = query_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


# ---------------------------------------------------------------------------
# Items, continuously.


def feed_items_stream(
    spark: SparkSession, data_dir: str, landing_dir: str, out_dir: str, checkpoint: str, available_now: bool = True,
    max_files: int | None = 1,
):
    """Split landed polls into ordered items; error rows for rejected polls.

    Publishers are re-read from the configuration dump in every batch.
    Output: `out_dir/items` and `out_dir/errors`, one folder per batch id.
    """
    tune(spark)

    out = BatchOutput(spark, out_dir)

    def batch(df: DataFrame, batch_id: int) -> None:
        if out.done(batch_id):
            return
        d = Deployment(spark, data_dir, polls=df)
        s = ingest.split_polls(df, d.publishers, dedupe=False)
        rows = s.rows.persist()
        split = ingest.Split(rows)
        out.write(batch_id, {
            "items": split.items.select("feed_id", "poll_ts", "pos", "item"),
            "errors": split.errors,
        })
        rows.unpersist()

    return run_stream(poll_stream(spark, landing_dir, max_files).writeStream.foreachBatch(batch), checkpoint, available_now)


# ---------------------------------------------------------------------------
# Feed changes, continuously: per-feed state that never expires.

CHANGE_OUT = T.StructType(
    [
        T.StructField("feed_id", T.StringType()),
        T.StructField("poll_ts", T.TimestampType()),
        T.StructField("landed_ts", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("new_value", T.StringType()),
    ]
)
CHANGE_STATE = T.StructType([T.StructField("value", T.StringType())])


def _judge_feed(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(frames)).sort_values(["landed_ts", "poll_ts"], kind="stable")
    if state.exists:
        prev, seen = state.get[0], True
    else:
        stored = pdf["stored"].iloc[0]
        prev, seen = (stored, True) if isinstance(stored, str) else (None, False)
    out = []
    for r in pdf.itertuples(index=False):
        status = "new" if not seen else ("updated" if r.fingerprint != prev else "unchanged")
        out.append((r.feed_id, r.poll_ts, r.landed_ts, status, r.fingerprint))
        prev, seen = r.fingerprint, True
    state.update((prev,))
    yield pd.DataFrame(out, columns=CHANGE_OUT.fieldNames())


def valid_poll_stream(spark: SparkSession, data_dir: str, polls: DataFrame) -> DataFrame:
    """Streaming valid polls with their fingerprint (the splitter runs per micro-batch)."""
    registry = read_table(spark, data_dir, "registry")
    publishers, _ = scan_publishers(registry)
    return ingest.split_polls(polls, publishers, dedupe=False).polls


def changes_stream(
    spark: SparkSession, data_dir: str, landing_dir: str, out_dir: str, checkpoint: str, available_now: bool = True,
    max_files: int | None = 1,
):
    """New and changed feeds judged as polls land, against state kept for the stream's whole life."""
    tune(spark)
    polls = poll_stream(spark, landing_dir, max_files)
    valid = valid_poll_stream(spark, data_dir, polls)
    stored = read_table(spark, data_dir, "feed_state").select(
        F.col("feed_key").alias("feed_id"), F.col("md5").alias("stored")
    )
    judged = valid.join(stored, "feed_id", "left").groupBy("feed_id").applyInPandasWithState(
        _judge_feed, CHANGE_OUT, CHANGE_STATE, "append", GroupStateTimeout.NoTimeout
    )

    out = BatchOutput(spark, out_dir)

    def batch(df: DataFrame, batch_id: int) -> None:
        out.write(batch_id, {"changes": df})

    return run_stream(judged.writeStream.outputMode("append").foreachBatch(batch), checkpoint, available_now)


# ---------------------------------------------------------------------------
# AP story versions, continuously: the highest sequence seen per story.

SEQ_OUT = T.StructType(
    [
        T.StructField("feed_id", T.StringType()),
        T.StructField("poll_ts", T.TimestampType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("content_key", T.StringType()),
        T.StructField("sequence", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("token", T.StringType()),
    ]
)
SEQ_STATE = T.StructType([T.StructField("best", T.LongType())])


def _judge_sequence(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(frames)).sort_values(["landed_ts", "poll_ts", "feed_id", "pos"], kind="stable")
    best = state.get[0] if state.exists else None
    out = []
    for r in pdf.itertuples(index=False):
        seq = None if pd.isna(r.sequence) else int(r.sequence)
        if seq is None:
            out.append((r.feed_id, r.poll_ts, r.pos, r.content_key, None, None, r.token))
            continue
        status = "new" if best is None else ("updated" if seq > best else "unchanged")
        best = seq if best is None else max(best, seq)
        out.append((r.feed_id, r.poll_ts, r.pos, r.content_key, seq, status, r.token))
    if best is not None:
        state.update((best,))
    frame = pd.DataFrame(out, columns=SEQ_OUT.fieldNames())
    frame["pos"] = frame["pos"].astype("Int32")
    frame["sequence"] = frame["sequence"].astype("Int32")
    yield frame


def sequence_stream(
    spark: SparkSession, data_dir: str, landing_dir: str, out_dir: str, checkpoint: str, available_now: bool = True,
    max_files: int | None = 1,
):
    """AP inline story versions judged by sequence as polls land; bad sequences are error rows."""
    tune(spark)
    polls = poll_stream(spark, landing_dir, max_files)
    registry = read_table(spark, data_dir, "registry")
    publishers, _ = scan_publishers(registry)
    split = ingest.split_polls(polls, publishers, dedupe=False)
    items = split.items.join(
        F.broadcast(publishers.select(
            "feed_id", "feed_type", "phase_type", "source_type", "item_element", "item_out_root")),
        "feed_id",
    ).filter((F.col("feed_type") == "AP") & (routing.route_phase("phase_type") == "inline"))
    tag = F.concat(F.lit("<"), F.col("item_element"), F.lit(">"))
    xml = F.when(F.col("item_out_root").isNull(), F.col("src")).otherwise(F.replace(F.col("src"), tag, F.col("item_out_root")))
    doc = X.read_doc(xml)
    stories = items.select(
        "feed_id", "poll_ts", "landed_ts", "pos", "source_type",
        clean_text(F.coalesce(doc["mgmt_id"], F.lit(""))).alias("guid"),
        clean_text(F.coalesce(doc["mgmt_seq"], F.lit(""))).alias("token"),
    ).withColumn("content_key", build_keys(F.lit("content"), "source_type", "guid")).withColumn(
        "sequence", to_int("token")
    )
    judged = stories.groupBy("content_key").applyInPandasWithState(
        _judge_sequence, SEQ_OUT, SEQ_STATE, "append", GroupStateTimeout.NoTimeout
    )

    out = BatchOutput(spark, out_dir)

    def batch(df: DataFrame, batch_id: int) -> None:
        if out.done(batch_id):
            return
        df.persist()
        out.write(batch_id, {
            "sequences": df.filter(F.col("sequence").isNotNull()).drop("token"),
            "errors": df.filter(F.col("sequence").isNull()).select(
                F.lit("story").alias("stage"), F.col("feed_id").alias("feed_key"), "poll_ts", "content_key",
                F.concat(F.lit("sequence is not an integer: "), F.col("token")).alias("message"),
            ),
        })
        df.unpersist()

    return run_stream(judged.writeStream.outputMode("append").foreachBatch(batch), checkpoint, available_now)


ITEMS = T.StructType(
    [
        T.StructField("feed_id", T.StringType()),
        T.StructField("poll_ts", T.TimestampType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("item", T.StringType()),
    ]
)
SEQUENCES = T.StructType([f for f in SEQ_OUT.fields if f.name != "token"])


def read_results(spark: SparkSession, out_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Everything a stream committed under `name`, across batches."""
    return BatchOutput(spark, out_dir).read(name, schema)
