"""Versioned, bucketed state: commits, replays and bucket-local rewrites."""

from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.sources.state import StateStore, upsert_fields


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_versions_buckets_and_seed(spark, tmp_path):
    store = StateStore(spark, str(tmp_path / "state"), buckets=4)
    v0 = spark.createDataFrame([(f"f{i}", f"m{i}") for i in range(20)], "feed_key string, md5 string")
    store.stage("feed_state", v0, 0)
    store.commit(0, ["feed_state"])
    assert rows(store.current("feed_state")) == rows(v0)
    # Rewrite only the bucket of f3: the other buckets still come from version 0.
    touched = store.buckets_of("feed_state", spark.createDataFrame([("f3",)], "feed_key string"), "feed_key")
    base = store.current("feed_state", touched)
    new = base.withColumn("md5", F.when(F.col("feed_key") == "f3", F.lit("changed")).otherwise(F.col("md5")))
    store.stage("feed_state", new, 1, touched)
    assert rows(store.current("feed_state")) == rows(v0)  # not committed yet
    store.commit(1, ["feed_state"])
    got = dict(rows(store.current("feed_state")))
    assert got["f3"] == "changed" and len(got) == 20 and got["f4"] == "m4"
    assert store.committed("feed_state", 1) and not store.committed("feed_state", 2)


def test_empty_batch_still_commits(spark, tmp_path):
    store = StateStore(spark, str(tmp_path / "state"), buckets=4)
    store.stage("feed_state", spark.createDataFrame([], "feed_key string, md5 string"), 7, [])
    store.commit(7, ["feed_state"])
    assert store.committed("feed_state", 7)
    assert store.current("feed_state").count() == 0


def test_field_level_upsert(spark):
    state = spark.createDataFrame([("k1", "a", "t1"), ("k2", "b", "t2")], "content_key string, md5 string, title string")
    updates = spark.createDataFrame(
        [("k1", 2, "new-late"), ("k1", 1, "new-early"), ("k3", 1, "fresh")], "content_key string, o int, title string"
    )
    out = rows(upsert_fields(state, updates, "content_key", ["o"], ["title"]))
    assert out == [("k1", "a", "new-late"), ("k2", "b", "t2"), ("k3", None, "fresh")]


def test_written_tables_take_little_space(spark):
    # Made-up texts that differ, as feed items do.
    texts = spark.range(2000).select(F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(50)), lambda i: F.hex(F.xxhash64("id", i)))).alias("t"))
    table = workspace.materialize(texts, spark, "texts")
    stored = table.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("n")).distinct()
    assert stored.agg(F.sum("n")).first()[0] < 0.7 * texts.agg(F.sum(F.length("t"))).first()[0]
