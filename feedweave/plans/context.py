"""Shared inputs of the jobs: typed configuration and the split polls.

A Deployment reads each stored table once, with its schema, and builds the
typed publisher, subscriber and taxonomy tables and the split items on
first use. The split items are written as a table (cutting the lineage of
the XML pass, so a lost executor re-reads files rather than re-parsing
feeds) and every later step reads that table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import schemas, workspace
from feedweave.operators import changes, ingest
from feedweave.sources import registry as reg
from feedweave.sources.state import STATE_KEYS, STATE_TABLES, StateStore
from feedweave.sources.tables import read_table

ARROW_BATCH_ROWS = 256


def tune(spark: SparkSession) -> None:
    """Ship the library to the executors and keep Arrow batches small (a feed body can be
    hundreds of kilobytes)."""
    workspace.ship_library(spark)
    current = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", "10000"))
    if current > ARROW_BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_BATCH_ROWS))
    workspace.limit_batches(spark)


class Deployment:
    def __init__(self, spark: SparkSession, data_dir: str, polls: DataFrame | None = None,
                 state: StateStore | None = None, feed_gate: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self._polls = polls
        self.state = state
        self.feed_gate = feed_gate
        self._state_tables: dict[str, DataFrame] = {}
        self.touched: dict[str, set[int]] = {}
        tune(spark)

    def table(self, name: str) -> DataFrame:
        """A stored table: polls given to this run, the current state version, or the stored file."""
        if name == "feed_polls" and self._polls is not None:
            return self._polls
        if self.state is not None and name in STATE_TABLES:
            # The version read is fixed for the whole run.
            if name not in self._state_tables:
                self._state_tables[name] = self.state.current(name)
            return self._state_tables[name]
        if name in schemas.STATE_SCHEMAS and name not in schemas.TABLES:
            return self.spark.createDataFrame([], schemas.STATE_SCHEMAS[name])
        return read_table(self.spark, self.data_dir, name)

    def state_rows(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Stored rows of a state table.

        With a state store and `keys` (a frame with the table's key column),
        only the buckets holding those keys are read, and they are recorded as
        touched: a run rewrites exactly the state it read.
        """
        if self.state is None or keys is None:
            return self.table(name)
        key = STATE_KEYS[name]
        buckets = self.state.buckets_of(name, keys.select(key), key)
        self.touched.setdefault(name, set()).update(buckets)
        return self.state.current(name, buckets)

    @cached_property
    def registry(self) -> DataFrame:
        return self.table("registry")

    @cached_property
    def _publisher_scan(self):
        return reg.scan_publishers(self.registry)

    @property
    def publishers(self) -> DataFrame:
        return self._publisher_scan[0]

    @property
    def publisher_errors(self) -> DataFrame:
        return self._publisher_scan[1]

    @cached_property
    def subscribers(self) -> DataFrame:
        return reg.scan_subscribers(self.registry)

    @cached_property
    def taxonomy(self) -> DataFrame:
        return reg.scan_taxonomy(self.registry)

    @cached_property
    def split(self) -> ingest.Split:
        s = ingest.split_polls(self.table("feed_polls"), self.publishers)
        return ingest.Split(rows=workspace.materialize(s.rows, self.spark, "split-polls"))

    @cached_property
    def feed_changes(self) -> DataFrame:
        """Each valid poll's fingerprint judged against the feed's previous one (stored, then arrivals)."""
        stored = self.feed_state_base.select(F.col("feed_key").alias("feed_id"), F.col("md5").alias("stored_value"))
        return changes.previous_values(self.split.polls, "feed_id", ["poll_ts"], "fingerprint", stored)

    @cached_property
    def feed_state_base(self) -> DataFrame:
        """Stored fingerprints of the feeds polled in this run (all of them without a store)."""
        return self.state_rows("feed_state", self.split.polls.select(F.col("feed_id").alias("feed_key")))

    def next_feed_state(self) -> DataFrame:
        """feed_state with each polled feed's fingerprint of its last valid poll."""
        last = self.split.polls.groupBy("feed_id").agg(F.max_by("fingerprint", "poll_ts").alias("new_md5"))
        state = self.feed_state_base
        merged = state.join(last, state.feed_key == last.feed_id, "full_outer")
        return merged.select(
            F.coalesce("feed_key", "feed_id").alias("feed_key"), F.coalesce("new_md5", "md5").alias("md5")
        )

    @property
    def released_items(self) -> DataFrame:
        """Items of valid polls; with the feed gate on, only those of new or changed polls."""
        items = self.split.items
        if self.feed_gate:
            changed = self.feed_changes.filter(F.col("status") != changes.UNCHANGED).select("feed_id", "poll_ts")
            items = items.join(changed, ["feed_id", "poll_ts"], "left_semi")
        return items

    @property
    def items(self) -> DataFrame:
        """Released items with their publisher's settings (broadcast, so no task gets a whole feed's items)."""
        return self.released_items.join(
            F.broadcast(self.publishers.select(
                "feed_id", "feed_type", "phase_type", "source", "source_type",
                "item_element", "item_out_root", "cat", "url", "update_check_type",
            )),
            "feed_id",
        )

