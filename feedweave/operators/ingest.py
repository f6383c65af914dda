"""From raw polls to ordered feed items.

A poll is valid when its feed has a typed publisher, its status is 2xx and
its body is well-formed XML. Valid polls are split into items (one pass of
the expat splitter per poll, run in Arrow batches); every other poll becomes
one error row. Exact repeated polls count once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.functions import xml as X
from feedweave.functions.text import is_success


def distinct_polls(polls: DataFrame) -> DataFrame:
    """One row per (feed_id, poll_ts): rows equal in those are copies of one fetch.

    Hash-partitioned on both columns, so a hot feed spreads over many tasks.
    """
    return polls.dropDuplicates(["feed_id", "poll_ts"])


@dataclass
class Split:
    """Result of splitting polls: SPLIT_SCHEMA rows (items, empty valid polls, rejected polls)."""

    rows: DataFrame

    @property
    def errors(self) -> DataFrame:
        """One error row per rejected poll."""
        bad = self.rows.filter(F.col("error").isNotNull())
        return bad.select(
            "stage", F.col("feed_id").alias("feed_key"), "poll_ts",
            *[F.lit(None).cast("string").alias(c) for c in ("content_key", "pointer_key", "delivered_key")],
            F.col("error").alias("message"),
        )

    @property
    def items(self) -> DataFrame:
        """One row per item: feed_id, poll_ts, doc_pos, pos, n_items, fingerprint, src, item.

        `item` is the standalone element: its source text with the namespace
        declarations in scope inserted after the tag name. Only the
        declarations are stored, so the split table holds each item's text once.
        """
        items = self.rows.filter(F.col("doc_pos").isNotNull())
        cut = F.col("tag_len")
        item = F.concat(
            F.substring(F.col("src"), F.lit(1), cut), F.col("ns_decls"),
            F.col("src").substr(cut + F.lit(1), F.lit(1 << 30)),
        )
        return items.withColumn("item", F.when(F.col("ns_decls") == "", F.col("src")).otherwise(item)).drop(
            "stage", "error", "tag_len", "ns_decls"
        )

    @property
    def polls(self) -> DataFrame:
        """One row per valid poll: feed_id, poll_ts, n_items, fingerprint (no shuffle)."""
        r = self.rows
        return r.filter(
            r.error.isNull() & (r.doc_pos.isNull() | (r.doc_pos == 0))
        ).select("feed_id", "poll_ts", "landed_ts", "n_items", "fingerprint")


def split_polls(polls: DataFrame, publishers: DataFrame, dedupe: bool = True) -> Split:
    """Validate and split polls into items, in one pass over the polls.

    `publishers` is the typed publisher table. It is broadcast whatever Spark
    estimates its size to be: a shuffle by feed would bring every body of a
    busy feed to one task, which a stream's batches cannot split again.
    Error stages: `publisher` (no typed publisher), `fetch` (non-2xx status),
    `parse` (null or malformed body). `dedupe=False` when the caller already
    dropped repeated polls (a stream does so with its own state). Bodies that
    will not be parsed are dropped before they reach Python.
    """
    pubs = publishers.select(
        "feed_id",
        F.lit(True).alias("has_publisher"),
        "item_element",
        "item_namespace",
        F.coalesce(F.col("sort_order") == F.lit("reverse"), F.lit(False)).alias("reverse"),
    )
    landed = F.col("landed_ts") if "landed_ts" in polls.columns else F.lit(None).cast("timestamp").alias("landed_ts")
    base = polls.select("feed_id", "poll_ts", landed, "status", "body")
    p = (distinct_polls(base) if dedupe else base).join(F.broadcast(pubs), "feed_id", "left")
    parse = F.col("has_publisher") & F.coalesce(is_success(F.col("status")), F.lit(False))
    rows = p.select(
        "feed_id", "poll_ts", "landed_ts", "status", F.when(parse, F.col("body")).alias("body"),
        "has_publisher", "item_element", "item_namespace", "reverse",
    ).mapInPandas(X.split_polls, X.SPLIT_SCHEMA)
    return Split(rows=rows)
