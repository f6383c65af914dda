"""Pointers resolved to their linked pages while both keep arriving.

Polls and fetched pages are two streams of one query. Pointers first pass a
token gate (state: the last token of each pointer key, started from the
stored content records), then wait for the page behind their link (state:
the latest page of each link and the pointers that asked for it). Either
stream may run ahead by any time; nothing expires. When a page is fetched
anew, its pointers are written again with the newer text, and
`linked_stories` keeps the latest one.

Times travel through the stateful steps as microseconds, which no session
time zone can shift.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from feedweave import schemas
from feedweave.functions import xml as X
from feedweave.functions.text import is_success, trimmed
from feedweave.operators import ingest, routing
from feedweave.plans.context import tune
from feedweave.plans.stories import pointer_fields
from feedweave.sources.registry import scan_publishers
from feedweave.sources.tables import read_table
from feedweave.streaming.feeds import landed, poll_stream, run_stream

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"

POINTER = "feed_id string, polled bigint, pos int, pointer_key string, token string"
PASSED = f"link string, {POINTER}"
PAGE = "fetched bigint, body string"
RESOLVED = f"{PASSED}, {PAGE}"
STORIES = ("feed_id string, poll_ts timestamp, pos int, pointer_key string, token string, link string, "
           "fetched_at timestamp, body string")

POINTER_COLUMNS = ["feed_id", "polled", "pos", "pointer_key", "token"]
RESOLVED_COLUMNS = ["link", *POINTER_COLUMNS, "fetched", "body"]
REPLAY_ROWS = 256


class TokenGate(StatefulProcessor):
    """Lets a pointer pass when its token differs from the one before it under the same key."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "token string")

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self.last.update((initialState["stored"].iloc[0],))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(list(rows)).sort_values(["landed", "polled", "feed_id", "pos"], kind="stable")
        before = arrived["token"].shift()
        before.iloc[0] = self.last.get()[0] if self.last.exists() else None
        self.last.update((arrived["token"].iloc[-1],))
        yield arrived.loc[arrived["token"] != before, ["link", *POINTER_COLUMNS]]

    def close(self) -> None:
        pass


class PageWait(StatefulProcessor):
    """Pairs the pointers to a link with the latest page fetched from it, whichever comes first."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.page = handle.getValueState("page", PAGE)
        self.pointers = handle.getListState("pointers", POINTER)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = tuple(self.page.get()) if self.page.exists() else None
        latest, new = known, []
        for frame in rows:
            is_page = frame["fetched"].notna()
            pages = frame[is_page]
            for fetched, body in zip(pages["fetched"], pages["body"]):
                latest = max(latest or (int(fetched), body), (int(fetched), body))
            new.extend(self._states(frame[~is_page]))
        if latest != known:
            self.page.update(latest)
            yield from self._resolved(key[0], self.pointers.get(), latest)
        if new:
            if latest is not None:
                yield from self._resolved(key[0], iter(new), latest)
            self.pointers.appendList(new)

    @staticmethod
    def _states(frame: pd.DataFrame) -> list[tuple]:
        return [(r.feed_id, int(r.polled), int(r.pos), r.pointer_key, r.token) for r in frame.itertuples(index=False)]

    @staticmethod
    def _resolved(link: str, pointers: Iterator[tuple], page: tuple) -> Iterator[pd.DataFrame]:
        """Output rows a few hundred at a time: many pointers may share one long page."""
        chunk = []
        for pointer in pointers:
            chunk.append((link, *pointer, *page))
            if len(chunk) == REPLAY_ROWS:
                yield pd.DataFrame(chunk, columns=RESOLVED_COLUMNS)
                chunk = []
        if chunk:
            yield pd.DataFrame(chunk, columns=RESOLVED_COLUMNS)

    def close(self) -> None:
        pass


def passing_pointers(spark: SparkSession, data_dir: str, polls: DataFrame) -> DataFrame:
    """Streaming pointers whose token changed, judged in landing order."""
    publishers, _ = scan_publishers(read_table(spark, data_dir, "registry"))
    items = ingest.split_polls(polls, publishers, dedupe=False).items.join(
        F.broadcast(publishers.select("feed_id", "feed_type", "phase_type", "source_type")), "feed_id"
    ).filter(routing.route_phase("phase_type") == "pointer")
    pointers = pointer_fields(items.withColumn("doc", X.read_doc(F.col("item"))), "landed_ts").filter("token <> ''").select(
        trimmed("link").alias("link"), "feed_id", F.unix_micros("poll_ts").alias("polled"), "pos",
        "pointer_key", "token", F.unix_micros("landed_ts").alias("landed"),
    )
    stored = read_table(spark, data_dir, "content_state").filter("update_token is not null").groupBy(
        F.col("content_key").alias("pointer_key")
    ).agg(F.max("update_token").alias("stored"))
    return pointers.groupBy("pointer_key").transformWithStateInPandas(
        TokenGate(), PASSED, "Append", "None", initialState=stored.groupBy("pointer_key")
    )


def linked_story_stream(
    spark: SparkSession, data_dir: str, polls_dir: str, pages_dir: str, out_dir: str, checkpoint: str,
    available_now: bool = True, max_files: int | None = 1,
):
    """Write each passing pointer with its linked page to `out_dir` as soon as both have landed.

    Polls land as files in `polls_dir`, fetched pages in `pages_dir`. A
    restart from `checkpoint` goes on with everything that still waits.
    Read the result with `linked_stories`.
    """
    tune(spark)
    pointers = passing_pointers(spark, data_dir, poll_stream(spark, polls_dir, max_files)).filter("link <> ''")
    pages = landed(spark, schemas.LINKED_PAGES, pages_dir, max_files)
    pages = pages.filter(is_success(F.col("status")) & F.col("body").isNotNull() & F.col("fetch_ts").isNotNull()).select(
        F.col("url").alias("link"), F.unix_micros("fetch_ts").alias("fetched"), "body"
    )
    resolved = pointers.unionByName(pages, allowMissingColumns=True).filter("link is not null").groupBy(
        "link"
    ).transformWithStateInPandas(PageWait(), RESOLVED, "Append", "None")
    stories = resolved.select(
        "feed_id", F.timestamp_micros("polled").alias("poll_ts"), "pos", "pointer_key", "token", "link",
        F.timestamp_micros("fetched").alias("fetched_at"), "body",
    )
    provider = spark.conf.get(PROVIDER_CONF)
    spark.conf.set(PROVIDER_CONF, ROCKSDB)
    try:
        return run_stream(stories.writeStream.format("parquet").option("path", out_dir), checkpoint, available_now)
    finally:
        spark.conf.set(PROVIDER_CONF, provider)


def linked_stories(spark: SparkSession, out_dir: str) -> DataFrame:
    """The pointers resolved so far, each with the latest page of its link."""
    rows = spark.read.schema(STORIES).parquet(out_dir)
    latest = rows.groupBy("feed_id", "poll_ts", "pos").agg(
        F.max_by(F.struct("pointer_key", "token", "link", "fetched_at", "body"), F.struct("fetched_at", "body")).alias("s")
    )
    return latest.select("feed_id", "poll_ts", "pos", "s.*")
