"""One whole syndication pass as a batch job (also the backfill path over archived polls).

Polls, configuration and stored state in; planned requests, new state
versions and error rows out. The order of the gates is the point: a feed
whose fingerprint did not change releases no items, a pointer whose token
did not change is not resolved, an unchanged story is not fanned out, and
only the first arrival of a delivered key creates a post.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import schemas, workspace
from feedweave.operators import resets
from feedweave.plans import waves
from feedweave.plans.context import Deployment
from feedweave.plans.delivery import DeliveryFlow
from feedweave.plans.stories import StoryFlow
from feedweave.sources.errors import append_errors, union_errors
from feedweave.sources.state import StateStore
from feedweave.sources.transport import Transport


@dataclass
class PassResult:
    requests: DataFrame
    errors: DataFrame
    feed_state: DataFrame
    content_state: DataFrame


def plan_requests(f: DeliveryFlow) -> DataFrame:
    """The first wave of requests: post creations and category additions (REQUESTS layout)."""
    creates = f.create_requests().select(
        "delivered_key", F.lit("create_post").alias("step"), F.lit("POST").alias("method"), "endpoint", "body"
    )
    adds = f.category_adds().select(
        "delivered_key", F.lit("add_category").alias("step"), F.lit("POST").alias("method"), "endpoint",
        F.lit(None).cast("string").alias("body"),
    )
    return creates.unionByName(adds).select(*schemas.REQUESTS.fieldNames())


def _planned(f: DeliveryFlow, requests: DataFrame, batch_id: int) -> dict[str, DataFrame]:
    """The posts and categories planned so far, with those of this pass."""
    batch = F.lit(batch_id).cast("bigint").alias("batch_id")
    keys = f.status.select("delivered_key")
    created = f.status.filter((F.col("action") == "create") & F.col("cat_id").isNotNull())
    return {
        "planned_posts": f.d.state_rows("planned_posts", keys).unionByName(
            requests.filter(F.col("step") == "create_post").select("delivered_key", batch)),
        "planned_categories": f.d.state_rows("planned_categories", keys).unionByName(
            created.select("delivered_key", "cat_id", batch)).unionByName(
            f.category_adds().select("delivered_key", "cat_id", batch)),
    }


def syndicate(
    spark: SparkSession,
    data_dir: str,
    polls: DataFrame | None = None,
    store: StateStore | None = None,
    batch_id: int = 0,
    transport: Transport | None = None,
) -> PassResult:
    """Run one pass over `polls` (default: every stored poll) against `store`'s current state.

    Requests are written before anything could send them; the feed, content
    and planning state of the keys this pass saw is committed as version
    `batch_id`, with this pass's failures reset last so the next pass
    retries them. Errors of the configuration reset nothing.

    With a `transport` the pass also delivers, in waves, and records what the
    sites answered in the ledgers: a delivered post is never created again, and
    a refused one is planned again by the next pass. Without one, the requests
    are left to a separate sender and count as planned from then on.
    """
    store = store or StateStore(spark, workspace.run_folder(spark, "state"), seed_dir=data_dir)
    d = Deployment(spark, data_dir, polls=polls, state=store, feed_gate=True)
    s = StoryFlow(d)
    f = DeliveryFlow(s, sendable=True)

    sent = waves.deliver_posts(f, transport) if transport is not None else None
    requests = workspace.materialize(sent.requests if sent else plan_requests(f), spark, f"requests-{batch_id}")
    failures = union_errors(d.split.errors, s.loaded[1], s.story_errors(), s.guid_errors())
    failures = workspace.materialize(
        union_errors(failures, sent.refused) if sent else failures, spark, f"failures-{batch_id}")
    # A retry can't mend a wrong setting, so these errors are logged and reset nothing.
    settings = union_errors(d.publisher_errors, f.errors(), sent.failed if sent else None)
    errors = workspace.materialize(union_errors(failures, settings), spark, f"errors-{batch_id}")

    content = s.provenance(base=s.pointer_updates())
    feed_state = d.next_feed_state()
    # A refused story that a pointer led to is fetched again only if the pointer passes again.
    held = failures.filter((F.col("stage") == "deliver") & F.col("pointer_key").isNotNull()).withColumn("stage", F.lit("pointer"))
    wanted = resets.existing_resets(resets.wanted_resets(failures.unionByName(held)), feed_state, content, f.post_ledger)
    feed_state = resets.apply_resets(feed_state, wanted, "feed", "feed_key", ["md5"])
    content = resets.apply_resets(content, wanted, "content", "content_key", ["md5", "update_token"])

    tables = {"feed_state": feed_state, "content_state": content}
    if sent is None:
        tables |= _planned(f, requests, batch_id)
    for name, df in tables.items():
        # Only the buckets this run read are rewritten; the rest stay where they are.
        store.stage(name, df, batch_id, sorted(d.touched.get(name, set())))
    store.stage("requests", requests, batch_id)
    feed_written, content_written = store.staged("feed_state"), store.staged("content_state")
    ledgers = waves.stage_ledgers(sent, store, batch_id) if sent else []
    store.commit(batch_id, [*tables, *ledgers, "requests"])
    append_errors(errors, spark)
    return PassResult(requests=requests, errors=errors, feed_state=feed_written, content_state=content_written)


def syndicate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole pass over every stored poll: the planned requests."""
    return syndicate(spark, data_dir).requests
