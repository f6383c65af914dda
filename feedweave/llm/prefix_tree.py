"""The prefix tree of a collection of conversations: which openings are shared, and what sharing saves.

A node is a distinct sequence of first turns. Most conversations soon differ from
all others, so most nodes belong to one conversation.

1. Every prefix gets a digest, summed along its conversation.
2. A count-min sketch counts the digests. It never counts too low, so an estimate
   of one proves that no other conversation has the prefix. Such nodes are
   complete as they are and stay where they are.
3. Only possibly shared prefixes are shuffled and grouped exactly.
4. Sums over subtrees follow from sums along the conversation that names each node.

Long conversations are spread over tasks in blocks of turns.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.llm import small

#: Turns of a conversation, and ids of a list to hash, that are handled at once.
BLOCK = 1000
#: Counters of a sketch row: four per prefix, up to this many. Beyond that, more prefixes count as possibly shared.
COUNTERS = 1 << 25
_SLICE = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"
NOTHING = hashlib.sha256().hexdigest()


def _running(rows: DataFrame, block: Column, order: list[Column], up: bool, **sums: Column) -> DataFrame:
    """Running sums along each conversation, in `order`, with its blocks in ascending (`up`) or descending order."""
    rows = rows.withColumn("block", block).withColumns(sums)
    along = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    blocks = Window.partitionBy("conv_id").orderBy(
        F.col("block").asc() if up else F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy("conv_id", "block").agg(*[F.sum(c).alias(c) for c in sums]).select(
        "conv_id", "block", *[F.sum(c).over(blocks).alias(f"{c}_before") for c in sums])
    earlier = small.sized(earlier.where(F.col(f"{next(iter(sums))}_before").isNotNull()), "earlier-blocks")
    rows = rows.withColumns({c: F.sum(c).over(along) for c in sums}).join(earlier, ["conv_id", "block"], "left")
    return rows.withColumns({c: F.col(c) + F.coalesce(f"{c}_before", F.lit(0)) for c in sums}).drop(
        "block", *[f"{c}_before" for c in sums])


def numbered(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns of each conversation, numbered from 1 by `turn`, null first.

    Ties are numbered by role and text. Null roles and texts become empty. Rows
    without a conversation id belong to none and are left out.
    """
    turns = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62)))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    return _running(turns, block, order, True, place=F.lit(1).cast("long")).select("conv_id", "place", "role", "text")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, place, length, words, prefix, parent): a row per prefix of each conversation, the empty one included."""
    lengths = conversations.select("conv_id").where("conv_id is not null").distinct().join(
        turns.groupBy("conv_id").agg(F.max("place").alias("length")), "conv_id", "left")
    lengths = workspace.materialize(lengths.fillna(0, "length"), turns.sparkSession, "conversation-lengths")
    hashed = F.sha2(F.concat_ws(" ", "place", F.length("role"), "role", "text"), 256)
    parts = {f"d{i}": F.conv(F.substring(hashed, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)}
    own = turns.join(lengths, "conv_id").select(
        "conv_id", "place", "length", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
        *[c.alias(f"own_{d}") for d, c in parts.items()])
    root = lengths.select("conv_id", F.lit(0).cast("long").alias("place"), "length", F.lit(0).cast("long").alias("words"),
                          *[F.lit(0).cast("long").alias(f"own_{d}") for d in parts])
    summed = _running(root.union(own), F.floor(F.col("place") / BLOCK), [F.col("place")], True,
                      **{d: F.col(f"own_{d}") for d in parts})
    return summed.select(
        "conv_id", "place", "length", "words", F.md5(F.concat_ws(" ", "place", *parts)).alias("prefix"),
        F.when(F.col("place") > 0, F.md5(F.concat_ws(
            " ", F.col("place") - 1, *[F.col(d) - F.col(f"own_{d}") for d in parts]))).alias("parent"))


def _buckets(digests: pd.Series, width: int) -> np.ndarray:
    """The counter of each digest in both rows of the sketch."""
    values = np.array([int(d[:16], 16) for d in digests], np.uint64)
    return np.stack([values & np.uint64(width - 1), (values >> np.uint64(32)) & np.uint64(width - 1)]).astype(np.intp)


def _count(width: int):
    def counts(batches):
        counters = np.zeros((2, width), np.uint8)
        for batch in batches:
            for row, buckets in zip(counters, _buckets(batch["prefix"], width)):
                bucket, times = np.unique(buckets, return_counts=True)
                row[bucket] = np.minimum(2, row[bucket] + times)
        flat = counters.reshape(-1, min(width, _SLICE))
        used = np.flatnonzero(flat.any(axis=1))
        for first in range(0, len(used), 64):
            some = used[first : first + 64]
            yield pd.DataFrame({"slice": some, "counters": [flat[i].tobytes() for i in some]})
    return counts


def _merge(group: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(len(group["counters"].iloc[0]), np.uint8)
    for counters in group["counters"]:
        total = np.minimum(2, total + np.frombuffer(counters, np.uint8))
    return pd.DataFrame({"slice": group["slice"].iloc[:1], "several": [np.packbits(total > 1).tobytes()]})


def _marked(prefixes: DataFrame) -> DataFrame:
    """`prefixes` with `shared` and `parent_shared`: false only if the sketch proves that one conversation has them."""
    spark = prefixes.sparkSession
    width = min(COUNTERS, max(256, 1 << (4 * prefixes.count()).bit_length()))
    # A bit per counter reaches the driver and the tasks: 8 MB at most.
    slices = prefixes.select("prefix").mapInPandas(_count(width), "slice long, counters binary").groupBy(
        "slice").applyInPandas(_merge, "slice long, several binary").collect()
    several = np.zeros((2 * width // min(width, _SLICE), min(width, _SLICE) // 8), np.uint8)
    for r in slices:
        several[r["slice"]] = np.frombuffer(r["several"], np.uint8)
    sketch = spark.sparkContext.broadcast(several.reshape(2, -1))

    @F.pandas_udf("boolean")
    def possibly_shared(digests: pd.Series) -> pd.Series:
        found = np.ones(len(digests), bool)
        for row, bucket in zip(sketch.value, _buckets(digests, width)):
            found &= (row[bucket >> 3] >> (7 - (bucket & 7)).astype(np.uint8) & 1).astype(bool)
        return pd.Series(found)

    return prefixes.withColumns({"shared": possibly_shared("prefix"),
                                 "parent_shared": possibly_shared(F.coalesce("parent", "prefix"))})


def _hash_lists(batches):
    """SHA-256 of the pieces of each prefix, which arrive in order; no list is held as a whole."""
    prefix, state = None, None
    for batch in batches:
        done = []
        for key, piece in zip(batch.column("prefix").to_pylist(), batch.column("piece").to_pylist()):
            if key == prefix:
                state.update(b",")
            else:
                if state:
                    done.append((prefix, state.hexdigest()))
                prefix, state = key, hashlib.sha256()
            state.update(piece.encode())
        yield pa.RecordBatch.from_pydict({"prefix": [p for p, _ in done], "ends_sha256": [h for _, h in done]}, _HASHES)
    if state:
        yield pa.RecordBatch.from_pydict({"prefix": [prefix], "ends_sha256": [state.hexdigest()]}, _HASHES)


_HASHES = pa.schema([("prefix", pa.string()), ("ends_sha256", pa.string())])


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns of the `conversations` (conv_id).

    `turns` (conv_id, place, role, text) numbers the turns of each conversation from 1
    without gaps, as `numbered` does. Conversations without turns end at the root.

    - conv_id: the smallest conversation that starts so; depth: turns; parent_conv_id:
      the parent's conv_id, null at the root;
    - n_convs: conversations that start so; n_children: children; n_leaves: nodes
      without children in the subtree, the node included;
    - saved_tokens: words that need not be stored again, summed over the subtree: those
      of each node's last text for every conversation but one;
    - ends_sha256: SHA-256 of the ids of the conversations that end here, ascending, joined by commas.

    Repeated turns are turns of their own. No conversations give no rows.
    """
    spark = turns.sparkSession
    workspace.ship_library(spark)
    prefixes = workspace.materialize(_prefixes(turns, conversations), spark, "prefixes")
    prefixes = workspace.materialize(_marked(prefixes), spark, "marked-prefixes")
    common, single = prefixes.where("shared"), prefixes.where("not shared")

    grouped = workspace.materialize(common.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("place").alias("place"),
        F.first("words").alias("words"), F.first("parent").alias("parent")), spark, "shared-prefixes")
    children = grouped.select("parent").union(single.where("parent_shared").select("parent")).where(
        "parent is not null").groupBy(F.col("parent").alias("prefix")).agg(F.count("*").alias("n_children"))
    nodes = workspace.materialize(
        grouped.join(children, "prefix", "left").fillna(0, "n_children"), spark, "shared-nodes")

    # A subtree has one leaf, and one more for each child of a node after the first.
    gains = nodes.where("n_convs > 1").select(
        "conv_id", "place", ((F.col("n_convs") - 1) * F.col("words")).alias("words_saved"),
        F.greatest(F.col("n_children") - 1, F.lit(0)).alias("forks"))
    along = _running(
        common.select("conv_id", "place", "prefix").join(gains, ["conv_id", "place"], "left"),
        F.floor(F.col("place") / BLOCK), [F.col("place").desc()], False,
        saved=F.coalesce("words_saved", F.lit(0)), more=F.coalesce("forks", F.lit(0)))
    subtrees = along.groupBy("prefix").agg(F.sum("saved").alias("saved_tokens"), (F.sum("more") + 1).alias("n_leaves"))

    pieces = common.where("place = length").groupBy("prefix", F.floor(F.col("conv_id") / BLOCK).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("piece"))
    ends = pieces.repartition("prefix").sortWithinPartitions("prefix", "part").select("prefix", "piece").mapInArrow(
        _hash_lists, "prefix string, ends_sha256 string")

    whole = nodes.join(subtrees, "prefix").join(ends, "prefix", "left").select(
        "conv_id", "place", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
    ended, one = F.col("place") == F.col("length"), F.lit(1).cast("long")
    alone = single.select(
        "conv_id", "place", F.when(F.col("parent_shared"), F.col("parent")).alias("parent"), one.alias("n_convs"),
        (~ended).cast("long").alias("n_children"), one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(ended, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NOTHING).alias("ends_sha256"))
    parents = small.sized(nodes.where("n_convs > 1 and n_children > 0").select(
        F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parents")
    return whole.union(alone).join(parents, "parent", "left").select(
        "conv_id", F.col("place").alias("depth"),
        F.when(F.col("place") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
