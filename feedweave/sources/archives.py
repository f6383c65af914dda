"""Feed archives: XML documents of any size, read by many tasks at once.

Spark cuts a file into byte ranges that know nothing of the document around
them. Each range is packed into pieces, and each piece says what it would do to
every state it could begin in. Following these small summaries through a file
tells where every piece really begins, so all pieces can then be cut at the
root's children independently. Only children that lie across pieces are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.functions import markup

PIECE_CHARS = 4 << 20
PLACE = ["feed_id", "file", "block", "piece"]

_PIECES = ("feed_id string, file string, block long, piece int, text string, "
           "passages array<struct<state:int,depth:int>>")
_BEGINS = "feed_id string, file string, block long, piece int, state int, depth int, left_open boolean"
_CHILDREN = "feed_id string, file string, block long, piece int, number int, torn boolean, source string"


def _packer(piece_chars: int):
    """Packs the `>`-ended parts of each byte range into pieces of about `piece_chars` characters."""

    def packed(place: tuple, piece: int, parts: list[str]) -> pa.RecordBatch:
        text = ">".join(parts) + ">"
        row = dict(zip(PLACE, (*place, piece))) | {
            "text": text, "passages": [{"state": s, "depth": d} for s, d in markup.passages(text)]}
        return pa.RecordBatch.from_pylist([row], schema=schema)

    struct = pa.struct([("state", pa.int32()), ("depth", pa.int32())])
    schema = pa.schema([("feed_id", pa.string()), ("file", pa.string()), ("block", pa.int64()), ("piece", pa.int32()),
                        ("text", pa.string()), ("passages", pa.list_(struct))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for place, parts in groupby(rows, key=lambda r: r[:3]):
            piece, held, size = 0, [], 0
            for *_, part in parts:
                held.append(part)
                size += len(part) + 1
                if size >= piece_chars:
                    yield packed(place, piece, held)
                    piece, held, size = piece + 1, [], 0
            if held:
                yield packed(place, piece, held)

    return pack


def _follow(pieces: pd.DataFrame) -> pd.DataFrame:
    """Where each piece of one file begins; `left_open` marks a last piece that doesn't end the document."""
    pieces = pieces.sort_values(["block", "piece"])
    begins, state, depth = [], 0, 0
    for passages in pieces.pop("passages"):
        begins.append((state, depth))
        change = passages[state]
        state, depth = change["state"], depth + change["depth"]
    pieces["state"], pieces["depth"] = zip(*begins)
    pieces["left_open"] = False
    pieces.iloc[-1, pieces.columns.get_loc("left_open")] = bool(state or depth)
    return pieces


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            found = list(markup.children(row.text, markup.STATES[row.state], row.depth))
            yield pd.DataFrame(
                [(row.feed_id, row.file, row.block, row.piece, number, torn, source) for number, source, torn in found],
                columns=[*PLACE, "number", "torn", "source"])


def read_archives(spark: SparkSession, folder: str, piece_chars: int = PIECE_CHARS) -> tuple[DataFrame, DataFrame]:
    """The items of all archives under `folder`, and the archives that end too early.

    Archives lie in folders named `feed_id=<feed>`, each file one UTF-8 XML document
    whose root's children are the items. Items: (feed_id, file, item_no, item), numbered
    from 0 in the order of the file, each with its exact source text. A task holds one
    piece or one item at a time, never a file. The summaries that one task follows
    through a file take some hundred bytes per piece.

    Elements within an item, and tags written in comments, CDATA sections or attribute
    values, are part of the item. A document type declaration has to fit the first piece.
    """
    workspace.ship_library(spark)
    parts = spark.read.schema("value string, feed_id string").option("lineSep", ">").text(folder).select(
        "feed_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    pieces = workspace.materialize(parts.mapInArrow(_packer(piece_chars), _PIECES), spark, "archive-pieces")
    begins = workspace.materialize(
        pieces.select(*PLACE, "passages").groupBy("feed_id", "file").applyInPandas(_follow, _BEGINS), spark, "archive-begins")

    placed = pieces.drop("passages").join(begins.drop("left_open"), PLACE)
    children = workspace.materialize(placed.mapInPandas(_cut, _CHILDREN), spark, "archive-children")
    earlier = Window.partitionBy("feed_id", "file").orderBy("block", "piece").rowsBetween(Window.unboundedPreceding, -1)
    counts = children.groupBy(*PLACE).agg(F.max("number").alias("n")).select(
        *PLACE, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = children.join(counts, PLACE).withColumn("item_no", F.col("before") + F.col("number") - 1)

    whole = numbered.filter("not torn").select("feed_id", "file", "item_no", F.col("source").alias("item"))
    sources = F.sort_array(F.collect_list(F.struct("block", "piece", "source")))
    mended = numbered.filter("torn").groupBy("feed_id", "file", "item_no").agg(
        F.array_join(sources["source"], "").alias("item"))
    return whole.unionByName(mended), begins.filter("left_open").select("feed_id", "file")
