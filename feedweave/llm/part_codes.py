"""Compression of vectors: one small code per part, found in a trie of the distinct parts.

Vectors become whole numbers and are cut into equal parts. Every part position
has a codebook of a few entries, fitted by rounds of assigning parts to their
nearest entry and moving each entry to the mean of its parts.

Distinct parts form a trie in lexicographic order, one dimension per level. The
squared distances to all entries are summed from the root down, so parts with a
common prefix share its sums; leaves take the nearest entry and count with the
number of vectors that hold the part. The trie is walked depth first, one
subtree of bounded size after another, and the levels of a subtree are arrays.

All sums are of whole numbers, so results do not depend on the partitioning.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.llm import small

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Parts of a subtree whose distances are held at once.
SUBTREE = 1 << 14


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) per row of `parts`, which are distinct and in lexicographic order.

    Ties go to the lower entry.
    """
    entry, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for first in range(0, len(parts), SUBTREE):
        rows = parts[first : first + SUBTREE]
        new = np.zeros(len(rows), bool)
        new[0] = True
        node = np.zeros(len(rows), np.intp)
        sums = np.zeros((1, len(book)), np.int64)
        for level in range(rows.shape[1]):
            new[1:] |= rows[1:, level] != rows[:-1, level]
            heads = np.flatnonzero(new)
            sums = sums[node[heads]] + (rows[heads, level, None] - book[:, level]) ** 2
            node = np.cumsum(new) - 1
        entry[first : first + SUBTREE] = sums.argmin(axis=1)[node]
        distance[first : first + SUBTREE] = sums.min(axis=1)[node]
    return entry, distance


def _rows(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _entry_sums(books: np.ndarray):
    """Per part position, entry and place: how many vectors chose the entry, and the sum of their components."""
    def sums(batches):
        for batch in batches:
            position = batch.column("position").to_numpy()
            parts, vectors = _rows(batch.column("part"), books.shape[2]), batch.column("vectors").to_numpy()
            for p, book in enumerate(books):
                mine = np.flatnonzero(position == p)
                mine = mine[np.lexsort(parts[mine].T[::-1])]
                entry, _ = nearest(parts[mine], book)
                count, total = np.zeros(len(book), np.int64), np.zeros(book.shape, np.int64)
                np.add.at(count, entry, vectors[mine])
                np.add.at(total, entry, vectors[mine, None] * parts[mine])
                e, place = (x.ravel() for x in np.indices(book.shape))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (np.full(len(e), p), e, place, count[e], total.ravel())],
                    ["position", "entry", "place", "vectors", "total"])
    return sums


def _coded(books: np.ndarray):
    def codes(batches):
        for batch in batches:
            parts = _rows(batch.column("numbers"), books.shape[0] * books.shape[2]).reshape(-1, books.shape[0], books.shape[2])
            chosen, error = np.empty((len(parts), books.shape[0]), np.uint8), np.zeros(len(parts), np.int64)
            for p, book in enumerate(books):
                distinct, leaf = np.unique(parts[:, p], axis=0, return_inverse=True)
                entry, distance = nearest(distinct, book)
                chosen[:, p] = entry[leaf.ravel()]
                error += distance[leaf.ravel()]
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), batch.column("label"),
                pa.array([row.tobytes().hex() for row in chosen], pa.string()), pa.array(error)],
                ["vec_id", "label", "code", "error"])
    return codes


def whole_numbers(vector: str | Column, width: int) -> Column:
    """floor(4096 * x) per component, filled up with zeros to `width` components.

    Components are kept within a range in which all squared distances fit a long
    (beyond 30,000 for vectors of 64 dimensions).
    """
    most = int((2**61 / max(1, width)) ** 0.5) // 2
    numbers = F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-float(most)), F.least(
        F.lit(float(most)), x.cast("double") * SCALE))))
    return F.concat(numbers, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector)))


def fit(vectors: DataFrame, width: int) -> np.ndarray:
    """Codebooks (part position, entry, place within the part) of `vectors` (vec_id, numbers).

    They start as the parts of the vectors with the smallest ids. Each round reads
    the distinct parts, which are counted once; only sums per entry reach the driver.
    """
    spark, size = vectors.sparkSession, width // PARTS
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "numbers").limit(ENTRIES).collect()
    books = np.array([r["numbers"] for r in first], np.int64).reshape(len(first), PARTS, size).transpose(1, 0, 2).copy()
    cut = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.slice("numbers", p * size + 1, F.lit(size)))
    parts = vectors.select(F.posexplode(cut).alias("position", "part")).groupBy("position", "part").agg(
        F.count("*").alias("vectors"))
    parts = workspace.materialize(parts.sortWithinPartitions("position", "part"), spark, "distinct-parts")
    for _ in range(ROUNDS):
        totals = parts.mapInArrow(
            _entry_sums(books), "position long, entry long, place long, vectors long, total long"
        ).where("vectors > 0").groupBy("position", "entry", "place").agg(
            F.sum("vectors").alias("vectors"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
        for r in totals:
            books[r["position"], r["entry"], r["place"]] = int(r["total"]) // r["vectors"]
    return books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) for rows of `vectors` (vec_id, embedding, label).

    - code: the entry of each part, two hexadecimal digits each; error: the squared
      distance to the entries; label_error: its sum over all rows with the same label.
    - Vectors that are null or hold null, infinite or NaN components are left out.
    - Shorter vectors are filled up with zeros to the longest one's length, and
      that to a multiple of eight. An empty vector therefore counts as zeros.
    - Rows without an id come last where codebooks start. Repeated rows count and are
      returned as often as they occur. Other columns are ignored, and an empty
      table gives an empty result. With fewer than 16 vectors, codebooks have as few entries.
    """
    spark = vectors.sparkSession
    workspace.ship_library(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    kept = vectors.select("vec_id", "embedding", "label").where(finite)
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // PARTS)) * PARTS
    kept = workspace.materialize(
        kept.select("vec_id", "label", whole_numbers("embedding", width).alias("numbers")), spark, "whole-vectors")
    books = fit(kept, width)
    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    coded = workspace.materialize(kept.mapInArrow(
        _coded(books), f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"), spark, "codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return coded.join(small.sized(by_label, "label-errors"), F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every vector in the table `embeddings`, with its error and that of its label."""
    return compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
