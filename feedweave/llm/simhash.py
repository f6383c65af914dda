"""Near-duplicate documents by SimHash and a byte-position inverted index.

1. A fingerprint has one bit per bit of a shingle's hash: set if it is set in
   more than half of the text's shingles. Equal fingerprints are one node.
2. Fingerprints that differ in few bits differ in few of their eight bytes. Each
   is entered in the index under sets of positional bytes, chosen so that close
   fingerprints are always in one list.
3. Within a list, the positional bytes that two fingerprints share are counted.
   Pairs with the guaranteed number of them are verified bit by bit.
4. A list that is too long is split by larger sets of positional bytes. Its parts
   are bounded by the number of fingerprints that agree in all of those bytes.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.llm import small
from feedweave.llm.components import components

SEED = 42
#: Fingerprints of a list that are compared without splitting it, and index entries of one task.
LIST, ENTRIES = 2000, 100_000
_SLICE = 1 << 16


def shingle_hashes(text: str | None, size: int) -> list[int]:
    """XXH64 of each shingle of `size` words, repeats included; of all words if there are fewer.

    Words are runs of other characters than ASCII white space, A-Z in lower
    case; one space joins them. Null texts and texts without words have none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    return [xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip([0, *ends], ends[size - 1 :])]


def fingerprints(texts: list[str | None], size: int = 3) -> np.ndarray:
    """The SimHash of each text as unsigned 64-bit integers; 0 for texts without words."""
    ones, totals = np.zeros((len(texts), 64), np.int64), np.zeros((len(texts), 1), np.int64)
    hashes: list[int] = []
    owners: list[int] = []
    for i, text in enumerate(texts):
        found = shingle_hashes(text, size)
        hashes += found
        owners += [i] * len(found)
        totals[i] = len(found)
        if len(hashes) >= _SLICE or i == len(texts) - 1:
            values, owner = np.array(hashes, "<u8"), np.array(owners, np.intp)
            for first in range(0, len(values), _SLICE):
                part = owner[first : first + _SLICE]
                bits = np.unpackbits(values[first : first + _SLICE].view(np.uint8).reshape(-1, 8),
                                     axis=1, bitorder="little")
                starts = np.flatnonzero(np.diff(part, prepend=-1))
                ones[part[starts]] += np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
            hashes, owners = [], []
    return np.packbits(2 * ones > totals, axis=1, bitorder="little").view("<u8").ravel()


def _fingerprint_rows(size: int):
    def rows(batches):
        for batch in batches:
            found = fingerprints(batch.column("text").to_pylist(), size).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])
    return rows


def _entries(byte_sets: list[tuple[int, ...]]) -> Column:
    """One index key per set of byte positions: the set and the fingerprint's bytes there."""
    masks = [sum(0xFF << 8 * position for position in chosen) for chosen in byte_sets]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    return F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(signed)]))


def close_pairs(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j), i < j, of the fingerprints of one list that differ in `bits` bits or fewer."""
    left, right = [], []
    rows = max(1, (1 << 22) // len(values))
    for first in range(0, len(values), rows):
        differ = values[first : first + rows, None] ^ values[None, first:]
        shared = (differ.view(np.uint8).reshape(*differ.shape, 8) == 0).sum(axis=2, dtype=np.uint8)
        i, j = np.nonzero(shared >= 8 - bits)
        near = (i < j) & (np.bitwise_count(differ[i, j]) <= bits)
        left.append(i[near] + first)
        right.append(j[near] + first)
    return np.concatenate(left), np.concatenate(right)


def _forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of `n` nodes the smallest one that the pairs connect it with."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[left], label[right])
        lower = label.copy()
        np.minimum.at(lower, left, least)
        np.minimum.at(lower, right, least)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _list_links(bits: int):
    def links(group: pa.Table) -> pa.Table:
        group = group.sort_by("entry")
        keys = group.column("entry").to_numpy()
        values = group.column("fingerprint").to_numpy().view(np.uint64)
        edges = np.flatnonzero(np.diff(keys)) + 1
        a, b = [values[:0]], [values[:0]]
        for first, last in zip([0, *edges], [*edges, len(keys)]):
            if last - first > 1:
                some = np.sort(values[first:last])
                tied = _forest(len(some), *close_pairs(some, bits))
                moved = tied != np.arange(len(some))
                a.append(some[moved])
                b.append(some[tied[moved]])
        return pa.table({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})
    return links


def links(nodes: DataFrame, bits: int = 2) -> DataFrame:
    """(a, b): links that connect all distinct `fingerprint` values that differ in `bits` bits or fewer.

    The eight positions are dealt into bits + 2 groups. Close fingerprints agree
    in two whole groups at least, so every two groups make one index key.
    """
    if not 0 <= bits <= 6:
        raise ValueError("a byte-position index finds fingerprints that differ in 0 to 6 bits")
    spark = nodes.sparkSession
    groups = [tuple(int(p) for p in g) for g in np.array_split(np.arange(8), bits + 2)]
    postings = nodes.select(_entries([a + b for a, b in itertools.combinations(groups, 2)]).alias("entry"), "fingerprint")
    lists = small.sized(postings.groupBy("entry").agg(F.count("*").alias("size")).where("size > 1"), "byte-lists")
    listed = workspace.materialize(postings.join(lists, "entry"), spark, "byte-entries")
    long = listed.where(F.col("size") > LIST).select("fingerprint").distinct()
    split = long.select(_entries(list(itertools.combinations(range(8), 8 - bits))).alias("entry"), "fingerprint")
    tasks = listed.count() // ENTRIES + 1
    return listed.where(F.col("size") <= LIST).select("entry", "fingerprint").union(split).groupBy(
        F.pmod(F.xxhash64("entry"), F.lit(tasks)).alias("task")
    ).applyInArrow(_list_links(bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, size: int = 3, bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of `docs` (doc_id, text).

    Documents whose fingerprints differ in `bits` bits or fewer are linked;
    connected ones form a component, named by its smallest id. Null texts and
    texts without words have fingerprint zero and are linked like any other.
    A row without an id joins a component but never names one. Repeated rows are
    returned as often as they occur, other columns are ignored, and an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    workspace.ship_library(spark)
    prints = workspace.materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _fingerprint_rows(size), "doc_id long, fingerprint long"), spark, "fingerprints")
    classes = workspace.materialize(prints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("docs")), spark, "fingerprint-classes")
    tied = components(links(classes, bits)).withColumnRenamed("node", "fingerprint")
    firsts = tied.join(classes, "fingerprint").groupBy("component").agg(F.min("first").alias("component_id"))
    linked = tied.join(firsts, "component").select("fingerprint", "component_id")
    # Fingerprints of one document that is linked with no other need no entry.
    named = classes.where("docs > 1").join(linked, "fingerprint", "left_anti").select(
        "fingerprint", F.col("first").alias("component_id")).union(linked)
    return prints.join(small.sized(named, "fingerprint-components"), "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document over three-word shingles, and the group of near-duplicates it belongs to."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
