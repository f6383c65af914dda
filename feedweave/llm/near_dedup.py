"""Near-duplicate documents by bottom-k sketches from one hash function.

1. A document's set holds the hashes of its distinct shingles; its sketch keeps
   the smallest of them, in order. Equal sets are handled as one class.
2. Similar sets differ in so few values that some neighbouring ones agree. Inverted
   lists hold the documents that share a run of neighbouring retained values.
3. Each document is first compared with the first one of its lists: the smallest
   values of both sketches' union estimate the similarity, and the full sets of
   those that may be similar decide. Only confirmed links connect documents.
4. In lists that are not connected yet, the remaining documents are compared with
   all others, in blocks. A block returns one link per document at most.
5. Connected links are the groups, and the smallest id of a group stays.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.llm import small
from feedweave.llm.components import components
from feedweave.llm.words import mix, word_hashes

#: Values that a sketch retains.
RETAINED = 96
#: Documents of a group that are compared at once.
BLOCK = 1000
SET_ROWS = "doc_id long, n_shingles long, digest binary, sketch array<long>, runs array<long>"


def least_overlap(similarity: float, retained: int = RETAINED, miss: float = 1e-12) -> int:
    """Of so many values of a union, those that similar sets share, but for a chance of `miss`."""
    chance = 0.0
    for shared in range(retained + 1):
        chance += math.comb(retained, shared) * similarity**shared * (1 - similarity) ** (retained - shared)
        if chance > miss:
            return shared
    return retained


def runs(values: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of `length` neighbours in the sketch of the sorted set `values`.

    Both ends count as values that all sets share. Of a union of U values, similar
    sets (0.8) share all but U / 5, so some three neighbours agree for certain if
    the sketches hold the whole sets. Else all runs of a pair differ with a chance below 1e-14.
    """
    if not len(values):
        return values
    ends = np.array([1 << 63, (1 << 63) + 1], np.uint64)
    row = np.concatenate([ends[:1], values[:RETAINED], ends[1:] if len(values) <= RETAINED else ends[:0]])
    count = len(row) - length + 1
    found = row[:count]
    for i in range(1, length):
        found = mix(found) + row[i : i + count]
    return np.unique(mix(found))


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of the `size`-word shingles of each text.

    Words are runs of other characters than ASCII white space, A-Z in lower
    case. A text with fewer words has one shingle of them all; without words, none.
    """
    words, starts = word_hashes(texts)
    order = np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    shingles = words + order[0]
    for i in range(1, size):
        shingles[: len(words) - i] = mix(shingles[: len(words) - i]) + words[i:] * (order[i] | np.uint64(1))
    shingles, found = mix(shingles) >> np.uint64(1), []  # positive as signed numbers, too
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= size:
            found.append(np.unique(shingles[a : b - size + 1]))
        else:
            whole = hashlib.blake2b(words[a:b].tobytes(), digest_size=8).digest()
            found.append(np.frombuffer(whole, np.uint64) >> np.uint64(1) if b > a else words[:0])
    return found


def _sketch_rows(size: int, run: int):
    def rows(batches):
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                sets = shingle_sets(part.column("text").to_pylist(), size)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([s[:RETAINED].view(np.int64) for s in sets], pa.list_(pa.int64())),
                    pa.array([runs(s, run).view(np.int64) for s in sets], pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "digest", "sketch", "runs"])
    return rows


def first_candidates(entries: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """(a, b): each document with the first ones of its lists, if their sketches allow the similarity.

    Of the smallest values of both sketches' union, the share that is in both is the estimate.
    """
    pairs = entries.where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    pairs = pairs.withColumn("union", F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, RETAINED))
    shared = F.size(F.array_intersect(F.array_intersect("union", "sketch_a"), F.col("sketch_b")))
    return pairs.where(shared * RETAINED >= F.size("union") * least_overlap(similarity)).select("a", "b")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[value] > 1
    owner, value = owner[shared], np.unique(value[shared], return_inverse=True)[1]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(value[-1]) + 1 if len(value) else 0, 4096):
        a, b = np.searchsorted(value, [first, first + 4096])
        held = np.zeros((len(sets), min(4096, int(value[b - 1]) - first + 1)), np.float32)
        held[owner[a:b], value[a:b] - first] = 1
        total += held @ held.T
    return total


def _may_be_similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which two of the sets have sketches that allow the similarity, by the values that both sketches reach."""
    sketches = [s[:RETAINED] for s in sets]
    reach = np.array([s[RETAINED - 1] if len(s) > RETAINED else 1 << 63 for s in sets], np.uint64)
    held = np.array([np.searchsorted(s, reach, side="right") for s in sketches])
    shared = _overlaps(sketches)
    return shared * RETAINED >= (held + held.T - shared) * least_overlap(similarity)


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is linked with, directly or through others.

    Sets are linked if 100 * intersection >= percent * union. Pairs whose
    sketches rule that out are left out before the full sets are compared.
    """
    sizes = np.array([len(s) for s in sets])
    close = _may_be_similar(sets, percent / 100)
    np.fill_diagonal(close, False)
    label = np.arange(len(sets))
    some = np.flatnonzero(close.any(axis=1))
    if len(some):
        shared = _overlaps([sets[i] for i in some])
        union = np.add.outer(sizes[some], sizes[some]) - shared
        linked = close[np.ix_(some, some)] & (100 * shared >= percent * union)
        np.fill_diagonal(linked, True)
        own = np.arange(len(some))
        while True:
            least = np.where(linked, own, len(some)).min(axis=1)
            if (least == own).all():
                break
            own = least
        label[some] = some[own]
    return label


def _links(size: int, percent: int):
    def links(group: pa.Table) -> pa.Table:
        group = group.sort_by([("group", "ascending"), ("part", "ascending"), ("doc_id", "ascending")])
        ids, texts = group.column("doc_id").to_numpy(), group.column("text")
        key = np.stack([group.column("group").to_numpy(), group.column("part").to_numpy()])
        edges = np.flatnonzero((np.diff(key) != 0).any(axis=0)) + 1
        a, b = [ids[:0]], [ids[:0]]
        for first, last in zip([0, *edges], [*edges, len(ids)]):
            found = similar(shingle_sets(texts[first:last].to_pylist(), size), percent)
            a.append(ids[first:last])
            b.append(ids[first:last][found])
        a, b = np.concatenate(a), np.concatenate(b)
        return pa.table({"a": a[a != b], "b": b[a != b]})
    return links


def confirmed(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b): links that connect the similar documents of each group and part of `members` (group, part, doc_id).

    Parts are of bounded size; small ones share a task.
    """
    members = small.sized(members, "compared")
    tasks = members.count() // BLOCK + 1
    return docs.join(members, "doc_id").groupBy(
        F.pmod(F.xxhash64("group", "part"), F.lit(tasks)).alias("task")
    ).applyInArrow(_links(size, percent), "a long, b long")


def _stars(pairs: DataFrame) -> DataFrame:
    """(group, part, doc_id): each document `b` with those that are to be compared with it, in parts."""
    sizes = pairs.groupBy("b").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    spread = pairs.join(small.sized(sizes, "stars"), "b").select(
        F.col("b").alias("group"), F.pmod(F.xxhash64("a"), "parts").alias("part"), F.col("a").alias("doc_id"))
    return spread.union(sizes.select("b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)), "b"))


def _rest(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """(group, part, doc_id) for the lists that `groups` (node, component) does not connect.

    Lists with the same largest component are handled together: their documents
    outside it meet all others of these lists, in blocks. Lists of two are settled.
    """
    placed = workspace.materialize(entries.where("docs > 2").join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "run", "doc_id", F.coalesce("component", "doc_id").alias("component")), entries.sparkSession, "placed-entries")
    unconnected = placed.groupBy("run", "component").count().groupBy("run").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("components")
    ).where("components > 1").select("run", "main")
    listed = workspace.materialize(placed.join(small.sized(unconnected, "unconnected"), "run").select(
        "main", "doc_id", (F.col("component") != F.col("main")).alias("apart")).distinct(), entries.sparkSession, "unconnected-entries")
    sizes = listed.groupBy("main").agg(
        F.ceil(F.count_if(~F.col("apart")) / BLOCK).alias("inside"), F.ceil(F.count_if("apart") / BLOCK).alias("outside"))

    def numbers(count: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)

    # Part (i, j) holds block i of the documents outside, and either block j inside or, after those, block j outside.
    width, own = F.col("inside") + F.col("outside"), F.xxhash64("doc_id")
    i, j = F.pmod(own, "outside"), F.pmod(own, "inside")
    others = F.filter(numbers("outside"), lambda other: other != i)
    parts = F.when(F.col("apart"), F.concat(
        F.transform(numbers("inside"), lambda block: i * width + block),
        F.transform(others, lambda other: F.least(i, other) * width + F.col("inside") + F.greatest(i, other)),
    )).otherwise(F.transform(numbers("outside"), lambda block: block * width + j))
    return listed.join(small.sized(sizes, "unconnected-sizes"), "main").select(
        F.col("main").alias("group"), F.explode(parts).alias("part"), "doc_id")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of `docs` (doc_id, text).

    Documents whose sets of `size`-word shingles have a Jaccard similarity of
    `percent` or more are linked, and connected ones form a component, named by its
    smallest id, which is kept. Documents without words are linked with nothing. A row
    without an id joins the group of an equal document. Rows that repeat an id count as one document. Other
    columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    workspace.ship_library(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    # Some run of three agrees only if less than a third of the union differs.
    sketches = workspace.materialize(docs.mapInArrow(_sketch_rows(size, 3 if percent > 66 else 1), SET_ROWS), spark, "sketches")
    classes = sketches.where("doc_id is not null and n_shingles > 0").groupBy("digest").agg(
        F.min_by(F.struct("doc_id", "sketch", "runs"), "doc_id").alias("first"), F.count("*").alias("docs"))
    classes = workspace.materialize(classes.select("digest", "docs", "first.*"), spark, "sketch-classes")

    runs_of = classes.select("doc_id", F.explode("runs").alias("run"))
    lists = runs_of.groupBy("run").agg(F.min("doc_id").alias("first"), F.count("*").alias("docs")).where("docs > 1")
    entries = workspace.materialize(runs_of.join(small.sized(lists, "inverted-lists"), "run"), spark, "list-entries")
    pairs = workspace.materialize(first_candidates(entries, classes, percent / 100), spark, "first-candidates")
    links = workspace.materialize(confirmed(docs, _stars(pairs), size, percent), spark, "first-links")
    rest = confirmed(docs, _rest(entries, components(links)), size, percent)
    groups = components(links.union(rest))

    # Classes of one document that is linked with no other need no entry.
    named = classes.join(groups, groups["node"] == classes["doc_id"], "left").where(
        "docs > 1 or component is not null").select("digest", F.coalesce("component", "doc_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketches.join(small.sized(named, "near-copies"), "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by two-word shingles, and which document of each group stays."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), size=2)
