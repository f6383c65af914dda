"""Benchmark passages in documents by latent semantic retrieval.

Passages are TF-IDF vectors over hashed words. A randomised SVD, summed over
all tasks, gives the main directions of the corpus, and mixtures of the benchmark
items are added so that these stay apart. In that small space every window of
every document is compared with every item by cosine. Candidates are then
judged on the words themselves: by the number of shared words, which rules most
of them out, by the longest common subsequence, and for reworded passages also
by the item's closing words, which hold its answer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.llm.words import NOT_ALNUM, word_hashes

TERMS = 1 << 13
#: Directions from the corpus.
CORPUS_AXES = 16
#: Mixtures of benchmark items: one for every four, within these bounds. More of them leave fewer chance candidates.
ITEM_AXES = 64, 512
#: Words of a step; a window has two steps.
STEP = 16
#: Longer benchmark texts are searched in parts of so many words; the last one reaches back from the end.
PART = 64
ANSWER = 5
LEAKS = "doc_id long, item_id long, first_word long, shared double, answer boolean"
_SLICE = 500_000
#: Cosines, or words of candidates, that are held at a time.
_CELLS = 4_000_000


def _words(texts) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes([t and t.lower() for t in texts], NOT_ALNUM)


def _word_rows(batches):
    for batch in batches:
        for first in range(0, len(batch), 500):
            part = batch[first : first + 500]
            words, starts = _words(part["text"])
            short = (words >> np.uint64(48)).astype(np.uint16)
            yield pd.DataFrame({"doc_id": part["doc_id"].array,
                                "words": [short[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]})


def _joined(batches):
    """(doc ids, words of several documents in a row, first word of each): about half a million words at a time."""
    for batch in batches:
        words = [np.frombuffer(w, np.uint16) for w in batch["words"]]
        ends, first = np.cumsum([len(w) for w in words]), 0
        while first < len(words):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + _SLICE, "right")))
            starts = np.concatenate([[0], np.cumsum([len(w) for w in words[first:last]])])
            if starts[-1]:
                yield batch["doc_id"].iloc[first:last], np.concatenate(words[first:last]), starts
            first = last


def _steps(terms: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(terms of each run of `size` words, its first word, its document); a short last run is filled up with `TERMS`."""
    counts = -(-np.diff(starts) // size)
    document = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    first = starts[document] + number * size
    place = first[:, None] + np.arange(size)
    inside = place < starts[document + 1][:, None]
    return np.where(inside, terms[np.minimum(place, len(terms) - 1)] % TERMS, TERMS), first, document


def _sums(vectors: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The sum of the vectors of the terms of each run."""
    vectors = np.vstack([vectors, np.zeros_like(vectors[:1])])
    total = vectors[runs[:, 0]]
    for i in range(1, runs.shape[1]):
        total += vectors[runs[:, i]]
    return total


def _add_up(parts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of the arrays in the column `sums`, added up in tasks until few are left for the driver."""
    def add(batches):
        total = np.zeros(shape)
        for batch in batches:
            for data in batch["sums"]:
                total += np.frombuffer(data).reshape(shape)
        yield pd.DataFrame({"sums": [total.tobytes()]})

    left = parts.rdd.getNumPartitions()
    while left > 32:
        left = -(-left // 32)
        parts = parts.repartition(left).mapInPandas(add, "sums binary")
    return sum((np.frombuffer(r["sums"]).reshape(shape) for r in parts.collect()), np.zeros(shape))


def _inverse_frequency(words: DataFrame) -> np.ndarray:
    """log(passages / passages with the term), smoothed, over all passages of all documents."""
    def count(batches):
        total = np.zeros(TERMS + 1)
        for _, terms, starts in _joined(batches):
            runs = np.sort(_steps(terms, starts, 2 * STEP)[0], axis=1)
            again = np.zeros(runs.shape, bool)
            again[:, 1:] = runs[:, 1:] == runs[:, :-1]
            total += np.bincount(runs[~again], minlength=TERMS + 1)
            total[TERMS] += (runs[:, -1] != TERMS).sum()
        yield pd.DataFrame({"sums": [total.tobytes()]})

    total = _add_up(words.mapInPandas(count, "sums binary"), (TERMS + 1,))
    return np.log((total[TERMS] + 1) / (total[:TERMS] + 1)) + 1e-3


def _latent_space(words: DataFrame, items: list[np.ndarray], weight: np.ndarray, seed: int = 0) -> np.ndarray:
    """(terms x axes): an orthonormal basis of the main directions, by one pass of randomised subspace iteration."""
    random = np.random.default_rng(seed)
    start = (weight[:, None] * random.standard_normal((TERMS, CORPUS_AXES))).astype(np.float32)

    def multiply(batches):
        total = np.zeros((TERMS, CORPUS_AXES))
        for _, terms, starts in _joined(batches):
            runs = _steps(terms, starts, 2 * STEP)[0]
            passages = _sums(start, runs)
            for axis in range(CORPUS_AXES):
                weights = np.repeat(passages[:, axis], runs.shape[1])
                total[:, axis] += np.bincount(runs.ravel(), weights, TERMS + 1)[:TERMS]
        yield pd.DataFrame({"sums": [total.tobytes()]})

    corpus = weight[:, None] * _add_up(words.mapInPandas(multiply, "sums binary"), (TERMS, CORPUS_AXES))
    mixtures = np.zeros((TERMS, int(np.clip(len(items) // 4, *ITEM_AXES))))
    for item in items:
        np.add.at(mixtures, item % TERMS, random.standard_normal(mixtures.shape[1]))
    return np.linalg.qr(np.hstack([weight[:, None] * mixtures, corpus / (np.linalg.norm(corpus, axis=0) + 1e-9)]))[0]


def _near(windows: np.ndarray, targets: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """(window, part) of every pair with at least this cosine, ordered by part."""
    rows = max(1, _CELLS // targets.shape[1])
    found = [np.nonzero(windows[i : i + rows] @ targets >= cosine) for i in range(0, len(windows), rows)]
    window = np.concatenate([w + i * rows for i, (w, _) in enumerate(found)])
    part = np.concatenate([p for _, p in found])
    order = np.argsort(part, kind="stable")
    return window[order], part[order]


def shared_words(wanted: np.ndarray, words: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many of the words `wanted` each stretch words[begin:end] holds, in any order; repeated words count as often as both have them.

    A common subsequence is never longer.
    """
    distinct, times = np.unique(wanted, return_counts=True)
    code = np.full(1 << 16, len(distinct), np.int64)
    code[distinct] = np.arange(len(distinct))
    width, counts = int((ends - begins).max()), []
    rows = max(1, _CELLS // width)
    for i in range(0, len(begins), rows):
        place = begins[i : i + rows, None] + np.arange(width)
        codes = np.where(place < ends[i : i + rows, None], code[words[np.minimum(place, len(words) - 1)]], len(distinct))
        codes += np.arange(len(codes))[:, None] * (len(distinct) + 1)
        held = np.bincount(codes.ravel(), minlength=len(codes) * (len(distinct) + 1)).reshape(len(codes), -1)
        counts.append(np.minimum(held[:, :-1], times).sum(axis=1))
    return np.concatenate(counts)


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence; the rows of the usual table are the bits of one number."""
    where: dict[int, int] = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    every = (1 << len(a)) - 1
    row = every
    for word in b:
        same = row & where.get(word, 0)
        row = (row + same | row - same) & every
    return len(a) - row.bit_count()


def leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.3, shared: float = 0.8, reworded: float = 0.6) -> DataFrame:
    """(doc_id, item_id, first_word, shared, answer) for each benchmark item found in a document.

    A document of `docs` (doc_id, text) has an item of `benchmark` (item_id,
    text) if some stretch of it shares the part `shared` of the item's words in
    order, or the part `reworded` together with the item's last words. An item over
    64 words is searched in parts of 64, of which one is enough; its last words are
    looked for where its end would be. The best stretch is returned. Benchmarks are
    small tables and are held by every task. Items and documents without words or
    without an id, have no leaks.
    """
    spark = docs.sparkSession
    workspace.ship_library(spark)
    items = [r for r in benchmark.where("item_id is not null and text is not null").select("item_id", "text").collect()]
    hashes, starts = _words(r["text"] for r in items)
    short = (hashes >> np.uint64(48)).astype(np.uint16)
    parts = []
    for r, a, b in zip(items, starts[:-1].tolist(), starts[1:].tolist()):
        for i in range(a, b, PART):
            first = max(a, min(i, b - PART))
            last = min(first + PART, b)
            parts.append((r["item_id"], short[first:last], short[max(a, b - ANSWER) : b].tolist(), b - last))
    if not parts:
        return spark.createDataFrame([], LEAKS)
    words = workspace.materialize(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInPandas(
        _word_rows, "doc_id long, words binary"), spark, "words")
    weight = _inverse_frequency(words)
    basis = (weight[:, None] ** 2 * _latent_space(words, [p[1] for p in parts], weight)).astype(np.float32)
    targets = np.stack([basis[p % TERMS].sum(axis=0) for _, p, _, _ in parts])
    targets /= np.linalg.norm(targets, axis=1, keepdims=True) + 1e-9
    space = spark.sparkContext.broadcast((basis, targets.T.copy(), parts))

    def search(batches):
        basis, targets, parts = space.value
        for ids, words, starts in _joined(batches):
            runs, firsts, document = _steps(words, starts, STEP)
            windows = _sums(basis, runs)
            windows[:-1] += windows[1:] * (document[1:] == document[:-1])[:, None]
            windows /= np.linalg.norm(windows, axis=1, keepdims=True) + 1e-9
            window, near = _near(windows, targets, cosine)
            best: dict[tuple[int, int], tuple] = {}
            edges = np.flatnonzero(np.diff(near, prepend=-1, append=len(parts)))
            for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
                item, wanted, end, rest = parts[near[first]]
                size, at = len(wanted), window[first:last]
                begins = np.maximum(starts[document[at]], firsts[at] - size)
                ends = np.minimum(starts[document[at] + 1], firsts[at] + 2 * STEP + size)
                likely = shared_words(wanted, words, begins, ends) >= reworded * size
                wanted = wanted.tolist()
                for place, a, b in zip(at[likely].tolist(), begins[likely].tolist(), ends[likely].tolist()):
                    doc, stretch = int(document[place]), words[a:b].tolist()
                    part_shared = common_subsequence(wanted, stretch) / size
                    if part_shared < reworded:
                        continue
                    # The rest of the item may have grown, too.
                    stretch += words[b : min(int(starts[doc + 1]), b + 2 * rest)].tolist()
                    answer = any(stretch[i : i + len(end)] == end for i in range(len(stretch)))
                    if part_shared >= shared or answer:
                        found = (part_shared, answer, -(int(firsts[place]) - int(starts[doc])))
                        best[doc, item] = max(best.get((doc, item), found), found)
            yield pd.DataFrame(
                [(ids.iloc[doc], item, -at, part_shared, answer) for (doc, item), (part_shared, answer, at) in best.items()],
                columns=["doc_id", "item_id", "first_word", "shared", "answer"])

    return words.mapInPandas(search, LEAKS)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, and how much of each."""
    return leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
