"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts hashed n-grams of one to three letters per language. The
log-probability matrix (buckets x languages) is broadcast, and each Arrow batch
of texts is scored with a few numpy operations over all its characters.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import workspace

BUCKETS = 1 << 16
SIZES = (1, 2, 3)
UNDETERMINED = "und"
_SLICE = 1 << 18


class Model(NamedTuple):
    """Languages, and the log-probability of each hashed n-gram in each of them."""

    languages: list[str]
    log_prob: np.ndarray
    prior: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    """Code point -> itself if it is a letter, else a space."""
    table = np.full(0x110000, 32, np.uint32)
    letters = [i for i in range(0x110000) if chr(i).isalpha()]
    table[letters] = letters
    return table


def _slices(texts: list[str]):
    """Runs of texts of about a fixed number of characters; a longer text stands alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > _SLICE:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def ngram_buckets(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Bucket of the n-gram at each character, by n-gram size, and where each text starts.

    Texts are lower-cased, and each run of other characters than letters counts
    as one space. Two zeros follow each text while n-grams are made, so that none joins letters of two texts.
    """
    joined = "\0\0".join([*(t.lower() for t in texts), ""])
    raw = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = _letters()[raw]
    keep = chars != 32
    keep[1:] |= keep[:-1]
    ends = np.cumsum([len(t.lower()) + 2 for t in texts])
    keep[ends - 1] = keep[ends - 2] = True
    chars[ends - 1] = chars[ends - 2] = 0
    starts = np.concatenate([[0], np.cumsum(keep)[ends - 1][:-1]]) - 2 * np.arange(len(texts))
    chars = chars[keep]
    inside = chars != 0  # n-grams that start after a text would reach into the next one
    found, gram = [], np.zeros(len(chars), np.uint32)
    for size in SIZES:
        gram = gram * np.uint32(0x01000193)
        gram[: len(chars) - size + 1] += chars[size - 1 :]
        found.append((gram * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.intp)[inside])
    return found, starts


def _count(batches):
    """Per language, how often each bucket occurs in the texts of this task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            texts = texts.tolist()
            for a, b in _slices(texts):
                for buckets in ngram_buckets(texts[a:b])[0]:
                    total += np.bincount(buckets, minlength=BUCKETS)
    yield pd.DataFrame({"lang": list(counts), "counts": [c.tobytes() for c in counts.values()]})


def train(docs: DataFrame, per_language: int = 3000, tasks: int = 8) -> Model:
    """Fit on the rows of (text, lang, key) that have a text and a language.

    At most about `per_language` texts of each language are used, chosen by a
    hash of `key`: this bounds the sample, whatever the size of the table.
    Without any usable row the model has no language and predicts `und`.
    """
    docs = docs.where("text is not null and lang is not null and key is not null")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    drawn = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    rows = (
        docs.where(drawn).select("lang", "text").repartition(tasks)
        .mapInPandas(_count, "lang string, counts binary").collect()
    )
    languages = sorted({r["lang"] for r in rows})
    counts = np.ones((BUCKETS, len(languages)))
    for r in rows:
        counts[:, languages.index(r["lang"])] += np.frombuffer(r["counts"], np.int64)
    prior = np.log([sizes[x] / sum(sizes.values()) for x in languages])
    return Model(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), prior)


def classify(texts: list[str | None], model: Model, evidence: int = 100) -> pd.DataFrame:
    """(lang_pred, score) per text; the score is the posterior probability.

    The log-likelihood of a longer text is scaled to `evidence` n-grams, so
    that a text of mixed languages gets a middling score whatever its length.
    Null texts and texts without letters are `und` with score 0.
    """
    lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if model.languages else []
    for a, b in _slices([texts[i] for i in known]):
        grams, starts = ngram_buckets([texts[i] for i in known[a:b]])
        like = sum(np.add.reduceat(model.log_prob[g], starts, axis=0, dtype=np.float64) for g in grams)
        lengths = np.diff(np.append(starts, len(grams[0])))[:, None]
        like = like * np.minimum(1, evidence / lengths) + model.prior
        odds = np.exp(like - like.max(axis=1, keepdims=True))
        best = odds.argmax(axis=1)
        lang[known[a:b]] = np.array(model.languages, object)[best]
        score[known[a:b]] = 1 / odds.sum(axis=1)
    return pd.DataFrame({"lang_pred": lang, "score": score})


def identify(spark: SparkSession, model: Model, text: str | Column) -> Column:
    """A column of struct(lang_pred, score) for a text column."""
    workspace.ship_library(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        return classify(texts.tolist(), shared.value)

    return language(text)


def training_rows(docs: DataFrame) -> DataFrame:
    """(text, lang, key) of the documents that may be learned from: three quarters by a checksum of the id."""
    return docs.where(~_held_out()).select("text", "lang", F.col("doc_id").alias("key"))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with the quarter that was held out of training marked.

    Returns doc_id, held_out, lang_pred and score, one row per input row. A
    document without an id is judged but never learned from.
    """
    workspace.ship_library(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify(spark, train(training_rows(docs)), "text")
    return docs.select("doc_id", _held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
