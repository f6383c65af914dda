"""URL filtering by written rules and an exact Bloom filter cascade.

A cascade answers membership in a list exactly for every key of a known
universe. Its first level is a Bloom filter of the listed keys, the second one of
the other keys that pass the first by mistake, the third of the listed keys that
pass the second by mistake, and so on until none is left. Judging a URL then
takes no join. Keys are dealt into shards, each small enough for one task to
build, and a task holds only as many filters as fit a fixed size.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.llm.words import mix

#: host/path and verdict; a rule fits its host and all subdomains, and the longest one wins.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: A host is listed if one of these words stands in it between dots or hyphens.
LISTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")
SHARD_KEYS = 500_000
BROADCAST_BYTES = 64 << 20
BITS_PER_KEY, PROBES = 10, 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path; both empty for null and for texts without ://."""
    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """struct(rule, verdict) of the longest fitting rule, or null."""
    fits = []
    for rule, verdict in sorted(rules.items(), key=lambda r: (-len(r[0]), r[0])):
        name, start, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(start + rest),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def _places(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    """Bit numbers of each key (two 64-bit hashes) in the filter of a level."""
    a, b = mix(keys[:, 0] + np.uint64(level)), mix(keys[:, 1] + np.uint64(level)) | np.uint64(1)
    return (a[:, None] + b[:, None] * np.arange(PROBES, dtype=np.uint64)) % np.uint64(bits)


def _passes(bits: np.ndarray, keys: np.ndarray, level: int) -> np.ndarray:
    places = _places(keys, level, len(bits) * 8)
    return ((bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def cascade(listed: np.ndarray, others: np.ndarray) -> list[np.ndarray]:
    """The filters of all levels, which tell `listed` from `others` without error."""
    levels = []
    while len(listed):
        bits = np.zeros(len(listed) * BITS_PER_KEY // 8 + 8, np.uint8)
        places = _places(listed, len(levels), len(bits) * 8).ravel()
        np.bitwise_or.at(bits, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))
        wrong = others[_passes(bits, others, len(levels))]
        levels.append(bits)
        listed, others = wrong, listed
        if len(levels) > 100:
            raise ValueError("a listed key and another one have the same hashes")
    return levels


def contains(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Which keys are listed; exact for all keys that the cascade was built over."""
    answer, left = np.zeros(len(keys), bool), np.arange(len(keys))
    for level, bits in enumerate(levels):
        passed = _passes(bits, keys[left], level)
        answer[left[~passed]] = level % 2 == 1
        left = left[passed]
    answer[left] = len(levels) % 2 == 1
    return answer


def _hashes(frame: pd.DataFrame) -> np.ndarray:
    return frame[["h1", "h2"]].to_numpy(np.int64).view(np.uint64)


def _build(group: pd.DataFrame) -> pd.DataFrame:
    keys, listed = _hashes(group), group["listed"].to_numpy()
    levels = cascade(keys[listed], keys[~listed])
    return pd.DataFrame({"shard": group["shard"].iloc[0], "level": range(len(levels)), "bits": [x.tobytes() for x in levels]})


def mark_listed(rows: DataFrame, key: str, is_listed: Column, into: str = "listed") -> DataFrame:
    """`rows` with a boolean column `into`: whether the row's `key` is on the list.

    `is_listed` says so for a distinct key, and is asked once for each. The
    cascade covers every key of `rows`, so the answers are exact. Null keys are
    not listed. `into`, `h1`, `h2` and `shard` are replaced if they exist.
    """
    spark = rows.sparkSession
    workspace.ship_library(spark)

    def hashed(df: DataFrame, shards: int) -> DataFrame:
        return df.withColumns({"h1": F.xxhash64(key), "h2": F.xxhash64(F.lit(1), F.reverse(key))}).withColumn(
            "shard", F.pmod("h1", F.lit(shards)).cast("int"))

    keys = workspace.materialize(
        rows.where(F.col(key).isNotNull()).select(key).distinct().withColumn("listed", is_listed), spark, "url-keys")
    shards = keys.count() // SHARD_KEYS + 1
    filters = workspace.materialize(hashed(keys, shards).groupBy("shard").applyInPandas(
        _build, "shard int, level int, bits binary"), spark, "url-filters")

    slices, size = [[0, 0]], 0
    sizes = {r["shard"]: r["size"] for r in filters.groupBy("shard").agg(F.sum(F.length("bits")).alias("size")).collect()}
    for shard in range(shards):
        size += sizes.get(shard, 0)
        if size > BROADCAST_BYTES and slices[-1][1] > slices[-1][0]:
            slices.append([shard, shard])
            size = sizes.get(shard, 0)
        slices[-1][1] = shard + 1

    def judged(first: int, end: int) -> DataFrame:
        levels: dict[int, list[np.ndarray]] = {}
        for r in filters.where(F.col("shard").between(first, end - 1)).orderBy("shard", "level").collect():
            levels.setdefault(r["shard"], []).append(np.frombuffer(r["bits"], np.uint8))
        shared = spark.sparkContext.broadcast(levels)

        @F.pandas_udf("boolean")
        def member(h1: pd.Series, h2: pd.Series, shard: pd.Series) -> pd.Series:
            keys, of, answer = _hashes(pd.DataFrame({"h1": h1, "h2": h2})), shard.to_numpy(), np.zeros(len(h1), bool)
            for number in np.unique(of):
                answer[of == number] = contains(shared.value.get(number, []), keys[of == number])
            return pd.Series(answer)

        part = hashed(rows, shards).where(F.col("shard").between(first, end - 1))
        return part.withColumn(into, member("h1", "h2", "shard") & F.col(key).isNotNull()).drop("h1", "h2", "shard")

    return reduce(DataFrame.union, [judged(a, b) for a, b in slices])


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be used: page_id, host, path, rule and verdict.

    The longest fitting rule decides. Without one, hosts on the list are
    blocked, and others are allowed.
    """
    host, path = host_and_path("url")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", host.alias("host"), path.alias("path"))
    listed = F.col("host").rlike(rf"(^|[.-])({'|'.join(LISTED_WORDS)})([.-]|$)")
    found = mark_listed(pages, "host", listed).withColumn("found", matching_rule(F.col("host"), F.col("path")))
    verdict = F.coalesce("found.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return found.select("page_id", "host", "path", "found.rule", verdict.alias("verdict"), "listed")
