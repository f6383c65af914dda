"""SimHash groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from feedweave.llm import simhash


def _fingerprint(text: str | None, size: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(values: dict[int, int], bits: int) -> dict[int, int]:
    least = {i: i for i in values}
    while True:
        lower = {i: min(least[j] for j in values if (values[i] ^ values[j]).bit_count() <= bits) for i in values}
        if lower == least:
            return least
        least = lower


def test_groups_match_all_pairs(spark, odd_docs):
    rows = odd_docs.where("doc_id is not null").distinct().collect()
    base = [f"w{i}" for i in range(200)]
    texts = {r.doc_id: r.text for r in rows} | {100 + i: " ".join([*base, f"end{i}"]) for i in range(30)}
    want = {i: _fingerprint(t) for i, t in texts.items()}
    got = simhash.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{v:016x}" for i, v in want.items()}
    assert {r.doc_id: r.component_id for r in got} == _components(want, 2)
    assert len({r.component_id for r in got if r.doc_id >= 100}) < 30


@pytest.mark.parametrize("longest", [2000, 3])
@pytest.mark.parametrize("bits", [0, 2, 3])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, bits, longest):
    monkeypatch.setattr(simhash, "LIST", longest)
    rng = random.Random(bits)
    values = {-(1 << 63), 0, -1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            values.add(value - (1 << 64) if value >> 63 else value)
            value ^= sum(1 << rng.randrange(64) for _ in range(rng.randrange(5)))
            value %= 1 << 64
    nodes = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    unsigned = {i: v % (1 << 64) for i, v in enumerate(sorted(values))}
    places = {v: i for i, v in enumerate(sorted(values))}
    found, least = simhash.links(nodes, bits).collect(), {i: i for i in unsigned}
    for _ in least:
        for a, b in found:
            least[places[a]] = least[places[b]] = min(least[places[a]], least[places[b]])
    assert least == _components(unsigned, bits)


def test_odd_rows(spark, odd_docs):
    got = simhash.near_duplicates(odd_docs.withColumn("fingerprint", F.lit("mine"))).collect()
    assert len(got) == odd_docs.count()
    by_id = {r.doc_id: r for r in got}
    assert {by_id[i].component_id for i in (0, 1, 2)} == {0} and by_id[1].fingerprint == "0" * 16
    assert by_id[None].component_id == 3
    big = spark.createDataFrame([(9007199254740993, "a b c d"), (None, "x"), (9007199254740992, "other words here")],
                                "doc_id long, text string")
    assert {r.component_id for r in simhash.near_duplicates(big).collect()} == {9007199254740993, 9007199254740992, None}
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_long_texts_are_summed_in_slices():
    text = " ".join(f"w{i % 977}" for i in range(70_000))
    assert simhash.fingerprints(["a b c d", text, None]).tolist() == [_fingerprint("a b c d"), _fingerprint(text), 0]
    assert np.array_equal(simhash.fingerprints([]), np.empty(0, np.uint64))
