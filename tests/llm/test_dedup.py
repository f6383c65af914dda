"""Exact and near duplicates against direct comparisons of all pairs."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from feedweave.llm import exact_dedup, near_dedup
from feedweave.llm.components import components


def test_copies_are_texts_equal_up_to_white_space(odd_docs):
    rows = odd_docs.collect()
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = {}
    for r in rows:
        groups.setdefault(norm(r.text), []).append(r.doc_id)
    want = sorted((
        str(r.doc_id), str(keep := min((i for i in groups[norm(r.text)] if i is not None), default=None)),
        len(groups[norm(r.text)]), r.doc_id == keep, hashlib.sha256(norm(r.text).encode()).hexdigest()) for r in rows)
    got = exact_dedup.copies(odd_docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept, r.text_sha256) for r in got) == want


def test_an_identifier_that_two_chunks_share_is_replaced(spark):
    docs = spark.createDataFrame([(1, "aa"), (2, "bb"), (3, "aa")], "doc_id long, text string")
    weak = lambda chunk, salt: F.lit(0) if salt == 0 else F.xxhash64(chunk)
    assert exact_dedup.verified_salt(docs, weak) == 1
    assert {(r.doc_id, r.keep_id) for r in exact_dedup.copies(docs, weak).collect()} == {(1, 1), (2, 2), (3, 1)}


def test_chunks_join_to_the_text(spark):
    text = "Some words end here. " * 2000 + "z" * 9000
    parts = spark.createDataFrame([(text,)], "t string").select(exact_dedup.chunks("t")).first()[0]
    assert "".join(parts) == text and len(parts) > 10


def _groups(texts: dict[int, str], size: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    return least


def test_near_duplicates_match_all_pairs(spark):
    rng, texts = random.Random(3), {}
    for group in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([1, 3, 8, 60, 300]))]
        for copy in range(6):
            changed = list(words)
            for _ in range(copy * len(words) // 40):
                changed[rng.randrange(len(words))] = f"n{rng.random()}"
            texts[len(texts)] = " ".join(changed)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for size in (2, 5):
        got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, size=size).collect()}
        assert got == _groups(texts, size)


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    got = near_dedup.near_duplicates(odd_docs, size=2).collect()
    assert len(got) == odd_docs.count()
    by_id = {r.doc_id: r for r in got}
    assert by_id[5].component_id == 4 and by_id[6].component_id == 4 and not by_id[5].kept
    assert by_id[0].n_shingles == by_id[1].n_shingles == 0 and by_id[1].kept and by_id[3].n_shingles == 1
    assert near_dedup.near_duplicates(odd_docs.limit(0)).count() == 0


def test_blocks_of_a_large_group_are_joined(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 10)
    words = [f"w{i}" for i in range(100)]
    docs = spark.createDataFrame([(i, " ".join(words + [f"own{i}"])) for i in range(60)], "doc_id long, text string")
    assert {r.component_id for r in near_dedup.near_duplicates(docs).collect()} == {0}


def test_a_chain_of_small_changes_is_one_group(spark, monkeypatch):
    """Only neighbours in the chain are similar; the first document is like few of its lists."""
    monkeypatch.setattr(near_dedup, "BLOCK", 7)
    words = [f"w{i}" for i in range(60)]
    texts = {i: " ".join(words[:2 * i] + [f"n{j}" for j in range(2 * i, 60)]) for i in range(30)}
    texts |= {100 + i: " ".join(words[:20] + [f"n{i}x{j}" for j in range(12)]) for i in range(20)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, size=2).collect()}
    assert got == _groups(texts, 2)


def test_few_words_make_few_candidates(spark):
    """Unrelated texts of a small vocabulary share most word pairs, but hardly any run of them."""
    rng = random.Random(2)
    texts = [(i, " ".join(f"w{rng.randrange(60)}" for _ in range(100))) for i in range(1500)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    sets = near_dedup.shingle_sets([t for _, t in texts], 2)
    shared = len(sets[0]) + sum(len(s) for s in sets[1:]) - len(set().union(*map(set, sets)))
    runs = [near_dedup.runs(s, 3) for s in sets]
    assert shared > 100_000 and sum(map(len, runs)) - len(set().union(*map(set, runs))) < 1000
    assert all(r.kept for r in near_dedup.near_duplicates(docs, size=2).collect())


def test_large_ids_beside_missing_ones(spark):
    """Ids above 2**53 keep their last digits next to rows without an id."""
    big, text = 9007199254740993, "some words that are the same in both of these texts"
    docs = spark.createDataFrame([(big, text), (big + 1, f"{text} again"), (None, text)], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_dedup.near_duplicates(docs.coalesce(1), size=1).collect()} == {
        (big, big), (big + 1, big), (None, big)}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {50: 50, 60: 50}
