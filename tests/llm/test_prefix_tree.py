"""The prefix tree of made-up conversations against one built in memory."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from feedweave.llm import prefix_tree


def _tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        ends[turns].append(c)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, of in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(of) - 1) * words
            leaves[node[:depth]] += not children[node]
    return {(of[0], len(node), members[node[:-1]][0] if node else None, len(of), len(children[node]), leaves[node],
             saved[node], hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
            for node, of in list(members.items())}


@pytest.mark.parametrize("block, counters", [(1000, 1 << 25), (3, 1 << 25), (1000, 8)])
def test_tree_matches_one_in_memory(spark, monkeypatch, block, counters):
    """Also with conversations and lists of ids over several blocks, and a sketch too small to prove anything."""
    monkeypatch.setattr(prefix_tree, "BLOCK", block)
    monkeypatch.setattr(prefix_tree, "COUNTERS", counters)
    rng = random.Random(1)
    # Made-up turns of few different texts, so that many openings are shared.
    talks = {c: [(rng.choice(["user", ""]), rng.choice(["", "so  it\tgoes", "yes"])) for _ in range(rng.randrange(6))]
             for c in range(-20, 60)} | {100: [("user", "why")] * 9, 101: [("user", "why")] * 8, 9007199254740993: []}
    turns = [(c, i + 1, *turn) for c, talk in talks.items() for i, turn in enumerate(talk)]
    got = prefix_tree.prefix_tree(
        spark.createDataFrame(turns, "conv_id long, place long, role string, text string").repartition(3),
        spark.createDataFrame([(c,) for c in talks], "conv_id long")).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _tree(talks)


def test_turns_are_numbered_null_first(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "BLOCK", 2)
    rows = [(1, 5, None, "e"), (1, None, "user", None), (1, 0, "b", "x"), (1, 0, "a", "y"), (1, -3, "a", "z"),
            (None, 1, "a", "lost"), (2, 7, "a", "t"), (2, 7, "a", "t")]
    got = prefix_tree.numbered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, "user", ""), (1, 2, "a", "z"), (1, 3, "a", "y"), (1, 4, "b", "x"), (1, 5, "", "e"),
        (2, 1, "a", "t"), (2, 2, "a", "t")]


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, place long, role string, text string")
    assert prefix_tree.prefix_tree(turns, turns).count() == 0
