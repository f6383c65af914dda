"""Codes of vector parts against direct distances to every entry."""

import hashlib
import math
import random

import numpy as np

from feedweave.llm import part_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _direct(rows):
    rows = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    vectors = np.array([[math.floor(4096 * x) for x in np.float32(r[1]).astype(float)] for r in rows], np.int64)
    first = sorted(range(len(rows)), key=lambda i: rows[i][0])[:16]
    codes, errors, books = [], np.zeros(len(rows), np.int64), []
    for part in np.split(vectors, 8, axis=1):
        book = part[first].copy()
        for _ in range(6):
            chosen = ((part[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
            for e in set(chosen.tolist()):
                book[e] = part[chosen == e].sum(axis=0) // (chosen == e).sum()
        distance = ((part[:, None] - book) ** 2).sum(axis=2)
        codes.append(distance.argmin(axis=1))
        errors += distance.min(axis=1)
        books.append(book)
    labels = [r[2] for r in rows]
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    return {r[0]: ("".join(f"{c[i]:02x}" for c in codes), int(errors[i]),
                   sum(int(e) for e, label in zip(errors, labels) if label == r[2]), digest) for i, r in enumerate(rows)}


def test_codes_match_direct_distances(spark, monkeypatch):
    monkeypatch.setattr(part_codes, "SUBTREE", 7)  # a part's prefix may cross the border of two subtrees
    rng = random.Random(5)
    rows = [(i, [rng.randrange(-3, 4) / 64 + (i % 5) for _ in range(24)], i % 3 or None, "x") for i in range(90)]
    rows += [(200 + i, rows[7][1], None, "x") for i in range(20)]
    rows += [(-1, None, 1, "x"), (-2, [None] * 24, 1, "x"), (-3, [float("nan")] * 24, 1, "x"), (-4, [math.inf] * 24, 1, "x")]
    got = part_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in got} == _direct(rows)


def test_odd_vectors(spark):
    rows = [(1, [1.0] * 9, 1, "x"), (2, [], 1, "x"), (2, [], 1, "x"), (None, [3e38, -3e38], None, "x"),
            (9007199254740993, [0.5], 2, "x")]
    got = part_codes.compress(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str(r.vec_id) for r in got) == ["1", "2", "2", "9007199254740993", "None"]
    assert all(r.error >= 0 and len(r.code) == 16 for r in got)
    assert part_codes.compress(spark.createDataFrame([], SCHEMA)).count() == 0
