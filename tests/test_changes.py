"""Change detection gives the result of handling rows one by one in arrival order."""

import datetime as dt
import random


from feedweave.operators import changes


def ts(h, m=0):
    return dt.datetime(2026, 9, 1) + dt.timedelta(hours=h, minutes=m)


def statuses(spark, values, stored=None, granularity="hour", spacing=30):
    rows = [("k", ts(0, i * spacing), i, v) for i, v in enumerate(values)]
    obs = spark.createDataFrame(rows, "key string, poll_ts timestamp, pos int, value string")
    st = None
    if stored is not None:
        st = spark.createDataFrame([("k", stored)], "key string, stored_value string")
    out = changes.previous_values(obs, "key", ["poll_ts", "pos"], "value", st, granularity=granularity)
    return [r["status"] for r in out.orderBy("poll_ts", "pos").collect()]


def brute_force(values, stored=None):
    prev, out = stored, []
    for v in values:
        out.append("new" if prev is None else ("updated" if v != prev else "unchanged"))
        prev = v
    return out


def test_a_a_b_a(spark):
    assert statuses(spark, ["A", "A", "B", "A"]) == ["new", "unchanged", "updated", "updated"]


def test_stored_empty_is_a_value(spark):
    assert statuses(spark, ["A"], stored="") == ["updated"]
    assert statuses(spark, ["A", "A"], stored="A") == ["unchanged", "unchanged"]


def test_bucket_boundaries_do_not_matter(spark):
    rng = random.Random(7)
    values = [rng.choice("ABC") for _ in range(60)]
    expected = brute_force(values, stored="B")
    for g in ("minute", "hour", "day"):
        assert statuses(spark, values, stored="B", granularity=g) == expected


def test_sequence_running_max(spark):
    rows = [("k", ts(i), i, v) for i, v in enumerate([1, 3, 2, 3, 4])]
    obs = spark.createDataFrame(rows, "key string, poll_ts timestamp, pos int, value int")
    out = changes.running_max_before(obs, "key", ["poll_ts", "pos"], "value")
    got = [(r["status"], r["stored"]) for r in out.orderBy("poll_ts").collect()]
    assert got == [("new", None), ("updated", 1), ("unchanged", 3), ("unchanged", 3), ("updated", 3)]


def test_first_per_key(spark):
    df = spark.createDataFrame([("k", 2, "b"), ("k", 1, "a"), ("j", 5, "c")], "key string, o int, v string")
    firsts = changes.first_per_key(df, "key", ["o"]).filter("is_first").orderBy("key")
    assert [r["v"] for r in firsts.collect()] == ["c", "a"]
