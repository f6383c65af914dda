"""Fetched pictures paired with images; the bytes are made up for the test."""

import datetime as dt

from feedweave.plans import pictures

JPEG, PNG = b"\xff\xd8\xff noise \xff\xd9", bytes.fromhex("89504E470D0A1A0A") + b"x" + bytes.fromhex("49454E44AE426082")


def test_the_latest_whole_picture_counts(spark):
    day = [dt.datetime(2026, 9, d) for d in range(1, 9)]
    fetches = [
        ("a", 200, day[0], PNG), ("a", 200, day[1], JPEG), ("a", 200, day[1], JPEG), ("a", 200, day[2], JPEG[:-1]),
        ("a", 404, day[3], JPEG), ("b", 503, day[0], None), ("b", 404, day[1], PNG), ("c", 200, day[0], b"<html>"),
        ("c", 200, day[1], None), ("c", 200, day[2], b""), ("other", 200, day[0], PNG), ("e", 200, day[0], b"GIF89a;"),
    ]
    images = [(f"k{i}", s) for i, s in enumerate(["a", "a", "b", "c", "d", "e", None])]
    got = pictures.pair_pictures(
        spark.createDataFrame(images, "delivered_key string, source string"),
        spark.createDataFrame(fetches, "url string, status int, fetch_ts timestamp, content binary")).collect()
    assert {r.delivered_key: (r.fetched_at, r.media_type, r.size, r.problem) for r in got} == {
        "k0": (day[1], "image/jpeg", len(JPEG), None), "k1": (day[1], "image/jpeg", len(JPEG), None),
        "k2": (None, None, None, "refused"), "k3": (None, None, None, "no_picture"),
        "k4": (None, None, None, "not_fetched"), "k5": (day[0], "image/gif", 7, None), "k6": (None, None, None, "not_fetched"),
    }
