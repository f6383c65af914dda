"""Pointers and pages as two streams, in any order and across restarts (all rows made up for the tests)."""

import datetime as dt
import os

import pytest
from test_scenarios import ATOM, T0, atom, publisher

from feedweave import schemas
from feedweave.streaming import links

HOUR = dt.timedelta(hours=1)


def pointer(guid, token, link):
    return (f"<entry><id>urn:publicid:ap.org:{guid}</id><updated>{token}</updated><content>{guid}</content>"
            f'<link rel="enclosure" href="{link}"/></entry>')


POLLS = [
    [("wire", T0, T0, 200, atom([pointer("a", "1", " https://p.example/a\t"), pointer("b", "1", "https://p.example/b"),
                                 pointer("stored", "1", "https://p.example/a"), pointer("", "1", "")]))] * 2,
    [("wire", T0 + HOUR, T0 + HOUR, 200, atom([pointer("a", "1", "https://p.example/a"), pointer("b", "2", "https://p.example/b"),
                                               pointer("stored", "2", "https://p.example/a"),
                                               pointer("lost", "1", "https://p.example/lost")]))],
]
PAGES = [
    [("https://p.example/a", 200, T0, "first a"), ("https://p.example/b", 500, T0 + 5 * HOUR, "failed b"),
     ("https://p.example/lost", 200, T0, None), (None, 200, T0, "no url")],
    [("https://p.example/a", 200, T0 + HOUR, "second a"), ("https://p.example/a", 200, T0 - HOUR, "older a"),
     ("https://p.example/b", 204, T0, "b")],
]
EXPECTED = {
    ("a", T0, "1", "second a", T0 + HOUR), ("b", T0, "1", "b", T0), ("b", T0 + HOUR, "2", "b", T0),
    ("stored", T0 + HOUR, "2", "second a", T0 + HOUR),
}


@pytest.fixture(scope="module")
def wire(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("wire"))
    tables = {
        "registry": [("publishers:wire", {**publisher("AP", phase="MultiPhase", element="entry", ns=ATOM), "sourceType": "wire"})],
        "content_state": [("content:wire:stored", None, None, None, "1", None, {}), ("content:wire:a", None, None, None, None, None, {})],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("steps", [
    [(POLLS, []), ([], PAGES)],
    [([], PAGES), (POLLS, [])],
    [(POLLS[:1], PAGES[:1]), (POLLS[1:], PAGES[1:])],
], ids=["pointers first", "pages first", "side by side"])
def test_the_order_of_arrival_does_not_matter(spark, wire, tmp_path, steps):
    """Each step is a new start of the stream from the same checkpoint."""
    folders = {name: str(tmp_path / name) for name in ("feed_polls", "linked_pages")}
    for folder in folders.values():
        os.mkdir(folder)
    out = str(tmp_path / "out")
    for step in steps:
        for (name, folder), files in zip(folders.items(), step):
            for rows in files:
                spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode("append").parquet(folder)
        links.linked_story_stream(spark, wire, *folders.values(), out, str(tmp_path / "checkpoint")).awaitTermination()
    got = [(r.pointer_key.rpartition(":")[2], r.poll_ts, r.token, r.body, r.fetched_at)
           for r in links.linked_stories(spark, out).collect()]
    assert len(got) == len(EXPECTED) and set(got) == EXPECTED
