"""Round trips of token files and web archives, and exactness of URL filters."""

import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feedweave import workspace
from feedweave.llm import token_files, url_filters, warc


def test_tokens_are_those_of_the_tokenizer(spark, odd_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    path = workspace.run_folder(spark, "tokens")
    token_files.write_tokens(odd_docs.where("doc_id is not null").distinct(), path, token_files.tokenizer_file(), ["doc_id"])
    tokens, start = token_files.read_tokens(spark, path), 0
    sums = {r.doc_id: r for r in token_files.checksums(tokens).collect()}
    for r in odd_docs.where("doc_id is not null").distinct().orderBy("doc_id").collect():
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4")
        got = sums[r.doc_id]
        assert (got.start, got.n_tokens, got.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert tokens.where("doc_id = 3").count() == 1


def test_words_at_line_starts_are_encoded_once():
    # Made-up texts with line breaks between, before and after words.
    texts = ["Els.\nThon is.\nThon, a\nb", "Thon", "Thon.\n\nEls", "\nThon \nEls\n is", "is.\r\nThon 's\n's", "é!\nÉ?!\nx1\n2", "", "a" * 99 + "\nb"]
    known = token_files.WordIds(token_files.tokenizer_file())
    tokenizer = Tokenizer.from_str(token_files.tokenizer_file())
    want = [tokenizer.encode(t, add_special_tokens=False).ids + [0] for t in texts]
    for _ in range(2):
        tokens, counts = known.encode(pa.array(texts))
        assert (tokens.tolist(), counts.tolist()) == (sum(want, []), [*map(len, want)])
    assert "is" in known and "is.\nThon," not in known and "a" * 99 not in known


def test_words_are_remembered_without_their_closing_punctuation():
    # Made-up texts whose words end in all kinds of punctuation.
    texts = ["Els&&& Els,*** Els's Els' s", "Els.$$$\nThon's%%%\nThon'", "'' Els'\ns --- é&&& x1### 's", "<a> (Els) $$$\n\nEls%%%\n"]
    known, tokenizer = token_files.WordIds(token_files.tokenizer_file()), Tokenizer.from_str(token_files.tokenizer_file())
    for text in texts:
        assert known.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [0]
    assert {"Els", "é"} <= known.keys() and not {"Els&&&", "Els,***", "é&&&"} & known.keys()


def test_words_beyond_those_remembered(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 8)
    texts = [f"{a}b\n{a}c {a}d, {b}e" for a in "abcdefgh" for b in "xyz"]
    known, tokenizer = token_files.WordIds(token_files.tokenizer_file()), Tokenizer.from_str(token_files.tokenizer_file())
    for text in texts:
        assert known.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert len(known) <= 9 and len(known.openings) <= 2


def test_token_files_are_written_in_small_batches(spark, odd_docs):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    try:
        for own, want in [(None, 8 << 20), (1 << 20, 1 << 20)]:
            spark.conf.unset(key) if own is None else spark.conf.set(key, str(own))
            token_files.write_tokens(odd_docs, workspace.run_folder(spark, "tokens"), token_files.tokenizer_file(), ["doc_id"])
            assert int(spark.conf.get(key)) == want
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 30
    rows = [(5, "http://b.example.com/x?q=1#top", long), (3, "https://a.example.com/", long), (7, None, long), (8, "http://b.example.com/x?q=1", "short"),
            (9, "no scheme\r\nWARC-Type: x", "short"), (10, "http://a.example.com/", None), (None, "http://c.example.com", long), (3, "https://a.example.com/", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = workspace.run_folder(spark, "warc")
    index = warc.write_index(warc.write_archives(pages, folder), folder)
    keys = pages.select(warc.url_key("url").alias("key")).distinct()
    got = warc.read_records(warc.look_up(keys, index, folder), folder, payload=True).collect()
    assert sorted((str(r.page_id), r.record_type, r.refers_to, r.payload_bytes) for r in got) == sorted(
        (str(i), "revisit" if h == long and i != 3 else "response", 3 if h == long and i != 3 else None, len((h or "").encode()))
        for i, _, h in rows)
    assert {bytes(r.payload).decode() for r in got if r.page_id == 3} == {long}
    one = warc.look_up(keys.where("key = 'com,example,b)/x?q=1'"), index, folder)
    assert {r.page_id for r in warc.read_records(one, folder).collect()} == {5, 8}


def test_revisits_refer_to_large_ids_exactly(spark):
    big, html = 9007199254740993, "<p>the same page</p>" * 10
    pages = spark.createDataFrame([(big, "http://a.example.com/", html), (big + 4, "http://b.example.com/", html),
                                   (None, "http://c.example.com/", "x")], "page_id long, url string, html string")
    folder = workspace.run_folder(spark, "warc")
    records = warc.read_records(warc.write_archives(pages.coalesce(1), folder), folder).collect()
    assert {(r.page_id, r.refers_to) for r in records} == {(big, None), (big + 4, big), (None, None)}


def test_blocks_that_can_hold_a_key():
    directory = [["b", 0, 1], ["d", 1, 1], ["d", 2, 1], ["f", 3, 1]]
    assert [[b[1] for b in warc.blocks_of(directory, k)] for k in "abcdeg"] == [[], [0], [0], [0, 1, 2], [2], [3]]


def test_cascade_is_exact_over_its_universe():
    keys = np.random.default_rng(0).integers(0, 2**63, (30000, 2)).astype(np.uint64)
    levels = url_filters.cascade(keys[:3000], keys[3000:])
    assert len(levels) > 1 and url_filters.contains(levels, keys).tolist() == [True] * 3000 + [False] * 27000


def test_rules_and_hosts(spark):
    rows = [("http://WWW.example.com/en/1?x", "www.example.com/en/"), ("https://m.example.com/en/", "example.com/en/"), ("x://fakenet/fr/", None),
            ("https://a.net/fr/x", "net/fr/"), ("https://a.com", None), ("https://a.com/", "com/"), (None, None), ("a.com/en/", None)]
    host, path = url_filters.host_and_path("url")
    got = spark.createDataFrame(rows, "url string, want string").select("want", host.alias("h"), path.alias("p"))
    got = got.select("want", url_filters.matching_rule(got.h, got.p)["rule"].alias("rule")).collect()
    assert all(r.want == r.rule for r in got)
