"""Token ids of a corpus as ORC files: run-length encoded integers with row indexes and Bloom filters.

Each ORC row is a document: its id, the tokens before it in the file, and its
own token ids. ORC stores the ids as run-length encoded integers. Readers take
stripes in parallel, and a search for a document skips every stripe and row
group that the id statistics or the Bloom filter rule out.
"""

from __future__ import annotations

import array
import os
import zlib
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.llm import small

END_ID = 0
#: Words whose ids a task remembers, none with more than LONGEST characters. The first ones hold most of the frequent
#: words, so they stay until as many others have passed; then it starts anew.
REMEMBERED = 650_000
LONGEST = 64
FILE_ROWS = "doc_id long, before long, n_tokens long, tokens array<int>"

#: Texts where white space stands on both sides of a space are encoded whole: a token may hold all of it.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


class Spelling(dict):
    """Code point -> how a byte-level tokenizer spells the character's bytes."""

    def __init__(self, split):
        self.split = split

    def __missing__(self, point: int) -> str:
        self[point] = spelt = "".join(part for part, _ in self.split(chr(point)))
        return spelt


class WordIds(dict):
    """Word -> the token ids of a space and the word, as little-endian 32-bit integers.

    For byte-level BPE tokenizers without a normalizer. Their tokens never reach
    over the space before a word, from letters to punctuation or from a line break to letters, so
    a word has the same ids in every text and is encoded once. Special tokens spelled out
    in a text are plain text.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.split, self.model = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model
        self.spelling, self.marks, self.openings = Spelling(self.split), {"": b""}, {}
        self.passed = 0

    def ids(self, text: str) -> bytes:
        return b"".join([self.piece(part) for part, _ in self.split(text)])

    def piece(self, spelt: str) -> bytes:
        return array.array("I", [t.id for t in self.model.tokenize(spelt)]).tobytes()

    def marked(self, marks: str) -> bytes:
        """Token ids of the punctuation and line break that end a word."""
        ids = self.marks.get(marks)
        if ids is None:
            ids = self.ids(marks)
            if len(marks) <= LONGEST and len(self.marks) < REMEMBERED // 16:
                self.marks[marks] = ids
        return ids

    def opening(self, word: str) -> bytes:
        """Token ids of a word that starts a text or a line, with no space before it."""
        ids = self.openings.get(word)
        if ids is None:
            ids = self.piece(word.translate(self.spelling)) if word.isalpha() else self.ids(word)
            if len(word) <= LONGEST and len(self.openings) < REMEMBERED // 4:
                self.openings[word] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(punctuation)
        if letters != word and letters.isalpha():
            # Put together anew each time, so that the memory holds each word once.
            return self[letters] + self.marked(word[len(letters):])
        full = len(self) + len(self.openings) >= REMEMBERED
        self.passed += full
        if self.passed > REMEMBERED:
            self.clear()
            self.openings.clear()
            self.passed, full = 0, False
        if word.isalpha():
            # ASCII letters are spelled as themselves.
            ids = self.piece(self.spelling[ord(" ")] + (word if word.isascii() else word.translate(self.spelling)))
        else:
            lines = word.split("\n")
            letters = [line.rstrip(punctuation) for line in lines]
            if all(map(str.isalpha, letters)):
                parts = [self[letters[0]]]
                for i, line in enumerate(lines):
                    marks = line[len(letters[i]):] + "\n" * (i + 1 < len(lines))
                    parts += [self.opening(letters[i]) if i else b"", self.marked(marks)]
                return b"".join(parts)
            ids = self.ids(" " + word)
        if not full and len(word) <= LONGEST:
            self[word] = ids
        return ids

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """(token ids of all texts with `END_ID` after each, number of ids per text).

        The distinct words of the texts are looked up once, and numpy lays their ids out in order.
        """
        texts = pc.fill_null(texts, "")
        joining = np.flatnonzero(pc.match_substring_regex(texts, f"(^|[{_WHITE}]) ([{_WHITE}]|$)").to_numpy(False))
        whole = [texts[i].as_py() for i in joining.tolist()]
        if whole:
            texts = pc.if_else(pa.array(np.isin(np.arange(len(texts)), joining)), "", texts)
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        codes, starts = coded.indices.to_numpy().astype(np.int64), words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()
        known = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist
        firsts = [known[c] for c in codes[starts]]
        ids = [self[w] for w in known]
        codes[starts] = len(ids) + np.arange(len(texts))
        for i, text in zip(joining.tolist(), whole):
            firsts[i] = text
        ids += [*map(self.opening, firsts), array.array("I", [END_ID]).tobytes()]
        codes = np.insert(codes, np.append(starts[1:], len(codes)), len(ids) - 1)

        sizes = np.array([len(x) // 4 for x in ids], np.int64)
        counts = sizes[codes]
        places = np.repeat(np.cumsum(sizes)[codes] - np.cumsum(counts), counts)
        places += np.arange(len(places))
        tokens = np.frombuffer(b"".join(ids), np.int32)[places]
        return tokens, np.add.reduceat(counts, starts + np.arange(len(starts)))


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    """The words that this process has encoded so far; later tasks go on with them."""
    return WordIds(tokenizer_json)


def _slices(texts: pa.StringArray, size: int = 8 << 20):
    """The texts in runs of about `size` bytes; a longer text stands alone."""
    ends, first = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()), 0
    while first < len(texts):
        last = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + size, "right"))
        yield texts[first : max(last, first + 1)]
        first = max(last, first + 1)


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, order: list[str | Column]) -> None:
    """Write the documents (doc_id, text) as token files under `path`, in the order of `order`.

    Uses a byte-level BPE tokenizer. Whole texts are encoded, and `END_ID` ends
    each document. A null or empty text has the end id alone. Files follow each other in the
    order of their names.
    """
    spark = docs.sparkSession
    workspace.ship_library(spark)
    workspace.limit_batches(spark)
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def encode(batches):
        known, before = _word_ids(shared.value), 0
        for batch in batches:
            done = 0
            for texts in _slices(batch["text"]):
                tokens, counts = known.encode(texts)
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][done : done + len(texts)], pa.array(before + ends - counts), pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(tokens)),
                ], ["doc_id", "before", "n_tokens", "tokens"])
                done, before = done + len(texts), before + int(ends[-1])

    columns = [F.col(c) if isinstance(c, str) else c for c in order]
    keys = [f"order_{i}" for i in range(len(columns))]
    (
        docs.select(F.col("doc_id").cast("long"), "text", *[c.alias(k) for c, k in zip(columns, keys)])
        .repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")
        .mapInArrow(encode, FILE_ROWS).write
        .option("compression", "zstd").option("orc.bloom.filter.columns", "doc_id").orc(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, tokens) of the files under `path`; start counts the tokens of all documents before."""
    rows = spark.read.schema(FILE_ROWS).orc(path).select("*", F.col("_metadata.file_name").alias("file"))
    name = Window.orderBy(F.length("file"), "file")
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", (F.sum("n").over(name) - F.col("n")).alias("earlier"))
    return rows.join(small.sized(files, "token-files"), "file").select(
        "doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "tokens")


def checksums(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): the CRC-32 of the ids as little-endian 32-bit integers."""
    def check(batches):
        for batch in batches:
            lists = batch["tokens"]
            ids, ends = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file; the folder defaults to the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def tokenized(docs: DataFrame, order: list[str | Column]) -> DataFrame:
    """Write token files for `docs` in a new folder and return what `checksums` reads back from them."""
    spark = docs.sparkSession
    path = workspace.run_folder(spark, "tokens")
    write_tokens(docs, path, tokenizer_file(), order)
    return checksums(read_tokens(spark, path))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token ids, written in ascending doc_id order and read back."""
    return tokenized(spark.read.parquet(f"{data_dir}/documents.parquet"), ["doc_id"])
