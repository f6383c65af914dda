"""License notices in documents, by template markup compiled into token automata.

A template is the wording of a notice. Its plain words are mandatory and must
stand in the text exactly so. `[words]` may be left out, and `<n>` stands for any
words, n at most. Texts and templates are compared as hashed words, so case,
punctuation and line breaks don't matter.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.llm.words import NOT_ALNUM, word_hashes

#: Phrases that name a license wherever their words stand in a row.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
TEMPLATES = {
    "apache-2.0": "licensed under the apache license [version] 2 0 [the license]",
    "cc-by-4.0": "licensed under [a] [creative commons attribution] [the] cc by 4 0 [international] [license]",
    "cc-by-nc": "licensed under [a] [the] cc by nc [<2>] [license]",
    "cc-by-sa": "licensed under [a] [the] cc by sa [<2>] [license]",
    "copyright": "copyright [c] <8> all rights reserved",
    "gpl-2.0": "under the [terms of the] gnu general public license [as published by the free software foundation] "
               "[either] version 2 [of the license] [or at your option any later version]",
    "gpl-3.0": "under the [terms of the] gnu general public license [as published by the free software foundation] "
               "[either] version 3 [of the license] [or at your option any later version]",
    "mit": "under the [terms of the] mit license",
}
ROWS = "doc_id string, n_words long, found array<struct<label: string, base: boolean, start: long, end: long>>"


class Automaton(NamedTuple):
    """moves: state -> (hash of a word, or None for any word, next state); a state may have many."""

    moves: list[list[tuple[int | None, int]]]
    accepting: set[int]


def _hash(word: str) -> int:
    return int(word_hashes([word], NOT_ALNUM)[0][0])


def compile_template(template: str) -> Automaton:
    """An automaton without empty moves. Optional regions may be nested and may hold `<n>`."""
    moves: list[list[tuple[int | None, int]]] = [[]]
    ends, opened = {0}, []
    for token in re.findall(r"\[|\]|<\d+>|[^\s\[\]<>]+", template):
        if token == "[":
            opened.append(set(ends))
        elif token == "]":
            ends |= opened.pop()
        else:
            many = int(token[1:-1]) if token[0] == "<" else 0
            for _ in range(many or 1):
                moves.append([])
                for state in ends:
                    moves[state].append((None if many else _hash(token), len(moves) - 1))
                ends = ends | {len(moves) - 1} if many else {len(moves) - 1}
    return Automaton(moves, ends)


def longest_match(automaton: Automaton, words: list[int]) -> int:
    """How many of the first words the automaton accepts at most; 0 if none."""
    states, best = {0}, 0
    for i, word in enumerate(words):
        states = {to for state in states for on, to in automaton.moves[state] if on is None or on == word}
        if not states:
            break
        if states & automaton.accepting:
            best = i + 1
    return best


def notices(texts: list[str | None]) -> tuple[np.ndarray, list[list[tuple[str, bool, int, int]]]]:
    """(words per text, what was found per text as (label, whether by a phrase, first word, word after the last))."""
    words, starts = word_hashes(texts, NOT_ALNUM)
    found: list[list[tuple[str, bool, int, int]]] = [[] for _ in texts]

    def places(phrase: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Where the words stand in a row within a text, and the number of that text."""
        at = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == np.uint64(phrase[0]))
        for i, word in enumerate(phrase[1:], 1):
            at = at[words[at + i] == np.uint64(word)]
        text = np.searchsorted(starts, at, "right") - 1
        inside = at + len(phrase) <= starts[text + 1]
        return at[inside], text[inside]

    for phrase, label in PHRASES.items():
        size = len(phrase.split())
        for at, text in zip(*(x.tolist() for x in places([_hash(w) for w in phrase.split()]))):
            found[text].append((label, True, at - int(starts[text]), at - int(starts[text]) + size))
    for label, template in TEMPLATES.items():
        automaton = compile_template(template)
        # Templates begin with two mandatory words or with one and an optional region.
        opening = [_hash(w) for w in re.match(r"[^\[<]+", template)[0].split()]
        longest = len(automaton.moves)
        for at, text in zip(*(x.tolist() for x in places(opening))):
            first, end = int(starts[text]), int(starts[text + 1])
            size = longest_match(automaton, words[at : min(end, at + longest)].tolist())
            if size:
                found[text].append((label, False, at - first, at - first + size))
    return np.diff(starts), found


def _rows(batches):
    for batch in batches:
        for first in range(0, len(batch), 1000):
            part = batch[first : first + 1000]
            counts, found = notices(part["text"].tolist())
            keys = ("label", "base", "start", "end")
            yield pd.DataFrame({
                "doc_id": part["doc_id"].array, "n_words": counts, "found": [[dict(zip(keys, x)) for x in f] for f in found]})


def license_notices(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, found) per row of `docs` (doc_id, text): every notice with its label and word span.

    Words are runs of letters, digits and non-ASCII characters. Null and empty texts have no words.
    """
    workspace.ship_library(docs.sparkSession)
    # As text, ids beside missing ones keep all their digits in pandas.
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(_rows, ROWS)
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document.

    n_base counts the places of the known phrases, and first_word and last_word
    are their smallest and largest start. The score is 1 where a whole template
    matches, 0.5 where only a phrase does, else 0.
    """
    found = license_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
    phrases = F.filter("found", lambda x: x["base"])
    starts = F.transform(phrases, lambda x: x["start"])

    def labels(of):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda x: x["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.when(F.exists("found", lambda x: ~x["base"]), 1.0).when(F.size("found") > 0, 0.5).otherwise(0.0).alias("score"),
    )
