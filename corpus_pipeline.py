"""From raw documents to a token file: the stages of a training corpus.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written
as Parquet and read again as the next one's documents. All but the last return
the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.llm import decontamination, language, mixing, near_dedup, small, token_files


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is clearly in one of the known languages.

    Texts that are null or have no letters go. If no document names its language,
    there is nothing to judge by, and all stay.
    """
    model = language.train(language.training_rows(docs))
    if not model.languages:
        return docs
    return docs.where(language.identify(spark, model, "text")["score"] >= 0.5)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, by five-word shingles: that with the smallest id.

    Documents without words or without an id stay.
    """
    groups = near_dedup.near_duplicates(docs)
    return _without(docs, groups.where("not kept").select("doc_id"), "near-copies")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; those without a text or an id stay."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, decontamination.leaks(docs, benchmark).select("doc_id"), "leaks")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in the order of the mix; the rows of the written table keep it.

    All documents and columns stay, also a column that is itself called `mix`.
    """
    own = {"mix": "_own_mix"}
    placed = mixing.mix(docs.withColumnsRenamed(own)).orderBy("mix.slot", "mix.seat").drop("mix")
    return placed.withColumnsRenamed({new: old for old, new in own.items()})


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token files in the order of their table, and return what these hold."""
    place = [F.length("_metadata.file_name"), F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return token_files.tokenized(docs, place)


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    return docs.join(small.sized(dropped.distinct(), name), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`; returns the rows of the last one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = workspace.materialize(stage(spark, docs, sf_dir), spark, f"corpus-{name.replace(' ', '-')}")
    return docs
