"""Exact deduplication by content-defined chunk recipes, in DataFrame operations only.

Each text is cut into chunks at places that its own content names, so equal
passages give equal chunks wherever they stand. Every distinct chunk gets one
identifier, which is verified: the distinct chunks are gathered once, and no two
of them may share it. A text is then only the ordered list of its identifiers
(its recipe), and texts are equal when their recipes are. After that one look at
the chunks only identifiers move between tasks, however long the texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import workspace

#: A chunk ends with a sentence whose last letter is a to f, or after 8192 characters.
CHUNK = r"(?s).{256,8190}?[a-f][.!?] |.{1,8192}"


def normalized(text: str | Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def chunks(text: str | Column) -> Column:
    """The chunks of a text in order; joined, they give the text again. An empty text has none."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def identifier(chunk: Column, salt: int) -> Column:
    """96 bits that name a chunk."""
    return F.struct(F.xxhash64(F.lit(salt), chunk).alias("high"), F.hash(F.lit(salt), chunk).alias("low"))


def verified_salt(texts: DataFrame, name=identifier) -> int:
    """The first salt under which no two different chunks of the column `text` share an identifier.

    Repeated chunks are dropped before the shuffle, so a passage that many
    texts hold moves once per task. A second salt is hardly ever needed.
    """
    pieces = texts.select(F.explode(chunks("text")).alias("chunk"))
    salt = 0
    while True:
        distinct = pieces.select(name(F.col("chunk"), salt).alias("id"), "chunk").groupBy("id", "chunk").count()
        if distinct.groupBy("id").agg(F.count("*").alias("texts")).where("texts > 1").isEmpty():
            return salt
        salt += 1


def copies(docs: DataFrame, name=identifier) -> DataFrame:
    """For each row of `docs` (doc_id, text): which row of its equal texts stays.

    Returns doc_id, keep_id (the smallest doc_id of the group), group_size,
    kept and text_sha256 (of the normalized text), one row per input row. Null
    and white-space-only texts are compared as '' and ' '. A repeated doc_id
    with the same text has the same decision on each row; rows without an id
    stay only where their whole group has none.
    """
    texts = docs.select("doc_id", normalized("text").alias("text"))
    salt = verified_salt(texts, name)
    recipes = workspace.materialize(
        texts.select(
            "doc_id",
            F.transform(chunks("text"), lambda c: name(c, salt)).alias("recipe"),
            F.sha2("text", 256).alias("text_sha256"),
        ),
        docs.sparkSession,
        "chunk-recipes",
    )
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies of another one, up to white space, and which one stays."""
    return copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
