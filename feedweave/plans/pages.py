"""Column jobs over fetched linked pages (NITF documents)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.functions import text
from feedweave.functions import xml as X
from feedweave.functions.text import is_success
from feedweave.operators import formats
from feedweave.plans.context import Deployment


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct good pages, each read once (identity and post parts), written as a table."""
    pages = Deployment(spark, data_dir).table("linked_pages")
    pages = pages.filter(is_success(F.col("status")) & F.col("body").isNotNull()).dropDuplicates(["url", "fetch_ts"])
    parsed = pages.select("url", "fetch_ts", X.read_doc(F.col("body")).alias("doc"),
                          X.read_post(F.col("body")).alias("p"))
    parsed = workspace.materialize(parsed, spark, "pages")
    return parsed.filter(F.col("doc.error").isNull())


def nitf_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO date-time (+00:00) of each page's NITF issue date."""
    p = _pages(spark, data_dir).filter(F.col("p.norm").isNotNull())
    return p.select("url", "fetch_ts", F.col("p.norm").alias("norm"), text.nitf_date(F.col("p.norm")).alias("date"))


def headline_guid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guid of each bare NITF page: raw issue date followed by the stripped headline."""
    p = _pages(spark, data_dir).filter(F.col("doc.root") == "nitf")
    return p.select("url", "fetch_ts", text.headline_guid(F.col("doc.nitf_norm"), F.col("doc.nitf_hl1")).alias("guid"))


def article_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post content and excerpt built from each page's NITF main blocks."""
    p = _pages(spark, data_dir).filter(F.col("doc.root").isin("nitf", formats.ATOM_ENTRY) & F.col("p.paragraphs").isNotNull())
    content, excerpt = formats.article_body(F.col("p"), normalize=True)
    return p.select("url", "fetch_ts", content.alias("content"), excerpt.alias("excerpt"))
