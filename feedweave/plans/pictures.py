"""Pictures for the images that are still to be uploaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import workspace
from feedweave.functions.text import is_success
from feedweave.plans.delivery import dflow
from feedweave.sources.errors import append_errors, error_rows

# First and last bytes of whole pictures, in hexadecimal.
SIGNATURES = {
    "image/jpeg": ("FFD8FF", "FFD9"),
    "image/png": ("89504E470D0A1A0A", "49454E44AE426082"),
    "image/gif": ("47494638", "3B"),
}


def media_type(content: str) -> Column:
    """The type of a whole picture by its own bytes; null for anything else, and for pictures cut short."""
    first, last = F.hex(F.substring(content, 1, 8)), F.hex(F.substring(content, -8, 8))
    return F.coalesce(*[F.when(first.startswith(a) & last.endswith(b), F.lit(name)) for name, (a, b) in SIGNATURES.items()])


def pair_pictures(images: DataFrame, fetches: DataFrame) -> DataFrame:
    """`images` (source, ...) with the latest whole picture among the `fetches` (url, status, fetch_ts, content).

    Adds fetched_at, media_type, size, md5 and problem, which says why there is
    none: `not_fetched`, `refused` or `no_picture`. A later failure displaces no picture.
    """
    judged = fetches.select(
        F.col("url").alias("source"), is_success(F.col("status")).alias("answered"),
        F.when(is_success(F.col("status")), media_type("content")).alias("media_type"), "fetch_ts",
        F.octet_length("content").cast("long").alias("size"), F.md5("content").alias("md5"))
    picture = F.struct(F.col("fetch_ts").alias("fetched_at"), "media_type", "size", "md5")
    best = judged.join(images.select("source").distinct(), "source", "left_semi").groupBy("source").agg(
        F.max(F.when(F.col("media_type").isNotNull(), picture)).alias("picture"), F.max("answered").alias("answered"))
    problem = F.when(F.col("answered").isNull(), "not_fetched").when(~F.col("answered"), "refused").when(
        F.col("picture").isNull(), "no_picture")
    return images.join(best, "source", "left").select(*images.columns, "picture.*", problem.alias("problem"))


def prepare_image_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every image still to be uploaded with the picture fetched for it; images without one are error rows.

    The pictures are written once per address, with their bytes unchanged.
    """
    images = dflow(spark, data_dir).uploads().select("delivered_key", "image_key", "source")
    fetches = spark.read.parquet(f"{data_dir}/image_pages.parquet")
    paired = workspace.materialize(pair_pictures(images, fetches), spark, "image-uploads")
    append_errors(
        error_rows(paired.filter("problem is not null"), "media", F.concat_ws(" ", "problem", "source"),
                   delivered_key=F.col("delivered_key")),
        spark,
    )
    chosen = paired.filter("problem is null").select(
        F.col("source").alias("url"), F.col("fetched_at").alias("fetch_ts"), "media_type", "md5").distinct()
    pictures = fetches.withColumn("md5", F.md5("content")).join(chosen, ["url", "fetch_ts", "md5"])
    workspace.materialize(pictures.dropDuplicates(["url"]).select("url", "media_type", "content"), spark, "pictures")
    return paired
