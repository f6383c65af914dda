"""Error rows ("dead letters").

A failure is recorded as a row, never raised: the failing record leaves the
flow and every other row carries on. Runs append their rows to the shared
error log with the host and time of the run.
"""

from __future__ import annotations

import socket

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import schemas, workspace

ERROR_COLUMNS = schemas.ERRORS.fieldNames()


def error_rows(
    df: DataFrame,
    stage: str,
    message: Column,
    feed_key: Column | None = None,
    poll_ts: Column | None = None,
    content_key: Column | None = None,
    pointer_key: Column | None = None,
    delivered_key: Column | None = None,
) -> DataFrame:
    """Project failing rows of `df` onto the error schema."""

    def c(v, t="string"):
        return (v if v is not None else F.lit(None)).cast(t)

    return df.select(
        F.lit(stage).alias("stage"),
        c(feed_key).alias("feed_key"),
        c(poll_ts, "timestamp").alias("poll_ts"),
        c(content_key).alias("content_key"),
        c(pointer_key).alias("pointer_key"),
        c(delivered_key).alias("delivered_key"),
        message.cast("string").alias("message"),
    )


def no_errors(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.ERRORS)


def union_errors(*frames: DataFrame) -> DataFrame:
    frames = [f for f in frames if f is not None]
    out = frames[0].select(*ERROR_COLUMNS)
    for f in frames[1:]:
        out = out.unionByName(f.select(*ERROR_COLUMNS))
    return out


def append_errors(errors: DataFrame, spark: SparkSession, log: str = "errors") -> str:
    """Append `errors` with host and time to the shared error log; earlier rows are untouched.

    Each run adds new files under the log folder (append mode), so two runs
    on one host in the same second never overwrite each other.
    """
    path = workspace.location(spark, log)
    (
        errors.withColumn("host", F.lit(socket.gethostname()))
        .withColumn("ts", F.current_timestamp())
        .write.mode("append")
        .parquet(path)
    )
    return path
