"""Reading the stored tables of a deployment with their explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedweave import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir` with its declared schema.

    Parquet column pruning and filter pushdown apply to whatever the caller
    selects afterwards, so callers should not pre-select.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))
