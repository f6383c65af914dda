"""Per-batch stream outputs that survive replays without deleting anything.

A micro-batch may run again after a failure. Each attempt writes its frames
into new folders, then commits them with one row in a commit table under
the output root; a batch that already committed is skipped, and readers
take only committed folders. Nothing is ever overwritten or removed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


class BatchOutput:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _commits_path(self) -> str:
        return os.path.join(self.root, "_commits")

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMITS).parquet(self._commits_path())
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], COMMITS)
            raise

    def done(self, batch_id: int) -> bool:
        return self.commits().filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def write(self, batch_id: int, frames: dict[str, DataFrame]) -> None:
        """Write this batch's frames once and commit them together."""
        if self.done(batch_id):
            return
        attempt = uuid.uuid4().hex[:12]
        rows = []
        for name, df in frames.items():
            path = os.path.join(self.root, name, f"batch={batch_id:09d}", f"attempt={attempt}")
            df.write.mode("errorifexists").parquet(path)
            rows.append((batch_id, name, path))
        self.spark.createDataFrame(rows, "batch_id bigint, name string, path string").withColumn(
            "committed_at", F.current_timestamp()
        ).coalesce(1).write.mode("append").parquet(self._commits_path())

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Everything committed under `name`, across batches."""
        paths = [r.path for r in self.commits().filter(F.col("name") == name).select("path").collect()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
