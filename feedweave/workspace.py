"""Where jobs write their tables, state versions and checkpoints.

Everything a job writes lives under one root on shared storage: the folder
the cluster names in ``spark.checkpoint.dir``. A job never picks a
machine-local folder on a cluster; only a local-mode session without that
setting (tests, a laptop) gets a fresh private folder, which is then
recorded in the session so later jobs of the same session share it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def root(spark: SparkSession) -> str:
    """The shared output root of this session."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage before running jobs"
            )
        path = tempfile.mkdtemp(prefix="feedweave-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def location(spark: SparkSession, *parts: str) -> str:
    return os.path.join(root(spark), *parts)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job `name`; runs never share or clear folders."""
    return location(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write `df` as Parquet in a fresh run folder and read it back.

    This cuts the lineage (a lost executor re-reads the file instead of
    recomputing the whole plan) and gives a table others can read. Most of what
    jobs write is XML text, which zstd stores in much less space than Spark's default.
    """
    path = run_folder(spark, name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str) -> None:
    """Make a Python package importable on every executor (like `--py-files`).

    The package is zipped on the driver once per Spark application and added
    with `addPyFile`; Spark copies it to the executors and puts it on their
    Python path. Jobs whose pandas functions live in the package call this
    before running.
    """
    sc = spark.sparkContext
    package_dir = os.path.abspath(package_dir)
    key = (sc.applicationId, package_dir)
    if key in _SHIPPED:
        return
    name = os.path.basename(package_dir)
    folder = tempfile.mkdtemp(prefix=f"{name}-code-")
    archive = os.path.join(folder, f"{name}.zip")
    parent = os.path.dirname(package_dir)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors (its XML readers and transports run there)."""
    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))


def limit_batches(spark: SparkSession) -> None:
    """Let Arrow batches hold 8 MB at most, unless the session sets its own limit: rows may be long texts."""
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
