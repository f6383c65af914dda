"""Versioned state tables: feed fingerprints, content records, ledgers and plans.

Each run (or streaming micro-batch) writes new versions of the buckets of
state it changed, then commits them by appending one manifest file. Readers
take the newest committed version of each bucket, or the seed table if
nothing was committed yet. A crash between writing and committing leaves
an uncommitted folder that readers ignore and the re-run of the same batch
id overwrites, so re-running a batch is safe and a committed batch is never
applied twice. Only Spark reads and writes are used, so any filesystem the
cluster uses works.

A field-level upsert (written fields win, the others survive) is a full
outer join of the stored table with the last update per key.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedweave import schemas
from feedweave.sources.tables import read_table

STATE_TABLES = list(schemas.STATE_SCHEMAS)

# Key column of each state table: rows are spread over hash buckets of it.
STATE_KEYS = {
    "feed_state": "feed_key",
    "content_state": "content_key",
    "post_ledger": "delivered_key",
    "category_ledger": "delivered_key",
    "image_ledger": "delivered_key",
    "planned_posts": "delivered_key",
    "planned_categories": "delivered_key",
    "create_finals": "delivered_key",
    "requests": "delivered_key",
}

DEFAULT_BUCKETS = 64

MANIFEST = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def bucket_of(key, buckets: int) -> F.Column:
    """Hash bucket of a key column (stable across runs and engines' versions of xxhash64)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(buckets)).cast("int")


class StateStore:
    """Versioned, bucketed state tables under `root`.

    Each table's rows are spread over `buckets` hash buckets of its key. A
    batch stages new versions of only the buckets it touched, then commits
    them all with one appended manifest file of (table, version, bucket,
    path). Readers take, per bucket, the newest committed entry, or the seed
    table's rows of that bucket when no version has written it yet, and read
    only the buckets they ask for. So a batch reads and rewrites the state of
    the keys it saw, not the whole table.
    """

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root
        self.seed_dir = seed_dir
        self.buckets = buckets
        self._pending: dict[str, list[tuple[int, str | None]]] = {}
        self._latest: dict[str, dict[int, str | None]] | None = None
        self._staged: dict[str, str] = {}

    def _manifest_path(self) -> str:
        return os.path.join(self.root, "_manifest")

    def manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST).parquet(self._manifest_path())
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], MANIFEST)
            raise

    def _latest_paths(self) -> dict[str, dict[int, str | None]]:
        """Per table and bucket, the path of the newest committed version (read once, until a commit)."""
        if self._latest is None:
            rows = (
                self.manifest().filter(F.col("bucket").isNotNull())
                .groupBy("name", "bucket").agg(F.max_by("path", "version").alias("path")).collect()
            )
            latest: dict[str, dict[int, str | None]] = {}
            for r in rows:
                latest.setdefault(r["name"], {})[r["bucket"]] = r["path"]
            self._latest = latest
        return self._latest

    def committed(self, name: str, version: int) -> bool:
        found = self.manifest().filter((F.col("name") == name) & (F.col("version") == version))
        return found.limit(1).count() > 0

    def path(self, name: str, version: int) -> str:
        return os.path.join(self.root, name, f"v={version:012d}")

    def buckets_of(self, name: str, keys: DataFrame, key: str) -> list[int]:
        """The buckets holding `keys` (at most `buckets` small integers)."""
        rows = keys.select(bucket_of(key, self.buckets).alias("b")).distinct().collect()
        return sorted(r.b for r in rows if r.b is not None)

    def _seed(self, name: str, schema: T.StructType) -> DataFrame:
        if self.seed_dir is not None and name in schemas.TABLES:
            return read_table(self.spark, self.seed_dir, name)
        return self.spark.createDataFrame([], schema)

    def current(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        """Newest committed rows of `name`, for the given buckets (default: all)."""
        schema = schemas.STATE_SCHEMAS[name]
        key = STATE_KEYS[name]
        wanted = list(range(self.buckets)) if buckets is None else list(buckets)
        known = self._latest_paths().get(name, {})
        written = {b: known[b] for b in wanted if b in known}
        parts = []
        paths = [p for p in written.values() if p is not None]
        if paths:
            parts.append(self.spark.read.schema(schema).parquet(*paths))
        from_seed = [b for b in wanted if b not in written]
        if from_seed:
            parts.append(self._seed(name, schema).filter(bucket_of(key, self.buckets).isin(from_seed)))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*schema.fieldNames())

    def stage(self, name: str, df: DataFrame, version: int, buckets: list[int] | None = None) -> None:
        """Write the rows of `buckets` (default: all) as version `version`; visible after commit.

        Every attempt writes a new folder; a re-run of the batch never
        touches what an earlier attempt wrote, and only the committed
        attempt is ever read.
        """
        schema = schemas.STATE_SCHEMAS[name]
        key = STATE_KEYS[name]
        wanted = list(range(self.buckets)) if buckets is None else list(buckets)
        rows = df.select(*schema.fieldNames()).withColumn("_bucket", bucket_of(key, self.buckets))
        rows = rows.filter(F.col("_bucket").isin(wanted))
        base = os.path.join(self.path(name, version), f"attempt={uuid.uuid4().hex[:12]}")
        # One task per bucket, so each bucket is one file rather than one per input task.
        rows.repartition("_bucket").write.mode("errorifexists").partitionBy("_bucket").parquet(base)
        self._staged[name] = base
        written = T.StructType(schema.fields + [T.StructField("_bucket", T.IntegerType())])
        files = self.spark.read.schema(written).parquet(base).inputFiles()
        present = {int(m.group(1)) for m in (re.search(r"_bucket=(\d+)", f) for f in files) if m}
        self._pending[name] = [
            (b, os.path.join(base, f"_bucket={b}") if b in present else None) for b in wanted
        ]

    def commit(self, version: int, names: list[str]) -> None:
        """Make the staged buckets of all `names` visible at once (one appended manifest file)."""
        rows = []
        for n in names:
            # A marker row per table says the batch committed even if it touched no bucket.
            rows.append((n, version, None, None))
            rows += [(n, version, b, p) for b, p in self._pending.pop(n, [])]
        self.spark.createDataFrame(rows, "name string, version bigint, bucket int, path string").withColumn(
            "committed_at", F.current_timestamp()
        ).coalesce(1).write.mode("append").parquet(self._manifest_path())
        self._latest = None

    def version_rows(self, name: str, version: int) -> DataFrame:
        """Everything committed as version `version` of `name`."""
        schema = schemas.STATE_SCHEMAS[name]
        paths = [
            r.path for r in self.manifest()
            .filter((F.col("name") == name) & (F.col("version") == version) & F.col("path").isNotNull())
            .select("path").collect()
        ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def staged(self, name: str) -> DataFrame:
        """Everything the last `stage` of `name` wrote (only the buckets it touched)."""
        schema = schemas.STATE_SCHEMAS[name]
        written = T.StructType(schema.fields + [T.StructField("_bucket", T.IntegerType())])
        return self.spark.read.schema(written).parquet(self._staged[name]).select(*schema.fieldNames())


def upsert_fields(state: DataFrame, updates: DataFrame, key: str, order: list[str], fields: list[str]) -> DataFrame:
    """Field-level upsert: per key the last update (in `order`) writes `fields`; other fields survive.

    `updates` holds one row per write with `key`, the `order` columns and the
    written `fields`. Keys without updates are unchanged; new keys get nulls
    in the fields nobody wrote.
    """
    last = updates.groupBy(key).agg(
        F.max_by(F.struct(*fields), F.struct(*order)).alias("_u")
    )
    merged = state.join(last, key, "full_outer")
    has = F.col("_u").isNotNull()
    cols = []
    for c in state.columns:
        if c == key:
            cols.append(F.col(key))
        elif c in fields:
            cols.append(F.when(has, F.col(f"_u.{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return merged.select(*cols)
