"""Keyed change detection in arrival order.

A batch must give the result of handling its rows one at a time in arrival
order against stored state: a value is `new` when its key has neither a
stored value nor an earlier arrival, `updated` when it differs from the
previous value (the last earlier arrival, else the stored one), else
`unchanged`. So A, A, B, A gives new, unchanged, updated, updated, and
`dropDuplicates` would be wrong (it loses the last A).

Skew: "previous value of the same key" is a window partitioned by key, and a
single hot key would land in one task. The operators below therefore split
each key into time buckets: the window runs per (key, bucket), a small
per-bucket aggregate (partially aggregated map-side) carries the last value
of each bucket, and a window over that small table hands it to the next
bucket. No task ever holds more than one bucket of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEW, UPDATED, UNCHANGED = "new", "updated", "unchanged"


def _bucket(order: list[str], granularity: str) -> Column:
    return F.date_trunc(granularity, F.col(order[0]))


def previous_values(
    obs: DataFrame,
    key: str,
    order: list[str],
    value: str,
    stored: DataFrame | None = None,
    stored_value: str = "stored_value",
    granularity: str = "hour",
) -> DataFrame:
    """Add `prev_value` (previous arrival's value, else the stored one) and `status`.

    `obs` holds one row per arrival with a non-null `key`; `order[0]` is a
    timestamp and the columns of `order` together are unique per key.
    `stored` has columns (`key`, `stored_value`); a null stored value counts
    as none, a stored '' is a value.
    """
    b = "_bucket"
    o = obs.withColumn(b, _bucket(order, granularity))
    within = Window.partitionBy(key, b).orderBy(*order)
    o = o.withColumn("_prev", F.lag(F.struct(F.col(value).alias("v"))).over(within))

    per_bucket = o.groupBy(key, b).agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("_last")
    )
    if stored is not None:
        per_bucket = per_bucket.join(
            stored.select(F.col(key), F.col(stored_value).alias("_stored")), key, "left"
        )
    else:
        per_bucket = per_bucket.withColumn("_stored", F.lit(None).cast("string"))
    across = Window.partitionBy(key).orderBy(b)
    per_bucket = per_bucket.select(
        key,
        b,
        F.coalesce(
            F.lag(F.struct(F.col("_last").alias("v"))).over(across).getField("v"),
            F.col("_stored"),
        ).alias("_prior"),
        # A key whose earlier bucket exists has an earlier arrival.
        (F.lag(F.lit(1)).over(across).isNotNull() | F.col("_stored").isNotNull()).alias("_seen"),
    )
    out = o.join(per_bucket, [key, b], "left")
    prev = F.when(F.col("_prev").isNotNull(), F.col("_prev").getField("v")).otherwise(F.col("_prior"))
    seen = F.col("_prev").isNotNull() | F.col("_seen")
    return (
        out.withColumn("prev_value", prev)
        .withColumn(
            "status",
            F.when(~seen, F.lit(NEW))
            .when(~F.col(value).eqNullSafe(F.col("prev_value")), F.lit(UPDATED))
            .otherwise(F.lit(UNCHANGED)),
        )
        .drop("_prev", "_prior", "_seen", b)
    )


def running_max_before(
    obs: DataFrame,
    key: str,
    order: list[str],
    value: str,
    granularity: str = "hour",
) -> DataFrame:
    """Add `stored` = the largest earlier value of the key, and a sequence `status`.

    `new` for the key's first arrival, `updated` when the value is strictly
    greater than every earlier one, else `unchanged`, so stale versions that
    arrive after newer ones are ignored.
    """
    b = "_bucket"
    o = obs.withColumn(b, _bucket(order, granularity))
    within = Window.partitionBy(key, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    o = o.withColumn("_in_bucket", F.max(F.col(value)).over(within))
    per_bucket = o.groupBy(key, b).agg(F.max(F.col(value)).alias("_bmax"))
    across = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(key, b, F.max("_bmax").over(across).alias("_prior"))
    stored = F.greatest(F.col("_in_bucket"), F.col("_prior"))
    return (
        o.join(per_bucket, [key, b], "left")
        .withColumn("stored", stored)
        .withColumn(
            "status",
            F.when(F.col("stored").isNull(), F.lit(NEW))
            .when(F.col(value) > F.col("stored"), F.lit(UPDATED))
            .otherwise(F.lit(UNCHANGED)),
        )
        .drop("_in_bucket", "_prior", b)
    )


def first_per_key(df: DataFrame, key: str, order: list[str], flag: str = "is_first") -> DataFrame:
    """Flag the first row of each key in `order` (an aggregate, not a window: partial
    aggregation map-side keeps a hot key cheap)."""
    firsts = df.groupBy(key).agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_first"))
    return (
        df.join(firsts, key, "left")
        .withColumn(flag, F.struct(*[F.col(c) for c in order]) == F.col("_first"))
        .drop("_first")
    )
