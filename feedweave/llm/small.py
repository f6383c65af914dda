"""Joins to tables that are small as a rule, with their size checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave import workspace

ROWS = 100_000


def sized(df: DataFrame, name: str) -> DataFrame:
    """`df` written and read again, marked for broadcast only if it has at most 100,000 rows.

    A larger table joins by shuffle, with the same result.
    """
    table = workspace.materialize(df, df.sparkSession, name)
    return F.broadcast(table) if table.count() <= ROWS else table
