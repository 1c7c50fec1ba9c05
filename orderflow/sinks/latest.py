"""Keyed current-state tables: the latest version of each key wins, whole row.

A merge reads only the buckets its batch touches and keeps the greatest version per key
with a grouped ``max_by`` (combined on the map side, so a hot key never moves whole).
Re-applying a batch changes nothing, and a merge that fails leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.sinks.buckets import BucketTable


def latest_per_key(df: DataFrame, key: str, version_cols: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``version_cols`` tuple."""
    value_cols = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("_row"))
    return best.select(key, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


def merge_latest_into(spark: SparkSession, updates: DataFrame, path: str, key: str,
                      version_cols: list[str]) -> None:
    """Upsert ``updates`` into the table at ``path``; the greatest version per key wins."""
    batch = latest_per_key(updates, key, version_cols)
    BucketTable(spark, path).update(
        updates.select(key), key, lambda old: latest_per_key(old.unionByName(batch), key, version_cols), batch.schema)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The current table."""
    rows = BucketTable(spark, path).read()
    if rows is None:
        raise FileNotFoundError(f"no table at {path}")
    return rows
