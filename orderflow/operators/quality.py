"""Required-value checks for loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enforce_required(df: DataFrame, required: list[str]) -> DataFrame:
    """Wrap each required column so that a NULL fails the running job.

    The check runs inside the same pass that writes the batch, so a bad batch
    costs no extra scan and the failed job commits no file.
    """
    cols = []
    for name in df.columns:
        if name in required:
            cols.append(F.when(F.col(name).isNull(), F.raise_error(
                F.lit(f"required column {name} is null"))).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: ``column_name``, ``null_rows``, ``passes``.

    All counts come from a single aggregation over the input, then the one
    result row is unpivoted.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
        for c in columns])).alias("s"))
    return stacked.select(
        "s.column_name", F.col("s.null_rows").cast("bigint").alias("null_rows"),
        (F.col("s.null_rows") == 0).alias("passes"))
