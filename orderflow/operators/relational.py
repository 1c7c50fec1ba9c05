"""Keyed co-grouping and many-to-many inner joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cogroup_by_key(sides: dict[str, DataFrame], key: str) -> DataFrame:
    """One row per key found in any side, with each side's rows as an array.

    Each side is grouped on its own (partial aggregation before the shuffle),
    then the groups are full-outer joined on the key; an absent side is an
    empty array. NULL is a key like any other. Rows are collected as structs so that NULL values survive.
    Arrays are sorted so the result does not depend on arrival order. A key's
    rows end up in one array, so use it where groups are bounded (an order's
    payments or reviews); joins that only need matching rows use ``inner_join``.
    """
    out = None
    for tag, df in sides.items():
        value_cols = [c for c in df.columns if c != key]
        grouped = df.groupBy(key).agg(
            F.sort_array(F.collect_list(F.struct(*value_cols))).alias(tag))
        if out is None:
            out = grouped
            continue
        side = grouped.withColumnRenamed(key, "_key")
        out = (out.join(side, F.col(key).eqNullSafe(F.col("_key")), "full")
               .withColumn(key, F.coalesce(key, "_key")).drop("_key"))
    for tag, df in sides.items():
        value_cols = [c for c in df.columns if c != key]
        element = df.select(F.struct(*value_cols).alias("e")).schema["e"].dataType
        empty = F.array().cast(T.ArrayType(element))
        out = out.withColumn(tag, F.coalesce(F.col(tag), empty))
    return out


def inner_join(left: DataFrame, right: DataFrame, keys: "str | list[str]") -> DataFrame:
    """Many-to-many inner equi-join that keeps duplicates; NULL keys never match."""
    return left.join(right, keys, "inner")
