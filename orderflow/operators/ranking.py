"""Exact ranks, tiles, medians and top-k that stay distributed under skew.

Window functions partitioned by a group put a whole group into one task. The
operators here instead range-partition on (group, order) so that a hot group is
spread over many tasks, number rows inside each partition after a local sort,
and turn local numbers into group ranks with a small table of per-partition
block offsets (at most one row per partition and group). The placed rows are
checkpointed once so that both uses see the same placement.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def _order_exprs(order_cols: list["str | Column"]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_cols]


def _range_partition(df: DataFrame, keys: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition on ``keys``; without a count adaptive execution may merge
    neighbouring ranges, which keeps them in order."""
    if partitions:
        return df.repartitionByRange(partitions, *keys)
    return df.repartitionByRange(*keys)


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    conds = [left[c].eqNullSafe(right[c]) for c in cols]
    return reduce(lambda a, b: a & b, conds)


def rank_within_groups(df: DataFrame, group_cols: list[str], order_cols: list["str | Column"],
                       rank_col: str = "_rank", size_col: str | None = None,
                       partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number inside each group, in ``order_cols`` order.

    ``order_cols`` should end with a column that makes the order total (ties
    between identical rows are harmless). With ``size_col`` the group's row
    count is added too. Works for ``group_cols=[]`` (one global ranking).
    """
    order = _order_exprs(order_cols)
    keys = [F.col(c) for c in group_cols] + order
    placed = (_range_partition(df, keys, partitions).sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id()))
    placed = (placed.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid"), _LOCAL_BITS)))
    # The placement is read twice (block offsets, then the rows). Saving it once
    # to the shared checkpoint folder keeps both reads identical even if a task
    # is retried or upstream rows arrive in another order, and cuts the lineage.
    checkpoint_dir(df.sparkSession)
    placed = placed.checkpoint(eager=True)
    blocks = placed.groupBy("_pid", *group_cols).agg(
        F.min("_local").alias("_start"), F.count(F.lit(1)).alias("_n"))
    by_group = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    blocks = blocks.withColumn("_before", F.coalesce(
        F.sum("_n").over(by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)))
    if size_col:
        blocks = blocks.withColumn(size_col, F.sum("_n").over(by_group))
    b = blocks.alias("_b")
    p = placed.alias("_p")
    joined = p.join(b, _null_safe_on(p, b, ["_pid", *group_cols]))
    extra = [F.col(f"_b.{size_col}")] if size_col else []
    return joined.select(
        *[F.col(f"_p.{c}") for c in df.columns],
        (F.col("_p._local") - F.col("_b._start") + F.col("_b._before") + 1).alias(rank_col),
        *extra)


def ntile_by_rank(rank: "str | Column", size: "str | Column", tiles: int) -> Column:
    """The tile (1..tiles) of a 1-based rank in a group of ``size`` rows.

    Groups differ in size by at most one and the larger groups come first.
    """
    r = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(size) if isinstance(size, str) else size
    q = F.floor(n / tiles)
    extra = n - q * tiles
    head = extra * (q + 1)
    return F.when(r <= head, F.floor((r - 1) / (q + 1)) + 1).otherwise(
        extra + F.floor(F.try_divide(r - head - 1, q)) + 1).cast("int")


def exact_median(df: DataFrame, group_cols: list[str], value_col: str,
                 tiebreak: list[str] | None = None) -> DataFrame:
    """Exact median of ``value_col`` per group (mean of the middle two for even counts)."""
    ranked = rank_within_groups(df.select(*group_cols, value_col, *(tiebreak or [])),
                                group_cols, [value_col, *(tiebreak or [])],
                                rank_col="_r", size_col="_size")
    lo = F.floor((F.col("_size") + 1) / 2)
    hi = F.floor(F.col("_size") / 2) + 1
    middle = ranked.where((F.col("_r") == lo) | (F.col("_r") == hi))
    return middle.groupBy(*group_cols).agg(F.avg(value_col).alias("median"))


def top_n_per_group(df: DataFrame, group_cols: list[str], order_cols: list["str | Column"],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n inside each group.

    Spark plans ``row_number() <= n`` with a partial group limit before the
    shuffle, so each task ships at most n rows per group and a hot group never
    moves whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(*_order_exprs(order_cols))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def prefix_sum_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[str],
                             value_col: str, out_col: str, inclusive: bool = False,
                             partitions: int | None = None) -> DataFrame:
    """Add the running sum of ``value_col`` inside each group, in ``order_cols`` order.

    ``inclusive=False`` sums only the earlier rows.
    """
    return _running(df, group_cols, order_cols, value_col, out_col, inclusive, partitions,
                    F.sum, lambda here, earlier: here + earlier)


def prefix_max_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[str],
                             value_col: str, out_col: str, inclusive: bool = False,
                             partitions: int | None = None) -> DataFrame:
    """Add the greatest ``value_col`` so far inside each group; 0 where there is none yet.

    Values are null or above 0. ``inclusive=False`` looks at the earlier rows only.
    """
    return _running(df, group_cols, order_cols, value_col, out_col, inclusive, partitions, F.max, F.greatest)


def _running(df: DataFrame, group_cols: list[str], order_cols: list[str], value_col: str, out_col: str,
             inclusive: bool, partitions: int | None, total, combine) -> DataFrame:
    """Running totals of groups of any size.

    Rows are range-partitioned on (group, order), so a group larger than one
    task is split over several partitions. Each partition's piece of a group
    gets its local running total from a window over that piece, and the totals of
    the earlier pieces (a small table: one row per partition and group) are
    combined with it.
    """
    keys = [F.col(c) for c in group_cols + order_cols]
    checkpoint_dir(df.sparkSession)
    placed = (_range_partition(df, keys, partitions)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    piece = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols)
    frame = piece.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    local = placed.withColumn("_local", F.coalesce(total(value_col).over(frame), F.lit(0)))
    blocks = placed.groupBy("_pid", *group_cols).agg(total(value_col).alias("_total"))
    by_group = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    blocks = blocks.withColumn("_offset", F.coalesce(total("_total").over(
        by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    b = blocks.alias("_b")
    p = local.alias("_p")
    joined = p.join(b, _null_safe_on(p, b, ["_pid", *group_cols]))
    return joined.select(*[F.col(f"_p.{c}") for c in df.columns],
                         combine(F.col("_p._local"), F.col("_b._offset")).alias(out_col))
