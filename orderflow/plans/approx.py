"""Approximate aggregates and sampling.

Sketches are merged across tasks like any partial aggregate, so their memory
per group is fixed however large or skewed the group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.columns import day_of, month_of
from orderflow.plans.common import customer_rows
from orderflow.plans.delivery import _delivery_days
from orderflow.session import checkpoint_dir, work_path
from orderflow.sources.tables import Tables

# HyperLogLog++ relative standard deviation: 1% keeps the count within 5%
# with wide margin (about five standard deviations).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_buyers_by_state(spark: SparkSession, source) -> DataFrame:
    """Estimated distinct persons per customer state (HyperLogLog++)."""
    t = Tables.of(spark, source)
    return t.customers.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).cast("bigint").alias(
            "buyers_est"))


EXACT_DISTINCT_BUYERS_BY_STATE_SQL = """
SELECT customer_state, count(DISTINCT customer_unique_id) AS buyers_est
FROM shop_customers GROUP BY customer_state
"""


def approx_delivery_quantiles(spark: SparkSession, source) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of delivery days per customer state."""
    d = _delivery_days(Tables.of(spark, source))
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = d.groupBy("customer_state").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("customer_state", "n", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_heavy_sellers(spark: SparkSession, source, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all order item rows, with their counts.

    Counts per seller are combined on the map side before the shuffle, so the
    largest seller costs one partial count per task; the result is exact, which
    is within any error bound a sketch would allow. The per-seller counts are
    checkpointed once, and the row total is summed from them, so the item
    table is scanned once.
    """
    t = Tables.of(spark, source)
    checkpoint_dir(spark)
    counts = (t.items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("items_est"))
              .checkpoint(eager=True))
    total = counts.agg(F.sum("items_est")).first()[0] or 0
    return counts.where(F.col("items_est") >= F.lit(share * total))


APPROX_HEAVY_SELLERS_SQL = """
SELECT seller_id, count(*) AS items_est FROM order_items GROUP BY seller_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_items)
"""


def sample_orders_by_state(spark: SparkSession, source, seed: int = 42,
                           fraction: float = 0.01, small_state: int = 100) -> DataFrame:
    """Stratified sample: ``fraction`` of each state's orders; all orders of small states.

    Each order's draw is a hash of (seed, order_id) mapped to [0, 1), so the
    same seed gives the same sample whatever the partitioning or task retries.
    """
    t = Tables.of(spark, source)
    o = t.orders.select("order_id", "customer_id", "order_status",
                        "order_purchase_timestamp").join(
        customer_rows(t, "customer_state"), "customer_id")
    sizes = o.groupBy(F.col("customer_state").alias("_state")).agg(F.count(F.lit(1)).alias("_n"))
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(1 << 53))
            / F.lit(float(1 << 53)))
    kept = (o.join(sizes, o["customer_state"].eqNullSafe(sizes["_state"]))
            .where((F.col("_n") < small_state) | (draw < fraction)))
    return kept.select("order_id", "customer_state", "order_status",
                       "order_purchase_timestamp")


def approx_distinct_products_by_month(spark: SparkSession, source) -> DataFrame:
    """Estimated distinct products sold per purchase month (HyperLogLog++)."""
    t = Tables.of(spark, source)
    o = t.orders.select("order_id", month_of("order_purchase_timestamp").alias("month"))
    return (t.items.select("order_id", "product_id").join(o, "order_id")
            .groupBy("month").agg(F.approx_count_distinct("product_id", DISTINCT_RSD)
                                  .cast("bigint").alias("products_est")))


EXACT_DISTINCT_PRODUCTS_BY_MONTH_SQL = """
SELECT substr(o.order_purchase_timestamp, 1, 7) AS month, count(DISTINCT i.product_id) AS products_est
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id GROUP BY 1
"""


# 2 ** 14 registers keep the standard error of an estimate below 0.9 %.
BUYER_SKETCH_SIZE = 14


def add_buyer_summaries(spark: SparkSession, source, path: str, days: "list[str] | None" = None) -> DataFrame:
    """Store a sketch of the buyers of each purchase day (or of ``days`` alone) at ``path``; returns all.

    Summaries are only ever added. Adding a day twice changes no estimate, since the union of
    two equal sketches is the same sketch.
    """
    t = Tables.of(spark, source)
    orders = t.orders.select("customer_id", day_of("order_purchase_timestamp").alias("day"))
    if days is not None:
        orders = orders.where(F.col("day").isin(days))
    summaries = orders.join(customer_rows(t, "customer_unique_id"), "customer_id", "left").groupBy(
        F.col("day").cast("date").alias("day")).agg(F.hll_sketch_agg("customer_unique_id", BUYER_SKETCH_SIZE).alias("buyers"))
    summaries.write.mode("append").parquet(path)
    return spark.read.schema("day date, buyers binary").parquet(path)


def buyers_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct buyers for each range: ``last_day`` and the number of ``days`` ending with it."""
    days = ranges.select("last_day", "days", F.explode(F.sequence(
        F.date_sub("last_day", F.col("days") - 1), F.col("last_day"))).alias("day"))
    return days.join(summaries, "day", "left").groupBy("last_day", "days").agg(F.coalesce(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).cast("bigint").alias("buyers_est"))


def distinct_buyers_any_period(spark: SparkSession, source, path: str | None = None) -> DataFrame:
    """Distinct buyers in the 7, 30 and 365 days up to every day, from daily summaries alone."""
    summaries = add_buyer_summaries(spark, source, path or work_path(spark, "buyer_summaries"))
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    ranges = span.select(F.explode(F.sequence("first", "last")).alias("last_day")).select(
        "last_day", F.explode(F.array(*map(F.lit, (7, 30, 365)))).alias("days"))
    return buyers_in_ranges(summaries, ranges)
