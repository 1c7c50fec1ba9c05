"""Delivery and order-lifecycle reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import cast_money, epoch_seconds, month_of, truncate_date
from orderflow.operators.ranking import exact_median
from orderflow.plans.common import customer_rows, days_between, delivered_orders
from orderflow.sources.tables import Tables

_CUSTOMERS_ONCE_SQL = "(SELECT DISTINCT * FROM shop_customers)"


def _ts(c: str) -> str:
    return f"strptime({c}, '%Y-%m-%d %H:%M:%S')"


def _day(c: str) -> str:
    return f"CAST(substr({c}, 1, 10) AS DATE)"


def _delivery_days(t: Tables) -> DataFrame:
    o = t.orders.where(F.col("order_purchase_timestamp").isNotNull()
                       & F.col("order_delivered_customer_date").isNotNull())
    o = o.select("order_id", "customer_id",
                 days_between("order_delivered_customer_date", "order_purchase_timestamp").alias(
                     "days"),
                 ((epoch_seconds("order_estimated_delivery_date")
                   - epoch_seconds("order_delivered_customer_date")) / 86400.0).alias("ahead"))
    return o.join(customer_rows(t, "customer_state"), "customer_id")


def delivery_time_by_state(spark: SparkSession, source) -> DataFrame:
    """Delivered orders, mean and exact median days to delivery, days ahead of estimate."""
    d = _delivery_days(Tables.of(spark, source))
    stats = d.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("days").alias("mean_days"),
        F.avg("ahead").alias("ahead_days"))
    med = exact_median(d, ["customer_state"], "days", tiebreak=["order_id"]).select(
        F.col("customer_state").alias("_state"), F.col("median").alias("median_days"))
    return stats.join(med, stats["customer_state"].eqNullSafe(med["_state"])).select(
        "customer_state", "orders", "mean_days", "median_days", "ahead_days")


DELIVERY_TIME_BY_STATE_SQL = f"""
SELECT c.customer_state, count(*) AS orders,
       avg((epoch({_ts('o.order_delivered_customer_date')}) - epoch({_ts('o.order_purchase_timestamp')})) / 86400.0) AS mean_days,
       median((epoch({_ts('o.order_delivered_customer_date')}) - epoch({_ts('o.order_purchase_timestamp')})) / 86400.0) AS median_days,
       avg((epoch({_ts('o.order_estimated_delivery_date')}) - epoch({_ts('o.order_delivered_customer_date')})) / 86400.0) AS ahead_days
FROM shop_orders o JOIN {_CUSTOMERS_ONCE_SQL} c ON o.customer_id = c.customer_id
WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
GROUP BY c.customer_state
"""


def late_delivery_by_month(spark: SparkSession, source) -> DataFrame:
    """Per purchase month: delivered orders, late ones, their share and mean lateness."""
    d = delivered_orders(Tables.of(spark, source)).withColumn(
        "month", month_of("order_purchase_timestamp"))
    late_days = F.datediff("delivered_date", "estimated_date")
    return d.groupBy("month").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if("late").alias("late"),
        (F.count_if("late") / F.count(F.lit(1))).alias("late_share"),
        F.avg(F.when(F.col("late"), late_days)).cast("double").alias("mean_late_days"))


LATE_DELIVERY_BY_MONTH_SQL = f"""
SELECT substr(order_purchase_timestamp, 1, 7) AS month, count(*) AS delivered,
       count(*) FILTER (WHERE {_day('order_delivered_customer_date')} > {_day('order_estimated_delivery_date')}) AS late,
       count(*) FILTER (WHERE {_day('order_delivered_customer_date')} > {_day('order_estimated_delivery_date')}) / count(*) AS late_share,
       avg(CASE WHEN {_day('order_delivered_customer_date')} > {_day('order_estimated_delivery_date')}
                THEN {_day('order_delivered_customer_date')} - {_day('order_estimated_delivery_date')} END) AS mean_late_days
FROM shop_orders
WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
GROUP BY 1
"""


def order_status_funnel(spark: SparkSession, source) -> DataFrame:
    """Orders per status and how many carry each lifecycle timestamp."""
    t = Tables.of(spark, source)
    agg = t.orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("order_approved_at").alias("approved"),
        F.count("order_delivered_carrier_date").alias("carried"),
        F.count("order_delivered_customer_date").alias("delivered"))
    # One row per status remains; the total is a window over those rows.
    return agg.withColumn("share", F.col("orders") / F.sum("orders").over(Window.partitionBy()))


ORDER_STATUS_FUNNEL_SQL = """
SELECT order_status, count(*) AS orders, count(order_approved_at) AS approved,
       count(order_delivered_carrier_date) AS carried, count(order_delivered_customer_date) AS delivered,
       count(*) / sum(count(*)) OVER () AS share
FROM shop_orders GROUP BY order_status
"""


def route_matrix(spark: SparkSession, source) -> DataFrame:
    """Item flows between seller state and customer state with freight and lateness."""
    t = Tables.of(spark, source)
    o = t.orders.select(
        "order_id", "customer_id",
        F.when(F.col("order_delivered_customer_date").isNotNull()
               & F.col("order_estimated_delivery_date").isNotNull(),
               truncate_date("order_delivered_customer_date")
               > truncate_date("order_estimated_delivery_date")).alias("late"))
    o = o.join(customer_rows(t, "customer_state"), "customer_id")
    j = (t.items.select("order_id", "seller_id", "freight_value")
         .join(t.sellers.select("seller_id", "seller_state"), "seller_id")
         .join(o, "order_id"))
    route = ["seller_state", "customer_state"]
    flows = j.groupBy(*route).agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("order_id").alias("orders"),
        F.avg("freight_value").alias("avg_freight"))
    lateness = (j.select(*route, "order_id", "late").distinct()
                .groupBy(*route).agg(F.avg(F.col("late").cast("double")).alias("late_share")))
    cond = (flows["seller_state"].eqNullSafe(lateness["seller_state"])
            & flows["customer_state"].eqNullSafe(lateness["customer_state"]))
    return flows.join(lateness, cond, "left").select(
        flows["seller_state"], flows["customer_state"], "items", "orders", "avg_freight",
        "late_share")


ROUTE_MATRIX_SQL = f"""
WITH j AS (SELECT s.seller_state, c.customer_state, i.order_id, i.freight_value,
                  CASE WHEN o.order_delivered_customer_date IS NOT NULL
                        AND o.order_estimated_delivery_date IS NOT NULL
                       THEN {_day('o.order_delivered_customer_date')} > {_day('o.order_estimated_delivery_date')} END AS late
           FROM order_items i JOIN shop_sellers s ON i.seller_id = s.seller_id
           JOIN shop_orders o ON i.order_id = o.order_id
           JOIN {_CUSTOMERS_ONCE_SQL} c ON o.customer_id = c.customer_id),
f AS (SELECT seller_state, customer_state, count(*) AS items, count(DISTINCT order_id) AS orders,
             avg(freight_value) AS avg_freight FROM j GROUP BY 1, 2),
l AS (SELECT seller_state, customer_state, avg(CAST(late AS DOUBLE)) AS late_share
      FROM (SELECT DISTINCT seller_state, customer_state, order_id, late FROM j) d GROUP BY 1, 2)
SELECT f.seller_state, f.customer_state, f.items, f.orders, f.avg_freight, l.late_share
FROM f LEFT JOIN l ON f.seller_state IS NOT DISTINCT FROM l.seller_state
                  AND f.customer_state IS NOT DISTINCT FROM l.customer_state
"""

# Product weight bands in grams: (label, lower bound inclusive), ascending.
WEIGHT_BANDS = [("<250", 0), ("250-999", 250), ("1000-4999", 1000), ("5000-14999", 5000),
                ("15000+", 15000)]


def weight_band(weight):
    expr = F.when(weight.isNull(), F.lit("unknown"))
    for (label, _), (_, upper) in zip(WEIGHT_BANDS, WEIGHT_BANDS[1:]):
        expr = expr.when(weight < upper, F.lit(label))
    return expr.otherwise(F.lit(WEIGHT_BANDS[-1][0]))


def freight_by_weight_band(spark: SparkSession, source) -> DataFrame:
    """Items, mean freight and freight-to-price ratio per product weight band."""
    t = Tables.of(spark, source)
    j = t.items.select("product_id", "price", "freight_value").join(
        t.products.select("product_id", "product_weight_g"), "product_id")
    return j.groupBy(weight_band(F.col("product_weight_g")).alias("band")).agg(
        F.count(F.lit(1)).alias("items"), F.avg("freight_value").alias("avg_freight"),
        (F.sum(cast_money("freight_value")).cast("double")
         / F.sum(cast_money("price")).cast("double")).alias("freight_ratio"))


FREIGHT_BY_WEIGHT_BAND_SQL = """
SELECT CASE WHEN p.product_weight_g IS NULL THEN 'unknown'
            WHEN p.product_weight_g < 250 THEN '<250'
            WHEN p.product_weight_g < 1000 THEN '250-999'
            WHEN p.product_weight_g < 5000 THEN '1000-4999'
            WHEN p.product_weight_g < 15000 THEN '5000-14999'
            ELSE '15000+' END AS band,
       count(*) AS items, avg(i.freight_value) AS avg_freight,
       CAST(sum(CAST(i.freight_value AS DECIMAL(18,2))) AS DOUBLE)
         / CAST(sum(CAST(i.price AS DECIMAL(18,2))) AS DOUBLE) AS freight_ratio
FROM order_items i JOIN shop_products p ON i.product_id = p.product_id GROUP BY 1
"""


def timeline_anomalies(spark: SparkSession, source) -> DataFrame:
    """Orders whose lifecycle timestamps are out of order or contradict their status."""
    t = Tables.of(spark, source)
    purchase = epoch_seconds("order_purchase_timestamp")
    approved = epoch_seconds("order_approved_at")
    carrier = epoch_seconds("order_delivered_carrier_date")
    delivered = epoch_seconds("order_delivered_customer_date")
    status = F.col("order_status")
    checks = [
        ("approved_before_purchase", approved < purchase),
        ("carrier_before_approved", carrier < approved),
        ("delivered_before_carrier", delivered < carrier),
        ("delivered_before_purchase", delivered < purchase),
        ("delivered_without_date", (status == "delivered") & delivered.isNull()),
        ("date_without_delivered", delivered.isNotNull() & (status != "delivered")),
    ]
    codes = F.array_sort(F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks])))
    return (t.orders.select("order_id", "order_status", codes.alias("problems"))
            .where(F.size("problems") > 0))


TIMELINE_ANOMALIES_SQL = f"""
WITH x AS (
  SELECT order_id, order_status, list_sort(list_filter([
    CASE WHEN {_ts('order_approved_at')} < {_ts('order_purchase_timestamp')} THEN 'approved_before_purchase' END,
    CASE WHEN {_ts('order_delivered_carrier_date')} < {_ts('order_approved_at')} THEN 'carrier_before_approved' END,
    CASE WHEN {_ts('order_delivered_customer_date')} < {_ts('order_delivered_carrier_date')} THEN 'delivered_before_carrier' END,
    CASE WHEN {_ts('order_delivered_customer_date')} < {_ts('order_purchase_timestamp')} THEN 'delivered_before_purchase' END,
    CASE WHEN order_status = 'delivered' AND order_delivered_customer_date IS NULL THEN 'delivered_without_date' END,
    CASE WHEN order_delivered_customer_date IS NOT NULL AND order_status <> 'delivered' THEN 'date_without_delivered' END
  ], lambda c: c IS NOT NULL)) AS problems
  FROM shop_orders)
SELECT * FROM x WHERE len(problems) > 0
"""


def delivery_estimate_accuracy(spark: SparkSession, source) -> DataFrame:
    """Per seller state: mean absolute error and bias of delivery estimates in days."""
    t = Tables.of(spark, source)
    pairs = (t.items.select("order_id", "seller_id")
             .join(t.sellers.select("seller_id", "seller_state"), "seller_id")
             .select("order_id", "seller_state").distinct())
    d = delivered_orders(t).select(
        "order_id", F.datediff("estimated_date", "delivered_date").alias("err"))
    j = pairs.join(d, "order_id")
    return j.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.abs("err")).cast("double").alias("mae_days"),
        F.avg("err").cast("double").alias("bias_days"))


DELIVERY_ESTIMATE_ACCURACY_SQL = f"""
WITH p AS (SELECT DISTINCT i.order_id, s.seller_state
           FROM order_items i JOIN shop_sellers s ON i.seller_id = s.seller_id),
d AS (SELECT order_id, {_day('order_estimated_delivery_date')} - {_day('order_delivered_customer_date')} AS err
      FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL
                         AND order_estimated_delivery_date IS NOT NULL)
SELECT p.seller_state, count(*) AS orders, avg(abs(d.err)) AS mae_days, avg(d.err) AS bias_days
FROM p JOIN d ON p.order_id = d.order_id GROUP BY p.seller_state
"""


def seller_delivery_sla(spark: SparkSession, source) -> DataFrame:
    """Per seller and purchase month: orders handed to the carrier after the shipping limit.

    An order counts for a seller when it has a carrier date; its limit is the
    latest shipping limit of that seller's items in the order. late_handover =
    orders whose carrier date is after that limit; mean_hours_late is over those.
    """
    t = Tables.of(spark, source)
    limits = t.items.groupBy("order_id", "seller_id").agg(
        F.max(epoch_seconds("shipping_limit_date")).alias("limit_ts"))
    o = t.orders.where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", month_of("order_purchase_timestamp").alias("month"),
        epoch_seconds("order_delivered_carrier_date").alias("carrier_ts"))
    late_hours = (F.col("carrier_ts") - F.col("limit_ts")) / 3600.0
    j = limits.join(o, "order_id").withColumn("late", F.col("carrier_ts") > F.col("limit_ts"))
    return j.groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("late").alias("late_handover"),
        (F.count_if("late") / F.count(F.lit(1))).alias("late_share"),
        F.avg(F.when(F.col("late"), late_hours)).alias("mean_hours_late"))


SELLER_DELIVERY_SLA_SQL = f"""
WITH l AS (SELECT order_id, seller_id, max(epoch({_ts('shipping_limit_date')})) AS limit_ts
           FROM order_items GROUP BY 1, 2),
o AS (SELECT order_id, substr(order_purchase_timestamp, 1, 7) AS month,
             epoch({_ts('order_delivered_carrier_date')}) AS carrier_ts
      FROM shop_orders WHERE order_delivered_carrier_date IS NOT NULL)
SELECT l.seller_id, o.month, count(*) AS orders,
       count(*) FILTER (WHERE o.carrier_ts > l.limit_ts) AS late_handover,
       count(*) FILTER (WHERE o.carrier_ts > l.limit_ts) / count(*) AS late_share,
       avg(CASE WHEN o.carrier_ts > l.limit_ts THEN (o.carrier_ts - l.limit_ts) / 3600.0 END)
         AS mean_hours_late
FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1, 2
"""
