"""Person-level jobs: order history, RFM scores, cohorts, purchase intervals.

A person is a ``customer_unique_id``; orders reach persons through
shop_customers on customer_id. Rankings inside persons and across all persons
use the range-partitioned rank operator, so one very active person or one
global ordering never sits in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import (
    cast_money, epoch_seconds, month_of, truncate_date, ts_from_text,
)
from orderflow.operators.ranking import ntile_by_rank, rank_within_groups
from orderflow.plans.common import customer_rows, payments_per_order
from orderflow.sources.tables import Tables

_PERSON_ORDERS_SQL = """(SELECT o.*, c.customer_unique_id, c.customer_state
   FROM shop_orders o JOIN (SELECT DISTINCT * FROM shop_customers) c
   ON o.customer_id = c.customer_id)"""


def _person_history(t: Tables) -> DataFrame:
    o = t.orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        customer_rows(t, "customer_unique_id", "customer_state"), "customer_id")
    o = o.join(payments_per_order(t).select("order_id", "paid"), "order_id", "left")
    history = o.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min(ts_from_text("order_purchase_timestamp")).alias("first_purchase"),
        F.max(ts_from_text("order_purchase_timestamp")).alias("last_purchase"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("double").alias("spent"))
    # States lived in count every customer row of the person, with orders or not.
    states = t.customers.groupBy("customer_unique_id").agg(
        F.countDistinct("customer_state").alias("states"))
    return history.join(states, "customer_unique_id")


def customer_order_history(spark: SparkSession, source) -> DataFrame:
    """Per person: orders, first and last purchase, amount paid, repeat flag, states."""
    h = _person_history(Tables.of(spark, source))
    return h.select("customer_unique_id", "orders", "first_purchase", "last_purchase", "spent",
                    (F.col("orders") > 1).alias("repeat"), "states")


CUSTOMER_ORDER_HISTORY_SQL = f"""
WITH p AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS paid
           FROM order_payments GROUP BY order_id),
s AS (SELECT customer_unique_id, count(DISTINCT customer_state) AS states
      FROM shop_customers GROUP BY 1),
h AS (SELECT customer_unique_id, count(*) AS orders,
             min(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS first_purchase,
             max(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS last_purchase,
             CAST(coalesce(sum(p.paid), 0) AS DOUBLE) AS spent
      FROM {_PERSON_ORDERS_SQL} o LEFT JOIN p ON o.order_id = p.order_id
      GROUP BY customer_unique_id)
SELECT h.customer_unique_id, orders, first_purchase, last_purchase, spent, orders > 1 AS repeat,
       s.states
FROM h JOIN s ON h.customer_unique_id = s.customer_unique_id
"""


def rfm_scores(spark: SparkSession, source, as_of: "str | dt.date" = "2022-01-01") -> DataFrame:
    """Recency, frequency and monetary quintile scores per person."""
    h = _person_history(Tables.of(spark, source))
    base = h.select(
        "customer_unique_id",
        F.datediff(F.lit(str(as_of)).cast("date"), F.to_date("last_purchase")).cast("int").alias(
            "recency_days"),
        F.col("orders").alias("frequency"), F.col("spent").alias("monetary"))
    r = rank_within_groups(base, [], [F.col("recency_days").desc(), "customer_unique_id"],
                           rank_col="_rr", size_col="_n")
    r = r.withColumn("r_score", ntile_by_rank("_rr", "_n", 5)).drop("_rr", "_n")
    f = rank_within_groups(r, [], ["frequency", "customer_unique_id"], rank_col="_fr",
                           size_col="_n")
    f = f.withColumn("f_score", ntile_by_rank("_fr", "_n", 5)).drop("_fr", "_n")
    m = rank_within_groups(f, [], ["monetary", "customer_unique_id"], rank_col="_mr",
                           size_col="_n")
    m = m.withColumn("m_score", ntile_by_rank("_mr", "_n", 5)).drop("_mr", "_n")
    return m.select("customer_unique_id", "recency_days", "frequency", "monetary", "r_score",
                    "f_score", "m_score",
                    F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                             F.col("m_score").cast("string")).alias("segment"))


RFM_SCORES_SQL = f"""
WITH p AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS paid
           FROM order_payments GROUP BY order_id),
h AS (SELECT customer_unique_id, count(*) AS frequency,
             max(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS last_purchase,
             CAST(coalesce(sum(p.paid), 0) AS DOUBLE) AS monetary
      FROM {_PERSON_ORDERS_SQL} o LEFT JOIN p ON o.order_id = p.order_id
      GROUP BY customer_unique_id),
b AS (SELECT customer_unique_id,
             CAST(DATE '2022-01-01' - CAST(last_purchase AS DATE) AS INTEGER) AS recency_days,
             frequency, monetary FROM h),
s AS (SELECT *,
        CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_unique_id) AS INTEGER) AS r_score,
        CAST(ntile(5) OVER (ORDER BY frequency, customer_unique_id) AS INTEGER) AS f_score,
        CAST(ntile(5) OVER (ORDER BY monetary, customer_unique_id) AS INTEGER) AS m_score
      FROM b)
SELECT customer_unique_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment
FROM s
"""


def _months_index(month_text):
    return (F.substring(month_text, 1, 4).cast("int") * 12
            + F.substring(month_text, 6, 2).cast("int"))


def cohort_retention(spark: SparkSession, source) -> DataFrame:
    """Monthly cohorts by first purchase month and how many persons order again later."""
    t = Tables.of(spark, source)
    o = t.orders.select("customer_id", month_of("order_purchase_timestamp").alias("month")).join(
        customer_rows(t, "customer_unique_id"), "customer_id")
    person_months = o.select("customer_unique_id", "month").distinct()
    cohorts = person_months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (person_months.join(cohorts, "customer_unique_id")
              .select("cohort", (_months_index(F.col("month"))
                                 - _months_index(F.col("cohort"))).cast("int").alias(
                  "months_after"))
              .groupBy("cohort", "months_after").agg(F.count(F.lit(1)).alias("active")))
    return active.join(sizes, "cohort").select(
        "cohort", "months_after", "active", "cohort_size",
        (F.col("active") / F.col("cohort_size")).alias("retention"))


COHORT_RETENTION_SQL = f"""
WITH pm AS (SELECT DISTINCT customer_unique_id, substr(order_purchase_timestamp, 1, 7) AS month
            FROM {_PERSON_ORDERS_SQL} o),
c AS (SELECT customer_unique_id, min(month) AS cohort FROM pm GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT c.cohort,
             CAST((CAST(substr(pm.month, 1, 4) AS INTEGER) * 12 + CAST(substr(pm.month, 6, 2) AS INTEGER))
                - (CAST(substr(c.cohort, 1, 4) AS INTEGER) * 12 + CAST(substr(c.cohort, 6, 2) AS INTEGER))
                  AS INTEGER) AS months_after,
             count(*) AS active
      FROM pm JOIN c ON pm.customer_unique_id = c.customer_unique_id GROUP BY 1, 2)
SELECT a.cohort, a.months_after, a.active, s.cohort_size, a.active / s.cohort_size AS retention
FROM a JOIN s ON a.cohort = s.cohort
"""


def purchase_intervals(spark: SparkSession, source) -> DataFrame:
    """Days between consecutive orders of the same person.

    Each person's orders are numbered with the range-partitioned rank, then an
    order is matched with its predecessor by an equi-join on (person, seq - 1):
    no window holds a person's whole history.
    """
    t = Tables.of(spark, source)
    o = t.orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        customer_rows(t, "customer_unique_id"), "customer_id").select(
        "customer_unique_id", "order_id",
        epoch_seconds("order_purchase_timestamp").alias("ts"))
    ranked = rank_within_groups(o, ["customer_unique_id"], ["ts", "order_id"], rank_col="seq")
    cur = ranked.alias("cur")
    prev = ranked.select("customer_unique_id", (F.col("seq") + 1).alias("seq"),
                         F.col("order_id").alias("prev_order_id"),
                         F.col("ts").alias("prev_ts")).alias("prev")
    j = cur.join(prev, ["customer_unique_id", "seq"])
    return j.select("customer_unique_id", "order_id", "prev_order_id",
                    F.col("seq").cast("int").alias("seq"),
                    ((F.col("ts") - F.col("prev_ts")) / 86400.0).alias("gap_days"))


PURCHASE_INTERVALS_SQL = f"""
WITH o AS (SELECT customer_unique_id, order_id,
                  epoch(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS ts
           FROM {_PERSON_ORDERS_SQL} x),
l AS (SELECT *, lag(order_id) OVER w AS prev_order_id, lag(ts) OVER w AS prev_ts,
             row_number() OVER w AS seq
      FROM o WINDOW w AS (PARTITION BY customer_unique_id ORDER BY ts, order_id))
SELECT customer_unique_id, order_id, prev_order_id, CAST(seq AS INTEGER) AS seq,
       (ts - prev_ts) / 86400.0 AS gap_days
FROM l WHERE seq >= 2
"""


def first_vs_repeat_revenue(spark: SparkSession, source) -> DataFrame:
    """Per purchase month, item revenue from persons' first orders versus repeat orders.

    A person's first order is found with a grouped ``min_by`` (combined on the
    map side), not a window over the person's orders.
    """
    t = Tables.of(spark, source)
    o = t.orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        customer_rows(t, "customer_unique_id"), "customer_id").select(
        "customer_unique_id", "order_id", month_of("order_purchase_timestamp").alias("month"),
        epoch_seconds("order_purchase_timestamp").alias("ts"))
    firsts = o.groupBy("customer_unique_id").agg(
        F.min_by("order_id", F.struct("ts", "order_id")).alias("first_order_id"))
    revenue = t.items.groupBy("order_id").agg(F.sum(cast_money("price")).alias("v"))
    j = (o.join(firsts, "customer_unique_id")
         .join(revenue, "order_id", "left")
         .withColumn("is_first", F.col("order_id") == F.col("first_order_id")))
    return j.groupBy("month").agg(
        F.count_if("is_first").alias("first_orders"),
        F.count_if(~F.col("is_first")).alias("repeat_orders"),
        F.coalesce(F.sum(F.when(F.col("is_first"), F.col("v"))), F.lit(0)).cast("double").alias(
            "first_revenue"),
        F.coalesce(F.sum(F.when(~F.col("is_first"), F.col("v"))), F.lit(0)).cast("double").alias(
            "repeat_revenue"))


FIRST_VS_REPEAT_REVENUE_SQL = f"""
WITH o AS (SELECT customer_unique_id, order_id, substr(order_purchase_timestamp, 1, 7) AS month,
                  row_number() OVER (PARTITION BY customer_unique_id ORDER BY
                     strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'), order_id) AS rn
           FROM {_PERSON_ORDERS_SQL} x),
r AS (SELECT order_id, sum(CAST(price AS DECIMAL(18,2))) AS v FROM order_items GROUP BY 1)
SELECT month, count(*) FILTER (WHERE rn = 1) AS first_orders,
       count(*) FILTER (WHERE rn > 1) AS repeat_orders,
       CAST(coalesce(sum(v) FILTER (WHERE rn = 1), 0) AS DOUBLE) AS first_revenue,
       CAST(coalesce(sum(v) FILTER (WHERE rn > 1), 0) AS DOUBLE) AS repeat_revenue
FROM o LEFT JOIN r ON o.order_id = r.order_id GROUP BY month
"""


def next_purchase_curve(spark: SparkSession, source, as_of: "str | dt.date" = "2022-01-01") -> DataFrame:
    """Share of waits for a person's next order that last longer than each number of days.

    A Kaplan-Meier estimate: waits still open on ``as_of`` count as long as they have lasted.
    """
    t, end = Tables.of(spark, source), F.lit(str(as_of)).cast("date")
    orders = t.orders.select("order_id", "customer_id", "order_purchase_timestamp", truncate_date(
        "order_purchase_timestamp").alias("day")).where(F.col("day") < end).join(
        customer_rows(t, "customer_unique_id"), "customer_id")
    following = F.lead("day").over(Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id"))
    waits = (orders.select("day", following.alias("next"))
             .groupBy(F.datediff(F.coalesce("next", end), "day").alias("days"))
             .agg(F.count("*").alias("waits"), F.count("next").alias("bought")))
    # From here on there is one row per number of days.
    longer = Window.orderBy(F.desc("days"))
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (waits.withColumn("at_risk", F.sum("waits").over(longer)).where("bought > 0")
            .select("days", "at_risk", "bought", F.product(1 - F.col("bought") / F.col("at_risk")).over(shorter).alias("not_yet")))


NEXT_PURCHASE_CURVE_SQL = f"""
WITH o AS (SELECT *, CAST(substr(order_purchase_timestamp, 1, 10) AS DATE) AS day FROM {_PERSON_ORDERS_SQL} x
           WHERE substr(order_purchase_timestamp, 1, 10) < '2022-01-01'),
n AS (SELECT day, lead(day) OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS nxt FROM o),
w AS (SELECT CAST(coalesce(nxt, DATE '2022-01-01') - day AS INTEGER) AS days, nxt IS NOT NULL AS ended FROM n),
d AS (SELECT days, count(*) FILTER (ended) AS bought FROM w GROUP BY 1 HAVING count(*) FILTER (ended) > 0),
r AS (SELECT days, (SELECT count(*) FROM w WHERE w.days >= d.days) AS at_risk, bought FROM d)
SELECT days, at_risk, bought, product(1 - bought / at_risk) OVER (ORDER BY days) AS not_yet FROM r
"""
