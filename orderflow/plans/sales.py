"""Sales reports: by month, category, state, seller, payment type, and rankings.

Every report aggregates the big tables before joining where the semantics allow
(items and payments are summed per order first), sums money as exact decimals,
and ranks with Spark's group-limited window so no group moves whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import cast_money, exact_sum, month_of, truncate_date, year_of
from orderflow.operators.ranking import top_n_per_group
from orderflow.plans.common import (
    customer_rows, delivered_orders, items_per_order, payments_per_order, scored_valid_reviews,
)
from orderflow.session import work_path
from orderflow.sources.tables import Tables

PAYMENT_TYPES = ["credit_card", "boleto", "voucher", "debit_card", "not_defined"]


def _d(c: str):
    """Decimal aggregate to double, 0 when empty."""
    return F.coalesce(F.col(c), F.lit(0)).cast("double")


def monthly_sales(spark: SparkSession, source) -> DataFrame:
    """Orders, items, item value, freight and payments per purchase month."""
    t = Tables.of(spark, source)
    o = t.orders.select("order_id", month_of("order_purchase_timestamp").alias("month"))
    per_order = (o.join(items_per_order(t), "order_id", "left")
                 .join(payments_per_order(t), "order_id", "left"))
    agg = per_order.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("items"),
        F.sum("item_value").alias("item_value"),
        F.sum("freight_value").alias("freight_value"),
        F.sum("paid").alias("payment_value"))
    return agg.select("month", "orders", "items", _d("item_value").alias("item_value"),
                      _d("freight_value").alias("freight_value"),
                      _d("payment_value").alias("payment_value"))


MONTHLY_SALES_SQL = """
WITH o AS (SELECT order_id, substr(order_purchase_timestamp, 1, 7) AS month FROM shop_orders),
i AS (SELECT order_id, count(*) AS n, sum(CAST(price AS DECIMAL(18,2))) AS v,
             sum(CAST(freight_value AS DECIMAL(18,2))) AS f FROM order_items GROUP BY order_id),
p AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS v FROM order_payments GROUP BY order_id)
SELECT o.month, count(*) AS orders, CAST(coalesce(sum(i.n), 0) AS BIGINT) AS items,
       CAST(coalesce(sum(i.v), 0) AS DOUBLE) AS item_value,
       CAST(coalesce(sum(i.f), 0) AS DOUBLE) AS freight_value,
       CAST(coalesce(sum(p.v), 0) AS DOUBLE) AS payment_value
FROM o LEFT JOIN i ON o.order_id = i.order_id LEFT JOIN p ON o.order_id = p.order_id
GROUP BY o.month
"""


def category_sales(spark: SparkSession, source) -> DataFrame:
    """Items, orders, sellers, value, freight and average price per stored category."""
    t = Tables.of(spark, source)
    j = t.items.join(t.products.select("product_id", "product_category_name"), "product_id")
    agg = j.groupBy(F.col("product_category_name").alias("category")).agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("seller_id").alias("sellers"),
        F.sum(cast_money("price")).alias("v"),
        F.sum(cast_money("freight_value")).alias("f"))
    return agg.select("category", "items", "orders", "sellers",
                      F.col("v").cast("double").alias("item_value"),
                      F.col("f").cast("double").alias("freight_value"),
                      (F.col("v").cast("double") / F.col("items")).alias("avg_price"))


CATEGORY_SALES_SQL = """
SELECT p.product_category_name AS category, count(*) AS items,
       count(DISTINCT i.order_id) AS orders, count(DISTINCT i.seller_id) AS sellers,
       CAST(sum(CAST(i.price AS DECIMAL(18,2))) AS DOUBLE) AS item_value,
       CAST(sum(CAST(i.freight_value AS DECIMAL(18,2))) AS DOUBLE) AS freight_value,
       CAST(sum(CAST(i.price AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_price
FROM order_items i JOIN shop_products p ON i.product_id = p.product_id
GROUP BY p.product_category_name
"""

_CUSTOMERS_ONCE_SQL = "(SELECT DISTINCT * FROM shop_customers)"


def state_sales(spark: SparkSession, source) -> DataFrame:
    """Buyers, orders, item value, freight and average order value per customer state."""
    t = Tables.of(spark, source)
    o = t.orders.select("order_id", "customer_id").join(
        customer_rows(t, "customer_unique_id", "customer_state"), "customer_id")
    j = o.join(items_per_order(t), "order_id", "left")
    agg = j.groupBy("customer_state").agg(
        F.countDistinct("customer_unique_id").alias("buyers"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("item_value"), F.lit(0)).alias("v"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).alias("f"))
    return agg.select("customer_state", "buyers", "orders",
                      F.col("v").cast("double").alias("item_value"),
                      F.col("f").cast("double").alias("freight_value"),
                      ((F.col("v") + F.col("f")).cast("double") / F.col("orders")).alias(
                          "avg_order_value"))


STATE_SALES_SQL = f"""
WITH o AS (SELECT o.order_id, c.customer_unique_id, c.customer_state
           FROM shop_orders o JOIN {_CUSTOMERS_ONCE_SQL} c ON o.customer_id = c.customer_id),
i AS (SELECT order_id, sum(CAST(price AS DECIMAL(18,2))) AS v,
             sum(CAST(freight_value AS DECIMAL(18,2))) AS f FROM order_items GROUP BY order_id)
SELECT customer_state, count(DISTINCT customer_unique_id) AS buyers, count(*) AS orders,
       CAST(coalesce(sum(i.v), 0) AS DOUBLE) AS item_value,
       CAST(coalesce(sum(i.f), 0) AS DOUBLE) AS freight_value,
       CAST(coalesce(sum(i.v), 0) + coalesce(sum(i.f), 0) AS DOUBLE) / count(*) AS avg_order_value
FROM o LEFT JOIN i ON o.order_id = i.order_id
GROUP BY customer_state
"""


def seller_scorecard(spark: SparkSession, source) -> DataFrame:
    """Per seller: orders, items, revenue, freight, late share and mean review score."""
    t = Tables.of(spark, source)
    base = t.items.groupBy("seller_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        exact_sum("price").alias("revenue"),
        exact_sum("freight_value").alias("freight"))
    pairs = t.items.select("seller_id", "order_id").distinct()
    delivery = (pairs.join(delivered_orders(t).select("order_id", "late"), "order_id")
                .groupBy("seller_id").agg(
                    F.count(F.lit(1)).alias("delivered_orders"),
                    F.avg(F.col("late").cast("double")).alias("late_share")))
    reviews = (pairs.join(scored_valid_reviews(t), "order_id")
               .groupBy("seller_id").agg(F.avg("score").alias("review_avg")))
    sellers = t.sellers.select("seller_id", "seller_state")
    return (base.join(sellers, "seller_id", "left")
            .join(delivery, "seller_id", "left")
            .join(reviews, "seller_id", "left")
            .select("seller_id", "seller_state", "orders", "items", "revenue", "freight",
                    F.coalesce("delivered_orders", F.lit(0)).cast("bigint").alias(
                        "delivered_orders"),
                    "late_share", "review_avg"))


SELLER_SCORECARD_SQL = """
WITH base AS (SELECT seller_id, count(DISTINCT order_id) AS orders, count(*) AS items,
                     CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
                     CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) AS freight
              FROM order_items GROUP BY seller_id),
pairs AS (SELECT DISTINCT seller_id, order_id FROM order_items),
deliv AS (SELECT p.seller_id, count(*) AS delivered_orders,
                 avg(CASE WHEN CAST(substr(o.order_delivered_customer_date, 1, 10) AS DATE)
                              > CAST(substr(o.order_estimated_delivery_date, 1, 10) AS DATE)
                          THEN 1.0 ELSE 0.0 END) AS late_share
          FROM pairs p JOIN shop_orders o ON p.order_id = o.order_id
          WHERE o.order_delivered_customer_date IS NOT NULL
            AND o.order_estimated_delivery_date IS NOT NULL
          GROUP BY p.seller_id),
rev AS (SELECT p.seller_id, avg(CAST(r.review_score AS INTEGER)) AS review_avg
        FROM pairs p JOIN order_reviews r ON p.order_id = r.order_id
        WHERE length(r.order_id) = 32 AND r.review_score IN ('1','2','3','4','5')
        GROUP BY p.seller_id)
SELECT b.seller_id, s.seller_state, b.orders, b.items, b.revenue, b.freight,
       coalesce(d.delivered_orders, 0) AS delivered_orders, d.late_share, r.review_avg
FROM base b LEFT JOIN shop_sellers s ON b.seller_id = s.seller_id
LEFT JOIN deliv d ON b.seller_id = d.seller_id LEFT JOIN rev r ON b.seller_id = r.seller_id
"""


def payment_type_mix(spark: SparkSession, source) -> DataFrame:
    """Payments, orders, totals, averages and value share per payment type."""
    t = Tables.of(spark, source)
    agg = t.payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("order_id").alias("orders"),
        F.sum(cast_money("payment_value")).alias("v"),
        F.avg("payment_installments").alias("avg_installments"))
    # One row per payment type remains, so the grand total is a window over a
    # handful of rows.
    everything = Window.partitionBy()
    return agg.select(
        "payment_type", "payments", "orders", F.col("v").cast("double").alias("total_value"),
        (F.col("v").cast("double") / F.col("payments")).alias("avg_value"),
        F.col("avg_installments").cast("double").alias("avg_installments"),
        (F.col("v").cast("double") / F.sum("v").over(everything).cast("double")).alias(
            "value_share"))


PAYMENT_TYPE_MIX_SQL = """
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS total_value,
       CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_value,
       avg(payment_installments) AS avg_installments,
       CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE)
         / CAST(sum(sum(CAST(payment_value AS DECIMAL(18,2)))) OVER () AS DOUBLE) AS value_share
FROM order_payments GROUP BY payment_type
"""


def installment_profile(spark: SparkSession, source) -> DataFrame:
    """Credit-card payments, value and share per number of installments."""
    t = Tables.of(spark, source)
    agg = (t.payments.where(F.col("payment_type") == "credit_card")
           .groupBy("payment_installments").agg(
               F.count(F.lit(1)).alias("payments"),
               F.sum(cast_money("payment_value")).alias("v")))
    everything = Window.partitionBy()
    return agg.select(
        "payment_installments", "payments", F.col("v").cast("double").alias("total_value"),
        (F.col("v").cast("double") / F.col("payments")).alias("avg_value"),
        (F.col("payments") / F.sum("payments").over(everything)).alias("share"))


INSTALLMENT_PROFILE_SQL = """
SELECT payment_installments, count(*) AS payments,
       CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS total_value,
       CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_value,
       count(*) / sum(count(*)) OVER () AS share
FROM order_payments WHERE payment_type = 'credit_card' GROUP BY payment_installments
"""


def top_products_by_revenue(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """The n products with the highest item revenue."""
    t = Tables.of(spark, source)
    per_product = t.items.groupBy("product_id").agg(
        F.sum(cast_money("price")).alias("v"),
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("seller_id").alias("sellers"))
    # orderBy + limit plans as a per-partition top-n followed by a merge of n
    # rows per partition.
    top = per_product.orderBy(F.col("v").desc(), F.col("product_id").asc()).limit(n)
    ranked = top.join(t.products.select("product_id", "product_category_name"),
                      "product_id", "left")
    w = Window.partitionBy().orderBy(F.col("v").desc(), F.col("product_id").asc())
    return ranked.select(F.row_number().over(w).alias("rank"), "product_id",
                         F.col("product_category_name").alias("category"),
                         F.col("v").cast("double").alias("revenue"), "items", "sellers")


TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH r AS (SELECT product_id, sum(CAST(price AS DECIMAL(18,2))) AS v, count(*) AS items,
                  count(DISTINCT seller_id) AS sellers FROM order_items GROUP BY product_id),
k AS (SELECT *, row_number() OVER (ORDER BY v DESC, product_id ASC) AS rank FROM r)
SELECT CAST(k.rank AS INTEGER) AS rank, k.product_id, p.product_category_name AS category,
       CAST(k.v AS DOUBLE) AS revenue, k.items, k.sellers
FROM k LEFT JOIN shop_products p ON k.product_id = p.product_id WHERE k.rank <= 10
"""


def top_sellers_per_state(spark: SparkSession, source, n: int = 5) -> DataFrame:
    """Within each seller state, the n sellers with the highest item revenue."""
    t = Tables.of(spark, source)
    per_seller = t.items.groupBy("seller_id").agg(
        F.sum(cast_money("price")).alias("v"), F.count(F.lit(1)).alias("items"))
    j = per_seller.join(t.sellers.select("seller_id", "seller_state"), "seller_id")
    top = top_n_per_group(j, ["seller_state"], [F.col("v").desc(), F.col("seller_id").asc()], n)
    return top.select("seller_state", F.col("rank").cast("int"), "seller_id",
                      F.col("v").cast("double").alias("revenue"), "items")


TOP_SELLERS_PER_STATE_SQL = """
WITH r AS (SELECT seller_id, sum(CAST(price AS DECIMAL(18,2))) AS v, count(*) AS items
           FROM order_items GROUP BY seller_id),
k AS (SELECT s.seller_state, r.seller_id, r.v, r.items,
             row_number() OVER (PARTITION BY s.seller_state ORDER BY r.v DESC, r.seller_id) AS rank
      FROM r JOIN shop_sellers s ON r.seller_id = s.seller_id)
SELECT seller_state, CAST(rank AS INTEGER) AS rank, seller_id, CAST(v AS DOUBLE) AS revenue, items
FROM k WHERE rank <= 5
"""


def top_categories_per_month(spark: SparkSession, source, n: int = 3) -> DataFrame:
    """For each purchase month, the n categories with the highest item revenue."""
    t = Tables.of(spark, source)
    o = t.orders.select("order_id", month_of("order_purchase_timestamp").alias("month"))
    p = t.products.where(F.col("product_category_name").isNotNull()).select(
        "product_id", F.col("product_category_name").alias("category"))
    agg = (t.items.select("order_id", "product_id", "price").join(o, "order_id").join(p, "product_id")
           .groupBy("month", "category").agg(F.sum(cast_money("price")).alias("v"),
                                             F.count(F.lit(1)).alias("items")))
    top = top_n_per_group(agg, ["month"], [F.col("v").desc(), F.col("category").asc()], n)
    return top.select("month", F.col("rank").cast("int"), "category",
                      F.col("v").cast("double").alias("revenue"), "items")


TOP_CATEGORIES_PER_MONTH_SQL = """
WITH a AS (SELECT substr(o.order_purchase_timestamp, 1, 7) AS month,
                  p.product_category_name AS category,
                  sum(CAST(i.price AS DECIMAL(18,2))) AS v, count(*) AS items
           FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
           JOIN shop_products p ON i.product_id = p.product_id
           WHERE p.product_category_name IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY v DESC, category) AS rank FROM a)
SELECT month, CAST(rank AS INTEGER) AS rank, category, CAST(v AS DOUBLE) AS revenue, items
FROM k WHERE rank <= 3
"""


def sales_cube(spark: SparkSession, source) -> DataFrame:
    """Item revenue over every subset of (customer state, category, purchase year)."""
    t = Tables.of(spark, source)
    o = t.orders.select("order_id", "customer_id",
                        year_of("order_purchase_timestamp").alias("year"))
    o = o.join(customer_rows(t, "customer_state"), "customer_id")
    p = t.products.select("product_id", F.col("product_category_name").alias("category"))
    j = t.items.select("order_id", "product_id", "price").join(o, "order_id").join(p, "product_id")
    cube = j.cube("customer_state", "category", "year").agg(
        F.grouping("customer_state").cast("int").alias("g_state"),
        F.grouping("category").cast("int").alias("g_category"),
        F.grouping("year").cast("int").alias("g_year"),
        F.count(F.lit(1)).alias("items"),
        exact_sum("price").alias("revenue"))
    return cube.select("customer_state", "category", "year", "g_state", "g_category", "g_year",
                       "items", "revenue")


SALES_CUBE_SQL = f"""
SELECT c.customer_state, p.product_category_name AS category,
       substr(o.order_purchase_timestamp, 1, 4) AS year,
       CAST(grouping(c.customer_state) AS INTEGER) AS g_state,
       CAST(grouping(p.product_category_name) AS INTEGER) AS g_category,
       CAST(grouping(substr(o.order_purchase_timestamp, 1, 4)) AS INTEGER) AS g_year,
       count(*) AS items, CAST(sum(CAST(i.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
JOIN {_CUSTOMERS_ONCE_SQL} c ON o.customer_id = c.customer_id
JOIN shop_products p ON i.product_id = p.product_id
GROUP BY CUBE (c.customer_state, p.product_category_name, substr(o.order_purchase_timestamp, 1, 4))
"""


def seller_monthly_growth(spark: SparkSession, source) -> DataFrame:
    """Per seller and month: revenue and change from the seller's previous month with sales."""
    t = Tables.of(spark, source)
    o = t.orders.select("order_id", month_of("order_purchase_timestamp").alias("month"))
    agg = (t.items.select("order_id", "seller_id", "price").join(o, "order_id")
           .groupBy("seller_id", "month").agg(F.sum(cast_money("price")).alias("v")))
    # A seller's window holds one row per month with sales, so its size is
    # bounded by the calendar, not by the seller's volume.
    w = Window.partitionBy("seller_id").orderBy("month")
    out = agg.select("seller_id", "month", F.col("v").cast("double").alias("revenue"),
                     F.lag("month").over(w).alias("prev_month"),
                     F.lag("v").over(w).cast("double").alias("prev_revenue"))
    return out.withColumn("growth", F.try_divide(F.col("revenue") - F.col("prev_revenue"),
                                                 F.col("prev_revenue")))


SELLER_MONTHLY_GROWTH_SQL = """
WITH a AS (SELECT i.seller_id, substr(o.order_purchase_timestamp, 1, 7) AS month,
                  sum(CAST(i.price AS DECIMAL(18,2))) AS v
           FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id GROUP BY 1, 2),
l AS (SELECT seller_id, month, CAST(v AS DOUBLE) AS revenue,
             lag(month) OVER (PARTITION BY seller_id ORDER BY month) AS prev_month,
             CAST(lag(v) OVER (PARTITION BY seller_id ORDER BY month) AS DOUBLE) AS prev_revenue
      FROM a)
SELECT *, CASE WHEN prev_revenue <> 0 THEN (revenue - prev_revenue) / prev_revenue END AS growth
FROM l
"""


def payment_type_by_month(spark: SparkSession, source) -> DataFrame:
    """Monthly payment totals pivoted by payment type."""
    t = Tables.of(spark, source)
    o = t.orders.select("order_id", month_of("order_purchase_timestamp").alias("month"))
    j = t.payments.select("order_id", "payment_type", "payment_value").join(o, "order_id")
    v = cast_money("payment_value")
    sums = [F.coalesce(F.sum(F.when(F.col("payment_type") == k, v)), F.lit(0)).cast("double")
            .alias(k) for k in PAYMENT_TYPES]
    other = F.coalesce(F.sum(F.when(~F.col("payment_type").isin(PAYMENT_TYPES)
                                    | F.col("payment_type").isNull(), v)), F.lit(0))
    return j.groupBy("month").agg(*sums, other.cast("double").alias("other"),
                                  F.sum(v).cast("double").alias("total"))


PAYMENT_TYPE_BY_MONTH_SQL = "SELECT month, " + ", ".join(
    f"CAST(coalesce(sum(CASE WHEN payment_type = '{k}' THEN v END), 0) AS DOUBLE) AS {k}"
    for k in PAYMENT_TYPES) + """,
       CAST(coalesce(sum(CASE WHEN payment_type IS NULL OR payment_type NOT IN
            ('credit_card','boleto','voucher','debit_card','not_defined') THEN v END), 0) AS DOUBLE) AS other,
       CAST(sum(v) AS DOUBLE) AS total
FROM (SELECT substr(o.order_purchase_timestamp, 1, 7) AS month, p.payment_type,
             CAST(p.payment_value AS DECIMAL(18,2)) AS v
      FROM order_payments p JOIN shop_orders o ON p.order_id = o.order_id) x
GROUP BY month
"""


def daily_revenue_running(spark: SparkSession, source) -> DataFrame:
    """Daily item revenue on a gap-free calendar, with running total and 7-day mean."""
    t = Tables.of(spark, source)
    o = t.orders.select("order_id", truncate_date("order_purchase_timestamp").alias("day"))
    daily = (t.items.select("order_id", "price").join(o, "order_id")
             .groupBy("day").agg(F.sum(cast_money("price")).alias("v")))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = calendar.join(daily, "day", "left").select(
        "day", F.coalesce("v", F.lit(0)).alias("v"))
    # After the daily rollup one row per calendar day remains; the running
    # windows walk those few thousand rows in date order.
    w = Window.orderBy("day")
    return filled.select(
        "day", F.col("v").cast("double").alias("revenue"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("double").alias(
            "running_revenue"),
        (F.sum("v").over(w.rowsBetween(-6, 0)).cast("double")
         / F.count("v").over(w.rowsBetween(-6, 0))).alias("avg_7d"))


DAILY_REVENUE_RUNNING_SQL = """
WITH d AS (SELECT CAST(substr(o.order_purchase_timestamp, 1, 10) AS DATE) AS day,
                  sum(CAST(i.price AS DECIMAL(18,2))) AS v
           FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT cal.day, coalesce(d.v, 0) AS v FROM cal LEFT JOIN d ON cal.day = d.day)
SELECT day, CAST(v AS DOUBLE) AS revenue,
       CAST(sum(v) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS running_revenue,
       CAST(avg(v) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) AS avg_7d
FROM f
"""


def unusual_sales_days(spark: SparkSession, source) -> DataFrame:
    """Days on which a category sold far more or less than on the twelve same weekdays before.

    Items are counted per category and day first; the rest works on that small table.
    """
    t = Tables.of(spark, source)
    sold = (t.items.select("order_id", "product_id")
            .join(t.orders.select("order_id", truncate_date("order_purchase_timestamp").alias("day")), "order_id")
            .join(t.products.select("product_id", F.col("product_category_name").alias("category")), "product_id")
            .groupBy("category", "day").agg(F.count("*").alias("items")))
    path = work_path(spark, "category_days")
    sold.write.parquet(path)
    sold = spark.read.schema(sold.schema).parquet(path)
    first, last = sold.agg(F.min("day"), F.max("day")).first()
    calendar = sold.select("category").distinct().select(
        "category", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"), F.lit(0).alias("items"))
    days = sold.unionByName(calendar).groupBy("category", "day").agg(F.sum("items").alias("items"))
    weeks = Window.partitionBy("category", F.dayofweek("day")).orderBy("day").rowsBetween(-12, -1)

    def median(numbers):
        ordered = F.array_sort(numbers)
        return (F.get(ordered, 5) + F.get(ordered, 6)) / 2.0

    return (days.withColumn("before", F.collect_list("items").over(weeks)).where(F.size("before") == 12)
            .withColumn("usual", median(F.col("before")))
            .withColumn("spread", F.greatest(F.lit(1.0), median(F.transform("before", lambda n: F.abs(n - F.col("usual"))))))
            .where(F.abs(F.col("items") - F.col("usual")) > 5 * F.col("spread"))
            .select("category", "day", "items", "usual", "spread"))


UNUSUAL_SALES_DAYS_SQL = """
WITH s AS (SELECT p.product_category_name AS category, CAST(substr(o.order_purchase_timestamp, 1, 10) AS DATE) AS day
           FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id JOIN shop_products p ON i.product_id = p.product_id),
c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM s),
g AS (SELECT k.category, c.day, (SELECT count(*) FROM s WHERE s.day = c.day AND s.category IS NOT DISTINCT FROM k.category) AS items
      FROM (SELECT DISTINCT category FROM s) k, c),
w AS (SELECT *, list(items) OVER (PARTITION BY category, dayofweek(day) ORDER BY day ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS b
      FROM g),
u AS (SELECT *, list_median(b) AS usual FROM w WHERE len(b) = 12),
d AS (SELECT *, greatest(1, list_median(list_transform(b, lambda x: abs(x - usual)))) AS spread FROM u)
SELECT category, day, items, usual, spread FROM d WHERE abs(items - usual) > 5 * spread
"""
