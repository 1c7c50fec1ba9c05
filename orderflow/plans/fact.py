"""The order fact and its parts.

Plan shape (all joins inner, on exact text):

    order_items -> item groups -> + sellers -> + products ........ item branch
    shop_orders -> + customers -> + valid reviews -> + payments .. order branch
    order branch + item branch on order_id -> 25 fact columns

Item lines are rolled up before any join, so the largest table shrinks first.
The order branch joins customers before the order_id joins, so reviews,
payments and the item branch are all joined on one key and the plan shuffles
each input once on order_id. Dimension tables grow with the data, so no side is
forced into a broadcast; adaptive execution broadcasts a side only when its
measured size is under the threshold and splits skewed partitions (the very
large seller) otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.columns import (
    fill_missing_dates, stamp_partition_date, truncate_date,
)
from orderflow.operators.quality import null_counts
from orderflow.operators.rollup import ITEM_GROUP_KEY, item_rollup as rollup_items
from orderflow.schemas import FACT_COLUMNS, FACT_DATE_COLUMNS, ORDER_TIMESTAMPS, REQUIRED_FACT_COLUMNS
from orderflow.sources.tables import Tables

ORDER_BRANCH_COLUMNS = [
    "order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS, "review_score",
    "payment_sequential", "payment_type", "payment_installments", "payment_value",
    "customer_city", "customer_state",
]


# --- projections --------------------------------------------------------------

def project_sellers(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", "seller_city", "seller_state")


def project_products(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_category_name")


def project_customers(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_city", "customer_state")


def select_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows whose order id has exactly 32 characters, with order id and score."""
    return reviews.where(F.length("order_id") == 32).select("order_id", "review_score")


# --- branches -----------------------------------------------------------------

def build_item_branch(items: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    # Dealt by product before the rollup, so that the groups needn't move again to meet their products.
    groups = rollup_items(items.select(*ITEM_GROUP_KEY, "price", "freight_value").repartition("product_id"))
    return (groups
            .join(project_products(products), "product_id")
            .join(project_sellers(sellers), "seller_id")
            .select("order_id", "product_id", "seller_id", "shipping_limit_date",
                    "itens_count", "price", "freight_value", "seller_city",
                    "seller_state", "product_category_name"))


def build_order_branch(orders: DataFrame, reviews: DataFrame, payments: DataFrame,
                       customers: DataFrame) -> DataFrame:
    base = orders.select("order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS)
    return (base
            .join(project_customers(customers), "customer_id")
            .join(select_valid_reviews(reviews), "order_id")
            .join(payments.select("order_id", "payment_sequential", "payment_type",
                                  "payment_installments", "payment_value"), "order_id")
            .select(*ORDER_BRANCH_COLUMNS))


def project_fact(joined: DataFrame, partition_date: "str | dt.date | None" = None) -> DataFrame:
    """Pick the 25 fact columns in table order and stamp the partition date; dates are dates already."""
    cols = {
        "partition_date": stamp_partition_date(partition_date),
        "payment_sequential": F.col("payment_sequential").cast("bigint"),
        "payment_installments": F.col("payment_installments").cast("bigint"),
        "payment_value": F.col("payment_value").cast("double"),
        "itens_count": F.col("itens_count").cast("bigint"),
    }
    return joined.select(*[cols.get(c, F.col(c)).alias(c) for c in FACT_COLUMNS])


def build_order_fact(t: Tables, partition_date: "str | dt.date | None" = None) -> DataFrame:
    # Dates are cut before the joins, since timestamp texts are most of what an order row would move.
    orders = t.orders.withColumns({c: truncate_date(c) for c in ORDER_TIMESTAMPS})
    order_side = build_order_branch(orders, t.reviews, t.payments, t.customers)
    item_side = build_item_branch(t.items, t.sellers, t.products).withColumn(
        "shipping_limit_date", truncate_date("shipping_limit_date"))
    return project_fact(order_side.join(item_side, "order_id"), partition_date)


# --- jobs (spark, source) -----------------------------------------------------

def item_rollup(spark: SparkSession, source) -> DataFrame:
    """Roll order items up per order, product, seller and exact shipping-limit text."""
    return rollup_items(Tables.of(spark, source).items)


def valid_reviews(spark: SparkSession, source) -> DataFrame:
    """Review rows fit for the fact: order id of exactly 32 characters."""
    return select_valid_reviews(Tables.of(spark, source).reviews)


def item_branch(spark: SparkSession, source) -> DataFrame:
    """Item groups with seller location and product category."""
    t = Tables.of(spark, source)
    return build_item_branch(t.items, t.sellers, t.products)


def order_branch(spark: SparkSession, source) -> DataFrame:
    """Orders with their valid reviews, payments and customer location."""
    t = Tables.of(spark, source)
    return build_order_branch(t.orders, t.reviews, t.payments, t.customers)


def order_fact(spark: SparkSession, source, partition_date=None) -> DataFrame:
    """The 25-column order fact stamped with ``partition_date`` (default today)."""
    return build_order_fact(Tables.of(spark, source), partition_date)


def fact_with_date_fill(spark: SparkSession, source, partition_date=None) -> DataFrame:
    """Order fact where a missing date becomes 2099-12-31."""
    fact = build_order_fact(Tables.of(spark, source), partition_date)
    return fact.select(*[fill_missing_dates(c).alias(c) if c in FACT_DATE_COLUMNS else F.col(c)
                         for c in FACT_COLUMNS])


def build_fact_by_purchase_date(t: Tables) -> DataFrame:
    """Order fact whose partition date is each row's purchase date."""
    fact = build_order_fact(t)
    return fact.withColumn("partition_date", F.col("order_purchase_timestamp")).select(*FACT_COLUMNS)


def write_by_partition_date(fact: DataFrame, path: str) -> None:
    """Write fact rows with one folder per partition_date.

    Rows are range-partitioned on (partition_date, order_id) first: each task
    holds a contiguous run of days, so it writes few files, and a very large
    day (a sales spike) is spread over several tasks instead of one.
    """
    (fact.repartitionByRange("partition_date", "order_id")
     .write.mode("errorifexists").partitionBy("partition_date").parquet(path))


def fact_by_purchase_date(spark: SparkSession, source, path: str | None = None) -> DataFrame:
    """Write the fact partitioned by purchase day and return the rows read back.

    Without ``path`` a fresh folder below the shared checkpoint folder is used.
    """
    from orderflow.session import work_path
    out = path or work_path(spark, "fact_by_purchase_date")
    write_by_partition_date(build_fact_by_purchase_date(Tables.of(spark, source)), out)
    return spark.read.parquet(out).select(*FACT_COLUMNS)


def required_column_report(spark: SparkSession, source, partition_date=None) -> DataFrame:
    """Per required fact column, how many fact rows lack a value."""
    return null_counts(build_order_fact(Tables.of(spark, source), partition_date),
                       REQUIRED_FACT_COLUMNS)


def fact_fanout_check(spark: SparkSession, source) -> DataFrame:
    """Per fact order: fact rows next to orders x payments x reviews x groups x customers.

    Every count is a grouped count on order_id (or customer_id), joined on
    order_id; nothing is expanded to compare.
    """
    t = Tables.of(spark, source)
    fact_rows = build_order_fact(t).groupBy("order_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    order_rows = t.orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("order_rows"))
    payments = t.payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"))
    reviews = select_valid_reviews(t.reviews).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"))
    groups = build_item_branch(t.items, t.sellers, t.products).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("groups"))
    cust_rows = t.customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("customer_rows"))
    # An order id is unique in shop_orders, but a repeated order row
    # would still count each of its customer matches.
    order_customers = (t.orders.select("order_id", "customer_id")
                       .join(cust_rows, "customer_id")
                       .groupBy("order_id").agg(F.max("customer_rows").alias("customer_rows")))
    zero = F.lit(0).cast("bigint")
    return (fact_rows
            .join(order_rows, "order_id", "left")
            .join(payments, "order_id", "left")
            .join(reviews, "order_id", "left")
            .join(groups, "order_id", "left")
            .join(order_customers, "order_id", "left")
            .select("order_id",
                    *[F.coalesce(F.col(c), zero).alias(c) for c in
                      ["order_rows", "payments", "reviews", "groups", "customer_rows"]],
                    "fact_rows"))


# --- reference SQL (DuckDB dialect, tables as views under their names) --------

ITEM_ROLLUP_SQL = """
SELECT order_id, product_id, seller_id, shipping_limit_date,
       count(*) AS itens_count,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS price,
       CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) AS freight_value
FROM order_items
GROUP BY order_id, product_id, seller_id, shipping_limit_date
"""

VALID_REVIEWS_SQL = """
SELECT order_id, review_score FROM order_reviews WHERE length(order_id) = 32
"""

ITEM_BRANCH_SQL = f"""
SELECT g.order_id, g.product_id, g.seller_id, g.shipping_limit_date, g.itens_count,
       g.price, g.freight_value, s.seller_city, s.seller_state, p.product_category_name
FROM ({ITEM_ROLLUP_SQL}) g
JOIN shop_sellers s ON g.seller_id = s.seller_id
JOIN shop_products p ON g.product_id = p.product_id
"""

ORDER_BRANCH_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
       o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date, r.review_score, p.payment_sequential, p.payment_type,
       p.payment_installments, p.payment_value, c.customer_city, c.customer_state
FROM shop_orders o
JOIN ({VALID_REVIEWS_SQL}) r ON o.order_id = r.order_id
JOIN order_payments p ON o.order_id = p.order_id
JOIN shop_customers c ON o.customer_id = c.customer_id
"""


def _fact_select(partition_date_sql: str, date_wrap=lambda e: e) -> str:
    def d(col: str, alias: str) -> str:
        return date_wrap(f"CAST(substr({col}, 1, 10) AS DATE)") + f" AS {alias}"
    return f"""
SELECT {partition_date_sql} AS partition_date, o.order_id, o.order_status,
       {d('o.order_purchase_timestamp', 'order_purchase_timestamp')},
       {d('o.order_approved_at', 'order_approved_at')},
       {d('o.order_delivered_carrier_date', 'order_delivered_carrier_date')},
       {d('o.order_delivered_customer_date', 'order_delivered_customer_date')},
       {d('o.order_estimated_delivery_date', 'order_estimated_delivery_date')},
       CAST(o.payment_sequential AS BIGINT) AS payment_sequential, o.payment_type,
       CAST(o.payment_installments AS BIGINT) AS payment_installments,
       CAST(o.payment_value AS DOUBLE) AS payment_value,
       o.review_score, o.customer_id, o.customer_city, o.customer_state,
       {d('i.shipping_limit_date', 'shipping_limit_date')},
       i.product_id, i.product_category_name, i.itens_count, i.price, i.freight_value,
       i.seller_id, i.seller_city, i.seller_state
FROM ({ORDER_BRANCH_SQL}) o JOIN ({ITEM_BRANCH_SQL}) i ON o.order_id = i.order_id
"""


ORDER_FACT_SQL = _fact_select("current_date")

FACT_WITH_DATE_FILL_SQL = _fact_select(
    "current_date", lambda e: f"coalesce({e}, DATE '2099-12-31')")

FACT_BY_PURCHASE_DATE_SQL = _fact_select(
    "CAST(substr(o.order_purchase_timestamp, 1, 10) AS DATE)")

REQUIRED_COLUMN_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passes FROM ({ORDER_FACT_SQL}) f"
    for c in REQUIRED_FACT_COLUMNS)

FACT_FANOUT_CHECK_SQL = f"""
WITH f AS (SELECT order_id, count(*) AS fact_rows FROM ({ORDER_FACT_SQL}) x GROUP BY order_id),
orows AS (SELECT order_id, count(*) AS order_rows FROM shop_orders GROUP BY order_id),
pay AS (SELECT order_id, count(*) AS payments FROM order_payments GROUP BY order_id),
rev AS (SELECT order_id, count(*) AS reviews FROM ({VALID_REVIEWS_SQL}) v GROUP BY order_id),
grp AS (SELECT order_id, count(*) AS groups FROM ({ITEM_BRANCH_SQL}) b GROUP BY order_id),
cust AS (SELECT o.order_id, max(c.n) AS customer_rows
         FROM shop_orders o JOIN (SELECT customer_id, count(*) AS n FROM shop_customers
                                  GROUP BY customer_id) c ON o.customer_id = c.customer_id
         GROUP BY o.order_id)
SELECT f.order_id, coalesce(orows.order_rows, 0) AS order_rows,
       coalesce(pay.payments, 0) AS payments, coalesce(rev.reviews, 0) AS reviews,
       coalesce(grp.groups, 0) AS groups, coalesce(cust.customer_rows, 0) AS customer_rows,
       f.fact_rows
FROM f LEFT JOIN orows USING (order_id) LEFT JOIN pay USING (order_id)
LEFT JOIN rev USING (order_id) LEFT JOIN grp USING (order_id) LEFT JOIN cust USING (order_id)
"""


# --- the fact's building blocks as jobs ---------------------------------------------

def sum_item_price(spark: SparkSession, source) -> DataFrame:
    """Price sum per item group (order, product, seller, shipping-limit text)."""
    from orderflow.operators.rollup import sum_item_price as op
    return op(Tables.of(spark, source).items)


def count_items(spark: SparkSession, source) -> DataFrame:
    """Rows per item group."""
    from orderflow.operators.rollup import count_items as op
    return op(Tables.of(spark, source).items)


def sum_item_freight(spark: SparkSession, source) -> DataFrame:
    """Freight sum per item group."""
    from orderflow.operators.rollup import sum_item_freight as op
    return op(Tables.of(spark, source).items)


def join_items_sellers(spark: SparkSession, source) -> DataFrame:
    """Item groups with seller location; groups of unknown sellers drop out."""
    t = Tables.of(spark, source)
    return rollup_items(t.items).join(project_sellers(t.sellers), "seller_id")


def join_orders_reviews(spark: SparkSession, source) -> DataFrame:
    """One row per order and valid review; unreviewed orders drop out."""
    t = Tables.of(spark, source)
    return t.orders.join(select_valid_reviews(t.reviews), "order_id")


def join_orders_payments(spark: SparkSession, source) -> DataFrame:
    """Orders with valid reviews, multiplied by their payments."""
    t = Tables.of(spark, source)
    return (t.orders.join(select_valid_reviews(t.reviews), "order_id")
            .join(t.payments, "order_id"))


def cogroup_orders(spark: SparkSession, source) -> DataFrame:
    """Orders, payments and valid reviews co-grouped by order id.

    One row per order id found in any of the three; each side's rows are a
    sorted array (empty when absent), rendered as JSON text so results compare
    as plain values.
    """
    from orderflow.operators.relational import cogroup_by_key
    t = Tables.of(spark, source)
    grouped = cogroup_by_key({
        "orders": t.orders.select("order_id", "customer_id", "order_status"),
        "payments": t.payments.select("order_id", "payment_sequential", "payment_type",
                                      "payment_value"),
        "reviews": select_valid_reviews(t.reviews),
    }, "order_id")
    return grouped.select("order_id", *[F.to_json(c).alias(c)
                                        for c in ["orders", "payments", "reviews"]])


def project_dimensions(spark: SparkSession, source) -> DataFrame:
    """Seller, product and customer projections the fact reads, as one tagged relation."""
    t = Tables.of(spark, source)
    s = project_sellers(t.sellers).select(F.lit("seller").alias("dimension"),
                                          F.col("seller_id").alias("id"),
                                          F.col("seller_city").alias("a"),
                                          F.col("seller_state").alias("b"))
    p = project_products(t.products).select(F.lit("product").alias("dimension"),
                                            F.col("product_id").alias("id"),
                                            F.col("product_category_name").alias("a"),
                                            F.lit(None).cast("string").alias("b"))
    c = project_customers(t.customers).select(F.lit("customer").alias("dimension"),
                                              F.col("customer_id").alias("id"),
                                              F.col("customer_city").alias("a"),
                                              F.col("customer_state").alias("b"))
    return s.unionByName(p).unionByName(c)


SUM_ITEM_PRICE_SQL = """
SELECT order_id, product_id, seller_id, shipping_limit_date,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS price
FROM order_items GROUP BY order_id, product_id, seller_id, shipping_limit_date
"""

COUNT_ITEMS_SQL = """
SELECT order_id, product_id, seller_id, shipping_limit_date, count(*) AS itens_count
FROM order_items GROUP BY order_id, product_id, seller_id, shipping_limit_date
"""

SUM_ITEM_FREIGHT_SQL = """
SELECT order_id, product_id, seller_id, shipping_limit_date,
       CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) AS freight_value
FROM order_items GROUP BY order_id, product_id, seller_id, shipping_limit_date
"""

JOIN_ITEMS_SELLERS_SQL = f"""
SELECT g.seller_id, g.order_id, g.product_id, g.shipping_limit_date, g.itens_count, g.price,
       g.freight_value, s.seller_city, s.seller_state
FROM ({ITEM_ROLLUP_SQL}) g JOIN shop_sellers s ON g.seller_id = s.seller_id
"""

JOIN_ORDERS_REVIEWS_SQL = f"""
SELECT o.*, r.review_score FROM shop_orders o JOIN ({VALID_REVIEWS_SQL}) r ON o.order_id = r.order_id
"""

JOIN_ORDERS_PAYMENTS_SQL = f"""
SELECT o.*, r.review_score, p.payment_sequential, p.payment_type, p.payment_installments,
       p.payment_value
FROM shop_orders o JOIN ({VALID_REVIEWS_SQL}) r ON o.order_id = r.order_id
JOIN order_payments p ON o.order_id = p.order_id
"""

PROJECT_DIMENSIONS_SQL = """
SELECT 'seller' AS dimension, seller_id AS id, seller_city AS a, seller_state AS b FROM shop_sellers
UNION ALL
SELECT 'product', product_id, product_category_name, NULL FROM shop_products
UNION ALL
SELECT 'customer', customer_id, customer_city, customer_state FROM shop_customers
"""
