"""Data-quality and reconciliation jobs over the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.columns import cast_money, name_key, truncate_date
from orderflow.plans.common import customer_rows, items_per_order, payments_per_order, scored_valid_reviews
from orderflow.plans.fact import select_valid_reviews
from orderflow.schemas import INPUT_COLUMNS
from orderflow.sources.tables import Tables


def payment_reconciliation(spark: SparkSession, source) -> DataFrame:
    """Orders whose payments differ from items plus freight by more than a cent."""
    t = Tables.of(spark, source)
    due = t.items.groupBy("order_id").agg(
        F.sum(cast_money("price") + cast_money("freight_value")).alias("due"))
    paid = t.payments.groupBy("order_id").agg(F.sum(cast_money("payment_value")).alias("paid"))
    j = t.orders.select("order_id").join(due, "order_id", "left").join(paid, "order_id", "left")
    diff = F.col("paid") - F.col("due")
    kind = (F.when(F.col("paid").isNull() & F.col("due").isNotNull(), "no_payment")
            .when(F.col("due").isNull() & F.col("paid").isNotNull(), "no_items")
            .when(diff > 0, "overpaid").otherwise("underpaid"))
    keep = ((F.col("paid").isNull() != F.col("due").isNull())
            | (F.col("paid").isNotNull() & (F.abs(diff) > F.lit(0.01))))
    return j.where(keep).select("order_id", F.col("due").cast("double"),
                                F.col("paid").cast("double"), diff.cast("double").alias("diff"),
                                kind.alias("kind"))


PAYMENT_RECONCILIATION_SQL = """
WITH d AS (SELECT order_id, sum(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS due
           FROM order_items GROUP BY 1),
p AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS paid FROM order_payments GROUP BY 1),
j AS (SELECT o.order_id, d.due, p.paid FROM shop_orders o LEFT JOIN d ON o.order_id = d.order_id
      LEFT JOIN p ON o.order_id = p.order_id)
SELECT order_id, CAST(due AS DOUBLE) AS due, CAST(paid AS DOUBLE) AS paid,
       CAST(paid - due AS DOUBLE) AS diff,
       CASE WHEN paid IS NULL THEN 'no_payment' WHEN due IS NULL THEN 'no_items'
            WHEN paid - due > 0 THEN 'overpaid' ELSE 'underpaid' END AS kind
FROM j
WHERE (paid IS NULL) <> (due IS NULL) OR (paid IS NOT NULL AND due IS NOT NULL AND abs(paid - due) > 0.01)
"""


def _orphans(name: str, refs: DataFrame, ref_col: str, target: DataFrame, key: str) -> DataFrame:
    keys = target.select(F.col(key).alias(ref_col)).distinct()
    bad = refs.select(ref_col).join(keys, ref_col, "left_anti")
    return bad.agg(F.lit(name).alias("check_name"), F.count(F.lit(1)).alias("bad_rows"),
                   F.countDistinct(ref_col).alias("bad_keys"))


def orphan_reference_report(spark: SparkSession, source) -> DataFrame:
    """Per reference check, rows and distinct keys that point at nothing."""
    t = Tables.of(spark, source)
    parts = [
        _orphans("items_order", t.items, "order_id", t.orders, "order_id"),
        _orphans("items_product", t.items, "product_id", t.products, "product_id"),
        _orphans("items_seller", t.items, "seller_id", t.sellers, "seller_id"),
        _orphans("payments_order", t.payments, "order_id", t.orders, "order_id"),
        _orphans("reviews_order", select_valid_reviews(t.reviews), "order_id", t.orders,
                 "order_id"),
        _orphans("orders_customer", t.orders, "customer_id", t.customers, "customer_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def _orphan_sql(name, table, col, target, key):
    return (f"SELECT '{name}' AS check_name, count(*) AS bad_rows, count(DISTINCT {col}) AS bad_keys "
            f"FROM {table} r WHERE NOT EXISTS (SELECT 1 FROM {target} x WHERE x.{key} = r.{col})")


ORPHAN_REFERENCE_REPORT_SQL = "\nUNION ALL\n".join([
    _orphan_sql("items_order", "order_items", "order_id", "shop_orders", "order_id"),
    _orphan_sql("items_product", "order_items", "product_id", "shop_products", "product_id"),
    _orphan_sql("items_seller", "order_items", "seller_id", "shop_sellers", "seller_id"),
    _orphan_sql("payments_order", "order_payments", "order_id", "shop_orders", "order_id"),
    _orphan_sql("reviews_order", "(SELECT * FROM order_reviews WHERE length(order_id) = 32)",
                "order_id", "shop_orders", "order_id"),
    _orphan_sql("orders_customer", "shop_orders", "customer_id", "shop_customers", "customer_id"),
])


def duplicate_row_report(spark: SparkSession, source) -> DataFrame:
    """Rows, distinct rows and exact repeats in each of the seven typed tables."""
    t = Tables.of(spark, source)
    parts = []
    for name in INPUT_COLUMNS:
        df = t[name]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(groups.agg(F.lit(name).alias("table_name"),
                                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                                F.count(F.lit(1)).alias("distinct_rows")))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS distinct_rows, "
    f"(SELECT count(*) FROM {n}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS repeated"
    for n in INPUT_COLUMNS)


def order_level_fact(spark: SparkSession, source) -> DataFrame:
    """One row per order with additive measures, so money is never repeated by fan-out."""
    t = Tables.of(spark, source)
    reviews = scored_valid_reviews(t).groupBy("order_id").agg(F.avg("score").alias("review_avg"))
    j = (t.orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
         .join(customer_rows(t, "customer_unique_id", "customer_state"), "customer_id", "left")
         .join(items_per_order(t), "order_id", "left")
         .join(payments_per_order(t), "order_id", "left")
         .join(reviews, "order_id", "left"))
    return j.select(
        "order_id", "customer_id", "customer_unique_id", "customer_state", "order_status",
        truncate_date("order_purchase_timestamp").alias("purchase_date"),
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("item_value", F.lit(0)).cast("double").alias("item_value"),
        F.coalesce(F.col("freight_value"), F.lit(0)).cast("double").alias("freight"),
        F.coalesce("n_payments", F.lit(0)).cast("bigint").alias("payments"),
        F.col("paid").cast("double").alias("paid"),
        F.col("review_avg").cast("double"))


ORDER_LEVEL_FACT_SQL = """
WITH c AS (SELECT DISTINCT * FROM shop_customers),
i AS (SELECT order_id, count(*) AS n, sum(CAST(price AS DECIMAL(18,2))) AS v,
             sum(CAST(freight_value AS DECIMAL(18,2))) AS f FROM order_items GROUP BY 1),
p AS (SELECT order_id, count(*) AS n, sum(CAST(payment_value AS DECIMAL(18,2))) AS v
      FROM order_payments GROUP BY 1),
r AS (SELECT order_id, avg(CAST(review_score AS INTEGER)) AS a FROM order_reviews
      WHERE length(order_id) = 32 AND review_score IN ('1','2','3','4','5') GROUP BY 1)
SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_state, o.order_status,
       CAST(substr(o.order_purchase_timestamp, 1, 10) AS DATE) AS purchase_date,
       coalesce(i.n, 0) AS items, CAST(coalesce(i.v, 0) AS DOUBLE) AS item_value,
       CAST(coalesce(i.f, 0) AS DOUBLE) AS freight, coalesce(p.n, 0) AS payments,
       CAST(p.v AS DOUBLE) AS paid, r.a AS review_avg
FROM shop_orders o LEFT JOIN c ON o.customer_id = c.customer_id
LEFT JOIN i ON o.order_id = i.order_id LEFT JOIN p ON o.order_id = p.order_id
LEFT JOIN r ON o.order_id = r.order_id
"""


def city_spelling_variants(spark: SparkSession, source) -> DataFrame:
    """Customer city spellings that name the same place.

    Cities are compared by a key (trimmed, lower case, accents removed) within
    their state. One row per state and key: how many raw spellings and
    customer rows it has, and the most common spelling (ties: smallest text),
    a candidate for the cleaned name.
    """
    t = Tables.of(spark, source)
    c = t.customers.select("customer_state", "customer_city",
                           name_key("customer_city").alias("city_key"))
    spellings = c.groupBy("customer_state", "city_key", "customer_city").agg(
        F.count(F.lit(1)).alias("n"))
    return spellings.groupBy("customer_state", "city_key").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").cast("bigint").alias("customers"),
        F.min_by("customer_city", F.struct(-F.col("n"), F.col("customer_city"))).alias(
            "canonical"))


CITY_SPELLING_VARIANTS_SQL = """
WITH s AS (SELECT customer_state, strip_accents(lower(trim(customer_city))) AS city_key,
                  customer_city, count(*) AS n
           FROM shop_customers GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_state, city_key
                                   ORDER BY n DESC, customer_city) AS rn FROM s)
SELECT customer_state, city_key, count(*) AS spellings, CAST(sum(n) AS BIGINT) AS customers,
       max(CASE WHEN rn = 1 THEN customer_city END) AS canonical
FROM r GROUP BY 1, 2
"""


def _shorter_by_one(name):
    """The name without each one of its characters."""
    return F.transform(F.filter(F.sequence(F.lit(0), F.length(name)), lambda i: i > 0), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def city_typing_errors(spark: SparkSession, source) -> DataFrame:
    """City names within two typing errors of a commoner name in the same state, with that name.

    Two names at most two edits apart become equal when up to two characters are taken out of
    each, so only names that share such a shortened form are compared.
    """
    t = Tables.of(spark, source)
    rows = t.customers.select(F.col("customer_state").alias("state"), F.col("customer_city").alias("city")).unionByName(
        t.sellers.select(F.col("seller_state").alias("state"), F.col("seller_city").alias("city")))
    clean = name_key(F.regexp_replace("city", r"(?U)^\s+|\s+$", ""))
    names = rows.select("state", clean.alias("city")).where("state is not null and city <> ''").groupBy(
        "state", "city").agg(F.count("*").alias("n"))
    one = _shorter_by_one(F.col("city"))
    forms = names.select("*", F.explode(F.array_distinct(F.concat(
        F.array("city"), one, F.flatten(F.transform(one, _shorter_by_one))))).alias("form"))
    other = forms.select("state", "form", F.col("city").alias("suggestion"), F.col("n").alias("suggestion_rows"))
    pairs = forms.join(other, ["state", "form"]).where(F.col("suggestion_rows") > F.col("n")).drop("form").distinct()
    best = F.struct("distance", (-F.col("suggestion_rows")).alias("rows"), "suggestion")
    return (pairs.withColumn("distance", F.levenshtein("city", "suggestion")).where("distance <= 2")
            .groupBy("state", "city").agg(F.first("n").alias("name_rows"), F.min(best).alias("best"))
            .select("state", "city", "name_rows", "best.suggestion", (-F.col("best.rows")).alias("suggestion_rows"),
                    "best.distance"))


CITY_TYPING_ERRORS_SQL = """
WITH r AS (SELECT customer_state AS state, customer_city AS city FROM shop_customers
           UNION ALL SELECT seller_state, seller_city FROM shop_sellers),
n AS (SELECT state, strip_accents(lower(trim(city))) AS city, count(*) AS n FROM r
      WHERE state IS NOT NULL AND trim(city) <> '' GROUP BY 1, 2),
p AS (SELECT a.state, a.city, a.n AS name_rows, b.city AS suggestion, b.n AS suggestion_rows,
             CAST(levenshtein(a.city, b.city) AS INTEGER) AS distance
      FROM n a JOIN n b ON a.state = b.state AND b.n > a.n WHERE levenshtein(a.city, b.city) <= 2)
SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY state, city ORDER BY distance, suggestion_rows DESC, suggestion) = 1
"""
