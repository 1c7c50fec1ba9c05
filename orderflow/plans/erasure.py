"""Erase persons from the customer, order, item, payment and review tables and from the order fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.plans.fact import ORDER_FACT_SQL, build_order_fact
from orderflow.schemas import fact_schema
from orderflow.session import work_path
from orderflow.sinks.tablesets import TableSet
from orderflow.sources.tables import Tables

PERSONAL_TABLES = ["shop_customers", "shop_orders", "order_items", "order_payments", "order_reviews"]
REPORT = "table_name string, rows_before long, rows_erased long, rows_left long"


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def persons_with_canceled_orders(t: Tables) -> DataFrame:
    """``customer_unique_id`` of every person with a canceled order."""
    canceled = t.orders.where("order_status = 'canceled'").select("customer_id")
    return t.customers.join(canceled, "customer_id", "left_semi").select("customer_unique_id").distinct()


def without_persons(t: Tables, fact: DataFrame, persons: DataFrame) -> dict[str, DataFrame]:
    """The personal tables and the fact without the ``persons`` (``customer_unique_id``).

    A person's orders are found by the customer ids of the person. A review names its
    order in any case. Rows without an id belong to nobody and stay.
    """
    customers = _saved(t.customers.join(persons, "customer_unique_id", "left_semi").select("customer_id").distinct(),
                       "erased_customers")
    orders = _saved(t.orders.join(customers, "customer_id", "left_semi").select("order_id").distinct(), "erased_orders")
    any_case = orders.select(F.lower("order_id").alias("_erased")).distinct()
    return {
        "shop_customers": t.customers.join(persons, "customer_unique_id", "left_anti").select(t.customers.columns),
        "shop_orders": t.orders.join(customers, "customer_id", "left_anti").select(t.orders.columns),
        "order_items": t.items.join(orders, "order_id", "left_anti").select(t.items.columns),
        "order_payments": t.payments.join(orders, "order_id", "left_anti").select(t.payments.columns),
        "order_reviews": t.reviews.join(any_case, F.lower("order_id") == F.col("_erased"), "left_anti"),
        "order_fact": fact.join(orders, "order_id", "left_anti").select(fact.columns),
    }


def erase_customers(spark: SparkSession, source, persons: DataFrame | None = None, path: str | None = None) -> DataFrame:
    """Write all six tables without the given persons and report the rows of each.

    ``persons`` has a column ``customer_unique_id``; by default it is everyone with a
    canceled order. The tables lie in a ``TableSet`` at ``path``, which starts with those of
    ``source``. All six change at once, so a run that fails leaves every one as it was, and
    a second run with the same list erases nothing.
    """
    given, kept = Tables.of(spark, source), TableSet(spark, path or work_path(spark, "personal_tables"))
    before = kept.read()
    if before is None:
        before = {name: given[name] for name in PERSONAL_TABLES}
        before["order_fact"] = _saved(build_order_fact(given), "fact_before").to(fact_schema())
    t = given.with_frames(**{name: before[name] for name in PERSONAL_TABLES})
    erased = _saved((persons_with_canceled_orders(t) if persons is None else persons).select("customer_unique_id")
                    .where("customer_unique_id is not null").distinct(), "erased_persons")
    left = kept.replace(without_persons(t, before["order_fact"], erased))
    rows = {name: (before[name].count(), left[name].count()) for name in left}
    return spark.createDataFrame([(name, b, b - a, a) for name, (b, a) in rows.items()], REPORT)


ERASE_CUSTOMERS_SQL = f"""
WITH persons AS (SELECT customer_unique_id FROM shop_customers WHERE customer_unique_id IS NOT NULL AND customer_id IN (
                 SELECT customer_id FROM shop_orders WHERE order_status = 'canceled')),
customers AS (SELECT customer_id FROM shop_customers WHERE customer_unique_id IN (FROM persons)),
orders AS (SELECT order_id FROM shop_orders WHERE customer_id IN (FROM customers)),
marked AS (
  SELECT 'shop_customers' AS table_name, customer_unique_id IN (FROM persons) AS gone FROM shop_customers
  UNION ALL SELECT 'shop_orders', customer_id IN (FROM customers) FROM shop_orders
  UNION ALL SELECT 'order_items', order_id IN (FROM orders) FROM order_items
  UNION ALL SELECT 'order_payments', order_id IN (FROM orders) FROM order_payments
  UNION ALL SELECT 'order_reviews', lower(order_id) IN (SELECT lower(order_id) FROM orders) FROM order_reviews
  UNION ALL SELECT 'order_fact', order_id IN (FROM orders) FROM ({ORDER_FACT_SQL}) f)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (gone) AS rows_erased,
       count(*) - count(*) FILTER (gone) AS rows_left
FROM marked GROUP BY table_name
"""
