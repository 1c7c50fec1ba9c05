"""Building blocks shared by the reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import cast_money, epoch_seconds, truncate_date
from orderflow.sources.tables import Tables

SCORES = ["1", "2", "3", "4", "5"]


def customer_rows(t: Tables, *cols: str) -> DataFrame:
    """One row per customer_id (repeated identical customer rows count once).

    Grouping on customer_id alone leaves the result hash-partitioned on the
    join key, so the following join does not shuffle it again.
    """
    return t.customers.groupBy("customer_id").agg(
        *[F.any_value(c).alias(c) for c in cols])


def person_orders(t: Tables, *order_cols: str, customer_cols: tuple[str, ...] = (
        "customer_unique_id",)) -> DataFrame:
    """Orders mapped to persons; orders without a known customer drop out."""
    orders = t.orders.select("order_id", "customer_id", *order_cols)
    return orders.join(customer_rows(t, *customer_cols), "customer_id")


def items_per_order(t: Tables) -> DataFrame:
    """Item count and exact price / freight sums per order_id (decimals)."""
    return t.items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum(cast_money("price")).alias("item_value"),
        F.sum(cast_money("freight_value")).alias("freight_value"))


def payments_per_order(t: Tables) -> DataFrame:
    return t.payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum(cast_money("payment_value")).alias("paid"))


def scored_valid_reviews(t: Tables, *cols: str) -> DataFrame:
    """Valid reviews whose score is exactly one of '1'..'5', score as int, with further ``cols``."""
    return (t.reviews.where((F.length("order_id") == 32) & F.col("review_score").isin(SCORES))
            .select("order_id", F.col("review_score").cast("int").alias("score"), *cols))


def delivered_orders(t: Tables) -> DataFrame:
    """Orders with delivered and estimated timestamps, with their dates and lateness."""
    o = t.orders.where(F.col("order_delivered_customer_date").isNotNull()
                       & F.col("order_estimated_delivery_date").isNotNull())
    return o.select(
        "order_id", "customer_id", "order_purchase_timestamp",
        truncate_date("order_delivered_customer_date").alias("delivered_date"),
        truncate_date("order_estimated_delivery_date").alias("estimated_date"),
    ).withColumn("late", F.col("delivered_date") > F.col("estimated_date"))


def days_between(later: str, earlier: str) -> "F.Column":
    """Fractional days between two timestamp texts (seconds / 86400)."""
    return (epoch_seconds(later) - epoch_seconds(earlier)) / 86400.0


def to_double(c) -> "F.Column":
    return (F.col(c) if isinstance(c, str) else c).cast("double")
