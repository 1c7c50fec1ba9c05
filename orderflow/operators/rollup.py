"""Line-item rollup: count, price sum and freight sum per item group.

The three measures are one fused aggregation over one scan: Spark computes
partial sums on the map side, so a hot group (for example the very large
seller's lines) is combined before the shuffle and never lands whole on one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import exact_sum

ITEM_GROUP_KEY = ["order_id", "product_id", "seller_id", "shipping_limit_date"]


def sum_item_price(items: DataFrame, key: list[str] = ITEM_GROUP_KEY) -> DataFrame:
    """Price sum per group, exact to the cent."""
    return items.groupBy(*key).agg(exact_sum("price").alias("price"))


def count_items(items: DataFrame, key: list[str] = ITEM_GROUP_KEY) -> DataFrame:
    """Rows per group (the item number is not used)."""
    return items.groupBy(*key).agg(F.count(F.lit(1)).alias("itens_count"))


def sum_item_freight(items: DataFrame, key: list[str] = ITEM_GROUP_KEY) -> DataFrame:
    """Freight sum per group, exact to the cent."""
    return items.groupBy(*key).agg(exact_sum("freight_value").alias("freight_value"))


def item_rollup(items: DataFrame, key: list[str] = ITEM_GROUP_KEY) -> DataFrame:
    """One row per group with ``itens_count``, ``price`` and ``freight_value``.

    Groups compare the full shipping-limit text, so two limits on one day stay
    two groups; a NULL key part groups as its own value.
    """
    return items.groupBy(*key).agg(
        F.count(F.lit(1)).alias("itens_count"),
        exact_sum("price").alias("price"),
        exact_sum("freight_value").alias("freight_value"),
    )
