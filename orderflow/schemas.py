"""Layouts of the seven marketplace inputs and the single definition of the order fact."""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of the seven typed inputs. Landed CSV extracts carry the same
# columns in the same order, so fields are taken by position from this list.
INPUT_COLUMNS: dict[str, list[str]] = {
    "shop_orders": [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ],
    "order_items": [
        "order_id", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value",
    ],
    "order_payments": [
        "order_id", "payment_sequential", "payment_type", "payment_installments",
        "payment_value",
    ],
    "order_reviews": [
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date", "review_answer_timestamp",
    ],
    "shop_customers": [
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state",
    ],
    "shop_sellers": [
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
    ],
    "shop_products": [
        "product_id", "product_category_name", "product_name_lenght",
        "product_description_lenght", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
    ],
}

# Landed extract name -> the typed table its lines stand for.
EXTRACT_TABLES: dict[str, str] = {
    "orders_extract": "shop_orders",
    "order_items_extract": "order_items",
    "payments_extract": "order_payments",
    "reviews_extract": "order_reviews",
    "customers_extract": "shop_customers",
    "sellers_extract": "shop_sellers",
    "products_extract": "shop_products",
}

ORDER_TIMESTAMPS = [
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
]

# The order fact: (name, Spark SQL type, required). Order is the table's column
# order; "required" columns must hold a value in every loaded row.
FACT_FIELDS: list[tuple[str, str, bool]] = [
    ("partition_date", "date", True),
    ("order_id", "string", True),
    ("order_status", "string", True),
    ("order_purchase_timestamp", "date", False),
    ("order_approved_at", "date", False),
    ("order_delivered_carrier_date", "date", False),
    ("order_delivered_customer_date", "date", False),
    ("order_estimated_delivery_date", "date", False),
    ("payment_sequential", "bigint", True),
    ("payment_type", "string", True),
    ("payment_installments", "bigint", True),
    ("payment_value", "double", True),
    ("review_score", "string", True),
    ("customer_id", "string", True),
    ("customer_city", "string", True),
    ("customer_state", "string", True),
    ("shipping_limit_date", "date", False),
    ("product_id", "string", True),
    ("product_category_name", "string", False),
    ("itens_count", "bigint", True),
    ("price", "double", True),
    ("freight_value", "double", True),
    ("seller_id", "string", True),
    ("seller_city", "string", False),
    ("seller_state", "string", False),
]

FACT_COLUMNS: list[str] = [name for name, _, _ in FACT_FIELDS]
REQUIRED_FACT_COLUMNS: list[str] = [name for name, _, req in FACT_FIELDS if req]
FACT_DATE_COLUMNS: list[str] = [name for name, kind, _ in FACT_FIELDS
                                if kind == "date" and name != "partition_date"]

_SPARK_TYPES = {
    "date": T.DateType(), "string": T.StringType(), "bigint": T.LongType(),
    "double": T.DoubleType(),
}


def fact_schema(nullable_all: bool = True) -> T.StructType:
    """StructType of the fact in table order."""
    return T.StructType([
        T.StructField(name, _SPARK_TYPES[kind], nullable_all or not required)
        for name, kind, required in FACT_FIELDS
    ])


def fact_ddl() -> str:
    """Column list for CREATE TABLE, in fact order."""
    return ", ".join(f"{name} {kind.upper()}" for name, kind, _ in FACT_FIELDS)
