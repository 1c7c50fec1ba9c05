"""Star schema of sales: versioned sellers, products and customers, and one row per sold item."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import truncate_date
from orderflow.plans.history import add_to_history, landed_lines
from orderflow.plans.ingest import VERSION, typed_extract
from orderflow.session import work_path
from orderflow.sinks.tablesets import TableSet

# Dimension: its input table and id.
DIMENSIONS = {"sellers": ("shop_sellers", "seller_id"), "products": ("shop_products", "product_id"),
              "customers": ("shop_customers", "customer_id")}


def _versions(history: DataFrame, table: str, id_col: str, key: str) -> DataFrame:
    """Every landed version of each id, with ``key``, the id of the line that brought it."""
    rows = typed_extract(history, table, ("line_id", *VERSION)).withColumnRenamed("line_id", key)
    return rows.where(F.col(id_col).isNotNull()).dropDuplicates([key])


def valid_versions(uses: DataFrame, versions: DataFrame, id_col: str, *values: str) -> DataFrame:
    """``uses`` with the ``values`` of the version valid at their ``landed_at``.

    That is the last version landed by then, else the id's first one; without any version
    the values are null. Versions are looked up once per id and landing time, so an id with
    very many uses costs no more than its landings, and its uses are never sorted.
    """
    order = Window.partitionBy(id_col).orderBy("landed_at", "_use", "file_name", "line_no")
    value = F.when(F.col("_use") == 0, F.struct(*values))
    moments = uses.where(F.col(id_col).isNotNull()).select(id_col, "landed_at").distinct().withColumn("_use", F.lit(1))
    found = (versions.select(id_col, *VERSION, *values, F.lit(0).alias("_use"))
             .unionByName(moments, allowMissingColumns=True)
             .withColumn("_valid", F.coalesce(
                 F.last(value, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)),
                 F.first(value, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))))
             .where("_use = 1").select(id_col, "landed_at", *[F.col("_valid")[v].alias(v) for v in values]))
    return uses.join(found, [id_col, "landed_at"], "left")


def build_star(history: DataFrame) -> dict[str, DataFrame]:
    """The tables ``sellers``, ``products``, ``customers`` and ``items`` from all landed lines.

    Each row of ``items`` has the key of one seller, product and customer version, or null
    where none has landed.
    """
    keys = {name: name[:-1] + "_key" for name in DIMENSIONS}
    star = {name: _versions(history, table, id_col, keys[name]) for name, (table, id_col) in DIMENSIONS.items()}
    orders = _versions(history, "shop_orders", "order_id", "order_key").withColumn(
        "purchase_date", truncate_date("order_purchase_timestamp"))
    items = typed_extract(history, "order_items", ("line_id", "landed_at")).select(
        "line_id", "landed_at", "order_id", F.col("order_item_id").try_cast("long").alias("order_item_id"), "seller_id",
        "product_id", F.col("price").cast("double").alias("price"), F.col("freight_value").cast("double").alias("freight_value"))
    items = valid_versions(items, orders, "order_id", "customer_id", "purchase_date")
    for name, (_, id_col) in DIMENSIONS.items():
        items = valid_versions(items, star[name], id_col, keys[name])
    return star | {"items": items}


def sold_items(star: dict[str, DataFrame]) -> DataFrame:
    """The sold items with the seller, product and customer columns that held when they landed."""
    columns = {"sellers": "seller_state", "products": "product_category_name", "customers": "customer_state"}
    rows = reduce(lambda items, d: items.join(star[d].select(d[:-1] + "_key", columns[d]), d[:-1] + "_key", "left"),
                  columns, star["items"])
    return rows.select("line_id", "order_id", "order_item_id", "purchase_date", "customer_id", "customer_state",
                       "seller_id", "seller_state", "product_id", "product_category_name", "price", "freight_value")


def load_sales(lines: DataFrame, path: str, history_path: str) -> dict[str, DataFrame]:
    """Add landed files to the history and bring the star schema at ``path`` up to date.

    Items whose order, seller, product or customer lands later are completed then. The four
    tables change at once; loading a landing again changes nothing.
    """
    return TableSet(lines.sparkSession, path).replace(build_star(add_to_history(lines, history_path)))


def sales_star_schema(spark: SparkSession, source, path: str | None = None, history_path: str | None = None) -> DataFrame:
    """Build the star schema from all landed files and return its sold items."""
    return sold_items(load_sales(landed_lines(spark, source), path or work_path(spark, "sales_star"),
                                 history_path or work_path(spark, "landing_history")))


SALES_STAR_SCHEMA_SQL = """
WITH lines AS (SELECT * FROM extract_lines UNION ALL BY NAME SELECT * FROM extract_updates),
heads AS (SELECT file_name, min(line_no) AS head FROM lines GROUP BY file_name),
parsed AS (SELECT line_id, landed_at, file_name, line_no, regexp_extract(file_name, '([^/]*)_[^_/]*$', 1) AS extract,
                  list_transform(string_split(replace(replace(line, '"', ''), '''', ''), ','), lambda x: nullif(x, '')) AS f
           FROM lines JOIN heads USING (file_name) WHERE line_no <> head AND line <> ''),
versions AS (SELECT extract, f[1] AS id, f, landed_at, row_number() OVER (
                        PARTITION BY extract, f[1] ORDER BY landed_at, file_name, line_no) AS n
             FROM parsed WHERE f[1] IS NOT NULL),
items AS (SELECT row_number() OVER () AS i, * FROM parsed WHERE extract = 'order_items_extract'),
ordered AS (SELECT items.*, o.f AS o FROM items LEFT JOIN versions o ON o.extract = 'orders_extract' AND o.id = items.f[1]
            QUALIFY row_number() OVER (PARTITION BY i ORDER BY coalesce(o.landed_at <= items.landed_at, false) DESC,
                                       CASE WHEN o.landed_at <= items.landed_at THEN -o.n ELSE o.n END) = 1),
sold AS (SELECT ordered.*, s.f AS s FROM ordered LEFT JOIN versions s ON s.extract = 'sellers_extract' AND s.id = ordered.f[4]
         QUALIFY row_number() OVER (PARTITION BY i ORDER BY coalesce(s.landed_at <= ordered.landed_at, false) DESC,
                                    CASE WHEN s.landed_at <= ordered.landed_at THEN -s.n ELSE s.n END) = 1),
named AS (SELECT sold.*, p.f AS p FROM sold LEFT JOIN versions p ON p.extract = 'products_extract' AND p.id = sold.f[3]
          QUALIFY row_number() OVER (PARTITION BY i ORDER BY coalesce(p.landed_at <= sold.landed_at, false) DESC,
                                     CASE WHEN p.landed_at <= sold.landed_at THEN -p.n ELSE p.n END) = 1),
bought AS (SELECT named.*, c.f AS c FROM named LEFT JOIN versions c ON c.extract = 'customers_extract' AND c.id = named.o[2]
           QUALIFY row_number() OVER (PARTITION BY i ORDER BY coalesce(c.landed_at <= named.landed_at, false) DESC,
                                      CASE WHEN c.landed_at <= named.landed_at THEN -c.n ELSE c.n END) = 1)
SELECT line_id, f[1] AS order_id, CAST(f[2] AS BIGINT) AS order_item_id, CAST(left(o[4], 10) AS DATE) AS purchase_date,
       o[2] AS customer_id, c[5] AS customer_state, f[4] AS seller_id, s[4] AS seller_state, f[3] AS product_id,
       p[2] AS product_category_name, CAST(f[6] AS DOUBLE) AS price, CAST(f[7] AS DOUBLE) AS freight_value
FROM bought
"""
