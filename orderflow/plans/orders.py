"""Jobs about single orders: what the fact leaves out, their backlog, versions and payments per seller."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import cast_money, composite_key, split_fields, truncate_date
from orderflow.plans.fact import select_valid_reviews
from orderflow.plans.ingest import PARSE_EXTRACT_LINES_SQL, VERSION, landed_versions
from orderflow.schemas import INPUT_COLUMNS
from orderflow.sources.tables import Tables

ITEM_KEY = ["order_id", "product_id", "seller_id", "shipping_limit_date"]


def item_group_keys(spark: SparkSession, source) -> DataFrame:
    """Each item's group key packed into one comma-joined text, and read back from it."""
    packed = Tables.of(spark, source).items.select(composite_key(*ITEM_KEY).alias("item_key"))
    parts = split_fields("item_key")
    return packed.select("item_key", *[F.get(parts, i).alias(c) for i, c in enumerate(ITEM_KEY)])


ITEM_GROUP_KEYS_SQL = """
SELECT k AS item_key, string_split(k, ',')[1] AS order_id, string_split(k, ',')[2] AS product_id,
       string_split(k, ',')[3] AS seller_id, string_split(k, ',')[4] AS shipping_limit_date
FROM (SELECT concat_ws(',', order_id, product_id, seller_id, shipping_limit_date) AS k FROM order_items)
"""


# --- orders that the fact leaves out ----------------------------------------------

def _found(ids: DataFrame, flag: str) -> DataFrame:
    return ids.distinct().withColumn(flag, F.lit(True))


def orders_missing_from_fact(spark: SparkSession, source) -> DataFrame:
    """Orders without a row in the order fact, why, and the item value lost with them."""
    t = Tables.of(spark, source)
    items = (t.items.select("order_id", "product_id", "seller_id", "price", "freight_value")
             .join(_found(t.sellers.select("seller_id"), "_seller"), "seller_id", "left")
             .join(_found(t.products.select("product_id"), "_product"), "product_id", "left")
             .groupBy("order_id").agg(
                 F.sum(cast_money("price") + cast_money("freight_value")).alias("_value"),
                 F.max(F.col("_seller").isNotNull() & F.col("_product").isNotNull()).alias("_known")))
    reasons = {
        "no_review": F.col("_review").isNull(),
        "no_payment": F.col("_payment").isNull(),
        "no_customer": F.col("_customer").isNull(),
        "no_items": F.col("_known").isNull(),
        "no_known_item": F.coalesce(~F.col("_known"), F.lit(False)),
    }
    return (t.orders.select("order_id", "customer_id", "order_status")
            .join(_found(t.customers.select("customer_id"), "_customer"), "customer_id", "left")
            .join(_found(select_valid_reviews(t.reviews).select("order_id"), "_review"), "order_id", "left")
            .join(_found(t.payments.select("order_id"), "_payment"), "order_id", "left")
            .join(items, "order_id", "left")
            .select("order_id", "order_status", *[c.alias(name) for name, c in reasons.items()],
                    F.coalesce("_value", F.lit(0)).cast("double").alias("lost_value"))
            .where(" or ".join(reasons)))


ORDERS_MISSING_FROM_FACT_SQL = """
WITH i AS (
  SELECT order_id, sum(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS value,
         bool_or(seller_id IN (SELECT seller_id FROM shop_sellers)
                 AND product_id IN (SELECT product_id FROM shop_products)) AS known
  FROM order_items GROUP BY 1),
r AS (
  SELECT o.order_id, o.order_status,
         NOT EXISTS (SELECT 1 FROM order_reviews v
                     WHERE v.order_id = o.order_id AND length(v.order_id) = 32) AS no_review,
         NOT EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = o.order_id) AS no_payment,
         NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id) AS no_customer,
         i.order_id IS NULL AS no_items, coalesce(NOT i.known, false) AS no_known_item,
         CAST(coalesce(i.value, 0) AS DOUBLE) AS lost_value
  FROM shop_orders o LEFT JOIN i ON i.order_id = o.order_id)
SELECT * FROM r WHERE no_review OR no_payment OR no_customer OR no_items OR no_known_item
"""


# --- open orders per calendar day ---------------------------------------------------

def daily_order_backlog(spark: SparkSession, source) -> DataFrame:
    """Orders still open at the end of each calendar day, by the stage they wait in.

    Each order adds one where it enters a stage and takes one away where it leaves,
    so the work does not grow with the days an order stays open. Only the totals per
    day, one row each, are summed up in calendar order.
    """
    orders = Tables.of(spark, source).orders
    day = {name: truncate_date(c) for name, c in {
        "bought": "order_purchase_timestamp", "approved": "order_approved_at",
        "handed": "order_delivered_carrier_date", "arrived": "order_delivered_customer_date",
        "promised": "order_estimated_delivery_date"}.items()}
    dated = orders.select("order_status", *[c.alias(name) for name, c in day.items()])
    bought, approved, handed, arrived = map(F.col, ("bought", "approved", "handed", "arrived"))
    due = F.date_add("promised", 1)

    def reached(since: Column) -> Column:
        return F.when(since.isNotNull(), F.greatest(bought, since))
    spans = {  # from the first day of the stage to the day after its last; null: it never begins or ends
        "open_orders": (bought, arrived),
        "awaiting_approval": (bought, F.least(approved, handed, arrived)),
        "awaiting_carrier": (reached(approved), F.least(handed, arrived)),
        "in_transit": (reached(handed), arrived),
        "overdue": (reached(due), arrived),
    }
    changes = []
    for stage, (start, end) in spans.items():
        lasts = F.coalesce(start < end, start.isNotNull())
        for at, change in ((start, 1), (end, -1)):
            changes.append(F.struct(F.when(lasts, at).alias("day"), F.lit(stage).alias("stage"),
                                    F.lit(change).alias("change")))
    left_out = F.col("order_status").isin("canceled", "unavailable") | (
        (F.col("order_status") == "delivered") & arrived.isNull())
    per_day = (dated.where(~left_out).select(F.inline(F.array(*changes))).where("day is not null")
               .groupBy("day").agg(*[F.sum(F.when(F.col("stage") == s, F.col("change"))).alias(s) for s in spans]))
    calendar = dated.agg(F.min("bought").alias("a"), F.max("bought").alias("b")).where(
        "a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(per_day, "day", "left").select(
        "day", *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).cast("bigint").alias(s) for s in spans])


DAILY_ORDER_BACKLOG_SQL = """
WITH o AS (
  SELECT order_status, CAST(substr(order_purchase_timestamp, 1, 10) AS DATE) AS p,
         CAST(substr(order_approved_at, 1, 10) AS DATE) AS a,
         CAST(substr(order_delivered_carrier_date, 1, 10) AS DATE) AS c,
         CAST(substr(order_delivered_customer_date, 1, 10) AS DATE) AS d,
         CAST(substr(order_estimated_delivery_date, 1, 10) AS DATE) AS e FROM shop_orders),
days AS (SELECT CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 DAY)) AS DATE) AS day FROM o),
kept AS (SELECT * FROM o WHERE order_status NOT IN ('canceled', 'unavailable')
         AND NOT (order_status = 'delivered' AND d IS NULL))
SELECT day, count(p) AS open_orders,
       count(p) FILTER (WHERE NOT coalesce(c <= day, false) AND NOT coalesce(a <= day, false)) AS awaiting_approval,
       count(p) FILTER (WHERE NOT coalesce(c <= day, false) AND a <= day) AS awaiting_carrier,
       count(p) FILTER (WHERE c <= day) AS in_transit, count(p) FILTER (WHERE e < day) AS overdue
FROM days LEFT JOIN kept ON p <= day AND (d IS NULL OR d > day) GROUP BY day
"""


# --- payments per seller --------------------------------------------------------------

def payment_split_by_seller(spark: SparkSession, source) -> DataFrame:
    """What was paid for each order, split among its sellers in proportion to their items.

    Shares are whole cents and add up to the payments: cents left over after cutting
    down go to the sellers with the largest cut-off parts, ties to the smaller id.
    """
    t = Tables.of(spark, source)

    def cents(money: Column) -> Column:
        return (money * 100).cast("decimal(18,0)")
    due = t.items.groupBy("order_id", "seller_id").agg(
        cents(F.sum(cast_money("price") + cast_money("freight_value"))).alias("due"))
    paid = t.payments.groupBy("order_id").agg(cents(F.sum(cast_money("payment_value"))).alias("paid"))
    order = Window.partitionBy("order_id")
    shares = (due.join(paid, "order_id")
              .withColumn("weight", F.when(F.sum("due").over(order) == 0, F.lit(1)).otherwise(F.col("due"))
                          .cast("decimal(18,0)"))
              .withColumn("weights", F.sum("weight").over(order).cast("decimal(18,0)"))
              .withColumn("whole", F.expr("(paid * weight) div weights"))
              .withColumn("cut_off", F.expr("(paid * weight) % weights"))
              .withColumn("left_over", F.col("paid") - F.sum("whole").over(order))
              .withColumn("place", F.row_number().over(order.orderBy(F.desc("cut_off"), "seller_id"))))
    share = F.col("whole") + (F.col("place") <= F.col("left_over")).cast("int")
    return shares.select("order_id", "seller_id", (F.col("due") / 100).cast("double").alias("due"),
                         (share.cast("decimal(18,0)") / 100).cast("double").alias("paid_share"))


PAYMENT_SPLIT_BY_SELLER_SQL = """
WITH i AS (SELECT order_id, seller_id, CAST(sum(CAST(price AS DECIMAL(18,2))
                  + CAST(freight_value AS DECIMAL(18,2))) * 100 AS HUGEINT) AS due
           FROM order_items GROUP BY 1, 2),
p AS (SELECT order_id, CAST(sum(CAST(payment_value AS DECIMAL(18,2))) * 100 AS HUGEINT) AS paid
      FROM order_payments GROUP BY 1),
w AS (SELECT i.*, paid, CASE WHEN sum(due) OVER (PARTITION BY i.order_id) = 0 THEN 1 ELSE due END AS weight
      FROM i JOIN p ON i.order_id = p.order_id),
s AS (SELECT *, CAST(sum(weight) OVER (PARTITION BY order_id) AS HUGEINT) AS weights FROM w),
c AS (SELECT *, (paid * weight) // weights AS whole, (paid * weight) % weights AS cut_off FROM s),
r AS (SELECT *, paid - sum(whole) OVER (PARTITION BY order_id) AS left_over,
             row_number() OVER (PARTITION BY order_id ORDER BY cut_off DESC, seller_id) AS place FROM c)
SELECT order_id, seller_id, due / 100.0 AS due,
       (whole + CASE WHEN place <= left_over THEN 1 ELSE 0 END) / 100.0 AS paid_share FROM r
"""


# --- landed versions of orders --------------------------------------------------------

def order_version_history(spark: SparkSession, source) -> DataFrame:
    """Every landed version of each order with the time span in which it was current.

    A version that repeats the one before it is left out, so files that are applied
    again change nothing.
    """
    t = Tables.of(spark, source)
    columns = INPUT_COLUMNS["shop_orders"]
    lines = t["extract_lines"].unionByName(t["extract_updates"])
    landed = landed_versions(lines, "orders_extract", columns).where(F.col("order_id").isNotNull())
    in_order = Window.partitionBy("order_id").orderBy(*VERSION)
    before = F.col("_before")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(before[c]), F.lit(c)) for c in columns]))
    kept = (landed.withColumn("_before", F.lag(F.struct(*columns)).over(in_order))
            .withColumn("changed_columns", F.when(before.isNull(), F.array().cast("array<string>")).otherwise(changed))
            .where(before.isNull() | (F.size("changed_columns") > 0)))
    valid_from = F.col("landed_at").cast("timestamp")
    return kept.select(
        "order_id", F.row_number().over(in_order).cast("bigint").alias("version_no"), *columns[1:],
        valid_from.alias("valid_from"), F.lead(valid_from).over(in_order).alias("valid_to"), "changed_columns")


def _version_history_sql() -> str:
    columns = INPUT_COLUMNS["shop_orders"]
    picks = ", ".join(f"nullif(fields[{i + 1}], '') AS {c}" for i, c in enumerate(columns))
    changes = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER o THEN '{c}' END" for c in columns)
    return f"""
WITH both_tables AS (SELECT * FROM extract_lines UNION ALL SELECT * FROM extract_updates),
parsed AS ({PARSE_EXTRACT_LINES_SQL.replace("extract_lines", "both_tables")}),
v AS (SELECT {picks}, l.landed_at, p.file_name, p.line_no
      FROM parsed p JOIN both_tables l ON p.line_id = l.line_id WHERE p.extract = 'orders_extract'),
c AS (SELECT *, row_number() OVER o AS n, list_filter([{changes}], lambda x: x IS NOT NULL) AS changed
      FROM v WHERE order_id IS NOT NULL WINDOW o AS (PARTITION BY order_id ORDER BY landed_at, file_name, line_no))
SELECT order_id, row_number() OVER o AS version_no, {", ".join(columns[1:])}, landed_at AS valid_from,
       lead(landed_at) OVER o AS valid_to, CASE WHEN n = 1 THEN [] ELSE changed END AS changed_columns
FROM c WHERE n = 1 OR len(changed) > 0
WINDOW o AS (PARTITION BY order_id ORDER BY landed_at, file_name, line_no)
"""


ORDER_VERSION_HISTORY_SQL = _version_history_sql()
