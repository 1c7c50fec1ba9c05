"""Jobs over the landing history: the fact kept up to date, compared between days, and past order states."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.operators.quality import enforce_required
from orderflow.plans.fact import build_order_fact
from orderflow.plans.ingest import VERSION, checked_lines, typed_extract
from orderflow.schemas import FACT_COLUMNS, INPUT_COLUMNS, REQUIRED_FACT_COLUMNS, fact_schema
from orderflow.session import work_path
from orderflow.sinks.buckets import BucketTable
from orderflow.sinks.latest import latest_per_key
from orderflow.sources.lines import mark_headers, with_fields
from orderflow.sources.tables import Tables

# Of these tables only the latest version of each id counts; of the others every line.
VERSIONED = {"shop_orders": "order_id", "shop_customers": "customer_id", "shop_sellers": "seller_id",
             "shop_products": "product_id"}
_HISTORY = ("extract string, file_name string, line_no bigint, is_data boolean, fields array<string>, n_fields int, "
            "landed_at timestamp, line_id bigint, landed_day date")


def landed_lines(spark: SparkSession, source) -> DataFrame:
    """All landed lines: the first extract files and the updates that followed."""
    t = Tables.of(spark, source)
    return reduce(DataFrame.unionByName, [
        t[name].withColumn("landed_at", F.col("landed_at").cast("timestamp")) for name in ("extract_lines", "extract_updates")])


def add_to_history(lines: DataFrame, path: str) -> DataFrame:
    """Parse newly landed files into the history at ``path`` and return all of it.

    The history is stored by landing day and extract. Adding a day again replaces it.
    """
    parsed = with_fields(mark_headers(lines)).withColumn("is_data", ~F.col("is_header") & (F.col("line") != ""))
    (checked_lines(parsed, "landed_at", "line_id").withColumn("landed_day", F.to_date("landed_at"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("landed_day", "extract").parquet(path))
    return lines.sparkSession.read.schema(_HISTORY).parquet(path)


def _only(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``key`` is among the values of ``wanted``'s single column."""
    return rows.join(wanted.toDF(key).distinct(), key, "left_semi")


def _current(rows: DataFrame, table: str) -> DataFrame:
    """The latest version of each id, as the table's own columns."""
    key = VERSIONED[table]
    return latest_per_key(rows.where(F.col(key).isNotNull()), key, VERSION).select(*INPUT_COLUMNS[table])


def touched_orders(history: DataFrame, day: dt.date) -> DataFrame:
    """Ids of the orders that a line landed on ``day`` names, directly or by customer, seller or product."""
    known, new = history.where(F.col("landed_day") <= F.lit(day)), history.where(F.col("landed_day") == F.lit(day))
    orders, items = typed_extract(known, "shop_orders", tuple(VERSION)), typed_extract(known, "order_items")
    changed = {t: typed_extract(new, t).select(key) for t, key in VERSIONED.items()}
    moved = _only(orders, "customer_id", changed["shop_customers"]).select("order_id")
    of_customers = _only(_current(_only(orders, "order_id", moved), "shop_orders"), "customer_id", changed["shop_customers"])
    parts = [changed["shop_orders"], of_customers.select("order_id")]
    parts += [typed_extract(new, t).select("order_id") for t in ("order_items", "order_payments", "order_reviews")]
    parts += [_only(items, VERSIONED[t], changed[t]).select("order_id") for t in ("shop_sellers", "shop_products")]
    return reduce(DataFrame.unionByName, parts).where(F.col("order_id").isNotNull()).distinct()


def tables_on(history: DataFrame, day: dt.date, orders: DataFrame | None = None) -> Tables:
    """The seven inputs as known at the end of ``day``; of the given ``orders`` only, if any."""
    known = history.where(F.col("landed_day") <= F.lit(day))
    rows = {t: typed_extract(known, t, tuple(VERSION) if t in VERSIONED else ()) for t in INPUT_COLUMNS}
    if orders is not None:
        for t in ("shop_orders", "order_items", "order_payments", "order_reviews"):
            rows[t] = _only(rows[t], "order_id", orders)
    rows["shop_orders"] = _current(rows["shop_orders"], "shop_orders")
    if orders is not None:  # versions of the few ids in use, not of whole dimensions
        for t, users in (("shop_customers", "shop_orders"), ("shop_sellers", "order_items"), ("shop_products", "order_items")):
            rows[t] = _only(rows[t], VERSIONED[t], rows[users].select(VERSIONED[t]))
    for t in ("shop_customers", "shop_sellers", "shop_products"):
        rows[t] = _current(rows[t], t)
    return Tables(history.sparkSession, frames=rows)


def load_touched_orders(history: DataFrame, table_path: str, day: dt.date) -> None:
    """Rebuild the fact rows of the orders touched on ``day`` and replace just those in the table.

    A missing required value fails the load and leaves the table as it was; a load that is
    run again changes nothing.
    """
    spark = history.sparkSession
    path = work_path(spark, "touched_orders")
    touched_orders(history, day).write.parquet(path)
    touched = spark.read.schema("order_id string").parquet(path)
    rows = enforce_required(build_order_fact(tables_on(history, day, touched), day), REQUIRED_FACT_COLUMNS)
    BucketTable(spark, table_path).update(
        touched, "order_id", lambda old: old.join(touched, "order_id", "left_anti").select(*FACT_COLUMNS).unionByName(rows),
        fact_schema())


def order_fact_incremental(spark: SparkSession, source, table_path: str | None = None,
                           history_path: str | None = None) -> DataFrame:
    """Bring the fact up to date with one load per landing day and return the whole table.

    With the paths of an earlier run, days already loaded are loaded again to the same rows.
    """
    lines = landed_lines(spark, source)
    table, history = table_path or work_path(spark, "current_fact"), history_path or work_path(spark, "landing_history")
    day = F.to_date("landed_at")
    for (loaded,) in lines.select(day).distinct().orderBy(day).collect():
        landed = add_to_history(lines.where(day == F.lit(loaded)), history)
        load_touched_orders(landed, table, loaded)
    rows = BucketTable(spark, table).read()
    return spark.createDataFrame([], fact_schema()) if rows is None else rows


def compare_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct fact rows, but for their partition date, of which two loads hold different numbers.

    Both loads are counted in one grouping, so equal rows are never joined with each other.
    """
    columns = [c for c in FACT_COLUMNS if c != "partition_date"]
    both = before.select(*columns, F.lit(1).alias("_before")).unionByName(after.select(*columns, F.lit(0).alias("_before")))
    return both.groupBy(*columns).agg(
        F.sum("_before").alias("copies_before"), F.sum(1 - F.col("_before")).alias("copies_after")).where(
        F.col("copies_before") != F.col("copies_after"))


def fact_load_diff(spark: SparkSession, source, before: str = "2021-12-28", after: str = "2022-01-11") -> DataFrame:
    """What changed in the fact between two landing days: rows that came, went or changed their number."""
    history = add_to_history(landed_lines(spark, source), work_path(spark, "landing_history"))
    return compare_facts(*(build_order_fact(tables_on(history, dt.date.fromisoformat(day)), day) for day in (before, after)))


def order_state_at_payment(spark: SparkSession, source) -> DataFrame:
    """Each landed payment with the order version that was current at that moment.

    Versions and payments of an order pass by once in landing order, so no payment is
    paired with every version.
    """
    parsed = with_fields(mark_headers(landed_lines(spark, source))).where(~F.col("is_header") & (F.col("line") != ""))
    kept = ("line_id", *VERSION)
    staged = parsed.withColumn("is_data", F.lit(True))
    payments = typed_extract(staged, "order_payments", kept).select(*kept, "order_id", "payment_value", F.lit(1).alias("kind"))
    versions = typed_extract(staged, "shop_orders", kept).where(F.col("order_id").isNotNull()).select(
        *kept, "order_id", "order_status", F.col("landed_at").alias("state_landed_at"), F.lit(0).alias("kind"))
    seen = Window.partitionBy("order_id").orderBy("landed_at", "kind", "file_name", "line_no").rowsBetween(
        Window.unboundedPreceding, 0)
    state = F.last(F.when(F.col("kind") == 0, F.struct("order_status", "state_landed_at")), ignorenulls=True).over(seen)
    return (versions.unionByName(payments, allowMissingColumns=True).withColumn("state", state).where("kind = 1")
            .select("line_id", "order_id", F.col("payment_value").cast("double").alias("payment_value"),
                    F.col("landed_at").alias("paid_at"), "state.order_status", "state.state_landed_at"))
