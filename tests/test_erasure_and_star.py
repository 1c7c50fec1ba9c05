"""Erased persons and the star schema: laws that hold over the given tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from orderflow.plans import erasure, history, star
from orderflow.plans.fact import build_order_fact
from orderflow.sinks.tablesets import TableSet
from orderflow.sources.tables import Tables


def rows(df, *without):
    return Counter(tuple(r) for r in df.drop(*without).collect())


def test_erased_persons_leave_no_rows_and_a_second_run_erases_nothing(spark, scratch_dir):
    t, path = Tables(spark, data_dir("sf0.001")), f"{scratch_dir}/kept"
    persons = t.customers.orderBy("customer_unique_id").select("customer_unique_id").limit(40).cache()
    first = {r.table_name: r for r in erasure.erase_customers(spark, t, persons, path).collect()}
    assert first["shop_customers"].rows_erased >= 40 and min(r.rows_erased for r in first.values()) > 0
    left = TableSet(spark, path).read()
    for name in erasure.PERSONAL_TABLES:
        assert left[name].columns == t[name].columns and not rows(left[name]) - rows(t[name])
    rebuilt = build_order_fact(t.with_frames(**{n: left[n] for n in erasure.PERSONAL_TABLES}))
    assert rows(rebuilt, "partition_date") == rows(left["order_fact"], "partition_date")
    again = erasure.erase_customers(spark, t, persons, path).collect()
    assert {(r.table_name, r.rows_erased, r.rows_left) for r in again} == {(n, 0, r.rows_left) for n, r in first.items()}


def test_reviews_name_erased_orders_in_any_case_and_unknown_customers_stay(spark, scratch_dir):
    t = Tables(spark, data_dir("sf0.001"))
    own = t.with_frames(
        shop_customers=spark.createDataFrame([("c1", "p1"), ("c2", "p1"), ("c3", "p2"), (None, None)],
                                             "customer_id string, customer_unique_id string"),
        shop_orders=spark.createDataFrame([("oa", "c1"), ("ob", "c2"), ("oc", "c3"), ("od", "gone"), ("oe", None)],
                                          "order_id string, customer_id string"),
        order_reviews=spark.createDataFrame([("OA",), ("ob",), ("OC",), (None,)], "order_id string"))
    left = erasure.without_persons(own, t.items.select("order_id"), spark.createDataFrame([("p1",)], "customer_unique_id string"))
    ids = {name: {r.order_id for r in left[name].collect()} for name in ("shop_orders", "order_reviews")}
    assert ids == {"shop_orders": {"oc", "od", "oe"}, "order_reviews": {"OC", None}}
    assert {r.customer_id for r in left["shop_customers"].collect()} == {"c3", None}


def test_tables_of_a_set_change_together(spark, scratch_dir):
    tables = TableSet(spark, f"{scratch_dir}/set")
    assert tables.read() is None
    tables.replace({"a": spark.range(3), "b": spark.range(5)})
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        tables.replace({"a": spark.range(1), "b": broken})
    assert {name: df.count() for name, df in tables.read().items()} == {"a": 3, "b": 5}


def test_star_is_the_same_landing_by_landing(spark, scratch_dir):
    folder = data_dir("sf0.001")
    lines, day = history.landed_lines(spark, folder), F.to_date("landed_at")
    days = sorted(r[0] for r in lines.select(day).distinct().collect())
    for landed in [*days, days[1]]:  # the second landing once more
        tables = star.load_sales(lines.where(day == F.lit(landed)), f"{scratch_dir}/star", f"{scratch_dir}/history")
    sold = star.sold_items(tables)
    assert rows(sold) == rows(star.sales_star_schema(spark, folder)) and sold.count() == tables["items"].count() > 0
    for name in star.DIMENSIONS:  # each key finds exactly one version
        key = name[:-1] + "_key"
        assert tables[name].count() == tables[name].select(key).distinct().count()
        assert tables["items"].where(f"{key} is not null").join(tables[name], key, "left_anti").isEmpty()
