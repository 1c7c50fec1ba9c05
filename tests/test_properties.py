"""Properties of the core operators on generated item rows, and plan shape checks."""

from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from orderflow.operators.relational import cogroup_by_key, inner_join
from orderflow.operators.rollup import item_rollup
from orderflow.plans import fact

ITEM_SCHEMA = ("order_id string, product_id string, seller_id string, "
               "shipping_limit_date string, price double, freight_value double")

keys = st.sampled_from(["a", "b", "c", None])
money = st.integers(min_value=0, max_value=100000).map(lambda c: c / 100)
item_rows = st.lists(st.tuples(keys, keys, keys,
                               st.sampled_from(["2018-01-06 11:00:00", "2018-01-06 18:00:00"]),
                               money, money), min_size=0, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=item_rows, parts=st.integers(min_value=1, max_value=5))
def test_rollup_conserves_rows_and_money(spark, rows, parts):
    df = spark.createDataFrame(rows, ITEM_SCHEMA).repartition(parts)
    out = item_rollup(df).collect()
    assert sum(r["itens_count"] for r in out) == len(rows)
    cents = lambda v: Decimal(str(v)).quantize(Decimal("0.01"))
    assert sum(cents(r["price"]) for r in out) == sum(cents(r[4]) for r in rows)
    assert sum(cents(r["freight_value"]) for r in out) == sum(cents(r[5]) for r in rows)
    groups = Counter((r[0], r[1], r[2], r[3]) for r in rows)
    assert {(r[0], r[1], r[2], r[3]): r["itens_count"] for r in out} == dict(groups)


pairs = st.lists(st.tuples(keys, st.integers(0, 3)), max_size=15)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=pairs, right=pairs)
def test_flattened_cogroup_equals_inner_join(spark, left, right):
    ldf = spark.createDataFrame(left, "k string, a int")
    rdf = spark.createDataFrame(right, "k string, b int")
    grouped = cogroup_by_key({"l": ldf, "r": rdf}, "k").collect()
    flat = Counter((g["k"], x["a"], y["b"]) for g in grouped if g["k"] is not None
                   for x in g["l"] for y in g["r"])
    joined = Counter(tuple(r) for r in inner_join(ldf, rdf, "k").select("k", "a", "b").collect())
    assert flat == joined
    keys_seen = {k for k, _ in left} | {k for k, _ in right}
    assert {g["k"] for g in grouped} == keys_seen


def test_fact_rows_equal_product_of_parts(spark):
    check = fact.fact_fanout_check(spark, data_dir("sf0.01"))
    bad = check.where(F.col("fact_rows") != F.col("order_rows") * F.col("payments")
                      * F.col("reviews") * F.col("groups") * F.col("customer_rows"))
    assert bad.count() == 0


def test_partitioning_does_not_change_the_fact(spark):
    folder = data_dir("sf0.001")
    base = sorted(map(tuple, fact.order_fact(spark, folder, "2022-01-02").collect()))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = sorted(map(tuple, fact.order_fact(spark, folder, "2022-01-02").collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert base == other


def test_fact_plan_scans_items_once_without_python_or_cartesian(spark):
    df = fact.order_fact(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("order_items.parquet") == 1
    for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"]:
        assert node not in plan
    assert "ReadSchema: struct<order_id:string,product_id:string,seller_id:string," in plan


text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab ,\"'é5-")), max_size=6))
doubles = st.one_of(st.floats(min_value=-1e15, max_value=1e15, allow_nan=False),
                    st.integers(-10**9, 10**9).map(lambda c: c / 100))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(text, text, doubles, st.integers(-5, 10**12)), min_size=1,
                     max_size=6))
def test_csv_export_then_strict_load_round_trips(spark, rows):
    import datetime as dt
    import tempfile

    from orderflow.schemas import FACT_FIELDS, fact_schema
    from orderflow.sinks.csv import write_csv
    from orderflow.sources.text import load_csv_strict

    def fact_row(city, category, money, count):
        values = []
        for name, kind, _ in FACT_FIELDS:
            if name == "customer_city":
                values.append(city)
            elif name == "product_category_name":
                values.append(category)
            elif kind == "double":
                values.append(money)
            elif kind == "bigint":
                values.append(count)
            elif kind == "date":
                values.append(dt.date(2021, 9, 1))
            else:
                values.append("v")
        return tuple(values)

    data = [fact_row(*r) for r in rows]
    df = spark.createDataFrame(data, fact_schema())
    path = tempfile.mkdtemp(prefix="orderflow-roundtrip-") + "/csv"
    write_csv(df, path)
    has_comma = any(v is not None and "," in v for r in rows for v in r[:2])
    if has_comma:
        with pytest.raises(ValueError):
            load_csv_strict(spark, path)
        return
    back = sorted(map(tuple, load_csv_strict(spark, path).collect()), key=repr)
    # An empty text reads back as NULL, the one value CSV cannot tell apart.
    expected = sorted((tuple(None if v == "" else v for v in r) for r in data), key=repr)
    assert back == expected


def test_top_k_plans_a_partial_group_limit(spark):
    from orderflow.plans import sales
    df = sales.top_sellers_per_state(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_rollup_aggregates_partially_before_the_shuffle(spark):
    df = fact.item_rollup(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "partial_sum" in plan


def test_hot_seller_join_is_split(spark):
    from orderflow.sources.tables import Tables
    confs = {"spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
             "spark.sql.shuffle.partitions": "16"}
    previous = {k: spark.conf.get(k, None) for k in confs}
    try:
        for k, v in confs.items():
            spark.conf.set(k, v)
        t = Tables(spark, data_dir("sf0.1"))
        hot = t.items.select("seller_id").first()[0]
        # Made-up skew: about a third of all item rows moved to one seller.
        skewed = t.items.withColumn("seller_id", F.when(
            F.xxhash64("order_id", "order_item_id") % 3 == 0, F.lit(hot))
            .otherwise(F.col("seller_id")))
        df = fact.build_order_fact(t.with_frames(order_items=skewed))
        rows = df.count()
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert rows > 0
    assert "SortMergeJoin(skew=true)" in plan
