"""Jobs over the landing history against plain versions in Python. Changed lines are made up."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

import golden
from compare import duck
from conftest import data_dir
from orderflow.plans import history
from orderflow.plans.fact import build_order_fact
from orderflow.schemas import FACT_COLUMNS
from orderflow.sinks.buckets import BucketTable

DAY = dt.datetime(2021, 9, 1, 2, 30)


def landed(files, day, first_id):
    at = DAY + dt.timedelta(days=day)
    return [(first_id + i, f.replace("20210901", at.strftime("%Y%m%d")), no, line, at)
            for i, (_, f, no, line, _) in enumerate(golden.landed_lines(files))]


def touched_days(folder):
    """The last day on which a landed line names each order, its customer, or a seller or product of its items."""
    rows = duck(folder).execute("""
        SELECT landed_at, file_name, line_no, regexp_extract(file_name, '([^/]*)_[^_/]*$', 1),
               string_split(replace(replace(line, '"', ''), '''', ''), ',')
        FROM (FROM extract_lines UNION ALL FROM extract_updates) WHERE line_no > 1 AND line <> '' ORDER BY 1, 2, 3""").fetchall()
    customer, parts, last = {}, defaultdict(set), {}
    for day in sorted({r[0].date() for r in rows}):
        named = defaultdict(set)
        for _, _, _, extract, f in (r for r in rows if r[0].date() == day):
            if extract == "orders_extract":
                customer[f[0]] = f[1]
            if extract == "order_items_extract":
                parts[f[0]] |= {("sellers_extract", f[3]), ("products_extract", f[2])}
            named[extract].add(f[1] if extract == "reviews_extract" and len(f) > 1 else f[0])
        direct = set().union(*(named[e] for e in ("orders_extract", "order_items_extract", "payments_extract", "reviews_extract")))
        changed = {(e, i) for e in ("sellers_extract", "products_extract") for i in named[e]}
        for order in {*customer, *parts}:
            if order in direct or customer.get(order) in named["customers_extract"] or parts[order] & changed:
                last[order] = day
    return last


def test_incremental_fact_equals_a_full_build(spark, scratch_dir):
    folder = data_dir("sf0.001")
    table, past = f"{scratch_dir}/fact", f"{scratch_dir}/history"
    got = history.order_fact_incremental(spark, folder, table, past).collect()
    parsed = spark.read.schema(history._HISTORY).parquet(past)
    last = max(r[0] for r in parsed.select("landed_day").distinct().collect())
    full = build_order_fact(history.tables_on(parsed, last), last)
    assert Counter(tuple(r)[1:] for r in got) == Counter(tuple(r)[1:] for r in full.collect())
    days = touched_days(folder)
    assert got and {(r.order_id, r.partition_date) for r in got} == {(r.order_id, days[r.order_id]) for r in got}
    history.load_touched_orders(parsed, table, last)
    assert Counter(map(tuple, BucketTable(spark, table).read().collect())) == Counter(map(tuple, got))


def test_loads_replace_only_touched_orders_and_failures_change_nothing(spark, scratch_dir):
    table, past = f"{scratch_dir}/fact", f"{scratch_dir}/history"

    def load(files, day):
        lines = spark.createDataFrame(landed(files, day, 10_000 * (day + 1)), golden.LINE_SCHEMA)
        history.load_touched_orders(history.add_to_history(lines, past), table, (DAY + dt.timedelta(days=day)).date())
        return BucketTable(spark, table).read().collect()

    first = load(golden.FILES, 0)
    assert sorted(map(tuple, first), key=repr) == sorted(golden.EXPECTED, key=repr)
    second = load({"sellers_extract": "seller,zip,city,state\ns2,1,santos,SP"}, 1)
    assert {(r.order_id, r.partition_date.day, r.seller_city) for r in second} == {
        (golden.O1, 1, "santa barbara doeste"), (golden.O2, 2, "santos")}
    header = golden.FILES["payments_extract"].split("\n")[0]
    for broken in (f"{header}\n@1,3,,1,5.00", f"{header}\n@1,3,voucher,1,abc"):  # no type; no number
        with pytest.raises(Exception, match="required column|bad payments_extract"):
            load({"payments_extract": broken}, 2)
        assert Counter(map(tuple, BucketTable(spark, table).read().collect())) == Counter(map(tuple, second))
    with pytest.raises(Exception, match="missing fields"):
        load({"order_items_extract": "order,item,product\n@1,3,p1"}, 2)


def test_differences_between_loads_count_copies(spark):
    rows = build_order_fact(history.Tables(spark, data_dir("sf0.001")), "2022-01-02").limit(4).collect()
    make = lambda own: spark.createDataFrame(own, "partition_date date, " + ", ".join(
        f"{c} {t}" for c, t in spark.createDataFrame(rows[:0] or rows, None).dtypes if c != "partition_date"))
    changed = rows[1].asDict() | {"order_status": None}
    before, after = make([rows[0]] * 3 + [rows[1]]), make([rows[0]] * 2 + [tuple(changed[c] for c in FACT_COLUMNS)])
    found = {(r.order_id, r.order_status): (r.copies_before, r.copies_after) for r in history.compare_facts(before, after).collect()}
    assert found == {(rows[0].order_id, rows[0].order_status): (3, 2), (rows[1].order_id, rows[1].order_status): (1, 0),
                     (rows[1].order_id, None): (0, 1)}
    assert history.compare_facts(before, before).count() == 0


def test_order_state_at_payment_equals_a_lookup(spark):
    head = {e: text.split("\n")[0] for e, text in golden.FILES.items()}
    rows, files = [], {"orders_extract": "{0},c1,{1},2018-01-01 08:00:00,,,,", "payments_extract": "{0},1,boleto,1,5.00"}
    for day in range(40):  # one order with a version or payment almost every day, and rows without an order id
        for extract, line in files.items():
            if day % (3 if extract == "orders_extract" else 2) == 1:
                text = "\n".join([head[extract], line.format("hot", f"s{day}"), line.format("hot", f"t{day}"), line.format("", "x")])
                rows += landed({extract: text}, day, 1000 * day + (500 if extract == "orders_extract" else 0))
    t = {"extract_lines": spark.createDataFrame(rows[:9], golden.LINE_SCHEMA), "extract_updates": spark.createDataFrame(rows[9:], golden.LINE_SCHEMA)}
    got = {r.line_id: (r.order_id, r.order_status, r.state_landed_at) for r in history.order_state_at_payment(spark, t).collect()}
    versions = sorted((r[4], r[1], r[2], r[3].split(",")[2]) for r in rows if "orders" in r[1] and r[3].startswith("hot"))
    expected = {}
    for line_id, name, no, line, at in rows:
        if "payments" in name and no > 1:
            known = [v for v in versions if v[0] <= at and line.startswith("hot")]
            expected[line_id] = (line.split(",")[0] or None, *((known[-1][3], known[-1][0]) if known else (None, None)))
    assert got == expected
