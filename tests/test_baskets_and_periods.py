"""Product sets against enumeration, distinct buyers of any period against exact counts."""

from collections import Counter
from itertools import combinations

import pytest

from compare import duck
from conftest import data_dir
from orderflow.plans import approx, graphs

# Made-up baskets: three products bought together, a repeated row, an order of one product.
BASKETS = {"o1": "abc", "o2": "abcd", "o3": "abb", "o4": "d", "o5": "ad", "o6": "bcd", "o7": "e"}


@pytest.mark.parametrize("least", [1, 2, 3])
def test_product_sets_equal_enumeration(spark, least):
    rows = [(o, p) for o, products in BASKETS.items() for p in products]
    got = graphs.product_set_rules(spark, {"order_items": spark.createDataFrame(rows, "order_id string, product_id string")}, least)
    count = Counter(s for p in BASKETS.values() for n in range(1, 5) for s in combinations(sorted(set(p)), n))
    expected = {}
    for s, n in count.items():
        for one in s if len(s) > 1 and n >= least else ():
            others = tuple(p for p in s if p != one)
            confidence = n / count[others]
            expected[others, one] = (n, pytest.approx(confidence), pytest.approx(confidence * len(BASKETS) / count[one,]))
    assert {(tuple(r.products), r.also_bought): (r.together, r.confidence, r.lift) for r in got.collect()} == expected


def test_no_baskets(spark):
    assert graphs.product_set_rules(spark, {"order_items": spark.createDataFrame([], "order_id string, product_id string")}).count() == 0


def test_distinct_buyers_stay_within_five_percent(spark, scratch_dir):
    folder = data_dir("sf0.01")
    got = {(r.last_day, r.days): r.buyers_est for r in approx.distinct_buyers_any_period(spark, folder).collect()}
    exact = duck(folder).execute("""
        WITH o AS (SELECT CAST(substr(order_purchase_timestamp, 1, 10) AS DATE) AS day, customer_unique_id AS u
                   FROM shop_orders o LEFT JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers) c
                   ON o.customer_id = c.customer_id),
        d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS last_day FROM o),
        r AS (SELECT last_day, unnest([7, 30, 365]) AS days FROM d)
        SELECT last_day, days, count(DISTINCT u) FROM r LEFT JOIN o ON o.day <= last_day AND o.day > last_day - CAST(days AS INTEGER)
        GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    assert all(abs(got[day, n] - count) <= 0.05 * count + 2 for day, n, count in exact)


def test_a_new_day_changes_only_ranges_that_include_it(spark, scratch_dir):
    folder, path = data_dir("sf0.01"), f"{scratch_dir}/summaries"
    ranges = spark.sql("SELECT DATE'2021-03-02' AS last_day, 2 AS days UNION ALL SELECT DATE'2021-03-03', 1 UNION ALL SELECT DATE'2021-03-03', 3")
    estimate = lambda s: {(r.last_day.day, r.days): r.buyers_est for r in approx.buyers_in_ranges(s, ranges).collect()}
    before = estimate(approx.add_buyer_summaries(spark, folder, path, ["2021-03-01", "2021-03-02"]))
    after = estimate(approx.add_buyer_summaries(spark, folder, path, ["2021-03-03"]))
    again = estimate(approx.add_buyer_summaries(spark, folder, path, ["2021-03-03"]))
    assert before[3, 1] == 0 and after[3, 1] > 0 and after[2, 2] == before[2, 2] > 0 and after == again
