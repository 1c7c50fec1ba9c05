"""Distributed ranks against pandas, approximate jobs within their stated error."""

import math

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import duck
from conftest import data_dir
from orderflow.operators.ranking import exact_median, ntile_by_rank, rank_within_groups
from orderflow.plans import approx, delivery, graphs


@pytest.mark.parametrize("parts", [None, 7])
def test_rank_within_skewed_groups(spark, parts):
    # One hot group holds most rows; ranks must still be exact, also when the
    # hot group is cut into several range partitions.
    rows = [("hot" if i % 10 else f"g{i % 7}", i % 13, f"k{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, k string").repartition(5)
    got = rank_within_groups(df, ["g"], [F.col("v").desc(), "k"], "r", "n",
                             partitions=parts).toPandas()
    exp = pd.DataFrame(rows, columns=["g", "v", "k"]).sort_values(
        ["g", "v", "k"], ascending=[True, False, True])
    exp["r"] = exp.groupby("g").cumcount() + 1
    m = got.merge(exp, on=["g", "v", "k"])
    assert len(m) == len(rows) and (m.r_x == m.r_y).all()
    assert (got.groupby("g").n.first() == exp.groupby("g").size()).all()


@pytest.mark.parametrize("parts", [None, 6])
def test_prefix_sums_across_pieces(spark, parts):
    from orderflow.operators.ranking import prefix_sum_within_groups
    rows = [("big" if i % 5 else "small", i, i % 3) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, pos int, x int")
    got = prefix_sum_within_groups(df, ["g"], ["pos"], "x", "before",
                                   partitions=parts).toPandas()
    exp = pd.DataFrame(rows, columns=["g", "pos", "x"]).sort_values(["g", "pos"])
    exp["before"] = exp.groupby("g").x.cumsum() - exp.x
    m = got.merge(exp, on=["g", "pos"])
    assert len(m) == len(rows) and (m.before_x == m.before_y).all()


@pytest.mark.parametrize("n", [1, 4, 5, 7, 23])
def test_ntile_sizes(spark, n):
    df = spark.range(1, n + 1).select(F.col("id").alias("r"), F.lit(n).alias("n"))
    tiles = [r[0] for r in df.select(ntile_by_rank("r", "n", 5)).orderBy("r").collect()]
    expected = duckdb.sql(f"SELECT ntile(5) OVER (ORDER BY i) FROM range(1, {n + 1}) t(i)").fetchall()
    assert tiles == [e[0] for e in expected]


def test_exact_median_even_and_odd(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", 10.0), ("b", 2.0), ("b", 4.0)],
                               "g string, v double")
    got = {r[0]: r[1] for r in exact_median(df, ["g"], "v").collect()}
    assert got == {"a": 3.0, "b": 3.0}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_distinct_within_error(spark, sf):
    con = duck(data_dir(sf))
    exact = dict(con.execute(approx.EXACT_DISTINCT_BUYERS_BY_STATE_SQL).fetchall())
    got = {r[0]: r[1] for r in approx.approx_distinct_buyers_by_state(spark, data_dir(sf)).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] + 2 for k in exact)
    exact = dict(con.execute(approx.EXACT_DISTINCT_PRODUCTS_BY_MONTH_SQL).fetchall())
    got = {r[0]: r[1] for r in
           approx.approx_distinct_products_by_month(spark, data_dir(sf)).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] + 2 for k in exact)


def test_approx_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    days = delivery._delivery_days(
        __import__("orderflow.sources.tables", fromlist=["Tables"]).Tables(spark, folder)
    ).toPandas()
    got = approx.approx_delivery_quantiles(spark, folder).toPandas()
    for _, row in got.iterrows():
        values = sorted(days[days.customer_state == row.customer_state].days)
        n = len(values)
        assert row.n == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_stratified_sample_is_stable_and_within_bounds(spark):
    folder = data_dir("sf0.1")
    a = approx.sample_orders_by_state(spark, folder, seed=3)
    b = approx.sample_orders_by_state(spark.newSession(), folder, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    con = duck(folder)
    sizes = dict(con.execute("""SELECT c.customer_state, count(*) FROM shop_orders o
        JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.customer_id = c.customer_id
        GROUP BY 1""").fetchall())
    kept = {r[0]: r[1] for r in a.groupBy("customer_state").count().collect()}
    for state, n in sizes.items():
        k = kept.get(state, 0)
        if n < 100:
            assert k == n
        else:
            assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_components_match_brute_force(spark):
    folder = data_dir("sf0.01")
    got = graphs.buyer_seller_components(spark, folder).toPandas()
    con = duck(folder)
    edges = con.execute("""SELECT DISTINCT 'c:' || c.customer_unique_id, 's:' || i.seller_id
        FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
        JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers) c
        ON o.customer_id = c.customer_id""").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in list(parent)}
    members = {}
    for n, c in comp.items():
        members.setdefault(c, []).append(n)
    expected = {n: (min(members[c]), len(members[c])) for n, c in comp.items()}
    assert len(got) == len(expected)
    for r in got.itertuples():
        assert expected[r.node] == (r.component, r.size)


def test_copurchase_rank_matches_dense_power_iteration(spark):
    import itertools

    import numpy as np
    folder = data_dir("sf0.01")
    got = graphs.product_copurchase_rank(spark, folder).toPandas()
    items = pd.read_parquet(f"{folder}/order_items.parquet")[["order_id", "product_id"]]
    weights = {}
    for _, g in items.drop_duplicates().groupby("order_id"):
        for a, b in itertools.permutations(sorted(g.product_id), 2):
            weights[(a, b)] = weights.get((a, b), 0) + 1
    nodes = sorted({a for a, _ in weights})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    src = np.array([idx[a] for a, _ in weights])
    dst = np.array([idx[b] for _, b in weights])
    w = np.array(list(weights.values()), dtype=float)
    out_w = np.bincount(src, weights=w, minlength=n)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = np.full(n, 0.15 / n)
        np.add.at(nxt, dst, 0.85 * r[src] * w / out_w[src])
        done = np.abs(nxt - r).max() < 1e-16
        r = nxt
        if done:
            break
    neighbours = pd.Series([a for a, _ in weights]).value_counts()
    exp = pd.DataFrame({"product_id": nodes, "r": r, "nb": [neighbours[p] for p in nodes]})
    m = got.merge(exp, on="product_id", how="outer")
    assert len(m) == len(got) == n
    assert ((m["rank"] - m.r).abs() / m.r).max() < 1e-4
    assert (m.neighbours == m.nb).all()


def test_components_on_a_long_path_and_separate_pieces(spark):
    from orderflow.operators.graph import connected_components
    # A 200-node path (diameter 199), a triangle and a lone edge.
    edges = [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(199)]
    edges += [("t1", "t2"), ("t2", "t3"), ("t3", "t1"), ("z9", "z1")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    expected = {f"p{i:03d}": "p000" for i in range(200)}
    expected.update({"t1": "t1", "t2": "t1", "t3": "t1", "z1": "z1", "z9": "z1"})
    assert got == expected


@pytest.mark.parametrize("large", [2, 3, 64])
def test_neighbour_counts_with_large_groups(spark, large):
    import itertools
    import random
    from orderflow.operators.graph import distinct_neighbour_counts
    rnd = random.Random(5)
    # Made-up baskets: many small ones plus a few big ones sharing items.
    groups = {f"g{i}": rnd.sample(range(40), rnd.randint(1, 4)) for i in range(120)}
    groups.update({f"big{i}": rnd.sample(range(40), 12) for i in range(3)})
    rows = [(g, f"p{x:02d}") for g, xs in groups.items() for x in xs]
    got = {r[0]: r[1] for r in distinct_neighbour_counts(
        spark.createDataFrame(rows, "group string, item string"), large_group=large).collect()}
    expected = {}
    for xs in groups.values():
        for x, y in itertools.permutations({f"p{v:02d}" for v in xs}, 2):
            expected.setdefault(x, set()).add(y)
    assert got == {k: len(v) for k, v in expected.items()}


def test_cogroup_brings_null_keys_together(spark):
    from orderflow.operators.relational import cogroup_by_key
    a = spark.createDataFrame([("x", 1), (None, 2)], "k string, a int")
    b = spark.createDataFrame([(None, 3), ("y", 4)], "k string, b int")
    c = spark.createDataFrame([(None, 5)], "k string, c int")
    rows = {r["k"]: [[v[0] for v in r[t]] for t in "abc"]
            for r in cogroup_by_key({"a": a, "b": b, "c": c}, "k").collect()}
    assert rows == {"x": [[1], [], []], "y": [[], [4], []], None: [[2], [3], [5]]}


def test_quoted_parse_keeps_an_empty_first_field(spark):
    from orderflow.sources.lines import parse_quoted
    lines = spark.createDataFrame([("a_1.csv", 1, "x,y,z"), ("a_1.csv", 2, ",b,c"), ("a_1.csv", 3, '"",,"d,e"')],
                                  "file_name string, line_no long, line string")
    rows = [r["fields"] for r in parse_quoted(lines).orderBy("line_no").collect()]
    assert rows == [["", "b", "c"], ["", "", "d,e"]]
