"""Graph jobs: buyer-seller components, co-purchase product ranks, basket pairs."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.graph import (
    connected_components, distinct_neighbour_counts, incidence_pagerank,
)
from orderflow.plans.common import customer_rows
from orderflow.session import checkpoint_dir
from orderflow.session import work_path
from orderflow.sources.tables import Tables


def buyer_seller_components(spark: SparkSession, source) -> DataFrame:
    """Connected components of the graph linking persons to the sellers they bought from."""
    t = Tables.of(spark, source)
    persons = t.orders.select("order_id", "customer_id").join(
        customer_rows(t, "customer_unique_id"), "customer_id")
    edges = (t.items.select("order_id", "seller_id").join(persons, "order_id")
             .select(F.concat(F.lit("c:"), "customer_unique_id").alias("src"),
                     F.concat(F.lit("s:"), "seller_id").alias("dst"))
             .where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("node", "component", "size")


# Minimum-label propagation as a keyed recursive query: each round lowers the
# label of nodes that have a neighbour with a smaller label, until none changes.
BUYER_SELLER_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT 'c:' || c.customer_unique_id AS a, 's:' || i.seller_id AS b
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers) c
    ON o.customer_id = c.customer_id
  WHERE i.seller_id IS NOT NULL),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
cc(node, comp) USING KEY (node) AS (
  SELECT a, min(least(a, b)) FROM u GROUP BY a
  UNION
  SELECT u.a, min(cc.comp)
  FROM cc JOIN u ON cc.node = u.b
  JOIN recurring.cc AS cur ON cur.node = u.a
  GROUP BY u.a, cur.comp
  HAVING min(cc.comp) < cur.comp)
SELECT node, comp AS component, count(*) OVER (PARTITION BY comp) AS size FROM cc
"""


def product_copurchase_rank(spark: SparkSession, source) -> DataFrame:
    """PageRank of products in the co-purchase graph, with their distinct neighbours."""
    t = Tables.of(spark, source)
    baskets = t.items.select(F.col("order_id").alias("group"),
                             F.col("product_id").alias("item")).distinct()
    ranks = incidence_pagerank(baskets)
    neighbours = distinct_neighbour_counts(baskets)
    return ranks.join(neighbours, "item").select(F.col("item").alias("product_id"), "rank",
                                                 "neighbours")


def basket_category_pairs(spark: SparkSession, source) -> DataFrame:
    """Category pairs bought in the same order: count, support and lift.

    A basket is the set of distinct categories of an order, so the pairs of one
    basket are bounded by the number of categories, however large the order.
    """
    t = Tables.of(spark, source)
    cats = (t.items.select("order_id", "product_id")
            .join(t.products.select("product_id", "product_category_name"), "product_id")
            .where(F.col("product_category_name").isNotNull())
            .select("order_id", F.col("product_category_name").alias("category")).distinct())
    # The baskets are read three times (basket count, shares, pairs): save them once.
    checkpoint_dir(spark)
    cats = cats.checkpoint(eager=True)
    baskets = cats.select("order_id").distinct().count()
    share = cats.groupBy("category").agg((F.count(F.lit(1)) / F.lit(baskets)).alias("share"))
    a, b = cats.alias("a"), cats.alias("b")
    pairs = (a.join(b, F.col("a.order_id") == F.col("b.order_id"))
             .where(F.col("a.category") < F.col("b.category"))
             .groupBy(F.col("a.category").alias("category_a"),
                      F.col("b.category").alias("category_b"))
             .agg(F.count(F.lit(1)).alias("together")))
    sa = share.select(F.col("category").alias("category_a"), F.col("share").alias("share_a"))
    sb = share.select(F.col("category").alias("category_b"), F.col("share").alias("share_b"))
    out = pairs.join(sa, "category_a").join(sb, "category_b")
    support = F.col("together") / F.lit(baskets)
    return out.select("category_a", "category_b", "together", support.alias("support"),
                      (support / (F.col("share_a") * F.col("share_b"))).alias("lift"))


BASKET_CATEGORY_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT i.order_id, p.product_category_name AS category
           FROM order_items i JOIN shop_products p ON i.product_id = p.product_id
           WHERE p.product_category_name IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS baskets FROM c),
s AS (SELECT category, count(*) / (SELECT baskets FROM n) AS share FROM c GROUP BY 1),
p AS (SELECT a.category AS category_a, b.category AS category_b, count(*) AS together
      FROM c a JOIN c b ON a.order_id = b.order_id AND a.category < b.category GROUP BY 1, 2)
SELECT p.category_a, p.category_b, p.together, p.together / (SELECT baskets FROM n) AS support,
       (p.together / (SELECT baskets FROM n)) / (sa.share * sb.share) AS lift
FROM p JOIN s sa ON p.category_a = sa.category JOIN s sb ON p.category_b = sb.category
"""


def product_set_rules(spark: SparkSession, source, min_orders: int = 2) -> DataFrame:
    """Products that buyers of one or more others put into the same order, by frequent-pattern growth.

    A set of products counts if ``min_orders`` orders hold all of it; each of its products is
    returned once next to the others.
    """
    baskets = Tables.of(spark, source).items.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    path = work_path(spark, "product_sets")
    n = baskets.count()
    # Half an order less keeps rounding from raising the limit.
    FPGrowth(minSupport=min(1.0, (min_orders - 0.5) / max(n, 1))).fit(baskets).freqItemsets.select(
        F.array_sort("items").alias("products"), F.col("freq").alias("n")).write.parquet(path)
    sets = spark.read.schema("products array<string>, n bigint").parquet(path)
    rules = sets.where(F.size("products") > 1).select(
        F.explode("products").alias("also_bought"), F.col("products").alias("all"), F.col("n").alias("together")).select(
        "also_bought", "together", F.array_remove("all", F.col("also_bought")).alias("products"))
    single = sets.where(F.size("products") == 1).select(F.get("products", F.lit(0)).alias("also_bought"), F.col("n").alias("alone"))
    confidence = F.col("together") / F.col("n")
    return rules.join(sets, "products").join(single, "also_bought").select(
        "products", "also_bought", "together", confidence.alias("confidence"),
        (confidence / (F.col("alone") / F.lit(float(max(n, 1))))).alias("lift"))
