"""Graph algorithms as iterated DataFrame joins and aggregations.

Each iteration is a join plus a grouped aggregate, so work spreads by node and
a hub node (the very large seller) is combined on the map side or split by
adaptive skew handling. The iterated state is checkpointed to the shared
checkpoint folder, which keeps plans short and lets a lost executor recompute
only the current step.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` (smallest node id of its component) for an undirected graph.

    Alternates the large-star and small-star steps of Kiveris et al. (2014),
    which turn every component into a star around its smallest node in a
    number of rounds logarithmic in its size, however long its paths are.
    Each step is one grouped minimum per node and one join; the edge set is
    checkpointed after every round. Rounds go on until a round leaves the edge
    set as it was, told by its row count and two hash sums.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    e = _undirected(edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))).checkpoint()
    nodes = e.select(F.col("u").alias("node")).distinct()
    seen = None
    while seen != (now := _fingerprint(e)):
        seen = now
        e = _small_star(_large_star(e)).checkpoint()
    smallest = e.groupBy("u").agg(F.min("v").alias("m"))
    return (nodes.join(smallest, nodes["node"] == smallest["u"], "left")
            .select("node", F.least(F.col("node"), F.coalesce("m", F.col("node")))
                    .alias("component")))


def _fingerprint(e: DataFrame) -> tuple:
    """Row count and two order-free hash sums of an edge set."""
    h = F.xxhash64("u", "v")
    return tuple(e.agg(F.count("*"), F.bit_xor(h), F.sum(h.cast("decimal(20,0)"))).first())


def _undirected(e: DataFrame) -> DataFrame:
    """Both directions of every edge, without self loops or repeats."""
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.where(F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest of the node's neighbourhood."""
    low = e.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    linked = (e.where(F.col("v") > F.col("u")).join(low, "u")
              .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return _undirected(linked)


def _small_star(e: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = e.where(F.col("v") < F.col("u"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    # Every edge appears here from its larger end, so no edge is lost.
    linked = (down.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
              .unionByName(low.select("u", F.col("m").alias("v"))))
    return _undirected(linked)


def incidence_pagerank(incidence: DataFrame, damping: float = 0.85,
                       tolerance: float = 1e-5) -> DataFrame:
    """PageRank on the graph linking items that share a group, without building pairs.

    ``incidence`` holds distinct (group, item) rows. Two items are linked with
    weight = number of groups holding both. With c(u) = r(u) / W(u) and
    S(g) = sum of c over the group's items, an item receives
    sum over its groups of S(g) - c(v), so each iteration costs one pass over
    the incidence rows instead of one over all linked pairs.
    Iteration stops when no rank moved by more than ``tolerance`` (relative)
    over the last three iterations; with the 0.85 contraction per step the
    remaining error is then a small multiple of that.
    Returns ``item``, ``rank`` for items with at least one link.
    """
    spark = incidence.sparkSession
    checkpoint_dir(spark)
    inc = incidence.select(F.col("group"), F.col("item")).distinct()
    sizes = inc.groupBy("group").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= 2)
    inc = inc.join(sizes, "group")
    # Every iteration moves groups and items, so they are numbers from here on; the names come back at the end.
    names = inc.select(F.col("item").alias("name")).distinct().withColumn("item", F.monotonically_increasing_id()).checkpoint()
    numbers = sizes.select(F.col("group").alias("_group"), F.monotonically_increasing_id().alias("group")).checkpoint()
    inc = (inc.join(numbers, inc["group"] == numbers["_group"]).join(names, inc["item"] == names["name"])
           .select(numbers["group"], names["item"], "k"))
    weights = inc.groupBy("item").agg(F.sum(F.col("k") - 1).alias("w"))
    # Incidences and per-item state are hash-partitioned on the item and keep
    # that partitioning through checkpoints, so an iteration shuffles twice:
    # items to groups (group sums) and groups back to items (inflow).
    inc = inc.select("group", "item").repartition("item").checkpoint()
    weights = weights.select("item", "w").repartition("item").checkpoint()
    n = weights.count()
    if n == 0:
        return spark.createDataFrame([], "item string, rank double")
    base = (1.0 - damping) / n
    # Each iteration reads the previous ranks once, so a few iterations can be
    # chained lazily; the chain is checkpointed every ``checkpoint_every`` steps,
    # where convergence is also checked.
    checkpoint_every = 3
    ranks = weights.select("item", "w", F.lit(1.0 / n).alias("rank")).checkpoint()
    previous = ranks
    for i in count(1):  # each step shrinks the error to 0.85 of it, so this ends
        contrib = ranks.select("item", (F.col("rank") / F.col("w")).alias("c"))
        per_group = inc.join(contrib, "item").withColumn(
            "s", F.sum("c").over(Window.partitionBy("group")))
        received = per_group.groupBy("item").agg(F.sum(F.col("s") - F.col("c")).alias("inflow"))
        ranks = weights.join(received, "item", "left").select(
            "item", "w",
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"))
        if i % checkpoint_every == 0:
            ranks = ranks.checkpoint()
            delta = (ranks.alias("a").join(previous.alias("b"), "item")
                     .agg(F.max(F.abs(F.col("a.rank") - F.col("b.rank")) / F.col("b.rank"))
                          .alias("d")).first()["d"])
            previous = ranks
            if delta is None or delta < tolerance:
                break
    return ranks.join(names, "item").select(F.col("name").alias("item"), "rank")


def distinct_neighbour_counts(incidence: DataFrame, large_group: int = 64) -> DataFrame:
    """``item``, ``neighbours``: how many other items share at least one group with it.

    Pairs are listed only inside small groups (at most ``large_group`` items,
    so at most that squared per group). A large group contributes its size
    without listing pairs: an item in one large group gets that group's other
    items as a count; pairs from small groups already covered by a large group
    of the item are not counted twice. Only items in two or more large groups
    list the members of those groups to take their union.
    """
    inc = incidence.select("group", "item").distinct()
    sizes = inc.groupBy("group").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= 2)
    inc = inc.join(sizes, "group")
    small = inc.where(F.col("k") <= large_group).select("group", "item")
    large = inc.where(F.col("k") > large_group).select("group", "item", "k")

    a, b = small.alias("a"), small.alias("b")
    small_pairs = (a.join(b, F.col("a.group") == F.col("b.group"))
                   .where(F.col("a.item") != F.col("b.item"))
                   .select(F.col("a.item").alias("v"), F.col("b.item").alias("u")).distinct())
    in_large_v = large.select(F.col("group").alias("g"), F.col("item").alias("v"))
    in_large_u = large.select(F.col("group").alias("g"), F.col("item").alias("u"))
    covered = (small_pairs.join(in_large_v, "v").join(in_large_u, ["g", "u"])
               .select("v", "u").distinct())
    only_small = (small_pairs.join(covered, ["v", "u"], "left_anti")
                  .groupBy("v").agg(F.count(F.lit(1)).alias("n_small")))

    per_item = large.groupBy("item").agg(F.count(F.lit(1)).alias("n_large"),
                                        F.max("k").alias("k_one"))
    single = per_item.where(F.col("n_large") == 1).select(
        F.col("item").alias("v"), (F.col("k_one") - 1).alias("n_big"))
    multi_items = per_item.where(F.col("n_large") >= 2).select(F.col("item").alias("v"))
    multi = (in_large_v.join(multi_items, "v").join(in_large_u, "g")
             .where(F.col("u") != F.col("v")).select("v", "u").distinct()
             .groupBy("v").agg(F.count(F.lit(1)).alias("n_big")))
    big = single.unionByName(multi)

    items = inc.select(F.col("item").alias("v")).distinct()
    return (items.join(only_small, "v", "left").join(big, "v", "left")
            .select(F.col("v").alias("item"),
                    (F.coalesce("n_small", F.lit(0)) + F.coalesce("n_big", F.lit(0)))
                    .cast("bigint").alias("neighbours")))
