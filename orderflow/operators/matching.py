"""The best matches among all candidates, by inner product of their factors.

No inner product exceeds the product of both lengths. So the candidates are taken in
order of length, in blocks, and a seeker goes on to a block only if its longest candidate
could still enter the seeker's list. The result is that of scoring every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.ranking import rank_within_groups, top_n_per_group

BLOCK = 512  # candidates of a block
SEEKERS = 4096  # about as many seekers are scored against a block at once
ROUNDING = 1e-9  # relative; far above that of sums of doubles


def _scorer(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``n`` best candidates of one block for each seeker; a missing one scores minus infinity.

    ``enough`` is the length up to which further candidates can't enter the list.
    """
    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return np.array(column.combine_chunks().flatten(), dtype="float64").reshape(len(column), -1)

    def score(seekers: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("place")
        places, factors = candidates["place"].to_numpy(), matrix(seekers["features"])
        scores = factors @ matrix(candidates["features"]).T
        left_out = seekers["left_out"].combine_chunks()
        rows, gone = np.repeat(np.arange(len(seekers)), left_out.value_lengths()), np.asarray(left_out.flatten())
        here = (gone >= places[0]) & (gone <= places[-1])
        scores[rows[here], gone[here] - places[0]] = -np.inf
        every = np.arange(len(seekers))
        found = []
        for _ in range(n):  # of equal scores, the first is taken
            best = scores.argmax(axis=1)
            found.append((places[best], scores[every, best]))
            scores[every, best] = -np.inf
        worst, length = found[-1][1], np.sqrt((factors ** 2).sum(axis=1))
        enough = np.where(np.isneginf(worst), -np.inf, np.where(length > 0, worst / np.where(length > 0, length, 1), np.inf))
        return pa.table({
            "seeker": pa.concat_arrays([seekers["id"].combine_chunks()] * n), "nth": np.repeat(np.arange(n, dtype="int32"), len(seekers)),
            "place": np.concatenate([p for p, _ in found]), "score": np.concatenate([s for _, s in found]),
            "enough": np.tile(enough, n)})
    return score


def _best_of_blocks(seekers: DataFrame, candidates: DataFrame, n: int) -> DataFrame:
    """Score seekers (id, features, left_out, block) against the candidates of their blocks."""
    parts = F.broadcast(seekers.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / SEEKERS).alias("parts")))
    left = seekers.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).drop("parts")
    right = candidates.join(parts, "block").select(
        "place", "features", F.col("block").alias("of_block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("of_part"))
    return left.groupBy("block", "part").cogroup(right.groupBy("of_block", "of_part")).applyInArrow(
        _scorer(n), "seeker int, nth int, place long, score double, enough double")


def best_matches(seekers: DataFrame, candidates: DataFrame, left_out: DataFrame, n: int,
                 save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per seeker the ``n`` candidates with the highest inner product: ``seeker``, ``rank``, ``candidate``, ``score``.

    ``seekers`` and ``candidates`` have an int ``id`` and ``features``. ``left_out`` holds the
    pairs (``seeker``, ``candidate``) that don't count. Equal scores go to the longer
    candidate, then to the smaller id. ``save`` keeps a table that is read more than once.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    placed = save(rank_within_groups(candidates.select("id", "features", length.alias("length")), [],
                                     [F.desc("length"), "id"], rank_col="place")
                  .withColumn("block", F.floor((F.col("place") - 1) / BLOCK)))
    gone = (left_out.join(placed.select(F.col("id").alias("candidate"), "place"), "candidate")
            .groupBy(F.col("seeker").alias("id")).agg(F.collect_list("place").alias("left_out")))
    seeking = save(seekers.select("id", "features").join(gone, "id", "left").withColumn(
        "left_out", F.coalesce("left_out", F.array().cast("array<bigint>"))))
    blocks = placed.select("place", "features", "block")
    first = save(_best_of_blocks(seeking.withColumn("block", F.lit(0).cast("long")), blocks.where("block = 0"), n))
    longest = placed.where("block > 0").groupBy("block").agg((F.max("length") * (1 + ROUNDING)).alias("longest"))
    open_ = first.where("nth = 0").select(F.col("seeker").alias("id"), "enough").join(
        F.broadcast(longest), F.col("longest") > F.col("enough")).select("id", "block")
    further = _best_of_blocks(save(seeking.join(open_, "id")), blocks, n)
    found = first.unionByName(further).where(F.col("score") > float("-inf"))
    return (top_n_per_group(found, ["seeker"], [F.desc("score"), "place"], n)
            .join(placed.select("place", F.col("id").alias("candidate")), "place")
            .select("seeker", "rank", "candidate", "score"))
