"""Mix sources to target weights: tempered shares, realised as budgeted block permutations.

A source's weight is its share of all tokens to the power of an exponent between 0
(all sources alike) and 1 (as they are), normalised. Bisection finds the smallest
exponent at which no source is repeated more often than allowed and, if asked for,
the entropy of the weights does not exceed a target. Each source is then passed
through in random order as often as its budget allows; of the last pass a prefix is
taken. A pass orders a source by hashed blocks, so that the end of the prefix is
found from block totals and the documents of one block.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.texts import broadcast_if_small, read_table, save

MAX_REPEATS = 2.0
BLOCKS = 1024
STEPS = 16  # exponents tried in one pass over the sources


def sized_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``tokens`` (words, one at least, so that empty texts take part)."""
    words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"\s+"), ""))
    return documents.select("doc_id", "source", F.greatest(words, F.lit(1)).cast("long").alias("tokens"),
                            _unnamed().alias("unnamed"))


def _unnamed() -> Column:
    """What places a document without an id: a hash of its text. Null if there is an id."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text"))


def tempering_exponent(sources: DataFrame, total: int, largest: int, max_repeats: float = MAX_REPEATS,
                       max_entropy: float | None = None, budget: int | None = None) -> float:
    """The smallest exponent in [0, 1] that keeps to both limits.

    ``sources`` has ``tokens`` per source. Without a ``budget`` the largest source is
    passed through once. If no exponent keeps to the limits, the result is 1.
    """
    share = F.col("tokens") / F.lit(total)
    low, high = 0.0, 1.0
    while high - low > 1e-6:
        tried = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
        row = sources.agg(*[F.struct(
            F.sum(F.pow(share, F.lit(a))).alias("norm"),
            F.sum(F.pow(share, F.lit(a)) * F.log(share)).alias("logs"),
            F.max(F.pow(share, F.lit(a - 1))).alias("most")).alias(f"e{i}") for i, a in enumerate(tried)]).first()
        ok = []
        for a, m in zip(tried, row):
            factor = budget / total / m.norm if budget else (largest / total) ** (1 - a)
            entropy = -a * m.logs / m.norm + log(m.norm)
            ok.append(m.most * factor <= max_repeats * (1 + 1e-9)
                      and (max_entropy is None or entropy <= max_entropy + 1e-9))
        first = ok.index(True) if True in ok else STEPS
        if first == 0:
            return tried[0]
        low, high = tried[first - 1], tried[first]
    return high


def _place(epoch: Column) -> tuple[Column, Column]:
    """Block and place of a document in one pass through its source."""
    place = F.xxhash64(F.lit("pass"), epoch, "doc_id", "unnamed")  # nulls leave a hash as it is
    return F.pmod(place, F.lit(BLOCKS)).cast("int"), place


def mix_sources(documents: DataFrame, max_repeats: float = MAX_REPEATS, max_entropy: float | None = None,
                budget: int | None = None, columns: tuple[str, ...] = ("doc_id", "source")) -> DataFrame:
    """One row per use of a document: its ``columns``, ``epoch``, ``block``, ``place``, ``weight``.

    Reading the rows by epoch, block and place gives the order of each source;
    ``weight`` is the source's target share of all tokens. Without a ``budget`` (in
    words) the largest source is used once, so every document is used at least once.
    A null source is a source of its own. Repeated rows are used each; an empty table
    gives an empty result.
    """
    sized = save(sized_documents(documents), "sized-documents")
    sources = save(sized.groupBy("source").agg(F.sum("tokens").alias("tokens")), "sources")
    total, largest = sources.agg(F.sum("tokens"), F.max("tokens")).first()
    if total is None:  # no documents, so nothing to weigh
        total, largest, exponent = 1, 1, 1.0
    else:
        exponent = tempering_exponent(sources, total, largest, max_repeats, max_entropy, budget)
    raw = F.pow(F.col("tokens") / F.lit(total), F.lit(exponent))
    norm = sources.agg(F.sum(raw)).first()[0] or 1.0
    planned = (sources.withColumn("weight", raw / norm)
               .withColumn("passes", F.col("weight") * float(budget) / F.col("tokens") if budget else
                           F.pow(F.lit(largest) / F.col("tokens"), F.lit(1 - exponent)))
               .withColumn("whole", F.floor(F.col("passes") + 1e-9).cast("int"))
               .withColumn("rest", F.greatest(F.lit(0.0), F.col("passes") - F.col("whole")) * F.col("tokens"))
               .select(F.col("source").alias("name"), "weight", "whole", "rest"))
    planned = broadcast_if_small(planned)
    of_source = F.col("source").eqNullSafe(F.col("name"))

    # The last pass: whole blocks up to the budget, then documents of the next block.
    block, place = _place(F.col("whole"))
    last = sized.join(planned, of_source).select("source", "rest", "tokens", block.alias("block"), place.alias("place"))
    by_block = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    cut = (last.groupBy("source", "block", "rest").agg(F.sum("tokens").alias("tokens"))
           .withColumn("before", F.coalesce(F.sum("tokens").over(by_block), F.lit(0)))
           .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest")))
           .select(F.col("source").alias("name"), F.col("block").alias("cut"), "before"))
    cut = save(cut, "cut-blocks")
    # Rows of one place are used together or not at all.
    in_order = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    ends = save(
        last.join(broadcast_if_small(cut), of_source & (F.col("block") == F.col("cut")))
        .withColumn("used", F.col("before") + F.sum("tokens").over(in_order))
        .groupBy("name", "cut").agg(F.max(F.when(F.col("used") <= F.col("rest"), F.col("place"))).alias("end")),
        "cut-places").withColumnRenamed("name", "ended")

    plan = save(planned.join(ends, F.col("name").eqNullSafe(F.col("ended")), "left").drop("ended"), "mixing-plan")
    block, place = _place(F.col("epoch"))
    used = (documents.select(*columns, *{"doc_id", "source"}.difference(columns), _unnamed().alias("unnamed"))
            .join(broadcast_if_small(plan), of_source)
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("whole"))))
            .withColumn("block", block).withColumn("place", place))
    in_last = (F.col("block") < F.col("cut")) | ((F.col("block") == F.col("cut")) & (F.col("place") <= F.col("end")))
    return used.where((F.col("epoch") < F.col("whole")) | F.coalesce(in_last, F.lit(False))).select(
        *columns, "epoch", "block", "place", "weight")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which to use all documents so that small sources weigh more."""
    return mix_sources(read_table(spark, folder, "documents"))


def mixed_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mixture uses them, with the columns that order them.

    These are ``epoch``, ``block``, ``place`` and ``weight``. Where the documents have such a
    column, theirs stays as it is and the new one gets an underscore at its end.
    """
    taken = {c.lower() for c in docs.columns}

    def free(name: str) -> str:
        return name if name not in taken else free(name + "_")

    used = mix_sources(docs.select("doc_id", "source", "text", F.struct("*").alias("document")), columns=("document",))
    return used.select("document.*", *[F.col(c).alias(free(c)) for c in ("epoch", "block", "place", "weight")])
