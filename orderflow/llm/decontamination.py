"""Find benchmark items inside documents by size-partitioned MinHash containment search.

Texts are sets of 5-word shingles. One hash orders the shingles; its range is cut
into bins, and the signature of a text keeps the smallest hash of each bin. The
number of bins follows the size of the text: documents are partitioned by size in
powers of two, and an item is compared under the bins of each partition. So a short
item inside a document of any length meets it in some bin, where one fixed signature
length would lose it. Documents that share a bin's minimum with an item are
candidates; exact shingle containment decides.

An item of fewer than five words is a single shingle of its own length. If there are such
items, they are looked up among the documents' runs of as many words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.texts import broadcast_if_small, read_table, save

SHINGLE = 5
CONTAINMENT = 0.8
MISS_RATE = 1e-3  # chance that the search overlooks the shortest item
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # ASCII characters that end a word


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), GAP), "")


def _shingles(words: Column, join) -> Column:
    """One value per run of five words; a shorter text is one shingle of all its words."""
    last = F.greatest(F.size(words) - SHINGLE, F.lit(0))
    return F.when(F.size(words) > 0, F.array_distinct(F.transform(
        F.sequence(F.lit(0), last), lambda i: join(*[F.get(words, i + k) for k in range(SHINGLE)]))))


def _hashes(table: DataFrame) -> DataFrame:
    """Replace ``text`` by ``hashes``, the sorted distinct shingle hashes, null without words.

    Take care not to filter on what is derived from it: Spark would move the filter
    below and hash the text anew for each shingle. ``explode_outer`` adds no filter.
    """
    return (table.withColumn("words", F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)))
            .withColumn("hashes", F.sort_array(_shingles(F.col("words"), F.xxhash64)))
            .drop("text", "words"))


def _short_candidates(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """Documents that hold the words of an item below five words next to each other, if there is such an item."""
    words = lambda table: F.transform(_words(table["text"]), lambda w: F.xxhash64(w))
    short = save(items.select("item_id", words(items).alias("words")).where(F.size("words").between(1, SHINGLE - 1))
                 .select("item_id", F.size("words").alias("n"), F.hash("words").alias("run")), "short-items")
    found = None
    for (n,) in short.select("n").distinct().collect():  # four lengths at most
        runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - (n - 1), F.lit(1))),
                           lambda i: F.hash(F.slice("words", i, F.lit(n))))
        own = (docs.select("doc_id", words(docs).alias("words")).select("doc_id", F.explode_outer(runs).alias("run"))
               .join(broadcast_if_small(short.where(F.col("n") == n)), "run").select("doc_id", "item_id"))
        found = own if found is None else found.unionByName(own)
    return found


def extra_bits(shared: int) -> int:
    """Doublings of the bins so that a pair with ``shared`` common shingles is missed rarely.

    With at most ``2**-bits`` shingles per bin, one is its bin's minimum with
    chance (1 - exp(-load)) / load at least.
    """
    bits = 0
    while (1 - (1 - math.exp(-(2.0 ** -bits))) * 2.0 ** bits) ** max(1, shared) > MISS_RATE:
        bits += 1
    return bits


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item whose shingles it holds to 80 % or more.

    Returns ``doc_id``, ``item_id``, ``n_shingles`` (of the item) and ``containment``.
    Words are lower-case runs of letters and digits. Null and empty texts and items
    match nothing. An item of fewer than five words is one shingle, found wherever its words
    stand next to each other. Repeated rows give one pair; other columns are ignored.
    """
    docs = documents.select("doc_id", "text")
    items = benchmark.select("item_id", "text").dropDuplicates()
    sized = _hashes(items.where(F.size(_words(F.col("text"))) >= SHINGLE))
    hashes = F.col("hashes")
    # A hash is its bin's minimum once the bins are narrow enough to part it from the
    # next smaller one: from one bit more than the two have in common.
    signed = save(sized.select("item_id", F.size(hashes).alias("n"), F.explode_outer(F.transform(
        hashes, lambda h, i: F.struct(h.alias("minimum"), F.when(i == 0, 0).otherwise(
            65 - F.length(F.bin(h.bitwiseXOR(F.get(hashes, i - 1))))).alias("from_bits")))).alias("s"))
        .select("item_id", "n", "s.*"), "benchmark-minima").where("minimum is not null")
    shortest = signed.agg(F.min("n")).first()[0]
    finer = extra_bits(math.ceil(CONTAINMENT * (shortest or 1)))

    binned = _hashes(docs).withColumn("bits", F.least(
        F.lit(63), F.ceil(F.log2(F.size("hashes").cast("double"))).cast("int") + finer))
    minima = F.filter(hashes, lambda h, i: (i == 0) | (
        F.call_function("shiftright", h, 64 - F.col("bits"))
        != F.call_function("shiftright", F.get(hashes, i - 1), 64 - F.col("bits"))))
    candidates = (binned.select("doc_id", "bits", F.explode_outer(minima).alias("minimum"))
                  .join(broadcast_if_small(signed.drop("n")), "minimum").where("bits >= from_bits")
                  .select("doc_id", "item_id"))
    short = _short_candidates(docs, items)
    candidates = save((candidates.unionByName(short) if short else candidates).distinct(), "leak-candidates")

    wanted = items.withColumn("shingles", _shingles(_words(F.col("text")), lambda *w: F.concat(
        F.lit(" "), F.concat_ws(" ", *w), F.lit(" ")))).select("item_id", "shingles")
    found = (docs.join(broadcast_if_small(candidates), "doc_id")
             .withColumn("text", F.concat(F.lit(" "), F.array_join(_words(F.col("text")), " "), F.lit(" ")))
             .join(wanted, "item_id")
             .withColumn("held", F.size(F.filter("shingles", lambda s: F.contains(F.col("text"), s))))
             .select("doc_id", "item_id", F.size("shingles").alias("n_shingles"),
                     (F.col("held") / F.size("shingles")).alias("containment")))
    return found.where(F.col("containment") >= CONTAINMENT).distinct()


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_leaking_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    leaking = save(find_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct(),
                   "leaking-documents")
    return docs.join(broadcast_if_small(leaking), "doc_id", "left_anti").select(docs.columns)
