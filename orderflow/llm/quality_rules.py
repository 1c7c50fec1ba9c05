"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements and
one failure bit per rule; a policy is a named, versioned set of rules, so a new
policy, or the question what a single rule costs, needs no second pass over texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.texts import read_table

WORD_GAP = r"[ \t-\r]+"
WINDOW = 8

# Rules in bit order: each is true where a document fails it. Append new rules at
# the end, so that stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "long_words": "word_chars > 25 * n_words",
    "repeated_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
}
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "long_words", "repeated_lines"),
}


def mask_of(policy: str) -> int:
    """The bits of a policy's rules."""
    bits = list(RULES)
    return sum(1 << bits.index(rule) for rule in POLICIES[policy])


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def rule_ledger(documents: DataFrame) -> DataFrame:
    """Measure every whole text once and note which rules it fails.

    Words are runs without white space. Returns ``doc_id``, ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to
    an earlier line), ``n_repeat_words`` (words inside an 8-word window that occurs
    twice or more in the text) and ``failures`` (one bit per entry of ``RULES``).

    A null or empty text has no words and fails ``few_words`` only. Repeated rows
    give repeated results; other columns are ignored.
    """
    split = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        F.array_remove(F.split("text", WORD_GAP), "").alias("words"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
    )
    hashed = split.select(
        "doc_id", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("words"),
    )
    words = F.col("words")
    windows = F.when(
        F.size(words) >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                    lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])),
    ).otherwise(F.array().cast("array<long>"))
    windowed = hashed.withColumn("windows", windows)
    # Only texts with a repeated window pay for finding where it stands.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = windowed.withColumn("placed", F.when(repeats, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    near = F.col("placed")
    twice = placed.withColumn("at", F.sort_array(F.transform(
        F.filter(near, lambda p, j: (F.get(near, j - 1)["h"] == p["h"]).eqNullSafe(True)
                 | (F.get(near, j + 1)["h"] == p["h"]).eqNullSafe(True)),
        lambda p: p["i"])))
    at = F.col("at")
    covered = _sum(F.transform(at, lambda p, j: F.least(
        F.lit(WINDOW), F.coalesce(F.get(at, j + 1) - p, F.lit(WINDOW)))))
    measured = twice.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
        F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"))
    failures = sum((F.expr(f"if({fails}, {1 << bit}L, 0L)") for bit, fails in enumerate(RULES.values())),
                   F.lit(0).cast("long"))
    return measured.withColumn("failures", failures)


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """Add ``kept``: true where a document fails no rule of the policy."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(mask_of(policy)) == 0)


def rule_ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    ``sole`` is what the policy would keep in addition without the rule. An empty
    ledger gives zeros.
    """
    failed = F.col("failures").bitwiseAND(mask_of(policy))
    counts = ledger.groupBy(failed.alias("failed")).count()
    rules = list(RULES)
    bits = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << rules.index(r)).cast("long").alias("bit"))
                     for r in POLICIES[policy]])
    table = ledger.sparkSession.range(1).select(F.inline(bits))
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    return (table.join(F.broadcast(counts), hit, "left").groupBy("rule").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("failing"),
        F.coalesce(F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count"))), F.lit(0)).alias("sole")))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and the verdict of the current policy per document."""
    ledger = apply_policy(rule_ledger(read_table(spark, folder, "documents")), "v1")
    return ledger.select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", (F.col("failures").bitwiseAND(mask_of("base")) != 0).alias("base_failed"),
        "kept", "failures")
