"""Rule measurements against a direct count, and policies against their rules."""

import random
import re
from collections import Counter

from orderflow.llm.quality_rules import apply_policy, quality_rule_verdicts, rule_ablations, rule_ledger

GAP = r"[^\x20\x09-\x0D]+"


def direct(text):
    text = text or ""
    words = re.findall(GAP, text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(GAP, line)]
    n = len(words)
    return (n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered), n < 20 or 100 * len(covered) > 30 * n)


def made_texts():
    """Made-up texts with repeated windows, lines, symbols and odd white space."""
    rng = random.Random(4)
    texts = [None, "", "  \n ", "a", "a\xa0b c", "x " * 40, "\n".join(["same line"] * 9), "語 😀 # | " * 12]
    for size in (7, 8, 9, 30, 200):
        base = [rng.choice("abcdefgh") for _ in range(size)]
        texts += [" ".join(base), "\t".join(base + base[:8]), " \r\n ".join(base * 2), "**|".join(base)]
    return texts


def test_measurements(spark, scratch_dir):
    rows = [(i, t, 1) for i, t in enumerate(made_texts())] + [(0, None, 2)]
    spark.createDataFrame(rows, "doc_id long, text string, words int").write.parquet(
        f"{scratch_dir}/documents.parquet")
    got = sorted(tuple(r)[:7] for r in quality_rule_verdicts(spark, scratch_dir).collect())
    assert got == sorted((i, *direct(t)) for i, t, _ in rows)


def test_policy_and_ablations(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    rows = [(1, clean), (2, "short"), (3, " ".join(["# # #"] * 12)), (4, clean + " " + "$ " * 30)]
    ledger = rule_ledger(spark.createDataFrame(rows, "doc_id long, text string")).cache()
    assert {r.doc_id for r in apply_policy(ledger, "v1").where("kept").collect()} == {1}
    assert {r.doc_id for r in apply_policy(ledger, "base").where("kept").collect()} == {1}
    found = {r.rule: (r.failing, r.sole) for r in rule_ablations(ledger, "v1").collect()}
    assert found["few_words"] == (1, 1) and found["repeated_words"] == (2, 0)
    assert found["many_symbols"] == (2, 0) and found["long_words"] == (0, 0)
    empty = rule_ledger(spark.createDataFrame([], "doc_id long, text string"))
    assert {(r.failing, r.sole) for r in rule_ablations(empty, "v1").collect()} == {(0, 0)}
