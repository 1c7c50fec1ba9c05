"""Benchmark leaks against exact containment of every pair."""

import random
import re

from orderflow.llm.decontamination import drop_leaking_documents, extra_bits, find_leaks


def shingles(text, lengths=None):
    """Runs of five words, or all words of a shorter text; with ``lengths``, runs of each of these."""
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(words[i:i + n]) for n in lengths or [min(5, len(words))] for i in range(len(words) - n + 1)} if words else set()


def made_rows():
    """Made-up items, and documents that hold them whole, with edits, in part or not at all."""
    rng = random.Random(8)
    word = lambda: rng.choice(["the", "of", "and", "été"]) if rng.random() < 0.3 else f"t{rng.randrange(4000)}"
    items = [(i, " ".join(word() for _ in range(rng.randint(12, 60))), "x") for i in range(30)]
    items += [(30, None, "x"), (31, "", "x"), (32, "short item", "x"), (3, items[3][1], "x"), (33, "été", "x"),
              (34, "the of the", "x"), (35, "the t1 of and", "x"), (36, "of the of and the", "x"), (37, "the of", "x")]
    docs = [(0, None, 1), (1, "", 1), (2, "Short item!", 1), (3, "a short item here", 1)]
    for i in range(160):
        text = [word() for _ in range(rng.choice((0, 5, 80, 3000)))]
        passage = items[rng.randrange(30)][1].split()
        for _ in range(rng.choice((0, 0, 1, 3))):
            passage[rng.randrange(len(passage))] = "changed"
        if i % 4:
            at = rng.randrange(len(text) + 1)
            text[at:at] = [w.title() + "," for w in passage[:len(passage) // rng.choice((1, 1, 2))]]
        docs.append((i + 4, " ".join(text), 1))
    return docs + docs[-2:], items


def test_leaks_match_exact_containment(spark, scratch_dir):
    docs, items = made_rows()
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string, hashes string")
    held, wanted = {i: shingles(t, range(1, 6)) for i, t, _ in docs}, {i: shingles(t) for i, t, _ in items}
    expected = {(d, i) for d in held for i in wanted
                if wanted[i] and len(wanted[i] & held[d]) >= 0.8 * len(wanted[i])}
    got = [(r.doc_id, r.item_id) for r in find_leaks(table, bench).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 50
    bench.write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = drop_leaking_documents(spark, table, scratch_dir)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, *_ in docs} - {d for d, _ in expected}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, none).collect() == []
    assert find_leaks(docs.limit(0), none).collect() == []


def test_shorter_items_get_finer_bins():
    assert extra_bits(40) == 0 < extra_bits(3) < extra_bits(1)
