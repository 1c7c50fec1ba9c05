"""Resampling against a plain version that works through one document at a time. Texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from orderflow.llm import target_resampling as tr


def plain(documents, target, longest, buckets, percent, least, seed):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(fold))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    own = [(d, *features(t)) for d, t in documents]
    s, t = Counter(b for _, _, f in own for b in f), Counter(b for x in target for b in features(x)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for d, n_words, found in own:
        weight = sum(map(gain, found))
        h = int(hashlib.sha256(f"{seed}:{'' if d is None else d}".encode()).hexdigest()[:8], 16)
        rows.append((d, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words))
    able = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0] is not None, r[0]))
    drawn = len(able) * percent // 100
    return Counter([(*r[:4], i if i <= drawn else None) for i, r in enumerate(able, 1)]
                   + [(*r[:4], None) for r in rows if r[4] < least])


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 64)])
def test_equals_the_plain_version(spark, longest, buckets):
    rng = random.Random(5)
    words = ["Alpha", "beta", "GAMMA", "été", "ÉTÉ", "x-y", "don't", "3", "4a", "語", "_", "\n", "  "]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(150)] + [None, "", "beta " * 60_000, "ab" * 90_000]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(7, texts[7], 1), (None, texts[9], 1)]
    target = ["alpha beta", None, "gamma été 語 beta", "beta beta"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, weight int")
    got = tr.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest, buckets, 25, 5, 9)
    assert Counter(map(tuple, got.collect())) == plain([r[:2] for r in rows], target, longest, buckets, 25, 5, 9)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    none = docs.where("false")
    assert tr.resample(none, docs).count() == 0
    assert {r.doc_id: r["rank"] for r in tr.resample(docs, none, least_words=2, percent=100).collect()} == {1: 1, 2: None}
