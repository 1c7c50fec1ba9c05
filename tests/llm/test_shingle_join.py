"""Jaccard components against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from orderflow.llm import shingle_join as sj
from orderflow.llm.shingle_join import (
    Fragments, drop_near_duplicates, jaccard_components, ngram_sets, pair_overlaps, sketch,
)


def brute(rows, n, percent):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = ({tuple(words[i:i + n]) for i in range(len(words) - n + 1)}
                     if len(words) >= n else {tuple(words)} if words else set())
    comp = {d: d for d in sets}
    links = dict.fromkeys(sets, 0)
    edges = [(a, b) for a in sets for b in sets if a < b and sets[a] & sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for a, b in edges:
        links[a] += 1
        links[b] += 1
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(comp[a], comp[b])
            changed |= comp[a] != low or comp[b] != low
            comp[a] = comp[b] = low
    return {(d, len(sets[d]), comp[d], links[d]) for d in sets}


def made_texts(seed):
    """Made-up texts: unrelated ones, near copies with a few edits, exact copies, odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["Über", "naïve", "语言"]
    texts = [None, "", " \t\n", "one", "ONE", "two words", "Two  Words", "a b c", "a b c d"]
    for size in (8, 12, 20, 45, 120, 400):
        for _ in range(3):
            base = rng.choices(vocabulary, k=size)
            texts += [" ".join(base)] * 2
            for edits in (1, 1, 2, 3, 4, 6, 9, 14):
                near = list(base)
                for _ in range(edits):
                    at = rng.randrange(len(near))
                    near[at:at + rng.choice((0, 1, 1))] = rng.choices(vocabulary, k=rng.choice((0, 1)))
                texts.append("\n".join(near))
    rng.shuffle(texts)
    return [(i * 7 % 1000003, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("ngram,percent,block", [(3, 90, 150_000), (5, 80, 150_000), (3, 90, 700)])
def test_components_match_brute_force(spark, monkeypatch, ngram, percent, block):
    monkeypatch.setattr(sj, "BLOCK_NGRAMS", block)
    monkeypatch.setattr(sj, "HUB_DOCUMENTS", block // 100)
    rows = made_texts(ngram)
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, family string")
    got = {tuple(r) for r in jaccard_components(docs, ngram, percent).collect()}
    assert got == brute(rows, ngram, percent)


def test_short_near_copies_are_dropped(spark):
    rng = random.Random(5)  # made-up texts of 14 words, and the same with 2 words more
    texts = [" ".join(f"v{rng.randrange(10 ** 6)}" for _ in range(14)) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1000 + i, f"{t} two more") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()) == list(range(300))


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(3)
    for size in (1, 5, 16, 17, 90, 1000):
        a = np.unique(rng.integers(0, 2 ** 63, size).astype(np.uint64))
        b = np.concatenate((a[size // 4:], rng.integers(0, 2 ** 63, size // 4).astype(np.uint64)))
        differ = len(np.setxor1d(a, b))
        assert np.bitwise_count(sketch(a) ^ sketch(b)).sum() <= differ


@pytest.mark.parametrize("n", [200, 400, 800])
def test_links_around_a_hub_grow_with_its_documents(n):
    rng = np.random.default_rng(n)
    hub = np.unique(rng.integers(0, 2 ** 63, 200).astype(np.uint64))
    sets = [np.concatenate((rng.permutation(hub)[:170], rng.integers(0, 2 ** 63, 30).astype(np.uint64))) for _ in range(n)]
    bits, sizes = np.stack([sj._folded(sketch(np.sort(s)).tobytes(), 200, 0.8) for s in sets]), np.full(n, 200)
    near = [np.bitwise_count(bits ^ b).sum(1) <= sj._reach(200, sizes, 0.8)[1] for b in bits]

    def groups(links):
        root = np.arange(n)
        for a, b in links:
            root[root == root[a]] = root[b]
        return {frozenset(np.flatnonzero(root == r).tolist()) for r in root}

    expected = groups((i, j) for i, row in enumerate(near) for j in np.flatnonzero(row))
    whole = sj._joining_links(np.arange(n), sizes, np.zeros(n, int), bits, 200, 0.8)
    assert 0 < len(whole) < n and groups(whole) == expected
    part = np.arange(n) % 3
    pairs = [link for a in range(3) for b in range(a, 3) for rows in [np.flatnonzero((part == a) | (part == b))]
             for link in sj._joining_links(rows, sizes[rows], part[rows], bits[rows], 200, 0.8)]
    assert len(pairs) < 2 * n and groups(pairs) == expected


def test_borderline_sizes_are_compared_exactly():
    both = np.int64(2 ** 24 + 1)  # not a 32-bit float
    sets = [np.arange(both, dtype=np.uint64)] * 2
    assert pair_overlaps(sets, np.array([0]), np.array([1]))[0, 0] == both


def test_empty_table(spark):
    assert jaccard_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_overlaps_are_the_same_for_any_fragment_width(monkeypatch):
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 300, 90).astype(np.uint64)) for _ in range(9)]
    monkeypatch.setattr("orderflow.llm.shingle_join.FRAGMENT_NGRAMS", 7)
    expected = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
    apart = ~np.eye(len(sets), dtype=bool)  # a set's overlap with itself is not needed
    assert (pair_overlaps(sets, np.arange(9), np.arange(9))[apart] == expected[apart]).all()


def test_texts_longer_than_a_piece_hash_like_short_ones():
    text = ("abc " * 400_000 + "x" * 1_500_000 + " end of text").encode()
    data = np.frombuffer(text + b"end of text", np.uint8)
    long, short = ngram_sets(data, np.array([0, len(text), len(data)]), 3)
    assert len(long) == 5 and np.isin(short, long).all()


@pytest.mark.parametrize("similarity", [0.8, 0.9])
def test_similar_sets_share_a_key(similarity):
    rng, fragments = np.random.default_rng(1), Fragments(similarity)
    for size in [*range(1, 60), 100, 300, 1000] * 6:
        grams = np.unique(rng.integers(0, 2 ** 63, size).astype(np.uint64))
        lost = int(rng.integers(0, size * (1 - similarity) + 1))
        added = int(((size - lost) / similarity - size) * rng.random()) if lost < size else 0
        other = np.unique(np.concatenate((rng.permutation(grams)[lost:],
                                          rng.integers(0, 2 ** 63, max(0, added)).astype(np.uint64))))
        same = len(np.intersect1d(grams, other))
        union = len(grams) + len(other) - same
        if union > same >= similarity * union:  # similar, not equal
            assert len(np.intersect1d(fragments.keys(grams), fragments.keys(other)))
