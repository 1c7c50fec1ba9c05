"""Aligned tokens against encoding each whole text and walking through its bytes. Texts are made up."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderflow.llm import token_alignment as ta

MODELS = [open(os.path.join(os.environ["TOKENIZER_DIR"], f), "rb").read() for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ALIGNER = ta._aligner(*MODELS)
TEXTS = st.lists(st.sampled_from([
    "word", " ", "  ", "\n", " \n", "don't", "'ll", "12", "é語", "!?", " a", "\t", "x" * 30, "<s>", "<|endoftext|>", "😀",
    "\U00012000", "▁", " ", "\xa0", "=====", "ﬁ", "\0", "\x1c", "<0x0A>"]), max_size=12).map("".join)


def groups(text):
    """The groups of one text, found token by token."""
    a, b = ALIGNER.tokenizers
    if not text:
        return []
    ids = a.encoder.encode(" " + text, add_special_tokens=False).ids, b.encoder.encode(text)
    spelled = [[bytes(t.spelling.of(np.array([i]))) for i in own] for t, own in zip((a, b), ids)]
    if any(b"".join(s) != (" " + text).encode() for s in spelled):
        return []
    ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelled]
    out, last = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        out.append(tuple([i for i, e in zip(own, end) if last < e <= cut] for own, end in zip(ids, ends)))
        last = cut
    return out


def written(found):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_groups_equal_those_of_whole_texts(texts):
    got = ta.Writer(51_000).write(*ALIGNER.align([None, *texts]))
    assert got == ["", *(written(groups(t)) for t in texts)]


def test_forgetting_rare_parts_changes_nothing(monkeypatch):
    monkeypatch.setattr(ta, "REMEMBERED", 20)
    aligner = ta.Aligner(*ALIGNER.tokenizers)
    writer = ta.Writer(51_000)
    for n in range(30):
        texts = [f"usual words and number{n} é{n} 語", "usual words", f"▁ {n}", f"rare{n * 7}  usual"]
        assert writer.write(*aligner.align(texts)) == [written(groups(t)) for t in texts]
        assert len(aligner.numbers) < 40


@pytest.mark.parametrize("common, large", [(1_000_000, 4096), (40, 4096), (0, 1)])
def test_summaries(spark, monkeypatch, common, large):
    monkeypatch.setattr(ta, "LARGE_GROUP", large)
    texts = ["unbelievable things happen", "unbelievable things", "things happen happen", None, "", "a ▁ b", "語 語 \U00012000",
             "things happen happen", "word " * 3000, "=" * 5000]
    docs = spark.createDataFrame([(i if i != 7 else 2, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    found = [groups(t) for t in texts]
    links = [Counter((x, y) for a, b in own for x in a for y in b) for own in found]
    count = Counter(p for own in links for p in own)
    most = Counter()
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    expected = sorted((
        i if i != 7 else 2, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), sum(pairs.values()),
        sum(n for p, n in pairs.items() if count[p] == most[p[0]]), sum(n * count[p] for p, n in pairs.items()),
        hashlib.sha256(written(own).encode()).hexdigest() if own else "") for i, (own, pairs) in enumerate(zip(found, links)))
    got = ta.alignment_summaries(ta.align_tokenizers(docs, *MODELS), 32_000, common)
    assert sorted(map(tuple, got.collect())) == expected
    assert ta.alignment_summaries(ta.align_tokenizers(docs.where("false"), *MODELS), 32_000, common).count() == 0
