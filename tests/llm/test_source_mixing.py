"""Source weights, repetition limits and budgets on small made-up sources."""

from collections import Counter
from math import log

import pytest

from orderflow.llm.source_mixing import mix_sources, mixed_corpus


@pytest.fixture(scope="module")
def docs(spark):
    sizes = {"web": 600, "books": 100, None: 40, "code": 25}
    rows = [(i, " ".join(["w"] * (1 + i % 7)), s, 0) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return spark.createDataFrame(rows + [(9001, None, "code", 0), (9002, "", "web", 0)],
                                 "doc_id long, text string, source string, tokens int").cache()


def tokens(docs, used):
    size = {r.doc_id: max(1, len((r.text or "").split())) for r in docs.collect()}
    per = Counter()
    for r in used:
        per[r.source] += size[r.doc_id]
    return per


def test_every_document_is_used_and_weights_hold(docs):
    used = mix_sources(docs, max_repeats=3.0).collect()
    times = Counter((r.doc_id, r.epoch) for r in used)
    assert set(times.values()) == {1} and {d for d, _ in times} == {r.doc_id for r in docs.collect()}
    per, weight = tokens(docs, used), {r.source: r.weight for r in used}
    total = sum(per.values())
    assert sum(weight.values()) == pytest.approx(1)
    for source, w in weight.items():
        assert per[source] / total == pytest.approx(w, abs=0.01)
    assert max(r.epoch for r in used) <= 3
    assert Counter(r.doc_id for r in used if r.source == "web").most_common(1)[0][1] == 1


def test_entropy_and_budget(docs):
    used = mix_sources(docs, max_repeats=50, max_entropy=1.2, budget=1500).collect()
    weight = {r.source: r.weight for r in used}
    assert -sum(w * log(w) for w in weight.values()) == pytest.approx(1.2, abs=1e-4)
    per = tokens(docs, used)
    assert sum(per.values()) == pytest.approx(1500, abs=30)
    assert {s: n / 1500 for s, n in per.items()} == pytest.approx(weight, abs=0.01)


def test_one_source_empty_table_and_corpus(spark, docs):
    assert mix_sources(docs.where("source = 'code'")).count() == 26
    assert mix_sources(docs.limit(0)).collect() == []
    assert mixed_corpus(spark, docs, "").count() == mix_sources(docs).count()


def test_corpus_keeps_rows_without_id_and_repeated_ids(spark):
    rows = [(None, f"text {i} without id", "web") for i in range(40)] + [(7, "same id", "web")] * 30 + [
        (100 + i, "some words here", "code") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    used = mixed_corpus(spark, docs, "").collect()
    first = Counter((r.doc_id, r.text, r.source) for r in used if r.epoch == 0)
    assert first == Counter(rows) and len(used) == mix_sources(docs).count()
    assert len({r.place for r in used if r.doc_id is None}) == 40
