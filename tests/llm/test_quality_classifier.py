"""Quality scores on made-up clean and junk texts: held-out accuracy and odd rows."""

import random

import numpy as np

from orderflow.llm.quality_classifier import DEPTH, fit, keep_good_documents, quality_scores


def made_documents(n=600):
    rng = random.Random(1)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(rng.randint(5, 80))]
        good = i % 3 > 0
        rows.append((i, " ".join(words) if good else " ".join(w.upper() + rng.choice(["!!", "##"]) for w in words), int(good)))
    return rows


def test_scores_on_held_out_documents(spark, scratch_dir):
    rows = made_documents()
    odd = [(9000, None), (9001, ""), (9002, "x" * 200_000), (9000, None)]
    spark.createDataFrame([(d, t, "x") for d, t, _ in rows] + [(d, t, "x") for d, t in odd],
                          "doc_id long, text string, score string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(d, q) for d, _, q in rows] + [(0, None), (None, 1)], "doc_id long, quality int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    got = quality_scores(spark, scratch_dir).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    truth = {d: q for d, _, q in rows}
    out = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(out) > 80 and np.mean([r.predicted == truth[r.doc_id] for r in out]) > 0.97
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    kept = keep_good_documents(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in got if r.predicted}


def test_flat_trees_equal_a_walk_from_node_to_node():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 5))
    trees = fit(x, (x[:, 1] + x[:, 3] ** 2 > 0.7).astype(float), 0.5)
    total = np.full(len(x), trees.start)
    for feature, cut, leaf in zip(trees.feature, trees.cut, trees.leaf):
        for i, row in enumerate(x):
            node = 0
            while node < 2 ** DEPTH - 1:
                node = 2 * node + (2 if row[feature[node]] > cut[node] else 1)
            total[i] += leaf[node - 2 ** DEPTH + 1]
    assert np.allclose(trees.score(x), 1 / (1 + np.exp(-total)))


def test_one_label_and_no_labels():
    x = np.zeros((4, 2))
    assert (fit(x, np.ones(4), 0.5).score(x) > 0.99).all()
    assert (fit(np.zeros((0, 2)), np.zeros(0), 0.5).score(x) == 0.5).all()
