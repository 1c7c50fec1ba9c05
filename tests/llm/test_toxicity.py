"""The toxicity network: held-out accuracy on made-up texts, gradients and odd rows."""

import random

import numpy as np

from orderflow.llm.toxicity import Network, Texts, fit, toxicity_scores

BAD = ["blorp", "blorps", "grumbag"]  # made-up insults


def made_documents(n=900):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("acdeilnorst", k=rng.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randint(3, 120))
        if i % 4 == 0:
            for _ in range(2):
                words.insert(rng.randrange(len(words) + 1), rng.choice(BAD))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_scores_on_held_out_documents(spark, scratch_dir):
    rows = made_documents()
    odd = [(9000, None), (9001, ""), (9002, "... \n"), (9003, "calm " * 30_000 + "blorp " * 3), (9000, None)]
    spark.createDataFrame([(d, t, 1) for d, t, _ in rows] + [(d, t, 1) for d, t in odd],
                          "doc_id long, text string, label int").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(d, y) for d, _, y in rows] + [(3, None)], "doc_id long, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    got = toxicity_scores(spark, scratch_dir).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    truth = {d: y for d, _, y in rows}
    out = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(out) > 100 and np.mean([r.predicted == truth[r.doc_id] for r in out]) > 0.95
    rest = {r.doc_id: r.predicted for r in got if r.doc_id not in truth}
    assert rest == {9000: 0, 9001: 0, 9002: 0, 9003: 1}


def test_gradients():
    texts = [t.encode() for _, t, _ in made_documents(4)]
    t = Texts(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0] + [len(x) for x in texts]))
    net = Network(np.random.default_rng(0))
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    windows, label = np.arange(4), np.array([0.0, 1, 1, 0])

    def loss():
        words, there = t.words_of(windows)
        x, _ = net.inputs(t, words.ravel())
        logit = net.read(x @ net.p["enter"] + net.p["bias"], np.arange(words.size).reshape(words.shape), there)
        return np.mean(np.log1p(np.exp(logit)) - label * logit)

    for name, gradient in net.gradients(t, windows, label).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        value = net.p[name][at]
        losses = []
        for step in (0.01, -0.01):
            net.p[name][at] = value + step
            losses.append(loss())
        net.p[name][at] = value
        assert np.isclose((losses[0] - losses[1]) / 0.02, gradient[at], rtol=1e-2)


def test_one_label():
    net = fit([b"a b", b"c"], np.zeros(2, np.float32))
    assert net.score(np.frombuffer(b"a b", np.uint8), np.array([0, 3]))[0] < 0.5


def test_labels_that_are_all_alike_decide_every_score():
    data, bounds = np.frombuffer(b"some words", np.uint8), np.array([0, 10, 10])
    for labels, low, high in (([1, 1], 0.99, 1), ([0, 0], 0, 0.01), ([], 0, 0.01)):
        scores = fit([b"one text"] * len(labels), np.array(labels, np.float32)).score(data, bounds)
        assert ((low <= scores) & (scores <= high)).all()
