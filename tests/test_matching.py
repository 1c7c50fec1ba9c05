"""Best matches by inner product: the same as scoring every pair, without doing so."""

import numpy as np

from orderflow.operators import matching


def test_best_matches_equal_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(matching, "BLOCK", 8)
    monkeypatch.setattr(matching, "SEEKERS", 50)
    rng = np.random.default_rng(3)
    seekers = rng.normal(size=(200, 4)).astype("f4")
    candidates = (rng.normal(size=(150, 4)) * rng.pareto(1, size=(150, 1))).astype("f4")
    seekers[0], seekers[1] = 0, seekers[1] * np.float32(1e-30)  # without any purchase signal, and with next to none
    gone = {(int(u), int(c)) for u, c in zip(rng.integers(0, 200, 600), rng.integers(0, 150, 600))}
    gone |= {(5, c) for c in range(148)}  # only two candidates are left for this one
    scored = []
    best_of_blocks = matching._best_of_blocks
    monkeypatch.setattr(matching, "_best_of_blocks", lambda s, c, n: scored.append(s) or best_of_blocks(s, c, n))
    table = lambda rows: spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows)], "id int, features array<float>")
    got = matching.best_matches(table(seekers), table(candidates), spark.createDataFrame(sorted(gone), "seeker int, candidate int"),
                                3, lambda df: df.localCheckpoint()).orderBy("seeker", "rank").collect()

    length = np.sqrt((candidates.astype("f8") ** 2).sum(axis=1))
    scores = seekers.astype("f8") @ candidates.astype("f8").T
    expected = [(u, k, c) for u in range(200) for k, c in enumerate(sorted(
        (c for c in range(150) if (u, c) not in gone), key=lambda c: (-scores[u, c], -length[c], c))[:3], 1)]
    assert [(r.seeker, r.rank, r.candidate) for r in got] == expected
    assert np.allclose([r.score for r in got], [scores[u, c] for u, _, c in expected], rtol=1e-9, atol=0)
    assert sum(s.count() for s in scored) < 200 * 19 / 2  # of 19 blocks
