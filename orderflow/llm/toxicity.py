"""Toxicity classifier: a bidirectional gated recurrent network with attention pooling.

A word enters as the sum of a hashed word vector and the mean of its hashed character
trigram vectors. The network reads overlapping windows of words in both directions,
pools the states by attention and scores the window; a text scores as its worst
window. Training and scoring run in numpy, the latter over all windows of every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.samples import fold, labelled_sample
from orderflow.llm.texts import FOLD, byte_table, hash_words, read_table, text_groups

SAMPLE = 4_000            # labelled documents to fit on, at most
WINDOW, STRIDE = 16, 8    # words
WORDS, TRIGRAMS = 1 << 13, 1 << 12
INPUT, STATE = 16, 8
FOLDS, HELD_OUT = 5, 0
LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of several ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Texts:
    """Words of many texts: each distinct word once, and the windows of every text."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        starts, lengths, hashes = hash_words(data, bounds, LETTERS)
        distinct, first, self.word = np.unique(hashes, return_index=True, return_inverse=True)
        self.bucket = (distinct % np.uint64(WORDS)).astype(np.int64)
        self.length = lengths[first]
        letters = FOLD[data[ragged(starts[first], self.length)]].astype(np.int64)
        ends = np.cumsum(self.length)
        before, after = np.roll(letters, 1), np.roll(letters, -1)
        before[ends - self.length] = 0
        after[ends - 1] = 0
        self.trigram = ((before * 31 + letters) * 37 + after) * 40503 % 65521 % TRIGRAMS
        self.at = ends - self.length
        of_text = np.searchsorted(starts, bounds)
        counts = np.diff(of_text)
        windows = np.where(counts > 0, np.maximum(0, -(-(counts - WINDOW) // STRIDE)) + 1, 0)
        self.text = np.repeat(np.arange(len(counts)), windows)
        nth = ragged(np.zeros(len(counts), np.int64), windows)
        self.start = of_text[self.text] + nth * STRIDE
        self.size = np.minimum(WINDOW, of_text[self.text + 1] - self.start)

    def words_of(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct-word numbers by (window, place), and which places hold a word."""
        place = self.start[windows][:, None] + np.arange(WINDOW)
        there = np.arange(WINDOW) < self.size[windows][:, None]
        return self.word[np.where(there, place, 0)], there


class Network:
    """Parameters, forward pass and gradients; directions lie along the first axis."""

    def __init__(self, rng: np.random.Generator):
        def normal(*shape, scale):
            return rng.normal(0, scale, shape).astype(np.float32)
        self.p = {
            "word": normal(WORDS, INPUT, scale=0.1), "trigram": normal(TRIGRAMS, INPUT, scale=0.1),
            "enter": normal(2, INPUT, 3 * STATE, scale=0.3), "bias": np.zeros((2, 1, 3 * STATE), np.float32),
            "turn": normal(2, STATE, 3 * STATE, scale=0.3), "look": normal(2 * STATE, scale=0.3),
            "out": normal(2 * STATE, scale=0.3), "shift": np.zeros(1, np.float32),
        }
        self.scale, self.offset = 1.0, 0.0  # from a text's worst window to its score

    def inputs(self, t: Texts, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Input vector of each given distinct word, and the trigrams behind them."""
        length = t.length[words]
        tri = t.trigram[ragged(t.at[words], length)]
        first = np.cumsum(length) - length
        return self.p["word"][t.bucket[words]] + np.add.reduceat(
            self.p["trigram"][tri], first, axis=0) / length[:, None].astype(np.float32), tri

    def read(self, gates: np.ndarray, words: np.ndarray, there: np.ndarray, keep: bool = False):
        """Window logits from the input gates (2, word, 3 * STATE) of the words by (window, place)."""
        p, s = self.p, STATE
        h = np.zeros((2, len(there), s), np.float32)
        states = np.empty((WINDOW, 2, len(there), s), np.float32)
        steps, full = [], there.all()
        for k in range(WINDOW):
            places = (k, WINDOW - 1 - k)
            g = np.stack([gates[d].take(words[:, places[d]], axis=0) for d in (0, 1)])
            on = np.stack([there[:, q] for q in places])[..., None]
            u = h @ p["turn"]
            zr = _sigmoid(g[..., :2 * s] + u[..., :2 * s])
            z, r = zr[..., :s], zr[..., s:]
            n = np.tanh(g[..., 2 * s:] + r * u[..., 2 * s:])
            new = n + z * (h - n)
            if not full:
                new = np.where(on, new, h)
            if keep:
                steps.append((h, u, z, r, n, on))
            h = new
            states[places[0], 0], states[places[1], 1] = h[0], h[1]
        both = np.concatenate((states[:, 0], states[:, 1]), axis=2)  # place, window, 2 * STATE
        look = np.where(there.T, both @ p["look"], -1e9)
        weight = np.exp(look - look.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("kw,kws->ws", weight, both)
        logit = pooled @ p["out"] + p["shift"]
        return (logit, steps, both, weight, pooled) if keep else logit

    def gradients(self, t: Texts, windows: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        p, s = self.p, STATE
        words, there = t.words_of(windows)
        flat = words.ravel()
        x, tri = self.inputs(t, flat)
        gates = x @ p["enter"] + p["bias"]
        place = np.arange(len(flat)).reshape(words.shape)
        logit, steps, both, weight, pooled = self.read(gates, place, there, keep=True)
        d = ((_sigmoid(logit) - label) / len(label)).astype(np.float32)
        grad = {"out": d @ pooled, "shift": d.sum(keepdims=True)}
        d_pooled = d[:, None] * p["out"]
        d_weight = np.einsum("ws,kws->kw", d_pooled, both)
        d_look = weight * (d_weight - (weight * d_weight).sum(0))
        grad["look"] = np.einsum("kw,kws->s", d_look, both)
        d_both = weight[..., None] * d_pooled + d_look[..., None] * p["look"]
        d_gates = np.zeros((2, *words.shape, 3 * s), gates.dtype)
        grad["turn"] = np.zeros_like(p["turn"])
        dh = np.zeros((2, len(there), s), np.float32)
        for k in reversed(range(WINDOW)):
            h, u, z, r, n, on = steps[k]
            places = (k, WINDOW - 1 - k)
            dh = dh + np.stack([d_both[places[0], :, :s], d_both[places[1], :, s:]])
            new = dh * on
            dn = new * (1 - z) * (1 - n * n)
            dz = new * (h - n) * z * (1 - z)
            dr = dn * u[..., 2 * s:] * r * (1 - r)
            du = np.concatenate((dz, dr, dn * r), axis=2)
            dg = np.concatenate((dz, dr, dn), axis=2)
            for i in (0, 1):
                d_gates[i, :, places[i]] = dg[i]
            grad["turn"] += h.transpose(0, 2, 1) @ du
            dh = dh * ~on + new * z + du @ p["turn"].transpose(0, 2, 1)
        d_gates = d_gates.reshape(2, len(flat), 3 * s)
        grad["bias"] = d_gates.sum(1, keepdims=True)
        grad["enter"] = x.T @ d_gates
        dx = (d_gates @ p["enter"].transpose(0, 2, 1)).sum(0)
        length = t.length[flat]
        grad["word"], grad["trigram"] = np.zeros_like(p["word"]), np.zeros_like(p["trigram"])
        np.add.at(grad["word"], t.bucket[flat], dx)
        np.add.at(grad["trigram"], tri, np.repeat(dx / length[:, None], length, axis=0))
        return grad

    def window_logits(self, t: Texts) -> np.ndarray:
        """Logit of every window; each distinct word's gates are worked out once."""
        if not len(t.start):
            return np.zeros(0, np.float32)
        x, _ = self.inputs(t, np.arange(len(t.bucket)))
        gates = (x @ self.p["enter"] + self.p["bias"]).astype(np.float32)
        out = []
        # Windows full of words first: blocks of them need no mask.
        order = np.argsort(t.size < WINDOW, kind="stable")
        for lo in range(0, len(order), 2048):
            out.append(self.read(gates, *t.words_of(order[lo:lo + 2048])))
        logits = np.empty(len(order), np.float32)
        logits[order] = np.concatenate(out)
        return logits

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Score of each text: that of its worst window; a text without words scores as harmless."""
        t = Texts(data, bounds)
        worst = np.full(len(bounds) - 1, -30.0)
        np.maximum.at(worst, t.text, self.window_logits(t))
        return _sigmoid(np.clip(self.scale * worst + self.offset, -30, 30))


def _telling_windows(t: Texts, toxic: np.ndarray) -> np.ndarray:
    """Per text the window with the word that speaks most for toxicity, by document frequency."""
    words, there = t.words_of(np.arange(len(t.start)))
    seen = np.unique(t.text.repeat(WINDOW)[there.ravel()] * len(t.bucket) + words.ravel()[there.ravel()])
    text, word = np.divmod(seen, len(t.bucket))
    bad = np.bincount(word, toxic[text], len(t.bucket))
    rest = np.bincount(word, 1 - toxic[text], len(t.bucket))
    odds = np.log((bad + 0.5) / (rest + 0.5)) * (bad + rest >= 3)
    return np.where(there, odds[words], -9).max(1)


def fit(texts: list[bytes], toxic: np.ndarray, epochs: int = 6, seed: int = 7) -> Network:
    """Train on labelled texts.

    A text's label speaks for one window: at first the one with the most telling word,
    later the one that the network finds worst. Other windows of harmless texts are
    examples too. At the end the worst windows' logits are fitted to the texts' labels.
    If all labels are alike, every text scores as they say; without labels, as harmless.
    """
    rng = np.random.default_rng(seed)
    net = Network(rng)
    if not 0 < toxic.sum() < len(toxic):  # nothing to tell apart
        net.scale, net.offset = 0.0, 30.0 if toxic.any() else -30.0
        return net
    bounds = np.cumsum([0] + [len(x) for x in texts])
    t = Texts(np.frombuffer(b"".join(texts), np.uint8), bounds)
    harmless = np.flatnonzero(toxic[t.text] == 0)
    worth = _telling_windows(t, toxic)
    mean = {k: np.zeros_like(v) for k, v in net.p.items()}
    square = {k: np.zeros_like(v) for k, v in net.p.items()}
    step = 0
    for epoch in range(epochs):
        if epoch >= 2:
            worth = net.window_logits(t)
        order = np.lexsort((worth, t.text))
        last = np.flatnonzero(np.append(np.diff(t.text[order]) > 0, True))
        chosen = np.concatenate((order[last], rng.choice(harmless, min(len(harmless), len(last)), replace=False)))
        rng.shuffle(chosen)
        for lo in range(0, len(chosen), 128):
            some = chosen[lo:lo + 128]
            step += 1
            for k, g in net.gradients(t, some, toxic[t.text[some]]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                net.p[k] -= (0.01 * (mean[k] / (1 - 0.9 ** step))
                             / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    worst = np.full(len(texts), -30.0)
    np.maximum.at(worst, t.text, net.window_logits(t))
    worst = np.clip(worst, -15, 15)
    for _ in range(3000):
        d = _sigmoid(net.scale * worst + net.offset) - toxic
        net.scale -= 0.02 * (d * worst).mean()
        net.offset -= 0.02 * d.mean() * 5
    return net


def fit_on_labels(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """Fit on at most ``sample`` labelled documents outside the held-out fold."""
    rows = labelled_sample(documents, labels, "toxic", FOLDS, HELD_OUT, sample).select(
        "label", F.col("text").cast("binary").alias("text")).toArrow().sort_by([("text", "ascending")])
    return fit(rows["text"].to_pylist(), rows["label"].to_numpy().astype(np.float32))


def score_toxicity(documents: DataFrame, network: Network) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every whole text.

    Null and empty texts score as harmless. Repeated rows give repeated results;
    other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            for a, b, data, bounds in text_groups(batch):
                yield pa.record_batch([batch.column(0).slice(a, b - a),
                                       pa.array(network.score(data, bounds))], names=["doc_id", "score"])

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "doc_id " + documents.schema["doc_id"].dataType.simpleString() + ", score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether its fold was held out from fitting."""
    documents = read_table(spark, folder, "documents")
    network = fit_on_labels(documents, read_table(spark, folder, "labels"))
    return score_toxicity(documents, network).select(
        F.col("doc_id").cast("long").alias("doc_id"), (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
