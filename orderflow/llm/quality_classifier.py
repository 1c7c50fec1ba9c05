"""Quality classifier: histogram gradient-boosted trees over statistics of a text.

The statistics come from the bytes and words of the whole text. The trees are fitted
on a bounded sample of labelled documents, then flattened into arrays, so that a
batch of documents walks all trees level by level in numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.samples import fold, labelled_sample
from orderflow.llm.texts import broadcast_if_small, hash_words, read_table, save, text_groups

SAMPLE = 12_000   # labelled documents to fit on, at most
TREES, DEPTH, BINS = 60, 4, 64
RATE, SMOOTHING = 0.15, 5.0
KEEP = 0.7        # score from which a document counts as good
FOLDS, HELD_OUT = 4, 2

_BYTES = np.arange(256)
GROUPS = np.stack([
    (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57),
    _BYTES >= 128, _BYTES == 32, _BYTES == 10, np.isin(_BYTES, list(b".,;:")), np.isin(_BYTES, list(b"!?")),
    np.isin(_BYTES, list(b"#*$%&@^~")), np.isin(_BYTES, list(b"|<>{}[]\\/=_")), np.isin(_BYTES, list(b"\"'()-")),
], axis=1).astype(np.float64)


def statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row per text: size, shares of character groups, word length and repetition."""
    starts, lengths, words = hash_words(data, bounds)
    first = np.searchsorted(starts, bounds)
    rows = []
    for a, b, i, j in zip(bounds[:-1], bounds[1:], first[:-1], first[1:]):
        size, n = b - a, j - i
        shares = np.bincount(data[a:b], minlength=256) @ GROUPS / max(1, size)
        own = words[i:j]
        pairs = own[:-1] * np.uint64(3) + own[1:]
        rows.append(np.concatenate((shares, (
            np.log1p(n), lengths[i:j].mean() if n else 0, lengths[i:j].max() if n else 0,
            len(np.unique(own)) / max(1, n), len(np.unique(pairs)) / max(1, len(pairs))))))
    return np.array(rows)


class Trees:
    """Complete binary trees as arrays: inner nodes by level, then leaf values."""

    def __init__(self, feature: np.ndarray, cut: np.ndarray, leaf: np.ndarray, start: float):
        self.feature, self.cut, self.leaf, self.start = feature, cut, leaf, start

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), np.int64)
        rows = np.arange(len(x))[:, None]
        for _ in range(DEPTH):
            right = x[rows, self.feature[trees, node]] > self.cut[trees, node]
            node = 2 * node + 1 + right
        total = self.start + self.leaf[trees, node - (2 ** DEPTH - 1)].sum(1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, prior: float) -> Trees:
    """Boost trees on the logistic loss; ``prior`` is the share of label 1 outside the sample.

    Rows are weighted so that the sample has that share too. Each level of a tree is
    grown from one histogram over (node, feature, bin).
    """
    n, width = x.shape
    share = y.mean() if n else 0.0
    if not 0 < share < 1:  # nothing to tell apart
        return Trees(np.zeros((1, 2 ** DEPTH - 1), int), np.zeros((1, 2 ** DEPTH - 1)),
                     np.zeros((1, 2 ** DEPTH)), 30.0 if share else -30.0 if n else 0.0)
    weight = np.where(y == 1, prior / share, (1 - prior) / (1 - share))
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)], axis=1)
    flat = binned + np.arange(width) * BINS
    start = float(np.log(prior / (1 - prior)))
    total = np.full(n, start)
    features, cuts, leaves = [], [], []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, bend = weight * (y - p), weight * p * (1 - p)
        feature, cut = np.zeros(2 ** DEPTH - 1, int), np.full(2 ** DEPTH - 1, np.inf)
        node = np.zeros(n, np.int64)
        for level in range(DEPTH):
            here, count = 2 ** level - 1, 2 ** level
            cell = ((node - here)[:, None] * width * BINS + flat).ravel()
            g, h = (np.bincount(cell, np.repeat(v, width), count * width * BINS)
                    .reshape(count, width, BINS).cumsum(2) for v in (slope, bend))
            gain = (g ** 2 / (h + SMOOTHING) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + SMOOTHING))[..., :-1]
            best = gain.reshape(count, -1).argmax(1)
            at, bin_ = np.divmod(best, BINS - 1)
            feature[here:here + count], cut[here:here + count] = at, edges[at, bin_]
            node = 2 * node + 1 + (binned[np.arange(n), feature[node]] > bin_[node - here])
        leaf = node - (2 ** DEPTH - 1)
        value = RATE * np.bincount(leaf, slope, 2 ** DEPTH) / (np.bincount(leaf, bend, 2 ** DEPTH) + SMOOTHING)
        total += value[leaf]
        features.append(feature)
        cuts.append(cut)
        leaves.append(value)
    return Trees(np.array(features), np.array(cuts), np.array(leaves), start)


def _measure(batches):
    for batch in batches:
        for a, b, data, bounds in text_groups(batch):
            rows = statistics(data, bounds)
            yield pa.record_batch([batch.column(batch.schema.get_field_index("label")).slice(a, b - a),
                                   pa.array(list(rows), pa.list_(pa.float64()))], names=["label", "x"])


def fit_on_labels(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """Fit on at most ``sample`` labelled documents outside the held-out fold."""
    chosen = labelled_sample(documents, labels, "quality", FOLDS, HELD_OUT, sample)
    rows = chosen.mapInArrow(_measure, "label int, x array<double>").toArrow()
    prior = labels.where(fold("doc_id", FOLDS) != HELD_OUT).agg(F.avg("quality")).first()[0]
    x = np.array(rows["x"].to_pylist(), float).reshape(len(rows), GROUPS.shape[1] + 5)
    return fit(x, rows["label"].to_numpy().astype(float), min(0.99, max(0.01, prior or 0.5)))


def score_quality(documents: DataFrame, trees: Trees) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text.

    Null and empty texts are scored as texts without characters. Repeated rows give
    repeated results; other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            for a, b, data, bounds in text_groups(batch):
                yield pa.record_batch([batch.column(0).slice(a, b - a),
                                       pa.array(trees.score(statistics(data, bounds)))], names=["doc_id", "score"])

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "doc_id " + documents.schema["doc_id"].dataType.simpleString() + ", score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether its fold was held out from fitting."""
    documents = read_table(spark, folder, "documents")
    trees = fit_on_labels(documents, read_table(spark, folder, "labels"))
    return score_quality(documents, trees).select(
        F.col("doc_id").cast("long").alias("doc_id"), (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
        "score", (F.col("score") >= KEEP).cast("int").alias("predicted"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the classifier rejects."""
    trees = fit_on_labels(docs, read_table(spark, folder, "labels"))
    rejected = save(score_quality(docs, trees).where(F.col("score") < KEEP).select("doc_id").distinct(), "rejected")
    return docs.join(broadcast_if_small(rejected), "doc_id", "left_anti").select(docs.columns)
