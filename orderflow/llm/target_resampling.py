"""Draw the documents that look most like a target collection.

Runs of words are hashed into buckets. What a bucket says for the target is the logarithm of
its share among the target's features over its share among all documents' features. A
document's weight is the sum over its features; adding Gumbel noise to the weights and taking
the highest scores draws documents without replacement in proportion to exp(weight).

Words come from an untrained tokenizer split over texts in lower case (A-Z only). No word
holds a space, so texts are first cut at spaces and each distinct piece is split only once.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from orderflow.llm.texts import FOLD, positions, read_table, save, saved, text_groups
from orderflow.operators.ranking import rank_within_groups

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONGEST = 1           # words in a feature
BUCKETS = 10_000
LEAST_WORDS = 20      # a document with fewer is never drawn
PERCENT = 10          # of the others are drawn
SEED = 2024
REMEMBERED = 1_000_000  # pieces whose words a task remembers, some 150 bytes each
CHUNK = 1 << 16         # characters split at a time


class WordSplit:
    """Splits texts into words and remembers the words of pieces between spaces."""

    def __init__(self):
        self.splitter = pre_tokenizers.Split(Regex(WORD), behavior="removed", invert=True)
        self._forget()

    def _forget(self):
        self.pieces = defaultdict()  # piece -> number, in the order met
        self.pieces.default_factory = self.pieces.__len__
        self.words: list[bytes] = []  # words of all pieces, one after the other
        self.crc = np.zeros(0, np.uint32)
        self.count = np.zeros(0, np.int64)  # words per piece

    def _learn(self, pieces: list[str]):
        text = " ".join(pieces).encode()
        text = FOLD[np.frombuffer(text, np.uint8)].tobytes().decode()
        ends = np.cumsum([len(p) + 1 for p in pieces])
        words, starts, at = [], [], 0
        while at < len(text):
            to = text.find(" ", at + CHUNK)
            to = len(text) if to < 0 else to
            for word, (start, _) in self.splitter.pre_tokenize_str(text[at:to]):
                words.append(word.encode())
                starts.append(at + start)
            at = to
        piece = np.searchsorted(ends, np.array(starts, np.int64), "right")
        self.words += words
        self.crc = np.concatenate((self.crc, np.array(list(map(zlib.crc32, words)), np.uint32)))
        self.count = np.concatenate((self.count, np.bincount(piece, minlength=len(pieces))))

    def features(self, texts: list[str | None], longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """CRC-32 of all runs of words, first those of one word: values and their number per text."""
        if len(self.pieces) > REMEMBERED:
            self._forget()
        known = len(self.pieces)
        rows = [np.fromiter(map(self.pieces.__getitem__, t.split(" ")), np.int64) if t else np.zeros(0, np.int64)
                for t in texts]
        if len(self.pieces) > known:
            self._learn(list(islice(self.pieces, known, None)))
        sequence = np.concatenate(rows) if rows else np.zeros(0, np.int64)
        owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        start = np.cumsum(self.count) - self.count
        word = positions(start[sequence], self.count[sequence])
        number = np.bincount(owner, self.count[sequence], len(rows)).astype(np.int64)
        owner = np.repeat(np.arange(len(rows)), number)
        crc = self.crc[word]
        out = [(crc, number)]
        for n in range(2, longest + 1):  # pairs of the first and last word of a run
            first = np.flatnonzero(owner[:len(owner) - n + 1] == owner[n - 1:])
            crc = np.zeros(len(word), np.uint32) if not len(first) else crc
            longer = np.zeros(len(word), np.uint32)
            longer[first] = [zlib.crc32(b" " + self.words[w], int(c)) for w, c in zip(word[first + n - 1], crc[first])]
            crc = longer
            out.append((crc[first], np.bincount(owner[first], minlength=len(rows))))
        return out


def hashed_features(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """``n_words`` and ``features`` (a bucket per run of 1 to ``longest`` words) next to the other columns.

    Runs are hashed as their words joined by one space; repeats stay. A null or empty text has none.
    """
    others = [c for c in texts.columns if c != "text"]

    def run(batches):
        split = WordSplit()
        for batch in batches:
            at = batch.schema.get_field_index("text")
            kept = [i for i in range(len(batch.schema.names)) if i != at]
            for lo, hi, *_ in text_groups(batch):
                found = split.features(batch.column(at).slice(lo, hi - lo).to_pylist(), longest)
                number = sum(n for _, n in found)
                values = np.concatenate([v for v, _ in found])
                if len(found) > 1:  # runs of one document next to each other
                    owner = np.concatenate([np.repeat(np.arange(hi - lo), n) for _, n in found])
                    values = values[np.argsort(owner, kind="stable")]
                ends = np.concatenate(([0], np.cumsum(number))).astype(np.int32)
                yield pa.record_batch(
                    [*(batch.column(i).slice(lo, hi - lo) for i in kept), pa.array(found[0][1]),
                     pa.ListArray.from_arrays(ends, (values % np.uint32(buckets)).astype(np.int32))],
                    names=[*others, "n_words", "features"])

    return texts.select(*others, "text").mapInArrow(run, ", ".join(
        [f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in others] + ["n_words long", "features array<int>"]))


def histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket; every task sends one row per bucket at most."""
    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at.astype(np.int32)), pa.array(total[at])], names=["bucket", "n"])

    rows = features.select("features").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).collect()
    out = np.zeros(buckets, np.int64)
    for r in rows:
        out[r.bucket] = r.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target share to source share, one added to every count."""
    n, m, buckets = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (n + buckets) / ((s + 1) * (m + buckets))))
                     for s, t in zip(source.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def resample(documents: DataFrame, target: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS,
             percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Rank the documents drawn in proportion to how much likelier the target makes them.

    Both tables have a column ``text``; documents also ``doc_id``. Returns every row's ``doc_id``,
    ``n_features``, ``weight``, ``score`` and ``rank``. Of the rows with ``least_words`` words or more,
    ``percent`` out of 100 are drawn and ranked from 1 by falling score, ties by ``doc_id``; the
    others have a null rank. The noise of a score depends on ``seed`` and ``doc_id`` alone, so rows that
    repeat an id share it; a null id counts as an empty text. Other columns are ignored.
    """
    aimed = histogram(hashed_features(target.select("text"), longest, buckets), buckets)
    with saved(hashed_features(documents.select("doc_id", "text"), longest, buckets), "hashed-features") as features:
        gains = bucket_gains(histogram(features, buckets), aimed)

        def weigh(batches):
            for batch in batches:
                lists = batch.column(2)
                sums = np.concatenate(([0], np.cumsum(gains[lists.flatten().to_numpy()])))
                n = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                ends = np.cumsum(n)
                yield pa.record_batch([batch.column(0), batch.column(1), pa.array(n), pa.array(sums[ends] - sums[ends - n])],
                                      names=["doc_id", "n_words", "n_features", "weight"])

        draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
                                         .cast("binary"), 256), 1, 8), 16, 10).cast("double")
        noise = F.floor(-1000 * F.ln(-F.ln((draw + 0.5) / 4294967296.0)))
        scored = save(features.mapInArrow(
            weigh, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")
            .withColumn("score", F.col("weight") + noise), "resampling-scores")
    able = scored.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    ranked = rank_within_groups(able, [], [F.desc("score"), F.asc("doc_id")], rank_col="rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(
        scored.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank")))


def resample_towards_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Documents ranked by how much they look like the benchmark's texts."""
    documents = read_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    return resample(documents, read_table(spark, folder, "benchmark").select("text"))
