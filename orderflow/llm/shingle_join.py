"""Exact Jaccard join of documents on word n-grams by vertical partitioning.

Every document is the set of its word n-grams, hashed to 64 bits; the hash value
is the global order of n-grams. That order is cut into fragments.

1. *Candidates.* Two sets that reach the similarity differ in at most ``d``
   n-grams, so with more than ``d`` fragments at least one fragment of the two is
   equal. Each document sends one key per fragment; documents with an equal key
   fall into one family. A passage or a frequent phrase shared by many documents
   does not join them, since a fragment holds n-grams from all over a text.
   Unrelated texts that agree in a small fragment by chance are told apart by
   bit sketches, which never overstate how much two sets differ.
2. *Overlaps.* Within a family, overlaps are counted fragment by fragment and
   summed per pair, which keeps memory to one fragment at a time. Large families
   are cut into blocks of documents, and every pair of blocks is a task of its own.

Documents with equal sets are joined through one representative, so a group of
exact copies costs one document. Only links that connect components leave a task,
never all pairs of a group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.texts import (
    broadcast_if_small, hash_words, mix, read_table, save, saved, text_groups,
)
from orderflow.operators.graph import connected_components

BLOCK_NGRAMS = 1_000_000  # n-grams in one block of a family
BLOCK_DOCUMENTS = 1_500   # documents in it
HUB_DOCUMENTS = 4000      # documents around a hub that are compared with each other at a time
FRAGMENT_NGRAMS = 4096    # n-grams of the global order counted at a time


def ngram_sets(data: np.ndarray, bounds: np.ndarray, n: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text.

    A text with fewer than ``n`` words counts as one n-gram of all its words; a
    text without words has an empty set.
    """
    starts, _, words = hash_words(data, bounds)
    first = np.searchsorted(starts, bounds)
    grams = np.zeros(len(words), np.uint64)
    if len(words) >= n:
        m = len(words) - n + 1
        for k in range(n):
            grams[:m] = grams[:m] * np.uint64(0x100000001B3) + words[k:m + k]
        grams = mix(grams)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= n:
            sets.append(np.unique(grams[a:b - n + 1]))
        elif b > a:
            h = np.array([b - a], np.uint64)
            for k in range(a, b):
                h = mix(h * np.uint64(0x100000001B3) + words[k:k + 1])
            sets.append(h)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


class Fragments:
    """Cuts n-gram sets into fragments so that similar sets share an equal one.

    Sizes are split into levels such that partners of a set lie in its own level
    or a neighbouring one. A set sends keys for its own level and the next.
    """

    def __init__(self, similarity: float):
        self.similarity = similarity
        self.low = [1]  # smallest size of each level

    def _level(self, size: int) -> int:
        while self.low[-1] <= size:
            self.low.append(int(self.low[-1] / self.similarity + 1e-9) + 1)
        return int(np.searchsorted(self.low, size, "right")) - 1

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """One key per fragment and level; sets of the given similarity share one at least."""
        size, t = len(grams), self.similarity
        if not size:
            return np.zeros(0, np.int64)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(mix(grams + np.uint64(1)), out=sums[1:])
        out = []
        level = self._level(size)
        for lv in (level, level + 1):
            largest = self._top(lv)
            differ = int(2 * largest * (1 - t) / (1 + t) + 1e-9)
            if not differ:
                continue  # partners have equal sets
            spare = 1 + differ // 12
            parts = differ + 1 + spare
            edges = (np.arange(1, parts) * (2.0 ** 64 / parts)).astype(np.uint64)
            cuts = np.concatenate(([0], np.searchsorted(grams, edges), [size]))
            full = cuts[1:] > cuts[:-1]
            at = np.flatnonzero(full)
            label = mix(at.astype(np.uint64) + np.uint64(lv << 32))
            out.append(mix((sums[cuts[at + 1]] - sums[cuts[at]]) ^ label))
            # Two similar sets have more than ``spare`` fragments in common. If these may
            # all be empty, the first n-grams of each set, one of which both hold, serve too.
            if parts - len(at) > spare:
                out.append(mix(grams[:size - math.ceil(t * size - 1e-9) + 1] ^ np.uint64(lv)))
        return np.concatenate(out).view(np.int64) if out else np.zeros(0, np.int64)

    def _top(self, level: int) -> int:
        while len(self.low) < level + 2:
            self.low.append(int(self.low[-1] / self.similarity + 1e-9) + 1)
        return self.low[level + 1] - 1


def sketch(grams: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of n-grams fall on them, 4 or more per n-gram.

    Two sketches differ in at most as many bits as their sets differ in n-grams. That
    still holds when both are folded to the same smaller size.
    """
    size = 1 << max(6, (4 * len(grams) - 1).bit_length())
    at = mix(grams ^ np.uint64(0x5BD1E995)) & np.uint64(size - 1)
    odd = (np.bincount(at.astype(np.int64), minlength=size) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.uint64)


def _folded(bits: bytes, hub_size: int, similarity: float) -> np.ndarray:
    """A sketch in the size used around a hub; all sets that share a key with the hub have as many bits."""
    words = 1 << max(0, int(4 * (similarity ** 2 * hub_size - 1)).bit_length() - 7)
    return np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, words))


def _reach(hub_size: int, sizes, similarity: float):
    """How many bits a set may differ from a hub: to be settled by it, and to be linked with it.

    A set similar to a settled one differs from that by ``sizes * (1 - t) / t`` at most,
    so it is linked with the same hub, and a settled set needs no other hub.
    """
    settled = hub_size * (1 - similarity) / 2
    return settled, settled + sizes * (1 - similarity) / similarity + 1e-6


def _near_hub(similarity: float):
    """Per document and hub: whether they are linked, and the sketch if the hub does not settle the document."""
    def run(batches):
        for batch in batches:
            linked, rest = [], []
            for size, hub_size, bits, hub_bits in zip(*(c.to_pylist() for c in batch.columns[2:])):
                own = _folded(bits, hub_size, similarity)
                differ = int(np.bitwise_count(own ^ _folded(hub_bits, hub_size, similarity)).sum())
                settled, link = _reach(hub_size, size, similarity)
                linked.append(differ <= link)
                rest.append(None if differ <= settled else own.tobytes())
            yield pa.record_batch([*batch.columns[:4], pa.array(linked, pa.bool_()), pa.array(rest, pa.binary())],
                                  names=["src", "dst", "n", "hub_n", "linked", "rest"])
    return run


def _joining_links(ids: np.ndarray, sizes: np.ndarray, blocks: np.ndarray, bits: np.ndarray, hub_size: int,
                   similarity: float) -> list[tuple[int, int]]:
    """Links among documents around one hub, of which each joins two groups that were apart.

    That makes fewer links than documents. With two blocks, links within one of them are worked
    out again but left to the task that has this block alone.
    """
    order = np.argsort(ids, kind="stable")
    ids, sizes, blocks, bits = ids[order], sizes[order], blocks[order], bits[order]
    group, out = np.arange(len(ids)), []

    def join(rows):
        while len(rows) > 1:
            one = rows[0]
            differ = np.bitwise_count(bits[rows] ^ bits[one]).sum(1, dtype=np.int64)
            settled, link = _reach(hub_size, sizes[rows], similarity)
            apart = rows[(differ <= link) & (group[rows] != group[one])]
            joined, first = np.unique(group[apart], return_index=True)
            if len(joined):
                out.extend((int(i), int(ids[one])) for i in ids[apart[first]])
                group[np.isin(group, joined)] = group[one]
            rows = rows[differ > settled]

    found = np.unique(blocks)
    for block in found:
        join(np.flatnonzero(blocks == block))
    if len(found) > 1:
        out.clear()
        join(np.arange(len(ids)))
    return out


def _near_each_other(similarity: float):
    """Links among the documents that one hub did not settle; rows arrive sorted by hub and pair of blocks."""
    def run(batches):
        key, rows = None, []

        def flush():
            if len(rows) > 1:
                ids, sizes, blocks, sketches = zip(*rows)
                found = _joining_links(np.array(ids), np.array(sizes), np.array(blocks),
                                       np.stack([np.frombuffer(b, np.uint64) for b in sketches]), key[1], similarity)
                if found:
                    src, dst = zip(*found)
                    yield pa.record_batch([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])
            rows.clear()

        for batch in batches:
            for *group, doc, size, block, bits in zip(*(c.to_pylist() for c in batch.columns)):
                if group != key:
                    yield from flush()
                    key = group
                rows.append((doc, size, block, bits))
        yield from flush()
    return run


def _signatures(n: int, similarity: float):
    """Per document: set size, two set hashes, the fragment keys and a sketch."""
    def run(batches):
        fragments = Fragments(similarity)
        for batch in batches:
            ids = batch.column(0)
            for a, b, data, bounds in text_groups(batch):
                sets = ngram_sets(data, bounds, n)
                keys = [fragments.keys(s) for s in sets]
                ends = np.cumsum([0] + [len(k) for k in keys]).astype(np.int32)
                yield pa.record_batch([
                    ids.slice(a, b - a),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets],
                                      np.uint64).view(np.int64)),
                    pa.array(np.array([np.bitwise_xor.reduce(s) for s in sets],
                                      np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(ends, np.concatenate(keys)),
                    pa.array([sketch(s).tobytes() for s in sets], pa.binary()),
                ], names=["doc_id", "n", "set_sum", "set_xor", "keys", "sketch"])
    return run


def _sets(n: int):
    """Per document: its n-gram hashes as bytes, next to the columns after the text."""
    def run(batches):
        for batch in batches:
            rest = [c for c in batch.schema.names if c != "text"]
            for a, b, data, bounds in text_groups(batch):
                sets = ngram_sets(data, bounds, n)
                yield pa.record_batch(
                    [batch.column(batch.schema.get_field_index(c)).slice(a, b - a) for c in rest]
                    + [pa.array([s.tobytes() for s in sets], pa.binary())], names=rest + ["grams"])
    return run


def pair_overlaps(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Overlap of the sets ``rows`` with the sets ``columns``, but for a set with itself.

    Counted per fragment of the n-gram order, then summed per pair.
    """
    m = len(sets)
    owner = np.repeat(np.arange(m), [len(s) for s in sets])
    grams, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(rows), len(columns)))  # exact for any count
    width = int(shared.sum())
    for lo in range(0, width, FRAGMENT_NGRAMS):
        hi = min(width, lo + FRAGMENT_NGRAMS)
        a, b = np.searchsorted(column, (lo, hi))
        part = np.zeros((m, hi - lo), np.float32)
        part[owner[a:b], column[a:b] - lo] = 1
        total += part[rows] @ part[columns].T
    return total.astype(np.int64)


def _links(percent: int):
    """Links inside one pair of blocks: per document the smallest one it reaches, and a count.

    Rows arrive sorted by family and pair of blocks, so one group is held at a time.
    """
    def solve(one_block, ids, sizes, copies, blocks, sets):
        sizes, copies = np.array(sizes), np.array(copies)
        rows = columns = np.arange(len(ids))
        if not one_block:  # pairs within a block have their own group
            rows, columns = np.flatnonzero(np.equal(blocks, min(blocks))), np.flatnonzero(np.not_equal(blocks, min(blocks)))
        both = pair_overlaps(sets, rows, columns)
        near = (100 * both >= percent * (sizes[rows, None] + sizes[columns] - both)) & (both > 0)
        linked = np.zeros((len(ids), len(ids)), bool)
        linked[np.ix_(rows, columns)] = near
        linked[np.ix_(columns, rows)] |= near.T
        np.fill_diagonal(linked, False)
        root = np.full(len(ids), -1)
        for i in np.argsort(ids, kind="stable"):
            if root[i] >= 0:
                continue
            root[i], front = i, np.array([i])
            while len(front):
                front = np.flatnonzero(linked[front].any(0) & (root < 0))
                root[front] = i
        return np.array(ids)[root], linked @ copies

    def run(batches):
        key, rows = None, []

        def flush():
            if len(rows) > 1:
                ids = [row[0] for row in rows]
                reach, links = solve(key[1] == key[2], *zip(*rows))
                found = np.flatnonzero(links)
                if len(found):
                    yield pa.record_batch([
                        pa.array(np.array(ids)[found], pa.int64()),
                        pa.array(reach[found], pa.int64()),
                        pa.array(links[found], pa.int64()),
                    ], names=["doc_id", "reach", "links"])
            rows.clear()

        for batch in batches:
            for *group, doc, size, copies, block, grams in zip(*(c.to_pylist() for c in batch.columns)):
                if group != key:
                    yield from flush()
                    key = group
                rows.append((doc, size, copies, block, np.frombuffer(grams, np.uint64)))
        yield from flush()
    return run


def _block_pairs(rows: DataFrame, group: list[str], values: list[str]) -> DataFrame:
    """Send each row to every pair of blocks of its group that its own block is part of.

    Rows arrive sorted by group and pair, so a task holds two blocks at a time.
    """
    pair = [*group, "low", "high"]
    return (rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(*group, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), *values)
            .repartition(*pair).sortWithinPartitions(*pair))


def jaccard_components(documents: DataFrame, ngram: int = 3, percent: int = 90) -> DataFrame:
    """Group documents whose word n-gram sets reach a Jaccard similarity of ``percent``.

    Two documents link when 100 * intersection >= ``percent`` * union. Words are
    runs without white space, A-Z counted as a-z. Returns one row per document:
    ``doc_id``, ``n_shingles`` (set size), ``component_id`` (smallest id reachable
    by links, itself included) and ``n_links`` (documents it links with directly).

    A null or empty text has an empty set and links with nothing; a text of fewer
    words than ``ngram`` counts as one n-gram. Rows that repeat an id stand for one
    document. Other columns are ignored; an empty table gives an empty result.
    """
    docs = documents.select(F.col("doc_id").cast("long"),
                            F.coalesce(F.col("text"), F.lit("")).alias("text"))
    same_set = ["n", "set_sum", "set_xor"]
    with saved(docs.mapInArrow(
            _signatures(ngram, percent / 100),
            "doc_id long, n long, set_sum long, set_xor long, keys array<long>, sketch binary"), "ngram-keys") as signed:
        repeated = save(signed.where("n > 0").groupBy(same_set)
                        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("copies"))
                        .where("copies > 1"), "equal-sets")
        led = signed.join(broadcast_if_small(repeated), same_set, "left")
        shared = save(
            led.where("leader is null or leader = doc_id").select("doc_id", F.explode("keys").alias("key"))
            .withColumn("hub", F.min("doc_id").over(Window.partitionBy("key")))
            .where("hub < doc_id").select(F.col("doc_id").alias("src"), F.col("hub").alias("dst")).distinct(),
            "shared-keys")
        # Rows that repeat an id may differ in text; each of their sets is compared.
        own = signed.select(F.col("doc_id").alias("src"), "n", "sketch").distinct()
        hubs = own.toDF("dst", "hub_n", "hub_sketch")
        compared = save(
            shared.join(own, "src").join(hubs, "dst").select("src", "dst", "n", "hub_n", "sketch", "hub_sketch")
            .mapInArrow(_near_hub(percent / 100),
                        "src long, dst long, n long, hub_n long, linked boolean, rest binary"), "near-hubs")
        unsettled = compared.where("rest is not null")
        crowded = unsettled.groupBy("dst", "hub_n").agg(
            F.ceil(F.count("*") / HUB_DOCUMENTS).cast("int").alias("blocks")).where("blocks > 1")
        others = (_block_pairs(unsettled.join(crowded, ["dst", "hub_n"], "left")
                               .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
                               .withColumn("block", F.pmod(F.xxhash64("src"), "blocks").cast("int")),
                               ["dst", "hub_n"], ["src", "n", "block", "rest"])
                  .mapInArrow(_near_each_other(percent / 100), "src long, dst long"))
        near = save(compared.where("linked").select("src", "dst").unionByName(others).distinct(), "near-sets")
        sizes = save(led.select("doc_id", "n", F.coalesce("leader", "doc_id").alias("leader"),
                                F.coalesce("copies", F.lit(1)).alias("copies")), "set-sizes")

    families = save(
        connected_components(near).withColumnRenamed("component", "family")
        .join(sizes.where("doc_id = leader").select("doc_id", "n", "copies"), F.col("node") == F.col("doc_id"))
        .select("doc_id", "family", "n", "copies"), "families")
    volume = families.groupBy("family").agg(F.ceil(F.greatest(
        F.sum("n") / BLOCK_NGRAMS, F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks"))
    members = save(families.join(volume, "family").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")), "family-members")

    pairs = (docs.join(broadcast_if_small(members), "doc_id")
             .select("text", "doc_id", "n", "copies", "block", "family", "blocks")
             .mapInArrow(_sets(ngram), "doc_id long, n long, copies long, block int, "
                                       "family long, blocks int, grams binary"))
    links = save(_block_pairs(pairs, ["family"], ["doc_id", "n", "copies", "block", "grams"]).mapInArrow(_links(percent), "doc_id long, reach long, links long"), "links")
    found = save(
        connected_components(links.select(F.col("doc_id").alias("src"), F.col("reach").alias("dst")))
        .join(links.groupBy(F.col("doc_id").alias("node")).agg(F.sum("links").alias("links")), "node"),
        "components")
    return (sizes.join(broadcast_if_small(found), F.col("leader") == F.col("node"), "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component", "leader").alias("component_id"),
                    (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose 3-word shingles are at least 90 % alike."""
    return jaccard_components(read_table(spark, folder, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Documents count as near copies from a similarity of 0.8 of their 5-word shingles.
    """
    groups = jaccard_components(docs, ngram=5, percent=80)
    extra = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(broadcast_if_small(save(extra, "near-copies")), "doc_id", "left_anti").select(docs.columns)
