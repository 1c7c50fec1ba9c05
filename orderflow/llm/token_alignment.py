"""Which tokens of two tokenizers cover the same characters.

A text is encoded by a byte-level tokenizer (A) and by a sentence-piece model (B), both
with a space put before it. Where tokens of both end at the same byte, the text is cut;
tokens between two cuts form a group, and every A token of a group is linked with every
B token of it.

Neither tokenizer joins a space to other text before it, so the parts of a text between
such places are encoded on their own, and most parts only once. Character
offsets of A and spans of B tell which tokens belong to which part. Offsets can't tell
where a token ends that covers only some bytes of a character; within a part, ends are
therefore counted in the bytes that tokens stand for.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderflow.llm.texts import arrow_rows, positions, read_table, save, saved, text_groups

CHUNK = 1000               # characters encoded as one text
CALL = 64                  # such texts encoded by one call
REMEMBERED = 250_000       # parts whose tokens a Python worker remembers, some 300 bytes each
BATCH_ROWS = 200           # documents sent to a task at once, with some ten numbers a word
SLICE_BYTES = 1 << 19      # text aligned at a time
SLICE_TOKENS = 200_000     # tokens of aligned documents handled at a time
COMMON_PAIRS = 1_000_000   # pairs of ids, 17 bytes each, that every task may hold
LARGE_GROUP = 4096         # links of a group from which its equal tokens are counted first

_part = re.compile(r"(?<=\S)(?= )")
_space_before_space = re.compile(r"\s ")


def byte_of_letter() -> dict[str, int]:
    """The letters in which byte-level vocabularies write bytes: printable ones stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Spelling:
    """The bytes for which the tokens of a vocabulary stand."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.length) - self.length

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.data[positions(self.start[ids], self.length[ids])]


class ByteLevel:
    """A byte-level tokenizer given as JSON; its special tokens are plain text."""

    def __init__(self, model: bytes):
        self.encoder = Tokenizer.from_str(model.decode())
        self.encoder.encode_special_tokens = True
        self.encoder.no_padding()
        self.encoder.no_truncation()
        special = {t["id"] for t in json.loads(model)["added_tokens"]}
        letters = byte_of_letter()
        self.spelling = Spelling([
            token.encode() if i in special else bytes(letters[c] for c in token)
            for i in range(self.encoder.get_vocab_size())
            for token in [self.encoder.id_to_token(i)]])

    def encode(self, chunks: list[str]) -> tuple[list, list]:
        """Ids and first characters of the tokens of each text."""
        found = self.encoder.encode_batch(chunks, add_special_tokens=False)
        return [e.ids for e in found], [[start for start, _ in e.offsets] for e in found]


class Pieces:
    """A sentence-piece model with byte fallback that puts a space before each text."""

    def __init__(self, model: bytes):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.encoder.get_piece_size()
        self.spelling = Spelling([
            bytes([int(piece[3:5], 16)]) if self.encoder.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(self.encoder.id_to_piece(list(range(n))))])

    def encode(self, chunks: list[str]) -> tuple[list, list]:
        """Ids and first characters of the tokens of each text; every text starts with a space."""
        found = self.encoder.encode([c[1:] for c in chunks], return_type="offset_mapping", num_threads=1)
        return [e["ids"] for e in found], [[0, *(start + 1 for start, _ in e["offsets"][1:])] for e in found]


def _parts(text: str) -> list[str]:
    """The text with a space before it, cut before each space that follows other text."""
    if _space_before_space.search(text) or text[:1].isspace():
        return _part.split(" " + text)
    return [" " + word for word in text.split(" ")] if text[-1] != " " else _part.split(" " + text)


def _open_end(letter: str) -> bool:
    return letter.isspace() or letter == "▁"


def _tokens(tokenizer, parts: list[str], size: np.ndarray, raw: np.ndarray):
    """Ids and part number of each token, and which parts the tokens spell out exactly.

    ``size`` is each part's length in bytes, ``raw`` the bytes of all parts.
    """
    chunks, first, own, at = [], [], [], 0
    while at < len(parts):
        to, n = at, 0
        # What looks like white space at the end of a part would join with the next one.
        while to < len(parts) and (to == at or n + len(parts[to]) <= CHUNK and not _open_end(parts[to - 1][-1])):
            n += len(parts[to])
            to += 1
        chunks.append("".join(parts[at:to]))
        first.append(at)
        own.append(np.cumsum([0] + [len(p) for p in parts[at:to]])[:-1])
        at = to
    ids, part = [], []
    for lo in range(0, len(chunks), CALL):  # what a call returns takes some hundred bytes a token
        found, starts = tokenizer.encode(chunks[lo:lo + CALL])
        ids += [np.array(i) for i in found]
        part += [np.searchsorted(o, s, "right") - 1 + f for o, s, f in zip(own[lo:], starts, first[lo:])]
    ids, part = np.concatenate(ids), np.concatenate(part)
    spelling = tokenizer.spelling
    exact = np.bincount(part, spelling.length[ids], len(parts)) == size
    inside = exact[part]
    differ = spelling.of(ids[inside]) != raw[np.repeat(exact, size)]
    if differ.any():
        exact[np.repeat(np.flatnonzero(exact), size[exact])[differ]] = False
    return ids, part, exact


class Aligner:
    """Aligns texts, and remembers the tokens of parts that it has met.

    Per part it keeps four columns: A ids, B ids, A tokens per group and B tokens per group.
    """

    def __init__(self, a: ByteLevel, b: Pieces):
        self.tokenizers = (a, b)
        self._number([])
        self.uses = np.zeros(0, np.int64)
        self.exact = np.zeros(0, bool)
        self.values = [np.zeros(0, np.int32)] * 4
        self.counts = [np.zeros(0, np.int64)] * 4

    def _number(self, parts: list[str]):
        self.numbers = defaultdict()  # part -> number, in the order met
        self.numbers.update(zip(parts, range(len(parts))))
        self.numbers.default_factory = self.numbers.__len__

    def _forget_rare(self):
        """Keep the parts met most often, half as many as a worker may remember."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:REMEMBERED // 2])
        kept = kept[self.uses[kept] > 1]
        names = list(self.numbers)
        self._number([names[i] for i in kept])
        for i, (values, count) in enumerate(zip(self.values, self.counts)):
            start = np.cumsum(count) - count
            self.values[i], self.counts[i] = values[positions(start[kept], count[kept])], count[kept]
        self.exact, self.uses = self.exact[kept], self.uses[kept] // 2

    def _learn(self, parts: list[str]):
        size = np.array([len(p.encode()) for p in parts])
        raw = np.frombuffer("".join(parts).encode(), np.uint8)
        sides, exact = [], np.ones(len(parts), bool)
        for tokenizer in self.tokenizers:
            ids, part, spelled = _tokens(tokenizer, parts, size, raw)
            sides.append((ids, part))
            exact &= spelled
        sides = [(ids[exact[part]], part[exact[part]]) for ids, part in sides]
        ends = [np.cumsum(t.spelling.length[ids]) for t, (ids, _) in zip(self.tokenizers, sides)]
        cuts = np.intersect1d(*ends, assume_unique=True)
        part_of_group = np.searchsorted(np.cumsum(size * exact), cuts)
        columns = sides + [(np.bincount(np.searchsorted(cuts, end), minlength=len(cuts)), part_of_group)
                           for end in ends]
        self.exact = np.concatenate((self.exact, exact))
        for i, (values, part) in enumerate(columns):
            self.values[i] = np.concatenate((self.values[i], values.astype(np.int32)))
            self.counts[i] = np.concatenate((self.counts[i], np.bincount(part, minlength=len(parts))))

    def align(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The four columns as values of all texts, and number of values per text.

        Texts without tokens have no values.
        """
        if len(self.numbers) > REMEMBERED:
            self._forget_rare()
        known, number = len(self.numbers), self.numbers.__getitem__
        rows = [np.fromiter(map(number, _parts(t)), np.int64) if t else np.zeros(0, np.int64) for t in texts]
        if len(self.numbers) > known:
            self._learn(list(islice(self.numbers, known, None)))
        sequence = np.concatenate(rows) if rows else np.zeros(0, np.int64)
        self.uses = np.bincount(sequence, minlength=len(self.numbers)) + np.pad(self.uses, (0, len(self.numbers) - known))
        owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        whole = np.bincount(owner[~self.exact[sequence]], minlength=len(rows)) == 0
        sequence, owner = sequence[whole[owner]], owner[whole[owner]]
        out = []
        for values, count in zip(self.values, self.counts):
            start = np.cumsum(count) - count
            out.append((values[positions(start[sequence], count[sequence])],
                        np.bincount(owner, count[sequence], len(rows)).astype(np.int64)))
        return out


@lru_cache(maxsize=1)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    """Shared by the tasks of a Python worker."""
    return Aligner(ByteLevel(byte_level), Pieces(pieces))


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32), values.astype(np.int32))


ALIGNED = ["a", "b", "a_in_group", "b_in_group"]


def align_tokenizers(documents: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """Tokens of two tokenizers over every whole text, in groups that cover the same bytes.

    ``byte_level`` is the JSON of a byte-level tokenizer, ``pieces`` a sentence-piece model.
    Returns ``doc_id``, the ids ``a`` and ``b``, and per group the number of ids that it takes
    from each (``a_in_group``, ``b_in_group``). All four are empty for a null or empty text and
    for one that a tokenizer can't spell out, such as one that holds U+2581. Repeated rows give
    repeated results; other columns are ignored.
    """
    def run(batches):
        aligner = _aligner(byte_level, pieces)
        for batch in batches:
            for lo, hi, *_ in text_groups(batch, size=SLICE_BYTES):
                found = aligner.align(batch.column(1).slice(lo, hi - lo).to_pylist())
                yield pa.record_batch([batch.column(0).slice(lo, hi - lo), *(_lists(*f) for f in found)],
                                      names=["doc_id", *ALIGNED])

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, " + ", ".join(
            f"{c} array<int>" for c in ALIGNED))


def _slices(batch):
    """Runs of aligned documents: first row, row after the last, then values and lengths of each column."""
    columns = [batch.column(batch.schema.get_field_index(c)) for c in ALIGNED]
    ends = np.cumsum(columns[0].value_lengths().to_numpy(zero_copy_only=False))
    lo = 0
    while lo < len(batch):
        before = ends[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(ends, before + SLICE_TOKENS, "right")))
        part = [c.slice(lo, hi - lo) for c in columns]
        yield lo, hi, [(p.flatten().to_numpy(), p.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
                       for p in part]
        lo = hi


def _distinct(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and how often each occurs, or the sum of its weights."""
    if weights is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(weights, first)


def links(a, b, in_a, in_b, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, pair of ids and number of links, for each pair linked in a row.

    A pair is written as A id * ``width`` + B id.
    """
    rows, (na, groups), nb = len(a[1]), in_a, in_b[0].astype(np.int64)
    na = na.astype(np.int64)
    if not len(na):
        return (np.zeros(0, np.int64),) * 3
    row = np.repeat(np.arange(rows), groups)
    start_a, start_b = np.cumsum(na) - na, np.cumsum(nb) - nb
    large = na * nb > LARGE_GROUP
    size = np.where(large, 0, na * nb)
    within = positions(np.zeros(len(na), np.int64), size)
    own = np.repeat(nb, size)
    first = a[0][np.repeat(start_a, size) + within // own].astype(np.int64)
    second = b[0][np.repeat(start_b, size) + within % own]
    ids, weights = int(a[0].max()) + 1, None
    keys = (np.repeat(row, size) * ids + first) * width + second
    extra = []
    for g in np.flatnonzero(large):  # many links, but few different ones
        x, cx = np.unique(a[0][start_a[g]:start_a[g] + na[g]], return_counts=True)
        y, cy = np.unique(b[0][start_b[g]:start_b[g] + nb[g]], return_counts=True)
        extra.append((((row[g] * ids + x.astype(np.int64))[:, None] * width + y).ravel(), np.outer(cx, cy).ravel()))
    if extra:
        weights = np.concatenate([np.ones(len(keys), np.int64), *(w for _, w in extra)])
        keys = np.concatenate([keys, *(k for k, _ in extra)])
    keys, n = _distinct(keys, weights)
    return keys // (ids * width), keys % (ids * width), n


def _pair_counts(width: int):
    """Per task, in how many documents each pair of ids is linked."""
    def run(batches):
        _aligner.cache_clear()  # a worker that has aligned texts makes room
        found, size = [], 0

        def merged():
            pairs, counts = _distinct(*(np.concatenate(c) for c in zip(*found)))
            return pa.record_batch([pa.array(pairs), pa.array(counts)], names=["pair", "n_docs"])

        for batch in batches:
            for _, _, columns in _slices(batch):
                found.append(np.unique(links(*columns, width)[1], return_counts=True))
                size += len(found[-1][0])
                if size > 2 * COMMON_PAIRS:
                    yield merged()
                    found, size = [], 0
        if size:
            yield merged()
    return run


class Writer:
    """Writes groups of ids as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, ids: int):
        names = list(map(str, range(ids)))
        self.more, self.side, self.group = (
            np.array([n + end for n in names], object) for end in (",", "|", ";"))

    def write(self, a, b, in_a, in_b) -> list[str]:
        """One text per row."""
        na, nb = in_a[0].astype(np.int64), in_b[0].astype(np.int64)
        before_a, before_b = np.cumsum(na), np.cumsum(nb)
        out = np.empty(len(a[0]) + len(b[0]), object)
        last = before_a - 1
        place = np.arange(len(a[0])) + np.repeat(before_b - nb, na)
        out[place] = self.more[a[0]]
        out[place[last]] = self.side[a[0][last]]
        last = before_b - 1
        place = np.arange(len(b[0])) + np.repeat(before_a, nb)
        out[place] = self.more[b[0]]
        out[place[last]] = self.group[b[0][last]]
        ends = np.cumsum(a[1] + b[1]).tolist()
        return ["".join(out[lo:hi].tolist())[:-1] for lo, hi in zip([0, *ends], ends)]


def _summaries(width: int, pairs: np.ndarray, counts: np.ndarray, best: np.ndarray):
    """Per document: figures of its alignment, and its links with pairs that aren't in the given table."""
    def run(batches):
        _aligner.cache_clear()
        writer = None
        for batch in batches:
            for lo, hi, columns in _slices(batch):
                a, b, in_a, _ = columns
                most = max([0, *(int(c[0].max()) for c in (a, b) if len(c[0]))])
                if writer is None or len(writer.more) <= most:
                    writer = Writer(2 * most + 1)
                row, pair, n = links(*columns, width)
                at = np.searchsorted(pairs, pair)
                known = at < len(pairs)
                known[known] = pairs[at[known]] == pair[known]
                at = np.where(known, at, -1)
                weight = lambda values: np.bincount(row[known], values, hi - lo).astype(np.int64)
                rest = np.bincount(row[~known], minlength=hi - lo)
                rare = pa.StructArray.from_arrays([pa.array(pair[~known]), pa.array(n[~known])], ["pair", "n"])
                texts = writer.write(*columns)
                yield pa.record_batch([
                    batch.column(0).slice(lo, hi - lo), batch.column(1).slice(lo, hi - lo),
                    pa.array(a[1]), pa.array(b[1]), pa.array(in_a[1]),
                    pa.array(np.bincount(row, n, hi - lo).astype(np.int64)),
                    pa.array(weight(n[known] * best[at[known]])), pa.array(weight(n[known] * counts[at[known]])),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts]),
                    pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(rest))).astype(np.int32), rare),
                ], names=["row", *SUMMARY, "rare"])
    return run


SUMMARY = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def alignment_summaries(aligned: DataFrame, width: int, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Per aligned document: tokens, groups, links, and how usual its links are in the corpus.

    A pair of ids counts once per document that links it. ``n_best`` counts the links of which
    no other pair with the same A id has a higher count, ``count_sum`` adds up the counts of all
    links. ``width`` is the number of B ids. The ``common_pairs`` most usual pairs at most are
    looked up in memory; links of the others are joined with their counts.
    """
    rows = aligned.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", *ALIGNED)
    counts = save(rows.mapInArrow(_pair_counts(width), "pair long, n_docs long").groupBy("pair")
                  .agg(F.sum("n_docs").alias("n_docs")), "pair-counts")
    a_id = F.floor(F.col("pair") / F.lit(width)).alias("a")
    usual = save(counts.withColumn("a", a_id).join(
        counts.groupBy(a_id).agg(F.max("n_docs").alias("most")), "a")
        .select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best")), "pair-ranks")
    # Pairs by powers of two of their count, from the highest: at most 64 rows.
    least, held = 1 << 62, 0
    for level, n in sorted(usual.groupBy(F.length(F.bin("n_docs"))).count().collect(), reverse=True):
        held += n
        if held > common_pairs:
            break
        least = 1 << (level - 1)
    common = usual.where(F.col("n_docs") >= least).toArrow().combine_chunks()
    pairs, number, best = (common[c].to_numpy() for c in ("pair", "n_docs", "best"))
    order = np.argsort(pairs)
    summaries = rows.mapInArrow(
        _summaries(width, pairs[order], number[order], best[order]),
        f"row long, doc_id {aligned.schema['doc_id'].dataType.simpleString()}, "
        + ", ".join(f"{c} long" for c in SUMMARY[1:-1]) + ", groups_sha256 string, rare array<struct<pair:long,n:long>>")
    if held <= common_pairs:
        return summaries.select(*SUMMARY)
    summaries = save(summaries, "alignment-summaries")
    rare = (summaries.select("row", F.explode("rare").alias("link")).select("row", "link.*")
            .join(usual.where(F.col("n_docs") < least), "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("more_best"),
                 F.sum(F.col("n") * F.col("n_docs")).alias("more_sum")))
    return summaries.join(rare, "row", "left").select(*[
        (F.col(c) + F.coalesce(more, F.lit(0))).alias(c) if more else F.col(c)
        for c in SUMMARY for more in [{"n_best": "more_best", "count_sum": "more_sum"}.get(c)]])


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document.

    ``tokenizers`` is the folder of their files, by default the one TOKENIZER_DIR names.
    """
    models = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            models.append(f.read())
    documents = read_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    width = sentencepiece.SentencePieceProcessor(model_proto=models[1]).get_piece_size()
    with arrow_rows(spark, BATCH_ROWS), saved(align_tokenizers(documents, *models), "aligned-tokens") as aligned:
        return save(alignment_summaries(aligned, width), "token-alignment")
