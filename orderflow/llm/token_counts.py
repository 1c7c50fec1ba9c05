"""Token counts that follow edits without encoding a whole text again.

A text is cut into pre-tokens by the tokenizer's pattern. Each document keeps a
segment tree: a leaf covers a run of pre-tokens and holds their token count, an inner
node the sum of its children. An edit re-encodes the leaves it touches and as much
before them as can depend on the edited characters, until the pre-tokens fall in step
with the old ones again; then only the sums above those leaves change.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, bisect_right
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.personal_data import find_spans
from orderflow.llm.texts import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 32            # pre-tokens in a leaf of a new tree
REMEMBERED = 400_000  # pre-tokens whose count a task remembers


class Counts(dict):
    """Token count by pre-token; long ones and those beyond the limit are not remembered."""

    def __init__(self, ranks: bytes):
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines())
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in pairs})

    def __missing__(self, piece: str) -> int:
        n = len(self.encoding.encode_ordinary(piece))
        if len(piece) <= 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = n
        return n


@lru_cache(maxsize=2)
def counts_of(ranks: bytes) -> Counts:
    """The counts of a vocabulary, shared by the tasks of a Python worker."""
    return Counts(ranks)


split = regex.compile(PATTERN)


class Tree:
    """Leaf starts in code points, and sums with the root at 1 and leaves in the second half."""

    def __init__(self, text: str, counts: Counts, starts=None, sums=None):
        self.text, self.counts, self.encoded = text, counts, 0
        if starts is None:
            self._build()
        else:
            self.starts, self.sums = list(starts), list(sums)

    @property
    def total(self) -> int:
        return self.sums[1]

    def _build(self):
        pieces = split.findall(self.text)
        self.encoded += len(pieces)
        number = list(map(self.counts.__getitem__, pieces))
        self.starts, leaves, at = [0], [], 0
        for lo in range(0, len(pieces), LEAF):
            leaves.append(sum(number[lo:lo + LEAF]))
            at += sum(map(len, pieces[lo:lo + LEAF]))
            self.starts.append(at)
        self.starts.pop() if leaves else leaves.append(0)
        n = len(leaves)
        self.sums = [0] * n + leaves
        for i in range(n - 1, 0, -1):
            self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]

    def edit(self, start: int, end: int, replacement: str):
        """Replace the characters from ``start`` to ``end``."""
        old, starts, n = self.text, self.starts, len(self.starts)
        self.text = old[:start] + replacement + old[end:]
        shift = len(replacement) - (end - start)
        # A pre-token depends on the white space after it and on up to three further characters.
        known = start
        while known and old[known - 1].isspace():
            known -= 1
        first = max(0, bisect_right(starts, max(0, known - 3)) - 1)
        while first and starts[first] == starts[first - 1]:
            first -= 1
        last = max(first + 1, bisect_left(starts, end))
        places, number = [], []
        for m in split.finditer(self.text, starts[first]):
            while last < n and starts[last] + shift < m.start():
                last += 1
            if last < n and starts[last] + shift == m.start() and m.start() >= start + len(replacement):
                break
            places.append(m.start())
            number.append(self.counts[m[0]])
        else:
            last = n
        self.encoded += len(places)
        leaves = last - first
        if len(places) > 4 * LEAF * leaves:
            return self._build()
        cuts = [len(places) * i // leaves for i in range(leaves + 1)]
        stop = starts[last] + shift if last < n else len(self.text)
        places.append(stop)
        changed = set()
        for i, (a, b) in enumerate(zip(cuts, cuts[1:]), first):
            starts[i] = places[a] if i > first else starts[first]
            self.sums[n + i] = sum(number[a:b])
            changed.add((n + i) // 2)
        for i in range(last, n):
            starts[i] += shift
        while changed - {0}:
            for i in changed - {0}:
                self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]
            changed = {i // 2 for i in changed}


TREE = "n_tokens long, leaf_starts array<int>, sums array<int>"


def read_ranks(vocabulary: str | None = None) -> bytes:
    """A vocabulary file of token ranks; by default the byte-level one in TOKENIZER_DIR."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def count_tokens(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the tree (``leaf_starts``, ``sums``) of every whole text.

    If the table has a column ``edits``, an array of (start, end, replacement) in order
    and without overlaps, the tree is built first and then follows the edits:
    ``n_tokens`` counts the edited text, ``n_before`` the text as it was, and ``n_encoded``
    the pre-tokens that the edits had encoded again. Trees kept from an earlier run are
    taken from columns ``leaf_starts`` and ``sums``. A null text counts as empty, with no
    tokens. Repeated rows give repeated results; other columns are ignored.
    """
    optional = [c for c in ("edits", "leaf_starts", "sums") if c in documents.columns]

    def run(batches):
        counts = counts_of(ranks)
        for batch in batches:
            given = {c: batch.column(i).to_pylist() for i, c in enumerate(batch.schema.names)}
            rows = []
            for i, text in enumerate(given["text"]):
                tree = Tree(text or "", counts, *(given[c][i] for c in ("leaf_starts", "sums") if c in given))
                before, built = tree.total, tree.encoded
                for e in reversed(given["edits"][i] or [] if "edits" in given else []):
                    tree.edit(e["start"], e["end"], e["replacement"])
                rows.append((tree.total, tree.starts, tree.sums, before, tree.encoded - built))
            total, starts, sums, before, encoded = zip(*rows) if rows else ((),) * 5
            yield pa.record_batch([batch.column(0), pa.array(total, pa.int64()), pa.array(starts, pa.list_(pa.int32())),
                                   pa.array(sums, pa.list_(pa.int32())), pa.array(before, pa.int64()),
                                   pa.array(encoded, pa.int64())],
                                  names=["doc_id", "n_tokens", "leaf_starts", "sums", "n_before", "n_encoded"])

    return documents.select("doc_id", "text", *optional).mapInArrow(
        run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {TREE}, n_before long, n_encoded long")


def redactions(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``edits`` that put a kind such as ``[email]`` in place of personal data."""
    def run(batches):
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("replacement", pa.string())]))
        for batch in batches:
            edits = []
            for text in batch.column(1).to_pylist():
                own, done = [], 0
                for kind_, start, end, *_ in sorted(find_spans(text or ""), key=lambda s: (s[1], -s[2])):
                    if start >= done:
                        own.append({"start": start, "end": end, "replacement": f"[{kind_}]"})
                        done = end
                edits.append(own)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(edits, kind)],
                                  names=["doc_id", "text", "edits"])

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, text string, "
             "edits array<struct<start:int,end:int,replacement:string>>")


def redacted_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document before and after its personal data is redacted."""
    counted = count_tokens(redactions(read_table(spark, folder, "documents")), read_ranks(vocabulary))
    return counted.select(F.col("doc_id").cast("long").alias("doc_id"), "n_before", "n_tokens", "n_encoded",
                          "leaf_starts", "sums")
