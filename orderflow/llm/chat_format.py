"""Token sequences and loss masks for training on conversations.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Role and text are encoded
on their own, and the ids of the three marks, which no text can produce, are put between
them. A text may still hold what looks like a mark, or like a control string of another
chat template. To keep the written form unambiguous for every reader, a backslash goes
behind the first character of such a string; ``unescape`` takes it out again.
"""

from __future__ import annotations

import base64
import hashlib
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from orderflow.llm.token_counts import PATTERN

START, SEPARATOR, END = MARKS = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of widespread chat templates.
CONTROL = [*MARKS, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]
LEARNED = ("assistant",)   # roles whose texts a model learns to write
PART_TOKENS = 1 << 20      # tokens after which a conversation goes on in another row


def _places(found: str) -> re.Pattern:
    """Matches ``found`` behind the first character of a control string, escaped any number of times.

    No control string holds the first character of another one, so matches can't overlap.
    """
    return re.compile("|".join(rf"(?<={re.escape(c[0])}){found}(?=\\*{re.escape(c[1:])})" for c in CONTROL))


_plain, _escaped = _places(""), _places(r"\\")


def escape(text: str) -> str:
    """Put a backslash behind the first character of each control string, escaped ones included."""
    return _plain.sub(r"\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _escaped.sub("", text)


class ChatFormat:
    """Writes and reads turns with a byte-level vocabulary; the marks take the ids after its last one."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines())
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.first_mark = max(vocabulary.values()) + 1
        self.marks = [self.first_mark + i for i in range(len(MARKS))]
        self.encoding = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=vocabulary,
                                          special_tokens=dict(zip(MARKS, self.marks)))

    def turn(self, role: str, text: str) -> tuple[list[int], int, int]:
        """Ids of a turn, and where its text starts and ends among them."""
        start, separator, end = self.marks
        head = [start, *self.encoding.encode_ordinary(escape(role)), separator]
        body = self.encoding.encode_ordinary(escape(text))
        return [*head, *body, end], len(head), len(head) + len(body)

    def read(self, ids: np.ndarray, mask: np.ndarray):
        """Role, text and learned text of each turn."""
        start, separator, end = (np.flatnonzero(ids == mark) for mark in self.marks)
        for a, b, c in zip(start, separator, end):
            learned = ids[b + 1:c][mask[b + 1:c]]
            yield tuple(unescape(self.encoding.decode(part.tolist())) for part in (ids[a + 1:b], ids[b + 1:c], learned))


@lru_cache(maxsize=1)
def _format(ranks: bytes) -> ChatFormat:
    """Shared by the tasks of a Python worker."""
    return ChatFormat(ranks)


def _encode(ranks: bytes):
    def run(batches):
        chat = _format(ranks)
        for batch in batches:
            conversation, turn, role, text = batch.columns
            rows = [chat.turn(r or "", t or "") for r, t in zip(role.to_pylist(), text.to_pylist())]
            ids, first, last = zip(*rows) if rows else ((),) * 3
            yield pa.record_batch([
                conversation, turn, pa.array([r in LEARNED for r in role.to_pylist()], pa.bool_()),
                pa.array(ids, pa.list_(pa.int32())), pa.array(first, pa.int32()), pa.array(last, pa.int32()),
            ], names=["conv_id", "turn", "learned", "ids", "first", "last"])
    return run


def _assemble(batches):
    """Join turns, which arrive in order, to conversations."""
    key, part, turns, size = None, 0, [], 0

    def row():
        ids = np.concatenate([t[0] for t in turns])
        begin = np.cumsum([0] + [len(t[0]) for t in turns])
        step = np.zeros(len(ids) + 1, np.int8)
        for at, (_, learned, first, last) in zip(begin, turns):
            if learned:  # the mark at the end too: a model must learn to stop
                step[at + first] += 1
                step[at + last + 1] -= 1
        mask = np.cumsum(step[:-1], dtype=np.int8).astype(bool)
        return pa.record_batch([pa.array([key], kind), pa.array([part], pa.int32()), pa.array([len(turns)], pa.int64()),
                                pa.array([ids], pa.list_(pa.int32())), pa.array([mask], pa.list_(pa.bool_()))],
                               names=["conv_id", "part", "n_turns", "input_ids", "loss_mask"])

    for batch in batches:
        kind = batch.column(0).type
        ids = batch.column(3)
        values, ends = ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))
        for i, (conversation, learned, first, last) in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 2, 4, 5)))):
            if turns and (conversation != key or size >= PART_TOKENS):
                yield row()
                part, turns, size = part + 1 if conversation == key else 0, [], 0
            key = conversation
            own = values[ends[i - 1] if i else 0:ends[i]]
            turns.append((own.copy(), learned, first, last))
            size += len(own)
    if turns:
        yield row()


def format_chats(conversations: DataFrame, ranks: bytes) -> DataFrame:
    """Conversations as token ids with a loss mask over the assistant's texts and their end marks.

    ``conversations`` has one row per turn: ``conv_id``, ``turn``, ``role``, ``text``. Turns are
    ordered by ``turn``, null first, and turns with equal numbers by their ids. A null role or text
    counts as empty, rows with a null ``conv_id`` as one conversation; repeated rows are repeated
    turns and other columns are ignored. Returns ``conv_id``, ``part``, ``n_turns``, ``input_ids``
    and ``loss_mask``. A conversation beyond a million tokens goes on in further rows, numbered by
    ``part``, which follow each other in the same partition, so none is ever held as a whole.
    """
    kinds = {c: conversations.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    turns = conversations.select("conv_id", "turn", "role", "text").mapInArrow(
        _encode(ranks), f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, learned boolean, "
                        "ids array<int>, first int, last int")
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids")
            .mapInArrow(_assemble, f"conv_id {kinds['conv_id']}, part int, n_turns long, "
                                   "input_ids array<int>, loss_mask array<boolean>"))


def chat_digests(chats: DataFrame, ranks: bytes) -> DataFrame:
    """Read formatted conversations back and sum up what they say, one row per conversation.

    ``turns_sha256`` covers role, line break, text and line break of every turn, ``loss_sha256``
    and ``loss_chars`` the text under the loss mask, ``formatted_chars`` counts the written form
    with its marks. The parts of a conversation must follow each other, as in ``format_chats``.
    """
    def run(batches):
        chat = _format(ranks)
        key, totals = None, None

        def row():
            turns, everything, n_loss, loss, written = totals
            return pa.record_batch([
                pa.array([key], kind), pa.array([turns]), pa.array([everything.hexdigest()]), pa.array([n_loss]),
                pa.array([loss.hexdigest()]), pa.array([written])],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        for batch in batches:
            kind = batch.column(0).type
            for i, (conversation, part) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                if totals is None or part == 0:
                    if totals:
                        yield row()
                    key, totals = conversation, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids, mask = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in (3, 4))
                for role, text, learned in chat.read(ids, mask):
                    totals[0] += 1
                    totals[1].update(f"{role}\n{text}\n".encode())
                    totals[2] += len(learned)
                    totals[3].update(learned.encode())
                totals[4] += len(chat.encoding.decode(ids.tolist()))
        if totals:
            yield row()

    return chats.mapInArrow(run, f"conv_id {chats.schema['conv_id'].dataType.simpleString()}, n_turns long, "
                                 "turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
