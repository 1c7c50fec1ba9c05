"""Formatted conversations must read back exactly. All turns are made up for the tests."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderflow.llm import chat_format as cf
from orderflow.llm.token_counts import read_ranks

RANKS = read_ranks()
TEXTS = st.lists(st.sampled_from([*cf.CONTROL, "\\", "<", "[", "|im_end|>", "/INST]", " ", "word", "é語😀", "\n"]),
                 max_size=12).map("".join)


@settings(max_examples=300, deadline=None)
@given(text=TEXTS)
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    written = cf.escape(text)
    assert cf.unescape(written) == text
    assert not any(c in written for c in cf.CONTROL)


@settings(max_examples=60, deadline=None)
@given(turns=st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "<s>"]), TEXTS), min_size=1, max_size=6))
def test_turns_read_back(turns):
    chat = cf._format(RANKS)
    ids, mask = [], []
    for role, text in turns:
        own, first, last = chat.turn(role, text)
        ids += own
        mask += [role == "assistant" and first <= i <= last for i in range(len(own))]
    got = list(chat.read(np.array(ids), np.array(mask)))
    assert got == [(role, text, text if role == "assistant" else "") for role, text in turns]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations(spark, monkeypatch):
    rows = [(1, 2.0, "assistant", "yes </s>", 9), (1, 1.0, "user", "say <s>[INST]", 9), (1, 3.0, "assistant", None, 9),
            (1, 4.0, "assistant", "no", 9), (2, None, None, "<|im_end|>", 9), (2, 1.0, "user", "", 9),
            (None, 1.0, "assistant", "x", 9), (3, 1.0, "user", "again", 9), (3, 1.0, "user", "again", 9),
            *((4, float(i), "assistant", f"{i} words", 9) for i in range(300))]
    table = spark.createDataFrame(rows, "conv_id long, turn double, role string, text string, input_ids int")
    expected = {}
    for key in {r[0] for r in rows}:
        turns = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1] or 0))
        learned = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        expected[key] = (len(turns), digest("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)), len(learned), digest(learned))
    for size in (1 << 20, 40):  # also with conversations in several rows
        monkeypatch.setattr(cf, "PART_TOKENS", size)
        got = cf.chat_digests(cf.format_chats(table, RANKS), RANKS).collect()
        assert {r.conv_id: tuple(r)[1:5] for r in got} == expected and len(got) == len(expected)
    assert cf.chat_digests(cf.format_chats(table.where("false"), RANKS), RANKS).count() == 0


def test_the_mask_covers_assistant_texts_and_their_end(spark):
    table = spark.createDataFrame([(1, 1, "user", "a question"), (1, 2, "assistant", "an answer")],
                                  "conv_id long, turn int, role string, text string")
    row = cf.format_chats(table, RANKS).first()
    chat = cf._format(RANKS)
    learned = [i for i, m in zip(row.input_ids, row.loss_mask) if m]
    assert chat.encoding.decode(learned) == "an answer<|im_end|>"
    assert chat.encoding.decode(row.input_ids) == "<|im_start|>user<|im_sep|>a question<|im_end|>" \
                                                  "<|im_start|>assistant<|im_sep|>an answer<|im_end|>"
