"""Token counts after edits against encoding the edited text anew. Texts are made up."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderflow.llm import token_counts as tc

COUNTS = tc.Counts(tc.read_ranks())
PIECES = st.lists(st.sampled_from(["word", " ", "  ", "\n", "don't", "'ll", "'", "12", "é語", "!?", " a", "\t \n", "x" * 50, "<b>"]),
                  max_size=40).map("".join)


@pytest.fixture(params=[1, 3, 32])
def leaf(request, monkeypatch):
    monkeypatch.setattr(tc, "LEAF", request.param)


def check(tree):
    fresh = len(COUNTS.encoding.encode_ordinary(tree.text))
    n = len(tree.starts)
    assert tree.total == fresh == sum(tree.sums[n:]) and len(tree.sums) == 2 * n
    ends = tree.starts[1:] + [len(tree.text)]
    assert tree.starts == sorted(tree.starts)
    for a, b, count in zip(tree.starts, ends, tree.sums[n:]):
        pieces = [m[0] for m in tc.split.finditer(tree.text, a) if m.start() < b]
        assert sum(COUNTS[p] for p in pieces) == count


@settings(max_examples=400, deadline=None, suppress_health_check=list(__import__("hypothesis").HealthCheck))
@given(text=PIECES, edits=st.lists(st.tuples(st.floats(0, 1), st.integers(0, 9), PIECES), max_size=5))
def test_edits_keep_counts_exact(leaf, text, edits):
    tree = tc.Tree(text, COUNTS)
    check(tree)
    for where, size, replacement in edits:
        start = int(where * len(tree.text))
        tree.edit(start, min(len(tree.text), start + size), replacement)
        check(tree)


def test_an_edit_encodes_only_its_surroundings():
    tree = tc.Tree("some words of a long text " * 4000, COUNTS)
    built = tree.encoded
    tree.edit(50_000, 50_010, "new")
    assert tree.encoded - built < 100
    check(tree)


def test_counts_of_documents(spark, scratch_dir):
    rows = [(1, "write to me@example.org or 10.0.0.1 today", 0), (2, None, 0), (3, "", 0), (4, "plain text", 0), (4, "plain text", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: r for r in tc.redacted_token_counts(spark, scratch_dir).collect()}
    size = lambda t: len(COUNTS.encoding.encode_ordinary(t))
    assert (got[1].n_before, got[1].n_tokens) == (size(rows[0][1]), size("write to [email] or [ip] today"))
    assert [got[d].n_tokens for d in (2, 3, 4)] == [0, 0, size("plain text")]
    kept = spark.createDataFrame([(4, "plain text", got[4].leaf_starts, got[4].sums, [(0, 5, "other")])],
                                 "doc_id long, text string, leaf_starts array<int>, sums array<int>, "
                                 "edits array<struct<start:int,end:int,replacement:string>>")
    assert tc.count_tokens(kept, tc.read_ranks()).first().n_tokens == size("other text")
