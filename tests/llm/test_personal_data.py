"""Personal data spans against plain leftmost pattern matching. All values are made up for the test."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from orderflow.llm.personal_data import (
    FORMAT_KINDS, find_personal_data, find_spans, luhn, mod97, personal_data_report,
)

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else 0,
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15}[kind]
    return [(kind, *m.span()) for kind in FORMAT_KINDS
            for m in re.finditer(PLAIN[kind], text) if holds(kind, m[0])]


@settings(max_examples=1500, deadline=None)
@given(st.one_of(
    st.text("a1.@-_+ 0(5)%é", max_size=60),
    st.lists(st.sampled_from(["4111 1111 1111 1111", "+1 (555) 010-1234", "10.0.0.1", "a@b.co", "300.1.1.1",
                              ".", "-", " ", "7", "x", "@", "語", "1.2", "_"]), max_size=12).map("".join)))
def test_spans_equal_plain_matching(text):
    assert [s[:3] for s in find_spans(text) if s[0] in FORMAT_KINDS] == plain_spans(text)


def test_checksums_and_context():
    assert mod97("GB82WEST12345698765432") and not mod97("GB83WEST12345698765432")
    kinds = lambda text: [s[0] for s in find_spans(text)]
    assert kinds("pay to GB82 WEST 1234 5698 7654 32 today") == ["iban"]
    assert kinds("part (555) 010-1234") == [] and kinds("call (555) 010-1234") == ["national_phone"]
    assert kinds("no 078-05-1120") == [] and kinds("SSN 078-05-1120") == ["social_security"]
    assert kinds("call +1 (555) 010-1234") == ["phone"]


def test_account_numbers_end_where_their_country_says():
    for after in (" BIC COBADEFFXXX", " EUR 100", " 2500", ", today", ""):
        (span,) = [s for s in find_spans("DE89 3704 0044 0532 0130 00" + after) if s[0] == "iban"]
        assert span[3] == "DE89 3704 0044 0532 0130 00"
    both = "DE89 3704 0044 0532 0130 00 GB82 WEST 1234 5698 7654 32"
    assert [s[1:3] for s in find_spans(both) if s[0] == "iban"] == [(0, 27), (28, 55)]
    assert not [s for s in find_spans("DE89 3704 0044 0532 0130 001") if s[0] == "iban"]


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" + "(" * 300_000, "@" * 300_000):
        assert all(s[0] in FORMAT_KINDS for s in find_spans(text))


def test_report_columns(spark, scratch_dir):
    rows = [(1, "語 me@example.org 10.0.0.1", "x"), (2, None, None), (3, "", "x"), (3, "", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").write.parquet(
        f"{scratch_dir}/documents.parquet")
    got = sorted(tuple(r) for r in personal_data_report(spark, scratch_dir).collect())
    spans = "email:2:16,ip:17:25"
    none = hashlib.sha256(b"").hexdigest()
    assert got == [(1, 1, 1, 0, 0, hashlib.sha256(spans.encode()).hexdigest(), spans)] + [
        (d, 0, 0, 0, 0, none, "") for d in (2, 3, 3)]


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
