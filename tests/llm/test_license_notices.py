"""Licence notices against a word-by-word search."""

import random
import re

from orderflow.llm.license_notices import NOTICES, Notice, find_notices, license_scan

LABELS = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def direct(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for phrase, label in LABELS.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return (len(words), len(places), min(at, default=None), max(at, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_match_word_search(spark, scratch_dir):
    rng = random.Random(2)
    parts = ["CC BY", "cc-by", "CC by 4.0", "All rights reserved.", "all RIGHTS\nreserved", "General", "Public", "License",
             "general public license", "reserved", "overall rights reserved", "é", "cc", "by", "12", "\x7f", "all"]
    texts = [None, "", " -- "] + [" ".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x")]
    spark.createDataFrame(rows, "doc_id long, text string, labels string").write.parquet(
        f"{scratch_dir}/documents.parquet")
    got = sorted((tuple(r)[:6] for r in license_scan(spark, scratch_dir).collect()), key=str)
    assert got == sorted(((i, *direct(t)) for i, t, _ in rows), key=str)


def test_edited_notices_are_found():
    notices = {n[0]: Notice(*n) for n in NOTICES}
    text = b" it is licenced under the apache licence version 2 0 and the genral public license or all rights reserve "
    assert [e for *_, e in notices["apache-2.0"].find(text)] == [2]
    assert [e for *_, e in notices["gpl"].find(text)] == [1]
    assert len(list(notices["reserved"].find(text))) == 1
    assert not list(notices["gpl"].find(b" the general republic and a licence "))


def test_short_mit_notices(spark):
    texts = ["Released under the MIT License.", "The MIT-Licence (MIT)", "MIT licensed", "submit license",
             "the IT license", "permit licence", "mit Lizenz"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [n.label for n in r.notices] for r in find_notices(docs).collect()}
    assert got == {i: ["mit"] if i < 3 else [] for i in range(len(texts))}


def test_report_keeps_edits_apart(spark):
    docs = spark.createDataFrame([(1, "GNU Genral Public License")], "doc_id long, text string")
    (place,) = find_notices(docs).first().notices
    assert (place.label, place.word, place.edits, place.unchanged_phrase) == ("gpl", 1, 1, False)
