"""Find short licence notices in texts, also with small edits.

A notice that may hold ``k`` edits is cut into ``k + 1`` pieces, one of which
must then stand in the text unchanged (pigeonhole). Exact searches for the pieces
give candidate places; bounded-error matching confirms each place and tells its
span and number of edits.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.texts import read_table

# Label, notice in lower-case words, edits allowed and, if a short notice is only told by a name, that name.
NOTICES = [
    ("cc-by", "cc by", 0),
    ("gpl", "general public license", 2),
    ("reserved", "all rights reserved", 2),
    ("apache-2.0", "licensed under the apache license version 2 0", 4),
    ("bsd", "redistribution and use in source and binary forms", 4),
    ("creative-commons", "creative commons attribution", 2),
    ("mit", "permission is hereby granted free of charge to any person", 5),
    ("mit", "mit license", 1, "mit"),
    ("mpl", "mozilla public license", 2),
]
# Phrases whose unchanged places are counted apart.
PHRASES = ("cc by", "general public license", "all rights reserved")

# ASCII letters and digits and every byte of other characters belong to words.
TO_WORDS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32
                 for b in range(256))


class Notice:
    """One notice with its exact pieces and its bounded-error pattern."""

    def __init__(self, label: str, words: str, edits: int, name: str = ""):
        self.label, self.edits, self.exact = label, edits, words in PHRASES
        self.text = b" " + words.encode() + b" "
        self.name = b" " + name.encode() + b" " if name else b""  # stays unedited: "submit license" is no notice
        size = len(self.text)
        cuts = [size * i // (edits + 1) for i in range(edits + 2)]
        self.pieces = [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(b"(?b)(?:%s){e<=%d}" % (regex.escape(self.text), edits))

    def find(self, text: bytes):
        """(start, end, edits) of each place in a text of words with single spaces around."""
        size, found = len(self.text), {}
        for offset, piece in self.pieces:
            at = text.find(piece)
            while at >= 0:
                start = max(0, at - offset)
                if text.startswith(self.text, start):
                    found[start] = (start + size, 0)
                elif self.edits:
                    lo = max(0, start - self.edits)
                    m = self.pattern.search(text, lo, start + size + self.edits)
                    if m and self.name in m[0]:
                        found.setdefault(m.start(), (m.end(), sum(m.fuzzy_counts)))
                at = text.find(piece, at + 1)
        # Of overlapping places the one with fewer edits stays; unchanged ones all stay.
        last = None
        for start in sorted(found):
            end, edits = found[start]
            if last and start < last[1] - 1 and edits:
                if edits >= last[2]:
                    continue
            elif last and (start >= last[1] - 1 or not last[2]):
                yield last
            last = (start, end, edits)
        if last:
            yield last


def _scan(batches):
    notices = [Notice(*n) for n in NOTICES]
    for batch in batches:
        counts, rows = [], []
        for raw in batch.column(1).to_pylist():
            words = (raw or b"").translate(TO_WORDS).split()
            text = b" " + b" ".join(words) + b" "
            spans = sorted((start, end, edits, n) for n in notices for start, end, edits in n.find(text)) \
                if words else []
            found, at, word = [], 0, -1
            for start, end, edits, notice in spans:
                start += text[start] == 32  # first letter of the place
                word += text.count(b" ", at, start)
                at = start
                found.append({
                    "label": notice.label, "word": word, "edits": edits,
                    "unchanged_phrase": notice.exact and not edits,
                    "score": 1 - edits / len(notice.text),
                    "notice": text[start:end].strip().decode("utf-8", "replace")})
            counts.append(len(words))
            rows.append(found)
        yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(rows, SPANS)],
                              names=["doc_id", "n_words", "notices"])


SPANS = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("edits", pa.int32()),
                            ("unchanged_phrase", pa.bool_()), ("score", pa.float64()),
                            ("notice", pa.string())]))


def find_notices(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``notices``: each place of a licence notice in the whole text.

    A place tells its label, first word (words from 0), edits, whether it is an
    unchanged phrase of ``PHRASES``, its score (1 less the share of edited
    characters) and its words. A null or empty text has no words and no notices.
    Repeated rows give repeated results; other columns are ignored.
    """
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _scan, "doc_id " + documents.schema["doc_id"].dataType.simpleString() + ", n_words long, notices "
        "array<struct<label:string,word:long,edits:int,unchanged_phrase:boolean,score:double,notice:string>>")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, unchanged licence phrases, all labels and the best score."""
    found = find_notices(read_table(spark, folder, "documents"))
    phrases = F.filter("notices", lambda n: n["unchanged_phrase"])

    def labels(notices):
        return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")

    return found.withColumn("phrases", phrases).select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.col("phrases")["word"]).alias("first_word"),
        F.array_max(F.col("phrases")["word"]).alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.col("notices")["score"]), F.lit(0.0)).alias("score"))
