"""Find personal data in texts: patterns propose spans, checksums confirm them, context weighs them.

Kinds with a fixed format (``email``, ``ip``, ``card``, ``phone``) are reported
wherever they hold: IP parts up to 255, card numbers of 13 to 19 digits that pass
the Luhn check, international phone numbers of 9 to 15 digits. Three further kinds
are reported from a score of 0.5: ``iban`` (mod-97 check), ``national_phone`` and
``social_security``, whose formats also occur in other numbers, so that nearby
words such as "call" or "ssn" decide.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.texts import read_table

FORMAT_KINDS = ("email", "ip", "card", "phone")
KINDS = FORMAT_KINDS + ("iban", "national_phone", "social_security")

# Score of a confirmed span by itself, and the words that raise it by 0.3.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.7,
              "national_phone": 0.3, "social_security": 0.3}
CONTEXT = {
    "email": r"mail|contact|write",
    "ip": r"\bip\b|address|server|host",
    "card": r"card|visa|credit|payment",
    "phone": r"phone|call|tel\b|mobile|fax",
    "iban": r"iban|account|bank",
    "national_phone": r"phone|call|tel\b|mobile|fax",
    "social_security": r"\bssn\b|social security",
}
CONTEXT = {kind: re.compile(words, re.I) for kind, words in CONTEXT.items()}
CONTEXT_CHARS = 40

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGIT = re.compile(r"[0-9]")
# Runs of digits are taken whole, so a long run costs one step and not one per start.
IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
# Characters of an account number by country; a country not listed here is taken as far as it goes.
IBAN_LENGTHS = {code[:2]: int(code[2:]) for code in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 "
    "EG29 ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 "
    "KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 "
    "PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 "
    "UA29 VA22 VG24 XK20 YE30").split()}
IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
IBAN_OF = {size: re.compile(r"[A-Z0-9]{4}(?: ?[A-Z0-9]){%d}(?![A-Za-z0-9])" % (size - 4))
           for size in set(IBAN_LENGTHS.values())}
NATIONAL_PHONE = re.compile(r"(?<![0-9+])\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9-])")
SOCIAL_SECURITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                            ("value", pa.string()), ("score", pa.float64())]))


def luhn(number: str) -> bool:
    """Check digit test of card numbers: double every second digit from the right."""
    digits = [int(c) for c in reversed(number)]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def mod97(number: str) -> bool:
    """Check digit test of bank account numbers: country and check digits last, letters as 10-35."""
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def _emails(text):
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _proposed(text):
    """(kind, start, end) of every span that passes its format check, by kind and start."""
    for span in _emails(text):
        yield "email", *span
    if not DIGIT.search(text):
        return
    for m in IP.finditer(text):
        if m[1] and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = re.sub("[ -]", "", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(DIGIT.findall(m[0])) <= 15:
                yield "phone", *m.span()
    done = 0
    for start in IBAN_START.finditer(text):
        m = IBAN_OF.get(IBAN_LENGTHS.get(start[0][:2]), IBAN).match(text, start.start())
        if m and m.start() >= done and mod97(m[0].replace(" ", "")):
            done = m.end()
            yield "iban", *m.span()
    if "-" in text:
        known = [m.span() for m in PHONE.finditer(text)] if "+" in text else []
        for m in NATIONAL_PHONE.finditer(text):
            while known and known[0][1] <= m.start():
                known.pop(0)
            if not known or known[0][0] >= m.end():  # else part of an international number
                yield "national_phone", *m.span()
        for m in SOCIAL_SECURITY.finditer(text):
            yield "social_security", *m.span()


def find_spans(text: str) -> list[tuple]:
    """(kind, start, end, value, score) by kind, then start; positions in code points."""
    found = []
    for kind, start, end in _proposed(text):
        near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
        score = min(1.0, BASE_SCORE[kind] + 0.3 * bool(CONTEXT[kind].search(near)))
        if kind in FORMAT_KINDS or score >= 0.5:
            found.append((kind, start, end, text[start:end], score))
    return found


def _scan(batches):
    names = ["kind", "start", "end", "value", "score"]
    for batch in batches:
        spans = [[dict(zip(names, s)) for s in find_spans(t)] if t else []
                 for t in batch.column(1).to_pylist()]
        yield pa.record_batch([batch.column(0), pa.array(spans, SPANS)], names=["doc_id", "spans"])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: every personal data span of the whole text.

    Spans are (kind, start, end, value, score), sorted by kind as listed in
    ``KINDS`` and then by start, end exclusive, in code points. A null or empty
    text has no spans. Repeated rows give repeated results, other columns are
    ignored, and an empty table gives an empty result.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _scan, "doc_id " + documents.schema["doc_id"].dataType.simpleString()
        + ", spans array<struct<kind:string,start:int,end:int,value:string,score:double>>")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts by kind, all span positions, and a digest of the fixed-format ones."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in FORMAT_KINDS],
        F.sha2(joined(of(*FORMAT_KINDS)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
