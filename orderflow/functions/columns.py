"""Scalar column expressions.

Every helper returns a ``Column`` built from Spark's own functions, so the work
stays inside whole-stage generated code on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
# The date a missing date is filled with when filling is asked for.
DATE_SENTINEL = "2099-12-31"
MONEY = "decimal(18,2)"


def _col(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullif_empty(c: "str | Column") -> Column:
    """Empty text becomes NULL, as missing values are empty in raw extracts."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def strip_quotes(c: "str | Column") -> Column:
    """Delete every double quote and apostrophe anywhere in the text."""
    return F.translate(_col(c), "\"'", "")


def split_fields(c: "str | Column") -> Column:
    """Cut text at every comma, keeping empty fields, spaces and case."""
    return F.split(_col(c), ",", -1)


def composite_key(*cols: "str | Column") -> Column:
    """Pack several text columns into one comma-joined key (NULL as empty)."""
    return F.array_join(F.array(*[_col(c).cast("string") for c in cols]), ",", "")


def split_key(c: "str | Column", names: list[str]) -> list[Column]:
    """Unpack a composite key into named columns."""
    parts = split_fields(c)
    return [nullif_empty(F.get(parts, i)).alias(n) for i, n in enumerate(names)]


def cast_money(c: "str | Column") -> Column:
    """Money as an exact two-decimal number."""
    return _col(c).cast(MONEY)


def exact_sum(c: "str | Column") -> Column:
    """Sum of money exact to the cent, returned as double."""
    return F.sum(cast_money(c)).cast("double")


def truncate_date(c: "str | Column") -> Column:
    """The date of the first ten characters of a timestamp text (NULL stays NULL)."""
    return F.to_date(nullif_empty(F.substring(_col(c), 1, 10)), DATE_FORMAT)


def ts_from_text(c: "str | Column") -> Column:
    """A session-zone timestamp read from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.to_timestamp(nullif_empty(_col(c)), TS_FORMAT)


def epoch_seconds(c: "str | Column") -> Column:
    """Seconds of a zone-less timestamp text, independent of the session time zone.

    Differences of two such values are exact wall-clock differences, never
    shifted by daylight-saving changes.
    """
    return F.unix_timestamp(F.to_timestamp_ntz(nullif_empty(_col(c)), F.lit(TS_FORMAT)))


def month_of(c: "str | Column") -> Column:
    """``yyyy-MM``: the first seven characters of a timestamp text."""
    return F.substring(_col(c), 1, 7)


def year_of(c: "str | Column") -> Column:
    return F.substring(_col(c), 1, 4)


def day_of(c: "str | Column") -> Column:
    return F.substring(_col(c), 1, 10)


def stamp_partition_date(partition_date: "str | dt.date | None" = None) -> Column:
    """The batch date put on every fact row; the current date when not given."""
    if partition_date is None:
        return F.current_date()
    return F.lit(str(partition_date)).cast("date")


def fill_missing_dates(c: "str | Column", sentinel: str = DATE_SENTINEL) -> Column:
    """Replace a missing date with the sentinel date."""
    return F.coalesce(_col(c), F.lit(sentinel).cast("date"))


def double_text(c: "str | Column") -> Column:
    """A double as its shortest round-trip decimal text (``30.3``, ``5.0``).

    Spark renders doubles of 1e7 and above in exponent form (``1.23E7``);
    positional notation is rebuilt from the mantissa digits for exponents up to
    15, as general-purpose CSV writers do. Other values keep Spark's text.
    """
    s = _col(c).cast("string")
    pattern = r"^(-?)(\d)\.(\d+)E(\d+)$"
    sign = F.regexp_extract(s, pattern, 1)
    digits = F.concat(F.regexp_extract(s, pattern, 2),
                      F.regexp_replace(F.regexp_extract(s, pattern, 3), "0+$", ""))
    exp = F.regexp_extract(s, pattern, 4).try_cast("int")
    whole = F.length(digits) <= exp + 1
    positional = F.when(
        whole,
        F.concat(sign, F.call_function("rpad", digits, exp + 1, F.lit("0")), F.lit(".0")),
    ).otherwise(
        F.concat(sign, F.call_function("substring", digits, F.lit(1), exp + 1),
                 F.lit("."), F.call_function("substring", digits, exp + 2)))
    return F.when(s.rlike(pattern) & (exp < 16), positional).otherwise(s)


def format_csv_line(cols: "list[str | Column]") -> Column:
    """Join values as text with commas, without quoting; NULL is an empty field."""
    return F.array_join(F.array(*[_col(c) for c in cols]), ",", "")


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters (U+00C0..U+024F) and their base letters.

    Built by rule: a letter whose canonical decomposition starts with an ASCII
    letter maps to that letter.
    """
    import unicodedata
    src, dst = [], []
    for code in range(0x00C0, 0x0250):
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _PLAIN = _accent_table()


def strip_accents(c: "str | Column") -> Column:
    """Replace accented Latin letters by their base letters (``são`` -> ``sao``)."""
    return F.translate(_col(c), _ACCENTED, _PLAIN)


def name_key(c: "str | Column") -> Column:
    """A comparison key for place names: trimmed, lower case, accents removed."""
    return strip_accents(F.lower(F.trim(_col(c))))
